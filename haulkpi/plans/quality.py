"""Data quality queries for troubleshooting unexpected KPI values."""

from pyspark.sql import DataFrame, SparkSession

from haulkpi.entities import ENTITIES, TICKETS
from haulkpi.operators import marts, quality, revisions
from haulkpi.operators.acceptance import check_feed_acceptance
from haulkpi.operators.responses import validate_pages
from haulkpi.plans.extraction import page_records
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables, read_feeds, read_table


def bronze_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return row counts and time coverage per feed in the raw log."""
    feeds = read_table(spark, tables, "entity_feeds")
    return quality.bronze_audit(RecordReader(spark, tables).raw, feeds)


def feed_acceptance_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check that each feed returns records, paginates, respects its window and has KPI fields."""
    return check_feed_acceptance(
        read_table(spark, tables, "api_pages"), read_feeds(spark, tables)
    )


def api_health(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count daily requests and errors per feed to diagnose auth failures, outages and bad paths."""
    pages = validate_pages(
        read_table(spark, tables, "api_pages"), read_feeds(spark, tables)
    )
    return quality.api_health(pages)


def sync_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each feed's time ranges with no ingested records, as candidates for a backfill."""
    return quality.sync_gaps(RecordReader(spark, tables).raw)


def missed_records(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find API record versions that precede the checkpoint but are missing from the raw log."""
    api_records = page_records(spark, tables)
    checkpoints = read_table(spark, tables, "sync_state")
    return quality.find_missing_records(
        api_records, RecordReader(spark, tables).raw, checkpoints
    )


def field_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the source paths and parse failure counts for each modelled field."""
    return quality.field_coverage(RecordReader(spark, tables).raw)


def unreadable_values(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the unparseable raw values counted by ``field_coverage`` so they can be corrected."""
    return quality.unreadable_values(RecordReader(spark, tables).raw)


def orphan_references(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find foreign keys that reference missing orders, customers or tickets."""
    reader = RecordReader(spark, tables)
    referencing_dfs = {
        entity: reader.current(
            entity, *(target.key for target in foreign_keys.values())
        )
        for entity, foreign_keys in quality.LINKS.items()
    }
    id_dfs = {
        entity: reader.ids(entity)
        for entity in ENTITIES
        if entity not in referencing_dfs
    }
    return quality.orphan_references(referencing_dfs | id_dfs)


def ticket_quality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the missing timestamps and weights that exclude ticket rows from KPIs, per yard."""
    columns = ("location_id", *quality.REQUIRED_COLUMNS.values())
    return quality.ticket_quality(RecordReader(spark, tables).typed(TICKETS, *columns))


def repeat_impact(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure the impact of duplicates and superseded versions on each yard's daily KPIs."""
    reader = RecordReader(spark, tables)
    return quality.repeat_impact(
        reader.narrow_versions(TICKETS, *marts.YARD_MEAN_COLUMNS)
    )


def ticket_arrival_lag(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure each yard's ticket ingestion lag in days, to show when its KPIs are final."""
    tickets = RecordReader(spark, tables).versions(
        TICKETS, "location_id", *marts.YARD_TIMES
    )
    return revisions.arrival_lag(tickets)


def weight_corrections(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return an audit trail of changes to previously recorded net weights."""
    tickets = RecordReader(spark, tables).narrow_versions(
        TICKETS, *revisions.WEIGHT_COLUMNS
    )
    return revisions.weight_corrections(tickets)
