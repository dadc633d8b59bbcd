"""Production acceptance checks for feeds, based only on their responses."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.catalog import FETCH_KEYS
from haulkpi.config import FeedConfig
from haulkpi.entities import INVOICES, TICKETS, Entity
from haulkpi.operators.marts import DELIVERY_TIMES, YARD_COLUMNS
from haulkpi.operators.relational import first_match, names_to_dataframe
from haulkpi.operators.responses import OK, explode_records, validate_pages
from haulkpi.operators.silver import field_value, parse_record

# A record missing any of these fields is excluded from at least one KPI.
REQUIRED_FIELDS = {
    TICKETS: (*YARD_COLUMNS, *DELIVERY_TIMES),
    INVOICES: ("due_date", "open_balance"),
}


def check_feed_acceptance(
    responses: DataFrame, feeds: Sequence[FeedConfig]
) -> DataFrame:
    """Return one row per feed with metrics from its valid pages and a ``passed`` flag.

    A feed passes if at least one first page has records, no page points to a missing next page, no
    record was updated outside its window, and at least one record has all its required fields.
    """
    valid_pages = validate_pages(responses, feeds).filter(F.col("status") == OK)
    passed = F.expr(
        "first_pages > 0 AND dead_ends + outside_window = 0 AND incomplete_records < record_count"
    )
    return (
        names_to_dataframe(
            responses.sparkSession, "entity", [feed.entity for feed in feeds]
        )
        .join(_page_counts(valid_pages), "entity", "left")
        .join(_record_counts(explode_records(valid_pages, feeds)), "entity", "left")
        .fillna(0)
        .withColumn("passed", passed)
    )


def _page_counts(pages: DataFrame) -> DataFrame:
    """Count non-empty first pages and broken pagination links per entity.

    Each page emits its request cursor and its next-page cursor, so one aggregation can match them.
    """
    after_cursor = F.col("after_cursor")
    end_cursor = F.col("end_cursor")
    is_request_cursor = F.col("side") == 0
    is_first_page = (
        is_request_cursor & after_cursor.isNull() & (F.col("record_count") > 0)
    )
    cursors = F.array(after_cursor, F.nullif(end_cursor, after_cursor))
    return (
        pages.select("*", F.posexplode(cursors).alias("side", "cursor"))
        .groupBy(*FETCH_KEYS, "cursor")
        .agg(
            F.count_if(is_first_page).alias("first_pages"),
            F.count_if(~is_request_cursor & F.col("has_next_page")).alias("asking"),
            F.bool_or(is_request_cursor & after_cursor.isNotNull()).alias("answered"),
        )
        .groupBy("entity")
        .agg(
            F.sum("first_pages").alias("first_pages"),
            F.sum(F.when(~F.col("answered"), F.col("asking"))).alias("dead_ends"),
        )
    )


def _record_counts(records: DataFrame) -> DataFrame:
    def has_missing_field(entity: Entity) -> Column:
        return F.greatest(*(field_value(field).isNull() for field in fields[entity]))

    fields = {entity: entity.pick(names) for entity, names in REQUIRED_FIELDS.items()}
    needs_validation = F.col("entity").isin([entity.name for entity in fields])
    record = F.when(needs_validation, parse_record(chain(*fields.values())))
    is_incomplete = first_match(
        (F.col("entity") == entity.name, has_missing_field(entity)) for entity in fields
    )
    in_window = F.col("record_updated_at").between(
        F.col("window_start"), F.col("window_end")
    )
    return (
        records.withColumn("record", record)
        .groupBy("entity")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(~in_window).alias("outside_window"),
            F.count_if(is_incomplete).alias("incomplete_records"),
        )
    )
