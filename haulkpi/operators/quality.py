"""Data quality checks for missing, unparseable and duplicate data in bronze and silver."""

from collections.abc import Mapping
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.entities import (
    CUSTOMERS,
    DISPATCH_EVENTS,
    ENTITIES,
    HAULER_PAY,
    INVOICES,
    ORDERS,
    TICKETS,
    Entity,
    Field,
)
from haulkpi.functions.numbers import or_zero
from haulkpi.functions.times import HOUR, utc_date
from haulkpi.operators import marts, silver
from haulkpi.operators.relational import (
    BITMAP_WORDS,
    optimizer_barrier,
    first_match,
    greatest_per_key,
    join_dimension,
    split_by_key_bitmap,
    union_all,
)
from haulkpi.operators.responses import OK
from haulkpi.operators.running import max_before, with_running_aggregates
from haulkpi.scratch import materialize

# Ticket columns required by the KPIs, keyed by the name of their null-count metric.
REQUIRED_COLUMNS = {
    "missing_check_in": "check_in_ts",
    "missing_loaded": "loaded_ts",
    "missing_ticket_ts": "ticket_ts",
    "missing_assigned": "dispatch_assigned_ts",
    "missing_pod": "pod_ts",
    "missing_target": "target_weight",
    "missing_net": "net_weight",
}

# Foreign keys by source entity. Each foreign key column is named after its target's primary key.
LINKS = {
    TICKETS: {"ticket_order": ORDERS, "ticket_customer": CUSTOMERS},
    DISPATCH_EVENTS: {"event_ticket": TICKETS},
    INVOICES: {"invoice_customer": CUSTOMERS},
    HAULER_PAY: {"pay_ticket": TICKETS},
}


def bronze_audit(bronze: DataFrame, feeds: DataFrame) -> DataFrame:
    """Summarize row counts and time ranges for each entity in bronze or the configured feeds.

    Distinct records are counted by SHA-256 hash to avoid shuffling the JSON payloads.
    """
    counts = {
        "row_count": F.count("*"),
        "distinct_records": F.count_distinct(F.unhex(F.sha2("record_json", 256))),
        "undated_rows": F.count_if(F.isnull("record_updated_at")),
    }
    time_bounds = {
        "first_window_start": F.min("window_start"),
        "last_window_end": F.max("window_end"),
        "first_updated_at": F.min("record_updated_at"),
        "last_updated_at": F.max("record_updated_at"),
        "last_pulled_at": F.max("pulled_at"),
    }
    return (
        bronze.groupBy("entity")
        .agg(*(metric.alias(name) for name, metric in (counts | time_bounds).items()))
        .join(feeds.select("entity", F.lit(True).alias("listed")), "entity", "full")
        .select(
            "entity",
            F.isnotnull("listed").alias("configured"),
            *(or_zero(name).alias(name) for name in counts),
            *time_bounds,
        )
    )


def api_health(pages: DataFrame) -> DataFrame:
    """Summarize API request outcomes per day and entity from validated pages.

    ``passing_faults`` counts retryable errors, including timeouts, auth failures and throttling.
    ``fatal_faults`` counts non-retryable errors, such as a wrong path, that need a feed change.
    """
    http_status = F.col("http_status")
    is_failed = F.col("status") != OK
    conditions = {
        "retries": F.col("attempt") > 1,
        "timeouts": http_status.isNull(),
        "unauthorized": http_status.isin(
            HTTPStatus.UNAUTHORIZED.value, HTTPStatus.FORBIDDEN.value
        ),
        "throttled": http_status == HTTPStatus.TOO_MANY_REQUESTS.value,
        "passing_faults": F.col("retryable"),
        "fatal_faults": is_failed & ~F.col("retryable"),
    }
    return pages.groupBy(utc_date("fetched_at").alias("fetch_date"), "entity").agg(
        F.count("*").alias("tries"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
        or_zero(F.sum("record_count")).alias("records"),
        F.avg(is_failed.cast("int")).alias("failure_rate"),
    )


def sync_gaps(bronze: DataFrame) -> DataFrame:
    """Find uncovered time ranges between each entity's first and last sync window in bronze."""
    windows = (
        bronze.filter(F.col("window_end") > F.col("window_start"))
        .groupBy("entity", F.col("window_start").alias("gap_end"))
        .agg(F.max("window_end").alias("window_end"))
    )
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / (HOUR * 1e6)
    return (
        with_running_aggregates(
            windows, "entity", "gap_end", gap_start=max_before(F.col("window_end"))
        )
        .filter(F.col("gap_start") < F.col("gap_end"))
        .select("entity", "gap_start", "gap_end", hours.alias("gap_hours"))
    )


def field_coverage(bronze: DataFrame) -> DataFrame:
    """Count primary-path, fallback-path, missing and unparseable values per modelled field."""
    return union_all(_entity_coverage(bronze, entity) for entity in ENTITIES)


def unreadable_values(bronze: DataFrame) -> DataFrame:
    """List unparseable raw values per field, with row counts and first and last ingestion times."""
    return (
        union_all(_unparseable_values(bronze, entity) for entity in ENTITIES)
        .groupBy("entity", "field_name", "text")
        .agg(
            F.count("*").alias("row_count"),
            F.min("pulled_at").alias("first_pulled_at"),
            F.max("pulled_at").alias("last_pulled_at"),
        )
    )


def find_missing_records(
    source_records: DataFrame,
    bronze: DataFrame,
    checkpoints: DataFrame,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Find source record versions that predate their checkpoint but are missing from bronze.

    ``id_known`` indicates whether bronze has another version of the record. Bronze is pre-filtered
    with a key bitmap, so only rows that may match a source id are shuffled.
    """
    record_key = ["entity", "record_id"]
    expected = materialize(
        join_dimension(
            _version_keys(source_records).dropna(), checkpoints, "entity", "inner"
        )
        .filter(F.col("updated_at") < F.col("last_synced_at"))
        .select(*record_key, "updated_at", F.lit(False).alias("landed"))
    )
    ingested, _ = split_by_key_bitmap(
        _version_keys(bronze), record_key, expected.select(record_key), bitmap_words
    )
    versions = optimizer_barrier(
        expected.unionByName(ingested.withColumn("landed", F.lit(True)))
        .groupBy(*record_key, "updated_at")
        .agg(F.bool_or("landed").alias("landed"))
    )
    id_status = versions.groupBy(record_key).agg(F.bool_or("landed").alias("id_known"))
    return join_dimension(
        versions.filter(~F.col("landed")), id_status, record_key, "inner"
    ).drop("landed")


def orphan_references(records: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find foreign key values with no matching record in the target entity.

    ``records`` maps every entity to a DataFrame with one row per id and its foreign key columns.
    """
    entity_dfs = {entity: optimizer_barrier(df) for entity, df in records.items()}
    references = union_all(
        entity_dfs[entity].select(
            F.lit(link).alias("link"),
            F.lit(target.name).alias("target"),
            F.col(target.key).alias("missing_id"),
            F.col(entity.key).alias("referrer"),
        )
        for entity, links in LINKS.items()
        for link, target in links.items()
    )
    target_ids = union_all(
        entity_dfs[entity]
        .select(F.lit(entity.name), entity.key)
        .toDF("target", "missing_id")
        for entity in dict.fromkeys(
            target for links in LINKS.values() for target in links.values()
        )
    )
    return (
        references.dropna()
        .groupBy("link", "target", "missing_id")
        .agg(
            F.count("*").alias("referring_records"),
            F.min("referrer").alias("first_referrer"),
        )
        .join(target_ids, ["target", "missing_id"], "left_anti")
        .select("link", "missing_id", "referring_records", "first_referrer")
    )


def ticket_quality(tickets: DataFrame) -> DataFrame:
    """Count rows per yard with null required columns, zero target weight or out-of-order times."""
    out_of_order = (
        (F.col("loaded_ts") < F.col("check_in_ts"))
        | (F.col("ticket_ts") < F.col("loaded_ts"))
        | (F.col("pod_ts") < F.col("dispatch_assigned_ts"))
    )
    return tickets.groupBy(marts.location().alias("location_id")).agg(
        F.count("*").alias("ticket_rows"),
        *(
            F.count_if(F.isnull(column)).alias(name)
            for name, column in REQUIRED_COLUMNS.items()
        ),
        F.count_if(F.col("target_weight") == 0).alias("zero_target"),
        F.count_if(out_of_order).alias("out_of_order"),
    )


def repeat_impact(ticket_versions: DataFrame) -> DataFrame:
    """Compare yard-day metrics before and after deduplicating to the latest record per ticket.

    The all-rows metrics weight each version by its ``copies``, as in ``silver.narrow_versions``.
    """
    value_columns = [*marts.YARD_DAY_KEY, "time_in_yard_minutes", "load_variance_pct"]
    avg_metrics = {
        "yard_minutes": "time_in_yard_minutes",
        "variance_pct": "load_variance_pct",
    }
    # Both views reuse the same shuffle, so bronze is parsed only once.
    grouped_versions = optimizer_barrier(
        marts.with_yard_metrics(ticket_versions)
        .groupBy("ticket_id", *value_columns)
        .agg(
            F.sum("copies").alias("all"),
            F.max(F.struct(*silver.VERSION_ORDER)).alias("version"),
        )
    )
    versions_with_id = grouped_versions.filter(F.isnotnull("ticket_id"))
    latest = greatest_per_key(
        versions_with_id, ["ticket_id"], ["version"], value_columns
    )

    def weighted_mean(column: str, weight: str) -> Column:
        effective_weight = F.when(F.isnotnull(column), F.col(weight))
        return F.try_divide(
            F.sum(F.col(column) * effective_weight), F.sum(effective_weight)
        )

    return (
        union_all(
            [grouped_versions.drop("version"), latest.withColumn("current", F.lit(1))]
        )
        .filter(F.isnotnull("service_date"))
        .groupBy(marts.YARD_DAY_KEY)
        .agg(
            *(
                or_zero(F.sum(view)).alias(f"{view}_rows")
                for view in ("all", "current")
            ),
            *(
                weighted_mean(column, view).alias(f"{view}_{name}")
                for name, column in avg_metrics.items()
                for view in ("all", "current")
            ),
        )
    )


def _entity_coverage(bronze: DataFrame, entity: Entity) -> DataFrame:
    def build_coverage_struct(field: Field) -> Column:
        raw_values = silver.extract_path_values(field)
        primary_count = F.count(raw_values[0])
        present_count = F.count(F.coalesce(*raw_values))
        parsed_count = (
            present_count
            if field.type == "string"
            else F.count(silver.field_value(field))
        )
        return F.struct(
            F.lit(field.name).alias("field_name"),
            F.count("*").alias("total_rows"),
            primary_count.alias("from_first"),
            (present_count - primary_count).alias("from_fallback"),
            (F.count("*") - present_count).alias("missing"),
            (present_count - parsed_count).alias("unreadable"),
        )

    return (
        bronze.filter(F.col("entity") == entity.name)
        .select("entity", silver.parse_record(entity.fields))
        .groupBy("entity")
        .agg(F.array(*map(build_coverage_struct, entity.fields)).alias("fields"))
        .select("entity", F.inline("fields"))
    )


def _unparseable_values(bronze: DataFrame, entity: Entity) -> DataFrame:
    fields = [field for field in entity.fields if field.type != "string"]

    def extract_unparseable_value(field: Field) -> Column:
        raw_value = F.coalesce(*silver.extract_path_values(field))
        return F.when(silver.field_value(field).isNull(), raw_value).alias(field.name)

    unparseable = (
        bronze.filter(F.col("entity") == entity.name)
        .select("entity", "pulled_at", silver.parse_record(fields))
        .select("entity", "pulled_at", *map(extract_unparseable_value, fields))
    )
    return (
        optimizer_barrier(unparseable)
        .unpivot(["entity", "pulled_at"], None, "field_name", "text")
        .dropna()
    )


def _version_keys(records: DataFrame) -> DataFrame:
    """Extract the record id and update timestamp for all modelled entities in a single scan."""
    (updated_at,) = TICKETS.pick(["updated_at"])
    id_fields = {entity.name: entity.fields[0] for entity in ENTITIES}
    record_id = first_match(
        (F.col("entity") == name, silver.field_value(field))
        for name, field in id_fields.items()
    )
    return optimizer_barrier(
        records.filter(F.col("entity").isin(*id_fields))
        .select("entity", silver.parse_record([*id_fields.values(), updated_at]))
        .select(
            "entity",
            record_id.alias("record_id"),
            silver.field_value(updated_at).alias("updated_at"),
        )
    )
