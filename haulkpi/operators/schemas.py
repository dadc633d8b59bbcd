"""Schema drift detection: types and fields removed from the API schema or the raw records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.entities import ENTITIES, Entity
from haulkpi.functions import documents as doc
from haulkpi.functions.numbers import or_zero
from haulkpi.functions.times import utc_month
from haulkpi.operators.marts import MART_INPUTS
from haulkpi.operators.relational import optimizer_barrier, join_dimension
from haulkpi.operators.responses import OK, parse_envelope

_SCHEMA_PATH = "data.__schema"
_TYPES_PATH = f"{_SCHEMA_PATH}.types"

# DDL template for the type and field names in a type list. {0} is the names' Spark type.
_TYPE_LIST_DDL = "array<struct<name: {0}, fields: array<struct<name: {0}>>>>"


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Validate introspection responses, replacing ``body`` with a ``status``.

    Valid snapshots also get ``schema`` as JSON, the ``listed_types`` count, and ``types``: the
    named entries that have a field list. Each entry holds its ``position`` in the unfiltered list
    and its distinct field names.
    """
    schema_error = F.when(~doc.has_object("document", _SCHEMA_PATH), "no_schema")
    schema_columns = {
        "schema": doc.member(
            doc.parse_string_fields("body", [_SCHEMA_PATH]), _SCHEMA_PATH
        ),
        "listed_types": or_zero(doc.array_length_at("document", _TYPES_PATH)),
        "types": _named_types(),
    }
    status = F.coalesce("fault", schema_error, F.lit(OK))
    is_ok = F.col("status") == OK
    return (
        optimizer_barrier(
            parse_envelope(snapshots).withColumn("status", status), "status"
        )
        .withColumns(
            {name: F.when(is_ok, value) for name, value in schema_columns.items()}
        )
        .drop("body", "document", "fault")
    )


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Run ``validate_snapshots`` and select only the columns needed for schema comparison."""
    validated = validate_snapshots(snapshots)
    return optimizer_barrier(
        validated.select("snapshot_id", "baseline_id", "status", "types")
    )


def build_schema_catalog(summaries: DataFrame) -> DataFrame:
    """Return one row per snapshot, type and field. A type with no fields gets one null-field row.

    A duplicated type takes its position from its first entry and its fields from its last.
    """
    return (
        summaries.select("snapshot_id", F.inline("types"))
        .groupBy("snapshot_id", "type_name")
        .agg(
            F.max_by("fields", "position").alias("fields"),
            F.min("position").alias("first"),
        )
        .select(
            "snapshot_id",
            "type_name",
            F.explode_outer("fields").alias("field_name"),
            F.col("first").alias("type_position"),
        )
    )


def find_breaking_changes(summaries: DataFrame) -> DataFrame:
    """Return the baseline types and fields that are missing from each snapshot.

    ``issue_no`` orders removed types first, by name, then fields in the baseline's type order.
    Each snapshot joins to its baseline as a single row, so cost stays proportional to the number of
    snapshots even when many share a baseline.
    """
    valid_snapshots = summaries.filter(F.col("status") == OK)
    baselines = valid_snapshots.select(
        F.col("snapshot_id").alias("baseline_id"),
        F.col("types").alias("baseline_types"),
    )
    old_position, new_position = (
        F.when(F.col("side") == side, F.col("position")) for side in (0, 1)
    )
    compared = (
        join_dimension(valid_snapshots, baselines, "baseline_id", "inner")
        .select(
            "*",
            F.posexplode(F.array("baseline_types", "types")).alias("side", "entries"),
        )
        .select("snapshot_id", "baseline_id", "side", F.inline("entries"))
        .groupBy("snapshot_id", "baseline_id", "type_name")
        .agg(
            F.min(old_position).alias("position"),
            F.max_by("fields", old_position).alias("old_fields"),
            F.max_by("fields", new_position).alias("new_fields"),
        )
        .filter(F.isnotnull("position"))
    )
    # A null field name represents the type itself.
    removed_fields = F.coalesce(
        F.array_except("old_fields", "new_fields"),
        F.concat(F.array(F.lit(None)), "old_fields"),
    )
    issue_window = Window.partitionBy("snapshot_id").orderBy(
        F.when(F.isnull("field_name"), 0).otherwise(F.col("position")),
        "type_name",
        "field_name",
    )
    return compared.withColumn("field_name", F.explode(removed_fields)).select(
        "snapshot_id",
        "baseline_id",
        F.row_number().over(issue_window).cast("bigint").alias("issue_no"),
        "type_name",
        "field_name",
        _format_issue("type_name"),
    )


def find_affected_columns(issues: DataFrame) -> DataFrame:
    """Map removed API fields to the typed columns and downstream ``marts`` that depend on them.

    ``is_fallback`` is true if the column reads the field only when its primary field is missing.
    """
    lineage_rows = [
        {
            "type_name": entity.api_type,
            "field_name": path.partition(".")[0],
            "table_name": entity.table,
            "column_name": field.name,
            "is_fallback": path != field.paths[0],
            "marts": ", ".join(_dependent_marts(entity, field.name)),
        }
        for entity in ENTITIES
        for field in entity.fields
        for path in field.paths
    ]
    lineage = issues.sparkSession.createDataFrame(pa.Table.from_pylist(lineage_rows))
    return issues.join(F.broadcast(lineage), ["type_name", "field_name"]).select(
        "snapshot_id", "baseline_id", *lineage.columns
    )


def find_incomparable_snapshots(summaries: DataFrame) -> DataFrame:
    """Return snapshots that cannot be compared to their declared baseline, with the ``reason``."""
    baselines = summaries.select(
        F.col("snapshot_id").alias("baseline_id"),
        F.col("status").alias("baseline_status"),
    )
    reason = (
        F.when(F.isnull("baseline_status"), "baseline_missing")
        .when(F.col("baseline_status") != OK, "baseline_unreadable")
        .when(F.col("status") != OK, "snapshot_unreadable")
    )
    return (
        join_dimension(
            summaries.filter(F.isnotnull("baseline_id")), baselines, "baseline_id"
        )
        .select("snapshot_id", "baseline_id", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def payload_drift(bronze: DataFrame) -> DataFrame:
    """Find entities and top-level keys present in one month of the raw log but not the next.

    Months with no rows are skipped. Records are deduplicated to their distinct key lists within
    each task, which keeps the shuffle small.
    """
    month = utc_month("pulled_at").alias("baseline_month")
    months = F.sort_array(F.collect_set("baseline_month")).alias("months")
    month_pairs = (
        bronze.select(month)
        .agg(months)
        .select("months", F.posexplode("months").alias("index", "baseline_month"))
        .select(
            "baseline_month", F.get("months", F.col("index") + 1).alias("pull_month")
        )
        .dropna()
    )
    # A null field name represents the entity itself.
    field_names = F.concat(F.array(F.lit(None)), F.coalesce("keys", F.array()))
    observed_fields = (
        bronze.select(month, "entity", F.json_object_keys("record_json").alias("keys"))
        .distinct()
        .select("baseline_month", "entity", F.explode(field_names).alias("field_name"))
        .groupBy("entity", "field_name")
        .agg(months)
        .withColumn("baseline_month", F.explode("months"))
    )
    return (
        join_dimension(observed_fields, month_pairs, "baseline_month", "inner")
        .filter(~F.array_contains("months", F.col("pull_month")))
        .select(
            "pull_month",
            "baseline_month",
            "entity",
            "field_name",
            _format_issue("entity"),
        )
    )


def _dependent_marts(entity: Entity, column: str) -> list[str]:
    return [
        mart.name
        for mart, inputs in MART_INPUTS.items()
        if column in inputs.get(entity, ())
    ]


def _named_types() -> Column:
    def summarize_type(entry: Column, index: Column) -> Column:
        field_names = F.array_except(
            entry["fields"]["name"], F.array(F.lit(""), F.lit(None))
        )
        return F.struct(
            entry["name"].alias("type_name"),
            (index + 1).cast("bigint").alias("position"),
            field_names.alias("fields"),
        )

    # Only JSON strings can be cast to binary, so non-string names become null.
    type_entries = doc.value_at(
        "document", _TYPES_PATH, _TYPE_LIST_DDL.format("binary")
    ).cast(_TYPE_LIST_DDL.format("string"))
    return F.filter(
        F.transform(type_entries, summarize_type),
        lambda entry: (entry["type_name"] != "") & entry["fields"].isNotNull(),
    )


def _format_issue(type_column: str) -> Column:
    type_issue = F.concat(F.lit("Type removed: "), type_column)
    field_issue = F.concat(
        F.lit("Field removed: "), type_column, F.lit("."), "field_name"
    )
    return F.coalesce(field_issue, type_issue).alias("issue")
