"""Drift detection for the API schema and record payload keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.jobs.schema_guard import check_snapshots, save_snapshots
from haulkpi.operators import schemas
from haulkpi.scratch import create_scratch_dir
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables, read_table


def schema_snapshot_save(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Save valid schemas as JSON (to scratch storage by default); return all validation results."""
    snapshot_dir = output_dir or create_scratch_dir(spark, "output")
    return save_snapshots(_read_snapshots(spark, tables), snapshot_dir)


def schema_catalog(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the types and fields of every valid snapshot."""
    return schemas.build_schema_catalog(
        schemas.summarize_snapshots(_read_snapshots(spark, tables))
    )


def schema_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the types and fields removed from each snapshot relative to its baseline."""
    return check_snapshots(_read_snapshots(spark, tables)).issues


def schema_removed_types(spark: SparkSession, tables: Tables) -> DataFrame:
    """Filter ``schema_check`` to removed types."""
    issues = schema_check(spark, tables).drop("issue_no")
    return issues.filter(F.isnull("field_name")).drop("field_name")


def schema_removed_fields(spark: SparkSession, tables: Tables) -> DataFrame:
    """Filter ``schema_check`` to removed fields, including the fields of removed types."""
    return (
        schema_check(spark, tables).drop("issue_no").filter(F.isnotnull("field_name"))
    )


def schema_impact(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the typed columns and marts downstream of each removed field, to fix before release."""
    return schemas.find_affected_columns(schema_check(spark, tables))


def payload_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find feeds and payload keys that disappear from the raw log from one month to the next."""
    return schemas.payload_drift(RecordReader(spark, tables).raw)


def _read_snapshots(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "schema_snapshots")
