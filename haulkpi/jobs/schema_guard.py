"""Store API schema snapshots and check them for breaking changes to gate a release."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi import files
from haulkpi.config import ConfigError
from haulkpi.functions.times import format_run_timestamp
from haulkpi.operators import schemas
from haulkpi.operators.relational import empty_dataframe
from haulkpi.operators.responses import OK
from haulkpi.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaCheckResult:
    """The removed types and fields, and the snapshots that could not be compared."""

    issues: DataFrame
    uncompared: DataFrame

    @property
    def impact(self) -> DataFrame:
        """The typed columns and marts that depend on the removed fields."""
        return schemas.find_affected_columns(self.issues)

    def write(self, output_dir: str, run_at: datetime) -> str:
        """Write all three DataFrames as JSON under ``schema_checks/STAMP`` and return that path."""
        checks_root = f"{output_dir}/schema_checks"
        run_name = files.make_unique_name(
            self.issues.sparkSession, format_run_timestamp(run_at), checks_root
        )
        run_dir = f"{checks_root}/{run_name}"
        self.issues.write.json(f"{run_dir}/issues")
        self.impact.write.json(f"{run_dir}/impact")
        self.uncompared.write.json(f"{run_dir}/uncompared")
        return run_dir


def save_snapshots(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Store each valid schema under ``schemas`` as a JSON Lines record with its ``snapshot_id``.

    Existing snapshots are left unchanged. Returns the ``status`` of every response and the
    ``listed_types`` of the valid ones.
    """
    validated = materialize(schemas.validate_snapshots(snapshots).drop("types"))
    stored = load_snapshots(snapshots.sparkSession, output_dir)
    new_snapshots = validated.filter(F.col("status") == OK).join(
        stored, "snapshot_id", "left_anti"
    )
    # The schema is already JSON, so embed it without serializing it again.
    json_prefix = F.rtrim(
        F.to_json(F.struct("snapshot_id", "environment", "taken_at")), F.lit("}")
    )
    lines = new_snapshots.select(
        F.concat(json_prefix, F.lit(',"schema":'), "schema", F.lit("}"))
    )
    lines.write.mode("append").text(f"{output_dir}/schemas")
    return validated.select("snapshot_id", "status", "listed_types")


def load_snapshots(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the saved snapshots, with each ``schema`` as a JSON string."""
    snapshots_dir = f"{output_dir}/schemas"
    schema_ddl = (
        "snapshot_id bigint, environment string, taken_at timestamp, schema string"
    )
    if not files.exists(spark, snapshots_dir):
        return empty_dataframe(spark, schema_ddl)
    return spark.read.schema(schema_ddl).json(snapshots_dir)


def with_stored_baseline(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Add the latest stored schema to the snapshots as their common baseline."""
    stored = load_snapshots(snapshots.sparkSession, output_dir)
    (latest_id,) = stored.select(
        F.max_by("snapshot_id", F.struct("taken_at", "snapshot_id"))
    ).first()
    if latest_id is None:
        raise ConfigError(
            f"{output_dir} holds no schema to check against; save a snapshot first"
        )
    body = F.concat(F.lit('{"data":{"__schema":'), "schema", F.lit("}}"))
    baseline = (
        stored.filter(F.col("snapshot_id") == latest_id)
        .withColumn("body", body)
        .drop("schema")
    )
    candidates = snapshots.withColumn("baseline_id", F.lit(latest_id).cast("bigint"))
    return candidates.unionByName(baseline, allowMissingColumns=True)


def check_snapshots(snapshots: DataFrame) -> SchemaCheckResult:
    """Compare every snapshot with its baseline, and warn about any that cannot be compared."""
    summaries = materialize(schemas.summarize_snapshots(snapshots))
    uncompared = schemas.find_incomparable_snapshots(summaries)
    by_reason = uncompared.groupBy("reason").agg(F.count("*"), F.min("snapshot_id"))
    for reason, count, first_id in by_reason.collect():
        log.warning(
            "%d snapshots were not compared (%s), the first being %d",
            count,
            reason,
            first_id,
        )
    return SchemaCheckResult(schemas.find_breaking_changes(summaries), uncompared)
