"""Evaluate the alert rules, log the findings and write a notification to the outbox."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from haulkpi import files
from haulkpi.catalog import DISPATCH, MartSpec
from haulkpi.config import FeedConfig, PaginationConfig, AlertThresholds
from haulkpi.functions.times import as_utc, format_run_timestamp
from haulkpi.jobs.sync import recorded_source
from haulkpi.operators import incidents, schemas
from haulkpi.operators.alerts import all_findings, to_alert_log_rows, digest
from haulkpi.operators.relational import names_to_dataframe
from haulkpi.operators.windows import plan_windows
from haulkpi.scratch import materialize
from haulkpi.sources.paging import follow_cursors
from haulkpi.sources.records import RecordReader
from haulkpi.sources.warehouse import Warehouse


def evaluate_rules(
    marts: Mapping[MartSpec, DataFrame], thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Evaluate all rules once and hold the findings in memory. The rules cap the row count."""
    findings = all_findings(marts, thresholds)
    return findings.sparkSession.createDataFrame(findings.toArrow())


def run_alerts(
    warehouse: Warehouse,
    run_at: datetime,
    thresholds: AlertThresholds = AlertThresholds(),
    marts: Mapping[MartSpec, DataFrame] | None = None,
    label: str | None = None,
) -> DataFrame:
    """Evaluate the rules on the marts (default: the stored ones), then log and return the findings.

    Breaches are not deduplicated across runs, but rerunning with the same ``label`` is
    idempotent. Nothing is written if there are no findings.
    """
    findings = evaluate_rules(marts or warehouse.read_marts(), thresholds)
    if not findings.isEmpty():
        warehouse.table("alert_events").append(
            to_alert_log_rows(findings, run_at).coalesce(1), label
        )
    return findings


def run_utilization_alerts(
    warehouse: Warehouse, run_at: datetime, threshold: float = incidents.LOW_UTILIZATION
) -> DataFrame:
    """Log days before the run date when a yard ran under ``threshold`` times its usual truck count.

    Returns the findings with their metrics. Findings are not deduplicated across runs.
    """
    dispatch = RecordReader(warehouse.spark, warehouse).mart(DISPATCH)
    findings = incidents.low_utilization(dispatch, as_utc(run_at).date(), threshold)
    return _log_findings(warehouse, findings, run_at)


def run_integration_alerts(
    warehouse: Warehouse,
    feeds: Sequence[FeedConfig],
    run_at: datetime,
    window: timedelta = timedelta(days=1),
    paging: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Log and return the failures found in the stored API responses and schema snapshots.

    Each window from a feed's checkpoint to the run time is evaluated independently. Nothing is
    synced, and findings are not deduplicated across runs.
    """
    entities = names_to_dataframe(
        warehouse.spark, "entity", [feed.entity for feed in feeds]
    )
    windows = plan_windows(entities, warehouse.read("sync_state"), run_at, None, window)
    responses = recorded_source(warehouse.read("api_pages"))(windows)
    extraction_failures = incidents.find_extraction_failures(
        windows, follow_cursors(responses, feeds, paging)
    )

    validated = schemas.validate_snapshots(warehouse.read("schema_snapshots"))
    snapshots = materialize(validated.drop("schema", "listed_types"))
    schema_failures = incidents.find_schema_failures(
        snapshots, schemas.find_breaking_changes(snapshots)
    )
    return _log_findings(
        warehouse, extraction_failures.unionByName(schema_failures), run_at
    )


def _log_findings(
    warehouse: Warehouse, findings: DataFrame, run_at: datetime
) -> DataFrame:
    findings = materialize(findings)
    if not findings.isEmpty():
        warehouse.table("alert_events").append(to_alert_log_rows(findings, run_at))
    return findings


def post_digest(
    findings: DataFrame, tenant: str, output_dir: str, run_at: datetime
) -> DataFrame:
    """Write one JSON digest of the findings, if any, to ``outbox/alerts_STAMP``.

    Returns the digest. Delivery is left to the mail or webhook relay that watches the outbox.
    """
    message = digest(findings, tenant, run_at)
    if findings.isEmpty():
        return message
    spark = findings.sparkSession
    outbox = f"{output_dir}/outbox"
    name = files.make_unique_name(
        spark, f"alerts_{format_run_timestamp(run_at)}", outbox
    )
    message.write.json(f"{outbox}/{name}")
    return spark.read.schema(message.schema).json(f"{outbox}/{name}")
