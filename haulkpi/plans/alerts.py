"""Threshold alert queries: rule evaluation, digests and the alert log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from haulkpi.config import Settings, AlertThresholds
from haulkpi.functions.times import as_utc, timestamp_literal
from haulkpi.jobs.alerting import (
    evaluate_rules,
    post_digest,
    run_alerts,
    run_integration_alerts,
    run_utilization_alerts,
)
from haulkpi.operators import alerts
from haulkpi.operators.incidents import LOW_UTILIZATION
from haulkpi.plans import kpis
from haulkpi.plans.inputs import AS_OF, REPORT_TIME, SYNC_END, scratch_warehouse
from haulkpi.scratch import create_scratch_dir
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables, read_feeds, read_table


def alert_yard_congestion(
    spark: SparkSession, tables: Tables, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return the latest days on which average time in a yard exceeded the threshold."""
    return alerts.find_breaches(
        RecordReader(spark, tables).yard_means(), alerts.YARD_CONGESTION, thresholds
    )


def alert_load_variance(
    spark: SparkSession, tables: Tables, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return the latest days on which a yard's load weight variance exceeded the threshold."""
    return alerts.find_breaches(
        RecordReader(spark, tables).yard_means(), alerts.LOAD_VARIANCE, thresholds
    )


def alert_late_deliveries(
    spark: SparkSession, tables: Tables, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return the latest days on which a yard's average delivery time exceeded the threshold."""
    dispatch = kpis.gold_dispatch_daily(spark, tables)
    return alerts.find_breaches(dispatch, alerts.LATE_DELIVERIES, thresholds)


def alert_ar_aging_risk(
    spark: SparkSession,
    tables: Tables,
    as_of: date = AS_OF,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return a finding if the balance more than 90 days overdue exceeds the threshold."""
    billing = kpis.gold_billing_ar_daily(spark, tables, as_of)
    return alerts.find_breaches(billing, alerts.AR_AGING_RISK, thresholds)


def alerts_all(
    spark: SparkSession,
    tables: Tables,
    as_of: date = AS_OF,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return the findings of all four rules without logging them."""
    return alerts.all_findings(
        RecordReader(spark, tables).alert_figures(as_of), thresholds
    )


def alert_run(
    spark: SparkSession,
    tables: Tables,
    run_at: datetime = REPORT_TIME,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Append the findings of all four rules to the alert log and return the full log."""
    warehouse = scratch_warehouse(spark, tables)
    marts = RecordReader(spark, tables).alert_figures(as_utc(run_at).date())
    run_alerts(warehouse, run_at, thresholds, marts)
    return warehouse.read("alert_events")


def utilization_alert_run(
    spark: SparkSession,
    tables: Tables,
    run_at: datetime = REPORT_TIME,
    min_utilization: float = LOW_UTILIZATION,
) -> DataFrame:
    """Log days when a yard's truck count was far below baseline and return them with metrics."""
    findings = run_utilization_alerts(
        scratch_warehouse(spark, tables), run_at, min_utilization
    )
    logged_alerts = findings.withColumnRenamed("name", "alert_name")
    return logged_alerts.withColumn("triggered_at", timestamp_literal(run_at))


def integration_alert_run(
    spark: SparkSession, tables: Tables, run_at: datetime = SYNC_END
) -> DataFrame:
    """Log extraction and schema check failures and return the full alert log."""
    warehouse = scratch_warehouse(spark, tables)
    run_integration_alerts(warehouse, read_feeds(spark, tables), run_at)
    return warehouse.read("alert_events")


def alert_digest(
    spark: SparkSession,
    tables: Tables,
    run_at: datetime = REPORT_TIME,
    tenant: str = Settings.tenant,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Write all findings to an outbox as a single digest message and read it back."""
    marts = RecordReader(spark, tables).alert_figures(as_utc(run_at).date())
    findings = evaluate_rules(marts, thresholds)
    return post_digest(findings, tenant, create_scratch_dir(spark, "output"), run_at)


def alert_log_review(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate the breaches in the alert log, adding an occurrence count and owner to each."""
    return alerts.deduplicate_breaches(read_table(spark, tables, "alert_events"))
