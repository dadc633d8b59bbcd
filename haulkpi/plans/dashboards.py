"""Queries for the plant, dispatch, billing and hauler dashboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulkpi.catalog import BILLING, DISPATCH, HAULERS, PLANT_OPS
from haulkpi.operators import dashboards
from haulkpi.plans import kpis
from haulkpi.plans.inputs import AS_OF
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables


def dashboard_headlines(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return the nine headline KPIs across the three panels, with their display text."""
    return dashboards.build_headlines(
        RecordReader(spark, tables).headline_rows(as_of, dashboards.PANELS)
    )


def latest_plant_kpis(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the plant panel's headline KPIs as a single row."""
    rows_by_mart = RecordReader(spark, tables).headline_rows(None, [PLANT_OPS])
    return dashboards.latest_kpis(rows_by_mart[PLANT_OPS], PLANT_OPS)


def latest_dispatch_kpis(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the dispatch panel's headline KPIs as a single row."""
    rows_by_mart = RecordReader(spark, tables).headline_rows(None, [DISPATCH])
    return dashboards.latest_kpis(rows_by_mart[DISPATCH], DISPATCH)


def latest_ar_kpis(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return the billing panel's headline KPIs as a single row."""
    return dashboards.latest_kpis(
        kpis.gold_billing_ar_daily(spark, tables, as_of), BILLING
    )


def yard_time_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each yard's daily average time in yard, newest first."""
    yard_means = RecordReader(spark, tables).yard_means()
    return dashboards.build_chart_series(
        yard_means, PLANT_OPS, "avg_time_in_yard_minutes"
    )


def on_time_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each yard's daily on-time delivery rate, newest first."""
    dispatch = kpis.gold_dispatch_daily(spark, tables)
    return dashboards.build_chart_series(dispatch, DISPATCH, "on_time_delivery_rate")


def hauler_overview(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each hauler's daily workload and pay variance, newest first."""
    haulers = kpis.gold_hauler_productivity_daily(spark, tables)
    measures = ("loads_completed", "active_delivery_minutes", "pay_variance_pct")
    return dashboards.build_chart_series(haulers, HAULERS, *measures)


def ar_buckets_long(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Unpivot the five aging buckets into rows."""
    return dashboards.unpivot_aging_buckets(
        kpis.gold_billing_ar_daily(spark, tables, as_of)
    )


def kpi_scorecard(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Compare every mart row against the KPI targets."""
    return dashboards.build_scorecard(RecordReader(spark, tables).marts(as_of))
