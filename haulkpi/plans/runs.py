"""Run the model, report and daily jobs on a scratch warehouse and summarize their output."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulkpi.catalog import BILLING, MARTS, MODEL_TABLES, PLANT_OPS, MartSpec
from haulkpi.config import Settings
from haulkpi.entities import HAULER_PAY, INVOICES, TICKETS, Entity
from haulkpi.functions.numbers import or_zero
from haulkpi.functions.times import as_utc, timestamp_literal, format_run_timestamp
from haulkpi.jobs.daily import DailyResult, rebuild_period, run_daily
from haulkpi.jobs.modelling import refresh_models
from haulkpi.jobs.reporting import export_reports, post_report_notification
from haulkpi.operators.dashboards import unpivot_marts
from haulkpi.operators.marts import build_mart
from haulkpi.operators.relational import union_all
from haulkpi.plans import inputs, kpis
from haulkpi.scratch import materialize, create_scratch_dir
from haulkpi.session import run_concurrently
from haulkpi.sources.records import RecordReader
from haulkpi.sources.reports import read_report
from haulkpi.sources.tables import Tables

REBUILD_TIME = datetime(2024, 7, 10, 9, tzinfo=UTC)
SCHEDULE = tuple(datetime(2024, 7, day, tzinfo=UTC) for day in (2, 3, 4))
SCHEDULED_ENTITIES = ("tickets", "invoices")
PUBLISH_TIMES = (datetime(2024, 6, 1, 6, tzinfo=UTC), inputs.REPORT_TIME)


def model_refresh(
    spark: SparkSession, tables: Tables, as_of: date = inputs.AS_OF
) -> DataFrame:
    """Refresh all ten model tables; return their row counts and first-column distinct counts."""
    warehouse = inputs.scratch_warehouse(spark, tables)
    refresh_models(warehouse, as_of)

    def summarize_table(table_name: str) -> DataFrame:
        table = warehouse.table(table_name)
        return table.read().select(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.columns[0]).alias("distinct_count"),
        )

    return union_all(map(summarize_table, MODEL_TABLES))


def report_publish(
    spark: SparkSession, tables: Tables, run_times: Sequence[datetime] = PUBLISH_TIMES
) -> DataFrame:
    """Publish the reports as of each run time and summarize the per-run and shared files.

    ``total`` is the sum of a report's first measure.
    """
    warehouse = inputs.scratch_warehouse(spark)
    output_dir = create_scratch_dir(spark, "output")
    shared_dir = f"{output_dir}/shared"
    entities = (TICKETS, INVOICES, HAULER_PAY)

    def parse_entity(entity: Entity) -> DataFrame:
        return materialize(
            RecordReader(spark, tables).versions(entity).drop("record_json")
        )

    def write_mart(run_at: datetime, mart: MartSpec) -> None:
        was_pulled = F.col("pulled_at") <= timestamp_literal(run_at)
        as_of = as_utc(run_at).date()
        mart_df = build_mart(
            mart, lambda entity, *_: typed_dfs[entity].filter(was_pulled), as_of
        )
        warehouse.table(mart.name).replace(mart_df)

    def summarize_report(location: str, mart: MartSpec, path: str) -> DataFrame:
        return read_report(spark, mart, path).select(
            F.lit(location).alias("place"),
            F.lit(mart.name).alias("report"),
            F.count("*").alias("row_count"),
            F.max(mart.date).alias("last_date"),
            F.sum(mart.measures[0][0]).cast("double").alias("total"),
        )

    typed_dfs = dict(zip(entities, run_concurrently(spark, parse_entity, entities)))
    reports = [("shared", mart, f"{shared_dir}/{mart.name}.csv") for mart in MARTS]
    for run_at in run_times:
        run_concurrently(spark, partial(write_mart, run_at), MARTS)
        report_dirs = export_reports(warehouse, output_dir, run_at, shared_dir)
        post_report_notification(
            spark, report_dirs, Settings.tenant, output_dir, run_at
        )
        reports += [
            (format_run_timestamp(run_at), *report) for report in report_dirs.items()
        ]
    return union_all(summarize_report(*report) for report in reports)


def csv_export(
    spark: SparkSession,
    tables: Tables,
    run_at: datetime = inputs.REPORT_TIME,
    shared_dir: str | None = None,
) -> DataFrame:
    """Export the four marts as CSV, read the reports back and return their metrics unpivoted."""
    warehouse = inputs.scratch_warehouse(spark)
    marts = RecordReader(spark, tables).marts(as_utc(run_at).date())
    run_concurrently(
        spark, lambda mart: warehouse.table(mart.name).replace(marts[mart]), marts
    )
    report_dirs = export_reports(
        warehouse, f"{warehouse.root}/output", run_at, shared_dir
    )
    reports = {
        mart: read_report(spark, mart, path) for mart, path in report_dirs.items()
    }
    return unpivot_marts(reports).withColumnsRenamed(
        {"mart": "report", "kpi_date": "report_date"}
    )


def daily_full_run(
    spark: SparkSession, tables: Tables, run_at: datetime = inputs.SYNC_END
) -> DataFrame:
    """Run the daily job once, rebuilding all models; return row counts per stage and item."""
    settings, source = inputs.create_scratch_tenant(spark, tables)
    return run_daily(spark, settings, source, run_at=run_at, rebuild=True).summary()


def period_rebuild(
    spark: SparkSession,
    tables: Tables,
    start: datetime = inputs.BACKFILL_START,
    end: datetime = inputs.BACKFILL_END,
    run_at: datetime = REBUILD_TIME,
) -> DataFrame:
    """Backfill a period and rebuild; return the plant mart with pre-backfill ticket counts."""
    settings, source = inputs.create_scratch_tenant(spark, tables)
    result = rebuild_period(
        spark, settings, source, start=start, end=end, run_at=run_at
    )
    before_df = kpis.gold_plant_ops_daily(spark, result.before).select(
        *PLANT_OPS.keys, F.col("tickets_count").alias("tickets_before")
    )
    return (
        result.warehouse.read(PLANT_OPS.name)
        .join(before_df, PLANT_OPS.keys, "left")
        .select(
            *PLANT_OPS.keys,
            or_zero("tickets_before").alias("tickets_before"),
            "tickets_count",
            "avg_time_in_yard_minutes",
            "total_lane_hours",
        )
    )


def scheduled_runs(
    spark: SparkSession,
    tables: Tables,
    schedule: Sequence[datetime] = SCHEDULE,
    entities: Sequence[str] = SCHEDULED_ENTITIES,
) -> DataFrame:
    """Run the daily job at each scheduled time on one warehouse; return a summary row per run.

    Only the first run models and counts the full bronze table. Later runs are incremental.
    """
    settings, source = inputs.create_scratch_tenant(spark, tables)
    summaries, last_label = [], None
    for run_no, run_at in enumerate(schedule):
        result = run_daily(spark, settings, source, run_at=run_at, entities=entities)
        bronze = result.warehouse.table("bronze_events")
        new_df = bronze.read_since(last_label) if last_label else bronze.read()
        summaries.append(
            _summarize_run(result, run_at, new_df).withColumn("run_no", F.lit(run_no))
        )
        last_label = bronze.last_label()
    running_total = F.sum("bronze_rows").over(Window.orderBy("run_no"))
    return union_all(summaries).withColumn("bronze_rows", running_total).drop("run_no")


def _summarize_run(
    result: DailyResult, run_at: datetime, bronze_df: DataFrame
) -> DataFrame:
    """Summarize the warehouse after a run in one row; ``bronze_rows`` counts ``bronze_df``."""
    warehouse = result.warehouse
    dfs_to_count = {
        "bronze_rows": bronze_df,
        "plant_rows": warehouse.read(PLANT_OPS.name),
        "alert_log_rows": warehouse.read("alert_events"),
    }
    indicator_dfs = [
        df.select(F.lit(1).alias(name)) for name, df in dfs_to_count.items()
    ]
    return union_all([*indicator_dfs, warehouse.read(BILLING.name)]).select(
        timestamp_literal(run_at).alias("run_end"),
        F.lit(sum(result.sync.rows_landed.values()))
        .cast("bigint")
        .alias("rows_landed"),
        F.count("bronze_rows").alias("bronze_rows"),
        F.count("plant_rows").alias("plant_rows"),
        F.max("total_open_ar").alias("total_open_ar"),
        F.max("ar_90_plus").alias("ar_90_plus"),
        F.count("alert_log_rows").alias("alert_log_rows"),
    )
