"""The end-to-end daily job: sync, typed tables, marts, reports and alerts, in that order."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.catalog import MODEL_TABLES, MartSpec
from haulkpi.config import ConfigError, Settings
from haulkpi.entities import ENTITIES
from haulkpi.functions.times import as_utc
from haulkpi.jobs.alerting import post_digest, run_alerts
from haulkpi.jobs.modelling import run_models
from haulkpi.jobs.reporting import export_reports, post_report_notification
from haulkpi.jobs.sync import Source, SyncResult, run_sync
from haulkpi.operators.alerts import RULES
from haulkpi.operators.relational import names_to_dataframe, union_all
from haulkpi.sources.reports import read_report
from haulkpi.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyResult:
    """The outputs of one daily run. ``before`` is a pre-sync view of the raw log and models."""

    warehouse: Warehouse
    sync: SyncResult
    reports: dict[MartSpec, str]
    findings: DataFrame
    before: Warehouse

    def summary(self) -> DataFrame:
        """Return the stored row count per ``stage`` and ``item``, including zero counts."""
        spark = self.warehouse.spark
        items_by_stage = {
            "sync": self.sync.rows_landed,
            "model": MODEL_TABLES,
            "report": [mart.name for mart in self.reports],
            "alerts": [rule.name for rule in RULES],
        }
        counts = [
            *(
                _build_summary_counts(
                    stage,
                    F.col("item"),
                    names_to_dataframe(spark, "item", names),
                    per_row=0,
                )
                for stage, names in items_by_stage.items()
            ),
            _build_summary_counts(
                "sync", F.col("entity"), self.sync.windows, per_row=F.col("rows_landed")
            ),
            *(
                _build_summary_counts("model", name, self.warehouse.read(name))
                for name in MODEL_TABLES
            ),
            *(
                _build_summary_counts(
                    "report", mart.name, read_report(spark, mart, report_dir)
                )
                for mart, report_dir in self.reports.items()
            ),
            _build_summary_counts("alerts", F.col("name"), self.findings),
        ]
        return (
            union_all(counts)
            .groupBy("stage", "item")
            .agg(F.sum("rows").alias("row_count"))
        )


def run_daily(
    spark: SparkSession,
    settings: Settings,
    source: Source,
    *,
    run_at: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    entities: Iterable[str] | None = None,
    rebuild: bool = False,
) -> DailyResult:
    """Sync up to ``end`` (default: the run time), then model, report and alert as of the run.

    A failed window stops only its entity's sync; downstream stages still run. Models are updated
    incrementally unless ``rebuild`` requests a full refresh from the raw log.
    """
    warehouse = Warehouse.open(spark, settings)
    pre_sync_label = warehouse.table("bronze_events").last_label()
    sync_result = run_sync(
        spark,
        settings,
        source,
        end=end or run_at,
        start=start,
        entities=entities,
        run_at=run_at,
    )
    pre_backfill_label = pre_sync_label if start else None
    run_models(
        warehouse,
        as_utc(run_at).date(),
        rebuild,
        settings.keep_current,
        pre_backfill_label,
    )
    reports = export_reports(
        warehouse, settings.output_dir, run_at, settings.shared_dir
    )
    post_report_notification(
        spark, reports, settings.tenant, settings.output_dir, run_at
    )
    findings = run_alerts(warehouse, run_at, settings.thresholds)
    post_digest(findings, settings.tenant, settings.output_dir, run_at)
    return DailyResult(
        warehouse, sync_result, reports, findings, warehouse.until(pre_sync_label)
    )


def rebuild_period(
    spark: SparkSession,
    settings: Settings,
    source: Source,
    *,
    start: datetime,
    end: datetime,
    run_at: datetime,
) -> DailyResult:
    """Recover a corrupted period: backfill the modelled entities, then run a full refresh."""
    if as_utc(start) >= as_utc(end):
        raise ConfigError(f"the period must start before it ends, not at {start}")
    names = [entity.name for entity in ENTITIES]
    return run_daily(
        spark,
        settings,
        source,
        run_at=run_at,
        start=start,
        end=end,
        entities=names,
        rebuild=True,
    )


def _build_summary_counts(
    stage: str, item: Column | str, df: DataFrame, per_row: Column | int = 1
) -> DataFrame:
    """Map each row to its stage, item and contribution to the summary count."""
    return df.select(F.lit(stage), F.lit(item), F.lit(per_row)).toDF(
        "stage", "item", "rows"
    )
