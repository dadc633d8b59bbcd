"""End-to-end syncs into a scratch warehouse, using recorded responses in place of the API."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.catalog import WINDOW_KEYS
from haulkpi.functions.times import timestamp_literal
from haulkpi.jobs.sync import ingest_windows, run_sync
from haulkpi.operators.relational import names_to_dataframe
from haulkpi.plans.inputs import (
    BACKFILL_END,
    BACKFILL_START,
    SYNC_END,
    create_scratch_tenant,
)
from haulkpi.sources.tables import Tables
from haulkpi.sources.warehouse import Warehouse

BACKFILL_ENTITIES = ("tickets", "dispatch_events", "hauler_pay")


def incremental_sync(
    spark: SparkSession, tables: Tables, end: datetime = SYNC_END
) -> DataFrame:
    """Sync each feed from its checkpoint; return its window counts, row counts and sync state."""
    settings, source = create_scratch_tenant(spark, tables)
    result = run_sync(spark, settings, source, end=end)
    warehouse = Warehouse.open(spark, settings)
    progress_df = result.windows.groupBy("entity").agg(
        F.count("*").alias("windows_planned"),
        F.count_if("landed").alias("windows_landed"),
        F.sum("rows_landed").alias("rows_landed"),
    )
    return (
        names_to_dataframe(spark, "entity", result.rows_landed)
        .join(progress_df, "entity", "left")
        .join(
            _count_bronze_rows(warehouse, ["entity"], "bronze_rows"), "entity", "left"
        )
        .fillna(0)
        .join(warehouse.read("sync_state"), "entity", "left")
    )


def sync_manifest(
    spark: SparkSession, tables: Tables, end: datetime = SYNC_END
) -> DataFrame:
    """Sync each feed from its checkpoint; return the manifest as one row per entity."""
    result = run_sync(spark, *create_scratch_tenant(spark, tables), end=end)
    counts = F.from_json("value", "map<string, bigint>")
    manifest_df = spark.read.text(result.manifest, wholetext=True)
    return manifest_df.select(F.explode(counts).alias("entity", "rows_landed"))


def backfill_sync(
    spark: SparkSession,
    tables: Tables,
    entities: Sequence[str] = BACKFILL_ENTITIES,
    start: datetime = BACKFILL_START,
    end: datetime = BACKFILL_END,
) -> DataFrame:
    """Backfill a past period; return each window's bronze row count before and after."""
    settings, source = create_scratch_tenant(spark, tables)
    warehouse = Warehouse.open(spark, settings)
    in_period = F.col("window_start").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    before_df = _count_bronze_rows(warehouse, WINDOW_KEYS, "rows_before").filter(
        in_period
    )
    result = run_sync(spark, settings, source, entities=entities, start=start, end=end)
    return (
        result.windows.join(before_df, WINDOW_KEYS, "left")
        .join(
            _count_bronze_rows(warehouse, WINDOW_KEYS, "rows_after").filter(in_period),
            WINDOW_KEYS,
            "left",
        )
        .fillna(0)
        .join(warehouse.read("sync_state"), "entity", "left")
        .select(
            *WINDOW_KEYS,
            "landed",
            "rows_before",
            "rows_landed",
            "rows_after",
            "last_synced_at"
        )
    )


def sync_restart(
    spark: SparkSession, tables: Tables, end: datetime = SYNC_END
) -> DataFrame:
    """Simulate a sync failing after writing rows but before checkpointing, then rerun it twice.

    Returns bronze row counts per window, which match those of a single uninterrupted sync.
    """
    settings, source = create_scratch_tenant(spark, tables)
    warehouse = Warehouse.open(spark, settings)
    ingest_windows(
        warehouse, settings, source, settings.feeds, end, start=None, run_at=end
    )
    run_sync(spark, settings, source, end=end)
    run_sync(spark, settings, source, end=end)
    checkpoints = warehouse.read("sync_state")
    return _count_bronze_rows(warehouse, WINDOW_KEYS, "row_count").join(
        checkpoints, "entity", "left"
    )


def _count_bronze_rows(
    warehouse: Warehouse, keys: list[str], count_column: str
) -> DataFrame:
    return (
        warehouse.read("bronze_events")
        .groupBy(keys)
        .agg(F.count("*").alias(count_column))
    )
