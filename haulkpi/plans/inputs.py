"""Default dates and scratch warehouse helpers shared by the queries."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from haulkpi.config import Settings
from haulkpi.jobs.sync import Source, recorded_source
from haulkpi.scratch import create_scratch_dir
from haulkpi.sources.tables import Tables, read_feeds, read_table
from haulkpi.sources.warehouse import Warehouse

# Queries never read the system clock. These defaults assume a raw log ending in June 2024 and an
# API with ten more days of data; pass other dates as query arguments to override them.
FIRST_DAY = date(2024, 1, 1)
AS_OF = date(2024, 6, 30)
REPORT_TIME = datetime(2024, 6, 30, 6, tzinfo=UTC)
SYNC_END = datetime(2024, 7, 10, 6, tzinfo=UTC)
BACKFILL_START = datetime(2024, 3, 4, tzinfo=UTC)
BACKFILL_END = datetime(2024, 3, 11, tzinfo=UTC)


def scratch_warehouse(spark: SparkSession, tables: Tables | None = None) -> Warehouse:
    """Create a warehouse in scratch storage, seeded from ``tables`` if given, otherwise empty."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"), tables)


def create_scratch_tenant(
    spark: SparkSession, tables: Tables
) -> tuple[Settings, Source]:
    """Return settings for a scratch warehouse seeded from ``tables``, and an API replay source."""
    root = create_scratch_dir(spark, "tenant")
    settings = Settings(
        warehouse_dir=f"{root}/warehouse",
        output_dir=f"{root}/output",
        base_dir=tables,
        feeds=read_feeds(spark, tables),
    )
    return settings, recorded_source(read_table(spark, tables, "api_pages"))
