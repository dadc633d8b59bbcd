"""Queries for each sync step: window planning, response validation, pagination and extraction."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from haulkpi.catalog import FETCH_KEYS, WINDOW_KEYS
from haulkpi.config import PaginationConfig
from haulkpi.functions.times import timestamp_literal
from haulkpi.operators import responses
from haulkpi.operators.silver import record_id
from haulkpi.operators.windows import (
    ONE_DAY,
    assign_windows,
    plan_windows,
    upsert_checkpoints,
)
from haulkpi.plans.inputs import SYNC_END, scratch_warehouse
from haulkpi.scratch import materialize
from haulkpi.sources.paging import extract_fetched_records, follow_cursors
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables, read_feeds, read_table
from haulkpi.sources.warehouse import generate_write_label

HISTORY_START = datetime(2024, 1, 1, tzinfo=UTC)


def sync_windows(
    spark: SparkSession,
    tables: Tables,
    end: datetime = SYNC_END,
    start: datetime | None = None,
    width: timedelta = ONE_DAY,
) -> DataFrame:
    """Plan each feed's sync windows from ``start`` if given, otherwise from its checkpoint."""
    feeds = read_table(spark, tables, "entity_feeds")
    return plan_windows(
        feeds, read_table(spark, tables, "sync_state"), end, start, width
    )


def page_validation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Classify each recorded response as valid, retryable or fatal."""
    pages = read_table(spark, tables, "api_pages")
    return responses.validate_pages(pages, read_feeds(spark, tables)).select(
        "request_id", "entity", "status", "retryable", "record_count"
    )


def page_records(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract records from every valid response, including pages not reachable by cursor."""
    feeds = read_feeds(spark, tables)
    pages = responses.validate_pages(read_table(spark, tables, "api_pages"), feeds)
    return responses.extract_page_records(pages, feeds).select(
        "request_id",
        "record_no",
        "entity",
        "record_id",
        "record_json",
        "has_next_page",
        "end_cursor",
    )


def fetch_outcomes(
    spark: SparkSession, tables: Tables, paging: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Return the outcome, page count and record count of each paginated fetch."""
    pages = read_table(spark, tables, "api_pages")
    return follow_cursors(pages, read_feeds(spark, tables), paging).drop("pages")


def paged_source(
    spark: SparkSession, tables: Tables, paging: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Return the API records from every completed paginated fetch, numbered in order."""
    return _read_paginated_records(spark, tables, paging).select(
        *FETCH_KEYS, "record_no", "request_id", "record_id", "record_json"
    )


def bronze_append(
    spark: SparkSession, tables: Tables, run_at: datetime = SYNC_END
) -> DataFrame:
    """Append the records of ``paged_source`` to the raw log, and read the new rows back."""
    bronze = scratch_warehouse(spark, tables).table("bronze_events")
    label = generate_write_label()
    records = _read_paginated_records(spark, tables, PaginationConfig())
    bronze.append(records.withColumn("pulled_at", timestamp_literal(run_at)), label)
    return bronze.read_labelled(label).select("*", record_id())


def window_extract(
    spark: SparkSession,
    tables: Tables,
    start: datetime = HISTORY_START,
    end: datetime = SYNC_END,
    width: timedelta = ONE_DAY,
) -> DataFrame:
    """Reassign raw records to sync windows by their update timestamp."""
    records = RecordReader(spark, tables).raw.select(
        "entity", "record_updated_at", "record_json"
    )
    return assign_windows(records, "record_updated_at", start, end, width).select(
        *WINDOW_KEYS, "record_updated_at", record_id()
    )


def checkpoint_upsert(spark: SparkSession, tables: Tables) -> DataFrame:
    """Upsert checkpoints from the latest windows in the raw log, e.g. after restoring a backup."""
    checkpoints = scratch_warehouse(spark, tables).table("sync_state")
    checkpoints.replace(
        upsert_checkpoints(checkpoints.read(), RecordReader(spark, tables).raw)
    )
    return checkpoints.read()


def _read_paginated_records(
    spark: SparkSession, tables: Tables, paging: PaginationConfig
) -> DataFrame:
    pages = read_table(spark, tables, "api_pages")
    feeds = read_feeds(spark, tables)
    return extract_fetched_records(
        pages, materialize(follow_cursors(pages, feeds, paging)), feeds
    )
