"""Replay historical data through the streaming jobs, with a stop and restart partway through.

Multi-file tables are streamed in place. A micro-batch cannot read less than one file, so other
tables are first split by time and rewritten as separate batches.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.entities import DISPATCH_EVENTS, ENTITIES, INVOICES, TICKETS, Entity
from haulkpi.operators.dashboards import unpivot_marts
from haulkpi.operators.silver import record_id
from haulkpi.operators.windows import split_by_time
from haulkpi.plans.inputs import REPORT_TIME, scratch_warehouse
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import (
    Tables,
    find_multi_file_folder,
    read_feeds,
    read_table,
)
from haulkpi.sources.warehouse import Warehouse
from haulkpi.streaming.deliveries import read_deliveries, start_delivery_tracking
from haulkpi.streaming.ingest import start_ingest
from haulkpi.streaming.kpis import start_kpi_refresh
from haulkpi.streaming.open_balances import open_balances, start_open_balances
from haulkpi.streaming.replay import StartJob, replay, replay_in_place
from haulkpi.streaming.shifts import read_shifts, start_shift_tracking
from haulkpi.streaming.yard_hours import read_yard_hours, start_yard_hours

# Timestamps at which the bronze events and API responses are split into replay batches.
RAW_LOG_CUTOFFS = (datetime(2024, 4, 1, tzinfo=UTC),)
RESPONSE_CUTOFFS = (datetime(2024, 7, 3, tzinfo=UTC),)


def stream_bronze_ingest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Replay the API responses through the ingest stream and return the bronze events."""
    warehouse = scratch_warehouse(spark)
    table_name = "api_pages"
    start_job = partial(start_ingest, feeds=read_feeds(spark, tables))
    if source_dir := find_multi_file_folder(spark, tables, table_name):
        replay_in_place(table_name, source_dir, warehouse, start_job)
    else:
        batches = split_by_time(
            read_table(spark, tables, table_name), "fetched_at", RESPONSE_CUTOFFS
        )
        replay(table_name, batches, warehouse, start_job)
    return warehouse.read("bronze_events").select("*", record_id())


def stream_kpi_refresh(
    spark: SparkSession, tables: Tables, run_at: datetime = REPORT_TIME
) -> DataFrame:
    """Run the KPI refresh stream and return the unpivoted metrics of the four marts."""
    start_job = partial(start_kpi_refresh, clock=lambda: run_at)
    return unpivot_marts(
        _replay_raw_log(spark, tables, start_job, *ENTITIES).read_marts()
    )


def stream_open_ar(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the open balances stream and return each customer's open invoices and balance."""
    return open_balances(
        _replay_raw_log(spark, tables, start_open_balances, INVOICES)
    ).read()


def stream_yard_hourly(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the hourly yard stream and return check-ins and congestion per yard and hour."""
    return read_yard_hours(_replay_raw_log(spark, tables, start_yard_hours, TICKETS))


def stream_delivery_sla(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the delivery tracking stream and return each delivery's SLA status."""
    warehouse = _replay_raw_log(spark, tables, start_delivery_tracking, DISPATCH_EVENTS)
    return read_deliveries(warehouse)


def stream_truck_shifts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the shift tracking stream and return each truck's working shifts."""
    return read_shifts(
        _replay_raw_log(spark, tables, start_shift_tracking, DISPATCH_EVENTS)
    )


def _replay_raw_log(
    spark: SparkSession, tables: Tables, start_job: StartJob, *entities: Entity
) -> Warehouse:
    """Replay the entities' bronze events through a streaming job into a new, empty warehouse."""
    warehouse = scratch_warehouse(spark)
    table_name = "bronze_events"
    if source_dir := find_multi_file_folder(spark, tables, table_name):
        replay_in_place(table_name, source_dir, warehouse, start_job)
    else:
        df = RecordReader(spark, tables).raw.filter(
            F.col("entity").isin([e.name for e in entities])
        )
        replay(
            table_name,
            split_by_time(df, "pulled_at", RAW_LOG_CUTOFFS),
            warehouse,
            start_job,
        )
    return warehouse
