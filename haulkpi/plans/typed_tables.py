"""Queries for the six typed silver tables and the upserted table of current tickets."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from haulkpi.entities import (
    CUSTOMERS,
    DISPATCH_EVENTS,
    HAULER_PAY,
    INVOICES,
    ORDERS,
    TICKETS,
)
from haulkpi.jobs.upsert import merge_batch
from haulkpi.operators.windows import split_by_time
from haulkpi.plans.inputs import scratch_warehouse
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables

BATCH_CUTOFFS = (datetime(2024, 4, 1, tzinfo=UTC), datetime(2024, 6, 1, tzinfo=UTC))


def silver_tickets(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return all ingested scale ticket versions: ids, weights and five lifecycle timestamps."""
    return RecordReader(spark, tables).typed(TICKETS)


def silver_orders(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return all ingested order versions: job, phase, customer, status and scheduled date."""
    return RecordReader(spark, tables).typed(ORDERS)


def silver_dispatch_events(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return all ingested versions of dispatch milestones and GPS positions."""
    return RecordReader(spark, tables).typed(DISPATCH_EVENTS)


def silver_customers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return all ingested customer versions, with defaults for segment and region."""
    return RecordReader(spark, tables).typed(CUSTOMERS)


def silver_invoices(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return all ingested invoice versions: dates, amount and open balance."""
    return RecordReader(spark, tables).typed(INVOICES)


def silver_hauler_pay(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return all ingested pay item versions: expected and paid amounts."""
    return RecordReader(spark, tables).typed(HAULER_PAY)


def tickets_upsert(
    spark: SparkSession, tables: Tables, cutoffs: Sequence[datetime] = BATCH_CUTOFFS
) -> DataFrame:
    """Upsert bronze events into the current tickets table, in batches split by ``pulled_at``."""
    warehouse = scratch_warehouse(spark)
    for batch_id, batch_df in enumerate(
        split_by_time(RecordReader(spark, tables).raw, "pulled_at", cutoffs)
    ):
        merge_batch(warehouse, TICKETS, batch_df, f"batch-{batch_id}")
    return warehouse.read(TICKETS.current_table).select(*TICKETS.columns)
