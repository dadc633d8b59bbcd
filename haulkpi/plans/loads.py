"""Queries that enrich and reconcile loads with units, orders, jobs, dispatch events and pay."""

from pyspark.sql import DataFrame, SparkSession

from haulkpi.entities import (
    CUSTOMERS,
    DISPATCH_EVENTS,
    HAULER_PAY,
    INVOICES,
    ORDERS,
    TICKETS,
)
from haulkpi.operators import billing, enrichment, marts, orders
from haulkpi.operators.customers import ATTRIBUTES
from haulkpi.scratch import materialize
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables, read_table


def standardize_units(spark: SparkSession, tables: Tables) -> DataFrame:
    """Convert each ticket row's weights to tons, flagging rows with no conversion factor."""
    reader = RecordReader(spark, tables)
    tickets = reader.typed(TICKETS, "ticket_id", *enrichment.UNIT_COLUMNS)
    return enrichment.with_tons(
        tickets, read_table(spark, tables, "unit_factors")
    ).select(
        "ticket_id",
        "product_id",
        "unit",
        "tons_per_unit",
        "target_tons",
        "net_tons",
        "unknown_unit",
    )


def tickets_enriched(spark: SparkSession, tables: Tables) -> DataFrame:
    """Enrich ticket rows with their order's current job and phase and current customer details."""
    reader = RecordReader(spark, tables)
    ticket_columns = (
        "ticket_id",
        "updated_at",
        "order_id",
        "customer_id",
        "net_weight",
    )
    return enrichment.with_order_and_customer(
        reader.typed(TICKETS, *ticket_columns),
        reader.current(ORDERS, "job_id", "phase_id"),
        reader.current(CUSTOMERS, *ATTRIBUTES),
    ).select(*ticket_columns, "job_id", "phase_id", *ATTRIBUTES)


def dispatch_enriched(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fill current tickets' missing dispatch times from events and recompute delivery metrics."""
    reader = RecordReader(spark, tables)
    tickets = reader.current(TICKETS, "dispatch_assigned_ts", "pod_ts")
    events = reader.current(DISPATCH_EVENTS, *enrichment.MILESTONE_COLUMNS)
    return enrichment.with_dispatch_times(
        tickets, enrichment.aggregate_milestones(events)
    )


def dispatch_kpis_with_events(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return daily dispatch KPIs per yard, including deliveries confirmed only by an event."""
    reader = RecordReader(spark, tables)
    columns = (*enrichment.MILESTONE_COLUMNS, *enrichment.FLEET_COLUMNS)
    return enrichment.dispatch_daily_with_events(
        reader.current(TICKETS, *marts.DELIVERY_COLUMNS),
        materialize(reader.current(DISPATCH_EVENTS, *columns)),
    )


def billing_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile each customer's monthly loads against their invoices to find unbilled loads."""
    reader = RecordReader(spark, tables)
    return billing.reconcile_loads_and_invoices(
        reader.current(TICKETS, *billing.TICKET_COLUMNS),
        reader.current(INVOICES, *billing.INVOICE_COLUMNS),
        read_table(spark, tables, "unit_factors"),
    )


def pay_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile pay against tickets to find unpaid loads, orphaned pay and hauler mismatches."""
    reader = RecordReader(spark, tables)
    return enrichment.pay_reconciliation(
        reader.current(TICKETS, "hauler_id"),
        reader.current(HAULER_PAY, *enrichment.PAY_ITEM_COLUMNS),
    )


def order_fulfilment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each order's weighed and delivered load counts and its start delay."""
    reader = RecordReader(spark, tables)
    return orders.order_fulfilment(
        reader.current(ORDERS, "job_id", "status", "scheduled_date"),
        reader.current(TICKETS, "order_id", "truck_id", "ticket_ts", "pod_ts"),
    )


def job_phase_demand(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return weekly and cumulative tons shipped per job and phase."""
    reader = RecordReader(spark, tables)
    return orders.job_phase_demand(
        reader.current(
            TICKETS, "order_id", *enrichment.UNIT_COLUMNS, *marts.YARD_TIMES
        ),
        reader.current(ORDERS, "job_id", "phase_id"),
        read_table(spark, tables, "unit_factors"),
    )


def load_funnel(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure load drop-off across the order, dispatch, weighing, delivery and pay stages."""
    reader = RecordReader(spark, tables)
    columns = (
        "order_id",
        "location_id",
        "net_weight",
        *marts.YARD_TIMES,
        *marts.DELIVERY_TIMES,
    )
    return orders.load_funnel(
        reader.current(TICKETS, *columns),
        reader.ids(ORDERS),
        reader.current(DISPATCH_EVENTS, *enrichment.MILESTONE_COLUMNS),
        reader.current(HAULER_PAY, *enrichment.PAY_ITEM_COLUMNS),
    )
