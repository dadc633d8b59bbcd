"""Ticket enrichment through joins with related entities.

Unless noted otherwise, inputs are deduplicated to the latest record per id.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.catalog import DISPATCH
from haulkpi.functions.numbers import or_zero
from haulkpi.operators import marts
from haulkpi.operators.relational import join_dimension, union_all
from haulkpi.scratch import materialize

ASSIGNED = "ASSIGNED"
DELIVERED = "POD"

UNIT_COLUMNS = ("product_id", "unit_of_measure", "target_weight", "net_weight")
MILESTONE_COLUMNS = ("ticket_id", "event_type", "event_ts")
FLEET_COLUMNS = ("ticket_id", "truck_id", "hauler_id")
PAY_ITEM_COLUMNS = ("ticket_id", "hauler_id", "expected_amount", "paid_amount")


def with_tons(tickets: DataFrame, factors: DataFrame) -> DataFrame:
    """Add weights in tons, using the latest valid conversion factor per product and unit.

    Tickets need not be deduplicated. Unit matching ignores surrounding spaces and ASCII case. If no
    factor matches, the tons are null and ``unknown_unit`` is true.
    """
    unit = F.translate(
        F.trim("unit_of_measure"), string.ascii_uppercase, string.ascii_lowercase
    )
    factor = F.col("tons_per_unit")
    latest_factors = (
        factors.filter((factor > 0) & (factor < float("inf")))
        .groupBy("product_id", unit.alias("unit"))
        .agg(F.max_by(factor, "factor_id").alias("tons_per_unit"))
    )
    return join_dimension(
        tickets.withColumn("unit", unit), latest_factors, ["product_id", "unit"]
    ).withColumns(
        {
            "target_tons": F.col("target_weight") * factor,
            "net_tons": F.col("net_weight") * factor,
            "unknown_unit": factor.isNull(),
        }
    )


def with_order_and_customer(
    tickets: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add the order's job and phase and customer attributes. Tickets need not be deduplicated."""
    with_job = join_dimension(
        tickets, orders.select("order_id", "job_id", "phase_id"), "order_id"
    )
    attributes = customers.select(
        "customer_id", "customer_name", "customer_segment", "region"
    )
    return join_dimension(with_job, attributes, "customer_id")


def aggregate_milestones(
    events: DataFrame, assigned_type: str = ASSIGNED, delivered_type: str = DELIVERED
) -> DataFrame:
    """Return the earliest assignment and latest proof-of-delivery timestamps per ticket.

    Events need not be deduplicated. Uses a single aggregation, so it also supports streaming input.
    """
    event_type = F.col("event_type")
    event_ts = F.col("event_ts")
    return (
        events.filter(
            F.isnotnull("ticket_id")
            & event_ts.isNotNull()
            & event_type.isin(assigned_type, delivered_type)
        )
        .groupBy("ticket_id")
        .agg(
            F.min(F.when(event_type == assigned_type, event_ts)).alias("assigned_ts"),
            F.max(F.when(event_type == delivered_type, event_ts)).alias("pod_ts"),
        )
    )


def with_dispatch_times(tickets: DataFrame, ticket_milestones: DataFrame) -> DataFrame:
    """Fill null assignment and delivery timestamps from ``aggregate_milestones`` output.

    Also adds delivery minutes and the on-time flag. ``assigned_source`` and ``pod_source`` record
    the source of each timestamp.
    """
    event_times = ticket_milestones.toDF(
        "ticket_id", "event_assigned_ts", "event_pod_ts"
    )

    def source_label(ticket_col: str, event_col: str) -> Column:
        return (
            F.when(F.isnotnull(ticket_col), "ticket")
            .when(F.isnull(event_col), "none")
            .otherwise("event")
        )

    return (
        tickets.join(event_times, "ticket_id", "left")
        .withColumns(
            {
                "dispatch_assigned_ts": F.coalesce(
                    "dispatch_assigned_ts", "event_assigned_ts"
                ),
                "pod_ts": F.coalesce("pod_ts", "event_pod_ts"),
                "assigned_source": source_label(
                    "dispatch_assigned_ts", "event_assigned_ts"
                ),
                "pod_source": source_label("pod_ts", "event_pod_ts"),
            }
        )
        .drop("event_assigned_ts", "event_pod_ts")
        .withColumns(
            {
                "delivery_minutes": marts.delivery_minutes(),
                "on_time_flag": marts.on_time_flag(),
            }
        )
    )


def dispatch_daily_with_events(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Compute daily dispatch metrics per yard, including times, trucks and haulers from events.

    Each ticket counts once, on the service date derived after filling null timestamps. ``events``
    is scanned twice, so it should be materialized.
    """
    key_columns = dict(zip(marts.YARD_DAY_KEY, marts.ticket_key(DISPATCH)))
    enriched = with_dispatch_times(tickets, aggregate_milestones(events)).withColumns(
        key_columns
    )
    loads = materialize(enriched.filter(F.isnotnull("service_date")))
    event_fleet = events.select(*FLEET_COLUMNS).distinct()
    matched_fleet = join_dimension(
        event_fleet, loads.select("ticket_id", *key_columns), "ticket_id", "inner"
    )
    is_filled = F.lit("event").isin(F.col("assigned_source"), F.col("pod_source"))
    return (
        union_all([loads, matched_fleet.drop("ticket_id")])
        .groupBy(*key_columns)
        .agg(
            F.count("ticket_id").alias("deliveries"),
            F.count_if(is_filled).alias("filled_deliveries"),
            F.avg("delivery_minutes").alias("avg_delivery_minutes"),
            F.avg("on_time_flag").alias("on_time_delivery_rate"),
            F.count_distinct("truck_id").alias("active_trucks"),
            F.count_distinct("hauler_id").alias("active_haulers"),
        )
    )


def aggregate_pay_by_ticket(pay: DataFrame) -> DataFrame:
    """Aggregate pay items by ticket. Items with a null ticket id are grouped into one row.

    The min and max payee ids are enough to check whether all items went to the same hauler.
    """
    return pay.groupBy("ticket_id").agg(
        F.count("*").alias("pay_items"),
        F.sum("expected_amount").alias("expected_pay"),
        F.sum("paid_amount").alias("paid_pay"),
        F.max("paid_amount").alias("greatest_payment"),
        F.min("hauler_id").alias("least_payee"),
        F.max("hauler_id").alias("greatest_payee"),
    )


def pay_reconciliation(tickets: DataFrame, pay: DataFrame) -> DataFrame:
    """Reconcile tickets with pay, returning one row and ``status`` per ticket in either input."""
    hauler_id = F.col("hauler_id")
    has_payee_mismatch = (F.col("least_payee") != hauler_id) | (
        F.col("greatest_payee") != hauler_id
    )
    status = (
        F.when(F.isnull("worked"), "orphan_pay")
        .when(hauler_id.isNull() & F.isnull("pay_items"), "no_hauler")
        .when(has_payee_mismatch, "hauler_mismatch")
        .when(F.isnull("paid_pay"), "unpaid")
        .otherwise("matched")
    )
    return (
        tickets.select("ticket_id", hauler_id, F.lit(True).alias("worked"))
        .join(aggregate_pay_by_ticket(pay), "ticket_id", "full")
        .select(
            "ticket_id",
            hauler_id,
            or_zero("pay_items").alias("pay_items"),
            "expected_pay",
            "paid_pay",
            status.alias("status"),
        )
    )
