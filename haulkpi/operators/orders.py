"""Order fulfilment, job demand and the order-to-pay funnel. Inputs hold the latest row per id."""

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions.numbers import or_zero
from haulkpi.functions.times import utc_date
from haulkpi.operators import enrichment, marts
from haulkpi.operators.relational import join_dimension


def order_fulfilment(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute each order's load counts and the days from its scheduled date to its first ticket."""
    ticket_metrics = tickets.groupBy("order_id").agg(
        F.count("*").alias("loads"),
        F.count("pod_ts").alias("delivered_loads"),
        F.count_distinct("truck_id").alias("trucks_used"),
        F.min("ticket_ts").alias("first_ticket_ts"),
        F.max("pod_ts").alias("last_pod_ts"),
    )
    delay_days = F.datediff(utc_date("first_ticket_ts"), "scheduled_date")
    return (
        orders.select("order_id", "job_id", "status", "scheduled_date")
        .join(ticket_metrics, "order_id", "left")
        .fillna(0, ["loads", "delivered_loads", "trucks_used"])
        .withColumn("start_delay_days", delay_days.cast("bigint"))
    )


def job_phase_demand(
    tickets: DataFrame, orders: DataFrame, factors: DataFrame
) -> DataFrame:
    """Compute loads, tons and cumulative tons per job, phase and week (starting Monday)."""
    week_start = F.trunc(marts.service_date(marts.YARD_TIMES), "week").alias(
        "week_start"
    )
    weekly_totals = (
        enrichment.with_tons(tickets, factors)
        .groupBy("order_id", week_start)
        .agg(
            F.count("*").alias("loads"),
            or_zero(F.sum("net_tons")).alias("net_tons"),
            F.count_if(F.isnull("net_tons")).alias("unconverted_loads"),
        )
        .filter(F.isnotnull("week_start"))
    )
    cumulative_window = Window.partitionBy("job_id", "phase_id").orderBy("week_start")
    return (
        join_dimension(
            weekly_totals, orders.select("order_id", "job_id", "phase_id"), "order_id"
        )
        .groupBy("job_id", "phase_id", "week_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("loads", "net_tons", "unconverted_loads")
            )
        )
        .withColumn("tons_to_date", F.sum("net_tons").over(cumulative_window))
    )


def load_funnel(
    tickets: DataFrame, order_ids: DataFrame, events: DataFrame, pay: DataFrame
) -> DataFrame:
    """Count the tickets that passed each funnel stage and all prior stages, per month and yard."""
    stages = {
        "ordered": F.isnotnull("has_order"),
        "assigned": F.isnotnull("dispatch_assigned_ts"),
        "weighed": F.isnotnull("ticket_ts") & F.isnotnull("net_weight"),
        "delivered": F.isnotnull("pod_ts"),
        "paid": F.col("greatest_payment") > 0,
    }
    cumulative_conditions = accumulate(stages.values(), and_)
    loads = enrichment.with_dispatch_times(
        tickets, enrichment.aggregate_milestones(events)
    ).join(enrichment.aggregate_pay_by_ticket(pay), "ticket_id", "left")
    month = F.trunc(marts.service_date(marts.YARD_TIMES), "month")
    return (
        join_dimension(
            loads,
            order_ids.select("order_id", F.lit(True).alias("has_order")),
            "order_id",
        )
        .groupBy(month.alias("service_month"), marts.location().alias("location_id"))
        .agg(
            F.count("*").alias("tickets"),
            *(
                F.count_if(condition).alias(stage)
                for stage, condition in zip(stages, cumulative_conditions)
            ),
        )
    )
