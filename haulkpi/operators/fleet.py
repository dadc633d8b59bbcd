"""Truck utilization, hauler rankings, active fleet estimates and shared-fleet groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions.numbers import deviation_pct, or_zero
from haulkpi.functions.times import MINUTE, period_number, utc_date
from haulkpi.operators import marts
from haulkpi.operators.components import with_connected_component
from haulkpi.operators.enrichment import aggregate_pay_by_ticket
from haulkpi.operators.relational import optimizer_barrier, join_dimension
from haulkpi.scratch import materialize

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14


def truck_utilization(tickets: DataFrame) -> DataFrame:
    """Compute busy and idle minutes per truck and assignment date from deduplicated tickets.

    Overlapping trip time counts once. Trips are pre-aggregated by start minute, which limits each
    truck-day window partition to 1,440 rows to sort.
    """
    truck_day_key = ["work_date", "truck_id"]
    intervals = (
        tickets.filter(F.isnotnull("truck_id") & (marts.delivery_minutes() > 0))
        .groupBy(
            utc_date("dispatch_assigned_ts").alias("work_date"),
            "truck_id",
            period_number("dispatch_assigned_ts", MINUTE).alias("start"),
        )
        .agg(
            F.max(period_number("pod_ts", MINUTE)).alias("end"),
            F.count("*").alias("trips"),
            F.sum(marts.delivery_minutes()).alias("trip_minutes"),
        )
    )
    truck_day_window = Window.partitionBy(truck_day_key).orderBy("start")
    preceding_window = truck_day_window.rowsBetween(Window.unboundedPreceding, -1)
    effective_start = F.greatest("start", F.max("end").over(preceding_window))
    span_minutes = F.max("end") - F.min("start")
    busy_minutes = F.sum("added_minutes")
    return (
        intervals.withColumn(
            "added_minutes", F.greatest(F.col("end") - effective_start, F.lit(0))
        )
        .groupBy(truck_day_key)
        .agg(
            F.sum("trips").alias("trips"),
            span_minutes.alias("span_minutes"),
            busy_minutes.alias("busy_minutes"),
            (span_minutes - busy_minutes).alias("idle_minutes"),
            (F.sum("trip_minutes") - busy_minutes).alias("overlap_minutes"),
            (busy_minutes / span_minutes).alias("utilization"),
        )
    )


def hauler_ranking(tickets: DataFrame, pay: DataFrame) -> DataFrame:
    """Rank haulers by monthly load count from deduplicated tickets, joining pay on ticket id.

    Ranks are derived from a histogram of load counts, so no single task sorts an entire month.
    """
    month = F.trunc(marts.service_date(marts.HAULER_TIMES), "month")
    paid, expected = (or_zero(F.sum(name)) for name in ("paid_pay", "expected_pay"))
    monthly_metrics = optimizer_barrier(
        tickets.withColumn("service_month", month)
        .dropna(subset=["service_month", "hauler_id"])
        .join(aggregate_pay_by_ticket(pay), "ticket_id", "left")
        .groupBy("service_month", "hauler_id")
        .agg(
            F.count("*").alias("loads"),
            F.avg(marts.on_time_flag()).alias("on_time_rate"),
            deviation_pct(paid, expected).alias("pay_variance_pct"),
        )
    )
    rank_key = ["service_month", "loads"]
    rank_window = Window.partitionBy("service_month").orderBy(F.desc("loads"))
    higher_ranked_count = F.sum("count").over(rank_window) - F.col("count")
    ranks = (
        monthly_metrics.groupBy(rank_key)
        .count()
        .select(*rank_key, (higher_ranked_count + 1).alias("load_rank"))
    )
    return join_dimension(monthly_metrics, ranks, rank_key).select(
        *monthly_metrics.columns, "load_rank"
    )


def estimate_active_fleet(tickets: DataFrame) -> DataFrame:
    """Estimate distinct deliveries, trucks and haulers over a cube of month and yard.

    HyperLogLog sketches are built once per month and yard, then merged for subtotals and the total.
    """
    id_columns = {
        "approx_deliveries": "ticket_id",
        "approx_trucks": "truck_id",
        "approx_haulers": "hauler_id",
    }

    def build_sketch(column: str) -> Column:
        # Hash values first, because HLL sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
        )

    return (
        marts.delivery_metrics(tickets)
        .groupBy(F.trunc("service_date", "month").alias("service_month"), "location_id")
        .agg(
            F.count("*").alias("rows"),
            *(build_sketch(column).alias(name) for name, column in id_columns.items()),
        )
        .cube("service_month", "location_id")
        .agg(
            F.sum("rows").alias("ticket_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )


def find_fleet_groups(tickets: DataFrame) -> DataFrame:
    """Group haulers into connected components by the trucks they share, directly or transitively.

    Each truck is attributed to its min hauler id. Its other haulers are linked to that one, which
    avoids an edge for every pair. ``group_id`` is the min hauler id in the component.
    """
    hauler_trucks = materialize(
        tickets.filter(F.isnotnull("hauler_id"))
        .groupBy("hauler_id", "truck_id")
        .agg(F.count("*").alias("loads"))
    )
    representatives = hauler_trucks.groupBy("truck_id").agg(
        F.min("hauler_id").alias("keeper")
    )
    edges = join_dimension(hauler_trucks, representatives, "truck_id")
    haulers = edges.groupBy("hauler_id").agg(
        F.count_if(F.col("keeper") == F.col("hauler_id")).alias("trucks"),
        F.sum("loads").alias("loads"),
    )
    members = materialize(
        with_connected_component(
            haulers, "hauler_id", edges.select("hauler_id", "keeper")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("hauler_id").alias("group_id"),
        F.count("*").alias("group_haulers"),
        F.sum("trucks").alias("group_trucks"),
        F.sum("loads").alias("group_loads"),
    )
    return join_dimension(
        members.select("component", "hauler_id"), groups, "component"
    ).drop("component")
