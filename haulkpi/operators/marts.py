"""The three daily KPI marts and their underlying row-level metrics.

All rows count regardless of status, including duplicates and older ticket versions. To count each
ticket once, pass ``silver.get_latest_records`` output instead of ``silver.parse_typed_rows``.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.catalog import BILLING, DISPATCH, HAULERS, PLANT_OPS, MartSpec
from haulkpi.entities import HAULER_PAY, INVOICES, TICKETS
from haulkpi.functions.numbers import deviation_pct, or_zero
from haulkpi.functions.times import hours_between, minutes_between, utc_date
from haulkpi.operators.receivables import INVOICE_COLUMNS, billing_ar_daily
from haulkpi.operators.relational import optimizer_barrier, join_dimension

DELIVERY_LIMIT_MINUTES = 90
HIGH_VARIANCE_PCT = 5

# Each mart derives a ticket's service date from the first non-null timestamp, in this order.
YARD_TIMES = ("ticket_ts", "loaded_ts", "check_in_ts")
DELIVERY_TIMES = ("pod_ts", "dispatch_assigned_ts", "ticket_ts")
HAULER_TIMES = ("pod_ts", "ticket_ts", "loaded_ts")

# The typed columns that each mart reads.
YARD_MEAN_COLUMNS = ("location_id", "target_weight", "net_weight", *YARD_TIMES)
LANE_COLUMNS = ("location_id", "lane_id", *YARD_TIMES)
YARD_COLUMNS = ("ticket_id", "lane_id", *YARD_MEAN_COLUMNS)
DELIVERY_COLUMNS = (
    "ticket_id",
    "location_id",
    "truck_id",
    "hauler_id",
    *DELIVERY_TIMES,
)
HAULER_COLUMNS = (
    "ticket_id",
    "truck_id",
    "hauler_id",
    "dispatch_assigned_ts",
    *HAULER_TIMES,
)
PAY_COLUMNS = ("hauler_id", "expected_amount", "paid_amount", "pay_date")
MART_INPUTS = {
    PLANT_OPS: {TICKETS: YARD_COLUMNS},
    DISPATCH: {TICKETS: DELIVERY_COLUMNS},
    BILLING: {INVOICES: INVOICE_COLUMNS},
    HAULERS: {TICKETS: HAULER_COLUMNS, HAULER_PAY: PAY_COLUMNS},
}

YARD_DAY_KEY = ["service_date", "location_id"]
LANE_DAY_KEY = [*YARD_DAY_KEY, "lane_id"]
HAULER_DAY_KEY = ["service_date", "hauler_id"]

_YARD_MEANS = ("time_in_yard_minutes", "load_variance_pct")


def service_date(timestamp_columns: Sequence[str]) -> Column:
    """Return the UTC date of the first non-null value in ``timestamp_columns``."""
    return utc_date(F.coalesce(*timestamp_columns))


def location() -> Column:
    """Return the ticket's yard, defaulting to ``Unknown`` when ``location_id`` is null."""
    return F.coalesce("location_id", F.lit("Unknown"))


def ticket_key(mart: MartSpec) -> list[Column]:
    """Return a ticket's grouping key in the given daily mart."""
    if mart == HAULERS:
        return [service_date(HAULER_TIMES), F.col("hauler_id")]
    return [
        service_date(YARD_TIMES if mart == PLANT_OPS else DELIVERY_TIMES),
        location(),
    ]


def pay_key() -> list[Column]:
    """Return a pay item's grouping key in the hauler mart."""
    return [F.col("pay_date").alias("service_date"), F.col("hauler_id")]


def yard_minutes() -> Column:
    """Return the minutes from check-in until the truck is loaded."""
    return minutes_between("check_in_ts", "loaded_ts")


def delivery_minutes() -> Column:
    """Return the minutes from dispatch assignment to proof of delivery."""
    return minutes_between("dispatch_assigned_ts", "pod_ts")


def on_time_flag(limit_minutes: int = DELIVERY_LIMIT_MINUTES) -> Column:
    """Return 1 for a delivery within the limit, or 0 if it is late or either timestamp is null."""
    return F.when(delivery_minutes() <= limit_minutes, 1).otherwise(0)


def yard_visits(tickets: DataFrame) -> DataFrame:
    """Add the plant mart's yard-day key and wait times, dropping rows with no service date."""
    return _with_yard_times(tickets).filter(F.isnotnull("service_date"))


def with_yard_metrics(tickets: DataFrame) -> DataFrame:
    """Add the yard-day key, wait times and load variance, keeping rows with no service date."""
    variance = deviation_pct(F.col("net_weight"), F.col("target_weight"))
    return _with_yard_times(tickets).withColumn("load_variance_pct", variance)


def yard_metrics(tickets: DataFrame) -> DataFrame:
    """Return ``yard_visits`` with load variance added."""
    return with_yard_metrics(tickets).filter(F.isnotnull("service_date"))


def delivery_metrics(
    tickets: DataFrame, limit_minutes: int = DELIVERY_LIMIT_MINUTES
) -> DataFrame:
    """Return the dispatch mart's input rows with delivery minutes and the on-time flag."""
    return tickets.withColumns(
        {
            "service_date": service_date(DELIVERY_TIMES),
            "location_id": location(),
            "delivery_minutes": delivery_minutes(),
            "on_time_flag": on_time_flag(limit_minutes),
        }
    ).filter(F.isnotnull("service_date"))


def hauler_activity(tickets: DataFrame) -> DataFrame:
    """Return the hauler mart's input ticket rows with active delivery minutes."""
    return tickets.withColumns(
        {
            "service_date": service_date(HAULER_TIMES),
            "active_delivery_minutes": delivery_minutes(),
        }
    ).filter(F.isnotnull("service_date"))


def lane_hours(tickets: DataFrame) -> DataFrame:
    """Compute active hours and ticket row counts per day, yard and scale lane."""
    return (
        yard_visits(tickets)
        .groupBy(LANE_DAY_KEY)
        .agg(_active_hours().alias("active_hours"), F.count("*").alias("lane_tickets"))
    )


def with_lane_hours(tickets: DataFrame) -> DataFrame:
    """Join lane hours and row counts onto ``yard_visits``; both are null for rows with no lane."""
    return join_dimension(yard_visits(tickets), lane_hours(tickets), LANE_DAY_KEY)


def yard_means(tickets: DataFrame) -> DataFrame:
    """Compute only the plant mart's mean yard time and load variance, skipping distinct counts."""
    return yard_metrics(tickets).groupBy(YARD_DAY_KEY).agg(*_avg_columns(*_YARD_MEANS))


def daily_means(tickets: DataFrame) -> dict[MartSpec, DataFrame]:
    """Compute ``yard_means`` and the dispatch mart's mean delivery time in one scan and shuffle."""
    service_dates = F.array(service_date(YARD_TIMES), service_date(DELIVERY_TIMES))
    means = optimizer_barrier(
        with_yard_metrics(tickets)
        .withColumn("delivery_minutes", delivery_minutes())
        .drop("service_date")
        .select("*", F.posexplode(service_dates).alias("dating", "service_date"))
        .groupBy("dating", *YARD_DAY_KEY)
        .agg(*_avg_columns(*_YARD_MEANS, "delivery_minutes"))
    ).filter(F.isnotnull("service_date"))
    plant, dispatch = (
        means.filter(F.col("dating") == index).drop("dating") for index in (0, 1)
    )
    return {
        PLANT_OPS: plant.drop("avg_delivery_minutes"),
        DISPATCH: dispatch.select(*YARD_DAY_KEY, "avg_delivery_minutes"),
    }


def plant_ops_daily(tickets: DataFrame) -> DataFrame:
    """Compute throughput, wait times and load accuracy per day and yard.

    ``total_lane_hours`` counts a lane's hours once per ticket row, whereas ``lane_throughput``
    counts them once per lane.
    """
    return _aggregate_yard_days(tickets).select(
        *YARD_DAY_KEY,
        "tickets_count",
        "avg_time_in_yard_minutes",
        "avg_time_to_ticket_minutes",
        "avg_load_variance_pct",
        "high_variance_rate",
        "active_lanes",
        "total_lane_hours",
        F.try_divide("tickets_count", "total_lane_hours").alias(
            "tickets_per_lane_hour"
        ),
    )


def lane_throughput(tickets: DataFrame) -> DataFrame:
    """Compute tickets per lane-hour for each day and yard, counting each lane's hours once."""
    return _aggregate_yard_days(tickets).select(
        *YARD_DAY_KEY,
        "tickets_count",
        "active_lane_hours",
        F.try_divide("tickets_count", "active_lane_hours").alias(
            "tickets_per_lane_hour"
        ),
    )


def dispatch_daily(
    tickets: DataFrame, limit_minutes: int = DELIVERY_LIMIT_MINUTES
) -> DataFrame:
    """Compute delivery time, on-time rate and active fleet size per day and yard."""
    return (
        delivery_metrics(tickets, limit_minutes)
        .groupBy(YARD_DAY_KEY)
        .agg(
            F.count_distinct("ticket_id").alias("deliveries"),
            F.avg("delivery_minutes").alias("avg_delivery_minutes"),
            F.avg("on_time_flag").alias("on_time_delivery_rate"),
            F.count_distinct("truck_id").alias("active_trucks"),
            F.count_distinct("hauler_id").alias("active_haulers"),
        )
    )


def hauler_pay_daily(pay: DataFrame) -> DataFrame:
    """Sum expected and paid amounts per pay date and hauler."""
    return pay.groupBy(pay_key()).agg(
        F.sum("expected_amount").alias("expected_pay"),
        F.sum("paid_amount").alias("paid_pay"),
    )


def with_daily_pay(tickets: DataFrame, pay: DataFrame) -> DataFrame:
    """Join daily pay totals onto ``hauler_activity`` by service date and hauler."""
    return join_dimension(
        hauler_activity(tickets), hauler_pay_daily(pay), HAULER_DAY_KEY
    )


def hauler_productivity_daily(tickets: DataFrame, pay: DataFrame) -> DataFrame:
    """Compute loads, trucks used, delivery minutes and pay variance per day and hauler.

    Pay is joined on date and hauler rather than ticket id, so pay on a day without loads is
    excluded. Both sides are pre-aggregated on the join key, so the join reuses their partitioning.
    """
    daily_activity = (
        hauler_activity(tickets)
        .groupBy(HAULER_DAY_KEY)
        .agg(
            F.count_distinct("ticket_id").alias("loads_completed"),
            F.count_distinct("truck_id").alias("trucks_used"),
            F.sum("active_delivery_minutes").alias("active_delivery_minutes"),
        )
    )
    return daily_activity.join(
        hauler_pay_daily(pay), HAULER_DAY_KEY, "left"
    ).withColumn(
        "pay_variance_pct", deviation_pct(or_zero("paid_pay"), F.col("expected_pay"))
    )


def build_mart(
    mart: MartSpec, read_entity: Callable[..., DataFrame], as_of: date | None = None
) -> DataFrame:
    """Build any of the four marts from the typed rows returned by ``read_entity(entity, *columns)``.

    ``as_of`` is the aging date required by the billing mart.
    """
    if mart == BILLING and as_of is None:
        raise ValueError("the billing mart needs a date to age its balances by")
    builder = {
        PLANT_OPS: plant_ops_daily,
        DISPATCH: dispatch_daily,
        BILLING: partial(billing_ar_daily, as_of=as_of),
        HAULERS: hauler_productivity_daily,
    }[mart]
    return builder(
        *(
            read_entity(entity, *columns)
            for entity, columns in MART_INPUTS[mart].items()
        )
    )


def build_latest_mart_rows(
    tickets: DataFrame, marts: Sequence[MartSpec]
) -> dict[MartSpec, DataFrame]:
    """Build only the plant or dispatch mart row for the latest date and its min location id."""

    def latest_key(mart: MartSpec) -> Column:
        day, yard = ticket_key(mart)
        sort_key = F.when(day.isNotNull(), F.struct(-F.unix_date(day), yard))
        return F.min_by(F.struct(day, yard), sort_key)

    def build_row(mart: MartSpec, key: Sequence | None) -> DataFrame:
        matches_day, matches_yard = (
            column == value
            for column, value in zip(ticket_key(mart), key or [None] * 2)
        )
        return build_mart(mart, lambda *_: tickets.filter(matches_day & matches_yard))

    keys = tickets.select(*map(latest_key, marts)).first()
    return {mart: build_row(mart, key) for mart, key in zip(marts, keys)}


def _avg_columns(*metrics: str) -> list[Column]:
    return [F.avg(name).alias(f"avg_{name}") for name in metrics]


def _with_yard_times(tickets: DataFrame) -> DataFrame:
    return tickets.withColumns(
        {
            "service_date": service_date(YARD_TIMES),
            "location_id": location(),
            "time_in_yard_minutes": yard_minutes(),
            "time_to_ticket_minutes": minutes_between("loaded_ts", "ticket_ts"),
        }
    )


def _active_hours() -> Column:
    start_ts = F.min(F.coalesce(*reversed(YARD_TIMES)))
    end_ts = F.max(F.coalesce(*YARD_TIMES))
    return F.greatest(hours_between(start_ts, end_ts), F.lit(1))


def _aggregate_yard_days(tickets: DataFrame) -> DataFrame:
    """Compute all yard-day metrics in a single scan of the tickets, without a join.

    Distinct ticket counts are not additive across lanes, because versions of a ticket may have
    different lanes. Two grouping sets are therefore used: the lane set provides the measures, and
    the ticket set provides only the distinct count.
    """
    avg_metrics = (
        "time_in_yard_minutes",
        "time_to_ticket_minutes",
        "load_variance_pct",
    )
    partial_aggregates = (
        yard_metrics(tickets)
        .groupingSets(
            [LANE_DAY_KEY, [*YARD_DAY_KEY, "ticket_id"]], *LANE_DAY_KEY, "ticket_id"
        )
        .agg(
            (F.grouping("lane_id") == 0).alias("by_lane"),
            F.count("*").alias("rows"),
            F.count_if(F.col("load_variance_pct") > HIGH_VARIANCE_PCT).alias(
                "high_variance"
            ),
            _active_hours().alias("hours"),
            *(F.sum(name).alias(f"sum_{name}") for name in avg_metrics),
            *(F.count(name).alias(f"count_{name}") for name in avg_metrics),
        )
    )

    def ratio(numerator: str, denominator: str) -> Column:
        totals = (
            F.sum(F.when(F.col("by_lane"), F.col(name)))
            for name in (numerator, denominator)
        )
        return F.try_divide(*totals)

    known_lane_hours = F.when(F.isnotnull("lane_id"), F.col("hours"))
    return partial_aggregates.groupBy(YARD_DAY_KEY).agg(
        F.count("ticket_id").alias("tickets_count"),
        *(
            ratio(f"sum_{name}", f"count_{name}").alias(f"avg_{name}")
            for name in avg_metrics
        ),
        ratio("high_variance", "rows").alias("high_variance_rate"),
        F.count("lane_id").alias("active_lanes"),
        F.sum(known_lane_hours * F.col("rows")).alias("total_lane_hours"),
        F.sum(known_lane_hours).alias("active_lane_hours"),
    )
