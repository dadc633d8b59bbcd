"""Forecast each yard's daily ticket volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions.numbers import or_zero
from haulkpi.operators import marts
from haulkpi.operators.relational import optimizer_barrier, join_dimension

# Exponential decay factor: the weight of each week of history relative to the following week.
DECAY_PER_WEEK = 0.85

# Prior strength: the ticket count at which a yard's weekday pattern and the network-wide pattern
# have equal weight.
PATTERN_PRIOR_TICKETS = 2000


def forecast_demand(tickets: DataFrame, start_date: date, days: int = 14) -> DataFrame:
    """Return forecast and actual counts of current tickets per yard and day.

    The forecast is fitted on the days before ``start_date``, as the yard's smoothed weekly volume
    times the weekday's share. Both are sums over daily counts, so the same few aggregations fit
    all yards.
    """
    service_date = F.col("service_date")
    demand = optimizer_barrier(
        tickets.groupBy(
            marts.service_date(marts.YARD_TIMES).alias("service_date"),
            marts.location().alias("location_id"),
        ).agg(F.count("*").alias("tickets"))
    )
    horizon = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=days - 1))
    )
    return (
        _forecast_by_weekday(demand.filter(service_date < start_date), start_date)
        .withColumn("service_date", F.explode(horizon))
        .filter(F.weekday(service_date) == F.col("weekday"))
        .join(demand, marts.YARD_DAY_KEY, "left")
        .select(
            *marts.YARD_DAY_KEY,
            or_zero("tickets").alias("actual_tickets"),
            "forecast_tickets"
        )
    )


def _forecast_by_weekday(history: DataFrame, start_date: date) -> DataFrame:
    """Return seven rows per yard, with the expected ticket count for each ``weekday``."""
    age_days = F.datediff(F.lit(start_date), "service_date")
    weight = F.pow(DECAY_PER_WEEK, F.floor((age_days - 1) / 7))
    weekday_tickets = F.when(
        F.weekday("service_date") == F.col("weekday"), F.col("tickets")
    )
    yard_weekdays = optimizer_barrier(
        history.withColumn("weekday", F.explode(F.lit(list(range(7)))))
        .groupBy("location_id", "weekday")
        .agg(
            or_zero(F.sum(weight * weekday_tickets)).alias("own"),
            F.max(age_days).alias("days_known"),
        )
    )
    network_weekdays = yard_weekdays.groupBy("weekday").agg(
        F.sum("own").alias("network")
    )

    yard_window = Window.partitionBy("location_id")
    volume = F.sum("own").over(yard_window)
    prior_share = or_zero(F.try_divide("network", F.sum("network").over(yard_window)))
    share = (F.col("own") + PATTERN_PRIOR_TICKETS * prior_share) / (
        volume + PATTERN_PRIOR_TICKETS
    )
    history_weeks = F.ceil(F.col("days_known") / 7)
    total_weight = (1 - F.pow(DECAY_PER_WEEK, history_weeks)) / (1 - DECAY_PER_WEEK)
    return join_dimension(yard_weekdays, network_weekdays, "weekday").select(
        "location_id",
        "weekday",
        (volume / total_weight * share).alias("forecast_tickets"),
    )
