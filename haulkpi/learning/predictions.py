"""Ticket-level and invoice-level predictions.

Each model is trained on records before a cutoff and scores records on or after it, using only
features that are available at prediction time.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.functions.numbers import or_zero
from haulkpi.functions.times import HOUR, timestamp_literal, period_number, utc_date
from haulkpi.learning.effects import predict_value, predict_probability
from haulkpi.operators import marts
from haulkpi.operators.receivables import settlements
from haulkpi.operators.relational import optimizer_barrier, join_dimension

DELIVERY_FEATURES = ("location_id", "customer_id", "product_id", "hauler_id")
DELIVERY_COLUMNS = (*DELIVERY_FEATURES, "order_id", "dispatch_assigned_ts", "pod_ts")
YARD_COLUMNS = ("location_id", "lane_id", "product_id", "check_in_ts", "loaded_ts")

# Lookback window and hourly decay factor for estimating a yard's pace from completed loads.
PACE_HOURS = 10
PACE_DECAY_PER_HOUR = 0.9


def predict_late_delivery_risk(
    tickets: DataFrame, orders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the late-delivery probability of current tickets assigned on or after the cutoff.

    The job is a proxy for the unknown haul distance, and the hour of day is a proxy for traffic.
    """
    assigned_ts = F.col("dispatch_assigned_ts")
    jobs = orders.select("order_id", "job_id")
    loads = join_dimension(tickets.filter(assigned_ts.isNotNull()), jobs, "order_id")
    features = {
        **{name: F.col(name) for name in (*DELIVERY_FEATURES, "job_id")},
        "hour": _hour_of_day(assigned_ts),
        "weekday": F.dayname(utc_date(assigned_ts)),
    }
    examples = loads.withColumn(
        "is_late", marts.delivery_minutes() > marts.DELIVERY_LIMIT_MINUTES
    )
    scored = predict_probability(
        examples, features, F.col("is_late"), assigned_ts < timestamp_literal(cutoff)
    )
    return scored.select(
        "ticket_id", "is_late", F.col("prediction").alias("late_probability")
    )


def predict_yard_time(tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the minutes until loaded for current tickets checked in on or after the cutoff.

    Wait times are skewed, so the label is log-transformed, which targets the median wait. The
    strongest feature is yard pace: the wait times of trucks loaded in the hours before check-in.
    """
    check_in_ts = F.col("check_in_ts")
    wait_minutes = marts.yard_minutes()
    visits = optimizer_barrier(
        tickets.filter(check_in_ts.isNotNull()).withColumns(
            {
                "location_id": marts.location(),
                "hour": period_number(check_in_ts, HOUR),
                "actual_minutes": F.when(wait_minutes >= 0, wait_minutes),
            }
        )
    )
    features = {
        "yard": F.col("location_id"),
        "lane": F.concat_ws("/", "location_id", "lane_id"),
        "product": F.col("product_id"),
        "hour": _hour_of_day(check_in_ts),
        "pace": or_zero("pace"),
        "pace_evidence": or_zero("pace_evidence"),
    }
    examples = join_dimension(
        visits, _compute_yard_pace(visits), ["location_id", "hour"]
    )
    label = F.log1p("actual_minutes")
    minutes = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return predict_value(
        examples, features, label, check_in_ts < timestamp_literal(cutoff)
    ).select("ticket_id", "actual_minutes", minutes.alias("predicted_minutes"))


def predict_late_payment_risk(
    invoice_versions: DataFrame, cutoff: date, as_of: date
) -> DataFrame:
    """Predict the late-payment probability of current invoices due on or after the cutoff.

    ``paid_late`` is the actual outcome, or null for invoices that are not past due on ``as_of``.
    """
    due_date = F.col("due_date")
    examples = settlements(invoice_versions, as_of).filter(due_date.isNotNull())
    features = {
        "customer": F.col("customer_id"),
        "size": F.log1p("invoice_amount"),
        "term_weeks": F.floor(F.datediff(due_date, "invoice_date") / 7).cast("string"),
    }
    scored = predict_probability(
        examples, features, F.col("paid_late"), due_date < cutoff
    )
    return scored.select(
        "invoice_id", "paid_late", F.col("prediction").alias("late_probability")
    )


def _hour_of_day(timestamp: Column) -> Column:
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("string")


def _compute_yard_pace(visits: DataFrame) -> DataFrame:
    """Compute, per yard and hour, the time-decayed mean log wait of loads finished in prior hours.

    ``pace_evidence`` grows from 0 towards 1 with the load count, and ``pace`` is scaled by it.
    """
    weight = F.pow(PACE_DECAY_PER_HOUR, "age")
    weighted_loads = F.sum(weight * F.col("loads"))
    return (
        visits.filter(F.isnotnull("actual_minutes"))
        .groupBy("location_id", period_number("loaded_ts", HOUR).alias("finished"))
        .agg(
            F.count("*").alias("loads"), F.sum(F.log1p("actual_minutes")).alias("waits")
        )
        .withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(PACE_HOURS))))
        .groupBy("location_id", (F.col("finished") + F.col("age")).alias("hour"))
        .agg(
            (F.sum(weight * F.col("waits")) / (weighted_loads + 1)).alias("pace"),
            (weighted_loads / (weighted_loads + 1)).alias("pace_evidence"),
        )
    )
