"""Customer history (SCD Type 2) and load counts by point-in-time customer attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.functions.times import utc_month
from haulkpi.operators import silver
from haulkpi.operators.relational import union_all
from haulkpi.operators.running import (
    max_before,
    min_after,
    rows_before,
    with_previous_row,
    with_running_aggregates,
)

ATTRIBUTES = ("customer_name", "customer_segment", "region")


def customer_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged customer attributes.

    A period runs from ``valid_from`` to ``valid_to`` (exclusive), which is null for the current one.
    """
    previous_attributes = F.struct(*(f"previous.{name}" for name in ATTRIBUTES))
    changes = (
        with_previous_row(
            _customer_states(versions), "customer_id", "updated_at", ATTRIBUTES
        )
        .filter(F.isnull("previous") | (F.struct(*ATTRIBUTES) != previous_attributes))
        .drop("previous")
    )
    return with_running_aggregates(
        changes,
        "customer_id",
        "updated_at",
        earlier=rows_before(),
        valid_to=min_after(F.col("updated_at")),
    ).select(
        "customer_id",
        (F.col("earlier") + 1).alias("version_no"),
        *ATTRIBUTES,
        F.col("updated_at").alias("valid_from"),
        "valid_to",
    )


def with_segment_as_of(tickets: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the customer's segment and region as of ``ticket_ts``, dropping rows where it is null.

    This as-of join unions tickets and customer states into one timeline per customer and
    forward-fills the latest state. Unlike a range join, it never pairs each ticket with each state.
    """
    states = _customer_states(versions).select(
        "customer_id",
        F.col("updated_at").alias("ticket_ts"),
        F.lit(False).alias("is_ticket"),
        F.struct("updated_at", "customer_segment", "region").alias("state"),
    )
    ticket_events = tickets.filter(F.isnotnull("ticket_ts")).withColumn(
        "is_ticket", F.lit(True)
    )
    timeline = with_running_aggregates(
        union_all([ticket_events, states]),
        "customer_id",
        "ticket_ts",
        ties=["is_ticket"],
        in_force=max_before(F.col("state")),
    )
    return timeline.filter("is_ticket").select(
        *tickets.columns, "in_force.customer_segment", "in_force.region"
    )


def count_loads_by_segment(tickets: DataFrame, versions: DataFrame) -> DataFrame:
    """Count loads and distinct customers per month, by segment and region as of the ticket time."""
    return (
        with_segment_as_of(
            tickets.groupBy("customer_id", "ticket_ts").count(), versions
        )
        .groupBy(
            utc_month("ticket_ts").alias("ticket_month"), "customer_segment", "region"
        )
        .agg(
            F.sum("count").alias("loads"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def _customer_states(versions: DataFrame) -> DataFrame:
    return silver.deduplicate_versions(versions, "customer_id", ATTRIBUTES)
