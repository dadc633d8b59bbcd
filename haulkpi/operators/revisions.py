"""Sources of revisions to historical metrics: late-arriving rows and weight corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions.times import utc_date
from haulkpi.operators import marts
from haulkpi.operators.running import with_previous_row
from haulkpi.operators.silver import deduplicate_versions

WEIGHT_COLUMNS = ("location_id", "ticket_ts", "net_weight")


def arrival_lag(ticket_versions: DataFrame) -> DataFrame:
    """Count ticket rows by yard and ingestion lag, in days since the service date.

    ``share_landed`` is the cumulative share of the yard's rows ingested within that lag. It shows
    how long the yard's plant mart row keeps changing. The date range bounds the lags per yard.
    """
    lag_days = F.datediff(utc_date("pulled_at"), "service_date").cast("bigint")
    yard_window = Window.partitionBy("location_id")
    row_count = F.sum("ticket_rows")
    return (
        marts.yard_visits(ticket_versions)
        .groupBy("location_id", lag_days.alias("lag_days"))
        .agg(F.count("*").alias("ticket_rows"))
        .withColumn(
            "share_landed",
            row_count.over(yard_window.orderBy("lag_days"))
            / row_count.over(yard_window),
        )
    )


def weight_corrections(ticket_versions: DataFrame) -> DataFrame:
    """Return one row per update that changed a ticket's net weight from its last non-null value.

    Versions with a null weight are skipped, so filling in a missing weight is not a correction.
    """
    versions_with_weight = deduplicate_versions(
        ticket_versions.filter(F.isnotnull("net_weight")), "ticket_id", WEIGHT_COLUMNS
    )
    old_weight = F.col("previous.net_weight")
    new_weight = F.col("net_weight")
    days_after_ticket = F.datediff(utc_date("updated_at"), utc_date("ticket_ts")).cast(
        "bigint"
    )
    return (
        with_previous_row(
            versions_with_weight, "ticket_id", "updated_at", ["net_weight"]
        )
        .filter(old_weight != new_weight)
        .select(
            "ticket_id",
            F.col("updated_at").alias("corrected_at"),
            marts.location().alias("location_id"),
            old_weight.alias("old_weight"),
            new_weight.alias("new_weight"),
            (F.try_divide(new_weight - old_weight, F.abs(old_weight)) * 100).alias(
                "change_pct"
            ),
            days_after_ticket.alias("days_after_ticket"),
        )
    )
