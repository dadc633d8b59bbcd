"""Partitioning scheme for the large warehouse tables, so that jobs can prune partitions.

The raw log is partitioned by entity. Tickets and pay are partitioned by month, which keeps the
cost of updating a few days of a mart from growing with the length of the history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.entities import HAULER_PAY, TICKETS
from haulkpi.functions.times import utc_month
from haulkpi.operators.marts import DELIVERY_TIMES, HAULER_TIMES, YARD_TIMES

# Fallback partition for rows that do not belong to a single month.
OTHER_PARTITION = "other"


def month_partition(date_col: Column | str) -> Column:
    """Return the monthly partition value for a date."""
    return F.coalesce(F.trunc(date_col, "month").cast("string"), F.lit(OTHER_PARTITION))


def get_partitions_for_days(df: DataFrame, date_col: str) -> list[str]:
    """Return the ticket and pay partitions for the dates in ``df``. Collects one row per month."""
    return sorted(
        {
            OTHER_PARTITION,
            *(
                partition
                for (partition,) in df.select(month_partition(date_col))
                .distinct()
                .collect()
            ),
        }
    )


def _ticket_partition() -> Column:
    """Assign a month only if all ticket timestamps fall in it, as marts date by different ones."""
    timestamp_cols = dict.fromkeys([*YARD_TIMES, *DELIVERY_TIMES, *HAULER_TIMES])
    first_month = utc_month(F.least(*timestamp_cols))
    last_month = utc_month(F.greatest(*timestamp_cols))
    return month_partition(F.when(first_month == last_month, first_month))


PARTITIONED_BY = {
    "bronze_events": "entity",
    TICKETS.table: _ticket_partition,
    HAULER_PAY.table: lambda: month_partition("pay_date"),
}
