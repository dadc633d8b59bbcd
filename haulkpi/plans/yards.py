"""Yard queries: subtotals, rolling KPIs, congestion streaks, occupancy and duration percentiles."""

from pyspark.sql import DataFrame, SparkSession

from haulkpi.config import AlertThresholds
from haulkpi.entities import CUSTOMERS, TICKETS
from haulkpi.operators import marts, yards
from haulkpi.sources.records import RecordReader
from haulkpi.sources.tables import Tables


def plant_kpi_subtotals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return plant KPIs by yard, product and customer segment, with subtotals and a grand total."""
    reader = RecordReader(spark, tables)
    columns = ("ticket_id", "product_id", "customer_id", *marts.YARD_MEAN_COLUMNS)
    tickets_df = reader.typed(TICKETS, *columns)
    return yards.kpi_subtotals(
        tickets_df, reader.current(CUSTOMERS, "customer_segment")
    )


def rolling_yard_kpis(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each yard's rolling seven-day ticket count, truck count and mean time in yard."""
    columns = ("ticket_id", "truck_id", "location_id", *marts.YARD_TIMES)
    return yards.rolling_kpis(RecordReader(spark, tables).typed(TICKETS, *columns))


def congestion_streaks(
    spark: SparkSession,
    tables: Tables,
    threshold_minutes: float = AlertThresholds.yard_minutes,
) -> DataFrame:
    """Return streaks of congested days, to distinguish sustained congestion from one-day spikes."""
    return yards.congestion_streaks(
        RecordReader(spark, tables).yard_means(), threshold_minutes
    )


def yard_occupancy(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the peak concurrent truck count per yard and day, and when it occurred."""
    columns = ("location_id", "check_in_ts", "loaded_ts")
    return yards.occupancy(RecordReader(spark, tables).current(TICKETS, *columns))


def approx_duration_percentiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the approximate median and tail percentiles of each yard's wait and delivery times."""
    columns = ("location_id", *marts.YARD_TIMES, *marts.DELIVERY_TIMES)
    return yards.duration_percentiles(
        RecordReader(spark, tables).typed(TICKETS, *columns)
    )
