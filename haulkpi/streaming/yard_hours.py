"""Compute hourly yard congestion from streaming tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulkpi.config import AlertThresholds
from haulkpi.entities import TICKETS
from haulkpi.functions.times import hour_start
from haulkpi.operators import marts
from haulkpi.operators.silver import versions
from haulkpi.sources.warehouse import Warehouse
from haulkpi.streaming.runner import ChangeLog, start_stream

_YARD_HOUR_KEYS = ["hour_start", "location_id"]


def start_yard_hours(
    bronze: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start aggregating distinct ticket records by yard and check-in hour, including late data.

    The state store tracks each record by its SHA-256, with the first and last batch it appeared in.
    Unlike ``dropDuplicates``, this aggregation combines duplicates before the shuffle.
    """
    records_df = (
        versions(bronze, TICKETS, "location_id", "check_in_ts", "loaded_ts")
        .filter(F.isnotnull("check_in_ts"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            F.unhex(F.sha2("record_json", 256)).alias("fingerprint"),
            hour_start("check_in_ts").alias("hour_start"),
            marts.location().alias("location_id"),
            marts.yard_minutes().alias("minutes"),
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def write_increments(batch_df: DataFrame, batch_id: int) -> None:
        new_records_df = batch_df.filter("is_new")
        increments_df = new_records_df.groupBy(_YARD_HOUR_KEYS).agg(
            F.count("*").alias("check_ins"),
            F.count("minutes").alias("timed"),
            F.sum("minutes").alias("minutes"),
        )
        _increment_log(warehouse).record(increments_df, batch_id)

    return start_stream("yard_hours", records_df, warehouse, write_increments, every)


def read_yard_hours(
    warehouse: Warehouse, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return current check-in counts, mean yard time and a ``congested`` flag per yard and hour."""
    avg_minutes = F.try_divide(F.sum("minutes"), F.sum("timed"))
    return (
        _increment_log(warehouse)
        .read()
        .groupBy(_YARD_HOUR_KEYS)
        .agg(
            F.sum("check_ins").alias("check_ins"),
            avg_minutes.alias("avg_time_in_yard_minutes"),
            F.coalesce(avg_minutes > thresholds.yard_minutes, F.lit(False)).alias(
                "congested"
            ),
        )
    )


def _increment_log(warehouse: Warehouse) -> ChangeLog:
    schema = "hour_start timestamp, location_id string, check_ins bigint, timed bigint, minutes bigint"
    return ChangeLog(
        warehouse, "yard_hour_additions", schema, [*_YARD_HOUR_KEYS, "batch_id"]
    )
