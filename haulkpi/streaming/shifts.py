"""Sessionize streaming dispatch events into working shifts per truck.

A session window would either need a watermark, which drops late rows, or re-emit all shifts in
every batch. It would also send all of a truck's events to one task. Instead, the stream buckets
events into time slots as long as the maximum break. Events in the same slot always belong to the
same shift, so the stream keeps one partial aggregate (a stint) per truck and slot, and adjacent
stints are merged on read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulkpi.entities import DISPATCH_EVENTS
from haulkpi.functions.times import MINUTE, period_number
from haulkpi.operators.enrichment import DELIVERED
from haulkpi.operators.silver import parse_typed_rows
from haulkpi.sources.warehouse import Warehouse
from haulkpi.streaming.runner import ChangeLog, start_stream

MAX_BREAK_SECONDS = 120 * MINUTE


def start_shift_tracking(
    bronze: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start the query that aggregates dispatch events into one stint per truck and time slot."""
    stints_df = (
        parse_typed_rows(bronze, DISPATCH_EVENTS, "truck_id", "event_type", "event_ts")
        .dropna(subset=["truck_id", "event_ts"])
        .groupBy("truck_id", period_number("event_ts", MAX_BREAK_SECONDS).alias("slot"))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("event_rows"),
            F.count_if(F.col("event_type") == DELIVERED).alias("pod_rows"),
        )
    )
    return start_stream(
        "shifts", stints_df, warehouse, _stint_log(warehouse).record, every
    )


def read_shifts(warehouse: Warehouse) -> DataFrame:
    """Merge stored stints into one row per truck and shift. A truck has at most 12 stints a day."""
    truck_window = Window.partitionBy("truck_id").orderBy("slot")
    break_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(truck_window)
    )
    return (
        _stint_log(warehouse)
        .read()
        .withColumn("begins_shift", break_micros > MAX_BREAK_SECONDS * 1_000_000)
        .withColumn("shift_no", F.count_if("begins_shift").over(truck_window))
        .groupBy("truck_id", "shift_no")
        .agg(
            F.min("first_ts").alias("shift_start"),
            F.max("last_ts").alias("shift_end"),
            F.sum("event_rows").alias("event_rows"),
            F.sum("pod_rows").alias("pod_rows"),
        )
        .drop("shift_no")
    )


def _stint_log(warehouse: Warehouse) -> ChangeLog:
    schema = (
        "truck_id string, slot bigint, first_ts timestamp, last_ts timestamp, "
        "event_rows bigint, pod_rows bigint"
    )
    return ChangeLog(warehouse, "truck_stints", schema, ["truck_id", "slot"])
