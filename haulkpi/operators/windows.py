"""Sync window planning, outcome evaluation and checkpoint updates."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.catalog import WINDOW_KEYS
from haulkpi.config import ConfigError
from haulkpi.functions.times import timestamp_literal, to_micros
from haulkpi.operators.responses import OK

ONE_DAY = timedelta(days=1)


def plan_windows(
    entities: DataFrame,
    checkpoints: DataFrame,
    end: datetime,
    start: datetime | None = None,
    width: timedelta = ONE_DAY,
) -> DataFrame:
    """Split each entity's time range into sync windows, truncating the last one at ``end``.

    The range begins at ``start`` if given, otherwise at the entity's checkpoint. Without either,
    it begins at ``end - width``.
    """
    width_us = _width_micros(width)
    end_us = to_micros(end)
    if start is None:
        entities = entities.select("entity").join(checkpoints, "entity", "left")
        start_us = F.coalesce(F.unix_micros("last_synced_at"), F.lit(end_us - width_us))
    else:
        start_us = F.lit(to_micros(start))
    starts = F.when(
        start_us < end_us, F.sequence(start_us, F.lit(end_us - 1), F.lit(width_us))
    )
    return entities.select("entity", F.explode(starts).alias("start")).select(
        "entity", *_window_bounds(F.col("start"), width_us, end_us)
    )


def assign_windows(
    records: DataFrame,
    time_col: str,
    start: datetime,
    end: datetime,
    width: timedelta = ONE_DAY,
) -> DataFrame:
    """Assign each record to every window that contains its ``time_col``, bounds inclusive.

    A record on the boundary between two windows appears in both. Windows are computed directly
    from the timestamp, so no join is needed regardless of the number of windows.
    """
    width_us = _width_micros(width)
    start_us = to_micros(start)
    end_us = to_micros(end)
    record_us = F.unix_micros(time_col)

    def floor_to_window_start(time_us: Column) -> Column:
        return time_us - F.pmod(time_us - start_us, F.lit(width_us))

    first_window = floor_to_window_start(F.greatest(record_us - 1, F.lit(start_us)))
    last_window = floor_to_window_start(F.least(record_us, F.lit(end_us - 1)))
    in_range = F.col(time_col).between(timestamp_literal(start), timestamp_literal(end))
    return (
        records.filter(in_range & F.lit(start_us < end_us))
        .withColumn(
            "start", F.explode(F.sequence(first_window, last_window, F.lit(width_us)))
        )
        .select(*records.columns, *_window_bounds(F.col("start"), width_us, end_us))
    )


def split_by_time(
    df: DataFrame, time_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into consecutive time ranges. A row exactly at a cutoff goes in the later one."""
    splits = []
    for cutoff in sorted(cutoffs):
        splits.append(df.filter(F.col(time_col) < timestamp_literal(cutoff)))
        df = df.filter(F.col(time_col) >= timestamp_literal(cutoff))
    return [*splits, df]


def evaluate_windows(windows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add ``outcome``, ``landed`` and ``rows_landed`` columns to the planned windows.

    A window succeeds if it has at least one fetch and all its fetches succeed. Each entity's
    windows land in time order until the first failure, so its checkpoint never skips a gap.
    """
    failure = F.min(F.when(F.col("outcome") != OK, F.col("outcome")))
    window_outcomes = fetches.groupBy(WINDOW_KEYS).agg(
        F.coalesce(failure, F.lit(OK)).alias("outcome"),
        F.sum("record_count").alias("records"),
    )
    cumulative_spec = Window.partitionBy("entity").orderBy("window_start")
    return (
        windows.join(window_outcomes, WINDOW_KEYS, "left")
        .fillna({"outcome": "no_response"})
        .withColumn("landed", F.bool_and(F.col("outcome") == OK).over(cumulative_spec))
        .withColumn(
            "rows_landed", F.when(F.col("landed"), F.col("records")).otherwise(0)
        )
        .drop("records")
    )


def upsert_checkpoints(
    checkpoints: DataFrame, landed: DataFrame, forward_only: bool = False
) -> DataFrame:
    """Upsert each entity's latest ``window_end`` in ``landed`` as its checkpoint.

    Other entities keep their checkpoints. The new value overwrites the existing one even if it is
    older (e.g. after a backfill), unless ``forward_only`` is set.
    """
    candidates = checkpoints.withColumn("is_new", F.lit(False)).unionByName(
        landed.select(
            "entity",
            F.col("window_end").alias("last_synced_at"),
            F.lit(True).alias("is_new"),
        )
    )
    latest = F.max("last_synced_at")
    latest_incoming = F.max(F.when(F.col("is_new"), F.col("last_synced_at")))
    new_checkpoint = latest if forward_only else F.coalesce(latest_incoming, latest)
    return candidates.groupBy("entity").agg(new_checkpoint.alias("last_synced_at"))


def _width_micros(width: timedelta) -> int:
    if width <= timedelta(0):
        raise ConfigError(f"a sync window must be longer than zero, not {width}")
    return to_micros(width)


def _window_bounds(
    start_us: Column, width_us: int, end_us: int
) -> tuple[Column, Column]:
    return (
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(F.least(start_us + width_us, F.lit(end_us))).alias(
            "window_end"
        ),
    )
