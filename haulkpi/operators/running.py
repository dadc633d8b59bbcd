"""Time-ordered running aggregates that stay parallel under key skew.

A plain window sends all rows for a key to one task. Here, windows are partitioned by key and hour,
then merged with the pre-aggregated totals of the other hours. Each key has at most one total per
hour, regardless of its row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulkpi.functions.numbers import or_zero
from haulkpi.functions.times import HOUR, period_number
from haulkpi.operators.relational import optimizer_barrier


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's preceding rows, or following rows if ``backwards``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over preceding rows. For ``struct(time, ...)``, this selects the latest."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a minimum over following rows."""
    return RunningAggregate(value, F.min, F.least, backwards=True)


def rows_before() -> RunningAggregate:
    """Define a count of preceding rows."""
    return RunningAggregate(F.lit(1), F.sum, lambda *counts: add(*map(or_zero, counts)))


def with_running_aggregates(
    df: DataFrame,
    key: str,
    time_column: str,
    ties: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, ordering by ``time_column`` (must be non-null), then ``ties``."""
    bucketed = optimizer_barrier(df).withColumn(
        "_hour", period_number(time_column, HOUR)
    )
    bucket_keys = [key, "_hour"]
    hourly_totals = bucketed.groupBy(bucket_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    within_hour, across_hours, merged = {}, {}, {}
    for name, spec in aggregates.items():
        within_hour[name] = spec.aggregate(spec.value).over(
            _window_spec(bucket_keys, [time_column, *ties], spec)
        )
        across_hours[f"_{name}"] = spec.aggregate(F.col(name)).over(
            _window_spec([key], ["_hour"], spec)
        )
        merged[name] = spec.merge(F.col(name), F.col(f"_{name}"))
    return (
        bucketed.withColumns(within_hour)
        .join(
            hourly_totals.withColumns(across_hours).drop(*aggregates),
            bucket_keys,
            "left",
        )
        .withColumns(merged)
        .select(*df.columns, *aggregates)
    )


def with_previous_row(
    df: DataFrame, key: str, time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the timestamp and columns of the key's prior row, if any."""
    return with_running_aggregates(
        df, key, time_column, previous=max_before(F.struct(time_column, *columns))
    )


def _window_spec(
    keys: Sequence[str], order_by: Sequence[str], spec: RunningAggregate
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if spec.backwards else F.asc, order_by)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)
