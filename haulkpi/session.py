"""Spark session configuration, plus caching and concurrency helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Also applied to externally created sessions, such as a notebook's, unless already set there.
RUNTIME_SETTINGS = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing 1 MB of compressed JSON takes about a second, so small files justify their own task.
    "spark.sql.files.openCostInBytes": "512k",
    # A full API page is about 250 KB; the default batch of 4,096 would exhaust a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

SESSION_SETTINGS = {
    **RUNTIME_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One daily run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "haulkpi") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller or cluster sets the master."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_SETTINGS
) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, reverting them on exit."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
