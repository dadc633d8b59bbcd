"""Replay a stored table through a streaming job to check its output on historical data."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulkpi.catalog import SCHEMAS
from haulkpi.session import session_defaults
from haulkpi.sources.warehouse import Warehouse
from haulkpi.streaming.runner import read_stream

StartJob = Callable[[DataFrame, Warehouse], StreamingQuery]

# By default, a restarted stream ignores files over a week older than the latest file it processed.
_MAX_FILE_AGE = "36500d"


def replay(
    table_name: str,
    batches: Iterable[DataFrame],
    warehouse: Warehouse,
    start_job: StartJob,
) -> None:
    """Write each batch to the landing directory and run the job until it has caught up.

    The job stops between batches, so each run resumes from the previous run's checkpoint.
    """
    landing_dir = f"{warehouse.root}/landing/{table_name}"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing_dir)
        _run_until_caught_up(
            read_stream(warehouse.spark, table_name, landing_dir), warehouse, start_job
        )


def replay_in_place(
    table_name: str, source_dir: str, warehouse: Warehouse, start_job: StartJob
) -> None:
    """Stream the files under a directory without copying them, restarting after the first file."""
    spark = warehouse.spark
    source_df = spark.read.schema(SCHEMAS[table_name]).parquet(
        source_dir, recursiveFileLookup=True
    )
    first_file_globs = [
        re.escape(name) for (name,) in source_df.select("_metadata.file_name").take(1)
    ]
    for glob_pattern in (*first_file_globs, "*"):
        stream_df = read_stream(
            spark,
            table_name,
            source_dir,
            pathGlobFilter=glob_pattern,
            maxFileAge=_MAX_FILE_AGE,
        )
        _run_until_caught_up(stream_df, warehouse, start_job)


def _run_until_caught_up(
    stream_df: DataFrame, warehouse: Warehouse, start_job: StartJob
) -> None:
    spark = warehouse.spark
    # AQE cannot coalesce state store partitions, so match the partition count to the core count.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with session_defaults(spark, shuffle_conf):
        query = start_job(stream_df, warehouse)
    query.awaitTermination()
