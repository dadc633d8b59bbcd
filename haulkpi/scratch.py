"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from haulkpi.config import ConfigError
from haulkpi.files import create_temp_dir, temporary_folder
from haulkpi.session import session_defaults

# Raw text rarely repeats, so dictionary encoding is off; zstd output is half the size of snappy's.
_TEXT_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return create_temp_dir(spark, _resolve_checkpoint_dir(spark), f"haulkpi-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates its lineage, enables column pruning downstream, and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_sequentially(parts: Iterable[DataFrame]) -> DataFrame:
    """Materialize one or more parts of a table, each in a separate Spark job.

    The parts are read back in a single scan, so downstream plans do not grow with the part count.
    """
    scratch_dir = None
    for index, df in enumerate(parts):
        scratch_dir = scratch_dir or create_scratch_dir(df.sparkSession, "table")
        df.write.parquet(f"{scratch_dir}/rows-{index}")
    return df.sparkSession.read.schema(df.schema).parquet(
        scratch_dir, recursiveFileLookup=True
    )


@contextmanager
def divided_by(rows: DataFrame, column: str, values: list[str]) -> Iterator[DataFrame]:
    """Yield a temporary copy of the rows, partitioned by ``column`` and filtered to ``values``.

    Intended for a small set of values. The input is scanned once, and later filters on the column
    benefit from partition pruning.
    """
    spark = rows.sparkSession
    # Allow a concurrent writer per partition value so that tasks do not have to sort their rows.
    write_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(values) + 1)}
    # Keep the parallelism of a full scan when reading one value, so rows per task do not increase.
    num_partitions = max(
        rows.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    read_conf = {"spark.sql.files.minPartitionNum": str(num_partitions)}
    with temporary_folder(
        spark, _resolve_checkpoint_dir(spark), "haulkpi-table"
    ) as temp_dir:
        with session_defaults(spark, write_conf):
            filtered_df = rows.filter(rows[column].isin(values))
            filtered_df.write.options(**_TEXT_OPTIONS).partitionBy(column).parquet(
                f"{temp_dir}/rows"
            )
        with session_defaults(spark, read_conf):
            yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


def _resolve_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ConfigError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
