"""Shared streaming utilities: a Parquet source, query startup, and a changelog sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulkpi.catalog import SCHEMAS
from haulkpi.session import session_defaults
from haulkpi.sources.warehouse import MAX_WRITES, MergeKey, Table, Warehouse

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# No job drops late rows, so state is never evicted and belongs on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    table_name: str,
    path: str,
    batch_bytes: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the declared schema of ``table_name``.

    A backlog is read in micro-batches of ``batch_bytes``, which by default scales with the cluster.
    If the path is a warehouse table, only committed appends are read, so retried writes and
    compactions do not produce duplicates. ``options`` are passed to Spark's file source.
    """
    max_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes, **options
    )
    is_appended = Table(spark, path, SCHEMAS[table_name]).is_appended_file(
        F.col("_metadata.file_path")
    )
    return reader.schema(SCHEMAS[table_name]).parquet(path).filter(is_appended)


def start_stream(
    name: str,
    df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the warehouse and resumes from that checkpoint.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes all available data and exits. After a failure, ``write_batch`` may be
    called again with the same batch.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/progress/{name}")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with session_defaults(df.sparkSession, _STATE_DEFAULTS):
        return writer.start()


class ChangeLog:
    """Merge-on-read sink for a streaming aggregate. Each batch appends only the rows it changed.

    A key is treated as deleted if its latest row does not satisfy the SQL predicate ``exists``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = MAX_WRITES,
        exists: str = "true",
    ) -> None:
        self.table = warehouse.table(
            name, f"{schema}, batch_id bigint", MergeKey(keys, ["batch_id"])
        )
        self._compact_after = compact_after
        self._exists = exists

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append one batch's rows. Replaying a batch does not change what ``read`` returns."""
        self.table.append(
            changes_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        self.table.compact_recent(self._compact_after)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self.table.read().filter(self._exists).drop("batch_id")
