"""A tenant's warehouse tables, stored as plain Parquet directories.

Each write goes to a new numbered directory, such as ``bronze_events/write=000003-append-LABEL``,
and is committed once Spark adds the ``_SUCCESS`` marker. A table consists of its last ``replace``
and all later ``append`` writes. A failed job therefore leaves the table unchanged, a job can read
the version it is replacing, and nothing is ever overwritten or deleted. The label identifies the
run or batch that produced a write, so a restarted job can skip completed work.

In a table with a merge key, appends are upserts resolved at read time (merge-on-read), so updating
a few rows does not rewrite the others. Compaction merges recent small writes into one, named
``write=000009-from000004-LABEL`` after the first write it supersedes.

Each table supports only one writer at a time.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from functools import partial
from os import PathLike
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi import files
from haulkpi.catalog import INPUT_TABLES, MARTS, MODEL_TABLES, SCHEMAS, MartSpec
from haulkpi.config import FeedConfig, Settings
from haulkpi.entities import ENTITIES
from haulkpi.operators.relational import (
    greatest_per_key,
    empty_dataframe,
    split_by_key_bitmap,
    union_all,
)
from haulkpi.operators.silver import VERSION_ORDER
from haulkpi.session import apply_defaults
from haulkpi.sources.partitions import OTHER_PARTITION, PARTITIONED_BY
from haulkpi.sources.tables import Tables, feeds_table, read_table

# Maximum number of live writes before a frequently appended table is compacted.
MAX_WRITES = 100

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_WRITE_NAME = re.compile(r"write=(\d+)-(append|replace|from\d+)-([\w.-]+)")


class MergeKey(NamedTuple):
    """The key ``columns`` for upserts. The greatest ``order`` wins; the latest write breaks ties.

    Keys must be unique within a write.
    """

    columns: Sequence[str]
    order: Sequence[str] = ()


_MERGE_KEYS = {
    **{mart.name: MergeKey(mart.keys) for mart in MARTS},
    **{
        entity.current_table: MergeKey([entity.key], VERSION_ORDER)
        for entity in ENTITIES
    },
}


class _Write(NamedTuple):
    number: int
    mode: str
    label: str

    @property
    def name(self) -> str:
        return f"write={self.number:06d}-{self.mode}-{self.label}"

    @property
    def first_number(self) -> int:
        """The number of the oldest write this one supersedes, or its own number if none."""
        if self.mode.startswith("from"):
            return int(self.mode.removeprefix("from"))
        return 0 if self.mode == "replace" else self.number


# Sentinel for a table's state before its first write: its base rows, or empty.
_INITIAL_WRITE = _Write(0, "replace", "initial")


def generate_write_label() -> str:
    """Generate a unique write label."""
    return uuid4().hex


class Table:
    """A stored table. The DataFrames it returns are snapshots, unaffected by later writes.

    ``base`` supplies the initial rows. With ``partition_by``, each write has one ``part=VALUE``
    directory per value of that column or expression. The data files keep all columns, so a stream
    can read them without partition discovery. With ``until``, the table is read as of its last
    write with that label.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        base: Callable[[], DataFrame] | None = None,
        partition_by: str | Callable[[], Column] | None = None,
        key: MergeKey | None = None,
        until: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = [column.split()[0] for column in schema.split(", ")]
        self._base = base
        self._partition_by = partition_by
        self._key = key
        self._until = until

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return next(self._newest_first()) != _INITIAL_WRITE

    def labels(self) -> list[str]:
        """Return the labels of the live writes, oldest first."""
        return [write.label for write in self._live_writes()]

    def write_count(self) -> int:
        """Return the number of live writes."""
        return sum(write != _INITIAL_WRITE for write in self._newest_first())

    def last_label(self) -> str:
        """Return the label of the latest committed write."""
        return next(self._newest_first()).label

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._labelled(label))

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions of a partitioned table."""
        writes = self._live_writes()
        return self._merged(writes) if self._key else self._read(writes, partitions)

    def read_base(self) -> DataFrame | None:
        """Return the base rows, or None if the table has no base or has since been replaced."""
        return (
            self._read([_INITIAL_WRITE])
            if self._base and _INITIAL_WRITE in self._live_writes()
            else None
        )

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows of the latest committed write with this label."""
        return self._read(self._labelled(label)[-1:])

    def read_since(self, label: str) -> DataFrame | None:
        """Return the rows appended after the labelled write, or None if that write is not live."""
        writes = self._live_writes()
        labels = [write.label for write in writes]
        return (
            self._read(writes[labels.index(label) + 1 :]) if label in labels else None
        )

    def read_new_to(self, downstream: "Table") -> DataFrame | None:
        """Return rows missing from a downstream table that shares these labels, or None if unknown."""
        return (
            self.read_since(downstream.last_label())
            if downstream.is_written()
            else None
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, unless a write with this label has already been committed."""
        if label is None or not self.has(label):
            self._write(df, "append", label or generate_write_label())

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, "replace", label or generate_write_label())

    def compact(self) -> None:
        """Rewrite the table, including its base rows, as a single write."""
        self.replace(self.read(), self.last_label())

    def compact_recent(self, max_writes: int = MAX_WRITES) -> None:
        """Above ``max_writes``, compact the latest writes, stopping at one larger than their total.

        A write is therefore compacted again only once as much data has been written after it, so
        each row is rewritten a logarithmic number of times.
        """
        live_writes = self._live_writes()
        stored_writes = [write for write in live_writes if write != _INITIAL_WRITE]
        if len(live_writes) <= max_writes or len(stored_writes) < 2:
            return
        to_compact, total_size = [], 0
        for write in reversed(stored_writes):
            size = files.get_directory_size(self.spark, self._path(write))
            if len(to_compact) >= 2 and size > total_size:
                break
            to_compact = [write, *to_compact]
            total_size = total_size + size
        df = self._merged(to_compact) if self._key else self._read(to_compact)
        self._write(df, f"from{to_compact[0].first_number:06d}", to_compact[-1].label)

    def is_appended_file(self, path: Column) -> Column:
        """Return a file path predicate that excludes replace, compaction and uncommitted writes."""
        is_appended = ~path.rlike(r"/write=\d+-(replace|from\d+)-")
        for write in self._started_writes():
            if write.mode == "append" and not self._is_complete(write):
                is_appended &= ~path.contains(f"/{write.name}/")
        return is_appended

    def obsolete_folders(self) -> list[str]:
        """List superseded and abandoned write directories that a retention policy may delete."""
        live_writes = self._live_writes()
        return [
            f"{self.folder}/{name}"
            for name, write in sorted(self._writes_by_folder().items())
            if write not in live_writes and write.number < live_writes[-1].number
        ]

    def _path(self, write: _Write) -> str:
        return f"{self.folder}/{write.name}"

    def _started_writes(self) -> list[_Write]:
        entries = self._writes_by_folder().items()
        writes = sorted(write for name, write in entries if not name.startswith("."))
        while self._until and writes and writes[-1].label != self._until:
            writes.pop()
        return writes

    def _writes_by_folder(self) -> dict[str, _Write]:
        """Return all started writes by directory name, including hidden staging directories."""
        names = files.list_directory(self.spark, self.folder)
        matches = {
            name: _WRITE_NAME.fullmatch(name.removeprefix(".")) for name in names
        }
        return {
            name: _Write(int(match[1]), match[2], match[3])
            for name, match in matches.items()
            if match
        }

    def _is_complete(self, write: _Write) -> bool:
        return files.exists(self.spark, f"{self._path(write)}/_SUCCESS")

    def _labelled(self, label: str) -> list[_Write]:
        matching_writes = (
            write for write in self._started_writes() if write.label == label
        )
        return list(filter(self._is_complete, matching_writes))

    def _newest_first(self) -> Iterator[_Write]:
        """Yield the live writes (committed and not superseded), newest first."""
        superseded_from = math.inf
        for write in reversed(self._started_writes()):
            if write.number < superseded_from and self._is_complete(write):
                yield write
                superseded_from = write.first_number
        if superseded_from > _INITIAL_WRITE.number:
            yield _INITIAL_WRITE

    def _live_writes(self) -> list[_Write]:
        return sorted(self._newest_first())

    def _read(
        self, writes: list[_Write], partitions: list[str] | None = None
    ) -> DataFrame:
        paths = [self._path(write) for write in writes if write != _INITIAL_WRITE]
        dfs = [self._base()] if self._base and _INITIAL_WRITE in writes else []
        if paths:
            dfs.append(self._scan(paths, partitions))
        return union_all(dfs) if dfs else empty_dataframe(self.spark, self.schema)

    def _merged(self, writes: list[_Write]) -> DataFrame:
        """Deduplicate by merge key. In the oldest write, only possibly updated rows are shuffled."""
        stored_writes = [write for write in writes if write != _INITIAL_WRITE]
        if len(stored_writes) < 2:
            return self._read(stored_writes)
        oldest_df, updates_df = (
            self.spark.read.load(
                [*map(self._path, write_group)],
                "parquet",
                self.schema,
                basePath=self.folder,
            ).withColumn("write", F.substring_index("write", "-", 1).cast("bigint"))
            for write_group in (stored_writes[:1], stored_writes[1:])
        )
        key_cols, order_cols = self._key
        candidates_df, unchanged_df = split_by_key_bitmap(
            oldest_df, key_cols, updates_df.select(*key_cols)
        )
        value_cols = [name for name in self.columns if name not in key_cols]
        latest_df = greatest_per_key(
            candidates_df.unionByName(updates_df),
            key_cols,
            [*order_cols, "write"],
            value_cols,
        )
        return unchanged_df.select(self.columns).unionByName(latest_df)

    def _scan(self, paths: list[str], partitions: list[str] | None) -> DataFrame:
        if not self._partition_by:
            return self.spark.read.schema(self.schema).parquet(*paths)
        df = self.spark.read.load(
            paths, "parquet", f"{self.schema}, part string", basePath=self.folder
        )
        if partitions is not None:
            df = df.filter(F.col("part").isin(partitions))
        if isinstance(self._partition_by, str):
            # Use the partition value to enable partition pruning. Empty strings read back as null.
            df = df.withColumn(self._partition_by, F.coalesce("part", F.lit("")))
        return df.select(self.columns)

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        number = (
            max(self._writes_by_folder().values(), default=_INITIAL_WRITE).number + 1
        )
        write = _Write(number, mode, label)
        if not _WRITE_NAME.fullmatch(write.name):
            raise ValueError(
                f"a label takes only letters, digits and '_.-', not {label!r}"
            )
        if mode != "append":
            self._store(df, mode, self._path(write))
            return
        # Streams ignore hidden directories, so staging in one makes the append appear atomically.
        staging_dir = f"{self.folder}/.{write.name}"
        self._store(df, mode, staging_dir)
        files.rename(self.spark, staging_dir, self._path(write))

    def _store(self, df: DataFrame, mode: str, path: str) -> None:
        partition_by = self._partition_by
        df = df.select(self.columns)
        if not partition_by:
            df.write.option(_MARK_SUCCESS, True).parquet(path)
            return
        partitioned_df = df.withColumn(
            "part",
            F.col(partition_by) if isinstance(partition_by, str) else partition_by(),
        )
        partitioned_df.write.option(_MARK_SUCCESS, True).partitionBy("part").parquet(
            path
        )
        # An empty partitioned write leaves no data file for other readers to infer the schema from.
        names = files.list_directory(self.spark, path)
        if mode == "replace" and not any(name.startswith("part=") for name in names):
            empty_dataframe(self.spark, self.schema).write.parquet(
                f"{path}/part={OTHER_PARTITION}"
            )


class Warehouse:
    """A collection of tables under one root directory.

    With a ``base``, the raw log, checkpoints, alert log and other input tables take their initial
    rows from that directory or warehouse. Base tables are read in place, not copied, and must not
    change. Configured ``feeds`` are exposed as the ``entity_feeds`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Tables | None = None,
        feeds: Sequence[FeedConfig] = (),
    ) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.root = root
        self._base = base
        self._until = None
        base_tables = INPUT_TABLES if base else ()
        self._first_rows = {
            name: partial(read_table, spark, base, name) for name in base_tables
        }
        if feeds:
            self._first_rows["entity_feeds"] = partial(feeds_table, spark, feeds)

    @classmethod
    def open(cls, spark: SparkSession, settings: Settings) -> "Warehouse":
        """Open the warehouse configured in ``settings``."""
        return cls(spark, settings.warehouse_dir, settings.base_dir, settings.feeds)

    def until(self, label: str) -> "Warehouse":
        """Return a snapshot of the raw log and its models as of a labelled write, for reading only.

        A table that has no write with this label appears in its initial state.
        """
        snapshot = copy(self)
        snapshot._until = label
        return snapshot

    def table(
        self, name: str, schema: str | None = None, key: MergeKey | None = None
    ) -> Table:
        """Return a table by name. Tables outside the catalog require a ``schema``."""
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema or SCHEMAS[name],
            self._first_rows.get(name),
            PARTITIONED_BY.get(name),
            key or _MERGE_KEYS.get(name),
            self._until,
        )

    def read(self, name: str) -> DataFrame:
        """Read all rows of a catalog table."""
        return self.table(name).read()

    def is_up_to_date(self, name: str) -> bool:
        """Return whether a table built by a batch job reflects the entire raw log."""
        table = self.table(name)
        return (
            table.is_written()
            and table.last_label() == self.table("bronze_events").last_label()
        )

    def has_undivided_base(self) -> bool:
        """Return whether the raw log's base is a directory that is not partitioned by entity."""
        if not isinstance(self._base, str | PathLike):
            return False
        names = files.list_directory(self.spark, f"{self._base}/bronze_events.parquet")
        return not any(name.startswith("entity=") for name in names)

    def read_marts(self) -> dict[MartSpec, DataFrame]:
        """Read the four stored marts."""
        return {mart: self.read(mart.name) for mart in MARTS}

    def create_views(self) -> None:
        """Register current snapshots of the logs, checkpoints, typed tables and marts as temp views."""
        for name in (
            "bronze_events",
            "sync_log",
            "sync_state",
            "alert_events",
            *MODEL_TABLES,
        ):
            self.read(name).createOrReplaceTempView(name)
