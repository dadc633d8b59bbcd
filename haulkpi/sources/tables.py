"""Read input tables from a directory of ``NAME.parquet`` datasets or from a warehouse."""

from collections.abc import Iterable
from os import PathLike
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from haulkpi import files
from haulkpi.catalog import SCHEMAS
from haulkpi.config import ConfigError, FeedConfig
from haulkpi.session import apply_defaults

MAX_FEEDS = 1000


class TableStore(Protocol):
    """A source that reads tables by name, such as a warehouse."""

    def read(self, name: str) -> DataFrame: ...


Tables = str | PathLike | TableStore


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if isinstance(tables, str | PathLike):
        apply_defaults(spark)
        return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")
    return tables.read(name)


def find_multi_file_folder(
    spark: SparkSession, tables: Tables, name: str
) -> str | None:
    """Return a table's directory if it is unpartitioned and has multiple data files, else None."""
    if not isinstance(tables, str | PathLike):
        return None
    table_dir = f"{tables}/{name}.parquet"
    entries = [
        entry
        for entry in files.list_directory(spark, table_dir)
        if not entry.startswith(("_", "."))
    ]
    return (
        table_dir
        if len(entries) > 1 and not any("=" in entry for entry in entries)
        else None
    )


def read_feeds(spark: SparkSession, tables: Tables) -> tuple[FeedConfig, ...]:
    """Load the feed configurations from the ``entity_feeds`` table."""
    rows = read_table(spark, tables, "entity_feeds").take(MAX_FEEDS + 1)
    if len(rows) > MAX_FEEDS:
        raise ConfigError(f"entity_feeds configures more than {MAX_FEEDS} feeds")
    return tuple(FeedConfig(**row.asDict()) for row in sorted(rows))


def feeds_table(spark: SparkSession, feeds: Iterable[FeedConfig]) -> DataFrame:
    """Build the ``entity_feeds`` DataFrame from feed configurations."""
    columns = ("entity", "root_path", "page_info_path", "updated_at_field")
    schema = pa.schema(dict.fromkeys(columns, pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(list(map(vars, feeds)), schema))


def read_file(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a table's rows from Parquet, or from CSV with a header if the path ends in ``.csv``."""
    reader = spark.read.schema(SCHEMAS[name])
    if not path.lower().endswith(".csv"):
        return reader.parquet(path)
    strict_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    return reader.options(escape='"', timeZone="UTC", **strict_options).csv(path)
