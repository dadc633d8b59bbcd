"""Builders for small test tables. All records and responses are synthetic."""

import json
from dataclasses import astuple
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from haulkpi.catalog import INPUT_TABLES, SCHEMAS
from haulkpi.config import FeedConfig
from haulkpi.entities import ENTITIES

FEEDS = tuple(
    FeedConfig(entity.name, "data.feed.nodes", "data.feed.pageInfo")
    for entity in ENTITIES
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_request_ids = count(1)


def utc(text: str) -> datetime:
    """Parse a string such as ``03-01 08:00`` as a UTC datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def build_arrow_table(schema: str, rows) -> pa.Table:
    """Build a table from tuples or dicts and a schema name or DDL. Missing columns are null."""
    column_types = dict(
        column.split() for column in SCHEMAS.get(schema, schema).split(", ")
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    fields = {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    return pa.Table.from_pylist(records, pa.schema(fields))


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(folder: Path, **tables) -> Path:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def feed_rows(feeds=FEEDS) -> list[tuple]:
    return [astuple(feed)[:4] for feed in feeds]


def raw(entity: str, record, pulled_at: str = "03-02") -> dict:
    """Build a raw log row. A string ``record`` is treated as already serialized JSON."""
    return {
        "entity": entity,
        "pulled_at": utc(pulled_at),
        "window_start": utc("01-01"),
        "window_end": utc("01-02"),
        "record_json": record if isinstance(record, str) else json.dumps(record),
    }


def page(records, next_cursor=None, **extra) -> str:
    """Build a paginated response body. Without ``next_cursor``, it is the last page."""
    page_info = {"hasNextPage": next_cursor is not None, "endCursor": next_cursor}
    return json.dumps(
        {"data": {"feed": {"nodes": records, "pageInfo": page_info}}, **extra}
    )


def response(
    body, after=None, attempt=1, status=200, entity="tickets", day=1, shard=0
) -> dict:
    """Build an ``api_pages`` row for a one-day window in March."""
    return {
        "request_id": next(_request_ids),
        "entity": entity,
        "window_start": utc(f"03-{day:02}"),
        "window_end": utc(f"03-{day + 1:02}"),
        "shard_id": shard,
        "after_cursor": after,
        "attempt": attempt,
        "fetched_at": utc(f"03-{day + 1:02} 00:05"),
        "http_status": status,
        "body": body,
    }
