"""Compare a DataFrame with a DuckDB reference result computed from the same input files."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

JSON_COLUMNS = ("record_json", "payload")


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows are equal, ignoring row order. JSON is compared by value."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} is not {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = [
        tuple(_normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    ]
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _normalize_value(column: str, value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if column in JSON_COLUMNS:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
