from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from haulkpi.scratch import divided_by, materialize
from haulkpi.session import RUNTIME_SETTINGS
from haulkpi.sources.warehouse import Warehouse
from tests.builders import frame, raw, collect_sorted_rows, write_tables


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers", "id bigint")


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.is_written()
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().isEmpty()


def test_read_returns_last_replacement_and_subsequent_appends(spark, table):
    table.append(spark.range(0, 1), "a")
    before_df = table.read()
    table.replace(table.read().select((F.col("id") + 10).alias("id")), "b")
    table.append(spark.range(2, 3), "c")
    table.append(spark.range(3, 4), "c")
    assert collect_sorted_rows(table.read()) == [(2,), (10,)]
    assert collect_sorted_rows(table.read_since("b")) == [(2,)]
    assert table.read_since("a") is None
    assert collect_sorted_rows(before_df) == [(0,)]
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "write=000001-append-a"
    ]


def test_warehouse_supports_time_travel_by_write_label(spark, warehouse, table):
    table.append(spark.range(0, 1), "a")
    table.append(spark.range(1, 2), "b")
    table.replace(spark.range(2, 3), "c")
    for label, ids in {"a": [0], "b": [0, 1], "c": [2], "unknown": []}.items():
        snapshot = warehouse.until(label).table("numbers", table.schema)
        assert collect_sorted_rows(snapshot.read()) == list(zip(ids))
    assert collect_sorted_rows(warehouse.table("numbers", table.schema).read()) == [
        (2,)
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull()), "retried"
        )
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert not table.has("retried")
    table.replace(spark.range(7, 8), "retried")
    assert collect_sorted_rows(table.read()) == [(7,)]


def test_rejects_path_traversal_in_write_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_base_tables_are_read_in_place(spark, tmp_path):
    base_dir = write_tables(tmp_path / "base", bronze_events=[raw("tickets", {})])
    bronze = Warehouse(spark, str(tmp_path / "warehouse"), str(base_dir)).table(
        "bronze_events"
    )
    bronze.append(
        frame(spark, "bronze_events", [raw("", {}), raw("007", {}), raw("a/b=c", {})])
    )
    bronze.append(bronze.read().limit(0))
    assert collect_sorted_rows(bronze.read(), "entity") == [
        ("",),
        ("007",),
        ("a/b=c",),
        ("tickets",),
    ]


def test_warehouse_supports_base_warehouse_and_sql_views(spark, warehouse, tmp_path):
    single_row_df = frame(spark, "bronze_events", [raw("tickets", {})])
    warehouse.table("bronze_events").append(single_row_df)
    overlay = Warehouse(spark, str(tmp_path / "trial"), warehouse)
    overlay.table("bronze_events").append(single_row_df)
    assert (
        warehouse.read("bronze_events").count(),
        overlay.read("bronze_events").count(),
    ) == (1, 2)

    warehouse.create_views()
    assert collect_sorted_rows(spark.sql("SELECT entity FROM bronze_events")) == [
        ("tickets",)
    ]


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_root = Path(urlparse(spark.sparkContext.getCheckpointDir()).path).parent
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(checkpoint_root)


def test_divided_by_preserves_parallelism_and_cleans_up(spark):
    kind = (F.col("id") % 3).cast("string")
    df = spark.range(3000, numPartitions=50).withColumn("kind", kind)
    original_conf = spark.conf.getAll
    with divided_by(df, "kind", ["0", "1"]) as partitioned_df:
        partition_counts_df = (
            partitioned_df.filter("kind = '1'").groupBy(F.spark_partition_id()).count()
        )
        assert collect_sorted_rows(partition_counts_df, "count") == [(20,)] * 50
        temp_files = [Path(urlparse(file).path) for file in partitioned_df.inputFiles()]
        assert {file.parent.name for file in temp_files} == {"kind=0", "kind=1"}
    assert not any(file.exists() for file in temp_files)
    assert spark.conf.getAll == original_conf


def test_runtime_settings_apply_only_to_unset_keys_of_external_session(spark, tmp_path):
    session, (overridden_key, *unset_keys) = spark.newSession(), RUNTIME_SETTINGS
    session.conf.set(overridden_key, "false")
    for key in unset_keys:
        session.conf.unset(key)
    Warehouse(session, str(tmp_path))
    applied = {key: session.conf.get(key) for key in RUNTIME_SETTINGS}
    assert applied == RUNTIME_SETTINGS | {overridden_key: "false"}


def test_compaction_merges_small_recent_writes_and_skips_large_write(spark, table):
    table.append(spark.range(100, 50_000), "large")
    for index in range(6):
        table.append(spark.range(index, index + 1, numPartitions=1), f"small-{index}")
        table.compact_recent(max_writes=4)
        assert table.labels()[1] == "large" and table.write_count() <= 3
    assert collect_sorted_rows(table.read_since("large")) == [
        (index,) for index in range(6)
    ]
    assert table.last_label() == "small-5" and table.has("small-0")
