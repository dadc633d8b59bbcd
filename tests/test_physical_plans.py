"""Tests for physical plan properties that only affect performance at scale."""

import random
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.entities import TICKETS
from haulkpi.operators.relational import join_dimension, split_by_key_bitmap
from haulkpi.operators.silver import get_latest_records, parse_typed_rows
from haulkpi.plans import find_queries
from tests.builders import frame, raw, collect_sorted_rows, write_tables
from tests.measuring import measure_shuffles


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, **settings):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in settings.items()
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def test_large_notes_on_records_without_ties_do_not_increase_shuffle_size(spark):
    def measure_shuffle_bytes(note_bytes):
        notes = (random.Random(n).randbytes(note_bytes).hex() for n in range(200))
        events = [
            raw("tickets", {"id": n % 100, "note": note})
            for n, note in enumerate(notes)
        ]
        events += [raw("tickets", {"id": "tied", "status": status}) for status in "ab"]
        latest_df = get_latest_records(
            frame(spark, "bronze_events", events), TICKETS, "status"
        )
        return sum(sum(sizes) for _, sizes in measure_shuffles(latest_df))

    assert 0 < measure_shuffle_bytes(5000) <= 1.1 * measure_shuffle_bytes(0)


@pytest.mark.parametrize(
    ("name", "entity"),
    [
        ("repeat_impact", "tickets"),
        ("weight_corrections", "tickets"),
        ("ar_aging_history", "invoices"),
        ("customer_history", "customers"),
    ],
)
def test_history_queries_do_not_shuffle_notes(spark, tmp_path, name, entity):
    def build_version(index, note_bytes):
        day = f"2024-03-0{1 + index // 100}"
        note = random.Random(index).randbytes(note_bytes).hex()
        fields = {"netWeight": index, "openBalance": index, "ticketTimestamp": day}
        return raw(
            entity, {"id": index % 100, "lastUpdatedAt": day, "note": note, **fields}
        )

    def measure_shuffle_bytes(note_bytes):
        events = [build_version(index, note_bytes) for index in range(200)]
        data_dir = write_tables(tmp_path / str(note_bytes), bronze_events=events)
        return sum(
            sum(sizes)
            for _, sizes in measure_shuffles(find_queries()[name](spark, str(data_dir)))
        )

    assert 0 < measure_shuffle_bytes(5000) <= 2 * measure_shuffle_bytes(0)


def test_headlines_aggregate_only_the_displayed_group(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    queries = find_queries()

    def count_shuffled_rows(name):
        return sum(
            row_count
            for row_count, _ in measure_shuffles(queries[name](spark, data_dir))
        )

    assert 20 * count_shuffled_rows("latest_plant_kpis") < count_shuffled_rows(
        "gold_plant_ops_daily"
    )
    assert 20 * count_shuffled_rows("latest_dispatch_kpis") < count_shuffled_rows(
        "gold_dispatch_daily"
    )


def test_response_is_parsed_once_for_validation(spark, data_root):
    pages_df = find_queries()["page_validation"](spark, str(data_root / "sf0.001"))
    plan = executed_plan(pages_df.filter("status = 'ok'"))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_bronze_scan_uses_partition_and_column_pruning(spark, warehouse):
    bronze_table = warehouse.table("bronze_events")
    bronze_table.append(
        frame(spark, "bronze_events", [raw("tickets", {}), raw("orders", {})])
    )
    plan = executed_plan(parse_typed_rows(bronze_table.read(), TICKETS, "status"))
    assert re.search(r"PartitionFilters: \[[^]]*= tickets", plan)
    assert "ReadSchema: struct<record_json:string>" in plan


def test_dimension_join_splits_skewed_key_when_too_large_to_broadcast(spark):
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    facts_df = spark.range(60_000, numPartitions=8).select(
        join_key, F.sha1(F.hex("id")).alias("filler")
    )
    dimension_df = spark.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
    with configured(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_advisoryPartitionSizeInBytes="64k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="64k",
        adaptive_skewJoin_skewedPartitionFactor=2,
    ):
        assert "skew=true" in executed_plan(
            join_dimension(facts_df, dimension_df, "key")
        )
        assert "skew=true" not in executed_plan(
            facts_df.join(dimension_df, "key", "left")
        )


def test_split_by_key_bitmap_shuffles_only_the_bitmap_and_preserves_all_rows(spark):
    df = spark.range(1000).select(F.nullif(F.col("id") % 500, F.lit(0)).alias("key"))
    lookup_keys = [(None,), (7,), (8,), (9999,)]
    candidates_df, unmatched_df = split_by_key_bitmap(
        df, ["key"], frame(spark, "key bigint", lookup_keys)
    )
    assert collect_sorted_rows(candidates_df) == [
        key for key in lookup_keys[:3] for _ in range(2)
    ]
    assert unmatched_df.count() == 994
    plan_above_broadcast, broadcast_node, _ = executed_plan(unmatched_df).partition(
        "BroadcastExchange"
    )
    assert broadcast_node and "Exchange" not in plan_above_broadcast
