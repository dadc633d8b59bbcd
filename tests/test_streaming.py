"""Test that streaming matches batch results despite out-of-order data and replayed batches."""

import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from haulkpi.config import ConfigError
from haulkpi.entities import ENTITIES
from haulkpi.operators.silver import record_id
from haulkpi.plans import streams
from haulkpi.plans.sql import render_sql
from haulkpi.streaming.deliveries import read_deliveries, start_delivery_tracking
from haulkpi.streaming.ingest import rejected_responses, start_ingest
from haulkpi.streaming.kpis import start_kpi_refresh
from haulkpi.streaming.open_balances import open_balances, start_open_balances
from haulkpi.streaming.replay import replay
from haulkpi.streaming.runner import ChangeLog, read_stream
from haulkpi.streaming.shifts import read_shifts, start_shift_tracking
from haulkpi.streaming.yard_hours import read_yard_hours, start_yard_hours
from tests.builders import (
    FEEDS,
    build_arrow_table,
    frame,
    raw,
    collect_sorted_rows,
    write_tables,
)
from tests.caching import track_cached_appends
from tests.comparing import assert_same_rows, run_sql
from tests.unruly import generate_fuzz_tables

TABLES = generate_fuzz_tables(seed=4)

JOBS = {
    "stream_open_ar": (
        start_open_balances,
        lambda warehouse: open_balances(warehouse).read(),
    ),
    "stream_yard_hourly": (start_yard_hours, read_yard_hours),
    "stream_delivery_sla": (start_delivery_tracking, read_deliveries),
    "stream_truck_shifts": (start_shift_tracking, read_shifts),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **TABLES)


def replay_with_a_lost_commit(warehouse, table, start_job):
    """Stream the rows in two batches, deleting the first batch's commit so it is reprocessed."""
    first_df, second_df = (
        frame(warehouse.spark, table, TABLES[table][offset::2]) for offset in (0, 1)
    )
    replay(table, [first_df], warehouse, start_job)
    for commit in Path(warehouse.root).glob("progress/*/commits/*"):
        commit.unlink()
    replay(table, [second_df], warehouse, start_job)


@pytest.mark.parametrize("name", JOBS)
def test_stateful_job(warehouse, folder, name):
    start_job, read_result = JOBS[name]
    replay_with_a_lost_commit(warehouse, "bronze_events", start_job)
    assert_same_rows(read_result(warehouse), run_sql(render_sql(name), folder))


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_truck_shifts", "bronze_events"), ("stream_bronze_ingest", "api_pages")],
)
def test_streams_files_in_place_regardless_of_age(
    spark, warehouse, folder, tmp_path, monkeypatch, name, table
):
    monkeypatch.setattr(streams, "scratch_warehouse", lambda _: warehouse)
    (tmp_path / "entity_feeds.parquet").write_bytes(
        (folder / "entity_feeds.parquet").read_bytes()
    )
    (tmp_path / f"{table}.parquet").mkdir()
    rows = TABLES[table]
    for year, part in enumerate([rows[:5], rows[5:15], rows[15:]], start=1):
        file = tmp_path / f"{table}.parquet" / f"part-{year}.parquet"
        pq.write_table(build_arrow_table(table, part), file)
        os.utime(file, (year * 365 * 86400,) * 2)

    assert_same_rows(
        getattr(streams, name)(spark, tmp_path), run_sql(render_sql(name), folder)
    )
    assert len(list(Path(warehouse.root).glob("progress/*/commits/[0-9]*"))) == 2
    assert not Path(warehouse.root, "landing").exists()


def test_ingest_writes_valid_responses_once_and_records_rejections(warehouse, folder):
    replay_with_a_lost_commit(
        warehouse, "api_pages", partial(start_ingest, feeds=FEEDS)
    )
    ingested_df = warehouse.read("bronze_events").select("*", record_id())
    assert_same_rows(ingested_df, run_sql(render_sql("stream_bronze_ingest"), folder))
    invalid_pages_sql = f"SELECT request_id, status FROM ({render_sql('page_validation')}) WHERE status <> 'ok'"
    rejected_df = rejected_responses(warehouse).read().select("request_id", "status")
    assert_same_rows(rejected_df, run_sql(invalid_pages_sql, folder))


def test_kpi_refresh_rejects_tables_owned_by_batch_jobs(warehouse):
    orders = warehouse.table("silver_orders")
    orders.replace(orders.read())
    with pytest.raises(ConfigError, match="a batch job keeps"):
        start_kpi_refresh(None, warehouse)


def test_late_bronze_event_merges_two_shifts(spark, warehouse):
    bronze = warehouse.table("bronze_events")

    def ingest_and_count_shift_events(*event_times):
        events = [
            raw(
                "dispatch_events",
                {"truckId": "K", "eventTimestamp": f"2024-03-01T{event_time}Z"},
            )
            for event_time in event_times
        ]
        bronze.append(frame(spark, "bronze_events", events))
        stream_df = read_stream(spark, "bronze_events", bronze.folder)
        start_shift_tracking(stream_df, warehouse).awaitTermination()
        return [
            count
            for _, count in collect_sorted_rows(
                read_shifts(warehouse), "shift_start", "event_rows"
            )
        ]

    assert ingest_and_count_shift_events("07:00:00", "11:00:00", "13:00:00.000001") == [
        1,
        1,
        1,
    ]
    assert ingest_and_count_shift_events("09:00:00") == [3, 1]


@pytest.mark.parametrize("job", ["shifts", "kpis"])
def test_failed_writes_retries_and_compactions_do_not_duplicate_rows(
    spark, warehouse, job
):
    bronze = warehouse.table("bronze_events")
    event = raw(
        "dispatch_events", {"truckId": "K", "eventTimestamp": "2024-03-01T07:00:00Z"}
    )
    events_df = frame(
        spark, "bronze_events", [event, raw("invoices", {"openBalance": 1})]
    )

    def run_and_collect_totals():
        start_job = start_shift_tracking if job == "shifts" else start_kpi_refresh
        start_job(
            read_stream(spark, "bronze_events", bronze.folder), warehouse
        ).awaitTermination()
        if job == "shifts":
            return collect_sorted_rows(read_shifts(warehouse), "event_rows")
        return collect_sorted_rows(
            warehouse.read("gold_billing_ar_daily"), "total_open_ar"
        )

    bronze.append(events_df, "first")
    Path(bronze.folder, "write=000001-append-first", "_SUCCESS").unlink()
    bronze.append(events_df, "first")
    assert run_and_collect_totals() == [(1,)]
    with pytest.raises(PySparkException):
        bronze.append(
            events_df.repartition(2).filter(F.assert_true(F.rand() < 0).isNull()),
            "second",
        )
    bronze.append(events_df, "second")
    bronze.compact_recent(max_writes=1)
    bronze.compact()
    assert run_and_collect_totals() == [(2,)]


def test_new_invoice_version_retracts_previous_balance(spark, warehouse):
    def ingest_and_collect_balances(day, customer_id, balance):
        invoice = {"id": "N", "customerId": customer_id, "openBalance": balance}
        version = raw("invoices", invoice | {"lastUpdatedAt": f"2024-03-0{day}"})
        batch_df = frame(spark, "bronze_events", [version])
        replay("bronze_events", [batch_df], warehouse, start_open_balances)
        return collect_sorted_rows(
            open_balances(warehouse).read(), "customer_id", "total_open_ar"
        )

    assert ingest_and_collect_balances(2, "C1", 100) == [("C1", 100)]
    assert ingest_and_collect_balances(3, "C2", 40) == [("C2", 40)]
    assert ingest_and_collect_balances(4, "C2", 0) == []
    assert ingest_and_collect_balances(1, "C1", 100) == []


def test_change_log_compaction_keeps_latest_row_per_key(spark, warehouse):
    schema = "key string, value bigint"
    log = ChangeLog(warehouse, "counts", schema, ["key"], compact_after=2)
    for batch_id, rows in enumerate(
        [[("a", 9), (None, 1)], [("a", 2)], [(None, 3), ("b", 4)]]
    ):
        log.record(frame(spark, schema, rows), batch_id)
    assert collect_sorted_rows(log.read()) == [(None, 3), ("a", 2), ("b", 4)]
    assert len(log.table.labels()) <= 2


def test_kpi_stream_does_not_cache_raw_json(spark, warehouse, monkeypatch):
    from_cache = track_cached_appends(monkeypatch)
    bronze_df = frame(
        spark, "bronze_events", [raw(entity.name, {"id": "a"}) for entity in ENTITIES]
    )
    replay("bronze_events", [bronze_df], warehouse, start_kpi_refresh)
    for entity in ENTITIES:
        assert collect_sorted_rows(warehouse.read(entity.table), entity.key) == [("a",)]
        assert not from_cache[entity.table]
