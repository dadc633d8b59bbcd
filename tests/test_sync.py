import json
from pathlib import Path

import pytest

from haulkpi.config import ConfigError, Settings
from haulkpi.jobs.sync import SyncFailure, recorded_source, run_sync
from haulkpi.sources.warehouse import Table, Warehouse
from tests.builders import (
    FEEDS,
    frame,
    page,
    raw,
    response,
    collect_sorted_rows,
    utc,
    write_tables,
)

END = utc("03-04")
ENTITIES = ["tickets", "orders", "customers"]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def settings(tmp_path):
    checkpoints = [
        (entity, utc("03-01")) for entity in ("tickets", "orders", "retired")
    ]
    existing_rows = [raw("retired", 0)]
    base_dir = write_tables(
        tmp_path / "base", bronze_events=existing_rows, sync_state=checkpoints
    )
    directories = (str(tmp_path / name) for name in ("warehouse", "output"))
    return Settings(*directories, base_dir=str(base_dir), feeds=FEEDS)


@pytest.fixture
def source(spark):
    """Replay an empty last ticket window, a failed second order window and no customer responses."""
    responses = [
        response(page([1, 2]), day=1),
        response(page([2]), day=2),
        response(page([3]), day=2, shard=1),
        response(page([]), day=3),
        response(page([4]), entity="orders", day=1),
        response(page([5]), entity="orders", day=2),
        response(None, status=500, entity="orders", day=2, shard=1),
        response(page([6]), entity="orders", day=3),
    ]
    return recorded_source(frame(spark, "api_pages", responses))


def assert_synced_once(spark, settings):
    warehouse = Warehouse.open(spark, settings)
    assert collect_sorted_rows(warehouse.read("bronze_events"), "record_json") == list(
        zip("012234")
    )
    assert dict(collect_sorted_rows(warehouse.read("sync_state"))) == {
        "tickets": END,
        "orders": utc("03-02"),
        "retired": utc("03-01"),
    }
    manifest = Path(settings.output_dir, "manifests", "sync_20240304_000000.json")
    assert json.loads(manifest.read_text()) == {
        "customers": 0,
        "orders": 1,
        "tickets": 4,
    }


def test_sync_ingests_each_entity_until_first_failed_window(spark, settings, source):
    result = run_sync(spark, settings, source, end=END, entities=ENTITIES)
    assert_synced_once(spark, settings)
    assert result.stops == [
        SyncFailure("customers", utc("03-03"), "no_response"),
        SyncFailure("orders", utc("03-02"), "exhausted"),
    ]
    assert result.failed_windows.count() == 2

    rerun_result = run_sync(spark, settings, source, end=END, entities=ENTITIES)
    assert set(rerun_result.rows_landed.values()) == {0}
    assert_synced_once(spark, settings)


@pytest.mark.parametrize("table", ["sync_log", "bronze_events", "sync_state"])
def test_sync_recovers_from_crash_during_any_write(
    spark, settings, source, monkeypatch, table
):
    original_write = Table._write

    def crash_before_success_marker(self, *args):
        original_write(self, *args)
        if self.folder.endswith(table):
            next(Path(self.folder).glob("*/_SUCCESS")).unlink()
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_write", crash_before_success_marker)
        run_sync(spark, settings, source, end=END, entities=ENTITIES)
    run_sync(spark, settings, source, end=END, entities=ENTITIES)
    assert_synced_once(spark, settings)


def test_backfill_reingests_records_without_affecting_other_entities(
    spark, settings, source
):
    run_sync(spark, settings, source, end=END, entities=["tickets"])
    run_sync(
        spark,
        settings,
        source,
        start=utc("03-01"),
        end=utc("03-02"),
        entities=["tickets"],
    )
    warehouse = Warehouse.open(spark, settings)
    assert collect_sorted_rows(warehouse.read("bronze_events"), "record_json") == list(
        zip("0112223")
    )
    checkpoints = dict(collect_sorted_rows(warehouse.read("sync_state")))
    assert (checkpoints["tickets"], checkpoints["orders"]) == (
        utc("03-02"),
        utc("03-01"),
    )


def test_unknown_entities_are_rejected_before_anything_is_read(settings):
    with pytest.raises(ConfigError, match="Tickets, trucks"):
        run_sync(
            None, settings, None, end=END, entities=["orders", "trucks", "Tickets"]
        )
