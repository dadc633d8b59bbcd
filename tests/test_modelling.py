from datetime import date
from pathlib import Path

import pytest

from haulkpi.catalog import BILLING, MODEL_TABLES, PLANT_OPS
from haulkpi.entities import ENTITIES, TICKETS
from haulkpi.jobs.modelling import refresh_models, update_models
from haulkpi.jobs.upsert import merge_batch, update_current
from haulkpi.operators.silver import parse_typed_rows
from haulkpi.plans.sql import render_sql
from haulkpi.sources.warehouse import Table, Warehouse
from tests.builders import frame, raw, collect_sorted_rows, write_tables
from tests.caching import track_cached_appends
from tests.comparing import assert_same_rows, run_sql
from tests.unruly import generate_fuzz_tables

AS_OF = date(2024, 6, 30)
HISTORY = generate_fuzz_tables(seed=3)["bronze_events"]

# Late-arriving data: a ticket whose service date differs between marts, a ticket with no location
# or hauler, and hauler pay for a date with no new tickets.
LATE_ROWS = [
    raw(
        "tickets",
        {
            "id": "ticket_id-1",
            "locationId": "location_id-1",
            "haulerId": "hauler_id-1",
            "checkInTimestamp": "2024-03-04T01:00:00Z",
            "loadedTimestamp": "2024-03-05T01:00:00Z",
            "dispatchAssignedTimestamp": "2024-03-12T01:00:00Z",
        },
    ),
    raw("tickets", {"id": "bare", "ticketTimestamp": "2024-06-11T01:00:00Z"}),
    raw(
        "hauler_pay",
        {"haulerId": "hauler_id-1", "payDate": "2024-01-31", "expectedAmount": 8},
    ),
]


def assert_models_equal_sql(warehouse, data_dir):
    for name in MODEL_TABLES:
        assert_same_rows(warehouse.read(name), run_sql(render_sql(name), data_dir))


@pytest.fixture
def files_read(monkeypatch) -> list[str]:
    """Record the input files of every DataFrame passed to `Table.replace`."""
    input_files, original_replace = [], Table.replace

    def spy_replace(table, df, label=None):
        input_files.extend(df.inputFiles())
        original_replace(table, df, label)

    monkeypatch.setattr(Table, "replace", spy_replace)
    return input_files


def test_base_partitioned_by_entity_is_not_copied(spark, tmp_path, files_read):
    bronze_path = f"{tmp_path}/base/bronze_events.parquet"
    frame(spark, "bronze_events", LATE_ROWS).write.partitionBy("entity").parquet(
        bronze_path
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", f"{tmp_path}/base")
    refresh_models(warehouse, AS_OF)
    assert all(str(tmp_path) in file for file in files_read)
    assert warehouse.read(TICKETS.table).count() == 2


@pytest.mark.parametrize("copies", [0, 2])
def test_refresh_matches_direct_parsing_for_malformed_and_duplicate_base_rows(
    spark, tmp_path, copies
):
    # Synthetic records, some of them deliberately malformed.
    edge_case_rows = [
        raw(entity, {"id": "a"})
        for entity in ("tickets", "Tickets", "trucks", "", None)
    ]
    edge_case_rows += [
        raw("orders", {}) | {"record_json": text} for text in (None, "", '{"id":', "{}")
    ]
    base_dir = write_tables(tmp_path / "base", bronze_events=edge_case_rows * copies)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(base_dir))
    refresh_models(warehouse, AS_OF)
    for entity in ENTITIES:
        expected_df = parse_typed_rows(warehouse.read("bronze_events"), entity)
        assert collect_sorted_rows(warehouse.read(entity.table)) == collect_sorted_rows(
            expected_df
        )


def test_empty_tables_are_stored_with_their_schema(spark, warehouse):
    refresh_models(warehouse, AS_OF)
    for table in map(warehouse.table, MODEL_TABLES):
        stored_df = spark.read.parquet(table.folder, recursiveFileLookup=True)
        assert (stored_df.dtypes, stored_df.count()) == (table.read().dtypes, 0)


def test_merge_does_not_cache_raw_json(spark, warehouse, monkeypatch):
    cached_by_table = track_cached_appends(monkeypatch)
    batch_df = frame(
        spark, "bronze_events", [raw("tickets", {"id": "a"}), raw("tickets", {})]
    )
    merge_batch(warehouse, TICKETS, batch_df, "only")
    assert cached_by_table == {
        TICKETS.current_table: False,
        TICKETS.unidentified_table: False,
    }
    assert [warehouse.read(name).count() for name in cached_by_table] == [1, 1]


def test_current_table_recovers_from_interrupted_merge(spark, warehouse):
    def ingest_and_upsert(*records):
        batch_df = frame(
            spark, "bronze_events", [raw("tickets", record) for record in records]
        )
        warehouse.table("bronze_events").append(batch_df)
        update_current(warehouse, TICKETS)

    current_table = warehouse.table(TICKETS.current_table)
    ingest_and_upsert({"id": "a", "status": "OPEN"}, {"status": "no id"})
    ingest_and_upsert({"id": "a", "status": "VOID"}, {"id": "b"}, {})
    Path(
        current_table.folder,
        f"write=000002-append-{current_table.last_label()}",
        "_SUCCESS",
    ).unlink()
    ingest_and_upsert({"id": "c"})
    ingest_and_upsert({"id": "a", "status": "CLOSED"}, {"id": "d"})
    update_current(warehouse, TICKETS)

    statuses = dict(collect_sorted_rows(current_table.read(), "ticket_id", "status"))
    assert statuses == {"a": "VOID", "b": "UNKNOWN", "c": "UNKNOWN", "d": "UNKNOWN"}
    assert warehouse.read(TICKETS.unidentified_table).count() == 2
    assert len(list(Path(current_table.folder).iterdir())) == 4


def test_incremental_update_skips_unaffected_month_partitions(spark, warehouse):
    def ingest_and_update(*days):
        tickets = [
            raw("tickets", {"id": day, "ticketTimestamp": f"2024-{day}"})
            for day in days
        ]
        warehouse.table("bronze_events").append(frame(spark, "bronze_events", tickets))
        update_models(warehouse, AS_OF)

    ingest_and_update("01-05", "02-05")
    # Deliberately corrupt the January partition so that any read of it fails.
    (january_file,) = Path(warehouse.table(TICKETS.table).folder).glob(
        "*/part=2024-01-01/*.parquet"
    )
    january_file.write_bytes(b"unreadable")
    ingest_and_update("02-05T10:00:00")
    assert collect_sorted_rows(
        warehouse.read(PLANT_OPS.name), "service_date", "tickets_count"
    ) == [
        (date(2024, 1, 5), 1),
        (date(2024, 2, 5), 2),
    ]


def test_single_ticket_batch_writes_one_current_row_and_one_mart_row(spark, warehouse):
    bronze_table = warehouse.table("bronze_events")
    for rows in (
        HISTORY,
        [raw("tickets", {"id": "new", "ticketTimestamp": "2024-05-05"})],
    ):
        bronze_table.append(frame(spark, "bronze_events", rows))
        update_models(warehouse, AS_OF)
        update_current(warehouse, TICKETS)
    for table in map(warehouse.table, [TICKETS.current_table, PLANT_OPS.name]):
        assert (
            table.read_labelled(bronze_table.last_label()).count()
            == 1
            < table.read().count()
        )


def test_ar_aging_is_recomputed_without_reading_earlier_invoices(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("haulkpi.jobs.modelling.MAX_WRITES", 2)

    def ingest_and_read_billing(as_of, *balances):
        terms = {"dueDate": "2024-03-01"}
        rows = [
            raw("invoices", terms | {"customerId": customer_id, "openBalance": balance})
            for customer_id, balance in balances
        ]
        warehouse.table("bronze_events").append(frame(spark, "bronze_events", rows))
        update_models(warehouse, as_of)
        # Deliberately corrupt the silver invoice files so that reading them again fails.
        for file in Path(warehouse.table("silver_invoices").folder).rglob("*.parquet"):
            file.write_bytes(b"unreadable")
        metric_columns = (
            "ar_current",
            "ar_1_30",
            "ar_90_plus",
            "customers_with_open_ar",
        )
        return collect_sorted_rows(warehouse.read(BILLING.name), *metric_columns)

    assert ingest_and_read_billing(date(2024, 3, 1), ("A", 1), ("B", 0)) == [
        (1, 0, 0, 1)
    ]
    assert ingest_and_read_billing(date(2024, 3, 2), ("A", 2), (None, 4)) == [
        (0, 7, 0, 1)
    ]
    assert ingest_and_read_billing(AS_OF, ("B", 8), ("C", -1)) == [(0, 0, 15, 2)]
    assert warehouse.table("open_ar_totals").write_count() == 1
