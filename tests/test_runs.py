"""End-to-end run tests on a small history. All records and responses are synthetic."""

from datetime import date

import pytest

from haulkpi.plans.runs import period_rebuild, scheduled_runs
from tests.builders import (
    feed_rows,
    page,
    raw,
    response,
    collect_sorted_rows,
    utc,
    write_tables,
)


def ticket(ticket_id, day="03-01", yard="north") -> dict:
    return {
        "id": ticket_id,
        "locationId": yard,
        "ticketTimestamp": day and f"2024-{day}",
    }


def count_table_scans(df, table: str) -> int:
    """Count the Parquet scans of a table in the DataFrame's physical plan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return sum(
        table in scan.relation().location().rootPaths().toString() for scan in scans
    )


def test_scheduled_runs_scan_history_once_and_report_cumulative_counts(spark, tmp_path):
    history = [raw("tickets", ticket("a"))] * 2 + [
        raw(None, {}) | {"record_json": None}
    ]
    tables_dir = write_tables(
        tmp_path,
        bronze_events=history,
        entity_feeds=feed_rows(),
        api_pages=[
            response(page([])),
            response(page([ticket("a"), ticket(None, "03-02")]), day=2),
        ],
    )
    # The first run ingests no rows, and the last one repeats an earlier end time.
    schedule = [utc("03-02"), utc("03-03"), utc("03-02")]
    runs_df = scheduled_runs(spark, str(tables_dir), schedule, ["tickets"])
    assert collect_sorted_rows(
        runs_df, "run_end", "rows_landed", "bronze_rows", "plant_rows"
    ) == [
        (utc("03-02"), 0, 3, 1),
        (utc("03-02"), 0, 5, 2),
        (utc("03-03"), 2, 5, 2),
    ]
    assert count_table_scans(runs_df, "bronze_events.parquet") == 1


@pytest.mark.parametrize(
    ("status", "expected"),
    [
        (200, [("Unknown", 1, 1), ("north", 1, 2), ("south", 0, 1), ("west", 0, 0)]),
        (500, [("Unknown", 1, 1), ("north", 1, 1), ("west", 0, 0)]),
    ],
)
def test_backfill_does_not_reparse_existing_tickets(spark, tmp_path, status, expected):
    history = [
        ticket("a"),
        ticket("a"),
        ticket("b", yard=None),
        ticket(None, yard="west"),
    ]
    history += [ticket("undated", day=None), "deliberately not JSON"]
    backfill_page = page([ticket("a"), ticket("c"), ticket("a", yard="south")])
    tables_dir = write_tables(
        tmp_path,
        bronze_events=[raw("tickets", record) for record in history],
        entity_feeds=feed_rows(),
        api_pages=[response(backfill_page, status=status)],
    )
    daily_df = period_rebuild(spark, str(tables_dir), utc("03-01"), utc("03-02"))
    counts = collect_sorted_rows(
        daily_df, "service_date", "location_id", "tickets_before", "tickets_count"
    )
    assert counts == [(date(2024, 3, 1), *row) for row in expected]
    assert count_table_scans(daily_df, "bronze_events") == 0
