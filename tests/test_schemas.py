import json

import pytest

from haulkpi.config import ConfigError
from haulkpi.jobs import schema_guard
from haulkpi.operators import schemas
from tests.builders import frame, collect_sorted_rows, utc


def schema(*types):
    type_definitions = [
        {"name": name, "fields": fields and [{"name": field} for field in fields]}
        for name, fields in types
    ]
    return {"types": type_definitions}


def snapshot(snapshot_id, baseline_id, api_schema):
    body = json.dumps({"data": {"__schema": api_schema}})
    return snapshot_id, baseline_id, "test", utc(f"03-0{snapshot_id}"), body


BASELINE = schema(
    ("Truck", ["id"]), ("Ticket", ["net", "id"]), ("Empty", []), ("Color", None)
)
CANDIDATE = schema(("Ticket", ["id", "gross"]))
EXPECTED_ISSUES = [
    "Type removed: Empty",
    "Type removed: Truck",
    "Field removed: Truck.id",
    "Field removed: Ticket.net",
]


def test_check_lists_removals_in_order_and_reports_uncompared_snapshots(spark):
    snapshots = [
        snapshot(1, None, BASELINE),
        snapshot(2, 1, CANDIDATE),
        snapshot(3, 1, None),
        snapshot(4, 3, CANDIDATE),
        snapshot(5, 99, CANDIDATE),
        snapshot(6, 6, BASELINE),
    ]
    result = schema_guard.check_snapshots(frame(spark, "schema_snapshots", snapshots))
    assert collect_sorted_rows(result.issues, "issue_no", "issue") == list(
        enumerate(EXPECTED_ISSUES, start=1)
    )
    assert collect_sorted_rows(result.uncompared, "snapshot_id", "reason") == [
        (3, "snapshot_unreadable"),
        (4, "baseline_unreadable"),
        (5, "baseline_missing"),
    ]


def test_duplicate_type_keeps_first_position_and_last_fields(spark):
    schema_with_duplicates = schema(
        ("A", None), ("A", ["old"]), ("", ["x"]), ("A", ["b", "b", "", 5]), ("A", None)
    )
    snapshots_df = frame(
        spark, "schema_snapshots", [snapshot(1, None, schema_with_duplicates)]
    )
    summaries_df = schemas.summarize_snapshots(snapshots_df)
    assert collect_sorted_rows(schemas.build_schema_catalog(summaries_df)) == [
        (1, "A", "b", 2)
    ]


def test_saved_snapshot_is_stored_once_and_used_as_baseline(spark, tmp_path):
    snapshot_dir = str(tmp_path)
    candidate_df = frame(spark, "schema_snapshots", [snapshot(4, None, CANDIDATE)])
    with pytest.raises(ConfigError, match="save a snapshot first"):
        schema_guard.with_stored_baseline(candidate_df, snapshot_dir)

    responses = [
        snapshot(1, None, {}),
        snapshot(2, None, BASELINE),
        snapshot(3, None, None),
    ]
    for _ in range(2):
        statuses_df = schema_guard.save_snapshots(
            frame(spark, "schema_snapshots", responses), snapshot_dir
        )
    assert collect_sorted_rows(statuses_df) == [
        (1, "ok", 0),
        (2, "ok", 4),
        (3, "no_schema", None),
    ]
    stored = collect_sorted_rows(
        schema_guard.load_snapshots(spark, snapshot_dir), "snapshot_id", "schema"
    )
    assert [(snapshot_id, json.loads(text)) for snapshot_id, text in stored] == [
        (1, {}),
        (2, BASELINE),
    ]

    result = schema_guard.check_snapshots(
        schema_guard.with_stored_baseline(candidate_df, snapshot_dir)
    )
    assert collect_sorted_rows(result.issues, "issue_no", "issue") == list(
        enumerate(EXPECTED_ISSUES, start=1)
    )


def test_impact_includes_only_removed_fields_used_by_models(spark):
    baseline = schema(
        ("Ticket", ["id", "loadedTimestamp", "order", "unread"]),
        ("HaulerPay", ["paidAmount"]),
        ("Truck", ["id"]),
    )
    snapshots = [
        snapshot(1, None, baseline),
        snapshot(2, 1, schema(("Ticket", ["id"]))),
    ]
    issues_df = schema_guard.check_snapshots(
        frame(spark, "schema_snapshots", snapshots)
    ).issues
    plant_mart = "gold_plant_ops_daily"
    hauler_mart = "gold_hauler_productivity_daily"
    columns = ("field_name", "table_name", "column_name", "is_fallback", "marts")
    assert collect_sorted_rows(schemas.find_affected_columns(issues_df), *columns) == [
        (
            "loadedTimestamp",
            "silver_tickets",
            "loaded_ts",
            False,
            f"{plant_mart}, {hauler_mart}",
        ),
        ("order", "silver_tickets", "order_id", True, ""),
        ("paidAmount", "silver_hauler_pay", "paid_amount", False, hauler_mart),
    ]
