"""Tests for marts, alerts and dashboards, using a few typed rows and hand-calculated results."""

import json
from datetime import date

import pytest

from haulkpi.catalog import BILLING, DISPATCH, HAULERS, MARTS, PLANT_OPS
from haulkpi.config import AlertThresholds
from haulkpi.entities import HAULER_PAY, INVOICES, TICKETS
from haulkpi.jobs.alerting import post_digest, run_alerts
from haulkpi.operators import alerts, dashboards
from haulkpi.operators.marts import build_mart, dispatch_daily, lane_throughput
from tests.builders import build_arrow_table, frame, collect_sorted_rows, utc
from tests.comparing import assert_same_rows

FIRST = date(2024, 3, 1)
SECOND = date(2024, 3, 2)
AS_OF = date(2024, 6, 30)
UNREACHABLE_THRESHOLDS = AlertThresholds(1e9, 1e9, 1e9, 1e9)

EXPECTED = {
    PLANT_OPS: [
        (FIRST, "L1", 3, 75.0, 3.0, 7.5, 0.5, 2, 10, 0.3),
        (FIRST, "Unknown", 1, 100.0, 10.0, 6.25, 1.0, 0, None, None),
    ],
    DISPATCH: [
        (FIRST, "L1", 3, 150.0, 0.25, 2, 2),
        (SECOND, "Unknown", 1, 91.0, 0.0, 1, 0),
    ],
    BILLING: [(AS_OF, 11050.125, 100, 200, 300, 400, 10000.125, 3)],
    HAULERS: [
        (FIRST, "H1", 2, 2, 450, 200, 95, 52.5),
        (FIRST, "H2", 1, 1, None, None, None, None),
        (SECOND, None, 1, 1, 91, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def tickets(spark):
    def parse_times(text: str):
        return [
            (
                None
                if token == "never"
                else utc(token if "T" in token else f"03-01T{token}")
            )
            for token in text.split()
        ]

    return frame(
        spark,
        "ticket_id string, location_id string, lane_id string, truck_id string, hauler_id string, "
        "target_weight double, net_weight double, check_in_ts timestamp, loaded_ts timestamp, "
        "ticket_ts timestamp, dispatch_assigned_ts timestamp, pod_ts timestamp",
        [
            (
                "t1",
                "L1",
                "A",
                "K1",
                "H1",
                20,
                20.5,
                *parse_times("08:00:59 08:30 08:35 07:30 09:00:59"),
            ),
            (
                "t2",
                "L1",
                "A",
                "K2",
                "H1",
                20,
                22,
                *parse_times("08:59 10:59 11:00 08:30 11:30"),
            ),
            (
                "t2",
                "L1",
                "A",
                "K2",
                "H1",
                20,
                22,
                *parse_times("08:59 10:59 11:00 08:30 11:30"),
            ),
            (
                "t3",
                "L1",
                "B",
                "K1",
                "H2",
                0,
                18,
                *parse_times("09:05 09:35 09:40 09:00 never"),
            ),
            (
                "t4",
                None,
                None,
                "K3",
                None,
                16,
                15,
                *parse_times("22:00 23:40 23:50 23:00 03-02T00:31"),
            ),
            ("t5", "L1", "A", "K1", "H1", 20, 20),
        ],
    )


@pytest.fixture(scope="module")
def marts(spark):
    return {mart: frame(spark, mart.name, rows) for mart, rows in EXPECTED.items()}


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_matches_expected_schema_and_rows(spark, tickets, marts, mart):
    pay_df = frame(
        spark,
        "hauler_id string, expected_amount double, paid_amount double, pay_date date",
        [
            ("H1", 100, 95, FIRST),
            ("H1", 100, None, FIRST),
            ("H2", 80, 80, date(2024, 3, 8)),
        ],
    )
    invoices_df = frame(
        spark,
        "customer_id string, due_date date, open_balance double",
        [
            ("C1", AS_OF, 100),
            ("C1", date(2024, 5, 31), 200),
            ("C2", date(2024, 5, 30), 300),
            ("C2", date(2024, 4, 1), 400),
            ("C3", date(2024, 3, 31), 10000.125),
            (None, None, 50),
            ("C4", date(2024, 1, 1), 0),
            ("C4", date(2024, 1, 1), -25),
        ],
    )
    silver_dfs = {TICKETS: tickets, HAULER_PAY: pay_df, INVOICES: invoices_df}
    mart_df = build_mart(
        mart, lambda entity, *columns: silver_dfs[entity].select(*columns), AS_OF
    )
    assert mart_df.dtypes == marts[mart].dtypes
    assert_same_rows(mart_df, build_arrow_table(mart.name, EXPECTED[mart]))


def test_lane_throughput_counts_each_lane_once(tickets):
    assert collect_sorted_rows(lane_throughput(tickets))[0] == (FIRST, "L1", 3, 4, 0.75)


def test_on_time_delivery_threshold_is_configurable(tickets):
    assert collect_sorted_rows(
        dispatch_daily(tickets, 180), "on_time_delivery_rate"
    ) == [(0.75,), (1.0,)]


def test_digest_orders_alerts_by_rule_then_newest_first(warehouse, marts, tmp_path):
    alerts_df = run_alerts(warehouse, utc("06-30 06:00"), marts=marts)
    ((tenant, count, body, payload),) = collect_sorted_rows(
        post_digest(alerts_df, "north", str(tmp_path), utc("06-30 06:00"))
    )
    assert body.split("\n") == [
        "HIGH | yard_congestion | 2024-03-01 location=Unknown avg_time_in_yard=100.0m",
        "MEDIUM | load_variance | 2024-03-01 location=L1 avg_load_variance_pct=7.50",
        "MEDIUM | load_variance | 2024-03-01 location=Unknown avg_load_variance_pct=6.25",
        "HIGH | late_deliveries | 2024-03-02 location=Unknown avg_delivery_minutes=91.0",
        "HIGH | late_deliveries | 2024-03-01 location=L1 avg_delivery_minutes=150.0",
        "HIGH | ar_aging_risk | 2024-06-30 ar_90_plus=10000.12",
    ]
    assert (tenant, count) == ("north", 6)
    assert json.loads(payload)["triggeredAt"] == "2024-06-30T06:00:00Z"
    assert (tmp_path / "outbox" / "alerts_20240630_060000").is_dir()


def test_breaches_are_logged_once_per_run_label(warehouse, marts):
    for label in ("monday", "tuesday", "tuesday"):
        run_alerts(warehouse, utc("06-30"), marts=marts, label=label)
    assert warehouse.read("alert_events").count() == 12


def test_nothing_is_written_without_alerts(warehouse, marts, tmp_path):
    alerts_df = run_alerts(warehouse, utc("06-30"), UNREACHABLE_THRESHOLDS, marts)
    assert post_digest(alerts_df, "north", str(tmp_path), utc("06-30")).isEmpty()
    assert not list(tmp_path.iterdir())


def test_rule_keeps_latest_breaches_and_rounds_like_printf(spark):
    minutes = [80.25, 80.75, 80.35, 1234567.05, 1e12] * 5
    daily_rows = [
        (date(2024, 3, 31 - offset), "L", 1, value)
        for offset, value in enumerate(minutes)
    ]
    breaches_df = alerts.find_breaches(
        frame(spark, PLANT_OPS.name, daily_rows), alerts.YARD_CONGESTION
    )
    expected = [
        f"{day} location=L avg_time_in_yard={value:.1f}m"
        for day, *_, value in daily_rows[:20]
    ]
    assert collect_sorted_rows(breaches_df, "details") == sorted(zip(expected))


def test_headlines_show_formatted_kpis(marts):
    assert dict(
        collect_sorted_rows(dashboards.build_headlines(marts), "metric", "shown")
    ) == {
        "tickets_count": "3",
        "avg_time_in_yard_minutes": "75.0",
        "tickets_per_lane_hour": "0.30",
        "deliveries": "1",
        "on_time_delivery_rate": "0.0%",
        "avg_delivery_minutes": "91.0",
        "total_open_ar": "$11,050.12",
        "ar_90_plus": "$10,000.12",
        "customers_with_open_ar": "3",
    }


def test_scorecard_accepts_custom_targets(marts):
    targets = {
        HAULERS: (dashboards.Target("paid", "paid_pay", 95 + 1e-10, is_floor=True),)
    }
    scores = collect_sorted_rows(
        dashboards.build_scorecard(marts, targets), "group_id", "met"
    )
    assert scores == [(None, None), ("H1", True), ("H2", None)]
