"""Test queries on small synthetic datasets against hand-calculated expected results."""

import json
import math
from datetime import date

import pytest

from haulkpi.plans import find_queries
from tests.builders import (
    FEEDS,
    feed_rows,
    page,
    raw,
    response,
    collect_sorted_rows,
    utc,
    write_tables,
)

MARCH, APRIL, JUNE = (date(2024, month, 1) for month in (3, 4, 6))
CONVERSION_FACTORS = [(1, "sand", "yd", 1.5)]
TIMESTAMP_FIELDS = {
    "checked_in": "checkInTimestamp",
    "loaded": "loadedTimestamp",
    "issued": "ticketTimestamp",
    "assigned": "dispatchAssignedTimestamp",
    "delivered": "podTimestamp",
    "at": "eventTimestamp",
    "updated": "lastUpdatedAt",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *bronze, **tables):
        write_tables(tmp_path, bronze_events=bronze, **tables)
        return find_queries()[name](spark, str(tmp_path))

    return run_query


def record(record_id, **fields):
    timestamps = {
        TIMESTAMP_FIELDS[name]: utc(fields.pop(name)).isoformat()
        for name in TIMESTAMP_FIELDS.keys() & fields
    }
    return {"id": record_id, **fields, **timestamps}


def row_of(entity):
    return lambda record_id, **fields: raw(entity, record(record_id, **fields))


ticket, order, event, customer, invoice, pay = map(
    row_of,
    ["tickets", "orders", "dispatch_events", "customers", "invoices", "hauler_pay"],
)


def sand(ticket_id, yards, **fields):
    return ticket(
        ticket_id, productId="sand", unitOfMeasure=" YD", netWeight=yards, **fields
    )


def test_pay_reconciliation_has_five_statuses(run):
    bronze = [ticket(ticket_id, haulerId="H") for ticket_id in ("a", "b", "c")] + [
        ticket("d")
    ]
    bronze += [
        pay(n, ticketId="a", haulerId="H", expectedAmount=10, paidAmount=9)
        for n in (1, 2)
    ]
    bronze += [
        pay(3, ticketId="b", haulerId="X", paidAmount=5),
        pay(4, ticketId="e", paidAmount=1),
    ]
    assert collect_sorted_rows(run("pay_reconciliation", *bronze)) == [
        ("a", "H", 2, 20, 18, "matched"),
        ("b", "H", 1, None, 5, "hauler_mismatch"),
        ("c", "H", 0, None, None, "unpaid"),
        ("d", None, 0, None, None, "no_hauler"),
        ("e", None, 1, None, 1, "orphan_pay"),
    ]


def test_every_ticket_row_is_enriched_with_latest_order_and_customer(run):
    bronze = [ticket("a", orderId="O", customerId="C")] * 2 + [
        ticket("b", orderId="gone")
    ]
    bronze += [
        order("O", jobId="new", updated="03-02"),
        order("O", jobId="old", updated="03-01"),
    ]
    enriched_df = run("tickets_enriched", *bronze, customer("C", name="Acme"))
    assert collect_sorted_rows(
        enriched_df, "ticket_id", "job_id", "customer_name", "region"
    ) == [
        ("a", "new", "Acme", "Unknown"),
        ("a", "new", "Acme", "Unknown"),
        ("b", None, None, None),
    ]


DISPATCHED_TICKETS = [
    ticket("a", truckId="K1", assigned="03-01 08:00", delivered="03-01 10:00"),
    ticket("b", truckId="K1", haulerId="H", issued="02-29 23:00"),
    ticket("c", issued="03-01 12:00"),
    ticket("undated", truckId="K8"),
    event(1, ticketId="a", eventType="POD", at="03-01 08:30"),
    event(2, ticketId="b", eventType="ASSIGNED", at="02-29 23:30"),
    event(3, ticketId="b", eventType="POD", at="03-01 00:10"),
    event(4, ticketId="b", eventType="POD", at="03-01 00:30"),
    event(5, ticketId="b", truckId="K2"),
    event(6, ticketId="unknown", truckId="K9", eventType="POD", at="03-01 09:00"),
]


def test_events_fill_only_missing_dispatch_times(run):
    enriched_df = run("dispatch_enriched", *DISPATCHED_TICKETS)
    assert collect_sorted_rows(
        enriched_df, "ticket_id", "pod_source", "delivery_minutes", "on_time_flag"
    ) == [
        ("a", "ticket", 120, 0),
        ("b", "event", 60, 1),
        ("c", "none", None, 0),
        ("undated", "none", None, 0),
    ]


def test_delivery_from_pod_event_is_counted_once_on_event_date(run):
    assert collect_sorted_rows(
        run("dispatch_kpis_with_events", *DISPATCHED_TICKETS)
    ) == [(MARCH, "Unknown", 3, 1, 90, 1 / 3, 2, 1)]


def test_billing_reconciliation_matches_loads_to_next_month_invoices(run):
    bronze = [sand("a", 10, customerId="C", issued="03-05")]
    bronze += [ticket("b", customerId="C", issued="03-06")]
    bronze += [
        sand("c", 2, customerId="C", issued="06-01"),
        sand("d", 4, issued="03-05"),
    ]
    bronze += [sand("void", 9, customerId="D", issued="03-05", status="VOID")]
    bronze += [
        invoice(
            customer_id, customerId=customer_id, invoiceDate="2024-04-02", amount=70
        )
        for customer_id in "CD"
    ]
    bronze += [invoice("undated", customerId="C", amount=-5)]
    assert collect_sorted_rows(
        run("billing_reconciliation", *bronze, unit_factors=CONVERSION_FACTORS)
    ) == [
        (None, MARCH, 1, 6, 0, 0, 0, "unassigned"),
        ("C", None, 0, 0, 0, 1, -5, "unassigned"),
        ("C", MARCH, 2, 15, 1, 0, 0, "matched"),
        ("C", APRIL, 0, 0, 0, 1, 70, "matched"),
        ("C", JUNE, 1, 3, 0, 0, 0, "unbilled"),
        ("D", APRIL, 0, 0, 0, 1, 70, "no_loads"),
    ]


def test_low_utilization_alert_fires_below_half_of_four_week_mean(run):
    truck_counts_by_friday = {
        "03-01": 4,
        "03-08": 4,
        "03-15": 4,
        "03-22": 4,
        "03-29": 2,
        "04-05": 1,
    }
    bronze = [
        ticket(f"{day}/{n}", locationId="Y", truckId=n, delivered=day)
        for day, truck_count in truck_counts_by_friday.items()
        for n in range(truck_count)
    ]
    name_and_severity = ("low_utilization", "medium")
    alerts_df = run("utilization_alert_run", *bronze)
    assert collect_sorted_rows(alerts_df.drop("triggered_at")) == [
        (
            date(2024, 4, 5),
            "Y",
            1,
            3.5,
            *name_and_severity,
            "2024-04-05 location=Y active_trucks=1",
        ),
        (
            date(2024, 4, 12),
            "Y",
            0,
            2.75,
            *name_and_severity,
            "2024-04-12 location=Y active_trucks=0",
        ),
    ]
    assert collect_sorted_rows(alerts_df, "triggered_at") == [(utc("06-30 06:00"),)] * 2


def test_each_failed_window_and_snapshot_is_logged(spark, tmp_path):
    def make_snapshot(snapshot_id, *fields):
        types = [{"name": "Ticket", "fields": [{"name": name} for name in fields]}]
        return (
            snapshot_id,
            1,
            "prod",
            utc("02-01"),
            json.dumps({"data": {"__schema": {"types": types}}}),
        )

    existing_alert = ("yard_congestion", "high", "earlier", utc("01-01"))
    write_tables(
        tmp_path,
        entity_feeds=feed_rows(FEEDS[:1]),
        sync_state=[("tickets", utc("03-01"))],
        api_pages=[
            response(page([]), day=1),
            response('{"data": {}}', day=1, shard=1),
            response("<html>", day=1, shard=2),
            response(page([]), day=2),
        ],
        schema_snapshots=[
            make_snapshot(1, *"abc"),
            make_snapshot(2, "a"),
            (3, 1, "test", utc("02-02")),
        ],
        alert_events=[existing_alert, existing_alert],
    )
    alerts_df = find_queries()["integration_alert_run"](
        spark, str(tmp_path), utc("03-04")
    )
    assert collect_sorted_rows(alerts_df, "alert_name", "details") == [
        ("extraction_failure", "2024-03-01 entity=tickets outcome=missing_path"),
        ("extraction_failure", "2024-03-03 entity=tickets outcome=no_response"),
        ("schema_break", "2024-02-01 environment=prod snapshot=2 issues=2"),
        ("schema_unreadable", "2024-02-02 environment=test snapshot=3 status=bad_json"),
        *[("yard_congestion", "earlier")] * 2,
    ]


def test_feed_acceptance_requires_records_complete_pagination_and_no_out_of_window_rows(
    run,
):
    valid_record = record("n", dueDate="2024-04-01", openBalance=5, updated="03-02")
    responses = [
        response(page([valid_record], "next"), entity="invoices"),
        response(page([record("m", openBalance="?")]), "next", entity="invoices"),
        response(
            page([valid_record]) + ',"end of the document"] <html>',
            entity="invoices",
            day=2,
        ),
        response(page([record("o", updated="03-05")], "loop"), entity="orders"),
        response(page([], "loop"), "loop", entity="orders"),
        response(page([], "lost"), entity="orders", day=2),
        response(page([record("t")])),
    ]
    acceptance_df = run(
        "feed_acceptance_check", api_pages=responses, entity_feeds=feed_rows()
    )
    assert collect_sorted_rows(acceptance_df) == [
        ("customers", 0, 0, 0, 0, 0, False),
        ("dispatch_events", 0, 0, 0, 0, 0, False),
        ("hauler_pay", 0, 0, 0, 0, 0, False),
        ("invoices", 1, 0, 2, 0, 1, True),
        ("orders", 1, 2, 1, 1, 0, False),
        ("tickets", 1, 0, 1, 0, 1, False),
    ]


def test_shared_reports_come_from_latest_run(run):
    bronze = [raw("tickets", record("a", issued="03-01"), pulled_at="06-01 06:00")]
    bronze += [raw("tickets", record("b", issued="06-01"), pulled_at="06-02")]
    reports = {
        row[:2]: row[2:] for row in collect_sorted_rows(run("report_publish", *bronze))
    }
    assert len(reports) == 12
    assert reports["20240601_060000", "gold_plant_ops_daily"] == (1, MARCH, 1)
    assert reports["20240630_060000", "gold_plant_ops_daily"] == (2, JUNE, 2)
    assert reports["shared", "gold_dispatch_daily"] == (2, JUNE, 2)
    assert reports["shared", "gold_billing_ar_daily"] == (0, None, None)


def test_order_fulfilment(run):
    bronze = [order("O", jobId="J", scheduledDate="2024-03-03"), order("idle")]
    bronze += [
        ticket(
            "a", orderId="O", truckId="K", issued="03-01 23:00", delivered="03-02 01:00"
        )
    ]
    bronze += [
        ticket("b", orderId="O", truckId="K", issued="03-04"),
        ticket("c", orderId="other"),
    ]
    assert collect_sorted_rows(
        run("order_fulfilment", *bronze).drop("status", "scheduled_date")
    ) == [
        ("O", "J", 2, 1, 1, utc("03-01 23:00"), utc("03-02 01:00"), -2),
        ("idle", None, 0, 0, 0, None, None, None),
    ]


def test_job_phase_demand_accumulates_by_week(run):
    bronze = [
        order("O", jobId="J", phaseId="P"),
        sand("a", 10, orderId="O", issued="03-10"),
    ]
    bronze += [
        sand("b", -2, orderId="O", issued="03-11"),
        ticket("c", orderId="O", issued="03-12"),
    ]
    assert collect_sorted_rows(
        run("job_phase_demand", *bronze, unit_factors=CONVERSION_FACTORS)
    ) == [
        ("J", "P", date(2024, 3, 4), 1, 15, 0, 15),
        ("J", "P", date(2024, 3, 11), 2, -3, 1, 12),
    ]


def test_load_funnel_counts_drop_off_at_each_stage(run):
    stage_fields = {
        "orderId": "O",
        "assigned": "03-01",
        "netWeight": 1,
        "delivered": "03-02",
    }
    bronze = [
        ticket(n, issued="03-01", **dict([*stage_fields.items()][:n])) for n in range(6)
    ]
    bronze += [
        order("O"),
        pay(1, ticketId=5, paidAmount=9),
        pay(2, ticketId=1, paidAmount=9),
    ]
    assert collect_sorted_rows(run("load_funnel", *bronze)) == [
        (MARCH, "Unknown", 6, 5, 4, 3, 2, 1)
    ]


def test_ar_by_customer_counts_only_latest_invoice_versions(run):
    due_dates = {
        1: "2024-06-30",
        2: "2024-05-31",
        4: "2024-04-01",
        8: "2024-03-31",
        16: None,
    }
    bronze = [
        invoice(n, customerId="C", openBalance=n, dueDate=day)
        for n, day in due_dates.items()
    ]
    bronze += [
        invoice("paid", customerId="C", openBalance=99),
        invoice("paid", updated="03-01"),
    ]
    assert collect_sorted_rows(
        run("ar_by_customer", *bronze, customer("C", name="Acme"))
    ) == [("C", "Acme", "Unclassified", "Unknown", 5, 31, 1, 2, 0, 4, 8, 16)]


SEGMENT_HISTORY = [
    customer("C", segment=s, updated=f"03-{n}0") for n, s in enumerate("AAB", start=1)
]
SEGMENT_HISTORY += [customer("C", segment="A", updated="04-10")]


def test_customer_history_starts_new_version_when_values_revert(run):
    history_df = run("customer_history", *SEGMENT_HISTORY)
    assert collect_sorted_rows(
        history_df, "version_no", "customer_segment", "valid_from", "valid_to"
    ) == [
        (1, "A", utc("03-10"), utc("03-30")),
        (2, "B", utc("03-30"), utc("04-10")),
        (3, "A", utc("04-10"), None),
    ]


def test_loads_use_point_in_time_customer_segment(run):
    bronze = [
        ticket(day, customerId="C", issued=day)
        for day in ("03-09", "03-10", "03-29", "03-30")
    ]
    assert collect_sorted_rows(
        run("segment_loads_as_of", *SEGMENT_HISTORY, *bronze)
    ) == [
        (MARCH, None, None, 1, 1),
        (MARCH, "A", "Unknown", 2, 1),
        (MARCH, "B", "Unknown", 1, 1),
    ]


def test_yard_occupancy_treats_loaded_time_as_exclusive_end(run):
    visits = [("02-29 23:00", "03-01 09:00"), ("03-01 08:00", "03-01 08:30")]
    visits += [("03-01 08:30", "03-01 10:00"), ("03-01 10:00", "03-01 10:01")]
    bronze = [
        ticket(n, checked_in=start, loaded=end) for n, (start, end) in enumerate(visits)
    ]
    assert collect_sorted_rows(run("yard_occupancy", *bronze)) == [
        (date(2024, 2, 29), "Unknown", 1, 1, utc("02-29 23:00"), 1),
        (MARCH, "Unknown", 3, 2, utc("03-01 08:00"), 5 / 3),
    ]


def test_truck_utilization_does_not_double_count_overlapping_trips(run):
    trips = [
        ("08:00", "09:00"),
        ("08:30", "10:00"),
        ("11:00", "12:00"),
        ("13:00", "13:00"),
    ]
    bronze = [
        ticket(start, truckId="K", assigned=f"03-01 {start}", delivered=f"03-01 {end}")
        for start, end in trips
    ]
    assert collect_sorted_rows(run("truck_utilization", *bronze)) == [
        (MARCH, "K", 3, 240, 180, 60, 30, 0.75)
    ]


def test_haulers_are_grouped_transitively_by_shared_trucks(run):
    hauler_truck_pairs = [
        ("C", 1),
        ("B", 1),
        ("B", 2),
        ("A", 2),
        ("D", None),
        ("E", None),
    ]
    bronze = [
        ticket(n, haulerId=hauler, truckId=truck)
        for n, (hauler, truck) in enumerate(hauler_truck_pairs)
    ]
    assert collect_sorted_rows(run("hauler_fleet_groups", *bronze)) == [
        *((hauler, "A", 3, 2, 4) for hauler in "ABC"),
        *((hauler, hauler, 1, 0, 1) for hauler in "DE"),
    ]


def test_nested_and_adjacent_windows_produce_no_sync_gap(run):
    windows = [
        ("03-01", "03-05"),
        ("03-02", "03-03"),
        ("03-05", "03-06"),
        ("03-07 12:00", "03-08"),
    ]
    bronze = [
        ticket("a") | {"window_start": utc(start), "window_end": utc(end)}
        for start, end in windows
    ]
    assert collect_sorted_rows(run("sync_gaps", *bronze)) == [
        ("tickets", utc("03-06"), utc("03-07 12:00"), 36)
    ]


def test_superseded_row_is_counted_only_before_deduplication(run):
    bronze = [
        ticket("a", locationId="X", checked_in="03-01 08:00", loaded="03-01 09:00")
    ]
    bronze += [
        ticket("a", checked_in="03-01 08:00", loaded="03-01 08:10", updated="03-02")
    ] * 2
    assert collect_sorted_rows(run("repeat_impact", *bronze)) == [
        (MARCH, "Unknown", 2, 1, 10, 10, None, None),
        (MARCH, "X", 1, 0, 60, None, None, None),
    ]


def test_ar_aging_history_includes_invoice_from_update_until_paid(run):
    invoice_fields = {"customerId": "C", "dueDate": "2024-03-02"}
    balance_updates = {"03-01": 10, "03-03 23:59": 6, "03-05": 0}
    bronze = [
        invoice("a", **invoice_fields, openBalance=balance, updated=day)
        for day, balance in balance_updates.items()
    ]
    bronze += [
        invoice("b", openBalance=1, updated="03-04"),
        invoice("b", updated="03-06"),
    ]
    bronze += [invoice("never updated", **invoice_fields, openBalance=99)]
    assert collect_sorted_rows(run("ar_aging_history", *bronze)) == [
        (date(2024, 3, 1), 10, 10, 0, 0, 0, 0, 1),
        (date(2024, 3, 2), 10, 10, 0, 0, 0, 0, 1),
        (date(2024, 3, 3), 6, 0, 6, 0, 0, 0, 1),
        (date(2024, 3, 4), 7, 0, 6, 0, 0, 0, 1),
        (date(2024, 3, 5), 1, 0, 0, 0, 0, 0, 0),
    ]


def test_balances_halve_each_month_if_half_of_all_invoices_were_paid(run):
    bronze = [
        invoice(invoice_id, dueDate="2025-01-01", openBalance=64, updated="05-10")
        for invoice_id in "ab"
    ]
    bronze += [
        invoice("b", updated="06-10"),
        invoice("undated", openBalance=5, updated="06-10"),
    ]
    amounts = {
        (month, bucket): amount
        for month, bucket, amount in collect_sorted_rows(
            run("ar_roll_forward", *bronze)
        )
    }
    assert len(amounts) == 91
    assert [amounts[month, "current"] for month in range(4)] == [64, 32, 16, 8]
    assert [amounts[month, "closed"] for month in range(4)] == [0, 32, 48, 56]
    assert (amounts[12, "unknown"], amounts[12, "90_plus"]) == (5, 0)


def yard_visit_ticket(ticket_id, day, minutes, **fields):
    return ticket(
        ticket_id, checked_in=f"{day} 08:00", loaded=f"{day} 08:{minutes}", **fields
    )


def test_subtotals_count_distinct_tickets_and_average_all_rows(run):
    bronze = [yard_visit_ticket("a", "03-01", 10, locationId="X", customerId="C")] * 2
    bronze += [
        yard_visit_ticket("a", "03-01", 40, locationId="Y"),
        customer("C", segment="Roads"),
    ]
    subtotals_df = run("plant_kpi_subtotals", *bronze).drop(
        "product_id", "avg_load_variance_pct"
    )
    rows = collect_sorted_rows(subtotals_df)
    assert len(rows) == 14
    assert [row for row in rows if "P" not in row[0]] == [
        ("---", None, None, 1, 20),
        ("--S", None, None, 1, 40),
        ("--S", None, "Roads", 1, 10),
        ("L--", "X", None, 1, 10),
        ("L--", "Y", None, 1, 40),
        ("L-S", "X", "Roads", 1, 10),
        ("L-S", "Y", None, 1, 40),
    ]


def test_rolling_window_spans_seven_calendar_days(run):
    bronze = [yard_visit_ticket("a", "03-01", 10, truckId="K")] * 2
    bronze += [
        yard_visit_ticket("b", "03-07", 40, truckId="K"),
        yard_visit_ticket("c", "03-08", 20, truckId="L"),
    ]
    assert collect_sorted_rows(
        run("rolling_yard_kpis", *bronze).drop("location_id")
    ) == [
        (date(2024, 3, 1), 1, 1, 10, None),
        (date(2024, 3, 7), 2, 1, 20, None),
        (date(2024, 3, 8), 2, 2, 30, 10),
    ]


def test_haulers_with_equal_loads_share_a_rank(run):
    bronze = [
        ticket("a", haulerId="A", assigned="03-01 08:00", delivered="03-01 09:30:59")
    ]
    bronze += [
        ticket(n, haulerId=hauler, issued="03-31") for n, hauler in enumerate("ABBC")
    ]
    bronze += [
        ticket("nobody's", issued="03-02"),
        pay(1, ticketId=0, expectedAmount=10),
    ]
    bronze += [pay(2, ticketId="a", haulerId="B", expectedAmount=30, paidAmount=30)]
    assert collect_sorted_rows(run("hauler_ranking", *bronze)) == [
        (MARCH, "A", 2, 0.5, 25, 1),
        (MARCH, "B", 2, 0, None, 1),
        (MARCH, "C", 1, 0, None, 3),
    ]


def test_gps_trip_distance_with_backtracking_along_equator(run):
    longitudes = {"08:00:59": 1, "08:10": 4, "08:20": 0, "08:25": 999, "08:30": 2}
    bronze = [
        event(
            event_time,
            ticketId="a",
            at=f"03-01 {event_time}",
            latitude=0,
            longitude=longitude,
        )
        for event_time, longitude in longitudes.items()
    ]
    bronze += [event("alone", ticketId="b", at="03-01", latitude=1, longitude=1)]
    km_per_degree = math.radians(6371)
    assert collect_sorted_rows(run("gps_trip_distance", *bronze)) == [
        ("a", 3, pytest.approx(5 * km_per_degree), pytest.approx(km_per_degree), 30)
    ]


def test_payload_drift_compares_against_previous_non_empty_month(run):
    bronze = [
        raw("tickets", {"id": 1, "Lane": 2}, "03-05"),
        raw("trucks", {"id": None}, "03-31"),
    ]
    bronze += [raw("tickets", {"id": None, "lane": 2}, "06-01")]
    assert collect_sorted_rows(run("payload_drift", *bronze)) == [
        (JUNE, MARCH, "tickets", "Lane", "Field removed: tickets.Lane"),
        (JUNE, MARCH, "trucks", None, "Type removed: trucks"),
        (JUNE, MARCH, "trucks", "id", "Field removed: trucks.id"),
    ]


def test_orphan_references_checks_only_latest_records(run):
    bronze = [
        order("O"),
        ticket("a", orderId="gone"),
        ticket("a", orderId="O", updated="03-01"),
    ]
    bronze += [ticket(ticket_id, orderId="o") for ticket_id in ("b", "B")] + [
        ticket("c", customerId="")
    ]
    bronze += [
        event(1, ticketId="a "),
        invoice(2, customerId="C"),
        pay(3, ticketId="d"),
        pay(4),
    ]
    assert collect_sorted_rows(run("orphan_references", *bronze)) == [
        ("event_ticket", "a ", 1, "1"),
        ("invoice_customer", "C", 1, "2"),
        ("pay_ticket", "d", 1, "3"),
        ("ticket_customer", "", 1, "c"),
        ("ticket_order", "o", 2, "B"),
    ]


def test_ticket_quality_counts_every_row_under_each_failed_check(run):
    bronze = [
        yard_visit_ticket(
            "a", "03-01", 30, issued="03-01 08:29", targetWeight=0, netWeight="heavy"
        )
    ] * 2
    bronze += [ticket("b", delivered="03-01", netWeight=0)]
    assert collect_sorted_rows(run("ticket_quality", *bronze)) == [
        ("Unknown", 3, 1, 1, 1, 3, 2, 1, 2, 2, 2)
    ]


def test_unparseable_value_is_reported_despite_valid_fallback(run):
    payload = {"netWeight": "heavy", "actualNetWeight": 5}
    bronze = [raw("tickets", payload, day) for day in ("03-01", "03-09")] + [
        ticket("a", netWeight=None)
    ]
    assert collect_sorted_rows(
        run("unreadable_values", *bronze, invoice(1, dueDate="2024-02-30"))
    ) == [
        ("invoices", "due_date", "2024-02-30", 1, utc("03-02"), utc("03-02")),
        ("tickets", "net_weight", "heavy", 2, utc("03-01"), utc("03-09")),
    ]


def test_api_health_distinguishes_transient_from_fatal_errors(run):
    attempts = [
        response(None, attempt=n, status=code)
        for n, code in enumerate([None, 401, 429], 1)
    ]
    attempts += [response(page([{}, {}]), attempt=4), response('{"data": {}}', shard=1)]
    assert collect_sorted_rows(
        run("api_health", api_pages=attempts, entity_feeds=feed_rows())
    ) == [(date(2024, 3, 2), "tickets", 5, 3, 1, 1, 1, 3, 1, 2, 0.8)]


def test_alert_log_review_deduplicates_repeated_alerts(run):
    occurrences = [("03-01", 9), ("03-02", 7), ("03-02", 8), ("03-02", 8)]
    alerts = [
        ("late_deliveries", "high", f"yard Y minutes={n}", utc(day))
        for day, n in occurrences
    ]
    alerts += [("custom", "low", "whole", utc("03-03"))]
    days = [utc(f"03-0{day}") for day in (1, 2, 3)]
    assert collect_sorted_rows(run("alert_log_review", alert_events=alerts)) == [
        ("custom", "whole", None, 1, days[2], days[2], "whole"),
        (
            "late_deliveries",
            "yard Y",
            "dispatch",
            4,
            days[0],
            days[1],
            "yard Y minutes=8",
        ),
    ]


@pytest.mark.parametrize(
    "name", ["yard_time_trend", "on_time_trend", "hauler_overview"]
)
def test_time_series_are_sorted_by_date_descending(run, name):
    bronze = [ticket(day, issued=f"03-{day:02}") for day in (9, 28, 1, 17, 4, 23)]
    assert [row.service_date.day for row in run(name, *bronze).collect()] == [
        28,
        23,
        17,
        9,
        4,
        1,
    ]
