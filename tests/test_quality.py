"""Tests for data quality checks and record revisions, using hand-calculated results."""

from datetime import date

import pytest

from haulkpi.entities import INVOICES, TICKETS
from haulkpi.operators import quality, revisions
from haulkpi.operators.receivables import payment_speed
from haulkpi.operators.relational import BITMAP_WORDS
from haulkpi.operators.silver import versions
from tests.builders import frame, raw, collect_sorted_rows, utc


def version(entity, record_id, day, pulled_at="03-20", **fields):
    updated_at = day and f"2024-{day}"
    return raw(
        entity, {"id": record_id, "lastUpdatedAt": updated_at, **fields}, pulled_at
    )


@pytest.mark.parametrize("bitmap_words", [BITMAP_WORDS, 1])
def test_only_versions_before_checkpoint_are_reported_missing(spark, bitmap_words):
    ingested_rows = [version("tickets", "a", "03-01"), version("orders", "b", "03-01")]
    source_rows = [
        version("tickets", "a", "03-01T01:00:00+01:00"),
        version("tickets", "a", "03-02"),
        version("tickets", "a", "03-02"),
        version("tickets", "b", "03-01"),
        version("tickets", "at the checkpoint", "03-05"),
        version("tickets", None, "03-01"),
        version("invoices", "without a checkpoint", "03-01"),
    ]
    missing_df = quality.find_missing_records(
        frame(spark, "bronze_events", source_rows),
        frame(spark, "bronze_events", ingested_rows),
        frame(spark, "sync_state", [("tickets", utc("03-05"))]),
        bitmap_words,
    )
    assert collect_sorted_rows(missing_df) == [
        ("tickets", "a", utc("03-02"), True),
        ("tickets", "b", utc("03-01"), False),
    ]


def test_weight_correction_compares_against_last_valid_weight(spark):
    weights = {
        "03-01": None,
        "03-02": 20,
        "03-03": 20,
        "03-04": "n/a",
        "03-09": 25,
        None: 99,
    }
    events = [
        version(
            "tickets", ticket_id, day, netWeight=weight, ticketTimestamp="2024-03-02"
        )
        for day, weight in weights.items()
        for ticket_id in ("a", "a", None)
    ]
    tickets_df = versions(frame(spark, "bronze_events", events), TICKETS)
    assert collect_sorted_rows(revisions.weight_corrections(tickets_df)) == [
        ("a", utc("03-09"), "Unknown", 20.0, 25.0, 25.0, 7)
    ]


def test_arrival_lag_cumulative_share_reaches_one(spark):
    events = [
        version(
            "tickets", "a", "03-01", pulled_at, ticketTimestamp="2024-03-01T23:59:00Z"
        )
        for pulled_at in ("03-02 00:01", "03-02 23:59", "03-02", "03-31")
    ]
    tickets_df = versions(
        frame(spark, "bronze_events", [*events, raw("tickets", {})]), TICKETS
    )
    lags = collect_sorted_rows(
        revisions.arrival_lag(tickets_df), "lag_days", "ticket_rows", "share_landed"
    )
    assert lags == [(1, 3, 0.75), (30, 1, 1.0)]


def test_days_to_pay_are_weighted_by_amount_and_exclude_open_invoices(spark):
    def build_invoice(invoice_id, day, amount, balance, due="2024-03-15"):
        terms = {"customerId": "c", "invoiceDate": "2024-03-01", "dueDate": due}
        return version(
            "invoices", invoice_id, day, amount=amount, openBalance=balance, **terms
        )

    events = [
        build_invoice("in time", "03-01", 300, 300),
        build_invoice("in time", "03-11", 300, 0),
        build_invoice("in time", "03-30", 300, 0),
        build_invoice("late", "03-31", 100, 0),
        build_invoice("unpaid", "03-01", 50, 50),
        build_invoice("not due", "03-01", 50, 50, due="2024-04-01"),
        build_invoice("credit note", "03-01", -70, -70),
    ]
    invoices_df = versions(frame(spark, "bronze_events", events), INVOICES)
    assert collect_sorted_rows(payment_speed(invoices_df, date(2024, 4, 1))) == [
        ("c", 4, 2, 500.0, 15.0, 1 / 3)
    ]
