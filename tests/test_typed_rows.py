"""Tests for parsing raw JSON into typed columns. The malformed values are synthetic."""

import json
from collections import Counter
from datetime import date

import pytest

from haulkpi.entities import HAULER_PAY, TICKETS
from haulkpi.operators.quality import field_coverage
from haulkpi.operators.silver import (
    SMALL_LOG_SETTING,
    get_latest_records,
    narrow_versions,
    parse_typed_rows,
)
from haulkpi.sources.tables import read_table
from tests.builders import frame, raw, collect_sorted_rows, utc


def typed_values(spark, entity, json_key, column, values):
    records = [
        raw(entity.name, {"id": index, json_key: value})
        for index, value in enumerate(values)
    ]
    bronze_df = frame(spark, "bronze_events", records)
    parsed_by_id = dict(
        collect_sorted_rows(parse_typed_rows(bronze_df, entity, entity.key, column))
    )
    return {value: parsed_by_id[str(index)] for index, value in enumerate(values)}


@pytest.mark.parametrize(
    ("record", "column", "expected"),
    [
        ('{"id":7,"ticketId":"x"}', "ticket_id", "7"),
        ('{"id":null,"ticketId":"x"}', "ticket_id", "x"),
        ('{"id":"","ticketId":"x"}', "ticket_id", ""),
        ('{"id":" \\u00e9 "}', "ticket_id", " é "),
        ('{"ID":"a"}', "ticket_id", None),
        ('{"order":{"id":"o"}}', "order_id", "o"),
        ('{"order":"o"}', "order_id", None),
        ('{"order":"{\\"id\\":1}"}', "order_id", None),
        ('{"order":"o","id":"a"}', "ticket_id", "a"),
        ('{"targetWeight":"n/a","targetNetWeight":20}', "target_weight", None),
    ],
)
def test_json_path_is_resolved_before_casting(spark, record, column, expected):
    bronze_df = frame(spark, "bronze_events", [raw("tickets", record)])
    assert collect_sorted_rows(parse_typed_rows(bronze_df, TICKETS), column) == [
        (expected,)
    ]


def test_empty_or_invalid_records_parse_to_defaults(spark):
    payloads = [
        "{}",
        "null",
        "",
        "5",
        '[{"id":1}]',
        '{"id":"cut","status":',
        "{'id':'a'}",
    ]
    typed_df = parse_typed_rows(
        frame(spark, "bronze_events", [raw("tickets", p) for p in payloads]), TICKETS
    )
    defaults = tuple(
        "UNKNOWN" if name == "status" else None for name in TICKETS.columns
    )
    assert collect_sorted_rows(typed_df) == [defaults] * len(payloads)


def test_number_parsing_accepts_only_finite_decimals(spark):
    expected = {
        20: 20.0,
        12345678.9: 12345678.9,
        " -1.5 ": -1.5,
        "+2e3": 2000.0,
        ".5": 0.5,
    }
    expected |= dict.fromkeys(
        ["", "12d", "1_000", "0x10", "NaN", "Infinity", "1e999", "1\n", True]
    )
    assert typed_values(spark, TICKETS, "netWeight", "net_weight", expected) == expected


def test_timestamp_parsing_requires_iso_format_and_converts_to_utc(spark):
    expected = {
        "2024-03-01T23:30:00-06:00": utc("03-02 05:30"),
        " 2024-03-10 02:30:00 ": utc("03-10 02:30"),
        "2024-03-01T08:00:00.1234569Z": utc("03-01 08:00:00.123456"),
        "2024-02-29": utc("02-29"),
    }
    expected |= dict.fromkeys(
        [
            "2024",
            "2024-03",
            "10:30:00",
            "2024/03/01",
            "2023-02-29",
            "2024-03-01T08:00",
            20240301,
        ]
        + ["2024-03-01T24:00:00Z", "2024-03-01T23:59:60Z", "2024-03-01T08:00:00 UTC"]
    )
    assert typed_values(spark, TICKETS, "issuedAt", "ticket_ts", expected) == expected


def test_date_parsing_does_not_convert_time_zones(spark):
    expected = {
        "2024-03-01T23:30:00-06:00": date(2024, 3, 1),
        " 2024-03-01 ": date(2024, 3, 1),
        "2024-03-01T25:00:00Z": None,
        "2024-03-01 or so": None,
    }
    assert typed_values(spark, HAULER_PAY, "paidAt", "pay_date", expected) == expected


def test_latest_record_is_chosen_by_update_time_then_pull_time_then_raw_json(spark):
    def make_version(ticket_id, updated_at, pulled_at, status):
        return raw(
            "tickets",
            {"id": ticket_id, "status": status, "lastUpdatedAt": updated_at},
            pulled_at,
        )

    versions = [
        make_version("update", "2024-03-02", "03-03", "wins"),
        make_version("update", "2024-03-01", "03-09", "loses"),
        make_version("update", None, "03-10", "loses"),
        make_version("pull", None, "03-04", "a"),
        make_version("pull", None, "03-03", "z"),
        make_version("text", None, "03-03", "a"),
        make_version("text", None, "03-03", "z"),
        make_version(None, None, "03-03", "has no id"),
    ]
    latest_df = get_latest_records(
        frame(spark, "bronze_events", versions), TICKETS, "status"
    )
    assert collect_sorted_rows(latest_df) == [
        ("pull", "a"),
        ("text", "z"),
        ("update", "wins"),
    ]


@pytest.mark.parametrize("small_log_bytes", [0, 2**30])
def test_ties_are_broken_by_raw_json_not_parsed_values(spark, small_log_bytes):
    spark = spark.newSession()
    spark.conf.set(SMALL_LOG_SETTING, small_log_bytes)

    def make_version(ticket_id, note, status, record_updated_at=None):
        row = raw("tickets", {"id": ticket_id, "note": note, "status": status})
        return row | {"record_updated_at": record_updated_at and utc(record_updated_at)}

    versions = [make_version("alike", *pair) for pair in ("az", "cm", "ba")]
    versions += [
        make_version("unlike", "a", "z"),
        make_version("unlike", "b", "a", "03-09"),
    ]
    versions += [make_version("unlike", "c", "m", "03-01")]
    latest_df = get_latest_records(
        frame(spark, "bronze_events", versions), TICKETS, "status"
    )
    assert collect_sorted_rows(latest_df) == [("alike", "m"), ("unlike", "m")]


def test_narrow_versions_preserves_counts_and_keeps_raw_json_only_for_ties(spark):
    def make_version(ticket_id, status, note="", record_updated_at=None):
        row = raw("tickets", {"id": ticket_id, "note": note, "status": status})
        return row | {"record_updated_at": record_updated_at and utc(record_updated_at)}

    versions = [make_version("alike", "a", note) for note in "xyy"]
    versions += [
        make_version(ticket_id, status)
        for ticket_id in ("tied", None)
        for status in "aab"
    ]
    versions += [
        make_version("unlike", "a"),
        make_version("unlike", "b", record_updated_at="03-09"),
    ]
    narrow_df = narrow_versions(
        frame(spark, "bronze_events", versions), TICKETS, "status"
    )
    copy_counts = Counter()
    for row in narrow_df.collect():
        copy_counts[
            row.ticket_id, row.status, row.record_json is not None
        ] += row.copies
    assert copy_counts == {
        ("alike", "a", False): 3,
        **{(ticket_id, "a", True): 2 for ticket_id in ("tied", None)},
        **{(ticket_id, "b", True): 1 for ticket_id in ("tied", None, "unlike")},
        ("unlike", "a", True): 1,
    }


def test_trailing_content_invalidates_record_and_numeric_id_preserves_digits(spark):
    expected_ids = {
        '{"id":"a","status":"X"} junk': None,
        '{"id":"a"}{"id":"b"}': None,
        '{"id":"a"},{"id":"b"}': None,
        '{"id":"a"}] junk': None,
        '{"id":"a"}}': None,
        '{"id":"a"},"":{"id":"b"}': None,
        ' {"id":"a"}\n': "a",
        '{"id":12345678.5}': "12345678.5",
        '{"id":"1.5E7"}': "1.5E7",
    }
    bronze_df = frame(
        spark, "bronze_events", [raw("tickets", payload) for payload in expected_ids]
    )
    typed_rows = parse_typed_rows(bronze_df, TICKETS, "ticket_id", "status").collect()
    assert list(map(tuple, typed_rows)) == [
        (ticket_id, "UNKNOWN") for ticket_id in expected_ids.values()
    ]
