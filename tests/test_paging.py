"""Tests for response validation and cursor pagination. The malformed bodies are synthetic."""

import json
import random
from dataclasses import replace
from itertools import pairwise

import pytest

from haulkpi.config import FeedConfig, PaginationConfig
from haulkpi.operators.responses import extract_page_records, validate_pages
from haulkpi.scratch import materialize
from haulkpi.sources.paging import (
    MAX_GATHERED_RESPONSES,
    extract_fetched_records,
    follow_cursors,
    filter_fetched_responses,
)
from tests.builders import FEEDS, frame, page, response, collect_sorted_rows, utc
from tests.measuring import measure_shuffles

SINGLE_RECORD = [{"id": 1}]
PAGING_LIMITS = PaginationConfig(max_pages=5)


def build_cursor_chain(*cursors):
    cursor_pairs = pairwise([None, *cursors])
    return [
        response(page(SINGLE_RECORD, next_cursor), cursor)
        for cursor, next_cursor in cursor_pairs
    ]


def build_failed_responses(count):
    return [
        response(page(SINGLE_RECORD), attempt=attempt, status=503)
        for attempt in range(1, count + 1)
    ]


# Each case pairs a fetch's responses with its expected (outcome, pages_read, record_count).
FETCH_CASES = [
    (build_cursor_chain("a", None), ("ok", 2, 2)),
    (build_cursor_chain("", None), ("ok", 2, 2)),
    (
        build_cursor_chain(None) + [response(page(SINGLE_RECORD), "unreached")],
        ("ok", 1, 1),
    ),
    (build_cursor_chain(None) + [response(page(SINGLE_RECORD * 5))], ("ok", 1, 1)),
    (build_failed_responses(3) + [response(page([]), attempt=4)], ("ok", 1, 0)),
    (
        build_failed_responses(4) + [response(page(SINGLE_RECORD), attempt=5)],
        ("exhausted", 0, 0),
    ),
    (
        [response("<html>"), response(page(SINGLE_RECORD), attempt=2)],
        ("bad_json", 0, 0),
    ),
    (
        build_cursor_chain("a") + [response('{"data":null}', "a")],
        ("missing_path", 1, 0),
    ),
    (build_cursor_chain("a", "b"), ("no_response", 2, 0)),
    ([response(page(SINGLE_RECORD), "a")], ("no_response", 0, 0)),
    (build_cursor_chain(*"abcd", None), ("ok", 5, 5)),
    (build_cursor_chain(*"abcd"), ("no_response", 4, 0)),
    (build_cursor_chain(*"abcde"), ("page_limit", 5, 0)),
    (build_cursor_chain(*"abcde", None), ("page_limit", 5, 0)),
    (build_cursor_chain(*"aba"), ("page_limit", 5, 0)),
    ([response(page(SINGLE_RECORD).replace("false", "true"))], ("page_limit", 5, 0)),
]


def test_status_reports_first_validation_error(spark):
    expected = {
        page([]): "ok",
        page(SINGLE_RECORD, errors=[]): "ok",
        page(SINGLE_RECORD, errors=0): "ok",
        f" {page(SINGLE_RECORD)}\n": "ok",
        page(SINGLE_RECORD).replace('"id": 1', '"id": 1, "id": 2'): "ok",
        page(SINGLE_RECORD, errors=[{}]): "api_errors",
        page(SINGLE_RECORD, errors="false"): "api_errors",
        None: "bad_json",
        "": "bad_json",
        "[]": "bad_json",
        page(SINGLE_RECORD)[:-1]: "bad_json",
        page(SINGLE_RECORD) + "}": "bad_json",
        page(SINGLE_RECORD) + "]": "bad_json",
        page(SINGLE_RECORD) + ",{}": "bad_json",
        page([float("nan")]): "bad_json",
        '{"Data":{}}': "no_data",
        '{"data":null}': "missing_path",
        page(None): "missing_path",
        page({"count": 1}): "wrong_type",
        page("[]"): "wrong_type",
        page(""): "wrong_type",
        page([{"a": [float("nan")]}]): "bad_json",
        page([{"a": "<"}]).replace("<", "\t"): "bad_json",
        page([{"a": "<"}]).replace("<", "\\x"): "bad_json",
        page([{"a": "<"}]).replace('"<"', "'b'"): "bad_json",
        page([{"a": "<"}]).replace('"<"', "01"): "bad_json",
        '{"data":{"feed":{"nodes":[{}]}}}': "missing_path",
        '{"data":{"feed":{"nodes":[{}],"pageInfo":{}}}}': "ok",
        '{"data":{"feed":{"nodes":[{}],"pageInfo":""}}}': "wrong_type",
        '{"data":{"feed":{"nodes":[{}],"pageInfo":[{}]}}}': "wrong_type",
    }
    pages_df = validate_pages(frame(spark, "api_pages", map(response, expected)), FEEDS)
    assert dict(collect_sorted_rows(pages_df, "body", "status")) == expected


def test_every_array_element_becomes_a_record_with_its_json_value(spark):
    elements = [
        {"z": None, "id": 7, "a": {"at": "2024-03-01"}},
        None,
        '{"id":1}',
        [1],
        1.5,
        {},
    ]
    page_info = {"hasNextPage": "true", "endCursor": 5}
    body = json.dumps({"data": {"desk": {"rows": elements}, "paging": page_info}})
    feeds = [*FEEDS, FeedConfig("quotes", "data.desk.rows", "data.paging", "a.at")]
    pages_df = validate_pages(
        frame(spark, "api_pages", [response(body, entity="quotes")]), feeds
    )
    records_df = extract_page_records(pages_df, feeds)
    numbered_records = collect_sorted_rows(records_df, "record_no", "record_json")
    assert [json.loads(text) for _, text in numbered_records] == elements
    assert collect_sorted_rows(
        records_df.filter("record_id is not null"), "record_json", "record_updated_at"
    ) == [('{"z":null,"id":7,"a":{"at":"2024-03-01"}}', utc("03-01"))]
    assert collect_sorted_rows(pages_df, "has_next_page", "end_cursor") == [
        (False, "5")
    ]


@pytest.mark.parametrize("brace", ["{", r"\u007b", r"\u007B"])
def test_string_containing_json_is_not_parsed_as_object(spark, brace):
    body = page([{"id": 1}, None, '<"id":2}']).replace("<", brace)
    pages_df = validate_pages(frame(spark, "api_pages", [response(body)]), FEEDS)
    assert collect_sorted_rows(
        extract_page_records(pages_df, FEEDS), "record_no", "record_id", "record_json"
    ) == [
        (1, "1", '{"id":1}'),
        (2, None, "null"),
        (3, None, json.dumps('{"id":2}')),
    ]


def test_each_feed_reads_updated_at_from_its_configured_path(spark):
    record = {"at": "2024-03-01", "AT": "2024-03-02", "odd`": {'"key"': "2024-03-03"}}
    paths = ["at", "AT", 'odd`."key"', "at.inner"]
    feeds = [replace(FEEDS[0], entity=path, updated_at_field=path) for path in paths]
    responses_df = frame(
        spark, "api_pages", [response(page([record]), entity=path) for path in paths]
    )
    records_df = extract_page_records(validate_pages(responses_df, feeds), feeds)
    expected_times = [utc("03-01"), utc("03-02"), utc("03-03"), None]
    assert dict(collect_sorted_rows(records_df, "entity", "record_updated_at")) == dict(
        zip(paths, expected_times)
    )


def test_every_entity_is_unknown_without_feeds(spark):
    pages_df = validate_pages(
        frame(spark, "api_pages", [response(page(SINGLE_RECORD))]), []
    )
    assert collect_sorted_rows(pages_df, "status") == [("unknown_entity",)]
    assert extract_page_records(pages_df, []).isEmpty()


@pytest.mark.parametrize("max_gathered", [MAX_GATHERED_RESPONSES, 2, 0])
def test_outcomes_are_independent_of_fetch_size(spark, max_gathered):
    rows = [
        row | {"shard_id": shard}
        for shard, (rows, _) in enumerate(FETCH_CASES)
        for row in rows
    ]
    fetches_df = follow_cursors(
        frame(spark, "api_pages", rows), FEEDS, PAGING_LIMITS, max_gathered
    )
    assert collect_sorted_rows(
        fetches_df, "shard_id", "outcome", "pages_read", "record_count"
    ) == [(shard, *outcome) for shard, (_, outcome) in enumerate(FETCH_CASES)]


@pytest.mark.parametrize("max_gathered", [MAX_GATHERED_RESPONSES, 0])
def test_records_are_numbered_in_cursor_order(spark, max_gathered):
    responses_df = frame(
        spark,
        "api_pages",
        [
            response(page([{"id": "c"}, {"id": "a"}]), "x"),
            response(page([], "x"), "y"),
            response(page([{"id": "a"}, {"id": "b"}], "y")),
            response(page([{"id": "of a failed fetch"}], "lost"), shard=1),
        ],
    )
    fetches_df = follow_cursors(responses_df, FEEDS, PAGING_LIMITS, max_gathered)
    records_df = extract_fetched_records(
        responses_df, fetches_df, FEEDS, max_broadcast_pages=max_gathered
    )
    assert collect_sorted_rows(records_df, "record_no", "record_id") == list(
        enumerate("abca", start=1)
    )


@pytest.mark.parametrize("limits", [(), (0,), (0, 1)])
def test_fetched_responses_are_independent_of_size_limits(spark, limits):
    rows = [
        row | {"shard_id": shard}
        for shard, (rows, _) in enumerate(FETCH_CASES)
        for row in rows
    ]
    responses_df = frame(spark, "api_pages", rows)
    fetches_df = materialize(follow_cursors(responses_df, FEEDS, PAGING_LIMITS))
    expected = sorted(
        (page.request_id,) for fetch in fetches_df.collect() for page in fetch.pages
    )
    assert 0 < len(expected) < len(rows)
    assert (
        collect_sorted_rows(
            filter_fetched_responses(responses_df, fetches_df, *limits), "request_id"
        )
        == expected
    )


def test_bodies_are_not_shuffled_when_pages_exceed_broadcast_limit(spark):
    note = random.Random(1).randbytes(20_000).hex()
    rows = [response(page([{"note": note}]), shard=shard) for shard in range(20)]
    responses_df = materialize(
        frame(spark, "api_pages", [*rows, response("cut off", shard=20)])
    )
    fetches_df = materialize(follow_cursors(responses_df, FEEDS, PAGING_LIMITS))
    pages_df = filter_fetched_responses(responses_df, fetches_df, max_broadcast_pages=0)
    assert sum(sum(sizes) for _, sizes in measure_shuffles(pages_df)) < len(note) / 2
    assert pages_df.count() == 20
