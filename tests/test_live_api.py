"""Tests for the live API source, using fake transports and a dummy API key."""

import io
import json
import urllib.request
from dataclasses import replace
from datetime import timedelta
from urllib.error import HTTPError

import pytest

from haulkpi.config import (
    ApiConfig,
    ConfigError,
    FeedConfig,
    PaginationConfig,
    Settings,
    QueryVariableNames,
)
from haulkpi.jobs.sync import run_sync
from haulkpi.sources.live_api import (
    Connection,
    cut_into_shards,
    build_feed_query,
    create_live_source,
    post,
)
from haulkpi.sources.warehouse import Warehouse
from tests.builders import FEEDS, frame, page, collect_sorted_rows, utc

API = ApiConfig("https://api.invalid/", connections=2, shards=3)
UPDATE_TIMES = [utc("03-01") + timedelta(hours=hour) for hour in range(49)]


def hourly_api(url, headers, payload, timeout):
    """Serve hourly records, filtered by update time and paginated, using custom variable names."""
    variables = json.loads(payload)["variables"]
    assert headers["Authorization"] == "Bearer made-up"
    since, until = (utc(variables[bound][5:]) for bound in ("from", "to"))
    records = [
        {"lastUpdatedAt": str(updated_at)}
        for updated_at in UPDATE_TIMES
        if since <= updated_at <= until
    ]
    start = variables["next"] or 0
    end = start + variables["limit"]
    return 200, page(records[start:end], end if end < len(records) else None)


def looping_api(url, headers, payload, timeout):
    return 200, page([{"id": 1}], "again")


def api_that_fails_on_the_second_day(url, headers, payload, timeout):
    if json.loads(payload)["variables"]["from"] >= "2024-03-02":
        return 503, page([{"id": "of a failed try"}])
    return hourly_api(url, headers, payload, timeout)


def sync_two_days(spark, tmp_path, transport, archive=None):
    feeds = (
        replace(FEEDS[0], variables=QueryVariableNames("limit", "next", "from", "to")),
    )
    settings = Settings(
        str(tmp_path), str(tmp_path), feeds=feeds, paging=PaginationConfig(page_size=3)
    )
    source = create_live_source(
        Connection(API, "made-up", transport), feeds, settings.paging, archive
    )
    return run_sync(spark, settings, source, start=utc("03-01"), end=utc("03-03"))


def test_sharded_pagination_ingests_each_record_once_per_window(spark, tmp_path):
    assert not sync_two_days(spark, tmp_path, hourly_api).stops
    bronze_df = Warehouse(spark, str(tmp_path)).read("bronze_events")
    assert collect_sorted_rows(bronze_df, "record_updated_at") == sorted(
        zip([*UPDATE_TIMES, utc("03-02")])
    )


def test_archived_responses_have_unique_ids_and_are_ingested_once_per_run(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    archive = warehouse.table("api_pages")
    for _ in range(2):
        assert sync_two_days(spark, tmp_path, hourly_api, archive).rows_landed == {
            "tickets": 50
        }
    request_ids = collect_sorted_rows(archive.read(), "request_id")
    assert len(set(request_ids)) == len(request_ids) == 36
    assert warehouse.read("bronze_events").count() == 100


def test_long_backfill_is_written_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("haulkpi.sources.live_api.SHARDS_PER_TASK", 1)
    archive = Warehouse(spark, str(tmp_path)).table("api_pages")
    assert sync_two_days(spark, tmp_path, hourly_api, archive).rows_landed == {
        "tickets": 50
    }
    assert archive.write_count() == 3


def test_failed_attempts_are_not_ingested_as_pages_of_another_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("haulkpi.sources.live_api.SHARDS_PER_TASK", 1)
    result = sync_two_days(spark, tmp_path, api_that_fails_on_the_second_day)
    bronze_df = Warehouse(spark, str(tmp_path)).read("bronze_events")
    assert result.rows_landed == {"tickets": 25}
    assert collect_sorted_rows(bronze_df, "record_updated_at") == list(
        zip(UPDATE_TIMES[:25])
    )


def test_shard_boundaries_align_to_whole_seconds(spark):
    window_df = frame(
        spark, "sync_log", [("tickets", utc("03-01 00:00:00.5"), utc("03-02"))]
    )
    assert collect_sorted_rows(cut_into_shards(window_df, 2), "since", "until") == [
        (utc("03-01 00:00:00.5"), utc("03-01 12:00:00.999999")),
        (utc("03-01 12:00:01"), utc("03-02")),
    ]


def test_cursor_loop_ingests_no_rows(spark, tmp_path):
    result = sync_two_days(spark, tmp_path, looping_api)
    assert (result.rows_landed, result.stops[0].reason) == (
        {"tickets": 0},
        "page_limit",
    )


@pytest.mark.parametrize(
    ("answers", "waits"),
    [
        ([(200, page([]))], []),
        ([(200, "<html>")], []),
        (
            [
                (None, None),
                (429, "{}"),
                (200, page([], errors=["busy"])),
                (200, page([])),
            ],
            [1, 2, 4],
        ),
        ([(200, "{}")] * 6, [1, 2, 4, 8, 8]),
    ],
)
def test_retries_use_exponential_backoff(answers, waits):
    pending_responses = list(answers)
    actual_waits = []

    def fake_transport(url, headers, payload, timeout):
        assert timeout == 45
        return pending_responses.pop(0)

    attempts = list(
        Connection(API, "made-up", fake_transport, actual_waits.append).tries(
            "{ id }", {}, 6
        )
    )
    assert [response["http_status"] for response, _ in attempts] == [
        status for status, _ in answers
    ]
    assert actual_waits == waits


def test_post_returns_status_and_body(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.get_header("Authorization")) == (
            "POST",
            "made-up",
        )
        if request.data == b"slow":
            raise TimeoutError
        if request.data == b"busy":
            raise HTTPError(request.full_url, 503, "busy", None, io.BytesIO())
        return FakeResponse(request.data)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    headers = {"Authorization": "made-up"}
    responses = [
        post(API.endpoint, headers, payload, 1) for payload in ("é", "slow", "busy")
    ]
    assert responses == [(200, "é"), (None, None), (503, None)]


def test_api_key_is_read_from_environment_and_hidden_from_repr(monkeypatch):
    monkeypatch.delenv(API.key_variable, raising=False)
    with pytest.raises(ConfigError, match=API.key_variable):
        Connection.from_environment(API)
    monkeypatch.setenv(API.key_variable, "made-up")
    connection = Connection.from_environment(API)
    assert connection.key == "made-up"
    assert "made-up" not in repr(connection)


def test_query_is_derived_from_feed_paths():
    feed = FeedConfig(
        "quotes", "data.desk.quotes.rows", "data.desk.quotes.paging", "audit.at"
    )
    assert build_feed_query(feed) == (
        "query($first: Int!, $after: String, $updatedAfter: DateTime, $updatedBefore: DateTime) "
        "{ desk { quotes(first: $first, after: $after, "
        "filter: { audit: { at: { gte: $updatedAfter, lte: $updatedBefore } } }) "
        "{ rows { id audit { at } } paging { hasNextPage endCursor } } } }"
    )
    customers_query = build_feed_query(FEEDS[3])
    assert (
        "nodes { id customerId name customerName segment region lastUpdatedAt }"
        in customers_query
    )
    assert build_feed_query(replace(feed, query="{ own }")) == "{ own }"
    with pytest.raises(ConfigError, match="a query of its own"):
        build_feed_query(replace(feed, root_path="data.quotes"))
