"""Fetch sync windows from a live GraphQL API, on the executors.

Tasks only send requests and record every response, parsing just enough to paginate and retry.
Responses are materialized before use, so downstream actions do not repeat the API calls. They are
then validated and ingested exactly like recorded responses.
"""

import json
import math
import os
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce
from http.client import HTTPException
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulkpi.catalog import FETCH_KEYS, SCHEMAS
from haulkpi.config import ApiConfig, ConfigError, FeedConfig, PaginationConfig
from haulkpi.entities import ENTITIES
from haulkpi.functions.times import as_utc, to_micros
from haulkpi.operators.relational import union_all
from haulkpi.scratch import materialize, materialize_sequentially
from haulkpi.sources.warehouse import Table, generate_write_label

# Takes (url, headers, payload, timeout) and returns (status, body); both None if no response.
Transport = Callable[
    [str, Mapping[str, str], str, float], tuple[int | None, str | None]
]

INTROSPECTION_QUERY = (
    "{ __schema { queryType { name } types { kind name description "
    "fields(includeDeprecated: true) { name isDeprecated args { name } "
    "type { kind name ofType { kind name } } } } } }"
)

# Long backfills are written in chunks, so a failed task refetches only about this many shards.
SHARDS_PER_TASK = 32

# A task flushes buffered responses to Spark once their count or total body length hits its limit.
_MAX_BATCH_RESPONSES = 1024
_MAX_BATCH_CHARS = 4 * 2**20

# Size of the id range that ``monotonically_increasing_id`` reserves for each partition.
_IDS_PER_TASK = 2**33

_MICROS_PER_SECOND = 1_000_000
_JSON_HEADERS = {"Content-Type": "application/json", "Accept": "application/json"}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RESPONSE_SCHEMA = pa.schema(
    {
        "entity": pa.string(),
        "window_start": _TIMESTAMP_TYPE,
        "window_end": _TIMESTAMP_TYPE,
        "shard_id": pa.int64(),
        "after_cursor": pa.string(),
        "attempt": pa.int32(),
        "fetched_at": _TIMESTAMP_TYPE,
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def post(
    url: str, headers: Mapping[str, str], payload: str, timeout: float
) -> tuple[int | None, str | None]:
    """Send one HTTP POST (the default transport). Headers are not forwarded on redirects."""
    request = urllib.request.Request(url, payload.encode("utf-8"))
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8-sig", "replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Connection:
    """API settings and key, with injectable transport and sleep functions."""

    api: ApiConfig
    key: str = field(repr=False)
    transport: Transport = post
    sleep: Callable[[float], None] = time.sleep

    @classmethod
    def from_environment(cls, api: ApiConfig | None) -> "Connection":
        """Create a connection, reading the API key from the configured environment variable."""
        if api is None:
            raise ConfigError("the settings have no [api] section")
        if not os.environ.get(api.key_variable):
            raise ConfigError(
                f"put the API key in the environment variable {api.key_variable}"
            )
        return cls(api, os.environ[api.key_variable])

    def tries(
        self, query: str, variables: Mapping, max_attempts: int
    ) -> Iterator[tuple[dict, object]]:
        """Send a request, retrying failures with exponential backoff.

        Yields each attempt's response row and parsed JSON, which is None if it is unusable.
        """
        headers = {"Authorization": f"Bearer {self.key}", **_JSON_HEADERS}
        payload = json.dumps({"query": query, "variables": variables})
        api = self.api
        backoff_seconds = self.api.first_wait_seconds
        for attempt in range(1, max_attempts + 1):
            if attempt > 1:
                self.sleep(min(backoff_seconds, api.longest_wait_seconds))
                backoff_seconds *= 2
            sent_at = datetime.now(UTC)
            status, body = self.transport(
                api.endpoint, headers, payload, api.timeout_seconds
            )
            row = {
                "attempt": attempt,
                "fetched_at": sent_at,
                "http_status": status,
                "body": body,
            }
            document = _parse_json_object(body)
            has_error = document is not None and (
                document.get("errors") or "data" not in document
            )
            if status in range(200, 300) and not has_error:
                yield row, document
                return
            yield row, None


def cut_into_shards(windows: DataFrame, shards: int) -> DataFrame:
    """Split windows into non-overlapping shards with inclusive ``since`` and ``until`` bounds.

    Splits fall on whole seconds, so shards stay disjoint even if the API truncates to seconds.
    """
    start = F.unix_micros("window_start")
    end = F.unix_micros("window_end")
    aligned_start = start - F.pmod(start, _MICROS_PER_SECOND)
    step = (
        F.ceil((end - aligned_start + 1) / (shards * _MICROS_PER_SECOND))
        * _MICROS_PER_SECOND
    )
    shard_start = F.col("edge")
    return windows.select(
        "*",
        F.posexplode(F.sequence(aligned_start, end, step)).alias("shard_id", "edge"),
    ).select(
        *FETCH_KEYS,
        F.timestamp_micros(F.greatest(shard_start, start)).alias("since"),
        F.timestamp_micros(F.least(shard_start + step - 1, end)).alias("until"),
    )


def create_live_source(
    connection: Connection,
    feeds: Sequence[FeedConfig],
    pagination: PaginationConfig = PaginationConfig(),
    archive: Table | None = None,
    shard_windows: Callable[[DataFrame, int], DataFrame] = cut_into_shards,
) -> Callable[[DataFrame], DataFrame]:
    """Create a live API source for the sync job. Executors must be able to import this package.

    Responses are appended to ``archive`` if given, otherwise kept only until the application ends.
    ``shard_windows`` splits the windows into shards, each of which is paginated independently.
    """
    feeds_by_entity = {
        feed.entity: replace(feed, query=build_feed_query(feed)) for feed in feeds
    }

    def fetch_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            shard | response
            for batch in batches
            for shard in batch.to_pylist()
            for response in _paginate(
                connection, feeds_by_entity[shard["entity"]], pagination, shard
            )
        )

    def fetch_windows(windows: DataFrame) -> DataFrame:
        shards = materialize(shard_windows(windows, connection.api.shards))
        if archive is None:
            return materialize_sequentially(fetch_in_chunks(shards, first_id=0))
        (last_id,) = archive.read().select(F.max("request_id")).first()
        return union_all(
            map(archive_chunk, fetch_in_chunks(shards, first_id=(last_id or 0) + 1))
        )

    def fetch_in_chunks(shards: DataFrame, first_id: int) -> Iterator[DataFrame]:
        """Yield the responses for each chunk of shards, with request ids unique across chunks."""
        num_tasks = connection.api.connections
        schema = from_arrow_schema(_RESPONSE_SCHEMA)
        num_chunks = max(math.ceil(shards.count() / (num_tasks * SHARDS_PER_TASK)), 1)
        chunk_id = F.pmod(F.xxhash64(*FETCH_KEYS), num_chunks)
        for i in range(num_chunks):
            chunk_df = shards.where(chunk_id == i).repartition(num_tasks)
            request_id = (
                F.monotonically_increasing_id()
                + first_id
                + i * num_tasks * _IDS_PER_TASK
            )
            yield chunk_df.mapInArrow(fetch_shards, schema).withColumn(
                "request_id", request_id
            )

    def archive_chunk(responses_df: DataFrame) -> DataFrame:
        label = generate_write_label()
        archive.append(responses_df, label)
        return archive.read_labelled(label)

    return fetch_windows


def introspect(
    spark: SparkSession, connection: Connection, taken_at: datetime
) -> DataFrame:
    """Run the introspection query; return a ``schema_snapshots`` row with a timestamp-based id."""
    *_, (response, _) = connection.tries(
        INTROSPECTION_QUERY, {}, PaginationConfig().attempts
    )
    body = response["body"] if response["http_status"] in range(200, 300) else None
    row = (to_micros(taken_at), None, connection.api.endpoint, as_utc(taken_at), body)
    return spark.createDataFrame([row], SCHEMAS["schema_snapshots"])


def build_feed_query(feed: FeedConfig) -> str:
    """Return the feed's custom query, or build one from a root path like ``data.tickets.nodes``."""
    if feed.query:
        return feed.query
    if feed.root_path.count(".") < 2:
        raise ConfigError(f"the feed {feed.entity} needs a query of its own")
    _, *parent_fields, connection_field, records_field = feed.root_path.split(".")
    var_names = feed.variables
    time_filter = f"{{ gte: ${var_names.window_start}, lte: ${var_names.window_end} }}"
    for key in reversed(feed.updated_at_field.split(".")):
        time_filter = f"{{ {key}: {time_filter} }}"
    fields = " ".join(
        map(
            _to_graphql_selection,
            dict.fromkeys(["id", *_default_field_paths(feed), feed.updated_at_field]),
        )
    )
    page_info = feed.page_info_path.rpartition(".")[2]
    selection = (
        f"{connection_field}(first: ${var_names.page_size}, after: ${var_names.cursor}, filter: {time_filter}) "
        f"{{ {records_field} {{ {fields} }} {page_info} {{ hasNextPage endCursor }} }}"
    )
    declarations = (
        f"${var_names.page_size}: Int!, ${var_names.cursor}: String, "
        f"${var_names.window_start}: DateTime, ${var_names.window_end}: DateTime"
    )
    return f"query({declarations}) {{ {_to_graphql_selection('.'.join([*parent_fields, selection]))} }}"


def _default_field_paths(feed: FeedConfig) -> Iterator[str]:
    """Yield the primary path of each modelled field.

    Fallback paths are included for ``id`` and ``name``, since every API supports those too.
    """
    for entity in ENTITIES:
        if entity.name == feed.entity:
            for primary, *fallbacks in (column.paths for column in entity.fields):
                yield from (
                    [primary, *fallbacks] if primary in ("id", "name") else [primary]
                )


def _to_graphql_selection(dotted: str) -> str:
    """Convert a dotted path like ``a.b`` to the GraphQL selection ``a { b }``."""
    return dotted.replace(".", " { ") + " }" * dotted.count(".")


def _paginate(
    connection: Connection, feed: FeedConfig, pagination: PaginationConfig, shard: dict
) -> Iterator[dict]:
    """Page through one shard, yielding the response to every attempt.

    Stops at the last page, an unrecoverable error, a repeated cursor or the page limit.
    """
    var_names = feed.variables
    variables = {
        var_names.page_size: pagination.page_size,
        var_names.window_start: shard["since"].astimezone(UTC).isoformat(),
        var_names.window_end: shard["until"].astimezone(UTC).isoformat(),
    }
    pending_cursors, seen_cursors = [None], set()
    while pending_cursors and len(seen_cursors) < pagination.max_pages:
        cursor = pending_cursors.pop()
        cursor_text = (
            cursor if cursor is None or isinstance(cursor, str) else json.dumps(cursor)
        )
        if cursor_text in seen_cursors:
            return
        seen_cursors.add(cursor_text)
        page_variables = variables | {var_names.cursor: cursor}
        for response, document in connection.tries(
            feed.query, page_variables, pagination.attempts
        ):
            yield response | {"after_cursor": cursor_text}
            if _get_by_path(document, f"{feed.page_info_path}.hasNextPage") is True:
                pending_cursors.append(
                    _get_by_path(document, f"{feed.page_info_path}.endCursor")
                )


def _to_record_batches(responses: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for response in responses:
        buffer.append(response)
        buffered_chars += len(response["body"] or "")
        if len(buffer) >= _MAX_BATCH_RESPONSES or buffered_chars >= _MAX_BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, _RESPONSE_SCHEMA)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RESPONSE_SCHEMA)


def _parse_json_object(body: str | None) -> dict | None:
    try:
        document = json.loads(body or "")
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def _get_by_path(document: object, path: str) -> object:
    def get_child(value: object, key: str) -> object:
        return value.get(key) if isinstance(value, dict) else None

    return reduce(get_child, path.split("."), document)
