"""Resolve cursor pagination for all fetches at once from a table of API responses.

A fetch starts with a null cursor and requests each page using the previous page's cursor. Cursor
chains are traversed on page metadata only; bodies are read again only for the fetched pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.catalog import FETCH_KEYS
from haulkpi.config import FeedConfig, PaginationConfig
from haulkpi.functions.numbers import or_zero
from haulkpi.operators.relational import (
    BITMAP_WORDS,
    optimizer_barrier,
    join_dimension,
    split_by_key_bitmap,
)
from haulkpi.operators.responses import OK, explode_records, validate_pages
from haulkpi.scratch import materialize

# Maximum number of responses in a fetch for its page metadata to be collected into a single row.
MAX_GATHERED_RESPONSES = 5000

# Maximum number of fetched pages to broadcast. Each page contributes two numeric values.
MAX_BROADCAST_PAGES = 1_000_000

_FIRST_PAGE_KEY = ""


def follow_cursors(
    responses: DataFrame,
    feeds: Sequence[FeedConfig],
    pagination: PaginationConfig = PaginationConfig(),
    max_gathered_responses: int = MAX_GATHERED_RESPONSES,
) -> DataFrame:
    """Return one row per fetch with ``outcome``, ``pages_read``, ``record_count`` and ``pages``.

    The outcome is ``ok``, the status of an invalid page, ``no_response`` for an unanswered request,
    ``exhausted`` when every attempt of a request failed, or ``page_limit``, which also covers
    cursor cycles. A failed fetch has no records and no ``pages``.
    """
    pages = validate_pages(responses, feeds)
    large_fetches = (
        responses.groupBy(FETCH_KEYS)
        .count()
        .filter(F.col("count") > max_gathered_responses)
        .drop("count")
    )
    if large_fetches.isEmpty():
        links = _links(pages.drop("body").repartition(*FETCH_KEYS), pagination.attempts)
        return _classify_fetch_outcomes(
            _traverse_cursor_chains(links, pagination.max_pages), pagination.max_pages
        )
    links = materialize(_links(pages, pagination.attempts))
    large_fetches = materialize(large_fetches)
    small_chains = _traverse_cursor_chains(
        links.join(large_fetches, FETCH_KEYS, "left_anti"), pagination.max_pages
    )
    large_chains = _walk_by_pointer_doubling(
        links.join(large_fetches, FETCH_KEYS, "left_semi"),
        large_fetches,
        pagination.max_pages,
    )
    return _classify_fetch_outcomes(
        small_chains.unionByName(large_chains), pagination.max_pages
    )


def extract_fetched_records(
    responses: DataFrame,
    fetches: DataFrame,
    feeds: Sequence[FeedConfig],
    max_broadcast_pages: int = MAX_BROADCAST_PAGES,
) -> DataFrame:
    """Extract the records from the pages in ``fetches``, numbered per fetch by ``record_no``.

    The pages are counted first, so ``fetches`` should be materialized. Up to the broadcast
    threshold, response bodies are not shuffled. Above it they are shuffled by request id, which
    distributes a large fetch across all tasks.
    """
    page_window = Window.partitionBy(FETCH_KEYS).orderBy("page_no")
    cumulative_count = F.sum("page.record_count").over(page_window)
    page_offsets = fetches.select(
        *FETCH_KEYS, F.posexplode("pages").alias("page_no", "page")
    ).select(
        "page.request_id",
        (cumulative_count - F.col("page.record_count")).alias("records_before"),
    )
    # A shuffle hash join builds on the narrow side, which avoids sorting the response bodies.
    join_strategy = (
        "broadcast" if _count_pages(fetches) <= max_broadcast_pages else "shuffle_hash"
    )
    fetched_responses = responses.join(page_offsets.hint(join_strategy), "request_id")
    return (
        explode_records(fetched_responses, feeds)
        .withColumn("record_no", F.col("records_before") + F.col("record_no"))
        .drop("records_before")
    )


def filter_fetched_responses(
    responses: DataFrame,
    fetches: DataFrame,
    max_broadcast_pages: int = MAX_BROADCAST_PAGES,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Filter responses to the pages in the materialized ``fetches``, without numbering records.

    When there are too many pages to broadcast, a bitmap is built from the unused responses, such
    as failed attempts. Only responses that match the bitmap are shuffled for an exact semi join.
    """
    fetched_ids = fetches.select(F.explode("pages.request_id").alias("request_id"))
    if _count_pages(fetches) <= max_broadcast_pages:
        return responses.join(F.broadcast(fetched_ids), "request_id", "left_semi")
    unused_ids = responses.select("request_id").join(
        fetched_ids, "request_id", "left_anti"
    )
    maybe_unused, known_fetched = split_by_key_bitmap(
        responses, ["request_id"], unused_ids, bitmap_words
    )
    return known_fetched.unionByName(
        maybe_unused.join(fetched_ids.hint("shuffle_hash"), "request_id", "left_semi")
    )


def _count_pages(fetches: DataFrame) -> int:
    return fetches.select(or_zero(F.sum(F.size("pages")))).first()[0]


def _cursor_key(cursor_col: str) -> Column:
    """Encode a cursor as a non-null join key. A null cursor maps to the first page's key."""
    return F.coalesce(F.concat(F.lit(">"), cursor_col), F.lit(_FIRST_PAGE_KEY))


def _links(pages: DataFrame, max_attempts: int) -> DataFrame:
    """Return one ``link`` per request, taken from its first non-retryable attempt.

    ``link.next`` is the next page's cursor, or null at the end of the chain.
    """
    request_keys = [*FETCH_KEYS, "cursor"]
    attempt_number = F.row_number().over(
        Window.partitionBy(request_keys).orderBy("attempt", "request_id")
    )
    has_next = (F.col("status") == OK) & F.col("has_next_page")
    link = F.struct(
        F.when(F.col("retryable"), "exhausted")
        .otherwise(F.col("status"))
        .alias("status"),
        "request_id",
        "record_count",
        F.when(has_next, _cursor_key("end_cursor")).alias("next"),
    )
    return (
        pages.withColumn("cursor", _cursor_key("after_cursor"))
        .withColumn("try_no", attempt_number)
        .filter(F.col("try_no") <= max_attempts)
        .groupBy(request_keys)
        .agg(F.min_by(link, F.struct("retryable", "try_no")).alias("link"))
    )


def _traverse_cursor_chains(links: DataFrame, max_pages: int) -> DataFrame:
    """Collect each fetch's links into a single row and traverse its cursor chain.

    ``path`` lists the links in request order, with null for a missing link. ``endless`` flags a
    cycle, detected when the traversal visits more links than the fetch has.
    """
    collected = links.groupBy(FETCH_KEYS).agg(
        F.collect_list(F.struct("cursor", "link")).alias("all")
    )
    link_arrays = optimizer_barrier(
        collected.select(*FETCH_KEYS, "all.cursor", "all.link"), "cursor", "link"
    )
    cursors = F.col("cursor")
    link_count = F.size("link")
    # Positions are 1-based. A successor of 0 is a missing link; null marks the end of the chain.
    successors = F.transform(
        "link", lambda link: F.array_position(cursors, link["next"])
    )
    indexed = optimizer_barrier(
        link_arrays.withColumn("successor", successors.cast("array<int>")), "successor"
    )

    def append_successor(positions: Column, _: Column) -> Column:
        next_position = F.get("successor", F.element_at(positions, -1) - 1)
        return F.when(next_position.isNull(), positions).otherwise(
            F.array_append(positions, next_position)
        )

    positions = F.aggregate(
        F.sequence(F.lit(1), F.least(link_count, F.lit(max_pages))),
        F.array(F.array_position(cursors, _FIRST_PAGE_KEY).cast("int")),
        append_successor,
    )
    chains = indexed.withColumn(
        "path", F.transform(positions, lambda pos: F.get("link", pos - 1))
    )
    has_cycle = (F.size("path") > link_count) & F.element_at("path", -1).isNotNull()
    return optimizer_barrier(chains, "path").select(
        *FETCH_KEYS, "path", has_cycle.alias("endless")
    )


def _walk_by_pointer_doubling(
    links: DataFrame, fetches: DataFrame, max_pages: int
) -> DataFrame:
    """Traverse chains like ``_traverse_cursor_chains``, at any size, using pointer-doubling joins.

    ``visited`` holds the cursors of the first ``distance`` requests of each fetch, and ``jumps``
    maps each cursor to the cursor ``distance`` requests later.
    """
    request_keys = [*FETCH_KEYS, "cursor"]
    visited = fetches.select(
        *FETCH_KEYS, F.lit(_FIRST_PAGE_KEY).alias("cursor"), F.lit(0).alias("step")
    )
    jumps = links.select(*request_keys, F.col("link.next").alias("target")).dropna(
        subset="target"
    )
    distance = 1
    while distance <= max_pages:
        frontier = join_dimension(visited, jumps, request_keys, "inner").select(
            *FETCH_KEYS,
            F.col("target").alias("cursor"),
            (F.col("step") + distance).alias("step"),
        )
        frontier = materialize(frontier.filter(F.col("step") <= max_pages))
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        midpoints = jumps.withColumnsRenamed({"cursor": "origin", "target": "cursor"})
        doubled = join_dimension(midpoints, jumps, request_keys, "inner")
        jumps = materialize(
            doubled.select(*FETCH_KEYS, F.col("origin").alias("cursor"), "target")
        )
        distance *= 2
    steps = F.sort_array(F.collect_list(F.struct("step", "link")))
    return (
        visited.join(links, request_keys, "left")
        .groupBy(FETCH_KEYS)
        .agg(steps["link"].alias("path"), F.lit(False).alias("endless"))
    )


def _classify_fetch_outcomes(chains: DataFrame, max_pages: int) -> DataFrame:
    over_limit = F.col("endless") | (F.size("path") > max_pages)
    last_status = F.coalesce(F.element_at("path", -1)["status"], F.lit("no_response"))
    succeeded = F.col("outcome") == OK
    pages_read = (
        F.when(over_limit, max_pages)
        .when(succeeded, F.size("path"))
        .otherwise(F.size("path") - 1)
    )
    pages = F.when(succeeded, F.col("path")).otherwise(F.array())
    record_count = F.aggregate(
        pages, F.lit(0).cast("bigint"), lambda total, page: total + page["record_count"]
    )
    outcome = F.when(over_limit, "page_limit").otherwise(last_status)
    return chains.withColumn("outcome", outcome).select(
        *FETCH_KEYS,
        "outcome",
        pages_read.cast("bigint").alias("pages_read"),
        record_count.alias("record_count"),
        pages.alias("pages"),
    )
