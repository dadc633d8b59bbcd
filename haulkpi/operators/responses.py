"""Validate API responses and extract their records. None of these operators shuffle."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.config import FeedConfig
from haulkpi.functions import documents as doc
from haulkpi.functions.parsing import parse_timestamp
from haulkpi.operators.relational import optimizer_barrier, first_match

OK = "ok"

# Potentially transient errors that a retry may resolve.
RETRYABLE_STATUSES = ("http_error", "api_errors", "no_data")

# JSON values of ``errors`` that indicate no error.
_FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Placeholder for entities with no configured feed. Their responses are never used.
_FALLBACK_FEED = FeedConfig("", "records", "pageInfo")


def parse_envelope(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into a variant ``document`` and record any GraphQL error type in ``fault``."""
    # JSON allows duplicate object keys, but Spark's variant parser rejects them by default.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    document = F.col("document")
    error_status = (
        F.when(~doc.is_object(document), "bad_json")
        .when(
            ~F.to_json(doc.value_at(document, "errors")).isin(*_FALSY_JSON_VALUES),
            "api_errors",
        )
        .when(~doc.has_key(document, "data"), "no_data")
    )
    parsed = responses.withColumn("document", doc.parse_document(F.col("body")))
    return parsed.withColumn("fault", error_status)


def validate_pages(responses: DataFrame, feeds: Sequence[FeedConfig]) -> DataFrame:
    """Validate each response and add status and pagination columns.

    ``status`` is ``ok`` or the first error found, and ``retryable`` indicates whether a retry may
    resolve that error. Valid pages have a ``record_count``, ``has_next_page`` and
    ``end_cursor``.
    """
    page_info = F.col("page.info")
    record_count = F.col("page.length")
    status = F.col("status")
    first_error = (
        F.when(~F.col("entity").isin([feed.entity for feed in feeds]), "unknown_entity")
        .when(~F.coalesce("http_status", F.lit(0)).between(200, 299), "http_error")
        .when(F.isnotnull("fault"), F.col("fault"))
        .when(~F.col("page.has_records") | doc.is_absent(page_info), "missing_path")
        .when(record_count.isNull() | ~doc.is_object(page_info), "wrong_type")
    )
    page_metadata = {
        "retryable": status.isin(*RETRYABLE_STATUSES),
        "record_count": F.when(status == OK, record_count),
        "has_next_page": doc.is_true(doc.value_at(page_info, "hasNextPage")),
        "end_cursor": doc.text_at(page_info, "endCursor"),
    }
    pages = (
        parse_envelope(responses)
        .withColumn("page", _dispatch_by_feed(tuple(feeds), _page))
        .withColumn("status", first_error.otherwise(OK))
        .withColumns(page_metadata)
        .drop("document", "fault", "page")
    )
    return optimizer_barrier(pages, "status", *page_metadata)


def extract_page_records(pages: DataFrame, feeds: Sequence[FeedConfig]) -> DataFrame:
    """Apply ``explode_records`` to the validated pages with status ``ok``."""
    return explode_records(pages.filter(F.col("status") == OK), feeds)


def explode_records(pages: DataFrame, feeds: Sequence[FeedConfig]) -> DataFrame:
    """Explode responses that are known to be valid into one row per record.

    Adds ``record_no`` (1-based within the page), ``record_id``, the compact ``record_json`` and
    ``record_updated_at``, which is null if the feed's update field is missing or unparseable.
    """
    feeds = tuple(feeds)
    strings, variants = (
        _dispatch_by_feed(feeds, _parse_records, element_type)
        for element_type in ("string", "variant")
    )
    records = doc.array_elements_to_json(F.col("body"), strings, variants)
    return (
        pages.select("*", F.posexplode(records).alias("position", "record_json"))
        .withColumn("head", _dispatch_by_feed(feeds, _extract_id_and_updated_at))
        .withColumns(
            {
                "record_no": F.col("position").cast("bigint") + 1,
                "record_id": doc.preserve_number_text(
                    F.col("head.id"), "record_json", ["id"]
                ),
                "record_updated_at": parse_timestamp(F.col("head.updated")),
            }
        )
        .drop("body", "position", "head")
    )


@cache
def _dispatch_by_feed(
    feeds: tuple[FeedConfig, ...], read: Callable[..., Column], *arguments: str
) -> Column:
    """Apply ``read`` to each response using the feed config for its entity."""
    cases = ((F.col("entity") == feed.entity, read(feed, *arguments)) for feed in feeds)
    return first_match(cases) if feeds else read(_FALLBACK_FEED, *arguments)


def _page(feed: FeedConfig) -> Column:
    record_count = doc.array_length_at("document", feed.root_path)
    has_records = (
        record_count.isNotNull() | doc.text_at("document", feed.root_path).isNotNull()
    )
    return F.struct(
        record_count.alias("length"),
        has_records.alias("has_records"),
        doc.value_at("document", feed.page_info_path).alias("info"),
    )


def _parse_records(feed: FeedConfig, element_type: str) -> Column:
    return doc.parse_array("body", feed.root_path, element_type)


def _extract_id_and_updated_at(feed: FeedConfig) -> Column:
    return doc.parse_named_fields("record_json", id="id", updated=feed.updated_at_field)
