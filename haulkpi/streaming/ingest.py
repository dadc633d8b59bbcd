"""Ingest API responses into the raw log as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulkpi.config import FeedConfig
from haulkpi.operators.responses import OK, extract_page_records, validate_pages
from haulkpi.session import cached
from haulkpi.sources.warehouse import Table, Warehouse
from haulkpi.streaming.runner import start_stream


def rejected_responses(warehouse: Warehouse) -> Table:
    """Return the table of rejected responses, where ``status`` holds the rejection reason."""
    return warehouse.table(
        "rejected_responses",
        "request_id bigint, entity string, window_start timestamp, window_end timestamp, "
        "fetched_at timestamp, status string, retryable boolean",
    )


def start_ingest(
    responses: DataFrame,
    warehouse: Warehouse,
    feeds: Sequence[FeedConfig],
    every: str | None = None,
) -> StreamingQuery:
    """Append the records of every valid response to ``bronze_events``, exactly once.

    Cursor chains are not traversed, so a page with two valid responses is ingested twice.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"ingest-{batch_id}"
        with cached(validate_pages(batch_df, feeds)) as pages:
            records = extract_page_records(pages, feeds).withColumnRenamed(
                "fetched_at", "pulled_at"
            )
            warehouse.table("bronze_events").append(records, label)
            rejected_responses(warehouse).append(
                pages.filter(F.col("status") != OK), label
            )

    return start_stream("ingest", responses, warehouse, ingest_batch, every)
