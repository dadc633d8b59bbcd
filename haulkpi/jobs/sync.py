"""Ingest feeds into the raw log by time window and advance their checkpoints.

All windows of all feeds are fetched in one batch. A run then makes three writes under one label, in
this order: the outcome of each window (``sync_log``), the records (``bronze_events``) and the
checkpoints (``sync_state``). If it fails before the records are fully written, they are ignored. If
it fails afterwards, the next run advances the checkpoints from the stored outcomes. Either way,
every window is ingested exactly once.
"""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi import files
from haulkpi.catalog import WINDOW_KEYS
from haulkpi.config import FeedConfig, Settings, select_feeds
from haulkpi.functions.times import timestamp_literal, format_run_timestamp
from haulkpi.operators.relational import names_to_dataframe
from haulkpi.operators.responses import OK, explode_records
from haulkpi.operators.windows import evaluate_windows, plan_windows, upsert_checkpoints
from haulkpi.scratch import materialize
from haulkpi.sources.paging import follow_cursors, filter_fetched_responses
from haulkpi.sources.warehouse import Warehouse, generate_write_label

log = logging.getLogger(__name__)

# Takes the planned windows and returns their API responses, with the ``api_pages`` schema.
Source = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SyncFailure:
    """The window at which an entity's sync stopped, and the failure reason."""

    entity: str
    window_start: datetime
    reason: str


@dataclass(frozen=True)
class SyncResult:
    """The result of a sync. ``windows`` holds the stored outcome of each window."""

    rows_landed: dict[str, int]
    stops: list[SyncFailure]
    windows: DataFrame
    manifest: str

    @property
    def failed_windows(self) -> DataFrame:
        """Every window that failed, with the reason as its ``outcome``."""
        return self.windows.filter(F.col("outcome") != OK).select(
            *WINDOW_KEYS, "outcome"
        )


def recorded_source(responses: DataFrame) -> Source:
    """Create a source that replays a table of recorded responses.

    It filters on one time range per entity. The predicate is pushed down to the scan, so a daily
    run does not read responses from earlier days.
    """

    def get_responses(windows: DataFrame) -> DataFrame:
        bounds = F.unix_micros(F.min("window_start")), F.unix_micros(
            F.max("window_end")
        )
        predicates = (
            (F.col("entity") == entity)
            & (F.col("window_start") >= F.timestamp_micros(F.lit(start)))
            & (F.col("window_end") <= F.timestamp_micros(F.lit(end)))
            for entity, start, end in windows.groupBy("entity").agg(*bounds).collect()
        )
        return responses.filter(reduce(or_, predicates, F.lit(False)))

    return get_responses


def run_sync(
    spark: SparkSession,
    settings: Settings,
    source: Source,
    *,
    end: datetime,
    start: datetime | None = None,
    entities: Iterable[str] | None = None,
    run_at: datetime | None = None,
) -> SyncResult:
    """Sync the entities (default: all) up to ``end`` and write a manifest.

    Without ``start``, each entity resumes from its checkpoint. With it, the run is a backfill that
    ingests records even if they are already in the log. A failed window stops only its entity.
    """
    feeds = select_feeds(settings.feeds, entities)
    warehouse = Warehouse.open(spark, settings)
    recovered_windows = commit_checkpoints(warehouse, settings.forward_only)
    windows = ingest_windows(
        warehouse, settings, source, feeds, end, start, run_at or end
    )
    commit_checkpoints(warehouse, settings.forward_only)
    if recovered_windows is not None:
        windows = windows.unionByName(recovered_windows)

    rows_landed, failures = _summarize(windows, feeds)
    for failure in failures:
        log.warning(
            "sync of %s stopped at %s: %s",
            failure.entity,
            failure.window_start,
            failure.reason,
        )
    manifest_path = (
        f"{settings.output_dir}/manifests/sync_{format_run_timestamp(end)}.json"
    )
    if any(rows_landed.values()) or not files.exists(spark, manifest_path):
        files.write_text(
            spark, manifest_path, json.dumps(rows_landed, indent=2, sort_keys=True)
        )
    return SyncResult(rows_landed, failures, windows, manifest_path)


def ingest_windows(
    warehouse: Warehouse,
    settings: Settings,
    source: Source,
    feeds: Sequence[FeedConfig],
    end: datetime,
    start: datetime | None,
    run_at: datetime,
) -> DataFrame:
    """Fetch the windows, log their outcomes and append the records (phase one of a sync).

    Returns the stored outcomes.
    """
    label = generate_write_label()
    sync_log = warehouse.table("sync_log")
    entities = names_to_dataframe(
        warehouse.spark, "entity", [feed.entity for feed in feeds]
    )
    checkpoints = warehouse.read("sync_state")
    windows = plan_windows(entities, checkpoints, end, start, settings.window)
    responses = source(windows)
    fetches = materialize(follow_cursors(responses, feeds, settings.paging))
    sync_log.append(
        evaluate_windows(windows, fetches).withColumn(
            "run_at", timestamp_literal(run_at)
        ),
        label,
    )

    outcomes = sync_log.read_labelled(label)
    landed = outcomes.filter("landed")
    if not landed.isEmpty():
        pages = filter_fetched_responses(
            responses, fetches.join(landed, WINDOW_KEYS, "left_semi")
        )
        records = explode_records(pages, feeds).withColumn(
            "pulled_at", timestamp_literal(run_at)
        )
        warehouse.table("bronze_events").append(records, label)
    return outcomes


def commit_checkpoints(warehouse: Warehouse, forward_only: bool) -> DataFrame | None:
    """Advance the checkpoints past the windows the last run ingested (phase two of a sync).

    Returns those windows, or None if their rows are not stored or the checkpoints are already
    committed.
    """
    sync_log = warehouse.table("sync_log")
    checkpoints = warehouse.table("sync_state")
    label = sync_log.last_label()
    if checkpoints.has(label) or not warehouse.table("bronze_events").has(label):
        return None
    landed = sync_log.read_labelled(label).filter("landed")
    checkpoints.replace(
        upsert_checkpoints(checkpoints.read(), landed, forward_only), label
    )
    return landed


def _summarize(
    windows: DataFrame, feeds: Sequence[FeedConfig]
) -> tuple[dict[str, int], list[SyncFailure]]:
    """Return each entity's row count and earliest failure, collecting one row per entity."""
    failure = F.when(F.col("outcome") != OK, F.struct("window_start", "outcome"))
    totals = (
        windows.groupBy("entity")
        .agg(F.sum("rows_landed").alias("rows_landed"), F.min(failure).alias("stop"))
        .collect()
    )
    rows_landed = {feed.entity: 0 for feed in feeds} | {
        t.entity: t.rows_landed for t in totals
    }
    failures = [
        SyncFailure(
            total.entity, total.stop.window_start.astimezone(UTC), total.stop.outcome
        )
        for total in sorted(totals)
        if total.stop
    ]
    return rows_landed, failures
