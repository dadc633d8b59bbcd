"""Keep the typed tables, the marts and the alert log up to date as the raw log grows."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulkpi.config import ConfigError, AlertThresholds
from haulkpi.entities import ENTITIES
from haulkpi.functions.times import as_utc
from haulkpi.jobs.alerting import run_alerts
from haulkpi.jobs.modelling import append_typed_rows, update_marts
from haulkpi.sources.warehouse import MAX_WRITES, Warehouse
from haulkpi.streaming.runner import start_stream

_JOB_NAME = "kpis"


def start_kpi_refresh(
    bronze: DataFrame,
    warehouse: Warehouse,
    thresholds: AlertThresholds = AlertThresholds(),
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
    every: str | None = None,
    compact_after: int = MAX_WRITES,
) -> StreamingQuery:
    """Refresh the marts incrementally so they match a full rebuild after each micro-batch.

    A streaming aggregation cannot count distinct tickets exactly, and a watermark would drop late
    records. Instead, each micro-batch is appended to the typed tables and the affected mart rows
    are recomputed.
    """
    typed_tables = [warehouse.table(entity.table) for entity in ENTITIES]
    for table in typed_tables:
        if table.is_written() and not table.last_label().startswith(_JOB_NAME):
            raise ConfigError(
                f"a batch job keeps {table.folder}; rows would count twice"
            )

    def refresh_kpis(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{_JOB_NAME}-{batch_id}"
        now = as_utc(clock())
        # Each typed table rescans the batch's files. Caching would hold the JSON uncompressed.
        append_typed_rows(warehouse, batch_df, label)
        update_marts(warehouse, now.date())
        run_alerts(warehouse, now, thresholds, label=label)
        for table in typed_tables:
            table.compact_recent(compact_after)
        warehouse.table("alert_events").compact_recent()

    return start_stream(
        _JOB_NAME,
        bronze.select("entity", "record_json"),
        warehouse,
        refresh_kpis,
        every,
    )
