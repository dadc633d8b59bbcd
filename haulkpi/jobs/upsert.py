"""Upsert batches of raw rows into a current-state table with one row per record.

``current_ENTITY`` holds those rows, with the ingestion time and raw text used to compare versions.
Rows without an id are quarantined in ``unidentified_ENTITY``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.entities import Entity
from haulkpi.operators.relational import greatest_per_key
from haulkpi.operators.silver import VERSION_ORDER, versions
from haulkpi.scratch import materialize
from haulkpi.sources.warehouse import Warehouse


def update_current(warehouse: Warehouse, entity: Entity, rebuild: bool = False) -> None:
    """Merge new raw rows into the current-state table, or recreate it if ``rebuild`` is set."""
    bronze = warehouse.table("bronze_events")
    table = warehouse.table(entity.current_table)
    new_rows = bronze.read_new_to(table)
    has_partial_write = (
        warehouse.table(entity.unidentified_table).last_label() != table.last_label()
    )
    if rebuild or has_partial_write or new_rows is None:
        _rebuild_current(warehouse, entity, bronze.read(), bronze.last_label())
    elif not warehouse.is_up_to_date(entity.current_table):
        merge_batch(warehouse, entity, new_rows, bronze.last_label())


def merge_batch(
    warehouse: Warehouse, entity: Entity, raw_rows: DataFrame, label: str
) -> None:
    """Upsert a batch: insert new ids, and replace stored rows only with newer versions.

    Only the batch's latest row per id is written; the table deduplicates those against the stored
    rows by key, so batches can be replayed or arrive out of order. The label identifies the batch,
    and each label is written only once.
    """
    table, quarantine = map(
        warehouse.table, [entity.current_table, entity.unidentified_table]
    )
    if not (table.has(label) and quarantine.has(label)):
        rejected_rows, latest_rows = _split_rejected_and_latest(raw_rows, entity)
        quarantine.append(rejected_rows, label)
        table.append(latest_rows, label)
    table.compact_recent()


def _rebuild_current(
    warehouse: Warehouse, entity: Entity, raw_rows: DataFrame, label: str
) -> None:
    rejected_rows, latest_rows = _split_rejected_and_latest(raw_rows, entity)
    warehouse.table(entity.unidentified_table).replace(rejected_rows, label)
    warehouse.table(entity.current_table).replace(latest_rows, label)


def _split_rejected_and_latest(
    raw_rows: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Parse the rows once and return those without an id and the latest version of each id.

    The parsed rows are materialized to files, which tasks read in splits of bounded size. Caching
    would give each task the decompressed text of an entire raw log partition.
    """
    rows = materialize(versions(raw_rows, entity))
    has_id = F.isnotnull(entity.key)
    value_columns = [name for name in rows.columns if name != entity.key]
    latest_rows = greatest_per_key(
        rows.filter(has_id), [entity.key], VERSION_ORDER, value_columns
    )
    return rows.filter(~has_id), latest_rows
