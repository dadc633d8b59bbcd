"""Keep the six typed tables and the four marts up to date with the raw log.

Each table is written with the label of the latest raw write it includes. The label acts as a
high-water mark, so the next update can resume wherever an earlier one stopped.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from haulkpi.catalog import BILLING, HAULERS, MARTS, MartSpec
from haulkpi.entities import ENTITIES, HAULER_PAY, INVOICES, TICKETS, Entity
from haulkpi.jobs.upsert import update_current
from haulkpi.operators import marts, receivables
from haulkpi.operators.relational import BITMAP_WORDS, split_by_key_bitmap, union_all
from haulkpi.operators.silver import parse_typed_rows
from haulkpi.scratch import divided_by
from haulkpi.session import run_concurrently
from haulkpi.sources.partitions import month_partition, get_partitions_for_days
from haulkpi.sources.warehouse import MAX_WRITES, Warehouse


def run_models(
    warehouse: Warehouse,
    as_of: date,
    rebuild: bool = False,
    keep_current: Iterable[str] = (),
    pre_backfill_label: str | None = None,
) -> None:
    """Update or rebuild the ten tables, plus the current-state tables named in ``keep_current``."""
    if rebuild:
        refresh_models(warehouse, as_of, pre_backfill_label)
    else:
        update_models(warehouse, as_of)
    upsert_entities = [entity for entity in ENTITIES if entity.name in keep_current]
    run_concurrently(
        warehouse.spark,
        lambda entity: update_current(warehouse, entity, rebuild),
        upsert_entities,
    )


def refresh_models(
    warehouse: Warehouse, as_of: date, pre_backfill_label: str | None = None
) -> None:
    """Rebuild all ten tables from the full raw log, overwriting their contents.

    ``pre_backfill_label`` identifies a raw write. Tickets up to it are stored as a separate write,
    so ``Warehouse.until`` can return the pre-backfill state without reparsing them.
    """
    label = warehouse.table("bronze_events").last_label()
    _rebuild_typed_tables(warehouse, label, pre_backfill_label)
    if (totals := warehouse.table("open_ar_totals")).is_written():
        totals.replace(
            receivables.aggregate_open_balances(warehouse.read(INVOICES.table)), label
        )
    run_concurrently(
        warehouse.spark, lambda mart: _rebuild_mart(warehouse, mart, as_of), MARTS
    )


def update_models(warehouse: Warehouse, as_of: date) -> None:
    """Update the models incrementally from new raw rows. The result matches ``refresh_models``."""
    bronze = warehouse.table("bronze_events")
    label = bronze.last_label()

    def update_typed_table(entity: Entity) -> None:
        table = warehouse.table(entity.table)
        new_rows = bronze.read_new_to(table)
        if new_rows is None:
            table.replace(parse_typed_rows(bronze.read(), entity), label)
        else:
            table.append(parse_typed_rows(new_rows, entity), label)

    if any(warehouse.table(entity.table).is_written() for entity in ENTITIES):
        run_concurrently(warehouse.spark, update_typed_table, ENTITIES)
    else:
        _rebuild_typed_tables(warehouse, label)
    update_marts(warehouse, as_of)


def append_typed_rows(warehouse: Warehouse, raw_rows: DataFrame, label: str) -> None:
    """Parse a batch of raw rows and append it to the typed tables. Idempotent per label."""

    def append(entity: Entity) -> None:
        warehouse.table(entity.table).append(parse_typed_rows(raw_rows, entity), label)

    run_concurrently(warehouse.spark, append, ENTITIES)


def update_marts(
    warehouse: Warehouse, as_of: date, bitmap_words: int = BITMAP_WORDS
) -> None:
    """Update the marts incrementally, recomputing only rows that new typed rows may affect.

    Each affected row is recomputed from all its tickets, so distinct counts stay exact with
    late-arriving data. Only the affected month partitions are read. The billing mart depends on the
    date, so its aging is recomputed from running totals, to which only new invoice rows are added.
    """

    def update(mart: MartSpec) -> None:
        if mart == BILLING:
            billing = receivables.billing_from_totals(
                _update_balance_totals(warehouse), as_of
            )
            warehouse.table(mart.name).replace(billing, _get_mart_label(warehouse))
        elif (affected_keys := _get_affected_keys(warehouse, mart)) is None:
            _rebuild_mart(warehouse, mart, as_of)
        else:
            _upsert_mart(warehouse, mart, affected_keys, bitmap_words)

    run_concurrently(warehouse.spark, update, MARTS)


def _rebuild_typed_tables(
    warehouse: Warehouse, label: str, pre_backfill_label: str | None = None
) -> None:
    bronze = warehouse.table("bronze_events")
    cutoff_label = (
        pre_backfill_label if pre_backfill_label in bronze.labels() else label
    )
    backfilled = bronze.read_since(cutoff_label)

    def rebuild(entity: Entity) -> None:
        table = warehouse.table(entity.table)
        if entity == TICKETS and cutoff_label != label:
            table.replace(parse_typed_rows(history, entity), cutoff_label)
            table.append(parse_typed_rows(backfilled, entity), label)
        else:
            table.replace(
                parse_typed_rows(union_all([history, backfilled]), entity), label
            )

    with _partition_raw_log_by_entity(warehouse.until(cutoff_label)) as history:
        run_concurrently(warehouse.spark, rebuild, ENTITIES)


@contextmanager
def _partition_raw_log_by_entity(warehouse: Warehouse) -> Iterator[DataFrame]:
    """Yield the models' raw rows partitioned by entity, so each typed table reads only its own.

    Warehouse writes are already partitioned this way, but an unpartitioned base would need a full
    scan for each of the six tables.
    """
    bronze = warehouse.table("bronze_events")
    if not warehouse.has_undivided_base() or (base := bronze.read_base()) is None:
        yield bronze.read()
        return
    appended = bronze.read_since(bronze.labels()[0])
    names = [entity.name for entity in ENTITIES]
    with divided_by(
        base.select("entity", "record_json"), "entity", names
    ) as partitioned_base:
        yield union_all([partitioned_base, appended])


def _update_balance_totals(warehouse: Warehouse) -> DataFrame:
    """Update the stored open balance totals to cover all typed invoice rows, and return them."""
    invoices, totals = map(warehouse.table, [INVOICES.table, "open_ar_totals"])
    new_rows = invoices.read_new_to(totals)
    label = invoices.last_label()
    if new_rows is None:
        totals.replace(receivables.aggregate_open_balances(invoices.read()), label)
    else:
        totals.append(receivables.aggregate_open_balances(new_rows), label)
    if totals.write_count() > MAX_WRITES:
        totals.replace(receivables.merge_totals(totals.read()), label)
    return totals.read()


def _get_affected_keys(warehouse: Warehouse, mart: MartSpec) -> DataFrame | None:
    """Return the keys of typed rows newer than the stored mart, or None if it needs a rebuild."""
    mart_table = warehouse.table(mart.name)
    tickets, pay = (
        warehouse.table(e.table).read_new_to(mart_table) for e in (TICKETS, HAULER_PAY)
    )
    if tickets is None or pay is None:
        return None
    keys = tickets.select(marts.ticket_key(mart)).toDF(*mart.keys)
    return keys.union(pay.select(marts.pay_key())) if mart == HAULERS else keys


def _rebuild_mart(warehouse: Warehouse, mart: MartSpec, as_of: date) -> None:
    rows = marts.build_mart(
        mart, lambda entity, *_: warehouse.read(entity.table), as_of
    )
    warehouse.table(mart.name).replace(rows, _get_mart_label(warehouse))


def _upsert_mart(
    warehouse: Warehouse, mart: MartSpec, affected_keys: DataFrame, bitmap_words: int
) -> None:
    """Append the recomputed rows, which supersede stored rows with the same keys."""
    partitions = get_partitions_for_days(affected_keys, mart.date)

    def read_affected_rows(entity: Entity, *_: str) -> DataFrame:
        key = marts.ticket_key(mart) if entity == TICKETS else marts.pay_key()
        rows = (
            warehouse.table(entity.table)
            .read(partitions)
            .filter(month_partition(key[0]).isin(partitions))
        )
        return split_by_key_bitmap(rows, key, affected_keys, bitmap_words)[0]

    table = warehouse.table(mart.name)
    table.append(marts.build_mart(mart, read_affected_rows), _get_mart_label(warehouse))
    table.compact_recent()


def _get_mart_label(warehouse: Warehouse) -> str:
    return warehouse.table(TICKETS.table).last_label()
