"""Read typed rows, current rows and marts from the cheapest available source."""

from collections.abc import Iterable
from datetime import date
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from haulkpi.catalog import BILLING, DISPATCH, MARTS, PLANT_OPS, MartSpec
from haulkpi.entities import TICKETS, Entity
from haulkpi.operators import silver
from haulkpi.operators.marts import (
    DELIVERY_TIMES,
    MART_INPUTS,
    YARD_MEAN_COLUMNS,
    build_mart,
    daily_means,
    build_latest_mart_rows,
    yard_means,
)
from haulkpi.scratch import materialize
from haulkpi.sources.tables import Tables, read_table
from haulkpi.sources.warehouse import Warehouse


class RecordReader:
    """Reader for the records and marts derived from a table source's raw log.

    A warehouse's stored tables are used when they are up to date with its raw log. Otherwise only
    the requested columns are parsed from the raw log. Both paths return the same rows.
    """

    def __init__(self, spark: SparkSession, tables: Tables) -> None:
        self._spark = spark
        self._tables = tables

    @cached_property
    def raw(self) -> DataFrame:
        """The raw log, ``bronze_events``."""
        return read_table(self._spark, self._tables, "bronze_events")

    def typed(self, entity: Entity, *columns: str) -> DataFrame:
        """Return one typed row per raw row of the entity, with the given columns (default: all)."""
        stored_df = self._stored(entity.table)
        if stored_df is None:
            return silver.parse_typed_rows(self.raw, entity, *columns)
        return stored_df.select(*dict.fromkeys(columns or entity.columns))

    def current(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the latest record for each non-null id, with the id and the given columns."""
        stored_df = self._stored(entity.current_table)
        if stored_df is None:
            return silver.get_latest_records(self.raw, entity, *columns)
        return stored_df.select(
            *dict.fromkeys([entity.key, *(columns or entity.columns)])
        )

    def versions(self, entity: Entity, *columns: str) -> DataFrame:
        """Return rows like ``typed``, always including the id and version ordering columns."""
        return silver.versions(self.raw, entity, *columns)

    def narrow_versions(self, entity: Entity, *columns: str) -> DataFrame:
        """Return ``versions`` that are cheap to shuffle, each representing ``copies`` rows."""
        return silver.narrow_versions(self.raw, entity, *columns)

    def ids(self, entity: Entity) -> DataFrame:
        """Return an entity's distinct ids, which is cheaper than computing its current rows."""
        return self.typed(entity, entity.key).dropna().distinct()

    def mart(self, mart: MartSpec, as_of: date | None = None) -> DataFrame:
        """Return a single mart. Only the billing mart requires ``as_of``."""
        return self.marts(as_of, [mart])[mart]

    def marts(
        self, as_of: date | None, mart_specs: Iterable[MartSpec] = MARTS
    ) -> dict[MartSpec, DataFrame]:
        """Return the requested marts, parsing tickets once for all that must be computed."""
        # The stored billing mart may have a different as-of date.
        mart_dfs = {
            mart: None if mart == BILLING else self._stored(mart.name)
            for mart in mart_specs
        }
        inputs = [MART_INPUTS[mart] for mart, df in mart_dfs.items() if df is None]
        ticket_projections = [
            columns[TICKETS] for columns in inputs if TICKETS in columns
        ]
        shared_inputs = {}
        if len(ticket_projections) > 1 and self._stored(TICKETS.table) is None:
            shared_inputs[TICKETS] = materialize(
                self.typed(TICKETS, *chain(*ticket_projections))
            )

        def read_entity(entity: Entity, *columns: str) -> DataFrame:
            return (
                shared_inputs[entity]
                if entity in shared_inputs
                else self.typed(entity, *columns)
            )

        return {
            mart: build_mart(mart, read_entity, as_of) if df is None else df
            for mart, df in mart_dfs.items()
        }

    def headline_rows(
        self, as_of: date | None, mart_specs: Iterable[MartSpec]
    ) -> dict[MartSpec, DataFrame]:
        """Return at least the first row for the latest date of the plant, dispatch or billing mart.

        If the mart is not stored, that row's key is found first and only its tickets are aggregated.
        """
        mart_dfs = {
            mart: None if mart == BILLING else self._stored(mart.name)
            for mart in mart_specs
        }
        missing_daily_marts = [
            mart for mart, df in mart_dfs.items() if df is None and mart != BILLING
        ]
        if missing_daily_marts:
            columns = chain(
                *(MART_INPUTS[mart][TICKETS] for mart in missing_daily_marts)
            )
            mart_dfs |= build_latest_mart_rows(
                materialize(self.typed(TICKETS, *columns)), missing_daily_marts
            )
        if BILLING in mart_dfs:
            mart_dfs[BILLING] = self.mart(BILLING, as_of)
        return mart_dfs

    def yard_means(self) -> DataFrame:
        """Return the stored plant mart, or compute only its cheaper yard time and load variance means."""
        stored_df = self._stored(PLANT_OPS.name)
        return (
            yard_means(self.typed(TICKETS, *YARD_MEAN_COLUMNS))
            if stored_df is None
            else stored_df
        )

    def alert_figures(self, as_of: date) -> dict[MartSpec, DataFrame]:
        """Return the marts used by the alert rules, or only the required metrics if not stored."""
        daily_marts = {mart: self._stored(mart.name) for mart in (PLANT_OPS, DISPATCH)}
        if any(df is None for df in daily_marts.values()):
            daily_marts = daily_means(
                self.typed(TICKETS, *YARD_MEAN_COLUMNS, *DELIVERY_TIMES)
            )
        return daily_marts | {BILLING: self.mart(BILLING, as_of)}

    def _stored(self, name: str) -> DataFrame | None:
        tables = self._tables
        is_up_to_date = isinstance(tables, Warehouse) and tables.is_up_to_date(name)
        return tables.read(name) if is_up_to_date else None
