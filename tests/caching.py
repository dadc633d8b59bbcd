"""Track which warehouse tables are written from cached DataFrames."""

from pyspark.sql import DataFrame

from haulkpi.sources.warehouse import Table


def track_cached_appends(monkeypatch) -> dict[str, bool]:
    """Patch ``Table.append`` and return a dict tracking, per table, if any append read a cache."""
    used_cache, original_append = {}, Table.append

    def append_spy(table: Table, df: DataFrame, label: str | None = None) -> None:
        name = table.folder.rpartition("/")[2]
        plan = df._jdf.queryExecution().optimizedPlan()
        used_cache[name] = used_cache.get(name) or "InMemoryRelation" in plan.toString()
        original_append(table, df, label)

    monkeypatch.setattr(Table, "append", append_spy)
    return used_cache
