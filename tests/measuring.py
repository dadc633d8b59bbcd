"""Helpers for collecting runtime shuffle and broadcast metrics from executed query plans."""

from collections.abc import Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from haulkpi.scratch import materialize


def measure_shuffles(df: DataFrame) -> Iterator[tuple[int, list[int]]]:
    """Run the query and yield the row count and bytes per partition of each non-empty shuffle."""
    for row_count, stage in _iter_plan_stages(df, "ShuffleQueryStage"):
        yield row_count, list(stage.mapStats().get().bytesByPartitionId())


def track_broadcast_rows(monkeypatch, module: ModuleType) -> list[int]:
    """Patch the module's `materialize` to append each broadcast's row count to the returned list."""
    row_counts = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        row_counts.extend(
            row_count for row_count, _ in _iter_plan_stages(df, "BroadcastQueryStage")
        )
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return row_counts


def _iter_plan_stages(df: DataFrame, node_name: str) -> Iterator[tuple[int, object]]:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        if node.nodeName() == node_name:
            if row_count := int(str(node.getRuntimeStatistics().rowCount().get())):
                yield row_count, node
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
