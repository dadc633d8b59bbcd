"""Connected components by randomised contraction.

In each iteration, every node picks the member of its neighbourhood with the lowest hash as its
leader, and the edges are rewritten to connect those leaders. The graph shrinks by a constant factor
per iteration regardless of topology, so even long chains need only O(log n) iterations. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.operators.relational import join_dimension
from haulkpi.scratch import materialize


def with_connected_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the key of a representative node in each node's connected component.

    ``edges`` has two columns of node keys and is treated as undirected.
    """
    leader_mappings: list[DataFrame] = []
    active_edges = _materialize_symmetric_edges(edges.toDF("node", "neighbour"))
    while not active_edges.isEmpty():
        leaders = _select_leaders(active_edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        active_edges = _materialize_symmetric_edges(
            _replace_with_leaders(
                _replace_with_leaders(active_edges, "node", leaders),
                "neighbour",
                leaders,
            )
        )

    labelled = nodes.withColumn("component", F.col(key))
    if not leader_mappings:
        return labelled
    # Compose the mappings in reverse, so each join is only as large as that iteration's mapping.
    final_leaders = leader_mappings.pop()
    while leader_mappings:
        final_leaders = _replace_with_leaders(
            leader_mappings.pop(), "leader", final_leaders
        )
    return _replace_with_leaders(labelled, "component", final_leaders)


def _materialize_symmetric_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges in both directions, dropping self-loops."""
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return materialize(
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_node, ranked_neighbour = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("node", "neighbour")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(ranked_node, ranked_neighbour))["leader"].alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    return (
        join_dimension(df, leaders.toDF(column, "_leader"), column)
        .withColumn(column, F.coalesce("_leader", column))
        .select(df.columns)
    )
