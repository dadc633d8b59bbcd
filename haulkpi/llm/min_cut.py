"""Compute a minimum-cost binary labelling of a graph's nodes using maximum flow."""

from collections import deque
from collections.abc import Iterable, Sequence


def compute_min_cut(
    terminal_caps: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive value in ``terminal_caps`` is the capacity from the source to that node, and a
    negative value is the capacity from the node to the sink. ``edges`` are undirected
    (node, node, capacity) tuples. Ties go to the cut with the fewest nodes on the source side.
    """
    excess = list(terminal_caps)
    residual: list[dict[int, int]] = [{} for _ in terminal_caps]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side = [False] * len(terminal_caps)
    for start in range(len(terminal_caps)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, residual, excess, source_side
            )
            if end is None:
                # No later augmenting path can use these nodes, so skip them in future searches.
                for node in predecessors:
                    source_side[node] = True
            else:
                _augment(start, end, predecessors, residual, excess)
    return source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None


def _augment(
    start: int,
    end: int,
    predecessors: dict[int, int],
    residual: list[dict[int, int]],
    excess: list[int],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
