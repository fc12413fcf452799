"""Exact binary labelling of a sparse graph by max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut, choosing the smallest source side on ties.

    A positive terminal capacity is a node's capacity from the source, and a negative one its capacity to the sink. An
    edge ``(u, v, capacity)`` gives the cost of separating two nodes. Each node's excess is pushed along shortest
    augmenting paths until it is exhausted or the sink is unreachable. All nodes visited by a failed search are
    permanently assigned to the source side.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(excess)
    for start_node in range(len(excess)):
        while excess[start_node] > 0 and not is_source_side[start_node]:
            predecessors, node = _find_augmenting_path(
                start_node, excess, residual, is_source_side
            )
            if node is None:
                for visited_node in predecessors:
                    is_source_side[visited_node] = True
                break
            end_node, path = node, []
            while node != start_node:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start_node],
                -excess[end_node],
                *(residual[u][v] for u, v in path),
            )
            excess[start_node] -= flow
            excess[end_node] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side


def _find_augmenting_path(
    start_node: int, excess: list[int], residual: list[dict], is_source_side: list[bool]
) -> tuple[dict, int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    predecessors = {start_node: start_node}
    queue = [start_node]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not is_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
