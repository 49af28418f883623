"""Binary labelling of a small graph by minimum cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

Residuals = list[dict[int, int]]


def solve_min_cut(
    preferences: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest true labels.

    A positive preference is the capacity from the source, and so the cost of labelling the node
    false. A negative one is the capacity to the sink. An edge ``(a, b, cost)`` incurs its cost if
    its endpoints have different labels. The maximum flow is computed with Dinic's algorithm.
    """
    supply = list(preferences)
    residuals: Residuals = [{} for _ in supply]
    for u, v, cost in edges:
        residuals[u][v] = residuals[v][u] = residuals[u].get(v, 0) + cost
    while True:
        levels = _compute_levels(supply, residuals)
        if all(supply[node] >= 0 for node in levels):
            return [node in levels for node in range(len(supply))]
        level_graph = {
            node: [
                neighbour
                for neighbour in residuals[node]
                if levels.get(neighbour) == level + 1
            ]
            for node, level in levels.items()
        }
        for node in levels:
            while supply[node] > 0 and (
                path := _find_augmenting_path(node, supply, residuals, level_graph)
            ):
                _push_flow(path, supply, residuals)


def _compute_levels(supply: list[int], residuals: Residuals) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    queue = [node for node, remaining in enumerate(supply) if remaining > 0]
    levels = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour, capacity in residuals[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residuals: Residuals,
    level_graph: dict[int, list[int]],
) -> list[int]:
    """Return an augmenting path from ``start``, or an empty list if there is none.

    Prunes saturated edges and dead ends from ``level_graph`` in place.
    """
    path = [start]
    while path and supply[node := path[-1]] >= 0:
        if not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residuals[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
    return path


def _push_flow(path: list[int], supply: list[int], residuals: Residuals) -> None:
    edges = list(zip(path, path[1:]))
    flow = min(supply[path[0]], -supply[path[-1]], *(residuals[u][v] for u, v in edges))
    supply[path[0]] -= flow
    supply[path[-1]] += flow
    for u, v in edges:
        residuals[u][v] -= flow
        residuals[v][u] += flow
