"""Binary labelling of graph nodes using a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest source side of any minimum cut, using an augmenting-path max-flow algorithm.

    A positive terminal capacity is an edge from the source to that node, and a negative one is an edge
    from the node to the sink. ``edges`` are undirected (node, node, capacity) tuples.
    """
    terminal_capacities = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        parents = {
            node: None
            for node, terminal_capacity in enumerate(terminal_capacities)
            if terminal_capacity > 0
        }
        reachable = list(parents)
        for node in reachable:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    reachable.append(neighbour)
        sink_nodes = [node for node in reachable if terminal_capacities[node] < 0]
        if not sink_nodes:
            return set(reachable)
        for sink_node in sink_nodes:
            _augment(sink_node, parents, terminal_capacities, residual)


def _augment(
    sink_node: int,
    parents: dict[int, int | None],
    terminal_capacities: list[int],
    residual: list[dict[int, int]],
) -> None:
    """Augment the flow along the BFS path to ``sink_node`` by its remaining bottleneck capacity."""
    path = []
    node = sink_node
    flow = -terminal_capacities[sink_node]
    while flow and parents[node] is not None:
        path.append((parents[node], node))
        flow = min(flow, residual[parents[node]][node])
        node = parents[node]
    flow = min(flow, max(terminal_capacities[node], 0))
    terminal_capacities[node] -= flow
    terminal_capacities[sink_node] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
