"""Reference implementations of standard graph algorithms on edge rows."""

import heapq
import math
from collections import defaultdict


def usable(edges):
    return [
        e
        for e in edges
        if None not in (*ends(e), e["cost"]) and 0 <= e["cost"] < math.inf
    ]


def ends(edge):
    return edge["source_vertex_id"], edge["target_vertex_id"]


def build_adjacency_list(edges, directed=False, reverse=False):
    """Map each vertex to a list of (neighbour, cost) pairs. Every edge endpoint has an entry."""
    adjacency = defaultdict(list)
    for edge in edges:
        a, b = ends(edge)[::-1] if reverse else ends(edge)
        oneway = edge["oneway"] if directed else None
        adjacency[a] += [] if oneway == "-1" else [(b, edge["cost"])]
        adjacency[b] += [] if oneway in ("yes", "true", "1") else [(a, edge["cost"])]
    return dict(adjacency)


def shortest_distances(adjacency, sources, max_cost=math.inf, targets=None):
    """Compute distances with Dijkstra's algorithm, stopping early once all ``targets`` are settled, if given."""
    settled = {}
    heap = [(0.0, source) for source in sorted(sources)]
    remaining_targets = None if targets is None else set(targets)
    while heap and remaining_targets != set():
        cost, vertex = heapq.heappop(heap)
        if vertex not in settled and cost <= max_cost:
            settled[vertex] = cost
            if remaining_targets:
                remaining_targets.discard(vertex)
            for neighbour, edge_cost in adjacency[vertex]:
                heapq.heappush(heap, (cost + edge_cost, neighbour))
    return settled


def shortest_path_tree(adjacency, root, max_cost):
    """Map each vertex within ``max_cost`` of the root to (total cost, predecessor, last edge cost)."""
    tree, heap = {}, [(0.0, root, None, 0.0)]
    while heap:
        cost, vertex, predecessor, edge_cost = heapq.heappop(heap)
        if vertex not in tree and cost <= max_cost:
            tree[vertex] = cost, predecessor, edge_cost
            for neighbour, edge_cost in adjacency[vertex]:
                heapq.heappush(heap, (cost + edge_cost, neighbour, vertex, edge_cost))
    return tree


def backtrack_route(tree, vertex):
    """Yield the (source, target, cost) edges on the route to ``vertex``, in reverse order."""
    while (predecessor := tree[vertex][1]) is not None:
        yield predecessor, vertex, tree[vertex][2]
        vertex = predecessor


def route_costs(adjacency, requests):
    """Map each request ID to its (status, cost)."""
    targets_by_source = defaultdict(set)
    for source, target in map(ends, requests):
        if source in adjacency and target in adjacency:
            targets_by_source[source].add(target)
    costs = {}
    for source, targets in targets_by_source.items():
        distances = shortest_distances(adjacency, [source], targets=targets)
        costs.update(
            {
                (source, t): (
                    ("ok", distances[t]) if t in distances else ("unreachable", None)
                )
                for t in targets
            }
        )
    return {
        request["request_id"]: costs.get(ends(request), ("unknown_vertex", None))
        for request in requests
    }


def groups(vertices, edges):
    """Return the connected components as a list of vertex sets."""
    component_by_vertex = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        small, large = sorted((component_by_vertex[a], component_by_vertex[b]), key=len)
        if small is not large:
            large |= small
            component_by_vertex.update(dict.fromkeys(small, large))
    return list(
        {
            id(component): component for component in component_by_vertex.values()
        }.values()
    )
