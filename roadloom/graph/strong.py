"""Strongly connected components (SCCs), used to detect one-way traps.

Each region condenses its local SCCs and drops arcs that cannot be part of a cycle through its border.
The remaining arcs move to the next level, so no level has more rows than the graph has arcs. Roles are
then assigned by one forward and one backward search from the largest SCC over the condensed graph.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roadloom.graph.arcs import is_legal_direction, two_way_arcs, distinct_vertices
from roadloom.graph.arrays import LocalGraph, offsets, renumber
from roadloom.graph.forest import Components
from roadloom.graph.regions import Regions, cogroup
from roadloom.operators.skew import join_aggregate
from roadloom.workspace import (
    materialize_with_count,
    materialize,
    measured,
    run_concurrently,
)

CONDENSED_SCHEMA = (
    "tail bigint, head bigint, region bigint, merged boolean, n_open bigint"
)


def strong_components(links: DataFrame) -> DataFrame:
    """Return each vertex with its SCC and its ``role`` relative to the largest SCC. Requires a ``oneway`` column."""
    arcs = (
        two_way_arcs(links).filter(is_legal_direction()).select("tail", "head", "place")
    )
    components = _condense(arcs)
    members = components.label(distinct_vertices(links), "vertex")
    sizes = members.groupBy("component").agg(
        expr("min(vertex) AS component_id"), expr("count(*) AS n_vertices")
    )
    condensed_arcs = components.label(
        components.label(arcs, "tail", "tail"), "head", "head"
    ).filter("tail != head")
    (sizes, largest), regions = run_concurrently(
        links.sparkSession,
        lambda: measured(
            sizes, component="min_by(component, struct(-n_vertices, component_id))"
        ),
        lambda: Regions.of(condensed_arcs, fewest=1),
    )
    is_main = col("component") == lit(largest["component"])
    main_seed = sizes.filter(is_main).selectExpr("component AS vertex", "0L AS label")
    reachability = _propagate_min_labels_bidirectional(
        regions, main_seed
    ).withColumnRenamed("vertex", "component")
    role_sql = "if(above = 0, if(below = 0, 'main', 'no_exit'), if(below = 0, 'no_entry', 'apart')) AS role"
    roles = sizes.join(reachability, "component", "left").selectExpr(
        *sizes.columns, role_sql
    )
    return join_aggregate(members, roles, "component").selectExpr(
        "vertex AS vertex_id", *roles.columns[1:]
    )


def _condense(arcs: DataFrame) -> Components:
    regions = Regions.of(arcs.filter("tail != head"))
    merges = []
    while True:
        condensed, metrics = measured(
            regions.apply(_condense_region, CONDENSED_SCHEMA), fullest="max(n_open)"
        )
        merges.append(condensed.filter("merged").select("tail", "head"))
        if not metrics["fullest"]:
            return Components.after(merges)
        remainder = Regions(
            condensed.filter("NOT merged").select("tail", "head", "region"),
            regions.count,
            metrics["fullest"],
        )
        regions = remainder.merged(remainder.links, metrics["fullest"])
        if regions is None:
            resolved_merges, regions = _split_by_random_labels(
                remainder, seed=len(merges)
            )
            merges.append(resolved_merges)


def _split_by_random_labels(regions: Regions, seed: int) -> tuple[DataFrame, Regions]:
    """Split a graph whose regions no longer shrink. Return the resolved SCCs and the remaining graph.

    Each vertex gets a random label, then computes the minimum label of its ancestors and of its descendants.
    All vertices in an SCC share both minima. If the two are equal, the vertex is in the SCC of that label's source.
    """
    random_labels = distinct_vertices(regions.links).selectExpr(
        "vertex", f"xxhash64(vertex, {seed}) AS label"
    )
    min_labels = materialize(
        _propagate_min_labels_bidirectional(regions, random_labels)
    )
    resolved = min_labels.filter("above = below").join(
        random_labels.toDF("head", "above"), "above"
    )
    arcs = regions.links
    for endpoint in ("tail", "head"):
        arcs = arcs.join(
            min_labels.selectExpr(
                f"vertex AS {endpoint}", f"struct(above, below) AS {endpoint}_class"
            ),
            endpoint,
        )
    unresolved_arcs = arcs.filter(
        "tail_class = head_class AND tail_class.above != tail_class.below"
    )
    remainder = Regions.of(
        unresolved_arcs.selectExpr(
            "tail", "head", "struct(tail_class, region) AS place"
        )
    )
    return (
        resolved.selectExpr("vertex AS tail", "head").filter("tail != head"),
        remainder,
    )


def _propagate_min_labels_bidirectional(
    regions: Regions, seeds: DataFrame
) -> DataFrame:
    """Return each ``vertex`` with the minimum seed label upstream (``above``) and downstream (``below``) of it."""
    reversed_arcs = regions.links.selectExpr("head AS tail", "tail AS head", "region")
    searches = [
        partial(_propagate_min_labels, arcs, regions.count, seeds)
        for arcs in (regions.links, reversed_arcs)
    ]
    forward_labels, backward_labels = run_concurrently(seeds.sparkSession, *searches)
    return forward_labels.toDF("vertex", "above").join(
        backward_labels.toDF("vertex", "below"), "vertex", "full"
    )


def _propagate_min_labels(
    arcs: DataFrame, n_regions: int, seeds: DataFrame
) -> DataFrame:
    """Propagate minimum labels along the arcs until convergence, traversing whole regions in each iteration."""
    vertex_regions = arcs.selectExpr("tail AS vertex", "region").distinct()
    min_label = F.min("label").alias("label")
    labels = frontier = seeds
    while True:
        candidates = cogroup(
            arcs,
            frontier.join(vertex_regions, "vertex"),
            "region",
            n_regions,
            _propagate_region_labels,
            "vertex long, label long",
        )
        if n_regions <= 1:
            return labels.union(candidates).groupBy("vertex").agg(min_label)
        joined = (
            candidates.groupBy("vertex")
            .agg(min_label)
            .join(labels.toDF("vertex", "known"), "vertex", "left")
        )
        frontier, n_updated = materialize_with_count(
            joined.filter("known IS NULL OR label < known").drop("known")
        )
        if not n_updated:
            return labels
        labels = materialize(labels.union(frontier).groupBy("vertex").agg(min_label))


def _propagate_region_labels(arcs: pa.Table, seeds: pa.Table) -> pa.Table:
    seeds = seeds.sort_by("label")
    vertices, tail, head, sources = renumber(
        arcs["tail"], arcs["head"], seeds["vertex"]
    )
    source_index = _find_first_reaching_source(
        _build_adjacency_lists(tail, head, len(vertices)), sources.tolist()
    )
    return pa.table(
        {
            "vertex": vertices[source_index >= 0],
            "label": seeds["label"].take(source_index[source_index >= 0]),
        }
    )


def _build_adjacency_lists(
    tail: np.ndarray, head: np.ndarray, n: int
) -> list[list[int]]:
    heads = head[np.argsort(tail)].tolist()
    starts = offsets(np.bincount(tail, minlength=n)).tolist()
    return [heads[start:end] for start, end in zip(starts, starts[1:])]


def _find_first_reaching_source(
    successors: list[list[int]], sources: list[int]
) -> np.ndarray:
    """Return the index of the first source that reaches each vertex, or -1 if the vertex is unreachable."""
    source_index = [-1] * len(successors)
    for index, source in enumerate(sources):
        stack = [source]
        while stack:
            if source_index[vertex := stack.pop()] < 0:
                source_index[vertex] = index
                stack += successors[vertex]
    return np.array(source_index, np.int64)


def _dfs_postorder(successors: list[list[int]]) -> list[int]:
    """Return the vertices in depth-first postorder."""
    visited = [False] * len(successors)
    order = []
    stack = list(range(len(successors)))
    while stack:
        if (vertex := stack.pop()) < 0:
            order.append(~vertex)
        elif not visited[vertex]:
            visited[vertex] = True
            stack += [~vertex, *successors[vertex]]
    return order


def _condense_region(graph: LocalGraph) -> pa.Table:
    """Find SCCs with Kosaraju's algorithm and merge interior vertices into their root, a border vertex if possible.

    Other regions reference border vertices by id, so they are retained and linked to the root in both directions.
    """
    n = len(graph.vertices)
    border = np.flatnonzero(~graph.inner)
    forward = _build_adjacency_lists(graph.tail, graph.head, n)
    backward = _build_adjacency_lists(graph.head, graph.tail, n)
    component = _find_first_reaching_source(backward, _dfs_postorder(forward)[::-1])
    component_roots = np.empty(n, np.int64)
    component_roots[component], component_roots[component[border]] = (
        np.arange(n),
        border,
    )
    root = component_roots[component]
    inner_members, border_members = (
        np.flatnonzero((root != np.arange(n)) & mask)
        for mask in (graph.inner, ~graph.inner)
    )

    reachable_from_border, reaches_border = (
        _find_first_reaching_source(adjacency, border.tolist()) >= 0
        for adjacency in (forward, backward)
    )
    is_transit_arc = (
        reachable_from_border[graph.tail]
        & reaches_border[graph.head]
        & (root[graph.tail] != root[graph.head])
    )
    tail, head = np.divmod(
        np.unique(
            root[graph.tail[is_transit_arc]] * n + root[graph.head[is_transit_arc]]
        ),
        n,
    )
    tails = np.concatenate([inner_members, border_members, root[border_members], tail])
    heads = np.concatenate(
        [root[inner_members], root[border_members], border_members, head]
    )
    return pa.table(
        {
            "tail": graph.vertices[tails],
            "head": graph.vertices[heads],
            "region": np.full(len(tails), graph.region),
            "merged": np.arange(len(tails)) < len(inner_members),
            "n_open": np.full(len(tails), len(tails) - len(inner_members)),
        }
    )
