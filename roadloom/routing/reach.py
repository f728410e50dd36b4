"""Single-source and multi-source searches: service areas, nearest facilities and shortest-path trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from roadloom.routing.hierarchy import Hierarchy, build_hierarchy
from roadloom.routing.search import seeds_at, spread
from roadloom.workspace import materialize_with_count, materialize

# Both are relative to a route's total cost: the summation rounding error, and the threshold for a zero-cost edge.
ROUNDING_TOLERANCE = 1e-12
NEGLIGIBLE_COST = 1e-7


def service_areas(hierarchy: Hierarchy, origins: DataFrame, budget: float) -> DataFrame:
    """Return every vertex within ``budget`` of each ``vertex`` in ``origins``, with its shortest-path cost."""
    reachable = spread(hierarchy, seeds_at(origins.distinct(), "vertex", budget=budget))
    return reachable.selectExpr(
        "search AS origin_id", "vertex AS vertex_id", "cost AS total_cost"
    )


def nearest_origins(hierarchy: Hierarchy, origins: DataFrame) -> DataFrame:
    """Return each reachable ``vertex`` with its nearest ``origin`` and ``cost``, using one multi-source search."""
    seeds = seeds_at(origins.distinct(), "vertex", search="0L")
    return spread(hierarchy, seeds, trace=True).select("vertex", "cost", "origin")


def route_tree(hierarchy: Hierarchy, arcs: DataFrame, root: DataFrame) -> DataFrame:
    """Return the shortest-path tree from the single ``vertex`` in ``root``: each vertex's cost, parent and incoming edge."""
    costs = materialize(
        spread(hierarchy, seeds_at(root, "vertex")).select("search", "vertex", "cost")
    )
    tight_arcs = materialize(
        _with_endpoint_costs(arcs, costs, "total")
        .filter(
            f"tail != head AND tail_total + cost <= head_total * (1 + {ROUNDING_TOLERANCE}D)"
        )
        .selectExpr(
            "edge_id",
            "tail",
            "head",
            "place",
            f"cost <= head_total * {NEGLIGIBLE_COST}D AS free",
        )
    )
    candidate_arcs = tight_arcs.filter("NOT free")

    # Both endpoints of a zero-cost edge have the same cost, so each could pick the other as its parent.
    # Break the tie by hop count from where the route enters the zero-cost subgraph.
    entry_vertices = candidate_arcs.selectExpr("head AS vertex").union(
        root.select("vertex")
    )
    zero_cost_arcs, n_zero_cost = materialize_with_count(
        tight_arcs.filter("free").join(entry_vertices.toDF("head"), "head", "left_anti")
    )
    if n_zero_cost:
        entry_vertices = entry_vertices.join(
            zero_cost_arcs.selectExpr("tail AS vertex"), "vertex", "left_semi"
        )
        hop_counts = materialize(
            nearest_origins(
                build_hierarchy(zero_cost_arcs.withColumn("cost", lit(1.0))),
                entry_vertices,
            )
        )
        candidate_arcs = candidate_arcs.unionByName(
            _with_endpoint_costs(zero_cost_arcs, hop_counts, "hops")
            .filter("tail_hops < head_hops")
            .select(*candidate_arcs.columns)
        )

    parent_arcs = candidate_arcs.groupBy(col("head").alias("vertex")).agg(
        expr("min(struct(edge_id, tail)) AS last")
    )
    return costs.join(parent_arcs, "vertex", "left").selectExpr(
        "vertex AS vertex_id",
        "search AS root_id",
        "cost AS total_cost",
        "last.edge_id AS via_edge_id",
        "last.tail AS parent_id",
    )


def _with_endpoint_costs(arcs: DataFrame, labels: DataFrame, suffix: str) -> DataFrame:
    """Add the label costs of each arc's endpoints as ``tail_<suffix>`` and ``head_<suffix>``."""
    for side in ("tail", "head"):
        arcs = arcs.join(
            labels.selectExpr(f"vertex AS {side}", f"cost AS {side}_{suffix}"), side
        )
    return arcs
