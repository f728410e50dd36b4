"""Find bridges: edges whose removal disconnects their endpoints.

Depth-first search does not parallelize, so this follows Tarjan and Vishkin ("An Efficient Parallel
Biconnectivity Algorithm", 1985). An Euler tour of each tree in a spanning forest maps every subtree
to an interval of positions, and a tree edge is a bridge if no other edge leaves its interval.

That test needs only prefix sums. Let each endpoint of a non-tree edge, at position p with the opposite
endpoint at q, contribute q - p and q^2 - p^2. Edges inside an interval cancel out. An edge that leaves it has
its outer endpoint further from the interval's centre c, so it adds a positive (q - c)^2 - (p - c)^2, which
is a linear combination of the two sums. Both sums are therefore zero if and only if no edge leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadloom.graph.arcs import two_way_arcs
from roadloom.graph.forest import Forest, spanning_forest
from roadloom.operators.ordering import with_position, with_running_totals
from roadloom.operators.skew import join_aggregate
from roadloom.routing.hierarchy import build_hierarchy
from roadloom.routing.search import seeds_at, spread
from roadloom.workspace import materialize


def bridges(links: DataFrame) -> DataFrame:
    """Return each bridge's ``edge_id`` with the vertex counts on its ``source_side`` and ``target_side``."""
    forest = spanning_forest(links)
    tour = _build_euler_tour(
        links.join(forest.edge_ids(), "edge_id", "left_semi"), forest
    )

    first_visit = tour.groupBy("tail").agg(F.min("position").alias("position"))
    non_tree_links = links.join(forest.edge_ids(), "edge_id", "left_anti")
    non_tree_links = join_aggregate(
        non_tree_links, first_visit.toDF("tail", "a"), "tail"
    )
    non_tree_links = join_aggregate(
        non_tree_links, first_visit.toDF("head", "b"), "head"
    )
    contributions = (
        non_tree_links.selectExpr("stack(2, a, b, b, a) AS (position, far)")
        .selectExpr(
            "position",
            "CAST(far - position AS DECIMAL(18, 0)) AS gap",
            "CAST(far + position AS DECIMAL(18, 0)) AS both",
        )
        .groupBy("position")
        .agg(expr("sum(gap) AS linear"), expr("sum(gap * both) AS square"))
    )
    prefix_sums = with_running_totals(
        tour.join(contributions, "position", "left"),
        [],
        linear_sum="coalesce(linear, 0)",
        square_sum="coalesce(square, 0)",
    )
    # The tour traverses each tree edge twice: once entering its subtree and once leaving it.
    bridge_subtrees = (
        prefix_sums.groupBy("edge_id", "tree")
        .agg(
            expr(
                "min(linear_sum) = max(linear_sum) AND min(square_sum) = max(square_sum) AS sealed"
            ),
            expr("(max(position) - min(position) + 1) div 2 AS below"),
            expr("min_by(forward, position) AS target_is_below"),
        )
        .filter("sealed")
    )
    tree_sizes = tour.groupBy("tree").agg(expr("count(*) div 2 + 1 AS size"))
    return join_aggregate(bridge_subtrees, tree_sizes, "tree").selectExpr(
        "edge_id",
        "if(target_is_below, size - below, below) AS source_side",
        "if(target_is_below, below, size - below) AS target_side",
    )


def _build_euler_tour(tree_links: DataFrame, forest: Forest) -> DataFrame:
    """Return both arcs of each tree link with their ``position`` in the Euler tours, concatenated by ``tree``."""
    arcs, _ = with_position(two_way_arcs(tree_links), "tail", "edge_id")
    arcs = arcs.withColumnRenamed("position", "arc")
    arc_ranges = materialize(
        arcs.groupBy("tail").agg(
            F.min("arc").alias("first"), F.max("arc").alias("last")
        )
    )
    start_arcs = arc_ranges.join(
        forest.absorbed().toDF("tail"), "tail", "left_anti"
    ).selectExpr("first AS head")

    # The tour leaves a vertex by the link after the one it arrived on, and ends before repeating its start arc.
    successors = arcs.join(arc_ranges, "tail").selectExpr(
        "edge_id", "NOT forward AS forward", "if(arc = last, first, arc + 1) AS next"
    )
    steps = arcs.join(successors, ["edge_id", "forward"]).selectExpr(
        "edge_id", "arc AS tail", "next AS head", "1D AS cost", "place"
    )
    distances = spread(
        build_hierarchy(steps.join(start_arcs, "head", "left_anti")),
        seeds_at(start_arcs, "head"),
    )
    ranked = arcs.drop("cost").join(
        distances.selectExpr("vertex AS arc", "search AS tree", "cost"), "arc"
    )
    return with_position(
        ranked.select("edge_id", "forward", "tail", "tree", "cost"), "tree", "cost"
    )[0]
