"""Graph representations of an edge table.

Graph algorithms operate on *links*: rows of ``edge_id, tail, head, cost, place``. ``place`` is a Z-order
key that co-locates nearby links in the same task. It affects only performance, never results.
An *arc* is a directed link from tail to head.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from roadloom.functions.costs import is_valid_cost
from roadloom.functions.geometry import z_order_key, first_point
from roadloom.functions.tags import allows_backward, allows_forward


def filter_routable_edges(edges: DataFrame) -> DataFrame:
    """Return the edges that have both vertex ids and a finite, non-negative cost."""
    return edges.filter(is_valid_cost("cost")).dropna(
        subset=["source_vertex_id", "target_vertex_id"]
    )


def edges_to_links(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert routable edges to links, passing ``extra_cols`` through."""
    start = first_point("geometry")
    df = filter_routable_edges(edges).withColumn("place", z_order_key(start.x, start.y))
    return df.selectExpr(
        "edge_id",
        "source_vertex_id AS tail",
        "target_vertex_id AS head",
        "cost",
        "place",
        *extra_cols,
    )


def two_way_arcs(links: DataFrame) -> DataFrame:
    """Expand each link into two opposite arcs; ``forward`` marks the one in the original direction."""
    other_cols = [name for name in links.columns if name not in ("tail", "head")]
    return links.selectExpr(
        *other_cols,
        "stack(2, tail, head, true, head, tail, false) AS (tail, head, forward)",
    )


def is_legal_direction() -> Column:
    """Check whether an arc from ``two_way_arcs`` is allowed by its ``oneway`` value."""
    oneway = col("oneway")
    return when(col("forward"), allows_forward(oneway)).otherwise(
        allows_backward(oneway)
    )


def link_endpoints(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each link into two rows, one per endpoint ``vertex``, passing ``extra_cols`` through."""
    return links.selectExpr("stack(2, tail, head) AS vertex", *extra_cols)


def distinct_vertices(links: DataFrame) -> DataFrame:
    return link_endpoints(links).distinct()
