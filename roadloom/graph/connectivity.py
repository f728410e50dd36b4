"""Connected-component jobs that identify islands, chains, streets and the main network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roadloom.functions.geometry import z_order_key
from roadloom.graph.arcs import link_endpoints
from roadloom.graph.forest import connected_components
from roadloom.operators.junctions import POINT_COLUMNS, junction_points, find_passages
from roadloom.operators.skew import join_aggregate
from roadloom.workspace import materialize, measured, run_concurrently


def label_components(links: DataFrame) -> DataFrame:
    """Label each vertex with its component's id (the smallest vertex id) and vertex and edge counts."""
    endpoints = links.selectExpr("stack(2, tail, 1, head, 0) AS (vertex_id, n_edges)")
    vertices = endpoints.groupBy("vertex_id").agg(F.sum("n_edges").alias("n_edges"))
    members = connected_components(links).label(vertices, "vertex_id")
    component_stats = members.groupBy("component").agg(
        expr("min(vertex_id) AS component_id"),
        expr("count(*) AS n_vertices"),
        expr("sum(n_edges) AS n_edges"),
    )
    return join_aggregate(members.drop("n_edges"), component_stats, "component").drop(
        "component"
    )


def chains(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge edges connected through degree-2 vertices into chains.

    Returns the chains, each identified by its smallest edge id, and the edge-to-chain mapping. A cycle
    consisting only of degree-2 vertices has null endpoints.
    """
    degree_two_vertices = materialize(
        link_endpoints(links, "edge_id", "place")
        .groupBy("vertex")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS n",
                    "min(edge_id) AS tail",
                    "max(edge_id) AS head",
                    "min(place) AS place",
                ),
            )
        )
        .filter("n = 2 AND tail != head")
    )
    members = connected_components(degree_two_vertices).label(
        links.drop("place"), "edge_id"
    )
    endpoints = link_endpoints(members, "component").join(
        degree_two_vertices, "vertex", "left_anti"
    )
    chain_ends = endpoints.groupBy("component").agg(
        F.min("vertex").alias("end_a"), F.max("vertex").alias("end_b")
    )
    chain_stats = members.groupBy("component").agg(
        expr("min(edge_id) AS chain_id"),
        expr("count(*) AS n_edges"),
        expr("sum(cost) AS total_cost"),
    )
    return (
        chain_stats.join(chain_ends, "component", "left").select(
            "chain_id", "end_a", "end_b", "n_edges", "total_cost"
        ),
        join_aggregate(members, chain_stats, "component").select("edge_id", "chain_id"),
    )


def _build_star_links(
    members: DataFrame, group_keys: list[str], id_col: str
) -> DataFrame:
    """Connect each group by linking its members to the smallest id, which avoids generating all pairs."""
    min_ids = members.groupBy(*group_keys).agg(F.min(id_col).alias("head"))
    return join_aggregate(members, min_ids, group_keys).selectExpr(
        f"{id_col} AS tail", "head", "place"
    )


def streets(links: DataFrame) -> DataFrame:
    """Group connected edges into streets by name, ignoring case and extra spaces. Links need ``osm_id, name``."""
    named_links = links.withColumn(
        "key", expr("lower(regexp_replace(trim(name), ' +', ' '))")
    ).filter("key != ''")
    star_links = _build_star_links(
        link_endpoints(named_links, "key", "edge_id", "place"),
        ["vertex", "key"],
        "edge_id",
    )
    return (
        connected_components(star_links)
        .label(named_links, "edge_id")
        .groupBy("component")
        .agg(
            expr("min(edge_id) AS street_id"),
            expr("min_by(name, edge_id) AS name"),
            expr("count(*) AS n_edges"),
            expr("count(DISTINCT osm_id) AS n_ways"),
            expr("sum(cost) AS total_cost"),
        )
        .drop("component")
    )


def way_components(lines: DataFrame) -> DataFrame:
    """Label each cleaned line with its component's id (the smallest way id) and size, flagging the largest one."""
    way_junctions = find_passages(lines, materialize(junction_points(lines)))
    way_junctions = materialize(
        way_junctions.select(
            "osm_id", *POINT_COLUMNS, z_order_key(col("x"), col("y")).alias("place")
        )
    )
    members = connected_components(
        _build_star_links(way_junctions, POINT_COLUMNS, "osm_id")
    ).label(lines.select("osm_id"), "osm_id")
    component_stats, metrics = measured(
        members.groupBy("component").agg(
            expr("min(osm_id) AS component_id"), expr("count(*) AS n_ways")
        ),
        main="min_by(component_id, struct(-n_ways, component_id))",
    )
    in_main = (col("component_id") == lit(metrics["main"])).alias("in_main")
    return members.join(component_stats, "component").select(
        "osm_id", "component_id", "n_ways", in_main
    )


def main_network_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ways present in both snapshots that left (``cut_off``) or ``joined`` the largest component."""
    old, new = run_concurrently(
        before.sparkSession,
        lambda: way_components(before),
        lambda: way_components(after),
    )
    return (
        new.join(old.selectExpr("osm_id", "in_main AS was_in_main"), "osm_id")
        .filter("in_main != was_in_main")
        .selectExpr(
            "osm_id",
            "if(in_main, 'joined', 'cut_off') AS status",
            "component_id",
            "n_ways",
        )
    )
