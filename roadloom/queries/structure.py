"""Connectivity queries on a stored graph. Edges are undirected unless a query states otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadloom.graph import connectivity, forest, strong
from roadloom.graph.arcs import edges_to_links
from roadloom.graph.bridges import bridges
from roadloom.graph.partition import partition_vertices
from roadloom.graph.peeling import peel_layers
from roadloom.sources.store import publish_tables
from roadloom.sources.tables import load


def _load_links(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return edges_to_links(load(spark, data_dir, "network_edges"), *keep)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the connected components to identify isolated parts of the network."""
    return connectivity.label_components(_load_links(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label strongly connected components to find areas that one-way edges make entry-only or exit-only."""
    return strong.strong_components(_load_links(spark, data_dir, "oneway"))


def contract_chains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Contract each non-branching chain of edges into a single edge and write the reduced graph."""
    chains, chain_edges = connectivity.chains(_load_links(spark, data_dir))
    return publish_tables(output, {"chains": chains, "chain_edges": chain_edges}).read(
        "chains"
    )


def peel_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove dead ends, returning each vertex's removal round and whether it remains in the core."""
    layers = peel_layers(_load_links(spark, data_dir))
    return layers.selectExpr(
        "vertex AS vertex_id",
        "CAST(layer AS INT) AS round_no",
        "layer IS NULL AS in_core",
    )


def critical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bridges (edges whose removal disconnects the graph) and the component size on each side."""
    links = _load_links(spark, data_dir, "osm_id")
    return (
        bridges(links)
        .join(links, "edge_id")
        .select("edge_id", "osm_id", "source_side", "target_side")
    )


def spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the minimum spanning forest."""
    links = _load_links(spark, data_dir)
    forest_links = links.join(
        forest.spanning_forest(links).edge_ids(), "edge_id", "left_semi"
    )
    return forest_links.selectExpr(
        "edge_id", "tail AS source_vertex_id", "head AS target_vertex_id", "cost"
    )


def merge_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge connected edges with the same name into streets."""
    return connectivity.streets(_load_links(spark, data_dir, "osm_id", "name"))


def partition_network(
    spark: SparkSession, data_dir: str, parts: int | None = None
) -> DataFrame:
    """Partition the graph into balanced regions with few cut edges, for per-region routing and updates."""
    return partition_vertices(
        _load_links(spark, data_dir), load(spark, data_dir, "network_vertices"), parts
    )
