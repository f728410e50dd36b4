"""Maintenance jobs that fix inconsistencies between a stored graph's ``vertices`` table and its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, try_divide, when

from roadloom.functions.costs import is_valid_cost
from roadloom.functions.geometry import has_finite_points, is_usable_line, line_length
from roadloom.operators.edges import split_ways
from roadloom.operators.integrity import (
    ENDPOINT_ID_COLUMNS,
    referenced_vertex_ids,
    validate_graph,
    find_orphan_vertices,
)
from roadloom.operators.junctions import (
    POINT_COLUMNS,
    build_missing_junctions,
    distinct_endpoints,
    junction_points,
    register_junctions,
)
from roadloom.operators.lines import clean_lines
from roadloom.operators.patch import Patch
from roadloom.sources.store import Store
from roadloom.workspace import (
    materialize_with_count,
    materialize,
    scratch_scope,
    run_concurrently,
)


def _next_vertex_id(vertices: DataFrame, edges: DataFrame) -> int:
    used_ids = vertices.select("vertex_id").union(referenced_vertex_ids(edges))
    return used_ids.selectExpr("greatest(max(vertex_id), 0) + 1").collect()[0][0]


def register_edge_ends(store: Store, edges: DataFrame) -> DataFrame:
    """Insert the edge endpoints missing from ``vertices`` and return them.

    New ids are greater than every vertex id in either table, so a dangling id is never reused by accident.
    """
    vertices = store.read("vertices")
    start_id = _next_vertex_id(vertices, edges)
    added, n_added = materialize_with_count(
        build_missing_junctions(
            vertices, distinct_endpoints(clean_lines(edges)), start_id
        )
    )
    if n_added:
        store.merge("vertices", *Patch.upsert(added, "vertex_id"))
        store.publish()
    return added


def prune_vertices(store: Store, edges: DataFrame) -> DataFrame:
    """Delete the orphan rows from ``vertices`` and return them."""
    orphans, n_orphans = materialize_with_count(
        find_orphan_vertices(store.read("vertices"), edges)
    )
    if n_orphans:
        store.merge("vertices", orphans.filter("false"), orphans.select("vertex_id"))
        store.publish()
    return orphans


def repair_graph(vertices: DataFrame, edges: DataFrame, output: str | None) -> Store:
    """Split edges at every junction they pass through, and publish ``vertices``, ``edges`` and ``skipped_edges``.

    Junctions are derived from geometry alone, regardless of the vertex ids the edges reference. An existing point
    keeps its smallest id and an unsplit edge keeps its id; new ids are greater than any already in the tables.
    Segments inherit their parent edge's attributes and record its id as ``old_edge_id``. Valid costs are prorated
    by length.
    """
    store = Store(edges.sparkSession, output).clear()
    reason = when(has_finite_points("geometry"), "too_few_points").otherwise(
        "bad_coordinate"
    )
    with scratch_scope(store.spark):
        lines, next_vertex_id, next_edge_id, _ = run_concurrently(
            store.spark,
            lambda: materialize(clean_lines(edges)),
            lambda: _next_vertex_id(vertices, edges),
            lambda: edges.selectExpr("greatest(max(edge_id), 0) + 1").collect()[0][0],
            lambda: store.write(
                "skipped_edges",
                edges.filter(~is_usable_line("geometry")).withColumn("reason", reason),
            ),
        )
        points = materialize(junction_points(lines))
        existing = (
            vertices.join(points, POINT_COLUMNS, "left_semi")
            .groupBy(*POINT_COLUMNS)
            .agg(F.min("vertex_id").alias("vertex_id"))
        )
        junctions = register_junctions(
            existing.select("vertex_id", *POINT_COLUMNS), points, next_vertex_id
        )
        junctions = store.write("vertices", junctions)
        validate_graph(
            junctions,
            store.write("edges", _resplit_edges(lines, junctions, next_edge_id)),
        )
    return store.publish()


def _resplit_edges(edges: DataFrame, junctions: DataFrame, start_id: int) -> DataFrame:
    """Split each edge at junctions by treating it as a way, passing its attributes through the ``tags`` column."""
    attr_columns = [
        name
        for name in edges.columns
        if name
        not in ("edge_id", "old_edge_id", "seg_no", *ENDPOINT_ID_COLUMNS, "geometry")
    ]
    parent_struct = struct(
        struct(*attr_columns).alias("attributes"),
        line_length("geometry").alias("length"),
    )
    as_ways = edges.select("edge_id", "geometry", parent_struct).toDF(
        "osm_id", "geometry", "tags"
    )
    segments = split_ways(as_ways, junctions, start=start_id)
    is_split = expr("count(*) OVER (PARTITION BY osm_id) > 1")
    length_fraction = try_divide(line_length("geometry"), col("tags.length"))
    segments = segments.withColumn("is_cut", is_split).select(
        col("osm_id").alias("old_edge_id"),
        "seg_no",
        expr("if(is_cut, edge_id, osm_id) AS edge_id"),
        *ENDPOINT_ID_COLUMNS,
        "geometry",
        "tags.attributes.*",
        when(col("is_cut"), length_fraction).alias("_share"),
    )
    prorated_cost = when(is_valid_cost("cost"), col("cost") * col("_share"))
    return segments.withColumn("cost", coalesce(prorated_cost, "cost")).drop("_share")
