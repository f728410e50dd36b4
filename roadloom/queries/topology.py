"""Queries that build junctions and edges from road lines and detect topology defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadloom.operators import defects, edges, junctions, proximity, reports
from roadloom.operators.lines import clean_lines, measure_points
from roadloom.plans.build import build_graph
from roadloom.queries.layouts import format_edge_rows
from roadloom.sources.tables import load_repartitioned
from roadloom.workspace import materialize


def _load_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "road_ways")


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(_load_roads(spark, data_dir))


def build_junctions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the graph's vertices with ids, and count the ways and way endpoints at each."""
    store = build_graph(_load_roads(spark, data_dir), output, rule=None)
    junction_usage = store.read("junctions").join(
        junctions.count_junction_use(store.read("lines")), junctions.POINT_COLUMNS
    )
    return junction_usage.select("vertex_id", "x", "y", "n_ways", "n_ends")


def build_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: edges.EdgeRule = edges.standard_edges,
) -> DataFrame:
    """Split the roads at junctions and write routable edges with their vertices, cost, class and name."""
    return format_edge_rows(
        build_graph(_load_roads(spark, data_dir), output, rule=rule).read("edges")
    )


def split_at_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges by splitting each road only at junctions that are vertices of its own geometry."""
    lines = _load_lines(spark, data_dir)
    split_lines = edges.split_at_vertices(lines, junctions.build_junctions(lines))
    return format_edge_rows(edges.standard_edges(split_lines))


def directed_cost_edges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: edges.EdgeRule = edges.directed_edges,
) -> DataFrame:
    """Write edges using a custom rule. The default assigns per-direction costs that respect one-way and access tags."""
    return (
        build_graph(_load_roads(spark, data_dir), output, rule=rule)
        .read("edges")
        .drop("edge_id", "geometry")
    )


def road_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the way, routable edge and vertex counts and the total length per road class."""
    lines = _load_lines(spark, data_dir)
    return reports.summarize_classes(
        lines, materialize(junctions.junction_points(lines))
    )


def dump_way_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode road lines into one row per point, with endpoint flags and the distance along the way."""
    return measure_points(_load_lines(spark, data_dir))


def distinct_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct road endpoints, which are junctions even if no other road touches them."""
    return junctions.distinct_endpoints(_load_lines(spark, data_dir))


def shared_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersections where two or more roads share an interior vertex."""
    return junctions.shared_vertices(_load_lines(spark, data_dir))


def shared_interior_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of roads that cross or overlap at shared interior points."""
    return defects.ways_sharing_interior_points(_load_lines(spark, data_dir))


def junctions_in_way_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's bounding box, the number of junctions in it, and how many are vertices of the road."""
    lines = _load_lines(spark, data_dir)
    return proximity.junction_counts_by_box(
        lines, materialize(junctions.junction_points(lines))
    )


def way_junction_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the junctions on each road, ordered by position along its geometry."""
    lines = _load_lines(spark, data_dir)
    return junctions.collect_way_junctions(
        junctions.find_passages(lines, materialize(junctions.build_junctions(lines)))
    )


def mid_segment_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the junctions that lie between two consecutive vertices of a road and so split it mid-segment."""
    lines = _load_lines(spark, data_dir)
    way_junctions = junctions.find_passages(
        lines, materialize(junctions.junction_points(lines))
    )
    return way_junctions.filter("NOT listed").select(
        "osm_id", "pos", "x", "y", "from_start"
    )


def noded_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert mid-segment junctions into road geometries, for tools that connect lines only at shared vertices."""
    lines = _load_lines(spark, data_dir)
    lines_with_counts = lines.selectExpr(
        "osm_id", "geometry", "size(geometry) AS n_listed"
    )
    noded = junctions.insert_junction_vertices(
        lines_with_counts, materialize(junctions.junction_points(lines))
    )
    return noded.selectExpr(
        "osm_id",
        "geometry.x AS xs",
        "geometry.y AS ys",
        "size(geometry) - n_listed AS n_inserted",
    )


def unnoded_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that cross at grade without a shared vertex, which prevents routes from turning there."""
    return defects.find_at_grade_crossings(_load_lines(spark, data_dir))


def near_miss_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dead ends within two units of another road, the usual cause of missing connections."""
    return defects.find_near_misses(_load_lines(spark, data_dir))


def overlapping_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fully or partially overlapping roads that would produce duplicate edges."""
    return defects.ways_sharing_segments(_load_lines(spark, data_dir))


def grid_road_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum road length by class and 1000-unit grid cell to show coverage and gaps."""
    return reports.length_per_square(_load_lines(spark, data_dir))
