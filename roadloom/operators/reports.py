"""Summary reports for maps, graphs and feeds. All aggregates use partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
)

from roadloom.functions.costs import is_valid_cost
from roadloom.functions.geometry import line_length
from roadloom.functions.tags import METADATA_KEYS, has_tag, matches_key, tag
from roadloom.operators.junctions import POINT_COLUMNS, find_passages
from roadloom.operators.lines import explode_segments
from roadloom.operators.ordering import with_position, with_lag_lead


def summarize_classes(lines: DataFrame, junctions: DataFrame) -> DataFrame:
    """Compute way, edge and vertex counts and total length per road class.

    Edges are counted without being built: a way's edge count is its number of junction passages minus one.
    """
    way_classes = lines.select(
        "osm_id",
        tag("tags", "highway").alias("highway"),
        line_length("geometry").alias("length"),
    )
    passage_counts = (
        find_passages(lines, junctions)
        .join(way_classes, "osm_id")
        .groupBy("highway", *POINT_COLUMNS)
        .count()
    )
    contributions = way_classes.selectExpr(
        "highway",
        "1L AS n_ways",
        "-1L AS n_edges",
        "0L AS n_vertices",
        "length AS total_length",
    )
    contributions = contributions.union(
        passage_counts.selectExpr("highway", "0L", "count", "1L", "0D")
    )
    return contributions.groupBy("highway").agg(
        *[F.sum(name).alias(name) for name in contributions.columns[1:]]
    )


def length_per_square(
    lines: DataFrame, cell_size: float = 1000.0, min_length: float = 0.01
) -> DataFrame:
    """Compute road length per grid cell and road class, clipping lines exactly at cell boundaries."""

    def clip_range_sql(axis: str) -> list[str]:
        """Return SQL for where a segment enters and exits its grid column or row, as fractions of its length."""
        a, b = f"a{axis}", f"b{axis}"
        crossings = ", ".join(
            f"try_divide((cell_{axis} + {side}) * {cell_size}D - {a}, {b} - {a})"
            for side in (0, 1)
        )
        return [
            f"greatest(enters, least({crossings})) AS enters",
            f"least(leaves, greatest({crossings})) AS leaves",
        ]

    def explode_cells_sql(start: str, end: str, axis: str) -> str:
        return f"explode(sequence(floor(({start}) / {cell_size}D), floor(({end}) / {cell_size}D))) AS cell_{axis}"

    segments = explode_segments(
        lines.withColumn("highway", tag("tags", "highway")), "highway"
    )
    return (
        segments.selectExpr(
            "*", "hypot(bx - ax, by - ay) AS length", "0D AS enters", "1D AS leaves"
        )
        .selectExpr("*", explode_cells_sql("ax", "bx", "x"))
        .selectExpr("highway", "length", "ay", "by", "cell_x", *clip_range_sql("x"))
        .selectExpr(
            "*",
            explode_cells_sql(
                "ay + enters * (by - ay)", "ay + leaves * (by - ay)", "y"
            ),
        )
        .selectExpr("highway", "length", "cell_x", "cell_y", *clip_range_sql("y"))
        .groupBy("cell_x", "cell_y", "highway")
        .agg(expr("sum(length * greatest(leaves - enters, 0D)) AS total_length"))
        .filter(f"total_length >= {min_length}D")
    )


def compute_vertex_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the incident edges, neighbours and ways of each stored vertex, and classify it by degree."""
    endpoints = edges.selectExpr(
        "osm_id",
        "stack(2, source_vertex_id, target_vertex_id, true, target_vertex_id, source_vertex_id, false)"
        " AS (vertex_id, other, leaves)",
    )
    counts = endpoints.groupBy("vertex_id").agg(
        expr("count_if(leaves) AS out_degree"),
        expr("count_if(NOT leaves) AS in_degree"),
        expr("count(DISTINCT if(other != vertex_id, other, NULL)) AS n_neighbours"),
        expr("count(DISTINCT osm_id) AS n_ways"),
    )
    kind_sql = "CASE out_degree + in_degree WHEN 0 THEN 'unused' WHEN 1 THEN 'dead_end' WHEN 2 THEN 'through'"
    degrees = vertices.select("vertex_id").join(counts, "vertex_id", "left").fillna(0)
    return degrees.selectExpr("*", f"{kind_sql} ELSE 'intersection' END AS kind")


def nodes_by_editor(nodes: DataFrame, raw_ways: DataFrame) -> DataFrame:
    """For each editor, count the nodes that are part of a road, shared between roads, or unused by any way."""
    road_id = when(has_tag("tags", "highway"), col("osm_id")).alias("road")
    node_usage = (
        raw_ways.select(road_id, "refs")
        .selectExpr("road", "explode(refs) AS node_id")
        .groupBy("node_id")
        .agg(
            expr("count(*) AS uses"),
            expr("min(road) AS first_road"),
            expr("max(road) AS last_road"),
        )
    )
    return (
        nodes.select("node_id", "editor_id", "edited_at")
        .dropDuplicates(["node_id"])
        .join(node_usage, "node_id", "left")
        .groupBy("editor_id")
        .agg(
            expr("count(*) AS n_nodes"),
            expr("count(first_road) AS n_road_nodes"),
            expr("count_if(first_road != last_road) AS n_shared_nodes"),
            expr("count_if(uses IS NULL) AS n_unused"),
            expr("max(edited_at) AS last_edited_at"),
        )
    )


def sequence_gaps(files: DataFrame) -> DataFrame:
    """Find the ranges of missing sequence numbers in each feed. Expects ``feed, seq, published_at``."""
    ordered_files, _ = with_position(
        files.select("feed", "seq", "published_at").distinct(), "feed", "seq"
    )
    return (
        with_lag_lead(
            ordered_files,
            ["feed"],
            before=("seq", -1),
            published_before=("published_at", -1),
        )
        .filter("before + 1 < seq")
        .selectExpr(
            "feed",
            "before + 1 AS first_missing",
            "seq - 1 AS last_missing",
            "seq - 1 - before AS n_missing",
            "published_before",
            "published_at AS published_after",
        )
    )


def cost_quantiles(edges: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the min, max and approximate 50th, 90th and 99th percentiles of valid costs per road class."""
    percentiles = percentile_approx(
        "cost", [0.5, 0.9, 0.99], int(1 / rank_error)
    ).alias("p")
    exact_aggs = [
        expr("count(*) AS n_edges"),
        expr("min(cost) AS min_cost"),
        expr("max(cost) AS max_cost"),
    ]
    summary = (
        edges.filter(is_valid_cost("cost"))
        .groupBy("highway")
        .agg(*exact_aggs, percentiles)
    )
    return summary.selectExpr("*", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99").drop(
        "p"
    )


def tag_cardinality(ways: DataFrame, precision: int = 15) -> DataFrame:
    """Compute the way count and approximate distinct value count per tag key. Expects deduplicated ways.

    The HyperLogLog sketch has ``2 ** precision`` buckets; the default gives a standard error of 0.6 %.
    """
    # The sketch ignores empty strings, which are valid tag values, so prefix every value.
    approx_distinct = hll_sketch_estimate(
        hll_sketch_agg(concat(lit("="), "value"), precision)
    )
    return (
        ways.selectExpr("explode(tags) AS (tag_key, value)")
        .groupBy("tag_key")
        .agg(count("*").alias("n_ways"), approx_distinct.alias("approx_values"))
        .select(
            "tag_key",
            "n_ways",
            matches_key(col("tag_key"), METADATA_KEYS).alias("excluded"),
            "approx_values",
        )
    )
