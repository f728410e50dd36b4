"""Junction detection: the points where a route can start, end or change roads.

A junction is a way endpoint or a vertex shared by two different ways. Points are matched on exact
coordinate equality, with no snapping and regardless of tags. All functions expect lines that have
been cleaned with ``clean_lines``.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
)

from roadloom.functions.collinear import EXACTLY_COLLINEAR, NEARLY_COLLINEAR
from roadloom.functions.geometry import way_endpoints
from roadloom.operators.grid import Footprint, Shapes, spatial_join
from roadloom.operators.lines import (
    explode_interior_points,
    explode_points,
    explode_segments,
)
from roadloom.operators.ordering import assign_ids

SplitMode = Literal["geometric", "vertex"]

POINT_COLUMNS = ["x", "y"]
# Sort columns that order passages from the start of a way to its end.
DRAWING_ORDER = ["pos", "progress"]


def distinct_endpoints(lines: DataFrame) -> DataFrame:
    """Return the distinct start and end points of the lines."""
    return lines.select(way_endpoints("geometry")).distinct()


def shared_vertices(lines: DataFrame) -> DataFrame:
    """Return the points that are interior to at least two ways, without a self-join."""
    return find_junctions_in_points(
        explode_interior_points(lines, "osm_id").withColumn("is_end", lit(False))
    )


def find_junctions_in_points(points: DataFrame) -> DataFrame:
    """Return the junctions among the given way vertices (``osm_id, x, y, is_end``).

    Partial aggregation runs before the shuffle, so a vertex shared by many ways does not cause skew.
    """
    is_junction = expr("bool_or(is_end) OR min(osm_id) != max(osm_id) AS is_junction")
    return (
        points.groupBy(*POINT_COLUMNS)
        .agg(is_junction)
        .filter("is_junction")
        .drop("is_junction")
    )


def junction_points(lines: DataFrame) -> DataFrame:
    """Return the ``x, y`` coordinates of every junction."""
    return find_junctions_in_points(explode_points(lines, "osm_id"))


def build_junctions(lines: DataFrame, start: int = 1) -> DataFrame:
    """Build the junction table (``vertex_id, x, y``)."""
    return assign_ids(junction_points(lines), "vertex_id", POINT_COLUMNS, start)


def count_junction_use(lines: DataFrame) -> DataFrame:
    """For each junction, count the ways that have it as a vertex and the way endpoints located on it."""
    per_way = (
        explode_points(lines, "osm_id")
        .groupBy(*POINT_COLUMNS, "osm_id")
        .agg(count_if("is_end").alias("n_ends"))
    )
    per_point = per_way.groupBy(*POINT_COLUMNS).agg(
        count("*").alias("n_ways"), F.sum("n_ends").alias("n_ends")
    )
    return per_point.filter("n_ways > 1 OR n_ends > 0")


def build_missing_junctions(
    junctions: DataFrame, points: DataFrame, start: int
) -> DataFrame:
    """Build junction rows for the points missing from ``junctions``, with ids from ``start`` up."""
    missing_points = (
        points.select(*POINT_COLUMNS)
        .distinct()
        .join(junctions, POINT_COLUMNS, "left_anti")
    )
    return assign_ids(missing_points, "vertex_id", POINT_COLUMNS, start)


def register_junctions(
    junctions: DataFrame, points: DataFrame, start: int
) -> DataFrame:
    """Append missing points to the junction table. Existing junctions keep their ids."""
    return junctions.unionByName(build_missing_junctions(junctions, points, start))


def find_passages(
    lines: DataFrame,
    points: DataFrame,
    split: SplitMode = "geometric",
    few_lines: bool = False,
    footprint: Footprint | None = None,
) -> DataFrame:
    """Return one row (a passage) for each time a way passes exactly through one of the distinct ``points``.

    The result has ``osm_id``, the columns of ``points``, and:

    * ``pos``: the index of the last way vertex at or before the passage;
    * ``listed``: whether the passage is at that vertex, rather than on the following segment;
    * ``is_end``: whether it is at the start or end of the way;
    * ``from_start``: its distance from the vertex at ``pos``;
    * ``progress``: a sort key that orders the passages within a segment without rounding error.

    With ``split="vertex"``, only way vertices are matched. ``few_lines`` marks the lines, not the points,
    as the smaller join side, and ``footprint`` is that side's footprint. Both are performance hints only.
    """
    if split == "vertex":
        matches = explode_points(lines, "osm_id").join(points, POINT_COLUMNS)
        return matches.selectExpr(
            "*", "true AS listed", "0D AS from_start", "struct(0D, 0D) AS progress"
        )
    if split != "geometric":
        raise ValueError(f"split must be 'geometric' or 'vertex', not {split!r}")

    at_start = "(x = ax AND y = ay)"
    at_end = "(x = bx AND y = by)"
    # Match each vertex to the segment it starts. A way's last vertex matches the last segment instead.
    on_segment = f"if({at_end}, is_last, {at_start} OR {NEARLY_COLLINEAR})"
    join_sides = [
        Shapes.segments(explode_segments(lines, "osm_id")),
        Shapes.points(points),
    ]
    candidates = spatial_join(
        *(reversed(join_sides) if few_lines else join_sides),
        on_segment,
        known=footprint,
    )
    # Apply the exact test with explode: a filter would be pushed into the join and prevent its codegen.
    is_exact_match = (
        f"{at_start} OR {at_end} OR ax = bx OR ay = by OR {EXACTLY_COLLINEAR}"
    )
    matches = candidates.selectExpr(
        "*", f"explode(if({is_exact_match}, array(true), NULL)) AS _exact"
    )
    return matches.selectExpr(
        "osm_id",
        *points.columns,
        f"if({at_end}, pos + 1, pos) AS pos",
        f"{at_end} OR (pos = 0 AND {at_start}) AS is_end",
        f"{at_start} OR {at_end} AS listed",
        f"if({at_end}, 0D, hypot(x - ax, y - ay)) AS from_start",
        "struct(x * signum(bx - ax), y * signum(by - ay)) AS progress",
    )


def collect_way_junctions(way_passages: DataFrame) -> DataFrame:
    """Collect each way's junctions, ordered along the way, into parallel arrays of coordinates and ids."""
    sorted_junctions = sort_array(
        collect_list(struct(*DRAWING_ORDER, "x", "y", "vertex_id"))
    )
    return (
        way_passages.groupBy("osm_id")
        .agg(sorted_junctions.alias("stops"))
        .selectExpr(
            "osm_id",
            "stops.x AS xs",
            "stops.y AS ys",
            "stops.vertex_id AS vertex_ids",
            "CAST(size(array_distinct(stops.vertex_id)) AS BIGINT) AS n_junctions",
        )
    )


def insert_junction_vertices(lines: DataFrame, junctions: DataFrame) -> DataFrame:
    """Insert each junction that lies between two vertices of a way into that way's geometry."""
    mid_segment_passages = find_passages(
        lines, junctions.select(*POINT_COLUMNS)
    ).filter("NOT listed")
    new_vertices = mid_segment_passages.groupBy("osm_id").agg(
        expr("collect_list(struct(pos, progress, struct(x, y) AS p)) AS extra")
    )
    # Existing vertices get a null progress so that they sort before the junctions on their segment.
    existing_vertices = (
        "transform(geometry, (p, pos) -> struct(pos AS pos, NULL AS progress, p AS p))"
    )
    merged_geometry = expr(
        f"if(extra IS NULL, geometry, sort_array(concat({existing_vertices}, extra)).p)"
    )
    return (
        lines.join(new_vertices, "osm_id", "left")
        .withColumn("geometry", merged_geometry)
        .select(*lines.columns)
    )
