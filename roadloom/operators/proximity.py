"""Proximity queries: way bounding boxes, map windows, and snapping locations to the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, least, lit, struct, try_divide

from roadloom.functions.geometry import bbox, is_finite, line_length
from roadloom.operators.box_counts import count_in_boxes
from roadloom.operators.grid import (
    CELL_TOLERANCE,
    Shapes,
    cell_index,
    spatial_semi_join,
    spatial_join,
)
from roadloom.operators.junctions import POINT_COLUMNS
from roadloom.operators.lines import (
    deduplicate_lines,
    explode_interior_points,
    explode_points,
    explode_segments,
)
from roadloom.operators.skew import join_many_to_many, join_aggregate
from roadloom.workspace import materialize

LOCATION_COLUMNS = ["px", "py"]
# Distances that differ by no more than this are treated as equal.
TIE_TOLERANCE = 1e-6
# Number of progressively finer grids used to estimate the nearest-neighbour distance.
RADIUS_ESTIMATE_LEVELS = 6


def get_way_boxes(lines: DataFrame) -> DataFrame:
    return lines.select("osm_id", bbox("geometry").alias("box"))


def build_square_windows(
    locations: DataFrame, half_width: str, name: str = "box"
) -> Shapes:
    """Build a square window centred on each ``px, py``. ``half_width`` is a SQL expression."""
    bounds = f"px - {half_width} AS xmin, py - {half_width} AS ymin, px + {half_width} AS xmax, py + {half_width} AS ymax"
    return Shapes.boxes(locations.selectExpr("*", f"struct({bounds}) AS {name}"), name)


def junctions_in_bbox(lines: DataFrame, junctions: DataFrame) -> DataFrame:
    """Pair each way with every junction inside its bounding box, whether or not it lies on the line."""
    return spatial_join(
        Shapes.boxes(get_way_boxes(lines)), Shapes.points(junctions)
    ).drop("box")


def junction_counts_by_box(lines: DataFrame, junctions: DataFrame) -> DataFrame:
    """Return each way's bounding box, the number of junctions in it, and how many are vertices of the way."""
    junction_vertices = explode_points(lines, "osm_id").join(
        junctions, POINT_COLUMNS, "left_semi"
    )
    vertex_counts = junction_vertices.groupBy("osm_id").agg(
        count_distinct(*POINT_COLUMNS).alias("n_listed")
    )
    box_counts = count_in_boxes(get_way_boxes(lines), junctions.select(*POINT_COLUMNS))
    return box_counts.join(vertex_counts, "osm_id").select(
        "osm_id", "box.*", "n_in_box", "n_listed"
    )


def neighbour_ways(lines: DataFrame) -> DataFrame:
    """Pair changed ways with other ways by bounding box overlap. ``lines`` must have a ``changed`` flag."""
    changed = lines.filter("changed")
    neighbours = lines.selectExpr(
        "osm_id AS neighbour_id", "changed AS neighbour_changed", "geometry"
    )
    overlapping_pairs = spatial_join(
        Shapes.boxes(
            neighbours.withColumn("other_box", bbox("geometry")).drop("geometry"),
            "other_box",
        ),
        Shapes.boxes(get_way_boxes(changed)),
        "osm_id != neighbour_id",
    )
    changed_points = (
        explode_points(changed, "osm_id").select("osm_id", *POINT_COLUMNS).distinct()
    )
    shared_vertex_pairs = (
        join_many_to_many(
            changed_points,
            explode_points(neighbours, "neighbour_id"),
            POINT_COLUMNS,
            "osm_id",
        )
        .filter("osm_id != neighbour_id")
        .selectExpr("osm_id", "neighbour_id", "true AS shares_point")
        .distinct()
    )
    return overlapping_pairs.join(
        shared_vertex_pairs, ["osm_id", "neighbour_id"], "left"
    ).selectExpr(
        "osm_id",
        "neighbour_id",
        "neighbour_changed",
        "shares_point IS NOT NULL AS shares_point",
    )


def candidate_points(lines: DataFrame) -> DataFrame:
    """Return the interior points of changed ways and their neighbours. ``lines`` must have a ``changed`` flag."""
    changed = lines.filter("changed")
    unchanged = lines.filter("NOT changed")
    changed_boxes = changed.select(bbox("geometry").alias("area"))
    neighbours = spatial_semi_join(
        Shapes.boxes(get_way_boxes(unchanged)), Shapes.boxes(changed_boxes, "area")
    )
    candidates = changed.unionByName(unchanged.join(neighbours, "osm_id", "left_semi"))
    return explode_interior_points(candidates, "osm_id", "changed").select(
        "osm_id", *POINT_COLUMNS, "changed"
    )


def edges_in_windows(
    edges: DataFrame, locations: DataFrame, half_width: float
) -> DataFrame:
    """Return the edges whose bounding box overlaps the square window around each distinct location ``px, py``."""
    edge_boxes = Shapes.boxes(
        edges.select("edge_id", "osm_id", bbox("geometry").alias("box"))
    )
    is_inside = "view.xmin <= box.xmin AND box.xmax <= view.xmax AND view.ymin <= box.ymin AND box.ymax <= view.ymax"
    pairs = spatial_join(
        edge_boxes, build_square_windows(locations, f"{half_width}D", "view")
    )
    return pairs.selectExpr(
        *LOCATION_COLUMNS, "edge_id", "osm_id", f"{is_inside} AS inside"
    )


def get_landmarks(lines: DataFrame, key: str) -> DataFrame:
    """Return the first point of each line, with its key as ``id``."""
    return lines.selectExpr(f"{key} AS id", "geometry[0].x AS x", "geometry[0].y AS y")


def build_search_windows(
    locations: DataFrame, landmarks: DataFrame, radius: float, own_id: str = "NULL"
) -> Shapes:
    """Build square search windows guaranteed to include each location's nearest target within ``radius``.

    ``landmarks`` (``id, x, y``) holds one point on each target. Two landmarks per cell, at several grid
    resolutions, give an upper bound on the distance to the nearest target, which keeps windows small
    where targets are dense. Each location excludes the target whose id is in its ``own_id`` column.
    """

    def cell_keys_sql(x: str, y: str) -> str:
        cell_sizes = [radius / 4**level for level in range(RADIUS_ESTIMATE_LEVELS)]
        keys = [
            f"xxhash64({size}D, {cell_index(x, size)}, {cell_index(y, size)})"
            for size in cell_sizes
        ]
        return f"stack({len(keys)}, {', '.join(keys)}) AS cell"

    agg_names = ("min", "max")
    landmark_aggs = [
        expr(f"{agg}_by({name}, id) AS {agg}_{name}")
        for agg in agg_names
        for name in ("id", *POINT_COLUMNS)
    ]
    cell_landmarks = (
        landmarks.selectExpr("*", cell_keys_sql(*POINT_COLUMNS))
        .groupBy("cell")
        .agg(*landmark_aggs)
    )
    distances = ", ".join(
        f"if({agg}_id <=> {own_id}, NULL, hypot({agg}_x - px, {agg}_y - py))"
        for agg in agg_names
    )
    search_radius = expr(
        f"min(least({distances}, {radius}D)) + {CELL_TOLERANCE}D AS reach"
    )
    candidates = join_aggregate(
        locations.selectExpr("*", cell_keys_sql(*LOCATION_COLUMNS)),
        cell_landmarks,
        "cell",
        "left",
    )
    return build_square_windows(
        materialize(candidates.groupBy(*locations.columns).agg(search_radius)), "reach"
    )


def nearest_vertices(
    locations: DataFrame, vertices: DataFrame, radius: float
) -> DataFrame:
    """Find the nearest vertex within ``radius`` of each distinct location ``px, py``, breaking ties by smallest id."""
    vertices = vertices.filter(is_finite("x") & is_finite("y"))
    search_windows = build_search_windows(
        locations, vertices.selectExpr("vertex_id AS id", *POINT_COLUMNS), radius
    )
    return (
        spatial_join(Shapes.points(vertices), search_windows)
        .selectExpr(
            *LOCATION_COLUMNS,
            "sqrt((x - px) * (x - px) + (y - py) * (y - py)) AS distance",
            "vertex_id",
        )
        .filter(f"distance <= {radius}D")
        .groupBy(*LOCATION_COLUMNS)
        .agg(expr("min(struct(distance, vertex_id)) AS best"))
        .select(*LOCATION_COLUMNS, "best.vertex_id", "best.distance")
    )


def project_onto_segments(pairs: DataFrame) -> DataFrame:
    """Project ``px, py`` onto each segment, adding the ``distance`` and the fraction along the segment (``share``)."""
    input_cols = pairs.columns
    return (
        pairs.selectExpr(
            "*", "bx - ax AS dx", "by - ay AS dy", "px - ax AS ex", "py - ay AS ey"
        )
        .selectExpr(
            "*",
            "least(greatest(try_divide(ex * dx + ey * dy, dx * dx + dy * dy), 0D), 1D) AS share",
        )
        .selectExpr(
            *input_cols, "share", "ex - share * dx AS gap_x", "ey - share * dy AS gap_y"
        )
        .selectExpr(
            *input_cols, "share", "sqrt(gap_x * gap_x + gap_y * gap_y) AS distance"
        )
    )


def select_nearest(
    candidates: DataFrame, keys: list[str], tiebreak_cols: list[str]
) -> DataFrame:
    """Return the minimum ``distance`` per key, with the smallest ``tiebreak_cols`` among the tied candidates."""
    candidates = materialize(candidates.select(*keys, *tiebreak_cols, "distance"))
    min_distances = candidates.groupBy(*keys).agg(F.min("distance").alias("least"))
    return (
        join_aggregate(candidates, min_distances, keys)
        .filter(f"distance <= least + {TIE_TOLERANCE}D")
        .groupBy(*keys)
        .agg(
            F.min("least").alias("distance"),
            F.min(struct(*tiebreak_cols)).alias("best"),
        )
        .select(*keys, "distance", "best.*")
    )


def nearest_edges(locations: DataFrame, edges: DataFrame, radius: float) -> DataFrame:
    """Snap each distinct location to the nearest edge within ``radius``. Expects cleaned edge geometries."""
    edges = materialize(deduplicate_lines(edges, "edge_id"))
    search_windows = build_search_windows(
        locations, get_landmarks(edges, "edge_id"), radius
    )
    candidates = project_onto_segments(
        spatial_join(
            Shapes.segments(explode_segments(edges, "edge_id")), search_windows
        )
    )
    nearest = select_nearest(
        candidates.filter("distance <= reach"),
        LOCATION_COLUMNS,
        ["edge_id", "pos", "share"],
    ).filter(f"distance <= {radius}D")
    snap_sql = ", ".join(
        f"geometry[pos].{axis} + share * (geometry[pos + 1].{axis} - geometry[pos].{axis}) AS {axis}"
        for axis in POINT_COLUMNS
    )
    fraction = least(
        try_divide(line_length("passed"), line_length("geometry")), lit(1.0)
    )
    return (
        nearest.join(edges.select("edge_id", "geometry"), "edge_id")
        .selectExpr("*", f"struct({snap_sql}) AS snap")
        .selectExpr("*", "array_append(slice(geometry, 1, pos + 1), snap) AS passed")
        .withColumns(
            {
                "distance": expr(f"if(distance < {TIE_TOLERANCE}D, 0D, distance)"),
                "fraction": fraction,
            }
        )
        .selectExpr(
            *LOCATION_COLUMNS,
            "edge_id",
            "distance",
            "snap.x AS snap_x",
            "snap.y AS snap_y",
            "fraction",
        )
    )
