"""Operators for cleaning lines and exploding them into points and straight segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lag,
    lit,
    sort_array,
    struct,
)

from roadloom.functions.geometry import (
    distance,
    interior_points,
    is_usable_line,
    remove_repeated_points,
)


def clean_lines(rows: DataFrame) -> DataFrame:
    """Remove consecutive duplicate points from ``geometry`` and drop rows left without a usable line."""
    return rows.filter(is_usable_line("geometry")).withColumn(
        "geometry", remove_repeated_points("geometry")
    )


def deduplicate_lines(lines: DataFrame, key: str) -> DataFrame:
    """Deduplicate lines by ``geometry``, keeping the smallest key."""
    return lines.groupBy("geometry").agg(F.min(key).alias(key))


def explode_points(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per vertex with ``keep_cols``, a zero-based ``pos``, ``x``, ``y`` and ``is_end``."""
    points = lines.selectExpr(
        *keep_cols,
        "size(geometry) - 1 AS last",
        "posexplode_outer(geometry) AS (pos, p)",
    )
    return points.selectExpr(
        *keep_cols, "pos", "p.x AS x", "p.y AS y", "pos IN (0, last) AS is_end"
    )


def explode_segments(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per segment with ``keep_cols``, ``pos``, ``ax, ay, bx, by`` and ``is_last``."""
    endpoints_sql = "arrays_zip(slice(geometry, 1, size(geometry) - 1), slice(geometry, 2, size(geometry) - 1))"
    segments = lines.selectExpr(
        *keep_cols,
        "size(geometry) - 2 AS last",
        f"posexplode({endpoints_sql}) AS (pos, ends)",
    )
    coord_exprs = [
        f"ends.`{index}`.{axis} AS {end}{axis}"
        for index, end in enumerate("ab")
        for axis in "xy"
    ]
    return segments.selectExpr(*keep_cols, "pos", *coord_exprs, "pos = last AS is_last")


def explode_interior_points(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row (``keep_cols``, ``x``, ``y``) per distinct vertex that equals neither endpoint of its line."""
    return lines.select(*keep_cols, inline(interior_points("geometry")))


def measure_points(lines: DataFrame) -> DataFrame:
    """Return each way vertex with its ``role`` and its cumulative planar distance ``along`` the way."""
    way_window = Window.partitionBy("osm_id").orderBy("pos")
    current_point = struct("x", "y")
    role = expr(
        "CASE WHEN pos = 0 THEN 'start' WHEN is_end THEN 'end' ELSE 'inner' END"
    )
    cumulative_distance = F.sum("step").over(
        way_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        explode_points(lines, "osm_id")
        .withColumn("before", lag(current_point).over(way_window))
        .withColumn("step", coalesce(distance(col("before"), current_point), lit(0.0)))
        .select(
            "osm_id",
            "pos",
            "x",
            "y",
            role.alias("role"),
            cumulative_distance.alias("along"),
        )
    )


def collect_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect ``x, y`` rows into a sorted array of points per key. Intended for small groups, such as one way."""
    return points.groupBy(*keys).agg(
        sort_array(collect_list(struct("x", "y"))).alias("points")
    )
