"""Detect mapping errors that degrade routing. All functions expect cleaned lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadloom.operators import grid
from roadloom.operators.grid import Shapes, spatial_join
from roadloom.operators.junctions import POINT_COLUMNS
from roadloom.operators.lines import (
    deduplicate_lines,
    explode_interior_points,
    explode_points,
    explode_segments,
)
from roadloom.operators.ordering import with_position
from roadloom.operators.proximity import (
    select_nearest,
    get_landmarks,
    project_onto_segments,
    build_search_windows,
)
from roadloom.operators.skew import join_many_to_many, join_aggregate
from roadloom.workspace import materialize

SEGMENT_COLUMNS = ["ax", "ay", "bx", "by"]
FIRST = ["level", *SEGMENT_COLUMNS]
SECOND = ["other_level", "cx", "cy", "dx", "dy"]
# The segment self-join is quadratic in the number of segments per cell, so it uses smaller cells.
FINE_CELL_SIZE = 64.0


def _orientation_sql(a: str, b: str, p: str) -> str:
    """Return SQL that is positive if point ``p`` lies left of the line from ``a`` to ``b``, negative if right."""
    return f"(({b}x - {a}x) * ({p}y - {a}y) - ({b}y - {a}y) * ({p}x - {a}x))"


def find_at_grade_crossings(lines: DataFrame) -> DataFrame:
    """Find pairs of segments from different ways that cross on the same level, strictly inside both segments.

    Bridges and tunnels are excluded. Segments are deduplicated before the spatial join, so copies of
    a road are not compared with each other.
    """
    at_grade = lines.filter(
        "coalesce(tags['bridge'], 'no') = 'no' AND coalesce(tags['tunnel'], 'no') = 'no'"
    )
    with_level = at_grade.selectExpr(
        "osm_id", "geometry", "coalesce(tags['layer'], '0') AS level"
    )
    segments = explode_segments(with_level, "osm_id", "level")
    pairs = _find_crossing_pairs(materialize(segments.select(*FIRST).distinct()))
    segment_ways = segments.selectExpr(*FIRST, "struct(osm_id, pos) AS one")
    fraction = f"{_orientation_sql('c', 'd', 'a')} / ({_orientation_sql('c', 'd', 'a')} - {_orientation_sql('c', 'd', 'b')})"
    with_first_way = materialize(
        join_many_to_many(
            materialize(pairs.distinct()), segment_ways, FIRST, ", ".join(SECOND)
        )
    )
    return (
        join_many_to_many(
            with_first_way, segment_ways.toDF(*SECOND, "other"), SECOND, "one"
        )
        .filter("one.osm_id != other.osm_id")
        .selectExpr(
            "least(one, other).osm_id AS osm_id_a",
            "least(one, other).pos AS pos_a",
            "greatest(one, other).osm_id AS osm_id_b",
            "greatest(one, other).pos AS pos_b",
            f"ax + {fraction} * (bx - ax) AS x",
            f"ay + {fraction} * (by - ay) AS y",
        )
    )


def _find_crossing_pairs(segments: DataFrame) -> DataFrame:
    """Find pairs of distinct segments that cross. Each pair appears in one order only, but may be duplicated.

    Segments that share an endpoint cannot cross, but they share a cell at every grid resolution. Segments
    at a high-degree point (a hub) are therefore compared only with segments outside that hub. Hubs are
    numbered, and the spokes of two hubs are compared in the join for the highest bit in which their numbers differ.
    """

    def join_crossings(
        left: DataFrame, right: DataFrame, condition: str = "true"
    ) -> DataFrame:
        straddle_tests = [
            f"signum({_orientation_sql(a, b, c)}) * signum({_orientation_sql(a, b, d)}) < 0"
            for a, b, c, d in ("abcd", "cdab")
        ]
        predicate = " AND ".join([condition, "level = other_level", *straddle_tests])
        return spatial_join(
            Shapes.segments(left),
            Shapes.segments(right.toDF(*SECOND), "c", "d"),
            predicate,
            FINE_CELL_SIZE,
        )

    degrees = (
        segments.selectExpr("stack(2, ax, ay, bx, by) AS (x, y)")
        .groupBy(*POINT_COLUMNS)
        .count()
    )
    hubs, n_hubs = with_position(
        degrees.filter(f"count > {grid.HOT_CELL_THRESHOLD}"), "count", *POINT_COLUMNS
    )
    results = []
    if n_hubs:
        for end in "ab":
            hub_lookup = hubs.selectExpr(
                f"x AS {end}x", f"y AS {end}y", f"position AS hub_{end}"
            )
            segments = segments.join(hub_lookup, [f"{end}x", f"{end}y"], "left")
        with_hub = materialize(
            segments.selectExpr(*FIRST, "greatest(hub_a, hub_b) AS hub")
        )
        spokes = with_hub.filter("hub IS NOT NULL")
        segments = with_hub.filter("hub IS NULL").drop("hub")
        results.append(join_crossings(segments, spokes.drop("hub")))
        for bit in range((n_hubs - 1).bit_length()):
            with_hub_prefix = spokes.withColumn(
                "level", expr(f"struct(level, shiftright(hub, {bit + 1}))")
            )
            results.append(
                join_crossings(
                    *[
                        with_hub_prefix.filter(f"bit_get(hub, {bit}) = {side}").drop(
                            "hub"
                        )
                        for side in (0, 1)
                    ]
                )
            )
            results[-1] = results[-1].withColumns(
                {name: col(name).level for name in ("level", "other_level")}
            )
    return reduce(
        DataFrame.unionByName,
        results,
        join_crossings(segments, segments, "(ax < cx OR (ax = cx AND ay < cy))"),
    )


def find_dangling_ends(lines: DataFrame) -> DataFrame:
    """Find way endpoints (``osm_id, side, px, py``) whose coordinates occur only once across all ways."""
    return (
        explode_points(lines, "osm_id")
        .groupBy(*POINT_COLUMNS)
        .agg(
            expr("count(*) = 1 AND bool_or(is_end) AS loose"),
            F.max("osm_id").alias("osm_id"),
            F.max("pos").alias("pos"),
        )
        .filter("loose")
        .selectExpr(
            "osm_id", "if(pos = 0, 'start', 'end') AS side", "x AS px", "y AS py"
        )
    )


def find_near_misses(
    lines: DataFrame, max_gap: float = 2.0, min_gap: float = 0.001
) -> DataFrame:
    """Find dangling ends that are more than ``min_gap`` and at most ``max_gap`` from the nearest other way."""
    dangling_ends = find_dangling_ends(lines)
    targets = materialize(deduplicate_lines(lines, "osm_id"))
    search_windows = build_search_windows(
        dangling_ends, get_landmarks(targets, "osm_id"), max_gap, own_id="osm_id"
    )
    target_segments = explode_segments(
        targets.withColumnRenamed("osm_id", "near_osm_id"), "near_osm_id"
    )
    candidates = project_onto_segments(
        spatial_join(
            Shapes.segments(target_segments), search_windows, "osm_id != near_osm_id"
        )
    )
    return (
        select_nearest(
            candidates.filter("distance <= reach"),
            dangling_ends.columns,
            ["near_osm_id"],
        )
        .filter(f"distance > {min_gap}D AND distance <= {max_gap}D")
        .selectExpr(
            "osm_id", "side", "px AS x", "py AS y", "near_osm_id", "distance AS gap"
        )
    )


def _aggregate_shared_parts(
    parts: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the parts shared by each pair of ways. Parts unique to one way are dropped before the self-join."""
    shared_keys = (
        parts.groupBy(*keys)
        .agg(expr("min(osm_id) != max(osm_id) AS shared"))
        .filter("shared")
    )
    shared_parts = materialize(
        join_aggregate(parts, shared_keys, keys, "left_semi").distinct()
    )
    value_columns = [name for name in shared_parts.columns if name not in keys]
    a, b = (
        shared_parts.withColumnsRenamed(
            {name: f"{name}_{side}" for name in value_columns}
        )
        for side in "ab"
    )
    pairs = join_many_to_many(a, b, keys, "osm_id_a").filter("osm_id_a < osm_id_b")
    return pairs.groupBy("osm_id_a", "osm_id_b").agg(*aggregates)


def ways_sharing_interior_points(lines: DataFrame) -> DataFrame:
    """Find pairs of ways that share interior points, with the count and the smallest shared point by (x, y)."""
    aggregates = expr("count(*) AS n_common"), expr("min(struct(x, y)) AS least")
    pairs = _aggregate_shared_parts(
        explode_interior_points(lines, "osm_id"), POINT_COLUMNS, *aggregates
    )
    return pairs.select("osm_id_a", "osm_id_b", "n_common", "least.*")


def ways_sharing_segments(lines: DataFrame) -> DataFrame:
    """Find pairs of ways that share segments, with the count, shared length and whether the full lines match."""
    endpoints = "struct(ax AS x, ay AS y), struct(bx AS x, by AS y)"
    undirected = (
        explode_segments(lines, "osm_id")
        .selectExpr("osm_id", f"least({endpoints}) AS a", f"greatest({endpoints}) AS b")
        .selectExpr("osm_id", "a.x AS ax", "a.y AS ay", "b.x AS bx", "b.y AS by")
    )
    aggregates = expr("count(*) AS n_segments"), expr(
        "sum(hypot(bx - ax, by - ay)) AS shared_length"
    )
    pairs = materialize(
        _aggregate_shared_parts(undirected, SEGMENT_COLUMNS, *aggregates)
    )

    # Compare digests so that a long way's geometry is not duplicated for every pair it appears in.
    paired_lines = lines.join(
        pairs.selectExpr("explode(array(osm_id_a, osm_id_b)) AS osm_id"),
        "osm_id",
        "left_semi",
    )
    digests = paired_lines.selectExpr(
        "osm_id", "sha2(to_json(least(geometry, reverse(geometry))), 256)"
    )
    return (
        pairs.join(digests.toDF("osm_id_a", "line_a"), "osm_id_a")
        .join(digests.toDF("osm_id_b", "line_b"), "osm_id_b")
        .selectExpr(*pairs.columns, "line_a = line_b AS same_line")
    )
