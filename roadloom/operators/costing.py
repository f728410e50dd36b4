"""Travel costs based on speed or ground distance, and turns between edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when

from roadloom.functions.costs import is_valid_cost, is_valid_speed
from roadloom.functions.geometry import is_usable_line, line_length
from roadloom.functions.projection import ground_length
from roadloom.functions.tags import maxspeed_kmh, allows_backward, allows_forward, tag
from roadloom.operators.skew import join_many_to_many, with_join_hint
from roadloom.workspace import materialize_with_count

# Fallback road class whose speed applies to any class that a speed profile does not list.
DEFAULT_CLASS = "road"


def with_profile_speeds(edges: DataFrame, speeds: DataFrame) -> DataFrame:
    """Return one row per edge and ``profile`` allowed to use it, with ``speed_kmh`` and ``used_default``.

    A road class listed without a positive speed is excluded; only unlisted classes use the profile's default.
    """
    profiles = with_join_hint(
        *materialize_with_count(speeds.select("profile").distinct())
    )
    class_speeds = speeds.selectExpr(
        "profile", "highway", "speed_kmh AS listed_kmh", "true AS is_listed"
    )
    default_speeds = speeds.filter(col("highway") == DEFAULT_CLASS).selectExpr(
        "profile", "speed_kmh AS default_kmh"
    )
    return (
        edges.join(profiles)
        .join(class_speeds, ["profile", "highway"], "left")
        .join(default_speeds, "profile", "left")
        .selectExpr(
            "profile",
            *edges.columns,
            "if(is_listed, listed_kmh, default_kmh) AS speed_kmh",
            "is_listed IS NULL AS used_default",
        )
        .filter(is_valid_speed("speed_kmh"))
    )


def profile_costs(edges: DataFrame, speeds: DataFrame) -> DataFrame:
    """Compute the cost per profile and allowed edge as planar length divided by speed, without unit conversion."""
    lengths = edges.select(
        "edge_id", "highway", line_length("geometry").alias("length")
    )
    return with_profile_speeds(lengths, speeds).selectExpr(
        "profile", "edge_id", "speed_kmh", "used_default", "length / speed_kmh AS cost"
    )


def driving_times(
    lines: DataFrame, speeds: DataFrame, profile: str = "car"
) -> DataFrame:
    """Compute each way's driving time in seconds at its speed limit, falling back to the profile's road class speed."""
    class_speeds = speeds.filter(
        (col("profile") == profile) & is_valid_speed("speed_kmh")
    )
    ways = lines.select(
        "osm_id",
        tag("tags", "highway").alias("highway"),
        maxspeed_kmh("tags").alias("posted"),
        ground_length("geometry").alias("ground_m"),
    )
    return ways.join(class_speeds, "highway", "left").selectExpr(
        "osm_id",
        "CASE WHEN posted IS NOT NULL THEN 'tag' WHEN speed_kmh IS NOT NULL THEN 'class' ELSE 'none' END AS basis",
        "coalesce(posted, speed_kmh) AS speed_kmh",
        "ground_m",
        "3.6D * ground_m / coalesce(posted, speed_kmh) AS drive_s",
    )


def with_ground_costs(edges: DataFrame) -> DataFrame:
    """Add ``ground_m``, the projection scale factor ``stretch``, and ``new_cost``, all null for an unusable line.

    The new cost is the stored cost divided by the scale factor, so penalties stay proportional.
    """
    return (
        edges.withColumn(
            "ground_m", when(is_usable_line("geometry"), ground_length("geometry"))
        )
        .withColumn("stretch", try_divide(line_length("geometry"), "ground_m"))
        .withColumn(
            "new_cost", when(is_valid_cost("cost"), try_divide("cost", "stretch"))
        )
    )


def build_turns(edges: DataFrame) -> DataFrame:
    """Return every allowed turn between two edges, with its heading change in degrees (positive for left turns)."""

    def heading_sql(start: int, end: int) -> str:
        a = f"element_at(geometry, {start})"
        b = f"element_at(geometry, {end})"
        return f"struct({b}.x - {a}.x AS x, {b}.y - {a}.y AS y)"

    oneway = col("oneway")
    both_directions_sql = f"""stack(2,
        true, may_forward, source_vertex_id, target_vertex_id, {heading_sql(1, 2)}, {heading_sql(-2, -1)},
        false, may_backward, target_vertex_id, source_vertex_id, {heading_sql(-1, -2)}, {heading_sql(2, 1)}
    ) AS (forward, allowed, leaves, reaches, first, last)"""
    directed_edges = (
        edges.withColumns(
            {
                "may_forward": allows_forward(oneway),
                "may_backward": allows_backward(oneway),
            }
        )
        .selectExpr("edge_id", "name", both_directions_sql)
        .filter("allowed")
    )
    incoming = directed_edges.selectExpr(
        "reaches AS vertex_id",
        "edge_id AS from_edge_id",
        "forward AS from_forward",
        "name AS from_name",
        "last AS u",
    )
    outgoing = directed_edges.selectExpr(
        "leaves AS vertex_id",
        "edge_id AS to_edge_id",
        "forward AS to_forward",
        "name AS to_name",
        "first AS v",
    )
    angle_sql = "CAST(rint(degrees(atan2(u.x * v.y - u.y * v.x, u.x * v.x + u.y * v.y))) AS INT)"
    return (
        join_many_to_many(incoming, outgoing, ["vertex_id"], "from_edge_id")
        .filter("from_edge_id != to_edge_id")
        .selectExpr(
            "from_edge_id",
            "from_forward",
            "to_edge_id",
            "to_forward",
            "vertex_id",
            f"180 - pmod(180 - {angle_sql}, 360) AS angle",
            "coalesce(from_name = to_name, false) AS same_name",
        )
    )
