"""Flat output schemas for lines and edges, shared by several queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size

from roadloom.functions.geometry import checked_length, line_length

EDGE_ID_COLUMNS = [
    "osm_id",
    "seg_no",
    "edge_id",
    "source_vertex_id",
    "target_vertex_id",
]
CLASS_AND_NAME = ["tags['highway'] AS highway", "tags['name'] AS name"]


def end_coordinates(start_prefix: str, end_prefix: str) -> list[str]:
    return [
        f"element_at(geometry, {index}).{axis} AS {prefix}_{axis}"
        for prefix, index in ((start_prefix, 1), (end_prefix, -1))
        for axis in "xy"
    ]


def format_edge_rows(edges: DataFrame, *leading_columns: str) -> DataFrame:
    """Flatten edges, replacing the geometry with its endpoint coordinates and point count."""
    geometry_exprs = [
        *end_coordinates("source", "target"),
        "size(geometry) AS n_points",
    ]
    return edges.selectExpr(
        *leading_columns, *EDGE_ID_COLUMNS, *geometry_exprs, "cost", "highway", "name"
    )


def format_way_rows(ways: DataFrame) -> DataFrame:
    """Flatten clean ways into their point count, endpoint coordinates, length, tag count and main tags."""
    geometry_exprs = [
        "size(geometry) AS n_points",
        *end_coordinates("start", "end"),
        "length",
    ]
    with_length = ways.withColumn("length", line_length("geometry"))
    return with_length.selectExpr(
        "osm_id", *geometry_exprs, "size(tags) AS n_tags", *CLASS_AND_NAME
    )


def change_size_columns() -> list[Column]:
    """Return columns for the point count and length of a change's old and new geometries, as stored."""
    return [
        metric_fn(f"{side}_geometry").alias(f"{side}_{name}")
        for side in ("old", "new")
        for name, metric_fn in (("points", array_size), ("length", checked_length))
    ]
