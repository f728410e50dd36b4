"""Read and write edges as newline-delimited GeoJSON features, partitioned by map tile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, to_json, transform

from roadloom.functions.geometry import first_point
from roadloom.functions.projection import latitude, longitude, tile_of

FEATURE_SCHEMA = (
    "type string, id bigint, geometry struct<type: string, coordinates: array<array<double>>>, "
    "properties struct<osm_id: bigint, highway: string, name: string>, tile_x int, tile_y int"
)


def write_tiles(edges: DataFrame, folder: str, zoom: int = 10) -> None:
    """Write clean edges in degrees, partitioned by the tile of their first point. ``folder`` must not exist."""
    start = first_point("geometry")
    tile_x, tile_y = tile_of(start.x, start.y, zoom)
    coordinates = transform("geometry", lambda p: array(longitude(p), latitude(p)))
    feature = struct(
        lit("Feature").alias("type"),
        col("edge_id").alias("id"),
        struct(lit("LineString").alias("type"), coordinates.alias("coordinates")).alias(
            "geometry"
        ),
        struct("osm_id", "highway", "name").alias("properties"),
    )
    # Rebalance to avoid small files while still splitting skewed tiles, such as cities, across tasks.
    tiled_edges = edges.withColumns({"tile_x": tile_x, "tile_y": tile_y}).hint(
        "rebalance", "tile_x", "tile_y"
    )
    json_lines = tiled_edges.select(
        to_json(feature, {"ignoreNullFields": "false"}).alias("value"),
        "tile_x",
        "tile_y",
    )
    json_lines.write.partitionBy("tile_x", "tile_y").text(folder)


def read_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported features with their tile coordinates. Fails on malformed records."""
    return (
        spark.read.schema(FEATURE_SCHEMA)
        .options(mode="FAILFAST", encoding="UTF-8")
        .json(folder)
    )
