"""Queries on a stored graph: validation, repair, cost calculation, spatial lookups and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, size

from roadloom.functions.geometry import is_finite
from roadloom.functions.simplify import simplified_positions
from roadloom.graph.arcs import filter_routable_edges
from roadloom.operators import costing, integrity, proximity, reports
from roadloom.operators.edges import BOX_COLUMNS, cluster_edges, select_edges
from roadloom.operators.grid import CELL_COLUMNS, Shapes
from roadloom.operators.lines import clean_lines
from roadloom.operators.skew import join_many_to_many, join_aggregate
from roadloom.plans import exports, upkeep
from roadloom.queries.layouts import end_coordinates
from roadloom.sources.store import Store, publish_tables, write_table
from roadloom.sources.tables import load, load_repartitioned
from roadloom.workspace import materialize


def _load_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(load_repartitioned(spark, data_dir, "network_edges"))


def _load_request_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each request's location (``request_id, px, py``) and the distinct locations with finite coordinates.

    Deduplicating lets lookups run once per location rather than once per request.
    """
    requests = load(spark, data_dir, "route_requests").selectExpr(
        "request_id", "device_x AS px", "device_y AS py"
    )
    return (
        requests.distinct(),
        requests.select(*proximity.LOCATION_COLUMNS)
        .filter(is_finite("px") & is_finite("py"))
        .distinct(),
    )


def _publish_vertices(spark: SparkSession, data_dir: str, output: str | None) -> Store:
    return publish_tables(
        output, {"vertices": load(spark, data_dir, "network_vertices")}
    )


def check_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ids that violate graph constraints and return the violation count per constraint."""
    violations = integrity.find_violations(
        load(spark, data_dir, "network_vertices"),
        load(spark, data_dir, "network_edges"),
    )
    return integrity.count_violations(write_table(violations, output, "violations"))


def register_missing_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vertex table and insert any missing edge endpoints. Existing vertices keep their ids."""
    store = _publish_vertices(spark, data_dir, output)
    inserted = upkeep.register_edge_ends(store, load(spark, data_dir, "network_edges"))
    flagged = store.read("vertices").join(
        inserted.selectExpr("vertex_id", "true AS added"), "vertex_id", "left"
    )
    return flagged.selectExpr(
        "x",
        "y",
        "added IS NOT NULL AS is_new",
        "if(added, NULL, vertex_id) AS old_vertex_id",
        "vertex_id",
    )


def relink_edge_ends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edges relinked to the vertices at their endpoints and return each corrected vertex id."""
    relinked = materialize(
        integrity.relink_edges(
            load(spark, data_dir, "network_edges"),
            load(spark, data_dir, "network_vertices"),
        )
    )
    write_table(
        relinked.drop("old_source_vertex_id", "old_target_vertex_id"), output, "edges"
    )
    stack_args = ", ".join(
        f"'{side}', old_{side}_vertex_id, {side}_vertex_id" for side in integrity.SIDES
    )
    endpoints = relinked.selectExpr(
        "edge_id", f"stack(2, {stack_args}) AS (side, old_vertex_id, new_vertex_id)"
    )
    return endpoints.filter("NOT old_vertex_id <=> new_vertex_id")


def prune_stale_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vertex table without orphaned vertices and return the removed rows."""
    return upkeep.prune_vertices(
        _publish_vertices(spark, data_dir, output),
        load(spark, data_dir, "network_edges"),
    )


def heal_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore missing connections in a drifted graph and write it, preserving ids and costs where possible."""
    vertices = load(spark, data_dir, "network_vertices")
    edges = load_repartitioned(spark, data_dir, "network_edges")
    id_columns = [
        "old_edge_id",
        "seg_no",
        "osm_id",
        "edge_id",
        *integrity.ENDPOINT_ID_COLUMNS,
    ]
    repaired_edges = upkeep.repair_graph(vertices, edges, output).read("edges")
    return repaired_edges.selectExpr(
        *id_columns,
        *end_coordinates("source", "target"),
        "size(geometry) AS n_points",
        "cost",
    )


def export_routing_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a flat edge table for a routing engine and quarantine unroutable edges."""
    edges = load(spark, data_dir, "network_edges")
    vertices = load(spark, data_dir, "network_vertices")
    return exports.export_for_routing(edges, vertices, output).read("routing_edges")


def export_geojson_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the edges as GeoJSON partitioned by zoom 10 tile, then read back and summarize each feature."""
    endpoint_exprs = [
        f"element_at(geometry.coordinates, {index})[{axis}] AS {endpoint}_{axis_name}"
        for endpoint, index in (("start", 1), ("end", -1))
        for axis, axis_name in enumerate(("lon", "lat"))
    ]
    return exports.export_tiles(
        load_repartitioned(spark, data_dir, "network_edges"), output
    ).selectExpr(
        "id AS edge_id",
        "tile_x",
        "tile_y",
        "size(geometry.coordinates) AS n_points",
        *endpoint_exprs,
        "properties.highway",
        "properties.name",
    )


def export_edges_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the edges as CSV for loading into a spatial database and return the rows read back."""
    return exports.export_csv(
        load_repartitioned(spark, data_dir, "network_edges"), output
    ).selectExpr(
        "edge_id",
        *integrity.ENDPOINT_ID_COLUMNS,
        "cost",
        "geometry.x AS xs",
        "geometry.y AS ys",
        "highway",
        "name",
        "oneway",
    )


def simplify_edges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = 5.0,
) -> DataFrame:
    """Write the edges with geometries simplified for display and return the retained point indices per edge."""
    simplified = (
        _load_edge_lines(spark, data_dir)
        .withColumns(
            {
                "n_points": size("geometry"),
                "kept": simplified_positions("geometry", tolerance),
            }
        )
        .withColumn("geometry", expr("transform(kept, position -> geometry[position])"))
    )
    return write_table(simplified, output, "simplified_edges").select(
        "edge_id", "n_points", "kept"
    )


def index_edges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    square: float = 1024.0,
) -> DataFrame:
    """Write spatially clustered edges with bounding boxes and flag those matching a query on the densest grid cell."""
    indexed_edges = write_table(
        cluster_edges(_load_edge_lines(spark, data_dir)), output, "edges"
    )
    cell_counts = (
        Shapes.points(indexed_edges, "xmin", "ymin")
        .on_grid(square)
        .rows.groupBy(*CELL_COLUMNS)
        .count()
    )
    cell_x, cell_y, _ = cell_counts.orderBy(desc("count"), *CELL_COLUMNS).first() or (
        0,
        0,
        0,
    )
    bbox = (
        cell_x * square,
        cell_y * square,
        (cell_x + 1) * square,
        (cell_y + 1) * square,
    )
    matched_edges = select_edges(indexed_edges, bbox).selectExpr(
        "edge_id", "true AS in_densest_square"
    )
    return (
        indexed_edges.select("edge_id", "osm_id", *BOX_COLUMNS)
        .join(matched_edges, "edge_id", "left")
        .fillna(False)
    )


def speed_cost_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write edge costs (length divided by road class speed), partitioned by travel profile."""
    speeds = load(spark, data_dir, "speed_profiles")
    costs = costing.profile_costs(_load_edge_lines(spark, data_dir), speeds)
    store = Store(spark, output)
    # Partition paths cannot distinguish an empty string from null, so keep the profile column in the files too.
    writer = costs.withColumn("for_profile", col("profile")).write.partitionBy(
        "for_profile"
    )
    writer.parquet(store.reserve("edge_costs", costs.schema))
    return store.publish().read("edge_costs")


def maxspeed_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driving times per road from posted speed limits, falling back to the road class speed."""
    return costing.driving_times(
        clean_lines(load(spark, data_dir, "road_ways")),
        load(spark, data_dir, "speed_profiles"),
    )


def ground_length_costs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edges with costs in ground metres, since projected lengths are inflated at higher latitudes."""
    costed_edges = costing.with_ground_costs(
        load_repartitioned(spark, data_dir, "network_edges")
    )
    stored_edges = write_table(
        costed_edges.withColumn("cost", col("new_cost")).drop("new_cost"),
        output,
        "edges",
    )
    return stored_edges.filter("ground_m IS NOT NULL").selectExpr(
        "edge_id", "ground_m", "stretch", "cost AS new_cost"
    )


def turn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every possible edge-to-edge turn and its angle, for use in computing turn costs."""
    return costing.build_turns(
        clean_lines(
            filter_routable_edges(load_repartitioned(spark, data_dir, "network_edges"))
        )
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every vertex as unused, a dead end, a pass-through or an intersection."""
    return reports.compute_vertex_degrees(
        load(spark, data_dir, "network_vertices"),
        load(spark, data_dir, "network_edges"),
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edge cost quantiles by road class to reveal unnecessary splits and overlong edges."""
    return reports.cost_quantiles(load(spark, data_dir, "network_edges"))


def edges_in_map_windows(
    spark: SparkSession, data_dir: str, reach: float = 100.0
) -> DataFrame:
    """Return the edges in the map window around each request location."""
    requests, locations = _load_request_locations(spark, data_dir)
    visible_edges = proximity.edges_in_windows(
        _load_edge_lines(spark, data_dir), materialize(locations), reach
    )
    request_edges = join_many_to_many(
        requests.dropna(), visible_edges, proximity.LOCATION_COLUMNS, "request_id"
    )
    return request_edges.select("request_id", "edge_id", "osm_id", "inside")


def snap_to_vertices(
    spark: SparkSession, data_dir: str, radius: float = 1000.0
) -> DataFrame:
    """Snap each request to the nearest vertex as its route start, or null if none is within ``radius``."""
    requests, locations = _load_request_locations(spark, data_dir)
    nearest = proximity.nearest_vertices(
        locations, load(spark, data_dir, "network_vertices"), radius
    )
    return join_aggregate(requests, nearest, proximity.LOCATION_COLUMNS, "left").select(
        "request_id", "vertex_id", "distance"
    )


def snap_to_edges(
    spark: SparkSession, data_dir: str, radius: float = 200.0
) -> DataFrame:
    """Project each request location onto the nearest edge so that a route can start mid-edge."""
    requests, locations = _load_request_locations(spark, data_dir)
    nearest = proximity.nearest_edges(
        locations, _load_edge_lines(spark, data_dir), radius
    )
    return join_aggregate(requests, nearest, proximity.LOCATION_COLUMNS).drop(
        *proximity.LOCATION_COLUMNS
    )
