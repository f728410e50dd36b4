"""Explicit schemas for the input tables. Schemas are never inferred from data.

A line is an ordered array of points in Web Mercator units (EPSG:3857).
"""

POINT = "struct<x: double, y: double>"
LINE = f"array<{POINT}>"
TAGS = "map<string, string>"

NODES = "node_id bigint, lon_e7 bigint, lat_e7 bigint, version bigint"
RAW_WAYS = f"osm_id bigint, refs array<bigint>, tags {TAGS}, version bigint"
LAST_EDIT = "editor_id bigint, edited_at timestamp"
ELEMENT_CHANGES = (
    "seq bigint, action string, kind string, element_id bigint, version bigint, lon_e7 bigint, "
    f"lat_e7 bigint, refs array<bigint>, tags {TAGS}, {LAST_EDIT}, published_at timestamp"
)
WAYS = f"osm_id bigint, geometry {LINE}, tags {TAGS}"
WAY_MUTATIONS = f"seq bigint, {WAYS}, committed_at timestamp, arrived_at timestamp"
WAY_CHANGES = f"seq bigint, osm_id bigint, old_geometry {LINE}, new_geometry {LINE}, new_tags {TAGS}"
VERTICES = "vertex_id bigint, x double, y double"
PIECES = (
    "edge_id bigint, osm_id bigint, seg_no int, source_vertex_id bigint, target_vertex_id bigint, "
    f"geometry {LINE}, tags {TAGS}"
)
EDGES = (
    f"edge_id bigint, osm_id bigint, source_vertex_id bigint, target_vertex_id bigint, geometry {LINE}, "
    "cost double, highway string, name string, oneway string"
)
WINDOWS = "window_id bigint, xmin double, ymin double, xmax double, ymax double"
ROUTE_REQUESTS = (
    "request_id bigint, requested_at timestamp, profile string, source_vertex_id bigint, "
    "target_vertex_id bigint, device_x double, device_y double, travel_s double"
)

TABLES = {
    "map_nodes": f"{NODES}, {LAST_EDIT}",
    "map_ways": f"{RAW_WAYS}, {LAST_EDIT}",
    "element_changes": ELEMENT_CHANGES,
    "extract_blocks": "file_name string, block_no bigint, payload binary",
    "change_files": "feed string, seq bigint, published_at timestamp, payload binary",
    "road_ways": WAYS,
    "way_mutations": WAY_MUTATIONS,
    "way_change_log": WAY_CHANGES,
    "network_vertices": VERTICES,
    "network_edges": EDGES,
    "route_requests": ROUTE_REQUESTS,
    "speed_profiles": "profile string, highway string, speed_kmh double",
}
