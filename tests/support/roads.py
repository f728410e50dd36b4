"""Brute-force reference for importing, updating and splitting roads. A road map is a dict of osm_id to (points, tags)."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np


def clean_geometry(geometry):
    """Return the geometry's points without consecutive duplicates, or None if the geometry is invalid."""
    if not geometry or any(
        p is None or None in p.values() or not math.isfinite(p["x"] + p["y"])
        for p in geometry
    ):
        return None
    points = [point for point, _ in groupby((p["x"], p["y"]) for p in geometry)]
    return points if len(points) > 1 else None


def road_map(ways, writes=(), geometry="geometry", tags="tags"):
    """Upsert ``writes`` in ``seq`` order and return the ways with valid geometry."""
    state = {way["osm_id"]: (way["geometry"], way["tags"]) for way in ways}
    state.update(
        {
            row["osm_id"]: (row[geometry], row[tags])
            for row in sorted(writes, key=lambda row: row["seq"])
        }
    )
    return {
        osm_id: (clean_geometry(line), way_tags)
        for osm_id, (line, way_tags) in state.items()
        if clean_geometry(line)
    }


def build_before_after_maps(dataset):
    ways = dataset.rows("road_ways")
    change_log = dataset.rows("way_change_log")
    return road_map(ways), road_map(ways, change_log, "new_geometry", "new_tags")


def build_imported_map(snapshot, changes=()):
    """Build a road map from rows keyed by ``kind`` and ``element_id``. Only a higher-version change replaces a row."""
    elements = {(row["kind"], row["element_id"]): row for row in snapshot}
    for change in changes:
        key = change["kind"], change["element_id"]
        if key not in elements or change["version"] > (elements[key]["version"] or 0):
            elements[key] = change
    active_elements = [
        row for row in elements.values() if row.get("action") != "delete"
    ]
    node_coords = {
        row["element_id"]: {
            "x": 6378137 * math.radians(row["lon_e7"] / 1e7),
            "y": 6378137 * math.asinh(math.tan(math.radians(row["lat_e7"] / 1e7))),
        }
        for row in active_elements
        if row["kind"] == "node" and None not in (row["lon_e7"], row["lat_e7"])
        if abs(row["lon_e7"]) <= 1_800_000_000 and abs(row["lat_e7"]) <= 850_600_000
    }
    return road_map(
        {
            "osm_id": row["element_id"],
            "geometry": [node_coords.get(ref) for ref in row["refs"]],
            "tags": row["tags"],
        }
        for row in active_elements
        if row["kind"] == "way" and row["refs"] and "highway" in (row["tags"] or {})
        if not (row["refs"][0] == row["refs"][-1] and row["tags"].get("area") == "yes")
    )


def as_elements(nodes, ways):
    nodes = [{**row, "kind": "node", "element_id": row["node_id"]} for row in nodes]
    return nodes + [{**row, "kind": "way", "element_id": row["osm_id"]} for row in ways]


def index_ways_by_point(roads):
    """Map each point to the IDs of the ways that list it in their geometry."""
    ways_by_point = defaultdict(set)
    for osm_id, (points, _) in roads.items():
        for point in points:
            ways_by_point[point].add(osm_id)
    return ways_by_point


def junctions(roads):
    endpoints = {points[i] for points, _ in roads.values() for i in (0, -1)}
    return endpoints | {
        point for point, ways in index_ways_by_point(roads).items() if len(ways) > 1
    }


def length(points):
    return sum(math.dist(a, b) for a, b in pairwise(points))


def split_ways(roads, split_points, split_mid_segment=True):
    """Split each way into edges at ``split_points``. The point-on-segment test uses exact arithmetic."""
    sorted_points = np.array(sorted(split_points)).reshape(-1, 2)

    def find_points_on_segment(a, b):
        low, high = np.minimum(a, b), np.maximum(a, b)
        in_x_range = sorted_points[
            np.searchsorted(sorted_points[:, 0], low[0]) : np.searchsorted(
                sorted_points[:, 0], high[0], "right"
            )
        ]
        candidates = set(
            map(
                tuple,
                in_x_range[
                    (low[1] <= in_x_range[:, 1]) & (in_x_range[:, 1] <= high[1])
                ].tolist(),
            )
        ) - {a, b}
        ax, ay, bx, by = map(Fraction, (*a, *b))
        collinear = [
            p
            for p in candidates
            if (bx - ax) * (Fraction(p[1]) - ay) == (by - ay) * (Fraction(p[0]) - ax)
        ]
        return sorted(collinear, key=lambda p: math.dist(a, p))

    edges_by_way = {}
    for osm_id, (points, _) in roads.items():
        path = points[:1] + [
            p
            for a, b in pairwise(points)
            for p in [*(find_points_on_segment(a, b) if split_mid_segment else []), b]
        ]
        split_indices = [i for i, point in enumerate(path) if point in split_points]
        edges_by_way[osm_id] = [
            path[start : end + 1] for start, end in pairwise(split_indices)
        ]
    return edges_by_way


def expected_edge_rows(roads, split_points=None, split_mid_segment=True):
    edges_by_way = split_ways(
        roads,
        junctions(roads) if split_points is None else split_points,
        split_mid_segment,
    )
    return [
        {
            "osm_id": osm_id,
            "seg_no": seg_no,
            **dict(
                zip(
                    ["source_x", "source_y", "target_x", "target_y"],
                    [*edge_points[0], *edge_points[-1]],
                )
            ),
            "n_points": len(edge_points),
            "cost": None if tags is None else length(edge_points),
            "highway": (tags or {}).get("highway"),
            "name": (tags or {}).get("name"),
        }
        for osm_id, (_, tags) in roads.items()
        for seg_no, edge_points in enumerate(edges_by_way[osm_id])
    ]


def apply_way_mutations(ways, mutations):
    """Apply mutations in ``seq`` order and return the remaining ways without cleaning their geometry."""
    rows = ways + sorted(mutations, key=lambda row: row["seq"])
    state = {
        row["osm_id"]: {name: row[name] for name in ("osm_id", "geometry", "tags")}
        for row in rows
    }
    return [way for way in state.values() if way["geometry"] is not None]


def expected_resync_rows(before, after):
    """Diff two tables of ways, returning the operation and edge counts for each changed way."""

    def geometry_key(way):
        return repr(way["geometry"]).replace("-0.0,", "0.0,").replace("-0.0}", "0.0}")

    old, new = ({way["osm_id"]: way for way in ways} for ways in (before, after))
    old_edges_by_way, new_edges_by_way = (
        split_ways(roads, junctions(roads)) for roads in map(road_map, (before, after))
    )
    diff_rows = []
    for osm_id in old.keys() | new.keys():
        old_edges = old_edges_by_way.get(osm_id, [])
        new_edges = new_edges_by_way.get(osm_id, [])
        if osm_id not in old or osm_id not in new:
            op = "insert" if osm_id in new else "delete"
        elif geometry_key(old[osm_id]) != geometry_key(new[osm_id]):
            op = "reshape"
        else:
            op = (
                "retag"
                if old[osm_id]["tags"] != new[osm_id]["tags"]
                else "recut" if old_edges != new_edges else None
            )
        diff_rows += (
            [
                dict(
                    osm_id=osm_id,
                    op=op,
                    old_edges=len(old_edges),
                    new_edges=len(new_edges),
                )
            ]
            if op
            else []
        )
    return diff_rows


def assert_one_to_one(pairs):
    pairs = set(pairs)
    assert (
        len(pairs) == len({a for a, _ in pairs} - {None}) == len({b for _, b in pairs})
    )
