"""A small synthetic map covering the edge cases that the input tables allow.

Lines are generated randomly on a small grid, so they often touch, overlap and pass through each other's
endpoints. The hot keys, nulls, duplicates, ties and truncated files are all synthetic.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.support import osm_files
from tests.support.tables import line

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")
TAG_VALUES = {
    "highway": [
        "residential",
        "primary",
        "motorway",
        "trunk",
        "footway",
        "road",
        "Primary",
        "primary ",
        "",
        None,
    ],
    "name": [
        "Elm Way",
        " elm  way ",
        "ÉLM WAY",
        "élm way",
        'say "hi" \\ \n\t',
        "",
        " ",
        None,
    ],
    "oneway": ["yes", "true", "1", "-1", "no", "Yes"],
    "maxspeed": ["50", "30 mph", "030", "0", "50\n", "1000", "５０", "none"],
    "access": ["no", "private", "yes"],
    "junction": ["roundabout"],
    "bridge": ["yes", "no", None],
    "layer": ["0", "1"],
    "area": ["yes", "Yes"],
    "railway": ["rail", "rail;tram"],
    "waterway": ["river", None],
    **dict.fromkeys(
        ["created_by", "created_by:note", "sourced", "Source", "tiger", "tiger:cfcc"],
        ["x=y"],
    ),
}
EDGE_CASE_LINES = [
    [],
    line((1, 1)),
    line((2, 2), (2, 2)),
    line((0, 0), (NAN, 50)),
    line((0, 0), (50, INF), (100, 0)),
    line((0, 0), (None, 50)),
    [*line((0, 0), (50, 0)), None],
    line((-0.0, 0), (0, -0.0), (0, 50)),
    line((-3e5, -3e5), (3e5, 3e5)),
    line((-2e5, 50), (4e5, 50)),
    line((-1e5, 1e5 + 25), (1e5, -1e5 + 25)),
    line((1000, -1500), (1000, 2500)),
    line((900, 900.5), (998.5, 700)),
    line((1002, 300), (1100, 300)),
]


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    tables = {
        **_make_road_tables(rng),
        **_make_element_tables(rng),
        **_make_network_tables(rng),
    }
    return {**tables, **_make_file_tables(rng, tables)}


def _maybe_replace(rng, value, replacement=None, probability=0.1):
    return replacement if rng.random() < probability else value


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng, days=4):
    return START_TIME + timedelta(
        minutes=15 * rng.randrange(96 * days), microseconds=_maybe_replace(rng, 0, 1)
    )


def _tags(rng):
    keys = [
        key for key in TAG_VALUES if rng.random() < (0.85 if key == "highway" else 0.25)
    ]
    return {key: rng.choice(TAG_VALUES[key]) for key in rng.sample(keys, len(keys))}


def _random_grid_line(rng, step=50.0, origin=0.0):
    points = [(origin + step * rng.randint(-5, 5), origin + step * rng.randint(-5, 5))]
    for _ in range(rng.randint(1, 5)):
        points.append(
            (
                points[-1][0] + step * rng.randint(-2, 2),
                points[-1][1] + step * rng.randint(-2, 2),
            )
        )
    return line(*points, *_maybe_replace(rng, [], points[:1]))


def _make_road_tables(rng):
    geometries = [_random_grid_line(rng) for _ in range(45)] + [
        _random_grid_line(rng, 0.25, 600) for _ in range(40)
    ]
    geometries += [*EDGE_CASE_LINES, *[geometries[0]] * 5, geometries[0][::-1]]
    ways = [
        {
            "osm_id": 2**40 * (n % 3) + n - 6,
            "geometry": g,
            "tags": _maybe_replace(rng, _tags(rng)),
        }
        for n, g in enumerate(geometries)
    ]

    def generate_changes(count):
        ids = [way["osm_id"] for way in rng.sample(ways, 25)] + list(range(900, 910))
        history = {way["osm_id"]: [(way["geometry"], way["tags"])] for way in ways}
        for seq in sorted(rng.sample(range(-5, 10**6), count)):
            osm_id = _maybe_replace(rng, rng.choice(ids), ids[0], 0.35)
            states = history.setdefault(osm_id, [(None, None)])
            new_geometry = _maybe_replace(
                rng,
                _random_grid_line(rng, *rng.choice([(), (0.25, 600)])),
                rng.choice(EDGE_CASE_LINES),
                0.2,
            )
            geometry, tags = _maybe_replace(
                rng,
                (new_geometry, _maybe_replace(rng, _tags(rng))),
                rng.choice(states[-2:]),
                0.4,
            )
            states.append(
                (
                    _maybe_replace(rng, geometry, None, 0.2),
                    tags and dict(reversed(tags.items())),
                )
            )
            yield seq, osm_id, states[-2][0], *states[-1]

    mutations = [
        dict(
            seq=seq,
            osm_id=osm_id,
            geometry=new,
            tags=tags,
            committed_at=_random_timestamp(rng, 9),
            arrived_at=_random_timestamp(rng),
        )
        for seq, osm_id, _, new, tags in generate_changes(110)
    ]
    change_log = [
        dict(
            seq=seq,
            osm_id=osm_id,
            old_geometry=_maybe_replace(rng, old, new),
            new_geometry=new,
            new_tags=tags,
        )
        for seq, osm_id, old, new, tags in generate_changes(80)
    ]
    return {
        "road_ways": ways,
        "way_mutations": _shuffle_with_duplicates(rng, mutations),
        "way_change_log": rng.sample(change_log, len(change_log)),
    }


def _make_element_tables(rng):
    def random_coordinates():
        extreme = rng.choice(
            [
                (0, 850_600_001),
                (0, 850_600_000),
                (-1_800_000_001, 0),
                (1_800_000_000, 0),
            ]
        )
        typical = 4000 * rng.randint(-3, 3), 4000 * rng.randint(0, 5)
        return dict(
            zip(["lon_e7", "lat_e7"], _maybe_replace(rng, typical, extreme, 0.06))
        )

    def random_way_fields():
        refs = [
            _maybe_replace(rng, rng.randrange(62), None, 0.01)
            for _ in range(rng.randrange(6))
        ]
        return {
            "refs": refs + _maybe_replace(rng, [], refs[:1], 0.3),
            "tags": _tags(rng),
        }

    def random_edit_metadata():
        values = {
            "version": rng.randint(1, 3),
            "editor_id": rng.randrange(4),
            "edited_at": _random_timestamp(rng),
        }
        return {name: _maybe_replace(rng, value) for name, value in values.items()}

    changes = {}
    for _ in range(150):
        kind = rng.choice(["node", "way", "relation"])
        element_id = rng.randrange(70)
        version = rng.randrange(5)
        after_image = {
            name: _maybe_replace(rng, value, None, 0.05)
            for name, value in {**random_coordinates(), **random_way_fields()}.items()
        }
        changes[kind, element_id, version] = {
            "seq": rng.randrange(12),
            "action": rng.choice(
                ["create", "modify", "modify", "modify", "modify", "delete"]
            ),
            "kind": kind,
            "element_id": element_id,
            "version": version,
            "editor_id": rng.choice([1, 1, 1, 2, None]),
            "edited_at": _random_timestamp(rng, 1),
            "published_at": _random_timestamp(rng, 1),
            **after_image,
        }
    return {
        "map_nodes": _shuffle_with_duplicates(
            rng,
            [
                {"node_id": n, **random_coordinates(), **random_edit_metadata()}
                for n in range(60)
            ],
        ),
        "map_ways": _shuffle_with_duplicates(
            rng,
            [
                {"osm_id": n, **random_way_fields(), **random_edit_metadata()}
                for n in range(90)
            ],
        ),
        "element_changes": _shuffle_with_duplicates(rng, list(changes.values())),
    }


def _make_file_tables(rng, tables):
    nodes = tables["map_nodes"]
    ways = [
        {
            **way,
            "refs": [ref or 0 for ref in way["refs"]],
            "tags": {k: v or "" for k, v in way["tags"].items()},
        }
        for way in tables["map_ways"]
    ]
    conflicting_nodes = [
        {
            **node,
            "version": 2,
            "lon_e7": node["lon_e7"] + 4000.3,
            "tags": {"": "a", "b": ""},
        }
        for node in nodes[:9]
    ]
    files = {
        "a b.osm.pbf": [
            osm_files.encode_data_block(
                nodes[:30], dense=False, granularity=10, offset=-700
            ),
            osm_files.encode_data_block(ways=ways[:8], cut_off=3),
            osm_files.encode_data_block(nodes[30:], ways[8:60], compress=False),
        ],
        "../_odd%20name": [
            osm_files.encode_data_block(conflicting_nodes, granularity=1),
            osm_files.encode_data_block(ways=ways[50:]),
        ],
    }
    blocks = [
        {"file_name": name, "block_no": block_no, "payload": payload}
        for name, payloads in files.items()
        for block_no, payload in enumerate(
            [
                osm_files.encode_header_block(
                    int(START_TIME.timestamp()) + 9000 * len(name)
                ),
                *payloads,
            ]
        )
    ]

    # Randomize actions per file so that records for the same element version conflict.
    changes = tables["element_changes"]
    change_files = []
    for feed, seq in [("minute", n) for n in (7, 8, 11, 999, 1000, 1001, 2 * 10**9)] + [
        ("_a/b", 8),
        ("_a/b", 10),
        ("", -2),
    ]:
        records = [
            {**row, "action": _maybe_replace(rng, row["action"], "delete")}
            for row in rng.choices(changes, k=25)
        ]
        payload = osm_files.encode_change_file([] if seq == 11 else records)
        change_files.append(
            dict(
                feed=feed,
                seq=seq,
                published_at=_random_timestamp(rng),
                payload=payload[:-9] if seq == 999 else payload,
            )
        )
    return {
        "extract_blocks": blocks,
        "change_files": _shuffle_with_duplicates(rng, change_files),
    }


def _make_network_tables(rng):
    vertex_coords = {
        7 * (12 * i + j) - 300: (130.0 * i - 400, 130.0 * j - 4400)
        for i in range(12)
        for j in range(12)
    }
    ids = list(vertex_coords)
    pairs = [
        (a, a + step)
        for a in ids
        for step in (7, 84)
        if a + step in vertex_coords and rng.random() < 0.6
    ]
    pairs += (
        [(ids[40], other) for other in rng.sample(ids[:70], 12)]
        + rng.sample(pairs, 8)
        + [
            (ids[5], ids[5]),
            (5000, 5000),
        ]
    )
    pairs += [(6000 + n, 6001 + n) for n in range(25)] + [
        (7000 + n, 7000 + (n + 1) % 5) for n in range(5)
    ]
    vertex_coords.update({6000 + n: (5000.0 + 40 * n, 0.0) for n in range(26)})

    edges = []
    for edge_id, pair in zip(rng.sample(range(-50, 10**5), len(pairs)), pairs):
        source, target = rng.sample(pair, 2)
        a, b = vertex_coords.get(source, (0.0, 0.0)), vertex_coords.get(
            target, (9.0, 9.0)
        )
        interior_points = [
            (a[0] + 4 * rng.randint(-4, 4), a[1] + 4 * rng.randint(-4, 4))
            for _ in range(rng.randrange(5))
        ]
        tags = _tags(rng)
        edges.append(
            {
                "edge_id": edge_id,
                "osm_id": rng.randrange(40),
                "source_vertex_id": _maybe_replace(rng, source, None, 0.02),
                "target_vertex_id": _maybe_replace(rng, target, None, 0.02),
                "geometry": _maybe_replace(
                    rng, line(a, *interior_points, b), rng.choice(EDGE_CASE_LINES), 0.08
                ),
                "cost": _maybe_replace(
                    rng,
                    rng.choice([0.0, 0.1, 0.2, 100.0, 100.0, 250.0]),
                    rng.choice([None, -1.0, NAN, INF]),
                    0.04,
                ),
                "highway": tags.get("highway"),
                "name": rng.choice(TAG_VALUES["name"]),
                "oneway": _maybe_replace(
                    rng, rng.choice(TAG_VALUES["oneway"]), None, 0.5
                ),
            }
        )
    vertices = [
        {"vertex_id": vertex, "x": x, "y": y}
        for vertex, (x, y) in vertex_coords.items()
        if rng.random() < 0.95
    ]
    vertices += [
        {"vertex_id": 4000, "x": NAN, "y": 0.0},
        {"vertex_id": 4001, "x": 3000.0, "y": 3000.0},
    ]

    def make_request(request_id):
        source = _maybe_replace(
            rng, rng.choice([*vertex_coords, 5000, 4001]), ids[40], 0.3
        )
        outlier_coords = rng.choice(
            [(None, 0.0), (NAN, 0.0), (0.0, 0.0), (3600.0, 3800.0), (1e300, -1e300)]
        )
        nearby_coords = _maybe_replace(
            rng,
            (65.0 * rng.randrange(24) - 400, 65.0 * rng.randrange(24) - 4400),
            (-270.0, -4270.0),
            0.2,
        )
        return {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng),
            "profile": rng.choice(["car", "car", "bike", "foot", "Car", None]),
            "source_vertex_id": _maybe_replace(rng, source, None, 0.03),
            "target_vertex_id": _maybe_replace(
                rng, rng.choice(list(vertex_coords)), rng.choice([source, None])
            ),
            "travel_s": rng.choice([None, 0.0, INF, 50.0, 300.0]),
            **dict(
                zip(
                    ["device_x", "device_y"],
                    _maybe_replace(rng, nearby_coords, outlier_coords, 0.2),
                )
            ),
        }

    speeds = [
        ("car", "road", 30.0),
        ("car", "motorway", 130.0),
        ("car", "footway", None),
        ("car", "primary", 70.0),
    ]
    speeds += [
        ("bike", "road", 14.0),
        ("bike", "motorway", 0.0),
        ("bike", "trunk", NAN),
        ("foot", "footway", 5.0),
    ]
    return {
        "network_edges": edges,
        "network_vertices": vertices,
        "route_requests": _shuffle_with_duplicates(
            rng, [make_request(request_id) for request_id in range(140)]
        ),
        "speed_profiles": [
            dict(zip(["profile", "highway", "speed_kmh"], row)) for row in speeds
        ],
    }
