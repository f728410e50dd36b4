"""Tests for junction detection and way splitting, using geometries small enough to verify by hand."""

import random
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadloom import schemas
from roadloom.operators import edges, junctions
from roadloom.operators.lines import clean_lines, collect_points
from roadloom.operators.proximity import junctions_in_bbox
from roadloom.plans.build import build_graph
from roadloom.sources.tables import load
from roadloom.workspace import materialize
from tests.support import roads
from tests.support.tables import ROAD_TAGS, line, collect_rows, make_ways_df

STREET = [(0, 0), (2, 0), (4, 0)]
CROSSING = [(2, -2), (2, 0), (2, 2)]
SIDE_ROAD = [(2, 0), (2, 2)]
SELF_CROSSING = [(0, 0), (2, 0), (4, 0), (4, 2), (2, 2), (2, 0), (2, -2)]

# Each case: way geometries, expected junction count, and expected edge lengths per way.
TOPOLOGY_CASES = {
    "two points": ([[(0, 0), (3, 4)]], 2, [[5]]),
    "end to end": ([[(0, 0), (1, 0), (2, 0)], [(2, 0), (4, 0)]], 3, [[2], [2]]),
    "crossroads": ([STREET, CROSSING], 5, [[2, 2], [2, 2]]),
    "side road": ([STREET, SIDE_ROAD], 4, [[2, 2], [2]]),
    "bridge": ([STREET, [(2, -2), (2, 2)]], 4, [[4], [4]]),
    "end between points": ([[(0, 0), (4, 0)], SIDE_ROAD], 4, [[2, 2], [2]]),
    "ring": ([[(0, 0), (3, 0), (3, 4), (0, 0)]], 1, [[12]]),
    "loop on a stem": ([[(0, 0), (2, 0), (5, 0), (5, 4), (2, 0)]], 2, [[2, 12]]),
    "self-crossing": ([SELF_CROSSING], 2, [[12]]),
    "shared stretch": (
        [[(0, 0), (1, 0), (2, 0), (3, 0)], [(1, 1), (1, 0), (2, 0), (2, 1)]],
        6,
        [[1, 1, 1]] * 2,
    ),
    "in the box, off the line": (
        [[(0, 0), (4, 0), (4, 4)], [(1, 2), (2, 2)]],
        4,
        [[8], [1]],
    ),
    "junction passed twice": ([SELF_CROSSING, [(2, 0), (5, -4)]], 4, [[2, 8, 2], [5]]),
    "there and back": ([[(0, 0), (4, 0), (1, 0)]], 2, [[1, 6]]),
}
# Each case: way 2's initial geometry, its new geometries in the change log, and the expected
# (junction, edge) counts after a repair and after an append.
EDIT_CASES = {
    "new side road": (None, [SIDE_ROAD], (4, 3), (4, 2)),
    "new crossing": (None, [CROSSING], (5, 4), (5, 3)),
    "delete": (CROSSING, [None], (2, 1), (5, 2)),
    "move": (CROSSING, [[(4, 0), (4, 3)]], (3, 2), (6, 3)),
    "short-lived way": (None, [CROSSING, None], (2, 1), (2, 1)),
    "delete and insert": (CROSSING, [None, CROSSING], (5, 4), (5, 4)),
}


def offset_for_case(case, points):
    """Offset a geometry by its case index so that all cases can run in one job without overlapping."""
    return points and line(*[(x + 100 * case, y) for x, y in points])


def build_test_graph(ways):
    junctions_df = materialize(junctions.build_junctions(ways))
    edges_df = materialize(edges.build_network(ways, junctions_df))
    return SimpleNamespace(junctions=junctions_df, edges=edges_df)


@pytest.fixture(scope="module")
def drawn(spark):
    ways = [
        (10 * case + way_index, offset_for_case(case, points), ROAD_TAGS)
        for case, (geometries, _, _) in enumerate(TOPOLOGY_CASES.values())
        for way_index, points in enumerate(geometries)
    ]
    graph = build_test_graph(spark.createDataFrame(ways, schemas.WAYS))
    return collect_rows(graph.junctions), collect_rows(graph.edges.orderBy("seg_no"))


@pytest.mark.parametrize("case, name", list(enumerate(TOPOLOGY_CASES)))
def test_junction_count_and_edge_lengths(drawn, case, name):
    _, n_junctions, lengths = TOPOLOGY_CASES[name]
    assert sum(row["x"] // 100 == case for row in drawn[0]) == n_junctions
    for way_index, expected in enumerate(lengths):
        assert [
            row["cost"] for row in drawn[1] if row["osm_id"] == 10 * case + way_index
        ] == expected


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(-3, 3), st.integers(-3, 3)), max_size=7),
        min_size=12,
        max_size=20,
    )
)
def test_way_splitting_matches_reference(spark, geometries):
    ways = make_ways_df(
        spark, *[[(128 * x, 128 * y) for x, y in points] for points in geometries]
    )
    roads_by_id = roads.road_map(collect_rows(ways))
    actual = {}
    for row in collect_rows(
        build_test_graph(clean_lines(ways)).edges.orderBy("seg_no")
    ):
        actual.setdefault(row["osm_id"], []).append(
            [(p["x"], p["y"]) for p in row["geometry"]]
        )
    assert actual == roads.split_ways(roads_by_id, roads.junctions(roads_by_id))


def test_point_on_segment_check_is_exact_for_diagonal_segments(spark):
    rng = random.Random(5)
    geometries = [[(860.4, 853.0), (50.9, 76.4)], [(455.65, 464.7), (455.65, 465)]]
    for _ in range(300):
        (ax, ay), (bx, by) = endpoints = [
            (rng.randrange(-9999, 9999) / 10, rng.randrange(9999) / 10) for _ in "ab"
        ]
        fraction = rng.choice([0.5, 0.25])
        x = ax + fraction * (bx - ax)
        y = ay + fraction * (by - ay)
        geometries += [endpoints, [(x, y), (x, y + 0.01)]]
    ways = make_ways_df(spark, *geometries)
    expected = [
        (row["osm_id"], row["seg_no"])
        for row in roads.expected_edge_rows(roads.road_map(collect_rows(ways)))
    ]
    assert (
        sorted(build_test_graph(ways).edges["osm_id", "seg_no"].collect()) == expected
    )
    assert len(geometries) + 10 < len(expected) < len(geometries) + 290


def test_splits_lines_with_extreme_coordinates(spark):
    ways = make_ways_df(
        spark,
        [(-(2.0**200), 0), (2.0**200, 0)],
        [(5, 0), (5, 1)],
        [(2.0**100, 0), (2.0**100, 2.0**90)],
    )
    assert sorted(
        row["osm_id"] for row in collect_rows(build_test_graph(ways).edges)
    ) == [1, 1, 1, 2, 3]


def test_junctions_are_union_of_endpoints_and_shared_vertices(spark, awkward):
    lines = clean_lines(load(spark, awkward.folder, "road_ways"))
    expected = junctions.distinct_endpoints(lines).union(
        junctions.shared_vertices(lines)
    )
    assert set(expected.collect()) == set(junctions.junction_points(lines).collect())


def test_ids_do_not_depend_on_partitioning(spark, given):
    lines = clean_lines(load(spark, given.folder, "road_ways"))
    id_cols = ["edge_id", "osm_id", "seg_no", "source_vertex_id", "target_vertex_id"]
    assert set(build_test_graph(lines).edges[id_cols].collect()) == set(
        build_test_graph(lines.repartition(5)).edges[id_cols].collect()
    )


def test_register_junctions_preserves_existing_ids_and_deduplicates_new_points(spark):
    existing_junctions = spark.createDataFrame([(7, 0.0, 0.0)], schemas.VERTICES)
    points = spark.createDataFrame(
        [(-0.0, 0.0), (1.0, 0.0), (1.0, 0.0)], "x double, y double"
    )
    old, new = sorted(
        junctions.register_junctions(existing_junctions, points, start=8).collect()
    )
    assert old == (7, 0, 0) and new.vertex_id >= 8 and (new.x, new.y) == (1, 0)


def test_junctions_in_bbox_includes_points_not_on_line(spark):
    ways = make_ways_df(spark, *TOPOLOGY_CASES["in the box, off the line"][0])
    actual = dict(
        collect_points(
            junctions_in_bbox(ways, junctions.junction_points(ways)), ["osm_id"]
        ).collect()
    )
    assert actual == {1: [(0, 0), (1, 2), (2, 2), (4, 4)], 2: [(1, 2), (2, 2)]}


def test_filters_edges_by_bbox_and_way_id(spark):
    lines = make_ways_df(spark, STREET, CROSSING, [(9, 9), (9, 10)])
    way_ids = spark.createDataFrame([(2,), (3,), (99,)], "osm_id bigint")

    def collect_ids(df):
        return sorted(row.osm_id for row in df.collect())

    assert collect_ids(edges.select_edges(lines, window=(2, 0, 3, 1))) == [1, 2]
    assert collect_ids(
        edges.select_edges(lines, window=(2, 0, 3, 1), way_ids=way_ids)
    ) == [2]
    assert collect_ids(edges.delete_edges(lines, way_ids)) == [1]
    assert collect_ids(
        edges.append_edges(
            edges.delete_edges(lines, way_ids), lines.filter("osm_id = 3")
        )
    ) == [1, 3]
