"""Unit tests for column expressions, evaluated on single-row inputs."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadloom import schemas
from roadloom.functions import costs, geometry, tags
from tests.support.tables import line

LINE, TAGS = "geometry", "tags"


@pytest.fixture
def evaluate(spark):
    def run(expression, points=None, tag_values=None):
        way = spark.createDataFrame(
            [(1, None if points is None else line(*points), tag_values)], schemas.WAYS
        )
        rows = way.select(expression).collect()
        return rows[0][0] if len(way.select(expression).columns) == 1 else rows

    return run


def test_interior_points_exclude_endpoints_by_value(evaluate):
    stem_and_loop = [(0, 0), (2, 0), (5, 4), (5, 0), (5, 4), (2, 0)]
    assert evaluate(geometry.interior_points(LINE), stem_and_loop) == [(5, 0), (5, 4)]
    assert evaluate(geometry.interior_points(LINE), [(0, 0), (1, 1)]) is None


def test_way_endpoints_are_duplicated_for_ring_and_empty_for_null(evaluate):
    assert evaluate(geometry.way_endpoints(LINE), [(1, 1), (2, 0), (1, 1)]) == [
        (1, 1),
        (1, 1),
    ]
    assert evaluate(geometry.way_endpoints(LINE)) == []


def test_dump_parts_preserves_order(evaluate):
    assert evaluate(geometry.dump_parts(LINE), [(3, 4), (1, 2)]) == [
        (0, (3, 4)),
        (1, (1, 2)),
    ]


def test_common_points(evaluate):
    halves = F.slice(LINE, 1, 3), F.slice(LINE, 4, 3)
    points = [(5, 5), (1, 1), (2, 2), (1, 1), (7, 7), (5, 5)]
    assert evaluate(geometry.common_points(*halves), points) == [(1, 1), (5, 5)]


@pytest.mark.parametrize("corner, overlaps", [((2, 2), True), ((2, 2.5), False)])
def test_bbox_overlaps_includes_boundary(evaluate, corner, overlaps):
    bboxes = [geometry.bbox(F.slice(LINE, start, 2)) for start in (1, 3)]
    assert (
        evaluate(geometry.bbox_overlaps(*bboxes), [(0, 2), (2, 0), corner, (5, 5)])
        is overlaps
    )


@pytest.mark.parametrize(
    "points, tag_values, cost",
    [([(0, 0), (3, 4)], {}, 5), ([(0, 0), (3, 4)], None, None), (None, {}, None)],
)
def test_length_cost_propagates_nulls(evaluate, points, tag_values, cost):
    assert evaluate(costs.length_cost(col(LINE), col(TAGS)), points, tag_values) == cost


@pytest.mark.parametrize(
    "highway, default, cost",
    [("motorway", 26, 2), ("track", 26, 10), ("track", None, None)],
)
def test_speed_cost(evaluate, highway, default, cost):
    cost_expr = costs.speed_cost(col(LINE), col(TAGS), {"motorway": 130}, default)
    assert evaluate(cost_expr, [(0, 0), (260, 0)], {"highway": highway}) == cost


def test_exclude_tags_drops_metadata_keys_and_keeps_similar_keys(evaluate):
    excluded_keys = ["created_by", "source", "source:date", "sourced", "tiger:cfcc"]
    retained_keys = ["tiger", "Source", "name:source", "created_by:note"]
    assert set(
        evaluate(
            tags.exclude_tags(TAGS),
            tag_values=dict.fromkeys(excluded_keys + retained_keys, "x"),
        )
    ) == set(retained_keys)


@pytest.mark.parametrize(
    "text, kmh",
    [("50", 50), ("10 mph", 16.09344), ("0", None), ("50\n", None), ("10mph", None)],
)
def test_maxspeed(evaluate, text, kmh):
    assert evaluate(
        tags.maxspeed_kmh(TAGS), tag_values={"maxspeed": text}
    ) == pytest.approx(kmh)
