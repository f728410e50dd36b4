"""Results are not truncated for high-cardinality tags or profiles, high-degree vertices, or extreme values."""

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest

from roadloom import schemas
from roadloom.graph.arrays import LocalGraph
from roadloom.graph.partition import _cluster_region
from roadloom.learning.road_attributes import predict_road_classes
from roadloom.operators.costing import with_profile_speeds
from roadloom.queries.updates import daily_network_length
from tests.support.tables import ROAD_TAGS, line, collect_rows, write_tables


def test_learns_predictive_tag_among_many_more_frequent_tags(spark):
    common_tags = {f"key_{n}": "yes" for n in range(120)}
    class_tags = [
        {"highway": "track", "surface": "mud"},
        {"highway": "primary", "surface": "asphalt"},
    ]
    ways = spark.createDataFrame(
        [(n, line((n, 0), (n, 9)), common_tags | class_tags[n % 2]) for n in range(80)],
        schemas.WAYS,
    )
    rows = collect_rows(predict_road_classes(ways))
    assert len(rows) == 80 and all(row["predicted"] == row["label"] for row in rows)


def test_learns_minority_class_from_rare_tag(spark):
    tags = "if(id < 25, map('highway', 'steps', 'step_count', string(id)), map('highway', 'residential')) AS tags"
    geometry = "array(struct(double(id) AS x, 0D AS y), struct(double(id) AS x, 9D AS y)) AS geometry"
    predictions = predict_road_classes(
        spark.range(30_000).selectExpr("id AS osm_id", geometry, tags)
    )
    assert dict(
        predictions.filter("predicted = label").groupBy("label").count().collect()
    ) == {
        "steps": 25,
        "residential": 29_975,
    }


def test_with_profile_speeds_handles_many_profiles(spark):
    edges = spark.createDataFrame([(1, "track")], "edge_id bigint, highway string")
    speeds = spark.range(1, 1501).selectExpr(
        "string(id) AS profile", "'road' AS highway", "double(id) AS speed_kmh"
    )
    speed_by_profile = dict(
        with_profile_speeds(edges, speeds).select("profile", "speed_kmh").collect()
    )
    assert speed_by_profile == {str(n): n for n in range(1, 1501)}


def test_clustering_runs_until_convergence():
    """A star graph needs many iterations because its centre merges with only one leaf per pass."""
    n_leaves = 200
    ones = np.ones(n_leaves, np.int64)
    vertices = np.arange(n_leaves + 1)
    edge_table = pa.table(
        {"weight": ones.astype(float), "tail_size": ones, "head_size": ones}
    )
    star = LocalGraph(
        0, edge_table, vertices, 0 * ones, vertices[1:], np.ones(n_leaves + 1, bool)
    )
    assert (
        _cluster_region(star, max_size=1000)["merged"].to_pylist() == [True] * n_leaves
    )


def test_daily_network_length_stays_accurate_after_extremely_long_way_is_shortened(
    spark, tmp_path
):
    def make_mutation(day, length):
        timestamps = dict.fromkeys(
            ["committed_at", "arrived_at"], datetime(2025, 3, day, tzinfo=UTC)
        )
        return dict(
            seq=day,
            osm_id=2,
            geometry=line((0, 0), (length, 0)),
            tags=ROAD_TAGS,
            **timestamps,
        )

    ways = [dict(osm_id=1, geometry=line((0, 0), (0, 5)), tags=ROAD_TAGS)]
    dataset = write_tables(
        tmp_path,
        {
            "road_ways": ways,
            "way_mutations": [make_mutation(1, 1e30), make_mutation(2, 7)],
        },
    )
    daily_totals = (
        daily_network_length(spark, dataset.folder).orderBy("report_date").collect()
    )
    assert [(row.n_ways, row.total_length) for row in daily_totals] == [
        (2, pytest.approx(1e30)),
        (2, 12),
    ]
