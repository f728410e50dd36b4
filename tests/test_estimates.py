"""Approximate results and model predictions stay within their error bounds."""

import math
from collections import Counter
from statistics import mean, median

import pytest

from roadloom import schemas
from roadloom.learning import road_attributes, travel_time
from roadloom.learning.training import load_model
from roadloom.queries import predictions, updates
from roadloom.sources.store import Store
from roadloom.sources.tables import load
from tests.support.tables import line, collect_rows, make_ways_df, write_tables


def point_segment_distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    fraction = (
        0
        if a == b
        else min(
            max(((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy), 0), 1
        )
    )
    return math.dist(p, (a[0] + fraction * dx, a[1] + fraction * dy))


def douglas_peucker_size(points):
    distances = [point_segment_distance(p, points[0], points[-1]) for p in points]
    idx = distances.index(max(distances))
    return (
        2
        if distances[idx] <= 5
        else douglas_peucker_size(points[: idx + 1])
        + douglas_peucker_size(points[idx:])
        - 1
    )


def split_train_test(rows):
    return [[row for row in rows if row["fold"] == fold] for fold in ("train", "test")]


def test_speed_limit_model_beats_median_baseline(spark, larger, tmp_path):
    train, test = split_train_test(
        collect_rows(predictions.predict_maxspeed(spark, larger.folder, str(tmp_path)))
    )
    median_kmh = median(row["label_kmh"] for row in train)
    error = mean(abs(row["predicted_kmh"] - row["label_kmh"]) for row in test)
    baseline_error = mean(abs(median_kmh - row["label_kmh"]) for row in test)
    assert len(test) >= 100 and error <= 0.8 * baseline_error
    score = Store(spark, str(tmp_path)).notes["score"]
    assert score == pytest.approx(
        {"test_rows": len(test), "model_error": error, "baseline_error": baseline_error}
    )


def test_road_class_model_beats_majority_baseline_and_matches_after_reload(
    spark, larger, tmp_path
):
    rows = collect_rows(
        predictions.predict_road_class(spark, larger.folder, str(tmp_path))
    )
    train, test = split_train_test(rows)
    majority = Counter(row["label"] for row in train).most_common(1)[0][0]
    assert len(test) >= 200
    assert sum(row["predicted"] != row["label"] for row in test) <= 0.75 * sum(
        majority != row["label"] for row in test
    )

    model, _ = load_model(Store(spark, str(tmp_path)))
    rescored = model.transform(
        road_attributes.way_features(load(spark, larger.folder, "road_ways"), "highway")
    )
    assert dict(rescored["osm_id", "predicted"].collect()) == {
        row["osm_id"]: row["predicted"] for row in rows
    }


def test_travel_time_model_beats_median_baseline(spark, larger, tmp_path):
    train, test = split_train_test(
        collect_rows(
            predictions.predict_travel_time(spark, larger.folder, str(tmp_path))
        )
    )
    median_s = median(row["label_s"] for row in train)
    error = median(abs(row["predicted_s"] / row["label_s"] - 1) for row in test)
    assert len(test) >= 50 and error <= 0.5 * median(
        abs(median_s / row["label_s"] - 1) for row in test
    )

    model, _ = load_model(Store(spark, str(tmp_path)))
    trips = travel_time.build_trip_features(
        *(
            load(spark, larger.folder, name)
            for name in ("route_requests", "network_vertices")
        )
    )
    rescored = dict(model.transform(trips)["request_id", "predicted_s"].collect())
    assert all(
        rescored[row["request_id"]] == pytest.approx(row["predicted_s"])
        for row in train + test
    )


def test_travel_times_are_predicted_per_profile(spark):
    vertices = spark.range(50).selectExpr(
        "id AS vertex_id", "500D * id AS x", "0D AS y"
    )
    requests = spark.range(4100).selectExpr(
        "id AS request_id",
        "timestamp_seconds(id * 977) AS requested_at",
        "string(id % 41) AS profile",
        "0L AS source_vertex_id",
        "1 + id % 49 AS target_vertex_id",
        "500D * target_vertex_id / (1 + id % 41) AS travel_s",
    )
    _, test = split_train_test(
        collect_rows(travel_time.predict_travel_times(requests, vertices))
    )
    assert max(abs(row["predicted_s"] / row["label_s"] - 1) for row in test) < 0.25


@pytest.mark.parametrize(
    "limits",
    [["170", "180", "200"] * 300, ["30 mph"] * 1000 + ["40 mph"] * 100],
    ids=["fast", "not round"],
)
def test_speed_limit_model_learns_arbitrary_limits_and_matches_after_reload(
    spark, tmp_path, limits
):
    rows = [
        (n, line((n, 0), (n, 9)), {"highway": f"class {limit}", "maxspeed": limit})
        for n, limit in enumerate(limits)
    ]
    ways = spark.createDataFrame(rows, schemas.WAYS)
    scored = collect_rows(road_attributes.predict_speed_limits(ways, str(tmp_path)))
    assert all(row["predicted_kmh"] == row["label_kmh"] for row in scored)
    model, _ = load_model(Store(spark, str(tmp_path)))
    rescored = model.transform(road_attributes.way_features(ways, "maxspeed"))
    assert dict(rescored["osm_id", "predicted_kmh"].collect()) == {
        row["osm_id"]: row["predicted_kmh"] for row in scored
    }


def test_road_class_model_trains_on_single_labelled_row(spark):
    ways = make_ways_df(spark, [(0, 0), (9, 9)])
    assert road_attributes.predict_road_classes(ways).collect() == [
        (1, "train", "residential", "residential")
    ]


def test_injected_vandalism_has_highest_anomaly_score(spark, larger, tmp_path):
    ways = larger.rows("road_ways")
    log = larger.rows("way_change_log")
    changed_ids = {row["osm_id"] for row in log}
    target_way = next(
        way
        for way in ways
        if way["osm_id"] not in changed_ids
        and (way["tags"] or {}).get("highway") == "primary"
    )
    # Inject two synthetic edits: a no-op, and one that moves a primary road far away and strips its tags.
    moved_geometry = target_way["geometry"][:1] + line((0, 0))
    common_fields = dict(
        osm_id=target_way["osm_id"], old_geometry=target_way["geometry"]
    )
    log.append(
        dict(
            seq=-2,
            new_geometry=target_way["geometry"],
            new_tags=target_way["tags"],
            **common_fields,
        )
    )
    log.append(
        dict(
            seq=-1,
            new_geometry=moved_geometry,
            new_tags={"highway": "steps"},
            **common_fields,
        )
    )
    dataset = write_tables(tmp_path, {"road_ways": ways, "way_change_log": log})

    scored = {
        row["seq"]: row
        for row in collect_rows(updates.suspicious_edits(spark, dataset.folder))
    }
    assert (
        len(scored) == len(log)
        and max(scored, key=lambda seq: scored[seq]["score"]) == -1
    )
    assert {"moved", "length_changed", "class_changed"} <= set(scored[-1]["reasons"])
    assert (scored[-2]["score"], scored[-2]["reasons"]) == (0, [])
