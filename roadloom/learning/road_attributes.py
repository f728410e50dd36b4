"""Imputation of a road's class or speed limit from its other tags, geometry and connectivity."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    expr,
    lit,
    mode,
    size,
    sort_array,
    try_divide,
    when,
)

from roadloom.functions.geometry import (
    checked_length,
    distance,
    first_point,
    last_point,
)
from roadloom.functions.tags import maxspeed_kmh, tag
from roadloom.learning.training import publish_model, with_fold
from roadloom.operators.junctions import POINT_COLUMNS
from roadloom.operators.lines import clean_lines, explode_points
from roadloom.operators.skew import join_aggregate
from roadloom.workspace import materialize

ROAD_CLASSES = (
    "motorway motorway_link trunk primary secondary tertiary unclassified residential "
    "living_street service track path footway pedestrian cycleway steps"
).split()

# A way gets a token such as "length>40" for each threshold that it exceeds.
SHAPE_THRESHOLDS = {
    "length": (20, 40, 60, 100, 200, 400, 1000, 3000),
    "straightness": (0.5, 0.9, 0.99),
    "n_points": (2, 3, 5, 10),
    "linked_ends": (0, 1),
    "linked_between": (0, 2, 5),
}
# Minimum frequency for a token to be a feature: across all training ways, or within any one label, however rare.
MIN_WORD_SHARE = 0.001
MIN_LABEL_SHARE = 0.02


def way_features(ways: DataFrame, target_key: str) -> DataFrame:
    """Return each way with ``words``, the feature tokens for its tags, geometry and connectivity.

    ``target_key`` and its variants, such as ``maxspeed:forward``, are excluded to prevent label leakage.
    """
    points = explode_points(clean_lines(ways), "osm_id")
    shared_points = (
        points.groupBy(*POINT_COLUMNS)
        .agg(expr("min(osm_id) != max(osm_id) AS shared"))
        .filter("shared")
    )
    connection_counts = (
        join_aggregate(points, shared_points, POINT_COLUMNS, "left_semi")
        .groupBy("osm_id")
        .agg(
            expr("count_if(is_end) AS linked_ends"),
            expr("count_if(NOT is_end) AS linked_between"),
        )
    )
    feature_tags_sql = f"map_filter(coalesce(tags, map()), (key, value) -> split_part(key, ':', 1) != '{target_key}')"
    # Only the last word of a road name, such as "Lane", is informative.
    tag_token_sql = (
        "concat_ws('=', key, if(key = 'name', substring_index(value, ' ', -1), value))"
    )
    threshold_exprs = [
        f"if({name} > {threshold}, '{name}>{threshold}', NULL)"
        for name in SHAPE_THRESHOLDS
        for threshold in SHAPE_THRESHOLDS[name]
    ]
    words_sql = f"""concat(
        map_keys(visible),
        map_values(transform_values(visible, (key, value) -> {tag_token_sql})),
        array_compact(array('way', {", ".join(threshold_exprs)}))
    ) AS words"""
    endpoint_distance = distance(first_point("geometry"), last_point("geometry"))
    return (
        ways.withColumns(
            {"length": checked_length("geometry"), "n_points": size("geometry")}
        )
        .withColumns(
            {
                "straightness": try_divide(endpoint_distance, "length"),
                "visible": expr(feature_tags_sql),
            }
        )
        .join(connection_counts, "osm_id", "left")
        .selectExpr("osm_id", "tags", words_sql)
    )


def _build_examples(ways: DataFrame, target_key: str, label: Column) -> DataFrame:
    labelled = way_features(ways, target_key).withColumn("label", label).drop("tags")
    return materialize(with_fold(labelled, "osm_id", "label"))


def _select_feature_words(train: DataFrame, n_ways: int) -> list[str]:
    """Return the feature vocabulary. Its size is bounded by the label count and tokens per way, not by map size."""
    label_counts = train.groupBy("label").agg(count("*").alias("size"))
    word_counts = (
        train.selectExpr("label", "explode(words) AS word")
        .groupBy("label", "word")
        .count()
        .join(label_counts, "label")
    )
    is_frequent = expr(
        f"sum(count) >= {MIN_WORD_SHARE * n_ways} OR max(count / size) >= {MIN_LABEL_SHARE} AS telling"
    )
    return sorted(
        row.word
        for row in word_counts.groupBy("word")
        .agg(is_frequent)
        .filter("telling")
        .collect()
    )


def _fit_forest(train: DataFrame, classes: list, prediction_sql: str) -> PipelineModel:
    """Fit a random forest for ``label``, one of ``classes``. The last stage adds ``prediction_sql`` as a column.

    Binary features need no sampled split points and bootstrapping is disabled, so the model does not
    depend on how the rows are partitioned.
    """
    n_ways = train.count()
    vocabulary = _select_feature_words(train, n_ways)
    if n_ways == 1:
        # A tree needs at least as many rows as a feature has categories.
        train = train.union(train)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "words", "features", binary=True
    )
    binary_metadata = {
        "attrs": {"binary": [{"idx": index} for index in range(len(vocabulary))]},
        "num_attrs": len(vocabulary),
    }
    # A forest with exactly two classes retains a session reference, so it cannot be serialized to the executors.
    examples = (
        vectorizer.transform(train)
        .withColumn("target", array_position(lit(classes), col("label")) - 1.0)
        .withMetadata("features", {"ml_attr": binary_metadata})
        .withMetadata(
            "target", {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 3)}}
        )
    )
    forest = RandomForestClassifier(
        labelCol="target", bootstrap=False, featureSubsetStrategy="0.6", seed=1
    )
    forest_model = (
        forest.setNumTrees(10).setMaxDepth(9).setMinInstancesPerNode(3).fit(examples)
    )
    return PipelineModel(
        [
            vectorizer,
            forest_model,
            SQLTransformer(statement=f"SELECT *, {prediction_sql} FROM __THIS__"),
        ]
    )


def predict_road_classes(ways: DataFrame, output: str | None = None) -> DataFrame:
    """Predict a class for every way, and publish the model with its error rate on held-out ways."""
    highway = tag("tags", "highway")
    examples = _build_examples(
        ways, "highway", when(highway.isin(ROAD_CLASSES), highway)
    )
    train = examples.filter("fold = 'train'")
    majority_class = train.agg(mode("label", deterministic=True)).collect()[0][0]
    prediction_sql = f"array{tuple(ROAD_CLASSES)}[int(prediction)] AS predicted"
    model = (
        None
        if majority_class is None
        else _fit_forest(train, ROAD_CLASSES, prediction_sql)
    )
    examples = (
        model.transform(examples)
        if model
        else examples.withColumn("predicted", lit(None).cast("string"))
    )
    predictions = examples.select("osm_id", "fold", "label", "predicted")
    return publish_model(
        output,
        model,
        predictions,
        "avg(double({guess} != label))",
        "predicted",
        f"'{majority_class}'",
    )


def predict_speed_limits(ways: DataFrame, output: str | None = None) -> DataFrame:
    """Predict a speed limit for every way, and publish the model with its mean absolute error on held-out ways.

    Limits cluster on a few values, and a parseable tag can state no more than 1,998. The forest predicts a
    probability for each observed limit, and the median of that distribution minimizes the expected absolute error.
    """
    examples = _build_examples(ways, "maxspeed", maxspeed_kmh("tags"))
    train = examples.filter("fold = 'train'")
    median, limits = train.agg(
        F.median("label"), sort_array(collect_set("label"))
    ).collect()[0]
    median_index_sql = """aggregate(
        from_json(string(probability), 'array<double>'), struct(0D AS total, 0 AS n),
        (at, chance) -> struct(at.total + chance AS total, at.n + int(at.total + chance < 0.5) AS n)
    ).n"""
    prediction_sql = f"array({', '.join(f'{limit!r}D' for limit in limits)})[{median_index_sql}] AS predicted_kmh"
    model = _fit_forest(train, limits, prediction_sql) if limits else None
    examples = (
        model.transform(examples)
        if model
        else examples.withColumn("predicted_kmh", lit(None).cast("double"))
    )
    predictions = examples.selectExpr(
        "osm_id", "fold", "label AS label_kmh", "predicted_kmh"
    )
    return publish_model(
        output,
        model,
        predictions,
        "avg(abs({guess} - label_kmh))",
        "predicted_kmh",
        f"{median or 0}D",
    )
