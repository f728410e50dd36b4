"""Travel time prediction from a trip's endpoints, profile and time of day.

Durations grow roughly as a power of distance and their errors are relative, so the model is linear
in log space, with a separate curve per profile. Some recorded durations are extreme outliers, so the
model is fitted twice, with the second fit downweighting trips that have large residuals in the first.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, log, when

from roadloom.functions.geometry import is_finite
from roadloom.learning.training import publish_model, with_fold
from roadloom.workspace import materialize

# A profile's curve is the sum of a shared curve and one curve per hash of its name. Feature hashing supports
# any number of profiles, and two that collide in one hash still differ in the others.
PROFILE_HASHES = 3
HASH_BUCKETS = 64
# L2 regularization strength, in trips. Shrinks coefficients towards 0, and so rare profiles towards the shared curve.
PRIOR_TRIPS = 0.5


def build_trip_features(requests: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return deduplicated requests between known vertices, with ``reach`` (log distance), UTC ``hour`` and label."""
    trips = requests.dropDuplicates(["request_id"])
    for endpoint in ("source", "target"):
        trips = trips.join(
            vertices.selectExpr(
                f"vertex_id AS {endpoint}_vertex_id", f"struct(x, y) AS {endpoint}"
            ),
            f"{endpoint}_vertex_id",
        )
    return trips.select(
        "request_id",
        "profile",
        expr(
            "least(log1p(hypot(source.x - target.x, source.y - target.y) / 100), 20D) AS reach"
        ),
        expr("pmod(unix_seconds(requested_at), 86400) / 3600 AS hour"),
        when((col("travel_s") > 0) & is_finite("travel_s"), col("travel_s")).alias(
            "label_s"
        ),
    )


def predict_travel_times(
    requests: DataFrame, vertices: DataFrame, output: str | None = None
) -> DataFrame:
    """Predict trip durations in seconds, and publish the model with its median relative error on held-out trips."""
    examples = materialize(
        with_fold(build_trip_features(requests, vertices), "request_id", "label_s")
    )
    train = examples.filter("fold = 'train'").withColumn("target", log("label_s"))
    summary_exprs = [
        "percentile_approx(label_s, 0.5)",
        "count(*)",
        "min(target)",
        "max(target)",
    ]
    median, *train_stats = train.selectExpr(*summary_exprs).collect()[0]
    model = None if median is None else _fit(train, *train_stats)
    examples = (
        model.transform(examples)
        if model
        else examples.withColumn("predicted_s", lit(None).cast("double"))
    )
    predictions = examples.select("request_id", "fold", "label_s", "predicted_s")
    error_sql = "percentile_approx(abs({guess} - label_s) / label_s, 0.5)"
    return publish_model(
        output, model, predictions, error_sql, "predicted_s", f"{median or 0}D"
    )


def _fit(
    train: DataFrame, n_trips: int, min_target: float, max_target: float
) -> PipelineModel:
    """Fit a model that adds ``predicted_s``, clamped to the range of the training durations."""
    polynomial_terms = {"constant": "1D", "linear": "reach", "square": "reach * reach"}
    fourier_terms = {
        f"{func}_{n}": f"{func}({n} * hour * pi() / 12)"
        for n in (1, 2, 3)
        for func in ("sin", "cos")
    }
    profile_buckets = {
        f"slot_{n}": f"pmod(xxhash64({n}, profile), {HASH_BUCKETS})"
        for n in range(PROFILE_HASHES)
    }
    terms_sql = ", ".join(
        f"{sql} AS {name}"
        for name, sql in (polynomial_terms | fourier_terms | profile_buckets).items()
    )
    encoder = OneHotEncoder(
        inputCols=list(profile_buckets),
        outputCols=[f"in_{name}" for name in profile_buckets],
        dropLast=False,
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {terms_sql} FROM __THIS__"),
        encoder.fit(
            train.sparkSession.range(HASH_BUCKETS).selectExpr(
                *[f"id AS {name}" for name in profile_buckets]
            )
        ),
        VectorAssembler(
            inputCols=["constant", *encoder.getOutputCols()], outputCol="owner"
        ),
        VectorAssembler(inputCols=list(polynomial_terms), outputCol="curve"),
        Interaction(inputCols=["owner", "curve"], outputCol="curves"),
        VectorAssembler(inputCols=["curves", *fourier_terms], outputCol="features"),
    ]
    regression = LinearRegression(
        labelCol="target",
        weightCol="weight",
        regParam=PRIOR_TRIPS / n_trips,
        standardization=False,
        solver="normal",
    )
    examples = (
        PipelineModel(feature_stages).transform(train).withColumn("weight", lit(1.0))
    )
    robust_weight = expr("1 / (1 + pow((target - prediction) / 0.5, 4))")
    reweighted = (
        regression.fit(examples)
        .transform(examples)
        .withColumn("weight", robust_weight)
        .drop("prediction")
    )
    prediction_sql = f"SELECT *, exp(least(greatest(prediction, {min_target!r}D), {max_target!r}D)) AS predicted_s FROM __THIS__"
    return PipelineModel(
        [
            *feature_stages,
            regression.fit(reweighted),
            SQLTransformer(statement=prediction_sql),
        ]
    )
