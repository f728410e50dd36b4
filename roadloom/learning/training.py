"""Shared model utilities: train/test splitting, held-out evaluation and model persistence."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadloom.sources.store import Store
from roadloom.workspace import run_concurrently

# Every labelled row whose id is a multiple of this is held out for testing.
TEST_SPLIT_MODULUS = 5

log = logging.getLogger(__name__)


def with_fold(df: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Add a ``fold`` column with the value ``train``, ``test`` or ``unlabelled``."""
    fold_sql = f"CASE WHEN {label_column} IS NULL THEN 'unlabelled' WHEN {id_column} % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    return df.withColumn("fold", expr(fold_sql))


def publish_model(
    output: str | None,
    model: Model | None,
    predictions: DataFrame,
    error_sql: str,
    prediction_column: str,
    baseline: str,
) -> DataFrame:
    """Publish the ``model``, its ``predictions``, and the test errors of the model and a constant baseline.

    ``error_sql`` is an SQL aggregate template whose ``{guess}`` stands for ``prediction_column`` or ``baseline``.
    """
    store = Store(predictions.sparkSession, output).clear()
    metric_exprs = {
        "test_rows": "count_if(fold = 'test')",
        "model_error": error_sql.format(
            guess=f"if(fold = 'test', {prediction_column}, NULL)"
        ),
        "baseline_error": error_sql.format(
            guess=f"if(fold = 'test', {baseline}, NULL)"
        ),
    }
    (stored_predictions, metrics), _ = run_concurrently(
        store.spark,
        lambda: store.write_measured("predictions", predictions, **metric_exprs),
        lambda: model
        and model.write().session(store.spark).save(store.reserve("model")),
    )
    store.notes["score"] = metrics
    store.publish()
    log.info("%s on held-out rows: %s", prediction_column, metrics)
    return stored_predictions


def load_model(store: Store) -> tuple[PipelineModel, dict[str, Any]]:
    """Load a published model and its test metrics."""
    return PipelineModel.load(store.folders("model")[0]), store.notes["score"]
