"""Queries that train a model on labelled rows, evaluate it on a holdout set, save it and predict for all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadloom.learning.road_attributes import predict_road_classes, predict_speed_limits
from roadloom.learning.travel_time import predict_travel_times
from roadloom.sources.tables import load, load_repartitioned


def predict_maxspeed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict every road's speed limit with a model trained on tagged roads, to improve travel-time costs."""
    return predict_speed_limits(
        load_repartitioned(spark, data_dir, "road_ways"), output
    )


def predict_road_class(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict every way's road class so that ways with an unknown or mistyped class get a reasonable cost."""
    return predict_road_classes(
        load_repartitioned(spark, data_dir, "road_ways"), output
    )


def predict_travel_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict every request's travel time with a model trained on completed trips."""
    return predict_travel_times(
        load(spark, data_dir, "route_requests"),
        load(spark, data_dir, "network_vertices"),
        output,
    )
