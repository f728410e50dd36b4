"""Readers for the input tables, which are stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadloom import schemas
from roadloom.sources.files import HadoopPath
from roadloom.workspace import parallelism

# Minimum compressed bytes per task when repartitioning, and the typical Parquet row group size.
SPREAD_BYTES = 256 << 10
ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``load``, but repartition small tables for compute-heavy jobs.

    Each row group is read by a single task, so a table that fits in one is hash-partitioned by its
    first column, the key. Larger tables, and those with enough files for most tasks, are read as is.
    """
    rows = load(spark, data_dir, name)
    n_bytes = HadoopPath(spark, table_path(data_dir, name)).size()
    n_partitions = min(parallelism(spark), n_bytes // SPREAD_BYTES)
    needs_repartition = (
        n_partitions > 1
        and n_bytes < ROW_GROUP_BYTES
        and 2 * len(rows.inputFiles()) <= n_partitions
    )
    return (
        rows.repartition(n_partitions, rows.columns[0]) if needs_repartition else rows
    )
