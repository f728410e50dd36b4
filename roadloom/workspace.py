"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Jobs truncate lineage by writing Parquet there. These tables survive executor loss, and Spark plans
downstream joins from their actual size instead of an estimate.
"""

from __future__ import annotations

import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr

from roadloom.sources.files import HadoopPath

# Spark chooses broadcast joins by file size. Tables of ids and flags can compress 100x, which could put a huge
# table under the broadcast threshold. Snappy without dictionary encoding compresses them about 20x at most.
_SNAPPY_OPTIONS = {"compression": "snappy", "parquet.enable.dictionary": "false"}
# Use Zstandard for coordinates: they repeat many bytes but few byte sequences, and Snappy only matches sequences.
_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# No _SUCCESS marker is needed, since readers only get these paths after the write completes.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Up to this size, processing a table in a single task is faster than shuffling it.
SINGLE_TASK_MAX_BYTES = 512 << 10

_RUN_ID = f"roadloom-{uuid.uuid4().hex}"
_created_folders: set[str] = set()
_current_scratch_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="roadloom-")
    context.setCheckpointDir(folder)
    HadoopPath(spark, folder).delete_on_exit()
    return context.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    folder = f"{get_shared_folder(spark).rstrip('/')}/{_RUN_ID}"
    if folder not in _created_folders:
        path = HadoopPath(spark, folder)
        path.make_folder()
        path.delete_on_exit()
        _created_folders.add(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new shared path that is deleted when the application or enclosing ``scratch_scope`` ends."""
    return f"{_current_scratch_scope.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit, so long-running streams do not accumulate them."""
    folder = new_scratch_folder(spark, "scope")
    token = _current_scratch_scope.set(folder)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        HadoopPath(spark, folder).delete()


def write_parquet(
    rows: DataFrame,
    path: str,
    metric_exprs: dict[str, str],
    options: dict[str, Any] | None = None,
) -> dict[str, Any]:
    """Write Parquet to a new directory and return the named aggregate metrics, computed in the same pass."""
    if "array<struct<x:double,y:double>>" in rows.schema.simpleString():
        options = (options or {}) | _ZSTD_OPTIONS
    return _write_with_metrics(
        rows,
        metric_exprs,
        lambda writer: writer.options(
            **_NO_SUCCESS_MARKER_OPTIONS, **options or {}
        ).parquet(path),
    )


def compute_metrics(rows: DataFrame, **metric_exprs: str) -> dict[str, Any]:
    """Compute the named aggregate metrics. Tasks report them on completion, which avoids a final shuffle."""
    return _write_with_metrics(
        rows, metric_exprs, lambda writer: writer.format("noop").mode("append").save()
    )


def _write_with_metrics(
    rows: DataFrame,
    metric_exprs: dict[str, str],
    save: Callable[[DataFrameWriter], None],
) -> dict[str, Any]:
    observation = Observation()
    if metric_exprs:
        rows = rows.observe(
            observation,
            *[expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()],
        )
    save(rows.write)
    return observation.get if metric_exprs else {}


def measured(rows: DataFrame, **metric_exprs: str) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the named aggregate metrics."""
    return _materialize_at(
        new_scratch_folder(rows.sparkSession, "table"), rows, metric_exprs
    )


def settled(rows: DataFrame, **metric_exprs: str) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``measured``, but coalesce tiny tables to one partition so aggregations and windows avoid a shuffle."""
    path = new_scratch_folder(rows.sparkSession, "table")
    rows, metrics = _materialize_at(path, rows, metric_exprs)
    return (
        rows.coalesce(1)
        if fits_one_task(HadoopPath(rows.sparkSession, path).size())
        else rows
    ), metrics


def fits_one_task(n_bytes: int) -> bool:
    return n_bytes <= SINGLE_TASK_MAX_BYTES


def _materialize_at(
    path: str, rows: DataFrame, metric_exprs: dict[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    metrics = write_parquet(
        rows,
        path,
        metric_exprs,
        None if "string" in rows.schema.simpleString() else _SNAPPY_OPTIONS,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the scratch directory and read them back to truncate their lineage."""
    return measured(rows)[0]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    rows, metrics = measured(rows, n="count(*)")
    return rows, metrics["n"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a CPU-bound stage."""
    cores = max(spark.sparkContext.defaultParallelism, 2)
    if spark.sparkContext.master.startswith("local"):
        return cores
    # With dynamic allocation, the current core count underestimates the cluster's capacity.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
