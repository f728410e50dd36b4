"""Multilevel graph processing over spatial regions.

Routes can span thousands of edges, so advancing one edge per Spark stage is impractically slow.
Instead, Spark sorts the links along a space-filling curve and partitions them into regions of bounded size.
Each task solves the interior of its region and forwards only the links that involve the border.
The remaining links of adjacent regions are merged to form the next level, so the number of stages grows
logarithmically with graph size.

The graph is partitioned by link rather than by vertex, so a high-degree vertex simply borders many regions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, lit

from roadloom.graph.arcs import link_endpoints
from roadloom.graph.arrays import LocalGraph, renumber
from roadloom.operators.ordering import with_position
from roadloom.workspace import parallelism

# Links per region: the minimum that justifies a task, the target, and the hard limit for one task.
MIN_REGION_ROWS = 256
TARGET_REGION_ROWS = 100_000
MAX_REGION_ROWS = 1_000_000
# A graph below the target size is still split into this many regions. Region borders affect heuristic results,
# so they must depend only on the data, never on the cluster size.
MIN_REGIONS = 8
TASKS_PER_CORE = 16


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    n_groups: int,
    kernel: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by the 0-based group id ``key`` and run ``kernel`` on each of about ``n_groups`` groups.

    The groups are compute-heavy but small in bytes, so they are assigned to tasks round-robin.
    """
    return (
        _repartition_and_group(left, key, n_groups)
        .cogroup(_repartition_and_group(right, key, n_groups))
        .applyInArrow(kernel, schema)
    )


def cogroup_in_batches(
    left: DataFrame,
    right: DataFrame,
    key: str,
    n_groups: int,
    kernel: Callable[..., Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Like ``cogroup``, but ``kernel`` yields its result in batches so that no task holds all of it in memory.

    Columns present on both sides must have the same type.
    """
    left_columns, right_columns = (
        [name for name in side.columns if name != key] for side in (left, right)
    )

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_batches, right_batches = [], []
        for batch in batches:
            left_batches.append(
                batch.select(left_columns).filter(batch["_left"].is_valid())
            )
            right_batches.append(
                batch.select(right_columns).filter(batch["_left"].is_null())
            )
        for table in kernel(
            pa.Table.from_batches(left_batches), pa.Table.from_batches(right_batches)
        ):
            yield from table.to_batches()

    flagged_left = _add_missing_list_columns(right, left).withColumn("_left", lit(True))
    combined = flagged_left.unionByName(
        _add_missing_list_columns(left, right), allowMissingColumns=True
    )
    return _repartition_and_group(combined, key, n_groups).applyInArrow(
        run_kernel, schema
    )


def _add_missing_list_columns(other: DataFrame, df: DataFrame) -> DataFrame:
    """Add list columns found only in ``other`` as empty lists. Long runs of null lists transfer slowly to Python."""
    missing_columns = {
        name: dtype
        for name, dtype in other.dtypes
        if dtype.startswith("array") and name not in df.columns
    }
    return df.selectExpr(
        "*",
        *[
            f"CAST(array() AS {dtype}) AS {name}"
            for name, dtype in missing_columns.items()
        ],
    )


def _repartition_and_group(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    n_partitions = max(1, min(n_groups, TASKS_PER_CORE * parallelism(df.sparkSession)))
    return (
        df.withColumn(key, col(key).cast("int"))
        .repartitionById(n_partitions, key)
        .groupBy(key)
    )


@dataclass(frozen=True)
class Regions:
    """Links partitioned by a ``region`` id below ``count``, with at most ``size`` links per region."""

    links: DataFrame
    count: int
    size: int

    @classmethod
    def of(
        cls,
        links: DataFrame,
        order_by: Sequence[str] = ("place", "tail", "head"),
        fewest: int = MIN_REGIONS,
    ) -> Regions:
        sorted_links, n_links = with_position(
            links, *order_by, *[name for name in links.columns if name not in order_by]
        )
        size = min(
            TARGET_REGION_ROWS, max(MIN_REGION_ROWS, math.ceil(n_links / fewest))
        )
        region_links = sorted_links.withColumn(
            "region", expr(f"position div {size}")
        ).drop("position", "place")
        return cls(region_links, math.ceil(n_links / size), size)

    def merged(
        self, remaining_links: DataFrame, max_region_size: int
    ) -> Regions | None:
        """Merge adjacent regions into the next level, given at most ``max_region_size`` remaining links in each.

        Return None if there is only one region, or if merging even two would exceed the row limit for a task.
        """
        fan_in = max(2, TARGET_REGION_ROWS // max_region_size)
        if self.count <= 1 or fan_in * max_region_size > MAX_REGION_ROWS:
            return None
        links = remaining_links.select(*self.links.columns).withColumn(
            "region", expr(f"region div {fan_in}")
        )
        return Regions(links, math.ceil(self.count / fan_in), fan_in * max_region_size)

    def vertex_spread(self) -> DataFrame:
        """Return each ``vertex`` with its lowest ``region`` id and ``inner``, true if it is in no other region."""
        by_vertex = link_endpoints(self.links, "region").groupBy("vertex")
        return by_vertex.agg(
            expr("min(region) AS region"), expr("min(region) = max(region) AS inner")
        )

    def apply(self, kernel: Callable[[LocalGraph], pa.Table], schema: str) -> DataFrame:
        """Run ``kernel`` on every region."""
        is_single_region = self.count <= 1

        def run_kernel(
            key: tuple, links: pa.Table, inner_vertices: pa.Table
        ) -> pa.Table:
            vertices, tail, head = renumber(links["tail"], links["head"])
            is_inner = is_single_region | np.isin(
                vertices, inner_vertices["vertex"].to_numpy()
            )
            return kernel(
                LocalGraph(key[0].as_py(), links, vertices, tail, head, is_inner)
            )

        inner_vertices = (
            self.vertex_spread()
            .filter("false" if is_single_region else "inner")
            .select("region", "vertex")
        )
        return cogroup(
            self.links, inner_vertices, "region", self.count, run_kernel, schema
        )
