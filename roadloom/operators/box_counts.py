"""Count points in bounding boxes of any size without joining each box to all of its points.

Points are pre-aggregated by grid cell. A box that contains all points of a cell uses the cell's count.
Only cells on the box's boundary are refined and eventually checked point by point.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from roadloom.operators import grid
from roadloom.operators.grid import CELL_COLUMNS, Shapes
from roadloom.operators.skew import join_many_to_many, join_aggregate, with_join_hint
from roadloom.workspace import materialize, measured, parallelism, run_concurrently

# Cells are refined in small steps so that the work scales with a box's perimeter rather than its area.
STEP = 4

WAY_BOX_COLUMNS = ["osm_id", "box"]
BOX_OVERLAPS_CELL = (
    "box.xmin <= xmax AND xmin <= box.xmax AND box.ymin <= ymax AND ymin <= box.ymax"
)
BOX_CONTAINS_CELL = (
    "box.xmin <= xmin AND xmax <= box.xmax AND box.ymin <= ymin AND ymax <= box.ymax"
)
BOX_CONTAINS_POINT = (
    "x BETWEEN box.xmin AND box.xmax AND y BETWEEN box.ymin AND box.ymax"
)


@dataclass(frozen=True)
class _CellCounts:
    """Non-empty grid cells of one size, each with its point count ``n`` and the bounding box of its points."""

    rows: DataFrame
    size: float
    count: int
    fullest: int

    @classmethod
    def of(cls, points: DataFrame, cell_size: float) -> _CellCounts:
        bounds = [
            expr(f"{agg}({axis}) AS {axis}{agg}")
            for agg in ("min", "max")
            for axis in "xy"
        ]
        cells = (
            Shapes.points(points)
            .on_grid(cell_size)
            .rows.groupBy(*CELL_COLUMNS)
            .agg(expr("count(*) AS n"), *bounds)
        )
        rows, stats = measured(cells, count="count(*)", fullest="coalesce(max(n), 0)")
        return cls(rows, cell_size, **stats)

    def coarsened(self, factor: int) -> _CellCounts:
        bounds = [
            expr(f"{agg}({axis}{agg}) AS {axis}{agg}")
            for agg in ("min", "max")
            for axis in "xy"
        ]
        groups = self.rows.groupBy(
            *[expr(f"floor({name} / {factor}) AS {name}") for name in CELL_COLUMNS]
        )
        return replace(
            self, rows=groups.agg(expr("sum(n) AS n"), *bounds), size=self.size * factor
        )

    def meet(self, boxes: DataFrame) -> DataFrame:
        """Join boxes on this grid to cells whose point bounds they overlap; ``holds_all`` flags full containment."""
        overlapping = join_aggregate(
            boxes, with_join_hint(self.rows, self.count), CELL_COLUMNS
        ).filter(BOX_OVERLAPS_CELL)
        return overlapping.selectExpr(
            *WAY_BOX_COLUMNS, *CELL_COLUMNS, "n", f"{BOX_CONTAINS_CELL} AS holds_all"
        )

    def inside(self, boundary_matches: DataFrame) -> DataFrame:
        """Refine boxes from the cells of the next coarser grid onto this grid."""
        repartitioned = boundary_matches.select(
            *WAY_BOX_COLUMNS, *CELL_COLUMNS
        ).repartition(parallelism(boundary_matches.sparkSession))
        return Shapes.boxes(repartitioned).refined(self.size, STEP).rows


def count_in_boxes(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Count the ``points`` inside each ``osm_id, box`` as ``n_in_box``. Boxes with no points are omitted."""
    span_sql = f"greatest({', '.join(Shapes.boxes(boxes).span(grid.CELL_SIZE))})"
    start_level_sql = (
        f"greatest(ceil(log({STEP}, {span_sql} / {grid.FANOUT})), 0) AS level"
    )
    (boxes, maxima), cells = run_concurrently(
        boxes.sparkSession,
        lambda: measured(
            boxes.selectExpr(*WAY_BOX_COLUMNS, start_level_sql),
            level="coalesce(max(level), 0)",
        ),
        lambda: _CellCounts.of(points, grid.CELL_SIZE),
    )

    # Refine from the coarsest grid to the base cell size. Each box starts at the level where it spans few cells.
    counts, matches = [], None
    for level in range(maxima["level"], -1, -1):
        level_cells = cells.coarsened(STEP**level) if level else cells
        gridded_boxes = (
            Shapes.boxes(boxes.filter(f"level = {level}").select(*WAY_BOX_COLUMNS))
            .on_grid(level_cells.size)
            .rows
        )
        if matches is not None:
            matches = materialize(matches)
            counts.append(matches.filter("holds_all"))
            gridded_boxes = gridded_boxes.unionByName(
                level_cells.inside(matches.filter("NOT holds_all"))
            )
        matches = level_cells.meet(gridded_boxes)

    # Below the base cell size, refine only hot cells.
    while cells.fullest > grid.HOT_CELL_THRESHOLD and cells.size > grid.MIN_CELL_SIZE:
        matches, is_hot_sql = materialize(matches), f"n > {grid.HOT_CELL_THRESHOLD}"
        counts += _count_in_matched_cells(
            matches.filter(f"holds_all OR NOT {is_hot_sql}"), points, cells.size
        )
        points = (
            Shapes.points(points)
            .on_grid(cells.size)
            .within(cells.rows.filter(is_hot_sql))
            .rows
        )
        cells = _CellCounts.of(points, cells.size / STEP)
        matches = cells.meet(
            cells.inside(matches.filter(f"{is_hot_sql} AND NOT holds_all"))
        )

    partial_counts = [
        df.select(*WAY_BOX_COLUMNS, "n")
        for df in counts
        + _count_in_matched_cells(materialize(matches), points, cells.size)
    ]
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy(*WAY_BOX_COLUMNS)
        .agg(F.sum("n").alias("n_in_box"))
    )


def _count_in_matched_cells(
    matches: DataFrame, points: DataFrame, cell_size: float
) -> list[DataFrame]:
    """Use the totals of fully contained cells, and check the rest point by point with a skew-aware join."""
    gridded_points = Shapes.points(points).on_grid(cell_size).rows
    contained_points = join_many_to_many(
        matches.filter("NOT holds_all"), gridded_points, CELL_COLUMNS, "osm_id"
    ).filter(BOX_CONTAINS_POINT)
    return [matches.filter("holds_all"), contained_points.withColumn("n", lit(1))]
