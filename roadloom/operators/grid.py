"""Spatial joins implemented as equi-joins on grid cells.

Spark would run a pure range join as a nested loop. Instead, both sides are partitioned on a square grid
and only shapes in the same cell are compared (Patel and DeWitt, "Partition Based Spatial-Merge Join",
SIGMOD 1996). No single cell size suits a whole map, so the join collects input statistics and adapts:

* A shape that spans many cells starts on a coarse grid and is refined only in cells occupied by the
  other side.
* A hot cell (one with many shapes on both sides) is subdivided as long as that reduces comparisons,
  and salted across tasks when it no longer does.

The grid affects only performance; every matching pair is always found. Callers that already have the
``Footprint`` of a small side can pass it to skip collecting statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from roadloom.operators.skew import SLICE_ROWS, prefilter_by_keys, with_join_hint
from roadloom.workspace import (
    materialize_with_count,
    materialize,
    parallelism,
    run_concurrently,
    compute_metrics,
)

CELL_COLUMNS = ["cell_x", "cell_y"]

# Cell sizes are powers of two, so dividing by them is exact and finer cells nest in coarser ones.
CELL_SIZE = 256.0
MIN_CELL_SIZE = 2.0**-12
FANOUT = 16
# Coordinates beyond this limit (a hundred times the map width) are clamped to the grid's boundary cells.
MAX_COORDINATE = 2.0**31
# Maximum rounding error of a point interpolated along a segment.
CELL_TOLERANCE = 1e-5

# A shape is large above this many cells, and a cell is hot above this many shapes on each side.
LARGE_SHAPE_CELLS = 256
HOT_CELL_THRESHOLD = 1024
# Maximum cells in a footprint, and maximum (shape, cell) rows for a join side to count as small.
FOOTPRINT_CELLS = 1 << 16
SMALL_SIDE_MAX_SHAPES = 1 << 17
# A side with this many times the other's rows is prefiltered by the other's cells before the shuffle.
SPARSITY_RATIO = 8
# Sentinel cell outside the map, where large shapes are joined with every shape of a small side.
POOL = 1 << 40


def cell_index(value: str, size: float) -> str:
    """Return SQL for the grid column or row index of a coordinate."""
    return f"floor(least(greatest({value}, {-MAX_COORDINATE}D), {MAX_COORDINATE}D) / {size}D)"


@dataclass(frozen=True)
class Shapes:
    """A DataFrame and the names of its coordinate columns: two box corners, two segment endpoints or one point."""

    rows: DataFrame
    kind: Literal["point", "box", "segment"]
    ax: str
    ay: str
    bx: str
    by: str

    @classmethod
    def points(cls, rows: DataFrame, x: str = "x", y: str = "y") -> Shapes:
        return cls(rows, "point", x, y, x, y)

    @classmethod
    def boxes(cls, rows: DataFrame, box: str = "box") -> Shapes:
        return cls(
            rows, "box", f"{box}.xmin", f"{box}.ymin", f"{box}.xmax", f"{box}.ymax"
        )

    @classmethod
    def segments(cls, rows: DataFrame, start: str = "a", end: str = "b") -> Shapes:
        return cls(rows, "segment", f"{start}x", f"{start}y", f"{end}x", f"{end}y")

    def over(self, rows: DataFrame) -> Shapes:
        return replace(self, rows=rows)

    def by_size(self, size: float) -> tuple[Shapes, Shapes]:
        """Split into (small, large) shapes by the number of cells of this size they touch."""
        is_large = f"{self.cell_count(size)} > {LARGE_SHAPE_CELLS}"
        return self.over(self.rows.filter(f"NOT {is_large}")), self.over(
            self.rows.filter(is_large)
        )

    def within(self, cells: DataFrame) -> Shapes:
        return self.over(self.rows.join(cells, CELL_COLUMNS, "left_semi"))

    def span(self, size: float) -> tuple[str, str]:
        """Return SQL for the number of grid columns and rows a shape spans."""
        return tuple(
            f"(abs({cell_index(a, size)} - {cell_index(b, size)}) + 1D)"
            for a, b in ((self.ax, self.bx), (self.ay, self.by))
        )

    def cell_count(self, size: float) -> str:
        """Return SQL that estimates the number of cells a shape touches."""
        n_columns, n_rows = self.span(size)
        return (
            f"({n_columns} + {n_rows} - 1)"
            if self.kind == "segment"
            else f"({n_columns} * {n_rows})"
        )

    def on_grid(self, size: float, max_cells: int | None = None) -> Shapes:
        """Explode to one row per shape and cell it touches. Shapes exceeding ``max_cells`` go to the ``POOL`` cell."""
        return self._cover(size, None, max_cells)

    def cells(self) -> DataFrame:
        """Return the cell of each (shape, cell) row at ``CELL_SIZE``. Shapes too large for a footprint get ``POOL``."""
        return self.on_grid(CELL_SIZE, FOOTPRINT_CELLS).rows.select(*CELL_COLUMNS)

    def refined(self, size: float, fanout: int = FANOUT) -> Shapes:
        """Reassign rows from a grid that is ``fanout`` times coarser to the child cells of ``size`` they touch."""
        return self._cover(size, fanout)

    def _cover(
        self, size: float, fanout: int | None, max_cells: int | None = None
    ) -> Shapes:
        if self.kind == "point":
            cells = {
                "cell_x": cell_index(self.ax, size),
                "cell_y": cell_index(self.ay, size),
            }
            return self.over(
                self.rows.withColumns({name: expr(sql) for name, sql in cells.items()})
            )

        def explode_cell_range(name: str, *bounds: str) -> Column:
            indices = [cell_index(bound, size) for bound in bounds]
            if fanout:
                indices = [
                    f"least(greatest({index}, {name} * {fanout}), {name} * {fanout} + {fanout - 1})"
                    for index in indices
                ]
            cells = f"sequence({', '.join(indices)})"
            if max_cells:
                cells = f"if({self.cell_count(size)} > {max_cells}, array({POOL}L), {cells})"
            return expr(f"explode({cells})")

        ax = self.ax
        ay = self.ay
        bx = self.bx
        by = self.by
        with_cell_x = self.rows.withColumn(
            "cell_x", explode_cell_range("cell_x", ax, bx)
        )
        if self.kind == "box":
            return self.over(
                with_cell_x.withColumn("cell_y", explode_cell_range("cell_y", ay, by))
            )

        # Within a grid column, a segment spans the y values at which it crosses the column's boundaries.
        # Vertical or out-of-range segments get a null slope and keep their full y range.
        has_slope = f"abs({bx} - {ax}) > {CELL_TOLERANCE}D AND abs({ax}) + abs({ay}) + abs({bx}) + abs({by}) < {MAX_COORDINATE}D"
        low, high = (
            f"{ay} + ((cell_x + int(slope {op} 0)) * {size}D - {ax}) * slope"
            for op in ("<", ">=")
        )
        y_bounds = (
            f"greatest(least({ay}, {by}), {low} - {CELL_TOLERANCE}D)",
            f"least(greatest({ay}, {by}), {high} + {CELL_TOLERANCE}D)",
        )
        with_cell_x = with_cell_x.withColumn(
            "slope", expr(f"if({has_slope}, ({by} - {ay}) / ({bx} - {ax}), NULL)")
        )
        return self.over(
            with_cell_x.withColumn(
                "cell_y", explode_cell_range("cell_y", *y_bounds)
            ).drop("slope")
        )

    def extents(self) -> list[tuple[str, str]]:
        """Return SQL for a shape's (min, max) bounds on the x and y axes."""
        axes = [(self.ax, self.bx), (self.ay, self.by)]
        return (
            [(f"least({a}, {b})", f"greatest({a}, {b})") for a, b in axes]
            if self.kind == "segment"
            else axes
        )


class Footprint(NamedTuple):
    """Grid coverage at ``CELL_SIZE``: occupied (x, y) cells, total (shape, cell) rows and maximum rows per cell."""

    cells: np.ndarray
    n_placed: int
    fullest: int

    @classmethod
    def of(cls, shapes: Shapes) -> Footprint | None:
        """Compute the footprint, or return None if the shapes touch more than ``FOOTPRINT_CELLS`` cells."""
        cell_counts = (
            shapes.cells()
            .groupBy(*CELL_COLUMNS)
            .count()
            .limit(FOOTPRINT_CELLS + 1)
            .toArrow()
        )
        x, y, counts = (column.to_numpy() for column in cell_counts.columns)
        if len(counts) > FOOTPRINT_CELLS or POOL in x:
            return None
        return cls(
            np.column_stack([x, y]), int(counts.sum()), int(counts.max(initial=0))
        )


def spatial_join(
    left: Shapes,
    right: Shapes,
    condition: str = "true",
    size: float = CELL_SIZE,
    known: Footprint | None = None,
) -> DataFrame:
    """Join rows whose shapes may intersect and that satisfy the SQL ``condition``.

    The two sides must have different column names; pass the smaller one as ``right``. Boxes and
    points are tested for overlap, boundaries included, and each matching pair is returned once. Segments
    are tested by bounding box only, and pairs may be duplicated unless the other shape is a point.
    If the ``known`` footprint of ``right`` is small and has no hot cells, no statistics are collected.
    """
    joiner = _CellJoiner(condition, "inner")
    if (
        known is None
        or known.fullest > HOT_CELL_THRESHOLD
        or known.n_placed > SMALL_SIDE_MAX_SHAPES
    ):
        return _multilevel_join(left, right, joiner, size)
    right_rows = right.on_grid(CELL_SIZE).rows
    if left.kind != "point":
        right_rows = right_rows.unionByName(
            right.rows.withColumns({name: lit(POOL) for name in CELL_COLUMNS})
        )
    return joiner.pairs(
        left.on_grid(CELL_SIZE, LARGE_SHAPE_CELLS),
        right.over(right_rows),
        CELL_SIZE,
        2 * known.n_placed,
    )


def spatial_semi_join(
    left: Shapes, right: Shapes, size: float = CELL_SIZE
) -> DataFrame:
    """Return the distinct rows of ``left`` that have a match in ``right``, stopping at the first match per cell."""
    return _multilevel_join(
        left, right, _CellJoiner("true", "left_semi"), size
    ).distinct()


def _multilevel_join(
    left: Shapes, right: Shapes, joiner: _CellJoiner, size: float
) -> DataFrame:
    """Join small shapes with all others on this grid, and large shapes with each other on a coarser grid."""
    (small_left, large_left), (small_right, large_right) = left.by_size(
        size
    ), right.by_size(size)
    cell_counts = small_right.on_grid(size).rows.groupBy(*CELL_COLUMNS).count()
    left_stats, right_stats, cell_stats = run_concurrently(
        left.rows.sparkSession,
        lambda: _ShapeStats.of(left, size),
        lambda: _ShapeStats.of(right, size),
        lambda: compute_metrics(
            cell_counts, fullest="coalesce(max(count), 0)", n="coalesce(sum(count), 0)"
        ),
    )
    joiner = replace(
        joiner, crowded=cell_stats["fullest"] + right_stats.large > HOT_CELL_THRESHOLD
    )
    n_small = cell_stats["n"]
    joiner = replace(
        joiner,
        sparse=left_stats.cells > SPARSITY_RATIO * max(n_small, right_stats.cells),
    )
    if not left_stats.sprawl and not right_stats.sprawl:
        return joiner.pairs(
            left.on_grid(size),
            right.on_grid(size),
            size,
            max(n_small, right_stats.cells),
        )

    small_left = small_left.on_grid(size)
    small_right = small_right.on_grid(size)
    left_rows = small_left.rows
    if left_stats.large:
        large_left = large_left.over(materialize(large_left.rows))
        left_rows = left_rows.unionByName(
            _assign_large_shapes_to_cells(
                large_left, small_right, size, left_stats.span
            ).rows
        )
    results = [joiner.pairs(left.over(left_rows), small_right, size, n_small)]
    if right_stats.large:
        large_right = large_right.over(materialize(large_right.rows))
        results.append(
            joiner.pairs(
                small_left,
                _assign_large_shapes_to_cells(
                    large_right, small_left, size, right_stats.span
                ),
                size,
            )
        )
    if left_stats.large and right_stats.large:
        results.append(_multilevel_join(large_left, large_right, joiner, size * FANOUT))
    return reduce(DataFrame.unionByName, results)


class _ShapeStats(NamedTuple):
    """Statistics for one join side: shape count, large shape count, total cells, and maximum cells and span per shape."""

    shapes: int = 0
    large: int = 0
    cells: float = 0
    largest: float = 0
    span: float = 0

    @classmethod
    def of(cls, shapes: Shapes, size: float) -> _ShapeStats:
        if shapes.kind == "point":
            return cls()
        cells = shapes.cell_count(size)
        span = f"greatest({', '.join(shapes.span(size))})"
        sizes = shapes.rows.selectExpr(f"{cells} AS cells", f"{span} AS span")
        aggregates = (
            "count(*)",
            f"count_if(cells > {LARGE_SHAPE_CELLS})",
            "sum(cells)",
            "max(cells)",
            "max(span)",
        )
        return cls(
            *[value or 0 for value in sizes.selectExpr(*aggregates).collect()[0]]
        )

    @property
    def sprawl(self) -> bool:
        """Whether exploding large shapes into all their cells would cost more than pruning them level by level."""
        cell_budget = LARGE_SHAPE_CELLS**2
        return self.large > 0 and (
            self.largest > cell_budget
            or self.cells > FANOUT * self.shapes + cell_budget
        )


def _count_coarsening_levels(span: float) -> int:
    """Count how many times the grid must be coarsened to reduce ``span`` cells to at most ``FANOUT``."""
    levels = 0
    while span > FANOUT ** (levels + 1):
        levels += 1
    return levels


def _parent_cell_sql(levels: int) -> list[str]:
    """Return SQL for the ancestor of a row's cell, ``levels`` grid levels up."""
    bits = levels * (FANOUT.bit_length() - 1)
    return [f"shiftright({name}, {bits}) AS {name}" for name in CELL_COLUMNS]


def _assign_large_shapes_to_cells(
    large: Shapes, other: Shapes, size: float, span: float
) -> Shapes:
    """Assign large shapes to grid cells, pruning the cells that ``other`` does not occupy."""
    occupied_cells = materialize(other.rows.select(*CELL_COLUMNS).distinct())
    levels = _count_coarsening_levels(span)
    gridded = large.on_grid(size * FANOUT**levels)
    for level in range(levels, 0, -1):
        pruned = gridded.within(
            occupied_cells.selectExpr(*_parent_cell_sql(level)).distinct()
        )
        repartitioned = pruned.rows.repartition(
            parallelism(occupied_cells.sparkSession)
        )
        gridded = pruned.over(repartitioned).refined(size * FANOUT ** (level - 1))
    return gridded.within(occupied_cells)


@dataclass(frozen=True)
class _CellJoiner:
    """Joins shapes that are assigned to the same grid. ``crowded`` is false if hot cells have been ruled out.

    ``sparse`` indicates that most left-side cells probably contain no right-side shapes.
    """

    condition: str
    how: str
    crowded: bool = False
    sparse: bool = False

    def pairs(
        self, left: Shapes, right: Shapes, size: float, n_right: float = math.inf
    ) -> DataFrame:
        """Join shapes cell by cell. Hot cells are subdivided, or salted where subdividing would add comparisons."""
        hinted_right = right.over(with_join_hint(right.rows, n_right))
        if self.sparse and math.isfinite(n_right):
            left = left.over(
                prefilter_by_keys(left.rows, n_right, right.rows.select(*CELL_COLUMNS))
            )
        hot_cells, n_hot_cells = None, 0
        if self.crowded:
            hot_cells, n_hot_cells = materialize_with_count(
                _count_shapes_per_cell(left, right).filter(
                    f"least(n_left, n_right) > {HOT_CELL_THRESHOLD}"
                )
            )
        if not n_hot_cells:
            return self._compare(left, hinted_right, size)

        unskewed_pairs = self._compare(
            left.over(left.rows.join(hot_cells, CELL_COLUMNS, "left_anti")),
            hinted_right,
            size,
        )
        left, right = (
            side.over(materialize(side.within(hot_cells).rows))
            for side in (left, right)
        )
        if size <= MIN_CELL_SIZE:
            return unskewed_pairs.unionByName(
                self._salted(left, right, hot_cells, size)
            )

        child_size = size / FANOUT
        comparison_counts = (
            _count_shapes_per_cell(left.refined(child_size), right.refined(child_size))
            .selectExpr(*_parent_cell_sql(1), "n_left * n_right AS work")
            .groupBy(*CELL_COLUMNS)
            .agg(F.sum("work").alias("work"))
        )
        hot_cells = materialize(
            hot_cells.join(comparison_counts, CELL_COLUMNS).withColumn(
                "helps", expr("work <= n_left * n_right")
            )
        )
        cells_to_split = hot_cells.filter("helps")
        return unskewed_pairs.unionByName(
            self._salted(left, right, hot_cells.filter("NOT helps"), size)
        ).unionByName(
            self.pairs(
                left.within(cells_to_split).refined(child_size),
                right.within(cells_to_split).refined(child_size),
                child_size,
            )
        )

    def _salted(
        self, left: Shapes, right: Shapes, hot_cells: DataFrame, size: float
    ) -> DataFrame:
        n_partitions = 4 * parallelism(hot_cells.sparkSession)
        keys = [*CELL_COLUMNS, "salt"]
        salt_counts = hot_cells.selectExpr(
            *CELL_COLUMNS,
            f"least(ceil(n_left / {SLICE_ROWS}), {n_partitions}) AS slices",
        )

        def add_salt(side: Shapes, salt_sql: str) -> Shapes:
            rows = (
                side.rows.join(salt_counts, CELL_COLUMNS)
                .withColumn("salt", expr(salt_sql))
                .drop("slices")
            )
            return side.over(rows.repartition(n_partitions, *keys).hint("merge"))

        salted_left = add_salt(
            left, f"pmod(xxhash64({', '.join(left.rows.columns)}), slices)"
        )
        return self._compare(
            salted_left,
            add_salt(right, "explode(sequence(0L, slices - 1))"),
            size,
            keys,
        )

    def _compare(
        self, left: Shapes, right: Shapes, size: float, keys: list[str] = CELL_COLUMNS
    ) -> DataFrame:
        key_aliases = {key: f"other_{key}" for key in keys}
        predicates = [f"{key} = {alias}" for key, alias in key_aliases.items()]
        for name, (left_low, left_high), (right_low, right_high) in zip(
            CELL_COLUMNS, left.extents(), right.extents()
        ):
            predicates.append(
                f"{left_low} <= {right_high} AND {right_low} <= {left_high}"
            )
            if left.kind == right.kind == "box" and self.how == "inner":
                # Boxes can share many cells. To avoid duplicates, match only in the cell containing their overlap's min corner.
                predicates.append(
                    f"{name} IN ({cell_index(f'greatest({left_low}, {right_low})', size)}, {POOL}L)"
                )
        join_condition = expr(" AND ".join([*predicates, f"({self.condition})"]))
        joined = left.rows.join(
            right.rows.withColumnsRenamed(key_aliases), join_condition, self.how
        )
        return joined.drop(*keys, *key_aliases.values())


def _count_shapes_per_cell(left: Shapes, right: Shapes) -> DataFrame:
    """Count each side's shapes in every cell occupied by both sides."""
    combined = left.rows.selectExpr(
        *CELL_COLUMNS, "1D AS n_left", "0D AS n_right"
    ).union(right.rows.selectExpr(*CELL_COLUMNS, "0D", "1D"))
    cell_counts = combined.groupBy(*CELL_COLUMNS).agg(
        F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right")
    )
    return cell_counts.filter("n_left > 0 AND n_right > 0")
