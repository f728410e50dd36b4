"""Spatial tile ids used to sort and look up stored ways, edges and junctions.

The map is tiled at several levels, and each level's tiles are numbered along a Z-order curve to preserve spatial
locality. Each way is assigned one tile: the one containing the lower-left corner of its bounding box, at the finest
level whose tiles are at least as large as the box. A way can then extend only into the adjacent tiles to the right
and above, so a lookup around a point needs only four tiles per level, regardless of way ids or lengths.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from roadloom.operators.grid import (
    CELL_COLUMNS,
    CELL_SIZE,
    POOL,
    MAX_COORDINATE,
    Footprint,
    Shapes,
    cell_index,
)
from roadloom.operators.skew import should_prefilter, prefilter_by_keys
from roadloom.workspace import settled

# A tile is 2 ** level grid cells wide. The last level covers the whole map.
LEVELS = (2, 5, 8, 11, 25)
_ORIGIN = int(MAX_COORDINATE / CELL_SIZE)
_LEVEL_BITS = 56

# Tiles to search for points or lines that may intersect a cell, as (level, tiles left, tiles down) offsets.
HomeTiles = list[tuple[int, int, int]]
POINT_HOMES = [(LEVELS[0], 0, 0)]
LINE_HOMES = list(product(LEVELS, (0, 1), (0, 1)))


def _get_tile_ids(level: int, cells: np.ndarray) -> list[int]:
    """Return the distinct ids of the tiles at ``level`` that contain the given cells."""
    x, y = (np.maximum(cells + _ORIGIN, 0) >> level).T
    tiles = np.unique(x << 32 | y)[:, None]
    bits = np.arange(_LEVEL_BITS // 2)
    digits = (tiles >> 32 + bits & 1) + 2 * (tiles >> bits & 1)
    return ((level << _LEVEL_BITS) + digits @ 4**bits).tolist()


def _tile_id_sql(level: int | str, cell_x: str, cell_y: str) -> str:
    """Return SQL for a cell's Z-order tile id. Parsing binary digits as base 4 spaces out the bits for interleaving."""
    tile_coords = (
        f"shiftright(greatest({cell} + {_ORIGIN}, 0), {level})"
        for cell in (cell_x, cell_y)
    )
    x, y = (f"bigint(conv(bin({coord}), 4, 10))" for coord in tile_coords)
    return f"shiftleft(bigint({level}), {_LEVEL_BITS}) + {x} + 2 * {y}"


POINT_TILE_ID_SQL = _tile_id_sql(
    LEVELS[0], cell_index("x", CELL_SIZE), cell_index("y", CELL_SIZE)
)


def with_tile_id(lines: DataFrame, name: str) -> DataFrame:
    """Add the tile id of each cleaned line as the column ``name``."""
    bound_exprs = [
        f"{cell_index(f'array_{bound}(geometry.{axis})', CELL_SIZE)} AS _{axis}{bound}"
        for axis, bound in product("xy", ("min", "max"))
    ]
    level_cases = " ".join(
        f"WHEN greatest(_xmax - _xmin, _ymax - _ymin) <= {1 << level} THEN {level}"
        for level in LEVELS[:-1]
    )
    lines_with_level = lines.selectExpr("*", *bound_exprs).selectExpr(
        "*", f"CASE {level_cases} ELSE {LEVELS[-1]} END AS _level"
    )
    return lines_with_level.selectExpr(
        *lines.columns, f"{_tile_id_sql('_level', '_xmin', '_ymin')} AS {name}"
    )


@dataclass(frozen=True)
class Area:
    """The map region covered by a set of shapes, with their footprint if it is small enough.

    A large area materializes its cells on first use and reuses them for all lookups.
    """

    shapes: Shapes
    footprint: Footprint | None

    @classmethod
    def of(cls, shapes: Shapes) -> Area:
        return cls(shapes, Footprint.of(shapes))

    def few_places(self, tile_offsets: HomeTiles, max_tiles: int) -> set[int] | None:
        """Return the tile ids to search for this area, or None if it has no footprint or they exceed ``max_tiles``."""
        if self.footprint is None:
            return None
        shifted_cells = (
            (level, np.subtract(self.footprint.cells, (left << level, down << level)))
            for level, left, down in tile_offsets
        )
        tile_ids = {
            tile_id
            for level, cells in shifted_cells
            for tile_id in _get_tile_ids(level, cells)
        }
        return tile_ids if len(tile_ids) <= max_tiles else None

    def all_places(self, tile_offsets: HomeTiles) -> DataFrame | None:
        """Return all tile ids to search as a DataFrame, or None if a single shape covers a large part of the map."""
        if self._cells is None:
            return None
        cell_offsets = self._cells.selectExpr(
            *CELL_COLUMNS,
            f"inline(array({', '.join(map(str, tile_offsets))})) AS (n, left, down)",
        )
        tile_id = _tile_id_sql(
            "n", "cell_x - shiftleft(left, n)", "cell_y - shiftleft(down, n)"
        )
        return settled(cell_offsets.selectExpr(f"{tile_id} AS place").distinct())[0]

    def points_in(self, points: DataFrame, n_points: float) -> DataFrame:
        """Prefilter about ``n_points`` points to this area. May keep false positives; a no-op for small areas."""
        if (
            self.footprint is not None
            or not should_prefilter(n_points)
            or self._cells is None
        ):
            return points
        return prefilter_by_keys(
            Shapes.points(points).on_grid(CELL_SIZE).rows, n_points, self._cells
        ).drop(*CELL_COLUMNS)

    @cached_property
    def _cells(self) -> DataFrame | None:
        cells, metrics = settled(
            self.shapes.cells().distinct(), vast=f"bool_or(cell_x = {POOL})"
        )
        return None if metrics["vast"] else cells
