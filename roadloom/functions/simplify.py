"""Douglas-Peucker simplification, vectorized over all lines in an Arrow batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roadloom.functions.geometry import ColumnOrName


def simplified_positions(line: ColumnOrName, tolerance: float) -> Column:
    """Return the point indexes to keep so that all dropped points are within ``tolerance`` of the simplified line.

    Lines must already be cleaned. Endpoints are always kept, which preserves graph connectivity.
    """

    def simplify(lines: pa.Array) -> pa.Array:
        return _simplify(lines, tolerance)

    return arrow_udf(simplify, "array<int>")(line)


def _simplify(lines: pa.Array, tolerance: float) -> pa.Array:
    sizes = lines.value_lengths().to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes)])
    x, y = (axis.to_numpy() for axis in lines.flatten().flatten())
    keep = np.zeros(len(x), bool)
    keep[starts[:-1]] = keep[starts[1:] - 1] = True

    # Track the kept points on either side of each pending point. Each pass splits all spans over the tolerance.
    points = np.flatnonzero(~keep)
    left = np.repeat(starts[:-1], sizes)[points]
    right = np.repeat(starts[1:] - 1, sizes)[points]
    while len(points):
        distances = _distance_to_segment(
            x[points], y[points], x[left], y[left], x[right], y[right]
        )
        _, span_starts, span_ids = np.unique(
            left, return_index=True, return_inverse=True
        )
        max_distance = np.maximum.reduceat(distances, span_starts)[span_ids]
        farthest = np.minimum.reduceat(
            np.where(distances == max_distance, points, len(x)), span_starts
        )[span_ids]
        exceeds_tolerance = max_distance > tolerance
        keep[farthest[exceeds_tolerance]] = True
        left = np.where(points > farthest, farthest, left)
        right = np.where(points < farthest, farthest, right)
        is_pending = exceeds_tolerance & (points != farthest)
        points = points[is_pending]
        left = left[is_pending]
        right = right[is_pending]

    positions = np.arange(len(x)) - np.repeat(starts[:-1], sizes)
    offsets = np.concatenate([[0], np.cumsum(keep)])[starts]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), positions[keep].astype(np.int32)
    )


def _distance_to_segment(
    x: np.ndarray,
    y: np.ndarray,
    ax: np.ndarray,
    ay: np.ndarray,
    bx: np.ndarray,
    by: np.ndarray,
) -> np.ndarray:
    dx, dy, px, py = bx - ax, by - ay, x - ax, y - ay
    length_sq = dx * dx + dy * dy
    fraction = np.clip(
        np.divide(
            px * dx + py * dy, length_sq, out=np.zeros(len(x)), where=length_sq > 0
        ),
        0,
        1,
    )
    return np.hypot(px - fraction * dx, py - fraction * dy)
