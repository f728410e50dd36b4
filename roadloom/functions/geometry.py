"""Planar geometry functions for lines, represented as arrays of ``struct<x, y>``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    array_size,
    array_sort,
    col,
    conv,
    floor,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN, which Spark orders above every number. Null input returns null."""
    return F.abs(value) < float("inf")


def point(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def first_point(line: ColumnOrName) -> Column:
    return get(line, 0)


def last_point(line: ColumnOrName) -> Column:
    return try_element_at(line, lit(-1))


def has_finite_points(line: ColumnOrName) -> Column:
    return forall(line, lambda p: is_finite(p.x) & is_finite(p.y))


def is_usable_line(line: ColumnOrName) -> Column:
    """Check that the line has at least two distinct points and only finite coordinates. Never returns null."""
    return (has_finite_points(line) & (array_min(line) != array_max(line))).eqNullSafe(
        True
    )


def remove_repeated_points(line: ColumnOrName) -> Column:
    """Remove consecutive duplicate points. Adding zero normalizes -0.0 to 0.0, so both hash identically."""
    deduplicated = F.filter(line, lambda p, i: ~p.eqNullSafe(get(line, i - 1)))
    return transform(deduplicated, lambda p: point(p.x + 0.0, p.y + 0.0))


def distance(a: Column, b: Column) -> Column:
    return sqrt(F.pow(b.x - a.x, 2) + F.pow(b.y - a.y, 2))


def sum_over_segments(
    line: ColumnOrName, measure: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``measure(a, b)`` over consecutive point pairs, from the start of the line to its end."""
    next_points = F.slice(line, 2, array_size(line))
    segment_values = zip_with(
        line, next_points, lambda a, b: when(b.isNull(), 0.0).otherwise(measure(a, b))
    )
    return aggregate(segment_values, lit(0.0), lambda acc, value: acc + value)


def line_length(line: ColumnOrName) -> Column:
    """Return the planar length in projected units, or 0 for lines with fewer than two points."""
    return sum_over_segments(line, distance)


def checked_length(line: ColumnOrName) -> Column:
    """Return ``line_length`` for an unvalidated line, or null if any coordinate is null or not finite."""
    return when(has_finite_points(line), line_length(line))


def way_endpoints(line: ColumnOrName) -> Column:
    """Emit the first and last points as two rows. A ring yields the same point twice; a null or empty line, no rows."""
    return inline(
        when(array_size(line) > 0, array(first_point(line), last_point(line)))
    )


def interior_points(line: ColumnOrName) -> Column:
    """Return the distinct points that differ from both endpoints, or null if there are none."""
    interior = array_sort(
        array_remove(array_remove(line, first_point(line)), last_point(line))
    )
    # Sort-based deduplication is O(n log n), whereas array_distinct compares all pairs of structs.
    # The one-element array binds the sorted points to a lambda variable, so the sort is evaluated only once.
    return get(
        transform(
            array(interior),
            lambda ps: when(array_size(ps) > 0, remove_repeated_points(ps)),
        ),
        0,
    )


def dump_parts(parts: ColumnOrName) -> Column:
    """Explode a line into points, or a collection into lines, as (``pos``, ``part``) rows."""
    return posexplode(parts).alias("pos", "part")


def common_points(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the distinct points present in both point sets, sorted by x and then y."""
    return array_sort(array_intersect(a, b))


def bbox(line: ColumnOrName) -> Column:
    """Return the bounding box as ``struct<xmin, ymin, xmax, ymax>``."""
    line = as_column(line)
    xs, ys = line.x, line.y
    return struct(
        array_min(xs).alias("xmin"),
        array_min(ys).alias("ymin"),
        array_max(xs).alias("xmax"),
        array_max(ys).alias("ymax"),
    )


def bbox_overlaps(a: Column, b: Column) -> Column:
    """Check whether two bounding boxes intersect, including their boundaries."""
    return (
        (a.xmin <= b.xmax)
        & (b.xmin <= a.xmax)
        & (a.ymin <= b.ymax)
        & (b.ymin <= a.ymax)
    )


def z_order_key(x: Column, y: Column) -> Column:
    """Return a point's Z-order (Morton) key on a unit grid. Close keys generally indicate nearby points."""
    half_range = 1 << 26

    def spread_bits(value: Column) -> Column:
        cell_index = (
            floor(least(greatest(value, lit(-half_range)), lit(half_range - 1)))
            + half_range
        )
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        return conv(F.bin(cell_index), 4, 10).cast("bigint")

    return spread_bits(x) + spread_bits(y) * 2
