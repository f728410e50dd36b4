"""Cost rules. A rule is any function from the columns (geometry, tags) to a cost column."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    try_divide,
    try_element_at,
    when,
)

from roadloom.functions.geometry import ColumnOrName, as_column, is_finite, line_length
from roadloom.functions.tags import (
    ONEWAY_BACKWARD,
    is_closed,
    is_one_of,
    allows_backward,
    allows_forward,
    tag,
)

CostRule = Callable[[Column, Column], Column]

# Routing engines treat a negative cost as impassable in that direction.
IMPASSABLE_COST = -1.0


def is_valid_cost(cost: ColumnOrName) -> Column:
    """Check that the cost is finite and non-negative, as routing requires. Null input returns null."""
    cost = as_column(cost)
    return (cost >= 0) & (cost < float("inf"))


def is_valid_speed(speed: ColumnOrName) -> Column:
    return (as_column(speed) > 0) & is_finite(speed)


def length_cost(line: Column, tags: Column) -> Column:
    """Return the planar length, or null if the line or the tags are null. This is the default rule."""
    return when(tags.isNotNull(), line_length(line))


def speed_cost(
    line: Column,
    tags: Column,
    speeds: Mapping[str, float],
    default: float | None = None,
) -> Column:
    """Return length divided by the road class's speed, without unit conversion, or null if there is no speed."""
    speed_by_class = create_map(
        *[lit(item) for name, kmh in speeds.items() for item in (name, float(kmh))]
    )
    speed = lit(default).cast("double")
    if speeds:
        speed = coalesce(try_element_at(speed_by_class, tag(tags, "highway")), speed)
    return try_divide(length_cost(line, tags), speed)


def forward_cost(line: Column, tags: Column) -> Column:
    """Return the length, or ``IMPASSABLE_COST`` if access or one-way tags forbid travel in the way's direction."""
    return _cost_if_allowed(allows_forward(tag(tags, "oneway")), line, tags)


def reverse_cost(line: Column, tags: Column) -> Column:
    """Return the length, or ``IMPASSABLE_COST`` if reverse travel is forbidden. Roundabouts default to one-way."""
    oneway = tag(tags, "oneway")
    is_oneway_roundabout = is_one_of(tag(tags, "junction"), "roundabout") & ~is_one_of(
        oneway, "no", ONEWAY_BACKWARD
    )
    return _cost_if_allowed(allows_backward(oneway) & ~is_oneway_roundabout, line, tags)


def _cost_if_allowed(allowed: Column, line: Column, tags: Column) -> Column:
    return when(allowed & ~is_closed(tags), length_cost(line, tags)).otherwise(
        IMPASSABLE_COST
    )
