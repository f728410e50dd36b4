"""Expressions over tag maps. Keys and values are compared exactly: nothing is trimmed or case-folded."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat_ws,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    regexp_extract,
    sort_array,
    transform_values,
    when,
)

from roadloom.functions.geometry import ColumnOrName, as_column

# In a list of wanted tag values, this stands for every value.
ANY_VALUE = "__any__"
# Keys that record where data came from rather than what is there. A final * matches any ending.
METADATA_KEYS = ("created_by", "source*", "tiger:*")
# Values of the oneway tag that allow travel only along, or only against, the drawing direction.
ONEWAY_FORWARD = ("yes", "true", "1")
ONEWAY_BACKWARD = "-1"

KMH_PER_MPH = 1.609344


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_one_of(value: Column, *wanted: str) -> Column:
    """Like ``isin``, but false rather than null for a null value."""
    return value.isin(*wanted).eqNullSafe(True)


def tag(tags: ColumnOrName, key: str) -> Column:
    """The value of a key; null if the key is absent."""
    return as_column(tags)[key]


def tag_count(tags: ColumnOrName) -> Column:
    return array_size(map_keys(tags))


def has_tag(
    tags: ColumnOrName, key: str, values: Sequence[str] = (ANY_VALUE,)
) -> Column:
    return (
        map_contains_key(tags, key)
        if ANY_VALUE in values
        else is_one_of(tag(tags, key), *values)
    )


def matches_tags(tags: ColumnOrName, wanted: Mapping[str, Sequence[str]]) -> Column:
    """Whether any of the wanted keys is present with one of its listed values."""
    return _any(has_tag(tags, key, values) for key, values in wanted.items())


def matches_key(key: Column, patterns: Iterable[str]) -> Column:
    return _any(
        key.startswith(p[:-1]) if p.endswith("*") else key == p for p in patterns
    )


def exclude_tags(tags: ColumnOrName, patterns: Iterable[str] = METADATA_KEYS) -> Column:
    """The tags without the keys that match a pattern."""
    return map_filter(tags, lambda key, _: ~matches_key(key, patterns))


def tag_list(tags: ColumnOrName) -> Column:
    """The tags as ``key=value`` texts in code point order. A null value is written as empty text."""
    pairs = transform_values(
        tags, lambda key, value: concat_ws("", key, lit("="), value)
    )
    return sort_array(map_values(pairs))


def sorted_tag_entries(tags: ColumnOrName) -> Column:
    """The tags as sorted entries. Unlike maps, these can be compared, whatever order they were in."""
    return sort_array(map_entries(tags))


def maxspeed_kmh(tags: ColumnOrName) -> Column:
    """The posted limit if it reads like ``50`` or ``30 mph`` and is above zero, else null."""
    text = tag(tags, "maxspeed")
    number = regexp_extract(text, r"\A([0-9]{1,3})( mph)?\z", 1).try_cast("double")
    return when(
        number > 0, number * when(text.endswith("mph"), KMH_PER_MPH).otherwise(1.0)
    )


def is_closed(tags: ColumnOrName) -> Column:
    return is_one_of(tag(tags, "access"), "no", "private")


def allows_forward(oneway: Column) -> Column:
    return ~is_one_of(oneway, ONEWAY_BACKWARD)


def allows_backward(oneway: Column) -> Column:
    return ~is_one_of(oneway, *ONEWAY_FORWARD)
