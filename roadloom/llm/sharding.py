"""Cut an ordered table into shards so that the largest is as small as it can be.

Groups are atomic and keep their order. A capacity is feasible if filling shard after shard up to it
uses no more shards than there are, and a binary search finds the least such capacity. With the groups'
running totals stored, filling a shard is one lookup, so the search reads a few pages of them and no more.
Only DataFrame operations run on the executors.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from roadloom.llm.frames import unwrap, wrap
from roadloom.operators.ordering import with_position, with_running_totals
from roadloom.workspace import materialize, measured

# A page of running totals spans this many groups of average size, and one job reads so many pages.
PAGE_GROUPS = 64
PAGES_PER_READ = 192


class _GroupBoundaryIndex:
    """Looks up the last group boundary at or before an offset, reading the stored totals by pages."""

    def __init__(self, groups: DataFrame, page_size: int):
        self._groups, self._page_size = groups, page_size
        self._pages: set[int] = set()
        self._offsets: list[int] = []
        self.first_row: dict[int, int] = {}

    def at_or_before(self, offset: int, likely_next: range) -> int:
        if offset // self._page_size not in self._pages:
            wanted = [offset, *likely_next[: PAGES_PER_READ // 3 - 1]]
            self._read(
                {at // self._page_size + step for at in wanted for step in (-1, 0, 1)}
                - self._pages
            )
        return self._offsets[bisect_right(self._offsets, offset) - 1]

    def _read(self, pages: set[int]) -> None:
        size = self._page_size
        overlap = " OR ".join(
            f"(start < {(page + 1) * size}L AND stop > {page * size}L)"
            for page in sorted(pages)
        )
        self.first_row.update(
            self._groups.filter(overlap).select("start", "position").collect()
        )
        self._offsets = sorted(self.first_row)
        self._pages |= pages


def _pack_shards_greedily(
    boundaries: _GroupBoundaryIndex, total: int, capacity: int, n_shards: int
) -> list[int] | None:
    """The offsets at which greedily filled shards begin after the first, or None if they are too few."""
    starts = [0]
    while starts[-1] + capacity < total:
        if len(starts) == n_shards:
            return None
        limit = starts[-1] + capacity
        starts.append(
            boundaries.at_or_before(limit, range(limit + capacity, total, capacity))
        )
    return starts[1:]


def _find_shard_starts(groups: DataFrame, n_shards: int) -> list[int]:
    """The position of each shard's first row, from the groups' first ``position`` and ``size``."""
    totals = with_running_totals(groups, [], stop="size").withColumn(
        "start", col("stop") - col("size")
    )
    totals, whole = measured(
        totals.filter("size > 0"), size="sum(size)", largest="max(size)", n="count(*)"
    )
    if not whole["n"]:
        return [0]
    boundaries = _GroupBoundaryIndex(totals, PAGE_GROUPS * whole["size"] // whole["n"])
    even_share = -(-whole["size"] // n_shards)
    low, high = max(even_share, whole["largest"]), even_share + whole["largest"]
    while low < high:
        middle = (low + high) // 2
        if _pack_shards_greedily(boundaries, whole["size"], middle, n_shards) is None:
            low = middle + 1
        else:
            high = middle
    return [
        0,
        *(
            boundaries.first_row[offset]
            for offset in _pack_shards_greedily(
                boundaries, whole["size"], low, n_shards
            )
        ),
    ]


def _shard_lookup_sql(first_rows: Sequence[int], first_shard: int = 0) -> str:
    """SQL that finds the shard of a ``position`` by bisection."""
    if len(first_rows) == 1:
        return str(first_shard)
    half = len(first_rows) // 2
    lower = _shard_lookup_sql(first_rows[:half], first_shard)
    upper = _shard_lookup_sql(first_rows[half:], first_shard + half)
    return f"IF(position < {first_rows[half]}L, {lower}, {upper})"


def assign_shards(
    rows: DataFrame, n_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, a row's place in its shard from 0 without gaps.

    Rows are laid out by ``group`` and then ``order``, nulls first. Rows of one group share a shard, even if
    that group outweighs an even share; the last shards may then stay empty, as they do when there are few
    groups. A null or negative size counts as 0. Rows that tie, repeated rows among them, get adjacent
    slots. A large group is sorted by many tasks, as long as ``order`` tells its rows apart.
    The added columns replace their namesakes, and an empty table stays empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    # Stored first, because sorting by ranges reads its input twice.
    keyed = materialize(
        wrap(rows, size=greatest(size.cast("long"), lit(0)), unit=group, rank=order)
    )
    laid_out, _ = with_position(keyed, "unit", "rank")
    groups = laid_out.groupBy("unit").agg(
        F.min("position").alias("position"), F.sum("size").alias("size")
    )
    first_rows = _find_shard_starts(groups, n_shards)
    placed = laid_out.withColumn("shard", expr(_shard_lookup_sql(first_rows)))
    first_row = expr(
        f"array({', '.join(f'{position}L' for position in first_rows)})[shard]"
    )
    return unwrap(
        placed.withColumn("slot", col("position") - first_row), "shard", "slot"
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows from ``assign_shards`` to a new folder, with a subfolder per shard whose files are in slot order."""
    in_order = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)
