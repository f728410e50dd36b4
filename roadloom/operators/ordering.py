"""Skew-resistant row numbering and window operations.

A plain ``Window.partitionBy(key)`` sends all rows of a key to a single task, and one hot way or
feed may account for a third of a table. These operators sort and number the rows globally once,
then run windows over fixed-size blocks of consecutive positions, regardless of key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from roadloom.workspace import materialize

BLOCK_ROWS = 1 << 16
NUM_ID_BUCKETS = 1 << 16

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_INDEX_BITS = 33


def with_position(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Add ``position``, a zero-based global row number in the given order. Also return the row count."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_rows = materialize(
        sorted_rows.withColumn("position", monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright(position, {_INDEX_BITS}) AS INT)"
    partition_sizes = dict(indexed_rows.groupBy(F.expr(partition_id)).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return (
        indexed_rows.withColumn(
            "position", F.expr(f"{offset_sql} + position % {1 << _INDEX_BITS}")
        ),
        offsets[-1],
    )


def with_lag_lead(
    rows: DataFrame, keys: Sequence[str], **shifts: tuple[str, int]
) -> DataFrame:
    """Add lag and lead columns per key. For example, ``name=(column, -1)`` takes the previous row's value.

    ``rows`` must come from ``with_position``, ordered by the keys first. Rows near a block boundary are
    replicated into the adjacent block, so each row's lag and lead values are available in its own block.
    """
    own_block = f"position div {BLOCK_ROWS}"
    target_blocks = [
        f"(position - ({offset})) div {BLOCK_ROWS}" for _, offset in shifts.values()
    ]
    window = f"OVER (PARTITION BY {', '.join(['_block', *keys])} ORDER BY position)"
    shift_exprs = [
        f"{'lag' if offset < 0 else 'lead'}({column}, {abs(offset)}) {window} AS {name}"
        for name, (column, offset) in shifts.items()
    ]
    return (
        rows.selectExpr(
            "*",
            f"explode(array_distinct(array({', '.join([own_block, *target_blocks])}))) AS _block",
        )
        .selectExpr("*", *shift_exprs)
        .filter(f"_block = {own_block}")
        .drop("_block")
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], **value_exprs: str
) -> DataFrame:
    """Add a running sum per key, including the current row, for each ``name="expression"``.

    ``rows`` must come from ``with_position``, ordered by the keys first. The window that spans a whole
    key processes only one subtotal per block.
    """
    blocks = rows.selectExpr("*", f"position div {BLOCK_ROWS} AS _block")
    block_keys = [*keys, "_block"]
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    block_offsets = (
        blocks.groupBy(*block_keys)
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in value_exprs.items()])
        .selectExpr(
            *block_keys,
            *[
                f"sum({n}) OVER ({partition_clause} ORDER BY _block) - {n} AS _{n}"
                for n in value_exprs
            ],
        )
    )
    window = f"OVER (PARTITION BY {', '.join(block_keys)} ORDER BY position ROWS UNBOUNDED PRECEDING)"
    total_exprs = [
        f"_{name} + sum({expr}) {window} AS {name}"
        for name, expr in value_exprs.items()
    ]
    return blocks.join(block_offsets, block_keys).selectExpr(
        *rows.columns, *total_exprs
    )


def id_bucket_sql(*keys: str) -> str:
    """Return SQL for the hash bucket within which ``serial_id_sql`` numbers a row."""
    return f"pmod(xxhash64({', '.join(keys)}), {NUM_ID_BUCKETS})"


def serial_id_sql(bucket: str, order: Sequence[str], start: int) -> str:
    """Return SQL for a unique id from ``start`` up, interleaving the row numbers of each bucket."""
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {bucket} ORDER BY {', '.join(order)})"
    )
    return f"{start}L + ({row_number_sql} - 1L) * {NUM_ID_BUCKETS} + {bucket}"


def assign_ids(
    rows: DataFrame, name: str, keys: Sequence[str], start: int = 1
) -> DataFrame:
    """Assign unique, non-consecutive ids from ``start`` up to rows with distinct keys, in one shuffle.

    The ids depend only on the set of keys, not on partitioning, cluster size or task retries.
    """
    bucketed_rows = rows.selectExpr("*", f"{id_bucket_sql(*keys)} AS _lane")
    return bucketed_rows.selectExpr(
        f"{serial_id_sql('_lane', keys, start)} AS {name}", *rows.columns
    )
