"""Skew-resistant join and deduplication helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, xxhash64

from roadloom.workspace import materialize_with_count, parallelism

# Target number of rows per salt bucket when joining on a hot key.
SLICE_ROWS = 256
# Maximum number of narrow rows (a few numeric columns each) to broadcast.
BROADCAST_ROWS = 500_000


def with_join_hint(rows: DataFrame, n_rows: float) -> DataFrame:
    """Add a broadcast or sort-merge join hint to a narrow DataFrame, based on its maximum row count ``n_rows``.

    Spark's size estimates ignore ``explode``, so without a hint it might broadcast the other side instead.
    """
    return rows.hint("broadcast" if n_rows <= BROADCAST_ROWS else "merge")


def should_prefilter(n_rows: float) -> bool:
    """Return whether the row count is large enough to justify prefiltering before a shuffle."""
    return n_rows > BROADCAST_ROWS


def prefilter_by_keys(rows: DataFrame, n_rows: float, keys: DataFrame) -> DataFrame:
    """Prefilter about ``n_rows`` rows by ``keys`` to reduce a join's shuffle. May keep false positives.

    Only a bitmap of key hashes, of at most ``BROADCAST_ROWS`` words, is broadcast, regardless of the key count.
    Filtering is skipped if the key types differ, because equal values of different types hash differently.
    """
    if not should_prefilter(n_rows) or not set(keys.dtypes) <= set(rows.dtypes):
        return rows
    return rows.join(*_build_key_bitmap(keys), "left_semi")


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Pass the rows through a no-op generator to block pushdown of filters, semi joins and anti joins."""
    return rows.selectExpr("inline(array(struct(*)))")


def anti_join(
    rows: DataFrame,
    right: DataFrame,
    n_right: int,
    keys: Sequence[str],
    condition: str = "true",
) -> DataFrame:
    """Anti join ``rows`` with ``right`` (at most ``n_right`` narrow rows) on ``keys`` and the SQL ``condition``.

    If ``right`` is too large to broadcast, ``rows`` is scanned twice and only its potential matches are shuffled.
    """
    hinted_right = with_join_hint(
        right.withColumnsRenamed({key: f"_other_{key}" for key in keys}), n_right
    )
    join_condition = expr(
        " AND ".join([*[f"`{key}` = `_other_{key}`" for key in keys], f"({condition})"])
    )
    right_keys = right.select(*keys)
    if not should_prefilter(n_right) or not set(right_keys.dtypes) <= set(rows.dtypes):
        return rows.join(hinted_right, join_condition, "left_anti")
    bitmap = _build_key_bitmap(right_keys)
    return rows.join(*bitmap, "left_anti").union(
        rows.join(*bitmap, "left_semi").join(hinted_right, join_condition, "left_anti")
    )


def _build_key_bitmap(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a bitmap of key hashes, with one row per word, and the join condition that tests a row's bit."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    word_index = f"pmod(shiftright({hash_sql}, 6), {BROADCAST_ROWS})"
    bit_mask = f"shiftleft(1L, int({hash_sql} & 63))"
    bitmap = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return bitmap.hint("broadcast"), expr(
        f"{word_index} = _word AND (_bits & {bit_mask}) != 0"
    )


def deduplicate_by_key(
    rows: DataFrame, key: str, order: str | None = None
) -> DataFrame:
    """Keep the first row per key by the SQL ``order``, or an arbitrary row if it is omitted (for exact duplicates).

    Spark also applies the row number limit before the shuffle, so each task sends only one row for a hot key.
    On rows with maps and arrays this is several times faster than ``dropDuplicates`` or ``max_by``.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY {order or key}) AS _rank"
    )
    return rows.selectExpr("*", row_number_sql).filter("_rank = 1").drop("_rank")


def join_aggregate(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate over the same key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    but an aggregate propagates its own output partitioning. Coalescing to more partitions than exist
    moves no data but hides that partitioning, forcing a shuffle of the summary for the join.
    """
    return rows.join(summary.coalesce(1 << 24), on, how)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    """Run a many-to-many inner join, salting the hot keys that cause high fan-out.

    Such keys can be small in bytes, so adaptive query execution would not detect the skew. Their left rows
    are salted by the column ``spread_by`` and their right rows are replicated for every salt value.
    """
    n_partitions = 4 * parallelism(left.sparkSession)
    hot_key_counts = left.groupBy(*keys).count().filter(f"count > {SLICE_ROWS}")
    hot_keys, n_hot_keys = materialize_with_count(
        hot_key_counts.selectExpr(
            *keys, f"least(ceil(count / {SLICE_ROWS}), {n_partitions}) AS slices"
        )
    )
    if not n_hot_keys:
        return left.join(right.hint("merge"), keys)

    def salt_hot_keys(side: DataFrame, salt_sql: str, key_col: str) -> DataFrame:
        rows = (
            side.join(hot_keys, keys).withColumn("salt", expr(salt_sql)).drop("slices")
        )
        return rows.withColumns(
            {"salt": xxhash64(*keys, "salt"), key_col: struct(*keys)}
        ).repartition(n_partitions, "salt")

    salted_left = salt_hot_keys(left, f"pmod(xxhash64({spread_by}), slices)", "_key")
    replicated_right = salt_hot_keys(
        right, "explode(sequence(0L, slices - 1))", "_other"
    ).drop(*keys)
    # An equi-join on floating-point keys would shuffle again and pack the salt buckets into a few tasks.
    skewed_pairs = salted_left.join(replicated_right.hint("merge"), "salt").filter(
        "_key BETWEEN _other AND _other"
    )
    unskewed_pairs = left.join(hot_keys, keys, "left_anti").join(
        right.hint("merge"), keys
    )
    return unskewed_pairs.unionByName(skewed_pairs.drop("salt", "_key", "_other"))
