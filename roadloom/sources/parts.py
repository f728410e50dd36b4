"""Merge-on-read tables, each stored as a short list of Parquet directories called *parts*.

Each change appends a part containing new rows and tombstones for the keys it deletes from earlier parts. Readers
apply the tombstones with an anti-join, and parts are compacted as they grow in number or size.

Tables that support lookups assign each row a *block* number, such as an id range or a map tile. They are sorted
by block and use small row groups, so predicate pushdown on blocks skips most of the data.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, StructType

from roadloom.operators.skew import with_pushdown_barrier, prefilter_by_keys, anti_join
from roadloom.sources.files import HadoopPath
from roadloom.workspace import fits_one_task, write_parquet

BLOCK, PART, GONE = "_block", "_part", "_gone"

ROWS_PER_GROUP = 1 << 10
FILE_ROWS = 1 << 18
# Compact this many parts once the later ones total as many rows as the first, keeping write amplification logarithmic.
COMPACTION_PARTS = 8
# Maximum number of blocks in a filter. Larger lookups rely on a join instead.
MAX_BLOCKS = 1 << 15
# Limits on block count, file count and total file size for a single-task read.
FEW_BLOCKS = 64
FEW_FILES = 32
FEW_BYTES = 128 << 20

# The blocks to read, or None for all blocks.
Blocks = Collection[int] | None


@dataclass(frozen=True)
class Part:
    """Metadata for one Parquet directory of a table.

    ``n_rows`` includes the ``n_retracted`` tombstones. ``has_ranges`` means the part has an index of each file's
    min and max block.
    """

    folder: str
    n_rows: int = 0
    n_retracted: int = 0
    has_ranges: bool = False

    def paths(self, spark: SparkSession, root: str, blocks: Blocks) -> list[str]:
        folder = f"{root}/{self.folder}"
        if blocks is None or not self.has_ranges:
            return [folder]
        block_ids = sorted(blocks)
        ranges = json.loads(_ranges_file_path(spark, folder).read_text())
        files = [
            file
            for file, low, high in ranges
            if bisect_left(block_ids, low) < bisect_right(block_ids, high)
        ]
        return [f"{folder}/{file}" for file in files]


@dataclass(frozen=True)
class Table:
    """Table metadata. ``by`` is the SQL expression for a row's block; ``keys`` are the columns tombstones match on."""

    schema: dict[str, Any] | None
    by: str | None = None
    keys: Sequence[str] = ()
    parts: Sequence[Part] = ()

    @classmethod
    def from_json(cls, metadata: dict[str, Any]) -> Table:
        return cls(
            **{**metadata, "parts": [Part(**part) for part in metadata["parts"]]}
        )

    @property
    def n_rows(self) -> int:
        return sum(part.n_rows for part in self.parts)

    @property
    def most_selective_blocks(self) -> int:
        """The block count above which a filter is likely to match nearly every row group."""
        return 4 * (self.n_rows // ROWS_PER_GROUP) if self.by else 0

    @property
    def most_useful_blocks(self) -> int:
        """The block count above which a filter's planning cost is likely to outweigh its savings."""
        return min(self.most_selective_blocks, MAX_BLOCKS)

    def first_to_fold(self) -> int | None:
        """Return the index of the first part to compact, or None if no compaction is needed."""
        n_later_rows = self.n_rows
        for index, part in enumerate(self.parts):
            n_later_rows -= part.n_rows
            threshold_reached = len(self.parts) - index >= COMPACTION_PARTS or (
                self.keys and n_later_rows > FILE_ROWS
            )
            needs_sorting = self.by and part.n_rows > FILE_ROWS and not part.has_ranges
            if (threshold_reached and n_later_rows >= part.n_rows) or needs_sorting:
                return index
        return None


class Scan:
    """A scan of the given blocks in a table's parts, starting at part index ``first``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        blocks: Blocks = None,
        first: int = 0,
    ):
        self._spark = spark
        self._table = table
        self._parts = table.parts[first:]
        self._paths = {part: part.paths(spark, root, blocks) for part in self._parts}
        self._blocks = (
            sorted(blocks)
            if blocks is not None and len(blocks) <= table.most_useful_blocks
            else None
        )

    def rows(
        self, single_partition: bool = False, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows that are not deleted by a tombstone in a later part.

        With ``single_partition``, the result joins other single-partition results without a shuffle.
        Rows that do not match ``lookup_keys`` may be filtered out.
        """
        rows = self._read(self._parts)
        n_tombstones = sum(part.n_retracted for part in self._parts)
        rows = rows.filter(f"{GONE} IS NULL") if n_tombstones else rows
        if single_partition:
            rows = with_pushdown_barrier(rows.coalesce(1))
        elif lookup_keys is not None:
            rows = prefilter_by_keys(rows, self._table.n_rows, lookup_keys)
        keys = self._table.keys
        precedes_tombstone = f"nvl({PART}, 0) < _gone{PART}"
        if n_tombstones and single_partition:
            tombstones = self.retractions().toDF(
                *[f"_gone{name}" for name in (*keys, PART)]
            )
            join_condition = expr(
                " AND ".join(
                    [*[f"{key} = _gone{key}" for key in keys], precedes_tombstone]
                )
            )
            rows = rows.join(
                tombstones.coalesce(1).hint("merge"), join_condition, "left_anti"
            )
        elif n_tombstones:
            tombstones = self.retractions().withColumnRenamed(PART, f"_gone{PART}")
            rows = anti_join(rows, tombstones, n_tombstones, keys, precedes_tombstone)
        return (rows.hint("merge") if single_partition else rows).drop(PART, GONE)

    def retractions(self) -> DataFrame:
        parts_with_tombstones = [part for part in self._parts if part.n_retracted]
        return (
            self._read(parts_with_tombstones)
            .filter(GONE)
            .select(*self._table.keys, PART)
        )

    def is_small(self) -> bool:
        paths = [path for part_paths in self._paths.values() for path in part_paths]
        if len(paths) > FEW_FILES or (
            self._blocks is None and self._table.n_rows > FILE_ROWS
        ):
            return False
        n_bytes = sum(HadoopPath(self._spark, path).size() for path in paths)
        is_selective = self._blocks is not None and len(self._blocks) <= FEW_BLOCKS
        return fits_one_task(n_bytes) or (is_selective and n_bytes <= FEW_BYTES)

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        schema = StructType(
            [
                field
                for field in StructType.fromJson(self._table.schema)
                if field.name != BLOCK
            ]
        )
        schema.add(BLOCK, "long").add(PART, "integer").add(GONE, "boolean")
        paths = [path for part in parts for path in self._paths[part]]
        if not paths or self._blocks == []:
            return self._spark.createDataFrame([], schema).limit(0)
        rows = (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        return (
            rows.filter(f"{BLOCK} IN ({', '.join(f'{n}L' for n in self._blocks)})")
            if self._blocks
            else rows
        )


def get_sort_columns(rows: DataFrame) -> list[str]:
    """Return the sort columns for a part. Input already range-partitioned by them is not shuffled again.

    Tombstones sort separately from data rows. An extra column lets the sort split a very large block
    across partitions.
    """
    sort_columns = [GONE, BLOCK] if GONE in rows.columns else [BLOCK]
    return (
        sort_columns
        + [
            f"`{field.name}`"
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ][:1]
    )


def write_sorted_part(
    rows: DataFrame,
    root: str,
    folder: str,
    by: str | None,
    sort_across: bool,
    metric_exprs: dict[str, str],
) -> tuple[Part, dict[str, Any]]:
    """Write a new part, sorted globally or within partitions if ``by`` is set. Return it with the named metrics."""
    spark = rows.sparkSession
    path = f"{root}/{folder}"
    options = {}
    if by:
        sort_columns = get_sort_columns(rows)
        rows = rows.withColumn(BLOCK, expr(by).cast("long"))
        rows = (
            rows.orderBy(*sort_columns)
            if sort_across
            else rows.sortWithinPartitions(*sort_columns)
        )
        # Parquet prunes row groups by dictionary, or by Bloom filter when block cardinality is high.
        options = {
            "maxRecordsPerFile": FILE_ROWS,
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            f"parquet.bloom.filter.expected.ndv#{BLOCK}": ROWS_PER_GROUP,
            f"parquet.bloom.filter.fpp#{BLOCK}": 1e-6,
        }
    count_exprs = {
        "_rows": "count(*)",
        "_retracted": f"count({GONE if GONE in rows.columns else 'NULL'})",
    }
    metrics = write_parquet(rows, path, metric_exprs | count_exprs, options)
    n_rows, n_tombstones = map(metrics.pop, count_exprs)
    if has_ranges := bool(by) and sort_across and n_rows > FILE_ROWS:
        by_file = (
            spark.read.schema(f"{BLOCK} long")
            .parquet(path)
            .dropna()
            .groupBy("_metadata.file_name")
        )
        _ranges_file_path(spark, path).create_text(
            json.dumps(by_file.agg(F.min(BLOCK), F.max(BLOCK)).collect())
        )
    return Part(folder, n_rows, n_tombstones, has_ranges), metrics


def _ranges_file_path(spark: SparkSession, folder: str) -> HadoopPath:
    return HadoopPath(spark, f"{folder}/_ranges.json")
