"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A numbered JSON manifest in ``releases/`` lists the current
directories, so readers always see a consistent snapshot and never the partial output of a failed job.
Nothing is overwritten or deleted. See ``sources.parts`` for how a table's parts are merged on read.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roadloom.sources.files import HadoopPath
from roadloom.sources.parts import (
    BLOCK,
    GONE,
    PART,
    Blocks,
    Part,
    Scan,
    Table,
    write_sorted_part,
)
from roadloom.workspace import new_scratch_folder, scratch_scope, run_concurrently


class ConcurrentPublishError(RuntimeError):
    """Another job published to the same store first."""


def hashed(*columns: str) -> str:
    """Return a SQL expression that hashes columns to a block number, for keys with no useful ordering."""
    return f"xxhash64({', '.join(columns)})"


class Store:
    """A view of a store's latest release, or an earlier ``release``, plus this instance's unpublished writes.

    ``write``, ``merge`` and ``append`` stage changes in this instance; ``publish`` commits them for all readers.
    ``notes`` is a small JSON document of counters and progress that is published with the tables.
    ``written`` lists the directories this instance has created. If ``folder`` is omitted, the store uses the
    shared scratch directory and lasts until the application ends.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, release: int | None = None
    ):
        self.spark = spark
        self.folder = HadoopPath(
            spark, folder or new_scratch_folder(spark, "store")
        ).qualified()
        self.release = self._latest_release() if release is None else release
        manifest = (
            json.loads(self._manifest(self.release).read_text()) if self.release else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: Table.from_json(table)
            for name, table in manifest.get("contents", {}).items()
        }
        self.written: list[str] = []

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's part directories, oldest first. ``fold`` leaves one, readable as plain Parquet."""
        return [f"{self.folder}/{part.folder}" for part in self._table(name).parts]

    def read(self, name: str) -> DataFrame:
        return self._scan(name).rows().drop(BLOCK)

    def n_rows(self, name: str) -> int:
        """Return an upper bound on a table's row count, using only metadata."""
        return self._table(name).n_rows

    def read_blocks(
        self, name: str, blocks: Blocks, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return a superset of the rows in the given blocks, for the caller to join with its keys.

        Passing those keys as ``lookup_keys`` filters out most non-matching rows of a large table.
        """
        scan = self._scan(name, blocks)
        return scan.rows(scan.is_small(), lookup_keys).drop(BLOCK)

    def is_selective(self, name: str, n_blocks: int) -> bool:
        """Return whether a filter on ``n_blocks`` blocks is likely to skip much of the table."""
        return n_blocks <= self._table(name).most_selective_blocks

    def blocks_of(self, name: str, keys: DataFrame) -> Blocks:
        """Return the blocks that ``keys`` map to, or None if there are too many for a filter to help."""
        table = self._table(name)
        if not table.most_useful_blocks:
            return None
        key_blocks = (
            keys.select(BLOCK)
            if BLOCK in keys.columns
            else _cast_keys_to_table_types(table, keys).selectExpr(table.by)
        )
        blocks = key_blocks.dropna().distinct().take(table.most_useful_blocks + 1)
        return (
            {block for (block,) in blocks}
            if len(blocks) <= table.most_useful_blocks
            else None
        )

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Semi-join a table with ``keys`` on every column of ``keys``, which may include ``BLOCK``."""
        scan = self._scan(name, self.blocks_of(name, keys))
        rows = scan.rows(scan.is_small(), keys)
        return rows.join(
            keys, [rows[key] == keys[key] for key in keys.columns], "left_semi"
        ).drop(BLOCK)

    def snapshot(self) -> Store:
        """Return a snapshot of the current tables, for reading while this instance is being modified."""
        store_copy = copy.copy(self)
        store_copy._tables = dict(self._tables)
        return store_copy

    def clear(self) -> Store:
        """Drop all tables and notes from the next release."""
        self.notes, self._tables = {}, {}
        return self

    def forget(self, name: str) -> None:
        """Drop a table from the next release."""
        del self._tables[name]

    def reserve(self, name: str, schema: StructType | None = None) -> str:
        """Reserve a directory for the caller's output, e.g. a model. With a ``schema``, it reads as a Parquet table."""
        self._tables[name] = Table(
            schema and schema.jsonValue(), parts=[Part(self._new_folder(name))]
        )
        return self.folders(name)[0]

    def write(self, name: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Replace a table and return its stored rows. ``by`` is the SQL block expression used for lookups."""
        return self.write_measured(name, rows, by)[0]

    def write_measured(
        self, name: str, rows: DataFrame, by: str | None = None, **metric_exprs: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``write``, but also return the named aggregate metrics."""
        part, metrics = write_sorted_part(
            rows, self.folder, self._new_folder(name), by, True, metric_exprs
        )
        self._tables[name] = Table(rows.schema.jsonValue(), by, parts=[part])
        return self.read(name), metrics

    def merge(
        self,
        name: str,
        rows: DataFrame,
        delete_keys: DataFrame,
        by: str | None = None,
        unique: bool = False,
        large: bool = False,
    ) -> None:
        """Delete the stored rows that match ``delete_keys`` on all its columns, then insert ``rows``.

        Only the new rows and tombstones are written. The key columns must be the same in every merge and must
        determine a row's block. A new table computes blocks with the SQL expression ``by``, defaulting to a hash
        of the keys. Set ``unique`` if ``delete_keys`` is already deduplicated, to avoid a shuffle. Set ``large``
        if the rows span several files, to sort them up front and avoid a rewrite.
        """
        table = self._tables.get(name) or Table(
            rows.schema.jsonValue(), by or hashed(*delete_keys.columns)
        )
        if table.keys and set(table.keys) != set(delete_keys.columns):
            raise ValueError(
                f"the rows of {name!r} are replaced by {table.keys}, not by {delete_keys.columns}"
            )
        table = replace(_evolve_schema(table, rows), keys=delete_keys.columns)
        if table.parts:
            tombstones = _cast_keys_to_table_types(
                table, delete_keys if unique else delete_keys.distinct()
            ).withColumn(GONE, lit(True))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._extend(name, table, rows, sort_across=large)

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to a log table and return the number written. Missing columns are read as null."""
        return self._extend(
            name,
            _evolve_schema(
                self._tables.get(name) or Table(rows.schema.jsonValue()), rows
            ),
            rows,
        )

    def fold(self, name: str, first: int = 0) -> None:
        """Compact a table's parts, starting at index ``first``, into a single part."""
        table = self._table(name)
        scan = self._scan(name, first=first)
        rows = scan.rows() if table.by else scan.rows().drop(BLOCK)
        if first and table.keys:
            tombstones = (
                scan.retractions().drop(PART).distinct().withColumn(GONE, lit(True))
            )
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._add_part(
            name, replace(table, parts=table.parts[:first]), rows, sort_across=True
        )

    def update(self, stage_changes: Callable[[], bool]) -> Store:
        """Run ``stage_changes`` and publish its writes if it returns true. Roll back this view on failure."""
        previous_state = copy.deepcopy(self.notes), dict(self._tables)
        try:
            with scratch_scope(self.spark):
                return self.publish() if stage_changes() else self
        except BaseException:
            self.notes, self._tables = previous_state
            raise

    def publish(self) -> Store:
        contents = {name: asdict(table) for name, table in self._tables.items()}
        try:
            self._manifest(self.release + 1).create_text(
                json.dumps({"notes": self.notes, "contents": contents})
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.folder} has moved on from release {self.release}"
            ) from error
        self.release += 1
        return self

    def _extend(
        self, name: str, table: Table, rows: DataFrame, sort_across: bool = False
    ) -> int:
        n_rows = self._add_part(name, table, rows, sort_across)
        if (first := self._table(name).first_to_fold()) is not None:
            self.fold(name, first)
        return n_rows

    def _add_part(
        self, name: str, table: Table, rows: DataFrame, sort_across: bool
    ) -> int:
        if table.keys and table.parts:
            rows = rows.withColumn(PART, lit(len(table.parts)))
        part, _ = write_sorted_part(
            rows, self.folder, self._new_folder(name), table.by, sort_across, {}
        )
        self._tables[name] = (
            replace(table, parts=[*table.parts, part]) if part.n_rows else table
        )
        return part.n_rows

    def _table(self, name: str) -> Table:
        if name not in self:
            raise LookupError(f"{self.folder} has no table {name!r}")
        return self._tables[name]

    def _scan(self, name: str, blocks: Blocks = None, first: int = 0) -> Scan:
        if not self._table(name).schema:
            raise LookupError(f"{name!r} in {self.folder} is not a Parquet table")
        return Scan(self.spark, self.folder, self._table(name), blocks, first)

    def _new_folder(self, name: str) -> str:
        folder = f"{name}/{self.release + 1:08d}-{uuid.uuid4().hex[:12]}"
        self.written.append(f"{self.folder}/{folder}")
        return folder

    def _manifest(self, release: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/releases/{release:08d}.json")

    def _latest_release(self) -> int:
        """Find the latest release by binary search, avoiding a directory listing. Release numbers have no gaps."""
        low, high = 0, 1
        while self._manifest(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._manifest(mid).exists() else (low, mid)
        return low


def _cast_keys_to_table_types(table: Table, keys: DataFrame) -> DataFrame:
    """Cast keys to the table's column types, since equal numbers of different types hash differently."""
    table_schema = StructType.fromJson(table.schema)
    return keys.select(
        *[
            keys[key].cast(table_schema[key].dataType.simpleString())
            for key in keys.columns
        ]
    )


def _evolve_schema(table: Table, rows: DataFrame) -> Table:
    """Return the table with any new columns from ``rows`` added. Raises ``ValueError`` if a column's type changes."""
    schema = StructType.fromJson(table.schema)
    for field in rows.schema:
        if field.name not in schema.names:
            schema.add(field)
        elif (
            stored_type := schema[field.name].dataType.simpleString()
        ) != field.dataType.simpleString():
            raise ValueError(
                f"{field.name} is stored as {stored_type} and cannot become {field.dataType.simpleString()}"
            )
    return replace(table, schema=schema.jsonValue())


def publish_tables(folder: str | None, tables: dict[str, DataFrame]) -> Store:
    """Atomically replace the named tables of a store in a single release."""
    spark = next(iter(tables.values())).sparkSession
    store = Store(spark, folder)
    run_concurrently(
        spark, *[lambda name=name: store.write(name, tables[name]) for name in tables]
    )
    return store.publish()


def write_table(rows: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Replace one published table and return its stored rows."""
    return publish_tables(folder, {name: rows}).read(name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest release of a published table using its recorded schema."""
    return Store(spark, folder).read(name)
