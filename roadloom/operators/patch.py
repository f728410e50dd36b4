"""A delete-and-insert change set for a keyed table, applicable to both DataFrames and stored tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Patch(NamedTuple):
    """Delete the rows that match a row of ``replaced`` on all its columns, then insert ``rows``."""

    rows: DataFrame
    replaced: DataFrame

    @classmethod
    def upsert(cls, rows: DataFrame, *keys: str) -> Patch:
        return cls(rows, rows.select(*keys))

    def apply(self, table: DataFrame) -> DataFrame:
        return self.rows.unionByName(
            table.join(self.replaced, self.replaced.columns, "left_anti")
        )
