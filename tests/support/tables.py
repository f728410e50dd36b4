"""Helpers for writing, reading and comparing small test tables."""

import math
from dataclasses import dataclass

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadloom import schemas

ROAD_TAGS = {"highway": "residential"}
STREET = [(0, 0), (130, 0), (260, 0)]


@dataclass(frozen=True)
class Dataset:
    folder: str

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )

    def distinct(self, name, key):
        return list({row[key]: row for row in self.rows(name)}.values())

    def sql(self, query):
        connection = duckdb.connect()
        for name in schemas.TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'")
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def write_rows(path, schema, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), path
    )


def write_tables(folder, tables):
    """Write all input tables as Parquet. Any missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLES.items():
        write_rows(f"{folder}/{name}.parquet", schema, tables.get(name, []))
    return Dataset(str(folder))


def line(*points):
    return [
        {"x": x if x is None else float(x), "y": y if y is None else float(y)}
        for x, y in points
    ]


def make_ways_df(spark, *polylines):
    """Create a DataFrame with one residential road per polyline, with IDs starting at 1."""
    return spark.createDataFrame(
        [(n, line(*points), ROAD_TAGS) for n, points in enumerate(polylines, 1)],
        schemas.WAYS,
    )


def make_side_road_log(spark, seq=1, x=130):
    """Create a change log that inserts way 9, running north from ``STREET``."""
    return spark.createDataFrame(
        [(seq, 9, None, line((x, 0), (x, 260)), ROAD_TAGS)], schemas.WAY_CHANGES
    )


def collect_rows(df):
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def close(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(close, a, b))
    return a == b
