"""Read and write line tables as CSV with WKT geometry, which spatial databases import and export directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    split,
    transform,
)
from pyspark.sql.types import StringType, StructField, StructType

from roadloom.functions.geometry import ColumnOrName, point

# Common database CSV dialect: a header row, doubled quotes, significant whitespace, and \N for null.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": r"\N",
}


def to_wkt(line: ColumnOrName) -> Column:
    """Format a clean line as ``SRID=3857;LINESTRING(x y,...)`` with full coordinate precision."""
    points = transform(line, lambda p: concat_ws(" ", p.x, p.y))
    return concat(lit("SRID=3857;LINESTRING("), array_join(points, ","), lit(")"))


def from_wkt(wkt: ColumnOrName) -> Column:
    """Parse a 2D WKT LINESTRING into an array of points."""
    pairs = regexp_extract_all(wkt, lit(r"[(,]\s*([^\s,()]+\s+[^\s,()]+)"))
    coordinates = transform(
        pairs, lambda pair: split(pair, r"\s+").cast("array<double>")
    )
    return transform(coordinates, lambda xy: point(xy[0], xy[1]))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write lines as CSV. ``geometry`` must be the only nested column, and ``folder`` must not exist."""
    lines.withColumn("geometry", to_wkt("geometry")).write.options(**CSV_OPTIONS).csv(
        folder
    )


def read_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files with WKT geometry into the given schema. Empty strings remain distinct from nulls."""
    csv_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name == "geometry" else f
            for f in schema
        ]
    )
    rows = (
        spark.read.schema(csv_schema)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )
    return rows.withColumn("geometry", from_wkt("geometry"))
