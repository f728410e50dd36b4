"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    sha2,
    split,
    struct,
    substring,
    unhex,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"
# Python tasks process one Arrow batch at a time and allocate arrays many times its size.
BATCH_BYTES = 2 << 20

_INPUT_PREFIX = "given_"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``. A text above the limit gets its own batch."""
    current = spark.conf.get(_BATCH_BYTES_CONF).removesuffix("b")
    if not current.isdigit() or int(current) > BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def sanitize_text(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings and malformed bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest to use as a grouping key for identical texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def split_words(name: str) -> Column:
    """Split a text column on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(name, r"\s"), "")


def word_count(name: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(name, lit(WORD_PATTERN)), lit(0)).cast("long")


def total_bytes(df: DataFrame, name: str) -> int:
    return df.agg(F.sum(octet_length(name))).first()[0] or 0


def wrap(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns and prefix the input columns to avoid name collisions."""
    combined = df.select(
        "*", *[column.alias(name) for name, column in working_columns.items()]
    )
    return combined.toDF(
        *[_INPUT_PREFIX + name for name in df.columns], *working_columns
    )


def unwrap(df: DataFrame, *output_columns: str) -> DataFrame:
    """Restore the input columns prefixed by ``wrap`` and append ``output_columns``, replacing any of the same name."""
    replaced = {(_INPUT_PREFIX + name).lower() for name in output_columns}
    input_columns = [
        name
        for name in df.columns
        if name.startswith(_INPUT_PREFIX) and name.lower() not in replaced
    ]
    return df.select(
        *[
            quoted(name).alias(name.removeprefix(_INPUT_PREFIX))
            for name in input_columns
        ],
        *output_columns,
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as field access."""
    return col(f"`{name.replace('`', '``')}`")


def with_columns_evaluated_once(
    df: DataFrame, **expressions: Column | str
) -> DataFrame:
    """Add columns from Column or SQL expressions, evaluating each exactly once per row.

    The optimizer inlines a projected expression into the filters and lambdas that use it, where it is
    re-evaluated for each array element. Emitting the columns through a generator prevents this.
    """
    fields = [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in expressions.items()
    ]
    return df.select("*", inline(array(struct(*fields))))
