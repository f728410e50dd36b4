"""Synthetic corpus generators and assertion helpers shared by the operator tests."""

import random
import re

import duckdb

from roadloom.llm import queries

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = "doc variant content digest component node row given_text words name position marks a.b b`c".split()
# Text fragments that trigger tokenizer-specific boundary rules.
EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x00\x1c\x85\xa0\u3000'!.1½aAsé中😀",
    *(
        "  ",
        "'s",
        "'re",
        "'ll",
        "'l",
        " the",
        "ing",
        ");\r",
        "e\u0301",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
        "<|endof",
    ),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    rng: random.Random,
    n_words,
    syllables=tuple("ka lo mi ne tu ré sa po vi du".split()),
    common=(),
):
    """Generate synthetic text, sampling about a third of the words from ``common`` if provided."""

    def random_word():
        return (
            rng.choice(common)
            if common and rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(random_word() for _ in range(n_words))


def make_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame and append ``CONFLICTING_COLUMNS``, each holding its own name as a literal."""
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", *[f"'{name}'" for name in CONFLICTING_COLUMNS]).toDF(
        *df.columns, *CONFLICTING_COLUMNS
    )


def collect_and_check_passthrough(df):
    """Assert that the conflicting columns are unchanged and return the rows as dicts without them."""
    rows = [row.asDict(recursive=True) for row in df.collect()]
    assert all(df.columns.count(name) == 1 for name in CONFLICTING_COLUMNS)
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def to_multiset(rows, *columns):
    """Return a sorted list of row tuples for order-independent comparison, optionally selecting ``columns``."""
    return sorted(
        (
            tuple(row[column] for column in columns) if columns else tuple(row)
            for row in rows
        ),
        key=repr,
    )


def run_equivalent_sql(dataset, query_name):
    conn = duckdb.connect()
    for table in queries.TABLE_SCHEMAS:
        conn.sql(f"CREATE VIEW {table} AS FROM '{dataset.folder}/{table}.parquet'")
    return conn.sql(queries.equivalent_sql(query_name)).fetchall()
