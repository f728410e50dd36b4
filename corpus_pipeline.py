"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the
last return the ``documents`` columns and pass extra columns through unchanged, regardless of their names. Texts
are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from roadloom.llm.bpe import encode_texts
from roadloom.llm.frames import word_count
from roadloom.llm.mixing import mix_sources
from roadloom.llm.near_duplicates import drop_near_duplicates
from roadloom.llm.quality_rules import drop_low_quality
from roadloom.llm.queries import MIX_PARAMS, load, load_vocabulary
from roadloom.llm.repeats import deduplicate_passages
from roadloom.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical of prose in their language.

    Null and empty texts are dropped. A null id, language or source is allowed. Duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Identical rows are deduplicated, and null ids sort last. Texts that are null or have no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, dropping documents that lose all their words.

    Null ids sort last. Rows with the same id, including duplicate rows, are not deduplicated against each other.
    Null and empty texts pass through unchanged.
    """
    return deduplicate_passages(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of the word count.

    Null is treated as its own source, and null and empty texts count as zero words. Duplicate rows are
    sampled identically.
    """
    return mix_sources(docs, size=word_count("text"), **MIX_PARAMS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document in the mix, including copies, with token ``ids`` in place of the text.

    Null and empty texts produce no tokens, other nulls are preserved, and extra columns are dropped.
    """
    encoded = encode_texts(docs, load_vocabulary())
    return encoded.select(
        "doc_id", "lang", "source", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
