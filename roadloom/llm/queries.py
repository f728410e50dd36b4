"""Ready-made jobs ``(spark, data_dir) -> DataFrame`` that run the corpus operators over full tables."""

from __future__ import annotations

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get, octet_length, sha2, size

from roadloom.llm import (
    alignment,
    bpe,
    classifier,
    language,
    lexical,
    licenses,
    mixing,
    near_duplicates,
    quality_rules,
    repeats,
    search,
    token_counts,
)
from roadloom.llm.frames import text_digest, sanitize_text, word_count
from roadloom.llm.sharding import assign_shards
from roadloom.sources.tables import table_path
from roadloom.workspace import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
}
VOCABULARY_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# Training mix: source weights cycle through 3, 1 and 2, with a budget of 150% of all words and at most two epochs.
MIX_PARAMS = {
    "weights": mixing.cyclic_weights(3, 1, 2),
    "budget": 1.5,
    "max_repeats": 2.0,
}


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(tokenizer_file(VOCABULARY_FILE, tokenizer_dir))


def load_tokenizer_pair(tokenizer_dir: str | None = None) -> alignment.TokenizerPair:
    sentencepiece_model = tokenizer_file(
        SENTENCEPIECE_MODEL_FILE, tokenizer_dir
    ).read_bytes()
    return alignment.TokenizerPair(load_vocabulary(tokenizer_dir), sentencepiece_model)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that also occur in an earlier document."""
    docs = load(spark, data_dir).select("doc_id", "text")
    deduplicated = repeats.remove_repeated_spans(docs, min_length=50, as_text=False)
    n_removed = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        (octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, in hash order, keeping identical texts together."""
    text = sanitize_text("text")
    docs = load(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        text_digest(text).alias("digest"),
    )
    sharded = assign_shards(
        docs, 8, size=col("size"), group=col("digest"), order=col("doc_id")
    )
    columns = [
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    ]
    return sharded.selectExpr(*columns)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match and its offsets (null if none), plus all licenses detected."""
    scanned = licenses.scan_licenses(load(spark, data_dir)).withColumn(
        "best", get("licenses", 0)
    )
    return scanned.selectExpr(
        "doc_id",
        "best.license",
        "best.dice",
        "best.ambiguous",
        "best.start AS match_start",
        "best.end AS match_end",
        "size(licenses) AS n_matches",
        "array_join(array_sort(array_distinct(licenses.license)), ',') AS all_licenses",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels from training."""
    docs = load(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = classifier.train_classifier(
        docs, load(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    predicted = (col("score") >= 0.5).cast("int")
    scored = classifier.score_texts(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    mix_plan = mixing.plan_mix(
        load(spark, data_dir), size=word_count("text"), **MIX_PARAMS
    )
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language reference, and pass/fail flag."""
    docs = load(spark, data_dir).select("doc_id", "text", "lang")
    return quality_rules.report_quality(docs).drop("lang")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by inner product, quantized to steps of 1/256."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize("embedding", 256).alias("vector")
    )
    return search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_dir)
    encoded = bpe.encode_texts(
        load(spark, data_dir).select("doc_id", "text"), vocabulary
    ).drop("text")
    return bpe.decode_ids(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group, linking pairs at 80% Jaccard similarity over five-word shingles."""
    return near_duplicates.find_near_duplicate_groups(load(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by lexical match for each benchmark item, to detect benchmark contamination."""
    return lexical.rank_documents(
        load(spark, data_dir),
        load(spark, data_dir, "benchmark"),
        k=20,
        query_id="item_id",
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize each document's token alignment between two vocabularies and score its links by corpus frequency."""
    docs = load(spark, data_dir).select("doc_id", "text")
    aligned = alignment.align_texts(docs, load_tokenizer_pair(tokenizer_dir)).drop(
        "text"
    )
    summaries = materialize(alignment.summarize_alignments(aligned).drop("alignment"))
    scored = alignment.score_links(summaries, alignment.count_links(summaries))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    merges = token_counts.MergeTable.from_file(
        tokenizer_file(VOCABULARY_FILE, tokenizer_dir)
    )
    return token_counts.count_tokens(load(spark, data_dir), merges).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > 1024).alias("over_limit"),
    )


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of a query. It reads from views named after the input tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
