"""Language identification by word lookup, with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification" (2016). A word is a lower-cased run of letters and marks. Its n-grams include a
boundary marker at each end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    rint,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadloom.llm import arrays
from roadloom.llm.arrays import counts_to_offsets, counts_to_row_indexes, concat_ranges
from roadloom.llm.frames import (
    limit_arrow_batch_size,
    text_digest,
    unwrap,
    sanitize_text,
    wrap,
)
from roadloom.operators.skew import join_aggregate, with_join_hint
from roadloom.workspace import materialize_with_count, materialize

UNDETERMINED = "und"
# Log10 frequency assumed for a word or n-gram that was not seen in a language.
UNSEEN_LOG_FREQUENCY = -7.0

_WHOLE_WORD_ORDER = 0
_IS_WORD = f"`order` = {_WHOLE_WORD_ORDER}"
_WORDS_PER_BATCH = 1 << 16
_TOTALS_TYPE = pa.list_(pa.float64())
# Each row holds either a word to look up and its count ``n`` in a text, or the totals for the text's in-memory words.
_PARTIAL_SCORES_SCHEMA = pa.schema(
    dict(
        digest=pa.binary(),
        feature=pa.int64(),
        word=pa.string(),
        n=pa.int64(),
        totals=_TOTALS_TYPE,
    )
)


@dataclass(frozen=True)
class _WordSpans:
    """Words stored as spans of code points, each delimited by a 0 on both sides."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def gather(
        cls, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> _WordSpans:
        padded_starts = counts_to_offsets(lengths + 1) + 1
        padded = np.zeros(padded_starts[-1], np.uint32)
        padded[concat_ranges(padded_starts[:-1], lengths)] = code_points[
            concat_ranges(starts, lengths)
        ]
        return cls(padded, padded_starts[:-1], lengths)

    def take(self, selection: np.ndarray) -> _WordSpans:
        return _WordSpans.gather(
            self.points, self.starts[selection], self.lengths[selection]
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and word index of each n-gram of the given order."""
        counts = np.maximum(self.lengths + 3 - order, 0) if order > 1 else self.lengths
        return arrays.hash_ngrams(self.points, order)[
            concat_ranges(self.starts - (order > 1), counts)
        ], counts_to_row_indexes(counts)

    def strings(self) -> list[str]:
        return self.points.tobytes().decode("utf-32-le").split("\0")[1:-1]


def _hash_words(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return arrays.hash_spans(
        code_points.view(np.uint8), 4 * starts, 4 * (starts + lengths)
    )


def _iter_word_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of words as (code points, word starts, word lengths, text index per word)."""
    code_points, offsets = arrays.normalize_code_points(texts, "LM")
    starts, ends, word_offsets = arrays.find_words(code_points != 0, offsets)
    row_ids = counts_to_row_indexes(np.diff(word_offsets))
    for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
        chunk = slice(batch_start, batch_start + _WORDS_PER_BATCH)
        base_offset = starts[batch_start]
        yield code_points[base_offset : ends[chunk][-1]], starts[
            chunk
        ] - base_offset, ends[chunk] - starts[chunk], row_ids[chunk]


@dataclass(frozen=True)
class LanguageModel:
    """Maps each known word and n-gram to its per-language gain: its log frequency above ``UNSEEN_LOG_FREQUENCY``.

    If the model is too large for memory, only the most frequent words that fit are loaded. ``stored`` then holds
    all entries as ``feature, language, gain`` plus the n-gram ``order``, which is 0 for whole words.
    """

    languages: list[str]
    max_order: int
    features: pd.Index
    entry_offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray
    stored: DataFrame | None = None

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the sum of word gains for each text and language.

        An unknown word backs off to the mean gain of its known n-grams at the highest order with a match.
        """
        if self.stored is not None:
            raise ValueError(
                "this model is not all in memory; score texts with identify_languages"
            )
        totals = np.zeros((len(texts), len(self.languages)))
        for code_points, starts, lengths, row_ids in _iter_word_batches(texts):
            feature_ids = self.features.get_indexer(
                _hash_words(code_points, starts, lengths)
            )
            is_unknown = feature_ids < 0
            self._add(
                totals,
                row_ids[~is_unknown],
                feature_ids[~is_unknown],
                np.ones(len(feature_ids) - is_unknown.sum()),
            )
            words = _WordSpans.gather(
                code_points, starts[is_unknown], lengths[is_unknown]
            )
            row_ids = row_ids[is_unknown]
            for order in range(self.max_order, 0, -1):
                hashes, word_ids = words.ngrams(order)
                feature_ids = self.features.get_indexer(hashes)
                word_ids = word_ids[feature_ids >= 0]
                feature_ids = feature_ids[feature_ids >= 0]
                n_known = np.bincount(word_ids, minlength=len(row_ids))
                self._add(totals, row_ids[word_ids], feature_ids, 1 / n_known[word_ids])
                words = words.take(n_known == 0)
                row_ids = row_ids[n_known == 0]
        return totals

    def _add(
        self,
        totals: np.ndarray,
        row_ids: np.ndarray,
        feature_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        counts = self.entry_offsets[feature_ids + 1] - self.entry_offsets[feature_ids]
        entries = concat_ranges(self.entry_offsets[feature_ids], counts)
        flat_indexes = (
            np.repeat(row_ids * len(self.languages), counts)
            + self.entry_languages[entries]
        )
        np.add.at(
            totals.reshape(-1),
            flat_indexes,
            np.repeat(weights, counts) * self.entry_gains[entries],
        )


def count_words(
    docs: DataFrame, text: str = "text", language: str = "lang"
) -> DataFrame:
    """Return ``language, word, count`` aggregated over all rows with a non-null language."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_ids = (
                batch["language"]
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.uint64)
            )
            for code_points, starts, lengths, row_ids in _iter_word_batches(
                batch["text"]
            ):
                group_ids, unique_keys = pd.factorize(
                    _hash_words(code_points, starts, lengths) + language_ids[row_ids]
                )
                representatives = np.empty(len(unique_keys), np.int64)
                representatives[group_ids] = np.arange(len(group_ids))
                words = _WordSpans.gather(
                    code_points, starts[representatives], lengths[representatives]
                ).strings()
                columns = [
                    batch["language"].take(row_ids[representatives]),
                    words,
                    np.bincount(group_ids),
                ]
                yield pa.record_batch(columns, names=["language", "word", "count"])

    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        col(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    )
    counts = labelled.where("language IS NOT NULL").mapInArrow(
        count_batch_words, "language string, word string, count long"
    )
    return counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_order: int = 5,
    max_entries: int = 1_000_000,
) -> LanguageModel:
    """Train a model from the word and n-gram counts of all rows with a non-null language.

    Each language has an unpruned frequency table for words and for each n-gram order. At most ``max_entries`` entries
    are held in memory; larger models stay in a stored table. Duplicate rows are all counted; null texts are ignored.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code_points, starts, lengths, row_ids in _iter_word_batches(
                batch["word"]
            ):
                words = _WordSpans.gather(code_points, starts, lengths)
                yield _sum_counts(
                    batch,
                    row_ids,
                    _hash_words(code_points, starts, lengths),
                    _WHOLE_WORD_ORDER,
                )
                for order in range(1, max_order + 1):
                    hashes, word_ids = words.ngrams(order)
                    yield _sum_counts(batch, row_ids[word_ids], hashes, order)

    group_keys = ["language", "order"]
    schema = "language string, order long, feature long, count long"
    counts = count_words(docs, text, language).mapInArrow(extract_features, schema)
    counts, n_entries = materialize_with_count(
        counts.groupBy(*group_keys, "feature").agg(F.sum("count").alias("count"))
    )
    totals, n_groups = materialize_with_count(
        counts.groupBy(*group_keys).agg(F.sum("count").alias("total"))
    )
    sizes = dict(totals.groupBy("language").max("total").collect())
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    language_id = (
        array_position(lit(languages).cast("array<string>"), col("language")) - 1
    )
    gains = counts.join(
        with_join_hint(totals.withColumn("code", language_id), n_groups), group_keys
    ).selectExpr(
        "feature",
        "int(code) AS language",
        f"float(greatest(log10(count / total) - ({UNSEEN_LOG_FREQUENCY}), 0)) AS gain",
        "`order`",
    )

    fits_in_memory = n_entries <= max_entries
    in_memory_gains = (
        gains
        if fits_in_memory
        else gains.where(_IS_WORD).join(
            _select_frequent_words(counts, max_entries), "feature", "left_semi"
        )
    )
    entries = (
        in_memory_gains.drop("order")
        .toArrow()
        .sort_by([("feature", "ascending"), ("language", "ascending")])
    )
    hashes, group_starts = np.unique(entries["feature"].to_numpy(), return_index=True)
    return LanguageModel(
        languages,
        max_order,
        features=pd.Index(hashes.view(np.uint64)),
        entry_offsets=np.append(group_starts, len(entries)),
        entry_languages=entries["language"]
        .to_numpy()
        .astype(np.min_scalar_type(len(languages))),
        entry_gains=entries["gain"].to_numpy(),
        stored=None if fits_in_memory else gains,
    )


def _select_frequent_words(counts: DataFrame, max_entries: int) -> DataFrame:
    """Return the ``feature`` of the most frequent words whose entries across all languages fit in ``max_entries``.

    Words are binned by log count, and each bin is subdivided by hash. This gives fewer than 10,000 bins
    for any corpus, and only the bin sizes are collected to the driver.
    """
    bin_expr = expr("floor(8 * log2(sum(count))) * 16 + pmod(feature, 16) AS grade")
    words = materialize(
        counts.where(_IS_WORD)
        .groupBy("feature")
        .agg(bin_expr, expr("count(*) AS n_entries"))
    )
    bin_sizes = sorted(words.groupBy("grade").sum("n_entries").collect(), reverse=True)
    cumulative_sizes = zip(bin_sizes, accumulate(size for _, size in bin_sizes))
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), n_entries in cumulative_sizes
            if n_entries > max_entries
        ),
        -1,
    )
    return words.where(col("grade") > cutoff_bin).select("feature")


def _sum_counts(
    words: pa.RecordBatch, row_ids: np.ndarray, hashes: np.ndarray, order: int
) -> pa.RecordBatch:
    """Sum the counts of the words at ``row_ids`` by language and feature."""
    language_ids = (
        words["language"].dictionary_encode().indices.to_numpy().astype(np.uint64)
    )
    group_ids, unique_keys = pd.factorize(hashes + language_ids[row_ids])
    representatives = np.empty(len(unique_keys), np.int64)
    sums = np.zeros(len(unique_keys), np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    np.add.at(sums, group_ids, words["count"].to_numpy()[row_ids])
    columns = [
        words["language"].take(row_ids[representatives]),
        np.full(len(sums), order),
        hashes[representatives].view(np.int64),
        sums,
    ]
    return pa.record_batch(columns, names=["language", "order", "feature", "count"])


def _lookup_stored_gains(
    words: DataFrame, stored_gains: DataFrame, max_order: int
) -> DataFrame:
    """Return ``feature, language, gain`` per word, backing off to the mean gain of its highest-order known n-grams.

    Unknown words are deduplicated before lookup, and back off to shorter n-grams only if no longer one matches.
    """

    def extract_ngrams(
        order: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code_points, starts, lengths, row_ids in _iter_word_batches(
                batch["word"]
            ):
                hashes, word_ids = _WordSpans.gather(
                    code_points, starts, lengths
                ).ngrams(order)
                _, first_indexes, counts = np.unique(
                    hashes + word_ids.astype(np.uint64),
                    return_index=True,
                    return_counts=True,
                )
                columns = [
                    batch["feature"].take(row_ids[word_ids[first_indexes]]),
                    hashes[first_indexes].view(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, names=["whole", "feature", "n"])

    gains = stored_gains.where(_IS_WORD).drop("order")
    unknown_words, n_unknown = materialize_with_count(
        words.select("feature", "word").join(gains, "feature", "left_anti").distinct()
    )
    for order in range(max_order, 0, -1):
        if not n_unknown:
            break
        by_feature = stored_gains.where(col("order") == order).groupBy("feature")
        entries = by_feature.agg(
            collect_list(struct("language", "gain")).alias("entries")
        )
        ngrams = unknown_words.mapInArrow(
            partial(extract_ngrams, order), "whole long, feature long, n long"
        )
        known_ngrams = join_aggregate(ngrams, entries, "feature").selectExpr(
            "*", "sum(n) OVER (PARTITION BY whole) AS n_known"
        )
        by_language = known_ngrams.selectExpr(
            "whole AS feature", "n", "n_known", "inline(entries)"
        )
        mean_gain = expr("sum(double(gain) * n) / max(n_known) AS gain")
        backoff_gains = materialize(
            by_language.groupBy("feature", "language").agg(mean_gain)
        )
        gains = gains.unionByName(backoff_gains)
        unknown_words, n_unknown = materialize_with_count(
            unknown_words.join(backoff_gains, "feature", "left_anti")
        )
    return gains


def _compute_likelihoods_with_lookup(
    texts: DataFrame, in_memory_model: LanguageModel, stored_gains: DataFrame
) -> DataFrame:
    """Return ``digest``, in-memory ``totals`` and looked-up ``gains`` for each distinct text containing a letter.

    Only counts of words not in memory are shuffled, never full texts, so ``gains`` is summed over all ``copies``.
    """

    def compute_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (batch.filter(_have_letters(batch["text"])) for batch in batches):
            totals = np.zeros((len(batch), len(in_memory_model.languages)))
            for code_points, starts, lengths, row_ids in _iter_word_batches(
                batch["text"]
            ):
                hashes = _hash_words(code_points, starts, lengths)
                feature_ids = in_memory_model.features.get_indexer(hashes)
                is_hit = feature_ids >= 0
                misses = np.flatnonzero(feature_ids < 0)
                in_memory_model._add(
                    totals, row_ids[is_hit], feature_ids[is_hit], np.ones(is_hit.sum())
                )
                keys = hashes[misses] + row_ids[misses].astype(np.uint64)
                _, first_indexes, counts = np.unique(
                    keys, return_index=True, return_counts=True
                )
                misses = misses[np.sort(first_indexes)]
                counts = counts[np.argsort(first_indexes)]
                words = _WordSpans.gather(
                    code_points, starts[misses], lengths[misses]
                ).strings()
                columns = [
                    hashes[misses].view(np.int64),
                    words,
                    counts,
                    pa.nulls(len(misses), _TOTALS_TYPE),
                ]
                yield pa.record_batch(
                    [batch["digest"].take(row_ids[misses]), *columns],
                    _PARTIAL_SCORES_SCHEMA,
                )
            by_text = arrays.to_lists(
                totals.ravel(),
                np.arange(len(batch) + 1) * len(in_memory_model.languages),
            )
            null_columns = [
                pa.nulls(len(batch), dtype)
                for dtype in _PARTIAL_SCORES_SCHEMA.types[1:-1]
            ]
            yield pa.record_batch(
                [batch["digest"], *null_columns, by_text], _PARTIAL_SCORES_SCHEMA
            )

    partial_scores = materialize(
        texts.select("digest", "text").mapInArrow(
            compute_partial_scores, from_arrow_schema(_PARTIAL_SCORES_SCHEMA)
        )
    )
    words = partial_scores.where("feature IS NOT NULL")
    joined = join_aggregate(
        words.drop("word", "totals"),
        _lookup_stored_gains(words, stored_gains, in_memory_model.max_order),
        "feature",
    )
    sums = joined.groupBy("digest", "language").agg(
        _exact_sum("gain * double(n)").alias("gain")
    )
    gains = sums.groupBy("digest").agg(
        collect_list(struct("language", "gain")).alias("gains")
    )
    by_text = partial_scores.where("feature IS NULL").groupBy("digest")
    return by_text.agg(expr("min(totals) AS totals"), expr("count(*) AS copies")).join(
        gains, "digest", "left"
    )


def _exact_sum(sql: str) -> Column:
    """Sum in fixed point with 36 fractional bits. Addition is exact up to 2^17, so row order does not matter."""
    return F.sum(rint(expr(sql) * 2.0**36)) / 2.0**36


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its probability.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties (e.g. for an unknown script) resolve to the language with the most training text. Preserves all rows,
    including duplicates, and overwrites existing columns of the same name. Empty input gives empty output.
    """
    in_memory_model = replace(model, stored=None)
    languages = model.languages

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        has_letter = _have_letters(texts)
        return _pick_most_likely_languages(
            has_letter, in_memory_model.log_likelihoods(texts)[has_letter], languages
        )

    @arrow_udf("lang_pred string, score double")
    def predict_from_partial_scores(
        in_memory_totals: pa.Array, gains: pa.Array, copies: pa.Array
    ) -> pa.Array:
        has_letter = copies.is_valid().to_numpy(zero_copy_only=False)
        totals = (
            arrays.flat_lists(in_memory_totals)[0]
            .reshape(has_letter.sum(), len(languages))
            .copy()
        )
        row_ids = counts_to_row_indexes(
            gains.value_lengths().fill_null(0).to_numpy()[has_letter]
        )
        language_ids, values = (field.to_numpy() for field in gains.flatten().flatten())
        totals[row_ids, language_ids] += values / copies.drop_null().to_numpy()[row_ids]
        return _pick_most_likely_languages(has_letter, totals, languages)

    limit_arrow_batch_size(docs.sparkSession)
    if model.stored is None:
        df = wrap(docs, found=predict(sanitize_text(text)))
    else:
        df = wrap(
            docs, text=sanitize_text(text), digest=text_digest(sanitize_text(text))
        )
        df = join_aggregate(
            df,
            _compute_likelihoods_with_lookup(df, in_memory_model, model.stored),
            "digest",
            "left",
        )
        df = df.withColumn(
            "found", predict_from_partial_scores("totals", "gains", "copies")
        )
    return unwrap(df.select("*", "found.*"), "lang_pred", "score")


def _have_letters(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, value)) for value in texts.to_pylist()], bool)


def _pick_most_likely_languages(
    has_letter: np.ndarray, totals: np.ndarray, languages: list[str]
) -> pa.Array:
    """Return each text's predicted language and probability. ``totals`` has rows only for texts containing a letter."""
    predicted_ids = np.full(len(has_letter), len(languages))
    score = np.zeros(len(has_letter))
    if languages:
        predicted_ids[has_letter] = totals.argmax(axis=1)
        score[has_letter] = 1 / (
            10 ** (totals - totals.max(axis=1, keepdims=True))
        ).sum(axis=1)
    names = pa.array([*languages, UNDETERMINED]).take(predicted_ids)
    return pa.StructArray.from_arrays([names, score], ["lang_pred", "score"])
