"""Logistic regression over hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Uses the FTRL-Proximal update from McMahan et al., "Ad click prediction: a view from the trenches" (2013).
The update is inherently sequential, so in each epoch every shard trains independently from the same
global state, and Spark averages the resulting deltas.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from roadloom.llm import arrays
from roadloom.llm.frames import limit_arrow_batch_size, sanitize_text
from roadloom.operators.skew import deduplicate_by_key

SHARD_EXAMPLES = 1024
# Small shards repeat their examples to reach roughly this many updates per epoch.
MIN_UPDATES = 1024
STATE_PARTITIONS = 256

_TEXTS_PER_BATCH = 128
# Deltas are summed as fixed-point integers so that the result does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24
# Byte class lookup table: 0 for whitespace, 1 for letters, digits and non-ASCII, 2 for punctuation and symbols.
_BYTE_KINDS = np.array(
    [0 if b <= 0x20 else 1 if b >= 0x80 or chr(b).isalnum() else 2 for b in range(256)],
    np.uint8,
)
# Sentinel hash for a word that repeats the previous word.
_REPEAT_MARKER = np.uint64(1)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes word n-grams of up to ``order`` words into ``2 ** bits`` features, plus a bias term.

    A word is a case-sensitive run of letters and digits, or a run of punctuation. Each feature value is the
    square root of its relative frequency among the text's n-grams, so all vectors have the same L2 norm.
    """

    bits: int = 18
    order: int = 2

    @property
    def count(self) -> int:
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' sparse feature vectors as CSR indexes, values and offsets."""
        data, offsets = arrays.flat_bytes(texts)
        starts, ends, word_offsets = arrays.find_words(_BYTE_KINDS.take(data), offsets)
        word_hashes = arrays.hash_spans(data, starts, ends)
        text_ids = arrays.counts_to_row_indexes(np.diff(word_offsets))
        alnum_indexes = np.flatnonzero(_BYTE_KINDS[data[starts]] == 1)
        word_hashes[
            alnum_indexes[
                ~arrays.run_starts(word_hashes[alnum_indexes], text_ids[alnum_indexes])
            ]
        ] = _REPEAT_MARKER

        packed_keys = [np.arange(len(texts)) << 32 | 1 << self.bits]
        for n in range(1, self.order + 1):
            positions, _ = arrays.ngram_positions(word_offsets, n)
            indexes = arrays.hash_ngrams(word_hashes, n)[positions] >> 64 - self.bits
            packed_keys.append(text_ids[positions] << 32 | indexes.view(np.int64))
        packed_keys = np.sort(np.concatenate(packed_keys))
        group_starts = np.flatnonzero(arrays.run_starts(packed_keys))
        bounds = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
        n_ngrams = np.maximum(np.diff(bounds) - 1, 1)
        offsets = np.searchsorted(group_starts, bounds)
        values = np.sqrt(
            np.diff(group_starts, append=len(packed_keys))
            / np.repeat(n_ngrams, np.diff(offsets))
        )
        values[offsets[1:] - 1] = 1.0
        return packed_keys[group_starts] & 0xFFFFFFFF, values, offsets


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters: the learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 regularisation."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indexes: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update ``z`` (adjusted gradient sums) and ``n`` (sums of squared gradients) in place for one example."""
        active_z, active_n = z[indexes], n[indexes]
        weights = self.weights(active_z, active_n)
        gradient = (_logistic((weights * values).sum()) - label) * values
        n[indexes] = new_n = active_n + gradient**2
        z[indexes] = (
            active_z
            + gradient
            - (np.sqrt(new_n) - np.sqrt(active_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class Classifier:
    features: FeatureHasher
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        indexes, values, offsets = self.features.of(texts)
        return _logistic(
            np.add.reduceat(
                self.weights[indexes] * values, offsets[:-1], dtype=np.float64
            )
        )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    id_column: str = "doc_id",
    text: str = "text",
    max_labels: int = 50_000,
    epochs: int = 3,
    features: FeatureHasher = FeatureHasher(),
    ftrl: FtrlParams = FtrlParams(),
) -> Classifier:
    """Train a classifier to predict ``labels[label]`` (0 or 1) from the full text of documents joined by id.

    At most ``max_labels`` labels are sampled by id hash, so they can be broadcast and only labelled texts
    are shuffled. Null labels and ids are dropped, multiple labels for an id are averaged, and documents are
    deduplicated by id. Null text is treated as empty. With no training examples, every score is 0.5.
    Training is deterministic regardless of row order or partitioning.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label).cast("double").alias("label")
    ).dropna()
    sample = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_labels)
    )
    n_shards = max(math.ceil(sample.count() / SHARD_EXAMPLES), 1)
    labelled = docs.select(
        col(id_column).alias("id"), sanitize_text(text).alias("text")
    ).join(broadcast(sample), "id")
    examples = (
        deduplicate_by_key(
            labelled.withColumn("turn", xxhash64("id", "text")), "id", "turn"
        )
        .select("text", "label", "turn", pmod("turn", lit(n_shards)).alias("shard"))
        .repartition(n_shards, "shard")
        .persist()
    )
    state = np.zeros((2, features.count))
    try:
        for _ in range(epochs):
            state = state + _train_epoch(examples, state, features, ftrl) / n_shards
    finally:
        examples.unpersist()
    return Classifier(features, ftrl.weights(*state).astype(np.float32))


def _train_epoch(
    examples: DataFrame, state: np.ndarray, features: FeatureHasher, ftrl: FtrlParams
) -> np.ndarray:
    """Run one epoch and return the sum of the per-shard state deltas, aggregated in ``STATE_PARTITIONS`` slices."""

    def train_shard(shard: pa.Table) -> pa.Table:
        z, n = local_state = state.copy()
        batches = shard.sort_by("turn").to_batches(_TEXTS_PER_BATCH)
        for batch in batches * max(round(MIN_UPDATES / len(shard)), 1):
            indexes, values, offsets = features.of(batch["text"])
            for (start, end), label in zip(
                pairwise(offsets), batch["label"].to_pylist()
            ):
                ftrl.update(z, n, indexes[start:end], values[start:end], label)
        delta = np.rint((local_state - state).ravel() * _FIXED_POINT_SCALE).astype(
            np.int64
        )
        return pa.table(
            {
                "part": np.arange(STATE_PARTITIONS),
                "change": np.array_split(delta, STATE_PARTITIONS),
            }
        )

    def sum_deltas(deltas: pa.Table) -> pa.Table:
        total = (
            arrays.flat_lists(deltas["change"])[0].reshape(len(deltas), -1).sum(axis=0)
        )
        return pa.table({"part": deltas["part"][:1], "change": [total]})

    schema = "part long, change array<long>"
    totals = (
        examples.groupBy("shard")
        .applyInArrow(train_shard, schema)
        .groupBy("part")
        .applyInArrow(sum_deltas, schema)
    )
    delta = arrays.flat_lists(totals.toArrow().sort_by("part")["change"])[0]
    return (
        delta.reshape(state.shape) / _FIXED_POINT_SCALE
        if len(delta)
        else np.zeros_like(state)
    )


def score_texts(
    docs: DataFrame, classifier: Classifier, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1. Null or empty text is scored by the bias alone.

    Preserves all rows, including duplicates, and overwrites any existing ``score``. Empty input gives empty output.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.probabilities(texts))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("score", score(sanitize_text(text)))
