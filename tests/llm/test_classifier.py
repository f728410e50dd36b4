import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from roadloom.llm import classifier, queries
from roadloom.llm.classifier import (
    FeatureHasher,
    FtrlParams,
    score_texts,
    train_classifier,
)
from tests.llm.support import to_multiset, collect_and_check_passthrough, make_df, prose

LABELS_SCHEMA = "doc_id bigint, good int"


def make_corpus(rng, n_docs):
    """Generate synthetic documents whose label depends only on the order of two words."""
    return [
        (
            doc_id,
            f"{prose(rng, 6)} {['bites dog', 'dog bites'][doc_id % 2]} {prose(rng, 6)}",
        )
        for doc_id in range(n_docs)
    ]


def test_ftrl_update_matches_published_formula():
    ftrl = FtrlParams(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    z = np.array([2.0, 0.2, 7.0])
    n = np.array([4.0, 1.0, 9.0])
    weight = -(2.0 - 0.3) / ((1.0 + 2.0) / 0.5 + 0.1)
    error = 1 / (1 + math.exp(-weight * 0.5)) - 1
    ftrl.update(z, n, np.array([0, 1]), np.array([0.5, 1.0]), 1.0)
    assert list(n) == pytest.approx([4 + (error / 2) ** 2, 1 + error**2, 9])
    assert list(z) == pytest.approx(
        [2 + error / 2 - (math.sqrt(n[0]) - 2) / 0.5 * weight, 0.2 + error, 7]
    )


def test_features_are_independent_of_batching():
    texts = ["a b, b b", "b", "", "b c!"]
    indexes, values, offsets = FeatureHasher().of(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        unbatched = FeatureHasher().of(pa.array([text]))
        assert list(indexes[start:end]) == list(unbatched[0]) and list(
            values[start:end]
        ) == list(unbatched[1])
        assert (unbatched[1] ** 2).sum() == pytest.approx(2 if text else 1)


def test_learns_word_order_regardless_of_partitioning(spark, limits):
    rng = random.Random(6)
    rows = make_corpus(rng, 200)
    docs_df = make_df(spark, rows + [rows[0], (None, "no id"), (900, None), (901, "")])
    edge_case_labels = [(0, 0), (None, 1), (3, None), (900, 1), (901, 0), (999, 1)]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in rows] + edge_case_labels, LABELS_SCHEMA
    )
    model = train_classifier(
        docs_df, labels_df, "good", features=FeatureHasher(bits=14)
    )
    repartitioned_model = train_classifier(
        docs_df.repartition(5), labels_df, "good", features=FeatureHasher(bits=14)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    held_out_rows = make_corpus(rng, 100) + [
        (101, "x " * 50 + "dog bites y " * 200_000)
    ]
    scored = collect_and_check_passthrough(
        score_texts(make_df(spark, held_out_rows), model)
    )
    assert all((row["score"] >= 0.5) == row["doc_id"] % 2 for row in scored) and len(
        scored
    ) == len(held_out_rows)
    (null_score,), (empty_score,) = to_multiset(
        collect_and_check_passthrough(
            score_texts(make_df(spark, [(1, None), (None, "")]), model)
        ),
        "score",
    )
    assert 0 < null_score == empty_score < 1


def unhashed_features(text):
    """Return a text's features keyed by n-gram instead of by hash."""
    words, previous = [], None
    for word in re.findall(r"[^\W_]+|[!-/:-@\[-`{-~]+", text):
        words.append("ditto mark" if word == previous else word)
        previous = word if word.isalnum() else previous
    counts = Counter([*words, *pairwise(words)])
    return {"the bias": 1.0} | {
        ngram: math.sqrt(count / counts.total()) for ngram, count in counts.items()
    }


def test_training_and_scoring_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(classifier, "MIN_UPDATES", 1)
    rng = random.Random(7)
    ftrl = FtrlParams()
    z = Counter()
    n = Counter()
    texts = [
        " ".join(rng.choices(["dog", "Dog", "bites", "é", "?!"], k=rng.randrange(9)))
        for _ in range(60)
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )

    def compute_weight(feature):
        thresholded_z = math.copysign(max(abs(z[feature]) - ftrl.l1, 0), z[feature])
        return -thresholded_z / (
            (ftrl.beta + math.sqrt(n[feature])) / ftrl.alpha + ftrl.l2
        )

    def compute_score(text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(feature) * value
                    for feature, value in unhashed_features(text).items()
                )
            )
        )

    labelled_df = docs_df.filter("doc_id < 40").selectExpr(
        "*", "int(contains(text, 'dog')) AS good"
    )
    for _, text, label, _ in (
        labelled_df.selectExpr("*", "xxhash64(doc_id, text) AS turn")
        .orderBy("turn")
        .collect()
        * 2
    ):
        error = compute_score(text) - label
        for feature, value in unhashed_features(text).items():
            gradient = error * value
            updated_n = n[feature] + (error * value) ** 2
            z[feature] += gradient - (
                math.sqrt(updated_n) - math.sqrt(n[feature])
            ) / ftrl.alpha * compute_weight(feature)
            n[feature] = updated_n
    actual = (
        score_texts(docs_df, train_classifier(docs_df, labelled_df, "good", epochs=2))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        list(map(compute_score, texts)), abs=1e-5
    )


def test_empty_training_set_and_empty_input(spark):
    model = train_classifier(
        make_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA), "good", epochs=1
    )
    assert to_multiset(
        collect_and_check_passthrough(
            score_texts(make_df(spark, [(1, "text")]), model)
        ),
        "score",
    ) == [(0.5,)]
    assert collect_and_check_passthrough(score_texts(make_df(spark, []), model)) == []


def test_held_out_accuracy(spark, larger):
    true_labels = {row["doc_id"]: row["quality"] for row in larger.rows("labels")}
    actual = queries.quality_scores(spark, larger.folder).collect()
    assert len(actual) == len(larger.rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in actual
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
