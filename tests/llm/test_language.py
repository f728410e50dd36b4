import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import pyarrow as pa
import pytest
import regex

from roadloom.llm import queries
from roadloom.llm.language import (
    UNSEEN_LOG_FREQUENCY,
    identify_languages,
    train_language_model,
)
from tests.llm.support import to_multiset, collect_and_check_passthrough, make_df, prose

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "lo", "mi", "ne"],
    "zu": ["zu", "ör", "ch", "mi"],
    "до": ["до", "ре", "ми"],
}


def features(word, order):
    if order <= 1:
        return list(word) if order else [word]
    return [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]


def brute_force_scores(rows, text, languages):
    def tokenize(value):
        return regex.findall(r"[\p{L}\p{M}]+", (value or "").lower())

    feature_counts = defaultdict(Counter)
    for _, training_text, language in rows:
        for order in range(6):
            feature_counts[language, order].update(
                feature
                for word in tokenize(training_text)
                for feature in features(word, order)
            )
    scores = dict.fromkeys(languages, 0.0)
    for word in tokenize(text):
        for order in (0, 5, 4, 3, 2, 1):
            known_features = [
                feature
                for feature in features(word, order)
                if any(feature in feature_counts[lang, order] for lang in languages)
            ]
            for lang in languages:
                counts = feature_counts[lang, order]
                gains = [
                    math.log10(counts[feature] / counts.total()) - UNSEEN_LOG_FREQUENCY
                    for feature in known_features
                    if feature in counts
                ]
                scores[lang] += sum(gains) / max(len(known_features), 1)
            if known_features:
                break
    return list(scores.values())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [
        (prose(rng, 15, SYLLABLES[lang]), lang) for lang in ["ka", "ka", "zu", "до"] * 2
    ]
    texts += [
        texts[0],
        (None, "ka"),
        ("", "zu"),
        ("12 !", "numbers"),
        ("unlabelled words", None),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark, rows):
    return train_language_model(make_df(spark, rows, LABELLED_DOCS_SCHEMA))


def test_log_likelihoods_match_brute_force(rows, model):
    texts = [
        rows[2][1],
        "KALOMI, kalominekalo-zuzu",
        "xzuöx xchx xöx qq",
        "ДОРЕ 7 ми",
        "",
        "漢字",
    ]
    assert model.languages[0] == "ka" and set(model.languages) == set(SYLLABLES)
    for text, scores in zip(texts, model.log_likelihoods(pa.array(texts))):
        assert list(scores) == pytest.approx(
            brute_force_scores(rows, text, model.languages), rel=1e-5
        )


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = "kalomi " * 70_000 + "дореми " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ́ ?"),
        (4, "漢字"),
        (None, "zuchör"),
        (None, "zuchör"),
        (5, mixed_language_text),
    ]
    actual = collect_and_check_passthrough(
        identify_languages(
            make_df(spark, rows).selectExpr("*", "'old' AS score"), model
        )
    )
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "ka"),
        (5, "до"),
        (None, "zu"),
        (None, "zu"),
    ]
    assert to_multiset(actual, "doc_id", "lang_pred") == expected
    assert [
        score for _, score in to_multiset(actual, "doc_id", "score")[:5]
    ] == pytest.approx([0, 0, 0, 1 / 3, 1])
    assert (
        collect_and_check_passthrough(identify_languages(make_df(spark, []), model))
        == []
    )


def test_model_respects_max_entries(spark, rows, model):
    capped_model = train_language_model(
        make_df(spark, rows, LABELLED_DOCS_SCHEMA), max_entries=300
    )
    assert 0 < len(capped_model.entry_gains) <= 300 < len(model.entry_gains)


def test_capped_model_keeps_most_frequent_words_in_memory(spark):
    rare_words = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    docs_df = make_df(
        spark,
        [(1, " ".join(["often"] * 50 + rare_words), "ka"), (2, "often", "zu")],
        LABELLED_DOCS_SCHEMA,
    )
    capped_model = train_language_model(docs_df, max_entries=500)
    assert 400 < len(capped_model.entry_gains) <= 500
    expected = [math.log10(50 / 1050) - UNSEEN_LOG_FREQUENCY, -UNSEEN_LOG_FREQUENCY]
    assert list(
        replace(capped_model, stored=None).log_likelihoods(pa.array(["often"]))[0]
    ) == pytest.approx(expected)


def test_model_at_max_entries_stays_fully_in_memory(spark, rows, model):
    exact_fit_model = train_language_model(
        make_df(spark, rows, LABELLED_DOCS_SCHEMA), max_entries=len(model.entry_gains)
    )
    assert list(exact_fit_model.entry_gains) == list(model.entry_gains)


@pytest.mark.parametrize("max_entries", [1, 300])
def test_scoring_includes_entries_beyond_max_entries(spark, rows, model, max_entries):
    texts = [
        None,
        "",
        "12",
        "漢字",
        "mi",
        "mi",
        "xmix xmimix",
        "xzuöx xchx qq",
        "KALOMI, zuzu ми ми",
    ]
    docs_df = make_df(
        spark,
        list(enumerate(texts + [word for row in rows[:4] for word in row[1].split()])),
    )
    capped_model = train_language_model(
        make_df(spark, rows, LABELLED_DOCS_SCHEMA), max_entries=max_entries
    )
    actual, expected = (
        collect_and_check_passthrough(identify_languages(docs_df, lang_model))
        for lang_model in (capped_model, model)
    )
    assert to_multiset(actual, "doc_id", "lang_pred") == to_multiset(
        expected, "doc_id", "lang_pred"
    )
    assert dict(to_multiset(actual, "doc_id", "score")) == pytest.approx(
        dict(to_multiset(expected, "doc_id", "score")), rel=1e-9
    )


def test_empty_training_set_predicts_undetermined(spark):
    result_df = identify_languages(
        make_df(spark, [(1, "words")]),
        train_language_model(make_df(spark, [], LABELLED_DOCS_SCHEMA)),
    )
    assert to_multiset(
        collect_and_check_passthrough(result_df), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_held_out_accuracy(spark, larger):
    true_labels = {row["doc_id"]: row["lang"] for row in larger.rows("documents")}
    actual = queries.document_languages(spark, larger.folder).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in actual if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
