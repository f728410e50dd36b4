import math
import random
import re
from collections import Counter

import pytest
import regex

from roadloom.llm import queries
from roadloom.llm.quality_rules import (
    CHARACTER_CLASSES,
    drop_low_quality,
    evaluate_quality,
    learn_references,
    report_quality,
)
from tests.llm.support import (
    to_multiset,
    collect_and_check_passthrough,
    make_df,
    prose,
    split_words,
)

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
# Stop words for two synthetic languages.
COMMON_WORDS = {"ka": ["ta", "ta", "on", "i", "ul"], "zu": ["ze", "ze", "ör", "u"]}


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def distance(left_probs, right_probs):
    terms = [
        p * math.log2(2 * p / (p + q))
        for a, b in zip(left_probs, right_probs)
        for p, q in ((a, b), (b, a))
        if p > 0
    ]
    return math.sqrt(sum(terms) / 2)


@pytest.fixture(scope="module")
def rows():
    """Return clean documents (non-negative or null IDs) and low-quality or too-short ones (negative IDs)."""
    rng = random.Random(8)

    def make_text(language="ka", n_words=200):
        return prose(rng, n_words, common=COMMON_WORDS[language])

    clean_docs = [
        (make_text(lang, rng.choice([50, 80, 400])), lang) for lang in ["ka", "zu"] * 15
    ]
    clean_docs += [
        (make_text("zu"), None),
        (make_text("zu"), "ka"),
        (prose(rng, 90, "абвгдежз"), "rare"),
        (make_text(n_words=9000), "ka"),
    ]
    low_quality_texts = [
        make_text().upper(),
        make_text().replace(" ", "### "),
        prose(rng, 200),
        prose(rng, 200, "0123456789"),
        make_text() * 3,
    ]
    low_quality_texts += [
        None,
        "",
        " \t\n",
        make_text(n_words=49),
        "a b c",
        "a a a a",
        "a b\n\na b\n \n \na b\r\na b",
        "😀 é <&>\0",
    ]
    low_quality_texts += ["spam " * 200_000]
    rows = [(doc_id, *row) for doc_id, row in enumerate(clean_docs)] + [
        (-1 - i, text, "ka") for i, text in enumerate(low_quality_texts)
    ]
    return rows + [rows[0], (None, make_text(), "ka")]


def test_computes_metrics_distances_and_filter_decisions(spark, limits, rows):
    docs_df = make_df(spark, rows, LABELLED_DOCS_SCHEMA)
    references_df = learn_references(docs_df)
    actual = collect_and_check_passthrough(evaluate_quality(docs_df, references_df))
    assert to_multiset(actual, *METRIC_COLUMNS) == to_multiset(
        compute_base_metrics(doc_id, text) for doc_id, text, _ in rows
    )
    assert all(row["kept"] == ((row["doc_id"] or 0) >= 0) for row in actual)
    assert [
        name
        for doc_id, name in to_multiset(actual, "doc_id", "reference")
        if doc_id in (30, 31, 32)
    ] == ["zu", "zu", None]

    references_by_name = {
        reference["name"]: reference for reference in references_df.collect()
    }
    assert {
        name: reference.common_words[0]
        for name, reference in references_by_name.items()
    } == {"ka": "ta", "zu": "ze"}
    char_class_regex = regex.compile(
        "|".join(f"({pattern})" for pattern in [*CHARACTER_CLASSES.values(), "."]),
        regex.V1,
    )
    for row in (row for row in actual if row["reference"]):
        reference, words = references_by_name[row["reference"]], split_words(
            row["text"]
        )
        counts = Counter(
            match.lastindex for match in char_class_regex.finditer(row["text"])
        )
        frequencies = [
            counts[i + 1] / len(row["text"]) for i in range(char_class_regex.groups)
        ]
        assert row["class_distance"] == pytest.approx(
            distance(frequencies, reference.class_shares)
        )
        frequencies = [
            words.count(word) / len(words) for word in reference.common_words
        ]
        expected = distance(
            *[
                [*probs, 1 - sum(probs)]
                for probs in (frequencies, reference.word_shares)
            ]
        )
        assert row["word_distance"] == pytest.approx(expected)


def test_reference_texts_are_selected_by_whole_text_lexical_diversity(spark):
    rng = random.Random(3)
    diverse_suffix_rows = [
        (doc_id, "ta " * 300 + prose(rng, 300), "late") for doc_id in range(5)
    ]
    diverse_prefix_rows = [
        (doc_id, prose(rng, 30) + " ta" * 900, "early") for doc_id in range(5)
    ]
    (reference,) = learn_references(
        spark.createDataFrame(
            diverse_suffix_rows + diverse_prefix_rows, LABELLED_DOCS_SCHEMA
        )
    ).collect()
    assert (reference["name"], reference.n_documents, reference.common_words) == (
        "late",
        5,
        ["ta"],
    )
    assert reference.word_shares == pytest.approx([0.5], abs=1e-4)


def test_references_ignore_repetitive_texts_and_duplicates(spark):
    rng = random.Random(6)
    clean_rows = [
        (doc_id, prose(rng, 200, common=COMMON_WORDS["ka"]), "ka")
        for doc_id in range(20)
    ]
    # Synthetic spam: many distinct words, but every passage appears three times.
    repetitive_text = " ".join([prose(rng, 100, common=["buy", "now"])] * 3)
    docs_df = spark.createDataFrame(
        clean_rows + [clean_rows[0]] * 30 + [(-1, repetitive_text, "ka")] * 200,
        LABELLED_DOCS_SCHEMA,
    )
    assert (
        learn_references(docs_df).collect()
        == learn_references(
            spark.createDataFrame(clean_rows, LABELLED_DOCS_SCHEMA)
        ).collect()
    )
    assert to_multiset(drop_low_quality(docs_df).collect()) == to_multiset(
        clean_rows + [clean_rows[0]] * 30
    )


def test_detects_low_resource_languages_with_missing_or_wrong_labels(spark):
    rng = random.Random(9)

    def make_text(lang_index):
        return prose(
            rng,
            200,
            common=[
                chr(ord("a") + lang_index) + suffix for suffix in ("a", "on", "ul")
            ],
        )

    # Twenty synthetic languages; the last four have the fewest documents.
    labelled_rows = [
        (n, make_text(n), f"l{n}")
        for n in range(20)
        for _ in range(12 if n < 16 else 5)
    ]
    mislabelled_rows = [
        (19, make_text(19), None),
        (18, make_text(18), "l0"),
        (1, make_text(1), None),
    ] * 2
    low_quality_rows = [(-1, prose(rng, 200), None), (-2, None, "l19")]
    actual = collect_and_check_passthrough(
        report_quality(
            make_df(
                spark,
                labelled_rows + mislabelled_rows + low_quality_rows,
                LABELLED_DOCS_SCHEMA,
            )
        )
    )
    accepted_rows = [row for row in actual if row["kept"]]
    assert len(actual) == len(accepted_rows) + len(low_quality_rows)
    assert to_multiset(accepted_rows, "doc_id", "reference") == to_multiset(
        (n, f"l{n}") for n, _, _ in labelled_rows + mislabelled_rows
    )


@pytest.mark.parametrize("n_clean", [2, 12])
def test_rejects_symbol_heavy_text_regardless_of_label(spark, n_clean):
    rng = random.Random(2)
    clean_rows = [
        (doc_id, prose(rng, 200, common=COMMON_WORDS["ka"]), "ka")
        for doc_id in range(n_clean)
    ]
    clean_rows += [
        (20, prose(rng, 200, "אבגדהוזח"), "uncased"),
        (21, prose(rng, 200, common=COMMON_WORDS["ka"]), "KA"),
    ]
    # Synthetic low-quality documents, with enough under one label to form a reference profile.
    low_quality_rows = [
        (-1, prose(rng, 200, "#*$%&0123456789"), lang)
        for lang in ["ka", "KA", "it", None, *["xx"] * 6]
    ]
    assert to_multiset(
        drop_low_quality(
            spark.createDataFrame(clean_rows + low_quality_rows, LABELLED_DOCS_SCHEMA)
        ).collect()
    ) == to_multiset(clean_rows)


def test_report_matches_evaluation_with_learned_references(spark, rows):
    docs_df = make_df(spark, rows, LABELLED_DOCS_SCHEMA)
    report_df = report_quality(docs_df)
    evaluated_df = evaluate_quality(docs_df, learn_references(docs_df)).drop("text")
    assert report_df.columns == evaluated_df.columns
    assert to_multiset(report_df.collect()) == to_multiset(evaluated_df.collect())


def test_trigram_hash_collisions_do_not_count_as_repeats(spark):
    """Use 400,000 distinct trigrams, enough to produce several hash collisions."""
    text = " ".join(map(str, range(400_000))) + " 7 8 9"
    docs_df = spark.createDataFrame([(1, text, None)], LABELLED_DOCS_SCHEMA)
    assert (
        evaluate_quality(docs_df, learn_references(docs_df))
        .select("n_repeat_words")
        .first()[0]
        == 6
    )


def test_filter_returns_clean_rows_unchanged(spark, rows):
    docs_df = make_df(spark, rows, LABELLED_DOCS_SCHEMA).selectExpr(
        "*", "false AS kept"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(
        collect_and_check_passthrough(filtered_df), "doc_id", "text", "lang"
    ) == to_multiset(row for row in rows if (row[0] or 0) >= 0)


def test_empty_input(spark):
    assert (
        collect_and_check_passthrough(
            drop_low_quality(make_df(spark, [], LABELLED_DOCS_SCHEMA))
        )
        == []
    )


def test_query_matches_brute_force_and_labels(spark, larger):
    actual = queries.quality_verdicts(spark, larger.folder).collect()
    assert to_multiset(actual, *METRIC_COLUMNS) == to_multiset(
        compute_base_metrics(row["doc_id"], row["text"])
        for row in larger.rows("documents")
    )
    true_labels = {row["doc_id"]: row["quality"] for row in larger.rows("labels")}
    for label in (0, 1):
        is_correct = [
            row.kept == label
            for row in actual
            if not row.base_failed and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0
