import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from roadloom.llm import queries
from roadloom.workspace import materialize
from tests.llm.support import to_multiset, collect_and_check_passthrough, make_df, prose
from tests.support.tables import write_rows


def write_documents(folder, docs):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "ka",
            "source": [None, "a", "b"][doc_id % 3],
            "n_chars": len(text or ""),
        }
        for doc_id, text in docs
    ]
    write_rows(f"{folder}/documents.parquet", queries.TABLE_SCHEMAS["documents"], rows)
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(12)
    *clean_texts, repeated_passage = [
        prose(rng, 150, common=["ta", "on", "i"]) for _ in range(31)
    ]
    rows = [
        (doc_id, f"{text}\n{repeated_passage}" if doc_id in (3, 4, 5) else text)
        for doc_id, text in enumerate(clean_texts)
    ]
    duplicate_rows = [
        rows[0],
        (40, clean_texts[1]),
        (41, f"{clean_texts[2]} and so on"),
    ]
    # Synthetic low-quality documents.
    low_quality_rows = [
        (50, None),
        (51, "too short"),
        (52, clean_texts[6].upper()),
        (53, "buy now " * 90),
    ]
    folder = write_documents(tmp_path, rows + duplicate_rows + low_quality_rows)

    docs_df = queries.load(spark, folder)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == queries.load(spark, folder).dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, tokenized = stage_outputs

    assert to_multiset(filtered, "doc_id", "text") == to_multiset(rows + duplicate_rows)
    assert to_multiset(deduplicated, "doc_id", "text") == to_multiset(rows)
    expected_texts = {
        doc_id: clean_texts[doc_id] if doc_id in (4, 5) else text
        for doc_id, text in rows
    }
    assert all(
        expected_texts[row.doc_id].startswith(row.text)
        and len(expected_texts[row.doc_id]) - row.n_chars < 9
        for row in trimmed
    )
    assert (
        len(trimmed) == len(expected_texts) < len(mixed)
        and max(Counter(mixed).values()) == 2
        and set(mixed) <= set(trimmed)
    )
    decoded = (
        queries.load_vocabulary()
        .decode(pa.array([row.ids for row in tokenized]))
        .to_pylist()
    )
    assert to_multiset(zip([row.doc_id for row in tokenized], decoded)) == to_multiset(
        mixed, "doc_id", "text"
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4, None]),
        ("repeated_passages", [1, 2, 3, 3, 4, None]),
        ("source_mix", [1, 2, 3, 3, 4, None]),
        ("tokens", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, name, expected):
    rng = random.Random(13)
    duplicate_text, long_text, null_id_text = (
        prose(rng, n_words, common=["ta", "on"]) for n_words in (80, 40_000, 80)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, long_text),
        (None, null_id_text),
    ]
    docs_df = make_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in rows],
        queries.TABLE_SCHEMAS["documents"],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    doc_id_counts = Counter(
        row["doc_id"]
        for row in (
            result_df.collect()
            if name == "tokens"
            else collect_and_check_passthrough(result_df)
        )
    )
    assert (
        Counter(expected)
        <= doc_id_counts
        <= Counter(expected * (2 if name == "source_mix" else 1))
    )


def test_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
        and result_df.count() == 0
    )
