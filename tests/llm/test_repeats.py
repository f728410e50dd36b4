import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from roadloom.llm import arrays, bwt, queries
from roadloom.llm.repeats import deduplicate_passages, remove_repeated_spans
from tests.llm.support import to_multiset, collect_and_check_passthrough, make_df, prose


def brute_force_remove_repeats(rows, length=50):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    encoded_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, data in sorted(encoded_docs):
        for pos in range(len(data) - length + 1):
            first_doc_by_ngram.setdefault(data[pos : pos + length], doc_id)
    for (original_id, _), (doc_id, data) in zip(rows, encoded_docs):
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if first_doc_by_ngram[data[pos : pos + length]] < doc_id:
                mask[pos : pos + length] = b"\1" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        yield original_id, spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def make_edge_case_corpus():
    rng = random.Random(1)
    passages = [prose(rng, n) for n in (5, 7, 8, 9, 20, 60)]
    ids = rng.sample(range(-100, 100), 70)
    rows = [
        (
            doc_id,
            " ".join(
                rng.choice([*passages, prose(rng, 3), prose(rng, 12)]) for _ in range(5)
            ),
        )
        for doc_id in ids
    ]
    digits = "".join(rng.choices("0123456789", k=200))
    return rows + [
        rows[0],
        (ids[1], passages[5]),
        (None, passages[4]),
        (None, digits[120:]),
        (None, digits[120:]),
        (200, None),
        (201, ""),
        (202, digits[:100]),
        (203, f"<{digits[:49]}>"),
        (204, f"<{digits[50:100]}>"),
        (205, digits[:25]),
        (206, digits[25:50]),
        (207, digits[50:100] + digits[:50]),
        (208, "a" * 300),
        (209, "b" + "a" * 700 + "\0" * 60),
        (210, "\0" * 55 + "xy" * 200),
        (2**62, prose(rng, 30_000) + passages[5]),
    ]


@pytest.mark.parametrize("block_rows", [2, 7, 1000])
def test_columnwise_construction_sorts_all_suffixes(tmp_path, monkeypatch, block_rows):
    monkeypatch.setattr(bwt, "BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    for _ in range(25):
        strings = [
            bytes(rng.choices(b"\0ab\xf4", k=rng.randint(1, 10)))
            for _ in range(rng.randint(1, 9))
        ]
        data, offsets = arrays.flat_bytes(pa.array(strings))
        suffix_array, lcp_array = bwt.build_suffix_array(
            data, offsets, 1, f"file:{tmp_path}"
        )
        suffixes = [
            bytes(data[pos : offsets[np.searchsorted(offsets, pos, "right")]])
            for pos in suffix_array
        ]
        assert suffixes == sorted(
            string[pos:] for string in strings for pos in range(len(string))
        )
        assert list(lcp_array) == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
    assert not list(tmp_path.iterdir())


def test_removed_bytes_match_brute_force(spark, limits):
    rows = make_edge_case_corpus()
    actual = collect_and_check_passthrough(
        remove_repeated_spans(make_df(spark, rows), as_text=False)
    )
    assert to_multiset(actual, "doc_id", "spans", "kept") == to_multiset(
        brute_force_remove_repeats(rows)
    )


@pytest.mark.parametrize("length", [8, 130])
def test_custom_min_length_matches_brute_force(spark, length):
    rows = make_edge_case_corpus()[:-1]
    actual = collect_and_check_passthrough(
        remove_repeated_spans(make_df(spark, rows), min_length=length, as_text=False)
    )
    assert to_multiset(actual, "doc_id", "spans", "kept") == to_multiset(
        brute_force_remove_repeats(rows, length)
    )


def test_deduplication_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = "0123456789" * 5
    # In UTF-8, "é" and "è" share their first byte, and "é" and "ũ" share their last byte.
    rows = [
        (1, f"é{shared}é"),
        (2, f"one ũ{shared}è two"),
        (3, f" {shared}"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_df(spark, rows).selectExpr("*", "'mine' AS kept")
    deduplicated_df = deduplicate_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[0], (2, "one  two"), (4, None), (5, "")]
    assert to_multiset(
        collect_and_check_passthrough(deduplicated_df), "doc_id", "text", "kept"
    ) == [(*row, "mine") for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(remove_repeated_spans(make_df(spark, []))) == []
    )


def test_repeated_passages_query_matches_brute_force(spark, given):
    rows = [(row["doc_id"], row["text"]) for row in given.rows("documents")]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (_, text), (doc_id, spans, remaining) in zip(
            rows, brute_force_remove_repeats(rows)
        )
    ]
    assert to_multiset(
        queries.repeated_passages(spark, given.folder).collect()
    ) == to_multiset(expected)
