"""Test that alignments match whole-text results from tokenizers and SentencePiece, regardless of chunking."""

import hashlib
import random
from collections import Counter
from functools import reduce
from itertools import accumulate, pairwise

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadloom.llm import alignment, queries
from roadloom.llm.alignment import IDENTITY_FRAGMENT, Fragment
from tests.llm.support import (
    EDGE_CASE_FRAGMENTS,
    to_multiset,
    collect_and_check_passthrough,
    make_df,
    prose,
)
from tests.support.tables import write_rows

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def pair():
    return queries.load_tokenizer_pair()


@pytest.fixture(scope="module")
def groups_of():
    """Return a reference function that computes a text's alignment groups as pairs of token ID lists."""
    tokenizer_a = Tokenizer.from_file(
        str(queries.tokenizer_file(queries.VOCABULARY_FILE))
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE))
    )

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ids = encoded.ids
        a_ends = {
            end: n
            for n, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
        }
        b_ends = {
            end: n
            for n, end in enumerate(
                accumulate(map(len, map(piece_to_bytes, b_ids)), initial=0)
            )
        }
        spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
        return [
            (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
            for start, end in spans
        ]

    return compute_groups


def groups_to_lists(groups):
    ids = [
        [token_id for group in groups for token_id in group[side]] for side in (0, 1)
    ]
    return ids + [[len(group[side]) for group in groups] for side in (0, 1)]


def expected_rows(docs, groups_of):
    doc_groups = [(row["doc_id"], groups_of(row["text"])) for row in docs]
    link_counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in doc_groups:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        n_best = sum(link_counts[link] == max_counts[link[1]] for link in links)
        yield doc_id, *map(len, groups_to_lists(groups)), n_best, sum(
            map(link_counts.get, links)
        ), digest


@settings(max_examples=400, deadline=None)
@for_all(TEXTS, st.integers(1, 9), st.randoms())
def test_fragment_merge_is_associative_and_matches_reference(
    pair, groups_of, text, chunk_bytes, rng
):
    fragments = [
        IDENTITY_FRAGMENT,
        *map(pair.fragment, pair.cut(text, chunk_bytes)),
        IDENTITY_FRAGMENT,
    ]
    while len(fragments) > 1:
        i = rng.randrange(len(fragments) - 1)
        fragments[i : i + 2] = [fragments[i].then(fragments[i + 1])]
    assert [values.tolist() for values in fragments[0].closed()] == groups_to_lists(
        groups_of(text)
    )


def test_chunks_can_split_groups_with_bounded_context(pair):
    text = prose(random.Random(3), 400) + " " + "x" * 5000 + " end"
    chunks = pair.cut(text, 50)
    fragments = [pair.fragment(chunk) for chunk in chunks]
    assert any(fragment.a_sizes[-1] + fragment.b_sizes[-1] for fragment in fragments)
    assert reduce(Fragment.then, fragments).a_sizes[-1] == 0
    assert sum(len(chunk.context) for chunk in chunks) < 2 * len(text)


def test_align_texts_handles_edge_cases_and_preserves_columns(
    spark, pair, groups_of, limits
):
    long_text = prose(random.Random(4), 300)
    texts = [
        None,
        "",
        " ",
        "a▁b",
        "<s> <|endoftext|>",
        long_text,
        long_text,
        f"{long_text}▁ {long_text}",
        "中" * 300,
    ]
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)]
    docs_df = make_df(spark, rows).selectExpr("*", "'old' AS alignment")
    aligned = collect_and_check_passthrough(
        alignment.align_texts(docs_df, pair, chunk_bytes=100)
    )
    actual = [
        (row["doc_id"], row["text"], list(row["alignment"].values())) for row in aligned
    ]
    assert to_multiset(actual) == to_multiset(
        [(*row, groups_to_lists(groups_of(row[1]))) for row in rows]
    )


def test_tied_links_count_as_best_and_unseen_links_score_zero(spark):
    def pack_link(a_id, b_id):
        return a_id << 32 | b_id

    observed_df = spark.createDataFrame(
        [
            ([pack_link(1, 9), pack_link(2, 9), pack_link(3, 9)],),
            ([pack_link(1, 9), pack_link(2, 9)],),
        ],
        ["links"],
    )
    input_df = make_df(
        spark,
        [
            ([pack_link(1, 9), pack_link(2, 9), pack_link(3, 9), pack_link(4, 4)],),
            (None,),
        ],
        "links array<long>",
    )
    scored = collect_and_check_passthrough(
        alignment.score_links(input_df, alignment.count_links(observed_df))
    )
    assert to_multiset(scored, "n_links", "n_best", "count_sum") == [
        (0, 0, 0),
        (4, 2, 5),
    ]


@pytest.mark.parametrize(
    "texts",
    [[], [None, "", "▁"], ["same", "same", None, prose(random.Random(5), 90_000)]],
)
def test_query_handles_edge_case_tables(spark, tmp_path, groups_of, texts):
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_rows(tmp_path / "documents.parquet", queries.TABLE_SCHEMAS["documents"], docs)
    assert to_multiset(
        queries.token_alignments(spark, str(tmp_path)).collect()
    ) == to_multiset(expected_rows(docs, groups_of))


def test_query_aligns_every_document(spark, given, groups_of):
    expected = expected_rows(given.rows("documents"), groups_of)
    assert to_multiset(
        queries.token_alignments(spark, given.folder).collect()
    ) == to_multiset(expected)
