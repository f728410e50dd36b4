import hashlib
import os
import random
from pathlib import Path

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadloom.llm import queries
from roadloom.llm.bpe import (
    Encoded,
    Vocabulary,
    decode_ids,
    encode_texts,
    split_into_leaves,
)
from tests.llm.support import to_multiset, collect_and_check_passthrough, make_df, prose

FRAGMENTS = [
    *"a'sl 0\n\t!é漢😀 ́\0",
    "'ll",
    "'re",
    "the",
    "\n\n",
    "<|endoftext|>",
    "<|",
    "aaaaaaa",
    "-" * 31,
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def encode_with_tree(vocabulary, text, leaf_bytes):
    leaves = [
        Encoded(leaf.encode(), vocabulary.encode(leaf))
        for leaf in split_into_leaves(text, leaf_bytes)
    ]
    return vocabulary.join_leaves(leaves).ids.tolist()


@settings(max_examples=300, deadline=None, derandomize=True)
@for_all(
    runs=st.lists(
        st.tuples(
            st.sampled_from(FRAGMENTS) | st.text(max_size=3),
            st.sampled_from([1, 1, 2, 5, 70]),
        )
    ),
    leaf_bytes=st.integers(8, 300),
)
def test_tree_encoding_matches_whole_text_encoding(
    vocabulary, tokenizer, runs, leaf_bytes
):
    text = "".join(fragment * count for fragment, count in runs)
    assert (
        encode_with_tree(vocabulary, text, leaf_bytes)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "unit, count", [("a", 50_001), ("\n", 1_100_003), ("漢", 20_001), ("'s", 20_001)]
)
def test_merge_windows_expand_over_long_repeated_runs(
    vocabulary, tokenizer, unit, count
):
    text = f"x{unit * count}y"
    assert (
        encode_with_tree(vocabulary, text, 1 << 14)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoding_matches_reference_tokenizer_for_every_token(vocabulary, tokenizer):
    texts = [token.decode(errors="replace") for token in vocabulary.tokens.to_pylist()]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [vocabulary.encode(text).tolist() for text in texts] == expected


@pytest.mark.parametrize("leaf_bytes", [100, 1 << 15])
def test_round_trip_handles_edge_case_rows(spark, vocabulary, tokenizer, leaf_bytes):
    rng = random.Random(10)
    long_text = prose(rng, 12_000)
    mixed_text = "".join(rng.choices(FRAGMENTS, k=900))
    rows = [
        (1, None),
        (2, ""),
        (None, "Hello there"),
        (3, long_text),
        (3, long_text),
        (3, mixed_text),
        (4, long_text.replace(" ", "")),
    ]
    actual = collect_and_check_passthrough(
        decode_ids(
            encode_texts(make_df(spark, rows), vocabulary, leaf_bytes=leaf_bytes),
            vocabulary,
        )
    )
    expected = [
        (doc_id, text, tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in rows
    ]
    assert to_multiset(actual, "doc_id", "text", "ids", "decoded") == to_multiset(
        expected
    )


def test_decodes_arbitrary_token_ids(spark, vocabulary, tokenizer):
    rng = random.Random(11)
    id_lists = [
        rng.choices(range(rng.choice([256, 50_400])), k=12) for _ in range(300)
    ] + [[]]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, -5, 64])]
    actual = collect_and_check_passthrough(
        decode_ids(make_df(spark, rows, "doc_id bigint, ids array<int>"), vocabulary)
    )
    expected = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(id_lists)
    ]
    assert to_multiset(actual, "doc_id", "decoded") == to_multiset(
        [*expected, (-1, ""), (-2, "a")]
    )


def test_empty_input(spark, vocabulary):
    assert (
        collect_and_check_passthrough(
            decode_ids(encode_texts(make_df(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, larger, tokenizer):
    expected = []
    for row in larger.rows("documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert to_multiset(
        queries.token_round_trip(spark, larger.folder).collect()
    ) == to_multiset(expected)
