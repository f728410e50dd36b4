"""Encode and decode texts with a byte-level BPE vocabulary, using tree concatenation for long texts.

A long text is recursively split in half regardless of word boundaries, and the leaves are encoded in
parallel. The encodings are then merged pairwise up the tree. A window around each split point is re-encoded,
and doubled until its first and last tokens match the existing tokens on both sides. Whether BPE keeps two
tokens separate depends only on those two, so tokens beyond such a match cannot change, and the result is
identical to encoding the whole text at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    octet_length,
    sort_array,
    struct,
)

from roadloom.llm.arrays import (
    flat_bytes,
    flat_lists,
    counts_to_offsets,
    to_binaries,
    to_lists,
)
from roadloom.llm.frames import (
    limit_arrow_batch_size,
    text_digest,
    unwrap,
    sanitize_text,
    wrap,
)
from roadloom.operators.skew import join_aggregate, deduplicate_by_key

LEAF_BYTES = 1 << 15
# Number of tokens a window must match on each side. The pre-tokenizer looks three bytes around a word
# boundary, so the middle of eight tokens is affected by neither the window's edge nor the split point.
SYNC_TOKENS = 8

# The byte-level pre-tokenizer regex. ``\s+(?!\S)`` is matched in bounded steps so that no run is too long to match.
_PRETOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,4096}(?!\S))+|\s+"""
# Bytes that vocabulary files store as the code point of the same value. The rest are mapped from U+0100 upward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoded(NamedTuple):
    content: bytes
    ids: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, plus the special tokens, which are matched wherever their text occurs."""

    tokens: pa.BinaryArray
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` unless it is standard byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_standard_bpe(spec):
            raise ValueError(
                f"{path} is not a plain byte-level BPE vocabulary with ids in the order of its merges"
            )
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = {
            token_id: (
                token.encode()
                if token in special
                else token.translate(byte_decoder).encode("latin-1")
            )
            for token, token_id in (spec["model"]["vocab"] | special).items()
        }
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            special,
        )

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "special": self.special}

    @cached_property
    def _merger(self) -> Any:
        import tiktoken

        special_ids = set(self.special.values())
        ranks = {
            token: rank
            for rank, token in enumerate(self.tokens.to_pylist())
            if token and rank not in special_ids
        }
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=_PRETOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.diff(flat_bytes(self.tokens)[1])

    def encode(self, text: str) -> np.ndarray:
        """Encode a whole text into token ids without splitting it into leaves."""
        return self._merger.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def encode_plain(self, text: str) -> np.ndarray:
        """Like ``encode``, but treat special-token strings as plain text."""
        return self._merger.encode_to_numpy(text, disallowed_special=()).view(np.int32)

    def concatenate(self, left: Encoded, right: Encoded) -> Encoded:
        """Merge two encodings into the encoding of their concatenated text."""
        n_initial = 2 * SYNC_TOKENS + max(
            (len(token.encode()) for token in self.special), default=0
        )
        n_left = n_right = n_initial
        while True:
            n_left, left_bytes = self._whole_characters(left, n_left, from_end=True)
            n_right, right_bytes = self._whole_characters(
                right, n_right, from_end=False
            )
            window_content = (
                left.content[len(left.content) - left_bytes :]
                + right.content[:right_bytes]
            )
            window_ids = self.encode(window_content.decode())
            window_head = window_ids[:SYNC_TOKENS]
            window_tail = window_ids[-SYNC_TOKENS:]
            prefix_ids, replaced_left = np.split(left.ids, [len(left.ids) - n_left])
            replaced_right, suffix_ids = np.split(right.ids, [n_right])
            left_matches = not len(prefix_ids) or np.array_equal(
                window_head, replaced_left[:SYNC_TOKENS]
            )
            right_matches = not len(suffix_ids) or np.array_equal(
                window_tail, replaced_right[-SYNC_TOKENS:]
            )
            if left_matches and right_matches:
                return Encoded(
                    left.content + right.content,
                    np.concatenate([prefix_ids, window_ids, suffix_ids]),
                )
            n_left = n_left * (1 if left_matches else 2)
            n_right = n_right * (1 if right_matches else 2)

    def _whole_characters(
        self, encoded: Encoded, n_tokens: int, from_end: bool
    ) -> tuple[int, int]:
        """Take up to ``n_tokens`` from one end, extend to a character boundary, and return token and byte counts."""
        ids = encoded.ids[::-1] if from_end else encoded.ids
        n_tokens = min(n_tokens, len(encoded.ids))
        n_bytes = int(self._lengths[ids[:n_tokens]].sum())
        while (
            n_tokens < len(ids)
            and encoded.content[-n_bytes if from_end else n_bytes] & 0xC0 == 0x80
        ):
            n_tokens, n_bytes = n_tokens + 1, n_bytes + int(
                self._lengths[ids[n_tokens]]
            )
        return n_tokens, n_bytes

    def join_leaves(self, leaves: list[Encoded]) -> Encoded:
        mid = len(leaves) // 2
        return (
            self.concatenate(
                self.join_leaves(leaves[:mid]), self.join_leaves(leaves[mid:])
            )
            if mid
            else leaves[0]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flat_lists(id_lists)
        is_known = (ids >= 0) & (ids < len(self.tokens))
        data, token_offsets = flat_bytes(
            self.tokens.take(ids[is_known].astype(np.int32, copy=False))
        )
        contents = to_binaries(
            data, token_offsets[counts_to_offsets(is_known)[offsets]]
        )
        return pa.array(
            [content.decode(errors="replace") for content in contents.to_pylist()],
            pa.string(),
        )


def _is_standard_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
    ]
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or any(model.get(option) for option in unsupported_options)
    ):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    if any(
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)]
        for pair in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))


def split_into_leaves(text: str, leaf_bytes: int) -> list[str]:
    """Recursively halve the text until each leaf is at most ``leaf_bytes`` or a single character."""
    if len(text) <= 1 or len(text.encode()) <= leaf_bytes:
        return [text]
    return split_into_leaves(text[: len(text) // 2], leaf_bytes) + split_into_leaves(
        text[len(text) // 2 :], leaf_bytes
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids. A null text is treated as empty and has no tokens.

    Texts of up to ``leaf_bytes`` are encoded without a shuffle, and longer ones once per distinct text. All rows
    are preserved, including duplicates. An existing ``ids`` column is replaced, and empty input stays empty.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _to_id_lists([vocabulary.encode(value) for value in texts.to_pylist()])

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [
                split_into_leaves(value, leaf_bytes)
                for value in batch["text"].to_pylist()
            ]
            yield batch.select(["digest"]).append_column(
                "leaves", pa.array(leaves, pa.list_(pa.string()))
            )

    @arrow_udf("array<int>")
    def merge_leaves(leaf_lists: pa.Array) -> pa.Array:
        leaves_per_text = [
            [
                Encoded(leaf["leaf"].as_py().encode(), leaf["ids"].values.to_numpy())
                for leaf in parts
            ]
            for parts in leaf_lists
        ]
        return _to_id_lists(
            [vocabulary.join_leaves(leaves).ids for leaves in leaves_per_text]
        )

    limit_arrow_batch_size(docs.sparkSession)
    wrapped_df = wrap(docs, text=sanitize_text(text_col))
    is_long = octet_length("text") > leaf_bytes
    long_df = wrapped_df.filter(is_long).withColumn("digest", text_digest(col("text")))
    leaves_df = long_df.select("digest", "text").mapInArrow(
        split_texts, "digest binary, leaves array<string>"
    )
    leaves_df = deduplicate_by_key(
        leaves_df.selectExpr("digest", "posexplode(leaves) AS (place, leaf)"),
        "digest, place",
    )
    encoded_df = leaves_df.select(
        "digest", struct("place", "leaf", encode("leaf").alias("ids")).alias("part")
    )
    grouped_df = (
        encoded_df.repartition("digest")
        .groupBy("digest")
        .agg(sort_array(collect_list("part")).alias("parts"))
    )
    merged_df = grouped_df.select("digest", merge_leaves("parts").alias("ids")).hint(
        "merge"
    )
    short_df = wrapped_df.filter(~is_long).withColumn("ids", encode("text"))
    return unwrap(short_df, "ids").union(
        unwrap(join_aggregate(long_df, merged_df, "digest"), "ids")
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each id list, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    All rows are preserved, an existing ``decoded`` column is replaced, and empty input stays empty.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded", decode(ids_col))


def _to_id_lists(encodings: list[np.ndarray]) -> pa.Array:
    return to_lists(
        np.concatenate([np.empty(0, np.int32), *encodings]),
        counts_to_offsets([len(ids) for ids in encodings]),
    )
