"""Count byte-level BPE tokens using vectorised, rank-ordered merges.

The distinct pre-tokens of a batch are concatenated into one ragged array of symbols. Each pass finds the
lowest-ranked pair in every sequence and merges all those pairs at once. A sequence with no mergeable pair
is finished, and its length is its token count. Counting runs within each partition, without a shuffle.

A sequence needs one pass per distinct merge, and each pass is linear in its length. Pre-tokens are therefore
first split between bytes that no merge joins, which preserves counts and breaks up long runs without spaces.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from roadloom.llm.arrays import (
    flat_bytes,
    counts_to_offsets,
    slice_by_bytes,
    row_sums,
    run_starts,
    to_binaries,
)
from roadloom.llm.bpe import Vocabulary
from roadloom.llm.frames import sanitize_text
from roadloom.llm.pretokens import pretoken_offsets

# Bytes of text processed per chunk. The working arrays take about twenty times as much memory.
PORTION_BYTES = 8 << 20
NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: each byte's symbol, the mergeable ``pairs`` by rank, and their merged symbols in ``become``.

    ``joins[a, b]`` is true if some pair's left token ends with byte ``a`` and its right token starts with ``b``.
    """

    byte_symbols: np.ndarray
    pairs: pd.Index
    become: np.ndarray
    joins: np.ndarray
    special: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str | Path) -> MergeTable:
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` unless it is plain byte-level BPE."""
        vocabulary = Vocabulary.from_file(path)
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        token_ids = [
            [model["vocab"][token] for token in (left, right, left + right)]
            for left, right in merge_pairs
        ]
        left, right, merged = np.array(token_ids, np.int32).reshape(-1, 3).T
        byte_symbols = pc.index_in(
            pa.array([bytes([byte]) for byte in range(256)]), vocabulary.tokens
        )
        if byte_symbols.null_count or (np.maximum(left, right) >= merged).any():
            raise ValueError(
                f"{path} lacks a byte, or has a merge that comes before those of its halves"
            )
        (token_bytes, offsets), joins = flat_bytes(vocabulary.tokens), np.zeros(
            (256, 256), bool
        )
        joins[token_bytes[offsets[left + 1] - 1], token_bytes[offsets[right]]] = True
        return cls(
            byte_symbols.to_numpy(),
            pd.Index(_encode_pair_keys(left, right)),
            merged,
            joins,
            tuple(vocabulary.special),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each string. ``texts`` must not contain nulls."""
        if not self.special:
            return self._count_plain(texts)
        longest_first = sorted(self.special, key=len, reverse=True)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, longest_first))
        )
        n_segments = segments.value_lengths().to_numpy()
        return (
            row_sums(
                self._count_plain(segments.flatten()), counts_to_offsets(n_segments)
            )
            + n_segments
            - 1
        )

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flat_bytes(texts)
        split_offsets = pretoken_offsets(data, offsets)
        pretokens = to_binaries(data, split_offsets).dictionary_encode()
        dictionary_bytes, dictionary_offsets = flat_bytes(pretokens.dictionary)
        boundaries = self.sequence_offsets(dictionary_bytes, dictionary_offsets)
        final_lengths = self.surviving_symbols(
            self.byte_symbols[dictionary_bytes], np.diff(boundaries)
        )
        n_tokens = row_sums(
            final_lengths, np.searchsorted(boundaries, dictionary_offsets)
        )
        return row_sums(
            n_tokens[pretokens.indices.to_numpy()],
            np.searchsorted(split_offsets, offsets),
        )

    def sequence_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token ``offsets`` plus every byte boundary that no token can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins[data[:-1], data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all possible merges to concatenated non-empty sequences and return their final lengths."""
        final_lengths = lengths.copy()
        active = np.arange(len(lengths))
        offsets = counts_to_offsets(lengths)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = NO_MERGE
        while len(active):
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & keep_mask)
            )
            merged = self.become[ranks[positions]]
            n_merges = np.diff(np.searchsorted(positions, offsets))
            keep_mask[positions + 1] = False

            # A merged symbol shifts left by one for each earlier merge and each earlier symbol of a finished sequence.
            positions -= np.arange(len(positions)) + np.repeat(
                np.cumsum(lengths * ~has_merge), n_merges
            )
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[has_merge]
            lengths = (lengths - n_merges)[has_merge]
            final_lengths[active], offsets = lengths, counts_to_offsets(lengths)
            symbols[positions] = merged
            ranks[positions] = self._ranks(
                merged, symbols.take(positions + 1, mode="wrap")
            )
            ranks[positions - 1] = self._ranks(symbols[positions - 1], merged)
            ranks[offsets[1:] - 1] = NO_MERGE
        return final_lengths

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Unknown pairs get index -1, which wraps to ``NO_MERGE`` as a uint32."""
        return self.pairs.get_indexer(_encode_pair_keys(left, right)).astype(np.uint32)


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(places: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of consecutive positions, as in ``aaaa``, starting from the left."""
    run_start_positions = np.maximum.accumulate(
        places * run_starts(places - np.arange(len(places)))
    )
    return places[(places - run_start_positions) & 1 == 0]


def count_tokens(docs: DataFrame, merges: MergeTable, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, replacing any existing column of that name.

    No prefix or suffix tokens are added, and a special token in the text counts as one token. Null and
    empty texts have 0 tokens, and malformed bytes count as U+FFFD. All rows and other columns are preserved,
    including duplicate rows; empty input gives empty output. Text length is limited only by task memory.
    """

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    merges.count(texts[chunk])
                    for chunk in slice_by_bytes(texts, PORTION_BYTES)
                ]
            )
        )

    return docs.withColumn("n_tokens", count_tokens_udf(sanitize_text(text)))
