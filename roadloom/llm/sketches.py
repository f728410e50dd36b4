"""Shingle sets and their parity sketches.

A parity sketch is a bit vector in which each shingle flips the bit selected by its hash. Shingles
that two sets share flip the same bits, so the Hamming distance of two sketches is at most the size of
the sets' symmetric difference. Similar sets differ in few shingles, and therefore in few *segments* of the
sketch. With more segments than differing shingles, some segments must match by the pigeonhole principle.

The upper 32 bits of a hash select the segment, and the lower 32 the bit within it. Each sparse segment is
stored as one 64-bit *key*. To compare whole sketches, the segments are XOR-folded together.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadloom.llm import arrays
from roadloom.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_row_indexes,
    concat_ranges,
    run_starts,
)

# Size band b holds sets of up to FIRST_BAND_SIZE * 2 ** b shingles.
FIRST_BAND_SIZE = 64
MIN_SEGMENTS = 32


class Sketches(NamedTuple):
    """Sketches for a batch of sets, one per set and size band in which it may have a match."""

    set_offsets: np.ndarray
    # Minimum number of keys that each sketch shares with the sketch of any similar set.
    needed: np.ndarray
    keys: np.ndarray
    key_offsets: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their ``n``-word shingle sets have a Jaccard similarity of at least ``threshold``."""

    n: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1"
            )

    def allows(self, difference_size, total_size):
        """Check whether sets with this symmetric difference and total size are similar. Accepts numbers or columns."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's shingles, and their offsets.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text with 1 to ``n`` words has one shingle.
        """
        data, offsets = arrays.flat_bytes(pc.ascii_lower(texts))
        starts, ends, word_offsets = arrays.find_words(
            (data != 0x20) & (data - 0x09 > 0x0D - 0x09), offsets
        )
        n_words = np.diff(word_offsets)
        n_padding = np.where(n_words > 0, np.maximum(self.n - n_words, 0), 0)
        word_hashes = np.insert(
            arrays.hash_spans(data, starts, ends),
            np.repeat(word_offsets[1:], n_padding),
            0,
        )
        positions, counts = arrays.ngram_positions(
            counts_to_offsets(n_words + n_padding), self.n
        )
        hashes = arrays.hash_ngrams(word_hashes, self.n)[positions]
        offsets = counts_to_offsets(counts)
        return arrays.distinct_per_row(hashes, offsets)[:2]

    def sketches(self, shingles: np.ndarray, offsets: np.ndarray) -> Sketches:
        """Build sketches such that two similar sets share at least ``needed`` keys in the smaller set's band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = np.diff(offsets)
        min_bands = _get_size_bands(-(-sizes * numerator // denominator))
        n_bands = np.where(sizes > 0, _get_size_bands(sizes) - min_bands + 1, 0)
        set_indexes = counts_to_row_indexes(n_bands)
        bands = concat_ranges(min_bands, n_bands)
        sizes = sizes[set_indexes]
        band_limits = FIRST_BAND_SIZE << bands
        max_difference = (
            np.minimum(sizes, band_limits) * (denominator - numerator) // numerator
        )
        n_segments = np.maximum(
            2 * band_limits * (denominator - numerator) // numerator, MIN_SEGMENTS
        )

        hashes = shingles[concat_ranges(offsets[set_indexes], sizes)]
        sketch_ids = counts_to_row_indexes(sizes)
        segment_ids = (hashes >> 32) * n_segments.view(np.uint64)[sketch_ids] >> 32
        segment_starts = np.flatnonzero(run_starts(sketch_ids, segment_ids))
        parity = np.bitwise_xor.reduceat(mix64(hashes << 32 | 1), segment_starts)
        segment_starts = segment_starts[parity != 0]
        parity = parity[parity != 0]
        band_keys = mix64(bands.view(np.uint64) + arrays.GOLDEN_GAMMA)
        keys = mix64(
            parity + band_keys[sketch_ids[segment_starts]] + segment_ids[segment_starts]
        )

        # Empty segments get no key, because every set has some. Sets that could be similar while sharing only
        # empty segments get their band's key as a fallback.
        key_counts = np.bincount(sketch_ids[segment_starts], minlength=len(set_indexes))
        is_sparse = key_counts <= max_difference
        keys = np.insert(
            keys, counts_to_offsets(key_counts)[1:][is_sparse], band_keys[is_sparse]
        )
        return Sketches(
            counts_to_offsets(n_bands),
            np.maximum(key_counts - max_difference, 1),
            keys,
            counts_to_offsets(key_counts + is_sparse),
        )


def _get_size_bands(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(FIRST_BAND_SIZE << np.arange(32), sizes)


def folded_sketches(
    shingles: np.ndarray, offsets: np.ndarray, n_words: int
) -> np.ndarray:
    """Return each set's parity sketch, XOR-folded into a row of ``n_words`` 64-bit words."""
    sketches = np.zeros((len(offsets) - 1, n_words), np.uint64)
    bit_indexes = (shingles & 0xFFFFFFFF) % (64 * n_words)
    word_indexes = counts_to_row_indexes(np.diff(offsets)) * n_words + (
        bit_indexes >> 6
    ).view(np.int64)
    np.bitwise_xor.at(
        sketches.reshape(-1), word_indexes, np.uint64(1) << (bit_indexes & 63)
    )
    return sketches
