"""Vectorized NumPy operations over the texts in an Arrow batch.

A batch is stored as one flat array of values, plus ``offsets`` marking the start of each row and the end of the last.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indexes(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the number of values per row."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of entries that differ from the previous one in any column. The first is always true."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    min_size: int,
    size: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.RecordBatch]:
    """Combine consecutive batches until each reaches ``min_size``. The last batch may be smaller."""
    buffered, buffered_size = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (buffered_size := buffered_size + size(batch)) >= min_size:
            yield pa.concat_batches(buffered)
            buffered, buffered_size = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Split non-null strings into one or more consecutive slices of at most ``n_bytes`` plus their last text."""
    split_points = np.flatnonzero(np.diff(flat_bytes(texts)[1][:-1] // n_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. An empty row sums to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_words(
    char_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word starts, ends and row offsets. A word is a run of one non-zero character class within a row."""
    is_boundary = np.empty(len(char_classes) + 1, bool)
    np.not_equal(char_classes[1:], char_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    in_word = char_classes.astype(bool, copy=False)
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    return (
        starts,
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
        np.searchsorted(starts, offsets),
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        offsets = 8 * concat_ranges(1, counts)
        blocks = (
            windows[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(blocks) + offsets.view(np.uint64)),
            counts_to_offsets(counts)[:-1],
        )
    return mix64(hashes)


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Hash every full window of ``n`` consecutive values."""
    count = max(len(values) - n + 1, 0)
    hashes = values[:count].astype(np.uint64) + GOLDEN_GAMMA
    for step in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += values[step : step + count]
    return mix64(hashes)


def ngram_positions(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of the n-grams that fit within a row, and their count per row."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, with their offsets and counts. Sorts ``values`` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.append(run_starts(values), True)
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return (
        values[run_offsets[:-1]],
        np.searchsorted(run_offsets, offsets),
        np.diff(run_offsets),
    )


def normalize_code_points(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of the strings, and their offsets.

    Characters whose Unicode category does not start with a letter in ``categories`` are mapped to 0.
    """
    code_points = np.frombuffer(
        flat_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    counts = np.bincount(code_points, minlength=1)
    lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup.take(code_points), counts_to_offsets(pc.utf8_length(texts).to_numpy())
