"""Sort the suffixes of many short strings, one column of symbols at a time.

Implements the Bauer-Cox-Rosone (BCR) algorithm, with the LCP extension by Cox, Garofalo, Rosone and
Sciortino ("Lightweight LCP construction for very large collections of strings", 2016). Working from the last
column to the first, each step inserts every string's suffix starting at that column into the partial
Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array. Both are stored in a file that is
only read and written sequentially, one block at a time. Short strings are added late, which keeps the file small.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from roadloom.sources.files import open_system

BLOCK_ROWS = 1 << 17
N_SYMBOLS = 256
# LCP values are capped at this length.
MAX_LCP = 254

Block = tuple[np.ndarray, np.ndarray]


class _TransformFile:
    """File-backed storage for the partial BWT and LCP array. Each rewrite creates a new file and deletes the old."""

    def __init__(self, folder: str):
        self._system, self._folder = open_system(folder)
        self._system.create_dir(self._folder)
        self._path: str | None = None
        self._sizes: list[int] = []

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each block's starting row, symbols and LCP values."""
        block_start = 0
        with self._system.open_input_stream(self._path, compression=None) as stream:
            for size in self._sizes:
                yield block_start, *np.frombuffer(
                    stream.read_buffer(2 * size), np.uint8
                ).reshape(2, size)
                block_start += size

    def rewrite(self, blocks: Iterable[Block]) -> None:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        sizes = []
        with self._system.open_output_stream(path, compression=None) as stream:
            for symbols, lcp in blocks:
                n_parts = max(len(symbols) // BLOCK_ROWS, 1)
                for part in zip(
                    np.array_split(symbols, n_parts), np.array_split(lcp, n_parts)
                ):
                    stream.write(np.concatenate(part))
                    sizes.append(len(part[0]))
        self.close()
        self._path, self._sizes = path, sizes

    def close(self) -> None:
        if self._path:
            self._system.delete_file(self._path)


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, min_length: int, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of a collection of non-empty strings, keeping suffixes of at least ``min_length`` bytes.

    Returns their positions in ``data`` in suffix order, and the LCP of each with the preceding suffix,
    which may be shorter than ``min_length``. A suffix stops at the end of its string.
    Temporary files are stored in ``folder`` for the duration of the call.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    # Number of active strings per column. A string starts with its empty suffix, and empty suffixes sort first.
    n_active = np.cumsum(np.bincount(lengths)[::-1])[::-1]
    rows = np.arange(n_active[-1])
    string_ids = longest_first[rows]
    symbol_counts = np.zeros(N_SYMBOLS, np.int64)
    symbols = data[offsets[string_ids + 1] - 1]
    long_rows = long_positions = np.empty(0, np.int64)
    with closing(_TransformFile(folder)) as transform:
        transform.rewrite([(symbols, np.zeros_like(symbols))])
        for column in reversed(range(lengths.max())):
            symbol_counts += np.bincount(symbols, minlength=N_SYMBOLS)
            rows, lcp_rows, lcp = _extend(
                transform,
                rows,
                n_active[column] + np.cumsum(symbol_counts) - symbol_counts,
            )
            new_rows = np.arange(len(string_ids), n_active[column])
            string_ids = np.concatenate(
                [
                    longest_first[new_rows],
                    string_ids[np.argsort(symbols, kind="stable")],
                ]
            )
            rows, lcp_rows, lcp = (
                np.append(new_rows, rows),
                np.append(new_rows, lcp_rows),
                np.pad(lcp, (len(new_rows), 0)),
            )

            positions, insert_before = offsets[string_ids] + column, rows - np.arange(
                len(rows)
            )
            symbols = data[positions - 1]
            transform.rewrite(
                _insert_symbols(transform, insert_before, symbols, lcp_rows, lcp)
            )
            is_long = lengths[string_ids] - column >= min_length
            long_rows = np.concatenate(
                [
                    long_rows + np.searchsorted(insert_before, long_rows, "right"),
                    rows[is_long],
                ]
            )
            long_positions = np.concatenate([long_positions, positions[is_long]])
        order = np.argsort(long_rows)
        long_rows = long_rows[order]
        lcp_blocks = [
            lcp[_rows_in_block(long_rows, start, len(lcp))]
            for start, _, lcp in transform.blocks()
        ]
    return long_positions[order], np.concatenate(lcp_blocks)


def _rows_in_block(rows: np.ndarray, first: int, size: int) -> np.ndarray:
    """Return the entries of the sorted ``rows`` that fall in a block, relative to its start."""
    return rows[slice(*np.searchsorted(rows, [first, first + size]))] - first


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty ranges using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    ).astype(np.int64)


def _extend(
    transform: _TransformFile, active_rows: np.ndarray, bucket_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the rows of the active (last inserted) suffixes after prepending their BWT symbols (LF mapping).

    Returns the sorted new rows, the rows whose LCP changes (the new rows and their successors), and the
    updated LCP values. ``bucket_offsets`` holds the first row of the suffixes that start with each symbol.
    Two suffixes extended with the same symbol have an LCP of one plus the minimum LCP between them.
    """
    min_lcp_since_last = np.full(N_SYMBOLS, -1)
    last_was_active = np.zeros(N_SYMBOLS, bool)
    updates = []
    for block_start, symbols, lcp in transform.blocks():
        order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(
                symbols, np.arange(N_SYMBOLS, dtype=np.uint8), sorter=order
            ),
            len(order),
        )
        present_symbols = np.flatnonzero(np.diff(bounds))
        bucket_heads = bounds[present_symbols]
        bucket_tails = bounds[present_symbols + 1] - 1
        is_active = np.zeros(len(symbols), bool)
        is_active[_rows_in_block(active_rows, block_start, len(symbols))] = True
        is_active = is_active.take(order)
        is_successor = np.roll(is_active, 1)
        is_successor[bucket_heads] = last_was_active[present_symbols]

        indexes = np.flatnonzero(is_active | is_successor)
        block_rows = order[indexes]
        range_starts = order[indexes - 1] + 1
        row_symbols = symbols[block_rows].astype(np.int64)
        ranks = indexes - bounds[row_symbols]
        first_in_bucket = np.flatnonzero(ranks == 0)
        range_starts[first_in_bucket] = 0
        starts = np.concatenate([range_starts, order[bucket_tails] + 1])
        ends = np.concatenate(
            [block_rows + 1, np.full(len(bucket_tails), len(lcp) + 1)]
        )
        min_lcp, tail_lcp = np.split(
            _range_minima(np.append(lcp, np.uint8(MAX_LCP)), starts, ends),
            [len(indexes)],
        )
        min_lcp[first_in_bucket] = np.minimum(
            min_lcp[first_in_bucket], min_lcp_since_last[row_symbols[first_in_bucket]]
        )
        updates.append(
            (bucket_offsets[row_symbols] + ranks) << 9
            | np.minimum(min_lcp + 1, MAX_LCP) << 1
            | is_active[indexes]
        )

        min_lcp_since_last = np.minimum(min_lcp_since_last, lcp.min())
        min_lcp_since_last[present_symbols], last_was_active[present_symbols] = (
            tail_lcp,
            is_active[bucket_tails],
        )
        bucket_offsets = bucket_offsets + np.diff(bounds)
    updates = np.sort(np.concatenate(updates))
    lcp_rows = updates >> 9
    return (
        lcp_rows[np.flatnonzero(updates & 1)],
        lcp_rows,
        (updates >> 1).astype(np.uint8),
    )


def _insert_symbols(
    transform: _TransformFile,
    before: np.ndarray,
    new_symbols: np.ndarray,
    lcp_rows: np.ndarray,
    new_lcp: np.ndarray,
) -> Iterator[Block]:
    """Yield blocks with new symbols inserted ahead of the old rows in ``before`` and LCPs updated at ``lcp_rows``."""
    n_inserted = 0
    for block_start, symbols, lcp in transform.blocks():
        insert_end = np.searchsorted(before, block_start + len(symbols), "right")
        insert_positions = (
            before[n_inserted:insert_end]
            - block_start
            + np.arange(insert_end - n_inserted)
        )
        is_existing = np.ones(len(symbols) + len(insert_positions), bool)
        is_existing[insert_positions] = False
        merged_symbols, merged_lcp = np.empty((2, len(is_existing)), np.uint8)
        merged_symbols[is_existing], merged_lcp[is_existing] = symbols, lcp
        merged_symbols[insert_positions] = new_symbols[n_inserted:insert_end]
        block_slice = slice(
            *np.searchsorted(
                lcp_rows,
                [block_start + n_inserted, block_start + n_inserted + len(is_existing)],
            )
        )
        merged_lcp[lcp_rows[block_slice] - block_start - n_inserted] = new_lcp[
            block_slice
        ]
        yield merged_symbols, merged_lcp
        n_inserted = insert_end
