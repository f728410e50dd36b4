"""NumPy helpers for processing a graph partition within a single task."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class LocalGraph(NamedTuple):
    """The links of one region, with ``tail`` and ``head`` as indexes into the sorted ``vertices``.

    ``inner`` is a mask of the interior vertices, which have no links in any other region.
    """

    region: int
    rows: pa.Table
    vertices: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    inner: np.ndarray


def renumber(*ids: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Dictionary-encode id columns: return the sorted distinct ids, then each column as indexes into them."""
    unique_ids, indexes = np.unique(
        np.concatenate([column.to_numpy() for column in ids]), return_inverse=True
    )
    return unique_ids, *np.split(
        indexes, np.cumsum([len(column) for column in ids])[:-1]
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes)])


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Slice consecutive items into batches whose total size, excluding the last item, is less than ``limit``."""
    batch_starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(sizes)])]


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent list index of each value, and the flattened values."""
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def expand_outgoing_arcs(
    indptr: np.ndarray, vertices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (index into ``vertices``, arc index) for every outgoing arc, as two arrays.

    Arcs must be sorted by tail, with ``indptr`` holding the CSR offset of each vertex.
    """
    degree = indptr[vertices + 1] - indptr[vertices]
    source_idx = np.repeat(np.arange(len(vertices)), degree)
    return (
        source_idx,
        np.arange(len(source_idx))
        + (indptr[vertices] - offsets(degree)[:-1])[source_idx],
    )


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Find each element's root in a forest of parent indexes by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def hash_to_unit_interval(ids: np.ndarray) -> np.ndarray:
    """Hash each id to a deterministic pseudo-random number in [0, 1) for tie-breaking."""
    hashed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (hashed >> np.uint64(11)) / 2.0**53
