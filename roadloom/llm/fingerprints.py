"""Find the fingerprints of each text that also occur in another text.

Most of a corpus is unique, so this pass lets the deduplication operators skip that content before any text
is shuffled. Each batch of texts sends its fingerprints, packed into arrays, as lookup requests to buckets of
bounded size, and responses are routed back to the batch. A fingerprint shared within a batch is sent once and
needs no response. Buckets stream their responses and keep one entry per shared fingerprint, however frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, monotonically_increasing_id

from roadloom.llm.arrays import (
    flat_lists,
    coalesce_batches,
    counts_to_offsets,
    counts_to_row_indexes,
    run_starts,
    to_lists,
)
from roadloom.llm.frames import limit_arrow_batch_size
from roadloom.workspace import measured, parallelism

BUCKET_FINGERPRINTS = 1 << 20
# Size of the hot-key bitmap in bits. A fingerprint's slot is its value modulo this size.
HOT_KEY_SLOTS = 1 << 24

# Maps a batch of texts to (passthrough columns, fingerprint count per text, flattened fingerprints).
Fingerprinter = Callable[
    [pa.RecordBatch], tuple[pa.RecordBatch, np.ndarray, np.ndarray]
]

# Responses carry only places. Requests add prints and weights, and each batch's passthrough message adds rows.
_MESSAGE_SCHEMA = "bucket long, batch long, places array<int>, prints array<int>, weights array<int>, rows binary"
# Sentinel batch id for an already reported fingerprint, which the bucket retains only to match later requests.
_RESPONSE_MARKER = -1
_INT_LIST_TYPE = pa.list_(pa.int32())
_MESSAGE_TYPES = dict(
    bucket=pa.int64(),
    batch=pa.int64(),
    places=_INT_LIST_TYPE,
    prints=_INT_LIST_TYPE,
    weights=_INT_LIST_TYPE,
    rows=pa.binary(),
)


@dataclass(frozen=True)
class SharedFingerprints:
    """``rows`` holds each text's passthrough columns plus ``shared``, the ordinals of its shared fingerprints."""

    rows: DataFrame
    n_shared: int
    _crowded: DataFrame

    def crowd_test(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a predicate matching all fingerprints above the hot-key threshold. Slot collisions also match."""
        slots = (
            self._crowded.select(explode("prints").alias("slot"))
            .distinct()
            .toArrow()["slot"]
            .to_numpy()
        )
        is_hot = np.zeros(HOT_KEY_SLOTS, bool)
        is_hot[slots] = True
        bitmap = np.packbits(is_hot, bitorder="little")
        return (
            lambda prints: bitmap[prints % HOT_KEY_SLOTS >> 3] >> (prints & 7) & 1 == 1
        )


def find_shared_fingerprints(
    texts: DataFrame,
    fingerprinter: Fingerprinter,
    schema: str,
    expected: int,
    hot_key_threshold: int | None = None,
) -> SharedFingerprints:
    """Flag fingerprints that occur in multiple rows, with no false negatives and about 1 in 4,000 false positives.

    ``schema`` declares the passthrough columns, and ``expected`` is the estimated number of fingerprints.
    """
    limit_arrow_batch_size(texts.sparkSession)
    n_buckets = max(
        -(-expected // BUCKET_FINGERPRINTS), parallelism(texts.sparkSession)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _build_lookup_requests(
                batch["serial"][0].as_py(), *fingerprinter(batch), n_buckets
            )

    # Sort so that a retried task forms the same batches and messages stay consistent across attempts.
    numbered = texts.sortWithinPartitions(*texts.columns).withColumn(
        "serial", monotonically_increasing_id()
    )
    buckets = numbered.mapInArrow(build_requests, _MESSAGE_SCHEMA).repartitionById(
        n_buckets, col("bucket").cast("int")
    )
    responses, metrics = measured(
        buckets.mapInArrow(
            lambda messages: _build_lookup_responses(messages, hot_key_threshold),
            _MESSAGE_SCHEMA,
        ),
        n="coalesce(sum(array_size(places)), 0)",
    )
    by_batch = (
        responses.filter("batch IS NOT NULL")
        .select("batch", "places", "rows")
        .groupBy("batch")
    )
    rows = by_batch.applyInArrow(
        _attach_shared_ordinals, f"{schema}, shared array<int>"
    )
    return SharedFingerprints(rows, metrics["n"], responses.filter("batch IS NULL"))


def _build_message_batch(count: int, **columns) -> pa.RecordBatch:
    all_columns = {
        name: columns.get(name, pa.nulls(count, dtype))
        for name, dtype in _MESSAGE_TYPES.items()
    }
    return pa.RecordBatch.from_pydict(all_columns, pa.schema(_MESSAGE_TYPES))


def _group_fingerprints(
    prints: np.ndarray, source_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints' sort order, each group's start and size, and whether it spans multiple sources."""
    order = np.argsort(prints)
    group_starts = np.flatnonzero(run_starts(prints[order]))
    source_ids = source_ids[order]
    is_shared = np.minimum.reduceat(source_ids, group_starts) != np.maximum.reduceat(
        source_ids, group_starts
    )
    return order, group_starts, np.diff(group_starts, append=len(order)), is_shared


def _build_lookup_requests(
    batch: int,
    rows: pa.RecordBatch,
    counts: np.ndarray,
    prints: np.ndarray,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    order, group_starts, group_sizes, is_shared = _group_fingerprints(
        prints, counts_to_row_indexes(counts)
    )
    shared_positions = order[np.repeat(is_shared, group_sizes)].astype(np.int32)
    rows = rows.append_column("count", pa.array(counts))
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), rows.schema) as stream:
        stream.write(rows)
    bucket = hash((batch, n_buckets)) % n_buckets
    yield _build_message_batch(
        1,
        bucket=[bucket],
        batch=[batch],
        places=[shared_positions],
        rows=[sink.getvalue().to_pybytes()],
    )

    weights = np.ones(len(prints), np.int32)
    weights[shared_positions] = 0
    weights[np.minimum.reduceat(order, group_starts)[is_shared]] = group_sizes[
        is_shared
    ]
    positions = np.flatnonzero(weights)
    packed_keys = np.sort(
        ((prints[positions] >> 32) % n_buckets).view(np.int64) << 32 | positions
    )
    buckets = packed_keys >> 32
    positions = packed_keys.astype(np.int32)
    group_starts = np.flatnonzero(run_starts(buckets))
    offsets = np.append(group_starts, len(positions))
    yield _build_message_batch(
        len(group_starts),
        bucket=buckets[group_starts],
        batch=np.full(len(group_starts), batch),
        places=to_lists(positions, offsets),
        prints=to_lists(prints[positions].astype(np.int32), offsets),
        weights=to_lists(weights[positions], offsets),
    )


def _build_lookup_responses(
    messages: Iterator[pa.RecordBatch], hot_key_threshold: int | None
) -> Iterator[pa.RecordBatch]:
    state = [np.empty(0, dtype) for dtype in (np.int32, np.int64, np.int32, np.int64)]
    for chunk in coalesce_batches(
        messages,
        2 * BUCKET_FINGERPRINTS,
        size=lambda batch: len(batch["places"].values),
    ):
        yield chunk.filter(chunk["rows"].is_valid())
        requests = chunk.filter(chunk["rows"].is_null())
        request_columns = [
            flat_lists(requests[name])[0] for name in ("prints", "weights", "places")
        ]
        request_columns.append(
            np.repeat(
                requests["batch"].to_numpy(),
                requests["prints"].value_lengths().to_numpy(),
            )
        )
        prints, weights, positions, batch_ids = state = [
            np.concatenate(pair) for pair in zip(state, request_columns)
        ]

        order, group_starts, group_sizes, is_shared = _group_fingerprints(
            prints, batch_ids
        )
        is_resolved = np.zeros(len(prints), bool)
        is_resolved[order[np.repeat(is_shared, group_sizes)]] = True
        unreported = np.flatnonzero(is_resolved & (batch_ids != _RESPONSE_MARKER))
        batch_starts = np.flatnonzero(run_starts(batch_ids[unreported]))
        positions_by_batch = to_lists(
            positions[unreported], np.append(batch_starts, len(unreported))
        )
        yield _build_message_batch(
            len(batch_starts),
            batch=batch_ids[unreported[batch_starts]],
            places=positions_by_batch,
        )

        representatives = order[group_starts[is_shared]]
        weights[representatives] = np.add.reduceat(weights[order], group_starts)[
            is_shared
        ]
        batch_ids[representatives], is_resolved[representatives] = (
            _RESPONSE_MARKER,
            False,
        )
        retained_indexes = np.flatnonzero(~is_resolved)
        state = [column[retained_indexes] for column in state]
    if hot_key_threshold is not None:
        prints, weights, *_ = state
        yield _build_message_batch(
            1, prints=[prints[weights > hot_key_threshold] % HOT_KEY_SLOTS]
        )


def _attach_shared_ordinals(answers: pa.Table) -> pa.Table:
    rows = pa.ipc.open_stream(answers["rows"].drop_null()[0].as_buffer()).read_all()
    offsets = counts_to_offsets(rows["count"].to_numpy())
    positions = np.sort(flat_lists(answers["places"])[0])
    positions = positions[run_starts(positions)]
    bounds = np.searchsorted(positions, offsets)
    ordinals = positions - np.repeat(offsets[:-1], np.diff(bounds))
    return rows.drop_columns("count").append_column(
        "shared", to_lists(ordinals.astype(np.int32), bounds)
    )
