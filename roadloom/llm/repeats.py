"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

A *window* is a substring of ``min_length`` bytes, and its *anchor* is its minimizer: the minimum hash of the
shorter substrings it contains. Identical windows have identical anchors, so texts are split into overlapping
*pieces* (runs of windows with the same anchor), which are partitioned by anchor. This produces the many short
strings that the column-wise construction in ``bwt`` needs, and lets each task process its pieces independently.
Pieces whose anchor occurs in no other text cannot contain a repeat and are not shuffled. Anchors are only
partition keys; windows are compared by their bytes. Duplicate texts (identified by digest) and duplicate pieces
are added to a suffix array's collection once, under their earliest document. Anchors left with a single piece
are skipped, since there is nothing to compare against.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from roadloom.llm import arrays, bwt
from roadloom.llm.arrays import (
    flat_bytes,
    flat_lists,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)
from roadloom.llm.fingerprints import find_shared_fingerprints
from roadloom.llm.frames import (
    WORD_PATTERN,
    with_columns_evaluated_once,
    quoted,
    text_digest,
    total_bytes,
    unwrap,
    sanitize_text,
    wrap,
)
from roadloom.operators.skew import join_aggregate, deduplicate_by_key
from roadloom.sources.files import HadoopPath
from roadloom.workspace import (
    materialize,
    parallelism,
    new_scratch_folder,
    run_concurrently,
)

# Target number of pieces per suffix array and per task.
COLLECTION_PIECES = 1 << 14
TASK_PIECES = 1 << 17
# Anchors above this frequency are hot keys. Their pieces are split into single windows and partitioned by window hash.
CROWD_PIECES = 1 << 14

_HASH_BATCH_SIZE = 1 << 15
_MAX_DOC_ID = (1 << 63) - 1
# Document ids may not be unique, so the key also includes a hash of the text.
_TEXT_KEY = ["doc", "variant"]
# A null ``piece`` marks a span that is already known to be a repeat.
_PIECE_SCHEMA = pa.schema(
    {
        "route": pa.uint32(),
        "doc": pa.int64(),
        "variant": pa.int64(),
        "span": pa.int64(),
        "piece": pa.binary(),
    }
)
_PACKED_BATCH_SCHEMA = "task int, size int, packed binary"
_MARKS_SCHEMA = "doc long, variant long, marks array<long>"


def remove_repeated_spans(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_length: int = 50,
    as_text: bool = True,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    Adds ``spans`` (the maximal removed ranges, as ``start`` and ``end`` UTF-8 byte offsets) and ``kept`` (the
    remaining content). With ``as_text``, spans are expanded to character boundaries and ``kept`` is a string;
    otherwise it is binary. Substrings are matched against the original input and never cross document boundaries.

    All rows are returned. Null text is treated as empty, and texts shorter than ``min_length`` bytes are unchanged.
    Rows with the same id, including duplicate rows, are not deduplicated against each other. Null ids sort last.
    Repeats within a single document are preserved. Added columns overwrite existing columns of the same name,
    and empty input produces empty output.
    """
    if not 8 <= min_length <= bwt.MAX_LCP:
        raise ValueError(f"min_length must be from 8 to {bwt.MAX_LCP}")
    content = sanitize_text(text).cast("binary")
    doc_id = coalesce(col(id_column).cast("long"), lit(_MAX_DOC_ID))
    df = wrap(docs, doc=doc_id, variant=xxhash64(text), content=content)
    texts = df.select(*_TEXT_KEY, "content")
    # Both consumers of the distinct texts reuse the same shuffle.
    distinct_texts = deduplicate_by_key(texts, ", ".join(_TEXT_KEY))
    repeated_ranges = _find_repeated_ranges(
        texts, distinct_texts, total_bytes(docs, text), min_length
    )

    @arrow_udf("spans array<struct<start: int, end: int>>, kept binary")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans(contents, span_lists, as_text)

    joined = df.drop("content").join(
        distinct_texts.join(repeated_ranges.hint("merge"), _TEXT_KEY, "left").hint(
            "merge"
        ),
        _TEXT_KEY,
    )
    output_columns = {
        "spans": col("cut.spans"),
        "kept": col("cut.kept").cast("string" if as_text else "binary"),
    }
    return unwrap(
        joined.withColumn("cut", remove_spans_udf("content", "marks")).withColumns(
            output_columns
        ),
        *output_columns,
    )


def deduplicate_passages(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_length: int = 50
) -> DataFrame:
    """Replace each text with its ``remove_repeated_spans`` output and drop rows that lose all their words.

    Null text stays null.
    """
    df = wrap(docs, doc_id=col(id_column), text=col(text), has_text=isnotnull(text))
    deduplicated = with_columns_evaluated_once(
        remove_repeated_spans(df, min_length=min_length),
        left="kept",
        n_spans="size(spans)",
    )
    deduplicated = deduplicated.filter(
        (col("n_spans") == 0) | col("left").rlike(WORD_PATTERN)
    )
    deduplicated = unwrap(
        deduplicated.withColumn(text, when(col("has_text"), col("left"))), text
    )
    return deduplicated.select(*map(quoted, docs.columns))


def _find_repeated_ranges(
    texts: DataFrame, distinct_texts: DataFrame, n_bytes: int, min_length: int
) -> DataFrame:
    """Return one row per text with repeats, where ``marks`` holds their packed, possibly overlapping byte ranges."""
    spark = texts.sparkSession

    def compute_anchors(
        batch: pa.RecordBatch,
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        _, _, anchors, piece_offsets = _split_into_pieces(
            *flat_bytes(batch["content"]), min_length
        )
        return (
            batch.drop_columns(["content", "serial"]),
            np.diff(piece_offsets),
            anchors,
        )

    estimated_pieces = 2 * n_bytes // _windows_per_piece(min_length)
    digest = text_digest(col("content")).alias("digest")
    length = F.length("content").alias("n")
    texts_with_metadata = texts.select(*_TEXT_KEY, digest, length, "content")
    shared_fingerprints = find_shared_fingerprints(
        texts_with_metadata,
        compute_anchors,
        "doc long, variant long, digest binary, n int",
        estimated_pieces,
        CROWD_PIECES,
    )
    texts_with_shared_anchors = shared_fingerprints.rows.filter("size(shared) > 0")
    candidates, is_hot_anchor = run_concurrently(
        spark,
        partial(materialize, texts_with_shared_anchors),
        shared_fingerprints.crowd_test,
    )
    candidates = join_aggregate(
        candidates,
        candidates.groupBy("digest").agg(F.min("doc").alias("first")),
        "digest",
    )
    exact_duplicates = candidates.filter("doc > first").selectExpr(
        *_TEXT_KEY, "array(bigint(n)) AS marks"
    )
    originals = deduplicate_by_key(
        candidates.filter("doc = first").select(*_TEXT_KEY, "shared"),
        ", ".join(_TEXT_KEY),
    )

    n_tasks = max(parallelism(spark), shared_fingerprints.n_shared // TASK_PIECES)

    def partition_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_batches = (
            piece_batch
            for batch in batches
            for piece_batch in _extract_shared_pieces(batch, is_hot_anchor, min_length)
        )
        for pieces in arrays.coalesce_batches(piece_batches, TASK_PIECES // 2):
            yield _pack_pieces_by_task(
                pa.concat_batches(_deduplicate_pieces(pieces)), n_tasks
            )

    scratch_folder = HadoopPath(
        spark, new_scratch_folder(spark, "transforms")
    ).qualified()
    return (
        distinct_texts.join(originals.hint("merge"), _TEXT_KEY)
        .mapInArrow(partition_pieces, _PACKED_BATCH_SCHEMA)
        .repartitionById(n_tasks, "task")
        .mapInArrow(
            partial(_mark_repeats, min_length=min_length, folder=scratch_folder),
            _MARKS_SCHEMA,
        )
        .union(exact_duplicates)
        .repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY)
        .agg(flatten(collect_list("marks")).alias("marks"))
    )


def _anchor_bytes(min_length: int) -> int:
    return 8 * max(min_length // 16, 1)


def _windows_per_piece(min_length: int) -> int:
    return min_length - _anchor_bytes(min_length) + 1


def _window_anchors(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return the anchor of each window in ``data``, which must contain at least one window."""
    block_hashes = arrays.sliding_uint64(data) * arrays.GOLDEN_GAMMA
    n_hashes = len(data) - _anchor_bytes(min_length) + 1
    hashes = block_hashes[:n_hashes].copy()
    for offset in range(8, _anchor_bytes(min_length), 8):
        hashes ^= hashes >> 29
        hashes += block_hashes[offset : offset + n_hashes]
        hashes *= arrays.GOLDEN_GAMMA
    n_covered = 1
    while step := min(n_covered, _windows_per_piece(min_length) - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's start, window count and anchor, plus each text's offset into those arrays."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    previous_anchor = None
    for chunk_start in range(0, len(data) - min_length + 1, _HASH_BATCH_SIZE):
        chunk_anchors = _window_anchors(
            data[chunk_start : chunk_start + _HASH_BATCH_SIZE + min_length - 1],
            min_length,
        )
        is_run_start = run_starts(chunk_anchors)
        is_run_start[0] = chunk_anchors[0] != previous_anchor
        is_run_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(chunk_anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        start_indexes = np.flatnonzero(is_run_start)
        previous_anchor = chunk_anchors[-1]
        starts.append(chunk_start + start_indexes)
        anchors.append(chunk_anchors[start_indexes])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    text_ends = np.repeat(offsets[1:], np.diff(np.searchsorted(starts, offsets)))
    ends = np.minimum(np.append(starts[1:], len(data)), text_ends - min_length + 1)
    # The anchor never changes in periodic text, so split long runs.
    max_windows = _windows_per_piece(min_length)
    split_counts = np.maximum(-((starts - ends) // max_windows), 0)
    starts = np.repeat(starts, split_counts) + max_windows * concat_ranges(
        0, split_counts
    )
    window_counts = np.minimum(np.repeat(ends, split_counts) - starts, max_windows)
    return (
        starts,
        window_counts,
        arrays.mix64(np.repeat(anchors, split_counts)),
        np.searchsorted(starts, offsets),
    )


def _pack_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return starts << 32 | ends - starts


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> 32, (spans >> 32) + (spans & 0xFFFFFFFF)


def _merge_ranges(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges that share a row index in ``owners``. The result is sorted."""
    starts = np.sort(owners << 32 | starts)
    ends = np.sort(owners << 32 | ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _extract_shared_pieces(
    batch: pa.RecordBatch, crowded: Callable, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces with shared anchors, as indexed by the batch's ``shared`` column."""
    data, offsets = flat_bytes(batch["content"])
    all_starts, window_counts, anchors, piece_offsets = _split_into_pieces(
        data, offsets, min_length
    )
    ordinals, list_offsets = flat_lists(batch["shared"])
    all_row_indexes = arrays.counts_to_row_indexes(np.diff(list_offsets))
    width = min_length + _windows_per_piece(min_length)
    sliding_view = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(width, np.uint8)), width
    )
    for chunk_start in range(0, len(ordinals), COLLECTION_PIECES):
        row_indexes = all_row_indexes[chunk_start : chunk_start + COLLECTION_PIECES]
        piece_indexes = (
            piece_offsets[row_indexes]
            + ordinals[chunk_start : chunk_start + COLLECTION_PIECES]
        )
        is_hot = crowded(anchors[piece_indexes])
        split_counts = np.where(is_hot, window_counts[piece_indexes], 1)
        piece_indexes, row_indexes, is_hot = (
            np.repeat(column, split_counts)
            for column in (piece_indexes, row_indexes, is_hot)
        )
        starts = all_starts[piece_indexes] + concat_ranges(0, split_counts)
        partition_keys = anchors[piece_indexes]
        lengths = np.where(is_hot, 1, window_counts[piece_indexes]) + min_length - 1
        if is_hot.any():
            window_starts = width * np.arange(is_hot.sum())
            partition_keys[is_hot] = arrays.hash_spans(
                sliding_view[starts[is_hot]].ravel(),
                window_starts,
                window_starts + min_length,
            )

        piece_and_padding_offsets = counts_to_offsets(
            np.column_stack([lengths, width - lengths]).ravel()
        )
        content = arrays.to_binaries(
            sliding_view[starts].ravel(), piece_and_padding_offsets
        ).take(2 * np.arange(len(starts)))
        spans = _pack_spans(
            starts - offsets[row_indexes], starts - offsets[row_indexes] + lengths
        )
        text_keys = batch.select(_TEXT_KEY).take(row_indexes).columns
        pieces = pa.record_batch(
            [(partition_keys >> 32).astype(np.uint32), *text_keys, spans, content],
            _PIECE_SCHEMA,
        )
        yield from (
            [pieces.filter(~is_hot), _merge_overlapping_windows(pieces.filter(is_hot))]
            if is_hot.any()
            else [pieces]
        )


def _merge_overlapping_windows(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Merge identical overlapping windows, as found in periodic text, into one row with their combined span.

    This is safe because either all of them are repeats or none are.
    """
    string_ids = windows["piece"].dictionary_encode().indices.to_numpy()
    order = np.argsort(string_ids, kind="stable")
    starts, ends = _unpack_spans(windows["span"].to_numpy()[order])
    is_run_start = run_starts(
        string_ids[order], *[windows[name].to_numpy()[order] for name in _TEXT_KEY]
    )
    is_run_start[1:] |= starts[1:] > ends[:-1]
    spans = pa.array(_pack_spans(starts[is_run_start], ends[np.roll(is_run_start, -1)]))
    return windows.take(order[is_run_start]).set_column(
        _PIECE_SCHEMA.get_field_index("span"), "span", spans
    )


def _distinct_strings(
    pieces: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct piece strings, the minimum document id for each, and each piece's dictionary index."""
    encoded = pieces["piece"].dictionary_encode()
    string_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, string_ids, pieces["doc"].to_numpy())
    return encoded.dictionary, min_doc_ids, string_ids


def _deduplicate_pieces(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into unresolved pieces and confirmed repeats, whose ``piece`` is set to null.

    A repeat is confirmed if it was already marked or is identical to a piece from an earlier document.
    """
    pieces = rows.drop_null()
    known_repeats = rows.filter(rows["piece"].is_null())
    _, min_doc_ids, string_ids = _distinct_strings(pieces)
    is_duplicate = pieces["doc"].to_numpy() > min_doc_ids[string_ids]
    duplicates = pieces.select([*_TEXT_KEY, "span"]).filter(is_duplicate)
    partition_keys = arrays.mix64(duplicates["doc"].to_numpy().view(np.uint64)).astype(
        np.uint32
    )
    new_repeats = pa.record_batch(
        [partition_keys, *duplicates.columns, pa.nulls(len(duplicates), pa.binary())],
        _PIECE_SCHEMA,
    )
    return [
        pieces.filter(~is_duplicate),
        pa.concat_batches([known_repeats, new_repeats]),
    ]


def _pack_pieces_by_task(pieces: pa.RecordBatch, n_tasks: int) -> pa.RecordBatch:
    """Compress each task's pieces into a single row, which takes half the space of one row per piece."""
    task_ids = pieces["route"].to_numpy() % n_tasks
    order = np.argsort(task_ids, kind="stable")
    pieces, group_starts = pieces.take(order), np.flatnonzero(
        run_starts(task_ids[order])
    )
    serialized = [
        pieces[start:end].serialize()
        for start, end in pairwise([*group_starts, len(order)])
    ]
    compressed = [pa.compress(buffer, "zstd", asbytes=True) for buffer in serialized]
    columns = [
        task_ids[order[group_starts]].astype(np.int32),
        np.array([len(buffer) for buffer in serialized], np.int32),
        compressed,
    ]
    return pa.record_batch(columns, names=["task", "size", "packed"])


def _mark_repeats(
    parcels: Iterator[pa.RecordBatch], min_length: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Find the repeated spans in one task's compressed batches of pieces.

    Pieces are deduplicated incrementally, so copies of a frequent passage do not accumulate in memory.
    """
    decompressed_batches = (
        pa.ipc.read_record_batch(
            pa.decompress(compressed.as_buffer(), size, "zstd"), _PIECE_SCHEMA
        )
        for batch in parcels
        for size, compressed in zip(batch["size"].to_pylist(), batch["packed"])
    )
    pieces = pa.RecordBatch.from_pylist([], _PIECE_SCHEMA)
    for new_pieces in arrays.coalesce_batches(decompressed_batches, TASK_PIECES):
        pieces, confirmed_repeats = _deduplicate_pieces(
            pa.concat_batches([pieces, new_pieces])
        )
        yield _group_spans_by_text(confirmed_repeats)

    pieces = pieces.sort_by("route")
    group_sizes = np.diff(
        np.flatnonzero(run_starts(pieces["route"].to_numpy())), append=len(pieces)
    )
    pieces = pieces.filter(np.repeat(group_sizes > 1, group_sizes))
    group_offsets = counts_to_offsets(group_sizes[group_sizes > 1])
    split_points = np.linspace(0, len(pieces), len(pieces) // COLLECTION_PIECES + 2)
    for start, end in pairwise(
        np.unique(group_offsets[np.searchsorted(group_offsets, split_points)])
    ):
        yield _group_spans_by_text(
            _find_repeated_windows(pieces[start:end], min_length, folder)
        )


def _find_repeated_windows(
    pieces: pa.RecordBatch, min_length: int, folder: str
) -> pa.RecordBatch:
    """Return the spans of the windows in ``pieces`` that also occur in an earlier document."""
    strings, min_doc_ids, string_ids = _distinct_strings(pieces)
    data, offsets = flat_bytes(strings)
    suffix_array, lcp = bwt.build_suffix_array(data, offsets, min_length, folder)

    # Identical windows are adjacent in the suffix array. Windows are indexed consecutively, in string order.
    suffix_string_ids = np.repeat(
        np.arange(len(strings), dtype=np.int32), np.diff(offsets)
    )[suffix_array]
    group_starts = np.flatnonzero(lcp < min_length)
    group_min_doc_ids = np.repeat(
        np.minimum.reduceat(min_doc_ids[suffix_string_ids], group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    is_repeat = np.empty(len(suffix_array), bool)
    is_repeat[suffix_array - suffix_string_ids * (min_length - 1)] = (
        group_min_doc_ids < min_doc_ids[suffix_string_ids]
    )

    window_counts = np.diff(offsets) - min_length + 1
    window_offsets = counts_to_offsets(window_counts[string_ids])
    repeat_mask = is_repeat[
        concat_ranges(
            counts_to_offsets(window_counts)[string_ids], window_counts[string_ids]
        )
    ]
    starts, ends, run_offsets = arrays.find_words(repeat_mask, window_offsets)
    piece_indexes = arrays.counts_to_row_indexes(np.diff(run_offsets))
    shift = (
        _unpack_spans(pieces["span"].to_numpy())[0][piece_indexes]
        - window_offsets[piece_indexes]
    )
    spans = pa.array(_pack_spans(starts + shift, ends + shift + min_length - 1))
    return pieces.select(_TEXT_KEY).take(piece_indexes).append_column("span", spans)


def _group_spans_by_text(spans: pa.RecordBatch) -> pa.RecordBatch:
    grouped = (
        pa.Table.from_batches([spans])
        .group_by(_TEXT_KEY, use_threads=False)
        .aggregate([("span", "list")])
    )
    return pa.record_batch(
        [column.combine_chunks() for column in grouped.columns],
        names=[*_TEXT_KEY, "marks"],
    )


def _remove_spans(
    contents: pa.Array, span_lists: pa.Array, align_to_characters: bool
) -> pa.StructArray:
    data, offsets = flat_bytes(contents)
    packed_spans, list_offsets = flat_lists(span_lists)
    row_indexes, (starts, ends) = arrays.counts_to_row_indexes(
        np.diff(list_offsets)
    ), _unpack_spans(packed_spans)
    if align_to_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts -= is_continuation_byte[offsets[row_indexes] + starts]
            ends += is_continuation_byte[offsets[row_indexes] + ends]
    row_indexes, starts, ends = _merge_ranges(row_indexes, starts, ends)
    boundaries = (np.column_stack([starts, ends]) + offsets[row_indexes, None]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    list_offsets = np.searchsorted(row_indexes, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    remaining_contents = arrays.to_binaries(
        data[keep_mask], offsets - counts_to_offsets(ends - starts)[list_offsets]
    )
    return pa.StructArray.from_arrays(
        [arrays.to_lists(spans, list_offsets), remaining_contents], ["spans", "kept"]
    )
