"""Align the tokens that two tokenizers, A and B, produce for the same texts.

A shared boundary is a byte offset where both an A token and a B token end. It closes a *group*, and the
two tokens form a *link*.

A long text is split into byte ranges regardless of token boundaries. The tokens that end in a range form a
*fragment*: an open prefix up to the first shared boundary, closed groups, and an open suffix after the last.
Adjacent fragments are merged by joining the suffix of one with the prefix of the next. Merging is associative,
so the ranges are encoded in parallel and combined by tree reduction, with one shuffle per level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    octet_length,
    sort_array,
    xxhash64,
)

from roadloom.llm.arrays import (
    flat_bytes,
    flat_lists,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
    to_lists,
)
from roadloom.llm.bpe import Vocabulary
from roadloom.llm.frames import (
    limit_arrow_batch_size,
    text_digest,
    unwrap,
    sanitize_text,
    wrap,
)
from roadloom.llm.pretokens import BLANK, byte_kinds, character_starts
from roadloom.operators.skew import join_aggregate, deduplicate_by_key
from roadloom.workspace import measured, parallelism

CHUNK_BYTES = 1 << 15
# Fragments merged per node of the reduction tree, and target bytes of long-document text encoded per task.
FAN_IN = 16
TASK_BYTES = 16 << 20

_LIST_FIELDS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
_FRAGMENT_TYPE = f"struct<{', '.join(f'{name}: array<int>' for name in _LIST_FIELDS)}>"
_EMPTY_ARRAY = np.empty(0, np.int32)


class Fragment(NamedTuple):
    """The tokens that end in a byte range, with the token counts between consecutive shared boundaries.

    The first size belongs to the open prefix and the last to the open suffix; without a shared boundary they
    are the same entry. A fragment with no sizes is invalid: its tokens do not round-trip to its text.
    """

    a_ids: np.ndarray = _EMPTY_ARRAY
    b_ids: np.ndarray = _EMPTY_ARRAY
    a_sizes: np.ndarray = _EMPTY_ARRAY
    b_sizes: np.ndarray = _EMPTY_ARRAY

    def then(self, following: Fragment) -> Fragment:
        """Merge this fragment with the next one. The result is invalid if either input is."""
        if not len(self.a_sizes) or not len(following.a_sizes):
            return Fragment()
        ids = [np.concatenate(id_arrays) for id_arrays in zip(self[:2], following[:2])]
        sizes = zip(self[2:], following[2:])
        return Fragment(
            *ids,
            *[
                np.concatenate([left[:-1], left[-1:] + right[:1], right[1:]])
                for left, right in sizes
            ],
        )

    def closed(self) -> Fragment:
        """Finalize a whole-text fragment: treat the prefix as a regular group and drop the empty suffix."""
        return self._replace(a_sizes=self.a_sizes[:-1], b_sizes=self.b_sizes[:-1])


IDENTITY_FRAGMENT = Fragment(
    a_sizes=np.zeros(1, np.int32), b_sizes=np.zeros(1, np.int32)
)


class Chunk(NamedTuple):
    """A byte range with all the ``context`` needed to tokenize it. Offsets include an added leading space."""

    context: str
    start: int = 0
    end: int = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level vocabulary (A) and a serialized SentencePiece model (B).

    B prepends a space to each text, so one is added to A's input too.
    """

    a: Vocabulary
    b_model: bytes

    def __getstate__(self) -> dict:
        return {"a": self.a, "b_model": self.b_model}

    @cached_property
    def _b(self) -> Any:
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.b_model)

    @cached_property
    def _b_tokens(self) -> pa.Array:
        def get_token_bytes(token_id: int) -> bytes:
            piece = self._b.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return pa.array([get_token_bytes(token_id) for token_id in range(len(self._b))])

    @cached_property
    def _inside_b_token(self) -> np.ndarray:
        """A 256x256 lookup table of whether two bytes occur consecutively in any B token."""
        data, offsets = flat_bytes(self._b_tokens)
        positions = concat_ranges(offsets[:-1], np.diff(offsets) - 1)
        table = np.zeros((256, 256), bool)
        table[data[positions], data[positions + 1]] = True
        return table

    def cut(self, text: str, chunk_bytes: int) -> list[Chunk]:
        """Split the space-prefixed text into ranges of ``chunk_bytes``.

        A *break* is a position where whitespace begins and that no B token can span. Neither tokenizer looks
        across one, so a range's context extends only to the surrounding breaks. At most one range ends between
        two breaks, so no span, however long, is encoded more than twice.
        """
        content = f" {text}".encode()
        data = np.frombuffer(content, np.uint8)
        is_whitespace = byte_kinds(data) == BLANK
        breaks = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
        breaks = breaks[~self._inside_b_token[data[breaks - 1], data[breaks]]]
        splits = np.arange(chunk_bytes, len(data), chunk_bytes)
        bounds = np.concatenate(
            [[0], splits[run_starts(np.searchsorted(breaks, splits))], [len(data)]]
        )
        # Start each context one character before its break so that the added space cannot affect the range.
        ctx_starts = np.append(1, character_starts(data, breaks - 1))[
            np.searchsorted(breaks, bounds[:-1], "right")
        ]
        ctx_ends = np.append(breaks, len(data))[np.searchsorted(breaks, bounds[1:])]
        return [
            Chunk(
                content[ctx_start:ctx_end].decode(),
                start - ctx_start + 1,
                end - ctx_start + 1,
            )
            for ctx_start, ctx_end, (start, end) in zip(
                ctx_starts.tolist(), ctx_ends.tolist(), pairwise(bounds.tolist())
            )
        ]

    def fragment(self, chunk: Chunk) -> Fragment:
        prefixed_text = f" {chunk.context}"
        b_ids = self._b.encode_as_numpy(chunk.context)
        encodings = []
        for ids, tokens in (
            (self.a.encode_plain(prefixed_text), self.a.tokens),
            (b_ids, self._b_tokens),
        ):
            decoded, offsets = flat_bytes(tokens.take(ids))
            if decoded.tobytes() != prefixed_text.encode():
                return Fragment()
            chunk_slice = slice(
                *np.searchsorted(offsets[1:], [chunk.start, chunk.end], "right")
            )
            encodings.append((ids[chunk_slice], offsets[1:][chunk_slice]))
        n_ends = np.zeros(len(decoded) + 1, np.uint8)
        for _, ends in encodings:
            n_ends[ends] += 1
        bounds = [
            np.concatenate([[-1], np.flatnonzero(n_ends[ends] == 2), [len(ends) - 1]])
            for _, ends in encodings
        ]
        return Fragment(
            *[ids for ids, _ in encodings],
            *[np.diff(indexes).astype(np.int32) for indexes in bounds],
        )


def align_texts(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``alignment``: each text's token ids (``a_ids, b_ids``) and tokens per group (``a_sizes, b_sizes``).

    Special-token strings are treated as plain text. All four lists are empty if a text is null or empty, or
    if either tokenizer fails to round-trip it byte for byte. Texts of up to ``chunk_bytes`` are aligned without
    a shuffle, and longer ones once per distinct text. All rows, including duplicates, and all other columns are
    preserved. An existing ``alignment`` column is replaced. Empty input produces an empty DataFrame.
    """

    @arrow_udf(_FRAGMENT_TYPE)
    def align(texts: pa.Array) -> pa.Array:
        return _to_arrow(
            [tokenizers.fragment(Chunk(value)).closed() for value in texts.to_pylist()]
        )

    limit_arrow_batch_size(docs.sparkSession)
    wrapped_df = wrap(docs, text=sanitize_text(text))
    is_long = octet_length("text") > chunk_bytes
    short_df = unwrap(
        wrapped_df.where(~is_long).withColumn("alignment", align("text")), "alignment"
    )
    long_df = wrapped_df.where(is_long).withColumn("digest", text_digest(col("text")))
    fragments_df, max_chunks = _build_leaf_fragments(
        long_df.select("digest", "text"), tokenizers, chunk_bytes
    )
    if not max_chunks:
        return short_df
    alignments_df = (
        _tree_reduce(fragments_df, max_chunks)
        .selectExpr("digest", "fragment AS alignment")
        .hint("merge")
    )
    return short_df.union(
        unwrap(join_aggregate(long_df, alignments_df, "digest"), "alignment")
    )


def _build_leaf_fragments(
    texts_df: DataFrame, tokenizers: TokenizerPair, chunk_bytes: int
) -> tuple[DataFrame, int]:
    """Return ``digest, place, fragment`` for each distinct text's chunks, and the maximum chunk count per text."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunks = [
                {"digest": row["digest"], "place": chunk_index, **chunk._asdict()}
                for row in batch.to_pylist()
                for chunk_index, chunk in enumerate(
                    tokenizers.cut(row["text"], chunk_bytes)
                )
            ]
            yield pa.RecordBatch.from_pylist(chunks)

    @arrow_udf(_FRAGMENT_TYPE)
    def encode(contexts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        chunks = map(Chunk, contexts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return _to_arrow([tokenizers.fragment(chunk) for chunk in chunks])

    chunks_df = texts_df.mapInArrow(
        split_texts, "digest binary, place long, context string, start long, end long"
    )
    chunks_df, stats = measured(
        chunks_df,
        most="coalesce(max(place) + 1, 0)",
        size="coalesce(sum(end - start), 0)",
    )
    n_partitions = max(stats["size"] // TASK_BYTES, parallelism(texts_df.sparkSession))
    partitioned_df = deduplicate_by_key(chunks_df, "digest, place").repartition(
        n_partitions, xxhash64("digest", "place")
    )
    return (
        partitioned_df.select(
            "digest", "place", encode("context", "start", "end").alias("fragment")
        ),
        stats["most"],
    )


def _tree_reduce(fragments_df: DataFrame, max_fragments_per_text: int) -> DataFrame:
    """Merge ``FAN_IN`` adjacent fragments at a time until one remains per text, then finalize it."""
    is_root = max_fragments_per_text <= FAN_IN

    @arrow_udf(_FRAGMENT_TYPE)
    def merge_fragments(nodes: pa.Array) -> pa.Array:
        children = _from_arrow(nodes.flatten())
        offsets = counts_to_offsets(nodes.value_lengths().to_numpy())
        merged = [
            reduce(Fragment.then, children[start:end], IDENTITY_FRAGMENT)
            for start, end in pairwise(offsets)
        ]
        return _to_arrow(
            [fragment.closed() for fragment in merged] if is_root else merged
        )

    sorted_fragments = sort_array(collect_list("child")).getField("fragment")
    children_df = fragments_df.selectExpr(
        "digest", f"place div {FAN_IN} AS place", "struct(place, fragment) AS child"
    )
    nodes_df = (
        children_df.repartition("digest", "place")
        .groupBy("digest", "place")
        .agg(sorted_fragments.alias("children"))
    )
    parents_df = nodes_df.select(
        "digest", "place", merge_fragments("children").alias("fragment")
    )
    return (
        parents_df
        if is_root
        else _tree_reduce(parents_df, -(-max_fragments_per_text // FAN_IN))
    )


def _to_arrow(fragments: list[Fragment]) -> pa.Array:
    columns = zip(Fragment(), *fragments)
    lists = [
        to_lists(
            np.concatenate(parts), counts_to_offsets([len(part) for part in parts[1:]])
        )
        for parts in columns
    ]
    return pa.StructArray.from_arrays(lists, _LIST_FIELDS)


def _from_arrow(fragments: pa.Array) -> list[Fragment]:
    columns = [flat_lists(fragments.field(name)) for name in _LIST_FIELDS]
    return [
        Fragment(*[values[offsets[i] : offsets[i + 1]] for values, offsets in columns])
        for i in range(len(fragments))
    ]


def summarize_alignments(aligned_df: DataFrame) -> DataFrame:
    """Add ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links`` to the output of ``align_texts``.

    The digest hashes the groups serialized as ``a1,a2|b1;a3|b2,b3``, and is empty if there are no tokens. A link is
    a group's last A id times 2^32, plus its last B id. Existing columns with the same names are replaced.
    """

    @arrow_udf(
        "struct<n_a: long, n_b: long, n_groups: long, groups_sha256: string, links: array<long>>"
    )
    def summarize(alignments: pa.Array) -> pa.Array:
        (a_ids, a_offsets), (b_ids, b_offsets), (a_sizes, row_offsets), (b_sizes, _) = (
            map(flat_lists, alignments.flatten())
        )
        a_bounds = counts_to_offsets(a_sizes)
        b_bounds = counts_to_offsets(b_sizes)
        payload, byte_offsets = _serialize_groups(a_ids, a_bounds, b_ids, b_bounds)
        spans = pairwise(byte_offsets[a_offsets + b_offsets].tolist())
        digests = [
            hashlib.sha256(payload[start : end - 1]).hexdigest() if end > start else ""
            for start, end in spans
        ]
        links = to_lists(
            a_ids[a_bounds[1:] - 1].astype(np.int64) << 32 | b_ids[b_bounds[1:] - 1],
            row_offsets,
        )
        fields = [
            *map(np.diff, (a_offsets, b_offsets, row_offsets)),
            pa.array(digests, pa.string()),
            links,
        ]
        return pa.StructArray.from_arrays(fields, output_cols)

    output_cols = ["n_a", "n_b", "n_groups", "groups_sha256", "links"]
    return unwrap(
        wrap(aligned_df, summary=summarize("alignment")).select("*", "summary.*"),
        *output_cols,
    )


def _serialize_groups(
    a_ids: np.ndarray, a_bounds: np.ndarray, b_ids: np.ndarray, b_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Serialize all groups as ``a1,a2|b1;`` and return the bytes with each token's byte offset."""
    delimiters = ",|;"
    packed = np.empty(len(a_ids) + len(b_ids), np.int32)
    packed[concat_ranges(a_bounds[:-1] + b_bounds[:-1], np.diff(a_bounds))] = (
        a_ids * len(delimiters)
    )
    packed[concat_ranges(a_bounds[1:] + b_bounds[:-1], np.diff(b_bounds))] = (
        b_ids * len(delimiters)
    )
    packed[a_bounds[1:] + b_bounds[:-1] - 1] += delimiters.index("|")
    packed[a_bounds[1:] + b_bounds[1:] - 1] += delimiters.index(";")
    codes, uniques = pd.factorize(packed)
    formatted = [
        f"{value // len(delimiters)}{delimiters[value % len(delimiters)]}"
        for value in uniques.tolist()
    ]
    return flat_bytes(pa.array(formatted, pa.large_string()).take(codes))


def count_links(rows: DataFrame, links_col: str = "links") -> DataFrame:
    """Count links across all rows as ``a_id, b_id, count, is_best``; ``is_best`` marks the top count per B id.

    Counts are pre-aggregated per task, so a frequent pair shuffles one row per task. Null lists contain no links.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.schema({"link": pa.int64(), "count": pa.int64()}).empty_table()
        for batch in batches:
            counts = pa.table(
                batch["links"].flatten().value_counts().flatten(), totals.column_names
            )
            by_link = pa.concat_tables([totals, counts]).group_by(
                "link", use_threads=False
            )
            totals = by_link.aggregate([("count", "sum")]).rename_columns(
                totals.column_names
            )
        yield from totals.to_batches()

    partial_counts_df = rows.select(col(links_col).alias("links")).mapInArrow(
        count_partition, "link long, count long"
    )
    pairs_df = partial_counts_df.selectExpr(
        "int(shiftright(link, 32)) AS a_id", f"int(link % {1 << 32}) AS b_id", "count"
    )
    counts_df = pairs_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return counts_df.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
    )


def score_links(
    rows: DataFrame, counts_df: DataFrame, links_col: str = "links"
) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links marked best by ``count_links``) and ``count_sum`` (summed over all links).

    Links missing from ``counts_df`` count as 0, a null list yields zeros, and same-named columns are replaced.
    The counts are broadcast. One of two linked tokens is always a suffix of the other, so for any corpus the
    number of distinct links is roughly bounded by the size of the two vocabularies in bytes.
    """
    counts = counts_df.selectExpr(
        "shiftleft(bigint(a_id), 32) + b_id AS link", "count", "is_best"
    ).toArrow()
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
        (
            pd.Index(counts["link"].to_numpy()),
            *[np.append(counts[name].to_numpy(), 0) for name in ("is_best", "count")],
        )
    )

    @arrow_udf("struct<n_links: long, n_best: long, count_sum: long>")
    def score(link_lists: pa.Array) -> pa.Array:
        (values, offsets), (link_index, *metrics) = (
            flat_lists(link_lists),
            broadcast_lookup.value,
        )
        positions = link_index.get_indexer(values)
        sums = [row_sums(metric[positions], offsets) for metric in metrics]
        return pa.StructArray.from_arrays([np.diff(offsets), *sums], output_cols)

    output_cols = ["n_links", "n_best", "count_sum"]
    return unwrap(
        wrap(rows, scores=score(links_col)).select("*", "scores.*"), *output_cols
    )
