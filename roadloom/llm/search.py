"""Exact top-k search by integer inner product, using impact-ordered inverted indexes.

Each task indexes its partition's vectors once, in shards of bounded size, so candidates are never shuffled. An index
has one posting list per dimension and sign, split into segments of equal quantised impact. Queries are evaluated
score-at-a-time in descending impact order, and each posting is read once per block of queries. A query terminates
early once the bounds on the unread postings leave only a few possible top-k candidates, which are then rescored
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, transform, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from roadloom.llm.arrays import (
    flat_lists,
    coalesce_batches,
    counts_to_row_indexes,
    concat_ranges,
)
from roadloom.llm.frames import with_columns_evaluated_once
from roadloom.sources.files import open_system
from roadloom.workspace import materialize

# Approximate number of vector components per shard and of score accumulators per query block.
SHARD_COMPONENTS = 1 << 20
BLOCK_SUMS = 1 << 20
IMPACT_LEVELS = 64
# Early termination is checked after reading all segments down to each of these impact levels.
PRUNING_LEVELS = (32, 16, 8, 0)
# Stop reading postings once at most this fraction of a shard can still be in the top k.
RESCORE_FRACTION = 1 / 32

# If a score overflows a long, ``score`` is null and ``overflow`` holds its sign.
_SCORES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "overflow": pa.int64(),
    }
)


def quantize(vector_column: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component ``x``, as a double to avoid overflow, or null if not finite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).when(
            F.abs(scaled) < np.inf, scaled
        )

    return transform(vector_column, quantize_component)


class _ResidualBounds(NamedTuple):
    """Bounds on the residual from unread segments and quantisation error: range per dimension and norm per vector."""

    highest: np.ndarray
    lowest: np.ndarray
    lengths: np.ndarray


class ImpactIndex:
    """Impact-ordered index of one shard. Level ``l`` covers magnitudes from ``l * step + 1`` to ``(l + 1) * step``.

    A *band* groups the levels between two pruning checks. ``n_read`` counts postings read, summed over queries.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.n_read = 0
        residual = vectors.astype(float)
        self._norms = np.linalg.norm(residual, axis=1)
        rows, dimensions = np.nonzero(residual)
        values = residual[rows, dimensions]
        step = np.ceil(np.abs(values).max(initial=1) / IMPACT_LEVELS)
        levels = np.minimum((np.abs(values) - 1) // step, IMPACT_LEVELS - 1)
        impacts = np.copysign(levels * step + (step + 1) / 2, values)
        impact_order = np.argsort(-levels.astype(np.int8), kind="stable")
        self._bands = []
        for start, end in pairwise(
            [0, *[np.count_nonzero(levels >= level) for level in PRUNING_LEVELS]]
        ):
            band = impact_order[start:end]
            residual[rows[band], dimensions[band]] -= impacts[band]
            bounds = _ResidualBounds(
                residual.max(axis=0, initial=0),
                residual.min(axis=0, initial=0),
                np.linalg.norm(residual, axis=1),
            )
            self._bands.append(((dimensions[band], rows[band], impacts[band]), bounds))

    def search(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query index, id, score)`` for each query's top ``k`` rows in rank order, skipping ``excluded``."""
        active = np.arange(len(queries))
        partial_scores = np.where(excluded, -np.inf, 0.0)
        for band_number, (postings, bounds) in enumerate(self._bands, 1):
            weights = queries[active].astype(float)
            partial_scores += self._gains(weights, *postings)
            is_candidate = self._possible(
                weights, partial_scores, min(k, len(self.ids)), bounds
            )
            is_done = (
                is_candidate.sum(axis=1) <= max(k, RESCORE_FRACTION * len(self.ids))
            ) | (band_number == len(self._bands))
            for query_index, rows in zip(
                active[is_done].tolist(), map(np.flatnonzero, is_candidate[is_done])
            ):
                yield from (
                    (query_index, *hit)
                    for hit in self._rescored(queries[query_index], rows, k)
                )
            active = active[~is_done]
            partial_scores = partial_scores[~is_done]
            if not len(active):
                return

    def _gains(
        self,
        weights: np.ndarray,
        dimensions: np.ndarray,
        rows: np.ndarray,
        impacts: np.ndarray,
    ) -> np.ndarray:
        """Return the score contribution of a band's postings for each query and row."""
        self.n_read += len(weights) * len(rows)
        impact_matrix = np.zeros(self.vectors.shape[::-1])
        impact_matrix[dimensions, rows] = impacts
        return weights @ impact_matrix

    def _possible(
        self,
        weights: np.ndarray,
        partial_scores: np.ndarray,
        k: int,
        bounds: _ResidualBounds,
    ) -> np.ndarray:
        """Return a mask of rows whose upper bound reaches the lowest full score among a query's current top ``k``."""
        query_norms = np.linalg.norm(weights, axis=1, keepdims=True)
        top_rows = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
        top_scores = np.einsum("qkd,qd->qk", self.vectors[top_rows], weights)
        top_scores[
            np.isneginf(np.take_along_axis(partial_scores, top_rows, axis=1))
        ] = -np.inf
        range_bound = np.maximum(weights * bounds.highest, weights * bounds.lowest).sum(
            axis=1, keepdims=True
        )
        tolerance = 1e-9 * query_norms * self._norms.max() + 0.5
        return (
            partial_scores + np.minimum(range_bound, query_norms * bounds.lengths)
            > top_scores.min(axis=1, keepdims=True) - tolerance
        )

    def _rescored(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> Iterator[tuple[int, int]]:
        """Return the exact top ``k``, using Python integers where a long might overflow. Ties go to the smaller id."""
        may_overflow = (self._norms[rows] + 1) * (
            np.linalg.norm(query.astype(float)) + 1
        ) >= 2.0**62
        scores = np.zeros(len(rows), object if may_overflow.any() else np.int64)
        if not may_overflow.all():
            scores[~may_overflow] = self.vectors[rows[~may_overflow]].astype(
                np.int64
            ) @ query.astype(np.int64)
        scores[may_overflow] = [
            sum(int(a) * int(b) for a, b in zip(vector, query))
            for vector in self.vectors[rows[may_overflow]]
        ]
        id_order = np.argsort(self.ids[rows])
        top_indexes = id_order[np.argsort(-scores[id_order], kind="stable")[:k]]
        return zip(self.ids[rows[top_indexes]].tolist(), scores[top_indexes].tolist())


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    exclude_self: bool = True,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Vectors are arrays of integer values of any magnitude; see ``quantize``. The job fails only if a returned score
    overflows a long. Ties go to the smaller id. With ``exclude_self``, candidates with the query's id are skipped.
    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded. Duplicate candidates
    are ranked separately, and queries with the same id share one ranking. Other columns are ignored, and the
    result is empty if either input is empty.

    Queries are materialized to the shared directory, from which each task reads them in blocks.
    """
    query_files = [
        unquote(file)
        for file in materialize(
            _filter_valid_vectors(queries, id_column, vector_column)
        ).inputFiles()
    ]

    def read_query_blocks(n_queries: int) -> Iterator[pa.RecordBatch]:
        for filesystem, path in map(open_system, query_files):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from file.iter_batches(n_queries, use_threads=False)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in coalesce_batches(
            batches,
            SHARD_COMPONENTS,
            lambda batch: len(batch) + len(batch["vector"].flatten()),
        ):
            index = ImpactIndex(shard["id"].to_numpy(), _to_matrix(shard["vector"]))
            n_queries = max(BLOCK_SUMS // max(index.vectors.shape), 1)
            for block in coalesce_batches(read_query_blocks(n_queries), n_queries):
                query_ids, query_vectors = block["id"].to_numpy(), _to_matrix(
                    block["vector"], index.vectors.shape[1]
                )
                results = index.search(
                    query_vectors,
                    k,
                    excluded=(query_ids[:, None] == index.ids) & exclude_self,
                )
                hits = [
                    (query_ids[query_index], vec_id, *_to_long_with_overflow(score))
                    for query_index, vec_id, score in results
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(hits, pa.struct(_SCORES_SCHEMA))
                )

    hits = _filter_valid_vectors(candidates, id_column, vector_column).mapInArrow(
        search_partition, from_arrow_schema(_SCORES_SCHEMA)
    )
    rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY overflow DESC, score DESC, vec_id) AS rank"
    score_sql = "coalesce(score, raise_error(concat('the score of ', query_id, ' and ', vec_id, ' overflows'))) AS score"
    return (
        hits.selectExpr("*", rank_sql)
        .where(f"rank <= {k}")
        .selectExpr("query_id", "rank", "vec_id", score_sql)
    )


def _to_long_with_overflow(score: int) -> tuple[int | None, int]:
    return (score, 0) if -(2**63) <= score < 2**63 else (None, 1 if score > 0 else -1)


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    element_type = (
        "long"
        if isinstance(
            rows.select(vector_column).schema[0].dataType.elementType, IntegralType
        )
        else "double"
    )
    record = struct(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    rows = with_columns_evaluated_once(
        rows.select(record.alias("given")), own="given"
    ).select("own.*")
    return rows.where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``width``."""
    values, offsets = flat_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), values.dtype)
    matrix[counts_to_row_indexes(lengths), concat_ranges(0, lengths)] = values
    return matrix[:, :width]
