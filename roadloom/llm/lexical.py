"""Rank documents for text queries by integer BM25, using length-stratified inverted indexes.

A document's length affects its score only through an integer, the length normaliser ``m``. Documents with the
same ``m`` form a stratum. Within a stratum, a term's postings are grouped by term frequency, so one division
covers every posting in a group. The maximum frequencies of a query's terms give each stratum a score upper bound.
Strata are visited in descending order of that bound, until no bound reaches the current k-th score.

The index is partitioned by document: each task indexes its own rows and emits only its top ``k`` hits
per query. Postings are never shuffled, so frequent terms and common document lengths cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from roadloom.llm import arrays
from roadloom.llm.frames import sanitize_text
from roadloom.workspace import measured

# Query bytes processed per scan of the documents. Limits how much is collected to the driver and sent to tasks.
BLOCK_BYTES = 4 << 20
# Bytes of text tokenized at a time, and number of postings per index shard.
PORTION_BYTES = 4 << 20
SHARD_POSTINGS = 1 << 21

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters. All other bytes map to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_TERM_COUNTS_SCHEMA = "doc_id long, n long, terms array<int>, tfs array<int>"


@dataclass(frozen=True)
class Bm25Scoring:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, doc_freq: int, n_docs: int) -> int:
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def normaliser(self, n_docs: int, n_terms: int) -> Column:
        """Return the length normaliser ``m`` for a document of ``n`` terms. It is 100 at the mean length."""
        relative_length = f"CAST(n AS DECIMAL(12)) * {self.b_percent * n_docs}L div {max(n_terms, 1)}L"
        return expr(f"{100 - self.b_percent} + {relative_length}")

    def impact(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * tf // (1000 * tf + self.k1_tenths * m)


class Hits(NamedTuple):
    scores: np.ndarray = np.empty(0, np.int64)
    doc_ids: np.ndarray = np.empty(0, np.int64)

    def entry_score(self, k: int) -> int:
        """Return the minimum score with which another document could enter the top ``k``."""
        return self.scores[-1] if len(self.scores) == k else 1

    def best_with(self, other: Hits, k: int) -> Hits:
        scores, doc_ids = (np.concatenate(pair) for pair in zip(self, other))
        top_k = np.lexsort((doc_ids, -scores))[:k]
        return Hits(scores[top_k], doc_ids[top_k])


class StratifiedIndex:
    """An inverted index with postings sorted by term, stratum and descending term frequency.

    A *cell* holds a term's postings in one stratum. A *group* holds a cell's postings with the same frequency.
    """

    def __init__(self, docs: pa.RecordBatch, scoring: Bm25Scoring):
        self.doc_ids = docs["doc_id"].to_numpy()
        self.normalisers, doc_strata = np.unique(
            docs["m"].to_numpy(), return_inverse=True
        )
        (terms, offsets), (tfs, _) = arrays.flat_lists(
            docs["terms"]
        ), arrays.flat_lists(docs["tfs"])
        doc_indexes = arrays.counts_to_row_indexes(np.diff(offsets))
        order = np.lexsort((-tfs, doc_strata[doc_indexes], terms))
        self.postings = doc_indexes[order]
        terms = terms[order]
        tfs = tfs[order]
        strata = doc_strata[self.postings]

        groups = np.flatnonzero(arrays.run_starts(terms, strata, tfs))
        terms = terms[groups]
        strata = strata[groups]
        tfs = tfs[groups]
        unique_keys, inverse = np.unique(strata << 32 | tfs, return_inverse=True)
        self.impacts = scoring.impact(
            unique_keys & 0xFFFFFFFF, self.normalisers[unique_keys >> 32]
        )[inverse]
        self.group_starts, self.group_sizes = groups, np.diff(
            groups, append=len(self.postings)
        )

        cells = np.flatnonzero(arrays.run_starts(terms, strata))
        self.cell_terms = terms[cells]
        self.cell_strata = strata[cells]
        self.cell_starts = cells
        self.cell_sizes = np.diff(cells, append=len(groups))
        self.n_visits = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, found: Hits
    ) -> Hits:
        """Search for distinct weighted terms, merge with the earlier hits in ``found`` and return the top ``k``."""
        starts, ends = (
            np.searchsorted(self.cell_terms, terms, side) for side in ("left", "right")
        )
        cells = arrays.concat_ranges(starts, ends - starts)
        weights = np.repeat(weights, ends - starts)
        strata = self.cell_strata[cells]
        upper_bounds = np.zeros(len(self.normalisers), np.int64)
        np.add.at(upper_bounds, strata, weights * self.impacts[self.cell_starts[cells]])

        # Double the number of strata on each iteration to limit the iterations when the bounds prune little.
        pending = np.argsort(-upper_bounds, kind="stable")
        batch_size = 1
        while len(pending := pending[upper_bounds[pending] >= found.entry_score(k)]):
            batch_strata = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            in_batch = np.isin(strata, batch_strata, kind="table")
            scores = self._scores(cells[in_batch], weights[in_batch])
            candidates = np.flatnonzero(scores >= found.entry_score(k))
            found = found.best_with(
                Hits(scores[candidates], self.doc_ids[candidates]), k
            )
            self.n_visits += len(batch_strata)
        return found

    def _scores(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        groups = arrays.concat_ranges(self.cell_starts[cells], self.cell_sizes[cells])
        impacts = np.repeat(weights, self.cell_sizes[cells]) * self.impacts[groups]
        sizes = self.group_sizes[groups]
        scores = np.zeros(len(self.doc_ids), np.int64)
        np.add.at(
            scores,
            self.postings[arrays.concat_ranges(self.group_starts[groups], sizes)],
            np.repeat(impacts, sizes),
        )
        return scores


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize strings, lowercasing A-Z. Return the flattened terms in order and each string's offset into them."""
    data, offsets = arrays.flat_bytes(texts)
    case_folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    in_term = case_folded != 0
    starts, ends, row_offsets = arrays.find_words(in_term, offsets)
    return (
        arrays.to_binaries(
            case_folded[in_term], arrays.counts_to_offsets(ends - starts)
        ),
        row_offsets,
    )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> dict[str, pa.Array]:
    """Return each string's total term count ``n``, its ``terms`` as indexes into ``vocabulary``, and their ``tfs``."""
    terms, row_offsets = split_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    keys, tfs = np.unique(
        (arrays.counts_to_row_indexes(np.diff(row_offsets)) << 32 | term_ids)[
            term_ids >= 0
        ],
        return_counts=True,
    )
    offsets = np.searchsorted(keys >> 32, np.arange(len(row_offsets)))
    list_columns = {"terms": keys & 0xFFFFFFFF, "tfs": tfs}
    return {"n": pa.array(np.diff(row_offsets))} | {
        name: arrays.to_lists(values.astype(np.int32), offsets)
        for name, values in list_columns.items()
    }


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scoring: Bm25Scoring = Bm25Scoring(),
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "query_id",
    query_text: str = "text",
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0: query id, 1-based ``rank``, ``doc_id`` and ``score``.

    Texts are never truncated, and a repeated query term counts once per occurrence. Ties are broken by
    ascending id. Null and empty texts have no terms and match nothing. Documents with a null id are dropped;
    duplicate document rows count as separate documents. Queries are deduplicated by id, which may be null, and
    text. Other columns are ignored, and the result is empty if either input is empty.

    The documents are scanned once per ``BLOCK_BYTES`` of queries, and indexed by the terms in that block.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    docs = (
        docs.select(col(doc_id).cast("long"), sanitize_text(text))
        .toDF("doc_id", "text")
        .dropna()
    )
    unique_queries = (
        queries.select(col(query_id).cast("long"), sanitize_text(query_text))
        .toDF("id", "text")
        .distinct()
    )
    # A query's size estimate covers its text plus the scores and ids of its hits.
    unique_queries, totals = measured(
        unique_queries, size=f"coalesce(sum(octet_length(text) + {16 * k}L), 0)"
    )
    n_blocks = totals["size"] // BLOCK_BYTES + 1
    blocks = (
        unique_queries.filter(f"pmod(xxhash64(id, text), {n_blocks}) = {n}").toArrow()
        for n in range(n_blocks)
    )
    ranked = reduce(
        DataFrame.union, [_rank_for_block(docs, block, k, scoring) for block in blocks]
    )
    return ranked.toDF(query_id, "rank", "doc_id", "score")


def _rank_for_block(
    docs: DataFrame, block: pa.Table, k: int, scoring: Bm25Scoring
) -> DataFrame:
    query_ids, texts = (block[name].combine_chunks() for name in ("id", "text"))
    vocabulary = split_terms(texts)[0].unique()

    def count_doc_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in arrays.slice_by_bytes(batch["text"], PORTION_BYTES)
        ):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **count_terms(chunk["text"], vocabulary)}
            )

    counts, stats = measured(
        docs.mapInArrow(count_doc_terms, _TERM_COUNTS_SCHEMA),
        docs="count_if(n > 0)",
        terms="coalesce(sum(n), 0)",
    )
    doc_freqs = (
        counts.selectExpr("explode(terms) AS term").groupBy("term").count().toArrow()
    )
    term_weights = np.zeros(len(vocabulary), np.int64)
    term_weights[doc_freqs["term"].to_numpy()] = [
        scoring.weight(freq, stats["docs"]) for freq in doc_freqs["count"].to_pylist()
    ]
    query_term_counts = count_terms(texts, vocabulary)
    terms, offsets = arrays.flat_lists(query_term_counts["terms"])
    weights = term_weights[terms] * arrays.flat_lists(query_term_counts["tfs"])[0]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = [Hits()] * len(query_ids)
        for shard in arrays.coalesce_batches(
            batches, SHARD_POSTINGS, lambda batch: len(batch["terms"].flatten())
        ):
            index = StratifiedIndex(shard, scoring)
            for query_idx, span in enumerate(map(slice, offsets, offsets[1:])):
                top_hits[query_idx] = index.search(
                    terms[span], weights[span], k, top_hits[query_idx]
                )
        query_indexes = arrays.counts_to_row_indexes(
            np.array([len(hits.scores) for hits in top_hits], np.int64)
        )
        scores, doc_ids = map(np.concatenate, zip(Hits(), *top_hits))
        yield pa.record_batch(
            {
                "query": query_indexes,
                "id": query_ids.take(query_indexes),
                "doc_id": doc_ids,
                "score": scores,
            }
        )

    stratified = counts.filter("size(terms) > 0").withColumn(
        "m", scoring.normaliser(stats["docs"], stats["terms"])
    )
    hits = stratified.mapInArrow(
        search_partition, "query long, id long, doc_id long, score long"
    )
    rank = "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id) AS rank"
    return hits.selectExpr("id", rank, "doc_id", "score").filter(f"rank <= {k}")
