"""Group documents by the Jaccard similarity of their word shingles, using a similarity join on parity sketches.

The join is exact: it misses no edge that would connect two groups. It never enumerates all pairs in a group.

1. Filter out texts with too few shared sketch segments to have a match, and deduplicate identical texts.
2. Join the remaining texts on segment keys. Each text drops as many of its most frequent segments as the
   pigeonhole principle allows, so boilerplate generates no candidates.
3. Verify each text against up to two of its candidates. This connects nearly all of a near-duplicate
   group, however large, in linear time.
4. Where texts that share a segment are still not connected, compare them in tiles of bounded size,
   first by the Hamming distance of their sketches and then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
    size,
)

from roadloom.llm.arrays import flat_lists, run_starts, to_lists
from roadloom.llm.components import connected_components
from roadloom.llm.fingerprints import find_shared_fingerprints
from roadloom.llm.frames import text_digest, total_bytes, unwrap, sanitize_text, wrap
from roadloom.llm.sketches import Similarity, folded_sketches
from roadloom.operators.skew import (
    join_many_to_many,
    join_aggregate,
    deduplicate_by_key,
    with_join_hint,
)
from roadloom.workspace import (
    materialize_with_count,
    materialize,
    measured,
    parallelism,
)

# A tile holds two blocks of about this many shingles. SET_WEIGHT is a fixed overhead added to each set's size.
BLOCK_SHINGLES = 1 << 18
SET_WEIGHT = 64
# Bits per shingle when comparing full sketches, large enough that few differences cancel out.
BITS_PER_SHINGLE = 8
# Approximate bytes of prose per sketch key.
BYTES_PER_KEY = 9

_SHINGLE_SET_SCHEMA = "digest binary, size long, shingles array<long>, sketches array<struct<needed: long, keys: array<long>>>"


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Return each input row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Null texts and texts without words have no shingles and match nothing. Rows are compared by text only,
    so duplicate rows are grouped, and rows that only share an id are not. Null ids are ignored for the
    minimum unless the group has no other id. Other columns are ignored, and empty input gives no rows.
    """
    members, groups = _find_groups(docs, id_column, text, similarity)
    joined = members.join(groups, "digest", "left")
    return joined.select(
        col("doc").alias(id_column),
        "n_shingles",
        coalesce("least", "doc").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Deduplicate the input, keeping one row with the minimum id per group from ``find_near_duplicate_groups``."""
    _, groups = _find_groups(docs, id_column, text, similarity)
    rows = wrap(docs, doc=col(id_column), digest=text_digest(sanitize_text(text)))
    representatives = deduplicate_by_key(
        rows.join(groups, "digest"), "component", "doc NULLS LAST, digest"
    )
    return unwrap(rows.join(groups, "digest", "left_anti")).union(
        unwrap(representatives)
    )


def _find_groups(
    docs: DataFrame, id_column: str, text: str, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc, digest, n_shingles`` per row, and ``digest, component, least`` per distinct candidate text."""
    content = sanitize_text(text)
    texts = docs.select(
        col(id_column).alias("doc"),
        text_digest(content).alias("digest"),
        content.alias("content"),
    )
    members = materialize(_flag_candidates(texts, total_bytes(docs, text), similarity))
    candidates, n_texts = materialize_with_count(
        members.filter("suspect").groupBy("digest").agg(F.min("doc").alias("least"))
    )

    unique_texts = deduplicate_by_key(
        texts.drop("doc").join(
            with_join_hint(candidates, n_texts), "digest", "left_semi"
        ),
        "digest",
    )
    sets = unique_texts.mapInArrow(
        lambda batches: (_sets(batch, similarity) for batch in batches),
        _SHINGLE_SET_SCHEMA,
    )
    sets = materialize(sets.withColumn("node", monotonically_increasing_id()))
    postings = materialize(_select_rare_segments(sets))
    edges = materialize(
        _verify_pairs(_generate_candidate_pairs(postings), sets, similarity)
    )
    components = connected_components(edges)
    if (tiles := _build_candidate_tiles(postings, sets, components)) is not None:
        tile_edges = tiles.groupBy("task").applyInArrow(
            lambda rows: _link_tiles(rows, similarity), "a long, b long"
        )
        components = connected_components(edges.unionByName(tile_edges))

    grouped = _with_component(sets.select("digest", "node"), components).join(
        candidates, "digest"
    )
    min_ids = grouped.groupBy("component").agg(F.min("least").alias("least"))
    groups = materialize(
        join_aggregate(grouped.select("digest", "component"), min_ids, "component")
    )
    return members, with_join_hint(groups, n_texts)


def _flag_candidates(
    texts: DataFrame, n_bytes: int, similarity: Similarity
) -> DataFrame:
    """Flag a row as ``suspect`` if it shares enough segments with other rows to be a near-duplicate candidate."""

    def compute_segment_keys(
        batch: pa.RecordBatch,
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        shingles, offsets = similarity.shingles(batch["content"])
        sketches = similarity.sketches(shingles, offsets)
        row_offsets = sketches.key_offsets[sketches.set_offsets]
        band_starts = sketches.key_offsets[:-1] - np.repeat(
            row_offsets[:-1], np.diff(sketches.set_offsets)
        )
        bands = pa.StructArray.from_arrays(
            [band_starts, np.diff(sketches.key_offsets), sketches.needed],
            ["first", "n_keys", "needed"],
        )
        rows = batch.select(["doc", "digest"]).append_column(
            "n_shingles", pa.array(np.diff(offsets))
        )
        return (
            rows.append_column("bands", to_lists(bands, sketches.set_offsets)),
            np.diff(row_offsets),
            sketches.keys,
        )

    schema = (
        f"doc {texts.schema['doc'].dataType.simpleString()}, digest binary, n_shingles long, "
        "bands array<struct<first: long, n_keys: long, needed: long>>"
    )
    has_min_overlap = "size(filter(shared, key -> key >= band.first AND key < band.first + band.n_keys)) >= band.needed"
    shared = find_shared_fingerprints(
        texts, compute_segment_keys, schema, n_bytes // BYTES_PER_KEY
    )
    return shared.rows.selectExpr(
        "doc",
        "digest",
        "n_shingles",
        f"exists(bands, band -> {has_min_overlap}) AS suspect",
    )


def _sets(batch: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    shingles, offsets = similarity.shingles(batch["content"])
    sketches = similarity.sketches(shingles, offsets)
    keys = to_lists(sketches.keys.view(np.int64), sketches.key_offsets)
    bands = to_lists(
        pa.StructArray.from_arrays([sketches.needed, keys], ["needed", "keys"]),
        sketches.set_offsets,
    )
    columns = [
        batch["digest"],
        np.diff(offsets),
        to_lists(shingles.view(np.int64), offsets),
        bands,
    ]
    return pa.record_batch(columns, names=["digest", "size", "shingles", "sketches"])


def _select_rare_segments(sets: DataFrame) -> DataFrame:
    """Return prefix-filtered postings ``node, key, holders, pivot``. Any two similar sets share one of these keys.

    Similar sets share at least ``needed`` keys, so the rarest of those remains after each set drops its
    ``needed - 1`` most frequent keys. The pivot is the minimum node id among the sets that contain the key.
    """
    sketches = sets.selectExpr("node", "posexplode(sketches) AS (band, sketch)")
    keys = sketches.selectExpr(
        "node", "band", "sketch.needed", "explode(sketch.keys) AS key"
    )
    shared = (
        keys.groupBy("key")
        .agg(count("*").alias("holders"), F.min("node").alias("pivot"))
        .filter("holders > 1")
    )
    frequency_rank = expr(
        "row_number() OVER (PARTITION BY node, band ORDER BY holders DESC, key)"
    )
    ranked = join_aggregate(keys, shared.hint("merge"), "key").withColumn(
        "commonness", frequency_rank
    )
    return ranked.filter("commonness >= needed").select(
        "node", "key", "holders", "pivot"
    )


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with its minimum pivot and with the pivot of its rarest key, excluding self-pairs."""
    candidate_pivots = array_distinct(
        array(F.min("pivot"), min_by("pivot", "holders"))
    ).alias("partners")
    candidates = postings.filter("pivot != node").groupBy("node").agg(candidate_pivots)
    return candidates.selectExpr("node AS a", "explode(partners) AS b")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the pairs that are similar. Near duplicates of a text all have the same ``b``, so that join key is salted."""
    pivots = sets.selectExpr("node AS b", "shingles AS in_b")
    pairs = join_many_to_many(materialize(pairs), pivots, ["b"], spread_by="a")
    pairs = pairs.join(
        sets.selectExpr("node AS a", "shingles AS in_a").hint("merge"), "a"
    )
    total_size = size("in_a").cast("long") + size("in_b")
    symmetric_diff_size = total_size - 2 * size(array_intersect("in_a", "in_b"))
    return pairs.filter(similarity.allows(symmetric_diff_size, total_size)).select(
        "a", "b"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _build_candidate_tiles(
    postings: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame | None:
    """Replicate sets into tiles so that every remaining candidate pair shares one. Return ``None`` if none remain.

    A key is open if its sets span multiple components, and a cluster is a group of sets connected by open keys.
    Each cluster is split into blocks. Blocks of its largest component need not be compared with each other.
    """
    postings_by_key = _with_component(postings, components).groupBy("key")
    is_open = (F.min("component") != F.max("component")).alias("is_open")
    open_keys = postings_by_key.agg(F.min("node").alias("b"), is_open).filter("is_open")
    clusters = connected_components(
        join_aggregate(postings, open_keys, "key").selectExpr("node AS a", "b")
    )
    weights = sets.selectExpr("node", f"size + {SET_WEIGHT} AS weight")
    members = _with_component(
        weights.join(clusters.withColumnRenamed("component", "cluster"), "node"),
        components,
    )

    component_weights = members.groupBy("cluster", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("cluster").agg(
        expr("max(struct(weight, component)).component AS main"),
        expr(f"ceil(max(weight) / {BLOCK_SHINGLES}) AS n_main"),
        expr(f"ceil((sum(weight) - max(weight)) / {BLOCK_SHINGLES}) AS n_other"),
    )
    block_expr = "IF(component = main, n_other + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_other)) AS block"
    fanout_expr = "IF(component = main, n_other, n_other + n_main) AS reach"
    block_assignments, totals = measured(
        join_aggregate(members, layouts, "cluster").selectExpr(
            "node", "component", "cluster", "weight", block_expr, fanout_expr
        ),
        n_sets="count(*)",
        weight="sum(weight * reach)",
    )
    if not totals["n_sets"]:
        return None
    n_tasks = max(
        parallelism(sets.sparkSession), totals["weight"] // (2 * BLOCK_SHINGLES)
    )
    tile_expr = "xxhash64(cluster, least(block, other), greatest(block, other))"
    return (
        sets.join(with_join_hint(block_assignments, totals["n_sets"]), "node")
        .selectExpr(
            "*", "explode(array_remove(sequence(0L, reach - 1), block)) AS other"
        )
        .selectExpr(
            "node",
            "component",
            "shingles",
            f"{tile_expr} AS tile",
            f"int(pmod({tile_expr}, {n_tasks})) AS task",
        )
        .repartitionById(n_tasks, "task")
    )


def _link_tiles(rows: pa.Table, similarity: Similarity) -> pa.Table:
    rows = rows.sort_by([("tile", "ascending"), ("node", "ascending")])
    tile_offsets = np.append(
        np.flatnonzero(run_starts(rows["tile"].to_numpy())), len(rows)
    )
    edges = [
        edge
        for start, end in pairwise(tile_offsets)
        for edge in _link_tile(rows[start:end], similarity)
    ]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _link_tile(tile: pa.Table, similarity: Similarity) -> Iterator[tuple[int, int]]:
    """Yield edges that connect all similar sets in a tile. Sets that are already connected are not compared."""
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    shingles, offsets = flat_lists(tile["shingles"])
    sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    sketches = folded_sketches(
        shingles.view(np.uint64),
        offsets,
        int(sizes.mean()) * BITS_PER_SHINGLE // 64 + 1,
    )
    intersect = partial(np.intersect1d, assume_unique=True)
    for i in range(1, len(nodes)):
        candidates = np.flatnonzero(components[:i] != components[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        within_threshold = similarity.allows(distances, sizes[i] + sizes[candidates])
        candidates = candidates[within_threshold][
            np.argsort(distances[within_threshold])
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            total_size = sizes[i] + sizes[j]
            if similarity.allows(
                total_size - 2 * len(intersect(sets[i], sets[j])), total_size
            ):
                yield nodes[i], nodes[j]
                components[components == components[i]] = components[j]
                candidates = candidates[components[candidates] != components[i]]
