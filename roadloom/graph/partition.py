"""Balanced graph partitioning with a small edge cut.

Partitioning by coordinates alone would split dense areas such as towns. Vertices are therefore first merged,
region by region, into tightly connected clusters that are small relative to a partition. The clusters are then
sorted along a space-filling curve and split into equal-sized ranges, so boundaries fall between clusters.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadloom.functions.geometry import z_order_key
from roadloom.graph.arcs import link_endpoints, two_way_arcs
from roadloom.graph.arrays import LocalGraph, find_roots, hash_to_unit_interval
from roadloom.graph.forest import Components
from roadloom.graph.regions import Regions
from roadloom.operators.ordering import with_position, with_running_totals
from roadloom.operators.skew import join_aggregate
from roadloom.workspace import materialize_with_count, materialize, measured

MIN_PARTITIONS = 8
VERTICES_PER_PARTITION = 50_000
CLUSTERED_SCHEMA = (
    "tail bigint, head bigint, weight double, tail_size bigint, head_size bigint, "
    "region bigint, merged boolean, n_open bigint"
)


def partition_vertices(
    links: DataFrame,
    vertices: DataFrame,
    parts: int | None = None,
    imbalance: float = 0.1,
) -> DataFrame:
    """Return each vertex in ``vertices`` or ``links`` with its ``region_id`` and cross-region edge count.

    Region sizes differ from the mean by at most the fraction ``imbalance``, or by one vertex.
    """
    vertex_keys = vertices.select(
        col("vertex_id").alias("vertex"), z_order_key(col("x"), col("y")).alias("place")
    )
    all_vertices, n_vertices = materialize_with_count(
        vertex_keys.union(link_endpoints(links, "place"))
        .groupBy("vertex")
        .agg(F.min("place").alias("place"))
    )
    parts = parts or max(MIN_PARTITIONS, math.ceil(n_vertices / VERTICES_PER_PARTITION))
    members = _build_clusters(links, max(1, int(imbalance * n_vertices / parts))).label(
        all_vertices, "vertex"
    )

    clusters = members.groupBy("component").agg(
        expr("count(*) AS size"),
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY place) AS place"),
    )
    sorted_clusters = with_running_totals(
        with_position(clusters, "place", "component")[0], [], upto="size"
    )
    cluster_regions = sorted_clusters.selectExpr(
        "component",
        f"floor((upto - size / 2) * {parts} / {max(n_vertices, 1)}) AS region_id",
    )
    assignments = materialize(
        join_aggregate(members, cluster_regions, "component").select(
            "vertex", "region_id"
        )
    )

    link_regions = links.join(assignments.toDF("tail", "here"), "tail").join(
        assignments.toDF("head", "there"), "head"
    )
    cut_edge_counts = (
        two_way_arcs(link_regions.filter("here != there"))
        .groupBy(col("tail").alias("vertex"))
        .count()
    )
    return assignments.join(cut_edge_counts, "vertex", "left").selectExpr(
        "vertex AS vertex_id", "region_id", "coalesce(count, 0) AS n_border_edges"
    )


def _build_clusters(links: DataFrame, max_size: int) -> Components:
    weighted_links = links.selectExpr(
        "tail", "head", "place", "1D AS weight", "1L AS tail_size", "1L AS head_size"
    )
    regions, merges = Regions.of(weighted_links), []
    kernel = partial(_cluster_region, max_size=max_size)
    while regions is not None:
        clustered, metrics = measured(
            regions.apply(kernel, CLUSTERED_SCHEMA), fullest="max(n_open)"
        )
        merges.append(clustered.filter("merged").select("tail", "head"))
        regions = (
            regions.merged(clustered.filter("NOT merged"), metrics["fullest"])
            if metrics["fullest"]
            else None
        )
    return Components.after(merges)


def _cluster_region(graph: LocalGraph, max_size: int) -> pa.Table:
    """Merge interior clusters by mutual best match, favouring small clusters that share many links."""
    n = len(graph.vertices)
    tail = graph.tail
    head = graph.head
    weight = graph.rows["weight"].to_numpy()
    size, parent = np.zeros(n, np.int64), np.arange(n)
    size[tail], size[head] = (
        graph.rows["tail_size"].to_numpy(),
        graph.rows["head_size"].to_numpy(),
    )
    # Stop early in regions with many border vertices, so clusters keep capacity for cross-region merges.
    merge_budget = np.count_nonzero(graph.inner) - np.count_nonzero(~graph.inner)
    while True:
        low = np.minimum(parent[tail], parent[head])
        high = np.maximum(parent[tail], parent[head])
        pairs, pair_index = np.unique(
            (low * n + high)[low != high], return_inverse=True
        )
        tail = pairs // n
        head = pairs % n
        weight = np.bincount(pair_index, weight[low != high], len(pairs))
        candidates = np.flatnonzero(
            graph.inner[tail]
            & graph.inner[head]
            & (size[tail] + size[head] <= max_size)
        )
        if not len(candidates) or merge_budget <= 0:
            break
        a, b = tail[candidates], head[candidates]
        rank = np.argsort(
            np.lexsort(
                (
                    hash_to_unit_interval(pairs[candidates]),
                    weight[candidates] ** 2 / (size[a] * size[b]),
                )
            )
        )
        best_rank = np.full(n, -1)
        np.maximum.at(best_rank, np.concatenate([a, b]), np.tile(rank, 2))
        is_match = (best_rank[a] == rank) & (best_rank[b] == rank)
        parent[b[is_match]] = a[is_match]
        size[a[is_match]] += size[b[is_match]]
        merge_budget -= np.count_nonzero(is_match)

    parent = find_roots(parent)
    merged_vertices = np.flatnonzero(parent != np.arange(n))
    tails = np.concatenate([merged_vertices, tail])
    heads = np.concatenate([parent[merged_vertices], head])
    return pa.table(
        {
            "tail": graph.vertices[tails],
            "head": graph.vertices[heads],
            "weight": np.concatenate([np.zeros(len(merged_vertices)), weight]),
            "tail_size": size[tails],
            "head_size": size[heads],
            "region": np.full(len(tails), graph.region),
            "merged": np.arange(len(tails)) < len(merged_vertices),
            "n_open": np.full(len(tails), len(tail)),
        }
    )
