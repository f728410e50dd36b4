"""Approximate route costs with bounded stretch, computed in one pass over the links.

The bottom level of a hierarchy is as large as the graph, so this module never stores or shuffles it. The task that
contracts a region also runs one upward search per requested vertex in it, however many requests share the vertex.
Each search stops at the region boundary and keeps a few boundary vertices (*portals*) from which the rest are
reachable at nearly their true cost (Thorup, "Compact oracles for reachability and approximate distances in planar
digraphs", 2004). Requests are then routed between portals over the sparsified arcs that remain after contraction.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, inline, isnull, least
from pyspark.sql.pandas.types import from_arrow_schema

from roadloom.graph.arrays import LocalGraph, expand_outgoing_arcs, offsets, renumber
from roadloom.graph.regions import Regions, cogroup
from roadloom.operators.ordering import assign_ids
from roadloom.operators.skew import with_join_hint
from roadloom.routing.contraction import OPEN, UP, contract_region
from roadloom.routing.hierarchy import build_hierarchy
from roadloom.routing.relaxation import Sweep, extend_labels
from roadloom.routing.routes import PAIR, joined_halves
from roadloom.routing.search import climb, seeds_at
from roadloom.workspace import materialize_with_count, materialize

UPWARD_SEARCH_BATCH_SIZE = 2048
# Floating-point sums of the same costs in a different order differ by less than this factor.
TOLERANCE_FACTOR = 1 + 1e-9

_LABELS_TYPE = pa.list_(pa.struct({"vertex": pa.int64(), "cost": pa.float64()}))
# A summary row is either an arc remaining after contraction or a requested vertex with its upward search labels.
_ARC_FIELDS = {
    "arc_id": pa.int64(),
    "tail": pa.int64(),
    "head": pa.int64(),
    "cost": pa.float64(),
}
_SUMMARY_SCHEMA = pa.schema(
    {**_ARC_FIELDS, "vertex": pa.int64(), "hubs": _LABELS_TYPE, "portals": _LABELS_TYPE}
)


def estimate_costs(
    links: DataFrame, requests: DataFrame, max_stretch: float = 1.25
) -> DataFrame:
    """Return the requests whose endpoints are vertices of the undirected ``links``, with a cost ``estimate``.

    The estimate is null if and only if no route exists. Otherwise it is 1 to ``max_stretch`` times the true cost.
    """
    if (stretch := max_stretch / TOLERANCE_FACTOR**2) < 1:
        raise ValueError("max_stretch must be above 1")
    requests = materialize(requests)
    pairs, n_pairs = materialize_with_count(
        assign_ids(requests.select(*PAIR).dropna().distinct(), "search", PAIR)
    )
    requested_vertices = with_join_hint(
        pairs.selectExpr(
            "stack(2, source, target) AS vertex", "true AS asked"
        ).distinct(),
        2 * n_pairs,
    )
    regions = Regions.of(
        links.selectExpr("edge_id AS arc_id", "tail", "head", "cost", "place")
    )
    vertex_regions = (
        regions.vertex_spread()
        .join(requested_vertices, "vertex", "left")
        .fillna({"asked": False})
    )
    # Most vertices are interior and not requested, so send only boundary and requested vertices to the regions.
    relevant_vertices, n_relevant = materialize_with_count(
        vertex_regions.where("asked OR NOT inner")
    )
    endpoints = regions.links.selectExpr("region", "stack(2, tail, head) AS vertex")
    roles = endpoints.join(
        with_join_hint(relevant_vertices.select("vertex", "inner"), n_relevant),
        "vertex",
    ).distinct()
    kernel = partial(_summarize_region, stretch)
    summary = materialize(
        cogroup(
            regions.links,
            roles,
            "region",
            regions.count,
            kernel,
            from_arrow_schema(_SUMMARY_SCHEMA),
        )
    )

    portals_or_self = expr(
        "coalesce(portals, array(struct(vertex, 0D AS cost))) AS portals"
    )
    upward_labels = (
        relevant_vertices.where("asked")
        .join(summary, "vertex", "left")
        .select("vertex", "region", "hubs", portals_or_self)
    )
    for side in PAIR:
        pairs = pairs.join(
            upward_labels.toDF(
                side, f"{side}_region", f"{side}_hubs", f"{side}_portals"
            ),
            side,
        )
    hub_costs_expr = "map_zip_with(map_from_entries(source_hubs), map_from_entries(target_hubs), (hub, up, down) -> up + down)"
    local_cost_expr = f"if(source_region = target_region, array_min(map_values({hub_costs_expr})), NULL) AS nearby"
    pairs = materialize(
        pairs.selectExpr(
            "search", *PAIR, "source_portals", "target_portals", local_cost_expr
        )
    )

    # Arc ids are ordered by region, so they can serve as the ``place`` locality key.
    arcs = summary.where("vertex IS NULL").selectExpr(
        "arc_id AS edge_id", "tail", "head", "cost", "arc_id AS place"
    )
    # The summed costs from both endpoints to their nearest portals are a lower bound for any cross-region route.
    local_within_stretch = col("nearby") <= stretch * (
        array_min("source_portals.cost") + array_min("target_portals.cost")
    )
    seeds = _portal_seeds(pairs.where(isnull("nearby") | ~local_within_stretch))
    labels = climb(build_hierarchy(arcs, fewest_regions=1), seeds, slack=1.0)
    cross_region_costs = (
        joined_halves(labels).groupBy("search").agg(F.min("cost").alias("across"))
    )
    estimate = (least("nearby", "across") * TOLERANCE_FACTOR).alias("estimate")
    return requests.join(
        pairs.join(cross_region_costs, "search", "left").select(*PAIR, estimate), PAIR
    )


def _portal_seeds(pairs: DataFrame) -> DataFrame:
    """Create forward seed labels at each pair's source portals and backward seed labels at its target portals."""
    forward, backward = (
        seeds_at(
            pairs.select("search", inline(f"{side}_portals")),
            "vertex",
            "search",
            side == "target",
            cost="cost",
        )
        for side in PAIR
    )
    return forward.union(backward)


def _summarize_region(stretch: float, links: pa.Table, roles: pa.Table) -> pa.Table:
    """Contract one region and return its remaining arcs and upward search labels.

    ``roles`` lists the region's boundary vertices and its requested interior (``inner``) vertices.
    """
    reversed_links = links.rename_columns({"tail": "head", "head": "tail"}).select(
        links.column_names
    )
    directed_arcs = pa.concat_tables([links, reversed_links])
    vertices, tail, head = renumber(directed_arcs["tail"], directed_arcs["head"])
    relevant_vertices = roles["vertex"].to_numpy()
    is_inner = roles["inner"].to_numpy()
    graph = LocalGraph(
        links["region"][0].as_py(),
        directed_arcs,
        vertices,
        tail,
        head,
        ~np.isin(vertices, relevant_vertices[~is_inner]),
    )
    arcs = contract_region(graph, level=0, stretch=stretch).drop_columns("parts")
    remaining_arcs, upward_arcs = (
        arcs.filter(pc.field("role") == role) for role in (OPEN, UP)
    )
    upward_arcs = upward_arcs.rename_columns({"step": "turn"}).append_column(
        "backward", pa.array(np.zeros(len(upward_arcs), bool))
    )

    sources = np.sort(relevant_vertices[is_inner])
    batches = (
        sources[start : start + UPWARD_SEARCH_BATCH_SIZE]
        for start in range(0, len(sources), UPWARD_SEARCH_BATCH_SIZE)
    )
    upward_labels = [
        _search_upward(batch, upward_arcs, remaining_arcs, stretch) for batch in batches
    ]
    return pa.concat_tables(
        [
            _SUMMARY_SCHEMA.empty_table(),
            remaining_arcs.select(list(_ARC_FIELDS)),
            *upward_labels,
        ],
        promote_options="default",
    )


def _search_upward(
    sources: np.ndarray, upward_arcs: pa.Table, remaining_arcs: pa.Table, stretch: float
) -> pa.Table:
    """Search upward from each source and return its contracted ``hubs`` and uncontracted ``portals``."""
    n_sources = len(sources)
    seeds = {
        "search": np.arange(n_sources),
        "backward": np.zeros(n_sources, bool),
        "vertex": sources,
        "cost": np.zeros(n_sources),
        "budget": np.full(n_sources, np.inf),
        "origin": sources,
        "trail": pa.nulls(n_sources),
    }
    labels = extend_labels(upward_arcs, pa.table(seeds), Sweep())
    labels = labels.sort_by([("search", "ascending"), ("vertex", "ascending")])
    search, vertex, cost, is_hub = (
        labels[name].to_numpy() for name in ("search", "vertex", "cost", "settled")
    )
    boundary_idx = np.flatnonzero(~is_hub)
    portal_idx = boundary_idx[
        _select_covering_labels(
            search[boundary_idx],
            vertex[boundary_idx],
            cost[boundary_idx],
            remaining_arcs,
            stretch,
        )
    ]

    def group_labels_by_search(selection: np.ndarray) -> pa.Array:
        entries = pa.StructArray.from_arrays(
            [vertex[selection], cost[selection]], ["vertex", "cost"]
        )
        return pa.ListArray.from_arrays(
            offsets(np.bincount(search[selection], minlength=n_sources)).astype(
                np.int32
            ),
            entries,
        )

    return pa.table(
        {
            "vertex": sources,
            "hubs": group_labels_by_search(is_hub),
            "portals": group_labels_by_search(portal_idx),
        }
    )


def _select_covering_labels(
    search: np.ndarray,
    vertex: np.ndarray,
    cost: np.ndarray,
    arcs: pa.Table,
    stretch: float,
) -> np.ndarray:
    """Return a mask of labels to keep so that each dropped label is reachable by one arc within ``stretch``.

    Labels must be sorted by search and vertex. ``arcs`` is already sparsified, so the two errors do not compound.
    """
    arcs = arcs.sort_by("tail")
    vertices, tail, head, vertex_idx = renumber(
        arcs["tail"], arcs["head"], pa.chunked_array([vertex])
    )
    n_vertices = len(vertices)
    arc_cost = arcs["cost"].to_numpy()
    arc_offsets = offsets(np.bincount(tail, minlength=n_vertices))
    label_keys = search * n_vertices + vertex_idx
    is_selected, is_covered = np.zeros((2, len(label_keys)), bool)
    pending = np.lexsort((cost, search))
    while len(pending):
        nearest = pending[np.diff(search[pending], prepend=-1) != 0]
        is_selected[nearest] = is_covered[nearest] = True
        source_idx, arc_idx = expand_outgoing_arcs(arc_offsets, vertex_idx[nearest])
        candidate_keys = search[nearest[source_idx]] * n_vertices + head[arc_idx]
        candidate_costs = cost[nearest[source_idx]] + arc_cost[arc_idx]
        match_idx = np.minimum(
            np.searchsorted(label_keys, candidate_keys), len(label_keys) - 1
        )
        is_covered[
            match_idx[
                (label_keys[match_idx] == candidate_keys)
                & (candidate_costs <= stretch * cost[match_idx])
            ]
        ] = True
        pending = pending[~is_covered[pending]]
    return is_selected
