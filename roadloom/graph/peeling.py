"""Iterative removal of dead ends from a network (2-core peeling).

A vertex is removed once at most one neighbour remains, so its layer is one more than the second-highest
layer among its neighbours. Each region solves this recurrence for its interior vertices, at any branch
depth, given the current layers of its border vertices. Passes repeat until convergence, so the number of
passes depends on how many borders the longest branch crosses rather than on how many layers it has.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from roadloom.graph.arcs import link_endpoints
from roadloom.graph.arrays import offsets, renumber
from roadloom.graph.regions import Regions, cogroup
from roadloom.operators.skew import join_aggregate
from roadloom.workspace import materialize, measured

LAYER_REPORT_SCHEMA = "vertex bigint, highest array<bigint>"
UNPEELED_LAYER = 1 << 62
# If border layers have not converged after this many passes, merge regions so that fewer branches cross borders.
PASSES_PER_LEVEL = 8


def peel_layers(links: DataFrame) -> DataFrame:
    """Return each ``vertex`` with the 1-based ``layer`` in which it is removed, or null if it is in the 2-core."""
    undirected_links = links.filter("tail != head").selectExpr(
        "least(tail, head) AS tail", "greatest(tail, head) AS head", "place"
    )
    regions = Regions.of(
        undirected_links.groupBy("tail", "head").agg(F.min("place").alias("place"))
    )
    borders = _find_border_vertices(regions)
    border_layers = borders.selectExpr("*", "CAST(NULL AS BIGINT) AS layer")
    previous_metrics = None
    for iteration in count(1):
        reports = cogroup(
            regions.links,
            border_layers,
            "region",
            regions.count,
            _peel_region,
            LAYER_REPORT_SCHEMA,
        )
        # The collected list is bounded: each region emits at most one two-element report per vertex.
        layer_expr = expr(
            "sort_array(flatten(collect_list(highest)), false)[1] + 1 AS layer"
        )
        combined = reports.groupBy("vertex").agg(
            layer_expr, expr("count(*) > 1 AS on_border")
        )
        layers, metrics = measured(
            combined.filter(f"layer < {UNPEELED_LAYER}"),
            n="count_if(on_border)",
            total="sum(if(on_border, layer, 0))",
        )
        if metrics == previous_metrics or not metrics["n"]:
            break
        previous_metrics = metrics
        if iteration % PASSES_PER_LEVEL == 0 and (
            merged_regions := regions.merged(regions.links, regions.size)
        ):
            regions = merged_regions
            borders = _find_border_vertices(merged_regions)
            previous_metrics = None
        border_layers = borders.join(layers.select("vertex", "layer"), "vertex", "left")

    vertices = (
        link_endpoints(links, "tail != head AS linked")
        .groupBy("vertex")
        .agg(bool_or("linked").alias("linked"))
    )
    return vertices.join(layers, "vertex", "left").selectExpr(
        "vertex", "if(linked, layer, 1) AS layer"
    )


def _find_border_vertices(regions: Regions) -> DataFrame:
    """Return the distinct (vertex, region) pairs for vertices that appear in more than one region."""
    shared_vertices = regions.vertex_spread().filter("NOT inner").select("vertex")
    return materialize(
        join_aggregate(
            link_endpoints(regions.links, "region"), shared_vertices, "vertex"
        ).distinct()
    )


def _peel_region(links: pa.Table, borders: pa.Table) -> pa.Table:
    """Return the two highest layers among the local neighbours of each border or peeled vertex."""
    vertices, tail, head, border = renumber(
        links["tail"], links["head"], borders["vertex"]
    )
    tail, head = np.concatenate([tail, head]), np.concatenate([head, tail])
    degree = np.bincount(tail, minlength=len(vertices))
    starts = offsets(degree)
    neighbours = head[np.argsort(tail, kind="stable")].tolist()

    layer = np.where(degree == 1, 1, UNPEELED_LAYER)
    remaining_degree = degree.copy()
    layer[border], remaining_degree[border] = (
        borders["layer"].fill_null(UNPEELED_LAYER).to_numpy(),
        0,
    )
    heap = sorted(
        (int(layer[vertex]), int(vertex))
        for vertex in np.flatnonzero(layer < UNPEELED_LAYER)
    )
    while heap:
        current_layer, vertex = heapq.heappop(heap)
        for neighbour in neighbours[starts[vertex] : starts[vertex + 1]]:
            remaining_degree[neighbour] -= 1
            if remaining_degree[neighbour] == 1:
                layer[neighbour] = current_layer + 1
                heapq.heappush(heap, (current_layer + 1, neighbour))

    neighbour_layers = layer[head][np.lexsort((layer[head], tail))]
    reported = np.union1d(border, np.flatnonzero(layer < UNPEELED_LAYER))
    last = starts[reported + 1] - 1
    highest = np.column_stack(
        [
            neighbour_layers[last],
            np.where(degree[reported] > 1, neighbour_layers[last - 1], 0),
        ]
    )
    pairs = pa.ListArray.from_arrays(
        np.arange(0, highest.size + 1, 2, dtype=np.int32), highest.ravel()
    )
    return pa.table({"vertex": vertices[reported], "highest": pairs})
