"""Region-partitioned graph algorithms match their reference implementations."""

import random
import re
from itertools import count

import pytest
from roadloom.queries import structure
from tests.support import graphs
from tests.support.graphs import ends
from tests.support.tables import collect_rows


@pytest.fixture
def edges(data):
    return {edge["edge_id"]: edge for edge in graphs.usable(data.rows("network_edges"))}


def connected_components(edges):
    return graphs.groups(graphs.build_adjacency_list(edges), map(ends, edges))


def kruskal(edges):
    component_by_vertex = {
        vertex: {vertex} for vertex in graphs.build_adjacency_list(edges)
    }
    forest_edges = []
    for edge in sorted(edges, key=lambda edge: (edge["cost"], edge["edge_id"])):
        small, large = sorted(map(component_by_vertex.get, ends(edge)), key=len)
        if small is not large:
            large |= small
            component_by_vertex.update(dict.fromkeys(small, large))
            forest_edges.append(
                {
                    name: edge[name]
                    for name in (
                        "edge_id",
                        "source_vertex_id",
                        "target_vertex_id",
                        "cost",
                    )
                }
            )
    return forest_edges


def test_partition_network_cuts_fewer_edges_than_strip_partitioning(spark, larger):
    region = {
        row["vertex_id"]: row["region_id"]
        for row in collect_rows(structure.partition_network(spark, larger.folder))
    }
    sorted_vertices = sorted(larger.rows("network_vertices"), key=lambda row: row["x"])
    strip = {
        row["vertex_id"]: 8 * rank // len(sorted_vertices)
        for rank, row in enumerate(sorted_vertices)
    }
    endpoints = [
        (a, b)
        for a, b in map(ends, graphs.usable(larger.rows("network_edges")))
        if a in strip and b in strip
    ]
    assert sum(region[a] != region[b] for a, b in endpoints) < 0.6 * sum(
        strip[a] != strip[b] for a, b in endpoints
    )
