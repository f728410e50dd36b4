"""Connected components for graphs that cannot be partitioned spatially."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr

from roadloom.graph.arrays import find_roots, renumber
from roadloom.operators.skew import with_join_hint
from roadloom.workspace import materialize_with_count

# Contract the graph until at most this many edges remain, then finish in a single task.
TASK_LINKS = 1 << 19


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return ``node, component`` for the endpoints of edges ``a, b``. A component's id is one of its node ids.

    Each node picks the node with the smallest hash among itself and its neighbours as its leader, and edges are
    remapped to those leaders. Each round removes a constant fraction of the nodes, regardless of graph diameter
    (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018).
    """
    edges, n_edges = materialize_with_count(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if n_edges <= TASK_LINKS:
        return with_join_hint(
            *materialize_with_count(
                edges.coalesce(1).mapInArrow(_label_nodes, "node long, component long")
            )
        )

    leader = expr(f"IF(xxhash64(a, {level}) < xxhash64(b, {level}), a, b) AS leader")
    candidates = edges.select(explode(array("a", "b")).alias("node"), leader)
    min_hash_leader = expr(f"min_by(leader, xxhash64(leader, {level})) AS leader")
    leaders, n_nodes = materialize_with_count(
        candidates.groupBy("node").agg(min_hash_leader)
    )
    for endpoint, other_endpoint in ("ab", "ba"):
        joined = edges.join(
            with_join_hint(leaders, n_nodes).withColumnRenamed("node", endpoint),
            endpoint,
        )
        edges = joined.select(col("leader").alias(endpoint), other_endpoint)
    leader_components = connected_components(edges, level + 1).withColumnRenamed(
        "node", "leader"
    )
    labelled = leaders.join(leader_components, "leader", "left").selectExpr(
        "node", "coalesce(component, leader) AS component"
    )
    return with_join_hint(*materialize_with_count(labelled))


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    nodes, a, b = renumber(*pa.Table.from_batches(batches).columns)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        root = find_roots(root)
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    yield pa.record_batch([nodes, nodes[root]], names=["node", "component"])
