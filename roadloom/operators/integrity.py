"""Check a stored graph's integrity constraints, which Parquet does not enforce, and repair violations."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, isnotnull, when
from pyspark.sql.types import ArrayType

from roadloom.functions.costs import is_valid_cost
from roadloom.functions.geometry import (
    first_point,
    is_usable_line,
    last_point,
    way_endpoints,
)
from roadloom.operators.edges import attach_vertex_ids
from roadloom.operators.junctions import POINT_COLUMNS
from roadloom.operators.skew import join_aggregate
from roadloom.workspace import materialize, run_concurrently, compute_metrics

SIDES = ("source", "target")
ENDPOINT_ID_COLUMNS = ["source_vertex_id", "target_vertex_id"]

DUPLICATE_RULES = ("duplicate_edge_id", "duplicate_vertex_id", "duplicate_point")
EDGE_RULES = {
    "null_osm_id": "osm_id IS NULL",
    "bad_line": "NOT usable",
    "null_vertex": "source_vertex_id IS NULL OR target_vertex_id IS NULL",
    "unknown_vertex": " OR ".join(
        f"({side}_vertex_id IS NOT NULL AND {side} IS NULL)" for side in SIDES
    ),
    "misplaced_vertex": "usable AND (source != first OR target != last)",
    "bad_cost": "valid_cost IS NOT TRUE",
}
RULES = (*DUPLICATE_RULES, "unused_vertex", *EDGE_RULES)


class GraphIntegrityError(ValueError):
    """Raised when a graph violates an integrity constraint and must not be published."""


def referenced_vertex_ids(edges: DataFrame) -> DataFrame:
    """Return one ``vertex_id`` row per edge endpoint, including nulls."""
    return edges.select(explode(array(*ENDPOINT_ID_COLUMNS)).alias("vertex_id"))


def validate_graph(
    junctions: DataFrame, edges: DataFrame | None = None
) -> tuple[int | None, int | None]:
    """Validate the graph and return its minimum and maximum edge id.

    Raises ``GraphIntegrityError`` on a duplicate id or point, an endpoint that is not a junction, or an edge
    without a way id or usable geometry. Junctions may share a point if their ``until`` batches differ.
    All checks share one shuffle: every key must be declared exactly once, and references do not count as declarations.
    """

    def key_record(
        kind: str, key: str, declared: int = 1, coords_sql: str = "0D AS x, 0D AS y"
    ) -> Column:
        return expr(
            f"struct('{kind}' AS what, bigint({key}) AS id, {coords_sql}, {declared} AS declared)"
        )

    point_record = key_record(
        "point", "until" if "until" in junctions.columns else "0", coords_sql="x, y"
    )
    records = junctions.select(
        inline(array(key_record("vertex id", "vertex_id"), point_record))
    )
    if edges is not None:
        edge_records = [
            key_record("vertex id", name, declared=0)
            for name in ENDPOINT_ID_COLUMNS
            if name in edges.columns
        ]
        if "edge_id" in edges.columns:
            edge_records.append(key_record("edge id", "edge_id"))
        for field in edges.schema:
            if field.name in ("osm_id", "geometry"):
                is_usable = (
                    is_usable_line
                    if isinstance(field.dataType, ArrayType)
                    else isnotnull
                )
                edge_records.append(
                    when(
                        ~is_usable(field.name), key_record(field.name, "0", declared=0)
                    )
                )
        records = records.union(
            edges.select(inline(array(*edge_records))).filter("what IS NOT NULL")
        )
    counts = records.groupBy("what", "id", *POINT_COLUMNS).agg(
        F.sum("declared").alias("times")
    )
    edge_id = "if(what = 'edge id', id, NULL)"
    metrics = compute_metrics(
        counts,
        broken="count_if(times != 1)",
        lowest=f"min({edge_id})",
        highest=f"max({edge_id})",
    )
    if not (n_violations := metrics["broken"]):
        return metrics["lowest"], metrics["highest"]
    example = counts.filter("times != 1").orderBy("what", "id", *POINT_COLUMNS).first()
    if example.what in ("osm_id", "geometry"):
        raise GraphIntegrityError(f"an edge has no usable {example.what}")
    value = (example.x, example.y) if example.what == "point" else example.id
    raise GraphIntegrityError(
        f"{example.what} {value} is stored {example.times} times ({n_violations} such keys in all)"
    )


def _with_end_points(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add ``source`` and ``target`` columns with the referenced vertices' coordinates, or null if not found."""
    for side in SIDES:
        vertex_coords = vertices.selectExpr(
            f"vertex_id AS {side}_vertex_id", f"struct(x, y) AS {side}"
        )
        edges = join_aggregate(edges, vertex_coords, f"{side}_vertex_id", "left")
    return edges


def _find_duplicates(
    df: DataFrame, keys: list[str], id_column: str, rule: str
) -> DataFrame:
    groups = df.groupBy(*keys).agg(
        expr(f"max({id_column}) AS id"), expr("count(*) - 1 AS violations")
    )
    return groups.filter("violations > 0").selectExpr(
        f"'{rule}' AS rule", "id", "violations"
    )


def find_violations(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row (``rule, id, violations``) for each rule that an edge or vertex violates.

    Each check runs as a separate job. Adaptive query execution would allocate a union's tasks by shuffle size,
    and ids compress so well that a single task would end up aggregating all of a table's ids.
    """
    unique_vertices = vertices.groupBy("vertex_id").agg(expr("min(struct(x, y)) AS p"))
    edge_checks = edges.select(
        "edge_id",
        "osm_id",
        *ENDPOINT_ID_COLUMNS,
        is_usable_line("geometry").alias("usable"),
        is_valid_cost("cost").alias("valid_cost"),
        first_point("geometry").alias("first"),
        last_point("geometry").alias("last"),
    )
    violated_rules_sql = ", ".join(
        f"if({predicate}, '{rule}', NULL)" for rule, predicate in EDGE_RULES.items()
    )
    checks = [
        _find_duplicates(edges, ["edge_id"], "edge_id", "duplicate_edge_id"),
        _find_duplicates(vertices, ["vertex_id"], "vertex_id", "duplicate_vertex_id"),
        _find_duplicates(vertices, POINT_COLUMNS, "vertex_id", "duplicate_point"),
        vertices.join(
            referenced_vertex_ids(edges).distinct(), "vertex_id", "left_anti"
        ).selectExpr("'unused_vertex' AS rule", "vertex_id", "1 AS violations"),
        _with_end_points(edge_checks, unique_vertices.select("vertex_id", "p.*"))
        .selectExpr(
            f"explode(array({violated_rules_sql})) AS rule",
            "edge_id",
            "1 AS violations",
        )
        .filter("rule IS NOT NULL"),
    ]
    return reduce(
        DataFrame.union,
        run_concurrently(
            edges.sparkSession, *[partial(materialize, check) for check in checks]
        ),
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Return one row (``rule, violations``) per rule, including rules with no violations."""
    totals = violations.selectExpr(
        *[
            f"coalesce(sum(violations) FILTER (WHERE rule = '{r}'), 0) AS {r}"
            for r in RULES
        ]
    )
    return totals.unpivot([], list(RULES), "rule", "violations")


def check_network(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    return count_violations(find_violations(vertices, edges))


def with_rejection_reason(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return each edge's id, endpoint ids and cost, with the ``reason`` it is not routable (null if it is)."""
    reason_sql = """
        CASE WHEN source_vertex_id IS NULL OR target_vertex_id IS NULL THEN 'null_vertex'
             WHEN source IS NULL OR target IS NULL THEN 'unknown_vertex'
             WHEN valid_cost IS NOT TRUE THEN 'bad_cost' END AS reason
    """
    with_endpoints = _with_end_points(
        edges.withColumn("valid_cost", is_valid_cost("cost")), vertices
    )
    return with_endpoints.selectExpr(
        "edge_id", *ENDPOINT_ID_COLUMNS, "cost", reason_sql
    )


def routing_edges(edges: DataFrame) -> DataFrame:
    """Project edges to the ``id, source, target, cost`` schema that routers expect."""
    return edges.selectExpr(
        "edge_id AS id",
        "source_vertex_id AS source",
        "target_vertex_id AS target",
        "cost",
    )


def relink_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Relink edges with usable geometry to the vertices at their endpoints. Previous ids are kept as ``old_*``."""
    with_old_ids = edges.withColumns(
        {f"old_{name}": col(name) for name in ENDPOINT_ID_COLUMNS}
    )
    relinked = attach_vertex_ids(
        with_old_ids.withColumn("usable", is_usable_line("geometry")), vertices
    )
    resolved_ids = {
        name: expr(f"if(usable, {name}, old_{name})") for name in ENDPOINT_ID_COLUMNS
    }
    return relinked.withColumns(resolved_ids).select(*with_old_ids.columns)


def find_orphan_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Find vertices that are neither referenced by an edge nor located at an endpoint of any edge's geometry."""
    unreferenced = vertices.join(
        referenced_vertex_ids(edges).distinct(), "vertex_id", "left_anti"
    )
    endpoints = edges.select(way_endpoints("geometry")).distinct()
    return unreferenced.join(endpoints, POINT_COLUMNS, "left_anti").select(
        *vertices.columns
    )
