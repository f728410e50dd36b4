"""Split ways into pieces at junctions and build the edge table from those pieces."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when
from pyspark.sql.types import ArrayType

from roadloom.functions.costs import (
    CostRule,
    forward_cost,
    is_valid_speed,
    length_cost,
    reverse_cost,
)
from roadloom.functions.geometry import (
    bbox,
    bbox_overlaps,
    z_order_key,
    first_point,
    last_point,
)
from roadloom.functions.tags import tag
from roadloom.operators.costing import DEFAULT_CLASS
from roadloom.operators.junctions import DRAWING_ORDER, SplitMode, find_passages
from roadloom.operators.ordering import id_bucket_sql, serial_id_sql

EdgeRule = Callable[[DataFrame], DataFrame]

BOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")


def split_ways(
    lines: DataFrame,
    junctions: DataFrame,
    split_mode: SplitMode = "geometric",
    start: int = 1,
    few_lines: bool = False,
) -> DataFrame:
    """Split each way wherever it passes through a junction. ``junctions`` must include all way endpoints.

    Returns ``edge_id`` (numbered from ``start``), ``osm_id``, ``seg_no``, ``source_vertex_id``,
    ``target_vertex_id``, ``geometry`` and the way's ``tags``. Pieces preserve the way's direction, and
    adjacent pieces both include the split point. Split points are sorted and numbered as narrow rows;
    geometry and tags are shuffled only once, in the final join.
    """
    return split_at_passages(
        lines, find_passages(lines, junctions, split_mode, few_lines), start
    )


def split_at_passages(lines: DataFrame, passages: DataFrame, start: int) -> DataFrame:
    """Split lines at the junction passages returned by ``find_passages``. See ``split_ways`` for the output."""
    sort_columns = ["osm_id", *DRAWING_ORDER]
    passages = passages.selectExpr(
        *sort_columns,
        "struct(osm_id, pos, listed, x, y, vertex_id) AS a",
        f"{id_bucket_sql('osm_id')} AS lane",
    )
    spans = passages.selectExpr(
        "osm_id",
        "a",
        f"lead(a) OVER (PARTITION BY lane ORDER BY {', '.join(sort_columns)}) AS b",
        f"{serial_id_sql('lane', sort_columns, start)} AS edge_id",
        f"row_number() OVER (PARTITION BY lane, osm_id ORDER BY {', '.join(DRAWING_ORDER)}) - 1 AS seg_no",
    ).filter("b.osm_id = osm_id")
    interior_points = (
        "slice(geometry, a.pos + 2, b.pos - a.pos - CAST(b.listed AS INT))"
    )
    return spans.join(lines.hint("merge"), "osm_id").selectExpr(
        "edge_id",
        "osm_id",
        "seg_no",
        "a.vertex_id AS source_vertex_id",
        "b.vertex_id AS target_vertex_id",
        f"concat(array(struct(a.x AS x, a.y AS y)), {interior_points}, array(struct(b.x AS x, b.y AS y))) AS geometry",
        "tags",
    )


def split_at_vertices(lines: DataFrame, junctions: DataFrame) -> DataFrame:
    """Split ways only at junctions among their own vertices, so a road ending mid-segment stays disconnected."""
    return split_ways(lines, junctions, "vertex")


def attach_vertex_ids(pieces: DataFrame, junctions: DataFrame) -> DataFrame:
    """Set ``source_vertex_id`` and ``target_vertex_id`` to the junctions at each line's endpoints, or null."""
    for name, endpoint in (
        ("source_vertex_id", first_point("geometry")),
        ("target_vertex_id", last_point("geometry")),
    ):
        lookup = junctions.selectExpr("x AS _x", "y AS _y", "vertex_id AS _found")
        joined = pieces.withColumns({"_x": endpoint.x, "_y": endpoint.y}).join(
            lookup, ["_x", "_y"], "left"
        )
        pieces = joined.withColumn(name, col("_found")).drop("_x", "_y", "_found")
    return pieces


def with_tag_columns(
    pieces: DataFrame, keys: Sequence[str] = ("highway", "name")
) -> DataFrame:
    """Promote tags to columns of the same name. Missing keys yield null."""
    return pieces.withColumns({key: tag("tags", key) for key in keys})


def with_custom_cost(
    pieces: DataFrame, rule: CostRule, name: str = "cost"
) -> DataFrame:
    """Add a cost column computed by ``rule(geometry, tags)``."""
    return pieces.withColumn(name, rule(col("geometry"), col("tags")).cast("double"))


def edge_rule(
    attributes: Sequence[str] = ("highway", "name"), **costs: CostRule
) -> EdgeRule:
    """Build an edge rule that adds tag columns and the named cost columns (by default, length as ``cost``)."""
    return partial(
        with_costs_and_tags,
        attributes=list(attributes),
        costs=costs or {"cost": length_cost},
    )


def with_costs_and_tags(
    pieces: DataFrame, attributes: Sequence[str], costs: Mapping[str, CostRule]
) -> DataFrame:
    for name, rule in costs.items():
        pieces = with_custom_cost(pieces, rule, name)
    return with_tag_columns(pieces, attributes).drop("tags")


def edges_by_speed(
    pieces: DataFrame, speeds: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Build edges with ``speed_kmh`` looked up by road class and length divided by speed as the cost.

    ``speeds`` has columns ``highway, speed_kmh``; its ``road`` class is the fallback for unlisted classes. Pieces
    without a finite, positive speed are dropped. Bind ``speeds`` and ``attributes`` to use this as an edge rule.
    """
    speed_lookup = speeds.selectExpr("highway AS _class", "speed_kmh AS _listed")
    default_speed = (
        speeds.filter(col("highway") == DEFAULT_CLASS)
        .select(F.max("speed_kmh"))
        .scalar()
    )
    with_speed = (
        pieces.join(speed_lookup, tag("tags", "highway") == col("_class"), "left")
        .withColumn(
            "speed_kmh", when(isnull("_class"), default_speed).otherwise(col("_listed"))
        )
        .filter(is_valid_speed("speed_kmh"))
        .drop(*speed_lookup.columns)
    )
    return with_costs_and_tags(
        with_speed,
        attributes,
        {"cost": lambda *args: length_cost(*args) / col("speed_kmh")},
    )


standard_edges = edge_rule(["highway", "name", "oneway"])
directed_edges = edge_rule(["surface"], cost=forward_cost, reverse_cost=reverse_cost)


def apply_edge_rule(pieces: DataFrame, rule: EdgeRule) -> DataFrame:
    """Apply ``rule`` to produce the rows and columns of the edge table. The rule must preserve ``osm_id``."""
    edges = rule(pieces)
    if "osm_id" not in edges.columns:
        raise ValueError(
            "an edge rule must keep osm_id: edges are retracted by way when the way changes"
        )
    return edges


def build_network(
    lines: DataFrame,
    junctions: DataFrame,
    split_mode: SplitMode = "geometric",
    rule: EdgeRule = standard_edges,
    start: int = 1,
) -> DataFrame:
    """Build the edge table for the given ways."""
    return apply_edge_rule(split_ways(lines, junctions, split_mode, start), rule)


def append_edges(edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    return edges.unionByName(new_edges)


def delete_edges(edges: DataFrame, way_ids: DataFrame) -> DataFrame:
    """Remove all edges of the given ways. Unknown way ids are ignored."""
    return edges.join(way_ids, "osm_id", "left_anti").select(*edges.columns)


def select_edges(
    edges: DataFrame,
    window: tuple[float, float, float, float] | None = None,
    way_ids: DataFrame | None = None,
) -> DataFrame:
    """Select edges whose bounding box overlaps ``window`` (xmin, ymin, xmax, ymax) and whose way is in ``way_ids``.

    If the table has bounding box columns, as stored edges do, the window filter is pushed down to the Parquet scan.
    """
    columns = edges.columns
    if window is not None:
        edge_bbox = (
            struct(*BOX_COLUMNS)
            if set(BOX_COLUMNS) <= set(columns)
            else bbox("geometry")
        )
        window_bbox = struct(
            *[lit(float(value)).alias(name) for name, value in zip(BOX_COLUMNS, window)]
        )
        edges = edges.filter(bbox_overlaps(edge_bbox, window_bbox))
    if way_ids is not None:
        edges = edges.join(way_ids, "osm_id", "left_semi")
    return edges.select(*columns)


def with_boxes(edges: DataFrame) -> DataFrame:
    """Set ``BOX_COLUMNS`` if ``geometry`` is an array of points; otherwise return the edges unchanged."""
    if "geometry" not in edges.columns or not isinstance(
        edges.schema["geometry"].dataType, ArrayType
    ):
        return edges
    return edges.withColumns(
        {name: expr(f"array_{name[1:]}(geometry.{name[0]})") for name in BOX_COLUMNS}
    )


def cluster_edges(edges: DataFrame) -> DataFrame:
    """Add bounding box columns and sort in Z-order, so that each file covers a small area."""
    return with_boxes(edges).orderBy(z_order_key(col("xmin"), col("ymin")), "edge_id")
