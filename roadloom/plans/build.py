"""Jobs that build and store a graph from road lines, or rebuild its edges with a different rule."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadloom.operators.edges import EdgeRule, build_network, standard_edges, with_boxes
from roadloom.operators.integrity import validate_graph
from roadloom.operators.junctions import SplitMode, build_junctions
from roadloom.operators.lines import clean_lines
from roadloom.operators.tiles import POINT_TILE_ID_SQL
from roadloom.plans.feed import FEED_TABLE, WAY_TAGS_COLUMN, write_snapshot_to_feed
from roadloom.plans.rules import save_rule
from roadloom.plans.stored import BY_WAY, to_stored_edges, to_stored_lines
from roadloom.sources.parts import BLOCK, get_sort_columns
from roadloom.sources.store import Store
from roadloom.workspace import materialize, measured, scratch_scope, run_concurrently


def build_graph(
    ways: DataFrame,
    output: str | None,
    split: SplitMode = "geometric",
    rule: EdgeRule | None = standard_edges,
    feed: bool = False,
) -> Store:
    """Build and publish the ``ways``, ``lines``, ``junctions`` and ``edges`` tables, overwriting ``output``.

    ``rule`` defines the edge columns and costs for this build and all later updates; if None, no edges are
    built. If ``feed`` is set, the build and all updates log their edges to ``edge_feed``.
    """
    store = Store(ways.sparkSession, output).clear()
    with scratch_scope(store.spark):
        stage_graph(store, ways.select("osm_id", "geometry", "tags"), split, rule, feed)
    return store.publish()


def stage_graph(
    store: Store,
    ways: DataFrame,
    split: SplitMode = "geometric",
    rule: EdgeRule | None = standard_edges,
    feed: bool = False,
) -> None:
    """Stage and validate the graph for ``ways``. The caller is responsible for publishing it.

    The other tables are sorted and written concurrently with the edge build.
    """
    if feed and not rule:
        raise LookupError("a graph without an edge rule has no table 'edges' to feed")
    rule = rule and save_rule(store, rule)
    lines = materialize(to_stored_lines(clean_lines(ways)))
    junctions, metrics = measured(
        build_junctions(lines), last="coalesce(max(vertex_id), 0)"
    )
    store.notes.update(split=split, next_vertex_id=metrics["last"] + 1, next_edge_id=1)
    run_concurrently(
        store.spark,
        lambda: (
            _stage_all_edges(store, lines, junctions, rule, feed)
            if rule
            else validate_graph(junctions)
        ),
        lambda: store.write("ways", ways, BY_WAY),
        lambda: store.write("lines", lines, BLOCK),
        lambda: store.write("junctions", junctions, POINT_TILE_ID_SQL),
    )


def replace_rule(store: Store, rule: EdgeRule) -> Store:
    """Rebuild all edges of a stored graph with a new rule, and publish the rule and edges atomically.

    Ways and junctions are unchanged, and later updates use the new rule. If the rule fails or violates a
    constraint, the old rule and edges remain in place. An edge feed receives one batch that replaces every edge.
    """

    def stage_rebuild() -> bool:
        if has_feed := FEED_TABLE in store:
            store.notes["batch_no"] = store.notes.get("batch_no", 0) + 1
        _stage_all_edges(
            store,
            to_stored_lines(store.read("lines")),
            store.read("junctions"),
            save_rule(store, rule),
            has_feed,
        )
        return True

    return store.update(stage_rebuild)


def _stage_all_edges(
    store: Store, lines: DataFrame, junctions: DataFrame, rule: EdgeRule, feed: bool
) -> None:
    """Build, validate and stage all edges.

    If ``feed`` is set, each way's tags are joined along with its tile id, while the edges are still partitioned by way.
    """
    start_id = store.notes["next_edge_id"]
    previous_edges = store.read("edges") if feed and "edges" in store else None
    way_attributes = lines.selectExpr(
        "osm_id", BLOCK, *([f"tags AS {WAY_TAGS_COLUMN}"] if feed else [])
    )
    edges = build_network(lines, junctions, store.notes["split"], rule, start_id)
    next_id_sql = f"greatest(max({'edge_id' if 'edge_id' in edges.columns else 0}) + 1, {start_id}L)"
    new_edges, metrics = measured(
        to_stored_edges(edges, way_attributes), following=next_id_sql
    )
    store.notes["next_edge_id"] = metrics["following"]
    # Bounding boxes are derived from the geometry, so add them after range partitioning to reduce shuffle size.
    edges = with_boxes(
        new_edges.drop(WAY_TAGS_COLUMN).repartitionByRange(*get_sort_columns(new_edges))
    )
    steps = [
        lambda: validate_graph(junctions, new_edges),
        lambda: store.write("edges", edges, BLOCK),
    ]
    if feed:
        steps.append(
            lambda: write_snapshot_to_feed(
                store,
                with_boxes(new_edges.dropna(subset=[BLOCK]).drop(BLOCK)),
                previous_edges,
            )
        )
    run_concurrently(store.spark, *steps)
