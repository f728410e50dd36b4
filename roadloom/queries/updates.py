"""Queries for road change logs, version history and incremental graph updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size

from roadloom.functions.geometry import checked_length
from roadloom.functions.tags import tag, tag_count
from roadloom.graph.connectivity import main_network_changes
from roadloom.learning.anomalies import score_edits
from roadloom.operators import changes, history, proximity, refresh
from roadloom.operators.edges import (
    BOX_COLUMNS,
    EdgeRule,
    edges_by_speed,
    split_ways,
    standard_edges,
)
from roadloom.operators.junctions import POINT_COLUMNS, build_junctions
from roadloom.operators.lines import clean_lines
from roadloom.operators.patch import Patch
from roadloom.plans.build import build_graph, replace_rule
from roadloom.plans.lookups import edges_in_windows
from roadloom.plans.stored import BY_WAY
from roadloom.plans.updates import merge_mutations, refresh_graph
from roadloom.queries.layouts import (
    CLASS_AND_NAME,
    EDGE_ID_COLUMNS,
    format_edge_rows,
    end_coordinates,
    change_size_columns,
)
from roadloom.routing.detours import detours
from roadloom.sources.store import Store, write_table
from roadloom.sources.tables import load, load_repartitioned
from roadloom.workspace import materialize, measured


def _load_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "road_ways")


def _load_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "way_change_log")


def _load_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "way_mutations")


def _build_pending_patch(spark: SparkSession, data_dir: str) -> Patch:
    return changes.build_line_patch(
        materialize(changes.compact_changes(_load_change_log(spark, data_dir)))
    )


def _load_graph(spark: SparkSession, data_dir: str) -> refresh.RoadGraph:
    """Build a ``RoadGraph`` of lines and junctions from the stored roads."""
    lines = clean_lines(_load_roads(spark, data_dir))
    junctions, id_stats = measured(
        build_junctions(lines), last="coalesce(max(vertex_id), 0)"
    )
    return refresh.RoadGraph(lines, junctions, id_stats["last"] + 1)


def _build_junction_update(
    spark: SparkSession, data_dir: str, graph: refresh.RoadGraph
) -> refresh.JunctionUpdate:
    net_changes = changes.compact_changes(_load_change_log(spark, data_dir)).withColumn(
        "batch_no", lit(1)
    )
    return refresh.update_junctions(graph, refresh.way_versions(graph, net_changes))


def _build_edges_for_ways(graph: refresh.RoadGraph, way_ids: DataFrame) -> DataFrame:
    return standard_edges(
        split_ways(
            materialize(graph.ways_named(way_ids)), graph.junctions, few_lines=True
        )
    )


def _load_lines_with_change_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines after applying the change log, with a ``changed`` flag."""
    patch = _build_pending_patch(spark, data_dir)
    flagged_patch = Patch(patch.rows.withColumn("changed", lit(True)), patch.replaced)
    lines = clean_lines(_load_roads(spark, data_dir)).withColumn("changed", lit(False))
    return materialize(flagged_patch.apply(lines).drop("tags"))


def _build_speed_rule(spark: SparkSession, data_dir: str, profile: str) -> EdgeRule:
    speeds = (
        load(spark, data_dir, "speed_profiles")
        .filter(col("profile") == profile)
        .drop("profile")
    )
    return partial(edges_by_speed, speeds=speeds, attributes=["name", "surface"])


def refresh_junctions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the junctions, apply the change log and label each junction as kept, added or retired."""
    store = build_graph(_load_roads(spark, data_dir), output, rule=None)
    before = store.read("junctions").withColumnRenamed("vertex_id", "old_vertex_id")
    after = refresh_graph(store, _load_change_log(spark, data_dir)).read("junctions")
    status_expr = "CASE WHEN old_vertex_id IS NULL THEN 'added' WHEN vertex_id IS NULL THEN 'retired' ELSE 'kept' END"
    return before.join(after, POINT_COLUMNS, "full").selectExpr(
        *POINT_COLUMNS, f"{status_expr} AS status", "old_vertex_id", "vertex_id"
    )


def refresh_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the graph and apply the change log, re-splitting affected neighbours to match a full rebuild."""
    store = build_graph(_load_roads(spark, data_dir), output)
    return format_edge_rows(
        refresh_graph(store, _load_change_log(spark, data_dir), "repair").read("edges")
    )


def refresh_network_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the graph and apply the change log in append mode: never remove junctions and split only logged ways."""
    store = build_graph(_load_roads(spark, data_dir), output)
    return format_edge_rows(
        refresh_graph(store, _load_change_log(spark, data_dir), "append").read("edges")
    )


def refresh_with_stored_rule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the graph with speed-based car costs, then apply the change log using the persisted edge rule."""
    store_path = build_graph(
        _load_roads(spark, data_dir),
        output,
        rule=_build_speed_rule(spark, data_dir, "car"),
    ).folder
    edges = refresh_graph(
        Store(spark, store_path), _load_change_log(spark, data_dir)
    ).read("edges")
    return edges.selectExpr(
        *EDGE_ID_COLUMNS,
        *end_coordinates("source", "target"),
        "speed_kmh",
        "cost",
        "name",
        "surface",
    )


def replace_stored_rule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Switch a refreshed graph from the car profile to the bike profile without reimporting, and diff the edges."""
    store = build_graph(
        _load_roads(spark, data_dir),
        output,
        rule=_build_speed_rule(spark, data_dir, "car"),
    )
    before = refresh_graph(store, _load_change_log(spark, data_dir)).read("edges")
    after = replace_rule(store, _build_speed_rule(spark, data_dir, "bike")).read(
        "edges"
    )
    endpoints_expr = f"struct(source_vertex_id, target_vertex_id, {', '.join(end_coordinates('source', 'target'))})"
    old_edges, new_edges = (
        edges.selectExpr(
            "osm_id",
            "seg_no",
            f"{endpoints_expr} AS {prefix}",
            f"speed_kmh AS {prefix}_speed_kmh",
            f"cost AS {prefix}_cost",
        )
        for prefix, edges in (("old", before), ("new", after))
    )
    op_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'kept' END AS op"
    edge_diff = old_edges.join(new_edges, ["osm_id", "seg_no"], "full").selectExpr(
        "*", op_expr, "coalesce(new, old) AS ends"
    )
    return edge_diff.select(
        "osm_id",
        "seg_no",
        "op",
        "ends.*",
        "old_speed_kmh",
        "old_cost",
        "new_speed_kmh",
        "new_cost",
    )


def live_graph_windows(
    spark: SparkSession, data_dir: str, output: str | None = None, margin: float = 50
) -> DataFrame:
    """Write and refresh the graph, then query its stored edges for a map window around each edit."""
    change_log = _load_change_log(spark, data_dir)
    store = refresh_graph(build_graph(_load_roads(spark, data_dir), output), change_log)
    visible_edges = edges_in_windows(store, changes.edit_windows(change_log, margin))
    return visible_edges.select(
        "window_id", "osm_id", "seg_no", "edge_id", *BOX_COLUMNS, "cost", "highway"
    )


def edges_of_changed_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that pending changes will delete or replace, so that routes using them can be invalidated."""
    last_op_expr = expr(
        "max_by(if(new_geometry IS NULL, 'deleted', 'replaced'), seq) AS fate"
    )
    last_ops = _load_change_log(spark, data_dir).groupBy("osm_id").agg(last_op_expr)
    edges = format_edge_rows(
        _build_edges_for_ways(_load_graph(spark, data_dir), last_ops.select("osm_id"))
    )
    return edges.drop("edge_id", "source_vertex_id", "target_vertex_id").join(
        last_ops, "osm_id"
    )


def edge_delta(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edges that the change log adds, removes or updates, so that graph replicas can stay in sync."""
    graph = _load_graph(spark, data_dir)
    junction_update = _build_junction_update(spark, data_dir, graph)
    network_update = refresh.update_network(graph, junction_update)
    delta = refresh.diff_edges(
        _build_edges_for_ways(graph, network_update.way_ids),
        standard_edges(network_update.final_pieces),
    )
    return write_table(
        refresh.mark_logged(delta, junction_update), output, "edge_delta"
    ).drop("geometry", "highway", "name")


def append_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where an append-mode refresh would differ from a rebuild: missing connections and unnecessary splits."""
    return refresh.drift_of_append(
        _build_junction_update(spark, data_dir, _load_graph(spark, data_dir))
    )


def cut_off_by_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads that the change log would disconnect from or connect to the main network."""
    lines = clean_lines(_load_roads(spark, data_dir))
    return main_network_changes(
        lines, _build_pending_patch(spark, data_dir).apply(lines)
    )


def detours_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the route length between each removed road's endpoints before and after applying the change log."""
    before = materialize(clean_lines(_load_roads(spark, data_dir)))
    return detours(
        before, materialize(_build_pending_patch(spark, data_dir).apply(before))
    )


def neighbour_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads each change can affect: those whose bounding boxes overlap the changed road's."""
    return proximity.neighbour_ways(_load_lines_with_change_flag(spark, data_dir))


def candidate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interior points of changed roads and their neighbours as candidates for new intersections."""
    return proximity.candidate_points(_load_lines_with_change_flag(spark, data_dir))


def capture_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a change log with before and after images from road upserts and deletes."""
    change_log = changes.capture_changes(
        _load_roads(spark, data_dir), _load_mutations(spark, data_dir)
    )
    return write_table(change_log, output, "way_changes").select(
        "seq",
        "osm_id",
        changes.change_type().alias("op"),
        *change_size_columns(),
        tag_count("new_tags").alias("n_new_tags"),
        tag("new_tags", "highway").alias("new_highway"),
    )


def compact_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the change log to one net change per way, write the result and classify each change."""
    net_changes = write_table(
        changes.compact_changes(_load_change_log(spark, data_dir)),
        output,
        "net_changes",
    )
    new_tag_columns = [
        tag("new_tags", key).alias(f"new_{key}") for key in ("highway", "name")
    ]
    stats_columns = ["n_rows", "first_seq", "last_seq"]
    return net_changes.select(
        "osm_id",
        changes.change_type().alias("net_op"),
        *stats_columns,
        *change_size_columns(),
        *new_tag_columns,
    )


def change_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change log row with its way's net change, flagging rows superseded by later writes."""
    change_log = changes.with_net_change(_load_change_log(spark, data_dir)).withColumn(
        "op", changes.change_type()
    )
    flagged = change_log.selectExpr(
        "seq", "osm_id", "op", "seq < net.last_seq AS superseded", "net.*"
    )
    return flagged.select(
        "seq",
        "osm_id",
        "op",
        "superseded",
        changes.change_type().alias("net_op"),
        *change_size_columns(),
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the change log into way versions to remove and add. An update produces one of each."""
    removed, added = changes.classify_changes(
        changes.compact_changes(_load_change_log(spark, data_dir))
    )
    operations = removed.withColumn("step", lit("remove")).union(
        added.drop("tags").withColumn("step", lit("add"))
    )
    return operations.select(
        "osm_id",
        "step",
        size("geometry").alias("n_points"),
        checked_length("geometry").alias("length"),
    )


def merge_way_mutations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the roads, merge in a batch of upserts and deletes, and return the resulting rows."""
    store = Store(spark, output).clear()
    store.write("ways", _load_roads(spark, data_dir), BY_WAY)
    merge_mutations(store.publish(), _load_mutations(spark, data_dir))
    ways = store.read("ways").withColumns(
        {"length": checked_length("geometry"), "n_tags": tag_count("tags")}
    )
    if "way_versions" in store:
        ways = ways.join(store.read("way_versions"), "osm_id", "left")
    else:
        ways = ways.withColumn("last_seq", lit(None).cast("bigint"))
    return ways.selectExpr(
        "osm_id",
        "last_seq",
        "size(geometry) AS n_points",
        "length",
        "n_tags",
        *CLASS_AND_NAME,
    )


def audit_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log rows that are inconsistent with a road's prior state, indicating unlogged writes."""
    return changes.audit_log(
        _load_roads(spark, data_dir), _load_change_log(spark, data_dir)
    )


def way_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each road with its validity interval (SCD Type 2)."""
    versions = history.way_versions(
        _load_roads(spark, data_dir), _load_mutations(spark, data_dir)
    )
    return write_table(versions, output, "way_history").selectExpr(
        "osm_id",
        "version_no",
        "valid_from",
        "valid_to",
        "size(geometry) AS n_points",
        *CLASS_AND_NAME,
    )


def tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net tag changes on roads that still exist, which determine the costs to recompute."""
    net_changes = changes.compact_changes(_load_change_log(spark, data_dir))
    return changes.diff_tags(_load_roads(spark, data_dir), net_changes)


def expired_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zoom 14 tiles affected by logged changes, for cache invalidation."""
    return changes.touched_tiles(_load_change_log(spark, data_dir))


def daily_network_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily time series of road count and length by class."""
    return history.daily_lengths(
        _load_roads(spark, data_dir), _load_mutations(spark, data_dir)
    )


def suspicious_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each logged change to catch vandalism before it reaches the graph."""
    return score_edits(_load_roads(spark, data_dir), _load_change_log(spark, data_dir))
