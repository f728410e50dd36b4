"""Resync a stored graph with a newer snapshot of its ways when no change log is available.

The change log is derived by diffing the stored ways against the snapshot. It is then applied as a regular
incremental update, so unaffected rows keep their ids and are not rewritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from roadloom.operators.changes import diff_ways
from roadloom.operators.skew import prefilter_by_keys
from roadloom.plans.stored import StoredGraph
from roadloom.plans.updates import next_batch, stage_refresh, update_settings
from roadloom.sources.store import Store
from roadloom.workspace import materialize, settled, run_concurrently

_REPORT_SCHEMA = "osm_id bigint, op string, old_edges bigint, new_edges bigint"


def resync_graph(
    store: Store, snapshot: DataFrame, as_of_seq: int | None = None
) -> Store:
    """Update a stored graph to match a build of ``snapshot``, which has one ``osm_id, geometry, tags`` row per way.

    Differences are appended to the ``way_changes`` log and published with the graph. If there are none, no tables
    are written. If the snapshot includes all writes up to ``as_of_seq``, later updates skip those writes, so a
    late-arriving one cannot undo the resync. Updatable imports are rejected because their nodes would no longer
    match the ways.
    """
    if "nodes" in store:
        raise ValueError(
            f"the ways of {store.folder} rest on its nodes; import a newer extract instead"
        )
    mode, rule = update_settings(store, "repair", None)

    def stage() -> bool:
        differences = diff_ways(store.read("ways"), snapshot).withColumn(
            "batch_no", lit(next_batch(store))
        )
        changes, metrics = settled(differences, n="count(*)")
        if metrics["n"]:
            store.notes["batch_no"] = next_batch(store)
            refresh = partial(
                stage_refresh,
                store,
                StoredGraph(store, changes.select("osm_id")),
                changes,
                mode,
                rule,
            )
            run_concurrently(
                store.spark, refresh, partial(store.append, "way_changes", changes)
            )
        if watermark_changed := as_of_seq not in (None, store.notes.get("resynced_to")):
            store.notes["resynced_to"] = as_of_seq
        return metrics["n"] > 0 or watermark_changed

    return store.update(stage)


def resync_report(before: Store, after: Store) -> DataFrame:
    """Return ``osm_id, op, old_edges, new_edges`` for each way affected by a single resync.

    ``op`` is the first match among ``insert``, ``delete``, ``reshape``, ``retag`` and ``recut`` (the way is only
    split differently). The edges must include ``edge_id``, ``seg_no`` and ``geometry``.
    """
    if after.release == before.release:
        return after.spark.createDataFrame([], _REPORT_SCHEMA)
    op = """CASE WHEN old_geometry IS NULL THEN 'insert' WHEN new_geometry IS NULL THEN 'delete'
                 WHEN old_geometry <=> new_geometry THEN 'retag' ELSE 'reshape' END AS op"""
    changes = (
        after.read("way_changes")
        .filter(col("batch_no") == after.notes["batch_no"])
        .selectExpr("osm_id", op)
    )

    # Re-splitting a way gives all its edges new ids, so only compare geometries for ids the stores do not share.
    stores = {"old": before, "new": after}
    old_ids, new_ids = (
        store.read("edges").selectExpr("edge_id", f"{store is after} AS is_new")
        for store in stores.values()
    )
    id_presence = (
        old_ids.union(new_ids)
        .groupBy("edge_id")
        .agg(expr("min(is_new) = max(is_new) AS on_one_side"))
    )
    unmatched_ids = materialize(
        id_presence.filter("on_one_side OR edge_id IS NULL").select("edge_id")
    )
    old_edges, new_edges = (
        prefilter_by_keys(store.read("edges"), store.n_rows("edges"), unmatched_ids)
        .join(
            unmatched_ids.toDF("_unshared"), expr("edge_id <=> _unshared"), "left_semi"
        )
        .selectExpr("osm_id", "seg_no", f"geometry AS {side}")
        for side, store in stores.items()
    )
    agg_exprs = [
        "count(old) AS old_edges",
        "count(new) AS new_edges",
        "bool_or(NOT old <=> new) AS differs",
    ]
    rewritten = (
        old_edges.join(new_edges, ["osm_id", "seg_no"], "full")
        .groupBy("osm_id")
        .agg(*map(expr, agg_exprs))
    )
    affected_ways = changes.join(rewritten, "osm_id", "full").filter(
        "op IS NOT NULL OR differs"
    )
    return affected_ways.drop("differs").fillna(
        {"op": "recut", "old_edges": 0, "new_edges": 0}
    )
