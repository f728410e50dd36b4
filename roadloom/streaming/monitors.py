"""Streaming queries that monitor the change feed and graph usage.

Feeds contain duplicates and rows that arrive weeks late. Late data must not be dropped, so these queries use no
watermark and keep their state on disk in RocksDB. Each micro-batch emits updated aggregates for the affected keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from roadloom.functions.geometry import is_finite
from roadloom.operators.history import count_reverts, state_fingerprint
from roadloom.operators.patch import Patch
from roadloom.sources.store import Store, hashed
from roadloom.streaming.runner import BatchStep, run_into_store

CHANGE_KEY = ["kind", "element_id", "version"]


def _make_upsert_step(table: str, *keys: str) -> BatchStep:
    def upsert_batch(store: Store, batch: DataFrame) -> bool:
        store.merge(table, *Patch.upsert(batch, *keys))
        return True

    return upsert_batch


def _merge_and_read_groups(
    store: Store, table: str, patch: Patch, group_keys: DataFrame
) -> DataFrame:
    """Merge a patch into a table clustered by group key, and return all rows matching ``group_keys``."""
    store.merge(table, *patch, by=hashed(*group_keys.columns))
    return store.lookup(table, group_keys)


def track_latest_elements(
    changes: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_elements``: the latest version of each changed element, including deletes."""
    latest = (
        changes.selectExpr(
            *CHANGE_KEY,
            "action",
            "seq",
            "lon_e7",
            "lat_e7",
            "array_size(refs) AS n_refs",
        )
        .dropDuplicates(CHANGE_KEY)
        .groupBy("kind", "element_id")
        .agg(
            expr("max(struct(version, action, seq, lon_e7, lat_e7, n_refs)) AS last"),
            expr("count(*) AS n_versions"),
        )
        .select("kind", "element_id", "last.*", "n_versions")
    )
    return run_into_store(
        latest,
        state_dir,
        "latest_elements",
        _make_upsert_step("latest_elements", "kind", "element_id"),
        interval,
    )


def track_change_rates(
    changes: DataFrame,
    state_dir: str,
    interval: str | None = None,
    late_after_s: int = 3600,
) -> StreamingQuery:
    """Maintain ``change_rates``: edit counts and publication lag per UTC hour, kind and action."""
    rates = (
        changes.selectExpr(
            *CHANGE_KEY,
            "action",
            "edited_at",
            "unix_micros(published_at) - unix_micros(edited_at) AS lag",
        )
        .dropDuplicates(CHANGE_KEY)
        .withColumn("lag_s", expr("(lag - pmod(lag, 1000000)) div 1000000"))
        .groupBy(
            window("edited_at", "1 hour").start.alias("hour_start"), "kind", "action"
        )
        .agg(
            expr("count(*) AS n_changes"),
            expr(f"count_if(lag_s > {late_after_s}) AS n_late"),
            expr("max(lag_s) AS max_lag_s"),
        )
    )
    return run_into_store(
        rates,
        state_dir,
        "change_rates",
        _make_upsert_step("change_rates", "hour_start", "kind", "action"),
        interval,
    )


def track_edit_sessions(
    changes: DataFrame,
    state_dir: str,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Maintain ``edit_sessions``: each editor's sessions of edits at most ``gap_minutes`` apart.

    Edits are pre-aggregated into tumbling windows of that length, which cannot contain a session break.
    This bounds the number of rows to sessionize per editor per day, even for bulk uploaders.
    """
    slots = (
        changes.select(*CHANGE_KEY, "action", "editor_id", "edited_at")
        .filter("editor_id IS NOT NULL")
        .dropDuplicates(CHANGE_KEY)
        .groupBy(
            "editor_id",
            window("edited_at", f"{gap_minutes} minutes").start.alias("slot"),
        )
        .agg(
            expr("min(edited_at) AS first_edit"),
            expr("max(edited_at) AS last_edit"),
            expr("count(*) AS n_changes"),
            expr("count_if(kind = 'way') AS n_way_changes"),
            expr("count_if(action = 'delete') AS n_deletes"),
        )
    )

    def process_batch(store: Store, batch: DataFrame) -> bool:
        editor_ids = batch.select("editor_id")
        editor_slots = _merge_and_read_groups(
            store, "edit_slots", Patch.upsert(batch, "editor_id", "slot"), editor_ids
        )
        store.merge("edit_sessions", _sessionize(editor_slots, gap_minutes), editor_ids)
        return True

    return run_into_store(slots, state_dir, "edit_sessions", process_batch, interval)


def _sessionize(slots: DataFrame, gap_minutes: int) -> DataFrame:
    over_clause = "OVER (PARTITION BY editor_id ORDER BY slot)"
    gap_expr = f"unix_micros(first_edit) - unix_micros(lag(last_edit) {over_clause})"
    counts = [
        F.sum(name).alias(name) for name in ("n_changes", "n_way_changes", "n_deletes")
    ]
    return (
        slots.selectExpr("*", f"{gap_expr} > {gap_minutes * 60_000_000} AS opens")
        .selectExpr("*", f"count_if(opens) {over_clause} AS session")
        .groupBy("editor_id", "session")
        .agg(
            F.min("first_edit").alias("first_edit"),
            F.max("last_edit").alias("last_edit"),
            *counts,
        )
        .drop("session")
    )


def track_way_reverts(
    mutations: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``way_reverts``: the ways that revert to an earlier state.

    Mutations can arrive out of order, so a fingerprint of every mutation is stored and revert counts
    are recomputed for the ways in each batch.
    """

    def process_batch(store: Store, batch: DataFrame) -> bool:
        way_ids = batch.select("osm_id")
        history = _merge_and_read_groups(
            store,
            "way_states",
            Patch.upsert(batch.distinct(), "osm_id", "seq"),
            way_ids,
        )
        store.merge("way_reverts", count_reverts(history), way_ids)
        return True

    way_states = mutations.select("seq", "osm_id", state_fingerprint().alias("state"))
    return run_into_store(way_states, state_dir, "way_reverts", process_batch, interval)


def track_request_demand(
    requests: DataFrame,
    vertices: DataFrame,
    state_dir: str,
    interval: str | None = None,
    cell_size: float = 5000.0,
) -> StreamingQuery:
    """Maintain ``request_demand``: route requests per grid cell in 24-hour windows sliding every six hours.

    Requests are pre-aggregated by origin vertex before the cell lookup, so a hot key joins only once per window.
    """
    origin_counts = (
        requests.selectExpr(
            "request_id", "requested_at", "profile", "source_vertex_id AS vertex_id"
        )
        .filter("vertex_id IS NOT NULL")
        .dropDuplicates(["request_id"])
        .groupBy(
            window("requested_at", "24 hours", "6 hours").start.alias("window_start"),
            "vertex_id",
        )
        .agg(expr("count(*) AS n_requests"), expr("count_if(profile = 'car') AS n_car"))
    )
    vertex_cells = vertices.filter(is_finite("x") & is_finite("y")).selectExpr(
        "vertex_id",
        f"floor(x / {cell_size}D) AS cell_x",
        f"floor(y / {cell_size}D) AS cell_y",
    )

    def process_batch(store: Store, batch: DataFrame) -> bool:
        windows = batch.select("window_start").distinct()
        origin_patch = Patch(
            batch.join(vertex_cells, "vertex_id"),
            batch.select("window_start", "vertex_id"),
        )
        demand = (
            _merge_and_read_groups(store, "origin_demand", origin_patch, windows)
            .groupBy("window_start", "cell_x", "cell_y")
            .agg(F.sum("n_requests").alias("n_requests"), F.sum("n_car").alias("n_car"))
        )
        store.merge("request_demand", demand, windows)
        return True

    return run_into_store(
        origin_counts, state_dir, "request_demand", process_batch, interval
    )
