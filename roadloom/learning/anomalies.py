"""Anomaly scoring for way changes.

There are no labelled examples of vandalism, so scoring is unsupervised and uses the change log as its baseline.
Each change is measured on several damage signals. A signal's surprisal is -log2 of the fraction of
changes that are at least as extreme, estimated from a histogram, and the score is the sum of the surprisals
(based on Goldstein and Dengel, "Histogram-based Outlier Score", 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

from roadloom.functions.geometry import bbox, is_usable_line, line_length
from roadloom.functions.tags import is_closed, maxspeed_kmh
from roadloom.learning.road_attributes import ROAD_CLASSES
from roadloom.operators.changes import change_type
from roadloom.operators.edges import BOX_COLUMNS
from roadloom.operators.ordering import with_position, with_lag_lead
from roadloom.workspace import materialize_with_count

# Each signal is zero or null for a harmless change and increases with severity.
EDIT_SIGNALS = {
    "moved": f"greatest({', '.join(f'abs(new.box.{side} - old.box.{side})' for side in BOX_COLUMNS)})",
    "length_changed": "10 * abs(log2((new.length + 1) / (old.length + 1)))",
    "class_changed": "abs(new.importance - old.importance)",
    "speed_changed": "abs(new.speed - old.speed)",
    "tags_removed": "array_size(array_except(map_keys(old_tags), coalesce(map_keys(new_tags), array())))",
    "renamed": "levenshtein(old_tags['name'], new_tags['name'])",
    "closed": "if(new.closed AND NOT old.closed, 1 + old.importance, 0)",
    "direction_changed": "if(old_tags['oneway'] <=> new_tags['oneway'], 0, 1 + old.importance)",
}
SIGNALS = {
    "line_broken": "if(op IN ('insert', 'update') AND new.length IS NULL, 1, 0)",
    "road_deleted": "if(op = 'delete', old.length * (1 + old.importance), 0)",
    "long_new_road": "if(op = 'insert', greatest(new.length * (1 + new.importance) - 2000, 0), 0)",
    **{name: f"if(op = 'update', {sql}, 0)" for name, sql in EDIT_SIGNALS.items()},
}
# Histogram bin edges grow by a factor of sqrt(2), and the last bin is open-ended.
N_BINS = 64
# A signal is reported as a reason if at most 1 in 2 ** REASON_THRESHOLD_BITS changes is at least as extreme.
REASON_THRESHOLD_BITS = 6


def score_edits(ways: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return each change with its anomaly ``score`` in bits and its main ``reasons``, strongest first."""
    binned, n_changes = materialize_with_count(_bin_signals(ways, change_log))
    signal_bins = binned.selectExpr(
        "seq",
        "osm_id",
        "op",
        "explode_outer(map_filter(bins, (signal, bin) -> bin > 0)) AS (signal, bin)",
    )
    tail_count_sql = "sum(count) OVER (PARTITION BY signal ORDER BY bin DESC)"
    histogram = signal_bins.groupBy("signal", "bin").count()
    # Safe to broadcast: at most one row per signal and bin, regardless of the size of the change log.
    surprisals = histogram.selectExpr(
        "signal", "bin", f"log2({n_changes} / {tail_count_sql}) AS bits"
    )
    reasons_sql = f"sort_array(collect_list(struct(bits, signal)) FILTER (WHERE bits >= {REASON_THRESHOLD_BITS}), false).signal"
    return (
        signal_bins.join(broadcast(surprisals), ["signal", "bin"], "left")
        .groupBy("seq", "osm_id", "op")
        .agg(
            expr("coalesce(sum(bits), 0D) AS score"), expr(f"{reasons_sql} AS reasons")
        )
    )


def _bin_signals(ways: DataFrame, change_log: DataFrame) -> DataFrame:
    """Compute each signal's histogram bin per change. Old tags come from the previous change or the stored way."""
    stored_tags = ways.join(
        change_log.select("osm_id"), "osm_id", "left_semi"
    ).selectExpr("osm_id", "tags AS new_tags")
    changes, _ = with_position(
        change_log.unionByName(stored_tags, allowMissingColumns=True), "osm_id", "seq"
    )
    changes = with_lag_lead(changes, ["osm_id"], old_tags=("new_tags", -1)).filter(
        "seq IS NOT NULL"
    )

    derived_columns = {"op": change_type()}
    for version in ("old", "new"):
        geometry = f"{version}_geometry"
        tags = col(f"{version}_tags")
        is_usable = is_usable_line(geometry)
        derived_columns[version] = struct(
            when(is_usable, bbox(geometry)).alias("box"),
            when(is_usable, line_length(geometry)).alias("length"),
            coalesce(
                array_position(lit(ROAD_CLASSES[::-1]), tags["highway"]), lit(0)
            ).alias("importance"),
            maxspeed_kmh(tags).alias("speed"),
            is_closed(tags).alias("closed"),
        )
    bin_entries = [
        f"'{name}', least(ceil(2 * log2(1 + coalesce({sql}, 0))), {N_BINS})"
        for name, sql in SIGNALS.items()
    ]
    return changes.withColumns(derived_columns).selectExpr(
        "seq", "osm_id", "op", f"map({', '.join(bin_entries)}) AS bins"
    )
