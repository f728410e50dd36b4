"""Reconstruct the history of the ways table from a snapshot and subsequent mutations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from roadloom.functions.geometry import is_usable_line, line_length, point
from roadloom.functions.tags import tag, sorted_tag_entries
from roadloom.operators.changes import way_states
from roadloom.operators.ordering import (
    with_position,
    with_running_totals,
    with_lag_lead,
)

MICROS_PER_DAY = 86_400_000_000


def way_state() -> Column:
    """Return a comparable struct of a way's geometry and tags, or null for a delete regardless of its tags."""
    return when(
        col("geometry").isNotNull(),
        struct("geometry", sorted_tag_entries("tags").alias("tags")),
    )


def state_fingerprint() -> Column:
    """Return the SHA-256 of ``way_state``, so that states can be tracked without storing their geometry."""
    normalized_line = transform(
        "geometry", lambda p: when(p.isNotNull(), point(p.x + 0.0, p.y + 0.0))
    )
    return unhex(
        sha2(
            coalesce(
                to_json(way_state().withField("geometry", normalized_line)), lit("")
            ),
            256,
        )
    )


def way_versions(ways: DataFrame, mutations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per way version, with ``valid_from`` and ``valid_to``.

    No-op writes do not create a version. ``valid_from`` is null for a version from the snapshot, and
    ``valid_to`` is null for the current version.
    """
    states = way_states(
        ways, mutations.select("seq", "osm_id", "geometry", "tags", "committed_at")
    )
    with_previous = with_lag_lead(
        states.withColumn("state", way_state()), ["osm_id"], before=("state", -1)
    )
    changes = with_previous.filter("NOT state <=> before").drop(
        "state", "before", "position"
    )
    changes, _ = with_position(changes, "osm_id", "seq")
    numbered = with_running_totals(
        changes, ["osm_id"], version_no="if(geometry IS NULL, 0, 1)"
    )
    versions = (
        with_lag_lead(numbered, ["osm_id"], valid_to=("committed_at", 1))
        .filter("geometry IS NOT NULL")
        .selectExpr(
            "osm_id",
            "version_no",
            "committed_at AS valid_from",
            "valid_to",
            "geometry",
            "tags",
        )
    )
    unchanged_ways = ways.join(
        mutations.select("osm_id"), "osm_id", "left_anti"
    ).selectExpr("*", "1L AS version_no")
    return versions.unionByName(unchanged_ways, allowMissingColumns=True)


def count_reverts(states: DataFrame) -> DataFrame:
    """Count reverts to the state of two writes earlier, for each way that has any. Expects ``osm_id, seq, state``."""
    ordered, _ = with_position(states, "osm_id", "seq")
    return (
        with_lag_lead(
            ordered, ["osm_id"], previous=("state", -1), earlier=("state", -2)
        )
        .selectExpr(
            "osm_id",
            "if(state = earlier AND state != previous, seq, NULL) AS revert_seq",
        )
        .groupBy("osm_id")
        .agg(
            F.expr("count(*) AS n_mutations"),
            F.expr("count(revert_seq) AS n_reverts"),
            F.expr("max(revert_seq) AS last_revert_seq"),
        )
        .filter("n_reverts > 0")
    )


def daily_lengths(ways: DataFrame, mutations: DataFrame) -> DataFrame:
    """Compute the count and total length of usable ways per road class at the end of each UTC day.

    Daily snapshots are never built. Each version contributes a positive delta on the day it appears and
    a negative delta on the day it is replaced, and running sums of the deltas give the daily totals.
    Window partitions hold at most one row per day, however often a way or class changes.
    """
    micros = "unix_micros(committed_at)"
    with_day = mutations.selectExpr(
        "*",
        f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY} AS day",
    )
    first_day, last_day = with_day.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), -1)"
    ).collect()[0]

    length = when(is_usable_line("geometry"), line_length("geometry"))
    value_columns = [tag("tags", "highway").alias("highway"), length.alias("length")]
    latest_per_day = (
        with_day.groupBy("osm_id", "day")
        .agg(F.max(struct("seq", *value_columns)).alias("last"))
        .select("osm_id", "day", "last.*")
    )
    snapshot = ways.select("osm_id", lit(first_day - 1).alias("day"), *value_columns)
    way_window = "OVER (PARTITION BY osm_id ORDER BY day)"
    versions = (
        latest_per_day.unionByName(snapshot, allowMissingColumns=True)
        .selectExpr("*", f"max(seq) {way_window} AS newest")
        .filter("seq <=> newest")
        .selectExpr("*", f"lead(day) {way_window} AS replaced_on")
        .filter("length IS NOT NULL")
    )
    # Decimal sums are exact, so adding a length and later subtracting it leaves no rounding error.
    # Lengths that overflow the decimal type are summed separately and included only while such a way exists.
    delta_exprs = {
        "n": "n",
        "exact": "exact",
        "n_vast": "if(exact IS NULL, n, 0)",
        "vast": "if(exact IS NULL, length, 0)",
    }
    deltas = (
        versions.selectExpr(
            "highway",
            "stack(2, day, 1, length, replaced_on, -1, -length) AS (day, n, length)",
        )
        .filter("day IS NOT NULL")
        .withColumn("exact", col("length").try_cast("decimal(28, 15)"))
        .groupBy("highway", "day")
        .agg(
            *[
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in delta_exprs.items()
            ]
        )
    )
    class_window = "OVER (PARTITION BY highway ORDER BY day)"
    totals = deltas.selectExpr(
        "highway",
        f"greatest(day, {first_day}) AS since",
        f"coalesce(lead(day) {class_window} - 1, {last_day}) AS until",
        f"sum(n) {class_window} AS n_ways",
        f"double(sum(exact) {class_window}) + if(sum(n_vast) {class_window} > 0, sum(vast) {class_window}, 0) AS total_length",
    )
    return (
        totals.filter("n_ways > 0 AND since <= until")
        .selectExpr(
            "explode(sequence(since, until)) AS day",
            "highway",
            "n_ways",
            "total_length",
        )
        .selectExpr(
            "date_from_unix_date(CAST(day AS INT)) AS report_date",
            "highway",
            "n_ways",
            "total_length",
        )
    )
