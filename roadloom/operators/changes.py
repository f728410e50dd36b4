"""Change data capture (CDC) for the ways table: capture, compact, audit and summarise change logs.

A mutation (``seq, osm_id, geometry, tags``) is an upsert, or a delete if its geometry is null. A log row adds
the before image. A net change compacts all log rows of one way into a single row. A log can be heavily
skewed towards one way, so ordered steps use ``operators.ordering`` instead of a window partitioned by way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, struct

from roadloom.functions.geometry import is_finite
from roadloom.functions.projection import tile_of
from roadloom.functions.tags import sorted_tag_entries
from roadloom.operators.lines import clean_lines, explode_segments
from roadloom.operators.ordering import with_position, with_lag_lead
from roadloom.operators.patch import Patch
from roadloom.operators.skew import join_aggregate, deduplicate_by_key


def change_type() -> Column:
    """Return ``insert``, ``update``, ``delete`` or ``none``, based on which of the old and new geometry are null."""
    return expr(
        "if(old_geometry IS NULL, if(new_geometry IS NULL, 'none', 'insert'),"
        " if(new_geometry IS NULL, 'delete', 'update'))"
    )


def latest_mutations(mutations: DataFrame) -> DataFrame:
    """Return the mutation with the highest seq for each way."""
    return deduplicate_by_key(
        mutations.select("osm_id", "seq", "geometry", "tags"), "osm_id", "seq DESC"
    )


def way_states(ways: DataFrame, mutations: DataFrame) -> DataFrame:
    """Deduplicate mutations, prepend each mutated way's stored row (null seq), and add ``position`` by way and seq."""
    stored_ways = ways.join(mutations.select("osm_id"), "osm_id", "left_semi")
    states = deduplicate_by_key(mutations, "seq").unionByName(
        stored_ways, allowMissingColumns=True
    )
    return with_position(states, "osm_id", "seq")[0]


def capture_changes(ways: DataFrame, mutations: DataFrame) -> DataFrame:
    """Build the change log from applying the mutations in seq order. Only deletes of absent ways are omitted."""
    states = way_states(ways, mutations.select("seq", "osm_id", "geometry", "tags"))
    return (
        with_lag_lead(states, ["osm_id"], old_geometry=("geometry", -1))
        .filter(
            "seq IS NOT NULL AND (old_geometry IS NOT NULL OR geometry IS NOT NULL)"
        )
        .selectExpr(
            "seq",
            "osm_id",
            "old_geometry",
            "geometry AS new_geometry",
            "if(geometry IS NULL, NULL, tags) AS new_tags",
        )
    )


def compact_changes(log: DataFrame) -> DataFrame:
    """Return one net change per way, with its first before image and last after image. Null images are not skipped."""
    return (
        log.groupBy("osm_id")
        .agg(
            expr("min_by(struct(old_geometry), seq) AS first"),
            expr("max_by(struct(new_geometry, new_tags), seq) AS last"),
            expr("count(*) AS n_rows"),
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
        )
        .selectExpr("osm_id", "first.*", "last.*", "n_rows", "first_seq", "last_seq")
    )


def with_net_change(log: DataFrame) -> DataFrame:
    """Add each way's net change to its log rows as the struct column ``net``."""
    net_changes = compact_changes(log)
    return join_aggregate(
        log,
        net_changes.select("osm_id", struct(*net_changes.columns[1:]).alias("net")),
        "osm_id",
    )


def classify_changes(net_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the way versions to remove and to add. An updated way appears in both."""
    removed = net_changes.filter("old_geometry IS NOT NULL").selectExpr(
        "osm_id", "old_geometry AS geometry"
    )
    return removed, get_new_versions(net_changes)


def get_new_versions(net_changes: DataFrame) -> DataFrame:
    upserts = net_changes.filter("new_geometry IS NOT NULL")
    return upserts.selectExpr("osm_id", "new_geometry AS geometry", "new_tags AS tags")


def build_line_patch(net_changes: DataFrame) -> Patch:
    """Build a patch that applies net changes to a table of clean lines. Ways with an unusable new line are deleted."""
    return Patch(
        clean_lines(get_new_versions(net_changes)), net_changes.select("osm_id")
    )


def diff_ways(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the net changes between two snapshots of the ways table. A way with a null geometry counts as absent."""
    old, new = (
        ways.filter("geometry IS NOT NULL").selectExpr(
            "osm_id", f"geometry AS {prefix}_geometry", f"tags AS {prefix}_tags"
        )
        for prefix, ways in (("old", before), ("new", after))
    )
    return filter_changed_rows(old.join(new, "osm_id", "full")).drop("old_tags")


def filter_changed_rows(images: DataFrame) -> DataFrame:
    """Keep rows whose old and new geometry differ in any point, or whose old and new tags differ as sets."""
    same_tags = sorted_tag_entries("old_tags").eqNullSafe(
        sorted_tag_entries("new_tags")
    )
    return images.filter(~(expr("old_geometry <=> new_geometry") & same_tags))


def edit_windows(log: DataFrame, margin: float) -> DataFrame:
    """Return ``window_id, xmin, ymin, xmax, ymax`` per way: the bounds of its finite log points, plus ``margin``."""
    images = log.selectExpr(
        "osm_id AS window_id", "explode(array(old_geometry, new_geometry)) AS geometry"
    )
    points = images.selectExpr("window_id", "inline(geometry)").filter(
        is_finite("x") & is_finite("y")
    )
    lower_bounds = [(F.min(axis) - margin).alias(f"{axis}min") for axis in "xy"]
    return points.groupBy("window_id").agg(
        *lower_bounds, *[(F.max(axis) + margin).alias(f"{axis}max") for axis in "xy"]
    )


def audit_log(ways: DataFrame, log: DataFrame) -> DataFrame:
    """Return log rows whose before image differs from the previous after image, or the stored way for a first row."""
    sorted_log, _ = with_position(log.drop("new_tags"), "osm_id", "seq")
    lagged_log = with_lag_lead(
        sorted_log, ["osm_id"], prev_seq=("seq", -1), expected=("new_geometry", -1)
    )
    first_rows = lagged_log.filter("prev_seq IS NULL").drop("expected")
    first_rows = first_rows.join(
        ways.selectExpr("osm_id", "geometry AS expected"), "osm_id", "left"
    )
    problem_sql = """
        CASE WHEN expected IS NULL THEN 'unknown_way'
             WHEN old_geometry IS NULL THEN 'double_insert'
             ELSE 'mismatch' END AS problem
    """
    violations = (
        lagged_log.filter("prev_seq IS NOT NULL")
        .unionByName(first_rows)
        .filter("NOT old_geometry <=> expected")
        .selectExpr("seq", "osm_id", problem_sql, "prev_seq")
    )
    seq_bounds = log.groupBy("osm_id").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return join_aggregate(violations, seq_bounds, "osm_id").select(
        *violations.columns, "first_seq", "last_seq"
    )


def diff_tags(ways: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Return one row per updated way and tag key whose value was added, removed or altered."""
    keys_sql = "array_union(coalesce(map_keys(tags), array()), coalesce(map_keys(new_tags), array()))"
    op_sql = "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'altered' END"
    return (
        ways.join(net_changes.filter("new_geometry IS NOT NULL"), "osm_id")
        .selectExpr("osm_id", "tags", "new_tags", f"explode({keys_sql}) AS tag_key")
        .selectExpr(
            "osm_id",
            "tag_key",
            "tags[tag_key] AS old_value",
            "new_tags[tag_key] AS new_value",
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr("osm_id", "tag_key", f"{op_sql} AS op", "old_value", "new_value")
    )


def touched_tiles(log: DataFrame, zoom: int = 14) -> DataFrame:
    """Return the map tiles affected by a log's old and new lines, with change and way counts per tile."""
    images = log.selectExpr(
        "seq", "osm_id", "explode(array(old_geometry, new_geometry)) AS geometry"
    )
    (x1, y1), (x2, y2) = (
        tile_of(col(f"{endpoint}x"), col(f"{endpoint}y"), zoom) for endpoint in "ab"
    )
    # The shuffle between the two explodes distributes the tile columns of a large bounding box across tasks.
    tile_strips = (
        explode_segments(clean_lines(images), "seq", "osm_id")
        .select(
            "seq",
            "osm_id",
            y1.alias("y1"),
            y2.alias("y2"),
            explode(sequence(x1, x2)).alias("tile_x"),
        )
        .distinct()
    )
    tiles = tile_strips.selectExpr(
        "tile_x", "explode(sequence(y1, y2)) AS tile_y", "osm_id", "seq"
    ).distinct()
    return tiles.groupBy("tile_x", "tile_y").agg(
        expr("count(*) AS n_changes"),
        expr("count(DISTINCT osm_id) AS n_ways"),
        expr("max(seq) AS last_seq"),
    )
