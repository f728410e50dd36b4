"""Change data capture (CDC) feed of each batch's edge deletes and adds, used to keep replicas of the edges in sync.

``edge_feed`` has ``batch_no``, ``op`` (``delete`` or ``add``), the columns of ``edges`` and the way's ``tags``.
Batch 0 adds the edges of the initial build. A delete has the same edge columns as the add it retracts, without tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadloom.operators.refresh import CURRENT
from roadloom.operators.skew import anti_join
from roadloom.plans.stored import BY_WAY
from roadloom.sources import parts
from roadloom.sources.store import Store
from roadloom.workspace import materialize_with_count

FEED_TABLE = "edge_feed"
WAY_TAGS_COLUMN = "_way_tags"


def write_snapshot_to_feed(
    store: Store, edges: DataFrame, replaced_edges: DataFrame | None = None
) -> None:
    """Append a full snapshot to the feed under the store's latest batch number.

    Writes deletes for ``replaced_edges``, if given, and adds for ``edges``, which must include ``WAY_TAGS_COLUMN``.
    """
    batch_no = str(store.notes.get("batch_no", 0))
    other_columns = [
        f"`{name}`" for name in edges.drop("osm_id", "tags", WAY_TAGS_COLUMN).columns
    ]
    tagged_edges = edges.selectExpr(
        "osm_id", *other_columns, f"{WAY_TAGS_COLUMN} AS tags"
    )
    if replaced_edges is not None:
        store.append(
            FEED_TABLE,
            _to_feed_entries(replaced_edges.drop("tags"), batch_no, "delete"),
        )
    store.append(FEED_TABLE, _to_feed_entries(tagged_edges, batch_no, "add"))


def append_to_feed(
    store: Store, replaced_edges: DataFrame, edges: DataFrame, rewrites: DataFrame
) -> None:
    """Append feed entries that replace ``replaced_edges`` with ``edges``, each valid from ``since`` to ``until``."""
    first_rewrites = rewrites.groupBy("osm_id").agg(F.min("since").alias("until"))
    expired = replaced_edges.join(first_rewrites, "osm_id").unionByName(
        edges.filter(f"NOT {CURRENT}").drop("since")
    )
    tagged = edges.drop("tags").join(
        rewrites.select("osm_id", "since", "tags"), ["osm_id", "since"]
    )
    deletes = _to_feed_entries(expired.drop("tags"), "until", "delete")
    store.append(
        FEED_TABLE,
        _to_feed_entries(tagged, "since", "add").unionByName(
            deletes, allowMissingColumns=True
        ),
    )


def _to_feed_entries(edges: DataFrame, batch_no_expr: str, op: str) -> DataFrame:
    return edges.selectExpr(f"{batch_no_expr} AS batch_no", f"'{op}' AS op", "*").drop(
        "since", "until"
    )


def sync_from_feed(feed: DataFrame, replica: Store) -> Store:
    """Apply all pending feed batches to the replica's ``edges`` table, using only the feed.

    A batch deletes all edges of a way before adding the new ones, so only the adds from each way's latest
    pending batch are applied.
    """
    pending = feed.filter(col("batch_no") > replica.notes.get("batch_no", -1))

    def stage() -> bool:
        oldest, newest, n_adds = pending.selectExpr(
            "min(batch_no)", "max(batch_no)", "count_if(op = 'add')"
        ).first()
        if newest is None:
            return False
        latest = (
            pending.filter(col("batch_no") > oldest)
            .groupBy("osm_id")
            .agg(F.max("batch_no").alias("_last"))
        )
        adds = anti_join(
            pending.filter("op = 'add'"),
            *materialize_with_count(latest),
            ["osm_id"],
            "batch_no < _last",
        )
        is_large = n_adds > parts.FILE_ROWS
        replica.merge(
            "edges",
            adds.drop("batch_no", "op"),
            pending.select("osm_id"),
            BY_WAY,
            large=is_large,
        )
        replica.notes["batch_no"] = newest
        return True

    return replica.update(stage)
