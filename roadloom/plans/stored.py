"""Access to stored map tables for updates and lookups, with reads pruned to the requested ids or area.

``ways``, ``raw_ways`` and ``nodes`` are sorted by id, and ``node_ways`` maps each node to the ways that reference it.
``lines`` (a second copy of the usable ways), ``junctions`` and ``edges`` are sorted by tile. Each edge is stored
under its way's tile, which supports lookups both by window and by way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadloom.operators import tiles
from roadloom.operators.assembly import mapped_ways
from roadloom.operators.changes import get_new_versions
from roadloom.operators.elements import ElementUpdate, node_uses
from roadloom.operators.lines import clean_lines
from roadloom.operators.refresh import BEFORE, CURRENT, EdgeUpdate
from roadloom.operators.skew import with_pushdown_barrier
from roadloom.sources.mapping import Mapping
from roadloom.sources.parts import BLOCK, ROWS_PER_GROUP, MAX_BLOCKS
from roadloom.sources.store import Store
from roadloom.workspace import materialize, run_concurrently

# Elements created together get adjacent ids, so contiguous id ranges share a block.
BY_WAY = "shiftright(osm_id, 8)"
BY_NODE = "shiftright(node_id, 8)"


def to_stored_lines(lines: DataFrame) -> DataFrame:
    """Convert clean lines to their storage schema, dropping null geometries and adding the tile id."""
    return tiles.with_tile_id(
        lines.select("osm_id", "geometry", "tags").filter("geometry IS NOT NULL"), BLOCK
    )


def get_tile_keys(lines: DataFrame) -> DataFrame:
    """Return the storage keys (way id and tile id) of clean lines and their edges."""
    return to_stored_lines(lines).select("osm_id", BLOCK)


def to_stored_edges(edges: DataFrame, tile_keys: DataFrame) -> DataFrame:
    """Join edges to their ways' storage keys from ``get_tile_keys``. Extra columns in ``tile_keys`` are preserved."""
    edge_columns = [edges[f"`{name}`"] for name in edges.columns]
    return edges.join(tile_keys, "osm_id", "left").select(
        *edge_columns, *tile_keys.drop("osm_id").columns
    )


def read_area(store: Store, table_name: str, area: tiles.Area) -> DataFrame:
    """Return a superset of the ``lines``, ``junctions`` or ``edges`` that intersect an area.

    A small set of tiles is pushed down into the scan. A larger set is joined with the table once, so that only the
    area is processed downstream. If the tiles are not selective, the join would just copy the table, so the full
    table is returned instead.
    """
    home_tiles = tiles.POINT_HOMES if table_name == "junctions" else tiles.LINE_HOMES
    if (pushdown_tile_ids := area.few_places(home_tiles, MAX_BLOCKS)) is not None:
        return store.read_blocks(table_name, pushdown_tile_ids)
    tile_ids = area.all_places(home_tiles)
    if tile_ids is None or not store.is_selective(table_name, tile_ids.count()):
        return store.read(table_name)
    return materialize(store.lookup(table_name, tile_ids.toDF(BLOCK)))


class StoredGraph:
    """A ``Graph`` backed by the store's current snapshot, for an update to the ways in ``way_ids``.

    Their blocks are resolved once, as ``way_blocks``, and reused for every table that is sorted by way.
    """

    def __init__(self, store: Store, way_ids: DataFrame):
        self._store = store
        self._before = store.snapshot()
        self.way_blocks = store.blocks_of("ways", way_ids)
        self.split = store.notes["split"]
        self.next_vertex_id = store.notes["next_vertex_id"]
        self.next_edge_id = store.notes["next_edge_id"]

    def ways_named(self, way_ids: DataFrame) -> DataFrame:
        matched_ways = self._before.read_blocks("ways", self.way_blocks, way_ids).join(
            way_ids, "osm_id", "left_semi"
        )
        return clean_lines(with_pushdown_barrier(matched_ways))

    def n_around(self, area: tiles.Area) -> int:
        n_lines = self._before.n_rows("lines")
        return (
            n_lines
            if area.footprint is None
            else min(n_lines, ROWS_PER_GROUP * len(area.footprint.cells))
        )

    def ways_around(self, area: tiles.Area) -> DataFrame:
        return read_area(self._before, "lines", area)

    def junctions_around(self, area: tiles.Area) -> DataFrame:
        return read_area(self._before, "junctions", area)

    def edges_of(self, lines: DataFrame) -> DataFrame:
        """Return the stored edges that were split from the given clean lines."""
        return self._before.lookup("edges", get_tile_keys(lines))

    def stage_ways(self, latest_changes: DataFrame) -> None:
        """Merge the latest change to each way into ``ways``, without cleaning it."""
        self._store.merge(
            "ways",
            get_new_versions(latest_changes),
            latest_changes.select("osm_id"),
            unique=True,
        )

    def stage_lines(self, versions: DataFrame) -> None:
        """Merge the current versions from ``way_versions`` into ``lines``."""
        old = versions.filter(f"since = {BEFORE}")
        new = versions.filter(CURRENT)
        self._store.merge(
            "lines", to_stored_lines(new), get_tile_keys(old), unique=True
        )

    def stage_edges(self, edges: DataFrame, update: EdgeUpdate) -> None:
        """Replace the stored edges of the rewritten ways with ``edges``."""
        new_keys = get_tile_keys(update.rewrites.filter(CURRENT))
        self._store.merge(
            "edges",
            to_stored_edges(edges, new_keys),
            get_tile_keys(update.former_lines),
        )


class StoredElements:
    """The ``Elements`` of an updatable import, backed by the store's current snapshot."""

    def __init__(self, store: Store):
        self._store = store
        self.lookup = store.snapshot().lookup
        self.mapping = Mapping.parse(store.notes["mapping"])

    def ways_using(self, node_ids: DataFrame) -> DataFrame:
        return self.lookup("node_ways", node_ids).select("osm_id")

    def stage(self, update: ElementUpdate) -> None:
        """Merge the new versions of nodes and raw ways, and update the ``node_ways`` index."""
        store, tasks = self._store, []
        if update.n_nodes:
            tasks.append(lambda: store.merge("nodes", *update.nodes))
        if update.n_ways:
            stale_refs = self._uses(self.lookup("raw_ways", update.raw_ways.replaced))
            tasks.append(lambda: store.merge("raw_ways", *update.raw_ways))
            tasks.append(
                lambda: store.merge(
                    "node_ways", self._uses(update.raw_ways.rows), stale_refs
                )
            )
        run_concurrently(store.spark, *tasks)

    def list_ways_by_node(self, raw_ways: DataFrame) -> None:
        self._store.write("node_ways", self._uses(raw_ways), BY_NODE)

    def _uses(self, raw_ways: DataFrame) -> DataFrame:
        return node_uses(mapped_ways(raw_ways.filter("NOT deleted"), self.mapping))
