"""Edge lookups on a maintained graph, by map window or by way id.

Both lookups read the stored edges directly, which every update keeps sorted by tile and with their bounding boxes.
There is no secondary copy that could become stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from roadloom.operators.edges import BOX_COLUMNS
from roadloom.operators.grid import Shapes, spatial_join
from roadloom.operators.tiles import Area
from roadloom.plans.stored import StoredGraph, read_area
from roadloom.sources.store import Store
from roadloom.workspace import settled


def edges_in_windows(store: Store, windows: DataFrame) -> DataFrame:
    """Return ``window_id`` and the columns of each edge whose bounding box intersects that window, borders included.

    ``windows`` has ``window_id, xmin, ymin, xmax, ymax``. Windows with null, NaN or reversed bounds match nothing.
    Only edges in the tiles around the windows are compared.
    """
    if not set(BOX_COLUMNS) <= set(store.read("edges").columns):
        raise ValueError(
            f"the edges of {store.folder} have no boxes, because their rule keeps no line as geometry"
        )
    bbox = struct(*[col(name).cast("double").alias(name) for name in BOX_COLUMNS])
    valid_windows = windows.filter(
        "xmin <= xmax AND ymin <= ymax AND NOT isnan(xmax) AND NOT isnan(ymax)"
    )
    windows, _ = settled(valid_windows.select("window_id", bbox.alias("_window")))
    area = Area.of(Shapes.boxes(windows, "_window"))
    edges = read_area(store, "edges", area)
    edge_boxes = Shapes.boxes(edges.withColumn("_box", bbox), "_box")
    return spatial_join(edge_boxes, area.shapes, known=area.footprint).select(
        "window_id", *edges.columns
    )


def get_edges_by_way_ids(store: Store, way_ids: DataFrame) -> DataFrame:
    """Return the edges of the ways with the given ``osm_id`` values. Unknown and duplicate ids are allowed."""
    way_ids, _ = settled(way_ids.select("osm_id"))
    graph = StoredGraph(store, way_ids)
    return graph.edges_of(settled(graph.ways_named(way_ids))[0])
