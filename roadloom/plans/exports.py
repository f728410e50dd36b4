"""Jobs that export a graph to routing engines, web maps and spatial databases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadloom.operators.integrity import routing_edges, with_rejection_reason
from roadloom.operators.lines import clean_lines
from roadloom.sources.geojson import read_tiles, write_tiles
from roadloom.sources.store import Store, publish_tables
from roadloom.sources.wkt_csv import read_lines, write_lines
from roadloom.workspace import materialize, run_concurrently


def export_for_routing(
    edges: DataFrame, vertices: DataFrame, output: str | None
) -> Store:
    """Publish valid edges as ``routing_edges``, and rejected edges with their rejection reason as ``held_edges``."""
    checked_edges = materialize(with_rejection_reason(edges, vertices))
    valid_edges = checked_edges.filter("reason IS NULL")
    rejected_edges = checked_edges.filter("reason IS NOT NULL")
    return publish_tables(
        output,
        {"routing_edges": routing_edges(valid_edges), "held_edges": rejected_edges},
    )


def export_tiles(edges: DataFrame, output: str | None, zoom: int = 10) -> DataFrame:
    """Publish the edges as GeoJSON under ``tiles`` after verifying that all can be read back. Return those features."""
    store = Store(edges.sparkSession, output)
    output_dir = store.reserve("tiles")
    lines = clean_lines(edges)
    _, n_lines = run_concurrently(
        store.spark, lambda: write_tiles(lines, output_dir, zoom), lines.count
    )
    features = read_tiles(store.spark, output_dir)
    n_read = features.filter("id IS NOT NULL").count()
    if n_read != n_lines:
        raise OSError(
            f"wrote {n_lines} features to {output_dir} but read back {n_read}"
        )
    store.publish()
    return features


def export_csv(edges: DataFrame, output: str | None) -> DataFrame:
    """Publish the edges with usable geometry as CSV under ``edges_csv``. Return the rows read back from the export."""
    store = Store(edges.sparkSession, output)
    output_dir = store.reserve("edges_csv")
    write_lines(clean_lines(edges), output_dir)
    store.publish()
    return read_lines(store.spark, output_dir, edges.schema)
