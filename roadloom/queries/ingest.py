"""Map ingestion queries: extracts, change files, mappings and related data quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadloom.functions import tags
from roadloom.operators import assembly, elements, reports
from roadloom.operators.skew import deduplicate_by_key
from roadloom.plans import imports, replication, updates
from roadloom.plans.stored import BY_NODE
from roadloom.queries.layouts import format_edge_rows, format_way_rows
from roadloom.sources import change_files, extracts
from roadloom.sources.mapping import ROADS, Mapping
from roadloom.sources.store import Store, publish_tables, write_table
from roadloom.sources.tables import load, load_repartitioned
from roadloom.workspace import materialize, new_scratch_folder, run_concurrently

CAR_ROAD_CLASSES = "motorway motorway_link trunk primary secondary tertiary unclassified residential".split()
TRANSPORT_LAYERS = Mapping.parse(
    {
        "tables": {
            "car_roads": {"mapping": {"highway": CAR_ROAD_CLASSES}},
            "railways": {"mapping": {"railway": ["rail", "tram"]}},
            "waterways": {"mapping": {"waterway": [tags.ANY_VALUE]}},
        }
    }
)


def _restore_extract_folder(spark: SparkSession, data_dir: str) -> str:
    return extracts.restore_extracts(
        load(spark, data_dir, "extract_blocks"), new_scratch_folder(spark, "extracts")
    )


def _load_parsed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_scratch_folder(spark, "changes")
    change_files.restore_change_files(load(spark, data_dir, "change_files"), folder)
    return materialize(
        change_files.parse_change_files(change_files.list_change_files(spark, folder))
    )


def _load_decoded_map(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "map_nodes"), load_repartitioned(
        spark, data_dir, "map_ways"
    )


def import_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mapping: Mapping = ROADS,
) -> DataFrame:
    """Run a full import of binary extract files into a stored graph that can be updated from a change feed."""
    return format_edge_rows(
        imports.import_extract(
            spark, _restore_extract_folder(spark, data_dir), output, mapping
        ).read("edges")
    )


def import_ways(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mapping: Mapping = ROADS,
) -> DataFrame:
    """Assemble decoded nodes and raw ways into stored road lines with cleaned tags."""
    return format_way_rows(
        imports.import_ways(
            *_load_decoded_map(spark, data_dir), output, mapping, updatable=False
        ).read("ways")
    )


def import_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mapping: Mapping = ROADS,
) -> DataFrame:
    """Build and store a routable graph from decoded nodes and raw ways."""
    store = imports.import_network(
        *_load_decoded_map(spark, data_dir), output, mapping, updatable=False
    )
    return format_edge_rows(store.read("edges"))


def import_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import roads, railways and waterways as separate tables of lines in one pass over the nodes."""
    store = imports.import_ways(
        *_load_decoded_map(spark, data_dir), output, TRANSPORT_LAYERS, updatable=False
    )
    layers = [
        format_way_rows(store.read(imports.layer_table(name))).selectExpr(
            f"'{name}' AS target_table", "*"
        )
        for name in TRANSPORT_LAYERS.tables
    ]
    return reduce(DataFrame.union, layers)


def read_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode binary extract files into stored nodes and raw ways, quarantining undecodable blocks."""
    store = publish_tables(
        output,
        extracts.read_extract(
            spark, _restore_extract_folder(spark, data_dir)
        )._asdict(),
    )
    nodes = store.read("nodes").selectExpr(
        "'node' AS kind", "node_id AS element_id", "*"
    )
    ways = store.read("raw_ways").selectExpr(
        "'way' AS kind", "osm_id AS element_id", "*"
    )
    return nodes.unionByName(ways, allowMissingColumns=True).select(
        "kind",
        "element_id",
        "version",
        "lon_e7",
        "lat_e7",
        "refs",
        tags.tag_list("tags").alias("tags"),
    )


def read_change_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse compressed change files into stored, typed records, quarantining unreadable files."""
    parsed = _load_parsed_changes(spark, data_dir)
    bad_files = change_files.file_outcomes(parsed).filter("reason IS NOT NULL")
    store = publish_tables(
        output,
        {
            "element_changes": change_files.change_records(parsed),
            "bad_files": bad_files,
        },
    )
    return (
        store.read("element_changes")
        .drop("place")
        .withColumn("tags", tags.tag_list("tags"))
    )


def apply_custom_mapping(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mapping: Mapping = TRANSPORT_LAYERS,
) -> DataFrame:
    """Route raw ways to one stored table per mapping target, without reading the nodes."""
    store = imports.sort_raw_ways(
        load_repartitioned(spark, data_dir, "map_ways"), output, mapping
    )
    columns = [
        "osm_id",
        "matched_value",
        "tags['name'] AS name",
        "size(refs) AS n_refs",
    ]
    targets = [
        store.read(name).selectExpr(f"'{name}' AS target_table", *columns)
        for name in mapping.tables
    ]
    return reduce(DataFrame.union, targets)


def exclude_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each way's tags without the metadata keys, along with the number of tags removed."""
    return (
        load_repartitioned(spark, data_dir, "map_ways")
        .select(
            "osm_id",
            tags.tag_list(tags.exclude_tags("tags")).alias("kept"),
            tags.tag_count("tags").alias("n"),
        )
        .selectExpr("osm_id", "kept AS tags", "n - size(kept) AS n_removed")
        .distinct()
    )


def rejected_ways(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the roads that an import cannot assemble into lines, each with a rejection reason."""
    nodes, raw_ways = _load_decoded_map(spark, data_dir)
    roads = deduplicate_by_key(assembly.roads_among(raw_ways), "osm_id")
    rejected = assembly.rejected(
        assembly.assemble_ways(roads, assembly.distinct_nodes(nodes))
    )
    return write_table(rejected, output, "rejected_ways").selectExpr(
        "osm_id", "reason", "size(refs) AS n_refs", "n_missing"
    )


def merge_node_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the nodes, upsert the change feed into them by version, and return the non-deleted nodes."""
    store = Store(spark, output).clear()
    nodes = assembly.distinct_nodes(load(spark, data_dir, "map_nodes"))
    store.write("nodes", elements.as_stored(nodes, elements.NODE), BY_NODE)
    updates.merge_nodes(store.publish(), load(spark, data_dir, "element_changes"))
    active_nodes = store.read("nodes").filter("NOT deleted")
    return active_nodes.selectExpr(
        "node_id", "lon_e7", "lat_e7", "version", "origin IS NOT NULL AS changed"
    )


def update_ways_from_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the road lines, then apply the change feed, propagating node moves to the road geometries."""
    store = imports.import_ways(*_load_decoded_map(spark, data_dir), output)
    return format_way_rows(
        updates.update_import(store, load(spark, data_dir, "element_changes")).read(
            "ways"
        )
    )


def ways_hit_by_node_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads whose geometry changes because their nodes were moved or deleted."""
    return elements.roads_hit_by_node_changes(
        *_load_decoded_map(spark, data_dir), load(spark, data_dir, "element_changes")
    )


def replication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the change file sequence. A single missing file leaves the graph permanently incorrect."""
    return reports.sequence_gaps(load(spark, data_dir, "change_files"))


def replication_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the extract with its replication start position, and report each change file's continuity with it."""
    extract, parsed = run_concurrently(
        spark,
        lambda: extracts.read_extract(spark, _restore_extract_folder(spark, data_dir)),
        lambda: _load_parsed_changes(spark, data_dir),
    )
    store = Store(spark, output).clear()
    files = load(spark, data_dir, "change_files")
    replication.record_snapshot(store, extract.headers)
    imports.stage_elements(store, extract.nodes, extract.raw_ways)
    replication.stage_feed_starts(store, files)
    return replication.continuity(
        store.publish(), files, change_files.change_records(parsed)
    )


def editor_road_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the road network depends on each account's nodes, to help assess bulk uploads."""
    return reports.nodes_by_editor(*_load_decoded_map(spark, data_dir))


def approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values for each road tag key, to help design mappings and cost rules."""
    roads = assembly.roads_among(load_repartitioned(spark, data_dir, "map_ways"))
    return reports.tag_cardinality(deduplicate_by_key(roads, "osm_id"))
