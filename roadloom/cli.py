"""Command-line interface: ``python -m roadloom <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadloom import schemas
from roadloom.graph.arcs import edges_to_links, two_way_arcs, distinct_vertices
from roadloom.operators.edges import standard_edges
from roadloom.operators.integrity import check_network
from roadloom.plans import (
    build,
    exports,
    feed,
    imports,
    lookups,
    periods,
    replication,
    resync,
    retention,
    updates,
)
from roadloom.queries.catalog import all_queries
from roadloom.routing.hierarchy import Hierarchy, build_hierarchy
from roadloom.routing.routes import distinct_requests, request_paths
from roadloom.session import get_session
from roadloom.sources.extracts import list_extracts
from roadloom.sources.mapping import ROADS, Mapping, MappingError
from roadloom.sources.replay import watch_folder
from roadloom.sources.store import Store, publish_tables
from roadloom.streaming import network

INTERVAL_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def _parse_interval(text: str) -> str:
    match = re.fullmatch(r"(\d+)([smhd])", text)
    return f"{match[1]} {INTERVAL_UNITS[match[2]]}" if match else text


def _load_mapping(path: str) -> Mapping:
    try:
        return Mapping.from_file(path)
    except (MappingError, OSError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


OPTIONS = {
    "extracts": dict(required=True, help="folder of OSM PBF files"),
    "nodes": dict(required=True, help="Parquet table of decoded nodes"),
    "raw-ways": dict(
        required=True, help="Parquet table of decoded ways, which list node ids"
    ),
    "ways": dict(required=True, help="Parquet table of road lines"),
    "log": dict(
        required=True, help="Parquet table of way changes with old and new images"
    ),
    "records": dict(required=True, help="Parquet table of node and way change records"),
    "stream": dict(
        required=True, help="folder in which Parquet files of way mutations land"
    ),
    "changes": dict(
        required=True,
        help="folder in which change files land, as <feed>/000/123/456.osc.gz",
    ),
    "requests": dict(
        required=True,
        help="Parquet table of request_id, source_vertex_id, target_vertex_id",
    ),
    "format": dict(
        required=True,
        choices=["routing", "geojson", "csv"],
        help="for a router, a map or a database",
    ),
    "output": dict(required=True, help="folder to publish the tables in"),
    "state": dict(required=True, help="folder of an earlier import or build"),
    "mapping": dict(
        type=_load_mapping,
        default=ROADS,
        help="YAML or JSON mapping; by default, all highways",
    ),
    "no-updates": dict(
        action="store_true",
        help="do not store the nodes and raw ways that updates need",
    ),
    "split": dict(
        choices=["geometric", "vertex"],
        default="geometric",
        help="cut also between points, or not",
    ),
    "mode": dict(
        choices=["repair", "append"],
        help="also cut neighbours anew, or not; by default, as last time",
    ),
    "rule": dict(
        type=pkgutil.resolve_name,
        help="edge rule, as module:name; updates recall that of the build",
    ),
    "feed": dict(
        action="store_true",
        help="log the edges that the build and each update add and delete",
    ),
    "hierarchy": dict(
        help="folder in which the contract command has saved this graph's hierarchy"
    ),
    "interval": dict(
        type=_parse_interval, help="such as 1m or 24h; without it, catch up and end"
    ),
    "files-per-batch": dict(type=int, help="the most files to apply in one release"),
    "per-file": dict(
        action="store_true", help="log the roads that each file changes, not each batch"
    ),
    "batch-by": dict(
        help="SQL for the period that is one batch of the edge feed, such as to_date(arrived_at)"
    ),
    "open-periods": dict(
        type=int, default=1, help="how many of the newest periods wait for more rows"
    ),
    "keep-releases": dict(
        type=int,
        default=retention.KEPT_RELEASES,
        help="how many releases stay readable",
    ),
    "as-of-seq": dict(
        type=int,
        help="the last write that the table holds; later updates skip all up to it",
    ),
    "new-rule": dict(
        type=pkgutil.resolve_name, required=True, help="edge rule, as module:name"
    ),
    "windows": dict(
        required=True, help="Parquet table of window_id, xmin, ymin, xmax, ymax"
    ),
    "save": dict(
        help="new folder for the result as Parquet; without it, show some rows"
    ),
}
QUERY_OPTIONS = {
    "output": "folder to publish the query's tables in",
    "saved": "folder in which the query contraction_hierarchy has published its tables",
}


def _print_store_summary(store: Store) -> None:
    tables = {name: store.folders(name) for name in store.names()}
    print(json.dumps({"release": store.release, "tables": tables}, indent=2))


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a graph from PBF extracts."""
    if list_extracts(spark, args.extracts).isEmpty():
        raise SystemExit(
            f"{args.extracts} holds no *.pbf files; {args.output} is left as it is"
        )
    settings = (
        args.mapping,
        not args.no_updates,
        args.split,
        args.rule or standard_edges,
        args.feed,
    )
    _print_store_summary(
        imports.import_extract(spark, args.extracts, args.output, *settings)
    )


def _run_import_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a graph from decoded nodes and ways."""
    nodes = spark.read.schema(schemas.NODES).parquet(args.nodes)
    raw_ways = spark.read.schema(schemas.RAW_WAYS).parquet(args.raw_ways)
    settings = (
        args.mapping,
        not args.no_updates,
        args.split,
        args.rule or standard_edges,
        args.feed,
    )
    _print_store_summary(
        imports.import_network(nodes, raw_ways, args.output, *settings)
    )


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a graph from road geometries."""
    ways = spark.read.schema(schemas.WAYS).parquet(args.ways)
    _print_store_summary(
        build.build_graph(
            ways, args.output, args.split, args.rule or standard_edges, args.feed
        )
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a way change log to a stored graph."""
    change_log = spark.read.schema(schemas.WAY_CHANGES).parquet(args.log)
    _print_store_summary(
        updates.refresh_graph(
            Store(spark, args.state), change_log, args.mode, args.rule
        )
    )


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply node and way change records to an import."""
    records = spark.read.schema(schemas.ELEMENT_CHANGES).parquet(args.records)
    _print_store_summary(
        updates.update_import(Store(spark, args.state), records, args.mode, args.rule)
    )


def _run_resync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync a stored graph with a newer snapshot of road geometries, preserving the ids of unchanged records."""
    snapshot = spark.read.schema(schemas.WAYS).parquet(args.ways)
    _print_store_summary(
        resync.resync_graph(Store(spark, args.state), snapshot, args.as_of_seq)
    )


def _run_replace_rule(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the edges of a stored graph with a different edge rule."""
    _print_store_summary(build.replace_rule(Store(spark, args.state), args.new_rule))


def _run_maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a stored graph from a stream of way upserts and deletes."""
    mutations = watch_folder(
        spark, args.stream, schemas.WAY_MUTATIONS, args.files_per_batch
    )
    batching = (
        args.batch_by and expr(args.batch_by),
        args.open_periods,
        args.keep_releases,
    )
    network.maintain_network(
        mutations, args.state, args.interval, args.mode, args.rule, *batching
    ).awaitTermination()
    _tables(spark, args)


def _run_close(spark: SparkSession, args: argparse.Namespace) -> None:
    """Close open periods and apply their pending mutations."""
    _print_store_summary(periods.close_periods(Store(spark, args.state)))


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update an import from a directory of change files."""
    settings = (
        args.interval,
        args.files_per_batch,
        args.mode,
        args.rule,
        args.per_file,
        args.keep_releases,
    )
    network.follow_change_files(
        spark, args.changes, args.state, *settings
    ).awaitTermination()
    _tables(spark, args)


def _run_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count violations per constraint in a stored graph; exit with status 1 if there are any."""
    store = Store(spark, args.state)
    violations = dict(
        check_network(store.read("junctions"), store.read("edges")).collect()
    )
    print(json.dumps(violations, indent=2))
    return int(any(violations.values()))


def _run_windows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the current edges in each map window (bounding box)."""
    windows = spark.read.schema(schemas.WINDOWS).parquet(args.windows)
    _save_or_show(lookups.edges_in_windows(Store(spark, args.state), windows), args)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the edges of a stored graph as routing tables, GeoJSON or CSV."""
    store = Store(spark, args.state)
    if args.format == "routing":
        exports.export_for_routing(
            store.read("edges"), store.read("junctions"), args.output
        )
    elif args.format == "geojson":
        exports.export_tiles(store.read("edges"), args.output)
    else:
        exports.export_csv(store.read("edges"), args.output)
    _print_store_summary(Store(spark, args.output))


def _gaps(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the ranges of change files missing from an import; exit with status 1 if there are any."""
    missing = replication.missing_files(Store(spark, args.state))
    missing.orderBy("feed", "first_missing").show(100, truncate=False)
    return int(not missing.isEmpty())


def _run_copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync a replica edge table from a stored graph's edge change feed."""
    _print_store_summary(
        feed.sync_from_feed(
            Store(spark, args.state).read(feed.FEED_TABLE), Store(spark, args.output)
        )
    )


def _run_contract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and save the contraction hierarchy of a stored graph for later batch routing."""
    graph = Store(spark, args.state)
    hierarchy_store = Store(spark, args.output)
    build_hierarchy(two_way_arcs(edges_to_links(graph.read("edges")))).save(
        hierarchy_store
    )
    hierarchy_store.notes["contracted"] = graph.folders("edges")
    _print_store_summary(hierarchy_store.publish())


def _run_route(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the lowest-cost route for each request in a stored graph, treating edges as bidirectional."""
    graph = Store(spark, args.state)
    hierarchy_store = args.hierarchy and Store(spark, args.hierarchy)
    if hierarchy_store and hierarchy_store.notes.get("contracted") != graph.folders(
        "edges"
    ):
        raise SystemExit(
            f"{args.hierarchy} holds no hierarchy of the current edges of {args.state}"
        )
    links = edges_to_links(graph.read("edges"))
    hierarchy = (
        Hierarchy.load(hierarchy_store)
        if hierarchy_store
        else build_hierarchy(two_way_arcs(links))
    )
    requests = distinct_requests(
        spark.read.schema(schemas.ROUTE_REQUESTS).parquet(args.requests)
    )
    routes = request_paths(hierarchy, distinct_vertices(links), requests)
    _print_store_summary(publish_tables(args.output, {"routes": routes}))


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the paths of a store's current tables."""
    _print_store_summary(Store(spark, args.state))


def _run_compaction(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table fragmented by updates into a single plain Parquet directory."""
    store = Store(spark, args.state)
    fragmented_tables = [name for name in store.names() if len(store.folders(name)) > 1]
    for name in fragmented_tables:
        store.fold(name)
    _print_store_summary(store.publish() if fragmented_tables else store)


def _run_list_expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories that no retained release needs, one per line, for manual deletion."""
    for folder in retention.expired_folders(
        Store(spark, args.state), args.keep_releases
    ):
        print(folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.query(
        spark,
        args.data,
        **{name: getattr(args, name) for name in QUERY_OPTIONS if name in args},
    )
    _save_or_show(result, args)


COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], int | None], str]
] = {
    "import": (_run_import, "extracts output mapping no-updates split rule feed"),
    "import-tables": (
        _run_import_tables,
        "nodes raw-ways output mapping no-updates split rule feed",
    ),
    "build": (_run_build, "ways output split rule feed"),
    "refresh": (_run_refresh, "log state mode rule"),
    "update": (_run_update, "records state mode rule"),
    "resync": (_run_resync, "ways state as-of-seq"),
    "replace-rule": (_run_replace_rule, "state new-rule"),
    "maintain": (
        _run_maintain,
        "stream state interval files-per-batch mode rule batch-by open-periods keep-releases",
    ),
    "close": (_run_close, "state"),
    "follow": (
        _run_follow,
        "changes state interval files-per-batch mode rule per-file keep-releases",
    ),
    "windows": (_run_windows, "state windows save"),
    "check": (_run_check, "state"),
    "gaps": (_gaps, "state"),
    "export": (_run_export, "state format output"),
    "copy": (_run_copy, "state output"),
    "contract": (_run_contract, "state output"),
    "route": (_run_route, "state requests output hierarchy"),
    "tables": (_tables, "state"),
    "fold": (_run_compaction, "state"),
    "expired": (_run_list_expired, "state keep-releases"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadloom", description="Routable road graphs from OpenStreetMap data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options.split():
            command.add_argument(f"--{option}", **OPTIONS[option])

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query_fn in all_queries().items():
        command = query_subparsers.add_parser(
            name, help=query_fn.__doc__, description=query_fn.__doc__
        )
        command.set_defaults(run=_run_query, query=query_fn)
        command.add_argument("--data", required=True, help="folder of input tables")
        command.add_argument("--save", **OPTIONS["save"])
        for option in QUERY_OPTIONS.keys() & inspect.signature(query_fn).parameters:
            command.add_argument(f"--{option}", help=QUERY_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    return args.run(SparkSession.getActiveSession() or get_session(), args) or 0
