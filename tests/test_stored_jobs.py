"""Tests for the persisted output of batch jobs and how reruns affect it."""

import json
import os
from functools import partial

import pytest

from roadloom import schemas
from roadloom.cli import main
from roadloom.functions.costs import speed_cost
from roadloom.operators.edges import edge_rule, standard_edges
from roadloom.operators.integrity import (
    ENDPOINT_ID_COLUMNS,
    GraphIntegrityError,
    check_network,
    validate_graph,
)
from roadloom.plans import upkeep
from roadloom.plans.build import build_graph
from roadloom.plans.resync import resync_graph
from roadloom.queries import equivalent_sql, network
from roadloom.queries.layouts import format_edge_rows
from roadloom.queries.updates import merge_way_mutations
from roadloom.sources.store import Store
from roadloom.sources.tables import load
from tests.support import osm_files, roads
from tests.support.tables import (
    ROAD_TAGS,
    STREET,
    line,
    collect_rows,
    make_ways_df,
    write_rows,
)

FAR_STREET = [(0, 900), (5, 900)]


def test_rebuild_overwrites_output_only_on_success(spark, tmp_path):
    ways = make_ways_df(spark, STREET)
    output = str(tmp_path)
    build_graph(make_ways_df(spark, STREET, FAR_STREET), output)
    build_graph(
        ways,
        output,
        rule=edge_rule(
            ["surface"], hours=partial(speed_cost, speeds={"residential": 130})
        ),
    )

    with pytest.raises(ValueError, match="must keep osm_id"):
        build_graph(ways, output, rule=lambda df: df.drop("osm_id"))
    with pytest.raises(GraphIntegrityError, match="edge id"):
        build_graph(ways, output, rule=lambda df: df.union(df))
    assert Store(spark, output).read("edges").select(
        "osm_id", "hours", "surface"
    ).collect() == [(1, 2, None)]


@pytest.mark.parametrize(
    "junctions, target, message",
    [
        ([(1, 0.0, 0.0), (1, 1.0, 0.0)], 1, "vertex id 1 is stored 2"),
        ([(1, 0.0, 0.0), (2, -0.0, 0.0)], 2, "point"),
        ([(1, 0.0, 0.0)], 9, "vertex id 9 is stored 0"),
    ],
)
def test_validate_graph_rejects_integrity_violations(spark, junctions, target, message):
    edges = spark.createDataFrame(
        [(1, target)], "source_vertex_id bigint, target_vertex_id bigint"
    )
    with pytest.raises(GraphIntegrityError, match=message):
        validate_graph(spark.createDataFrame(junctions, schemas.VERTICES), edges)


def test_check_network_counts_duplicate_keys(spark):
    vertices = spark.createDataFrame(
        [(1, 0.0, 0.0), (1, 0.0, 0.0), (2, 0.0, 0.0)], schemas.VERTICES
    )
    ring = (5, None, 1, 2, line((0, 0), (1, 1), (0, 0)), 1.0, None, None, None)
    violations = dict(
        check_network(vertices, spark.createDataFrame([ring] * 3, schemas.EDGES))
        .filter("violations > 0")
        .collect()
    )
    assert violations == {
        "duplicate_edge_id": 2,
        "duplicate_vertex_id": 1,
        "duplicate_point": 2,
        "null_osm_id": 3,
    }


@pytest.mark.parametrize(
    "query, again, table",
    [
        (network.register_missing_vertices, upkeep.register_edge_ends, "network_edges"),
        (network.prune_stale_vertices, upkeep.prune_vertices, "network_edges"),
    ],
)
def test_rerun_does_not_publish_new_release(
    spark, awkward, tmp_path, query, again, table
):
    query(spark, awkward.folder, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert store.release == 2
    again(store, load(spark, awkward.folder, table))
    assert Store(spark, str(tmp_path)).release == 2


def test_every_edge_is_exported_or_quarantined(spark, awkward, tmp_path):
    exported = network.export_routing_edges(spark, awkward.folder, str(tmp_path))
    quarantined = collect_rows(Store(spark, str(tmp_path)).read("held_edges"))
    ids = [row["id"] for row in collect_rows(exported)] + [
        row["edge_id"] for row in quarantined
    ]
    assert sorted(ids) == sorted(
        edge["edge_id"] for edge in awkward.rows("network_edges")
    )
    assert {row["reason"] for row in quarantined} == {
        "null_vertex",
        "unknown_vertex",
        "bad_cost",
    }


@pytest.fixture
def extracts(tmp_path):
    nodes = [
        {"node_id": n, "lon_e7": 1000 * n, "lat_e7": 10**8 + n * n, "version": 1}
        for n in range(5)
    ]
    ways = [
        {
            "osm_id": 1,
            "refs": [0, 1, 2],
            "tags": {**ROAD_TAGS, "source": "memory"},
            "version": 1,
        },
        {"osm_id": 2, "refs": [1, 3], "tags": {"barrier": "fence"}, "version": 1},
        {"osm_id": 3, "refs": [2, 9], "tags": ROAD_TAGS, "version": 1},
    ]
    (tmp_path / "extracts").mkdir()
    blocks = [
        osm_files.encode_header_block(seq=38),
        osm_files.encode_data_block(nodes, ways),
        osm_files.encode_data_block(nodes, cut_off=2),
    ]
    (tmp_path / "extracts" / "town.osm.pbf").write_bytes(b"".join(blocks))
    return str(tmp_path / "extracts"), roads.as_elements(nodes, ways)


def test_cli_build_export_and_route(spark, tmp_path):
    paths = {
        name: str(tmp_path / name)
        for name in ("ways", "state", "exports", "requests", "hierarchy", "routes")
    }
    make_ways_df(spark, STREET, [(130, 0), (130, 40)]).write.parquet(paths["ways"])
    main(["build", "--ways", paths["ways"], "--output", paths["state"]])
    for export_format in ("routing", "geojson", "csv"):
        main(
            [
                "export",
                "--state",
                paths["state"],
                "--format",
                export_format,
                "--output",
                paths["exports"],
            ]
        )
    assert Store(spark, paths["exports"]).names() == [
        "edges_csv",
        "held_edges",
        "routing_edges",
        "tiles",
    ]

    vertex_ids = {
        (row.x, row.y): row.vertex_id
        for row in Store(spark, paths["state"]).read("junctions").collect()
    }
    request = dict(
        request_id=1,
        source_vertex_id=vertex_ids[0, 0],
        target_vertex_id=vertex_ids[130, 40],
    )
    write_rows(paths["requests"], schemas.ROUTE_REQUESTS, [request])
    main(["contract", "--state", paths["state"], "--output", paths["hierarchy"]])
    input_args = [
        f"--{name}={paths[name]}" for name in ("state", "requests", "hierarchy")
    ]
    main(["route", *input_args, "--output", paths["routes"]])
    (route,) = Store(spark, paths["routes"]).read("routes").collect()
    assert (route.total_cost, route.vertex_ids) == (
        170,
        [vertex_ids[0, 0], vertex_ids[130, 0], vertex_ids[130, 40]],
    )


def test_update_fails_after_import_with_no_updates_flag(
    spark, awkward, tmp_path, extracts
):
    state_dir = str(tmp_path / "state")
    main(
        [
            "import",
            "--extracts",
            extracts[0],
            "--output",
            state_dir,
            "--no-updates",
            "--split",
            "vertex",
        ]
    )
    with pytest.raises(ValueError, match="not imported as updatable"):
        main(
            [
                "update",
                "--records",
                f"{awkward.folder}/element_changes.parquet",
                "--state",
                state_dir,
            ]
        )
