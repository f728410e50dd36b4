"""Changes spread across the map shuffle and rewrite only the affected rows, not entire tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadloom.operators import grid, skew
from roadloom.operators.edges import directed_edges
from roadloom.plans.build import build_graph, replace_rule
from roadloom.plans.feed import FEED_TABLE, sync_from_feed
from roadloom.plans.lookups import edges_in_windows
from roadloom.plans.resync import resync_report
from roadloom.sources import parts, tables
from roadloom.sources.store import Store
from roadloom.workspace import materialize
from tests.support.work import work_of

N_ROADS, N_EDITS = 20_000, 400
# Each edit extends one road to end partway along the next, splitting that road and adding one edge.
N_EDGES = N_ROADS + N_EDITS


@pytest.fixture(scope="module", autouse=True)
def large_map_limits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "BROADCAST_ROWS", 300)
        patch.setattr(grid, "FOOTPRINT_CELLS", 9)
        patch.setattr(parts, "FILE_ROWS", 4096)
        yield


def geometry_sql(*offsets):
    points = [
        f"struct(id % 200 * 300D + {x} AS x, id div 200 * 300D + {y} AS y)"
        for x, y in offsets
    ]
    return f"array({', '.join(points)})"


def make_roads_df(spark):
    line_sql = geometry_sql((0, 0), (0, 10), (0, 20), (0, 30), (0, 40))
    return spark.range(N_ROADS).selectExpr(
        "id AS osm_id", f"{line_sql} AS geometry", "map('highway', 'path') AS tags"
    )


def make_edits_df(spark, seq=1):
    line_sql = geometry_sql((0, 0), (300, 15))
    change_exprs = (
        f"{line_sql} AS old_geometry",
        f"{line_sql} AS new_geometry",
        "map('highway', 'track') AS new_tags",
    )
    edited_ids = spark.range(5 * seq, N_ROADS, N_ROADS // N_EDITS)
    return materialize(
        edited_ids.selectExpr(f"{seq}L AS seq", "id AS osm_id", *change_exprs)
    )


def test_replace_rule_writes_compressed_edges_with_bboxes(spark, no_broadcasts):
    store = build_graph(make_roads_df(spark), None)
    with work_of(spark) as metrics:
        edges = replace_rule(store, directed_edges).read("edges")
    assert metrics.shuffled < 21 * N_ROADS and metrics.written == 2 * N_ROADS
    assert (
        edges.filter(
            "xmin = xmax AND ymax = ymin + 40 AND reverse_cost IS NOT NULL"
        ).count()
        == N_ROADS
    )
    files = Path(store.folders("edges")[0].removeprefix("file:")).glob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_load_skips_repartition_when_table_has_enough_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SPREAD_BYTES", 100)
    make_roads_df(spark).repartition(4).write.parquet(
        tables.table_path(tmp_path, "road_ways")
    )
    with work_of(spark) as metrics:
        assert (
            len(
                tables.load_repartitioned(spark, tmp_path, "road_ways")
                .select("osm_id")
                .collect()
            )
            == N_ROADS
        )
    assert metrics.shuffled == 0


def test_resync_report_shuffles_geometry_only_for_rewritten_edges(spark, no_broadcasts):
    line_sql = "transform(sequence(1, 40), n -> struct(double(xxhash64(id, n)) AS x, 0D AS y)) AS geometry"
    edges = spark.range(N_ROADS).selectExpr(
        "id AS edge_id", "id AS osm_id", "0 AS seg_no", line_sql
    )
    store = Store(spark)
    store.write("edges", edges)
    previous_snapshot = store.publish().snapshot()
    store.write(
        "edges",
        edges.union(
            edges.filter("osm_id = 7").selectExpr("-1L", "osm_id", "1", "geometry")
        ),
    )
    log = edges.filter("osm_id = 9").selectExpr(
        "osm_id", "geometry AS old_geometry", "geometry AS new_geometry"
    )
    store.write("way_changes", log.selectExpr("*", "1 AS batch_no"))
    store.notes["batch_no"] = 1
    with work_of(spark) as metrics:
        report = resync_report(previous_snapshot, store.publish()).collect()
    assert (
        sorted(report) == [(7, "recut", 0, 1), (9, "retag", 0, 0)]
        and metrics.disk_bytes < 50 * N_ROADS
    )
