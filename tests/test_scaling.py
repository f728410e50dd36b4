"""Check that physical plans scale to large and skewed inputs."""

import random
import re
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from roadloom import workspace
from roadloom.operators import edges, junctions
from roadloom.operators.defects import find_at_grade_crossings
from roadloom.operators.lines import clean_lines
from roadloom.operators.skew import join_aggregate, deduplicate_by_key
from roadloom.queries import equivalent_sql
from roadloom.queries.topology import unnoded_crossings
from roadloom.sources.store import write_table
from roadloom.sources.tables import load


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def eager_skew_handling(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_build_plan_avoids_cross_joins_python_udfs_and_single_partitions(spark, given):
    lines = clean_lines(load(spark, given.folder, "road_ways"))
    plan = get_physical_plan(
        edges.build_network(lines, junctions.build_junctions(lines))
    )
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|SinglePartition", plan)


def test_junction_points_prunes_tags_column(spark, given):
    assert "tags" not in get_physical_plan(
        junctions.junction_points(clean_lines(load(spark, given.folder, "road_ways")))
    )


def test_bbox_filter_is_pushed_down_to_parquet_scan(spark, given, tmp_path):
    stored_edges = write_table(
        edges.cluster_edges(load(spark, given.folder, "network_edges")),
        str(tmp_path),
        "edges",
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*xmin",
        get_physical_plan(edges.select_edges(stored_edges, (0, 0, 1, 1))),
    )


def test_duplicate_keys_are_dropped_before_shuffle(spark, given):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(
            deduplicate_by_key(load(spark, given.folder, "map_ways"), "osm_id")
        ),
    )


def test_join_aggregate_splits_skewed_partition(spark, eager_skew_handling):
    skewed_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )
    joined = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined.collect()) == 30_000 and "skew=true" in get_physical_plan(joined)


def test_bbox_lookup_scans_small_fraction_of_clustered_edges(spark, larger, tmp_path):
    clustered_edges = edges.cluster_edges(
        clean_lines(load(spark, larger.folder, "network_edges"))
    )
    clustered_edges.write.option("maxRecordsPerFile", 100).parquet(
        str(tmp_path / "edges")
    )
    first_edge = clustered_edges.first()
    result = edges.select_edges(
        spark.read.parquet(str(tmp_path / "edges")),
        (first_edge.xmin, first_edge.ymin) * 2,
    )
    assert result.collect()
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < clustered_edges.count() / 5


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        (df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3))
        )
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
