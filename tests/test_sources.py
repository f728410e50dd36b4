"""Tests for file I/O, mappings and the store. All corrupt files are synthetic test data."""

import gzip
import json

import pyarrow as pa
import pytest

from roadloom import schemas
from roadloom.plans.exports import export_tiles
from roadloom.sources import wkt_csv
from roadloom.sources.files import from_folder_name, to_folder_name
from roadloom.sources.store import (
    ConcurrentPublishError,
    Store,
    read_table,
    write_table,
)
from roadloom.sources.tables import load
from tests.support import osm_files, roads
from tests.support.tables import line, collect_rows


def make_node_block(node_id, **options):
    return osm_files.encode_data_block(
        [{"node_id": node_id, "lon_e7": -node_id, "lat_e7": 5, "version": 1}], **options
    )


@pytest.mark.parametrize("text", ["", "%", "..", "_hidden", "a/b:c*", "naïve name"])
def test_folder_name_encoding_is_safe_and_reversible(text):
    name = to_folder_name(text)
    assert (
        from_folder_name(name) == text
        and name[0] not in "._"
        and not set(name) & set("/:* ")
    )


def test_exported_tiles_are_newline_delimited_geojson(spark, awkward, tmp_path):
    export_tiles(load(spark, awkward.folder, "network_edges"), str(tmp_path))
    files = tmp_path.glob("tiles/*/tile_x=*/tile_y=*/part-*")
    features = [
        json.loads(text) for file in files for text in file.read_bytes().splitlines()
    ]
    names = {
        edge["edge_id"]: edge["name"]
        for edge in awkward.rows("network_edges")
        if roads.clean_geometry(edge["geometry"])
    }
    assert {
        feature["id"]: feature["properties"]["name"] for feature in features
    } == names
    assert {(feature["type"], feature["geometry"]["type"]) for feature in features} == {
        ("Feature", "LineString")
    }


def test_wkt_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        dict(
            name=' a, "b"\n\\',
            geometry=line((0.1 + 0.2, -1e-9), (20037508.342789244, 1 / 3)),
        )
    ]
    rows += [{**rows[0], "name": name} for name in ("", None)]
    lines = spark.createDataFrame(
        rows, f"name string, geometry {schemas.LINE}"
    ).coalesce(1)
    wkt_csv.write_lines(lines, str(tmp_path / "lines"))
    assert (
        collect_rows(wkt_csv.read_lines(spark, str(tmp_path / "lines"), lines.schema))
        == rows
    )


def test_publish_is_atomic(spark, tmp_path):
    previous_df = write_table(spark.range(3), str(tmp_path), "numbers")
    writer = Store(spark, str(tmp_path))
    writer.write("numbers", spark.range(5))
    writer.write("more", spark.range(1))
    assert read_table(
        spark, str(tmp_path), "numbers"
    ).count() == 3 and "more" not in Store(spark, str(tmp_path))
    writer.publish()
    assert read_table(spark, str(tmp_path), "numbers").count() == 5 and "more" in Store(
        spark, str(tmp_path)
    )
    assert previous_df.count() == 3


def test_concurrent_publish_fails_for_second_writer(spark, tmp_path):
    for _ in range(5):
        Store(spark, str(tmp_path)).publish()
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    assert first_writer.publish().release == 6
    with pytest.raises(ConcurrentPublishError):
        second_writer.publish()


def test_append_allows_new_columns_and_rejects_type_changes(spark):
    store = Store(spark)
    store.append("log", spark.range(1))
    store.append("log", spark.range(1, 2).selectExpr("'new' AS note", "id"))
    assert sorted(store.read("log").collect()) == [(0, None), (1, "new")]
    with pytest.raises(ValueError, match="stored as string"):
        store.append("log", spark.range(1).selectExpr("id AS note"))
