"""Streams resume after a restart and process replayed batches idempotently."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr

from roadloom import schemas
from roadloom.cli import main
from roadloom.plans.build import build_graph
from roadloom.plans.feed import FEED_TABLE, sync_from_feed
from roadloom.plans.periods import close_periods, stage_periods
from roadloom.queries import equivalent_sql
from roadloom.queries.layouts import format_edge_rows
from roadloom.sources.store import Store, read_table
from roadloom.sources.tables import load
from tests.support.tables import ROAD_TAGS, STREET, line, make_ways_df, write_rows


def drop_last_commit(state_dir):
    """Delete the latest checkpoint commit to simulate a crash between publishing and committing."""
    commits_dir = next(state_dir.glob("checkpoints/*/commits"))
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def make_daily_mutation(seq, day):
    """Return a mutation that inserts an isolated road and arrives on the given day of March 2025."""
    arrived_at = day and datetime(2025, 3, day, 9, tzinfo=UTC)
    return dict(
        seq=seq,
        osm_id=seq,
        geometry=line((seq, 5), (seq, 9)),
        tags=ROAD_TAGS,
        arrived_at=arrived_at,
    )


def read_batch_numbers(store):
    return dict(
        store.read(FEED_TABLE).filter("batch_no > 0")["osm_id", "batch_no"].collect()
    )


def test_daily_batch_spans_micro_batches_and_restarts(spark, tmp_path, landing):
    state_dir = build_graph(
        make_ways_df(spark, STREET), str(tmp_path / "state"), feed=True
    ).folder
    for i, events in enumerate(
        [[(10, 1), (11, 2)], [(12, 2)], [(13, 2), (14, 5), (10, 1)]]
    ):
        write_rows(
            landing / f"{i}.parquet",
            schemas.WAY_MUTATIONS,
            [make_daily_mutation(*event) for event in events],
        )
        main(
            [
                "maintain",
                "--stream",
                str(landing),
                "--state",
                state_dir,
                "--batch-by",
                "to_date(arrived_at)",
            ]
        )
    assert read_batch_numbers(Store(spark, state_dir)) == {10: 1, 11: 2, 12: 2, 13: 2}
    main(["close", "--state", state_dir])
    store = Store(spark, state_dir)
    assert read_batch_numbers(store) == {10: 1, 11: 2, 12: 2, 13: 2, 14: 3}
    assert store.release == close_periods(store).release


def test_open_periods_accept_out_of_order_rows_and_late_rows_go_to_next_batch(spark):
    store = build_graph(make_ways_df(spark, STREET), None, feed=True)

    def stage_events(*events, period="to_date(arrived_at)"):
        mutations = spark.createDataFrame(
            [make_daily_mutation(*event) for event in events], schemas.WAY_MUTATIONS
        )
        store.update(lambda: stage_periods(store, mutations, expr(period), n_open=2))

    stage_events((10, 2))
    stage_events((11, 1), (12, 3))
    stage_events((13, 2), (14, 1), (15, None))
    close_periods(store)
    stage_events((16, 1))
    assert read_batch_numbers(close_periods(store)) == {
        11: 1,
        10: 2,
        13: 2,
        14: 2,
        15: 2,
        12: 3,
        16: 4,
    }
    with pytest.raises(ValueError, match="a period must be"):
        stage_events((17, 9), period="string(arrived_at)")
