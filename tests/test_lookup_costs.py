"""Lookup shuffle volume scales with the matching rows, even when the keys are spread across the table."""

from roadloom.operators import skew
from roadloom.sources import parts
from roadloom.sources.store import Store
from tests.support.work import work_of


def test_scattered_key_lookup_avoids_full_table_shuffle(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(parts, "FILE_ROWS", 10_000)
    store = Store(spark, str(tmp_path))
    store.write("numbers", spark.range(-10_000, 10_000), "shiftright(id, 4)")
    with work_of(spark) as metrics:
        rows = store.lookup("numbers", spark.range(-10_000, 15_000, 100)).collect()
    assert (
        sorted(row.id for row in rows) == list(range(-10_000, 10_000, 100))
        and metrics.shuffled < 3000
    )
    assert (
        store.lookup(
            "numbers", spark.range(0, 15_000, 100).selectExpr("int(id) AS id")
        ).count()
        == 100
    )
