import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from roadloom.llm import queries
from roadloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import to_multiset, collect_and_check_passthrough, make_df
from tests.support.tables import write_rows

DOC_SIZES_SCHEMA = "doc_id bigint, unit int, size bigint"


def min_shard_capacity(sizes, n_shards):
    @cache
    def min_capacity(start, shards_left):
        if shards_left == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), min_capacity(end, shards_left - 1))
            for end in range(start + 1, len(sizes) + 1)
        )

    return min_capacity(0, n_shards)


def run_assign_shards(spark, rows, n_shards):
    return assign_shards(
        make_df(spark, rows, DOC_SIZES_SCHEMA),
        n_shards,
        col("size"),
        col("unit"),
        col("doc_id"),
    )


@pytest.mark.parametrize(
    "heavy", [0, 60], ids=["even groups", "one group with a third of the rows"]
)
def test_minimizes_largest_shard_size(spark, limits, heavy):
    rng = random.Random(heavy)
    rows = [(n, rng.randrange(60), rng.choice([1, 5, 40, 300])) for n in range(120)]
    rows += [(n, 30, 100) for n in range(heavy)] + [
        rows[0],
        (None, None, 9),
        (500, 70, None),
        (501, 5, -4),
    ]
    actual = sorted(
        collect_and_check_passthrough(run_assign_shards(spark, rows, 5)),
        key=lambda row: (row["shard"], row["slot"]),
    )
    assert to_multiset(actual, "doc_id", "unit", "size") == to_multiset(rows)

    units = [-1 if row["unit"] is None else row["unit"] for row in actual]
    assert units == sorted(units)
    assert len(set(to_multiset(actual, "unit", "shard"))) == len(set(units))
    unit_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in actual:
        unit_sizes[row["unit"]] += max(row["size"] or 0, 0)
        shard_sizes[row["shard"]] += max(row["size"] or 0, 0)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert max(shard_sizes.values()) == min_shard_capacity(list(unit_sizes.values()), 5)
    assert set(slots_by_shard) <= set(range(5)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_handles_small_and_empty_inputs(spark):
    assert to_multiset(
        collect_and_check_passthrough(
            run_assign_shards(spark, [(1, 1, 3), (2, 2, 3)], 8)
        ),
        "doc_id",
        "shard",
        "slot",
    ) == [(1, 0, 0), (2, 1, 0)]
    assert to_multiset(
        collect_and_check_passthrough(
            run_assign_shards(spark, [(1, 1, 0), (2, 2, None)], 8)
        ),
        "shard",
        "slot",
    ) == [(0, 0), (0, 1)]
    assert collect_and_check_passthrough(run_assign_shards(spark, [], 8)) == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        run_assign_shards(spark, [(n, n, 1) for n in range(40)], 2).select(
            "doc_id", "shard", "slot"
        ),
        f"{tmp_path}/out",
    )
    assert pq.read_table(tmp_path / "out" / "shard=1")["doc_id"].to_pylist() == list(
        range(20, 40)
    )


def test_query_balances_shards_and_colocates_duplicates(spark, larger):
    texts = {row["doc_id"]: row["text"].encode() for row in larger.rows("documents")}
    actual = queries.balanced_shards(spark, larger.folder).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert to_multiset(
        actual, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == to_multiset(expected)
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
    sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(8)
    ]
    assert max(sizes) < 1.1 * min(sizes)


def test_query_handles_null_empty_and_very_long_texts(spark, tmp_path):
    texts = [None, "", "é" * 2_000_000, "same", "same"]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_rows(tmp_path / "documents.parquet", queries.TABLE_SCHEMAS["documents"], docs)
    actual = queries.balanced_shards(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.size for row in actual] == [1, 1, 4_000_001, 5, 5] and actual[
        3
    ].shard == actual[4].shard
    assert [row.shard for row in actual].count(actual[2].shard) == 1
