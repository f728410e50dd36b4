import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from roadloom.llm import components, near_duplicates, queries
from roadloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from roadloom.llm.sketches import Similarity, folded_sketches
from roadloom.operators.skew import join_many_to_many
from tests.llm.support import (
    to_multiset,
    collect_and_check_passthrough,
    make_df,
    prose,
    run_equivalent_sql,
    split_words,
)


def get_shingles(text, n=5):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_groups(rows, n=5, threshold=Fraction(4, 5)):
    """Return, for each row, the indexes of all rows in its near-duplicate group."""
    shingle_sets = [get_shingles(text, n) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            shingle_sets[a]
            and groups[a] is not groups[b]
            and len(shingle_sets[a] & shingle_sets[b])
            >= threshold * len(shingle_sets[a] | shingle_sets[b])
        ):
            for i in (merged := groups[a] | groups[b]):
                groups[i] = merged
    return groups


def brute_force_near_duplicates(rows, n=5, threshold=Fraction(4, 5)):
    for (doc_id, text), group in zip(rows, brute_force_groups(rows, n, threshold)):
        yield doc_id, len(get_shingles(text, n)), min(
            {rows[i][0] for i in group} - {None}, default=None
        )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def make_edge_case_corpus():
    rng = random.Random(2)
    texts = []
    # Clusters near the similarity threshold, with document sizes on both sides of the band boundaries.
    for n_words, n_edits, n_copies in [
        (66, 2, 60),
        (70, 2, 12),
        (134, 4, 12),
        (30, 1, 8),
        (600, 18, 6),
    ]:
        original = prose(rng, n_words)
        for _ in range(n_copies):
            texts.append(
                apply_random_edits(rng, original, rng.randint(0, n_edits)).rsplit(
                    " ", rng.randrange(5)
                )[0]
            )
    chain_words = prose(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    boilerplate = prose(rng, 80)
    texts += [f"{boilerplate} {prose(rng, rng.randint(6, 25))}" for _ in range(25)]
    long_text = prose(rng, 20_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        apply_random_edits(rng, long_text, 900),
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "One\tTWO",
        " one two\n",
        "one two one",
        "É",
        "é",
    ]
    texts += [None, None, "", "", " \n"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return rows + [
        rows[0],
        rows[0],
        (rows[1][0], "another text"),
        (None, texts[0]),
        (None, "alone"),
        (None, "alone"),
    ]


def test_groups_match_brute_force(spark, limits):
    rows = make_edge_case_corpus()
    assert to_multiset(
        find_near_duplicate_groups(make_df(spark, rows)).collect()
    ) == to_multiset(brute_force_near_duplicates(rows))


def test_custom_shingle_size_and_threshold(spark):
    rows = make_edge_case_corpus()
    similarity = Similarity(n=3, threshold=Fraction(2, 5))
    actual = find_near_duplicate_groups(
        make_df(spark, rows), similarity=similarity
    ).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force_near_duplicates(rows, similarity.n, similarity.threshold)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_corpus()
    min_id_by_group = {
        min(group): row[2]
        for group, row in zip(
            brute_force_groups(rows), brute_force_near_duplicates(rows)
        )
    }
    deduplicated = collect_and_check_passthrough(
        drop_near_duplicates(make_df(spark, rows))
    )
    assert to_multiset(deduplicated, "doc_id") == to_multiset(
        zip(min_id_by_group.values())
    )
    assert set(to_multiset(deduplicated, "doc_id", "text")) <= set(rows)


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("n_words", [1, 8])
def test_hamming_distance_is_bounded_by_symmetric_difference(n_words):
    texts = [text or "" for _, text in make_edge_case_corpus()[:90]]
    sketches = folded_sketches(*Similarity().shingles(pa.array(texts)), n_words)
    shingle_sets = [get_shingles(text) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= len(
            shingle_sets[a] ^ shingle_sets[b]
        )


def test_similar_sets_share_a_key_even_if_all_shingles_fall_into_one_segment():
    sketches = Similarity().sketches(
        np.array([*range(8), *range(9)], np.uint64), np.array([0, 8, 17])
    )
    left_keys, right_keys = np.split(sketches.keys, sketches.key_offsets[1:-1])
    assert len(set(left_keys) & set(right_keys)) >= sketches.needed.max()


def test_connected_components_on_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 20)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(7, 7), (-1, -2), (-2, -1)]
    )
    nodes_by_component = {}
    for node, component in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        list(range(151)),
        list(range(1000, 1100)),
    ]


def test_query_matches_equivalent_sql(spark, given):
    actual = queries.near_duplicate_groups(spark, given.folder).collect()
    assert to_multiset(actual) == to_multiset(
        run_equivalent_sql(given, "near_duplicate_groups")
    )


def test_skewed_candidate_join_is_spread_across_partitions(spark, monkeypatch):
    rng, joined_dfs = random.Random(9), []
    text = prose(rng, 200)

    def spy_on_join(*args, **kwargs):
        joined_dfs.append(join_many_to_many(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(near_duplicates, "join_many_to_many", spy_on_join)
    groups_df = find_near_duplicate_groups(
        make_df(spark, [(doc_id, f"{text} w{doc_id}") for doc_id in range(3000)])
    )
    assert groups_df.groupBy("component_id").count().collect() == [(0, 3000)]
    partition_sizes = [
        count
        for _, count in joined_dfs[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) >= 2999 and max(partition_sizes) < sum(partition_sizes) / 3
    )
