"""Tests comparing the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from muster.operators import overlap
from muster.operators.graphs import connected_components, compute_tree_metrics
from muster.operators.grouping import compute_medians, with_rank
from muster.operators.joins import (
    clustered_join,
    join_one_to_one,
    skew_join,
    salted_join,
)
from muster.operators.overlap import find_overlapping_sets
from muster.operators.partitioning import estimate_num_partitions
from muster.operators.spelling import match_within_one_edit
from muster.session import overriding
from muster.sources.scratch import materialize
from tests.support import make_df, get_initial_plan, to_sorted_tuples


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_and_salted_joins_match_standard_join(spark, how):
    df = spark.range(60).selectExpr("nullif(id % 5, 0) AS k", "id")
    lookup_df = make_df(
        spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k bigint, v string"
    )
    expected = to_sorted_tuples(df.join(lookup_df, "k", how))
    assert to_sorted_tuples(skew_join(df, lookup_df, ["k"], how)) == expected
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            to_sorted_tuples(salted_join(df, lookup_df, ["k"], how, salt_by="id"))
            == expected
        )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        skew_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_one_to_one_join_pairs_rows(spark):
    left_df = make_df(spark, [(1, "a"), (2, None)], "k int, x string")
    right_df = make_df(spark, [(2, "c"), (1, "b")], "k int, y string")
    assert to_sorted_tuples(join_one_to_one(left_df, right_df, ["k"])) == [
        (1, "a", "b"),
        (2, None, "c"),
    ]


@pytest.mark.parametrize("keys", [[1], [1, 2, 2], [1, 2, 3]])
def test_one_to_one_join_fails_on_missing_or_duplicate_keys(spark, keys):
    left_df = make_df(spark, [(1, 0), (2, 0)], "k int, x int")
    right_df = make_df(spark, [(key, 0) for key in keys], "k int, y int")
    joined_df = join_one_to_one(left_df, right_df, ["k"])
    for downstream_df in (joined_df.select("k"), joined_df.filter("x >= 0 AND y >= 0")):
        with pytest.raises(Exception, match="do not pair one to one"):
            downstream_df.collect()


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        g: [rng.randrange(-3, 9) for _ in range(rng.randint(1, 12))] for g in range(80)
    }
    rows = [
        (g, value, n)
        for g, values in groups.items()
        for value, n in Counter(values).items()
    ]
    weighted_df = make_df(
        spark, [*rows, (0, None, 5), (99, None, 1)], "g int, v int, w int"
    )
    assert to_sorted_tuples(compute_medians(weighted_df, ["g"], "v", "w")) == [
        (g, statistics.median(values), len(values)) for g, values in groups.items()
    ]


def test_ties_share_a_rank(spark):
    scores_df = make_df(spark, [(1, 9), (1, 9), (1, 4), (2, 4)], "g int, score int")
    ranked_df = with_rank(scores_df, ["g"], "score", "place", descending=True)
    assert to_sorted_tuples(ranked_df) == [(1, 4, 3), (1, 9, 1), (1, 9, 1), (2, 4, 1)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(300)),
    ]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = connected_components(
        make_df(spark, edges + edges[:50], "a int, b int")
    )
    assert to_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def test_tree_metrics_on_forest_with_deep_branch(spark):
    rng = random.Random(3)
    parents = {0: None, **{node: node - 1 for node in range(1, 130)}}
    parents |= {node: rng.choice([None, *range(node)]) for node in range(130, 400)}

    def get_path_to_root(node):
        return [node] + (
            [] if parents[node] is None else get_path_to_root(parents[node])
        )

    descendant_counts = Counter(
        ancestor for node in parents for ancestor in get_path_to_root(node)[1:]
    )
    nodes = [("a", *pair) for pair in parents.items()] + [("b", 5, None)]
    metrics_df = compute_tree_metrics(
        make_df(spark, nodes, "scope string, node int, parent int"), "scope"
    )
    expected = [
        (
            "a",
            node,
            parent,
            get_path_to_root(node)[-1],
            len(get_path_to_root(node)) - 1,
            descendant_counts[node],
        )
        for node, parent in parents.items()
    ]
    assert to_sorted_tuples(metrics_df) == [*expected, ("b", 5, None, 5, 0, 0)]


@pytest.mark.parametrize(
    ("share", "common"), [(Fraction(1, 3), 5), (Fraction(1, 2), 1)]
)
def test_overlapping_sets_are_exact(spark, monkeypatch, share, common):
    # Use a small tile size so that sets and frequent elements are split across tiles.
    monkeypatch.setattr("muster.operators.overlap._TILE", 4)
    rng = random.Random(4)
    sets = {
        (scope, owner): {int(60 * rng.random() ** 2) for _ in range(rng.randint(1, 40))}
        for scope in "ab"
        for owner in range(70)
    }
    rows = [(*key, element) for key, elements in sets.items() for element in elements]
    memberships_df = make_df(spark, rows, "scope string, owner int, element int")
    expected = [
        (scope, a, b, len(x & y), len(x | y))
        for ((scope, a), x), ((other_scope, b), y) in combinations(sets.items(), 2)
        if scope == other_scope
        and len(x & y) >= max(common, share * len(x), share * len(y))
    ]
    overlaps_df = find_overlapping_sets(
        memberships_df, "scope", "owner", ["element"], share, common
    )
    assert expected and to_sorted_tuples(overlaps_df) == expected


def test_dense_scope_prunes_most_candidate_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    attendance = rng.permuted(np.tile(np.arange(200) < 20, (2000, 1)), axis=1)
    cooccurrences = np.triu(attendance.astype(float) @ attendance.T, 1)
    rows = [("a", *pair) for pair in np.argwhere(attendance).tolist()]
    captured, original_fn = [], overlap._meetings
    monkeypatch.setattr(
        overlap,
        "_meetings",
        lambda *args: captured.append(original_fn(*args)) or captured[0],
    )
    memberships_df = make_df(spark, rows, "scope string, owner int, element int")
    overlaps_df = find_overlapping_sets(
        memberships_df, "scope", "owner", ["element"], Fraction(1, 3), 5
    )
    assert to_sorted_tuples(overlaps_df.select("a", "b")) == list(
        map(tuple, np.argwhere(cooccurrences >= 7).tolist())
    )
    assert captured[0].count() < cooccurrences.sum() / 50


def test_one_edit_matches_are_exact(spark):
    alphabet = "ab💪"
    words = [
        "".join(word)
        for length in range(5)
        for word in product(alphabet, repeat=length)
    ]

    def generate_edits(word):
        splits = [
            (word[:i], word[i + dropped :])
            for i in range(len(word) + 1)
            for dropped in (0, 1)
        ]
        return {
            head + added + tail for head, tail in splits for added in ["", *alphabet]
        }

    known_names = [word for word in words if len(word) < 4]
    matches_df = match_within_one_edit(
        make_df(
            spark, [("r", word) for word in words], "scope string, written_name string"
        ),
        make_df(
            spark, list(product("rx", known_names)), "scope string, known_name string"
        ),
        "scope",
    )
    assert to_sorted_tuples(matches_df) == sorted(
        ("r", word, name, int(word != name))
        for word in words
        for name in generate_edits(word) & set(known_names)
    )


def test_small_scopes_skip_candidate_filtering(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_TILE", 20)
    rng = random.Random(6)
    sets = {
        (scope, owner): set(rng.sample(range(30), rng.randint(1, 20)))
        for scope, num_owners in (("large", 30), ("small", 20))
        for owner in range(num_owners)
    }
    rows = [(*key, element) for key, elements in sets.items() for element in elements]
    captured, original_fn = [], overlap._outline
    monkeypatch.setattr(
        overlap, "_outline", lambda df: captured.append(original_fn(df)) or captured[0]
    )
    memberships_df = make_df(spark, rows, "scope string, owner int, element int")
    overlaps_df = find_overlapping_sets(
        memberships_df, "scope", "owner", ["element"], Fraction(1, 3), 5
    )
    assert to_sorted_tuples(overlaps_df) == [
        (scope, a, b, len(x & y), len(x | y))
        for ((scope, a), x), ((other_scope, b), y) in combinations(sets.items(), 2)
        if scope == other_scope and 3 * len(x & y) >= max(15, len(x), len(y))
    ]
    assert captured[0].count() == sum(
        key[0] == "large" and len(x) >= 5 for key, x in sets.items()
    )


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_clustered_join_shuffles_each_side_once_without_sorting(spark, how):
    keys = list(product(["a", "b", None], [1, 2, 3, None]))
    df = make_df(spark, keys * 2, "scope string, key int")
    lookup_df = make_df(
        spark, [(*key, 7) for key in keys[1::2] * 2], "scope string, key int, value int"
    )
    joined_df = clustered_join(df, lookup_df, ["scope", "key"], ["scope"], how)
    plan = get_initial_plan(joined_df)
    assert plan.count("Exchange") == 2 and "Sort" not in plan
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        df.join(lookup_df, ["scope", "key"], how)
    )


def test_partition_count_scales_with_input_file_size(spark):
    small_df, large_df = (
        materialize(spark.range(n).selectExpr("hash(id)")) for n in (10**5, 10**6)
    )
    assert estimate_num_partitions(large_df, 1 << 10) > 9 * estimate_num_partitions(
        small_df, 1 << 10
    )
    assert estimate_num_partitions(
        small_df.union(small_df), 1 << 10
    ) == estimate_num_partitions(small_df, 1 << 10)
