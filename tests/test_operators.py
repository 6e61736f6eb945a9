"""Tests comparing generic operators with brute-force results on random data with a hot key."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    edit_distance,
    create_df,
    collect_rows,
    solve_page_rank,
)
from visitloom.operators.communities import find_communities
from visitloom.operators.fuzzy import find_similar_texts
from visitloom.operators.graphs import connected_components, find_roots, page_rank
from visitloom.operators.joins import join_summary, tiled_join
from visitloom.operators.learning import Features, fit_probability_model
from visitloom.operators.sequences import (
    HOT_KEY_ROWS_SETTING,
    detect_hot_keys,
    with_row_number,
    per_sequence,
)
from visitloom.operators.sets import find_similar_sets


@pytest.fixture
def dice():
    return random.Random(1)


@pytest.mark.parametrize("levels", [1, 2])
def test_sliced_sequences_match_native_window_functions(spark, dice, configure, levels):
    configure(HOT_KEY_ROWS_SETTING, "40")
    keys = ["hot"] * 8 + [None] * 6 + list("abcdefghij")
    df = create_df(
        spark,
        "k string, sub string, t long, v long",
        [
            (
                dice.choice(keys),
                dice.choice(["x", None]),
                t,
                t if dice.random() < 0.15 else None,
            )
            for t in range(400)
        ],
    )
    assert {row.k for row in df.filter(detect_hot_keys(df, "k")).collect()} == {
        "hot",
        None,
    }

    def add_window_columns(subset_df, sequences):
        subset_df = sequences.previous(subset_df, ["t"], F.col("v"), "previous")
        subset_df = sequences.following(subset_df, ["t"], F.col("v"), "following")
        return sequences.running_total(subset_df, ["t"], F.col("t"), "total")

    window = Window.partitionBy("k", "sub").orderBy("t")
    expected_df = df.select(
        "*",
        F.last("v", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("v", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.sum("t").over(window),
    )
    slices = [F.expr("t div 50"), F.expr("t div 10")][:levels]
    assert_same_rows(
        collect_rows(per_sequence(df, ["k", "sub"], slices, add_window_columns)),
        collect_rows(expected_df),
    )


def test_default_hot_key_threshold_depends_on_row_count_and_partition_size(
    spark, configure
):
    key_expr = "case when id < 300000 then -1 when id < 400000 then -2 else id div 10000 end as k"
    df = spark.range(1_000_000).selectExpr(key_expr)

    def collect_hot_keys():
        return {
            row.k for row in df.filter(detect_hot_keys(df, "k")).distinct().collect()
        }

    assert collect_hot_keys() == {-1}
    configure("spark.sql.shuffle.partitions", "200")
    assert collect_hot_keys() == {-1, -2}
    assert detect_hot_keys(df.filter("k >= 0"), "k") is None


def test_hot_key_duplicates_get_consecutive_row_numbers_across_tasks(spark, configure):
    configure(HOT_KEY_ROWS_SETTING, "20")
    df = create_df(
        spark,
        "k string, t long",
        [("hot", 5)] * 500 + [("hot", 1), ("hot", 9), ("a", 1)],
    )
    numbered_df = with_row_number(df, "k", ["t"], [F.col("t")], "n")
    actual = collect_rows(numbered_df.withColumn("task", F.spark_partition_id()))
    expected = [("a", 1, 1), ("hot", 1, 1), ("hot", 9, 502)]
    expected += [("hot", 5, n) for n in range(2, 502)]
    assert_same_rows([row[:3] for row in actual], expected)
    assert np.bincount([row[3] for row in actual]).max() < 200


def test_tiled_join_returns_each_pair_once_and_distributes_hot_key(spark, as_if_large):
    left = [("hot", n) for n in range(30)] + [("a", 0), ("b", 0), (None, 0)]
    right = [("hot", n) for n in range(200)] + [("a", 1), ("a", 1), ("c", 0), (None, 0)]
    joined_df = tiled_join(
        create_df(spark, "k string, x long", left),
        create_df(spark, "k string, y long", right),
        ["k"],
        5,
    )
    actual = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    expected = [
        (k, x, y)
        for k, x in left
        for right_k, y in right
        if k == right_k and k is not None
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert np.bincount([row[3] for row in actual]).max() < len(actual) / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_summary_enables_aqe_skew_join(spark, configure, capsys, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    key_expr = "if(id % 4 = 0, nullif(id % 400, 8), 0) k"
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(key_expr, "xxhash64(id) v")
    summary_df = df.filter("not k <=> 12").groupBy("k").count()

    def collect_with_skew_flag(joined_df):
        rows = collect_rows(joined_df)
        joined_df.explain()
        return rows, "skew=true" in capsys.readouterr().out

    expected, baseline_uses_skew_join = collect_with_skew_flag(
        df.join(summary_df, "k", how)
    )
    actual, uses_skew_join = collect_with_skew_flag(
        join_summary(df, summary_df, ["k"], how)
    )
    assert_same_rows(actual, expected)
    assert uses_skew_join and not baseline_uses_skew_join


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(1, 1000), (2, 1000), (2, 2), (3, 20)]
)
def test_similar_texts_finds_all_pairs_within_edit_distance(
    spark, dice, max_edits, bucket_size
):
    def add_typos(text):
        for _ in range(dice.randrange(4)):
            pos = dice.randrange(len(text) + 1)
            text = (
                text[:pos]
                + dice.choice(["", *"abé😀"])
                + text[pos + dice.randrange(2) :]
            )
        return text

    base_texts = [
        "".join(dice.choices("abé😀", k=length))
        for length in (0, 1, 3, 5, 8, 13, 21, 40)
    ]
    texts = sorted(
        {(dice.choice("xxy"), add_typos(dice.choice(base_texts))) for _ in range(300)}
    )
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in itertools.combinations(texts, 2)
        if block == other_block and (distance := edit_distance(a, b)) <= max_edits
    ]
    pairs_df = find_similar_texts(
        create_df(spark, "block string, text string", texts), max_edits, bucket_size
    )
    assert len(expected) > 100
    assert_same_rows(
        [(k, *sorted([a, b]), d) for k, a, b, d in collect_rows(pairs_df)], expected
    )


@pytest.mark.parametrize(("threshold", "hub_owners"), [(0.1, 4), (0.1, 1000), (0.5, 0)])
def test_similar_sets_are_exact_regardless_of_hub_threshold(
    spark, dice, threshold, hub_owners
):
    sets = {
        f"o{n:02}": {dice.randrange(300) for _ in range(dice.choice([0, 1, 4, 9, 30]))}
        | {hub for hub in (-1, -2, -3) if dice.random() < -1 / hub}
        for n in range(60)
    }
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(sets.items(), 2)
        if len(x & y) / len(x | y) >= threshold
    ]
    memberships = [
        (owner, member) for owner, members in sets.items() for member in members
    ] * 2
    pairs_df = find_similar_sets(
        create_df(spark, "owner string, member long", memberships),
        threshold,
        hub_owners,
    )
    assert_same_rows(collect_rows(pairs_df), expected)


def test_find_roots_handles_long_chains_and_cycles(spark, dice):
    chain = dice.sample(range(1000), 301)
    pointers = dict(itertools.pairwise(chain))
    pointers |= {2000 + n: 2000 + (n + 1) % 64 for n in range(64)}
    pointers |= {n: dice.choice([*pointers, -1]) for n in range(3000, 3100)}

    def walk_to_root(node):
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    roots_df = find_roots(create_df(spark, "node long, next long", pointers.items()))
    assert_same_rows(
        collect_rows(roots_df), [(node, *walk_to_root(node)) for node in pointers]
    )


def test_connected_components_on_chains_stars_and_random_graphs(spark, dice):
    shuffled_nodes = dice.sample(range(200, 400), 200)
    edges = [*itertools.pairwise(range(200)), *itertools.pairwise(shuffled_nodes)]
    edges += [(599, leaf) for leaf in range(400, 500)] + [(7, 7), (9000, 9000)]
    edges += [(dice.randrange(600, 900), dice.randrange(600, 900)) for _ in range(200)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        collect_rows(connected_components(create_df(spark, "a long, b long", edges))),
        expected,
    )


def test_page_rank_is_within_tolerance_for_every_node(spark, dice):
    weights = {
        (dice.randrange(40), dice.randrange(50)): dice.randint(1, 9) for _ in range(90)
    }
    weights |= {(n, 0): 50 for n in range(20)} | {(0, 60): 99, (60, 61): 1, (61, 60): 1}
    weights = {
        (src, dst): weight for (src, dst), weight in weights.items() if src != dst
    }
    edges_df = create_df(
        spark, "src long, dst long, weight long", [(*e, w) for e, w in weights.items()]
    )
    scores = dict(collect_rows(page_rank(spark.range(62).toDF("node"), edges_df)))
    assert scores == pytest.approx(solve_page_rank(range(62), weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_find_communities_recovers_planted_partition(spark, dice):
    edges = [
        (a, b, dice.randint(1, 3))
        for a, b in itertools.combinations(range(120), 2)
        if dice.random() < (0.5 if a // 20 == b // 20 else 0.02)
    ]
    communities_df = find_communities(
        create_df(spark, "a long, b long, weight long", edges)
    )
    assert dict(collect_rows(communities_df)) == {
        node: node // 20 * 20 for node in range(120)
    }


def test_model_handles_constant_features_perfect_separation_and_unseen_categories(
    spark,
):
    features = Features({"constant": "1", "size": "x"}, {"same": "'a'", "kind": "kind"})
    train_df = create_df(
        spark, "x long, kind string", [(0, None), (0, None), (5, "big"), (6, "big")]
    )
    model = fit_probability_model(
        train_df.withColumn("outcome", F.col("x") > 0), "outcome", features
    )
    scored_df = model.score(
        create_df(spark, "x long, kind string", [(0, "new"), (6, "big")]), "p"
    )
    low, high = (row.p for row in scored_df.orderBy("x").collect())
    assert 0 < low < 0.5 < high < 1
