"""Tests for the general-purpose operators against brute-force reference implementations."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import collect_list, xxhash64

from sitetally.operators import similar_texts
from sitetally.operators.components import find_connected_components
from sitetally.operators.estimates import approx_weighted_quantiles
from sitetally.operators.joins import tiled_join
from sitetally.operators.similar_texts import (
    cluster_within_groups,
    trigram_similarity_join,
)
from tests import brute_force
from tests.comparing import assert_rows


def collect_components(edges, **options):
    components = (
        find_connected_components(edges, **options)
        .groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    return sorted(sorted(nodes) for _, nodes in components)


@pytest.mark.parametrize("chunk_edges", [150, 1_000_000])
def test_connected_components_match_brute_force(spark, chunk_edges):
    rng = random.Random(5)
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)] + [
        (1000, 1000)
    ]
    edges += [(2000, leaf) for leaf in range(2001, 2200)]
    edges_df = spark.createDataFrame(
        [(rng.randrange(5), *edge) for edge in edges],
        "area int, left bigint, right bigint",
    )
    expected = set(
        brute_force.components(
            {node for edge in edges for node in edge}, edges
        ).values()
    )
    assert collect_components(edges_df, chunk_edges=chunk_edges) == sorted(
        map(sorted, expected)
    )


def test_long_chain_across_many_chunks_forms_one_component(spark):
    chain_df = (
        spark.range(60_000)
        .selectExpr("0 AS area", "id AS left", "id + 1 AS right")
        .orderBy(xxhash64("left"))
    )
    assert collect_components(chain_df, chunk_edges=10_000) == [list(range(60_001))]


def test_empty_graph_has_no_components(spark):
    assert (
        collect_components(
            spark.createDataFrame([], "area int, left string, right string")
        )
        == []
    )


def generate_misspelled_texts(seed, num_base_texts, edit_rate):
    """Generate variants of random texts over a small alphabet, with similarities on both sides of the thresholds."""
    rng = random.Random(seed)
    texts = {"", "a", "b", "ab", "aaa", "aaaa", "a" * 40, "a" * 55}
    for _ in range(num_base_texts):
        base_chars = rng.choices(
            "abcde é🏕", k=rng.choice([2, 3, 4, 5, 6, 9, 14, 21, 40])
        )
        for _ in range(8):
            chars = list(base_chars)
            for _ in range(rng.randint(0, max(1, int(len(base_chars) * edit_rate)))):
                position = rng.randint(0, len(chars))
                chars[position : position + rng.randint(0, 1)] = rng.choices(
                    "abxyz", k=rng.randint(0, 1)
                )
            texts.add("".join(chars))
    return sorted(texts)


def collect_clusters(components_df):
    clusters = components_df.groupBy("component").agg({"node": "collect_set"}).collect()
    return sorted(sorted(members) for _, members in clusters)


@pytest.mark.parametrize(
    ("above", "crowded_from"), [(67, 300), (80, 300), (92, 300), (80, 1)]
)
def test_cluster_within_groups_finds_all_similar_pairs(spark, above, crowded_from):
    texts = generate_misspelled_texts(6, 40, 0.5)
    scores = {pair: brute_force.ratio(*pair) for pair in combinations(texts, 2)}
    # Put each pair in its own city so that transitive matches cannot mask a missed edge.
    pairs = [pair for pair, score in scores.items() if score > above - 5]
    rows = [
        (city, text, 2 * city + side)
        for city, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    names_df = spark.createDataFrame(rows, "city long, name string, id long")
    expected = [
        [2 * city, 2 * city + 1]
        for city, pair in enumerate(pairs)
        if scores[pair] > above
    ]
    assert len(expected) > 20
    assert (
        collect_clusters(
            cluster_within_groups(names_df, "city", "name", "id", above, crowded_from)
        )
        == expected
    )


@pytest.mark.parametrize("crowded_from", [20, 10_000])
def test_clusters_are_independent_of_bucket_size_threshold(spark, crowded_from):
    texts = generate_misspelled_texts(9, 30, 0.5) + [
        f"{n} {name}" for n in range(150) for name in ("grand plaza", "elm inn")
    ]
    names_df = spark.createDataFrame(
        [("big", text, n) for n, text in enumerate(texts)],
        "city string, name string, id long",
    )
    edges = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if brute_force.ratio(texts[i], texts[j]) > 80
    ]
    edges_df = spark.createDataFrame(
        [(0, *edge) for edge in edges], "area int, left long, right long"
    )
    actual_df = cluster_within_groups(names_df, "city", "name", "id", 80, crowded_from)
    assert collect_clusters(actual_df) == collect_clusters(
        find_connected_components(edges_df)
    )


@pytest.mark.parametrize("above", [67, 80])
def test_bigram_pair_blocking_and_prefilters_retain_all_similar_pairs(spark, above):
    texts = [text for text in generate_misspelled_texts(6, 40, 0.5) if text]
    texts += [text * 2 for text in texts if len(text) > 18]
    texts_df = spark.createDataFrame(
        [(0, *row) for row in enumerate(texts)], "city int, text_id long, name string"
    )
    search = similar_texts._RatioSearch(texts_df, "city", "name", above)
    empty_edges_df = spark.createDataFrame(
        [], "left_city int, left_text_id long, right_text_id long"
    )
    actual_df = search.pairs_across_families(
        search.bigram_pairs(search.rarest_bigrams()), empty_edges_df
    )
    expected = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if brute_force.ratio(texts[i], texts[j]) > above
    ]
    assert_rows(actual_df.select("left_text_id", "right_text_id"), expected)


def test_tiled_join_matches_inner_join(spark):
    left_df = spark.range(90).selectExpr(
        "if(id < 60, 0, id % 9) AS key", "id DIV 2 AS one"
    )
    right_df = spark.range(70).selectExpr(
        "if(id < 50, id % 2, nullif(id % 12, 3)) AS key", "id AS other"
    )
    assert_rows(
        tiled_join(left_df, right_df, ["key"], tile_rows=7),
        left_df.join(right_df, "key").collect(),
    )


@pytest.mark.parametrize("at_least", [Fraction(3, 5), Fraction(4, 5)])
@pytest.mark.parametrize("long_from", [12, 100])
def test_trigram_similarity_join_finds_all_similar_pairs(spark, at_least, long_from):
    texts = generate_misspelled_texts(7, 60, 0.1)
    left_texts = texts[::2] + texts[::3]
    right_texts = texts[1::2] + texts[::3]
    input_dfs = (
        spark.createDataFrame([*side, None], "string")
        for side in (left_texts, right_texts)
    )
    pairs_df = trigram_similarity_join(*input_dfs, at_least, long_from)
    scored = (
        (left, right, brute_force.trigram_similarity(left, right))
        for left in set(left_texts)
        for right in set(right_texts)
    )
    assert_rows(
        pairs_df,
        [
            (left, right, float(similarity))
            for left, right, similarity in scored
            if similarity >= at_least
        ],
    )


def test_trigram_similarity_join_prunes_false_positive_candidates_before_shuffle(
    spark, monkeypatch
):
    rng = random.Random(9)
    candidate_dfs = []
    original_with_texts = similar_texts._with_texts
    monkeypatch.setattr(
        similar_texts,
        "_with_texts",
        lambda *args: candidate_dfs.append(args[0]) or original_with_texts(*args),
    )
    syllables = ["ba", "de", "fi", "go", "hu", "ka", "le", "mi"]
    names = {"".join(rng.choices(syllables, k=12)) for _ in range(400)}
    texts_df = spark.createDataFrame(sorted(names), "string")
    scored = (
        (left, right, brute_force.trigram_similarity(left, right))
        for left in names
        for right in names
    )
    expected = [
        (left, right, float(similarity))
        for left, right, similarity in scored
        if similarity >= Fraction(4, 5)
    ]
    assert_rows(trigram_similarity_join(texts_df, texts_df, Fraction(4, 5)), expected)
    assert candidate_dfs[0].select(
        "left_text_id", "right_text_id"
    ).distinct().count() < 1.1 * len(expected)


def test_approx_weighted_quantiles_stay_within_error_bound(spark):
    rng = random.Random(8)
    samples = [(rng.expovariate(1), rng.choice([1, 1, 2, 50])) for _ in range(5000)]
    df = spark.createDataFrame(
        [(None, *row) for row in samples], "key string, value double, weight bigint"
    )
    probabilities = {f"p{n}": n / 100 for n in range(5, 100, 5)}
    result = approx_weighted_quantiles(
        df, ["key"], "value", "weight", probabilities, steps=20, shards=4
    ).first()
    for name, probability in probabilities.items():
        assert (
            sum(weight for value, weight in samples if value <= result[name])
            / result.weight
            >= probability
        )
        assert (
            sum(weight for value, weight in samples if value < result[name])
            / result.weight
            < probability + 1 / 20
        )
