"""Tests for the exact Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sitetally.llm import jaccard_screen
from sitetally.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from sitetally.llm.jaccard_screen import Shingling
from sitetally.llm.pigeonhole import (
    JaccardThreshold,
    allocate_segment_budget,
    candidates,
    merge_similar_sets,
    parity_sketches,
)
from sitetally.llm.queries import near_duplicate_components
from tests.building import read_rows
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    make_long_text,
    with_placeholder_columns,
    words,
)


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def reference_similar_pairs(sets, percent):
    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    candidate_pairs = (
        pair
        for pair in combinations(range(len(sets)), 2)
        if 0.5 <= len(sets[pair[0]]) / (len(sets[pair[1]]) or 1) <= 2
    )
    return [(i, j) for i, j in candidate_pairs if is_similar(sets[i], sets[j])]


def reference_component_labels(n_nodes, edges):
    labels = np.arange(n_nodes)
    for edge in edges:
        endpoint_labels = labels[list(edge)]
        labels[labels == endpoint_labels.max()] = endpoint_labels.min()
    return labels.tolist()


def families(seed, n_clusters=40, cluster_size=6):
    """Generate near-duplicate texts that straddle the thresholds and size bands; some start with boilerplate."""
    rng = random.Random(seed)
    boilerplate, texts = words(rng, 20), []
    for _ in range(n_clusters):
        text = boilerplate * rng.randint(0, 1) + words(
            rng, rng.choice([1, 4, 9, 14, 30, 62, 140])
        )
        for _ in range(cluster_size):
            variant = apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 25))
            texts.append(
                " ".join(variant[: len(variant) - rng.randint(0, len(variant) // 6)])
            )
            text = variant if rng.random() < 0.3 else text
    return texts


def test_segment_budget_is_allocated_to_cheapest_probes():
    allocation = allocate_segment_budget(
        np.array([[0, 9, 1, 5]] * 2), np.array([[2, 0, 7, 0]] * 2), np.array([3, 5])
    )
    assert allocation.tolist() == [[2, 0, 1, 0], [2, 0, 1, 2]]


@pytest.mark.parametrize(
    ("width", "percent"), [(1, 50), (1, 85), (2, 70), (4, 85), (5, 80), (3, 100)]
)
def test_index_has_no_false_negatives_and_verification_no_false_positives(
    width, percent
):
    texts = [text for text in families(percent) if text]
    threshold = JaccardThreshold(percent)
    elements, bounds = Shingling(width, threshold).sets(pa.array(texts))
    expected_pairs = reference_similar_pairs(
        [shingles(text, width) for text in texts], percent
    )
    candidate_pairs = {
        frozenset((i, j))
        for i, neighbors in candidates(elements, bounds, threshold)
        for j in neighbors
    }
    assert (
        len(expected_pairs) > 20
        and set(map(frozenset, expected_pairs)) <= candidate_pairs
    )
    labels = merge_similar_sets(elements, bounds, np.arange(len(texts)), threshold)
    assert labels.tolist() == reference_component_labels(len(texts), expected_pairs)


def test_sketches_lower_bound_symmetric_difference_and_prune_most_template_variants():
    rng = random.Random(9)
    threshold = JaccardThreshold(85)
    template = words(rng, 400)
    texts = [" ".join(apply_random_edits(rng, template, 14)) for _ in range(60)]
    sets = [shingles(text, 4) for text in texts]
    sketches = parity_sketches(*Shingling(4, threshold).sets(pa.array(texts)), words=17)
    hamming_distances = {
        (i, j): np.bitwise_count(sketches[i] ^ sketches[j]).sum()
        for i, j in combinations(range(60), 2)
    }
    assert all(
        distance <= len(sets[i] ^ sets[j])
        for (i, j), distance in hamming_distances.items()
    )
    assert (
        np.mean(
            [
                distance > threshold.most_differences(400, 400)
                for distance in hamming_distances.values()
            ]
        )
        > 0.95
    )


def assert_groups(groups_df, texts, width, percent):
    sets = [shingles(text, width) for text in texts]
    labels = reference_component_labels(
        len(texts), reference_similar_pairs(sets, percent)
    )
    assert_rows(
        groups_df,
        [
            (n, len(sets[n]), label, labels.count(label))
            for n, label in enumerate(labels)
        ],
    )


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(4, 85, 1_500), (1, 50, 9_000)]
)
def test_groups_match_brute_force_when_clusters_span_many_tiles(
    spark, monkeypatch, width, percent, tile_shingles
):
    monkeypatch.setattr(jaccard_screen, "POSTINGS_AT_ONCE", 2_000)
    rng = random.Random(3)
    original = words(rng, 90)
    variants = [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 9)))
        for _ in range(120)
    ]
    borderline_texts = [
        " ".join(f"w{n}" for n in range(size + width - 1))
        for size in (100, percent, percent * percent // 100)
    ]
    texts = [
        *families(4, 25),
        *families(5, 2, 40),
        *variants,
        *borderline_texts,
        *[variants[0].upper()] * 50,
    ]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts), 3), width, percent, tile_shingles
    )
    assert_groups(groups_df, texts, width, percent)


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = [text for text in [*families(7, 15), *families(8, 2, 40)] if text]
    sets = [shingles(text, 2) for text in texts]
    result = find_similar_pairs(
        documents(spark, enumerate(texts)), 2, 70, tile_shingles=2_000
    )
    expected_pairs = [
        (i, j)
        for i, j in reference_similar_pairs(sets, 70)
        if sets.index(sets[i]) == i and sets.index(sets[j]) == j
    ]
    assert len(expected_pairs) > 100
    assert_rows(
        result.pairs,
        [
            (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
            for i, j in expected_pairs
        ],
    )
    assert_rows(result.members, enumerate(map(sets.index, sets)))


def test_keeps_exactly_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(6)
    text_a = generate_prose(rng)
    text_b = generate_prose(rng)
    text_c = generate_prose(rng)
    long_text = make_long_text()
    retained_rows = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (3, long_text),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (20, None),
        (21, ""),
    ]
    duplicate_rows = [
        (1, text_a),
        (None, f"{text_a} more"),
        (2, f"{text_b} more"),
        (None, text_c),
        (4, f"{long_text} more"),
    ]
    extra_columns = ["row", "doc_order", "count", "component_id"]
    deduplicated_df = drop_near_duplicates(
        with_placeholder_columns(
            documents(spark, duplicate_rows + retained_rows), *extra_columns
        )
    )
    assert_rows(deduplicated_df, [(*row, *extra_columns) for row in retained_rows])


def test_groups_include_null_ids_and_duplicate_rows_and_are_labeled_by_doc_id(spark):
    rng = random.Random(7)
    text_a = generate_prose(rng)
    text_b = generate_prose(rng)
    rows = [
        (None, text_a),
        (5, f"{text_a} more"),
        (5, f"{text_a} more"),
        (None, text_b),
        (7, None),
        (7, "Another text"),
    ]
    groups_df = near_duplicate_groups(documents(spark, rows)).drop("n_shingles")
    assert_rows(
        groups_df,
        [(None, 5, 3), (5, 5, 3), (5, 5, 3), (None, None, 1), (7, 7, 1), (7, 7, 1)],
    )


def test_query_matches_brute_force_on_sample_documents(spark, data_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert_groups(near_duplicate_components(spark, data_dir), texts, 4, 85)
