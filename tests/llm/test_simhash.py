"""Tests for SimHash fingerprints, bit-sliced Hamming distances and near-duplicate groups, against plain Python."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from sitetally.llm.bit_slices import (
    to_bit_planes,
    find_close_pairs,
    find_lanes_within_radius,
)
from sitetally.llm.queries import simhash_components
from sitetally.llm.simhash import (
    buckets,
    drop_simhash_duplicates,
    fingerprint_groups,
    compute_fingerprints,
    simhash_groups,
)
from sitetally.streaming.job import session_settings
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


def fingerprint(text, width=3):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_component_labels(fingerprints, radius=3):
    """Map each ID in `fingerprints` to the smallest ID in its connected component, comparing all pairs."""
    labels = {}
    for start_id in sorted(fingerprints):
        queue = [] if start_id in labels else [start_id]
        labels.setdefault(start_id, start_id)
        for current_id in queue:
            for other_id in fingerprints.keys() - labels.keys():
                if (
                    fingerprints[current_id] ^ fingerprints[other_id]
                ).bit_count() <= radius:
                    labels[other_id] = start_id
                    queue.append(other_id)
    return labels


def families(rng, count, n_centers):
    """Generate clustered fingerprints, each within seven bits of a cluster center or an earlier fingerprint."""
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_centers))]
    while len(values) < count:
        parent = rng.choice(values[: rng.choice([3, len(values)])])
        values.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        )
    return values


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.text("aAbÉé世 \t\n\x0b\x1c\xa0", max_size=25), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_fingerprints_match_majority_vote_of_shingle_hashes(texts, width):
    assert compute_fingerprints(pa.array(texts), width).tolist() == [
        fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 10])
def test_bit_sliced_distances_match_popcount_within_each_bucket(radius):
    values = families(random.Random(radius), 400, 3)
    bucket_ends = np.repeat([1, 64, 65, 128, 330, 400], [1, 63, 1, 63, 202, 70])
    actual = [
        pair
        for pairs in find_close_pairs(
            np.array(values, dtype=np.uint64), bucket_ends, radius
        )
        for pair in zip(*pairs)
    ]
    close_pairs = [
        (i, j)
        for i, j in combinations(range(400), 2)
        if (values[i] ^ values[j]).bit_count() <= radius
    ]
    assert sorted(actual) == [(i, j) for i, j in close_pairs if j < bucket_ends[i]]


def test_block_of_unrelated_fingerprints_is_pruned_early():
    values = np.random.default_rng(1).integers(2**64, size=65, dtype=np.uint64)
    first_planes = to_bit_planes(values[:64])[:24]
    all_lanes = np.array([2**64 - 1], dtype=np.uint64)
    assert (
        len(
            find_lanes_within_radius(
                first_planes, values[64:], np.array([0]), all_lanes, 3
            )[0]
        )
        == 0
    )


@pytest.mark.parametrize("bucket_rows", [16, 10_000])
def test_groups_match_brute_force_regardless_of_bucket_splits_and_batching(
    spark, bucket_rows
):
    values = dict(enumerate(families(random.Random(2), 900, 20)))
    input_df = spark.createDataFrame(
        [(n, to_signed_int64(value)) for n, value in values.items()],
        "doc_id long, fingerprint long",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        groups_df = fingerprint_groups(input_df, bucket_rows=bucket_rows)
    assert_rows(
        groups_df.drop("fingerprint"), reference_component_labels(values).items()
    )


def test_splits_dense_cluster_into_bounded_buckets(spark):
    dense_df = spark.range(1_024).selectExpr("shiftleft(id, 54) AS fingerprint")
    assert (
        buckets(dense_df, 3, 100)
        .groupBy("bucket")
        .count()
        .agg({"count": "max"})
        .first()[0]
        <= 100
    )


def test_handles_edge_case_rows(spark):
    text = generate_prose(random.Random(1))
    long_text = make_long_text()
    rows = [
        (1, text),
        (1, text),
        (2, text.upper()),
        (None, text),
        (None, "Without an id"),
        (3, long_text),
        (4, f"{long_text} x"),
    ]
    groups = [1, 1, 1, 1, None, 3, 3, 10, 10, 10, 13, 14, 15, 16, 17]
    rows += enumerate(EDGE_CASE_TEXTS, 10)
    groups_df = simhash_groups(
        with_placeholder_columns(
            documents(spark, rows), "fingerprint", "component_id", "bucket"
        )
    )
    assert_rows(
        groups_df,
        [
            (doc_id, to_signed_int64(fingerprint(doc_text)), group)
            for (doc_id, doc_text), group in zip(rows, groups)
        ],
    )
    assert_rows(simhash_groups(documents(spark, [])), [])


def test_dedup_keeps_one_full_row_per_group_with_null_and_duplicate_ids(spark):
    rng = random.Random(3)
    long_text = make_long_text()
    extra_cols = ("fingerprint", "first", "row", "doc_order")
    text = generate_prose(rng)
    same_id_text = generate_prose(rng)
    null_id_text = generate_prose(rng)
    unique_rows = [
        (1, text),
        (1, same_id_text),
        (None, null_id_text),
        (3, long_text),
        (10, None),
    ]
    duplicate_rows = [
        (1, text),
        (2, text.upper()),
        (None, text),
        (None, null_id_text),
        (4, f"{long_text} x"),
        (11, ""),
        (12, " \n"),
    ]
    deduped_df = drop_simhash_duplicates(
        with_placeholder_columns(
            documents(spark, [*duplicate_rows, *unique_rows]), *extra_cols
        )
    )
    assert_rows(deduped_df, [(*row, *extra_cols) for row in unique_rows])
    assert_rows(drop_simhash_duplicates(documents(spark, [])), [])


def test_dedup_keeps_smallest_id_among_transitive_near_duplicates(spark):
    rng, texts = random.Random(4), []
    for _ in range(10):
        tokens = words(rng, 400)
        texts += [
            " ".join(tokens := apply_random_edits(rng, tokens, 1)) for _ in range(12)
        ]
    text_by_id = dict(zip(rng.sample(range(1_000), len(texts)), texts))
    min_ids = set(
        reference_component_labels(
            {doc_id: fingerprint(text) for doc_id, text in text_by_id.items()}
        ).values()
    )
    assert 10 < len(min_ids) < len(set(map(fingerprint, texts)))
    assert_rows(
        drop_simhash_duplicates(documents(spark, text_by_id.items())),
        [(min_id, text_by_id[min_id]) for min_id in min_ids],
    )


def test_query_matches_brute_force_on_sample_documents(spark, data_dir):
    values = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, f"{values[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_component_labels(values).items()
    ]
    assert_rows(simhash_components(spark, data_dir), expected)
