"""Tests for the cutting-stock solver and sequence packing."""

import random
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitetally.llm.cutting_stock import (
    find_best_patterns,
    solve_cutting_stock,
    fractional_plan,
    build_size_classes,
)
from sitetally.llm.packing import assemble_sequences, pack_documents, plan_tail_packing
from sitetally.llm.queries import PACKING_VOCABULARY, packed_pieces
from sitetally.llm.tokens import vocabulary_path
from tests.building import read_rows
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_long_text,
    with_placeholder_columns,
)
from tests.llm.test_tokens import ids_to_bytes, reference_token_ids

quick = settings(deadline=None, max_examples=60, database=None)


@quick
@given(st.dictionaries(st.integers(3, 20), st.floats(-0.2, 1), min_size=1, max_size=4))
def test_pricing_finds_best_pattern_containing_each_size(price_by_size):
    sizes, prices = map(np.array, zip(*sorted(price_by_size.items())))
    feasible = np.array(
        [
            pattern
            for pattern in product(range(7), repeat=len(sizes))
            if sizes @ pattern <= 20
        ]
    )
    for size_index, pattern in enumerate(find_best_patterns(sizes, prices, 20)):
        assert pattern[size_index] >= 1 and pattern @ sizes <= 20
        assert pattern @ prices == pytest.approx(
            (feasible[feasible[:, size_index] > 0] @ prices).max(), abs=1e-6
        )


def test_lp_relaxation_reaches_known_optimum():
    # Worked example from Chvátal's "Linear Programming"; the optimum is 452.25.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = fractional_plan(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(452.25, rel=2e-3)
    assert pattern_counts @ patterns == pytest.approx(demand)
    assert sum(count for _, count in solve_cutting_stock(sizes, demand, 100)) <= 454


@quick
@given(
    st.dictionaries(
        st.integers(1, 64), st.sampled_from([1, 2, 7, 1_000, 10**11]), max_size=30
    )
)
def test_rounded_plan_meets_demand_exactly(length_counts):
    histogram = np.array([length_counts.get(length, 0) for length in range(65)])
    sizes, demand = build_size_classes(histogram, 12)
    plan = solve_cutting_stock(sizes, demand, 64)
    assert len(sizes) <= 12 and demand.sum() == histogram.sum()
    assert all(pattern @ sizes <= 64 for pattern, _ in plan)
    assert np.all(sum(pattern * count for pattern, count in plan) == demand)


def test_solver_completes_as_first_linear_algebra_call_after_fork():
    script = """
import subprocess, sys, numpy
from sitetally.llm.cutting_stock import fractional_plan
subprocess.run([sys.executable, "-V"], preexec_fn=lambda: None)
fractional_plan(numpy.arange(1, 257), numpy.full(256, 3), 512)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=120,
    )


def test_splits_tails_only_when_they_cannot_be_packed_together():
    tail_histogram = np.zeros(64, dtype=np.int64)
    tail_histogram[33] = 6_400
    assert (
        plan_tail_packing(tail_histogram, 16, 0.01)[0] == 32
        and plan_tail_packing(tail_histogram, 16, 0.01).sequences == 3_300
    )
    tail_histogram[31] = 6_400
    assert (
        plan_tail_packing(tail_histogram, 16, 0.01)[0] == 64
        and plan_tail_packing(tail_histogram, 16, 0.01).sequences == 6_400
    )


def assert_packed(pieces, rows, capacity, max_padding):
    """Assert that each token of each row is in exactly one piece and each sequence is contiguous from offset 0."""
    token_ids = {
        doc_id: reference_token_ids(vocabulary_path(PACKING_VOCABULARY), text, 1)
        for doc_id, text in rows
    }
    coverage = {doc_id: np.zeros(len(ids)) for doc_id, ids in token_ids.items()}
    sequences = defaultdict(list)
    for piece in pieces:
        token_slice = slice(piece.start, piece.start + piece.length)
        assert piece.length > 0 and piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids_to_bytes(token_ids[piece.doc_id][token_slice])
        )
        coverage[piece.doc_id][token_slice] += 1
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert all(
        np.all(coverage[doc_id] == count)
        for doc_id, count in Counter(row[0] for row in rows).items()
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (
            list(accumulate(lengths[:-1], initial=0)) == list(offsets)
            and sum(lengths) <= capacity
        )
    assert sum(piece.length for piece in pieces) >= (1 - max_padding) * capacity * len(
        sequences
    )


def test_packs_and_assembles_edge_case_duplicate_and_long_rows(spark):
    rng = random.Random(3)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_long_text(),
                "a " * 255,
                "a " * 511,
                *(generate_prose(rng) for _ in range(60)),
            ]
        )
    ]
    rows += [(None, "no id"), *[(999, "the same row")] * 30]
    input_df = with_placeholder_columns(
        documents(spark, rows), "start", "length", "class", "row_index"
    )
    pieces_df = pack_documents(
        input_df, vocabulary_path(PACKING_VOCABULARY), 1, capacity=256, max_classes=16
    ).cache()
    assert_packed(pieces := pieces_df.collect(), rows, 256, 0.01)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 5, 256).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    pieces_df.unpersist()


def test_padding_stays_low_for_documents_just_over_half_capacity(spark):
    rows = [(doc_id, "a " * 34) for doc_id in range(300)]
    pieces_df = pack_documents(
        documents(spark, rows), vocabulary_path(PACKING_VOCABULARY), 1, capacity=64
    )
    assert_packed(pieces_df.collect(), rows, 64, 0.02)


def test_pads_sequence_unless_length_is_power_of_two(spark):
    rows = [
        (0, 2, 8, 2, ids_to_bytes([3, 4])),
        (0, 0, 7, 2, ids_to_bytes([1, 2])),
        (1, 0, 9, 3, ids_to_bytes([1, 2, 3])),
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    assert_rows(
        assemble_sequences(pieces_df, 5, capacity=8),
        [
            (0, 4, ids_to_bytes([1, 2, 3, 4]), [7, 8], [0, 2]),
            (1, 3, ids_to_bytes([1, 2, 3, 5, 5, 5, 5, 5]), [9], [0]),
        ],
    )


def test_query_packs_sample_documents(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert_packed(packed_pieces(spark, data_dir).collect(), rows, 2048, 0.01)
