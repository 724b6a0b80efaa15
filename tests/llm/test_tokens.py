"""Tests for tokenization, Huffman coding and the token store."""

import heapq
import json
import random
import zlib
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from sitetally.llm import token_store, tokens
from sitetally.llm.arrays import counts_to_bounds, owners
from sitetally.llm.huffman import HuffmanCode, compute_code_lengths
from sitetally.llm.queries import (
    PACKING_VOCABULARY,
    STORE_VOCABULARY,
    stored_token_digests,
)
from sitetally.llm.tasks import map_batches, once_per_worker
from sitetally.llm.token_store import read_token_store, write_token_store
from sitetally.llm.tokens import TokenEncoder, vocabulary_path
from tests.building import read_rows
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_long_text,
    with_placeholder_columns,
)

FRAGMENTS = [
    *"aZ9 \n\t\r.,'!éÉßÿ×÷µΣİ世🏕́ \u0085 　\x1c\x00",
    " ",
    " ",
    "'ll",
    "Word",
    "longerword",
    "<|endoftext|>",
]
quick = settings(deadline=None, max_examples=100, database=None)


@cache
def tokenizer(path):
    return Tokenizer.from_file(path)


def reference_token_ids(path, text, end_id):
    return [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, end_id]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference_tokenizer(path):
    rng = random.Random(1)
    encoder = TokenEncoder(path)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(6_000)
    ]
    for batch in (texts, texts[::-1], [""]):
        ids, bounds = encoder.encode(pa.array(batch, pa.string()), 7)
        assert [row.tolist() for row in np.split(ids, bounds[1:-1])] == [
            reference_token_ids(path, text, 7) for text in batch
        ]
    return encoder


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, STORE_VOCABULARY])
def test_chunked_encoding_matches_full_text_encoding(name):
    assert assert_matches_reference_tokenizer(vocabulary_path(name)).rules


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BITS", 4)
    monkeypatch.setattr(tokens, "CACHED_IDS", 100)
    assert_matches_reference_tokenizer(vocabulary_path(STORE_VOCABULARY))


def test_workers_retain_tokenizer_and_release_cache_after_tasks(spark, monkeypatch):
    path = vocabulary_path(PACKING_VOCABULARY)
    rng = random.Random(4)
    shared_encoder = once_per_worker(spark, TokenEncoder(path))
    monkeypatch.setattr(tokens, "once_per_worker", lambda *_: shared_encoder)
    rows = [(doc_id, generate_prose(rng)) for doc_id in range(12)]
    tokenized_df = tokens.tokenize(documents(spark, rows, 3), path, 1)

    def inspect_worker_state(batches):
        for _ in batches:
            yield ["_tokenizer" in vars(shared_encoder.value)], [
                "_cache" in vars(shared_encoder.value)
            ]

    # Idle workers are reused round-robin, so these tasks reach the workers that ran the tokenizer.
    num_tasks = 6 * spark.sparkContext.defaultParallelism
    worker_states = map_batches(
        spark.range(num_tasks, numPartitions=num_tasks),
        inspect_worker_state,
        "tokenized boolean, cached boolean",
    ).collect()
    assert {state.cached for state in worker_states if state.tokenized} == {False}
    expected = [
        (doc_id, ids_to_bytes(reference_token_ids(path, text, 1)))
        for doc_id, text in rows
    ]
    assert sorted(tokenized_df.select("doc_id", "ids").collect()) == expected


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(vocabulary_path(STORE_VOCABULARY)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    assert not assert_matches_reference_tokenizer(str(tmp_path / "other.json")).rules


@quick
@given(
    st.lists(st.sampled_from([1, 1, 2, 3, 9, 50, 400]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).astype(int)
    valid_lengths = (
        bits
        for bits in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in bits) <= 1
    )
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert lengths[1:] @ counts == min(
        sum(map(int.__mul__, bits, counts)) for bits in valid_lengths
    )


def test_loose_length_limit_matches_huffman_and_infeasible_limit_raises():
    counts = 100_000 // np.arange(1, 2_000)
    heap, total_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        total_bits += merged
    assert compute_code_lengths(counts, 24) @ counts == total_bits
    with pytest.raises(ValueError):
        compute_code_lengths(counts, 10)


@quick
@given(
    st.lists(
        st.lists(st.integers(0, 39), min_size=1, max_size=30), min_size=1, max_size=5
    ),
    st.sampled_from([6, 24]),
)
def test_blocks_decode_independently_from_checkpoints(rows, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits), 4)
    bounds = counts_to_bounds(np.array([len(row) for row in rows]))
    (payload, byte_bounds), (checkpoints, block_bounds) = code.encode(
        np.array(sum(rows, [])), bounds
    )
    blocks = [
        row[start : start + 4] for row in rows for start in range(0, len(row), 4)
    ][::-1]
    offsets = (8 * byte_bounds[owners(block_bounds)] + checkpoints)[::-1]
    assert code.decode(
        payload, offsets, np.array([len(block) for block in blocks])
    ).tolist() == sum(blocks, [])


def test_codes_are_canonical():
    (payload, _), _ = HuffmanCode(np.array([3, 1, 3, 2], np.uint8), 8).encode(
        np.array([1, 3, 0, 2]), np.array([0, 4])
    )
    assert payload[:2].tolist() == [0b0_10_110_11, 0b1_0000000]


def test_token_store_round_trips_rows_in_order_and_supports_range_reads(
    spark, output, monkeypatch
):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 20_000)
    rng = random.Random(2)
    path = vocabulary_path(STORE_VOCABULARY)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_long_text(),
                *(generate_prose(rng) for _ in range(40)),
            ],
            -3,
        )
    ]
    rows += [(100, "twice"), (100, "twice"), (None, "no id")]
    shuffled_df = with_placeholder_columns(
        documents(spark, rng.sample(rows, len(rows))), "ids", "row_id", "shard"
    )
    write_token_store(shuffled_df, output, path, 0, max_bits=12, block_tokens=16)

    expected = [reference_token_ids(path, text, 0) for _, text in rows]
    starts = accumulate(map(len, expected), initial=0)
    assert_rows(
        read_token_store(spark, output).drop("coded_bytes"),
        [
            (row[0], start, len(ids), ids_to_bytes(ids))
            for row, start, ids in zip(rows, starts, expected)
        ],
    )
    all_tokens = [token for ids in expected for token in ids]
    for low, high in [
        (1, 3_001),
        (len(all_tokens) - 1_000, len(all_tokens) + 5),
        (10**9, 10**9 + 1),
    ]:
        slices = sorted(
            read_token_store(spark, output, (low, high))
            .select("start", "ids")
            .collect()
        )
        assert b"".join(ids for _, ids in slices) == ids_to_bytes(all_tokens[low:high])
    assert spark.read.parquet(f"{output}/codebook").selectExpr(
        "max(bits)", "sum(count)"
    ).first() == (12, len(all_tokens))
    assert (
        spark.read.parquet(f"{output}/records").select("shard").distinct().count()
        == len(all_tokens) // 20_000 + 1
    )


def test_empty_input_writes_empty_store_and_overwrite_raises(spark, output):
    write_token_store(
        documents(spark, []), output, vocabulary_path(STORE_VOCABULARY), 0
    )
    assert_rows(read_token_store(spark, output), [])
    with pytest.raises(AnalysisException):
        write_token_store(
            documents(spark, []), output, vocabulary_path(STORE_VOCABULARY), 0
        )


def test_stored_token_digests_match_reference_tokenizer_on_sample_documents(
    spark, data_dir
):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
    )
    expected = [
        reference_token_ids(vocabulary_path(STORE_VOCABULARY), text, 0)
        for _, text in rows
    ]
    starts = accumulate(map(len, expected), initial=0)
    assert_rows(
        stored_token_digests(spark, data_dir).drop("coded_bytes"),
        [
            (row[0], start, len(ids), zlib.crc32(ids_to_bytes(ids)))
            for row, start, ids in zip(rows, starts, expected)
        ],
    )
