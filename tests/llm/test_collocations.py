"""Tests for frequent phrase and collocation mining, checked against brute-force n-gram counts."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from sitetally.llm import phrase_mining
from sitetally.llm.collocations import mine_collocations, score_weakest_splits
from sitetally.llm.occurrences import Occurrences
from sitetally.llm.phrase_mining import filter_frequent_entries, frequent_phrases
from sitetally.llm.queries import top_collocations
from sitetally.llm.queries_sql import TOP_COLLOCATIONS
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    make_long_text,
    with_placeholder_columns,
)

INPUT_SCHEMA = "lang string, text string"


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                phrases = (
                    tuple(words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_collocations(rows, min_count, max_words):
    counts = reference_ngram_counts(rows, max_words)
    totals = Counter()
    fragments = set()
    candidates = []
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
        if len(words) > 1 and count >= min_count:
            subphrases = {
                words[start:end]
                for end in range(len(words) + 1)
                for start in range(end)
            } - {words}
            fragments.update(
                (lang, " ".join(part))
                for part in subphrases
                if 2 * count >= counts[lang, part]
            )
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            scores = [
                10**6 * count**2 // (left * right) for left, right in split_counts
            ]
            candidates.append(
                (
                    lang,
                    " ".join(words),
                    len(words),
                    count,
                    *split_counts[scores.index(min(scores))],
                    min(scores),
                )
            )
    ranks = Counter()
    for lang, phrase, *metrics in sorted(
        candidates, key=lambda row: (-row[-1], -row[3], row[1].encode())
    ):
        if (lang, phrase) not in fragments:
            ranks[lang] += 1
            yield lang, ranks[lang], phrase, *metrics, totals[lang]


def test_occurrences_do_not_extend_across_segments_or_dropped_words():
    words = Occurrences.of_words(
        pa.array(["A b\tc, a b rare c a", "b c"]), pa.array(["aa", "bb"])
    )
    bigrams = words.only(
        np.flatnonzero(np.array(words.phrases().to_pylist()) != "rare")
    ).extended()
    assert bigrams.spell(bigrams.groups).to_pylist() == [
        "a b",
        "b c",
        "a b",
        "c a",
        "b c",
    ]
    assert bigrams.counts().tolist() == [2, 1, 1, 1]
    assert bigrams.extended().phrases().to_pylist() == ["a b c"]


def test_entries_are_emitted_as_soon_as_their_key_is_frequent():
    chunks = [[(1, 2), (2, 1)], [(1, 1), (3, 2)], [(1, 1), (2, 1)], [(2, 1)]]
    output_chunks = filter_frequent_entries(
        (np.array(chunk, [("key", "<u4"), ("count", "<u4")]) for chunk in chunks), 3
    )
    assert [chunk["key"].tolist() for chunk in output_chunks] == [
        [],
        [1, 1],
        [1],
        [2, 2, 2],
    ]


def test_counts_are_exact_across_blocks_and_only_frequent_occurrences_are_stored(
    spark, monkeypatch
):
    rng = random.Random(1)
    stored_counts = []
    original_store = phrase_mining._stored

    def store_and_count(blocks):
        stored_df = original_store(blocks)
        stored_counts.append(
            sum(sum(row.sizes) for row in stored_df.select("sizes").collect())
        )
        return stored_df

    monkeypatch.setattr(phrase_mining, "_stored", store_and_count)
    rows = [
        (rng.choice(["aa", "aa", "bb", None]), generate_prose(rng)) for _ in range(300)
    ]
    counts = reference_ngram_counts(rows, 4)
    expected = [
        (lang, " ".join(words), count, len(words))
        for (lang, words), count in counts.items()
        if count >= 3
    ]
    phrases_df, totals_df = frequent_phrases(
        spark.createDataFrame(rows, INPUT_SCHEMA), 3, 4, block_bytes=2_000
    )
    assert_rows(phrases_df, expected)
    assert (
        stored_counts[0]
        == sum(row.total_words for row in totals_df.collect())
        == reference_ngram_counts(rows, 1).total()
    )
    assert stored_counts[1:] == [
        sum(row[2] for row in expected if row[3] == size) for size in (1, 2, 3, 4)
    ]


def test_phrase_seen_by_many_tasks_is_aggregated_into_one_row(spark, monkeypatch):
    intermediate_dfs = []
    map_batches = phrase_mining.map_batches
    monkeypatch.setattr(
        phrase_mining,
        "map_batches",
        lambda *args: intermediate_dfs.append(map_batches(*args))
        or intermediate_dfs[-1],
    )
    monkeypatch.setattr(phrase_mining, "SHARD_ROWS", 500)
    # A table this small lands in a single task, so emit each block separately to simulate one task per block.
    monkeypatch.setattr(phrase_mining, "_BLOCKS_AT_ONCE", 1)
    vocabulary = [f"w{i}" for i in range(2_000)]
    docs_df = spark.range(0, 12, 1, 12).selectExpr(
        "'aa' AS lang", f"'{' '.join(vocabulary)}' AS text"
    )
    assert_rows(
        frequent_phrases(docs_df, 10, 1)[0],
        [("aa", word, 12, 1) for word in vocabulary],
    )
    assert max(df.count() for df in intermediate_dfs) == len(vocabulary)


@pytest.mark.parametrize(
    ("min_count", "max_words", "long_text"), [(2, 4, False), (40, 2, True)]
)
def test_edge_case_rows_ties_and_fragments_match_reference(
    spark, min_count, max_words, long_text
):
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 50,
        "New York\x0bCity hall",
        "É b\xa0c 🏕 \uffff. z 🏕, z \uffff",
    ]
    texts.append("one two three four five")
    rows = [(lang, text) for lang in ("aa", "aa", "", None, "und") for text in texts]
    rows += [
        ("aa", "one two; " * 2),
        ("aa", "four five! " * 3),
        ("bb", make_long_text() * long_text),
    ]
    docs_df = with_placeholder_columns(
        spark.createDataFrame(rows, INPUT_SCHEMA), "block", "phrase", "count", "rank"
    )
    assert_rows(
        mine_collocations(docs_df, min_count, max_words),
        reference_collocations(rows, min_count, max_words),
    )


def test_empty_input_returns_no_collocations(spark):
    assert_rows(mine_collocations(spark.createDataFrame([], INPUT_SCHEMA)), [])


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15
    rows = [("aa", "a b", count, 2), ("aa", "a", count + 1, 1), ("aa", "b", count, 1)]
    phrases_df = spark.createDataFrame(
        rows, "lang string, phrase string, count long, n_words int"
    )
    assert_rows(
        score_weakest_splits(phrases_df.filter("n_words = 2"), phrases_df).select(
            "score"
        ),
        [(999_999,)],
    )


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    assert_matches_sql(top_collocations(spark, data_dir), connection, TOP_COLLOCATIONS)
