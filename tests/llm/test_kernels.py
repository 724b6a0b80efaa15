"""Tests for the NumPy kernels, checked against pure Python implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitetally.llm import documents as document_helpers
from sitetally.llm.arrays import (
    counts_to_bounds,
    from_binary,
    batch_slices,
    unique_per_row,
    row_sums,
    to_binary,
)
from sitetally.llm.tasks import summed, with_text_columns
from sitetally.llm.texts import (
    extract_non_blank_lines,
    ngram_hashes,
    extract_normalized_words,
    split_sentences,
    split_on_whitespace,
)
from tests.comparing import assert_rows, get_executed_plan

texts = st.lists(
    st.lists(
        st.sampled_from([*"aAé世 \n\t.\0", "wordwordw", "abcdefgh"]), max_size=25
    ).map("".join),
    max_size=6,
)
quick = settings(deadline=None, max_examples=150, database=None)


def split_by_bounds(values, bounds):
    return [list(values[start:end]) for start, end in zip(bounds, bounds[1:])]


def spans_to_strings(spans):
    strings = [
        spans.data[start : start + length].tobytes().decode()
        for start, length in zip(spans.starts, spans.lengths)
    ]
    return split_by_bounds(strings, spans.bounds)


@quick
@given(st.lists(st.lists(st.integers(0, 5), max_size=5), max_size=6))
def test_ragged_array_operations_match_python_lists(rows):
    values = np.array(sum(rows, []), dtype=np.int64)
    bounds = counts_to_bounds(np.array([len(row) for row in rows], dtype=int))
    assert list(row_sums(values, bounds)) == [sum(row) for row in rows]
    assert split_by_bounds(*unique_per_row(values, bounds)) == [
        sorted(set(row)) for row in rows
    ]
    assert (
        split_by_bounds(*from_binary(to_binary(values, bounds)[1:], np.int64))
        == rows[1:]
    )
    assert [
        row
        for batch_slice in batch_slices(np.diff(bounds), 4)
        for row in rows[batch_slice]
    ] == rows


@quick
@given(texts, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(input_texts, width):
    words = split_on_whitespace(pa.array(input_texts, pa.string()))
    expected = [
        re.findall(r"[^ \t-\r]+", text.replace("A", "a")) for text in input_texts
    ]
    assert spans_to_strings(words) == expected
    ngrams = [
        tuple(row[start : start + width])
        for row in expected
        if row
        for start in range(max(len(row) - width + 1, 1))
    ]
    hashes = ngram_hashes(words.hashes(), words.bounds, width)[0].tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@quick
@given(texts)
def test_lines_are_trimmed_and_sentence_splitting_is_lossless(input_texts):
    array = pa.array(input_texts, pa.string())
    expected = [
        [line.strip() for line in text.split("\n") if line.strip()]
        for text in input_texts
    ]
    assert spans_to_strings(extract_non_blank_lines(array)[0]) == expected
    sentences, bounds = split_sentences(array)
    assert [
        "".join(row) for row in split_by_bounds(sentences.to_pylist(), bounds)
    ] == input_texts


def test_word_normalization_lowercases_and_strips_punctuation_in_any_script():
    words = extract_normalized_words(pa.array(["“ÉTÉ”—¿Qué? x_1 世界。Да", None]))
    assert spans_to_strings(words) == [["été", "qué", "x", "1", "世界", "да"], []]


def test_arrays_are_summed_across_partitions(spark):
    def count_by_bucket(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 9_000, minlength=20_000)
                for batch in batches
            ),
            np.zeros(20_000),
        )

    assert (
        summed(spark.range(0, 27_000, 1, 5), count_by_bucket, (2, 10_000))
        .ravel()
        .tolist()
        == [3] * 9_000 + [0] * 11_000
    )


def test_added_columns_are_computed_once_and_overwrite_existing_columns(spark):
    input_df = spark.range(1).selectExpr(
        "CAST(X'61FF' AS string) AS text", "'old' AS Size", "1 AS row", "2 AS `a.b`"
    )
    result_df = with_text_columns(
        input_df, lambda texts: [[len(text) for text in texts.to_pylist()]], "size long"
    )
    assert result_df.columns == input_df.columns
    assert_rows(result_df, [(input_df.first().text, 2, 1, 2)])
    assert get_executed_plan(result_df.filter("size > 0")).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("limit", [2, 3])
def test_broadcast_hint_is_applied_only_within_row_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(document_helpers, "BROADCAST_ROWS", limit)
    joined_df = document_helpers.join_narrow_table(
        spark.range(5), spark.range(3), ["id"], "left_anti"
    )
    assert_rows(joined_df, [(3,), (4,)])
    assert (
        "strategy=broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
    ) == (limit == 3)
