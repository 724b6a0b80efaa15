"""Tests for segmentation lattice likelihoods and language identification."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitetally.llm import language_id
from sitetally.llm.arrays import from_binary
from sitetally.llm.language_id import identify_language, train_language_id
from sitetally.llm.lattice import Lattice, PieceTrie
from sitetally.llm.queries import LANGUAGE_VOCABULARY, language_predictions
from sitetally.llm.tokens import vocabulary_path
from tests.building import read_rows
from tests.comparing import assert_rows
from tests.llm.corpus import (
    documents,
    generate_prose,
    make_long_text,
    with_placeholder_columns,
    write_tables,
)

PIECES = PieceTrie(
    piece.encode() for piece in ("aa", "ab", "aab", "ba", "abab", "é", "aé")
)
LOG_PROBABILITIES = np.log(np.random.default_rng(1).random((len(PIECES), 2)))


def iter_segmentations(word):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in PIECES.pieces:
            yield from (
                [PIECES.pieces.index(word[:size]), *rest]
                for rest in iter_segmentations(word[size:])
            )


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text("aabéz", min_size=1, max_size=8), min_size=1, max_size=4))
def test_likelihoods_and_expected_counts_match_brute_force(words):
    lattice = Lattice(PIECES, *from_binary(pa.array(words), np.uint8))
    expected = np.zeros(len(PIECES))
    for count, (word, actual) in enumerate(
        zip(words, lattice.log_likelihoods(LOG_PROBABILITIES)), start=1
    ):
        paths = list(iter_segmentations(word.encode()))
        probabilities = np.exp([LOG_PROBABILITIES[path].sum(axis=0) for path in paths])
        assert np.exp(actual) == pytest.approx(probabilities.sum(axis=0))
        for path, posterior in zip(
            paths, probabilities[:, 0] / probabilities[:, 0].sum()
        ):
            np.add.at(expected, path, count * posterior)
    assert lattice.expected_counts(
        LOG_PROBABILITIES[:, 0], np.arange(1, len(words) + 1)
    ) == pytest.approx(expected)


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)

    def generate_cjk_text(length):
        return "".join(rng.choices("世界和平日本語の文字", k=length))

    examples = [
        *(("aa", generate_prose(rng)) for _ in range(40)),
        ("bb", generate_cjk_text(500)),
        (None, "zzz"),
        ("cc", None),
    ]
    examples = spark.createDataFrame(examples, "lang string, text string")
    model = train_language_id(
        examples,
        vocabulary_path(LANGUAGE_VOCABULARY),
        examples_per_language=10,
        rounds=2,
    )
    (group,) = (broadcast.value for broadcast in model)
    assert group.languages == ("aa", "bb") and np.exp(group.log_probabilities).sum(
        axis=0
    ) == pytest.approx(1)

    expected = [
        (1, make_long_text(), "aa"),
        (None, generate_cjk_text(50_000), "bb"),
        (2, "BADE", "aa"),
        (2, "BADE", "aa"),
    ]
    expected += [
        (3, "ba" * 3_000, "aa"),
        *((4, text, "und") for text in (None, "", " \n", "12 + 3 … 🏕")),
    ]
    input_df = with_placeholder_columns(
        documents(spark, [row[:2] for row in expected]), "lang_pred", "score"
    )
    predictions_df = identify_language(input_df, model).selectExpr(
        "doc_id", "text", "lang_pred", "round(score)"
    )
    assert_rows(predictions_df, [(*row, float(row[2] != "und")) for row in expected])

    empty_model = train_language_id(
        examples.limit(0), vocabulary_path(LANGUAGE_VOCABULARY)
    )
    assert_rows(
        identify_language(documents(spark, [(1, "text")]), empty_model),
        [(1, "text", "und", 0.0)],
    )


def reference_posterior(text, groups):
    """Return the most likely language and its posterior, running the forward algorithm per word in plain Python."""
    joint = {}
    for group in groups:
        probabilities = dict(zip(group.pieces.pieces, np.exp(group.log_probabilities)))
        group_joint = np.exp(group.log_priors)
        for word in (f" {word}".encode() for word in text.lower().split()):
            forward = [1]
            for end in range(1, len(word) + 1):
                forward.append(
                    sum(
                        forward[start] * probabilities.get(word[start:end], 0)
                        for start in range(end)
                    )
                )
            group_joint = group_joint * forward[-1]
        joint |= zip(group.languages, group_joint)
    return max(joint, key=joint.get), max(joint.values()) / sum(joint.values())


def test_posterior_across_language_groups_matches_reference_with_ties_and_duplicate_examples(
    spark, monkeypatch
):
    monkeypatch.setattr(language_id, "GROUP_LANGUAGES", 2)
    english = [
        "the cat sat on the mat",
        "this is the house",
        "what is in the box",
        "it is on the table",
    ]
    examples = [
        *[("de", "das ist ein Haus")] * 20_000,
        *(("en", text) for text in english),
    ]
    examples += [
        ("fr", "le chat est ici"),
        ("twin1", "ba de ki lo"),
        ("twin2", "ba de ki lo"),
    ]
    examples = spark.createDataFrame(examples, "lang string, text string")
    model = train_language_id(
        examples,
        vocabulary_path(LANGUAGE_VOCABULARY),
        examples_per_language=100,
        rounds=1,
    )
    texts = {
        "The cat is in the house": "en",
        "ein Haus": "de",
        "le chat est ici": "fr",
        "ba de ki lo ba ki": "twin1",
    }
    expected = [
        (text, *reference_posterior(text, [broadcast.value for broadcast in model]))
        for text in [*texts, "is"]
    ]
    assert len(model) == 3 and [row[1] for row in expected[:-1]] == list(texts.values())
    assert_rows(
        identify_language(documents(spark, enumerate([*texts, "is"])), model).drop(
            "doc_id"
        ),
        expected,
    )


def test_trains_on_600_languages_and_excludes_held_out_rows(spark, tmp_path):
    words = [
        chr(0x100 + n) + chr(0x4E00 + 7 * n) + chr(0xAC00 + 11 * n) for n in range(800)
    ]
    table = {
        "doc_id": range(800),
        "text": [f"{word} " * 50 for word in words],
        "lang": list(map(str, range(800))),
    }
    rows = language_predictions(
        spark, write_tables(tmp_path, documents=pa.table(table))
    ).collect()
    train_ids = {n for n in range(800) if zlib.crc32(str(n).encode()) % 4 != 2}
    assert (
        len(train_ids) >= 600
        and {row.doc_id for row in rows if row.lang_pred == str(row.doc_id)}
        == train_ids
    )


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    rows = language_predictions(spark, data_dir).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
