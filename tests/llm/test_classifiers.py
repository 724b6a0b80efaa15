"""Tests for the toxicity and quality classifiers. The insults are made-up test data."""

import math
import random
import re
import zlib
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from sitetally.llm import toxicity
from sitetally.llm.boosting import GradientBoosting
from sitetally.llm.quality_classifier import (
    STATISTICS,
    compute_document_statistics,
    score_quality,
    train_quality_classifier,
)
from sitetally.llm.queries import quality_scores, toxicity_scores
from sitetally.llm.texts import extract_normalized_words
from sitetally.llm.toxicity import score_toxicity, train_toxicity
from tests.building import read_rows
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_table,
    documents,
    generate_prose,
    sentence,
    make_long_text,
    with_placeholder_columns,
    write_tables,
)


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    insults = ["grobble", "snarfhead", "snarfish", "snarfers"]
    toxic_texts = [
        f"{generate_prose(rng, 2)} {sentence(rng)[:-1]} {rng.choice(insults)}! {generate_prose(rng, 2)}"
        for _ in range(60)
    ]
    docs_df = documents(
        spark,
        enumerate(
            toxic_texts + [generate_prose(rng, rng.randint(1, 30)) for _ in range(400)]
        ),
    )
    return train_toxicity(
        docs_df,
        labels(
            spark,
            [*((n, int(n < 60)) for n in range(460)), (0, 0), (70, None), (None, 1)],
        ),
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(
    spark, toxicity_model
):
    rng = random.Random(2)
    prefix = f"Ünï 🏕 {generate_prose(rng)}\n"
    toxic_sentence = "You SNARFING bade! "
    texts = [
        prefix + toxic_sentence + generate_prose(rng),
        generate_prose(rng),
        f"{make_long_text()} Grobble",
    ]
    toxic_row, clean_row, long_row = (
        score_toxicity(documents(spark, enumerate(texts)), toxicity_model)
        .orderBy("doc_id")
        .collect()
    )
    ((start, length, score, span_text),) = toxic_row.toxic_sentences
    assert (start, length, span_text) == (
        len(prefix),
        len(toxic_sentence),
        toxic_sentence,
    ) and 0.5 < score <= toxic_row.score
    assert (
        clean_row.score < 0.05
        and clean_row.toxic_sentences == []
        and clean_row.n_sentences == 8
    )
    assert [span.sentence for span in long_row.toxic_sentences] == ["Grobble"]


def test_document_score_is_noisy_or_of_sentence_scores_and_leak_term(toxicity_model):
    scores, _, spans = toxicity_model.score(
        pa.array(["Snar. Ba de!\n\nGrob? ...", ""]), 1e-30
    )
    non_toxic_prob = np.prod([1 - span["score"] for span in spans[0].as_py()])
    assert len(spans[0]) == 3 and scores[0] == pytest.approx(
        1 - non_toxic_prob * (1 - scores[1])
    )


def test_toxicity_scores_match_reference_noisy_or(spark, toxicity_model):
    def sum_weights(stems):
        indices = toxicity_model.cues.find(
            extract_normalized_words(pa.array(stems)).hashes().view(np.int64)
        )
        return sum(toxicity_model.weights[idx] for idx in indices if idx >= 0)

    def reference_score(text):
        non_toxic_prob = 1 / (1 + math.exp(toxicity_model.leak))
        for words in filter(
            None,
            (
                re.findall("[a-z]+", part)
                for part in re.split(r"\n|(?<=[.!?] )", text.lower())
            ),
        ):
            stems = words + [
                word[:size]
                for word in words
                for size in toxicity.STEM_BYTES
                if size < len(word)
            ]
            non_toxic_prob /= 1 + math.exp(toxicity_model.bias + sum_weights(stems))
        return 1 - non_toxic_prob

    rng = random.Random(3)
    texts = [
        f"{generate_prose(rng, n)} {word}\n{generate_prose(rng)}"
        for n in (1, 40)
        for word in ("", "Grob, grob!", "SNARFY. Snar")
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), toxicity_model)
    assert_rows(
        scored_df.select("doc_id", "score"), enumerate(map(reference_score, texts))
    )


def test_excess_cues_share_slots_instead_of_being_dropped(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CUE_SLOTS", 500)
    rng = random.Random(4)
    fitted_cues = []
    original_fit = toxicity._fit
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda bags, cues, *args: fitted_cues.append(cues)
        or original_fit(bags, cues, *args),
    )
    insults = [
        f"x{first}{second}z" for first in ascii_lowercase for second in ascii_lowercase
    ]
    texts = [*insults * 4, *(sentence(rng) for _ in range(12_000))]
    labels_df = labels(
        spark, [(n, int(text in insults)) for n, text in enumerate(texts)]
    )
    model = train_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert len(model.weights) <= 500 < len(insults)
    assert (
        fitted_cues[0].find(
            extract_normalized_words(pa.array(insults)).hashes().view(np.int64)
        )
        >= 0
    ).all()
    # A slot shared by many cues also matches some non-toxic words, so it may learn no weight.
    flagged = model.score(pa.array(texts), 1)[0] > 0.5
    assert (
        flagged[: len(insults)].mean() > 0.9
        and flagged[4 * len(insults) :].mean() < 0.01
    )


def test_gradient_boosting_learns_feature_interaction_and_matches_tree_traversal():
    rows = np.random.default_rng(1).random((4_000, 3))
    targets = ((rows[:, 0] > 0.3) != (rows[:, 1] > 0.6)).astype(int)
    model = GradientBoosting(trees=20, depth=3).fit(rows[:3_000], targets[:3_000])
    assert ((model.predict(rows[3_000:]) > 0.5) == targets[3_000:]).mean() > 0.98

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    logits = np.array(
        [
            model.base + sum(traverse_tree(row, *tree) for tree in trees)
            for row in rows[:50]
        ]
    )
    assert model.predict(rows[:50]) == pytest.approx(1 / (1 + np.exp(-logits)))


def reference_statistics(text):
    words = text.encode().split()
    lines = [line.strip() for line in text.encode().split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:])) or [tuple(words)] * bool(words)
    visible_bytes = b"".join(words)
    char_classes = {
        "upper_case_bytes": "A-Z",
        "lower_case_bytes": "a-z",
        "digit_bytes": "0-9",
        "symbols": "#*$%&|<>{}",
    }
    char_classes |= {
        "non_ascii_bytes": r"\x80-\xff",
        "exclamations": "!",
        "stops_and_commas": ".,",
    }
    matches = {
        name: re.findall(f"[{char_class}]".encode(), visible_bytes)
        for name, char_class in char_classes.items()
    } | {
        "words": words,
        "lines": lines,
        "trigrams": trigrams,
        "visible_bytes": visible_bytes,
        "short_words": [word for word in words if len(word) <= 3],
        "long_words": [word for word in words if len(word) >= 20],
        "doubled_words": [
            word for word, next_word in zip(words, words[1:]) if word == next_word
        ],
        "distinct_words": set(words),
        "distinct_trigrams": set(trigrams),
        "distinct_lines": set(lines),
        "finished_lines": [line for line in lines if line[-1] in b".!?\"'"],
    }
    return [
        len(matches[numerator]) / max(len(matches.get(denominator, ())), 1)
        for numerator, denominator in STATISTICS
    ]


def test_quality_scores_match_reference_and_duplicates_keep_label_ratio(spark):
    def reference_score(text):
        row = reference_statistics(text or "")
        logit = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return 1 / (1 + math.exp(-logit))

    rng = random.Random(5)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " # "),
        lambda text: f"{text}\n" * 3,
        lambda text: text[:30],
    ]
    texts = [
        *(generate_prose(rng) for _ in range(100)),
        *(rng.choice(corruptions)(generate_prose(rng)) for _ in range(100)),
    ]
    texts += ["Buy 2 now! " * 20] * 100
    labels_df = labels(spark, [(n, int(n < 100 or n >= 220)) for n in range(300)])
    model = train_quality_classifier(documents(spark, enumerate(texts)), labels_df)
    assert reference_score(texts[-1]) == pytest.approx(0.8, abs=0.02)
    rows = list(enumerate([*texts[::7], *EDGE_CASE_TEXTS, make_long_text()]))
    assert_rows(
        score_quality(documents(spark, rows), model).drop("text"),
        [(n, reference_score(text)) for n, text in rows],
    )


def test_statistics_are_computed_per_document():
    rows = compute_document_statistics(
        pa.array(["go", "go go go go\n\nNO #1!\nNO #1!", ""])
    )
    expected = {
        ("words", None): 8,
        ("lines", None): 3,
        ("upper_case_bytes", "visible_bytes"): 4 / 18,
        ("symbols", "words"): 2 / 8,
        ("doubled_words", "words"): 3 / 8,
        ("distinct_trigrams", "trigrams"): 5 / 6,
        ("distinct_lines", "lines"): 2 / 3,
        ("finished_lines", "lines"): 2 / 3,
    }
    assert (
        expected.items() <= dict(zip(STATISTICS, rows[1])).items() and not rows[2].any()
    )


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_toxicity, score_toxicity), (train_quality_classifier, score_quality)],
)
@pytest.mark.parametrize("labelled", [[], [(0, 1), (1, 1), (5, 1), (8, 1)]])
def test_scores_edge_case_rows_with_single_class_or_no_labels(
    spark, train, score, labelled
):
    rows = [*enumerate([*EDGE_CASE_TEXTS, make_long_text()]), (None, "no id"), (3, "x")]
    docs_df = with_placeholder_columns(documents(spark, rows), "label", "row", "score")
    scored_df = score(docs_df, train(docs_df, labels(spark, labelled), max_examples=3))
    range_check_df = scored_df.selectExpr(
        "doc_id", "text", "label", "row", "score BETWEEN 0 AND 1"
    )
    assert_rows(range_check_df, [(*row, "label", "row", True) for row in rows])


@pytest.mark.parametrize(
    ("query", "label", "threshold", "accuracy", "recall"),
    [
        (toxicity_scores, "toxic", 0.3, 0.97, 0.84),
        (quality_scores, "quality", 0.7, 0.99, 0.99),
    ],
)
def test_held_out_accuracy_on_sample_documents(
    spark, large_data_dir, query, label, threshold, accuracy, recall
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_rows(large_data_dir, "labels")
    }
    rows = query(spark, large_data_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id)
        and row.predicted == (row.score >= threshold)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > accuracy
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if true_labels[row.doc_id]])
        >= recall
    )


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_held_out_labels_are_excluded_from_training(spark, tmp_path, query):
    targets = [int(is_held_out(n)) for n in range(200)]
    docs_table = to_arrow_table(
        (n, "GROBBLE!!! " * (n + 1) if target else sentence(random.Random(n)))
        for n, target in enumerate(targets)
    )
    labels_table = pa.table(
        {"doc_id": range(200), "toxic": targets, "quality": targets}
    )
    assert_rows(
        query(
            spark, write_tables(tmp_path, documents=docs_table, labels=labels_table)
        ).filter("predicted = 1"),
        [],
    )
