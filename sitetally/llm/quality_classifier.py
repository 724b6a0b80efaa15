"""Quality scoring with gradient-boosted trees over structural text statistics. No word lists are required."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitetally.llm.arrays import (
    from_binary,
    unique_per_row,
    row_sums,
    run_start_mask,
    to_binary,
)
from sitetally.llm.boosting import GradientBoosting, TreeEnsemble
from sitetally.llm.documents import sample_labelled_documents
from sitetally.llm.tasks import BatchColumns, map_slices, with_text_columns
from sitetally.llm.texts import (
    between,
    extract_non_blank_lines,
    is_space,
    ngram_hashes,
    is_any_of,
    runs,
    texts_to_bytes,
)

# Features as (numerator, denominator) pairs of counts. A denominator of None means the raw count is used.
STATISTICS = (
    ("words", None),
    ("lines", None),
    ("visible_bytes", "words"),
    ("words", "lines"),
    ("upper_case_bytes", "visible_bytes"),
    ("lower_case_bytes", "visible_bytes"),
    ("digit_bytes", "visible_bytes"),
    ("non_ascii_bytes", "visible_bytes"),
    ("symbols", "words"),
    ("exclamations", "words"),
    ("stops_and_commas", "words"),
    ("short_words", "words"),
    ("long_words", "words"),
    ("doubled_words", "words"),
    ("distinct_words", "words"),
    ("distinct_trigrams", "trigrams"),
    ("distinct_lines", "lines"),
    ("finished_lines", "lines"),
)


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = texts_to_bytes(texts)
    words, (lines, _, _) = runs(data, bounds, ~is_space(data)), extract_non_blank_lines(
        texts
    )
    word_hashes = words.hashes()
    trigrams, trigram_bounds = ngram_hashes(word_hashes, words.bounds, 3)
    repeats_previous = ~run_start_mask(word_hashes)
    repeats_previous[words.bounds[words.bounds < len(word_hashes)]] = False

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return row_sums(mask, bounds, np.int32)

    def count_distinct(values: np.ndarray, value_bounds: np.ndarray) -> np.ndarray:
        return np.diff(unique_per_row(values, value_bounds)[1])

    return {
        "words": np.diff(words.bounds),
        "lines": np.diff(lines.bounds),
        "trigrams": np.diff(trigram_bounds),
        "visible_bytes": row_sums(words.lengths, words.bounds),
        "upper_case_bytes": count_bytes(between(data, "A", "Z")),
        "lower_case_bytes": count_bytes(between(data, "a", "z")),
        "digit_bytes": count_bytes(between(data, "0", "9")),
        "non_ascii_bytes": count_bytes(data >= 0x80),
        "symbols": count_bytes(is_any_of(data, b"#*$%&|<>{}")),
        "exclamations": count_bytes(is_any_of(data, b"!")),
        "stops_and_commas": count_bytes(is_any_of(data, b".,")),
        "short_words": row_sums(words.lengths <= 3, words.bounds),
        "long_words": row_sums(words.lengths >= 20, words.bounds),
        "doubled_words": row_sums(repeats_previous, words.bounds),
        "distinct_words": count_distinct(word_hashes, words.bounds),
        "distinct_trigrams": count_distinct(trigrams, trigram_bounds),
        "distinct_lines": count_distinct(lines.hashes(), lines.bounds),
        "finished_lines": row_sums(
            is_any_of(lines.data[lines.starts + lines.lengths - 1], b".!?\"'"),
            lines.bounds,
        ),
    }


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of STATISTICS per text. Ratios with a zero denominator are 0."""
    counts = _compute_text_counts(texts)
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator in STATISTICS
        ]
    )


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    boosting: GradientBoosting = GradientBoosting(),
) -> TreeEnsemble:
    """Train on the full texts of at most `max_examples` ids from `labels`, which has `doc_id` and `label` columns.

    Features are computed on the executors, and only distinct feature rows and their counts are collected to the
    driver. Rows with a null id or label are ignored, and conflicting labels resolve to 1. With no training
    examples, the model always predicts 0.5.
    """

    def extract_features(batch: pa.RecordBatch) -> BatchColumns:
        features = compute_document_statistics(batch["text"])
        return (
            to_binary(features.ravel(), np.arange(len(features) + 1) * len(STATISTICS)),
            batch["label"],
        )

    examples = map_slices(
        sample_labelled_documents(documents, labels, max_examples),
        extract_features,
        "statistics binary, label int",
    )
    examples = (
        examples.groupBy(examples.columns)
        .count()
        .orderBy(examples.columns)
        .limit(max_examples)
        .toArrow()
    )
    features = from_binary(examples["statistics"], np.float64)[0].reshape(
        -1, len(STATISTICS)
    )
    return boosting.fit(
        features, examples["label"].to_numpy(), examples["count"].to_numpy()
    )


def score_quality(documents: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add a quality `score` column between 0 and 1, replacing any existing column of that name.

    Each row is scored independently on its full text, regardless of its id or any duplicates. Null text is treated
    as empty, and empty text is scored with all features set to 0. Empty input returns no rows. Memory use per task
    is a few tens of times the size of the longest text.
    """
    return with_text_columns(
        documents,
        lambda texts: [model.predict(compute_document_statistics(texts))],
        "score double",
    )
