"""Language identification with one unigram model of subword pieces per language.

All languages share a fixed public vocabulary. The likelihood of a text is marginalized over all segmentations, so
no language is scored on a segmentation that favors another. Pieces never cross word boundaries, so each distinct
word only needs to be scored once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
    xxhash64,
)

from sitetally.llm.arrays import (
    counts_to_bounds,
    from_binary,
    batch_slices,
    concat_ranges,
    row_sums,
    to_binary,
)
from sitetally.llm.documents import unnest_rows, sanitized_text
from sitetally.llm.lattice import Lattice, PieceTrie
from sitetally.llm.tasks import (
    SLICE_BYTES,
    BatchColumns,
    map_slices,
    once_per_worker,
    slices,
    summed,
    with_text_columns,
)
from sitetally.llm.texts import SPACE, Spans, extract_normalized_words
from sitetally.operators.numbering import add_row_index
from sitetally.operators.rows import repartition_by_keys
from sitetally.scratch import materialize

UNDETERMINED = "und"
# Number of languages trained, broadcast and scored together. Each additional group costs another pass over the texts.
GROUP_LANGUAGES = 256
SMOOTHING = 0.01
# Size budget for one lattice, measured as word bytes times number of languages.
_LATTICE_CELLS = 1 << 18
_TEXT_BYTES = 6 * SLICE_BYTES


def _distinct_words(words: Spans) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode words. Return the distinct words, prefixed with a space as a start marker, and the codes."""
    codes, distinct_hashes = pd.factorize(words.hashes())
    word_idx = np.empty(len(distinct_hashes), dtype=np.int64)
    word_idx[codes] = np.arange(len(codes))
    bounds = counts_to_bounds(words.lengths[word_idx] + 1)
    data = words.data[concat_ranges(words.starts[word_idx] - 1, np.diff(bounds))]
    data[bounds[:-1]] = SPACE
    return to_binary(data, bounds), codes


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for one group of languages. `log_probabilities` has shape (pieces, languages)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    pieces: PieceTrie
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihoods as an array of shape (texts, languages)."""
        words = extract_normalized_words(texts)
        distinct, codes = _distinct_words(words)
        word_scores = np.empty((len(self.languages), len(distinct)))
        for chunk in batch_slices(
            pc.binary_length(distinct).to_numpy() * len(self.languages), _LATTICE_CELLS
        ):
            lattice = Lattice(self.pieces, *from_binary(distinct[chunk], np.uint8))
            word_scores[:, chunk] = lattice.log_likelihoods(self.log_probabilities).T
        return np.column_stack(
            [row_sums(scores[codes], words.bounds, float) for scores in word_scores]
        )

    def likeliest(self, texts: pa.Array) -> BatchColumns:
        """Return each text's most likely language, its joint log-probability, and the log-sum-exp over the group.

        The language is null for a text that contains no letters.
        """
        log_joint = self.log_likelihoods(texts) + self.log_priors
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        best_language = pa.array(self.languages).take(
            pa.array(log_joint.argmax(axis=1), mask=~has_letter)
        )
        return (
            best_language,
            log_joint.max(axis=1),
            np.logaddexp.reduce(log_joint, axis=1),
        )


def _count_words(examples: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> BatchColumns:
        words = extract_normalized_words(batch["text"])
        distinct, codes = _distinct_words(words)
        language, weight = (
            batch[name].to_numpy().repeat(np.diff(words.bounds))
            for name in ("language", "weight")
        )
        pair_codes, pairs = pd.factorize(codes << 32 | language)
        return (
            pairs & 0xFFFFFFFF,
            distinct.take(pairs >> 32),
            np.bincount(pair_codes, weight).astype(np.int64),
        )

    counts = map_slices(
        examples,
        count_batch,
        "language long, word binary, count long",
        limit=_TEXT_BYTES,
    )
    totals = (
        repartition_by_keys(counts, "language", "word")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
    )
    return materialize(totals.sortWithinPartitions("language"), "language-words")


def _expected_counts(
    words: DataFrame, pieces: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    model_broadcast = once_per_worker(words.sparkSession, (pieces, log_probabilities))

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        trie, log_probs = model_broadcast.value
        expected = np.zeros(log_probs.shape)
        for batch in slices(batches, "word"):
            for language in pc.unique(batch["language"]).to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], language))
                lattice = Lattice(trie, *from_binary(lang_batch["word"], np.uint8))
                expected[:, language] += lattice.expected_counts(
                    log_probs[:, language].copy(), lang_batch["count"].to_numpy()
                )
        return expected

    counts = summed(words, run_e_step, log_probabilities.shape)
    model_broadcast.unpersist()
    return counts


def _iter_language_groups(
    labeled: DataFrame, examples_per_language: int
) -> Iterator[list[Row]]:
    """Yield the languages in groups, as rows with `lang`, `log_prior` and `last_hash` (the sampling cutoff)."""
    texts = labeled.groupBy("lang", xxhash64("text").alias("hash")).agg(
        count("*").alias("copies")
    )
    in_sample = col("row_index") < examples_per_language
    ranked = add_row_index(
        materialize(texts, "language-texts"), ["lang"], ["hash"]
    ).groupBy("lang")
    languages = ranked.agg(
        F.sum("copies").alias("size"),
        F.max(when(in_sample, col("hash"))).alias("last_hash"),
    )
    languages = materialize(languages, "languages")
    remaining = languages.withColumn(
        "log_prior", log(col("size") / languages.agg(F.sum("size")).first()[0])
    )
    while group := remaining.orderBy("lang").limit(GROUP_LANGUAGES).collect():
        yield group
        remaining = remaining.where(col("lang") > group[-1].lang)


def _train_group(
    labeled: DataFrame,
    group: list[Row],
    pieces: PieceTrie,
    max_weight: int,
    rounds: int,
) -> LanguageModel:
    languages = [row.lang for row in group]
    language_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
    last_hash = get(lit([row.last_hash for row in group]), language_idx)
    sample = labeled.where(
        col("lang").isin(languages) & (xxhash64("text") <= last_hash)
    )
    weight = least(count("*"), lit(max_weight)).alias("weight")
    word_counts = _count_words(
        sample.groupBy(language_idx.alias("language"), sanitized_text()).agg(weight)
    )
    log_probabilities = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    for _ in range(rounds):
        counts = _expected_counts(word_counts, pieces, log_probabilities) + SMOOTHING
        log_probabilities = np.log(counts / counts.sum(axis=0))
    return LanguageModel(
        tuple(languages),
        np.array([row.log_prior for row in group]),
        pieces,
        log_probabilities,
    )


def train_language_id(
    examples: DataFrame,
    vocabulary_path: str,
    examples_per_language: int = 5_000,
    rounds: int = 3,
) -> list[Broadcast[LanguageModel]]:
    """Fit piece probabilities for each `lang` to its `text` values by expectation-maximization.

    Any number of languages is supported. `vocabulary_path` points to a SentencePiece model. Each language is trained
    on the `examples_per_language` distinct texts with the smallest hashes, or on all of them if it has fewer. A text
    is weighted by its number of occurrences, capped at `examples_per_language`; the priors are computed from all rows.
    Rows with a null in either column are ignored.
    """
    labeled = examples.select(col("lang").cast("string"), "text").dropna()
    pieces = PieceTrie.from_sentencepiece(vocabulary_path)
    return [
        once_per_worker(
            examples.sparkSession,
            _train_group(labeled, group, pieces, examples_per_language, rounds),
        )
        for group in _iter_language_groups(labeled, examples_per_language)
    ]


def _update_best_prediction(
    rows: DataFrame, group_model: Broadcast[LanguageModel]
) -> DataFrame:
    """Update `guess` and its joint log-probability `best` where this group scores higher, and accumulate `total`."""
    schema = "own_guess string, own_best double, own_total double"
    scored = with_text_columns(
        rows, lambda texts: group_model.value.likeliest(texts), schema, _TEXT_BYTES
    )
    prediction = when(col("own_best") > col("best"), col("own_guess")).otherwise(
        col("guess")
    )
    log_total = greatest("total", "own_total") + log1p(
        exp(-F.abs(col("total") - col("own_total")))
    )
    updated = scored.withColumns(
        {"guess": prediction, "best": greatest("best", "own_best"), "total": log_total}
    )
    return updated.select(*rows.columns)


def identify_language(
    documents: DataFrame, model: Sequence[Broadcast[LanguageModel]]
) -> DataFrame:
    """Add or overwrite `lang_pred`, the most likely language, and `score`, its posterior probability.

    Each row is classified independently on its full text, regardless of its id or any duplicates. A text that is null
    or has no letters gets UNDETERMINED and a score of 0, as does every text if the model is empty. Ties go to the
    first language code, and empty input returns no rows. A task needs a few tens of times the size of the longest
    text in memory.
    """
    neg_inf = lit(-np.inf)
    rows = documents.select(struct("*").alias("row"), sanitized_text())
    rows = rows.withColumns(
        {"guess": lit(None).cast("string"), "best": neg_inf, "total": neg_inf}
    )
    for i, group_model in enumerate(model):
        # Materialize between groups so that a task only needs one group's model.
        rows = _update_best_prediction(
            materialize(rows, "language-guesses") if i else rows, group_model
        )
    score = when(col("guess").isNull(), 0.0).otherwise(exp(col("best") - col("total")))
    return unnest_rows(
        rows, lang_pred=coalesce("guess", lit(UNDETERMINED)), score=score
    )
