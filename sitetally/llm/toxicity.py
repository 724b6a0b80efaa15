"""Toxicity scoring with multiple-instance learning: train on document labels and identify the toxic sentences.

A sentence is toxic with probability `sigmoid(bias + the weights of its cues)`, where a cue is a word or a word stem.
Every mention counts, so a mild cue can be harmless once and toxic twice. A document's score is the noisy-OR of its
sentences: it is toxic if any of them is. A `leak` term accounts for toxicity that no cue explains, so that such
documents do not bias the model against long texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from sitetally.llm.arrays import (
    counts_to_bounds,
    from_list_array,
    owners,
    unique_per_row,
    row_sums,
    run_start_mask,
    to_list_array,
)
from sitetally.llm.documents import sample_labelled_documents
from sitetally.llm.tasks import SLICE_BYTES, BatchColumns, map_slices, with_text_columns
from sitetally.llm.texts import (
    Spans,
    hash_bytes,
    extract_normalized_words,
    split_sentences,
)
from sitetally.scratch import materialize

STEM_BYTES = (4, 5, 6, 7, 8)
# Minimum toxicity odds ratio and log-likelihood ratio for a feature to be selected as a cue.
MIN_ODDS_RATIO, MIN_EVIDENCE = 4.0, 5.5
# The size of the weight vector. Cues that hash to the same slot share its weight.
CUE_SLOTS = 1 << 20
_STEPS, _STEP_SIZE = 600, 0.1
_FIRST_BIAS, _FIRST_LEAK = -10.0, -5.0
_SCORED = (
    "score double, n_sentences long,"
    " toxic_sentences array<struct<start: long, length: long, score: double, sentence: string>>"
)


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    """Compute `-log(1 - sigmoid(x))`, which turns the noisy-OR into a sum."""
    return np.logaddexp(0, logits)


def _softplus_to_probability(softplus: np.ndarray) -> np.ndarray:
    return -np.expm1(-softplus)


def _hash_features(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of every word and its stems, in word order, and the per-row bounds."""
    word_bounds = counts_to_bounds(1 + np.searchsorted(STEM_BYTES, words.lengths))
    features = np.empty(word_bounds[-1], dtype=np.uint64)
    features[word_bounds[:-1]] = words.hashes()
    for offset, size in enumerate(STEM_BYTES, start=1):
        longer = np.flatnonzero(words.lengths > size)
        features[word_bounds[longer] + offset] = hash_bytes(
            words.data, words.starts[longer], np.full(len(longer), size)
        )
    return features.view(np.int64), word_bounds[words.bounds]


class CueTable(NamedTuple):
    """A hash table of size `slots` that stores the bitwise AND and OR of the cue hashes in each `used` slot.

    These masks distinguish a slot's cues from colliding features, using constant space for any number of cues.
    """

    slots: int
    used: pd.Index
    all_bits: np.ndarray
    any_bits: np.ndarray

    def find(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's index among the used slots, or -1 if it is not a cue."""
        index = self.used.get_indexer(features % self.slots)
        hits = np.flatnonzero(index >= 0)
        mismatched_bits = (
            self.all_bits[index[hits]] & ~features[hits]
            | features[hits] & ~self.any_bits[index[hits]]
        )
        index[hits[mismatched_bits != 0]] = -1
        return index

    def only(self, kept: np.ndarray) -> CueTable:
        return CueTable(
            self.slots, self.used[kept], self.all_bits[kept], self.any_bits[kept]
        )


def _find_cue_mentions(words: Spans, cues: CueTable) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and cue index of each mention, in ascending order."""
    features, bounds = _hash_features(words)
    cue_idx = cues.find(features)
    matches = np.flatnonzero(cue_idx >= 0)
    pairs = np.sort(
        (np.searchsorted(bounds, matches, side="right") - 1) << 32 | cue_idx[matches]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class ToxicityModel:
    cues: CueTable
    weights: np.ndarray
    bias: float
    leak: float

    def score(self, texts: pa.Array, sentence_threshold: float) -> BatchColumns:
        sentences, bounds = split_sentences(texts)
        words = extract_normalized_words(sentences)
        has_words = np.diff(words.bounds) > 0
        sentence_idx, cue_idx = _find_cue_mentions(words, self.cues)
        contrib = has_words * _softplus(
            self.bias + np.bincount(sentence_idx, self.weights[cue_idx], len(sentences))
        )
        scores = _softplus_to_probability(
            _softplus(self.leak) + row_sums(contrib, bounds, float)
        )

        toxic_idx = np.flatnonzero(
            _softplus_to_probability(contrib) >= sentence_threshold
        )
        lengths = pc.utf8_length(sentences).to_numpy()
        starts = counts_to_bounds(lengths)
        starts = starts[toxic_idx] - starts[bounds[owners(bounds)[toxic_idx]]]
        fields = [
            starts,
            lengths[toxic_idx],
            _softplus_to_probability(contrib[toxic_idx]),
            sentences.take(toxic_idx),
        ]
        toxic_sentences = pa.StructArray.from_arrays(
            fields, ["start", "length", "score", "sentence"]
        )
        return (
            scores,
            row_sums(has_words, bounds),
            to_list_array(toxic_sentences, np.searchsorted(toxic_idx, bounds)),
        )


def _select_cues(examples: DataFrame) -> tuple[CueTable, np.ndarray]:
    """Return the features overrepresented in toxic documents, and each used slot's highest log-likelihood ratio."""
    toxic_rate = examples.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]

    def count_features(batch: pa.RecordBatch) -> BatchColumns:
        features, bounds = unique_per_row(
            *_hash_features(extract_normalized_words(batch["text"]))
        )
        codes, distinct = pd.factorize(features)
        is_toxic = np.repeat(batch["label"].to_numpy() == 1, np.diff(bounds))
        return distinct, *(
            np.bincount(codes[mask], minlength=len(distinct))
            for mask in (is_toxic, ~is_toxic)
        )

    def llr_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (toxic + clean) / rate)
        ).otherwise(0)

    toxic, clean = col("toxic"), col("clean")
    slots = (
        map_slices(
            examples,
            count_features,
            "feature long, toxic long, clean long",
            limit=4 * SLICE_BYTES,
        )
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .withColumn(
            "evidence", llr_term(toxic, toxic_rate) + llr_term(clean, 1 - toxic_rate)
        )
        .where(
            (toxic * (1 - toxic_rate) >= MIN_ODDS_RATIO * clean * toxic_rate)
            & (col("evidence") >= MIN_EVIDENCE)
        )
        .groupBy(pmod("feature", lit(CUE_SLOTS)).alias("slot"))
        .agg(bit_and("feature"), bit_or("feature"), F.max("evidence"))
    )
    used, all_bits, any_bits, max_evidence = (
        column.to_numpy() for column in slots.toArrow().sort_by("slot").columns
    )
    return CueTable(CUE_SLOTS, pd.Index(used), all_bits, any_bits), max_evidence


def _collect_bags(
    examples: DataFrame, cues: CueTable, max_examples: int, max_mentions: int
) -> pa.Table:
    """Collect the examples as distinct bags (label, sentence count and cues), with the number of `copies` of each.

    Bags are sampled in hash order until `max_examples` or `max_mentions` is reached.
    """

    def build_bags(batch: pa.RecordBatch) -> BatchColumns:
        sentences, bounds = split_sentences(batch["text"])
        words = extract_normalized_words(sentences)
        sentence_idx, cue_idx = _find_cue_mentions(words, cues)
        pair_bounds = np.searchsorted(sentence_idx, bounds)
        is_first = run_start_mask(sentence_idx).astype(np.int8)
        n_sentences = row_sums(np.diff(words.bounds) > 0, bounds)
        return (
            batch["label"],
            n_sentences,
            to_list_array(cue_idx, pair_bounds),
            to_list_array(is_first, pair_bounds),
        )

    bags = map_slices(
        examples,
        build_bags,
        "label int, n_sentences long, cues array<int>, opens_sentence array<byte>",
    )
    distinct = (
        bags.groupBy(*bags.columns)
        .agg(count("*").alias("copies"))
        .where(F.size("cues") <= max_mentions)
    )
    hashed = materialize(
        distinct.withColumn("turn", xxhash64(*bags.columns)), "toxicity-bags"
    )
    sizes = (
        hashed.select("turn", F.size("cues").alias("mentions"))
        .orderBy("turn")
        .limit(max_examples)
        .toArrow()
    )
    sampled_hashes = sizes["turn"].to_numpy()[
        np.cumsum(sizes["mentions"].to_numpy()) <= max_mentions
    ]
    return (
        hashed.where(col("turn") <= max(sampled_hashes.tolist(), default=None))
        .toArrow()
        .sort_by("turn")
    )


def _fit(
    bags: pa.Table, cues: CueTable, evidence: np.ndarray, penalty: float
) -> ToxicityModel:
    """Maximize the likelihood of the labels with Adam.

    Cue weights are initialized high, since a sentence scored as harmless gets almost no gradient. The L1 penalty is
    largest for the cues with the least evidence, so that true cues explain away those that co-occur by chance.
    """
    penalties = penalty * MIN_EVIDENCE / evidence
    is_toxic = bags["label"].to_numpy() == 1
    sample_weights = bags["copies"].to_numpy()
    cue_idx, pair_bounds = from_list_array(bags["cues"].combine_chunks())
    is_first = from_list_array(bags["opens_sentence"].combine_chunks())[0] == 1
    sentence_idx = np.cumsum(is_first) - 1
    bag_idx = owners(pair_bounds)[is_first]
    n_without_cues = bags["n_sentences"].to_numpy() - np.bincount(
        bag_idx, minlength=len(is_toxic)
    )

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        contrib = _softplus(
            bias + np.bincount(sentence_idx, weights[cue_idx], len(bag_idx))
        )
        total = (
            _softplus(leak)
            + n_without_cues * _softplus(bias)
            + np.bincount(bag_idx, contrib, len(is_toxic))
        )
        grad_total = sample_weights * np.where(
            is_toxic, 1 - 1 / _softplus_to_probability(total), 1
        )
        grad_logit = grad_total[bag_idx] * _softplus_to_probability(contrib)
        grad_bias = (
            grad_logit.sum()
            + grad_total @ n_without_cues * _softplus_to_probability(_softplus(bias))
        )
        grad_leak = grad_total.sum() * _softplus_to_probability(_softplus(leak))
        return np.append(
            np.bincount(cue_idx, grad_logit[sentence_idx], len(evidence)) + penalties,
            [grad_bias, grad_leak],
        )

    parameters = np.append(
        np.full(len(evidence), -_FIRST_BIAS), [_FIRST_BIAS, _FIRST_LEAK]
    )
    moment1 = moment2 = np.zeros(len(parameters))
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(parameters[:-2], *parameters[-2:])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        parameters -= (
            _STEP_SIZE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        parameters[:-2] = np.maximum(parameters[:-2], 0)
    is_active = parameters[:-2] > 0
    return ToxicityModel(
        cues.only(is_active), parameters[:-2][is_active], *parameters[-2:]
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_mentions: int = 10_000_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the full texts of at most `max_examples` ids from `labels`, which has `doc_id` and `label` columns.

    If the texts contain more than `max_mentions` cue mentions, the weights are fitted on a sample within that limit.
    Rows with a null id or label are ignored, and conflicting labels resolve to 1. With no examples, all scores are low.
    """
    examples = materialize(
        sample_labelled_documents(documents, labels, max_examples),
        "toxicity-examples",
        compression="zstd",
    )
    cues, evidence = _select_cues(examples)
    return _fit(
        _collect_bags(examples, cues, max_examples, max_mentions),
        cues,
        evidence,
        penalty,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add the toxicity `score` from 0 to 1, `n_sentences`, and the `toxic_sentences` that reach the threshold.

    Each toxic sentence has its `start` and `length` in characters, its `score` and the `sentence` text. Every row is
    scored independently on its full text, regardless of id or duplicates. A null or empty text has no sentences, so
    its score is the leak probability. Input columns with these names are replaced, and an empty table gives no
    rows. Memory use per task is a few tens of times the size of the longest text.
    """
    return with_text_columns(
        documents, lambda texts: model.score(texts, sentence_threshold), _SCORED
    )
