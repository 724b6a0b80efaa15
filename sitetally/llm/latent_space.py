"""Latent semantic analysis of passages, using a distributed randomized SVD (Halko, Martinsson and Tropp, 2011).

A passage is two adjacent blocks of BLOCK_WORDS words, so passages overlap by half. A short passage is two adjacent
half blocks. Words are hashed into TERM_BUCKETS terms, which bounds the size of every collected or broadcast array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitetally.llm.arrays import (
    counts_to_bounds,
    from_binary,
    owners,
    concat_ranges,
    unique_per_row,
    to_binary,
)
from sitetally.llm.tasks import slices, summed, with_text_columns
from sitetally.llm.texts import extract_search_terms

TERM_BUCKETS = 1 << 18
HALF_WORDS = 8
BLOCK_WORDS = 2 * HALF_WORDS
OVERSAMPLING, POWER_ITERATIONS = 8, 2
_PADDING = TERM_BUCKETS
_BLOCKS_AT_ONCE = 512
_ROWS_IN_A_PART = 128
# Fitting reads matrix rows in random order. A panel of this many columns fits in the CPU cache, unlike the full matrix.
_PANEL_COLUMNS = 8


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Return each 64-bit hash modulo TERM_BUCKETS, using a bit mask to avoid a division."""
    return hashes.view(np.int64) & TERM_BUCKETS - 1


def _gather_and_sum(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row of indices in `rows`, sum the corresponding rows of `matrix`."""
    sums = np.empty((len(rows), matrix.shape[1]), dtype=matrix.dtype)
    for start in range(0, len(rows), _BLOCKS_AT_ONCE):
        chunk, (first, *rest) = (
            sums[start:][:_BLOCKS_AT_ONCE],
            rows[start:][:_BLOCKS_AT_ONCE].T,
        )
        chunk[:] = matrix.take(first, axis=0)
        for indices in rest:
            chunk += matrix.take(indices, axis=0)
    return sums


def _make_ragged_gather_sum(
    rows: np.ndarray, counts: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies a ragged version of `_gather_and_sum` to any matrix.

    `rows` holds concatenated segments of row indices, with lengths `counts`. Long segments are summed in chunks.
    """
    if counts.max(initial=0) > _ROWS_IN_A_PART:
        num_chunks = -(-counts // _ROWS_IN_A_PART)
        sizes = np.minimum(
            np.repeat(counts, num_chunks)
            - concat_ranges(0, num_chunks) * _ROWS_IN_A_PART,
            _ROWS_IN_A_PART,
        )
        sum_rows = _make_ragged_gather_sum(rows, sizes)
        sum_chunks = _make_ragged_gather_sum(np.arange(len(sizes)), num_chunks)
        return lambda matrix: sum_chunks(sum_rows(matrix))
    longest_first = np.argsort(-counts.astype(np.int16), kind="stable")
    starts = counts_to_bounds(counts)[longest_first]
    inverse_order = np.empty_like(longest_first)
    inverse_order[longest_first] = np.arange(len(counts))
    active_counts = np.searchsorted(
        -counts[longest_first], -np.arange(counts.max(initial=0))
    )
    step_indices = [
        rows.take(starts[:num_active] + step)
        for step, num_active in enumerate(active_counts.tolist())
    ]

    def gather_sum(matrix: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(counts), matrix.shape[1]), dtype=matrix.dtype)
        for indices in step_indices:
            sums[: len(indices)] += matrix.take(indices, axis=0, mode="clip")
        return sums.take(inverse_order, axis=0, mode="clip")

    return gather_sum


class Passages:
    """The passages of a batch of texts. Passage `i` spans block `first_block[i]` and the next, in text `text[i]`.

    Terms are deduplicated within each block, so that a repeated word cannot dominate the words around it.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = extract_search_terms(texts)
        self.words = words.hashes()
        self.word_bounds = words.bounds
        word_counts = np.diff(words.bounds)
        block_counts = np.maximum(-(-word_counts // BLOCK_WORDS), 2) * (word_counts > 0)
        block_bounds = counts_to_bounds(block_counts)
        passage_counts = np.maximum(block_counts - 1, 0)
        terms = np.full(block_bounds[-1] * BLOCK_WORDS, _PADDING, dtype=np.int32)
        terms[concat_ranges(block_bounds[:-1] * BLOCK_WORDS, word_counts)] = (
            hashes_to_terms(self.words)
        )
        self.terms = terms.reshape(-1, BLOCK_WORDS)
        sorted_terms, positions = np.divmod(
            np.sort(self.terms * BLOCK_WORDS + np.arange(BLOCK_WORDS, dtype=np.int32)),
            BLOCK_WORDS,
        )
        block_idx, duplicate_idx = np.nonzero(
            sorted_terms[:, 1:] == sorted_terms[:, :-1]
        )
        self.terms[block_idx, positions[block_idx, duplicate_idx + 1]] = _PADDING
        self.text = owners(counts_to_bounds(passage_counts))
        self.first_block = concat_ranges(block_bounds[:-1], passage_counts)
        self.first_word = concat_ranges(0, passage_counts) * BLOCK_WORDS
        self.half_bounds = 2 * block_bounds

    def half_sums(self, row_of_term: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """For each half block, sum the rows of `matrix` that correspond to its terms."""
        return _gather_and_sum(matrix, row_of_term[self.terms].reshape(-1, HALF_WORDS))

    def sums(self, half_sums: np.ndarray) -> np.ndarray:
        """Aggregate `half_sums` into one sum per passage."""
        block_sums = half_sums[::2] + half_sums[1::2]
        return (block_sums[:-1] + block_sums[1:])[self.first_block]


class PassageEmbeddings(NamedTuple):
    """Passage `vectors` with their L2 norms (`lengths`, never zero), `text` indices and `first_word` offsets."""

    vectors: np.ndarray
    lengths: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    def only(self, kept: np.ndarray) -> PassageEmbeddings:
        return PassageEmbeddings(*(column[kept] for column in self))


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings. A term's row of `vectors` is its singular vector components times IDF over the singular values.

    Row 0 is all zeros and represents out-of-vocabulary terms.
    """

    row_of_term: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> Iterator[PassageEmbeddings]:
        """Yield embeddings of the passages, then of the short passages. Those with no known terms get a zero vector."""

        def make_embeddings(
            vectors: np.ndarray, text: np.ndarray, first_word: np.ndarray
        ) -> PassageEmbeddings:
            return PassageEmbeddings(
                vectors,
                np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-12),
                text,
                first_word,
            )

        half_sums = passages.half_sums(self.row_of_term, self.vectors)
        bounds = passages.half_bounds
        yield make_embeddings(
            passages.sums(half_sums), passages.text, passages.first_word
        )
        short_vectors = half_sums[:-1] + half_sums[1:]
        first_word = concat_ranges(0, np.diff(bounds)) * HALF_WORDS
        short_vectors[first_word[1:] == 0] = 0
        yield make_embeddings(short_vectors, owners(bounds)[:-1], first_word[:-1])


def with_term_blocks(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with the `terms` of its `Passages`. Already converted input is returned unchanged.

    Materialize the result to tokenize the texts only once across all passes of a fit.
    """

    def tokenize(batch: pa.Array) -> list[pa.Array]:
        passages = Passages(batch)
        return [to_binary(passages.terms.ravel(), passages.half_bounds * HALF_WORDS)]

    return (
        with_text_columns(texts, tokenize, "terms binary").drop("text")
        if "text" in texts.columns
        else texts
    )


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's document frequency and the number of texts. Accepts raw texts or `with_term_blocks` output."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(TERM_BUCKETS + 1, dtype=np.int64)
        num_texts = 0
        for batch in slices(batches, "terms"):
            np.add.at(
                counts, unique_per_row(*from_binary(batch["terms"], np.int32))[0], 1
            )
            num_texts += len(batch)
        return np.append(counts[:_PADDING], num_texts)

    counts = summed(
        with_term_blocks(texts).select("terms"), count_partition, (TERM_BUCKETS + 1,)
    )
    return counts[:-1], int(counts[-1])


def fit_latent_space(
    texts: DataFrame, terms: np.ndarray, idf: np.ndarray, rank: int
) -> LatentSpace:
    """Compute the leading right singular vectors of the passages' TF-IDF matrix A over the given terms.

    Each passage is scaled to the `weight` of its text. A is never materialized: each task computes its share of A'A
    times a thin matrix, and only that product is collected and orthogonalized. `texts` may also be the output of
    `with_term_blocks`.
    """
    row_of_term = np.zeros(TERM_BUCKETS + 1, dtype=np.int32)
    row_of_term[terms] = np.arange(1, len(terms) + 1)
    row_idf = np.append(0, idf[terms])[:, None]
    squared_idf = np.square(row_idf.ravel())
    blocks = with_term_blocks(texts).select("terms", col("weight").cast("double"))

    def run_pass(
        product_fn: Callable[..., np.ndarray], basis: np.ndarray, shape: tuple[int, ...]
    ) -> np.ndarray:
        split_points = range(_PANEL_COLUMNS, basis.shape[1], _PANEL_COLUMNS)
        panels = [
            panel.astype(np.float32, order="C")
            for panel in np.hsplit(basis * row_idf, split_points)
        ]

        def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            product = np.zeros(shape)
            for batch in slices(batches, "terms"):
                term_ids, bounds = from_binary(batch["terms"], np.int32)
                rows = row_of_term.take(term_ids).reshape(-1, BLOCK_WORDS)
                text_idx = owners(bounds // BLOCK_WORDS)
                weight = batch["weight"].to_numpy()[text_idx[:-1]] * (
                    text_idx[:-1] == text_idx[1:]
                )
                product += product_fn(
                    _TermCountMatrix(rows, weight, squared_idf), panels
                )
            return product

        return summed(blocks, multiply_partition, shape)

    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(row_idf), rank + OVERSAMPLING))
    ).Q
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(
            run_pass(_TermCountMatrix.gram_times, basis, basis.shape) * row_idf
        ).Q
    projected = run_pass(_TermCountMatrix.gram_between, basis, (basis.shape[1],) * 2)
    eigenvalues, eigenvectors = (
        factor[..., ::-1][..., :rank] for factor in np.linalg.eigh(projected)
    )
    singular_values = np.sqrt(np.maximum(eigenvalues, 0))
    # Without this whitening, the few components of the most frequent words would make all passages look similar.
    vectors = basis @ eigenvectors * row_idf / np.maximum(singular_values, 1)
    return LatentSpace(row_of_term, vectors.astype(np.float32), singular_values)


class _TermCountMatrix:
    """Sparse matrix C of term counts for each pair of adjacent blocks in `rows`.

    The diagonal matrix S scales each pair to its `weight`. Methods multiply by a matrix M given as column panels.
    """

    def __init__(
        self, rows: np.ndarray, weight: np.ndarray, squared_idf: np.ndarray
    ) -> None:
        nonzero_idx = np.flatnonzero(rows != 0)
        row = rows.take(nonzero_idx).astype(np.intp)
        block = nonzero_idx // BLOCK_WORDS
        self._by_block = row, np.bincount(block, minlength=len(rows))
        squared_norms = np.bincount(block, squared_idf.take(row), len(rows))
        row_order = np.argsort(
            row.astype(np.min_scalar_type(len(squared_idf))), kind="stable"
        )
        row = row.take(row_order)
        block = block.take(row_order)
        self._by_row = block, np.bincount(row, minlength=len(squared_idf))
        # A term that occurs in both blocks counts four times in the squared norm of the passage's TF-IDF vector.
        in_both = np.flatnonzero((row[:-1] == row[1:]) & (np.diff(block) == 1))
        cross_terms = np.bincount(
            block[in_both], squared_idf[row[in_both]], len(weight)
        )
        self._scale = (
            weight
            / np.maximum(
                squared_norms[:-1] + squared_norms[1:] + 2 * cross_terms, 1e-12
            )
        ).astype(np.float32)

    def _times(
        self, panels: list[np.ndarray], scale: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the panels of CM with their rows scaled, padded with a row of zeros at each end."""
        gather_sum = _make_ragged_gather_sum(*self._by_block)
        scales = np.repeat(scale[:, None], _PANEL_COLUMNS, axis=1)
        for block_sums in map(gather_sum, panels):
            passages = np.zeros(
                (len(block_sums) + 1, block_sums.shape[1]), dtype=block_sums.dtype
            )
            np.multiply(
                block_sums[:-1] + block_sums[1:],
                scales[:, : block_sums.shape[1]],
                out=passages[1:-1],
            )
            yield passages

    def gram_times(self, panels: list[np.ndarray]) -> np.ndarray:
        """Compute C'SCM."""
        gather_sum = _make_ragged_gather_sum(*self._by_row)
        return np.hstack(
            [
                gather_sum(passages[:-1] + passages[1:])
                for passages in self._times(panels, self._scale)
            ]
        )

    def gram_between(self, panels: list[np.ndarray]) -> np.ndarray:
        """Compute M'C'SCM, which avoids projecting the passages back into term space."""
        passages = np.hstack(list(self._times(panels, np.sqrt(self._scale))))
        return passages.T @ passages
