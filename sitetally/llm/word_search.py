"""Filters that locate candidate matches for many phrases in texts, with no false negatives. Words are given as hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from sitetally.llm.arrays import (
    counts_to_bounds,
    owners,
    batch_slices,
    concat_ranges,
    unique_per_row,
    row_sums,
    run_start_mask,
)
from sitetally.llm.latent_space import TERM_BUCKETS, hashes_to_terms
from sitetally.llm.texts import ngram_hashes

_HITS_AT_ONCE = 1 << 19
_PLACE_BITS = 32
_MARKS_AT_ONCE = TERM_BUCKETS // 8


def _flatten_phrases(phrases: Sequence[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    words = np.array([word for phrase in phrases for word in phrase], dtype=np.uint64)
    return words, counts_to_bounds(
        np.array([len(phrase) for phrase in phrases], dtype=np.int64)
    )


def _used_term_mask(hashes: np.ndarray) -> np.ndarray:
    mask = np.zeros(TERM_BUCKETS, dtype=bool)
    mask[hashes_to_terms(hashes)] = True
    return mask


class _PhraseHashSets:
    """A set of hashes for each phrase."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray) -> None:
        self._hashes, self._bounds = unique_per_row(hashes, bounds)
        self._phrase = owners(self._bounds)
        self._in_use = _used_term_mask(hashes)

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the phrase index and position in `hashes` of every match, in ascending order, in batches of phrases."""
        positions = np.flatnonzero(self._in_use.take(hashes_to_terms(hashes)))
        positions = positions[np.argsort(hashes[positions])]
        starts, ends = (
            np.searchsorted(hashes[positions], self._hashes, side)
            for side in ("left", "right")
        )
        counts = ends - starts
        for batch in batch_slices(row_sums(counts, self._bounds), _HITS_AT_ONCE):
            entries = slice(self._bounds[batch.start], self._bounds[batch.stop])
            phrase_idx = np.repeat(self._phrase[entries], counts[entries])
            packed = np.sort(
                phrase_idx << _PLACE_BITS
                | positions[concat_ranges(starts[entries], counts[entries])]
            )
            yield phrase_idx, packed & (1 << _PLACE_BITS) - 1


class WordOverlapCounter:
    """Computes an upper bound on how many of a phrase's words occur in a window, in any order."""

    def __init__(self, phrases: Sequence[list[int]]) -> None:
        words, bounds = _flatten_phrases(phrases)
        self._terms = hashes_to_terms(words)
        self._starts = bounds[:-1]
        self.lengths = np.diff(bounds)

    def at_most(
        self,
        phrase_idx: np.ndarray,
        blocks: np.ndarray,
        first: np.ndarray,
        spans: np.ndarray,
    ) -> np.ndarray:
        """Return the upper bound for each `phrase_idx[i]` in the `spans[i]` term blocks from `blocks[first[i]]` on."""
        counts = np.empty(len(phrase_idx), dtype=np.int64)
        starts = self._starts[phrase_idx]
        lengths = self.lengths[phrase_idx]
        for batch in batch_slices(spans * blocks.shape[1] + lengths, _MARKS_AT_ONCE):
            # The windows share one bitmap, so each shifts its terms by a different offset.
            shift = np.arange(batch.stop - batch.start)
            bitmap = np.zeros(TERM_BUCKETS + len(shift), dtype=bool)
            window_terms = blocks.take(
                concat_ranges(first[batch], spans[batch]), axis=0
            ).ravel()
            bitmap[window_terms + shift.repeat(spans[batch] * blocks.shape[1])] = True
            phrase_terms = self._terms.take(
                concat_ranges(starts[batch], lengths[batch])
            )
            counts[batch] = row_sums(
                bitmap.take(phrase_terms + shift.repeat(lengths[batch])),
                counts_to_bounds(lengths[batch]),
            )
        return counts


class RareWordIndex:
    """Finds every window of `widths[i]` words with `min_overlap[i]` of phrase `i`'s words, plus some false positives.

    A window missing at most m of a phrase's words contains q of any m + q of them, so only the rarest m + q are
    looked up. The quorum q affects only the amount of work, never which true matches are found.
    """

    def __init__(
        self,
        phrases: Sequence[list[int]],
        min_overlap: np.ndarray,
        widths: np.ndarray,
        idf: np.ndarray,
    ) -> None:
        words, bounds = _flatten_phrases(phrases)
        max_missing = np.diff(bounds) - min_overlap
        self._widths = widths
        self._quorums = np.minimum(min_overlap, 3 + min_overlap // 6)
        counts = (max_missing + self._quorums) * (max_missing >= 0)
        rarest_first = words[np.lexsort((-idf[hashes_to_terms(words)], owners(bounds)))]
        self._rare = _PhraseHashSets(
            rarest_first[concat_ranges(bounds[:-1], counts)], counts_to_bounds(counts)
        )

    def windows(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, phrase index, first window start, last window start) for each run of candidate windows."""
        for phrase_idx, positions in self._rare.hits(words):
            quorum_idx = np.arange(len(positions)) + self._quorums[phrase_idx] - 1
            end = positions.take(quorum_idx, mode="clip") + 1
            has_quorum = (quorum_idx < len(positions)) & (
                phrase_idx.take(quorum_idx, mode="clip") == phrase_idx
            )
            candidates = np.flatnonzero(
                has_quorum & (end - positions <= self._widths[phrase_idx])
            )
            phrase_idx = phrase_idx[candidates]
            last = positions[candidates]
            end = end[candidates]
            text_idx = np.searchsorted(bounds, last, side="right") - 1
            first = np.maximum(end - self._widths[phrase_idx], bounds[text_idx])
            is_start = run_start_mask(phrase_idx, text_idx) | (first > np.roll(last, 1))
            text_idx = text_idx[is_start]
            is_end = np.roll(is_start, -1)
            matches = (
                text_idx,
                phrase_idx[is_start],
                first[is_start] - bounds[text_idx],
                last[is_end] - bounds[text_idx],
            )
            yield from zip(*(column.tolist() for column in matches))


class QuoteIndex:
    """Finds every text that contains `width` consecutive words of a phrase."""

    def __init__(self, phrases: Sequence[list[int]], width: int) -> None:
        words, bounds = _flatten_phrases(
            [phrase if len(phrase) >= width else [] for phrase in phrases]
        )
        self._width = width
        self._grams = _PhraseHashSets(*ngram_hashes(words, bounds, width))
        self._in_use = _used_term_mask(words)

    def _stretches(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of `width` or more consecutive words from the phrase vocabulary."""
        in_vocab = np.append(
            self._in_use.take(hashes_to_terms(words)), np.zeros(self._width, dtype=bool)
        )
        is_candidate = in_vocab[: len(words)].copy()
        in_vocab[bounds] = False
        for offset in range(1, self._width):
            is_candidate &= in_vocab[offset : offset + len(words)]
        edges = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        return edges[::2], edges[1::2] - edges[::2] + self._width - 1

    def quotes(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, phrase index, first n-gram start, last n-gram start) for each matching text and phrase."""
        starts, lengths = self._stretches(words, bounds)
        ngrams, _ = ngram_hashes(
            words.take(concat_ranges(starts, lengths)),
            counts_to_bounds(lengths),
            self._width,
        )
        positions = concat_ranges(starts, lengths - self._width + 1)
        for phrase_idx, ngram_idx in self._grams.hits(ngrams):
            text_idx = np.searchsorted(bounds, positions[ngram_idx], side="right") - 1
            is_start = run_start_mask(phrase_idx, text_idx)
            offsets = positions[ngram_idx] - bounds[text_idx]
            matches = (
                text_idx[is_start],
                phrase_idx[is_start],
                offsets[is_start],
                offsets[np.roll(is_start, -1)],
            )
            yield from zip(*(column.tolist() for column in matches))
