"""Vectorized marginalization over all segmentations of words into pieces from a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import sentencepiece

from sitetally.llm.arrays import owners, row_sums, run_bounds

_WORD_START = "▁"


class PieceTrie:
    """A trie of UTF-8 subword pieces. All single bytes are included as a fallback, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        transitions: dict[int, int] = {}
        final_states = []
        for piece in self.pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            final_states.append(state)
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[final_states] = np.arange(len(self.pieces))

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceTrie:
        """Load a SentencePiece vocabulary, replacing the word-start marker with a space. Scores are ignored."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        regular_ids = (
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        )
        return cls(
            model.id_to_piece(i).replace(_WORD_START, " ").encode() for i in regular_ids
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def occurrences(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start offset, length and piece id of every match within a single word, shortest first."""
        starts = np.arange(len(data))
        state = np.zeros(len(data), dtype=np.int64)
        matches = []
        remaining_bytes = np.repeat(bounds[1:], np.diff(bounds)) - starts
        while len(starts):
            length = len(matches) + 1
            state = self._steps.get_indexer(state << 8 | data[starts + length - 1]) + 1
            piece_ids = self._piece_at[state]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[matched], np.full(len(matched), length), piece_ids[matched])
            )
            active = np.flatnonzero((state > 0) & (remaining_bytes[starts] > length))
            starts, state = starts[active], state[active]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation lattice for a batch of words, with byte boundaries as nodes and pieces as edges.

    Words are split at boundaries that no piece spans. This leaves the results unchanged and keeps scripts written
    without spaces fast. Edges are grouped into steps: the edges in a step share no nodes and depend only on earlier
    steps.
    """

    def __init__(self, pieces: PieceTrie, data: np.ndarray, bounds: np.ndarray) -> None:
        start, length, piece_ids = pieces.occurrences(data, bounds)
        max_end = np.zeros(len(data), dtype=np.int64)
        np.maximum.at(max_end, start, start + length)
        split_points = np.flatnonzero(
            np.append(0, np.maximum.accumulate(max_end)) == np.arange(len(data) + 1)
        )
        self._word_parts = np.searchsorted(split_points, bounds)
        self._first_nodes = split_points[:-1] + np.arange(len(split_points) - 1)
        self._last_nodes = self._first_nodes + np.diff(split_points)

        part_ids = owners(split_points)[start]
        end = start + length - split_points[part_ids]
        order = np.argsort(end.astype(np.min_scalar_type(end.max())), kind="stable")
        self._part, self._piece, length = (
            part_ids[order],
            piece_ids[order],
            length[order],
        )
        self._source = start[order] + self._part
        self._target = self._source + length
        self._steps = [
            slice(*step) for step in pairwise(run_bounds(end[order], length).tolist())
        ]

    def _sweep(
        self, log_probabilities: np.ndarray, backward: bool = False
    ) -> np.ndarray:
        """Compute the forward (or backward) log-probability for each node and model, summed over all paths."""
        source, target = (
            (self._target, self._source) if backward else (self._source, self._target)
        )
        node_scores = np.full(
            (self._last_nodes[-1] + 1, *log_probabilities.shape[1:]), -np.inf
        )
        node_scores[self._last_nodes if backward else self._first_nodes] = 0
        for step in reversed(self._steps) if backward else self._steps:
            path_scores = node_scores.take(
                source[step], axis=0
            ) + log_probabilities.take(self._piece[step], axis=0)
            node_scores[target[step]] = np.logaddexp(
                node_scores.take(target[step], axis=0), path_scores
            )
        return node_scores

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm on (pieces, models) log-probabilities, returning a (words, models) array."""
        part_scores = self._sweep(log_probabilities)[self._last_nodes]
        return np.column_stack(
            [
                row_sums(model_scores, self._word_parts, float)
                for model_scores in part_scores.T
            ]
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute one model's expected piece counts with the forward-backward algorithm, weighted by `word_counts`."""
        forward = self._sweep(log_probabilities)
        backward = self._sweep(log_probabilities, backward=True)
        edge_scores = (
            forward[self._source]
            + log_probabilities[self._piece]
            + backward[self._target]
        )
        posteriors = np.exp(edge_scores - forward[self._last_nodes][self._part])
        weights = posteriors * word_counts[owners(self._word_parts)][self._part]
        return np.bincount(self._piece, weights, len(log_probabilities))
