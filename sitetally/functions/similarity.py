"""Four string similarity scores from 0 to 100, based on the longest common subsequence (LCS).

Spark has no built-in LCS function (`levenshtein` is a different metric), so the scores are computed in Python on
Arrow batches. All scores are symmetric, and are 0 if either string is null or empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sitetally.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_SCORE = 100

_TOKEN = re.compile(r"[^\W_]+")


def _char_position_masks(text: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the text."""
    char_masks: dict[str, int] = {}
    for index, char in enumerate(text):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    return char_masks


def _bit_parallel_lcs(masks: list[int], width: int) -> int:
    """Compute the LCS length (Hyyrö, *Bit-Parallel LCS-length Computation Revisited*, 2004)."""
    full_mask = unmatched = (1 << width) - 1
    for mask in masks:
        matches = unmatched & mask
        unmatched = (unmatched + matches) | (unmatched - matches)
    return width - (unmatched & full_mask).bit_count()


def lcs_length(left: str, right: str) -> int:
    """Return the length of the longest common subsequence."""
    if left == right:
        return len(left)
    char_masks = _char_position_masks(left)
    return _bit_parallel_lcs(
        [char_masks[char] for char in right if char in char_masks], len(left)
    )


def best_window_lcs_length(left: str, right: str) -> int:
    """Return the maximum `lcs_length` between the shorter string and any equal-length substring of the longer."""
    shorter, longer = sorted((left, right), key=len)
    width = len(shorter)
    if shorter in longer:
        return width
    char_masks = _char_position_masks(shorter)
    masks = [char_masks.get(char, 0) for char in longer]
    best_lcs = start = 0
    while start + width <= len(longer):
        window_lcs = _bit_parallel_lcs(masks[start : start + width], width)
        best_lcs = max(best_lcs, window_lcs)
        # Sliding by one character adds at most 1 to the LCS length, so skip windows that cannot beat the best.
        start += best_lcs - window_lcs + 1
    return best_lcs


def _ratio_from_lcs(lcs_len: int, total_length: int) -> int:
    """Return 200 * lcs_len / total_length, rounded half up using integer arithmetic."""
    return (400 * lcs_len + total_length) // (2 * total_length) if lcs_len else 0


def _ratio(left: str, right: str) -> int:
    """Return the percentage of both strings covered by their LCS. Case-sensitive."""
    return _ratio_from_lcs(lcs_length(left, right), len(left) + len(right))


def _partial_ratio(left: str, right: str) -> int:
    """Return the best ratio between the shorter string and any equal-length substring of the longer."""
    return _ratio_from_lcs(
        best_window_lcs_length(left, right), 2 * min(len(left), len(right))
    )


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(text.lower())


def _token_sort_ratio(left: str, right: str) -> int:
    """Return the ratio ignoring case, punctuation and word order."""
    return _ratio(" ".join(sorted(_tokenize(left))), " ".join(sorted(_tokenize(right))))


def _token_set_ratio(left: str, right: str) -> int:
    """Return a score that tolerates extra words: 100 if one string's tokens are a subset of the other's.

    Each string is rebuilt as the shared tokens followed by its remaining tokens. The score is the best pairwise
    ratio among the shared tokens and the two rebuilt strings.
    """
    left_tokens = set(_tokenize(left))
    right_tokens = set(_tokenize(right))
    shared_tokens = sorted(left_tokens & right_tokens)
    left_text = " ".join(shared_tokens + sorted(left_tokens - right_tokens))
    right_text = " ".join(shared_tokens + sorted(right_tokens - left_tokens))
    # The shared tokens are a prefix of both strings, so their LCS with the shorter one is the prefix itself.
    shared_length = len(" ".join(shared_tokens))
    shared_ratio = _ratio_from_lcs(
        shared_length, shared_length + min(len(left_text), len(right_text))
    )
    return (
        MAX_SCORE
        if shared_ratio == MAX_SCORE
        else max(shared_ratio, _ratio(left_text, right_text))
    )


def _best_ratio(left: str, right: str) -> int:
    """Return the maximum of the four scores."""
    best_score = 0
    for scorer in (_token_set_ratio, _partial_ratio, _token_sort_ratio, _ratio):
        if best_score < MAX_SCORE:
            best_score = max(best_score, scorer(left, right))
    return best_score


def _make_column_scorer(
    scorer: Callable[[str, str], int],
) -> Callable[[Column, Column], Column]:
    def score_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        cached_scorer = cache(scorer)
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [cached_scorer(a, b) if a and b else 0 for a, b in pairs], pa.int32()
        )

    def score_columns(left: Column, right: Column) -> Column:
        return arrow_udf(score_batch, "int")(left, right)

    return score_columns


ratio = _make_column_scorer(_ratio)
partial_ratio = _make_column_scorer(_partial_ratio)
token_sort_ratio = _make_column_scorer(_token_sort_ratio)
token_set_ratio = _make_column_scorer(_token_set_ratio)
best_ratio = _make_column_scorer(_best_ratio)

SCORERS = {
    "ratio": ratio,
    "partial": partial_ratio,
    "token_sort": token_sort_ratio,
    "token_set": token_set_ratio,
}
