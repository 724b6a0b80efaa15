"""Partition-based index for exact set-similarity joins (Deng, Li, Wen and Feng, VLDB 2015).

Similar sets differ in few elements. The element universe is hash-partitioned into segments, and each segment gets a
budget of 0, 1 or 2, with a total above the maximum number of differences. By the pigeonhole principle, some segment
then has fewer differences than its budget: its two subsets are equal, or one is the other with one element deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from sitetally.llm.arrays import (
    counts_to_bounds,
    owners,
    concat_ranges,
    row_sums,
    run_bounds,
    salt,
)

Sizes = np.ndarray | int


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold as an integer percentage. Checks use integer arithmetic, so ties are exact."""

    percent: int

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100:
            raise ValueError("the similarity must be from 50 to 100 percent")

    def links(self, overlap: Sizes, size: Sizes, other_size: Sizes) -> np.ndarray:
        return overlap * 100 >= (size + other_size - overlap) * self.percent

    def largest_partner(self, size: Sizes) -> Sizes:
        return 100 * size // self.percent

    def most_differences(self, size: Sizes, other_size: Sizes) -> Sizes:
        """Return the largest symmetric difference that two sets of these sizes can have and still meet the threshold."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    @cached_property
    def band_tops(self) -> np.ndarray:
        """Inclusive upper bound of each size band. A set's larger matches fall in its own band or the next."""
        upper_bounds = [8]
        while upper_bounds[-1] < 2**32:
            upper_bounds.append(
                max(upper_bounds[-1] * 3 // 2, self.largest_partner(upper_bounds[-1]))
            )
        return np.array(upper_bounds)


def hash_segment_subsets(
    elements: np.ndarray, bounds: np.ndarray, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each set's subset in each segment. Return the hashes, their bounds per set, and each element's subset id.

    The hash is additive, so subtracting an element from it gives the hash of the subset without that element.
    """
    sizes = np.diff(bounds)
    subset_bounds = counts_to_bounds(segment_counts)
    segment_ids = (elements >> 32) * np.repeat(
        segment_counts.astype(np.uint64), sizes
    ) >> 32
    subset_ids = np.repeat(subset_bounds[:-1], sizes) + segment_ids.view(np.int64)
    hashes = salt(concat_ranges(segment_counts << 32, segment_counts))
    np.add.at(hashes, subset_ids, elements)
    return hashes, subset_bounds, subset_ids


def allocate_segment_budget(
    equal_costs: np.ndarray, deletion_costs: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Allocate each set's budget to segments, cheapest first: 1 probes equal subsets, 2 adds 1-deletion neighbours."""
    costs = np.hstack([equal_costs, np.maximum(equal_costs, deletion_costs)])
    selected = np.empty(costs.shape, dtype=np.int8)
    np.put_along_axis(
        selected,
        costs.argsort(axis=1, kind="stable"),
        np.arange(costs.shape[1]) < budgets[:, None],
        axis=1,
    )
    return sum(np.hsplit(selected, 2))


def candidates(
    elements: np.ndarray, bounds: np.ndarray, threshold: JaccardThreshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield sets with the candidates their index probes find, which include all matches of equal or smaller size."""
    sizes = np.diff(bounds)
    element_set_ids = owners(bounds)
    budgets = threshold.most_differences(sizes, sizes) + 1
    shape = len(sizes), int(budgets.max())
    hashes, subset_bounds, subset_ids = hash_segment_subsets(
        elements, bounds, np.full(*shape)
    )
    subset_set_ids = owners(subset_bounds)

    # Each distinct hash has two inverted lists: sets with exactly that subset, and sets with one extra element.
    codes, uniques = pd.factorize(np.append(hashes, hashes[subset_ids] - elements))
    equal_lists, smaller_lists = np.split(2 * codes, [len(hashes)])
    larger_lists = equal_lists + 1
    list_ids = np.append(equal_lists, smaller_lists + 1)
    postings = np.append(subset_set_ids, element_set_ids)[np.argsort(list_ids)]
    lengths = np.bincount(list_ids, minlength=2 * len(uniques))
    list_starts = counts_to_bounds(lengths)

    deletion_costs = lengths[larger_lists] + np.bincount(
        subset_ids, lengths[smaller_lists], len(hashes)
    )
    allocation = allocate_segment_budget(
        (lengths[equal_lists] - 1).reshape(shape),
        deletion_costs.reshape(shape),
        budgets,
    ).ravel()
    probe_lists = np.concatenate([equal_lists, larger_lists, smaller_lists])
    probe_mask = np.concatenate(
        [
            (allocation >= 1) & (lengths[equal_lists] > 1),
            allocation == 2,
            allocation[subset_ids] == 2,
        ]
    )
    probe_mask &= lengths[probe_lists] > 0
    query_ids = np.concatenate([subset_set_ids, subset_set_ids, element_set_ids])[
        probe_mask
    ]
    probe_lists = probe_lists[probe_mask]
    order = np.argsort(query_ids)
    for start, end in pairwise(run_bounds(query_ids[order]).tolist()):
        query_lists = probe_lists[order[start:end]]
        is_candidate = np.zeros(len(sizes), dtype=bool)
        is_candidate[
            postings[concat_ranges(list_starts[query_lists], lengths[query_lists])]
        ] = True
        yield query_ids[order[start]], np.flatnonzero(is_candidate)


def parity_sketches(elements: np.ndarray, bounds: np.ndarray, words: int) -> np.ndarray:
    """Build a parity sketch per set: a row of 64-bit words in which each element flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of their sets' symmetric difference,
    regardless of how many elements the sets share.
    """
    sketches = np.zeros((len(bounds) - 1) * words, dtype=np.uint64)
    word_idx = owners(bounds) * words + ((elements >> 6) % words).view(np.int64)
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (elements & 63))
    return sketches.reshape(-1, words)


def iter_verified_pairs(
    elements: np.ndarray,
    bounds: np.ndarray,
    threshold: JaccardThreshold,
    pair_filter: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set, matches of equal or smaller size, similarities). `pair_filter` selects the pairs to verify."""
    sizes = np.diff(bounds)
    codes, uniques = pd.factorize(elements)
    # A set's overlap with any one set is bounded by its overlap with the union of all other sets.
    max_overlap = row_sums(np.bincount(codes)[codes] > 1, bounds)
    eligible = np.flatnonzero(
        threshold.links(max_overlap, sizes, np.maximum(max_overlap, sizes.min()))
    )
    if len(eligible) < 2:
        return
    eligible_elements = elements[concat_ranges(bounds[eligible], sizes[eligible])]
    in_query = np.zeros(len(uniques), dtype=bool)
    median_size = int(np.median(sizes[eligible]))
    sketches = parity_sketches(
        elements, bounds, threshold.most_differences(median_size, median_size) // 4 + 1
    )
    for query_idx, candidate_idx in candidates(
        eligible_elements, counts_to_bounds(sizes[eligible]), threshold
    ):
        query = eligible[query_idx]
        others = eligible[candidate_idx]
        others = others[
            (others != query)
            & (sizes[others] <= sizes[query])
            & pair_filter(query, others)
        ]
        others = others[
            threshold.links(
                np.minimum(max_overlap[query], max_overlap[others]),
                sizes[query],
                sizes[others],
            )
        ]
        hamming_distances = np.bitwise_count(sketches[others] ^ sketches[query]).sum(
            axis=1, dtype=np.int64
        )
        others = others[
            hamming_distances <= threshold.most_differences(sizes[query], sizes[others])
        ]
        if not len(others):
            continue
        query_codes = codes[bounds[query] : bounds[query + 1]]
        in_query[query_codes] = True
        overlap = row_sums(
            in_query[codes[concat_ranges(bounds[others], sizes[others])]],
            counts_to_bounds(sizes[others]),
        )
        in_query[query_codes] = False
        is_match = threshold.links(overlap, sizes[query], sizes[others])
        if is_match.any():
            yield query, others[is_match], (
                overlap / (sizes[query] + sizes[others] - overlap)
            )[is_match]


def merge_similar_sets(
    elements: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    threshold: JaccardThreshold,
) -> np.ndarray:
    """Merge the `labels` of similar sets, keeping the smallest. Sets that already share a label are not compared."""
    labels = labels.copy()
    for query, matches, _ in iter_verified_pairs(
        elements, bounds, threshold, lambda i, others: labels[others] != labels[i]
    ):
        labels_to_merge = labels[np.append(matches, query)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
