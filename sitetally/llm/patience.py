"""Patience diff and common-block detection for two sequences of line hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Match = tuple[int, int]
# Number of extra lines after a moved run to include when realigning it.
_REACH = 8


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of matches whose second positions increase, using patience sorting."""
    pile_tops: list[int] = []
    top_indices: list[int] = []
    predecessors: list[int] = []
    for idx, (_, position) in enumerate(matches):
        pile = bisect_left(pile_tops, position)
        pile_tops[pile : pile + 1], top_indices[pile : pile + 1] = [position], [idx]
        predecessors.append(top_indices[pile - 1] if pile else -1)
    subsequence = []
    idx = top_indices[-1] if top_indices else -1
    while idx >= 0:
        subsequence.append(matches[idx])
        idx = predecessors[idx]
    return subsequence[::-1]


def _unique_line_positions(
    lines: Sequence[int], start: int, end: int
) -> dict[int, int]:
    counts = Counter(lines[start:end])
    return {
        lines[position]: position
        for position in range(start, end)
        if counts[lines[position]] == 1
    }


def patience_diff(left: Sequence[int], right: Sequence[int]) -> list[Match]:
    """Return the (left, right) positions of matching lines, increasing on both sides.

    The common prefix and suffix are matched first. Lines that are unique on both sides then anchor the alignment, and
    the gaps between anchors are diffed in the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        right_unique = _unique_line_positions(right, j, j_end)
        unique_matches = [
            (pos, right_unique[line])
            for line, pos in _unique_line_positions(left, i, i_end).items()
            if line in right_unique
        ]
        for left_pos, right_pos in _longest_increasing_subsequence(unique_matches):
            matches.append((left_pos, right_pos))
            gaps.append((i, left_pos, j, right_pos))
            i, j = left_pos + 1, right_pos + 1
        if unique_matches:
            gaps.append((i, i_end, j, j_end))
    return sorted(matches)


def iter_aligned_blocks(
    later: Sequence[int], earlier: Sequence[int], max_gap: int
) -> Iterator[list[int]]:
    """Yield the matched positions in `later`, grouped into blocks where at most `max_gap` consecutive lines differ."""
    block: list[int] = []
    prev_match = 0, 0
    for match in patience_diff(later, earlier):
        if (
            block
            and max(match[0] - prev_match[0], match[1] - prev_match[1]) > max_gap + 1
        ):
            yield block
            block = []
        block.append(match[0])
        prev_match = match
    if block:
        yield block


def find_common_lines(
    later: Sequence[int],
    earlier: Sequence[int],
    line_sizes: Sequence[int],
    shared_runs: Iterable[tuple[int, int, int]],
    min_size: int,
    max_gap: int,
) -> set[int]:
    """Return the positions in `later` from the `iter_aligned_blocks` blocks whose `line_sizes` sum to at least `min_size`.

    A single alignment cannot capture moved or repeated blocks, so any of the `shared_runs` that is not fully covered
    is diffed again from its start. Each run is given as (start in `later`, end in `later`, start in `earlier`).
    """
    common: set[int] = set()

    def align(start: int, end: int, other: Sequence[int]) -> None:
        for block in iter_aligned_blocks(later[start:end], other, max_gap):
            if sum(line_sizes[start + offset] for offset in block) >= min_size:
                common.update(start + offset for offset in block)

    align(0, len(later), earlier)
    for start, end, earlier_start in shared_runs:
        if not common.issuperset(range(start, end)):
            align(
                start,
                end + _REACH,
                earlier[earlier_start : earlier_start + end - start + _REACH],
            )
    return common
