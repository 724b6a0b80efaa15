"""Vectorized extraction and hashing of words, lines and n-grams from the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitetally.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    row_sums,
    salt,
    to_binary,
)

NEWLINE, SPACE = ord("\n"), ord(" ")
_WORD_BYTES = 8
# A term ends after each Chinese or Japanese character, and after each Thai, Lao, Tibetan, Myanmar or Khmer
# letter whose code point is a multiple of four. Full-width punctuation also ends a term.
_IDEOGRAPH = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_ALPHABETS = (*range(0x0E00, 0x10A0), *range(0x1780, 0x1800))
_TERM_BOUNDARY_LETTER = (
    f"[{''.join(chr(code) for code in _ALPHABETS if code % 4 == 0)}]"
)
_FULLWIDTH_PUNCTUATION = (
    r"[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_WORD_BYTES + 1)], dtype=np.uint64
)


class Spans(NamedTuple):
    """Byte ranges within `data`. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.lengths)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from `first` to `last`."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    mask = np.zeros(len(data), dtype=bool)
    for character in characters:
        mask |= data == character
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | between(data, "\t", "\r")


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and bounds, appending a newline to each as a separator. Nulls are treated as empty."""
    data, bounds = from_binary(texts, np.uint8)
    return np.insert(data, bounds[1:], NEWLINE), bounds + np.arange(len(bounds))


def make_byte_reader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that reads a given number of bytes (at most eight) at each offset as a little-endian uint64."""
    padded = np.append(data, np.zeros(_WORD_BYTES, dtype=np.uint8))
    uint64_view = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    return lambda offsets, byte_counts: uint64_view[offsets] & _LOW_BYTE_MASKS.take(
        byte_counts, mode="clip"
    )


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte span."""
    read_bytes = make_byte_reader(data)
    hashes = mix64(read_bytes(starts, lengths) + salt(lengths))
    long_spans = np.flatnonzero(lengths > _WORD_BYTES)
    tail_block_counts = (lengths[long_spans] - 1) // _WORD_BYTES
    span_indices = np.repeat(long_spans, tail_block_counts)
    offsets = concat_ranges(1, tail_block_counts) * _WORD_BYTES
    tail_hashes = mix64(
        mix64(
            read_bytes(starts[span_indices] + offsets, lengths[span_indices] - offsets)
        )
        + salt(offsets)
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + row_sums(tail_hashes, counts_to_bounds(tail_block_counts), np.uint64)
    )
    return hashes


def runs(data: np.ndarray, bounds: np.ndarray, mask: np.ndarray) -> Spans:
    """Return the maximal runs of bytes selected by `mask`, which must exclude newlines."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False))
    starts = transitions[::2].copy()
    return Spans(
        data, starts, transitions[1::2] - starts, np.searchsorted(starts, bounds)
    )


def split_on_whitespace(texts: pa.Array) -> Spans:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    data, bounds = texts_to_bytes(pc.ascii_lower(texts))
    return runs(data, bounds, ~is_space(data))


def extract_normalized_words(texts: pa.Array) -> Spans:
    """Extract lowercased words in any script, without surrounding punctuation."""
    data, bounds = texts_to_bytes(pc.utf8_lower(texts))
    is_word_byte = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    # Exclude the punctuation ranges U+0080-00BF, U+2000-203F and U+3000-303F, identified by their leading bytes.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(is_any_of(data, b"\xe2\xe3"))
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    is_word_byte[
        np.concatenate(
            [
                two_byte_starts,
                two_byte_starts + 1,
                three_byte_starts,
                three_byte_starts + 1,
                three_byte_starts + 2,
            ]
        )
    ] = False
    return runs(data, bounds, is_word_byte)


def extract_search_terms(texts: pa.Array) -> Spans:
    """Apply `extract_normalized_words` after segmenting scripts written without spaces into roughly word-sized terms."""
    data = from_binary(texts, np.uint8)[0]
    # Only run the regexes when needed: all the characters they match have a leading byte of 0xE0 or above,
    # and none starts with 0xE2, the leading byte of common punctuation.
    if (data[data >= 0xE0] != 0xE2).any():
        for pattern, replacement in (
            (_IDEOGRAPH, r" \0 "),
            (_TERM_BOUNDARY_LETTER, r"\0 "),
            (_FULLWIDTH_PUNCTUATION, " "),
        ):
            texts = pc.replace_substring_regex(texts, pattern, replacement)
    return extract_normalized_words(texts)


def extract_non_blank_lines(texts: pa.Array) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the trimmed non-blank lines, their original zero-based line numbers, and each text's total line count."""
    lines = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    data, offsets = from_binary(pc.ascii_trim_whitespace(lines.flatten()), np.uint8)
    non_blank = np.flatnonzero(np.diff(offsets))
    spans = Spans(
        data,
        offsets[non_blank],
        np.diff(offsets)[non_blank],
        np.searchsorted(non_blank, counts_to_bounds(line_counts)),
    )
    return spans, concat_ranges(0, line_counts)[non_blank], line_counts


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split after each newline and each space following one of `.!?`. Return the sentences and their per-text bounds."""
    data, bounds = from_binary(texts, np.uint8)
    is_boundary = np.append(True, data == NEWLINE)
    is_boundary[2:] |= is_any_of(data[:-1], b".!?") & (data[1:] == SPACE)
    is_boundary[bounds] = True
    sentence_offsets = np.flatnonzero(is_boundary)
    return to_binary(data, sentence_offsets).view(pa.large_string()), np.searchsorted(
        sentence_offsets, bounds
    )


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram of `width` words in each text. A shorter text with at least one word yields a single n-gram."""
    word_counts = np.diff(bounds)
    padded = np.insert(hashes, np.repeat(bounds[1:], width), 0)
    num_windows = max(len(padded) - width + 1, 0)
    window_hashes = padded[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[offset : offset + num_windows]
    ngram_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(
        window_hashes[
            concat_ranges(
                bounds[:-1] + width * np.arange(len(word_counts)), ngram_counts
            )
        ]
    ), counts_to_bounds(ngram_counts)
