"""One block of an occurrence relation: the positions of all phrases of a given length in about a megabyte of text.

Texts are split into *segments* at punctuation and line breaks, and phrases never cross a segment boundary. A word's
*position* (stored in `places`) is its index in the block, with a gap after each segment. It therefore encodes both the
segment and the offset within it: two positions differ by one if and only if they are adjacent in the same segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sitetally.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    from_binary,
    mix64,
    owners,
    to_binary,
    to_list_array,
)
from sitetally.llm.tasks import BatchColumns
from sitetally.llm.texts import (
    between,
    hash_bytes,
    is_space,
    is_any_of,
    runs,
    texts_to_bytes,
)

# Characters that end a segment, in addition to those from line feed through carriage return.
SEGMENT_DELIMITERS = b".,;:!?"
# Schema of a block serialized as one row. `sizes` holds the occurrence count for each entry in `langs`.
BLOCK_SCHEMA = "langs array<string>, sizes array<long>, phrase_langs binary, phrases string, gaps binary, groups binary"


def _hashes(texts: pa.Array) -> np.ndarray:
    data, bounds = from_binary(texts, np.uint8)
    return hash_bytes(data, bounds[:-1], np.diff(bounds))


def _factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize integer pairs, returning a code per pair and the left and right values of the distinct pairs."""
    codes, pairs = pd.factorize(left.astype(np.int64) << 32 | right)
    return codes, pairs >> 32, pairs & 0xFFFFFFFF


def _pack_ints(values: np.ndarray) -> bytes:
    """Pack non-negative integers at the smallest byte width that fits them all, and append that width."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return values.astype(f"<u{width}").tobytes() + bytes([width])


def _unpack_ints(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = packed.as_buffer()
    return np.frombuffer(buffer[:-1], f"<u{buffer[-1]}").astype(np.int32)


class Occurrences(NamedTuple):
    """(position, group) rows sorted by ascending position. A group is a distinct (phrase, language) pair."""

    places: np.ndarray
    groups: np.ndarray
    langs: pa.Array
    # Per group: its index into `langs`, and a hash key that is stable across blocks.
    phrase_langs: np.ndarray
    keys: np.ndarray
    # Decodes group ids to phrase text lazily. Most groups turn out to be infrequent and are never decoded.
    spell: Callable[[np.ndarray], pa.Array]

    @classmethod
    def of_words(cls, texts: pa.Array, langs: pa.Array) -> Occurrences:
        """Tokenize texts into single-word occurrences, lowercasing ASCII letters only."""
        data, bounds = texts_to_bytes(pc.ascii_lower(texts))
        is_delimiter = is_any_of(data, SEGMENT_DELIMITERS) | between(data, "\n", "\r")
        in_word = ~(is_delimiter | is_space(data))
        words = runs(data, bounds, in_word)
        langs = langs.dictionary_encode()
        encoded_words = to_binary(
            data[in_word], counts_to_bounds(words.lengths)
        ).dictionary_encode()
        groups, word_ids, lang_ids = _factorize_pairs(
            encoded_words.indices.to_numpy(),
            langs.indices.to_numpy()[owners(words.bounds)],
        )
        positions = np.arange(len(groups)) + np.searchsorted(
            np.flatnonzero(is_delimiter), words.starts
        )
        return cls._of_phrases(
            positions,
            groups,
            langs.dictionary,
            lang_ids,
            encoded_words.dictionary.cast(pa.string()).take(word_ids),
        )

    @classmethod
    def stored_in(cls, batch: pa.RecordBatch) -> Iterator[Occurrences]:
        """Deserialize one block from each row of a batch that has the BLOCK_SCHEMA columns."""
        for i in range(len(batch)):
            gaps, groups, phrase_langs = (
                _unpack_ints(batch[name][i])
                for name in ("gaps", "groups", "phrase_langs")
            )
            phrases = pc.split_pattern(batch["phrases"][i : i + 1], "\n").flatten()[
                : len(phrase_langs)
            ]
            yield cls._of_phrases(
                np.cumsum(gaps), groups, batch["langs"][i].values, phrase_langs, phrases
            )

    @classmethod
    def _of_phrases(
        cls,
        positions: np.ndarray,
        groups: np.ndarray,
        langs: pa.Array,
        phrase_langs: np.ndarray,
        phrases: pa.Array,
    ) -> Occurrences:
        keys = mix64(_hashes(phrases) * GOLDEN_RATIO_64 + _hashes(langs)[phrase_langs])
        return cls(
            positions, groups, langs, phrase_langs, keys, phrases.cast(pa.string()).take
        )

    def as_row(self) -> BatchColumns:
        """Serialize the block as a single row of BLOCK_SCHEMA columns."""
        sizes = np.bincount(self.phrase_langs[self.groups], minlength=len(self.langs))
        phrases = pc.binary_join(
            to_list_array(self.phrases(), np.array([0, len(self.keys)])), "\n"
        )
        int_arrays = self.phrase_langs, np.diff(self.places, prepend=0), self.groups
        phrase_langs, gaps, groups = ([_pack_ints(values)] for values in int_arrays)
        return [self.langs.to_pylist()], [sizes], phrase_langs, phrases, gaps, groups

    def phrases(self) -> pa.Array:
        return self.spell(np.arange(len(self.keys)))

    def counts(self) -> np.ndarray:
        return np.bincount(self.groups, minlength=len(self.keys))

    def only(self, groups: np.ndarray) -> Occurrences:
        """Keep only the occurrences of the given groups (a semi-join) and renumber those groups."""
        groups, new_ids = np.sort(groups), np.full(len(self.keys), -1)
        new_ids[groups] = np.arange(len(groups))
        rows = np.flatnonzero(new_ids[self.groups] >= 0)
        return self._replace(
            places=self.places[rows],
            groups=new_ids[self.groups[rows]],
            phrase_langs=self.phrase_langs[groups],
            keys=self.keys[groups],
            spell=lambda group_ids: self.spell(groups[group_ids]),
        )

    def extended(self) -> Occurrences:
        """Extend phrases by one word by merge-joining the relation with itself on adjacent positions.

        Positions are sorted and unique, so a row can only match the row that follows it.
        """
        matched = np.flatnonzero(np.diff(self.places) == 1)
        groups, left, right = _factorize_pairs(
            self.groups[matched], self.groups[matched + 1]
        )

        def decode_phrases(group_ids: np.ndarray) -> pa.Array:
            first_words = pc.list_element(
                pc.split_pattern(self.spell(left[group_ids]), " ", max_splits=1), 0
            )
            return pc.binary_join_element_wise(
                first_words, self.spell(right[group_ids]), " "
            )

        keys = mix64(self.keys[left] * GOLDEN_RATIO_64 + self.keys[right])
        return Occurrences(
            self.places[matched],
            groups,
            self.langs,
            self.phrase_langs[left],
            keys,
            decode_phrases,
        )
