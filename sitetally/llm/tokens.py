"""Encode whole texts as token ids, using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from tokenizers import Tokenizer

from sitetally.llm.arrays import (
    counts_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    row_sums,
    to_binary,
)
from sitetally.llm.documents import doc_id, document_key, sanitized_text
from sitetally.llm.tasks import BatchColumns, map_batches, once_per_worker, slices
from sitetally.llm.texts import NEWLINE, SPACE, between, make_byte_reader, is_any_of
from sitetally.scratch import materialize

ID_TYPE, ID_BYTES = "<u4", 4
# Each task caches chunks in 2 ** CACHE_BITS slots of 24 bytes, and clears the cache once it exceeds CACHED_IDS ids.
CACHE_BITS, CACHED_IDS = 22, 12_000_000
_KEY_BYTES = 15
_SIGNS = b".,;:!?#$%&*"

# Tokenizer steps that collapse whitespace, and that split text into letter runs, single digits and punctuation runs.
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_KEEP_WORDS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Byte-level vocabularies map the bytes that have no glyph in Latin-1 to code points starting at U+0100.
_GLYPHS = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _PreTokenizerRules(NamedTuple):
    """The preprocessing that a byte-level tokenizer applies to a plain word before passing it to its model."""

    lowers: bool
    drops_spaces: bool


def _get_pre_tokenizer_rules(config: dict) -> _PreTokenizerRules | None:
    """Return the tokenizer's rules, or None unless it is known to be safe to split text at `_chunk_start_mask`."""

    def get_steps(step: dict | None, key: str) -> list[dict]:
        return step.get(key, [step]) if step else []

    normalizers = get_steps(config["normalizer"], "normalizers")
    *splitters, last_step = get_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    added_bytes = np.frombuffer(
        "\0".join(token["content"] for token in config["added_tokens"]).encode(),
        np.uint8,
    )
    is_supported = (
        all(
            step["type"] in ("NFC", "Lowercase") or step == _COLLAPSE_SPACES
            for step in normalizers
        )
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splitters == ([] if last_step.get("use_regex", True) else [_KEEP_WORDS])
        and not any(
            token["rstrip"] or token["single_word"] for token in config["added_tokens"]
        )
        and not is_any_of(added_bytes, b" \n" + _SIGNS).any()
    )
    return (
        _PreTokenizerRules({"type": "Lowercase"} in normalizers, bool(splitters))
        if is_supported
        else None
    )


def _chunk_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a chunk starts, with one extra entry for the end of the data.

    A chunk starts where a space or newline follows a visible character, a letter follows such a newline, or one of
    _SIGNS follows a letter.
    """
    is_letter = between(data | 0x20, "a", "z")
    is_visible = between(data, "!", "~")
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[2:-1] = is_visible[:-2] & (data[1:-1] == NEWLINE) & is_letter[2:]
    # Two-byte characters from U+00C0 on are never whitespace, and U+00E0-00F6 are all letters.
    is_visible[1:] |= between(data[:-1], "\xc3", "\xdf")
    is_letter[1:] |= (data[:-1] == 0xC3) & between(data[1:], "\xa0", "\xb6")
    starts[1:-1] |= (is_visible[:-1] & is_any_of(data[1:], b" \n")) | (
        is_letter[:-1] & is_any_of(data[1:], _SIGNS)
    )
    return starts


def _is_plain_word(chunks: pa.Array) -> np.ndarray:
    """Return whether each chunk is a run of Latin-1 letters with an optional leading space."""
    data, bounds = from_binary(chunks, np.uint8)
    is_letter = between(data | 0x20, "a", "z") | (data == 0xC3)
    is_letter[1:] |= (data[:-1] == 0xC3) & ~is_any_of(data[1:], "×÷".encode())
    letter_bytes = row_sums(is_letter, bounds)
    return (letter_bytes > 0) & (
        letter_bytes + (data[bounds[:-1]] == SPACE) == np.diff(bounds)
    )


class _ChunkCache:
    """A direct-mapped cache of the token ids of short chunks, keyed by the chunk's bytes.

    A chunk's *location* packs its start offset in `ids` into the upper 32 bits and its token count into the lower 32.
    """

    def __init__(self) -> None:
        self._slots = np.zeros((1 << CACHE_BITS, 3), dtype=np.uint64)
        self.ids = np.empty(2 * CACHED_IDS, dtype=ID_TYPE)
        self._used = 0

    def store(self, ids: list[int], counts: list[int]) -> np.ndarray:
        """Append the token ids of new chunks and return each chunk's location."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self.ids):
            self.ids = np.resize(self.ids, self._used)
        self.ids[start : self._used] = ids
        bounds = start + counts_to_bounds(np.array(counts, dtype=np.int64))
        return bounds[:-1] << 32 | np.diff(bounds)

    def places(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        loader: Callable[[pa.Array], np.ndarray],
    ) -> np.ndarray:
        """Return the location of each chunk delimited by `bounds`, calling `loader` on the distinct cache misses."""
        if self._used > CACHED_IDS:
            self._slots[:], self._used = 0, 0
        read = make_byte_reader(data)
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        head = read(starts, lengths)
        tail = np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64) << 56
        long_chunks = np.flatnonzero(lengths > 8)
        tail[long_chunks] |= read(
            starts[long_chunks] + 8, np.minimum(lengths[long_chunks], _KEY_BYTES) - 8
        )
        slot = (mix64(head + mix64(tail)) >> (64 - CACHE_BITS)).view(np.int64)
        cached_head, cached_tail, locations = self._slots.take(slot, axis=0).T

        misses = np.flatnonzero((cached_head != head) | (cached_tail != tail))
        chunks = to_binary(data, bounds).take(misses).dictionary_encode()
        locations[misses] = loader(chunks.dictionary)[chunks.indices.to_numpy()]
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        cacheable = cacheable[np.unique(slot[cacheable], return_index=True)[1]]
        self._slots[slot[cacheable]] = np.column_stack(
            [head[cacheable], tail[cacheable], locations[cacheable]]
        )
        return locations.view(np.int64)


class TokenEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Texts are split into chunks where the tokenizer would split them anyway, and only uncached chunks are tokenized.
    Plain words go directly to the tokenizer's model. Unrecognized tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.rules = _get_pre_tokenizer_rules(json.loads(self._definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> _ChunkCache:
        return _ChunkCache()

    def close(self) -> None:
        """Free the chunk cache, which takes over 100 MB. The next call to `encode` creates a new one."""
        vars(self).pop("_cache", None)

    def _spelled(self, words: pa.Array) -> list[str]:
        """Normalize plain words and convert them to the model's byte-level alphabet."""
        data, bounds = from_binary(words, np.uint8)
        joined = np.insert(data, bounds[1:], ord(",")).tobytes().decode()
        joined = joined.lower() if self.rules.lowers else joined
        joined = joined.replace(" ", "") if self.rules.drops_spaces else joined
        joined = joined.encode().decode("latin-1")
        for byte, glyph in _GLYPHS.items():
            joined = joined.replace(chr(byte), chr(glyph))
        return joined.split(",")[:-1]

    def _look_up(self, chunks: pa.Array) -> np.ndarray:
        is_plain = _is_plain_word(chunks) & bool(self.rules)
        tokenize_word = self._tokenizer.model.tokenize
        ids, counts = [], []
        for word in self._spelled(chunks.filter(is_plain)) if self.rules else ():
            counts.append(len(tokens := tokenize_word(word)))
            ids += [token.id for token in tokens]
        for chunk in chunks.filter(~is_plain).to_pylist():
            counts.append(
                len(
                    encoding := self._tokenizer.encode(
                        chunk.decode(), add_special_tokens=False
                    )
                )
            )
            ids += encoding.ids
        locations = np.empty(len(chunks), dtype=np.int64)
        locations[np.argsort(~is_plain, kind="stable")] = self._cache.store(ids, counts)
        return locations

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text followed by `end_id`, and the per-text bounds."""
        data, bounds = from_binary(texts, np.uint8)
        is_boundary = (
            _chunk_start_mask(data)
            if self.rules
            else np.zeros(len(data) + 1, dtype=bool)
        )
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        locations = self._cache.places(data, chunk_bounds, self._look_up)
        counts = locations & 0xFFFFFFFF
        id_bounds = counts_to_bounds(counts)[np.searchsorted(chunk_bounds, bounds)]
        ids = self._cache.ids.take(concat_ranges(locations >> 32, counts))
        return np.insert(ids, id_bounds[1:], end_id), id_bounds + np.arange(len(bounds))


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize every row into a materialized table of KEY, `doc_id`, `n_tokens`, `ids` and a unique `row_id`.

    `ids` holds little-endian unsigned 32-bit integers and ends with `end_id`; a null or empty text has only that id.
    """
    encoder = once_per_worker(documents.sparkSession, TokenEncoder(tokenizer_path))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        # An idle worker keeps its copy of a broadcast even after `unpersist`, so free the cache when the task ends.
        with closing(encoder.value):
            for batch in slices(batches, "text"):
                ids, bounds = encoder.value.encode(batch["text"], end_id)
                yield *batch.drop_columns("text").columns, np.diff(bounds), to_binary(
                    ids, bounds
                )

    schema = "doc_order long, doc_variant long, doc_id long, n_tokens long, ids binary"
    encoded = map_batches(
        documents.select(*document_key(), doc_id(), sanitized_text()),
        encode_partition,
        schema,
    )
    tokens = materialize(
        encoded.withColumn("row_id", monotonically_increasing_id()),
        "tokens",
        compression="zstd",
    )
    encoder.unpersist()
    return tokens
