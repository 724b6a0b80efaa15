"""Frequent phrase mining with the set-oriented SETM algorithm (Houtsma and Swami, 1995).

Each phrase length has a materialized relation of occurrences, sorted by segment and position. A self merge-join on
adjacent positions generates the candidates of the next length. These are counted by group, and a semi-join keeps only
the occurrences of frequent groups, which are materialized and extended in the next iteration.

A relation is stored as `occurrences` blocks of whole segments, so it stays sorted and the merge-join needs no shuffle.
For counting, each block shuffles only a short hash per distinct phrase and is joined back to the frequent ones.
Hash collisions can only cause false positives, which the final count by text removes. That count also shuffles
serialized batches, so each phrase becomes a Spark row only once, with its total, however many tasks have seen it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from sitetally.llm.arrays import (
    from_binary,
    owners,
    concat_ranges,
    run_bounds,
    to_binary,
)
from sitetally.llm.documents import sanitized_text
from sitetally.llm.occurrences import BLOCK_SCHEMA, Occurrences
from sitetally.llm.tasks import SLICE_BYTES, BatchColumns, map_batches, map_slices
from sitetally.operators.joins import union_by_name
from sitetally.operators.rows import get_shuffle_partitions
from sitetally.scratch import materialize

UNKNOWN_LANGUAGE = "und"
# Approximate number of occurrences per shard when counting groups.
SHARD_ROWS = 1 << 20

# Generates the candidates for one phrase length from a block of the previous materialized relation.
CandidateGenerator = Callable[[Occurrences], Occurrences]

# Each row is about 1 MB and Spark reads a whole row group at once. By default, Parquet first checks its size after 100 rows.
_LARGE_ROWS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
}
# Number of blocks whose counts are pre-aggregated in Arrow before the shuffle.
_BLOCKS_AT_ONCE = 32
_GROUP = ["lang", "phrase"]
_ENTRY = np.dtype([("key", "<u4"), ("count", "<u4"), ("block", "<i8"), ("rank", "<i4")])


def _stored(blocks: DataFrame) -> DataFrame:
    non_empty_blocks = blocks.where(array_max("sizes") > 0).withColumn(
        "block", monotonically_increasing_id()
    )
    return materialize(non_empty_blocks, "occurrences", **_LARGE_ROWS)


def _language_sizes(relation: DataFrame) -> DataFrame:
    return relation.select(inline(arrays_zip("langs", "sizes")).alias("lang", "size"))


def _count_occurrences(relation: DataFrame) -> int:
    return _language_sizes(relation).agg(F.sum("size")).first()[0] or 0


def _count_groups(
    relation: DataFrame, generate_candidates: CandidateGenerator, shards: int
) -> DataFrame:
    """Return the group `keys` and `counts` per `block` and `shard`. Groups are ranked by key, starting at `first`."""

    def emit_group_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            for block_id, candidates in zip(
                batch["block"].to_pylist(),
                map(generate_candidates, Occurrences.stored_in(batch)),
            ):
                order = np.argsort(candidates.keys, kind="stable")
                keys, counts = candidates.keys[order], candidates.counts()[order]
                shard_ids = (keys >> 32) * shards >> 32
                bounds = run_bounds(shard_ids)
                packed = (
                    to_binary(values.astype("<u4"), bounds) for values in (keys, counts)
                )
                yield shard_ids[bounds[:-1]], np.full(
                    len(bounds) - 1, block_id
                ), bounds[:-1], *packed

    return map_batches(
        relation,
        emit_group_counts,
        "shard long, block long, first int, keys binary, counts binary",
    )


def _iter_entry_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[np.ndarray]:
    chunk = []
    for batch in batches:
        (keys, bounds), (counts, _) = from_binary(batch["keys"], "<u4"), from_binary(
            batch["counts"], "<u4"
        )
        block_ids = batch["block"].to_numpy()[owners(bounds)]
        ranks = concat_ranges(batch["first"].to_numpy(), np.diff(bounds))
        chunk.append(np.rec.fromarrays([keys, counts, block_ids, ranks], dtype=_ENTRY))
        if sum(map(len, chunk)) >= chunk_rows:
            yield np.concatenate(chunk)
            chunk = []
    if chunk:
        yield np.concatenate(chunk)


def filter_frequent_entries(
    chunks: Iterator[np.ndarray], min_count: int
) -> Iterator[np.ndarray]:
    """Yield the entries for each `key` as soon as its total `count` reaches `min_count`.

    Fewer than `min_count` entries are ever buffered per key, so a phrase found in every block does not grow the buffer.
    """
    frequent_keys = np.empty(0, dtype="<u4")
    pending = []
    for chunk in chunks:
        entries = np.concatenate([*pending, chunk])
        codes, keys = pd.factorize(np.append(frequent_keys, entries["key"]))
        codes = codes[len(frequent_keys) :]
        is_frequent = np.bincount(codes, entries["count"], len(keys)) >= min_count
        is_frequent[: len(frequent_keys)] = True
        frequent_keys = keys[is_frequent]
        pending = [entries[~is_frequent[codes]]]
        yield entries[is_frequent[codes]]


def _find_frequent_groups(counts: DataFrame, min_count: int) -> DataFrame:
    """Return the `ranks` of the frequent groups, as a list of packed arrays, for each `block` that has any."""
    chunk_rows = SHARD_ROWS

    def emit_frequent_ranks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in filter_frequent_entries(
            _iter_entry_chunks(batches, chunk_rows), min_count
        ):
            bounds = run_bounds(entries["block"])
            ranks = to_binary(entries["rank"], bounds).cast(pa.binary())
            yield pa.record_batch(
                [pa.array(entries["block"][bounds[:-1]]), ranks], ["block", "ranks"]
            )

    frequent_ranks = counts.groupBy("shard").applyInArrow(
        emit_frequent_ranks, "block long, ranks binary"
    )
    return frequent_ranks.groupBy("block").agg(collect_list("ranks").alias("ranks"))


def _filter_by_min_support(
    relation: DataFrame, generate_candidates: CandidateGenerator, min_count: int
) -> DataFrame:
    """Materialize the next relation, keeping only the occurrences of frequent candidates."""

    def semi_join(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            for ranks, candidates in zip(
                batch["ranks"], map(generate_candidates, Occurrences.stored_in(batch))
            ):
                yield candidates.only(
                    np.argsort(candidates.keys, kind="stable")[
                        from_binary(ranks.values, "<i4")[0]
                    ]
                ).as_row()

    shards = max(
        _count_occurrences(relation) // SHARD_ROWS + 1,
        4 * get_shuffle_partitions(relation),
    )
    frequent_groups = _find_frequent_groups(
        _count_groups(relation, generate_candidates, shards), min_count
    )
    return _stored(
        map_batches(
            relation.join(frequent_groups.hint("merge"), "block"),
            semi_join,
            BLOCK_SCHEMA,
        )
    )


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    """Sum `count` across the tables, grouping by all other columns."""
    keys = tables[0].drop_columns("count").column_names
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.select([*keys, "count_sum"]).rename_columns([*keys, "count"])


def _serialize_counts(counts: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, counts.schema, options=options) as writer:
        writer.write_table(counts)
    return sink.getvalue().to_pybytes()


def _count_frequent_phrases(relation: DataFrame, min_count: int) -> DataFrame:
    """Count `_filter_by_min_support` output by exact text and return each frequent `lang`, `phrase` and `count`."""
    # Each group has at least `min_count` occurrences, so a shard holds at most about SHARD_ROWS groups.
    chunk_rows = SHARD_ROWS
    shards = max(
        _count_occurrences(relation) // (chunk_rows * min_count) + 1,
        get_shuffle_partitions(relation),
    )

    def count_block(block: Occurrences) -> pa.Table:
        columns = (
            (block.keys >> 32) * shards >> 32,
            block.langs.take(block.phrase_langs),
            block.phrases(),
        )
        return pa.table([*columns, block.counts()], ["shard", *_GROUP, "count"])

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[BatchColumns]:
        block_counts = (
            count_block(block)
            for batch in batches
            for block in Occurrences.stored_in(batch)
        )
        while chunk := list(islice(block_counts, _BLOCKS_AT_ONCE)):
            counts = _sum_counts(chunk).sort_by("shard")
            shard_ids, counts = counts["shard"].to_numpy(), counts.drop_columns("shard")
            bounds = run_bounds(shard_ids)
            yield shard_ids[bounds[:-1]], [
                _serialize_counts(counts[start:end])
                for start, end in pairwise(bounds.tolist())
            ]

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[BatchColumns]:
        buffered, new_rows = [], 0
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            buffered.append(pa.ipc.open_stream(payload.as_py()).read_all())
            new_rows += len(buffered[-1])
            if new_rows >= chunk_rows:
                buffered, new_rows = [_sum_counts(buffered)], 0
        if buffered:
            totals = _sum_counts(buffered)
            frequent = totals.filter(pc.greater_equal(totals["count"], min_count))
            yield from (batch.columns for batch in frequent.to_batches())

    partial_counts = map_batches(
        relation, emit_partial_counts, "shard int, parcel binary"
    ).repartitionById(shards, "shard")
    return map_batches(
        partial_counts, merge_partial_counts, "lang string, phrase string, count long"
    )


def frequent_phrases(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    block_bytes: int = SLICE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return phrases of up to `max_words` words seen at least `min_count` times in a `lang`, and word totals per language.

    The first DataFrame has `lang`, `phrase`, `count` and `n_words`; the second has `lang` and `total_words`. Overlapping
    occurrences and duplicate rows are all counted. A null `lang` becomes UNKNOWN_LANGUAGE, a null or empty `text` has
    no words, other columns are ignored, and an empty input produces no rows. `block_bytes` does not affect the result.
    A text longer than `block_bytes` gets its own block, which needs about 30 times its size in task memory.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")

    def tokenize_batch(batch: pa.RecordBatch) -> BatchColumns:
        return Occurrences.of_words(batch["text"], batch["lang"]).as_row()

    lang = make_valid_utf8(
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    ).alias("lang")
    relation = _stored(
        map_slices(
            documents.select(lang, sanitized_text()),
            tokenize_batch,
            BLOCK_SCHEMA,
            limit=block_bytes,
        )
    )
    totals = (
        _language_sizes(relation)
        .groupBy("lang")
        .agg(F.sum("size").alias("total_words"))
    )
    phrase_dfs = []
    for n_words in range(1, max_words + 1):
        relation = _filter_by_min_support(
            relation,
            Occurrences.extended if n_words > 1 else lambda words: words,
            min_count,
        )
        phrase_dfs.append(
            _count_frequent_phrases(relation, min_count).withColumn(
                "n_words", lit(n_words)
            )
        )
    return materialize(union_by_name(phrase_dfs), "frequent-phrases"), totals
