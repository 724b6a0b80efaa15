"""Store a corpus as a single Huffman-coded stream of token ids, in ascending order of `doc_id`.

A store is a directory of three Parquet tables, so it works on any file system that Spark can write to:

- `codebook`: each `token_id` that occurs, with its `count`, its code length in `bits`, and `block_tokens`.
- `records`: one file per `shard` and one row per document, with its `offset` in the shard, `n_tokens`, the encoded
  `payload`, and `checkpoints`, the bit offset of each block of `block_tokens` ids.
- `shards`: the start offset of each shard in the stream. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id, struct
from tokenizers import Tokenizer

from sitetally.llm.arrays import (
    counts_to_bounds,
    from_binary,
    from_list_array,
    owners,
    concat_ranges,
    to_binary,
    to_list_array,
)
from sitetally.llm.documents import KEY, join_narrow_table
from sitetally.llm.huffman import HuffmanCode, compute_code_lengths
from sitetally.llm.tasks import BatchColumns, map_batches, map_slices, slices, summed
from sitetally.llm.tokens import ID_TYPE, tokenize
from sitetally.operators.rows import get_shuffle_partitions

# Approximate maximum number of tokens per shard, since a single task sorts and writes each shard.
SHARD_TOKENS = 1 << 27
_ORDER = (*KEY, "row_id")
_CODEBOOK = "token_id long, count long, bits int, block_tokens int"
_CODED = (
    "doc_id long, n_tokens long, payload binary, checkpoints array<long>, shard int"
)
_RECORDS = f"{_CODED}, offset long"
_SHARDS = "shard int, shard_start long, shard_tokens long"


def _count_token_ids(tokens: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocab_size, dtype=np.int64)
        for batch in slices(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], ID_TYPE)[0], minlength=vocab_size
            )
        return counts

    return summed(tokens.select("ids"), count_partition, (vocab_size,)).astype(np.int64)


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    next_offset: Counter[int] = Counter()
    for batch in batches:
        offsets = []
        for shard, count in zip(
            batch["shard"].to_pylist(), batch["n_tokens"].to_pylist()
        ):
            offsets.append(next_offset[shard])
            next_offset[shard] += count
        yield *batch.columns, offsets


def _compute_shard_boundaries(tokens: DataFrame, shards: int) -> list[tuple[int, ...]]:
    """Range-partition into at most `shards` shards and return the minimum sort key of each except the first."""
    keys = tokens.select(*_ORDER).repartitionByRange(shards, *_ORDER)
    min_keys = (
        keys.withColumn("shard", spark_partition_id())
        .groupBy("shard")
        .agg(F.min(struct(*_ORDER)))
    )
    return sorted(tuple(min_key) for _, min_key in min_keys.collect())[1:]


def _encode_and_sort(tokens: DataFrame, code: HuffmanCode, shards: int) -> DataFrame:
    """Encode documents, then partition and sort them by shard. Encoding first minimizes the shuffle size.

    Shard boundaries are computed from the keys alone, since sampling the encoded rows would encode them all twice.
    """
    boundaries = _compute_shard_boundaries(tokens, shards)

    def encode_batch(batch: pa.RecordBatch) -> BatchColumns:
        payload, checkpoints = code.encode(*from_binary(batch["ids"], ID_TYPE))
        keys = [batch[name].to_numpy() for name in _ORDER]
        shard_ids = [
            bisect_right(boundaries, key)
            for key in zip(*(column.tolist() for column in keys))
        ]
        return (
            batch["doc_id"],
            batch["n_tokens"],
            to_binary(*payload),
            to_list_array(*checkpoints),
            shard_ids,
            *keys,
        )

    encoded = map_slices(
        tokens,
        encode_batch,
        f"{_CODED}, doc_order long, doc_variant long, row_id long",
        "ids",
    )
    ordered = (
        encoded.repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions(*_ORDER)
        .drop(*_ORDER)
    )
    return map_batches(ordered, _with_offsets, _RECORDS)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenize every row, append `end_id`, and write a new store Huffman-coded by corpus-wide token frequency.

    `max_bits` caps the code length, which bounds the decoder's table size. A null or empty text yields only `end_id`.
    Duplicate rows are all written, rows that share an id are ordered by a hash of their text, and null ids sort last.
    Other columns are ignored, and an empty table gives an empty store. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    tokens = tokenize(documents, tokenizer_path, end_id)
    counts = _count_token_ids(
        tokens,
        max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1,
    )
    code = HuffmanCode(compute_code_lengths(counts, max_bits), block_tokens)

    ids = np.flatnonzero(counts)
    columns = [
        ids,
        counts[ids],
        code.lengths[ids].astype(np.int32),
        np.full(len(ids), block_tokens, np.int32),
    ]
    codebook = spark.createDataFrame(
        pa.table(columns, ["token_id", "count", "bits", "block_tokens"])
    )
    codebook.coalesce(1).write.parquet(f"{path}/codebook")
    num_shards = max(
        get_shuffle_partitions(tokens), int(counts.sum()) // SHARD_TOKENS + 1
    )
    _encode_and_sort(tokens, code, num_shards).write.parquet(f"{path}/records")

    records = spark.read.schema(_RECORDS).parquet(f"{path}/records")
    shard_sizes = records.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col("shard_tokens")
    shard_sizes.select(
        "shard", start.alias("shard_start"), "shard_tokens"
    ).write.parquet(f"{path}/shards")


def _read_codebook(spark: SparkSession, path: str) -> HuffmanCode:
    codebook = spark.read.schema(_CODEBOOK).parquet(f"{path}/codebook").toArrow()
    token_ids = codebook["token_id"].to_numpy()
    lengths = np.zeros(token_ids.max(initial=0) + 1, dtype=np.uint8)
    lengths[token_ids] = codebook["bits"].to_numpy()
    return HuffmanCode(lengths, int(codebook["block_tokens"].to_numpy().max(initial=1)))


def _decode_batch(batch: pa.RecordBatch, code: HuffmanCode) -> BatchColumns:
    """Return `n_tokens` ids of each record from offset `skipped`, decoding only the blocks that contain them."""
    payload, byte_bounds = from_binary(batch["payload"], np.uint8)
    checkpoints, checkpoint_bounds = from_list_array(batch["checkpoints"])
    skipped = batch["skipped"].to_numpy()
    n_tokens = batch["n_tokens"].to_numpy()
    block_size = code.block_tokens
    first_block, offset_in_block = np.divmod(skipped, block_size)
    block_counts = -(-(offset_in_block + n_tokens) // block_size)
    row = owners(counts_to_bounds(block_counts))
    block = concat_ranges(first_block, block_counts)
    bit_offsets = 8 * byte_bounds[row] + checkpoints[checkpoint_bounds[row] + block]
    ids = code.decode(
        payload,
        bit_offsets,
        np.minimum((skipped + n_tokens)[row] - block * block_size, block_size),
    )
    if offset_in_block.any():
        ids = ids[
            concat_ranges(
                counts_to_bounds(offset_in_block + n_tokens)[:-1] + offset_in_block,
                n_tokens,
            )
        ]
    ids = to_binary(ids.astype(ID_TYPE, copy=False), counts_to_bounds(n_tokens))
    return batch["doc_id"], batch["start"], n_tokens, ids, np.diff(byte_bounds)


def read_token_store(
    spark: SparkSession, path: str, span: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens`, `ids` and size in `coded_bytes`.

    `ids` holds little-endian unsigned 32-bit integers. If `span` gives a [start, end) range of the stream, documents
    are trimmed to that range, and only the shards and blocks that overlap it are read.
    """
    code = _read_codebook(spark, path)
    records = spark.read.schema(_RECORDS).parquet(f"{path}/records")
    shards = spark.read.schema(_SHARDS).parquet(f"{path}/shards")
    read_start = doc_start = col("shard_start") + col("offset")
    read_end = doc_start + col("n_tokens")
    if span:
        low, high = map(lit, span)
        shards = shards.filter(
            (col("shard_start") < high)
            & (col("shard_start") + col("shard_tokens") > low)
        )
        records = records.filter(
            col("shard").between(*shards.agg(F.min("shard"), F.max("shard")).first())
        )
        read_start = greatest(read_start, low)
        read_end = least(read_end, high)
    range_columns = {
        "start": read_start,
        "skipped": read_start - doc_start,
        "n_tokens": read_end - read_start,
    }
    selected = (
        join_narrow_table(records, shards, ["shard"])
        .withColumns(range_columns)
        .filter(col("n_tokens") > 0)
    )
    return map_slices(
        selected.select("doc_id", "payload", "checkpoints", *range_columns),
        lambda batch: _decode_batch(batch, code),
        "doc_id long, start long, n_tokens long, ids binary, coded_bytes long",
        "payload",
    )
