"""Near-duplicate detection with SimHash (Charikar, 2002), based on the Hamming distance of 64-bit fingerprints.

When the bits are split into `radius + 1` bands, two fingerprints within `radius` must match in at least one band,
so only those that share a band value (a *bucket*) are compared. Oversized buckets are split recursively on the bits
that still vary among their members. This handles both large corpora and skew from large near-duplicate clusters
without missing any match. Comparison within a bucket is implemented in `bit_slices`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sitetally.llm.arrays import counts_to_bounds, owners, concat_ranges, run_bounds
from sitetally.llm.bit_slices import BITS, unpack_bits, find_close_pairs, pack_bits
from sitetally.llm.documents import KEY, doc_id, document_key, keep_first_per_group
from sitetally.llm.tasks import BatchColumns, map_batches, with_text_columns
from sitetally.llm.texts import SPACE, is_space, split_on_whitespace
from sitetally.operators.components import find_connected_components
from sitetally.operators.joins import join_lookup, union_by_name
from sitetally.scratch import materialize

SEED = 42
MAX_RADIUS = 10
_SHINGLE_BATCH_SIZE = 1 << 18
_BYTE_TO_BITS = unpack_bits(np.arange(256))[:, :8].astype(np.float64)


def _iter_shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and XXH64 hash of each shingle in bounded batches. Words are joined by single spaces."""
    words = split_on_whitespace(texts)
    keep_mask = ~is_space(words.data)
    offsets = counts_to_bounds(words.lengths + 1)
    keep_mask[words.starts + words.lengths] = True
    joined_words = words.data[keep_mask]
    joined_words[offsets[1:] - 1] = SPACE
    read_slice = joined_words.tobytes().__getitem__

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    text_indices = owners(counts_to_bounds(shingle_counts))
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = offsets[first_words]
    ends = (
        offsets[first_words + np.minimum(word_counts, shingle_words)[text_indices]] - 1
    )
    for batch_start in range(0, len(text_indices), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = map(
            read_slice,
            map(slice, starts[batch_slice].tolist(), ends[batch_slice].tolist()),
        )
        yield text_indices[batch_slice], np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8"
        )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash fingerprint: the bits that are set in more than half of its shingle hashes."""
    bit_counts = np.zeros((len(texts), BITS))
    shingle_counts = np.zeros(len(texts))
    for text_indices, hashes in _iter_shingle_hashes(texts, shingle_words):
        shingle_counts += np.bincount(text_indices, minlength=len(texts))
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                text_indices * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, 8 * byte_index : 8 * byte_index + 8] += (
                histogram.reshape(-1, 256) @ _BYTE_TO_BITS
            )
    return pack_bits(2 * bit_counts > shingle_counts[:, None]).ravel()


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a signed 64-bit `fingerprint` of each full text, replacing any existing column of that name.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle is counted.
    A text with fewer than `shingle_words` words forms a single shingle. Null or blank text gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return with_text_columns(
        documents,
        lambda texts: [compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
    )


def _split_bits_round_robin(bits_col: str, num_masks: int) -> Column:
    """Distribute the set bits of `bits_col` round-robin across `num_masks` bitmasks."""
    set_bits_sql = f"filter(transform(sequence(0, {BITS - 1}), at -> shiftleft(1L, at)), one -> (one & {bits_col}) != 0)"
    mask_sql = f"aggregate(filter({set_bits_sql}, (one, turn) -> turn % {num_masks} = part), 0L, (mask, one) -> mask | one)"
    return expr(f"transform(sequence(0, {num_masks - 1}), part -> {mask_sql})")


def buckets(fingerprints_df: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Assign each distinct `fingerprint` to several buckets so that any two within `radius` share a `bucket`.

    Each bucket has at most `max(bucket_rows, 2 ** radius)` rows.
    """

    def split_buckets(df: DataFrame) -> DataFrame:
        bucket = xxhash64(
            "bucket", "mask", col("fingerprint").bitwiseAND(col("mask"))
        ).alias("bucket")
        return df.withColumn("mask", explode("masks")).select(bucket, "fingerprint")

    num_bands, finalized_dfs = radius + 1, []
    initial_masks = (
        pack_bits(np.arange(BITS) % num_bands == np.arange(num_bands)[:, None])
        .view(np.int64)
        .ravel()
        .tolist()
    )
    bucketed_df = split_buckets(
        fingerprints_df.withColumns(
            {"bucket": lit(0), "masks": lit(initial_masks).cast("array<long>")}
        )
    )
    while True:
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "varying"
        )
        bucket_stats_df = bucketed_df.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits
        )
        oversized_df = bucket_stats_df.filter(col("size") > max(bucket_rows, 2**radius))
        oversized_df = materialize(
            oversized_df.select(
                "bucket", _split_bits_round_robin("varying", num_bands).alias("masks")
            ),
            "crowded-buckets",
        )
        if oversized_df.isEmpty():
            return union_by_name([*finalized_dfs, bucketed_df])
        bucketed_df = materialize(
            join_lookup(bucketed_df, oversized_df, ["bucket"], "left"), "buckets"
        )
        finalized_dfs.append(bucketed_df.filter(col("masks").isNull()).drop("masks"))
        bucketed_df = split_buckets(bucketed_df)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch (bucket, fingerprint) rows so that no bucket spans two batches. Input must be sorted by bucket."""
    pending_rows = np.empty((0, 2), dtype=np.int64)
    for batch in filter(len, batches):
        rows = np.vstack(
            [
                pending_rows,
                np.column_stack([column.to_numpy() for column in batch.columns]),
            ]
        )
        complete_rows, pending_rows = np.split(
            rows, [np.searchsorted(rows[:, 0], rows[-1, 0])]
        )
        yield complete_rows
    yield pending_rows


def _find_spanning_edges(bucketed_df: DataFrame, radius: int) -> DataFrame:
    """Return a spanning forest of each bucket's pairs within `radius`, with at most one edge per input row."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for rows in filter(len, _rebatch_by_bucket(batches)):
            fingerprints = rows[:, 1].astype(np.uint64)
            bounds = run_bounds(rows[:, 0])
            root = np.arange(len(rows))
            for left, right in find_close_pairs(
                fingerprints, bounds[owners(bounds) + 1], radius
            ):
                while (root[left] != root[right]).any():
                    np.minimum.at(
                        root,
                        np.maximum(root[left], root[right]),
                        np.minimum(root[left], root[right]),
                    )
                    while (root[root] != root).any():
                        root = root[root]
            non_roots = np.flatnonzero(root != np.arange(len(rows)))
            yield fingerprints[root[non_roots]], fingerprints[non_roots]

    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return map_batches(
        sorted_df.select("bucket", "fingerprint"), find_edges, "left long, right long"
    )


def fingerprint_groups(
    fingerprints_df: DataFrame, radius: int = 3, bucket_rows: int = 1024
) -> DataFrame:
    """Return each `doc_id` and `fingerprint` with its `component_id`, the smallest id in its connected component.

    Fingerprints are linked when their Hamming distance is at most `radius`, and are deduplicated before comparison.
    `bucket_rows` trades comparison cost against shuffle cost and does not affect the result. Rows with a null id
    are grouped normally but never supply the component id. Null fingerprints match nothing.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    df = materialize(fingerprints_df.select(doc_id(), "fingerprint"), "fingerprints")
    distinct_fingerprints = df.dropna(subset="fingerprint").groupBy("fingerprint")
    distinct_fingerprints = materialize(
        distinct_fingerprints.agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        ),
        "classes",
    )

    edges_df = _find_spanning_edges(
        buckets(distinct_fingerprints.select("fingerprint"), radius, bucket_rows),
        radius,
    )
    components_df = find_connected_components(
        edges_df.withColumn("area", col("left"))
    ).toDF("fingerprint", "component")
    duplicates_df = distinct_fingerprints.join(
        components_df, "fingerprint", "left"
    ).filter("component IS NOT NULL OR copies > 1")
    duplicates_df = materialize(
        duplicates_df.withColumn("component", coalesce("component", "fingerprint")),
        "grouped-classes",
    )
    min_ids_df = duplicates_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids_df = materialize(
        join_lookup(duplicates_df, min_ids_df, ["component"]).select(
            "fingerprint", "component_id"
        ),
        "group-ids",
    )
    return join_lookup(df, component_ids_df, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Apply `with_fingerprints` and `fingerprint_groups`, returning one row per input row, including duplicates.

    Null, empty and blank texts all have fingerprint 0, so they form one group. Other columns are ignored, and empty
    input returns no rows. Each text is processed in full by a single task, using about 20 times its size in memory.
    """
    return fingerprint_groups(
        with_fingerprints(documents.select("doc_id", "text"), shingle_words), radius
    )


def drop_simhash_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each of the `simhash_groups`, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    keyed_df = with_fingerprints(
        documents.select(*document_key(), "text"), shingle_words
    )
    keyed_df = materialize(keyed_df.drop("text"), "keyed-fingerprints")
    # Document ids may be duplicated or null, so use the fingerprint itself as the id.
    distinct_fingerprints = (
        keyed_df.select("fingerprint")
        .distinct()
        .withColumn("doc_id", col("fingerprint"))
    )
    components_df = fingerprint_groups(distinct_fingerprints, radius).drop("doc_id")
    members_df = materialize(
        join_lookup(keyed_df, components_df, ["fingerprint"]), "keyed-groups"
    )
    groups_df = members_df.groupBy("component_id").agg(
        F.min(struct(*KEY)).alias("first"), count("*").alias("size")
    )
    return keep_first_per_group(
        documents,
        join_lookup(members_df, groups_df.filter("size > 1"), ["component_id"]),
    )
