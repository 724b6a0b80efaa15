"""Candidate generation for the Jaccard join: cluster a corpus's shingle sets so that similar sets share a cluster.

A set has one index *entry* for each size band in which it can have a match. All entries in a band are partitioned
into the same segments, slightly more than the maximum number of differences between similar sets, and the resulting
subsets go into a corpus-wide inverted index. With subsets ordered by posting list length, the first one that two
similar entries share is preceded only by subsets in which they differ. Each entry can therefore skip its `spare`
most frequent subsets (prefix filtering), which is where boilerplate ends up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from sitetally.llm.arrays import (
    counts_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    unique_per_row,
    row_sums,
    run_bounds,
    run_start_mask,
    salt,
    to_binary,
    to_list_array,
)
from sitetally.llm.documents import KEY, doc_id, document_key, sanitized_text
from sitetally.llm.pigeonhole import JaccardThreshold, hash_segment_subsets
from sitetally.llm.tasks import BatchColumns, map_batches, map_slices, slices
from sitetally.llm.texts import ngram_hashes, split_on_whitespace
from sitetally.operators.components import find_connected_components
from sitetally.operators.joins import join_lookup
from sitetally.operators.rows import get_shuffle_partitions
from sitetally.scratch import materialize

POSTINGS_AT_ONCE = 1_500_000
# Short texts can be mostly boilerplate, so they need finer segments for their unique words to distinguish them.
EXTRA_SEGMENTS = 24


class IndexEntries(NamedTuple):
    """Index entries for a batch of sets, in set order, with the non-empty subsets of each entry."""

    set_bounds: np.ndarray
    ids: np.ndarray
    bands: np.ndarray
    spare: np.ndarray
    subsets: np.ndarray
    subset_counts: np.ndarray


@dataclass(frozen=True)
class Shingling:
    width: int
    threshold: JaccardThreshold

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles, and their row bounds."""
        words = split_on_whitespace(texts)
        return unique_per_row(*ngram_hashes(words.hashes(), words.bounds, self.width))

    def entries(self, shingles: np.ndarray, bounds: np.ndarray) -> IndexEntries:
        threshold = self.threshold
        band_limits = self.threshold.band_tops
        sizes = np.diff(bounds)
        first_band = np.searchsorted(band_limits, sizes)
        last_band = np.searchsorted(band_limits, threshold.largest_partner(sizes))
        entry_counts = (last_band - first_band + 1) * (sizes > 0)
        bands = concat_ranges(first_band, entry_counts)
        sizes = np.repeat(sizes, entry_counts)
        max_size = band_limits[bands]
        num_segments = (
            threshold.largest_partner(
                threshold.most_differences(max_size, max_size) + 1
            )
            + EXTRA_SEGMENTS
        )
        elements = shingles[concat_ranges(np.repeat(bounds[:-1], entry_counts), sizes)]
        subsets, subset_bounds, subset_idx = hash_segment_subsets(
            elements, counts_to_bounds(sizes), num_segments
        )
        non_empty = np.zeros(len(subsets), dtype=bool)
        non_empty[subset_idx] = True
        subset_counts = row_sums(non_empty, subset_bounds)
        prefix_length = (
            threshold.most_differences(
                sizes, np.minimum(threshold.largest_partner(sizes), max_size)
            )
            + 1
        )
        ids = mix64(
            np.repeat(row_sums(shingles, bounds, np.uint64), entry_counts) + salt(bands)
        )
        subsets = subsets[non_empty] + np.repeat(mix64(salt(bands)), subset_counts)
        return IndexEntries(
            counts_to_bounds(entry_counts),
            ids,
            bands,
            subset_counts - prefix_length,
            subsets,
            subset_counts,
        )


def build_set_profiles(documents: DataFrame, shingling: Shingling) -> DataFrame:
    """Materialize a profile per row: KEY, `doc_id`, `n_shingles`, `entries` and two 64-bit fingerprints of its set."""

    def profile_batch(batch: pa.RecordBatch) -> BatchColumns:
        shingles, bounds = shingling.sets(batch["text"])
        entries = shingling.entries(shingles, bounds)
        fields = [
            entries.ids.view(np.int64),
            entries.bands,
            entries.spare,
            entries.subset_counts,
        ]
        entry_lists = to_list_array(
            pa.StructArray.from_arrays(fields, ["entry", "band", "spare", "posted"]),
            entries.set_bounds,
        )
        fingerprints = (
            row_sums(values, bounds, np.uint64)
            for values in (shingles, mix64(shingles))
        )
        return (
            *batch.drop_columns("text").columns,
            np.diff(bounds),
            *fingerprints,
            entry_lists,
        )

    schema = (
        "doc_order long, doc_variant long, doc_id long, n_shingles long, set_id long, set_check long,"
        " entries array<struct<entry: long, band: long, spare: long, posted: long>>"
    )
    return materialize(
        map_slices(
            documents.select(*document_key(), doc_id(), sanitized_text()),
            profile_batch,
            schema,
        ),
        "sets",
    )


def _iter_postings(
    batches: Iterable[pa.RecordBatch], shingling: Shingling
) -> Iterator[np.ndarray]:
    """Yield two-row arrays (subsets, entry ids) of about POSTINGS_AT_ONCE postings, deduplicating sets per task."""
    seen: set[int] = set()
    pending: list[np.ndarray] = []
    for batch in slices(batches, "text"):
        entries = shingling.entries(*shingling.sets(batch["text"]))
        is_new = np.zeros(len(entries.ids), dtype=bool)
        for i, entry_id in enumerate(entries.ids.tolist()):
            is_new[i] = entry_id not in seen
            seen.add(entry_id)
        subsets = entries.subsets[np.repeat(is_new, entries.subset_counts)]
        pending.append(
            np.array(
                [subsets, np.repeat(entries.ids[is_new], entries.subset_counts[is_new])]
            )
        )
        if sum(postings.shape[1] for postings in pending) >= POSTINGS_AT_ONCE:
            pending, chunk = [], np.hstack(pending)
            yield chunk
    if pending:
        yield np.hstack(pending)


def _find_shared_subsets(
    documents: DataFrame, shingling: Shingling, shards: int
) -> DataFrame:
    """Return each `entry` with the `subsets` it shares with at least one other entry.

    Nearly all posting lists hold a single entry, so they are built from packed arrays and never expanded into rows.
    To avoid skew, a task that sees a subset many times sends two of the postings to the subset's shard, marks the
    rest as shared and salts them across shards.
    """

    def shard_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for subsets, entries in _iter_postings(batches, shingling):
            order, is_salted = np.argsort(subsets), np.zeros(len(subsets), dtype=bool)
            sorted_subsets = subsets[order]
            is_salted[order[1:-1][sorted_subsets[:-2] == sorted_subsets[2:]]] = True
            shard_ids = (mix64(subsets + entries * is_salted) % shards).astype(
                np.min_scalar_type(shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            bounds = run_bounds(shard_ids[order])
            packed = (
                to_binary(values[order], bounds)
                for values in (subsets, entries, is_salted)
            )
            yield shard_ids[order[bounds[:-1]]].astype(np.int32), *packed

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        if not (shard_batches := list(batches)):
            return
        shard = pa.Table.from_batches(shard_batches)
        subsets, entries = (
            from_binary(shard[name], np.int64)[0] for name in ("subsets", "entries")
        )
        order = np.argsort(subsets)
        subsets, entries = subsets[order], entries[order]
        list_bounds = run_bounds(subsets)
        is_distinct = run_start_mask(subsets, entries)
        is_shared = np.repeat(
            row_sums(is_distinct, list_bounds) > 1, np.diff(list_bounds)
        )
        keep_mask = (is_shared & is_distinct) | from_binary(shard["marked"], bool)[0][
            order
        ]
        yield entries[keep_mask], subsets[keep_mask]

    packed_schema = "shard int, subsets binary, entries binary, marked binary"
    sharded = map_batches(
        documents.select(sanitized_text()), shard_postings, packed_schema
    ).repartitionById(shards, "shard")
    shared_postings = map_batches(sharded, filter_shared, "entry long, subset long")
    return shared_postings.groupBy("entry").agg(collect_set("subset").alias("subsets"))


def find_candidate_clusters(
    documents: DataFrame, profiles: DataFrame, shingling: Shingling
) -> DataFrame:
    """Return one row per set and candidate `cluster`, such that any two similar sets share at least one cluster.

    Rows hold `set_id`, `n_shingles`, the KEY of a document with that set, and the number of posting lists it `probes`.
    """
    sets = profiles.groupBy("set_id").agg(
        F.min(struct(*KEY, "n_shingles", "entries")).alias("first")
    )
    entries = (
        sets.select("set_id", "first.*").select("*", inline("entries")).drop("entries")
    )
    num_postings = (
        profiles.select(inline("entries")).agg(F.sum("posted")).first()[0] or 0
    )
    shared = _find_shared_subsets(
        documents,
        shingling,
        max(get_shuffle_partitions(entries), num_postings // POSTINGS_AT_ONCE + 1),
    )

    # Entries with too few non-empty subsets might share only an empty one, so their band serves as a fallback key.
    fallback = when(col("spare") < 0, array("band")).otherwise(array())
    subsets = concat(coalesce("subsets", array()), fallback)
    candidates = entries.join(shared, "entry", "left").withColumn("subsets", subsets)
    candidates = candidates.withColumn(
        "probes", size("subsets") - greatest("spare", lit(0))
    ).filter("probes > 0")
    candidates = materialize(candidates, "hopeful-entries")

    postings = candidates.select(
        "entry", "band", "probes", explode("subsets").alias("subset")
    )
    costs = postings.groupBy("subset").agg(count("*").alias("cost"))
    rank = row_number().over(Window.partitionBy("entry").orderBy("cost", "subset"))
    probes = (
        join_lookup(postings, costs, ["subset"])
        .withColumn("rank", rank)
        .filter("rank <= probes AND cost > 1")
    )
    probes = materialize(probes.select("entry", "band", "subset"), "probes")

    hubs = probes.groupBy("subset").agg(F.min("entry").alias("hub"))
    edges = (
        join_lookup(probes, hubs, ["subset"])
        .filter("entry <> hub")
        .select("entry", "hub", "band")
        .distinct()
    )
    clusters = find_connected_components(edges.toDF("left", "right", "area")).toDF(
        "entry", "cluster"
    )
    return candidates.join(clusters, "entry").select(
        "cluster", "set_id", *KEY, "n_shingles", "probes"
    )
