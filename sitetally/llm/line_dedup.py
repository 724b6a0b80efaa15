"""Line-level deduplication: remove blocks of lines that already appear in an earlier document.

For each of its rare lines, a document is paired with the first document containing that line, so the number of pairs
is bounded by the number of lines. Each pair is aligned with patience diff, and sufficiently long aligned blocks are
removed, even if individual lines in them were edited. Short lines may each first appear in a different document, so
the shortest runs of lines that reach the minimum block size are also looked up.

A line or run that appears in many documents is boilerplate. It carries no information about which documents overlap,
so it is removed without alignment. This avoids shuffling its first document to millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sitetally.llm.arrays import (
    counts_to_bounds,
    from_list_array,
    mix64,
    owners,
    batch_slices,
    concat_ranges,
    row_sums,
    salt,
    to_list_array,
)
from sitetally.llm.documents import (
    KEY,
    nest_rows,
    compute_columns_once,
    document_key,
    unnest_rows,
    sanitized_text,
)
from sitetally.llm.patience import find_common_lines
from sitetally.llm.tasks import BatchColumns, map_batches, map_slices
from sitetally.llm.texts import extract_non_blank_lines
from sitetally.operators.joins import join_lookup
from sitetally.scratch import materialize

_SOURCE_KEY = ("source_order", "source_variant")
_KEY_SCHEMA = "doc_order long, doc_variant long"
_LINE_BATCH_SIZE = 50_000


def _build_line_table(documents: DataFrame) -> DataFrame:
    """Return the `hashes`, `sizes` and line `numbers` of each document's non-blank lines.

    `numbers` has one extra trailing element: the total line count, including blank lines.
    """

    def hash_lines(batch: pa.RecordBatch) -> BatchColumns:
        lines, line_numbers, line_counts = extract_non_blank_lines(batch["text"])
        line_numbers = to_list_array(
            np.insert(line_numbers, lines.bounds[1:], line_counts),
            lines.bounds + np.arange(len(lines.bounds)),
        )
        hashes = to_list_array(lines.hashes().view(np.int64), lines.bounds)
        return (
            *batch.select(KEY).columns,
            hashes,
            to_list_array(lines.lengths, lines.bounds),
            line_numbers,
        )

    schema = f"{_KEY_SCHEMA}, hashes array<long>, sizes array<int>, numbers array<int>"
    lines_df = map_slices(
        documents.select(*document_key(), sanitized_text()), hash_lines, schema
    )
    return materialize(lines_df.dropDuplicates(list(KEY)), "lines")


def _find_shortest_runs(
    sizes: np.ndarray, bounds: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest runs of at least `min_bytes` that start or end at each line, within a single document."""
    byte_offsets = counts_to_bounds(sizes)
    doc_idx = owners(bounds)
    line_idx = np.arange(len(sizes))
    end = np.searchsorted(byte_offsets, byte_offsets[:-1] + min_bytes)
    start = (
        np.searchsorted(byte_offsets, byte_offsets[1:] - min_bytes, side="right") - 1
    )
    forward_mask = end <= bounds[doc_idx + 1]
    backward_mask = (start >= bounds[doc_idx]) & (end[start] != line_idx + 1)
    return np.append(line_idx[forward_mask], start[backward_mask]), np.append(
        end[forward_mask], line_idx[backward_mask] + 1
    )


def _extract_runs(lines_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the hash, span and `size` of every single line and every run from `_find_shortest_runs`.

    `is_new` marks the first occurrence of a run within its document.
    """

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for input_batch in batches:
            for row_slice in batch_slices(
                input_batch["sizes"].value_lengths().to_numpy(), _LINE_BATCH_SIZE
            ):
                batch = input_batch[row_slice]
                (hashes, bounds), (sizes, _) = from_list_array(
                    batch["hashes"]
                ), from_list_array(batch["sizes"])
                start, end = _find_shortest_runs(sizes, bounds, min_bytes)
                short_lines = np.flatnonzero(sizes < min_bytes)
                byte_offsets = counts_to_bounds(sizes)
                start = np.append(start, short_lines)
                end = np.append(end, short_lines + 1)
                salted_hashes = mix64(
                    hashes.view(np.uint64)[concat_ranges(start, end - start)]
                    + salt(concat_ranges(0, end - start))
                )
                run_hashes = row_sums(
                    salted_hashes, counts_to_bounds(end - start), np.uint64
                )
                doc_idx = owners(bounds)[start]
                keys = batch.select(KEY).take(doc_idx).columns
                first_line = bounds[doc_idx]
                is_new = ~pd.Index(run_hashes + salt(doc_idx)).duplicated()
                yield *keys, run_hashes, start - first_line, end - first_line, byte_offsets[
                    end
                ] - byte_offsets[
                    start
                ], is_new

    schema = f"{_KEY_SCHEMA}, run long, start int, end int, size int, is_new boolean"
    return map_batches(lines_df.drop("numbers"), hash_runs, schema)


def _find_repeated_runs(runs_df: DataFrame) -> DataFrame:
    """Return the occurrences of each run outside the first document that contains it.

    Each row includes the location of the first occurrence and the run's document frequency (`holders`).
    """
    source = struct(
        *(
            col(key_col).alias(source_col)
            for key_col, source_col in zip(KEY, _SOURCE_KEY)
        ),
        col("start").alias("source_start"),
        col("end").alias("source_end"),
    )
    sources_df = (
        runs_df.where("is_new")
        .groupBy("run")
        .agg(count("*").alias("holders"), F.min(source).alias("source"))
    )
    sources_df = sources_df.where(col("holders") > 1).select(
        "run", "holders", "source.*"
    )
    is_other_doc = (col(KEY[0]) != col(_SOURCE_KEY[0])) | (
        col(KEY[1]) != col(_SOURCE_KEY[1])
    )
    return materialize(
        join_lookup(runs_df.drop("is_new"), sources_df, ["run"])
        .where(is_other_doc)
        .drop("run"),
        "repeated-lines",
    )


def _find_aligned_lines(
    repeats_df: DataFrame, lines_df: DataFrame, min_bytes: int, max_gap: int
) -> DataFrame:
    """Return the `position` of each line that `find_common_lines` aligns with one of the document's sources."""
    long_run = when(col("size") >= min_bytes, F.array("start", "end", "source_start"))
    pairs_df = repeats_df.groupBy(*KEY, *_SOURCE_KEY).agg(
        *(F.min(name).alias(name) for name in ("start", "source_start")),
        *(F.max(name).alias(name) for name in ("end", "source_end")),
        flatten(sort_array(collect_list(long_run))).alias("runs"),
        F.sum("size").alias("shared_bytes"),
    )

    # Shuffle only the overlapping range, so a huge document that shares a line with many others stays cheap.
    def slice_overlap(array_col: str, prefix: str = "") -> Column:
        return F.slice(
            array_col,
            col(f"{prefix}start") + 1,
            col(f"{prefix}end") - col(f"{prefix}start"),
        )

    sources_df = lines_df.select(*KEY, "hashes").toDF(*_SOURCE_KEY, "hashes")
    passthrough_cols = [*KEY, "start", "source_start", "runs"]
    pairs_df = join_lookup(
        pairs_df.where(col("shared_bytes") >= min_bytes), sources_df, _SOURCE_KEY
    ).select(
        *passthrough_cols, "end", slice_overlap("hashes", "source_").alias("earlier")
    )
    pairs_df = join_lookup(pairs_df, lines_df.drop("numbers"), KEY).select(
        *passthrough_cols,
        slice_overlap("hashes").alias("later"),
        "earlier",
        slice_overlap("sizes").alias("sizes"),
    )

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            positions, columns = [], batch.drop_columns(list(KEY)).columns
            for start, source_start, runs, *line_arrays in zip(
                *(column.to_numpy(False) for column in columns)
            ):
                shared_runs = (
                    runs.reshape(-1, 3) - [start, start, source_start]
                ).tolist()
                common_lines = find_common_lines(
                    *(array.tolist() for array in line_arrays),
                    shared_runs,
                    min_bytes,
                    max_gap,
                )
                positions.append([start + offset for offset in common_lines])
            yield *batch.select(KEY).columns, positions

    aligned_df = map_batches(
        pairs_df, align_pairs, f"{_KEY_SCHEMA}, positions array<int>"
    )
    return aligned_df.select(*KEY, explode("positions").alias("position"))


def repeated_lines(
    documents: DataFrame,
    min_block_bytes: int = 40,
    max_gap: int = 1,
    boilerplate_documents: int = 100,
) -> DataFrame:
    """Return the KEY columns and `removed_lines` of each document that `remove_repeated_blocks` would modify."""
    if min_block_bytes < 1 or max_gap < 0:
        raise ValueError("min_block_bytes must be at least 1, and max_gap at least 0")
    lines_df = _build_line_table(documents)
    repeats_df = _find_repeated_runs(_extract_runs(lines_df, min_block_bytes))
    is_boilerplate = col("holders") > boilerplate_documents
    aligned_df = _find_aligned_lines(
        repeats_df.where(~is_boilerplate), lines_df, min_block_bytes, max_gap
    )
    boilerplate_df = repeats_df.where(is_boilerplate).select(
        *KEY, explode(sequence("start", col("end") - 1))
    )
    positions_df = (
        aligned_df.union(boilerplate_df)
        .groupBy(*KEY)
        .agg(sort_array(collect_set("position")).alias("positions"))
    )
    line_numbers = col("numbers")
    removed_lines = flatten(
        transform(
            "positions",
            lambda pos: sequence(line_numbers[pos], line_numbers[pos + 1] - 1),
        )
    )
    return positions_df.join(lines_df, list(KEY)).select(
        *KEY, removed_lines.alias("removed_lines")
    )


def remove_repeated_blocks(
    documents: DataFrame,
    min_block_bytes: int = 40,
    max_gap: int = 1,
    boilerplate_documents: int = 100,
) -> DataFrame:
    """Remove blocks that appear in an earlier document from `text`, listing their line numbers in `removed_lines`.

    A block is a sequence of lines totaling at least `min_block_bytes`. Every block of consecutive lines found in an
    earlier document is removed. So is an aligned block with gaps of up to `max_gap` differing lines, although the
    differing lines are kept. Lines are compared with surrounding whitespace stripped. Blank lines do not interrupt a
    block, and those following a removed line are removed with it. A line found in more than `boilerplate_documents`
    distinct documents is removed from all but the first, regardless of length. Duplicates within a single document
    are kept and do not affect other documents.

    Documents are ordered by ascending `doc_id`, nulls last, with a hash of the text as the tiebreaker. Rows with the
    same id and text are treated as one document and get the same result. No rows are dropped: null text stays null,
    and a text may become empty. An existing `removed_lines` column is overwritten, other columns are unchanged, and
    empty input returns no rows. Memory use per task is a few tens of times the size of the longest text.
    """
    removals_df = materialize(
        repeated_lines(documents, min_block_bytes, max_gap, boilerplate_documents),
        "removed-lines",
    )
    text = col("row.text")
    removed_lines = col("removed_lines")
    lines = col("lines")
    df = join_lookup(nest_rows(documents), removals_df, KEY, "left")
    df = compute_columns_once(
        df,
        ["row", "removed_lines"],
        lines=when(removed_lines.isNotNull(), split(text, "\n")),
    )
    retained_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), removed_lines),
        lambda i: lines[i],
    )
    return unnest_rows(
        df,
        text=when(removed_lines.isNull(), text).otherwise(
            array_join(retained_lines, "\n")
        ),
        removed_lines=coalesce(removed_lines, F.array().cast("array<int>")),
    )
