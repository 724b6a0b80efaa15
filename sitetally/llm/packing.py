"""Pack tokenized documents into training sequences with little padding and few document splits.

Each document fills as many full sequences as it can, and the remainder is its tail. Only the histogram of tail lengths
is collected to the driver. A cutting-stock plan over that histogram determines how many sequences use each pattern of
lengths. The pieces of each length are then ranked by document and assigned to the plan's slots in order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    from_json,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from sitetally.llm.cutting_stock import solve_cutting_stock, build_size_classes
from sitetally.llm.tokens import ID_BYTES, tokenize
from sitetally.operators.numbering import add_row_index


class PackingPlan(NamedTuple):
    """Tails are split every `cut` tokens and pieces rounded up to `sizes`. `patterns` holds (pattern, count) pairs."""

    cut: int
    sizes: np.ndarray
    patterns: list[tuple[np.ndarray, int]]

    @property
    def sequences(self) -> int:
        return sum(count for _, count in self.patterns)


def plan_tail_packing(
    tail_counts: np.ndarray, max_classes: int, max_padding: float
) -> PackingPlan:
    """Build a packing plan from a histogram of tail lengths. The sequence capacity is `len(tail_counts)`.

    Tails are not split if that wastes at most one sequence plus the fraction `max_padding`. Otherwise (e.g. when all
    are just over half a sequence), they are split at half the capacity, then at a quarter, and so on.
    """
    capacity = split_length = len(tail_counts)
    lengths = np.arange(capacity)
    min_sequences = -(-int(tail_counts @ lengths) // capacity)
    while True:
        piece_counts = np.zeros(split_length + 1, dtype=np.int64)
        np.add.at(piece_counts, lengths % split_length, tail_counts)
        piece_counts[0], piece_counts[split_length] = 0, tail_counts @ (
            lengths // split_length
        )
        sizes, demand = build_size_classes(piece_counts, max_classes)
        plan = PackingPlan(
            split_length, sizes, solve_cutting_stock(sizes, demand, capacity)
        )
        if (plan.sequences - 1) * (
            1 - max_padding
        ) <= min_sequences or split_length == 1:
            return plan
        split_length //= 2


def _build_placement_rows(
    plan: PackingPlan, capacity: int, n_full_pieces: int
) -> list[tuple[int, ...]]:
    """Return (size, first rank, end rank, first sequence, pieces per sequence) rows, with full-length pieces first."""
    rows = [(capacity, 0, n_full_pieces, 0, 1)]
    sequence_id = n_full_pieces
    first_ranks = np.zeros(len(plan.sizes), dtype=np.int64)
    for pattern, count in plan.patterns:
        end_ranks = first_ranks + pattern * count
        for idx in np.flatnonzero(pattern):
            rows.append(
                (
                    int(plan.sizes[idx]),
                    int(first_ranks[idx]),
                    int(end_ranks[idx]),
                    sequence_id,
                    int(pattern[idx]),
                )
            )
        first_ranks = end_ranks
        sequence_id = sequence_id + count
    return rows


def _split_into_pieces(
    tokens: DataFrame, capacity: int, split_length: int
) -> DataFrame:
    n_tokens = col("n_tokens")
    start = col("start")
    tail_start = n_tokens - n_tokens % capacity
    starts = array_union(
        sequence(lit(0), tail_start, lit(capacity)),
        sequence(tail_start, n_tokens, lit(split_length)),
    )
    length = when(start < tail_start, capacity).otherwise(
        least(lit(split_length), n_tokens - start)
    )
    ids = substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    pieces = tokens.withColumn("start", explode(starts)).filter(start < n_tokens)
    return pieces.select(
        "row_id",
        "doc_id",
        "start",
        length.alias("length"),
        n_tokens.alias("doc_tokens"),
        ids.alias("ids"),
        crc32(ids).alias("ids_crc32"),
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_classes: int = 256,
    max_padding: float = 0.01,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most `capacity` token ids.

    The columns are `doc_id`, `start` within the document, `length`, `doc_tokens`, `ids` (little-endian uint32),
    `ids_crc32`, `sequence_id` (contiguous from 0) and `offset` within the sequence (contiguous from 0). Every token,
    including `end_id`, belongs to exactly one piece. The plan uses up to `max_classes` size classes.

    A null or empty text produces only `end_id`. Every row is packed, including duplicate rows and rows with a null or
    non-unique id. Other columns are ignored, and an empty input produces no pieces.
    """
    tokens = tokenize(documents, tokenizer_path, end_id)
    tail_counts = np.zeros(capacity, dtype=np.int64)
    n_full_pieces = 0
    histogram = tokens.groupBy(col("n_tokens") % capacity).agg(
        F.count("*"), F.sum("n_tokens")
    )
    for length, count, total_tokens in histogram.collect():
        tail_counts[length] = count
        n_full_pieces += (total_tokens - length * count) // capacity
    plan = plan_tail_packing(tail_counts, max_classes, max_padding)

    pieces = _split_into_pieces(tokens, capacity, plan.cut)
    sizes = np.append(plan.sizes, capacity)
    size_by_length = from_json(
        lit(str(sizes[np.searchsorted(sizes, range(capacity + 1))].tolist())),
        "array<int>",
    )
    order_by = ["doc_id", "doc_tokens", "start", "row_id"]
    ranked = add_row_index(
        pieces.select(*order_by, size_by_length[col("length")].alias("class")),
        ["class"],
        order_by,
    )

    # The plan has at most a few rows per pair of size classes, regardless of corpus size.
    # Pass it as an Arrow table: a list of rows would start a second pool of Python workers on every executor.
    schema = StructType.fromDDL(
        "class int, first_rank long, end_rank long, first_sequence long, per_sequence long"
    )
    columns = list(zip(*_build_placement_rows(plan, capacity, n_full_pieces)))
    placements = documents.sparkSession.createDataFrame(
        pa.table(columns, schema.names), schema
    )
    assignments = (
        ranked.join(broadcast(placements), "class")
        .filter("row_index >= first_rank AND row_index < end_rank")
        .selectExpr(
            "row_id",
            "start",
            "first_sequence + (row_index - first_rank) DIV per_sequence AS sequence_id",
        )
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(*order_by)
    )
    return pieces.join(assignments, ["row_id", "start"]).select(
        *pieces.drop("row_id").columns,
        "sequence_id",
        (cumulative_length - col("length")).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with `n_tokens`, `ids`, `doc_ids` and `offsets`.

    Sequences whose length is a power of two are left unpadded; all others are padded to `capacity` with `pad_id`.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        ids,
        (padded_length * ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
