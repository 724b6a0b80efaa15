"""Row numbering and cumulative sums for groups that may be too large for a single window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from sitetally.operators.joins import join_lookup
from sitetally.operators.rows import get_shuffle_partitions
from sitetally.scratch import materialize

SLICE, PLACE = "_slice", "_place"


def split_into_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows by (`keys`, `order_by`) into evenly sized slices, so a skewed key spans many of them.

    Adds SLICE, the partition ID, which follows the sort order, and PLACE, which is consecutive within a slice.
    The result is materialized because range boundaries are sampled and would differ between evaluations.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_columns = {
        SLICE: spark_partition_id(),
        PLACE: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_columns), "slices")


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition the output of `split_into_range_slices` by slice ID for per-slice window functions.

    Hash partitioning would put several slices in the same task.
    """
    return sliced.repartitionById(get_shuffle_partitions(sliced), SLICE)


def add_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based `row_index` within each key, sorted by `order_by`, and the group size as `total_rows`.

    Works like `row_number` without sending a whole group to one task: the only window is over a key's slice sizes.
    Keys must not be null.
    """
    sliced = split_into_range_slices(df, keys, order_by)
    slice_sizes = sliced.groupBy(*keys, SLICE).agg(
        count("*").alias("size"), F.min(PLACE).alias("first_place")
    )
    key_window = Window.partitionBy(*keys)
    preceding_row_count = F.sum("size").over(key_window.orderBy(SLICE)) - col("size")
    offsets = slice_sizes.select(
        *keys,
        SLICE,
        (preceding_row_count - col("first_place")).alias("_shift"),
        F.sum("size").over(key_window).alias("total_rows"),
    )
    return join_lookup(sliced, offsets, [*keys, SLICE]).select(
        *df.columns, (col(PLACE) + col("_shift")).alias("row_index"), "total_rows"
    )


def add_reverse_cumulative_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Add sums over the current and following rows of each key. `sums` maps output names to non-null input columns.

    Like `add_row_index`, this avoids sending a whole group to one task. Keys must not be null, and `order_by`
    must have no ties.
    """
    sliced = split_into_range_slices(df, keys, order_by)
    slice_keys = [*keys, SLICE]
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(desc(PLACE))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    following_totals = slice_totals.select(
        *slice_keys,
        struct(*(F.sum(name).over(following_window).alias(name) for name in sums)),
    )
    partial_sums = repartition_by_slice(sliced).withColumns(
        {name: F.sum(column).over(slice_window) for name, column in sums.items()}
    )
    cumulative_sums = (
        (col(name) + coalesce(col("_later")[name], lit(0))).alias(name) for name in sums
    )
    return join_lookup(
        partial_sums, following_totals.toDF(*slice_keys, "_later"), slice_keys
    ).select(*df.columns, *cumulative_sums)
