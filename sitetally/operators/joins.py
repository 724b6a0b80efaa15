"""Join helpers that handle skewed and null join keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sitetally.operators.rows import repartition_by_keys

TILE_ROWS = 2_000
BROADCAST_IDS = 2_000_000


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one or a few rows per key.

    There is no broadcast hint because the lookup tables grow with the data. AQE broadcasts the table if it is
    small at runtime, and otherwise splits skewed partitions across tasks. Skew join optimization requires both
    sides to come directly from a shuffle, which is not the case after an aggregation on the join keys;
    rebalancing the smaller side adds that shuffle.
    """
    return rows.join(table.hint("rebalance"), list(keys), how)


def filter_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Keep the rows whose `column` is in `ids`, a single-column DataFrame of numeric IDs that is evaluated twice.

    Up to BROADCAST_IDS IDs are broadcast to avoid shuffling wide rows. The result is the same either way.
    """
    non_null_ids = ids.toDF(column).dropna()
    return rows.join(
        (
            broadcast(non_null_ids)
            if non_null_ids.count() <= BROADCAST_IDS
            else non_null_ids
        ),
        column,
        "left_semi",
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys on both sides.

    Spark detects skew from a join's input size, which here can be small while the output is huge. Each key's rows
    are therefore hashed into buckets of about `tile_rows` per side, and each pair of buckets (a tile) gets its
    own salted join key.
    """
    salted_keys = [*keys, "left_part", "right_part"]

    def count_salt_buckets(rows: DataFrame, side: str) -> DataFrame:
        skewed_keys = rows.groupBy(*keys).count().filter(col("count") > tile_rows)
        return skewed_keys.select(
            *keys, ceil(col("count") / tile_rows).alias(f"{side}_parts")
        )

    bucket_counts = count_salt_buckets(left, "left").join(
        count_salt_buckets(right, "right"), list(keys), "full"
    )

    def add_salt_columns(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            coalesce(f"{name}_parts", lit(1)) for name in (side, other_side)
        )
        salt = pmod(xxhash64(*rows.columns), num_buckets).alias(f"{side}_part")
        other_salts = explode(sequence(lit(0), num_other_buckets - 1)).alias(
            f"{other_side}_part"
        )
        return repartition_by_keys(
            join_lookup(rows, bucket_counts, keys, "left").select(
                *rows.columns, salt, other_salts
            ),
            *salted_keys,
        )

    joined = add_salt_columns(left, "left", "right").join(
        add_salt_columns(right, "right", "left").hint("merge"), salted_keys
    )
    return joined.drop("left_part", "right_part")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the left side's key columns."""
    right_key_names = {key: f"right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_names), join_conditions, how
    ).drop(*right_key_names.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_by_name`, adding each DataFrame's name as a leading column named by `label`."""
    return union_by_name(
        df.select(lit(name).alias(label), "*") for name, df in dfs.items()
    )
