"""Handle data skew by detecting hot keys, which have too many rows for a single task.

A skew-safe transform usually takes more shuffles than processing each key in one task. Detecting hot keys from a
sample limits that overhead to their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

SAMPLE_FRACTION = 0.01
# A key is hot if it has at least this many rows, or at least this share of all rows.
HOT_ROWS = 1_000_000
HOT_SHARE = 0.05
MAX_HOT_KEYS = 10_000
# Minimum number of sampled rows needed to estimate a key's share.
MIN_SAMPLED_ROWS = 10

Transform = Callable[[DataFrame], DataFrame]


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of up to MAX_HOT_KEYS hot keys, estimated from a sample of the key columns."""
    key_counts = rows.sample(SAMPLE_FRACTION, seed=0).rollup(xxhash64(*keys)).count()
    frequent_keys = key_counts.filter(col("count") >= MIN_SAMPLED_ROWS)
    top_counts = dict(
        frequent_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    # The rollup returns its grand total under the null key.
    hot_threshold = min(HOT_ROWS * SAMPLE_FRACTION, HOT_SHARE * top_counts.pop(None, 0))
    return [
        key_hash for key_hash, count in top_counts.items() if count >= hot_threshold
    ]


def transform_with_skew_split(
    rows: DataFrame, keys: Sequence[str], *, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply `hot` to the rows of hot keys and `ordinary` to the rest, and union the results.

    Both transforms must give the same result for any key, so that sampling affects only performance. If the number of
    hot keys reaches MAX_HOT_KEYS, `hot` is applied to all rows.
    """
    hot_key_hashes = hot_keys(rows, keys)
    if len(hot_key_hashes) == MAX_HOT_KEYS:
        return hot(rows)
    if not hot_key_hashes:
        return ordinary(rows)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))
