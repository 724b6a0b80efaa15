"""Approximate distinct counts and quantiles computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    trunc,
    when,
    xxhash64,
)

from sitetally.functions.dates import utc_date
from sitetally.operators.rows import deduplicate_by_id

# 2^14 buckets: at most about 8 kB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_daily_visitor_sketches(web_hits: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of visitors per client and `date`. Unlike distinct counts, sketches are mergeable."""
    return (
        web_hits.filter(col("visitor_id").isNotNull())
        .groupBy("client_id", utc_date("ts").alias("date"))
        .agg(hll_sketch_agg("visitor_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate each client's distinct `visitors` at day, week and month grain."""
    period_starts = {
        "day": col("date"),
        "week": trunc("date", "week"),
        "month": trunc("date", "month"),
    }
    periods = create_map(
        *(
            expr
            for grain, start in period_starts.items()
            for expr in (lit(grain), start)
        )
    )
    return (
        sketches.select(
            "client_id", explode(periods).alias("grain", "period_start"), "sketch"
        )
        .groupBy("client_id", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))
    )


def approx_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    steps: int = 200,
    shards: int = 256,
) -> DataFrame:
    """Compute each key's total weight and weighted quantiles, with a rank error below 1 / `steps` of the total weight.

    Spark's built-in quantile sketch does not support weights. Instead, each key's distinct values are hashed into
    shards, each shard is split into `steps` equal-weight buckets, and only each bucket's maximum value and total weight
    are merged: at most `steps * shards` rows per key. The error bound is deterministic, not probabilistic.
    """
    shard_window = Window.partitionBy(*keys, "shard")
    preceding_weight = F.sum(weight_col).over(shard_window.orderBy(value_col)) - col(
        weight_col
    )
    summary = (
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight_col).alias(weight_col))
        .withColumn("shard", pmod(xxhash64(value_col), lit(shards)))
        .withColumn(
            "step",
            floor(preceding_weight / F.sum(weight_col).over(shard_window) * steps),
        )
        .groupBy(*keys, "shard", "step")
        .agg(F.max(value_col).alias(value_col), F.sum(weight_col).alias(weight_col))
    )
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum(weight_col).over(key_window.orderBy(value_col)) / F.sum(
        weight_col
    ).over(key_window)
    quantile_aggs = [
        F.min(when(col("reached") >= quantile, col(value_col))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        summary.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum(weight_col).alias(weight_col), *quantile_aggs)
    )


def compute_position_quantiles(search_log: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of search position per client and device, weighted by impressions."""
    keys = ["client_id", "device"]
    deduplicated_df = deduplicate_by_id(
        search_log.filter(col("impressions") > 0),
        "log_id",
        *keys,
        "position",
        "impressions",
    )
    return approx_weighted_quantiles(
        deduplicated_df,
        keys,
        "position",
        "impressions",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )
