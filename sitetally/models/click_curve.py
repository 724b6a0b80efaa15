"""Fit click-through rate (CTR) curves by rank from the search log."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from sitetally.operators.ranks import BASIS_POINTS
from sitetally.operators.rows import deduplicate_by_id
from sitetally.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


def falling_rates(clicks: Sequence[int], impressions: Sequence[int]) -> list[float]:
    """Fit non-increasing rates to clicks / impressions by weighted least-squares isotonic regression.

    Uses the pool adjacent violators algorithm (Ayer et al., 1955), comparing rates with integer arithmetic.
    """
    pools: list[tuple[int, int, int]] = []
    for n_clicks, n_impressions in zip(clicks, impressions):
        size = 1
        while pools and pools[-1][0] * n_impressions < n_clicks * pools[-1][1]:
            prev_clicks, prev_impressions, prev_size = pools.pop()
            n_clicks, n_impressions, size = (
                n_clicks + prev_clicks,
                n_impressions + prev_impressions,
                size + prev_size,
            )
        pools.append((n_clicks, n_impressions, size))
    return [
        n_clicks / n_impressions
        for n_clicks, n_impressions, size in pools
        for _ in range(size)
    ]


def _fit(clicks: pa.Array, impressions: pa.Array) -> pa.Array:
    return pa.array(
        map(falling_rates, clicks.to_pylist(), impressions.to_pylist()),
        pa.list_(pa.float64()),
    )


def _fitted_ctr_basis_points() -> Column:
    return F.round(col("fitted_ctr") * BASIS_POINTS).cast("int")


def _impressions_with_rank(search_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the log rows that have a device and impressions, and round each position half up to a `rank`."""
    valid_rows = search_log.filter(col("device").isNotNull() & (col("impressions") > 0))
    rank = F.round("position").try_cast("int").alias("rank")
    return deduplicate_by_id(
        valid_rows, "log_id", *columns, "device", rank, "clicks", "impressions"
    )


def fit_click_curves(search_log: DataFrame) -> DataFrame:
    """Return the observed CTR, the fitted CTR and the fitted CTR in `basis_points` for each device and rank.

    The log is aggregated by integer rank first, so each curve is fitted to only one point per result position.
    """
    return (
        _impressions_with_rank(search_log)
        .groupBy("device", "rank")
        .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
        .groupBy("device")
        .agg(
            sort_array(collect_list(struct("rank", "clicks", "impressions"))).alias(
                "point"
            )
        )
        .withColumn(
            "fitted_ctr",
            arrow_udf(_fit, "array<double>")("point.clicks", "point.impressions"),
        )
        .select("device", inline(arrays_zip("point", "fitted_ctr")))
        .select(
            "device",
            "point.*",
            (col("point.clicks") / col("point.impressions")).alias("observed_ctr"),
            "fitted_ctr",
            _fitted_ctr_basis_points().alias("basis_points"),
        )
    )


def compute_click_shortfall(search_log: DataFrame, curves: DataFrame) -> DataFrame:
    """Compare each page's actual clicks with the clicks that the curves predict at its positions.

    `z_score` is the difference in standard deviations of a binomial count. A large negative value suggests that the
    title or description discourages clicks.
    """
    ctr, clicks = col("fitted_ctr"), F.sum("clicks")
    expected, variance = (
        F.sum(col("impressions") * factor) for factor in (ctr, ctr * (1 - ctr))
    )
    page_impressions = _impressions_with_rank(
        search_log.filter(col("page").isNotNull()), "client_id", "page"
    )
    return (
        page_impressions.join(curves.select("device", "rank", ctr), ["device", "rank"])
        .groupBy("client_id", "page")
        .agg(
            F.sum("impressions").alias("impressions"),
            clicks.alias("clicks"),
            expected.alias("expected_clicks"),
            try_divide(clicks - expected, sqrt(variance)).alias("z_score"),
        )
    )


def get_click_curve(curves: DataFrame, device: str, ranks: int = 10) -> tuple[int, ...]:
    """Return a device's fitted curve in the format expected by `RankRules.click_curve`.

    A missing rank is backfilled from the next observed rank, or is 0 if there is none.
    """
    device_curve = curves.filter(
        (col("device") == device) & col("rank").between(1, ranks)
    )
    bps_by_rank = dict(
        device_curve.select("rank", _fitted_ctr_basis_points()).collect()
    )
    return tuple(
        max((bps for r, bps in bps_by_rank.items() if r >= rank), default=0)
        for rank in range(1, ranks + 1)
    )
