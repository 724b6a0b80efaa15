"""Build a Type 2 slowly changing dimension (SCD) of listing ratings from page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead

from sitetally.functions.listings import DEFAULT_SITE, ListingSite
from sitetally.operators.listings import PAGE_ORDER, fetched, first_cards
from sitetally.operators.numbering import add_row_index
from sitetally.operators.skew import transform_with_skew_split
from sitetally.scratch import materialize

_RATING_COLUMN = "diamond_rating"


def _find_runs_with_window(fetches: DataFrame) -> DataFrame:
    url_window = Window.partitionBy("url").orderBy(*PAGE_ORDER)
    valid_to = lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return (
        fetches.withColumn(
            "opens_run",
            ~col(_RATING_COLUMN).eqNullSafe(lag(_RATING_COLUMN).over(url_window)),
        )
        .withColumn("version", count_if("opens_run").over(url_window).cast("int"))
        .groupBy("url", "version", _RATING_COLUMN)
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("fetch_count"))
        .select(
            "url",
            "version",
            _RATING_COLUMN,
            "valid_from",
            valid_to.alias("valid_to"),
            "fetch_count",
        )
    )


def _find_runs_with_joins(fetches: DataFrame) -> DataFrame:
    """Like `_find_runs_with_window`, but self-joins on row index for URLs with too many fetches for one task."""
    indexed_df = add_row_index(fetches, ["url"], PAGE_ORDER).toDF(
        *fetches.columns, "turn", "turns"
    )
    previous_ratings = indexed_df.selectExpr("url", "turn + 1 AS turn", _RATING_COLUMN)
    run_starts = add_row_index(
        indexed_df.join(previous_ratings, previous_ratings.columns, "left_anti"),
        ["url"],
        ["turn"],
    )
    next_run_starts = run_starts.selectExpr(
        "url",
        "row_index - 1 AS row_index",
        "fetched_at AS valid_to",
        "turn AS next_turn",
    )
    return run_starts.join(next_run_starts, ["url", "row_index"], "left").selectExpr(
        "url",
        "CAST(row_index + 1 AS int) AS version",
        _RATING_COLUMN,
        "fetched_at AS valid_from",
        "valid_to",
        "coalesce(next_turn, turns) - turn AS fetch_count",
    )


def build_rating_history(
    pages: DataFrame, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Return one row per run of consecutive fetches of a URL with the same rating, including its validity period.

    Fetches without a listing card neither start nor end a run. `valid_to` is null for the current run.
    """
    ratings = materialize(
        first_cards(fetched(pages), site).select("url", *PAGE_ORDER, _RATING_COLUMN),
        "ratings",
    )
    return transform_with_skew_split(
        ratings.dropna(subset=_RATING_COLUMN),
        ["url"],
        ordinary=_find_runs_with_window,
        hot=_find_runs_with_joins,
    )
