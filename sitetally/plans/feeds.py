"""Run multiple feed loads as a single job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from sitetally.operators.joins import union_with_label
from sitetally.operators.pulls import FEEDS, RANK, SEARCH, TRAFFIC
from sitetally.operators.rank_specs import TIME_COLUMN
from sitetally.parallel import run_concurrently
from sitetally.plans.rank_load import load_ranks
from sitetally.plans.search_load import load_search
from sitetally.plans.store import PublishedRun
from sitetally.plans.traffic_load import load_traffic
from sitetally.sources.inputs import Inputs

_FEED_LOADERS = {SEARCH: load_search, TRAFFIC: load_traffic, RANK: load_ranks}


def load_feeds(
    inputs: Inputs, output: str, run_date: date, feeds: Iterable[str] = FEEDS
) -> dict[str, PublishedRun]:
    """Load the feeds concurrently. They share no files, so if one fails, the rest finish before the error is raised."""
    loaders = {
        feed: partial(_FEED_LOADERS[feed], inputs, output, run_date) for feed in feeds
    }
    return dict(zip(loaders, run_concurrently(inputs.spark, loaders.values())))


def summarize_log(runs: Mapping[str, PublishedRun]) -> DataFrame:
    """Summarize the run logs as client and row counts per feed, status and detail (such as the failure reason)."""
    group_keys = ["feed", "status", "detail"]
    log_df = union_with_label(
        "feed", {feed: run.store.logged() for feed, run in runs.items()}
    )
    counts = [
        count_distinct("client_id").alias("client_count"),
        F.sum("row_count").alias("row_count"),
    ]
    return log_df.groupBy(*group_keys).agg(*counts).orderBy(*group_keys)


def summarize_tables(runs: Mapping[str, PublishedRun]) -> DataFrame:
    """Read each non-empty target table and return its client count, row count and date range."""
    rows_by_feed = {
        feed: run.read().select(
            "sql_table_name",
            "client_id",
            col(TIME_COLUMN if feed == RANK else "date").alias("date"),
        )
        for feed, run in runs.items()
    }
    rows = union_with_label("feed", rows_by_feed)
    return rows.groupBy("feed", "sql_table_name").agg(
        count_distinct("client_id").alias("client_count"),
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
