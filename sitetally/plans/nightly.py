"""End-to-end nightly job: plan pending requests, fetch and archive their pages, load all feeds, advance watermarks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from sitetally.operators.joins import null_safe_join, union_by_name, union_with_label
from sitetally.operators.pulls import RANK
from sitetally.plans.feeds import load_feeds
from sitetally.plans.fetching import FETCH_BATCH_SIZE, FetchRun, fetch_pending
from sitetally.plans.ledger import read_stored_pulls
from sitetally.plans.store import PublishedRun
from sitetally.sources.inputs import Inputs
from sitetally.sources.paging import PageReader
from sitetally.sources.retries import DEFAULT_RETRY_POLICY, Retries

_ENTRY_KEYS = ("feed", "client_id", "account_id", "sql_table_name")


def _count_fetches(fetch_run: FetchRun, ledger_pulls: DataFrame) -> DataFrame:
    """Count requests and new pulls per entry. Every attempt is archived, so attempt counts come from `ledger_pulls`."""
    new_pulls = fetch_run.pulls.select("pull_id", *_ENTRY_KEYS).join(
        ledger_pulls.select("pull_id", "complete", "tries"), "pull_id", "left"
    )
    events = [
        fetch_run.requests.selectExpr(*_ENTRY_KEYS, "1 AS request"),
        new_pulls.selectExpr(*_ENTRY_KEYS, "1 AS pull", "complete", "tries"),
    ]
    return (
        union_by_name(events)
        .groupBy(*_ENTRY_KEYS)
        .agg(
            count("request").alias("requests"),
            (count("request") - count("pull")).alias("skipped"),
            (count("pull") - count_if("complete")).alias("incomplete"),
            coalesce(F.sum("tries"), lit(0)).alias("tries"),
        )
    )


def _with_load_outcomes(
    counts: DataFrame, loads: Mapping[str, PublishedRun]
) -> DataFrame:
    # The account is part of the join key for rank entries only.
    join_keys = ["feed", "client_id", "sql_table_name", "rank_account"]
    outcomes = union_with_label(
        "feed", {feed: load.outcome for feed, load in loads.items()}
    )
    outcomes = outcomes.withColumnRenamed("account_id", "rank_account").select(
        *join_keys, "rows_loaded", "new_mark"
    )
    counts = counts.withColumn(
        "rank_account", when(col("feed") == RANK, col("account_id"))
    )
    return (
        null_safe_join(counts, outcomes, join_keys, "left")
        .drop("rank_account")
        .withColumnRenamed("new_mark", "mark")
    )


def fetch_and_load(
    inputs: Inputs,
    output: str,
    run_date: date,
    reader: PageReader,
    retries: Retries = DEFAULT_RETRY_POLICY,
    wave_size: int = FETCH_BATCH_SIZE,
) -> DataFrame:
    """Fetch into the `report_responses` archive, load it into `output`, and return a summary per pending entry.

    The summary counts `requests`, requests `skipped` because a complete pull was already archived, `incomplete` new
    pulls, attempts across new pulls (`tries`) and `rows_loaded`. `mark` is the entry's watermark after the load.
    """
    fetch_run = fetch_pending(
        inputs, output, run_date, reader, retries=retries, wave_size=wave_size
    )
    loads = load_feeds(inputs, output, run_date)
    return _with_load_outcomes(
        _count_fetches(fetch_run, read_stored_pulls(inputs.spark, output)), loads
    )
