"""Registry queries that validate entries and list pending loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit

from sitetally.operators import health, registry, requests
from sitetally.operators.joins import union_with_label
from sitetally.operators.pulls import FEEDS, REQUEST_DETAIL_COLUMNS, SEARCH, TRAFFIC
from sitetally.operators.rank_specs import (
    RANK_ENTRY_KEYS,
    flag_shared_columns,
    list_spec_columns,
)
from sitetally.operators.registry import DAILY_ENTRY_KEYS
from sitetally.plans import fetching
from sitetally.queries.defaults import RUN_DATE, resolve_output_folder
from sitetally.sources.inputs import Inputs


def registry_scan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the entries of all three registries, showing unparseable or stale watermarks and duplicate entries."""
    inputs = Inputs(spark, data_dir)
    return health.combine_registry_entries(
        {feed: inputs[f"{feed}_registry"] for feed in FEEDS}, run_date
    )


def report_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every valid traffic and rank report definition with the number of entries that load it."""
    inputs = Inputs(spark, data_dir)
    return health.get_reports_in_use(
        inputs["traffic_catalog"], inputs["traffic_registry"], inputs["rank_registry"]
    )


def pending_day_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the days that the search and traffic loads still need to request for each entry."""
    inputs = Inputs(spark, data_dir)
    entries_by_feed = {
        SEARCH: registry.search_entries(inputs["search_registry"]),
        TRAFFIC: registry.get_runnable_traffic_entries(inputs["traffic_registry"]),
    }
    days_behind = (datediff(lit(run_date), "mark") - 1).alias("days_behind")
    pending_days_df = registry.explode_pending_days(
        union_with_label("feed", entries_by_feed), run_date
    )
    return pending_days_df.select(
        "feed", *DAILY_ENTRY_KEYS, "date", "mark", days_behind
    )


def pending_period_bounds(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each rank entry's validation status and the range of closed weeks or months still to load."""
    entries_df = registry.rank_entries(
        Inputs(spark, data_dir)["rank_registry"], run_date
    )
    return entries_df.select(
        *RANK_ENTRY_KEYS, "grain", "start_period", "end_period", "status", "first_day"
    )


def pending_requests(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Return the requests, with their parameters, needed to fetch all pending data for the three feeds."""
    requests_df = fetching.build_pending_requests(
        Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date
    )
    return requests_df.drop(*REQUEST_DETAIL_COLUMNS)


def list_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that refresh each client's crawl errors, profiles, segments, accounts and search engines."""
    inputs = Inputs(spark, data_dir)
    return requests.build_list_requests(
        inputs["search_registry"], inputs["traffic_registry"], inputs["rank_registry"]
    )


def traffic_client_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runnable traffic entry, normalized, with its profile and readiness status."""
    inputs = Inputs(spark, data_dir)
    entries_df = registry.traffic_entries(
        inputs["traffic_registry"], inputs["traffic_catalog"], inputs["list_responses"]
    )
    profile_cols = ["account_id", "property_id", "view_id", "profile_name"]
    return entries_df.select(
        *DAILY_ENTRY_KEYS, "site_url", "key_file", *profile_cols, "status"
    )


def rank_spec_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target columns of each rank entry's spec, flagging schema mismatches among entries sharing a table."""
    return flag_shared_columns(
        list_spec_columns(Inputs(spark, data_dir)["rank_registry"])
    )
