"""Queries that fetch API responses and validate, flatten and summarize stored ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitetally.operators import catalogs, flatten
from sitetally.operators.health import find_coverage_gaps
from sitetally.operators.joins import join_lookup, union_by_name
from sitetally.operators.pulls import (
    RANK,
    REQUEST_DETAIL_COLUMNS,
    SEARCH,
    TRAFFIC,
    count_pulls,
    filter_by_feed,
    get_pull_requests,
    walk_pulls,
)
from sitetally.operators.rank_specs import (
    DATASETS,
    RANK_ENTRY_KEYS,
    spec_fields,
    get_standard_columns,
)
from sitetally.operators.registry import DAILY_ENTRY_KEYS, parse_rank_registry
from sitetally.operators.responses import (
    find_bad_responses,
    compute_service_reliability,
    get_usable_pages,
)
from sitetally.operators.rows import hash_bucket
from sitetally.operators.traffic_specs import (
    parse_report_definitions,
    report_column_counts,
)
from sitetally.plans.fetching import archive_responses, open_response_archive
from sitetally.plans.ledger import PullLedger
from sitetally.queries.defaults import RUN_DATE, resolve_output_folder
from sitetally.sources.inputs import Inputs
from sitetally.sources.page_readers import RecordedReader
from sitetally.sources.paging import fetch_pages
from sitetally.sources.retries import Retries
from sitetally.sources.tables import save_snapshot


def _read_responses(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    return filter_by_feed(Inputs(spark, data_dir)["report_responses"], *feeds)


def paged_feed_fetch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay recorded requests page by page with bounded retries, archive successful pages, and return the page log."""
    recorded_df = Inputs(spark, data_dir)["report_responses"]
    fetch_result = fetch_pages(
        get_pull_requests(recorded_df),
        RecordedReader(recorded_df),
        Retries(wait_seconds=0),
    )
    archive_responses(
        fetch_result.responses,
        open_response_archive(Inputs(spark, resolve_output_folder(spark, output))),
    )
    return fetch_result.log


def fanned_out_feed_fetch(
    spark: SparkSession, data_dir: str, tasks_per_pull: int = 4
) -> DataFrame:
    """Replay rank and traffic requests as a row count probe, then parallel page ranges, and return the page log."""
    recorded_df = Inputs(spark, data_dir)["report_responses"]
    requests_df = filter_by_feed(get_pull_requests(recorded_df), RANK, TRAFFIC)
    return fetch_pages(
        requests_df,
        RecordedReader(recorded_df, tasks_per_pull),
        Retries(wait_seconds=0),
    ).log


def _validate_search_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = _read_responses(spark, data_dir, SEARCH)
    return walk_pulls(get_pull_requests(responses_df), responses_df).pulls


def _validate_counted_pulls(
    spark: SparkSession, data_dir: str, *feeds: str
) -> DataFrame:
    responses_df = _read_responses(spark, data_dir, *feeds)
    return count_pulls(get_pull_requests(responses_df), responses_df).pulls


def search_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each search pull's pages are contiguous from row 0 to a final empty page."""
    return _validate_search_pulls(spark, data_dir).select(
        "pull_id", "client_id", "report_date", "complete", "page_count", "end_row"
    )


def counted_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each rank or traffic pull has all the pages expected from its reported row count."""
    return _validate_counted_pulls(spark, data_dir, RANK, TRAFFIC).drop("page_size")


def pull_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Add all responses to a stored ledger in batches and return each pull's request, completion status and pages."""
    responses_df = Inputs(spark, data_dir)["report_responses"]
    ledger = PullLedger(
        spark, f"{resolve_output_folder(spark, output)}/ledger/all_feeds"
    )
    for batch in range(batches):
        ledger.add(responses_df.filter(hash_bucket(["response_id"], batches) == batch))
    return ledger.report().drop("page_size", *REQUEST_DETAIL_COLUMNS)


def load_coverage_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the date ranges that need a backfill because a daily feed has no complete pull for them."""
    return find_coverage_gaps(
        union_by_name(
            [
                _validate_search_pulls(spark, data_dir),
                _validate_counted_pulls(spark, data_dir, TRAFFIC),
            ]
        ),
        run_date,
    )


def search_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every usable search response, loaded or not, so that a value can be traced to its source page."""
    return flatten.flatten_search_pages(
        get_usable_pages(
            _read_responses(spark, data_dir, SEARCH), "client_id", "report_date"
        )
    )


def traffic_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every usable traffic response, loaded or not, whose table is defined in the catalog."""
    definitions_df = parse_report_definitions(
        Inputs(spark, data_dir)["traffic_catalog"]
    ).filter("NOT conflicting")
    column_counts_df = definitions_df.select("sql_table_name", *report_column_counts())
    pages_df = get_usable_pages(
        _read_responses(spark, data_dir, TRAFFIC), *DAILY_ENTRY_KEYS, "report_date"
    )
    return flatten.flatten_traffic_pages(
        join_lookup(pages_df, column_counts_df, ["sql_table_name"])
    )


def rank_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every usable rank response, loaded or not, whose entry has a parseable spec."""
    entries_df = parse_rank_registry(Inputs(spark, data_dir)["rank_registry"]).filter(
        "has_spec"
    )
    specs_df = entries_df.select(
        *RANK_ENTRY_KEYS, "grain", spec_fields().alias("spec_fields")
    )
    pages_df = get_usable_pages(
        _read_responses(spark, data_dir, RANK), *RANK_ENTRY_KEYS
    )
    return flatten.flatten_rank_pages(
        join_lookup(pages_df, specs_df, RANK_ENTRY_KEYS),
        get_standard_columns(*DATASETS),
    ).drop("element")


def response_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every unusable response with its failure reason and flag those recovered by a later retry."""
    inputs = Inputs(spark, data_dir)
    bad_responses_df = find_bad_responses(
        inputs["report_responses"], inputs["list_responses"]
    )
    quarantined_df = save_snapshot(
        bad_responses_df, f"{resolve_output_folder(spark, output)}/quarantine/responses"
    )
    return quarantined_df.drop("fetched_at", "request", "body")


def fetch_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's daily failure rates and failure types, to detect outages and exhausted quotas."""
    return compute_service_reliability(Inputs(spark, data_dir)["report_responses"])


def segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the traffic segments available to each client."""
    return catalogs.segments(Inputs(spark, data_dir)["list_responses"])


def account_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all attributes of the accounts and search engines listed by the services."""
    return catalogs.extract_account_attributes(
        Inputs(spark, data_dir)["list_responses"]
    )
