"""Streams that keep a table up to date. Rows may arrive out of order, and batch replays are idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when
from pyspark.sql.types import StructType

from sitetally.functions.dates import utc_date
from sitetally.functions.listings import DEFAULT_SITE, ListingSite
from sitetally.operators.classify import (
    DEFAULT_RULES,
    QueryRules,
    classify_query_totals,
)
from sitetally.operators.flatten import flatten_search_pages
from sitetally.operators.listings import (
    LOCATION_COLUMNS,
    PAGE_ORDER,
    get_distinct_locations,
    fetched,
    match_locations,
    with_lookup_urls,
)
from sitetally.operators.pulls import SEARCH, filter_by_feed
from sitetally.operators.responses import (
    FETCH_ORDER,
    REPORT_REQUEST_KEYS,
    failure_reason,
    is_usable,
)
from sitetally.operators.rows import latest
from sitetally.parallel import run_concurrently
from sitetally.plans.ledger import PullLedger
from sitetally.scratch import materialize
from sitetally.sources.tables import Table
from sitetally.streaming.increments import IncrementalTable
from sitetally.streaming.job import StreamJob, build_foreach_batch_writer

# Pull IDs increase over time, so a batch touches only the latest `pull_block` partitions. Block numbers wrap around.
PULLS_PER_BLOCK = 10_000
PULL_BLOCKS = 10_000

_STAGED_ROWS = """
    pull_id bigint, start_row bigint, row_index int, response_id bigint, client_id bigint, date date, pagepath string,
    clicks bigint, impressions bigint, ctr double, position double, fetched_at timestamp, pull_block int"""
_QUARANTINED = """
    response_id bigint, pull_id bigint, start_row bigint, client_id bigint, fetched_at timestamp, http_status int,
    reason string, body string, pull_block int"""
_CLASS_TOTALS = """
    client_id bigint, date date, branding string, is_local int, is_question int,
    row_count bigint, clicks bigint, impressions bigint"""
_COUNTED_IDS = "log_id bigint, batch_id bigint, date date"
_CURRENT_RATINGS = """
    location_id bigint, hotel_name string, city_id string, fetch_id bigint, fetched_at timestamp,
    matched boolean, diamond_rating string"""


def _table(rows: DataFrame, path: str, schema_ddl: str, partition_by: str) -> Table:
    return Table(rows.sparkSession, path, StructType.fromDDL(schema_ddl), partition_by)


def staged_responses_job(report_responses: DataFrame, output: str) -> StreamJob:
    """Build a job that upserts the rows of each search page's latest usable response and quarantines unusable ones.

    An empty page is stored as a tombstone row with a null `row_index`, so an older response that arrives late
    cannot restore the page's rows. The job's `read` filters out tombstones.
    """
    staging_table = _table(
        report_responses, f"{output}/staged_search_rows", _STAGED_ROWS, "pull_block"
    )
    quarantine_table = _table(
        report_responses,
        f"{output}/quarantine/search_responses",
        _QUARANTINED,
        "pull_block",
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        page_columns = [*FETCH_ORDER, "pull_block", "client_id", "date", "body"]
        latest_pages_df = latest(
            batch_df.filter(is_usable()), REPORT_REQUEST_KEYS, FETCH_ORDER, page_columns
        )
        unusable_df = (
            batch_df.filter(~is_usable())
            .withColumn("reason", failure_reason())
            .select(*quarantine_table.schema.names)
        )
        run_concurrently(
            staging_table.spark,
            [
                lambda: staging_table.upsert_newer(
                    flatten_search_pages(latest_pages_df, keep_empty=True),
                    REPORT_REQUEST_KEYS,
                    FETCH_ORDER,
                ),
                lambda: quarantine_table.merge(
                    unusable_df,
                    lambda existing_df, new_df: existing_df.union(new_df).distinct(),
                ),
            ],
        )

    def read_staged_rows() -> DataFrame:
        return (
            staging_table.read()
            .filter(col("row_index").isNotNull())
            .drop("fetched_at", "pull_block")
        )

    pull_block = pmod(floor(col("pull_id") / PULLS_PER_BLOCK), lit(PULL_BLOCKS)).cast(
        "int"
    )
    responses_df = filter_by_feed(report_responses, SEARCH).withColumns(
        {"pull_block": pull_block, "date": col("report_date")}
    )
    return StreamJob(
        staging_table.spark,
        build_foreach_batch_writer(
            responses_df, output, "staged_search_rows", process_batch
        ),
        read_staged_rows,
    )


def ledger_job(report_responses: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains the pull ledger for all feeds, tracking received responses and failures."""
    ledger = PullLedger(report_responses.sparkSession, f"{output}/ledger/all_feeds")
    writer = build_foreach_batch_writer(
        report_responses,
        output,
        "pull_ledger",
        lambda batch_df, _: ledger.add(batch_df),
    )
    return StreamJob(ledger.spark, writer, ledger.report)


def _sum_daily_metrics(
    rows: DataFrame, by: Sequence[str] = ("branding", "is_local", "is_question")
) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("row_count", "clicks", "impressions")
    )
    return rows.groupBy("client_id", "date", *by).agg(*sum_exprs)


def get_class_totals_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table maintained by `query_classes_job`."""
    return IncrementalTable(
        spark,
        f"{output}/query_class_totals",
        StructType.fromDDL(_CLASS_TOTALS),
        _sum_daily_metrics,
    )


def query_classes_job(
    search_log: DataFrame,
    search_registry: DataFrame,
    output: str,
    rules: QueryRules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that maintains daily totals per client, brand and intent, however late rows or duplicates arrive.

    The stream is stateless. Duplicates share a date, so processed IDs are partitioned by date and each batch is
    deduplicated against only its own date partitions. IDs written by a previous attempt of the batch are ignored.
    """
    totals_table = get_class_totals_table(search_log.sparkSession, output)
    processed_ids_table = _table(
        search_log, f"{output}/query_class_ids", _COUNTED_IDS, "date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_ids_df = processed_ids_table.read_partitions_of(batch_df).filter(
            col("batch_id") < batch_id
        )
        new_rows_df = (
            batch_df.distinct()
            .join(processed_ids_df, ["date", "log_id"], "left_anti")
            .persist()
        )
        try:
            query_totals_df = _sum_daily_metrics(
                new_rows_df.withColumn("row_count", lit(1)), ["query"]
            )
            totals_table.add(
                _sum_daily_metrics(
                    classify_query_totals(query_totals_df, search_registry, rules)
                ),
                batch_id,
            )
            processed_ids_table.append(
                new_rows_df.select(
                    "log_id", lit(batch_id).cast("bigint").alias("batch_id"), "date"
                )
            )
        finally:
            new_rows_df.unpersist()

    columns = [
        "log_id",
        "client_id",
        utc_date("ts").alias("date"),
        "query",
        "clicks",
        "impressions",
    ]
    queries_df = search_log.filter(col("query").isNotNull()).select(*columns)
    return StreamJob(
        totals_table.spark,
        build_foreach_batch_writer(
            queries_df, output, "query_class_totals", process_batch
        ),
        totals_table.read,
    )


def get_ratings_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table maintained by `current_ratings_job`."""

    def get_latest_matches(matches_df: DataFrame) -> DataFrame:
        return latest(
            matches_df,
            LOCATION_COLUMNS,
            PAGE_ORDER,
            [*PAGE_ORDER, "matched", "diamond_rating"],
        )

    return IncrementalTable(
        spark,
        f"{output}/current_ratings",
        StructType.fromDDL(_CURRENT_RATINGS),
        get_latest_matches,
    )


def current_ratings_job(
    listing_pages: DataFrame,
    sheet: DataFrame,
    output: str,
    site: ListingSite = DEFAULT_SITE,
) -> StreamJob:
    """Build a job that maintains each location's match result and rating from its latest fetched listing page.

    Lookup URLs for `sheet` are materialized once, and each batch scores only the locations it has a page for.
    """
    ratings_table = get_ratings_table(listing_pages.sparkSession, output)
    lookup_urls_df = materialize(
        with_lookup_urls(get_distinct_locations(sheet), site).select(
            *LOCATION_COLUMNS, "url"
        ),
        "searches",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        locations_df = lookup_urls_df.join(fetched(batch_df), "url", "left_semi").drop(
            "url"
        )
        matches_df = match_locations(locations_df, batch_df, site).withColumnRenamed(
            "fuzzy_match", "matched"
        )
        ratings_table.add(
            matches_df.withColumn(
                "diamond_rating", when(col("matched"), col("diamond_rating"))
            ),
            batch_id,
        )

    return StreamJob(
        ratings_table.spark,
        build_foreach_batch_writer(
            listing_pages, output, "current_ratings", process_batch
        ),
        ratings_table.read,
    )
