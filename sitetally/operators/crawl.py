"""Crawl error reports for client pages that a search engine failed to crawl."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    when,
)

from sitetally.functions.dates import parse_iso_timestamp, utc_date
from sitetally.functions.json import parse_typed_json_array, build_record_schema
from sitetally.functions.measures import total
from sitetally.functions.urls import page_type, rooted_path
from sitetally.operators.joins import join_lookup, union_by_name
from sitetally.operators.responses import (
    FETCH_ORDER,
    is_usable,
    get_latest_usable_responses,
)
from sitetally.operators.rows import deduplicate_by_id
from sitetally.scratch import materialize

# The error categories and the platform that the reports cover.
ERROR_CATEGORIES = (
    "authPermissions",
    "notFollowed",
    "notFound",
    "other",
    "serverError",
    "soft404",
)
PLATFORM = "web"

_LISTING_KEYS = ("client_id", "error_category")
_SAMPLE_SCHEMA = build_record_schema(["first_detected", "last_crawled", "pageUrl"])


def _get_error_listings(list_responses: DataFrame) -> DataFrame:
    is_in_scope = (col("platform") == PLATFORM) & col("category").isin(
        *ERROR_CATEGORIES
    )
    listings = list_responses.filter((col("resource") == "crawl_errors") & is_in_scope)
    return listings.withColumnRenamed("category", "error_category")


def _explode_samples(listings: DataFrame) -> DataFrame:
    samples = parse_typed_json_array(col("body"), "urlCrawlErrorSample", _SAMPLE_SCHEMA)
    return listings.select("*", inline(samples)).withColumnRenamed(
        "pageUrl", "page_url"
    )


def get_current_errors(list_responses: DataFrame) -> DataFrame:
    """Return the error samples in the latest listing per client and category, with page type. Duplicates are kept."""
    return _explode_samples(
        get_latest_usable_responses(_get_error_listings(list_responses), _LISTING_KEYS)
    ).select(
        *_LISTING_KEYS,
        "first_detected",
        "last_crawled",
        page_type(col("page_url")).alias("page_type"),
        "page_url",
    )


def summarize_errors(errors: DataFrame, run_date: date) -> DataFrame:
    """Aggregate the count and age of errors from `get_current_errors` by client, category and page type."""
    return (
        errors.withColumn(
            "detected", utc_date(parse_iso_timestamp(col("first_detected")))
        )
        .groupBy(*_LISTING_KEYS, "page_type")
        .agg(
            count("*").alias("sample_count"),
            count_distinct("page_url").alias("url_count"),
            F.min("detected").alias("oldest_detected"),
            avg(datediff(lit(run_date), "detected")).alias("avg_age_days"),
        )
    )


def detect_error_changes(list_responses: DataFrame) -> DataFrame:
    """Compare each category's two latest usable listings and give each URL a `status` of new, fixed or open."""
    recency_rank = row_number().over(
        Window.partitionBy(*_LISTING_KEYS).orderBy(
            *(desc(name) for name in FETCH_ORDER)
        )
    )
    recent_listings = (
        _get_error_listings(list_responses)
        .filter(is_usable())
        .withColumn("age", recency_rank)
        .filter(col("age") <= 2)
    )
    status = (
        when(F.max("age") == 1, "new")
        .when(F.min("age") == 2, "fixed")
        .otherwise("open")
    )
    return (
        _explode_samples(recent_listings)
        .dropna(subset="page_url")
        .groupBy(*_LISTING_KEYS, "page_url")
        .agg(status.alias("status"))
    )


def compute_error_impact(
    errors: DataFrame, search_log: DataFrame, web_hits: DataFrame
) -> DataFrame:
    """Compute the search clicks, impressions and pageviews of each path from `get_current_errors`.

    The logs are filtered to these paths first, so that only matching rows are shuffled for deduplication.
    """
    page_keys = ["client_id", "path"]
    error_pages = materialize(
        errors.filter(col("page_url").isNotNull())
        .groupBy("client_id", rooted_path(col("page_url")).alias("path"))
        .agg(
            array_join(sort_array(collect_set("error_category")), ",").alias(
                "categories"
            )
        ),
        "broken-pages",
    )

    def filter_to_error_pages(log_df: DataFrame) -> DataFrame:
        return join_lookup(
            log_df.withColumn("path", rooted_path(col("page"))),
            error_pages.select(*page_keys),
            page_keys,
            "left_semi",
        )

    search_metrics = deduplicate_by_id(
        filter_to_error_pages(search_log), "log_id", *page_keys, "clicks", "impressions"
    )
    pageviews = deduplicate_by_id(
        filter_to_error_pages(web_hits.filter(col("hit_type") == "pageview")),
        "hit_id",
        *page_keys,
    )
    return (
        union_by_name([error_pages, search_metrics, pageviews])
        .groupBy(*page_keys)
        .agg(
            F.max("categories").alias("categories"),
            total("clicks").alias("clicks"),
            total("impressions").alias("impressions"),
            count("hit_id").alias("pageviews"),
        )
    )
