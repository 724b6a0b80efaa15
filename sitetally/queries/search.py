"""Reports built from the search log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sitetally.functions.conditions import Condition
from sitetally.models.click_curve import compute_click_shortfall, fit_click_curves
from sitetally.operators import classify, clusters, estimates, search
from sitetally.plans.log_reports import publish_search_report
from sitetally.queries.defaults import RUN_DATE, resolve_output_folder
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import save_snapshot


def _read_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["search_log"]


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["search_registry"]


def search_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily clicks, impressions, CTR and position per page over the full log, ignoring watermarks."""
    return search.compute_daily_performance(_read_search_log(spark, data_dir))


def search_incremental_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish page performance for every complete day after each client's watermark, and return the table."""
    return (
        publish_search_report(
            Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date
        )
        .read()
        .drop("sql_table_name")
    )


def search_device_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    device: str = "mobile",
) -> DataFrame:
    """Compute daily performance by query for one device over the last complete month."""
    month_end = run_date.replace(day=1) - timedelta(days=1)
    device_filters = [Condition("device", "eq", device)]
    return search.compute_daily_performance(
        _read_search_log(spark, data_dir),
        ["query"],
        (month_end.replace(day=1), month_end),
        device_filters,
    )


def search_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each client's full report by date, query and page into deterministic 5,000-row pages for export."""
    report_df = search.compute_daily_performance(
        _read_search_log(spark, data_dir), ["query", "page"]
    ).drop("ctr", "position")
    return search.add_pagination_columns(report_df, ["date", "query", "page"])


def search_dimension_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly performance overall, by device, by page and by both."""
    return search.build_dimension_cube(_read_search_log(spark, data_dir))


def search_month_change(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each page's month-over-month change for the last complete month."""
    return search.compute_month_over_month_change(
        _read_search_log(spark, data_dir), run_date
    )


def competing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries for which multiple pages of the same client compete (keyword cannibalization)."""
    return search.find_competing_pages(_read_search_log(spark, data_dir))


def query_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each client's distinct queries with branded, local and question flags."""
    return classify.classify_queries(
        classify.get_distinct_queries(_read_search_log(spark, data_dir)),
        _registry(spark, data_dir),
    )


def brand_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each client's weekly performance by branded, unbranded and hidden (anonymized) queries."""
    return classify.compute_brand_share(
        _read_search_log(spark, data_dir), _registry(spark, data_dir)
    )


def brand_term_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search demand matched by each brand term, to identify unused or overly broad terms."""
    return classify.compute_brand_term_demand(
        _read_search_log(spark, data_dir), _registry(spark, data_dir)
    )


def top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 branded and top 10 unbranded queries per client and month."""
    return classify.get_top_queries(
        _read_search_log(spark, data_dir), _registry(spark, data_dir)
    )


def page_intent_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each page's search demand that comes from local queries and from questions."""
    return classify.compute_page_intent_mix(_read_search_log(spark, data_dir))


def approx_frequent_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent query words, to identify gaps in the local and question word lists."""
    return classify.find_frequent_words(_read_search_log(spark, data_dir))


def query_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each client's queries into topics by shared pages, to suggest keyword groups."""
    return clusters.cluster_queries_by_topic(_read_search_log(spark, data_dir))


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate impression-weighted percentiles of search position per client and device."""
    return estimates.compute_position_quantiles(_read_search_log(spark, data_dir))


def click_curve_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a click curve per device. Visit estimates depend on these curves."""
    curves_df = fit_click_curves(_read_search_log(spark, data_dir))
    return save_snapshot(
        curves_df, f"{resolve_output_folder(spark, output)}/models/click_curves"
    ).drop("basis_points")


def page_click_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's actual clicks with the expected clicks for its positions, to find underperforming results."""
    return compute_click_shortfall(
        _read_search_log(spark, data_dir), click_curve_fit(spark, data_dir)
    )
