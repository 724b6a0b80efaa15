"""Reports on crawl errors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitetally.operators import crawl
from sitetally.plans.exports import export_crawl_errors
from sitetally.queries.defaults import RUN_DATE, resolve_output_folder
from sitetally.sources.inputs import Inputs


def crawl_error_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each client's current crawl errors, tagged with their page type, and return them all."""
    return export_crawl_errors(
        Inputs(spark, data_dir)["list_responses"], resolve_output_folder(spark, output)
    )


def crawl_error_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize the count and age of each client's current crawl errors by category and page type."""
    return crawl.summarize_errors(
        crawl.get_current_errors(Inputs(spark, data_dir)["list_responses"]), run_date
    )


def crawl_error_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify crawl errors as new, fixed or still open relative to the previous list response."""
    return crawl.detect_error_changes(Inputs(spark, data_dir)["list_responses"])


def crawl_error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search clicks and pageviews of each page that has a crawl error."""
    inputs = Inputs(spark, data_dir)
    return crawl.compute_error_impact(
        crawl.get_current_errors(inputs["list_responses"]),
        inputs["search_log"],
        inputs["web_hits"],
    )
