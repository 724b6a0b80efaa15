"""Reports that combine multiple feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from sitetally.operators import cross_feed, health
from sitetally.operators.joins import union_by_name, union_with_label
from sitetally.operators.pulls import RANK, SEARCH, TRAFFIC
from sitetally.plans.custom_reports import (
    ReportSpec,
    unpivot_report,
    parse_report_specs,
    publish_reports,
)
from sitetally.queries.defaults import RUN_DATE, resolve_output_folder
from sitetally.sources.inputs import Inputs


def landing_page_search_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each landing page's weekly search clicks with its organic sessions and revenue."""
    inputs = Inputs(spark, data_dir)
    return cross_feed.compute_landing_page_search_traffic(
        inputs["search_log"], inputs["web_hits"]
    )


def client_weekly_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return traffic, search and rank metrics, with one row per client and completed week."""
    inputs = Inputs(spark, data_dir)
    return cross_feed.build_weekly_scorecard(
        inputs["web_hits"],
        inputs["search_log"],
        inputs["rank_observations"],
        inputs["search_registry"],
        run_date,
    )


def untracked_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search queries that generate clicks for a client but are not among its tracked keywords."""
    inputs = Inputs(spark, data_dir)
    return cross_feed.find_untracked_queries(
        inputs["search_log"], inputs["rank_observations"]
    )


def keyword_rank_vs_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tracked keyword's daily search position and clicks with its latest observed rank as of that day."""
    inputs = Inputs(spark, data_dir)
    return cross_feed.join_search_with_ranks(
        inputs["search_log"], inputs["rank_observations"], inputs["search_registry"]
    )


def client_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's clients, flagging those with data but no registry entry, or an entry but no data."""
    inputs = Inputs(spark, data_dir)
    coverage_by_feed = {
        SEARCH: health.check_feed_coverage(
            inputs["search_registry"], inputs["search_log"], "log_id"
        ),
        TRAFFIC: health.check_feed_coverage(
            inputs["traffic_registry"], inputs["web_hits"], "hit_id"
        ),
        RANK: health.check_feed_coverage(
            inputs["rank_registry"], inputs["rank_observations"], "observation_id"
        ),
    }
    return union_with_label("feed", coverage_by_feed)


def late_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each client's late-arriving data that daily loads miss when they never look back past the watermark."""
    inputs = Inputs(spark, data_dir)
    late_arrivals_by_feed = {
        SEARCH: health.summarize_late_arrivals(inputs["search_log"], "log_id"),
        TRAFFIC: health.summarize_late_arrivals(inputs["web_hits"], "hit_id"),
    }
    return union_with_label("feed", late_arrivals_by_feed)


def custom_spec_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
    specs: Sequence[ReportSpec] | None = None,
) -> DataFrame:
    """Compute and publish config-driven reports, and return them unpivoted to one value per row.

    `specs` defaults to the reports in `example_reports.json`.
    """
    specs = specs or parse_report_specs(
        files(__package__).joinpath("example_reports.json").read_text()
    )
    tables = publish_reports(
        Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date, specs
    )
    return union_by_name(
        unpivot_report(tables[spec.name].read(), spec) for spec in specs
    )
