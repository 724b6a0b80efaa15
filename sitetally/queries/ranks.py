"""Reports built from keyword rank observations."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from sitetally.models.keyword_groups import classify_keywords
from sitetally.operators import ranks
from sitetally.operators.rank_specs import KEYWORD, KEYWORD_GROUP
from sitetally.operators.ranks import DEFAULT_RULES, RankRules
from sitetally.plans.log_reports import publish_rank_reports
from sitetally.queries.defaults import RUN_DATE, resolve_output_folder
from sitetally.sources.inputs import Inputs


def _build_group_report(
    spark: SparkSession, data_dir: str, measures: Mapping[str, Column], *needs: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return ranks.build_weekly_group_report(
        inputs["rank_observations"], inputs["keyword_groups"], measures, needs
    )


def keyword_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly rank, blended rank and search volume per keyword and domain for standard devices and engines."""
    return ranks.compute_monthly_keyword_ranks(
        Inputs(spark, data_dir)["rank_observations"]
    )


def keyword_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword group's weekly keyword count and average ranks."""
    return _build_group_report(
        spark, data_dir, ranks.summary_measures(), "rank", "blended_rank"
    )


def rank_distribution(
    spark: SparkSession, data_dir: str, rules: RankRules = DEFAULT_RULES
) -> DataFrame:
    """Return each keyword group's weekly keyword counts by result page and position band."""
    return _build_group_report(
        spark, data_dir, ranks.distribution_measures(rules), "rank", "blended_rank"
    )


def estimated_visits(
    spark: SparkSession, data_dir: str, rules: RankRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each keyword group's weekly visits from search volumes and a click-through rate curve."""
    return _build_group_report(
        spark, data_dir, ranks.visit_measures(rules), *ranks.RANK_METRICS
    )


def result_feature_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of the first-page SERP features that a domain holds or could win, per keyword group."""
    return _build_group_report(
        spark, data_dir, ranks.feature_measures(), "features_shown", "features_held"
    )


def keyword_spec_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compute and publish each entry's keyword report for pending periods and return the union of the tables."""
    return publish_rank_reports(
        Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date, KEYWORD
    ).read()


def keyword_group_spec_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compute and publish each entry's keyword-group report for pending periods and return the union of the tables."""
    return publish_rank_reports(
        Inputs(spark, data_dir),
        resolve_output_folder(spark, output),
        run_date,
        KEYWORD_GROUP,
    ).read()


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in each keyword's rank."""
    return ranks.compute_rank_movement(Inputs(spark, data_dir)["rank_observations"])


def share_of_voice(
    spark: SparkSession, data_dir: str, rules: RankRules = DEFAULT_RULES
) -> DataFrame:
    """Rank each client's domain and its tracked competitors by weekly share of estimated visits."""
    return ranks.compute_share_of_voice(
        Inputs(spark, data_dir)["rank_observations"], rules
    )


def keyword_group_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on keyword text, save the model, and predict a group for every keyword."""
    inputs = Inputs(spark, data_dir)
    return classify_keywords(
        inputs["rank_observations"],
        inputs["keyword_groups"],
        resolve_output_folder(spark, output),
    )
