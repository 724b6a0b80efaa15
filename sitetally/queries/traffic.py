"""Reports built from raw web hits."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sitetally.functions.conditions import Condition
from sitetally.models.conversion import train_and_score_conversions
from sitetally.operators import estimates, traffic
from sitetally.operators.attribution import compute_channel_attribution
from sitetally.operators.sessions import SESSION_KEYS, build_sessions
from sitetally.operators.traffic_specs import TrafficSpec
from sitetally.plans.late_hits import repair_traffic_report, diff_reports
from sitetally.plans.log_reports import report_traffic
from sitetally.plans.session_index import SessionIndex
from sitetally.queries.defaults import RUN_DATE, resolve_output_folder
from sitetally.scratch import materialize
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import Table, save_snapshot

ORGANIC_SEARCH = (
    Condition("source", "eq", "search"),
    Condition("medium", "eq", "organic"),
)
REFERRAL = (Condition("medium", "eq", "referral"),)


def _read_web_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["web_hits"]


def traffic_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the session table, with each session's first-hit attributes and totals."""
    sessions_df = build_sessions(_read_web_hits(spark, data_dir))
    id_columns = [*SESSION_KEYS, "visitor_id"]
    reordered_df = sessions_df.select(
        *id_columns, *sessions_df.drop(*id_columns).columns
    )
    return save_snapshot(
        reordered_df, f"{resolve_output_folder(spark, output)}/sessions"
    )


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard traffic report: seven metrics by client, date, device and landing page."""
    return traffic.traffic_report(_read_web_hits(spark, data_dir))


def traffic_late_hit_repair(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the standard report as of a week ago, update it with the hits received since, and return the diff."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    previous_df = materialize(
        repair_traffic_report(inputs, output, run_date - timedelta(weeks=1)).read(),
        "earlier-report",
    )
    return diff_reports(
        previous_df, repair_traffic_report(inputs, output, run_date).read()
    )


def traffic_day_spans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index each session's dates, and return the latest session end date and hit arrival date per client and day."""
    index_path = f"{resolve_output_folder(spark, output)}/session_index/traffic_report"
    return SessionIndex.current(Inputs(spark, data_dir), index_path).day_spans()


def traffic_report_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard report from organic search hits only."""
    return traffic.traffic_report(
        _read_web_hits(spark, data_dir), TrafficSpec(filters=ORGANIC_SEARCH)
    )


def traffic_report_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard report from all hits in sessions that have at least one referral hit."""
    return traffic.traffic_report(
        _read_web_hits(spark, data_dir), TrafficSpec(segment=REFERRAL)
    )


def traffic_catalog_reports(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish each registry entry's catalog report for its pending days, and return the union of all target tables."""
    return report_traffic(
        Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date
    ).read()


def traffic_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pageviews, entrances, exits and time on page per client and page."""
    return traffic.build_page_report(_read_web_hits(spark, data_dir))


def traffic_monthly_rollup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up each client's traffic by complete month, medium and source, with subtotals and distinct visitors."""
    return traffic.build_monthly_rollup(_read_web_hits(spark, data_dir), run_date)


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each client's sales to channels using first-touch, last-touch and linear attribution."""
    return compute_channel_attribution(_read_web_hits(spark, data_dir))


def approx_audience_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a visitor sketch per client and day, and use the sketches to estimate daily, weekly and monthly visitors."""
    sketches_df = estimates.build_daily_visitor_sketches(
        _read_web_hits(spark, data_dir)
    )
    sketch_table = Table(
        spark,
        f"{resolve_output_folder(spark, output)}/visitor_sketches",
        sketches_df.schema,
        "date",
    )
    sketch_table.refresh(sketches_df, ["client_id", "date"])
    return estimates.estimate_reach_from_sketches(sketch_table.read())


def session_conversion_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Predict conversion probability for sessions in the current and previous two weeks, training on older ones."""
    scoring_start_date = run_date - timedelta(weeks=2, days=run_date.weekday())
    return train_and_score_conversions(
        _read_web_hits(spark, data_dir),
        resolve_output_folder(spark, output),
        scoring_start_date,
    )
