"""Health checks for feed configuration and load completeness."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lit,
    when,
)

from sitetally.functions.dates import utc_date
from sitetally.functions.measures import total
from sitetally.operators.joins import union_with_label
from sitetally.operators.pulls import RANK, SEARCH, TRAFFIC
from sitetally.operators.rank_specs import RANK_ENTRY_KEYS
from sitetally.operators.registry import (
    SEARCH_TABLE,
    mark,
    parse_rank_registry,
    get_runnable_traffic_entries,
)
from sitetally.operators.rows import deduplicate_by_id
from sitetally.operators.traffic_specs import parse_report_definitions

# Each day's data is loaded the following day, so rows that arrive after that are missed.
LATE_THRESHOLD_DAYS = 2


def combine_registry_entries(
    registries: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    """Union the feed registries into one schema, with raw and parsed watermarks and a `copies` count per entry."""
    entry_columns = ["feed", *RANK_ENTRY_KEYS, "last_pull_date"]
    table_name = when(col("feed") == SEARCH, SEARCH_TABLE).otherwise(
        col("sql_table_name")
    )
    return (
        union_with_label("feed", registries)
        .withColumn("sql_table_name", table_name)
        .groupBy(*entry_columns)
        .agg(count("*").alias("copies"))
        .select(
            *entry_columns,
            mark().alias("mark"),
            datediff(lit(run_date), mark()).alias("mark_age_days"),
            "copies",
        )
    )


def get_reports_in_use(
    traffic_catalog: DataFrame, traffic_registry: DataFrame, rank_registry: DataFrame
) -> DataFrame:
    """Return each valid traffic and rank report definition with the number of registry entries that load it."""
    definition_columns = [
        "sql_table_name",
        "dataset",
        "grain",
        "dimensions",
        "measures",
        "filters",
        "segments",
    ]
    entry_counts = (
        get_runnable_traffic_entries(traffic_registry).groupBy("sql_table_name").count()
    )
    traffic_reports = (
        parse_report_definitions(traffic_catalog)
        .filter(~col("conflicting"))
        .join(entry_counts, "sql_table_name", "left")
        .withColumns({"grain": lit("daily"), "measures": col("metrics")})
    )
    rank_reports = (
        parse_rank_registry(rank_registry)
        .filter("has_spec")
        .withColumns(
            {"grain": col("spec_grain"), "filters": col("filter_json"), "count": lit(1)}
        )
    )
    all_reports = union_with_label(
        "feed", {TRAFFIC: traffic_reports, RANK: rank_reports}
    )
    return all_reports.groupBy("feed", *definition_columns).agg(
        total("count").alias("entry_count")
    )


def check_feed_coverage(
    registry: DataFrame, log: DataFrame, id_column: str
) -> DataFrame:
    """Return one row per client in a feed's registry or log, with a `status` of ok, unregistered or no_data."""
    by_client = registry.distinct().groupBy("client_id")
    registry_stats = by_client.agg(
        count("*").alias("entries"), F.min(mark()).alias("oldest_mark")
    )
    deduplicated = deduplicate_by_id(
        log, id_column, "client_id", utc_date("ts").alias("date")
    )
    log_stats = deduplicated.groupBy("client_id").agg(
        count("*").alias("rows"), F.max("date").alias("last_data_date")
    )
    status = (
        when(col("entries").isNull(), "unregistered")
        .when(col("rows").isNull(), "no_data")
        .otherwise("ok")
    )
    return registry_stats.join(log_stats, "client_id", "full").select(
        "client_id",
        coalesce("entries", lit(0)).alias("entry_count"),
        coalesce("rows", lit(0)).alias("row_count"),
        "oldest_mark",
        "last_data_date",
        status.alias("status"),
    )


def summarize_late_arrivals(
    log: DataFrame, id_column: str, late_threshold_days: int = LATE_THRESHOLD_DAYS
) -> DataFrame:
    """Count, per client, the log rows that arrived too late for the daily load and the days left incomplete."""
    event_date = utc_date("ts")
    deduplicated = deduplicate_by_id(
        log,
        id_column,
        "client_id",
        event_date.alias("date"),
        datediff(utc_date("received_at"), event_date).alias("lag"),
    )
    daily_stats = deduplicated.groupBy("client_id", "date").agg(
        count("*").alias("rows"),
        count_if(col("lag") >= late_threshold_days).alias("late"),
        F.max("lag").alias("lag"),
    )
    return daily_stats.groupBy("client_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum("late").alias("late_rows"),
        (F.sum("late") / F.sum("rows")).alias("late_share"),
        count_if(col("late") > 0).alias("late_days"),
        F.max("lag").alias("max_lag_days"),
    )


def find_coverage_gaps(pulls: DataFrame, run_date: date) -> DataFrame:
    """Find date ranges with no complete pull, from each series' first requested date to the day before `run_date`.

    Gaps are derived from the surrounding covered dates, so dates that were never requested need no input rows.
    """
    series_keys = ["feed", "client_id", "sql_table_name"]
    report_date = col("report_date")
    is_covered = col("covered")
    daily_coverage = (
        pulls.filter(report_date < run_date)
        .groupBy(*series_keys, report_date)
        .agg(bool_or("complete").alias("covered"), count("*").alias("pulls"))
    )
    running_window = Window.partitionBy(*series_keys).orderBy(report_date)
    following_window = (
        Window.partitionBy(*series_keys)
        .orderBy(report_date.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = coalesce(
        date_add(F.max(when(is_covered, report_date)).over(running_window), 1),
        F.min(report_date).over(running_window),
    )
    gap_end = date_sub(
        coalesce(
            F.min(when(is_covered, report_date)).over(following_window), lit(run_date)
        ),
        1,
    )
    return (
        daily_coverage.withColumns({"gap_start": gap_start, "gap_end": gap_end})
        .withColumn("day_count", (datediff("gap_end", "gap_start") + 1).cast("bigint"))
        .filter(col("day_count") > 0)
        .groupBy(*series_keys, "gap_start", "gap_end", "day_count")
        .agg(total(when(~is_covered, col("pulls"))).alias("failed_pulls"))
    )
