"""Incremental load queries and reports on their results."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StructType

from sitetally.operators.rank_specs import (
    KEYWORD,
    KEYWORD_GROUP,
    RANK_ENTRY_KEYS,
    get_standard_columns,
)
from sitetally.operators.registry import mark
from sitetally.operators.rows import conform_to_schema
from sitetally.plans.feeds import load_feeds, summarize_tables
from sitetally.plans.rank_load import (
    get_latest_loaded_periods,
    load_ranks,
    update_registry_copy,
)
from sitetally.plans.restatements import merge_restatements
from sitetally.plans.search_load import load_search, publish_search
from sitetally.plans.traffic_load import load_traffic
from sitetally.queries.defaults import RUN_DATE, resolve_output_folder
from sitetally.sources.commits import read_table_changes
from sitetally.sources.inputs import Inputs

_RANK_LINEAGE = "sql_table_name string, client_id bigint, input_type string, time_stamp date, account_id string"


def search_daily_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load each client's pending days of search page reports and return the search table."""
    return (
        load_search(
            Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date
        )
        .read()
        .drop("sql_table_name")
    )


def traffic_daily_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load each entry's pending days of traffic reports and return the union of the target tables."""
    return load_traffic(
        Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date
    ).read()


def _run_rank_load(
    inputs: Inputs, output: str, run_date: date, dataset: str
) -> DataFrame:
    loaded_df = load_ranks(inputs, output, run_date, [dataset]).read()
    fields_ddl = ", ".join(
        f"{name} {data_type}"
        for name, data_type in get_standard_columns(dataset).values()
    )
    conformed_df = conform_to_schema(
        loaded_df, StructType.fromDDL(f"{_RANK_LINEAGE}, {fields_ddl}")
    )
    # Deduplicate if non-standard columns were dropped, since stored rows may differ only in those columns.
    return (
        conformed_df
        if set(loaded_df.columns) <= set(conformed_df.columns)
        else conformed_df.distinct()
    )


def rank_keyword_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load keyword ranks for closed weeks or months and return the union of the target tables."""
    return _run_rank_load(
        Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date, KEYWORD
    )


def rank_group_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load keyword-group reports for closed weeks or months and return the union of the target tables."""
    return _run_rank_load(
        Inputs(spark, data_dir),
        resolve_output_folder(spark, output),
        run_date,
        KEYWORD_GROUP,
    )


def all_feeds_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load the search, traffic and rank feeds and summarize each target table."""
    return summarize_tables(
        load_feeds(
            Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date
        )
    )


def search_load_restart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Simulate restarting an interrupted search load and return each client's stored watermark and totals.

    A run dated four days earlier completes, the next publishes but stops before saving its watermarks, and a
    third resumes from persisted state alone. The totals match those of a single uninterrupted run.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    load_search(inputs, output, run_date - timedelta(days=4))
    publish_search(inputs, output, run_date)
    resumed_load = load_search(inputs, output, run_date)
    totals_df = (
        resumed_load.read()
        .groupBy("client_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("date").alias("day_count"),
            F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
        )
    )
    watermarks_df = resumed_load.store.current_registry(inputs).select(
        "client_id", mark().alias("mark")
    )
    return watermarks_df.join(totals_df, "client_id", "left").fillna(0)


def rank_mark_advance(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load the rank feed, update a stored copy of its registry, and return each entry's old and new watermarks."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output)
    join_keys = list(RANK_ENTRY_KEYS)
    registry_df = inputs["rank_registry"]
    loaded_df = load_ranks(inputs, output, run_date).read()
    updated_registry_df = update_registry_copy(registry_df, loaded_df, output)
    return (
        registry_df.select(*join_keys, mark().alias("old_mark"))
        .distinct()
        .join(get_latest_loaded_periods(loaded_df), join_keys, "left")
        .join(
            updated_registry_df.select(*join_keys, mark().alias("new_mark")), join_keys
        )
        .withColumn("advanced", ~col("new_mark").eqNullSafe(col("old_mark")))
    )


def traffic_failure_isolation(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load the traffic feed and return each entry's outcome. A failed entry keeps its watermark; the others finish."""
    return load_traffic(
        Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date
    ).outcome.drop("detail", "mark")


def search_load_audit_log(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Load the search feed and return the run's audit log, with one row per loaded page and per failed client."""
    audit_log_df = load_search(
        Inputs(spark, data_dir), resolve_output_folder(spark, output), run_date
    ).store.logged()
    return audit_log_df.select(
        "client_id",
        "date",
        "start_row",
        "table_name",
        "status",
        "row_count",
        "rows_so_far",
    )


def search_restatement_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge restated (re-pulled) search days into their target table and return it."""
    return merge_restatements(
        Inputs(spark, data_dir), resolve_output_folder(spark, output)
    ).read()


def search_restatement_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, since: int = 1
) -> DataFrame:
    """Merge restated search days and return the rows deleted or inserted after commit `since` (default: the first)."""
    table = merge_restatements(
        Inputs(spark, data_dir), resolve_output_folder(spark, output)
    )
    return (
        read_table_changes(spark, table.path, since)
        .select("movement", *table.schema.names)
        .drop("change")
    )
