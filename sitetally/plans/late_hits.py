"""Incrementally update the published traffic report to account for late-arriving hits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit, struct, when
from pyspark.sql.types import StructType

from sitetally.operators.sessions import SESSION_KEYS
from sitetally.operators.traffic import traffic_report
from sitetally.operators.traffic_specs import TrafficSpec
from sitetally.plans.session_index import SessionIndex
from sitetally.scratch import materialize
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import AppendOnlyTable, Table

_DAY_KEYS = ("client_id", "date")


def _find_days_to_publish(
    index: SessionIndex, last_run_date: date, run_date: date
) -> DataFrame:
    """Return the client-days closed since the last run, plus the old and new start days of sessions with new hits."""
    is_new = col("received") >= last_run_date
    affected_session_days = index.days_of(
        index.days.filter(is_new | (col("date") >= last_run_date))
    )
    # An interrupted run may have moved a session to the day of any hit before its published start date.
    published_start = F.min(when(~is_new, col("date"))).alias("published")
    sessions = affected_session_days.groupBy(*SESSION_KEYS).agg(
        published_start, collect_set("date").alias("days")
    )
    candidate_days = sessions.select(
        "client_id", "published", explode("days").alias("date")
    )
    days_to_publish = candidate_days.filter(
        (col("date") <= coalesce("published", "date")) & (col("date") < run_date)
    )
    return materialize(days_to_publish.select(*_DAY_KEYS).distinct(), "touched-days")


def repair_traffic_report(inputs: Inputs, output: str, run_date: date) -> Table:
    """Update the stored standard report for days before the run date, using all hits received before that date.

    There is no lateness cutoff: a late hit may extend a published session, or become its first hit and move it to
    another day. Only the affected client-days are recomputed and overwritten. The run date is saved last as the
    watermark, so the next run recovers from an interrupted one. A run dated on or before the watermark is a no-op.
    """
    spark = inputs.spark
    index = SessionIndex.current(
        inputs, f"{output}/session_index/traffic_report"
    ).received_before(run_date)
    table = Table(
        spark,
        f"{output}/traffic_report",
        traffic_report(index.hits.limit(0)).schema,
        "date",
    )
    watermark_table = AppendOnlyTable(
        spark, f"{output}/marks/traffic_report", StructType.fromDDL("run_date date")
    )
    last_run_date = watermark_table.read().agg(F.max("run_date")).first()[0]
    if last_run_date is None:
        days_to_publish = index.days.select(*_DAY_KEYS).distinct()
        report = traffic_report(index.hits).filter(col("date") < run_date)
    elif last_run_date < run_date:
        days_to_publish = _find_days_to_publish(index, last_run_date, run_date)
        report = traffic_report(index.hits_of_sessions_begun_on(days_to_publish))
    else:
        return table
    table.replace(materialize(report, "traffic-report"), days_to_publish)
    watermark_table.append(spark.range(1).select(lit(run_date).alias("run_date")))
    return table


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two report versions, returning every row with its new metrics (0 if removed) and its `change` type."""
    spec = TrafficSpec()
    keys = ["client_id", *spec.dimensions]
    metrics = struct(*spec.metrics)
    combined_df = before.select(*keys, metrics.alias("old")).unionByName(
        after.select(*keys, metrics.alias("new")), True
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "updated")
        .otherwise("kept")
    )
    return (
        combined_df.groupBy(*keys)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .select(
            *keys,
            *(coalesce(new[name], lit(0)).alias(name) for name in spec.metrics),
            change_type.alias("change"),
        )
    )
