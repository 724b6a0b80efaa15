"""Append-mode streams that emit each day, week or visit once, after its window closes.

Rows must arrive in `received_at` order. Lateness is determined from each row's own timestamps rather than the
watermark, so results do not depend on micro-batch boundaries. The watermark only controls when a window is
emitted, and it never advances past a window that still accepts rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    pmod,
    session_window,
    struct,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from sitetally.functions.dates import utc_date
from sitetally.functions.measures import money_total
from sitetally.operators.joins import union_by_name
from sitetally.operators.ranks import RANK_METRICS, SERIES_KEYS, get_latest_checks
from sitetally.operators.search import (
    ADDITIVE_METRICS,
    additive_metric_columns,
    sums,
    with_rates,
)
from sitetally.streaming.job import (
    StreamJob,
    build_checkpointed_writer,
    format_interval,
)

ALLOWED_LATENESS = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)

_DAY = timedelta(days=1)
_WEEK = timedelta(weeks=1)
# Spark aligns windows to the Unix epoch, 1970-01-01, which is a Thursday.
_EPOCH_TO_MONDAY_OFFSET = timedelta(days=4)


def _with_watermark(rows: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Add a watermark on `ts` that future-dated rows cannot advance past `received_at`.

    A union uses the minimum watermark of its inputs, so the second input only needs to observe the arrival times.
    """
    arrival_times_df = rows.select(col("received_at").alias("ts")).withWatermark(
        "ts", format_interval(allowed_lateness)
    )
    return union_by_name(
        [
            rows.withWatermark("ts", format_interval(allowed_lateness)),
            arrival_times_df.filter(col("ts").isNull()),
        ]
    )


def _window_on_time_rows(
    rows: DataFrame, duration: timedelta, offset: timedelta, allowed_lateness: timedelta
) -> tuple[DataFrame, Column]:
    """Return the watermarked rows received before their window closed, and the tumbling window column."""
    event_seconds = unix_seconds("ts")
    window_start = event_seconds - pmod(
        event_seconds - int(offset.total_seconds()), lit(int(duration.total_seconds()))
    )
    on_time_df = rows.filter(
        unix_seconds("received_at")
        < window_start + int((duration + allowed_lateness).total_seconds())
    )
    window_col = window(
        "ts",
        format_interval(duration),
        format_interval(duration),
        format_interval(offset),
    ).alias("period")
    return _with_watermark(on_time_df, allowed_lateness), window_col


def _deduplicate_after_watermark(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate on `columns`, emitting each row once the watermark passes its event-time column.

    `dropDuplicates` would shuffle every duplicate of a row to one task. An aggregation combines them map-side first.
    """
    return rows.groupBy(*columns).count().drop("count")


def aggregate_closed_day_pages(
    search_log: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Aggregate search metrics per page for each closed day."""
    on_time_df, day_window = _window_on_time_rows(
        search_log.filter(col("page").isNotNull()), _DAY, timedelta(0), allowed_lateness
    )
    deduplicated_df = _deduplicate_after_watermark(
        on_time_df,
        day_window,
        "log_id",
        "client_id",
        "page",
        *additive_metric_columns(),
    )
    totals_df = deduplicated_df.groupBy(
        "client_id", "period", col("page").alias("pagepath")
    ).agg(*sums())
    return with_rates(
        totals_df.select(
            "client_id",
            utc_date("period.start").alias("date"),
            "pagepath",
            *ADDITIVE_METRICS,
        )
    )


def get_closed_week_ranks(
    observations: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the latest rank check per series for each closed ISO week."""
    on_time_df, week_window = _window_on_time_rows(
        observations, _WEEK, _EPOCH_TO_MONDAY_OFFSET, allowed_lateness
    )
    return get_latest_checks(on_time_df, week_window, values=RANK_METRICS).select(
        *SERIES_KEYS, utc_date("period.start").alias("week_start"), *RANK_METRICS
    )


def sessionize_visits(
    web_hits: DataFrame,
    session_gap: timedelta = SESSION_GAP,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Sessionize each visitor's hits, splitting on inactivity longer than `session_gap`, and emit closed visits."""
    delay_micros = unix_micros("received_at") - unix_micros("ts")
    on_time_df = web_hits.filter(
        col("visitor_id").isNotNull()
        & (delay_micros < allowed_lateness // timedelta(microseconds=1))
    )
    visitor_keys = ["client_id", "visitor_id"]
    hit_type = col("hit_type")
    return (
        _with_watermark(on_time_df, allowed_lateness)
        .transform(
            _deduplicate_after_watermark,
            "ts",
            "hit_id",
            *visitor_keys,
            "page",
            "hit_type",
            "revenue",
        )
        .groupBy(*visitor_keys, session_window("ts", format_interval(session_gap)))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            min_by("page", struct("ts", "hit_id")).alias("landing_page"),
            count("*").alias("hit_count"),
            count_if(hit_type == "pageview").alias("pageviews"),
            money_total(when(hit_type == "transaction", col("revenue"))).alias(
                "revenue"
            ),
        )
        .drop("session_window")
    )


def _build_append_job(
    rows: DataFrame, output: str, name: str, settings: dict[str, str] | None = None
) -> StreamJob:
    """Build a job that appends to a table via Spark's file sink, whose metadata log gives exactly-once output."""
    spark = rows.sparkSession
    path = f"{output}/{name}"
    writer = (
        build_checkpointed_writer(rows, output, name)
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        spark,
        writer,
        lambda: spark.read.schema(rows.schema).parquet(path),
        settings or {},
    )


def closed_days_job(search_log: DataFrame, output: str) -> StreamJob:
    return _build_append_job(
        aggregate_closed_day_pages(search_log), output, "closed_search_days"
    )


def closed_weeks_job(observations: DataFrame, output: str) -> StreamJob:
    return _build_append_job(
        get_closed_week_ranks(observations), output, "closed_rank_weeks"
    )


def visits_job(web_hits: DataFrame, output: str) -> StreamJob:
    # Merge sessions before the shuffle to avoid skew from a bot's hits all landing in one task.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return _build_append_job(
        sessionize_visits(web_hits), output, "visits", local_merge_conf
    )
