"""Traffic reports computed from raw hits.

`date`, `device` and `landing_page` are session-level; `page`, `source` and `medium` are hit-level. Session
attributes, bounces and time on page are computed before any filter is applied.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    last_day,
    lit,
    trunc,
    when,
)

from sitetally.functions.conditions import Condition, all_conditions_met
from sitetally.functions.measures import money_total, alias_columns, total
from sitetally.functions.urls import strip_query_and_fragment
from sitetally.operators.joins import join_lookup
from sitetally.operators.registry import is_pending
from sitetally.operators.sessions import (
    HIT_COUNTERS,
    build_sessions,
    enrich_hits_with_session,
)
from sitetally.operators.traffic_specs import (
    CATALOG_DIMENSIONS,
    CATALOG_METRICS,
    TrafficSpec,
)

SESSION_FIELDS = ("device", "landing_page", "visitor_id")
HIT_FIELDS = ("page", "source", "medium", "hit_type")


def traffic_metrics(whole_sessions: bool = False) -> dict[str, Column]:
    """Return the aggregate expression over hits for each metric.

    Set `whole_sessions` if each session falls entirely within one output row, to count first hits instead of distinct IDs.
    """
    return {
        "sessions": (
            count_if("is_first_hit") if whole_sessions else count_distinct("session_id")
        ),
        # A bounced session has exactly one hit, so the hit count equals the session count.
        "bounces": count_if("is_bounce"),
        **{name: total(name) for name in (*HIT_COUNTERS, "time_on_page")},
        "revenue": money_total("revenue"),
    }


def _get_hit_conditions(conditions: Iterable[Condition]) -> list[Condition]:
    return [condition for condition in conditions if condition.field in HIT_FIELDS]


def _get_row_conditions(spec: TrafficSpec) -> list[Condition]:
    """Return the conditions evaluated on each row: the filters and the segment's session-level conditions."""
    return [
        *spec.filters,
        *(condition for condition in spec.segment if condition.field not in HIT_FIELDS),
    ]


def _get_used_fields(
    specs: Iterable[TrafficSpec], candidate_fields: Sequence[str]
) -> list[str]:
    used_fields = {
        name
        for spec in specs
        for name in (*spec.dimensions, *(c.field for c in _get_row_conditions(spec)))
    }
    return [name for name in candidate_fields if name in used_fields]


def prepare_report_hits(
    web_hits: DataFrame, specs: Sequence[TrafficSpec]
) -> tuple[DataFrame, list[Column]]:
    """Return the hits enriched with every field that the reports use, and a filter condition for each report."""
    segments, report_filters = {}, []
    for index, spec in enumerate(specs):
        condition = all_conditions_met(_get_row_conditions(spec))
        if _get_hit_conditions(spec.segment):
            segments[f"segment_{index}"] = all_conditions_met(
                _get_hit_conditions(spec.segment)
            )
            condition &= col(f"segment_{index}")
        report_filters.append(condition)
    hits = enrich_hits_with_session(
        web_hits,
        _get_used_fields(specs, HIT_FIELDS),
        _get_used_fields(specs, SESSION_FIELDS),
        segments,
    )
    return hits, report_filters


def traffic_report(web_hits: DataFrame, spec: TrafficSpec = TrafficSpec()) -> DataFrame:
    """Aggregate the spec's metrics by client and the spec's dimensions."""
    hits, (report_filter,) = prepare_report_hits(web_hits, [spec])
    metrics = traffic_metrics(whole_sessions=not _get_used_fields([spec], HIT_FIELDS))
    return (
        hits.filter(report_filter)
        .groupBy("client_id", *spec.dimensions)
        .agg(*alias_columns(metrics, spec.metrics))
    )


def entry_reports(
    web_hits: DataFrame,
    entries: DataFrame,
    specs: Mapping[str, TrafficSpec],
    run_date: date,
) -> DataFrame:
    """Build every registry entry's report for its pending days in a single pass over the hits.

    `specs` maps table names to report specs. The result has `date` and every catalog dimension and metric; a
    dimension that the entry's report does not list is null.
    """
    table_column = col("sql_table_name")
    hits, report_filters = prepare_report_hits(web_hits, list(specs.values()))
    table_filters = [
        when(table_column == name, condition)
        for name, condition in zip(specs, report_filters)
    ]

    def build_dimension_column(name: str) -> Column:
        tables = [
            table_name for table_name, spec in specs.items() if name in spec.dimensions
        ]
        return (
            when(table_column.isin(tables), col(name))
            if tables
            else lit(None).cast("string")
        ).alias(name)

    dimensions = [
        build_dimension_column(name)
        for name in CATALOG_DIMENSIONS.values()
        if name != "date"
    ]
    return (
        join_lookup(
            hits, entries.select("client_id", "sql_table_name", "mark"), ["client_id"]
        )
        .filter(
            is_pending(col("date"), run_date) & coalesce(*table_filters, lit(False))
        )
        .groupBy("sql_table_name", "client_id", "date", *dimensions)
        .agg(*alias_columns(traffic_metrics(), CATALOG_METRICS.values()))
    )


def build_page_report(web_hits: DataFrame) -> DataFrame:
    """Aggregate pageviews, sessions, entrances, exits and time on page by client and path."""
    pageviews = enrich_hits_with_session(
        web_hits.filter(col("hit_type") == "pageview"), ["page"]
    )
    return pageviews.groupBy(
        "client_id", strip_query_and_fragment(col("page")).alias("path")
    ).agg(
        count("*").alias("pageviews"),
        count_distinct("session_id").alias("sessions"),
        count_if("is_first_hit").alias("entrances"),
        count_if(col("time_on_page").isNull()).alias("exits"),
        total("time_on_page").alias("time_on_page"),
        avg("time_on_page").alias("avg_time_on_page"),
    )


def build_monthly_rollup(web_hits: DataFrame, run_date: date) -> DataFrame:
    """Roll up each client's complete months by medium and source; `level` distinguishes subtotals from null values."""
    month_keys = ["client_id", "month_start"]
    sessions = build_sessions(web_hits, ["visitor_id", "medium", "source"])
    level = (
        when(grouping("medium") == 1, "total")
        .when(grouping("source") == 1, "medium")
        .otherwise("source")
    )
    metrics = {
        "sessions": count("*"),
        "visitors": count_distinct("visitor_id"),
        "bounce_rate": count_if("is_bounce") / count("*"),
        "transactions": total("transactions"),
        "revenue": money_total("revenue"),
    }
    return (
        sessions.filter(col("date") < run_date.replace(day=1))
        .withColumn("month_start", trunc("date", "month"))
        .groupingSets(
            [[*month_keys, "medium", "source"], [*month_keys, "medium"], month_keys],
            *month_keys,
            "medium",
            "source",
        )
        .agg(level.alias("level"), *alias_columns(metrics))
        .select(
            *month_keys,
            "level",
            "medium",
            "source",
            last_day("month_start").alias("month_end"),
            *metrics,
        )
    )
