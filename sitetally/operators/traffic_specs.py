"""Parse traffic report specs from the report catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    lit,
    nullif,
    split,
    struct,
    transform,
    when,
)

from sitetally.functions.conditions import Condition
from sitetally.functions.text import strip

# Map the catalog's dimension and metric names to report column names.
CATALOG_DIMENSIONS = {
    "ga:date": "date",
    "ga:deviceCategory": "device",
    "ga:landingPagePath": "landing_page",
    "ga:pagePath": "page",
    "ga:source": "source",
    "ga:medium": "medium",
}
CATALOG_METRICS = {
    "ga:sessions": "sessions",
    "ga:bounces": "bounces",
    "ga:goalCompletionsAll": "goal_completions",
    "ga:pageviews": "pageviews",
    "ga:timeOnPage": "time_on_page",
    "ga:transactions": "transactions",
    "ga:transactionRevenue": "revenue",
}
SEGMENT_PREFIX = "sessions::condition::"
NO_CONDITIONS = "0"


@dataclass(frozen=True)
class TrafficSpec:
    """The specification of a traffic report; the defaults define the standard report.

    A session is included if at least one of its hits meets all `segment` conditions. Within included sessions, only
    hits that meet all `filters` are counted.
    """

    dimensions: tuple[str, ...] = ("date", "device", "landing_page")
    metrics: tuple[str, ...] = tuple(CATALOG_METRICS.values())
    filters: tuple[Condition, ...] = ()
    segment: tuple[Condition, ...] = ()


def _split_names(text: Column) -> Column:
    return when(strip(text) == "", array()).otherwise(
        transform(split(text, ","), strip)
    )


def parse_report_definitions(catalog: DataFrame) -> DataFrame:
    """Return one row per table name with `dimensions` and `metrics` arrays and nullable `filters` and `segments`.

    A table with more than one distinct definition is flagged as `conflicting`, and its other columns are null.
    """
    fields = ("dimensions", "metrics", "filters", "segments")
    definition = struct(*fields)
    unique_definition = when(
        F.min(definition) == F.max(definition), F.min(definition)
    ).alias("only")
    return (
        catalog.groupBy("sql_table_name")
        .agg(unique_definition)
        .select(
            "sql_table_name",
            col("only").isNull().alias("conflicting"),
            *(_split_names(col("only")[name]).alias(name) for name in fields[:2]),
            *(
                nullif(col("only")[name], lit(NO_CONDITIONS)).alias(name)
                for name in fields[2:]
            ),
        )
    )


def report_column_counts() -> list[Column]:
    """Return a definition's `dimension_count` and `metric_count`, used to split response cells into dimensions and metrics."""
    return [
        array_size("dimensions").alias("dimension_count"),
        array_size("metrics").alias("metric_count"),
    ]


def _resolve_column(name: str, column_mapping: Mapping[str, str]) -> str:
    if name not in column_mapping:
        raise ValueError(f"unknown name {name!r}")
    return column_mapping[name]


def _parse_conditions(text: str | None) -> tuple[Condition, ...]:
    conditions = []
    for clause in [] if text is None else text.split(";"):
        name, separator, value = clause.partition("==")
        if not separator:
            raise ValueError(f"unreadable condition {clause!r}")
        field = _resolve_column(name.strip(), CATALOG_DIMENSIONS)
        conditions.append(
            Condition(
                field, "eq", date.fromisoformat(value) if field == "date" else value
            )
        )
    return tuple(conditions)


def spec_from_definition(definition: Row) -> TrafficSpec:
    """Build a TrafficSpec from a `parse_report_definitions` row. Raises ValueError with the reason if it is invalid."""
    if definition.conflicting:
        raise ValueError("conflicting definitions")
    segment = definition.segments
    if segment is not None:
        if not segment.startswith(SEGMENT_PREFIX):
            raise ValueError(f"unreadable segment {segment!r}")
        segment = segment.removeprefix(SEGMENT_PREFIX).replace("%3D", "=")
    return TrafficSpec(
        dimensions=tuple(
            dict.fromkeys(
                _resolve_column(name, CATALOG_DIMENSIONS)
                for name in definition.dimensions
            )
        ),
        metrics=tuple(
            dict.fromkeys(
                _resolve_column(name, CATALOG_METRICS) for name in definition.metrics
            )
        ),
        filters=_parse_conditions(definition.filters),
        segment=_parse_conditions(segment),
    )
