"""Build sessions from raw hits.

A normal session is sorted in one task, so a single shuffle covers deduplication, time on page and aggregation.
A bot session can hold a large share of all hits. To avoid that skew, it is split into evenly sized time slices, and
only one summary row per slice is sorted across the session.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    last,
    max_by,
    struct,
    when,
)

from sitetally.functions.dates import utc_date, whole_seconds_between
from sitetally.functions.measures import money_total, alias_columns, total
from sitetally.operators.numbering import (
    SLICE,
    split_into_range_slices,
    repartition_by_slice,
)
from sitetally.operators.skew import Transform, transform_with_skew_split
from sitetally.scratch import materialize

SESSION_KEYS = ("client_id", "session_id")
HIT_ORDER = ("ts", "hit_id")
# Maps each session attribute to its source column on the session's first hit.
FIRST_HIT_ATTRIBUTES = {
    "visitor_id": "visitor_id",
    "device": "device",
    "source": "source",
    "medium": "medium",
    "landing_page": "page",
}
# Maps each counter to the hit type it counts.
HIT_COUNTERS = {
    "pageviews": "pageview",
    "goal_completions": "goal",
    "transactions": "transaction",
}

_SLICE_KEYS = (*SESSION_KEYS, SLICE)


def _pageview_timestamp() -> Column:
    return when(col("hit_type") == "pageview", col("ts"))


def _descending_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(*(desc(name) for name in order_by))


def _min_over_later_rows(value: Column | str, desc_window: WindowSpec) -> Column:
    """Return the minimum over later rows. A descending window keeps frame evaluation linear in the row count."""
    return F.min(value).over(desc_window.rowsBetween(Window.unboundedPreceding, -1))


def _add_context_by_session(
    hits: DataFrame, from_first: Sequence[str], segments: Sequence[str]
) -> DataFrame:
    """Deduplicate hits and add the session's `first` hit, `is_bounce`, segment flags and the `next_view` timestamp."""
    desc_window = _descending_window(SESSION_KEYS, HIT_ORDER)
    session_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context = {
        "is_repeat": col("hit_id").eqNullSafe(lag("hit_id").over(desc_window)),
        "first": struct(
            *(last(name).over(session_window).alias(name) for name in from_first)
        ),
        "is_bounce": first("hit_id").over(session_window)
        == last("hit_id").over(session_window),
        "next_view": _min_over_later_rows(_pageview_timestamp(), desc_window),
        **{name: bool_or(name).over(session_window) for name in segments},
    }
    return hits.withColumns(context).filter(~col("is_repeat"))


def _add_context_by_time_slice(
    hits: DataFrame, from_first: Sequence[str], segments: Sequence[str]
) -> DataFrame:
    """Skew-safe `_add_context_by_session` that avoids sending a whole session, or all duplicates of a hit, to one task."""
    hits = split_into_range_slices(hits.distinct(), SESSION_KEYS, HIT_ORDER)
    slice_summaries = hits.groupBy(*_SLICE_KEYS).agg(
        F.min(struct(*from_first)).alias("first"),
        count("*").alias("hit_count"),
        F.min(_pageview_timestamp()).alias("first_view"),
        *(bool_or(name).alias(name) for name in segments),
    )
    session_window = Window.partitionBy(*SESSION_KEYS)
    context = slice_summaries.select(
        *_SLICE_KEYS,
        F.min("first").over(session_window).alias("first"),
        (F.sum("hit_count").over(session_window) == 1).alias("is_bounce"),
        _min_over_later_rows(
            "first_view", _descending_window(SESSION_KEYS, [SLICE])
        ).alias("view_after_slice"),
        *(bool_or(name).over(session_window).alias(name) for name in segments),
    )
    return (
        repartition_by_slice(hits.drop(*segments))
        .withColumn(
            "view_in_slice",
            _min_over_later_rows(
                _pageview_timestamp(), _descending_window(_SLICE_KEYS, HIT_ORDER)
            ),
        )
        # Materialize the context so that Spark knows it is small and does not shuffle the hits again.
        .join(materialize(context, "slice-context"), list(_SLICE_KEYS), "left")
        .withColumn("next_view", coalesce("view_in_slice", "view_after_slice"))
    )


def _apply_with_session_context(
    web_hits: DataFrame,
    columns: Sequence[str],
    attributes: Sequence[str],
    segments: Mapping[str, Column],
    transform: Transform,
) -> DataFrame:
    """Add session context to each hit, choosing the strategy by session size, then apply `transform`."""
    first_hit_columns = [
        *HIT_ORDER,
        *(FIRST_HIT_ATTRIBUTES[name] for name in attributes),
    ]
    hits = web_hits.select(
        *dict.fromkeys(
            [*SESSION_KEYS, "hit_type", "revenue", *first_hit_columns, *columns]
        ),
        *alias_columns(segments),
    )

    def apply_strategy(
        add_context: Callable[..., DataFrame], df: DataFrame
    ) -> DataFrame:
        return transform(add_context(df, first_hit_columns, list(segments)))

    return transform_with_skew_split(
        hits,
        SESSION_KEYS,
        ordinary=partial(apply_strategy, _add_context_by_session),
        hot=partial(apply_strategy, _add_context_by_time_slice),
    )


def _hit_contributions() -> dict[str, Column]:
    """Return the expression for a single hit's contribution to each metric."""
    hit_type = col("hit_type")
    return {
        **{
            counter: (hit_type == counted_type).cast("int")
            for counter, counted_type in HIT_COUNTERS.items()
        },
        "time_on_page": whole_seconds_between(_pageview_timestamp(), col("next_view")),
        "revenue": when(hit_type == "transaction", col("revenue")),
    }


def _first_hit(attributes: Sequence[str]) -> Column:
    return F.min(
        struct(*HIT_ORDER, *(FIRST_HIT_ATTRIBUTES[name] for name in attributes))
    ).alias("first")


def _unpack_first_hit(attributes: Sequence[str]) -> list[Column]:
    return [col("first")[FIRST_HIT_ATTRIBUTES[name]].alias(name) for name in attributes]


def enrich_hits_with_session(
    web_hits: DataFrame,
    columns: Sequence[str] = (),
    attributes: Sequence[str] = (),
    segments: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return deduplicated hits with their own `columns` and counters, plus columns derived from their session.

    The derived columns are `date`, the first-hit `attributes`, `is_bounce`, `is_first_hit`, `time_on_page` (null unless
    a later pageview follows this one) and one flag per segment, true if any hit in the session meets its condition.
    """
    segments = segments or {}

    def select_output_columns(hits: DataFrame) -> DataFrame:
        return hits.select(
            *SESSION_KEYS,
            utc_date("first.ts").alias("date"),
            *_unpack_first_hit(attributes),
            *columns,
            "is_bounce",
            (col("hit_id") == col("first.hit_id")).alias("is_first_hit"),
            *alias_columns(_hit_contributions()),
            *segments,
        )

    return _apply_with_session_context(
        web_hits, columns, attributes, segments, select_output_columns
    )


def get_session_starts(
    web_hits: DataFrame, attributes: Sequence[str], segments: Mapping[str, Column]
) -> DataFrame:
    """Return one row per session with `date`, `started_at`, the first-hit `attributes` and a flag per segment.

    A flag is true if any hit meets the segment's condition. Duplicates and the order of later hits do not affect the
    result, so a plain aggregation is enough.
    """
    segment_flags = {name: bool_or(condition) for name, condition in segments.items()}
    sessions = web_hits.groupBy(*SESSION_KEYS).agg(
        _first_hit(attributes), *alias_columns(segment_flags)
    )
    start_columns = [
        utc_date("first.ts").alias("date"),
        col("first.ts").alias("started_at"),
    ]
    return sessions.select(
        *SESSION_KEYS, *start_columns, *_unpack_first_hit(attributes), *segments
    )


def build_sessions(
    web_hits: DataFrame, attributes: Sequence[str] = tuple(FIRST_HIT_ATTRIBUTES)
) -> DataFrame:
    """Return one row per session with its date, start and end times, first-hit `attributes`, `exit_page` and totals."""

    def aggregate_sessions(hits: DataFrame) -> DataFrame:
        contributions = _hit_contributions()
        totals = {name: total(value) for name, value in contributions.items()} | {
            "revenue": money_total(contributions["revenue"])
        }
        sessions = hits.groupBy(*SESSION_KEYS).agg(
            _first_hit(attributes),
            F.max("ts").alias("ended_at"),
            max_by("page", struct(*HIT_ORDER)).alias("exit_page"),
            count("*").alias("hit_count"),
            *alias_columns(totals),
        )
        return sessions.select(
            *SESSION_KEYS,
            utc_date("first.ts").alias("date"),
            col("first.ts").alias("started_at"),
            "ended_at",
            *_unpack_first_hit(attributes),
            "exit_page",
            "hit_count",
            (col("hit_count") == 1).alias("is_bounce"),
            *totals,
        )

    return _apply_with_session_context(
        web_hits, ["page"], attributes, {}, aggregate_sessions
    )
