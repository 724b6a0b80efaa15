"""Literal predicates for filter pushdown, so scans can skip data that no client needs.

A join against the client watermarks only filters rows after they are read. These predicates are computed up front and
pushed down to Parquet, which skips files, row groups and pages using statistics and dictionaries. They are bounded in
size and may keep extra rows but never drop required ones, so the exact join is still needed afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from heapq import nlargest
from itertools import chain, groupby, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    expr,
    lit,
    timestamp_seconds,
    unix_date,
)

from sitetally.functions.dates import SECONDS_PER_DAY
from sitetally.scratch import materialize

# Limits on filter size: explicitly listed clients, client tiers and contiguous date ranges.
MAX_LAGGARDS, MAX_TIERS, MAX_RUNS = 1_000, 5, 32
# Maximum number of per-client lower bounds to broadcast (two numeric values each).
BROADCAST_CLIENTS = 5_000_000

# Builds a predicate that tests whether a row is at or after a lower bound, such as an epoch day or an ID.
LowerBoundPredicate = Callable[[Column], Column]


def ts_from(day: Column) -> Column:
    return col("ts") >= timestamp_seconds(day.cast("bigint") * SECONDS_PER_DAY)


def date_on_or_after(column: str) -> LowerBoundPredicate:
    return lambda day: col(column) >= date_from_unix_date(day)


def _build_tiered_filter(
    earliest_starts: Sequence[Row], is_at_or_after: LowerBoundPredicate
) -> Column:
    """Build a filter from the earliest per-client lower bounds, sorted in ascending order.

    If there are more than MAX_LAGGARDS, the last one is used as the lower bound for all remaining clients.
    """
    if not earliest_starts:
        return lit(False)
    min_start = earliest_starts[0].start
    max_start = earliest_starts[-1].start

    def get_tier(row: Row) -> int:
        return sum(
            (max_start - row.start) * 4**tier <= max_start - min_start
            for tier in range(1, MAX_TIERS)
        )

    conditions = []
    if len(earliest_starts) > MAX_LAGGARDS:
        conditions, earliest_starts = [is_at_or_after(lit(max_start))], [
            row for row in earliest_starts if row.start < max_start
        ]
    for _, tier_rows in groupby(earliest_starts, get_tier):
        client_ids, starts = zip(*tier_rows)
        is_in_tier = expr(
            f"client_id IN ({', '.join(f'{client_id}L' for client_id in client_ids)})"
        )
        conditions.append(is_in_tier & is_at_or_after(lit(starts[0])))
    return is_at_or_after(lit(min_start)) & reduce(or_, conditions)


def prune_by_client_start(
    rows: DataFrame,
    client_bounds: DataFrame,
    start: Column,
    is_at_or_after: LowerBoundPredicate,
) -> DataFrame:
    """Prune rows, keeping at least those at or after each `client_id`'s minimum `start` in `client_bounds`.

    The clients with the earliest starts are listed in the pushed-down filter, in tiers whose lag shrinks by a factor
    of four, so only their rows are read that far back. If there are too many to list, the remaining clients are read
    from their earliest start, and a broadcast semi join on all starts drops the extra rows before any shuffle.
    """
    starts = (
        client_bounds.groupBy(col("client_id").alias("client"))
        .agg(F.min(start).alias("start"))
        .dropna()
    )
    starts = materialize(starts, "starts")
    earliest_starts = starts.orderBy("start").limit(MAX_LAGGARDS + 1).collect()
    pruned = rows.filter(_build_tiered_filter(earliest_starts, is_at_or_after))
    if len(earliest_starts) <= MAX_LAGGARDS or starts.count() > BROADCAST_CLIENTS:
        return pruned
    return pruned.join(
        broadcast(starts),
        expr("client_id = client") & is_at_or_after(col("start")),
        "left_semi",
    )


def prune_to_pending_rows(
    rows: DataFrame,
    entries: DataFrame,
    first_day: Column,
    run_date: date,
    is_at_or_after: LowerBoundPredicate = ts_from,
) -> DataFrame:
    """Prune rows, keeping at least those from each client's earliest `first_day` up to but excluding `run_date`."""
    before_run_date = rows.filter(~is_at_or_after(unix_date(lit(run_date))))
    return prune_by_client_start(
        before_run_date,
        entries.filter(first_day < run_date),
        unix_date(first_day),
        is_at_or_after,
    )


def add_min_max_filter(rows: DataFrame, *columns: str) -> DataFrame:
    """Add a literal min/max filter on each given ID or date column that has no nulls. No rows are removed.

    Spark propagates the filter across a join on that column, which prunes the other side before any shuffle.
    """
    bound_exprs = (
        f"if(count({name}) = count(*), array(string(min({name})), string(max({name}))), NULL)"
        for name in columns
    )
    for name, bounds in zip(columns, rows.selectExpr(*bound_exprs).first()):
        if bounds:
            rows = rows.filter(
                col(name).between(
                    *(lit(bound).cast(rows.schema[name].dataType) for bound in bounds)
                )
            )
    return rows


def build_days_filter(
    days: Iterable[int], is_at_or_after: LowerBoundPredicate = ts_from
) -> Column:
    """Build a range filter for the given days. Beyond MAX_RUNS ranges, those with the smallest gaps are merged."""
    sorted_days = sorted(set(days))
    if not sorted_days:
        return lit(False)
    gaps = (
        (prev_day + 1, next_day)
        for prev_day, next_day in pairwise(sorted_days)
        if next_day > prev_day + 1
    )
    largest_gaps = sorted(nlargest(MAX_RUNS - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    boundaries = [
        lit(day)
        for day in (
            sorted_days[0],
            *chain.from_iterable(largest_gaps),
            sorted_days[-1] + 1,
        )
    ]
    return reduce(
        or_,
        (
            is_at_or_after(start) & ~is_at_or_after(end)
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
    )
