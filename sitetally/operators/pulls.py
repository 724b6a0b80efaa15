"""Select the valid pages of each paginated request (a pull) and check whether the pull is complete.

Search pulls are paginated until an empty page is returned. Rank and traffic pulls are checked against the total
reported by their first page. Both checks use a narrow page index, so they never shuffle response bodies.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    try_mod,
    when,
)

from sitetally.functions.json import parse_json_object, to_whole
from sitetally.functions.measures import total
from sitetally.operators.joins import join_lookup
from sitetally.operators.responses import FETCH_ORDER, is_usable
from sitetally.scratch import materialize

SEARCH, TRAFFIC, RANK = FEEDS = ("search", "traffic", "rank")

REQUEST_COLUMNS = (
    "feed",
    "client_id",
    "account_id",
    "sql_table_name",
    "report_date",
    "page_size",
)
# Optional request parameters: the device for search, and the period range (start_period, end_period] for rank.
REQUEST_DETAIL_COLUMNS = ("device", "grain", "start_period", "end_period")
PAGE_COLUMNS = ("pull_id", "start_row", "row_count", "response_id")

WALK_BLOCK_ROWS = 100_000
# Fields of a traversal step: start and end offsets, number of non-empty pages, and whether it reaches an empty page.
_STEP_FIELDS = ("start_row", "end_row", "page_count", "closed")


class ValidatedPulls(NamedTuple):
    """Completeness check results for a set of pulls."""

    # One row per pull: the request columns, the `complete` flag and its supporting counts.
    pulls: DataFrame
    # PAGE_COLUMNS of the inspected pages, plus `is_page`, which flags those that belong to the pull's result.
    found: DataFrame

    @property
    def pages(self) -> DataFrame:
        """Return PAGE_COLUMNS for the pages of complete pulls. Each pull has a page at offset 0, even if empty."""
        return join_lookup(
            self.found, self.pulls.filter("complete").select("pull_id"), ["pull_id"]
        ).select(*PAGE_COLUMNS)


def filter_by_feed(responses: DataFrame, *feeds: str) -> DataFrame:
    return responses.filter(col("feed").isin(*feeds))


def get_pull_requests(
    responses: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Return each pull's request parameters, taken from its first response."""
    return responses.groupBy("pull_id").agg(
        *(min_by(name, "response_id").alias(name) for name in columns)
    )


def request_key() -> Column:
    """Build the key shared by pulls of the same request: feed, client, table and report date (account for rank)."""
    period = when(col("feed") == RANK, col("account_id")).otherwise(
        col("report_date").cast("string")
    )
    return struct("feed", "client_id", "sql_table_name", period.alias("period"))


def requested_periods() -> Column:
    """Return a rank pull's requested period range as a struct. All fields are null if it was not recorded."""
    return struct("grain", "start_period", "end_period")


def covers_periods(last_period: Column) -> Column:
    """Check whether the `asked` range has the row's `grain` and covers (`start_period`, `last_period`]."""
    requested = col("asked")
    covers_start = (requested["grain"] == col("grain")) & (
        requested["start_period"] <= col("start_period")
    )
    return covers_start & (requested["end_period"] >= last_period)


def measure_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with a `usable` flag, its `row_count` and its reported `total`."""
    page = col("page")
    is_rank = col("feed") == RANK
    parsed_body = parse_json_object(
        col("body"), scalars=["total", "totalResults"], arrays=["values", "rows"]
    )
    elements = when(is_rank, page["values"]).otherwise(page["rows"])
    stat_columns = {
        "usable": page.isNotNull(),
        "row_count": coalesce(array_size(elements), lit(0)).cast("bigint"),
        "total": to_whole(when(is_rank, page["total"]).otherwise(page["totalResults"])),
    }
    return (
        responses.withColumn("page", when(is_usable(), parsed_body))
        .withColumns(stat_columns)
        .drop("body", "page")
    )


def get_latest_pages(response_stats: DataFrame) -> DataFrame:
    """Return PAGE_COLUMNS and `total` of the latest usable `measure_responses` row per `pull_id` and `start_row`."""
    # A filter on `usable` would be pushed down below the caller's joins and parse bodies that those joins discard.
    latest_page = F.max(
        when(col("usable"), struct(*FETCH_ORDER, "row_count", "total"))
    ).alias("page")
    return (
        response_stats.groupBy("pull_id", "start_row")
        .agg(latest_page)
        .filter(col("page").isNotNull())
        .select(
            "pull_id", "start_row", "page.row_count", "page.response_id", "page.total"
        )
    )


def traverse_steps(steps_sql: str, entry_sql: str) -> Column:
    """Traverse sorted steps from an entry offset, advancing to each step's `end_row` until no step starts there.

    Both arguments are SQL expressions. The result holds the `end_row`, `page_count` and `closed` of the whole
    traversal, and the start offsets of skipped steps in `passed`.
    """
    return expr(f"""
        aggregate(
            {steps_sql},
            ({entry_sql} AS end_row, 0L AS page_count, false AS closed, CAST(array() AS array<bigint>) AS passed),
            (walk, step) -> CASE
                WHEN step.start_row > walk.end_row THEN walk
                WHEN step.start_row = walk.end_row AND NOT walk.closed
                    THEN (step.end_row, walk.page_count + step.page_count AS page_count, step.closed, walk.passed)
                ELSE (walk.end_row, walk.page_count, walk.closed, array_append(walk.passed, step.start_row) AS passed)
            END)""")


def _traverse_from_entries(entry_points: DataFrame) -> DataFrame:
    """Traverse each row's `steps` from its `entry` offset. Return one merged step, with visited steps in `taken`."""
    visited_steps_sql = "filter(steps, step -> step.start_row <= walk.end_row AND NOT array_contains(walk.passed, step.start_row))"
    return entry_points.withColumn("walk", traverse_steps("steps", "entry")).selectExpr(
        "pull_id",
        "entry AS start_row",
        "walk.end_row",
        "walk.page_count",
        "walk.closed",
        f"{visited_steps_sql} AS taken",
    )


def _traverse_blocks(pages: DataFrame, block_rows: int) -> DataFrame:
    """Apply `_traverse_from_entries` to each block of offsets, starting from every possible entry point."""
    steps = pages.selectExpr(
        "*",
        "start_row + row_count AS end_row",
        "CAST(row_count > 0 AS bigint) AS page_count",
        "row_count = 0 AS closed",
        f"start_row DIV {block_rows} AS block",
        f"(start_row + row_count) DIV {block_rows} AS next_block",
    ).withColumn("step", struct(*_STEP_FIELDS, "row_count", "response_id"))
    # Each page is a step in its own block. If it ends in another block, it also adds an entry point there.
    block_records_sql = """
        array_compact(array(
            (block, step, if(start_row = 0, 0L, NULL) AS entry),
            if(next_block = block, NULL, (next_block AS block, NULL AS step, end_row AS entry))))"""
    return _traverse_from_entries(
        steps.select("pull_id", inline_outer(expr(block_records_sql)))
        .groupBy("pull_id", "block")
        .agg(
            sort_array(collect_list("step")).alias("steps"),
            collect_set("entry").alias("entries"),
        )
        .select("pull_id", "steps", explode("entries").alias("entry"))
    )


def walk_pages(
    requests: DataFrame, pages: DataFrame, block_rows: int = WALK_BLOCK_ROWS
) -> ValidatedPulls:
    """Validate search pulls by traversing the output of `get_latest_pages` from offset 0, advancing by row count.

    A pull is complete if the traversal reaches an empty page. Adds `complete`, `page_count` (non-empty pages) and
    `end_row` to the requests. Traversal is sequential, so to avoid collecting a pull's pages in one task, blocks
    of offsets are traversed in parallel and the resulting segments are then chained as if each were a single page.
    """
    segments = materialize(_traverse_blocks(pages, block_rows), "legs")
    sorted_steps = sort_array(collect_list(struct(*_STEP_FIELDS))).alias("steps")
    traversals = _traverse_from_entries(
        segments.groupBy("pull_id").agg(
            sorted_steps, lit(0).cast("bigint").alias("entry")
        )
    )
    pull_statuses = traversals.select(
        "pull_id", col("closed").alias("complete"), "page_count", "end_row"
    )
    entry_points = traversals.select(
        "pull_id", explode("taken.start_row").alias("start_row")
    )
    visited_segments = segments.join(entry_points, ["pull_id", "start_row"])
    return ValidatedPulls(
        requests.join(pull_statuses, "pull_id", "left").fillna(
            {"complete": False, "page_count": 0, "end_row": 0}
        ),
        visited_segments.select("pull_id", inline("taken")).select(
            *PAGE_COLUMNS, (col("row_count") > 0).alias("is_page")
        ),
    )


def is_expected_page(start_row: Column, reported_total: Column) -> Column:
    """Check whether a page is expected at offset `start_row`, given the pull's `page_size` and reported total."""
    return (
        (start_row >= 0)
        & (start_row < reported_total)
        & (try_mod(start_row, col("page_size")) == 0)
    )


def expected_pages(reported_total: Column) -> Column:
    """Return the expected page count for the pull's `page_size` and reported total, or null if there is no total."""
    return when(
        reported_total > 0, ceil(try_divide(reported_total, col("page_size")))
    ).when(reported_total <= 0, 0)


def count_pages(requests: DataFrame, pages: DataFrame) -> ValidatedPulls:
    """Validate rank and traffic pulls by checking the output of `get_latest_pages` against the reported totals.

    Adds `total`, `expected_pages`, `found_pages`, `rows_received` and `complete` to the requests. A pull is
    complete when every expected page is present, even if the row counts do not add up to the total.
    """
    start_row = col("start_row")
    reported_total = col("total")
    page_index = materialize(pages, "page-index")
    requests_with_totals = requests.join(
        page_index.filter(start_row == 0).select("pull_id", "total"), "pull_id", "left"
    )
    pull_sizes = requests_with_totals.filter(reported_total.isNotNull()).select(
        "pull_id", "page_size", "total"
    )
    found_pages = (
        join_lookup(page_index.select(*PAGE_COLUMNS), pull_sizes, ["pull_id"])
        .withColumn("is_page", is_expected_page(start_row, reported_total))
        .filter(col("is_page") | (start_row == 0))
        .withColumn("row_count", when(col("is_page"), col("row_count")).otherwise(0))
    )
    agg_exprs = [
        count_if("is_page").alias("found_pages"),
        total("row_count").alias("rows_received"),
    ]
    pulls = (
        requests_with_totals.withColumn(
            "expected_pages", expected_pages(reported_total)
        )
        .join(found_pages.groupBy("pull_id").agg(*agg_exprs), "pull_id", "left")
        .fillna(0, ["found_pages", "rows_received"])
        .withColumn("complete", col("found_pages").eqNullSafe(col("expected_pages")))
    )
    return ValidatedPulls(pulls, found_pages.select(*PAGE_COLUMNS, "is_page"))


def walk_pulls(
    requests: DataFrame, responses: DataFrame, block_rows: int = WALK_BLOCK_ROWS
) -> ValidatedPulls:
    """Validate search pulls from raw responses using `walk_pages`."""
    return walk_pages(
        requests, get_latest_pages(measure_responses(responses)), block_rows
    )


def count_pulls(requests: DataFrame, responses: DataFrame) -> ValidatedPulls:
    """Validate rank and traffic pulls from raw responses using `count_pages`."""
    return count_pages(requests, get_latest_pages(measure_responses(responses)))
