"""Validate the pulls of any feed from per-attempt metadata, so each response body is read only once.

Each output row has the attempt's ATTEMPT_COLUMNS, the PULL_COLUMNS of its pull, and two flags: `is_first` marks the
pull's lowest `response_id`, which supplies the request metadata, and `is_page` marks the pages that make up the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    expr,
    size,
    transform,
    when,
)

from sitetally.operators.joins import join_lookup, union_by_name
from sitetally.operators.pulls import (
    REQUEST_COLUMNS,
    REQUEST_DETAIL_COLUMNS,
    SEARCH,
    ValidatedPulls,
    count_pages,
    expected_pages,
    is_expected_page,
    get_latest_pages,
    measure_responses,
    get_pull_requests,
    walk_pages,
    traverse_steps,
)
from sitetally.operators.skew import transform_with_skew_split
from sitetally.scratch import materialize

REQUEST_METADATA_COLUMNS = (*REQUEST_COLUMNS, *REQUEST_DETAIL_COLUMNS)
# Order matters: sorting by these columns puts each page's latest usable attempt, if any, last.
ATTEMPT_COLUMNS = (
    "start_row",
    "usable",
    "fetched_at",
    "response_id",
    "row_count",
    "total",
    "response_client_id",
)
MEASURED_COLUMNS = ("pull_id", *REQUEST_METADATA_COLUMNS, *ATTEMPT_COLUMNS)
PULL_COLUMNS = (
    "pull_id",
    *REQUEST_METADATA_COLUMNS,
    "tries",
    "failed_tries",
    "complete",
    "rows_received",
)


def measure_attempts(responses: DataFrame) -> DataFrame:
    """Return the MEASURED_COLUMNS for each response."""
    return (
        measure_responses(responses)
        .withColumn("response_client_id", col("client_id"))
        .drop("http_status")
    )


def _flagged(tries: DataFrame) -> DataFrame:
    flags = [
        "response_id = first_id AS is_first",
        "coalesce(is_page, false) AS is_page",
    ]
    return tries.selectExpr(*PULL_COLUMNS, *ATTEMPT_COLUMNS, *flags)


def _validate_pulls_collected(tries: DataFrame) -> DataFrame:
    """Validate pulls by collecting each pull's attempts into an array, which needs only one shuffle."""
    is_search = col("feed") == SEARCH
    reported_total = col("announced")
    is_latest = "one.usable AND NOT one.start_row <=> get(all_tries, at + 1).start_row"
    steps = """
        transform(latest, page -> (page.start_row, page.start_row + page.row_count AS end_row,
                                   0L AS page_count, page.row_count = 0 AS closed))"""
    first_page_total = expr("get(filter(latest, page -> page.start_row = 0), 0).total")
    has_all_pages = size("pages").eqNullSafe(expected_pages(reported_total))

    def add_page_flag(entry: Column) -> Column:
        start_row = entry["one"]["start_row"]
        is_visited = (start_row < col("walk.end_row")) & ~array_contains(
            "walk.passed", start_row
        )
        is_in_result = when(is_search, is_visited).otherwise(
            is_expected_page(start_row, reported_total)
        )
        return entry.withField("is_page", entry["is_latest"] & is_in_result)

    pulls = tries.groupBy("pull_id").agg(
        expr(
            f"min_by(struct({', '.join(REQUEST_METADATA_COLUMNS)}), response_id) AS request"
        ),
        expr("min(response_id) AS first_id"),
        expr(
            f"sort_array(collect_set(struct({', '.join(ATTEMPT_COLUMNS)}))) AS all_tries"
        ),
    )
    return _flagged(
        pulls.selectExpr("*", "request.*")
        .withColumn(
            "entries",
            expr(
                f"transform(all_tries, (one, at) -> (one AS one, {is_latest} AS is_latest))"
            ),
        )
        .withColumn("latest", expr("filter(entries, entry -> entry.is_latest).one"))
        .withColumns(
            {
                "walk": when(is_search, traverse_steps(steps, "0L")),
                "announced": first_page_total,
            }
        )
        .withColumn("entries", transform("entries", add_page_flag))
        .withColumn("pages", expr("filter(entries, entry -> entry.is_page).one"))
        .withColumn(
            "complete", when(is_search, col("walk.closed")).otherwise(has_all_pages)
        )
        .selectExpr(
            "*",
            "bigint(size(all_tries)) AS tries",
            "bigint(size(array_remove(all_tries.usable, true))) AS failed_tries",
            "aggregate(pages, 0L, (so_far, page) -> so_far + page.row_count) AS rows_received",
        )
        .selectExpr(*PULL_COLUMNS, "first_id", "inline_outer(entries)")
        .selectExpr("*", "one.*")
    )


def _validate_pulls_distributed(tries: DataFrame) -> DataFrame:
    """Validate skewed pulls like `_validate_pulls_collected`, but without collecting all of a pull's attempts."""
    tries = materialize(tries, "tries")
    requests = get_pull_requests(tries, REQUEST_METADATA_COLUMNS)
    distinct_attempts = tries.select("pull_id", *ATTEMPT_COLUMNS).distinct()

    def validate(
        validator: Callable[[DataFrame, DataFrame], ValidatedPulls], is_search: bool
    ) -> ValidatedPulls:
        feed_requests = requests.filter(col("feed").eqNullSafe(SEARCH) == is_search)
        return validator(
            feed_requests,
            join_lookup(
                get_latest_pages(tries), feed_requests.select("pull_id"), ["pull_id"]
            ),
        )

    search_result = validate(walk_pages, True)
    non_search_result = validate(count_pages, False)
    attempt_stats = distinct_attempts.groupBy("pull_id").agg(
        count("*").alias("tries"),
        count_if(~col("usable")).alias("failed_tries"),
        F.min("response_id").alias("first_id"),
    )
    pulls = union_by_name(
        [
            search_result.pulls.withColumnRenamed("end_row", "rows_received"),
            non_search_result.pulls,
        ]
    ).join(attempt_stats, "pull_id")
    pages = union_by_name([search_result.found, non_search_result.found]).select(
        "pull_id", "response_id", "is_page"
    )
    flagged_attempts = distinct_attempts.join(pages, ["pull_id", "response_id"], "left")
    return _flagged(
        join_lookup(
            flagged_attempts, pulls.select(*PULL_COLUMNS, "first_id"), ["pull_id"]
        )
    )


def judge_pulls(tries: DataFrame) -> DataFrame:
    """Validate pulls from the MEASURED_COLUMNS of all their attempts, returning one row per distinct attempt."""
    return transform_with_skew_split(
        tries,
        ["pull_id"],
        ordinary=_validate_pulls_collected,
        hot=_validate_pulls_distributed,
    )
