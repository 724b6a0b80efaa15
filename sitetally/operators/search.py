"""Search performance computed from the search log.

Click-through rate and position are ratios, so aggregates carry their additive components and `with_rates` divides last.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    desc,
    get,
    grouping,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from sitetally.functions.conditions import Condition, all_conditions_met
from sitetally.functions.dates import utc_start_of_day, utc_date, utc_week
from sitetally.functions.measures import total
from sitetally.operators.joins import join_lookup
from sitetally.operators.numbering import add_row_index
from sitetally.operators.registry import is_pending
from sitetally.operators.rows import deduplicate_by_id

RESULT_PAGE_ROWS = 5_000
# A page is a leading page for a query if it has at least 1 / LEADING_PAGE_SHARE of the query's impressions.
LEADING_PAGE_SHARE = 5

ADDITIVE_METRICS = ("clicks", "impressions", "position_weight")


def additive_metric_columns() -> list[Column]:
    """Return the column expressions for the ADDITIVE_METRICS of a log row."""
    return [
        col("clicks"),
        col("impressions"),
        (col("position") * col("impressions")).alias("position_weight"),
    ]


def search_rows(search_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate the log by `log_id`, selecting the client, the given columns and the additive metrics."""
    return deduplicate_by_id(
        search_log, "log_id", "client_id", *columns, *additive_metric_columns()
    )


def sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ADDITIVE_METRICS]


def aggregate_search_totals(
    search_log: DataFrame, *dimensions: Column | str
) -> DataFrame:
    """Sum the additive metrics by client and dimensions."""
    rows = search_rows(search_log, *dimensions)
    return rows.groupBy(*rows.drop("log_id", *ADDITIVE_METRICS).columns).agg(*sums())


def with_rates(totals: DataFrame) -> DataFrame:
    """Replace `position_weight` with `ctr` and the impression-weighted `position`; both are null without impressions."""
    rates = [
        try_divide("clicks", "impressions").alias("ctr"),
        try_divide("position_weight", "impressions").alias("position"),
    ]
    columns = totals.columns
    weight_index = columns.index("position_weight")
    return totals.select(*columns[:weight_index], *rates, *columns[weight_index + 1 :])


def between_days(first_day: date, last_day: date) -> Column:
    """Return whether `ts` falls within the inclusive UTC date range."""
    return (col("ts") >= utc_start_of_day(first_day)) & (
        col("ts") < utc_start_of_day(last_day + timedelta(days=1))
    )


def compute_daily_performance(
    search_log: DataFrame,
    dimensions: Sequence[str] = ("page",),
    date_range: tuple[date, date] | None = None,
    filters: Sequence[Condition] = (),
) -> DataFrame:
    """Compute clicks, impressions, CTR and position by client, date and dimensions. Filters may use any log column."""
    rows = search_log.filter(all_conditions_met(filters))
    if date_range is not None:
        rows = rows.filter(between_days(*date_range))
    return with_rates(
        aggregate_search_totals(rows, utc_date("ts").alias("date"), *dimensions)
    )


def compute_pending_page_performance(
    search_log: DataFrame, entries: DataFrame, run_date: date
) -> DataFrame:
    """Compute the daily performance of each page (`pagepath`) for its client's pending days."""
    with_watermarks = join_lookup(
        search_log.filter(col("page").isNotNull()),
        entries.select("client_id", "mark"),
        ["client_id"],
    )
    pending = with_watermarks.filter(is_pending(utc_date("ts"), run_date))
    return compute_daily_performance(pending, ["page"]).withColumnRenamed(
        "page", "pagepath"
    )


def add_pagination_columns(
    report: DataFrame, order_by: Sequence[str], page_size: int = RESULT_PAGE_ROWS
) -> DataFrame:
    """Add `row_index`, the result page's `start_row` and `total_rows` to each row of a client's report."""
    row_index = col("row_index")
    pagination_columns = [
        row_index,
        (row_index - row_index % page_size).alias("start_row"),
        "total_rows",
    ]
    return add_row_index(report, ["client_id"], order_by).select(
        "client_id", *pagination_columns, *report.drop("client_id").columns
    )


def build_dimension_cube(
    search_log: DataFrame, dimensions: Sequence[str] = ("device", "page")
) -> DataFrame:
    """Compute weekly performance and distinct query counts for every dimension subset, labelled in `breakdown`."""
    week_keys = ["client_id", "week_start"]
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    breakdown_label = concat_ws(
        "_", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    # Pre-aggregate so that the grouping sets expand aggregated rows rather than raw log rows.
    cube = (
        aggregate_search_totals(
            search_log, utc_week("ts").alias("week_start"), *dimensions, "query"
        )
        .groupingSets(
            [[*week_keys, *subset] for subset in subsets], *week_keys, *dimensions
        )
        .agg(
            when(breakdown_label == "", "total")
            .otherwise(breakdown_label)
            .alias("breakdown"),
            *sums(),
            count_distinct("query").alias("query_count"),
        )
    )
    return with_rates(
        cube.select(
            *week_keys, "breakdown", *dimensions, *ADDITIVE_METRICS, "query_count"
        )
    )


def compute_month_over_month_change(search_log: DataFrame, run_date: date) -> DataFrame:
    """Compare each page's last complete month with the previous one. `status` is new, lost, up, down or same."""
    month_end = run_date.replace(day=1) - timedelta(days=1)
    month_start = month_end.replace(day=1)
    previous_start = (month_start - timedelta(days=1)).replace(day=1)
    rows = search_rows(
        search_log.filter(
            col("page").isNotNull() & between_days(previous_start, month_end)
        ),
        "page",
        (col("ts") >= utc_start_of_day(month_start)).alias("is_current"),
    )
    is_current = col("is_current")
    current = {name: total(when(is_current, col(name))) for name in ADDITIVE_METRICS}
    previous = {name: total(when(~is_current, col(name))) for name in ADDITIVE_METRICS}
    click_change = current["clicks"] - previous["clicks"]
    status = (
        when(bool_and(is_current), "new")
        .when(~bool_or(is_current), "lost")
        .when(click_change > 0, "up")
        .when(click_change < 0, "down")
        .otherwise("same")
    )
    return rows.groupBy("client_id", "page").agg(
        current["clicks"].alias("clicks"),
        previous["clicks"].alias("previous_clicks"),
        current["impressions"].alias("impressions"),
        previous["impressions"].alias("previous_impressions"),
        try_divide(current["position_weight"], current["impressions"]).alias(
            "position"
        ),
        try_divide(previous["position_weight"], previous["impressions"]).alias(
            "previous_position"
        ),
        click_change.alias("click_change"),
        status.alias("status"),
    )


def get_leading_pages(search_log: DataFrame) -> DataFrame:
    """Return total `impressions` and the leading `pages`, by descending impressions, for each client and query.

    At most LEADING_PAGE_SHARE pages can reach the minimum share, so each task shuffles only its local top pages.
    """
    query_keys = ["client_id", "query"]
    rows = deduplicate_by_id(
        search_log.dropna(subset=["query", "page"]),
        "log_id",
        *query_keys,
        "page",
        "impressions",
    )
    page_totals = rows.groupBy(*query_keys, "page").agg(
        F.sum("impressions").alias("impressions")
    )
    page_rank = row_number().over(
        Window.partitionBy(*query_keys).orderBy(desc("impressions"), "page")
    )
    top_pages = (
        page_totals.withColumn("place", page_rank)
        .filter(col("place") <= LEADING_PAGE_SHARE)
        .groupBy(*query_keys)
        .agg(
            sort_array(collect_list(struct("place", "page", "impressions"))).alias(
                "pages"
            )
        )
    )

    def is_leading_page(page: Column) -> Column:
        return (page["impressions"] > 0) & (
            page["impressions"] * LEADING_PAGE_SHARE >= col("impressions")
        )

    query_totals = page_totals.groupBy(*query_keys).agg(
        F.sum("impressions").alias("impressions")
    )
    return query_totals.join(top_pages, query_keys).withColumn(
        "pages", F.filter("pages", is_leading_page)
    )


def find_competing_pages(search_log: DataFrame) -> DataFrame:
    """Find the queries for which a client has more than one leading page."""
    top_page = get("pages", 0)
    second_page = get("pages", 1)
    return (
        get_leading_pages(search_log)
        .filter(F.size("pages") > 1)
        .select(
            "client_id",
            "query",
            F.size("pages").alias("page_count"),
            "impressions",
            top_page["page"].alias("top_page"),
            second_page["page"].alias("second_page"),
            (top_page["impressions"] / col("impressions")).alias("top_share"),
        )
    )
