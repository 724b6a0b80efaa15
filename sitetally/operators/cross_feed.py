"""Reports that combine the search, traffic and rank feeds.

Each feed is aggregated first. The results are then unioned and summed, which, unlike a chain of outer joins,
requires only one shuffle for any number of feeds.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from sitetally.functions.dates import utc_start_of_day, utc_date, utc_week
from sitetally.functions.measures import money_total, total
from sitetally.functions.text import term, map_values
from sitetally.functions.urls import page_path
from sitetally.operators.joins import null_safe_join, join_lookup, union_by_name
from sitetally.operators.ranks import CHECK_ORDER, RESULT_PAGES, get_weekly_checks
from sitetally.operators.registry import get_own_domains
from sitetally.operators.rows import latest
from sitetally.operators.search import (
    search_rows,
    aggregate_search_totals,
    sums,
    with_rates,
)
from sitetally.operators.sessions import build_sessions

# Maps search feed device names to rank feed device codes.
DEVICE_CODE_BY_NAME = {"desktop": 1, "mobile": 2, "tablet": 3}


def compute_landing_page_search_traffic(
    search_log: DataFrame, web_hits: DataFrame
) -> DataFrame:
    """Combine weekly search clicks and organic sessions for each landing page path."""
    search_metrics = search_rows(
        search_log.filter(col("page").isNotNull()),
        utc_week("ts").alias("week_start"),
        page_path(col("page")).alias("path"),
    )
    organic_sessions = (
        build_sessions(web_hits, ["medium", "landing_page"])
        .filter((col("medium") == "organic") & col("landing_page").isNotNull())
        .select(
            "client_id",
            trunc("date", "week").alias("week_start"),
            page_path(col("landing_page")).alias("path"),
            lit(1).alias("sessions"),
            col("is_bounce").cast("int").alias("bounces"),
            "transactions",
            "revenue",
        )
    )
    count_aggs = [
        total(name).alias(name)
        for name in ("clicks", "impressions", "sessions", "bounces", "transactions")
    ]
    return (
        union_by_name([search_metrics, organic_sessions])
        .groupBy("client_id", "week_start", "path")
        .agg(*count_aggs, money_total("revenue").alias("revenue"))
        .withColumn("sessions_per_click", try_divide("sessions", "clicks"))
    )


def build_weekly_scorecard(
    web_hits: DataFrame,
    search_log: DataFrame,
    observations: DataFrame,
    search_registry: DataFrame,
    run_date: date,
) -> DataFrame:
    """Aggregate traffic, search and rank metrics per client and completed week.

    `page_one_keywords` only counts the client's own domain, so it is null for clients without a registered site.
    """
    week_keys = ["client_id", "week_start"]
    current_week_start = run_date - timedelta(days=run_date.weekday())
    in_completed_week = col("ts") < utc_start_of_day(current_week_start)
    own_domains = get_own_domains(search_registry).withColumnRenamed(
        "domain", "own_domain"
    )

    traffic_metrics = (
        build_sessions(web_hits, [])
        .filter(col("date") < current_week_start)
        .select(
            "client_id",
            trunc("date", "week").alias("week_start"),
            lit(1).alias("sessions"),
            "revenue",
        )
    )
    search_metrics = search_rows(
        search_log.filter(in_completed_week), utc_week("ts").alias("week_start")
    )
    on_page_one = (col("domain") == col("own_domain")) & col("rank").between(
        *RESULT_PAGES["p1"]
    )
    keyword_metrics = (
        join_lookup(
            get_weekly_checks(observations.filter(in_completed_week), ["rank"]),
            own_domains,
            ["client_id"],
            "left",
        )
        .groupBy(*week_keys, "keyword")
        .agg(
            lit(1).alias("keywords"),
            bool_or(on_page_one).cast("int").alias("page_one_keywords"),
        )
    )
    totals = (
        union_by_name([traffic_metrics, search_metrics, keyword_metrics])
        .groupBy(*week_keys)
        .agg(
            total("sessions").alias("sessions"),
            money_total("revenue").alias("revenue"),
            *(
                total(name).alias(name)
                for name in ("clicks", "impressions", "keywords", "page_one_keywords")
            ),
        )
    )
    return (
        totals.join(own_domains, "client_id", "left")
        .withColumn(
            "page_one_keywords",
            when(col("own_domain").isNotNull(), col("page_one_keywords")),
        )
        .drop("own_domain")
    )


def find_untracked_queries(search_log: DataFrame, observations: DataFrame) -> DataFrame:
    """Return search terms that have clicks but are not tracked keywords, for clients with rank checks."""
    tracked_terms = (
        observations.select("client_id", "keyword")
        .distinct()
        .withColumn("term", term(col("keyword")))
    )
    clicked_terms = (
        aggregate_search_totals(search_log.filter(col("query").rlike(r"\S")), "query")
        .groupBy("client_id", term(col("query")).alias("term"))
        .agg(*sums(), count("*").alias("spellings"))
        .filter(col("clicks") > 0)
    )
    untracked_terms = null_safe_join(
        clicked_terms, tracked_terms, ["client_id", "term"], "left_anti"
    )
    return with_rates(
        join_lookup(
            untracked_terms, observations.select("client_id").distinct(), ["client_id"]
        )
    ).drop("ctr")


def join_search_with_ranks(
    search_log: DataFrame, observations: DataFrame, search_registry: DataFrame
) -> DataFrame:
    """Join daily search metrics per term and device to the latest rank of the client's own domain as of that day.

    This is an as-of join. Both sides are reduced to one row per key and day and unioned, and the latest rank check is
    forward-filled. Window partition size is therefore bounded by the number of days, even for hot keys.
    """
    join_keys = ["client_id", "term", "device_code"]
    daily_search_totals = aggregate_search_totals(
        search_log.filter(
            col("query").isNotNull() & col("device").isin(*DEVICE_CODE_BY_NAME)
        ),
        utc_date("ts").alias("date"),
        term(col("query")).alias("term"),
        map_values(col("device"), DEVICE_CODE_BY_NAME).alias("device_code"),
    )
    own_domain_ranks = join_lookup(
        observations, get_own_domains(search_registry), ["client_id", "domain"]
    ).withColumns({"term": term(col("keyword")), "date": utc_date("ts")})
    daily_ranks = latest(
        own_domain_ranks, [*join_keys, "date"], CHECK_ORDER, ["rank"]
    ).select(
        *join_keys,
        "date",
        struct(col("date").alias("observed_date"), "rank").alias("check"),
    )
    # The default window frame includes all rows with the current date, so same-day rank checks are matched.
    last_check = F.max("check").over(Window.partitionBy(*join_keys).orderBy("date"))
    return (
        union_by_name([with_rates(daily_search_totals), daily_ranks])
        .withColumn("last_check", last_check)
        .filter(col("check").isNull() & col("last_check").isNotNull())
        .select(
            "client_id",
            "date",
            "term",
            "device_code",
            "clicks",
            "impressions",
            "position",
            "last_check.*",
        )
    )
