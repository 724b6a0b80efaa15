"""Brand and intent classification of search queries, and the reports built on it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lower,
    row_number,
    struct,
    try_divide,
    when,
)

from sitetally.functions.dates import utc_month, utc_week
from sitetally.functions.measures import alias_columns, total
from sitetally.functions.similarity import MAX_SCORE, token_set_ratio
from sitetally.functions.text import LOCAL_WORDS, QUESTION_WORDS, has_word, words
from sitetally.operators.joins import join_lookup
from sitetally.operators.rows import deduplicate_by_id
from sitetally.operators.search import (
    search_rows,
    aggregate_search_totals,
    sums,
    with_rates,
)

BRANDED = "Branded"
NOT_BRANDED = "Not Branded"
HIDDEN = "Hidden"
# The columns of the search registry that hold a client's brand terms.
BRAND_COLUMNS = ("name", "additional_branded_keyword")


@dataclass(frozen=True)
class QueryRules:
    """Rules for classifying a query as branded, local or a question. The three labels are independent."""

    branded_from: int = 75
    local_words: tuple[str, ...] = LOCAL_WORDS
    question_words: tuple[str, ...] = QUESTION_WORDS

    def intents(self, query: Column) -> dict[str, Column]:
        return {
            "is_local": has_word(query, self.local_words),
            "is_question": has_word(query, self.question_words),
        }


DEFAULT_RULES = QueryRules()


def extract_brand_terms(search_registry: DataFrame) -> DataFrame:
    """Return one row per client and distinct lowercase `brand_term`."""
    terms = array_distinct(
        array_compact(array(*(lower(name) for name in BRAND_COLUMNS)))
    )
    return search_registry.select("client_id", explode(terms).alias("brand_term"))


def get_distinct_queries(search_log: DataFrame) -> DataFrame:
    return (
        search_log.filter(col("query").isNotNull())
        .select("client_id", "query")
        .distinct()
    )


def classify_queries(
    queries: DataFrame, search_registry: DataFrame, rules: QueryRules = DEFAULT_RULES
) -> DataFrame:
    """Add `brand_score`, `branding`, `is_local` and `is_question` to rows with a `client_id` and a `query`.

    The score is the highest token-set ratio across the client's brand terms, or 0 if the client has none. Every
    row is scored, so deduplicate the queries first.
    """
    query = col("query")
    branding = when(query.isNull(), HIDDEN).when(
        col("brand_score") >= rules.branded_from, BRANDED
    )
    return (
        join_lookup(
            queries,
            search_registry.select("client_id", *BRAND_COLUMNS),
            ["client_id"],
            "left",
        )
        .withColumn(
            "brand_score",
            greatest(*(token_set_ratio(col(name), query) for name in BRAND_COLUMNS)),
        )
        .withColumns(
            {"branding": branding.otherwise(NOT_BRANDED), **rules.intents(query)}
        )
        .drop(*BRAND_COLUMNS)
    )


def classify_query_totals(
    totals: DataFrame, search_registry: DataFrame, rules: QueryRules = DEFAULT_RULES
) -> DataFrame:
    """Apply `classify_queries` to totals with one row per client, query and period, scoring each query only once.

    Each query's totals are collected into one array, whose size is bounded by the number of periods.
    """
    periods = collect_list(struct(*totals.drop("client_id", "query").columns)).alias(
        "periods"
    )
    classified = classify_queries(
        totals.groupBy("client_id", "query").agg(periods), search_registry, rules
    )
    return classified.select("*", inline("periods")).drop("periods")


def compute_brand_share(
    search_log: DataFrame, search_registry: DataFrame, rules: QueryRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each client's weekly search metrics and share of clicks by `branding`."""
    week_keys = ["client_id", "week_start"]
    totals = aggregate_search_totals(
        search_log, utc_week("ts").alias("week_start"), "query"
    )
    branding_totals = (
        classify_query_totals(totals, search_registry, rules)
        .groupBy(*week_keys, "branding")
        .agg(*sums())
    )
    weekly_clicks = F.sum("clicks").over(Window.partitionBy(*week_keys))
    return with_rates(branding_totals).withColumn(
        "click_share", try_divide("clicks", weekly_clicks)
    )


def compute_brand_term_demand(
    search_log: DataFrame, search_registry: DataFrame, rules: QueryRules = DEFAULT_RULES
) -> DataFrame:
    """For each brand term, count the matching queries and inexact matches, and sum the matches' clicks and impressions."""
    brand_terms = extract_brand_terms(search_registry)
    query_totals = aggregate_search_totals(
        search_log.filter(col("query").isNotNull()), "query"
    )
    # Not used as a filter, because predicate pushdown would evaluate the Python scoring UDF twice.
    is_match = col("score") >= rules.branded_from
    return (
        join_lookup(query_totals, brand_terms, ["client_id"])
        .withColumn("score", token_set_ratio(col("brand_term"), col("query")))
        # Retain the brand terms of clients that have no queries.
        .unionByName(brand_terms, allowMissingColumns=True)
        .groupBy("client_id", "brand_term")
        .agg(
            count_if(is_match).alias("query_count"),
            count_if(is_match & (col("score") < MAX_SCORE)).alias("inexact_count"),
            *(
                total(when(is_match, col(name))).alias(name)
                for name in ("clicks", "impressions")
            ),
        )
    )


def get_top_queries(
    search_log: DataFrame,
    search_registry: DataFrame,
    top_n: int = 10,
    rules: QueryRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each client's top branded and top unbranded queries per month, ranked by clicks and then impressions."""
    partition_cols = ["client_id", "month_start", "branding"]
    totals = aggregate_search_totals(
        search_log.filter(col("query").isNotNull()),
        utc_month("ts").alias("month_start"),
        "query",
    )
    # Spark applies the limit within each task before the shuffle, so window partitions stay small for large clients.
    row_num = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(
            desc("clicks"), desc("impressions"), "query"
        )
    )
    top_queries = (
        classify_query_totals(totals, search_registry, rules)
        .withColumn("place", row_num)
        .filter(col("place") <= top_n)
    )
    return with_rates(top_queries).select(
        *partition_cols, "place", "query", "clicks", "impressions", "ctr", "position"
    )


def compute_page_intent_mix(
    search_log: DataFrame, rules: QueryRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each page's clicks and impressions from local queries and from questions."""
    intent_rows = search_rows(
        search_log.dropna(subset=["page", "query"]),
        "page",
        *alias_columns(rules.intents(col("query"))),
    )
    totals = {name: F.sum(name) for name in ("clicks", "impressions")}
    intents = ("local", "question")
    intent_totals = {
        f"{intent}_{name}": F.sum(col(name) * col(f"is_{intent}"))
        for intent in intents
        for name in totals
    }
    shares = {
        f"{intent}_share": try_divide(
            intent_totals[f"{intent}_impressions"], totals["impressions"]
        )
        for intent in intents
    }
    return intent_rows.groupBy("client_id", "page").agg(
        *alias_columns(totals | intent_totals | shares)
    )


def find_frequent_words(
    search_log: DataFrame,
    inverse_min_frequency: int = 500,
    rules: QueryRules = DEFAULT_RULES,
) -> DataFrame:
    """Return words that make up at least 1 / `inverse_min_frequency` of all query words, tagged with their word list.

    The counts are exact. Rows are pre-aggregated by query, so each distinct query is tokenized only once and an
    approximate sketch would offer no savings.
    """
    word = col("word")
    word_counts = (
        deduplicate_by_id(
            search_log.filter(col("query").isNotNull()), "log_id", "query"
        )
        .groupBy("query")
        .count()
        .select(explode(array_distinct(words(col("query")))).alias("word"), "count")
        .groupBy("word")
        .agg(F.sum("count").alias("estimate"))
    )
    total_word_count = word_counts.agg(F.sum("estimate")).scalar()
    word_list = when(word.isin(*rules.local_words), "local").when(
        word.isin(*rules.question_words), "question"
    )
    return word_counts.filter(
        col("estimate") * inverse_min_frequency >= total_word_count
    ).withColumn("word_list", word_list.otherwise("none"))
