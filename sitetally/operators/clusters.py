"""Duplicate hotel detection and topic clustering of search queries."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    min_by,
    struct,
    transform,
)

from sitetally.functions.listings import DEFAULT_SITE, ListingSite
from sitetally.functions.text import normalize_tokens
from sitetally.operators.components import find_connected_components
from sitetally.operators.joins import join_lookup
from sitetally.operators.listings import MATCH_THRESHOLD, fetched, first_cards
from sitetally.operators.search import get_leading_pages
from sitetally.operators.similar_texts import (
    cluster_within_groups,
    trigram_similarity_join,
)
from sitetally.scratch import materialize

_EDGE_COLUMNS = ("area", "left", "right")


def find_duplicate_locations(
    sheet: DataFrame, match_threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Return each location's `cluster_id` (the minimum location id in its cluster) and `cluster_size`.

    Locations are linked if they are in the same city and their names' token-sort score exceeds `match_threshold`.
    """
    normalized_names = sheet.select(
        "location_id", "city_id", normalize_tokens(col("hotel_name")).alias("form")
    )
    components = cluster_within_groups(
        normalized_names, "city_id", "form", "location_id", match_threshold
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = join_lookup(components, clusters, ["component"]).withColumnRenamed(
        "node", "location_id"
    )
    return (
        sheet.select("location_id")
        .distinct()
        .join(members, "location_id", "left")
        .select(
            "location_id",
            coalesce("cluster_id", "location_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def find_similar_listing_names(
    sheet: DataFrame,
    pages: DataFrame,
    min_similarity: Fraction = Fraction(4, 5),
    site: ListingSite = DEFAULT_SITE,
) -> DataFrame:
    """Match normalized hotel names to normalized first-card names by trigram similarity, across all pages and cities."""
    hotel_names = sheet.select(normalize_tokens(col("hotel_name")))
    listing_names = first_cards(fetched(pages), site).select(
        normalize_tokens(col("card_name"))
    )
    return trigram_similarity_join(hotel_names, listing_names, min_similarity).toDF(
        "hotel_form", "listing_form", "similarity"
    )


def cluster_queries_by_topic(search_log: DataFrame) -> DataFrame:
    """Return each query's `topic` (the query with the most impressions in its cluster) and `topic_size`.

    Queries are linked by shared leading pages. Connected components are computed over pages, of which each query
    has only a few, so a home page that leads for millions of queries is still a single node.
    """
    page_nodes = transform(
        "pages", lambda page: concat_ws(" ", "client_id", page["page"])
    )
    queries = materialize(
        get_leading_pages(search_log).withColumn("pages", page_nodes), "query-pages"
    )
    first_page = get("pages", 0)
    edges = (
        queries.select("client_id", first_page, explode("pages"))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )
    linked_queries = queries.filter(first_page.isNotNull()).select(
        "client_id", "query", "impressions", first_page.alias("node")
    )
    members = join_lookup(linked_queries, find_connected_components(edges), ["node"])
    topics = members.groupBy("component").agg(
        min_by("query", struct(-col("impressions"), "query")).alias("topic"),
        count("*").alias("topic_size"),
    )
    singletons = queries.filter(first_page.isNull()).select(
        "client_id", "query", col("query").alias("topic"), lit(1)
    )
    return (
        join_lookup(members, topics, ["component"])
        .select("client_id", "query", "topic", "topic_size")
        .union(singletons)
    )
