"""Match hotels in the location sheet against stored search result pages from a listing site.

Each hotel is compared only with the latest page for its own search URL. That page is selected by fetch ID, and
its result cards are extracted in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    get,
    greatest,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from sitetally.functions.dates import utc_date
from sitetally.functions.html import extract_first_card_text, extract_result_cards
from sitetally.functions.listings import (
    DEFAULT_SITE,
    ListingSite,
    clean_name,
    diamond_rating,
    build_lookup_url,
)
from sitetally.functions.similarity import SCORERS, best_ratio, token_sort_ratio
from sitetally.functions.text import strip_non_ascii
from sitetally.operators.joins import join_lookup
from sitetally.operators.rows import latest, repartition_by_keys
from sitetally.scratch import materialize

LOCATION_COLUMNS = ("location_id", "hotel_name", "city_id")
PAGE_ORDER = ("fetched_at", "fetch_id")
# Two names are treated as the same hotel if their similarity score exceeds this threshold.
MATCH_THRESHOLD = 80
MAX_PAGE_AGE_DAYS = 30
# Maximum number of fetch IDs to broadcast. Broadcasting avoids shuffling the pages.
BROADCAST_IDS = 5_000_000


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """Add a validation `status` to each sheet row: no_id, no_name, no_city_id, repeated_id or ok."""
    duplicate_ids = sheet.groupBy("location_id").count().filter(col("count") > 1)
    status = (
        when(col("location_id").isNull(), "no_id")
        .when(col("hotel_name").isNull(), "no_name")
        .when(col("city_id").isNull(), "no_city_id")
        .when(col("count").isNotNull(), "repeated_id")
        .otherwise("ok")
    )
    return join_lookup(sheet, duplicate_ids, ["location_id"], "left").select(
        *sheet.columns, status.alias("status")
    )


def get_distinct_locations(sheet: DataFrame) -> DataFrame:
    return sheet.select(*LOCATION_COLUMNS).distinct()


def with_lookup_urls(
    locations: DataFrame, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Add the `clean_name` to search for and the corresponding search `url`."""
    with_clean_name = locations.withColumn(
        "clean_name", clean_name(col("hotel_name"), site)
    )
    return with_clean_name.withColumn(
        "url", build_lookup_url(col("clean_name"), col("city_id"), site)
    )


def fetched(pages: DataFrame) -> DataFrame:
    """Keep only the fetches that returned HTML."""
    return pages.filter(col("html").isNotNull())


def build_fetch_log(pages: DataFrame) -> DataFrame:
    """Return each fetch's metadata without the HTML: `url`, `fetched_at`, `fetch_id` and a `has_page` flag."""
    return pages.select("url", *PAGE_ORDER, col("html").isNotNull().alias("has_page"))


def latest_fetches(
    sheet: DataFrame, fetch_log: DataFrame, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Materialize the `fetch_id` of the latest successful fetch for each search `url` in the sheet."""
    urls = (
        with_lookup_urls(sheet.select("hotel_name", "city_id"), site)
        .select("url")
        .distinct()
    )
    latest_by_url = latest(
        fetch_log.filter("has_page"), ["url"], PAGE_ORDER, ["fetch_id"]
    )
    return materialize(latest_by_url.join(urls, "url"), "latest-fetches")


def filter_pages_by_fetch_id(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Keep the pages whose `fetch_id` is in `fetches`. IDs increase over time, so the scan can skip older files."""
    ids = fetches.select("fetch_id")
    id_count, *id_range = ids.agg(
        count("*"), F.min("fetch_id"), F.max("fetch_id")
    ).first()
    pages_in_range = pages.filter(col("fetch_id").between(*id_range))
    return pages_in_range.join(
        broadcast(ids) if id_count <= BROADCAST_IDS else ids, "fetch_id", "left_semi"
    )


def get_latest_pages(
    sheet: DataFrame, pages: DataFrame, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Return the latest page for each search URL in the sheet. Matching uses only these pages."""
    return filter_pages_by_fetch_id(
        pages, latest_fetches(sheet, build_fetch_log(pages), site)
    )


def get_search_status(
    sheet: DataFrame,
    fetch_log: DataFrame,
    run_date: date,
    max_age_days: int = MAX_PAGE_AGE_DAYS,
    site: ListingSite = DEFAULT_SITE,
) -> DataFrame:
    """Return one row per search URL in the sheet, with its `status` according to the fetch log.

    The status is never_fetched, failed, stale or fresh.
    """
    locations_with_url = with_lookup_urls(get_distinct_locations(sheet), site).filter(
        col("url").isNotNull()
    )
    fetch_stats = fetch_log.groupBy("url").agg(
        count("*").alias("fetch_count"),
        F.max(when(col("has_page"), col("fetched_at"))).alias("last_page_at"),
    )
    status = (
        when(col("fetch_count").isNull(), "never_fetched")
        .when(col("last_page_at").isNull(), "failed")
        .when(datediff(lit(run_date), utc_date("last_page_at")) > max_age_days, "stale")
        .otherwise("fresh")
    )
    return (
        locations_with_url.groupBy("url")
        .agg(count_distinct("location_id").alias("location_count"))
        .join(fetch_stats, "url", "left")
        .select(
            "url",
            "location_count",
            utc_date("last_page_at").alias("last_page_date"),
            status.alias("status"),
        )
    )


def first_cards(pages: DataFrame, site: ListingSite = DEFAULT_SITE) -> DataFrame:
    """Replace each page's `html` with the `card_html`, `card_name` and `diamond_rating` of its first result card."""
    cards = extract_result_cards(
        col("html"), site.card_classes, site.name_classes, first_only=True
    )
    return (
        pages.withColumn("card", get(cards, 0))
        .select(*pages.drop("html").columns, "card.*")
        .withColumn("diamond_rating", diamond_rating(col("card_html"), site))
    )


def extract_first_card_texts(
    pages: DataFrame, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Return the `fetch_id`, `url` and first `card_text` of each page that has a result card."""
    card_text = extract_first_card_text(col("html"), site.card_classes).alias(
        "card_text"
    )
    return (
        fetched(pages)
        .select("fetch_id", "url", card_text)
        .filter(col("card_text").isNotNull())
    )


def with_cards(
    locations: DataFrame, cards: DataFrame, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Join each location to the latest `first_cards` row for its search URL and add a lookup `status`.

    The status is no_url, no_page, no_card, no_card_name or compared. No rows are dropped or duplicated.
    """
    cards = latest(
        cards,
        ["url"],
        PAGE_ORDER,
        [*PAGE_ORDER, "card_html", "card_name", "diamond_rating"],
    )
    status = (
        when(col("url").isNull(), "no_url")
        .when(col("fetch_id").isNull(), "no_page")
        .when(col("card_html").isNull(), "no_card")
        .when(col("card_name").isNull(), "no_card_name")
        .otherwise("compared")
    )
    return join_lookup(
        with_lookup_urls(locations, site), cards, ["url"], "left"
    ).withColumn("status", status)


def with_first_cards(
    locations: DataFrame, pages: DataFrame, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Extract each page's first card and join it to the locations using `with_cards`.

    Every page is parsed, so pass only new pages or the output of `get_latest_pages`.
    """
    return with_cards(locations, first_cards(fetched(pages), site), site)


def best_name_score(scorer: Callable[[Column, Column], Column]) -> Column:
    """Return the higher score of the raw and cleaned names against `card_name`. Identical names are scored once."""
    names = (col("hotel_name"), nullif("clean_name", "hotel_name"))
    return greatest(*(scorer(name, col("card_name")) for name in names))


def evaluate_matches(
    locations_with_cards: DataFrame, match_above: int = MATCH_THRESHOLD
) -> DataFrame:
    """Apply the substring and fuzzy matching rules to the output of `with_cards`.

    `contains_match`: the raw or cleaned name is a case-sensitive substring of the card's ASCII-only HTML.
    `fuzzy_match`: `best_score`, the maximum over all four scorers and both names, exceeds `match_above`.
    """
    ascii_html = strip_non_ascii(col("card_html"))
    contains_name = ascii_html.contains(col("hotel_name")) | ascii_html.contains(
        col("clean_name")
    )
    best_score = when(col("status") == "compared", best_name_score(best_ratio))
    scored = locations_with_cards.withColumns(
        {
            "best_score": best_score,
            "contains_match": coalesce(contains_name, lit(False)),
        }
    )
    return scored.withColumn(
        "fuzzy_match", coalesce(col("best_score") > match_above, lit(False))
    )


def match_locations(
    locations: DataFrame,
    pages: DataFrame,
    site: ListingSite = DEFAULT_SITE,
    match_above: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Match each location against its first result card using both the substring and fuzzy rules."""
    return evaluate_matches(with_first_cards(locations, pages, site), match_above)


def get_compared_name_pairs(
    locations: DataFrame, pages: DataFrame, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Return the distinct pairs of hotel `name` (raw or cleaned) and the `card_name` it is compared with."""
    hotels_with_cards = with_first_cards(
        locations.select("hotel_name", "city_id").distinct(), pages, site
    )
    names = explode(array("hotel_name", "clean_name")).alias("name")
    return (
        hotels_with_cards.filter(col("card_name").isNotNull())
        .select(names, "card_name")
        .distinct()
    )


def score_pairs(pairs: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Add the `ratio`, `partial`, `token_sort` and `token_set` similarity scores for two string columns."""
    scores = {
        name: scorer(col(left_column), col(right_column))
        for name, scorer in SCORERS.items()
    }
    return repartition_by_keys(pairs, left_column, right_column).withColumns(scores)


def find_best_cards(
    locations: DataFrame,
    pages: DataFrame,
    site: ListingSite = DEFAULT_SITE,
    match_above: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Return the best card for each location that has a match on its page, breaking ties by earliest position."""

    def summarize_card(card: Column) -> Column:
        rating = diamond_rating(card["card_html"], site)
        return struct(
            card["card_name"].alias("card_name"), rating.alias("diamond_rating")
        )

    all_cards = (
        fetched(pages)
        .withColumn(
            "cards",
            extract_result_cards(col("html"), site.card_classes, site.name_classes),
        )
        .withColumn("cards", transform("cards", summarize_card))
    )
    latest_cards = latest(all_cards, ["url"], PAGE_ORDER, ["cards"]).withColumn(
        "card_count", size("cards")
    )
    candidates = (
        join_lookup(with_lookup_urls(locations, site), latest_cards, ["url"])
        .select("*", posexplode("cards").alias("index", "card"))
        .select(
            *LOCATION_COLUMNS,
            "clean_name",
            (col("index") + 1).alias("card_position"),
            "card_count",
            "card.*",
        )
        .withColumns(
            {
                "score": best_name_score(token_sort_ratio),
                "earliness": -col("card_position"),
            }
        )
    )
    card_columns = [
        "card_position",
        "card_count",
        "card_name",
        "score",
        "diamond_rating",
    ]
    return latest(
        candidates, LOCATION_COLUMNS, ["score", "earliness"], card_columns
    ).filter(col("score") > match_above)
