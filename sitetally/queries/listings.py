"""Reports on hotel ratings from a listing site and on the status of the location sheet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitetally.functions.listings import DEFAULT_SITE, ListingSite
from sitetally.models.listing_match import train_and_score_matches
from sitetally.operators import clusters, listings
from sitetally.operators.listings import LOCATION_COLUMNS
from sitetally.operators.rating_history import build_rating_history
from sitetally.plans.exports import export_ratings
from sitetally.queries.defaults import RUN_DATE, resolve_output_folder
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import save_snapshot


def _read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["hotel_locations"]


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["listing_pages"]


def _read_latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.get_latest_pages(
        _read_locations(spark, data_dir), _read_listing_pages(spark, data_dir)
    )


def rating_report_contains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the diamond rating of each hotel whose name is a substring of its first result card."""
    return export_ratings(
        _read_locations(spark, data_dir),
        _read_listing_pages(spark, data_dir),
        resolve_output_folder(spark, output),
        "contains",
    )


def rating_report_fuzzy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the diamond rating of each hotel whose name fuzzy-matches the name on its first result card."""
    return export_ratings(
        _read_locations(spark, data_dir),
        _read_listing_pages(spark, data_dir),
        resolve_output_folder(spark, output),
        "fuzzy",
    )


def location_lookup_urls(
    spark: SparkSession, data_dir: str, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Return the cleaned hotel name and search URL for each row of the location sheet."""
    return listings.with_lookup_urls(
        _read_locations(spark, data_dir).select(*LOCATION_COLUMNS), site
    )


def listing_fetch_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each distinct search URL and whether it needs fetching: never fetched, all fetches failed, or stale."""
    return listings.get_search_status(
        _read_locations(spark, data_dir),
        listings.build_fetch_log(_read_listing_pages(spark, data_dir)),
        run_date,
    )


def listing_card_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text of every stored page's first result card, with the hotel's address, rating and amenities."""
    return listings.extract_first_card_texts(_read_listing_pages(spark, data_dir))


def listing_card_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first result card of every stored page, with its hotel name and rating."""
    return listings.first_cards(_read_listing_pages(spark, data_dir)).drop("fetched_at")


def name_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four similarity scores for every pair of names compared during fuzzy matching."""
    pairs = listings.get_compared_name_pairs(
        _read_locations(spark, data_dir), _read_latest_pages(spark, data_dir)
    )
    return listings.score_pairs(pairs, "name", "card_name")


def listing_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's match status, showing where substring matching and fuzzy matching disagree."""
    locations = listings.get_distinct_locations(_read_locations(spark, data_dir))
    matches = listings.match_locations(locations, _read_latest_pages(spark, data_dir))
    return matches.select(
        *LOCATION_COLUMNS,
        "fetch_id",
        "status",
        "best_score",
        "contains_match",
        "fuzzy_match",
    )


def listing_best_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's best match among all cards on its page, which recovers hotels that are not listed first."""
    return listings.find_best_cards(
        listings.get_distinct_locations(_read_locations(spark, data_dir)),
        _read_latest_pages(spark, data_dir),
    )


def rating_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each listing's rating history as validity intervals (SCD Type 2)."""
    history = build_rating_history(_read_listing_pages(spark, data_dir))
    return save_snapshot(
        history, f"{resolve_output_folder(spark, output)}/rating_history"
    )


def duplicate_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate locations with different spellings, so that each hotel is looked up and counted once."""
    return clusters.find_duplicate_locations(_read_locations(spark, data_dir))


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar listing names across all stored pages, as a fallback for hotels whose own search finds nothing."""
    return clusters.find_similar_listing_names(
        _read_locations(spark, data_dir), _read_listing_pages(spark, data_dir)
    )


def listing_match_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model on hand-labeled rows, and score the probability that each first card matches its location."""
    return train_and_score_matches(
        _read_locations(spark, data_dir),
        _read_listing_pages(spark, data_dir),
        resolve_output_folder(spark, output),
    )
