"""Jobs that compute a full snapshot and write it to a new folder. Existing results are never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from sitetally.functions.listings import DEFAULT_SITE, ListingSite
from sitetally.operators.crawl import get_current_errors
from sitetally.operators.listings import evaluate_matches, validate_sheet, with_cards
from sitetally.operators.rows import repartition_by_keys
from sitetally.parallel import run_concurrently
from sitetally.plans.cards import CardStore
from sitetally.scratch import materialize
from sitetally.sources.sheets import LOCATION_COLUMNS, read_location_sheet, write_sheet
from sitetally.sources.tables import save_snapshot

# Map the columns of the two exported reports to the CSV headers that downstream consumers expect.
CRAWL_ERROR_HEADERS = {
    "error_category": "Error Category",
    "first_detected": "First Detected",
    "last_crawled": "Last Crawled",
    "page_type": "PageType",
    "page_url": "pageUrl",
}
RATING_HEADERS = {
    "location_id": "LocationID",
    "customer_name": "CustomerName",
    "city": "City",
    "state": "State",
    "country": "Country",
    "primary_category": "Primary Category",
    "diamond_rating": "Diamond Rating",
}
MATCH_RULES = ("contains", "fuzzy")


def export_crawl_errors(list_responses: DataFrame, output: str) -> DataFrame:
    """Write each client's current crawl errors to `crawl_errors/client_id=<id>/` as CSV, and return all errors."""
    errors = materialize(get_current_errors(list_responses), "crawl-errors")
    # A client's report comes from one response per category, so it always fits in a single task.
    write_sheet(
        repartition_by_keys(errors, "client_id"),
        f"{output}/crawl_errors",
        CRAWL_ERROR_HEADERS,
        folder_per=["client_id"],
    )
    return errors


def match_sheet_ratings(
    sheet: DataFrame, cards: DataFrame, rule: str, site: ListingSite
) -> DataFrame:
    """Materialize each sheet row with its `url`, its card's `diamond_rating` and a `status` such as `matched`."""
    if rule not in MATCH_RULES:
        raise ValueError(
            f"unknown match rule {rule!r}; choose from {', '.join(MATCH_RULES)}"
        )
    was_compared = col("card_html" if rule == "contains" else "card_name").isNotNull()
    status = (
        when(col(f"{rule}_match"), "matched")
        .when(was_compared, "no_match")
        .otherwise(col("status"))
    )
    match_results = evaluate_matches(
        with_cards(sheet.select(*LOCATION_COLUMNS), cards, site)
    )
    return materialize(
        match_results.select(
            *LOCATION_COLUMNS, "url", "diamond_rating", status.alias("status")
        ),
        "matches",
    )


def write_ratings(match_results: DataFrame, output: str) -> DataFrame:
    """Write the matched rows from `match_sheet_ratings` to `ratings/` as CSV, and return that report.

    Unmatched rows are written to the `ratings_left_out/` table, with the reason in `status`.
    """
    is_matched = col("status") == "matched"
    report = (
        match_results.filter(is_matched)
        .withColumnRenamed("hotel_name", "customer_name")
        .select(*RATING_HEADERS)
    )
    run_concurrently(
        match_results.sparkSession,
        [
            lambda: write_sheet(report, f"{output}/ratings", RATING_HEADERS),
            lambda: save_snapshot(
                match_results.filter(~is_matched).drop("diamond_rating"),
                f"{output}/ratings_left_out",
            ),
        ],
    )
    return report


def export_ratings(
    sheet: DataFrame,
    pages: DataFrame,
    output: str,
    rule: str = "fuzzy",
    site: ListingSite = DEFAULT_SITE,
    card_folder: str | None = None,
) -> DataFrame:
    """Match a sheet against stored pages, write the results with `write_ratings`, and return the report.

    Cards are cached in `listing_cards/` by default. Exports that share a `card_folder` parse each page only once.
    """
    store = CardStore(
        sheet.sparkSession, card_folder or f"{output}/listing_cards", site
    )
    return write_ratings(
        match_sheet_ratings(sheet, store.cards_for(sheet, pages), rule, site), output
    )


def import_location_sheet(
    spark: SparkSession, sheet_path: str, output: str
) -> DataFrame:
    """Read a sheet's CSV files into the tables `locations/` and `quarantine/locations/`; return both with `status`."""
    validated_df = materialize(
        validate_sheet(read_location_sheet(spark, sheet_path)), "sheet"
    )
    is_valid = col("status") == "ok"
    valid_df, quarantined_df = run_concurrently(
        spark,
        [
            lambda: save_snapshot(
                validated_df.filter(is_valid).drop("status"), f"{output}/locations"
            ),
            lambda: save_snapshot(
                validated_df.filter(~is_valid), f"{output}/quarantine/locations"
            ),
        ],
    )
    return valid_df.withColumn("status", lit("ok")).unionByName(quarantined_df)
