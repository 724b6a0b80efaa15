"""End-to-end rating job: build search URLs, fetch missing or stale pages, match hotels and export their ratings.

    <output>/listing_fetches/         the page store's fetch log, and a checkpoint of the files it covers
    <output>/listing_cards/           the first card of every page that was used
    <output>/rating_runs/<date>/<n>/  the report from the nth run for that date

Runs after the first are incremental: they read only new page store files and the pages of hotels new to the sheet.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from sitetally.functions.dates import utc_start_of_day
from sitetally.functions.listings import DEFAULT_SITE, ListingSite
from sitetally.operators.joins import join_lookup, union_by_name
from sitetally.operators.listings import (
    LOCATION_COLUMNS,
    MAX_PAGE_AGE_DAYS,
    build_fetch_log,
    get_search_status,
)
from sitetally.plans.cards import CardStore
from sitetally.plans.exports import match_sheet_ratings, write_ratings
from sitetally.plans.fetching import FETCH_BATCH_SIZE, fetch_listing_pages
from sitetally.scratch import materialize, list_folder
from sitetally.sources.arrivals import process_new_files
from sitetally.sources.calls import ListingReader
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import AppendOnlyTable

_FETCH_LOG_SCHEMA = (
    "url string, fetched_at timestamp, fetch_id bigint, has_page boolean"
)


class RatingRun(NamedTuple):
    """The result of a rating refresh."""

    # One row per distinct location, with its `url`, `outcome`, `previous_rating` and current `diamond_rating`.
    changes: DataFrame
    # The directory that `write_ratings` wrote the report to.
    folder: str


def _load_fetch_log(inputs: Inputs, output: str) -> DataFrame:
    log = AppendOnlyTable(
        inputs.spark,
        f"{output}/listing_fetches/log",
        StructType.fromDDL(_FETCH_LOG_SCHEMA),
    )
    process_new_files(
        inputs,
        "listing_pages",
        f"{output}/listing_fetches/files",
        lambda new_pages: log.append(build_fetch_log(new_pages)),
    )
    return log.read()


def _diff_ratings(
    before: DataFrame, after: DataFrame, attempts: DataFrame
) -> DataFrame:
    rating = when(col("status") == "matched", col("diamond_rating"))
    snapshots = {"previous_rating": before, "diamond_rating": after}
    combined = union_by_name(
        df.select(*LOCATION_COLUMNS, "url", rating.alias(name))
        for name, df in snapshots.items()
    )
    ratings = combined.groupBy(*LOCATION_COLUMNS, "url").agg(
        *(F.max(name).alias(name) for name in snapshots)
    )
    outcome = (
        when(col("url").isNull(), "no_url")
        .when(col("has_page").isNull(), "fresh")
        .when(col("has_page"), "fetched")
        .otherwise("failed")
    )
    return join_lookup(ratings, attempts, ["url"], "left").select(
        *LOCATION_COLUMNS, "url", outcome.alias("outcome"), *snapshots
    )


def refresh_ratings(
    sheet: DataFrame,
    inputs: Inputs,
    output: str,
    run_date: date,
    reader: ListingReader,
    site: ListingSite = DEFAULT_SITE,
    rule: str = "fuzzy",
    max_age_days: int = MAX_PAGE_AGE_DAYS,
    wave_size: int = FETCH_BATCH_SIZE,
) -> RatingRun:
    """Fetch each of the sheet's search URLs that has no fresh page in `listing_pages` once, and re-export the ratings.

    Attempts are appended to the page store one batch at a time, timestamped with the run date, so a rerun requests
    only failed or unattempted URLs. A location's `outcome` is no_url, fresh, fetched or failed. A failed fetch keeps
    the previous rating, and a new page without a match clears it.
    """

    def match_ratings(rows: DataFrame, fetches: DataFrame) -> DataFrame:
        return match_sheet_ratings(
            rows,
            card_store.cards_for(rows, inputs.or_empty("listing_pages"), fetches),
            rule,
            site,
        )

    def fetch_with_run_date(urls: DataFrame) -> DataFrame:
        return reader(urls).withColumn("fetched_at", utc_start_of_day(run_date))

    card_store = CardStore(inputs.spark, f"{output}/listing_cards", site)
    fetch_log = _load_fetch_log(inputs, output)
    before = match_ratings(sheet, fetch_log)
    due_searches = get_search_status(
        sheet, fetch_log, run_date, max_age_days, site
    ).filter(col("status") != "fresh")
    attempts = materialize(
        build_fetch_log(
            fetch_listing_pages(
                inputs, due_searches, fetch_with_run_date, wave_size, fetch_log
            )
        ),
        "listing-tries",
    )

    fetched_urls = attempts.filter("has_page").select("url")
    refreshed, unchanged = (
        join_lookup(before, fetched_urls, ["url"], how)
        for how in ("left_semi", "left_anti")
    )
    after = match_ratings(refreshed, attempts).unionByName(unchanged)
    runs_dir = f"{output}/rating_runs/{run_date}"
    report_dir = f"{runs_dir}/{max((int(name) for name in list_folder(inputs.spark, runs_dir) if name.isdecimal()), default=0) + 1}"
    write_ratings(after, report_dir)
    return RatingRun(_diff_ratings(before, after, attempts), report_dir)
