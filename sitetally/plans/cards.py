"""Persistent cache of each listing page's first result card, so no page is parsed twice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sitetally.functions.listings import DEFAULT_SITE, ListingSite, diamond_rating
from sitetally.naming import sanitize_folder_name
from sitetally.operators.listings import (
    build_fetch_log,
    first_cards,
    latest_fetches,
    filter_pages_by_fetch_id,
)
from sitetally.sources.tables import AppendOnlyTable

_CARDS = "fetch_id bigint, url string, fetched_at timestamp, card_html string, card_name string"


@dataclass(frozen=True)
class CardStore:
    """Card cache with one row per `fetch_id` ever used. The card columns are null for pages without a card.

    Fetches are immutable, so cached rows never need updating. Sites with different card markup get separate tables.
    """

    spark: SparkSession
    path: str
    site: ListingSite = DEFAULT_SITE

    def cards_for(
        self, sheet: DataFrame, pages: DataFrame, fetches: DataFrame | None = None
    ) -> DataFrame:
        """Return the first card of the latest page for each search in a sheet, parsing only uncached pages.

        Pass `fetches` if the `build_fetch_log` output for `pages` is available and cheaper to read than the pages.
        """
        cache = self._table
        required_fetches = latest_fetches(
            sheet, build_fetch_log(pages) if fetches is None else fetches, self.site
        )
        is_new_cache = not cache.exists()
        uncached_fetches = (
            required_fetches
            if is_new_cache
            else required_fetches.join(cache.read(), "fetch_id", "left_anti")
        )
        cache.append(
            first_cards(filter_pages_by_fetch_id(pages, uncached_fetches), self.site)
        )
        # A new cache holds only the required cards; an existing one also holds cards from superseded pages.
        cards = (
            cache.read()
            if is_new_cache
            else filter_pages_by_fetch_id(cache.read(), required_fetches)
        )
        return cards.withColumn(
            "diamond_rating", diamond_rating(col("card_html"), self.site)
        )

    @property
    def _table(self) -> AppendOnlyTable:
        markup_key = "__".join(
            "_and_".join(classes)
            for classes in (self.site.card_classes, self.site.name_classes)
        )
        return AppendOnlyTable(
            self.spark,
            f"{self.path}/{sanitize_folder_name(markup_key)}",
            StructType.fromDDL(_CARDS),
        )
