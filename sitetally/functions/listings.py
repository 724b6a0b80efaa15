"""Build search URLs for a listing site and extract ratings from its pages."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

from sitetally.functions.text import strip_non_ascii, map_values


@dataclass(frozen=True)
class ListingSite:
    """Search and markup configuration for a listing site."""

    search_url: str = "https://stays.example/results/?rooms=1&adults=2"
    # Tokens that degrade search results; the first occurrence of each is removed from the hotel name.
    noise_tokens: tuple[str, ...] = ("/", "\\", "-", "!", "hotel", "Hotel")
    # CSS classes of a result card, its hotel name and its rating icon.
    card_classes: tuple[str, ...] = ("rs_media_content",)
    name_classes: tuple[str, ...] = ("rs_hotel_name", "rs_a_style")
    icon_classes: str = "rs_icon rs_diamond_{colour} rs_diamond_{colour}--{level}"
    # Awards in order of precedence, and their labels in the report.
    colours: tuple[str, ...] = ("red", "black")
    levels: tuple[int, ...] = (5, 4, 3, 2, 1)
    award: str = "{colour} Diamond Award: {level}"
    no_award: str = "No Diamond Award Found"


DEFAULT_SITE = ListingSite()


def clean_name(hotel_name: Column, site: ListingSite = DEFAULT_SITE) -> Column:
    """Normalize a hotel name for the site's search: escape `&`, remove noise tokens and collapse whitespace."""
    escaped = replace(hotel_name, lit("&"), lit("&amp;"))
    padded = regexp_replace(
        concat(lit(" "), escaped, lit(" ")), r"\p{IsWhite_Space}+", " "
    )
    for token in site.noise_tokens:
        padded = regexp_replace(padded, rf" \Q{token}\E( .*)", "$1")
    return trim(padded)


def build_lookup_url(
    name: Column, city_id: Column, site: ListingSite = DEFAULT_SITE
) -> Column:
    """Build the search URL for a cleaned name. Only spaces are encoded, because stored pages are keyed by this URL."""
    encoded_name = replace(name, lit(" "), lit("%20"))
    return concat(
        lit(f"{site.search_url}&hotel_name="), encoded_name, lit("&city_id="), city_id
    )


def diamond_rating(card_html: Column, site: ListingSite = DEFAULT_SITE) -> Column:
    """Return the highest-precedence award whose icon appears anywhere in the card; null for a null card."""
    award_by_icon = {
        site.icon_classes.format(colour=colour, level=level): site.award.format(
            colour=colour.title(), level=level
        )
        for colour, level in product(site.colours, site.levels)
    }
    # Factor out the common prefix so that one fast regex scan finds all the icons.
    prefix = commonprefix(list(award_by_icon))
    suffix_pattern = "|".join(
        rf"\Q{icon.removeprefix(prefix)}\E" for icon in award_by_icon
    )
    matched_icons = regexp_extract_all(
        strip_non_ascii(card_html), lit(rf"\Q{prefix}\E(?:{suffix_pattern})"), 0
    )
    best_icon = get(array_intersect(lit(list(award_by_icon)), matched_icons), 0)
    return when(
        card_html.isNotNull(),
        coalesce(map_values(best_icon, award_by_icon), lit(site.no_award)),
    )
