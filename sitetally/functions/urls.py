"""Extract URL components. These functions accept relative and malformed URLs, which `parse_url` rejects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substring_index, when

_ORIGIN_PATTERN = r"\A(?:https?://[^/?#]*)?"


def strip_query_and_fragment(page: Column) -> Column:
    """Return the part of the URL before the first `?` or `#`."""
    return regexp_extract(page, r"\A[^?#]*", 0)


def page_path(page: Column) -> Column:
    """Return the URL path, without scheme, host, query or fragment; `/` if the path is empty."""
    path = regexp_extract(page, rf"{_ORIGIN_PATTERN}([^?#]*)", 1)
    return when(path == "", "/").otherwise(path)


def rooted_path(page: Column) -> Column:
    """Return the path like `page_path`, resolving relative URLs against the site root."""
    return concat(lit("/"), regexp_extract(page, rf"{_ORIGIN_PATTERN}/?([^?#]*)", 1))


def page_type(relative_url: Column) -> Column:
    """Return the site section of a relative URL: the text before the first `/`."""
    return substring_index(relative_url, "/", 1)


def site_domain(site_url: Column) -> Column:
    """Return the host of a site URL, without a leading `www.`."""
    return regexp_extract(
        site_url, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:www\.)?([^/?#:]*)", 1
    )
