"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sitetally.queries import (
    crawl,
    cross_feed,
    listings,
    loads,
    ranks,
    registries,
    responses,
    search,
    traffic,
)

QUERY_MODULES = (
    registries,
    responses,
    loads,
    search,
    traffic,
    ranks,
    cross_feed,
    crawl,
    listings,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
