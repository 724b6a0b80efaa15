"""Aggregation helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TYPE = "decimal(28,2)"


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def money_total(value: Column | str) -> Column:
    """Return `total` cast to the decimal type that all reports use for money."""
    return total(value).cast(MONEY_TYPE)


def alias_columns(
    columns: Mapping[str, Column], names: Iterable[str] | None = None
) -> list[Column]:
    """Return the named columns of a mapping (all by default), each aliased to its key."""
    return [columns[name].alias(name) for name in (columns if names is None else names)]
