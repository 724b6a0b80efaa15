"""Validate registry entries and determine their pending date ranges for incremental loads.

An entry's watermark (`last_pull_date`) is the last day or period loaded. Only days and periods that ended before
the run date are pending.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    when,
)

from sitetally.functions.dates import (
    MONTHLY,
    WEEKLY,
    dates_between,
    parse_typed_date,
    period_key,
    period_start_date,
)
from sitetally.functions.text import strip
from sitetally.functions.urls import site_domain
from sitetally.operators.catalogs import profiles
from sitetally.operators.joins import join_lookup
from sitetally.operators.rank_specs import DATASETS, RANK_ENTRY_KEYS, parse_specs
from sitetally.operators.traffic_specs import parse_report_definitions

SEARCH_TABLE = "search_pages"
DAILY_ENTRY_KEYS = ("client_id", "sql_table_name")
KEY_FILE_SUFFIX = ".p12"


def mark() -> Column:
    """Return a registry row's watermark as a date, or null if it is missing or invalid."""
    return parse_typed_date(col("last_pull_date"))


def update_watermarks(
    registry: DataFrame,
    watermarks: DataFrame,
    keys: Sequence[str],
    may_go_back: Column | bool = False,
) -> DataFrame:
    """Set `last_pull_date` to each entry's `new_mark`. Watermarks only advance unless `may_go_back` is true."""
    should_update = mark().isNull() | (mark() < col("new_mark")) | may_go_back
    return (
        registry.join(watermarks, list(keys), "left")
        .withColumn(
            "last_pull_date",
            coalesce(
                when(should_update, col("new_mark").cast("string")), "last_pull_date"
            ),
        )
        .select(*registry.columns)
    )


def search_entries(registry: DataFrame, *columns: str) -> DataFrame:
    """Select DAILY_ENTRY_KEYS, the watermark (`mark`) and the given columns for each search client."""
    return registry.select(
        "client_id",
        lit(SEARCH_TABLE).alias("sql_table_name"),
        mark().alias("mark"),
        *columns,
    )


def get_own_domains(search_registry: DataFrame) -> DataFrame:
    """Return each client's own `domain`, in the format used by rank checks."""
    return search_registry.select(
        "client_id", site_domain(col("site_url")).alias("domain")
    )


def get_runnable_traffic_entries(registry: DataFrame) -> DataFrame:
    """Return distinct traffic entries that have both a profile and a target table, with their watermark (`mark`)."""
    return (
        registry.dropna(subset=["account_profile", "sql_table_name"])
        .distinct()
        .withColumn("mark", mark())
    )


def normalize_traffic_entries(entries: DataFrame) -> DataFrame:
    """Add `site_url` (the URL with one trailing slash removed) and `key_file` (the lowercase key name with suffix)."""
    key_name = col("key_name")
    key_file = concat(
        key_name,
        when(key_name.endswith(KEY_FILE_SUFFIX), "").otherwise(KEY_FILE_SUFFIX),
    )
    return entries.withColumns(
        {"site_url": regexp_replace("url", r"/\z", ""), "key_file": lower(key_file)}
    )


def split_profile_keys(entries: DataFrame) -> DataFrame:
    """Add `account_id`, `property_id` and `view_id` from an `account_profile` such as `WP-123-4=567`."""
    key_parts = split(strip(col("account_profile")), "=")
    property_id = get(key_parts, 0)
    return entries.withColumns(
        {
            "account_id": get(split(property_id, "-"), 1),
            "property_id": property_id,
            "view_id": get(key_parts, 1),
        }
    )


def resolve_profiles(entries: DataFrame, list_responses: DataFrame) -> DataFrame:
    """Split each entry's profile key and look up `has_profile` and `profile_name` in the service's profile list."""
    profiles_df = profiles(list_responses).withColumn("has_profile", lit(True))
    joined_df = join_lookup(
        split_profile_keys(entries),
        profiles_df,
        ["account_id", "property_id", "view_id"],
        "left",
    )
    return joined_df.fillna({"has_profile": False})


def attach_definitions(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each entry to its table's catalog definition. `has_definition` is false if it is missing or conflicting."""
    joined_df = join_lookup(
        entries, parse_report_definitions(catalog), ["sql_table_name"], "left"
    )
    return joined_df.withColumn(
        "has_definition", col("conflicting").eqNullSafe(False)
    ).drop("conflicting")


def traffic_entries(
    registry: DataFrame, catalog: DataFrame, list_responses: DataFrame
) -> DataFrame:
    """Enrich runnable traffic entries with profile, definition and `status` (ready, unknown_table or no_profile)."""
    entries = normalize_traffic_entries(get_runnable_traffic_entries(registry))
    status = when(~col("has_definition"), "unknown_table").when(
        ~col("has_profile"), "no_profile"
    )
    return attach_definitions(
        resolve_profiles(entries, list_responses), catalog
    ).withColumn("status", status.otherwise("ready"))


def is_pending(day: Column, run_date: date) -> Column:
    """Check whether a day is after the joined entry's watermark (`mark`) and before the run date."""
    return (day > col("mark")) & (day < run_date)


def explode_pending_days(entries: DataFrame, run_date: date) -> DataFrame:
    """Return one row per entry and pending `date`."""
    return entries.withColumn(
        "date", explode(dates_between(col("mark"), lit(run_date)))
    )


def grain() -> Column:
    """Return a rank entry's time grain. Any frequency other than `weekly` is treated as monthly."""
    return when(col("extraction_frequency") == WEEKLY, WEEKLY).otherwise(MONTHLY)


def parse_rank_registry(registry: DataFrame) -> DataFrame:
    """Return distinct rank entries with their parsed spec, watermark (`mark`) and `grain`."""
    return parse_specs(
        registry.select(
            *RANK_ENTRY_KEYS, mark().alias("mark"), grain().alias("grain"), "spec_json"
        ).distinct()
    )


def rank_entries(registry: DataFrame, run_date: date) -> DataFrame:
    """Return the `parse_rank_registry` output with each entry's pending range and `status`.

    The range runs from `start_period` (exclusive) to `end_period` (inclusive). `first_day` and `last_day` are the
    start dates of the first and last pending periods, and are null unless the entry is due. A mid-period watermark
    counts that whole period as loaded.
    """
    entry_grain = col("grain")
    watermark = col("mark")
    is_due = col("status") == "due"
    previous_period_start = period_start_date(lit(run_date), entry_grain, -1)
    status = (
        when(~col("sql_table_name").rlike(r"\A[A-Za-z0-9_]+\z"), "bad_table")
        .when(~col("has_spec"), "bad_spec")
        .when(~col("spec_grain").eqNullSafe(entry_grain), "grain_mismatch")
        .when(watermark.isNull(), "bad_mark")
        .when(col("start_period") >= col("end_period"), "current")
        .otherwise("due")
    )
    return (
        parse_rank_registry(registry)
        .withColumn("start_period", period_key(watermark, entry_grain))
        .withColumn("end_period", period_key(previous_period_start, entry_grain))
        .withColumn("status", status)
        .withColumn(
            "first_day", when(is_due, period_start_date(watermark, entry_grain, 1))
        )
        .withColumn("last_day", when(is_due, previous_period_start))
    )


def filter_by_datasets(entries: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Filter the `rank_entries` output to the given datasets, also keeping entries with an unknown dataset.

    Otherwise valid entries with an unknown dataset get the status `unknown_dataset`.
    """
    dataset = coalesce("dataset", lit(""))
    status = col("status")
    is_unknown = ~dataset.isin(*DATASETS)
    updated_status = when(
        is_unknown & status.isin("due", "current"), "unknown_dataset"
    ).otherwise(status)
    return entries.filter(dataset.isin(*datasets) | is_unknown).withColumn(
        "status", updated_status
    )
