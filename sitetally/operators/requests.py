"""Build API requests for the reporting services.

A report request has a pull's REQUEST_COLUMNS and REQUEST_DETAIL_COLUMNS, plus a `parameters` column containing the
JSON payload that the service expects, excluding the pagination offset and page size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    from_json,
    lit,
    map_filter,
    nullif,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
)
from pyspark.sql.types import StructType

from sitetally.functions.measures import alias_columns
from sitetally.operators.crawl import ERROR_CATEGORIES, PLATFORM
from sitetally.operators.joins import union_with_label
from sitetally.operators.pulls import RANK, SEARCH, TRAFFIC
from sitetally.operators.rank_specs import DATASETS, RANK_ENTRY_KEYS, TIME_COLUMN
from sitetally.operators.registry import (
    filter_by_datasets,
    explode_pending_days,
    rank_entries,
    get_runnable_traffic_entries,
    search_entries,
    split_profile_keys,
    traffic_entries,
)
from sitetally.operators.responses import LIST_REQUEST_KEYS
from sitetally.operators.rows import conform_to_schema

# Maximum rows per page for each service.
PAGE_SIZES = {SEARCH: 5_000, TRAFFIC: 10_000, RANK: 1_000}

# Pagination keys in a rank spec, which are set per page.
_PAGING_KEYS = ("count", "offset")
_REQUEST_SCHEMA = """
    feed string, client_id bigint, account_id string, sql_table_name string, report_date date, page_size int,
    parameters string, device string, grain string, start_period int, end_period int"""


def _serialize_parameters(parameters: Mapping[str, Column]) -> Column:
    return to_json(struct(*alias_columns(parameters)))


def _build_requests(df: DataFrame, feed: str, parameters: Column) -> DataFrame:
    request_columns = {
        "feed": lit(feed),
        "page_size": lit(PAGE_SIZES[feed]),
        "parameters": parameters,
    }
    return conform_to_schema(
        df.withColumns(request_columns).withColumnRenamed("date", "report_date"),
        StructType.fromDDL(_REQUEST_SCHEMA),
    )


def search_requests(
    registry: DataFrame,
    run_date: date,
    dimensions: Sequence[str] = ("page",),
    devices: Sequence[str] = (),
) -> DataFrame:
    """Build one request per client and pending day, for that day's metrics grouped by `dimensions`.

    If `devices` is given, build a separate request filtered to each `device`.
    """
    pending_days = explode_pending_days(search_entries(registry, "site_url"), run_date)
    parameters = {
        "siteUrl": col("site_url"),
        "startDate": col("date"),
        "endDate": col("date"),
        "dimensions": lit(list(dimensions)),
    }
    if not devices:
        return _build_requests(pending_days, SEARCH, _serialize_parameters(parameters))
    device_filter = struct(
        lit("device").alias("dimension"), col("device").alias("expression")
    )
    parameters["dimensionFilterGroups"] = array(
        struct(array(device_filter).alias("filters"))
    )
    per_device_df = pending_days.withColumn(
        "device", explode(lit(list(dict.fromkeys(devices))))
    )
    return _build_requests(per_device_df, SEARCH, _serialize_parameters(parameters))


def build_traffic_requests(
    registry: DataFrame, catalog: DataFrame, list_responses: DataFrame, run_date: date
) -> DataFrame:
    """Build one catalog report request per ready entry and pending day. Null filters and segments are omitted."""
    ready_entries = traffic_entries(registry, catalog, list_responses).filter(
        col("status") == "ready"
    )
    parameters = {
        "ids": concat(lit("ga:"), "view_id"),
        "start_date": col("date"),
        "end_date": col("date"),
        "metrics": array_join("metrics", ","),
        "dimensions": array_join("dimensions", ","),
        "filters": col("filters"),
        "segment": col("segments"),
    }
    return _build_requests(
        explode_pending_days(ready_entries, run_date),
        TRAFFIC,
        _serialize_parameters(parameters),
    )


def rank_requests(registry: DataFrame, run_date: date) -> DataFrame:
    """Build one request per due entry with a known dataset: its full spec plus two filters for the pending range."""
    due_entries = filter_by_datasets(rank_entries(registry, run_date), DATASETS).filter(
        col("status") == "due"
    )
    specs = registry.select(*RANK_ENTRY_KEYS, "spec_json").dropDuplicates(
        list(RANK_ENTRY_KEYS)
    )
    spec = from_json("spec_json", "map<string, variant>")
    spec_filters = nullif(
        regexp_replace("filter_json", r"(?s)\A\[(.*)\]\z", "$1"), lit("")
    )
    period_filters = format_string(
        f'["{TIME_COLUMN}","gt","%s"],["{TIME_COLUMN}","le","%s"]',
        "start_period",
        "end_period",
    )
    parameters = {
        "dataset": col("dataset"),
        "dimension": col("dimensions"),
        "measures": col("measures"),
        "dimensionOptions": spec["dimensionOptions"],
        "filter": try_parse_json(
            format_string("[%s]", concat_ws(",", spec_filters, period_filters))
        ),
    }
    extra_parameters = map_filter(
        spec, lambda key, _: ~key.isin(*parameters, *_PAGING_KEYS)
    )
    json_fragments = (
        regexp_replace(json_object, r"(?s)\A\{(.*)\}\z", "$1")
        for json_object in (
            _serialize_parameters(parameters),
            to_json(extra_parameters),
        )
    )
    payload = format_string(
        "{%s}",
        concat_ws(",", *(nullif(fragment, lit("")) for fragment in json_fragments)),
    )
    return _build_requests(
        due_entries.join(specs, list(RANK_ENTRY_KEYS)), RANK, payload
    )


def build_list_requests(
    search_registry: DataFrame, traffic_registry: DataFrame, rank_registry: DataFrame
) -> DataFrame:
    """Build the distinct list requests for each client's crawl errors, profiles, segments, accounts and search engines.

    The result has the LIST_REQUEST_KEYS columns, plus `site_url` for crawl errors.
    """
    traffic_df = split_profile_keys(get_runnable_traffic_entries(traffic_registry))
    category = explode(lit(list(ERROR_CATEGORIES))).alias("category")
    platform = lit(PLATFORM).alias("platform")
    requests_by_resource = {
        "crawl_errors": search_registry.select(
            "client_id", "site_url", category, platform
        ),
        "profiles": traffic_df.select(
            "client_id", "account_id", "property_id"
        ).dropna(),
        "segments": traffic_df.select("client_id"),
        "traffic_accounts": traffic_df.select("client_id"),
        "rank_accounts": rank_registry.select("client_id"),
        "search_engines": rank_registry.select("client_id", "account_id"),
    }
    return (
        union_with_label("resource", requests_by_resource)
        .select(*LIST_REQUEST_KEYS, "site_url")
        .distinct()
    )
