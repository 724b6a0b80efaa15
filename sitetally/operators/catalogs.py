"""Parse each client's API list responses into segments, profiles, accounts and search engines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from sitetally.functions.json import (
    quote_numbers,
    parse_json_array,
    parse_json_map,
    parse_json_object,
    unquote_numbers,
)
from sitetally.operators.responses import get_latest_usable_responses

# The JSON array field that holds the items of each account-like resource.
ACCOUNT_ARRAY_FIELDS = {
    "traffic_accounts": "items",
    "rank_accounts": "accounts",
    "search_engines": "search_engines",
}


def segments(list_responses: DataFrame) -> DataFrame:
    """Return the items in each client's latest segment listing. Built-in segments have null `created` and `updated`."""
    item = col("item")
    fields = [
        "id",
        "segmentId",
        "kind",
        "type",
        "definition",
        "name",
        "created",
        "updated",
    ]
    return (
        get_latest_usable_responses(
            list_responses.filter(col("resource") == "segments"), ["client_id"]
        )
        .select(
            "client_id",
            parse_json_object(
                col("body"), scalars=["username"], arrays=["items"]
            ).alias("listing"),
        )
        .select(
            "client_id",
            "listing.username",
            posexplode("listing.items").alias("item_index", "item"),
        )
        .withColumn("item", parse_json_object(item, fields))
        .select(
            "client_id",
            "item_index",
            "username",
            "item.id",
            item["segmentId"].alias("segment_id"),
            "item.kind",
            "item.type",
            "item.definition",
            "item.name",
            *(
                when(item["created"] != "", item[name]).alias(name)
                for name in ("created", "updated")
            ),
        )
    )


def profiles(list_responses: DataFrame) -> DataFrame:
    """Return the `profile_name` for each `account_id`, `property_id` and `view_id` in the latest profile listings."""
    return (
        get_latest_usable_responses(
            list_responses.filter(col("resource") == "profiles"),
            ["account_id", "property_id"],
        )
        .select(
            "account_id",
            "property_id",
            posexplode(parse_json_array(col("body"), "items")).alias("index", "item"),
        )
        .withColumn("item", parse_json_object(col("item"), ["id", "name"]))
        .groupBy("account_id", "property_id", col("item.id").alias("view_id"))
        .agg(min_by("item.name", "index").alias("profile_name"))
    )


def extract_account_attributes(list_responses: DataFrame) -> DataFrame:
    """Return one row per attribute of each account or search engine in the latest listings.

    Nested values remain JSON strings, and numbers keep their original formatting and precision.
    """
    resource = col("resource")
    items = coalesce(
        *(
            when(resource == name, parse_json_array(col("body"), key))
            for name, key in ACCOUNT_ARRAY_FIELDS.items()
        )
    )
    return (
        get_latest_usable_responses(
            list_responses.filter(resource.isin(*ACCOUNT_ARRAY_FIELDS)),
            ["resource", "client_id", "account_id"],
        )
        .withColumn("body", quote_numbers(col("body")))
        .withColumn("items", items)
        .withColumn("item_count", size("items"))
        .select("*", posexplode_outer("items").alias("item_index", "item"))
        .select("*", explode(parse_json_map(col("item"))).alias("attribute", "value"))
        .withColumn("value", unquote_numbers(col("value")))
        .select(
            "response_id",
            "item_index",
            "attribute",
            "resource",
            "client_id",
            "item_count",
            "value",
        )
    )
