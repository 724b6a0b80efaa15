"""Validate API responses and classify failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from sitetally.functions.dates import utc_date
from sitetally.functions.json import is_json_object
from sitetally.operators.joins import join_lookup, union_by_name
from sitetally.operators.rows import latest, deduplicate_by_id
from sitetally.scratch import materialize

FETCH_ORDER = ("fetched_at", "response_id")
NO_ANSWER, HTTP_ERROR, EMPTY_BODY, BAD_JSON = FAULTS = (
    "no_answer",
    "http_error",
    "empty_body",
    "bad_json",
)

# Key columns that identify the request a response belongs to.
REPORT_REQUEST_KEYS = ("pull_id", "start_row")
LIST_REQUEST_KEYS = (
    "resource",
    "client_id",
    "account_id",
    "property_id",
    "category",
    "platform",
)


def is_usable() -> Column:
    """Check whether a response has HTTP status 200 and its body is a single well-formed JSON object."""
    return col("http_status").eqNullSafe(200) & is_json_object(col("body"))


def failure_reason() -> Column:
    """Return the failure reason for a response, or null if it is usable."""
    status, body = col("http_status"), col("body")
    return (
        when(status.isNull(), NO_ANSWER)
        .when(status != 200, HTTP_ERROR)
        .when(body.isNull() | (body == ""), EMPTY_BODY)
        .when(~is_json_object(body), BAD_JSON)
    )


def get_usable_pages(report_responses: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated usable responses with the given columns, `pull_id`, `start_row`, `response_id` and `body`.

    Duplicates are detected by ID first, so only their bodies go through the deduplication aggregate.
    """
    id_counts = report_responses.groupBy("response_id").count()
    duplicate_ids = materialize(
        id_counts.filter(col("count") > 1), "repeated-responses"
    )
    pages = report_responses.filter(is_usable()).select(
        *columns, *REPORT_REQUEST_KEYS, "response_id", "body"
    )
    unique_pages, duplicate_pages = (
        pages.join(duplicate_ids, "response_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_pages.unionByName(
        duplicate_pages.dropDuplicates(["response_id"])
    ).select(*pages.columns)


def get_latest_usable_responses(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `response_id` and `body` of the latest usable response for each key."""
    return latest(
        responses.filter(is_usable()), keys, FETCH_ORDER, ["response_id", "body"]
    )


def _validate_responses(
    responses: DataFrame,
    source_table: str,
    kind_column: str,
    request_keys: Sequence[str],
) -> DataFrame:
    return responses.withColumn("reason", failure_reason()).select(
        lit(source_table).alias("source_table"),
        "response_id",
        col(kind_column).alias("kind"),
        "client_id",
        "http_status",
        "reason",
        "fetched_at",
        to_json(struct(*request_keys)).alias("request"),
        when(col("reason").isNotNull(), col("body")).alias("body"),
    )


def find_bad_responses(
    report_responses: DataFrame, list_responses: DataFrame
) -> DataFrame:
    """Return distinct failed responses with their reason, request, raw body and whether a retry succeeded (`recovered`).

    Bodies are validated in a single pass and retained only for failed responses.
    """
    validated_df = materialize(
        union_by_name(
            [
                _validate_responses(
                    report_responses, "report_responses", "feed", REPORT_REQUEST_KEYS
                ),
                _validate_responses(
                    list_responses, "list_responses", "resource", LIST_REQUEST_KEYS
                ),
            ]
        ),
        "checked-responses",
    )
    sort_key = struct(*FETCH_ORDER)
    latest_successes = (
        validated_df.filter(col("reason").isNull())
        .groupBy("request")
        .agg(F.max(sort_key).alias("last_good"))
    )
    return (
        join_lookup(
            validated_df.filter(col("reason").isNotNull()).distinct(),
            latest_successes,
            ["request"],
            "left",
        )
        .withColumn("recovered", coalesce(col("last_good") > sort_key, lit(False)))
        .select(*validated_df.columns, "recovered")
    )


def compute_service_reliability(report_responses: DataFrame) -> DataFrame:
    """Compute attempts, distinct pages requested, failures by reason and failure rate per feed and fetch date."""
    reason = col("reason")
    fetch_date = utc_date("fetched_at").alias("fetch_date")
    attempts = deduplicate_by_id(
        report_responses,
        "response_id",
        "feed",
        fetch_date,
        *REPORT_REQUEST_KEYS,
        failure_reason().alias("reason"),
    )
    return attempts.groupBy("feed", "fetch_date").agg(
        count("*").alias("tries"),
        count_distinct(*REPORT_REQUEST_KEYS).alias("pages"),
        *(count_if(reason == name).alias(name) for name in FAULTS),
        (count(reason) / count("*")).alias("failure_rate"),
    )
