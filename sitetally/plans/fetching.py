"""Ingestion step that runs before the other jobs: fetch missing data and append it to their input tables.

Requests are sent in batches of `wave_size`, and each batch is archived as soon as it completes. An interrupted run or
a lost task therefore repeats the remote calls of at most one batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date
from pyspark.sql.types import StructType

from sitetally.operators.joins import union_by_name
from sitetally.operators.numbering import add_row_index
from sitetally.operators.pruning import (
    date_on_or_after,
    prune_by_client_start,
    add_min_max_filter,
)
from sitetally.operators.pulls import (
    FEEDS,
    RANK,
    REQUEST_COLUMNS,
    SEARCH,
    TRAFFIC,
    requested_periods,
    covers_periods,
    request_key,
)
from sitetally.operators.requests import (
    build_list_requests,
    rank_requests,
    search_requests,
    build_traffic_requests,
)
from sitetally.operators.responses import LIST_REQUEST_KEYS
from sitetally.parallel import run_concurrently
from sitetally.plans.ledger import current_ledger, get_used_pull_ids
from sitetally.plans.store import JobStore
from sitetally.scratch import materialize, create_scratch_folder, scratch_scope
from sitetally.sources.archives import ArchiveTable
from sitetally.sources.calls import ListingReader, send_requests
from sitetally.sources.inputs import FETCH_DATE, Inputs
from sitetally.sources.page_readers import SendFn
from sitetally.sources.paging import PAGE_LOG_SCHEMA, PageReader, fetch_pages
from sitetally.sources.retries import DEFAULT_CONNECTIONS, DEFAULT_RETRY_POLICY, Retries
from sitetally.sources.tables import AppendOnlyTable

logger = logging.getLogger(__name__)

# Requests per batch: a few minutes of work at the default number of connections.
FETCH_BATCH_SIZE = 20_000


class FetchRun(NamedTuple):
    """Result of fetching the pending requests."""

    # All pending requests, including those already fulfilled by the archive.
    requests: DataFrame
    # The requests that were sent, each with its new `pull_id`.
    pulls: DataFrame
    # Log of every requested page, with PAGE_LOG_SCHEMA.
    log: DataFrame


def build_pending_requests(
    inputs: Inputs, output: str, run_date: date, feeds: Iterable[str] = FEEDS
) -> DataFrame:
    """Build the requests for all data not yet loaded into `output`."""

    def build_feed_requests(feed: str) -> DataFrame:
        registry = JobStore(inputs.spark, output, feed).current_registry(inputs)
        if feed == TRAFFIC:
            return build_traffic_requests(
                registry, inputs["traffic_catalog"], inputs["list_responses"], run_date
            )
        return {SEARCH: search_requests, RANK: rank_requests}[feed](registry, run_date)

    return union_by_name(map(build_feed_requests, feeds))


def open_response_archive(inputs: Inputs) -> ArchiveTable:
    return ArchiveTable.open(inputs, "report_responses", if_new=(FETCH_DATE,))


def _read_archive_in_id_range(
    df: DataFrame, archive: ArchiveTable, id_column: str
) -> DataFrame:
    """Read archived rows within the ID range of `df`. IDs increase over time, so the scan can skip older files."""
    return archive.read().filter(
        col(id_column).between(*df.agg(F.min(id_column), F.max(id_column)).first())
    )


def archive_responses(responses: DataFrame, archive: ArchiveTable) -> None:
    """Append responses to the archive idempotently, skipping any that are already archived."""
    if not archive.read().isEmpty():
        existing_responses = _read_archive_in_id_range(responses, archive, "pull_id")
        responses = responses.join(
            existing_responses, ["response_id", "pull_id"], "left_anti"
        )
    archive.append(responses)


def sync_and_read_pulls(
    inputs: Inputs, output: str, feeds: Iterable[str] = FEEDS
) -> DataFrame:
    """Sync each feed's ledger with the archive and return the pulls from all of them."""
    ledgers = run_concurrently(
        inputs.spark,
        (partial(current_ledger, inputs, output, feed) for feed in set(feeds)),
    )
    return union_by_name(ledger.pulls() for ledger in ledgers)


def filter_unfulfilled_requests(requests: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the requests that have no matching complete pull in the ledger.

    A matching pull has the same request key and device and, for a rank request, must cover all requested periods.
    The fetch time is ignored.
    """
    is_rank = col("feed") == RANK
    join_key = struct(request_key(), "device")
    recent_pulls = prune_by_client_start(
        pulls, requests, unix_date("report_date"), date_on_or_after("report_date")
    )
    complete_pulls = recent_pulls.unionByName(pulls.filter(is_rank)).filter("complete")
    fulfilled_requests = complete_pulls.select(
        join_key.alias("answered"), requested_periods().alias("asked")
    ).distinct()
    is_fulfilled = (join_key == col("answered")) & (
        ~is_rank | covers_periods(col("end_period"))
    )
    return requests.join(fulfilled_requests, is_fulfilled, "left_anti")


def fetch_and_archive_in_batches(
    requests: DataFrame,
    order_by: Sequence[str],
    id_column: str,
    fetch_batch: Callable[[DataFrame], DataFrame],
    archive: ArchiveTable,
    wave_size: int,
    known_ids: DataFrame | None = None,
) -> DataFrame:
    """Assign request IDs in `order_by` order, archive each `fetch_batch` result, and return the numbered requests.

    IDs start just above the archive's highest ID, which makes readers prefer the new rows.
    `known_ids` is an optional index of all archived IDs that avoids a scan of the archive.
    """
    if wave_size < 1:
        raise ValueError("a wave needs at least one request")
    first_id = (
        (archive.read() if known_ids is None else known_ids)
        .agg(F.max(id_column))
        .first()[0]
        or 0
    ) + 1
    numbered_requests = add_row_index(
        requests.withColumn("first_id", lit(first_id)), ["first_id"], order_by
    )
    new_id = (col("first_id") + col("row_index")).alias(id_column)
    numbered_requests = materialize(
        numbered_requests.select(new_id, *requests.columns), "numbered-requests"
    )
    batch_start_ids = range(first_id, first_id + numbered_requests.count(), wave_size)
    for batch_number, start_id in enumerate(batch_start_ids, 1):
        with scratch_scope():
            archive.append(
                fetch_batch(
                    numbered_requests.filter(
                        col(id_column).between(start_id, start_id + wave_size - 1)
                    )
                ),
                [id_column],
            )
        logger.info(
            "archived wave %d of %d in %s",
            batch_number,
            len(batch_start_ids),
            archive.table,
        )
    return numbered_requests


def fetch_requests(
    requests: DataFrame,
    archive: ArchiveTable,
    used_ids: DataFrame,
    reader: PageReader,
    retries: Retries = DEFAULT_RETRY_POLICY,
    wave_size: int = FETCH_BATCH_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Run a new pull for each request and archive every attempt, including failures. Return the pulls and page log.

    Pull IDs start above the highest `pull_id` in `used_ids` and are assigned in feed and client order. Each batch has
    a min/max filter on client and date, so a table-backed reader avoids a full table scan for every batch.
    """
    spark = requests.sparkSession
    page_log = AppendOnlyTable(
        spark,
        create_scratch_folder(spark, "page-log"),
        StructType.fromDDL(PAGE_LOG_SCHEMA),
    )

    def fetch_batch(batch: DataFrame) -> DataFrame:
        result = fetch_pages(
            add_min_max_filter(batch, "client_id", "report_date"), reader, retries
        )
        page_log.append(result.log)
        return result.tries

    order_by = [*REQUEST_COLUMNS, "parameters"]
    return (
        fetch_and_archive_in_batches(
            requests, order_by, "pull_id", fetch_batch, archive, wave_size, used_ids
        ),
        page_log.read(),
    )


def fetch_pending(
    inputs: Inputs,
    output: str,
    run_date: date,
    reader: PageReader,
    feeds: Sequence[str] = FEEDS,
    retries: Retries = DEFAULT_RETRY_POLICY,
    refetch: bool = False,
    wave_size: int = FETCH_BATCH_SIZE,
) -> FetchRun:
    """Fetch the pending requests into the `report_responses` input folder.

    Requests that already have a complete pull are skipped unless `refetch` is set.
    """
    archive = open_response_archive(inputs)
    requests = materialize(
        build_pending_requests(inputs, output, run_date, feeds), "requests"
    )
    requests_to_fetch = (
        requests
        if refetch
        else materialize(
            filter_unfulfilled_requests(
                requests, sync_and_read_pulls(inputs, output, feeds)
            ),
            "wanted",
        )
    )
    used_ids = get_used_pull_ids(inputs, output)
    return FetchRun(
        requests,
        *fetch_requests(
            requests_to_fetch, archive, used_ids, reader, retries, wave_size
        ),
    )


def fetch_lists(
    inputs: Inputs,
    send: SendFn,
    connections: int = DEFAULT_CONNECTIONS,
    retries: Retries = DEFAULT_RETRY_POLICY,
    wave_size: int = FETCH_BATCH_SIZE,
) -> DataFrame:
    """Fetch every client's lists into the `list_responses` input folder, including failures; return the new rows."""

    def fetch_batch(batch: DataFrame) -> DataFrame:
        return send_requests(batch, send, connections, retries).drop("site_url")

    archive = ArchiveTable.open(inputs, "list_responses")
    requests = build_list_requests(
        inputs["search_registry"], inputs["traffic_registry"], inputs["rank_registry"]
    )
    sent_requests = fetch_and_archive_in_batches(
        requests, LIST_REQUEST_KEYS, "response_id", fetch_batch, archive, wave_size
    )
    return _read_archive_in_id_range(sent_requests, archive, "response_id")


def fetch_listing_pages(
    inputs: Inputs,
    urls: DataFrame,
    reader: ListingReader,
    wave_size: int = FETCH_BATCH_SIZE,
    known_ids: DataFrame | None = None,
) -> DataFrame:
    """Fetch search URLs into the `listing_pages` input folder, including failures; return the new rows."""
    archive = ArchiveTable.open(inputs, "listing_pages")
    sent_requests = fetch_and_archive_in_batches(
        urls.select("url"), ["url"], "fetch_id", reader, archive, wave_size, known_ids
    )
    return _read_archive_in_id_range(sent_requests, archive, "fetch_id")
