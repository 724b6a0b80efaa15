"""Fetch paginated reports. Pulls run in parallel on the executors, and each pull fetches its pages sequentially.

A pull that reports a total row count can be fanned out instead. Its first page is fetched to get the total, and the
remaining offsets are split into row ranges, which are fetched in parallel like independent pulls.

The library contains no service clients or credentials. Pages come from a caller-supplied `PageReader`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitetally.operators.joins import join_lookup
from sitetally.operators.pulls import REQUEST_COLUMNS, REQUEST_DETAIL_COLUMNS, SEARCH
from sitetally.parallel import register_pickle_by_value
from sitetally.scratch import materialize
from sitetally.sources.retries import DEFAULT_RETRY_POLICY, Retries

register_pickle_by_value(__name__)

Request = dict[str, Any]

# One row per requested page: attempt count, status (ok or failed), row count and the pull's cumulative row count.
PAGE_LOG_SCHEMA = "pull_id bigint, start_row bigint, tries int, status string, row_count bigint, rows_so_far bigint"
_FETCHED_PAGE_SCHEMA = f"""
    {PAGE_LOG_SCHEMA}, page_size int, first_row bigint, total bigint, content string,
    failures array<struct<http_status: int, content: string>>"""
_BATCH_ROWS = 10_000
_BATCH_CHARACTERS = 16_000_000


class Page(NamedTuple):
    """A successful attempt. `content` is the response body, or a reference the reader can use to look it up."""

    row_count: int
    total: int
    content: str


class FailedAttempt(NamedTuple):
    """A failed attempt, with the HTTP status and `content` of its response where available."""

    http_status: int | None = None
    content: str | None = None


class FetchedPage(NamedTuple):
    """The final result of fetching one page, including retries."""

    pull_id: int
    start_row: int
    tries: int
    status: str
    row_count: int
    rows_so_far: int
    page_size: int | None
    # The start offset of the page's row range, and the total row count reported by the page.
    first_row: int
    total: int
    content: str | None
    failures: list[FailedAttempt]


# Makes one attempt to fetch the page at a row offset. Returns None if there was no response.
FetchPageFn = Callable[[int], Page | FailedAttempt | None]


class PageReader(Protocol):
    """A source of pages. See `page_readers` for the live and replay implementations."""

    # Maximum tasks per fanned-out pull. Above 1, `assign` also receives row ranges, identified by `first_row`.
    tasks_per_pull: int

    def assign(self, requests: DataFrame, retries: Retries) -> DataFrame:
        """Partition the work into at least one row per request, with each request's rows adjacent in one partition."""

    def opener(self) -> Callable[[Iterator[Request]], FetchPageFn]:
        """Return a factory that runs on the executors and builds a page fetcher from a pull's rows."""

    def with_bodies(self, tries: DataFrame) -> DataFrame:
        """Add each attempt's response `body`, resolved from its `content`."""


def _fetch_with_retries(
    fetch_page: FetchPageFn, start_row: int, retries: Retries
) -> tuple[int, Page | None, list[FailedAttempt]]:
    failures = []

    def attempt() -> Page | None:
        try:
            result = fetch_page(start_row)
        except Exception as exc:
            result = FailedAttempt(None, f"{type(exc).__name__}: {exc}")
        if isinstance(result, Page):
            return result
        failures.append(result or FailedAttempt())
        return None

    return *retries.run(attempt), failures


def fetch_pull(
    request: Request, fetch_page: FetchPageFn, retries: Retries
) -> Iterator[FetchedPage]:
    """Yield the pages of one pull, stopping after the last page or the first page that exhausts its retries.

    If the pull reports a total row count, the request may restrict it to the row range [`first_row`, `end_row`).
    """
    pull_id = request["pull_id"]
    page_size = request.get("page_size")
    has_total = request["feed"] != SEARCH
    first_row = request.get("first_row", 0)
    end_row = request.get("end_row", math.inf)
    start_row, rows_so_far = first_row, 0
    while True:
        tries, page, failures = _fetch_with_retries(fetch_page, start_row, retries)
        status, row_count, total, content = (
            ("ok", *page) if page else ("failed", 0, 0, None)
        )
        rows_so_far += row_count
        yield FetchedPage(
            pull_id,
            start_row,
            tries,
            status,
            row_count,
            rows_so_far,
            page_size,
            first_row,
            total,
            content,
            failures,
        )
        if page is None:
            return
        if start_row == 0:
            end_row = min(end_row, total)
        step = page_size if has_total else row_count
        start_row += step
        if step <= 0 or (has_total and start_row >= end_row):
            return


def _to_batches(
    pages: Iterator[FetchedPage], arrow_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Yield pages in Arrow batches of bounded size, so that a task never buffers an entire pull."""
    batch, char_count = [], 0
    for page in pages:
        batch.append(page)
        char_count += sum(
            len(attempt.content or "") for attempt in (page, *page.failures)
        )
        if len(batch) >= _BATCH_ROWS or char_count >= _BATCH_CHARACTERS:
            yield pa.RecordBatch.from_struct_array(pa.array(batch, arrow_type))
            batch, char_count = [], 0
    if batch:
        yield pa.RecordBatch.from_struct_array(pa.array(batch, arrow_type))


@dataclass(frozen=True)
class FetchResult:
    """The result of fetching a set of requests. Response bodies are resolved lazily through the reader."""

    # One row per requested page, matching PAGE_LOG_SCHEMA.
    log: DataFrame
    _succeeded: DataFrame
    _failed: DataFrame
    _all: DataFrame
    _as_responses: Callable[[DataFrame], DataFrame]

    @cached_property
    def responses(self) -> DataFrame:
        """The successful pages, in the schema of the `report_responses` table that the loads read."""
        return self._as_responses(self._succeeded)

    @cached_property
    def failures(self) -> DataFrame:
        """The failed attempts, in the same schema as `responses`."""
        return self._as_responses(self._failed)

    @cached_property
    def tries(self) -> DataFrame:
        """All successful and failed attempts, resolved with a single body lookup."""
        return self._as_responses(self._all)


def _fetch(requests: DataFrame, reader: PageReader, retries: Retries) -> DataFrame:
    make_fetcher = reader.opener()
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(_FETCHED_PAGE_SCHEMA)))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_pages() -> Iterator[FetchedPage]:
            partition_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for _, rows in groupby(
                partition_rows, lambda row: (row["pull_id"], row.get("first_row"))
            ):
                request = next(rows)
                yield from fetch_pull(
                    request, make_fetcher(chain([request], rows)), retries
                )

        return _to_batches(iter_pages(), arrow_type)

    fetched = reader.assign(requests, retries).mapInArrow(
        fetch_partition, _FETCHED_PAGE_SCHEMA
    )
    return materialize(fetched.withColumn("fetched_at", current_timestamp()), "fetched")


def _stretches(
    requests: DataFrame, first_pages: DataFrame, max_ranges: int
) -> DataFrame:
    """Split the pages after each pull's first into at most `max_ranges` even row ranges, regardless of its total."""
    multi_page = requests.join(first_pages.select("pull_id", "total"), "pull_id").where(
        "page_size > 0 AND total > page_size"
    )
    range_size = expr(
        f"(((total - 1) DIV page_size - 1) DIV {max_ranges} + 1) * page_size"
    )
    range_starts = sequence(
        col("page_size").cast("bigint"), col("total") - 1, range_size
    )
    end_row = least(col("first_row") + range_size, "total").alias("end_row")
    return multi_page.withColumn("first_row", explode(range_starts)).select(
        *requests.columns, "first_row", end_row
    )


def _fetch_fanned_out(
    requests: DataFrame, reader: PageReader, retries: Retries
) -> DataFrame:
    first_pages = _fetch(requests.withColumn("end_row", lit(1)), reader, retries)
    range_requests = _stretches(
        requests.where(col("feed") != SEARCH), first_pages, reader.tasks_per_pull
    )
    pages = first_pages.unionByName(_fetch(range_requests, reader, retries))
    range_sizes = pages.groupBy("pull_id", "first_row").agg(
        F.sum("row_count").alias("size")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("pull_id").orderBy("first_row")
    ) - col("size")
    with_offsets = join_lookup(
        pages,
        range_sizes.withColumn("earlier", preceding_rows),
        ["pull_id", "first_row"],
    )
    return with_offsets.withColumn(
        "rows_so_far", col("earlier") + col("rows_so_far")
    ).select(*pages.columns)


def fetch_pages(
    requests: DataFrame, reader: PageReader, retries: Retries = DEFAULT_RETRY_POLICY
) -> FetchResult:
    """Fetch all pages of every request.

    `requests` has `pull_id`, REQUEST_COLUMNS and any of REQUEST_DETAIL_COLUMNS, which are copied to its responses.
    A page that exhausts its retries stops only its own pull or row range. The result is materialized before this
    returns, so reading it never calls the service again.
    """

    def to_responses(tries: DataFrame) -> DataFrame:
        # A page's response IDs increase with each attempt, which breaks ties between equal timestamps.
        response_id = (
            pmod(xxhash64("pull_id", "start_row"), lit(2**62)) + col("turn")
        ).alias("response_id")
        detail_columns = [
            name for name in REQUEST_DETAIL_COLUMNS if name in requests.columns
        ]
        return reader.with_bodies(
            join_lookup(tries, requests.drop("page_size"), ["pull_id"])
        ).select(
            response_id,
            "pull_id",
            *REQUEST_COLUMNS,
            "start_row",
            "fetched_at",
            "http_status",
            "body",
            *detail_columns,
        )

    def explode_attempts(attempts: Column) -> DataFrame:
        return fetched.select(
            *page_columns, posexplode(attempts).alias("turn", "answer")
        ).select(*page_columns, "turn", "answer.*")

    fetched = (_fetch_fanned_out if reader.tasks_per_pull > 1 else _fetch)(
        requests, reader, retries
    )
    page_columns = ["pull_id", "start_row", "page_size", "fetched_at"]
    succeeded = fetched.where("status = 'ok'").selectExpr(
        *page_columns, "tries - 1 AS turn", "200 AS http_status", "content"
    )
    failed = explode_attempts(col("failures"))
    all_attempts = explode_attempts(
        expr(
            "if(status = 'ok', array_append(failures, (200 AS http_status, content)), failures)"
        )
    )
    return FetchResult(
        fetched.select(StructType.fromDDL(PAGE_LOG_SCHEMA).names),
        succeeded,
        failed,
        all_attempts,
        to_responses,
    )
