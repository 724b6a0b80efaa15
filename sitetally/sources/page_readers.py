"""`PageReader` implementations that call a live service or replay recorded responses."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from sitetally.operators.joins import filter_by_ids
from sitetally.operators.pulls import RANK, SEARCH, measure_responses
from sitetally.operators.responses import FETCH_ORDER, REPORT_REQUEST_KEYS
from sitetally.parallel import register_pickle_by_value
from sitetally.scratch import materialize
from sitetally.sources.paging import FailedAttempt, Page, Request, FetchPageFn
from sitetally.sources.retries import DEFAULT_CONNECTIONS, Retries

register_pickle_by_value(__name__)

# Requests the page at a given row offset and returns the HTTP status and body.
SendFn = Callable[[Request, int], tuple[int, str]]
# Cap the total reported by a service so that offsets cannot overflow.
_MAX_TOTAL = 2**61


def try_send(
    send: SendFn, request: Request, start_row: int
) -> tuple[int | None, str | None]:
    """Send a request once and return its status and body. If `send` raises, return None and the error message."""
    try:
        status, body = send(request, start_row)
        return status and int(status), (
            body.decode() if isinstance(body, bytes) else body
        )
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"


def parse_valid_response(status: int | None, body: str | None) -> dict[str, Any] | None:
    """Return the parsed body if the status is 200 and the body is a JSON object, otherwise None."""
    try:
        # `int` rejects NaN and Infinity, which are not valid JSON.
        payload = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    return payload if status == 200 and isinstance(payload, dict) else None


def _parse_total(total: Any) -> int:
    try:
        return min(max(int(float(total)), 0), _MAX_TOTAL)
    except (ValueError, TypeError, OverflowError):
        return 0


def _get_range_columns(requests: DataFrame) -> list[str]:
    """Return the columns that restrict fanned-out requests to a row range, if present."""
    return [name for name in ("first_row", "end_row") if name in requests.columns]


def _make_service_fetcher(send: SendFn, rows: Iterator[Request]) -> FetchPageFn:
    request = next(rows)
    rows_field, total_field = (
        ("values", "total") if request["feed"] == RANK else ("rows", "totalResults")
    )

    def fetch_page(start_row: int) -> Page | FailedAttempt:
        status, body = try_send(send, request, start_row)
        payload = parse_valid_response(status, body)
        if payload is None:
            return FailedAttempt(status, body)
        records = payload.get(rows_field)
        return Page(
            len(records) if isinstance(records, list) else 0,
            _parse_total(payload.get(total_field)),
            body,
        )

    return fetch_page


@dataclass(frozen=True)
class ServiceReader:
    """Fetches pages from a live service, with at most `connections` concurrent calls.

    With `tasks_per_pull` above 1, the pages of a large rank or traffic pull are fetched in parallel.
    """

    send: SendFn
    connections: int = DEFAULT_CONNECTIONS
    tasks_per_pull: int = 1

    def assign(self, requests: DataFrame, retries: Retries) -> DataFrame:
        return requests.repartition(
            self.connections, "pull_id", *_get_range_columns(requests)
        )

    def opener(self) -> Callable[[Iterator[Request]], FetchPageFn]:
        return partial(_make_service_fetcher, self.send)

    def with_bodies(self, tries: DataFrame) -> DataFrame:
        return tries.withColumnRenamed("content", "body")


def _make_replay_fetcher(tries: Iterator[Request]) -> FetchPageFn:
    next_attempt = next(tries)

    def fetch_page(start_row: int) -> Page | FailedAttempt | None:
        nonlocal next_attempt
        while next_attempt and (
            next_attempt["start_row"] is None or next_attempt["start_row"] < start_row
        ):
            next_attempt = next(tries, None)
        if not next_attempt or next_attempt["start_row"] != start_row:
            return None
        response, next_attempt = next_attempt, next(tries, None)
        if not response["usable"]:
            return FailedAttempt(response["http_status"], str(response["response_id"]))
        return Page(
            response["row_count"], response["total"] or 0, str(response["response_id"])
        )

    return fetch_page


@dataclass(frozen=True)
class RecordedReader:
    """Replays stored responses. The nth attempt at a page gets its nth response, or fails if none are left.

    Response metadata is extracted in parallel up front and the bodies are joined back afterwards, so the sequential
    step processes only a few numbers per attempt, even for very long pulls. Only the requested pulls are parsed,
    and only the bodies of replayed responses are shuffled.
    """

    responses: DataFrame
    tasks_per_pull: int = 1

    def recordings(self, requests: DataFrame) -> DataFrame:
        """Return each request's `pull_id`, `feed`, `page_size`, optional row range and `recorded_pull` to replay."""
        return requests.selectExpr(
            "pull_id",
            "feed",
            "page_size",
            *_get_range_columns(requests),
            "pull_id AS recorded_pull",
        )

    def assign(self, requests: DataFrame, retries: Retries) -> DataFrame:
        metadata_columns = ["http_status", "usable", "row_count", "total"]
        recordings = materialize(self.recordings(requests), "recordings")
        matching_responses = filter_by_ids(
            self.responses, "pull_id", recordings.select("recorded_pull")
        )
        tries = measure_responses(matching_responses).select(
            *REPORT_REQUEST_KEYS, *FETCH_ORDER, *metadata_columns
        )
        attempt_number = row_number().over(
            Window.partitionBy(*REPORT_REQUEST_KEYS).orderBy(*FETCH_ORDER)
        )
        replayable = (
            tries.distinct()
            .withColumn("turn", attempt_number)
            .filter(col("turn") <= retries.max_tries)
        )
        range_columns = _get_range_columns(requests)
        range_filters = {
            "first_row": "start_row >= first_row",
            "end_row": f"(start_row < end_row OR feed = '{SEARCH}')",
        }
        join_condition = expr(
            " AND ".join(
                ["recorded_pull = tried_in", *map(range_filters.get, range_columns)]
            )
        )
        return (
            recordings.join(
                replayable.drop("fetched_at").withColumnRenamed("pull_id", "tried_in"),
                join_condition,
                "left",
            )
            .drop("recorded_pull", "tried_in")
            .repartition("pull_id", *range_columns)
            .sortWithinPartitions("pull_id", *range_columns, "start_row", "turn")
        )

    def opener(self) -> Callable[[Iterator[Request]], FetchPageFn]:
        return _make_replay_fetcher

    def with_bodies(self, tries: DataFrame) -> DataFrame:
        recorded_id = col("content").try_cast("bigint")
        replayed = tries.filter(recorded_id.isNotNull()).withColumn(
            "recorded_id", recorded_id
        )
        recorded = self.responses.selectExpr("response_id AS recorded_id", "body")
        bodies = filter_by_ids(
            recorded, "recorded_id", replayed.select("recorded_id")
        ).dropDuplicates(["recorded_id"])
        joined = replayed.join(bodies, "recorded_id", "left").select(
            *tries.columns, "body"
        )
        # Attempts without a response bypass the join: they can be the majority, and their null key would skew it.
        return joined.unionByName(
            tries.filter(recorded_id.isNull()), allowMissingColumns=True
        )
