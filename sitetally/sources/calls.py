"""Execute single-call requests on the executors using a caller-supplied function.

Responses are materialized before they are returned, so reading them never repeats a remote call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitetally.scratch import materialize
from sitetally.sources.page_readers import SendFn, try_send, parse_valid_response
from sitetally.sources.paging import Request
from sitetally.sources.retries import Retries

# Returns the browser-rendered HTML of a URL, after its scripts have run.
RenderFn = Callable[[str], str | None]
# Adds `fetched_at` and `html` to a DataFrame with a `url` column. `html` is null if the fetch failed.
ListingReader = Callable[[DataFrame], DataFrame]


def _map_requests(
    requests: DataFrame,
    call: Callable[[Request], dict[str, Any]],
    result_ddl: str,
    connections: int,
) -> DataFrame:
    """Apply `call` to each request, adding `fetched_at` and the result columns declared in `result_ddl`."""
    schema = StructType(
        [*requests.schema, *StructType.fromDDL(f"fetched_at timestamp, {result_ddl}")]
    )
    arrow_schema = to_arrow_schema(schema)

    def call_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [{**request, **call(request), "fetched_at": datetime.now(UTC)}],
                    arrow_schema,
                )

    return materialize(
        requests.repartition(connections, *requests.columns).mapInArrow(
            call_partition, schema
        ),
        "calls",
    )


def make_browser_reader(
    render: RenderFn, connections: int, retries: Retries
) -> ListingReader:
    """Build a reader that renders URLs on the executors. A URL that exhausts its retries does not affect others."""

    def call(request: Request) -> dict[str, Any]:
        _, html = retries.run(partial(render, request["url"]))
        return {"html": html}

    return lambda urls: _map_requests(urls, call, "html string", connections)


def send_requests(
    requests: DataFrame, send: SendFn, connections: int, retries: Retries
) -> DataFrame:
    """Add `fetched_at`, `http_status` and `body` from each request's first valid response, or else its last attempt."""

    def call(request: Request) -> dict[str, Any]:
        response = {}

        def attempt() -> dict[str, Any] | None:
            response["http_status"], response["body"] = try_send(send, request, 0)
            return parse_valid_response(response["http_status"], response["body"])

        retries.run(attempt)
        return response

    return _map_requests(requests, call, "http_status int, body string", connections)
