import json
import random

import pytest
from pyspark import TaskContext

from sitetally.operators import joins
from sitetally.operators.flatten import (
    flatten_rank_pages,
    flatten_search_pages,
    flatten_traffic_pages,
)
from sitetally.operators.pulls import count_pulls, get_pull_requests, walk_pulls
from sitetally.operators.rank_specs import map_fields_to_columns
from sitetally.sources import page_readers
from sitetally.sources.page_readers import RecordedReader, ServiceReader
from sitetally.sources.paging import Page, fetch_pages, fetch_pull
from sitetally.sources.retries import Retries
from tests.building import make_input_df, make_response, make_search_page
from tests.comparing import assert_rows, count_scanned_rows


def make_page_with_rows(row_count):
    return make_search_page(*"x" * row_count)


def run_pull_check(spark, check_fn, rows, **options):
    responses_df = make_input_df(spark, "report_responses", rows)
    return check_fn(get_pull_requests(responses_df), responses_df, **options)


@pytest.mark.parametrize("block_rows", [1, 4, 1_000_000])
def test_walk_pulls_matches_sequential_pagination_for_any_block_size(spark, block_rows):
    rng = random.Random(2)
    page_sizes_by_pull = {
        pull_id: {
            start: rng.choice([0, 1, 1, 2, 2, 3, 3, 7])
            for start in range(-1, 30)
            if rng.random() < 0.9
        }
        for pull_id in range(150)
    }
    expected_pulls, expected_pages = [], []
    for pull_id, sizes in page_sizes_by_pull.items():
        offsets = [0]
        while sizes.get(offsets[-1]):
            offsets.append(offsets[-1] + sizes[offsets[-1]])
        expected_pulls.append(
            (pull_id, offsets[-1] in sizes, len(offsets) - 1, offsets[-1])
        )
        expected_pages += [
            (pull_id, start, sizes[start]) for start in offsets if offsets[-1] in sizes
        ]

    rows = [
        make_response(pull_id, start, make_page_with_rows(size))
        for pull_id, sizes in page_sizes_by_pull.items()
        for start, size in sizes.items()
    ]
    result = run_pull_check(spark, walk_pulls, rows, block_rows=block_rows)
    assert_rows(
        result.pulls.select("pull_id", "complete", "page_count", "end_row"),
        expected_pulls,
    )
    assert_rows(
        result.pages.select("pull_id", "start_row", "row_count"), expected_pages
    )


def test_walk_pulls_has_no_page_limit(spark):
    rows = [
        *(make_response(1, start, make_page_with_rows(1)) for start in range(20_000)),
        make_response(1, 20_000, {"rows": None}),
    ]
    assert_rows(
        run_pull_check(spark, walk_pulls, rows).pulls.select("complete", "page_count"),
        [(True, 20_000)],
    )


def test_uses_latest_valid_response_per_page(spark):
    rows = [
        make_response(1, 0, make_page_with_rows(5), fetched_at="2021-02-01"),
        make_response(1, 0, make_page_with_rows(9), fetched_at="2021-02-02"),
        make_response(1, 0, make_page_with_rows(2), fetched_at="2021-02-02"),
        make_response(1, 0, '{"rows": [{}', fetched_at="2021-02-03"),
        make_response(
            1, 0, make_page_with_rows(3), fetched_at="2021-02-03", http_status=500
        ),
        make_response(1, 2, {"rows": []}),
        make_response(2, 0, None, http_status=None),
    ]
    assert_rows(
        run_pull_check(spark, walk_pulls, rows * 2).pulls.select(
            "pull_id", "complete", "end_row"
        ),
        [(1, True, 2), (2, False, 0)],
    )


def test_count_pulls_requires_every_page_below_total(spark):
    def make_rank_response(pull_id, start_row, total, row_count):
        return make_response(
            pull_id,
            start_row,
            {"total": total, "values": [{}] * row_count},
            feed="rank",
            page_size=2,
        )

    rows = [
        *(make_rank_response(1, 0, 0, 1), make_rank_response(1, 2, 0, 1)),
        *(make_rank_response(2, 0, 2, 1), make_rank_response(2, 2, 2, 2)),
        *(
            make_rank_response(3, 0, "3", 2),
            make_rank_response(3, 1, 3, 2),
            make_rank_response(3, 2, 99, 1),
            make_rank_response(3, -2, 3, 2),
        ),
        *(make_rank_response(4, 0, 5, 2), make_rank_response(4, 4, 5, 1)),
        make_rank_response(5, 0, None, 2),
        make_rank_response(6, 2, 4, 2),
        make_rank_response(7, 0, 10**15, 2),
    ]
    result = run_pull_check(spark, count_pulls, rows)
    assert_rows(
        result.pulls.select(
            "pull_id",
            "total",
            "expected_pages",
            "found_pages",
            "rows_received",
            "complete",
        ),
        [
            (1, 0, 0, 0, 0, True),
            (2, 2, 1, 1, 1, True),
            (3, 3, 2, 2, 3, True),
            (4, 5, 3, 2, 3, False),
            (5, None, None, 0, 0, False),
            (6, None, None, 0, 0, False),
            (7, 10**15, 10**15 // 2, 1, 2, False),
        ],
    )
    assert_rows(
        result.pages.drop("response_id"), [(1, 0, 0), (2, 0, 1), (3, 0, 2), (3, 2, 1)]
    )


def test_malformed_element_does_not_invalidate_page(spark):
    elements = [
        7,
        None,
        {"keys": "text", "clicks": 2},
        {"keys": ["/a", "x"], "clicks": "n/a", "impressions": 3.0, "extra": {}},
    ]
    pages_df = make_input_df(
        spark, "report_responses", [make_response(1, 0, {"rows": elements})]
    ).select("body")
    assert_rows(
        flatten_search_pages(pages_df).select(
            "row_index", "pagepath", "clicks", "impressions"
        ),
        [
            (0, None, None, None),
            (1, None, None, None),
            (2, None, 2, None),
            (3, "/a", None, 3),
        ],
    )


def test_malformed_traffic_rows_and_rank_elements_flatten_to_nulls(spark):
    body = {
        "rows": [["a", 1], {"b": [2]}, None, "c", [["d"], "2", 3]],
        "values": [[], {"Rank": 1, "rank": "2"}, 3],
    }
    pages_df = make_input_df(spark, "report_responses", [make_response(1, 0, body)])
    traffic_df = flatten_traffic_pages(
        pages_df.selectExpr("body", "1 AS dimension_count", "1 AS metric_count")
    )
    assert_rows(
        traffic_df, [(["a"], [1.0]), (['["d"]'], [2.0]), *[([None], [None])] * 3]
    )
    ranks_df = flatten_rank_pages(
        pages_df.selectExpr(
            "body", "'weekly' AS grain", "array('Rank', 'rank') AS spec_fields"
        ),
        map_fields_to_columns([], ["Rank", "rank"], []),
    )
    assert_rows(
        ranks_df.select("Rank_", "rank"), [(None, None), (1.0, 2), (None, None)]
    )


def test_retries_use_linear_backoff(monkeypatch):
    delays = []
    responses = iter([None, None, None, Page(0, 0, "{}")])
    monkeypatch.setattr("time.sleep", delays.append)
    (page,) = fetch_pull(
        {"pull_id": 1, "feed": "search"},
        lambda _: next(responses),
        Retries(wait_seconds=2),
    )
    assert (page.tries, page.status, delays) == (4, "ok", [2, 4, 6])


def test_service_reader_paginates_and_isolates_pull_failures(spark):
    attempted_pages = set()

    def send(request, start_row):
        if request["pull_id"] == 3 and start_row:
            return 200, "<html>Down for upkeep</html>"
        if (request["pull_id"], start_row) not in attempted_pages:
            attempted_pages.add((request["pull_id"], start_row))
            raise ConnectionError
        return 200, json.dumps(
            {"totalResults": 3, "rows": [[]] * min(2, 3 - start_row)}
        )

    request_rows = [
        make_response(pull_id, 0, None, feed=feed, page_size=2)
        for pull_id, feed in enumerate(["search", "traffic", "traffic"], 1)
    ]
    result = fetch_pages(
        get_pull_requests(make_input_df(spark, "report_responses", request_rows)),
        ServiceReader(send, 2),
        Retries(4, 0),
    )
    assert_rows(
        result.log,
        [
            *[(1, 0, 2, "ok", 2, 2), (1, 2, 2, "ok", 1, 3), (1, 3, 2, "ok", 0, 3)],
            *[(2, 0, 2, "ok", 2, 2), (2, 2, 2, "ok", 1, 3)],
            *[(3, 0, 2, "ok", 2, 2), (3, 2, 4, "failed", 0, 2)],
        ],
    )
    traffic_df = result.responses.filter("feed = 'traffic'")
    assert_rows(
        count_pulls(get_pull_requests(traffic_df), traffic_df).pulls.select(
            "pull_id", "complete"
        ),
        [(2, True), (3, False)],
    )


def test_counted_pull_reads_total_then_fetches_pages_in_parallel(spark):
    def send(request, start_row):
        total = {1: 41, 2: 2, 3: 0, 4: 1e30, 5: 3}[request["pull_id"]]
        if total > 100 and start_row:
            return 400, ""
        rows = [[]] * min(2, total - start_row)
        task_id = TaskContext.get().taskAttemptId()
        return 200, json.dumps({"totalResults": total, "rows": rows, "task": task_id})

    request_rows = [
        make_response(
            pull_id, 0, None, feed="search" if pull_id == 5 else "traffic", page_size=2
        )
        for pull_id in range(1, 6)
    ]
    requests_df = get_pull_requests(
        make_input_df(spark, "report_responses", request_rows)
    )
    sequential, parallel = (
        fetch_pages(requests_df, ServiceReader(send, 8, num_tasks), Retries(1, 0))
        for num_tasks in (1, 8)
    )
    assert_rows(
        parallel.log.filter("pull_id != 4"),
        sequential.log.filter("pull_id != 4").collect(),
    )
    assert_rows(
        parallel.log.filter("pull_id = 4").groupBy("status").count(),
        [("ok", 1), ("failed", 8)],
    )
    pages = parallel.responses.filter("pull_id = 1").collect()
    assert sorted(page.start_row for page in pages) == list(range(0, 41, 2))
    assert len({json.loads(page.body)["task"] for page in pages}) >= 4


def test_replay_stops_after_fifteen_attempts_and_returns_each_successful_page_once(
    spark,
):
    def make_flaky_responses(pull_id, num_failures):
        return [
            *(
                make_response(pull_id, 0, "{}", http_status=429)
                for _ in range(num_failures)
            ),
            make_response(pull_id, 0, "{ }"),
        ]

    recorded_df = make_input_df(
        spark,
        "report_responses",
        (
            make_flaky_responses(1, 14)
            + make_flaky_responses(2, 15)
            + [make_response(3, 5, {})]
        )
        * 2,
    )
    result = fetch_pages(
        get_pull_requests(recorded_df),
        RecordedReader(recorded_df),
        Retries(wait_seconds=0),
    )
    assert_rows(
        result.log.select("pull_id", "tries", "status"),
        [(1, 15, "ok"), (2, 15, "failed"), (3, 15, "failed")],
    )
    assert_rows(result.responses.select("pull_id", "body"), [(1, "{ }")])


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_replay_measures_only_requested_pulls_and_returns_all_attempts(
    spark, monkeypatch, broadcast_ids
):
    measured_counts = []
    original_measure = page_readers.measure_responses
    monkeypatch.setattr(
        page_readers,
        "measure_responses",
        lambda df: measured_counts.append(df.count()) or original_measure(df),
    )
    monkeypatch.setattr(joins, "BROADCAST_IDS", broadcast_ids)
    page = make_response(1, 0, make_page_with_rows(2))
    requested_rows = [make_response(1, 2, "busy", http_status=503), page, page]
    recorded_df = make_input_df(
        spark,
        "report_responses",
        requested_rows + [make_response(pull_id, 0, {}) for pull_id in range(2, 50)],
    )
    result = fetch_pages(
        get_pull_requests(recorded_df).filter("pull_id = 1"),
        RecordedReader(recorded_df),
        Retries(3, 0),
    )
    assert measured_counts == [len(requested_rows)]
    assert_rows(
        result.tries.select("start_row", "http_status", "body"),
        [(0, 200, page["body"]), (2, 503, "busy"), (2, None, None), (2, None, None)],
    )


def test_attempts_are_read_in_single_scan_of_fetched_pages(spark):
    def send(request, _):
        return next(responses_by_pull[request["pull_id"]], (None, None))

    responses_by_pull = {
        1: iter([(200, "{}")]),
        2: iter([(503, "busy"), (503, "busy"), (200, "{}")]),
        3: iter([(200, "")]),
    }
    requests_df = get_pull_requests(
        make_input_df(
            spark,
            "report_responses",
            [make_response(pull_id, 0, None) for pull_id in responses_by_pull],
        )
    )
    result = fetch_pages(requests_df, ServiceReader(send, 1), Retries(3, 0))
    assert count_scanned_rows(result.tries, "sitetally-fetched") == len(
        responses_by_pull
    )
    assert_rows(result.tries, result.responses.union(result.failures).collect())
    assert_rows(result.tries.groupBy("pull_id").count(), [(1, 1), (2, 3), (3, 3)])
