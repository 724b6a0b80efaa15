"""Tests for request generation and response archiving, using plain functions as stub services."""

import json
import re
from functools import partial
from pathlib import Path

import pytest

from sitetally.cli import main
from sitetally.operators.requests import rank_requests, search_requests
from sitetally.operators.responses import (
    find_bad_responses,
    compute_service_reliability,
)
from sitetally.operators.search import compute_daily_performance
from sitetally.plans.dimension_load import SearchReport, load_search_report
from sitetally.plans.fetching import fetch_pending, sync_and_read_pulls
from sitetally.plans.ledger import get_used_pull_ids
from sitetally.plans.nightly import fetch_and_load
from sitetally.plans.rank_load import load_ranks
from sitetally.queries.responses import load_coverage_gaps
from sitetally.sources.archives import ArchiveTable
from sitetally.sources.commits import read_table
from sitetally.sources.page_readers import ServiceReader
from sitetally.sources.retries import Retries
from tests.building import (
    RUN_DATE,
    day,
    write_input_file,
    deliver_inputs,
    make_input_df,
    make_rank_entry,
    make_rank_pull,
    make_response,
    search,
    make_search_client,
    make_search_page,
    make_search_pull,
    corrupt_row_group,
    write_inputs,
)
from tests.comparing import assert_rows, get_executed_plan, count_scanned_rows

NO_BACKOFF_POLICY = Retries(wait_seconds=0)
FEB_1 = day("2021-02-01")
FEB_2 = day("2021-02-02")


@pytest.fixture
def inputs(spark, tmp_path):
    """Return a factory for input tables stored as directories, so that rows can be appended."""
    return partial(deliver_inputs, spark, tmp_path)


def fetch_search(inputs, output, send, **options):
    return fetch_pending(
        inputs,
        output,
        RUN_DATE,
        ServiceReader(send, 2),
        ["search"],
        NO_BACKOFF_POLICY,
        **options,
    )


def test_fetch_keeps_unpartitioned_files_readable_and_skips_archived_days(
    inputs, output
):
    archived_responses = [
        *make_search_pull(1, "2021-02-01", "/a"),
        *make_search_pull(2, "2021-02-02", "/unfinished")[:1],
    ]
    tables = inputs(
        search_registry=[make_search_client(1, "2021-01-31")],
        report_responses=archived_responses,
    )

    def read_pulls():
        return tables["report_responses"].select("pull_id", "report_date").distinct()

    fetch_search(tables, output, lambda *_: (200, "{}"))
    assert_rows(read_pulls(), [(1, FEB_1), (2, FEB_2), (3, FEB_2)])
    fetch_search(tables, output, lambda *_: (200, "{}"), refetch=True)
    assert_rows(read_pulls().filter("pull_id > 3"), [(4, FEB_1), (5, FEB_2)])


def test_expired_pull_ids_are_not_reused(spark, inputs, tmp_path, output):
    expired_responses = [
        *make_search_pull(1, "2021-02-01", "/a", client_id=9),
        make_rank_pull(2, "boots"),
    ]
    sync_and_read_pulls(
        write_inputs(spark, tmp_path / "before", report_responses=expired_responses),
        output,
        ["search", "rank"],
    )
    tables = inputs(search_registry=[make_search_client(1, "2021-02-01")])
    fetch_search(tables, output, lambda *_: (200, "{}"))
    pulls_df = sync_and_read_pulls(tables, output, ["search"]).select(
        "pull_id", "client_id", "report_date", "rows_received"
    )
    assert_rows(pulls_df, [(1, 9, FEB_1, 1), (3, 1, FEB_2, 0)])


@pytest.mark.parametrize(("kept", "scanned"), [([1, 2, 2], 0), ([1], 4), ([], 4)])
def test_max_pull_id_scans_ledgers_only_after_archive_data_loss(
    spark, inputs, tmp_path, output, kept, scanned
):
    def make_responses(pull_ids):
        return [
            page
            for pull_id in pull_ids
            for page in make_search_pull(pull_id, "2021-02-01", "/a")
        ]

    sync_and_read_pulls(
        write_inputs(
            spark, tmp_path / "before", report_responses=make_responses([1, 2])
        ),
        output,
        ["search"],
    )
    max_id_df = (
        get_used_pull_ids(inputs(report_responses=make_responses(kept)), output)
        .groupBy()
        .max("pull_id")
    )
    assert count_scanned_rows(max_id_df, "ledger/search") == scanned
    assert_rows(max_id_df, [(2,)])


def test_only_lost_responses_are_refetched_after_forget_lost(
    spark, inputs, tmp_path, output, capsys
):
    retained_responses = make_search_pull(1, "2021-02-01", "/a")
    lost_responses = make_search_pull(2, "2021-02-02", "/b")
    sync_and_read_pulls(
        write_inputs(
            spark,
            tmp_path / "before",
            report_responses=[*retained_responses, *lost_responses],
        ),
        output,
        ["search"],
    )
    tables = inputs(
        search_registry=[make_search_client(1, "2021-01-31")],
        report_responses=retained_responses,
    )
    main(
        [
            "forget-lost",
            "--inputs",
            tables.folder,
            "--output",
            output,
            "--feeds",
            "search",
            "rank",
        ]
    )
    assert capsys.readouterr().out.splitlines() == [
        "search: forgot 2 responses",
        "rank: forgot 0 responses",
    ]
    new_pulls_df = fetch_search(tables, output, lambda *_: (200, "{}")).pulls
    assert_rows(new_pulls_df.select("pull_id", "report_date"), [(3, FEB_2)])


def test_fetch_assigns_pull_ids_without_reading_old_files(inputs, tmp_path, output):
    tables = inputs(search_registry=[make_search_client(1, "2021-02-01")])
    untracked_feed_file = write_input_file(
        tmp_path, "report_responses", [make_response(70, 0, {}, feed="other")]
    )
    assert_rows(
        fetch_search(tables, output, lambda *_: (503, "busy")).pulls.select("pull_id"),
        [(71,)],
    )
    corrupt_row_group(untracked_feed_file)
    assert_rows(
        fetch_search(tables, output, lambda *_: (200, "{}")).pulls.select("pull_id"),
        [(72,)],
    )


def test_reads_unpartitioned_files_alongside_date_partitions(spark, inputs):
    tables = inputs(report_responses=[make_response(1, 0, {})])
    partition_path = f"{tables.path_of('report_responses')}/fetch_date=2021-02-03"
    make_input_df(spark, "report_responses", [make_response(2, 0, {})]).write.parquet(
        partition_path
    )
    assert_rows(tables["report_responses"].select("pull_id"), [(1,), (2,)])


def test_single_file_archive_is_rejected_before_any_request(spark, tmp_path, output):
    tables = write_inputs(
        spark, tmp_path, search_registry=[make_search_client(1, "2021-02-01")]
    )
    call_marker = tmp_path / "called"
    with pytest.raises(ValueError, match="single file"):
        fetch_search(tables, output, lambda *_: call_marker.touch())
    assert not call_marker.exists()


def test_reader_exception_is_recorded_and_fails_only_affected_pull(
    spark, inputs, output
):
    def send(request, _):
        if request["client_id"] == 1 and request["report_date"].day == 2:
            raise ValueError("no such site")
        return 200, "{}"

    tables = inputs(
        search_registry=[
            make_search_client(1, "2021-01-31"),
            make_search_client(2, "2021-02-01"),
        ]
    )
    log_df = fetch_search(tables, output, send).log
    assert_rows(
        log_df.select("pull_id", "tries", "status"),
        [(1, 1, "ok"), (2, 15, "failed"), (3, 1, "ok")],
    )
    failed_df = (
        tables["report_responses"].filter("pull_id = 2").dropDuplicates(["response_id"])
    )
    assert_rows(
        failed_df.select("http_status", "body"),
        [(None, "ValueError: no such site")] * 15,
    )
    assert_rows(
        load_coverage_gaps(spark, tables.folder).select("client_id", "failed_pulls"),
        [(1, 1)],
    )


def test_failed_attempts_appear_in_failure_rate_and_quarantine(inputs, output):
    responses = iter(
        [
            *[(503, "busy")] * 3,
            (200, json.dumps(make_search_page("/a"))),
            *[(503, "busy")] * 3,
            (200, "{}"),
        ]
    )
    tables = inputs(search_registry=[make_search_client(1, "2021-02-01")])
    fetch_search(tables, output, lambda *_: next(responses))
    archive_df = tables["report_responses"]
    assert_rows(
        compute_service_reliability(archive_df).select(
            "tries", "pages", "failure_rate"
        ),
        [(8, 2, 0.75)],
    )
    quarantined_df = find_bad_responses(archive_df, tables["list_responses"])
    assert_rows(
        quarantined_df.select("http_status", "body", "recovered"),
        [(503, "busy", True)] * 6,
    )


def test_rank_request_preserves_spec_keys_for_known_dataset(spark):
    extra_options = {
        "dimensionOptions": {"time": "weekly", "zone": "UTC"},
        "sort": [["rank", "asc"]],
        "count": 9,
        "offset": 0,
    }
    registry = [
        make_rank_entry("2021-01-18", spec=extra_options),
        make_rank_entry("2021-01-18", spec={"dataset": "pages"}, account_id="b"),
    ]
    (request,) = rank_requests(
        make_input_df(spark, "rank_registry", registry * 2), RUN_DATE
    ).collect()
    assert json.loads(request.parameters) == {
        "dataset": "keyword",
        "dimension": ["keyword", "time"],
        "measures": ["rank"],
        "dimensionOptions": {"time": "weekly", "zone": "UTC"},
        "filter": [["time", "gt", "202103"], ["time", "le", "202104"]],
        "sort": [["rank", "asc"]],
    }


def test_search_request_includes_dimensions_and_device_filter(spark):
    registry_df = make_input_df(
        spark, "search_registry", [make_search_client(1, "2021-02-01")]
    )
    (request,) = search_requests(
        registry_df, RUN_DATE, ["query", "country"], ["mobile"]
    ).collect()
    assert json.loads(request.parameters) == {
        "siteUrl": "https://www.acme.example/",
        "startDate": "2021-02-02",
        "endDate": "2021-02-02",
        "dimensions": ["query", "country"],
        "dimensionFilterGroups": [
            {"filters": [{"dimension": "device", "expression": "mobile"}]}
        ],
    }


def test_custom_dimension_report_preserves_keys_and_stops_at_day_with_failed_device(
    inputs, output
):
    def send(request, start_row):
        if (request["client_id"], request["report_date"].day, request["device"]) == (
            2,
            1,
            "tablet",
        ):
            return 500, ""
        rows = (
            [{"keys": ['where is "Acme" é', ""], "clicks": 2}]
            if request["device"] == "mobile"
            else []
        )
        return 200, json.dumps({"rows": rows[start_row:]})

    tables = inputs(
        search_registry=[
            make_search_client(1, "2021-02-01", name="Acme"),
            make_search_client(2, "2021-01-31"),
        ]
    )
    report = SearchReport(("query", "country"), ("mobile", "tablet"))
    for _ in range(2):
        run = load_search_report(
            tables, output, RUN_DATE, report, ServiceReader(send, 2), Retries(2, 0)
        )
        result_df = run.read().select(
            "client_id",
            "date",
            "device",
            "query",
            "country",
            "clicks",
            "branding",
            "is_question",
        )
        assert_rows(
            result_df, [(1, FEB_2, "mobile", 'where is "Acme" é', "", 2, "Branded", 1)]
        )
    assert_rows(
        run.store.current_registry(tables).select("last_pull_date"),
        [("2021-02-02",), ("2021-01-31",)],
    )
    assert not Path(output, "marks", "search").exists()


def test_nightly_job_fetches_and_loads_missing_data(inputs, output):
    def send(request, start_row):
        if request["feed"] == "rank":
            return 200, json.dumps(
                {"total": 1, "values": [{"time": 202104, "keyword": "boots"}]}
            )
        body = {} if start_row else {"rows": [{"keys": ["/new"]}]}
        return 200 if request["client_id"] == 1 else 500, json.dumps(body)

    last_week_response = make_response(
        2,
        0,
        {"total": 0},
        feed="rank",
        account_id="a",
        sql_table_name="ranks",
        fetched_at="2021-01-27",
    )
    tables = inputs(
        search_registry=[
            make_search_client(1, "2021-01-31"),
            make_search_client(2, "2021-02-01"),
        ],
        rank_registry=[make_rank_entry("2021-01-18")],
        report_responses=[
            *make_search_pull(1, "2021-02-01", "/archived"),
            last_week_response,
        ],
    )
    assert_rows(
        fetch_and_load(
            tables, output, RUN_DATE, ServiceReader(send, 2), NO_BACKOFF_POLICY
        ),
        [
            ("search", 1, None, "search_pages", 2, 1, 0, 2, 2, FEB_2),
            ("search", 2, None, "search_pages", 1, 0, 1, 15, 0, FEB_1),
            ("rank", 1, "a", "ranks", 1, 0, 0, 1, 1, day("2021-01-25")),
        ],
    )


def test_nightly_report_scans_new_pulls_once_and_counts_all_attempts(inputs, output):
    def send(request, start_row):
        # Simulate the second client's pull failing after its first page.
        if start_row == 0:
            return 200, json.dumps({"rows": [{"keys": ["/new"]}]})
        return 200 if request["client_id"] == 1 else 500, "{}"

    archived_responses = make_search_pull(1, "2021-02-01", "/archived")
    tables = inputs(
        search_registry=[
            make_search_client(1, "2021-01-31"),
            make_search_client(2, "2021-02-01"),
            make_search_client(3, None),
        ],
        report_responses=[*archived_responses, *archived_responses],
    )
    report_df = fetch_and_load(
        tables, output, RUN_DATE, ServiceReader(send, 2), NO_BACKOFF_POLICY
    )
    columns = ["client_id", "account_id", "requests", "skipped", "incomplete", "tries"]
    assert_rows(
        report_df.select(columns), [(1, None, 2, 1, 0, 2), (2, None, 1, 0, 1, 16)]
    )
    assert count_scanned_rows(report_df, "numbered-requests") == 2
    assert count_scanned_rows(report_df, "page-log") == 0


def test_rank_periods_are_fetched_once_per_run_date_when_run_on_same_day(
    spark, inputs, output
):
    def send(request, _):
        values = [
            {"time": week + 1}
            for week in range(request["start_period"], request["end_period"])
        ]
        return 200, json.dumps({"total": len(values), "values": values})

    tables = inputs(rank_registry=[make_rank_entry("2021-01-18")])
    for run_date in (RUN_DATE, day("2021-02-10")):
        runs = [
            fetch_pending(
                tables,
                output,
                run_date,
                ServiceReader(send, 1),
                ["rank"],
                NO_BACKOFF_POLICY,
            )
            for _ in range(2)
        ]
        assert [run.pulls.count() for run in runs] == [1, 0]
        load_ranks(tables, output, run_date)
    assert_rows(
        read_table(spark, f"{output}/rank/ranks").select("time"),
        [(day("2021-01-25"),), (FEB_1,)],
    )


def test_day_is_loaded_when_devices_succeed_in_separate_runs(inputs, output):
    def load_with_failing_device(failing_device):
        def send(request, start_row):
            rows = [{"keys": [f"asked while {failing_device} was down"]}]
            return 500 if request["device"] == failing_device else 200, json.dumps(
                {"rows": rows[start_row:]}
            )

        run = load_search_report(
            tables, output, RUN_DATE, report, ServiceReader(send, 1), Retries(1, 0)
        )
        return run.read().select("device", "query")

    tables = inputs(search_registry=[make_search_client(1, "2021-02-01")])
    report = SearchReport(("query",), ("mobile", "tablet"))
    assert_rows(load_with_failing_device("tablet"), [])
    expected = [
        ("mobile", "asked while tablet was down"),
        ("tablet", "asked while mobile was down"),
    ]
    assert_rows(load_with_failing_device("mobile"), expected)
    archive_df = tables.spark.read.parquet(
        f"{output}/{report.name}/report_responses.parquet"
    )
    assert_rows(
        archive_df.select("pull_id", "device").distinct(),
        [(1, "mobile"), (2, "tablet"), (3, "tablet")],
    )


def test_interrupted_fetch_resumes_without_refetching_completed_batches(
    inputs, output, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls"
    original_append = ArchiveTable.append
    archived_batches = []

    def send(request, _):
        with call_log.open("a") as file:
            file.write(f"{request['client_id']}\n")
        return 200, "{}"

    def interrupt_on_third_batch(*args):
        if len(archived_batches) == 2:
            raise KeyboardInterrupt
        archived_batches.append(original_append(*args))

    tables = inputs(
        search_registry=[
            make_search_client(client_id, "2021-02-01") for client_id in range(1, 8)
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ArchiveTable, "append", interrupt_on_third_batch)
        fetch_search(tables, output, send, wave_size=2)
    assert_rows(
        fetch_search(tables, output, send, wave_size=2).log.select("pull_id"),
        zip([5, 6, 7]),
    )
    assert sorted(call_log.read_text().split()) == list("123455667")
    assert_rows(
        tables["report_responses"].select("pull_id", "client_id"),
        [(n, n) for n in range(1, 8)],
    )


def test_reader_join_prunes_search_log_to_batch_clients_and_dates(
    inputs, output, tmp_path
):
    tables = inputs(
        search_registry=[
            make_search_client(client_id, "2021-01-31") for client_id in range(4)
        ]
    )
    scanned_counts = []
    plans = []
    log_rows = [
        search(ts, client_id=client_id)
        for client_id in range(4)
        for ts in ("2021-01-05", "2021-02-01", "2021-02-02")
    ]
    write_input_file(tmp_path, "search_log", log_rows, row_group_size=1)

    class LogReader(ServiceReader):
        def assign(self, requests, retries):
            request_keys_df = requests.selectExpr("client_id", "report_date AS date")
            metrics_df = compute_daily_performance(tables["search_log"]).join(
                request_keys_df, ["client_id", "date"]
            )
            scanned_counts.append(count_scanned_rows(metrics_df, "search_log"))
            plans.append(get_executed_plan(metrics_df))
            return super().assign(requests, retries)

    reader = LogReader(lambda *_: (200, "{}"), 1)
    load_search_report(
        tables,
        output,
        RUN_DATE,
        SearchReport(("page",)),
        reader,
        NO_BACKOFF_POLICY,
        wave_size=4,
    )
    assert scanned_counts == [len(log_rows) / 2] * 2
    assert all(re.search(r"Filter .*ts#.* >= 2021-02-01", plan) for plan in plans)
