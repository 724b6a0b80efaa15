"""Tests for the pull ledger against a plain-Python reference that evaluates each pull from all its responses."""

import json
import random
from collections import defaultdict

import pytest

from sitetally.operators import skew
from sitetally.operators.verdicts import judge_pulls
from sitetally.plans import ledger as ledger_module
from sitetally.plans.ledger import PullLedger, current_ledger
from sitetally.plans.rank_load import load_ranks
from sitetally.sources import arrivals, commits
from sitetally.sources.arrivals import process_new_files
from sitetally.sources.inputs import Inputs
from sitetally.streaming.catalog import build_stream
from tests.building import (
    RUN_DATE,
    day,
    write_input_file,
    make_input_df,
    make_rank_entry,
    make_rank_pull,
    make_response,
    make_search_pull,
    corrupt_row_group,
    write_inputs,
)
from tests.comparing import assert_rows, count_scanned_rows

LEDGER_COLUMNS = (
    "pull_id",
    "client_id",
    "tries",
    "failed_tries",
    "complete",
    "page_ids",
    "rows_received",
    "is_current",
)


def generate_random_responses(rng):
    rows = []
    for pull_id in range(120):
        request_fields = {
            "feed": rng.choice(["search", "search", "traffic", "rank", "other"]),
            "account_id": rng.choice(["a", None]),
            "report_date": rng.choice([day("2021-02-01"), None]),
            "page_size": 2,
        }
        for start_row in rng.choices(
            [-2, 0, 0, 0, 1, 2, 2, 3, 4], k=rng.randint(1, 12)
        ):
            total = rng.choice([0, 2, 3, 5, None])
            elements = [{}] * rng.choice([0, 1, 2])
            body = {
                "total": total,
                "totalResults": total,
                "rows": elements,
                "values": elements,
            }
            response_fields = {
                "fetched_at": f"2021-02-0{rng.randint(1, 2)}",
                "http_status": rng.choice([200, 200, 200, None]),
            }
            rows.append(
                make_response(
                    pull_id,
                    start_row,
                    body,
                    client_id=rng.randint(1, 3),
                    **request_fields,
                    **response_fields,
                )
            )
    return rows


def reference_pull_status(attempts):
    """Return whether the pull is complete and a mapping of each page's response ID to its row count."""
    sorted_attempts = sorted(
        attempts, key=lambda row: (row["fetched_at"], row["response_id"])
    )
    latest_pages = {
        row["start_row"]: row | json.loads(row["body"])
        for row in sorted_attempts
        if row["http_status"] == 200
    }
    if attempts[0]["feed"] == "search":
        offsets = [0]
        while latest_pages.get(offsets[-1], {}).get("rows"):
            offsets.append(offsets[-1] + len(latest_pages[offsets[-1]]["rows"]))
        is_complete = offsets.pop() in latest_pages
    else:
        total = latest_pages.get(0, {}).get("total")
        offsets = range(0, total or 0, 2)
        is_complete = total is not None and all(
            offset in latest_pages for offset in offsets
        )
    return is_complete, {
        latest_pages[offset]["response_id"]: len(latest_pages[offset]["rows"])
        for offset in offsets
        if offset in latest_pages
    }


def expected_ledger_rows(rows):
    attempts_by_pull = defaultdict(list)
    current_pull_ids = {}
    statuses = []
    for row in sorted(rows, key=lambda row: row["response_id"]):
        attempts_by_pull[row["pull_id"]].append(row)
    for pull_id, attempts in sorted(attempts_by_pull.items()):
        (is_complete, pages), first_attempt = (
            reference_pull_status(attempts),
            attempts[0],
        )
        if is_complete:
            scope_key = first_attempt.get(
                "account_id" if first_attempt["feed"] == "rank" else "report_date"
            )
            current_pull_ids[
                first_attempt["feed"], first_attempt["client_id"], scope_key
            ] = pull_id
        if first_attempt["feed"] != "other":
            failed_count = sum(row["http_status"] != 200 for row in attempts)
            statuses.append(
                (
                    pull_id,
                    first_attempt["client_id"],
                    len(attempts),
                    failed_count,
                    is_complete,
                    [*pages],
                    sum(pages.values()),
                )
            )
    return [(*status, status[0] in current_pull_ids.values()) for status in statuses]


def test_pull_status_is_independent_of_batching_order_and_duplicates(
    spark, output, monkeypatch, any_hot_keys
):
    monkeypatch.setattr(ledger_module, "PULLS_PER_BLOCK", 50)
    rng = random.Random(1)
    rows = [
        *generate_random_responses(rng),
        *(
            make_response(7_000, offset, {"rows": [{}] * (offset < 99)})
            for offset in range(100)
        ),
    ]
    rng.shuffle(rows)
    for batch in (rows[:700] * 2, rows[650:]):
        PullLedger(spark, output).add(make_input_df(spark, "report_responses", batch))
    assert_rows(
        PullLedger(spark, output).report().select(*LEDGER_COLUMNS),
        expected_ledger_rows(rows),
    )


def test_pruning_missing_responses_matches_ledger_built_without_them(
    spark, output, monkeypatch
):
    monkeypatch.setattr(ledger_module, "PULLS_PER_BLOCK", 50)
    rng = random.Random(2)
    ledger = PullLedger(spark, output)
    rows = [
        row | {"client_id": row["pull_id"] % 3}
        for row in generate_random_responses(rng)
    ]
    retained_rows = [row for row in rows if row["pull_id"] >= 100 or rng.random() < 0.6]
    ledger.add(make_input_df(spark, "report_responses", rows))
    original_version = commits.Commit.load(spark, f"{output}/tries").versions[
        "pull_block=2"
    ]
    for expected_removed in (len(rows) - len(retained_rows), 0):
        assert (
            ledger.keep_only(
                make_input_df(spark, "report_responses", retained_rows * 2)
            )
            == expected_removed
        )
    assert_rows(
        ledger.report().select(*LEDGER_COLUMNS), expected_ledger_rows(retained_rows)
    )
    assert (
        commits.Commit.load(spark, f"{output}/tries").versions["pull_block=2"]
        == original_version
    )


def test_large_pull_is_evaluated_when_not_detected_as_hot_key(
    spark, output, monkeypatch
):
    monkeypatch.setattr(skew, "hot_keys", lambda *_: [])
    rows = [
        make_response(1, offset, {"rows": [{}] * (offset < 30_000)})
        for offset in range(30_001)
    ]
    PullLedger(spark, output).add(make_input_df(spark, "report_responses", rows))
    assert_rows(
        PullLedger(spark, output).pulls().select("complete", "rows_received"),
        [(True, 30_000)],
    )


def test_later_batch_can_revert_pull_status_and_retried_batch_counts_once(
    spark, output, monkeypatch
):
    def read_statuses():
        return ledger.report().select("pull_id", "tries", "complete", "is_current")

    ledger = PullLedger(spark, output)
    ledger.add(
        make_input_df(
            spark,
            "report_responses",
            [*make_search_pull(1, "2021-02-01"), *make_search_pull(2, "2021-02-01")],
        )
    )
    nonempty_page_df = make_input_df(
        spark, "report_responses", make_search_pull(2, "2021-02-01", "/a")[:1]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(commits, "create_text", lambda *_: 1 / 0)
        ledger.add(nonempty_page_df)
    assert_rows(read_statuses(), [(1, 1, True, False), (2, 1, True, True)])
    ledger.add(nonempty_page_df)
    assert_rows(read_statuses(), [(1, 1, True, True), (2, 2, False, False)])


def test_evaluating_new_pulls_does_not_scan_attempts_of_older_pulls(
    spark, output, monkeypatch
):
    def spy_judge_pulls(attempts_df):
        scanned_row_counts.append(count_scanned_rows(attempts_df, f"{output}/tries"))
        return judge_pulls(attempts_df)

    ledger = PullLedger(spark, output)
    scanned_row_counts = []
    ledger.add(
        make_input_df(
            spark, "report_responses", make_search_pull(1, "2021-02-01", "/a")
        )
    )
    monkeypatch.setattr(ledger_module, "judge_pulls", spy_judge_pulls)
    ledger.add(
        make_input_df(spark, "report_responses", make_search_pull(2, "2021-02-02") * 2)
    )
    assert scanned_row_counts == [0]
    assert_rows(
        ledger.pulls().select("pull_id", "tries", "complete"),
        [(1, 2, True), (2, 1, True)],
    )


def test_load_does_not_reread_files_to_check_pull_completeness(spark, tmp_path, output):
    inputs = Inputs(spark, str(tmp_path))
    write_input_file(
        tmp_path,
        "rank_registry",
        [make_rank_entry("2021-01-18"), make_rank_entry("2021-01-18", account_id="b")],
    )
    older_responses = [
        make_rank_pull(1, "old"),
        make_rank_pull(2, "unfinished", total=10**6, account_id="b"),
    ]
    processed_file = write_input_file(tmp_path, "report_responses", older_responses)
    current_ledger(inputs, output, "rank")
    corrupt_row_group(processed_file)
    write_input_file(tmp_path, "report_responses", [make_rank_pull(3, "new")])
    run = load_ranks(inputs, output, RUN_DATE)
    assert_rows(run.read().select("keyword"), [("new",)])
    assert_rows(
        run.outcome.select("account_id", "status"),
        [("a", "due"), ("b", "no_complete_pull")],
    )


def test_load_fails_before_publishing_when_page_is_missing_from_archive(
    spark, tmp_path, output
):
    current_ledger(
        write_inputs(
            spark, tmp_path / "before", report_responses=[make_rank_pull(1, "gone")]
        ),
        output,
        "rank",
    )
    with pytest.raises(LookupError, match="pull 1"):
        load_ranks(
            write_inputs(
                spark, tmp_path / "now", rank_registry=[make_rank_entry("2021-01-18")]
            ),
            output,
            RUN_DATE,
        )


def test_each_file_is_processed_once_unless_processing_fails(
    spark, tmp_path, output, monkeypatch
):
    def ingest_new_files(process=lambda df: None):
        batch_sizes = []
        process_new_files(
            inputs,
            "report_responses",
            output,
            lambda df: process(df) or batch_sizes.append(df.count()),
        )
        return batch_sizes

    monkeypatch.setattr(arrivals, "FILES_AT_ONCE", 2)
    inputs = Inputs(spark, str(tmp_path / "odd name 100%"))
    assert ingest_new_files() == []
    for pull_id in range(3):
        write_input_file(
            inputs.folder, "report_responses", [make_response(pull_id, 0, {})]
        )
    with pytest.raises(ZeroDivisionError):
        ingest_new_files(lambda df: 1 / 0)
    assert ingest_new_files() == [2, 1]
    assert ingest_new_files() == []


def test_archive_passed_as_dataframe_is_not_double_counted(spark, output):
    first_page, last_page = make_search_pull(1, "2021-02-01", "/a")
    for rows, expected in (
        ([first_page], (1, False)),
        ([first_page, last_page], (2, True)),
    ):
        inputs = Inputs(
            spark,
            "unused",
            {"report_responses": make_input_df(spark, "report_responses", rows)},
        )
        assert_rows(
            current_ledger(inputs, output, "search")
            .pulls()
            .select("tries", "complete"),
            [expected],
        )


def test_stream_updates_ledger_as_responses_arrive(spark, tmp_path, output):
    first_page, last_page = make_search_pull(1, "2021-02-01", "/a")
    for rows, expected in (
        ([last_page], (False, [])),
        ([first_page, last_page], (True, [first_page["response_id"]])),
    ):
        write_input_file(tmp_path, "report_responses", rows)
        job = build_stream("pull_ledger", Inputs(spark, str(tmp_path)), output)
        job.catch_up()
        assert_rows(job.read().select("complete", "page_ids"), [expected])
