"""Tests for reports that depend on a session's start time, which may be long before its latest hit."""

import random

import pytest

from sitetally.plans.late_hits import repair_traffic_report
from sitetally.plans.log_reports import report_traffic
from sitetally.plans.session_index import SessionIndex
from sitetally.sources.commits import Commit
from sitetally.sources.inputs import Inputs
from tests.building import (
    RUN_DATE,
    day,
    write_input_file,
    deliver_inputs,
    hit,
    corrupt_row_group,
    fail_before_watermark_commit,
    write_inputs,
)
from tests.comparing import assert_rows, count_scanned_rows

# Session IDs are not time-ordered, so an ID range filter cannot separate recent sessions from old ones.
LOW, MIDDLE, HIGH = -(2**62), 12_345, 2**62


def test_catalog_report_reads_only_pending_days_and_excludes_sessions_started_earlier(
    spark, tmp_path, output
):
    entry = {
        "client_id": 1,
        "sql_table_name": "t",
        "account_profile": "WP-5-1=77",
        "last_pull_date": "2021-01-31",
    }
    recent_hits = [
        hit("2021-02-01", session_id=session_id, page=str(session_id))
        for session_id in (LOW, MIDDLE, HIGH)
    ]
    inputs = deliver_inputs(
        spark,
        tmp_path,
        traffic_registry=[entry],
        traffic_catalog=[
            {
                "sql_table_name": "t",
                "dimensions": "ga:landingPagePath",
                "metrics": "ga:pageviews",
            }
        ],
        web_hits=[*recent_hits, hit("2021-02-03 05:00", session_id=HIGH)],
    )
    september_file = write_input_file(
        tmp_path,
        "web_hits",
        [hit("2020-09-01", session_id=MIDDLE), hit("2020-09-01", session_id=9)],
    )
    SessionIndex.current(inputs, f"{output}/session_index/traffic_reports")
    corrupt_row_group(september_file)
    report_df = report_traffic(inputs, output, RUN_DATE).read()
    assert_rows(
        report_df.select("landing_page", "pageviews"), [(str(LOW), 1), (str(HIGH), 2)]
    )


def test_repair_for_late_hit_in_old_session_reads_only_that_sessions_days(
    spark, tmp_path, output
):
    inputs = Inputs(spark, str(tmp_path))
    same_day_hits = [
        hit("2020-03-01", session_id=LOW),
        hit("2020-03-01", session_id=LOW, client_id=2),
    ]
    march_file = write_input_file(tmp_path, "web_hits", same_day_hits, row_group_size=1)
    later_files = [
        write_input_file(
            tmp_path, "web_hits", [hit(f"2020-{month}-01", session_id=month)]
        )
        for month in (10, 11)
    ]
    repair_traffic_report(inputs, output, day("2021-01-27"))

    corrupt_row_group(march_file, row_group=1)
    for file in later_files:
        corrupt_row_group(file)
    late_hit = hit("2020-03-01 01:00", session_id=LOW, received_at="2021-02-01")
    write_input_file(
        tmp_path, "web_hits", [late_hit, hit("2021-02-01", session_id=HIGH)]
    )
    report_df = (
        repair_traffic_report(inputs, output, RUN_DATE)
        .read()
        .selectExpr("client_id", "month(date)", "pageviews")
    )
    assert_rows(report_df, [(1, 3, 2), (2, 3, 1), (1, 10, 1), (1, 11, 1), (1, 2, 1)])


@pytest.mark.parametrize("ids", ["rising", "random"])
def test_rows_scanned_per_day_do_not_grow_with_history(spark, tmp_path, output, ids):
    session_ids = iter(
        range(240) if ids == "rising" else random.Random(1).sample(range(LOW, 0), 240)
    )
    for month in range(1, 13):
        hits = [
            hit(f"2020-{month:02}-01", session_id=next(session_ids), client_id=n % 2)
            for n in range(20)
        ]
        write_input_file(tmp_path, "web_hits", hits)
        if month >= 11:
            index = SessionIndex.current(Inputs(spark, str(tmp_path)), output)
    december_df = index.days.filter("date = '2020-12-01'")
    session_hits_df = index.hits_of_sessions_begun_on(
        december_df.select("client_id", "date").distinct()
    )
    assert (
        count_scanned_rows(session_hits_df, "web_hits") == session_hits_df.count() == 20
    )
    if ids == "rising":
        assert count_scanned_rows(index.days_of(december_df), f"{output}/days") == 20


def test_late_hits_rewrite_only_affected_partitions_even_after_failure(
    spark, tmp_path, output, monkeypatch
):
    hits = [
        hit("2021-01-05", session_id=1, page="/untouched"),
        hit("2021-01-10 23:00", session_id=2, page="/extended"),
        hit("2021-01-11 01:00", session_id=2, received_at="2021-01-30"),
        hit("2021-01-20", session_id=3, page="/moved"),
        hit("2021-01-19", session_id=3, page="/moved-again", received_at="2021-01-27"),
        hit("2021-01-18", session_id=3, page="/first", received_at="2021-02-02"),
        hit("2021-01-28", session_id=4, page="/new"),
        hit("2021-01-29", session_id=5, page="/unseen", received_at="2021-02-03"),
    ]
    inputs = write_inputs(spark, tmp_path, web_hits=hits * 2)

    def run_repair(run_date):
        return (
            repair_traffic_report(inputs, output, run_date)
            .read()
            .selectExpr("day(date)", "landing_page", "pageviews")
        )

    assert_rows(
        run_repair(day("2021-01-27")),
        [(5, "/untouched", 1), (10, "/extended", 1), (20, "/moved", 1)],
    )
    original_version = Commit.load(spark, f"{output}/traffic_report").versions[
        "date=2021-01-05"
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        fail_before_watermark_commit(patch)
        run_repair(day("2021-01-29"))
    for _ in range(2):
        assert_rows(
            run_repair(RUN_DATE),
            [
                (5, "/untouched", 1),
                (10, "/extended", 2),
                (18, "/first", 3),
                (28, "/new", 1),
            ],
        )
    assert (
        Commit.load(spark, f"{output}/traffic_report").versions["date=2021-01-05"]
        == original_version
    )
