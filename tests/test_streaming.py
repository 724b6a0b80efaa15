"""Tests for the streaming jobs, which are stopped and restarted after every input batch."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sitetally.sources.commits import read_table
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import Table
from sitetally.streaming import closed_periods, current_tables, increments
from tests.building import (
    at,
    card,
    check,
    day,
    write_input_file,
    fetch,
    make_input_df,
    hit,
    location,
    make_response,
    search,
    make_search_client,
    make_search_page,
)
from tests.comparing import assert_rows


@pytest.fixture
def run(spark, tmp_path, output):
    """Return a function that writes input rows, runs a new job on all available data, and reads its output."""

    def write_and_run_job(job_factory, table, rows, *static_dfs):
        if rows:
            write_input_file(tmp_path, table, rows)
        job = job_factory(
            Inputs(spark, str(tmp_path)).stream(table), *static_dfs, output
        )
        job.catch_up()
        return job.read()

    return write_and_run_job


def test_emits_day_once_when_its_window_closes(run):
    def run_batch(*rows):
        return run(closed_periods.closed_days_job, "search_log", rows).select(
            "date", "clicks"
        )

    early_row = search("2021-01-01 00:00", clicks=1)
    assert_rows(run_batch(early_row, search("2021-01-02 23:00")), [])
    on_time_row = search(
        "2021-01-01 00:00", clicks=2, received_at="2021-01-02 23:59:59"
    )
    late_row = search("2021-01-01 23:00", clicks=4, received_at="2021-01-03 00:00")
    watermark_row = search("2021-01-03 00:00")
    null_page_row = search("2021-01-09 00:00", page=None)
    assert_rows(
        run_batch(early_row, on_time_row, late_row, watermark_row, null_page_row),
        [(day("2021-01-01"), 3)],
    )
    assert_rows(run_batch(), [(day("2021-01-01"), 3)])


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (closed_periods.closed_days_job, "search_log", search),
        (closed_periods.closed_weeks_job, "rank_observations", check),
        (closed_periods.visits_job, "web_hits", hit),
    ],
)
def test_future_dated_row_does_not_close_windows_early(run, job, table, row):
    future_dated_row = row("2031-01-01", client_id=9, received_at="2021-01-01 10:00")
    assert_rows(run(job, table, [row("2021-01-01 09:00"), future_dated_row]), [])
    later_rows = [
        row("2021-01-01 11:00", client_id=2),
        row("2021-01-06 00:00", client_id=3),
    ]
    assert_rows(run(job, table, later_rows).select("client_id"), [(1,), (2,)])


def test_closed_week_keeps_latest_on_time_rank_check(run):
    def run_batch(*rows):
        return run(closed_periods.closed_weeks_job, "rank_observations", rows).select(
            "keyword", "week_start", "rank"
        )

    assert_rows(
        run_batch(check("2020-12-28", rank=5), check("2021-01-04 23:00", rank=9)), []
    )
    closed_weeks_df = run_batch(
        check("2020-12-28", rank=None, received_at="2021-01-04 23:59"),
        check("2020-12-28", rank=7, keyword="shoes", received_at="2021-01-04 23:59"),
        check("2021-01-03", rank=1, received_at="2021-01-05 00:00"),
        check("2021-01-05 00:00"),
    )
    assert_rows(
        closed_weeks_df,
        [("boots", day("2020-12-28"), None), ("shoes", day("2020-12-28"), 7)],
    )


def test_visits_end_after_more_than_thirty_idle_minutes(run):
    def run_batch(*rows):
        visits_df = run(closed_periods.visits_job, "web_hits", rows)
        return visits_df.select(
            "started_at", "ended_at", "landing_page", "hit_count", "revenue"
        )

    first_hit = hit("2021-01-01 10:00", page=None)
    assert_rows(
        run_batch(first_hit, hit("2021-01-01 11:00"), hit("2021-01-01 11:30:00.001")),
        [],
    )
    visits_df = run_batch(
        first_hit,
        hit("2021-01-01 11:30:00.002", visitor_id=2),
        hit(
            "2021-01-01 10:30",
            hit_type="transaction",
            revenue=Decimal(8),
            received_at="2021-01-02 10:29:59",
        ),
        hit("2021-01-01 11:15", received_at="2021-01-02 11:15"),
        hit("2021-01-02 12:00:00.001"),
        hit("2021-01-09 12:00", visitor_id=None),
    )
    assert_rows(
        visits_df,
        [
            (at("2021-01-01 10:00"), at("2021-01-01 11:00"), None, 3, Decimal("8.00")),
            (
                at("2021-01-01 11:30:00.001"),
                at("2021-01-01 11:30:00.001"),
                "/",
                1,
                Decimal("0.00"),
            ),
        ],
    )


def test_staging_keeps_only_latest_version_of_each_page(spark, run, output):
    def run_batch(*rows):
        staged_df = run(current_tables.staged_responses_job, "report_responses", rows)
        return staged_df.select("pull_id", "row_index", "pagepath")

    truncated = make_response(1, 0, '{"rows": [', fetched_at="2021-01-09")
    older = [
        make_response(pull_id, 0, make_search_page("/a", "/a"), fetched_at="2021-01-01")
        for pull_id in (1, 2)
    ]
    assert (
        run_batch(
            *older,
            truncated,
            make_response(3, 0, make_search_page("/x"), feed="traffic"),
        ).count()
        == 4
    )
    newer = [
        make_response(1, 0, make_search_page("/b"), fetched_at="2021-01-02"),
        make_response(2, 0, {}, fetched_at="2021-01-02"),
    ]
    assert_rows(run_batch(*newer, *newer), [(1, 0, "/b")])
    assert_rows(run_batch(*older, newer[0], truncated), [(1, 0, "/b")])
    assert_rows(
        read_table(spark, f"{output}/quarantine/search_responses").select("reason"),
        [("bad_json",)],
    )


def inject_failure(func, fail_after_call):
    def failing_wrapper(*args):
        if fail_after_call:
            func(*args)
        raise ConnectionError("stopped while writing")

    return failing_wrapper


def snapshot_parquet_files(directory):
    return {
        (path, path.stat().st_mtime_ns) for path in Path(directory).rglob("*.parquet")
    }


FAILURE_POINTS = [(increments, "make_folder", False), (increments, "make_folder", True)]


@pytest.mark.parametrize(
    ("owner", "step", "after"), [(Table, "append", True), *FAILURE_POINTS]
)
def test_class_totals_count_each_row_once_on_batch_replay(
    spark, run, monkeypatch, owner, step, after
):
    registry_df = make_input_df(
        spark, "search_registry", [make_search_client(1, None, name="Acme")]
    )

    def run_batch(*rows):
        totals_df = run(
            current_tables.query_classes_job, "search_log", rows, registry_df
        )
        return totals_df.selectExpr(
            "day(date)", "branding", "is_local", "row_count", "impressions"
        )

    duplicate_row = search("2021-01-01", query="acme")
    run_batch(
        duplicate_row,
        search("2021-01-30", query="atm"),
        search("2021-01-01", query="boots"),
    )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped while writing"
    ):
        patch.setattr(owner, step, inject_failure(getattr(owner, step), after))
        run_batch(
            duplicate_row,
            search("2021-01-01", query="ACME shop"),
            search("2021-01-01", query=None),
        )
    assert_rows(
        run_batch(),
        [
            (1, "Branded", 0, 2, 20),
            (1, "Not Branded", 0, 1, 10),
            (30, "Not Branded", 1, 1, 10),
        ],
    )


def test_class_totals_count_late_rows_and_deduplicate_without_state_or_rewrites(
    spark, run, output, monkeypatch
):
    monkeypatch.setattr(increments, "MAX_PARTS", 2)
    job = current_tables.query_classes_job
    registry_df = make_input_df(spark, "search_registry", [])
    duplicate_row = search("2021-01-01")
    run(job, "search_log", [duplicate_row] * 3, registry_df)
    files_before = snapshot_parquet_files(output)
    for expected_count in (2, 3, 4):
        totals_df = run(
            job,
            "search_log",
            [duplicate_row, search("2021-01-01", received_at="2021-01-20")],
            registry_df,
        )
        assert_rows(
            totals_df.select("date", "row_count"), [(day("2021-01-01"), expected_count)]
        )
    assert files_before < snapshot_parquet_files(output)
    assert sorted(
        Path(file).parent.name.split("-")[1] for file in totals_df.inputFiles()
    ) == ["increment", "snapshot"]
    assert not Path(output, "checkpoints", "query_class_totals", "state").exists()


@pytest.mark.parametrize(("owner", "step", "after"), FAILURE_POINTS)
def test_ratings_job_scores_only_locations_in_batch_and_recovers_from_failure(
    spark, run, output, monkeypatch, owner, step, after
):
    locations_df = make_input_df(
        spark, "hotel_locations", [location(1, "Rose Inn"), location(2, "Elm")]
    )
    scored_ids = []
    job = current_tables.current_ratings_job
    match_locations = current_tables.match_locations

    def match_locations_spy(batch_locations_df, *args):
        scored_ids.extend(row.location_id for row in batch_locations_df.collect())
        return match_locations(batch_locations_df, *args)

    run(job, "listing_pages", [fetch("Rose Inn", card("Rose Inn"))], locations_df)
    files_before = snapshot_parquet_files(output)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped while writing"
    ):
        patch.setattr(current_tables, "match_locations", match_locations_spy)
        patch.setattr(owner, step, inject_failure(getattr(owner, step), after))
        run(job, "listing_pages", [fetch("Elm", card("Oak"))], locations_df)
    assert_rows(
        run(job, "listing_pages", [], locations_df).select("location_id", "matched"),
        [(1, True), (2, False)],
    )
    assert scored_ids == [2]
    assert files_before < snapshot_parquet_files(output)


def test_newer_page_clears_rating_and_older_page_is_ignored(spark, run):
    locations_df = make_input_df(
        spark,
        "hotel_locations",
        [
            location(1, "Rose Inn"),
            location(1, "Rose Inn"),
            location(2, "Elm"),
            location(3, "Oak"),
        ],
    )

    def run_batch(*rows):
        ratings_df = run(
            current_tables.current_ratings_job, "listing_pages", rows, locations_df
        )
        return ratings_df.select("location_id", "matched", "diamond_rating")

    rated_pages = [
        fetch(name, card(name, ("red", 3)), "2021-01-05")
        for name in ("Rose Inn", "Elm")
    ]
    assert_rows(
        run_batch(*rated_pages),
        [(1, True, "Red Diamond Award: 3"), (2, True, "Red Diamond Award: 3")],
    )
    updated_df = run_batch(
        fetch("Rose Inn", card("Whalebay Motel", ("red", 5)), "2021-01-06"),
        fetch("Elm", card("Elm", ("black", 1)), "2021-01-04"),
        fetch("Elm", None, "2021-01-07"),
    )
    assert_rows(updated_df, [(1, False, None), (2, True, "Red Diamond Award: 3")])
