"""Tests for the output and idempotency of the load jobs on small inputs."""

import re
from pathlib import Path

import pytest

from sitetally.operators.registry import rank_entries, search_entries
from sitetally.plans import targets
from sitetally.plans.feeds import load_feeds, summarize_tables
from sitetally.plans.fetching import open_response_archive
from sitetally.plans.ledger import current_ledger
from sitetally.plans.loading import select_daily_pulls
from sitetally.plans.log_reports import report_traffic
from sitetally.plans.rank_load import (
    select_latest_pulls,
    load_ranks,
    publish_ranks,
    update_registry_copy,
)
from sitetally.plans.restatements import merge_restatements
from sitetally.plans.search_load import load_search, publish_search
from sitetally.plans.store import JobStore
from sitetally.plans.traffic_load import load_traffic
from sitetally.scratch import materialize
from sitetally.sources.commits import read_table
from sitetally.sources.inputs import Inputs
from sitetally.streaming.job import session_settings
from tests.building import (
    RUN_DATE,
    day,
    make_input_df,
    hit,
    listing,
    make_rank_entry,
    make_rank_pull,
    make_response,
    make_search_client,
    make_search_pull,
    fail_before_watermark_commit,
    write_inputs,
)
from tests.comparing import assert_rows, get_executed_plan, count_scanned_rows

JAN_31 = day("2021-01-31")
FEB_1 = day("2021-02-01")
FEB_2 = day("2021-02-02")


def test_missing_day_blocks_only_its_client_until_backfilled(spark, tmp_path, output):
    registry = [
        make_search_client(1, "2021-1-30"),
        make_search_client(2, "2021-01-31"),
        make_search_client(3, "soon"),
        make_search_client(4, "2021-03-01"),
    ]
    responses = [
        *make_search_pull(1, "2021-01-30", "/behind-the-mark"),
        *make_search_pull(2, "2021-01-31", "/a", "/a", None),
        *make_search_pull(3, "2021-02-01", "/unfinished")[:1],
        *make_search_pull(4, "2021-02-02", "/c"),
        *make_search_pull(5, "2021-02-01", "/old", client_id=2),
        *make_search_pull(6, "2021-02-01", "/new", client_id=2),
        *make_search_pull(7, "2021-02-02", client_id=2),
        *make_search_pull(8, "2021-02-03", "/open-day", client_id=2),
    ]
    first_run = load_search(
        write_inputs(
            spark, tmp_path / "1", search_registry=registry, report_responses=responses
        ),
        output,
        RUN_DATE,
    )
    assert_rows(
        first_run.read().select("client_id", "date", "pagepath"),
        [(1, JAN_31, "/a"), (2, FEB_1, "/new")],
    )
    assert_rows(
        first_run.outcome.select("client_id", "error_date", "detail", "new_mark"),
        [
            (1, FEB_1, "no_complete_pull", day("2021-01-30")),
            (2, None, None, FEB_1),
            (3, RUN_DATE, "bad_mark", None),
            (4, None, None, day("2021-03-01")),
        ],
    )

    responses += make_search_pull(9, "2021-02-01", "/b")
    inputs = write_inputs(
        spark, tmp_path / "2", search_registry=registry, report_responses=responses
    )
    second_run = load_search(inputs, output, RUN_DATE)
    assert_rows(
        second_run.read().select("client_id", "pagepath"),
        [(1, "/a"), (1, "/b"), (1, "/c"), (2, "/new")],
    )
    assert_rows(
        second_run.store.current_registry(inputs).select("client_id", "last_pull_date"),
        [(1, "2021-02-02"), (2, "2021-02-01"), (3, "soon"), (4, "2021-03-01")],
    )


def test_resumed_load_clears_day_restated_as_empty(spark, tmp_path, output):
    registry = [make_search_client(1, "2021-02-01")]
    responses = make_search_pull(1, "2021-02-02", "/a")
    publish_search(
        write_inputs(
            spark, tmp_path / "1", search_registry=registry, report_responses=responses
        ),
        output,
        RUN_DATE,
    )
    assert not Path(output, "marks").exists()
    responses += make_search_pull(2, "2021-02-02")
    resumed_run = load_search(
        write_inputs(
            spark, tmp_path / "2", search_registry=registry, report_responses=responses
        ),
        output,
        RUN_DATE,
    )
    assert_rows(resumed_run.read(), [])


def test_merge_restatements_overwrites_whole_days_and_is_idempotent(
    spark, tmp_path, output
):
    responses = [
        *make_search_pull(1, "2021-01-31", "/only"),
        *make_search_pull(2, "2021-02-01", "/stays", "/vanishes"),
        *make_search_pull(3, "2021-02-01", "/skipped"),
        *make_search_pull(4, "2021-02-01", "/stays", "/skipped", clicks=5),
        *make_search_pull(5, "2021-02-02", "/withdrawn"),
        *make_search_pull(6, "2021-02-02"),
    ]
    inputs = write_inputs(spark, tmp_path, report_responses=responses)
    for _ in range(2):
        assert_rows(
            merge_restatements(inputs, output)
            .read()
            .select("pull_id", "pagepath", "clicks", "change"),
            [
                (1, "/only", 1, "kept"),
                (4, "/stays", 5, "updated"),
                (4, "/skipped", 5, "added"),
            ],
        )


def test_traffic_load_derives_schema_from_catalog_and_isolates_entry_failures(
    spark, tmp_path, output
):
    def make_entry(client_id, table, profile="\tWP-5-1=77\n"):
        return {
            "client_id": client_id,
            "sql_table_name": table,
            "account_profile": profile,
            "url": "http://a//",
            "last_pull_date": "2021-02-01",
        }

    def make_pull(client_id, table):
        body = {
            "totalResults": 3,
            "rows": [
                ["20210202", "1.2E3", "2", "surplus"],
                ["20210202", "n/a"],
                ["20210202", ""],
            ],
        }
        return make_response(
            client_id,
            0,
            body,
            feed="traffic",
            client_id=client_id,
            sql_table_name=table,
            report_date=FEB_2,
        )

    entries = [
        make_entry(1, "totals"),
        make_entry(2, "totals", "WP-5-1=78"),
        make_entry(3, "twice"),
        make_entry(4, "../up"),
        make_entry(5, "totals", None),
    ]
    definition = {"dimensions": "ga:date", "metrics": " ga:sessions ,ga:users"}
    inputs = write_inputs(
        spark,
        tmp_path,
        traffic_registry=entries * 2,
        traffic_catalog=[
            *(
                {"sql_table_name": name, **definition}
                for name in ("totals", "totals", "twice", "../up")
            ),
            {"sql_table_name": "twice", **definition, "filters": "0"},
        ],
        list_responses=[
            listing(
                "profiles",
                {"items": [{"id": 77}]},
                client_id=9,
                account_id="5",
                property_id="WP-5-1",
            )
        ],
        report_responses=[
            make_pull(e["client_id"], e["sql_table_name"]) for e in entries
        ],
    )
    run = load_traffic(inputs, output, RUN_DATE)
    stored_df = read_table(spark, f"{output}/traffic/totals")
    assert stored_df.columns == [
        "client_id",
        "site_url",
        "ga_date",
        "ga_sessions",
        "ga_users",
        "date",
    ]
    assert_rows(
        stored_df,
        [
            (1, "http://a/", "20210202", 1200.0, 2.0, FEB_2),
            (1, "http://a/", "20210202", None, None, FEB_2),
        ],
    )
    assert not Path(output, "up").exists()
    assert_rows(
        run.store.logged().select("client_id", "date", "status", "row_count", "detail"),
        [
            (1, FEB_2, "Complete", 2, None),
            (2, FEB_2, "Error", 0, "no_profile"),
            (3, RUN_DATE, "Error", 0, "unknown_table"),
            (4, FEB_2, "Complete", 2, None),
        ],
    )
    first_run_rows = run.read().collect()
    assert_rows(load_traffic(inputs, output, RUN_DATE).read(), first_run_rows)


@pytest.fixture
def rank_inputs(spark, tmp_path):
    def make_pull(pull_id, account_id, *periods):
        values = [
            {
                "time": period,
                "keyword": "boots",
                "rank": "3.0",
                "search_volume": 9,
                "cost.avg": 1.5,
            }
            for period in periods
        ]
        body = {"total": len(values), "values": values}
        return make_response(
            pull_id, 0, body, feed="rank", account_id=account_id, sql_table_name="ranks"
        )

    return write_inputs(
        spark,
        tmp_path,
        rank_registry=[
            make_rank_entry("2020-12-23"),
            make_rank_entry(
                "2021-01-13",
                spec={"measures": ["search_volume", "cost.avg"]},
                account_id="b",
            ),
            make_rank_entry("2021-01-13", account_id="never pulled"),
            make_rank_entry(
                "2021-01-13", account_id="unsafe", sql_table_name="ranks; --"
            ),
            make_rank_entry(
                "2021-01-13", account_id="cut off", spec_json='{"dataset": "keyw'
            ),
        ],
        report_responses=[
            make_pull(1, "a", 202052, "202053", 202053, 202102, 202105, 202154),
            make_pull(2, "b", 202102, 202104),
        ],
    )


def test_rank_load_derives_schema_from_specs_and_resumes_after_interruption(
    spark, rank_inputs, output
):
    publish_ranks(rank_inputs, output, RUN_DATE)
    run = load_ranks(rank_inputs, output, RUN_DATE)
    stored_df = run.tables["ranks"].read()
    assert stored_df.columns == [
        "clientID",
        "input_type",
        "timeStamp",
        "account_id",
        "keyword",
        "time",
        "cost_avg",
        "rank",
        "search_volume",
    ]
    assert_rows(
        stored_df.select("account_id", "time", "cost_avg", "rank", "search_volume"),
        [
            ("a", day("2020-12-28"), None, 3, None),
            ("a", day("2021-01-11"), None, 3, None),
            ("b", day("2021-01-25"), 1.5, None, 9),
        ],
    )
    assert_rows(
        read_table(spark, f"{output}/quarantine/rank_elements").select(
            "account_id", "reason"
        ),
        [
            ("a", "out_of_range"),
            ("a", "out_of_range"),
            ("a", "invalid_time"),
            ("b", "out_of_range"),
        ],
    )
    assert_rows(
        run.store.logged().filter("status = 'Error'").select("account_id", "detail"),
        [
            ("never pulled", "no_complete_pull"),
            ("unsafe", "bad_table"),
            ("cut off", "bad_spec"),
        ],
    )

    registry_df = rank_inputs["rank_registry"]
    watermarks = {"a": "2021-01-11", "b": "2021-01-25"}
    expected = [
        tuple(
            (
                row.asDict()
                | {"last_pull_date": watermarks.get(row.account_id, "2021-01-13")}
            ).values()
        )
        for row in registry_df.collect()
    ]
    for _ in range(2):
        assert_rows(update_registry_copy(registry_df, run.read(), output), expected)


def test_load_feeds_handles_empty_inputs(spark, tmp_path, output):
    assert_rows(
        summarize_tables(load_feeds(write_inputs(spark, tmp_path), output, RUN_DATE)),
        [],
    )


def test_load_feeds_is_idempotent(spark, data_dir, output):
    inputs = Inputs(spark, data_dir)
    first_run_rows = {
        feed: run.read().collect()
        for feed, run in load_feeds(inputs, output, RUN_DATE).items()
    }
    for feed, run in load_feeds(
        inputs, output, RUN_DATE, reversed(first_run_rows)
    ).items():
        assert_rows(run.read(), first_run_rows[feed])
    assert (
        spark.read.parquet(f"{output}/audit_log")
        .select("feed", "run_id")
        .distinct()
        .count()
        == 6
    )


def test_loads_all_tables_when_count_exceeds_group_size(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(targets, "GROUP_TABLES", 2)
    table_names = [f"table{n}" for n in range(5)]
    entry = {
        "client_id": 1,
        "account_profile": "WP-5-1=77",
        "last_pull_date": "2021-02-01",
    }
    traffic_body = {"totalResults": 1, "rows": [["cpc", "1"]]}
    inputs = write_inputs(
        spark,
        tmp_path,
        rank_registry=[
            make_rank_entry("2021-01-18", sql_table_name=name)
            for name in [*table_names, "idle"]
        ],
        traffic_registry=[entry | {"sql_table_name": name} for name in table_names],
        traffic_catalog=[
            {
                "sql_table_name": name,
                "dimensions": "ga:medium",
                "metrics": "ga:sessions",
            }
            for name in table_names
        ],
        list_responses=[
            listing(
                "profiles",
                {"items": [{"id": 77}]},
                account_id="5",
                property_id="WP-5-1",
            )
        ],
        web_hits=[hit("2021-02-02")],
        report_responses=[
            *(
                make_rank_pull(n, name, sql_table_name=name)
                for n, name in enumerate(table_names)
            ),
            *(
                make_response(
                    9 + n,
                    0,
                    traffic_body,
                    feed="traffic",
                    sql_table_name=table_names[n],
                    report_date=FEB_2,
                )
                for n in range(5)
            ),
        ],
    )
    for load in (load_ranks, load_traffic, report_traffic):
        assert_rows(
            load(inputs, output, RUN_DATE).read().select("sql_table_name"),
            zip(table_names),
        )
    assert not Path(output, "rank", "idle").exists()


def test_malformed_newer_pull_does_not_supersede_valid_pull(spark, tmp_path, output):
    malformed_response = make_response(
        2, 0, '{"rows":[]},"error":"quota"', report_date=FEB_2
    )
    responses = [*make_search_pull(1, "2021-02-02", "/good"), malformed_response]
    inputs = write_inputs(
        spark,
        tmp_path,
        search_registry=[make_search_client(1, "2021-02-01")],
        report_responses=responses,
    )
    assert_rows(
        load_search(inputs, output, RUN_DATE).read().select("pagepath"), [("/good",)]
    )


def test_daily_load_scans_only_pending_pulls_and_does_not_group_by_body(
    spark, tmp_path, output
):
    old_day_responses = [
        make_response(3, 9, {}, report_date=JAN_31),
        *make_search_pull(3, "2021-02-02", "/stray"),
    ]
    responses = [
        *make_search_pull(1, "2021-01-05", "/old"),
        *make_search_pull(2, "2021-02-02", "/new"),
        *old_day_responses,
    ]
    inputs = write_inputs(
        spark,
        tmp_path,
        search_registry=[make_search_client(1, "2021-02-01")],
        report_responses=responses,
    )
    entries_df = search_entries(inputs["search_registry"])
    archive_df = inputs["report_responses"]
    selection = select_daily_pulls(
        entries_df,
        ["client_id"],
        current_ledger(inputs, output, "search"),
        inputs,
        RUN_DATE,
    )
    assert_rows(selection.pulls.select("pull_id"), [(2,)])
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(selection.bodies("date"))
    assert "GreaterThanOrEqual(pull_id,2)" in plan
    assert not re.search(r"keys?=\[[^]]*body", plan)


def test_load_skips_other_feeds_responses_in_shared_file(spark, tmp_path, output):
    inputs = Inputs(spark, str(tmp_path))
    search_responses = [make_response(pull_id, 0, {}) for pull_id in range(3, 5_000)]
    responses = [
        *[make_rank_pull(1, "boots")] * 2,
        make_response(2, 0, None, feed=None),
        *search_responses,
    ]
    open_response_archive(inputs).append(
        make_input_df(spark, "report_responses", responses), ["pull_id"]
    )
    due_entries_df = rank_entries(
        make_input_df(spark, "rank_registry", [make_rank_entry("2021-01-18")]), RUN_DATE
    )
    bodies_df = select_latest_pulls(
        due_entries_df, current_ledger(inputs, output, "rank"), inputs
    ).bodies("pull_id")
    assert count_scanned_rows(bodies_df, "report_responses") < len(responses) / 4
    assert_rows(bodies_df, [(1, responses[0]["body"])] * 2)


def test_audit_log_does_not_rescan_loaded_rows(spark, data_dir, output, monkeypatch):
    input_files_by_job = {}
    monkeypatch.setattr(
        JobStore,
        "log",
        lambda store, df: input_files_by_job.update({store.job: df.inputFiles()}),
    )
    for feed in load_feeds(
        Inputs(spark, data_dir), output, RUN_DATE, ["traffic", "rank"]
    ):
        assert input_files_by_job[feed] and not any(
            f"{feed}-rows" in file for file in input_files_by_job[feed]
        )


def test_rank_load_selects_latest_complete_pull_without_gap_and_logs_every_entry(
    spark, tmp_path, output
):
    def make_request_fields(account_id, start_period, end_period, grain="weekly"):
        return {
            "account_id": account_id,
            "grain": grain,
            "start_period": start_period,
            "end_period": end_period,
            "time": 202103,
        }

    responses = [
        *(make_rank_pull(pull_id, f"a{pull_id}") for pull_id in (1, 2)),
        *(
            make_rank_pull(
                pull_id,
                f"b{pull_id}",
                total=1 if pull_id <= 5 else 10**6,
                account_id="b",
            )
            for pull_id in range(3, 8)
        ),
        make_rank_pull(10, "all periods", **make_request_fields("c", 202101, 202104)),
        make_rank_pull(
            11, "the first period", **make_request_fields("c", 202102, 202103)
        ),
        make_rank_pull(
            12, "the first period", **make_request_fields("d", 202102, 202103)
        ),
        make_rank_pull(13, "leaves a hole", **make_request_fields("d", 202103, 202104)),
        make_rank_pull(
            14, "months", **make_request_fields("e", 202011, 202104, "monthly")
        ),
        make_rank_pull(15, "loaded long ago", time=202101, account_id="f"),
    ]
    registry = [
        make_rank_entry("2021-01-11", account_id=account_id) for account_id in "abcdef"
    ]
    inputs = write_inputs(
        spark, tmp_path, rank_registry=registry, report_responses=responses
    )
    run = load_ranks(inputs, output, RUN_DATE)
    expected = [
        ("a", "a2"),
        ("b", "b5"),
        ("c", "all periods"),
        ("d", "the first period"),
    ]
    assert_rows(run.read().select("account_id", "keyword"), expected)
    zero_row_entries_df = (
        run.store.logged()
        .filter("row_count = 0")
        .select("account_id", "status", "detail")
    )
    assert_rows(
        zero_row_entries_df,
        [("e", "Error", "no_complete_pull"), ("f", "Complete", "no_rows")],
    )


def test_spark_job_count_does_not_grow_with_number_of_same_schema_tables(spark, output):
    def count_publish_jobs(num_tables, value):
        columns = [
            "string(id) AS sql_table_name",
            "id AS client_id",
            f"DATE '{FEB_2}' AS date",
            f"{value} AS value",
        ]
        staged_df = materialize(
            spark.range(0, num_tables, 1, 1).selectExpr(*columns), "rows"
        )
        store = JobStore(spark, output, f"job{num_tables}")
        table_names_df = staged_df.select("sql_table_name")
        tables = targets.TargetTables(
            store,
            table_names_df,
            staged_df,
            staged_df.drop("value"),
            "date",
            lambda _: staged_df.columns[1:],
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", store.run_id)
        tables.publish()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert_rows(tables.read(), staged_df.collect())
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(store.run_id))

    for value in (1, 2):
        assert count_publish_jobs(30, value) == count_publish_jobs(3, value) > 0


def test_restated_pages_are_compared_with_first_version_across_runs_and_failures(
    spark, tmp_path, output, monkeypatch
):
    def merge_versions(*versions):
        responses = [
            row
            for pull_id, pages in enumerate(versions)
            for row in make_search_pull(pull_id, "2021-02-01", *pages)
        ]
        inputs = write_inputs(
            spark, tmp_path / str(len(versions)), report_responses=responses
        )
        return merge_restatements(inputs, output).read().select("pagepath", "change")

    merge_versions("ac")
    assert_rows(merge_versions("ac", "ab"), [("a", "updated"), ("b", "added")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        fail_before_watermark_commit(patch)
        merge_versions("ac", "ab", "abc")
    assert_rows(
        merge_versions("ac", "ab", "abc"),
        [("a", "updated"), ("b", "added"), ("c", "updated")],
    )
