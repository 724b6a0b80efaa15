"""Tests that incremental jobs read only pending data. Row groups they must skip are corrupted to verify pruning."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from sitetally.operators import pruning
from sitetally.operators.pruning import (
    build_days_filter,
    prune_to_pending_rows,
    prune_by_client_start,
    add_min_max_filter,
)
from sitetally.plans.ledger import current_ledger
from sitetally.plans.log_reports import publish_rank_reports, publish_search_report
from sitetally.plans.search_load import load_search
from sitetally.sources.tables import save_snapshot
from tests.building import (
    RUN_DATE,
    check,
    day,
    write_input_file,
    deliver_inputs,
    make_rank_entry,
    search,
    make_search_client,
    make_search_pull,
    corrupt_row_group,
)
from tests.comparing import assert_rows, count_scanned_rows

# Client 2's watermark is a year old.
CLIENT_WATERMARKS = {1: "2021-01-20", 2: "2020-02-01", 3: "2021-01-24"}


def day_from(first):
    return col("day") >= first


@pytest.mark.parametrize(("laggards", "broadcast"), [(1_000, 0), (3, 0), (1, 30)])
def test_pruning_keeps_required_rows_for_any_client_limit(
    spark, monkeypatch, laggards, broadcast
):
    monkeypatch.setattr(pruning, "BROADCAST_CLIENTS", broadcast)
    monkeypatch.setattr(pruning, "MAX_LAGGARDS", laggards)
    rng = random.Random(1)
    start_by_client = {
        client_id: 400 - rng.choice([1, 1, 2, 5, 9]) for client_id in range(-5, 25)
    } | {7: 0, 8: 310}
    starts_df = spark.createDataFrame(
        [*start_by_client.items(), (7, 399), (99, None)], "client_id long, start int"
    )
    df = spark.range(30 * 400).selectExpr(
        "id % 30 - 5 AS client_id", "id DIV 30 AS day"
    )
    retained_rows = set(
        map(
            tuple,
            prune_by_client_start(df, starts_df, col("start"), day_from).collect(),
        )
    )
    required_rows = {
        (client_id, day_index)
        for client_id, start in start_by_client.items()
        for day_index in range(start, 400)
    }
    assert retained_rows >= required_rows and len(retained_rows) <= (
        len(required_rows) if broadcast else 400 + 90 + 28 * 9
    )


def test_client_starts_are_not_recomputed_on_each_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_LAGGARDS", 1)
    starts_df = spark.createDataFrame(
        [(1, 2), (1, 2), (2, 1), (3, None), (None, 2)], "client_id long, start int"
    )
    snapshot_df = save_snapshot(starts_df, f"{tmp_path}/needs")
    df = spark.range(9).selectExpr("id % 3 + 1 AS client_id", "id DIV 3 AS day")
    pruned_df = prune_by_client_start(df, snapshot_df, col("start"), day_from)
    assert count_scanned_rows(pruned_df, f"{tmp_path}/needs") == 0
    assert_rows(pruned_df, [(1, 2), (2, 1), (2, 2)])


@pytest.mark.parametrize(
    "values",
    [
        [],
        [(None, None)],
        [(1, "2021-02-01"), (1, "2021-02-01"), (10, None), (9, "2021-02-02")],
        [(None, "2021-02-01"), (2, "2021-02-02")],
        [(-(2**63), "0000-01-02"), (2**63 - 1, "1582-10-10")],
    ],
)
def test_min_max_filter_keeps_nulls_duplicates_and_extreme_values(spark, values):
    df = spark.createDataFrame(values, "client_id long, day string").withColumn(
        "day", col("day").cast("date")
    )
    assert_rows(
        add_min_max_filter(df, "client_id", "day").selectExpr(
            "client_id", "string(day)"
        ),
        values,
    )


def test_days_filter_is_exact_until_range_limit_is_exceeded(spark, monkeypatch):
    def get_matching_days(days):
        return [
            row.day
            for row in spark.range(30)
            .toDF("day")
            .filter(build_days_filter(days, day_from))
            .collect()
        ]

    assert get_matching_days([]) == []
    assert get_matching_days([9, 1, 2, 4, 20, 20]) == [1, 2, 4, 9, 20]
    monkeypatch.setattr(pruning, "MAX_RUNS", 3)
    assert get_matching_days([9, 1, 2, 4, 20]) == [1, 2, 3, 4, 9, 20]


@pytest.fixture(params=[1_000, 1], ids=["all clients named", "only the laggard named"])
def any_number_named(request, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_LAGGARDS", request.param)


def test_stale_watermark_widens_scan_only_for_its_client(
    spark, tmp_path, any_number_named
):
    days = [str(RUN_DATE - timedelta(days=days_ago)) for days_ago in range(360, 0, -1)]
    log_rows = [
        search(log_date, client_id=client_id)
        for client_id in range(20)
        for log_date in days
    ]
    log_df = spark.read.parquet(
        write_input_file(tmp_path, "search_log", log_rows, row_group_size=30)
    )
    entries_df = spark.createDataFrame(
        [(c, day(days[0 if c == 7 else -1])) for c in range(20)], ["client_id", "first"]
    )
    pending_df = prune_to_pending_rows(log_df, entries_df, col("first"), RUN_DATE)
    assert (
        count_scanned_rows(pending_df.groupBy("client_id").count(), "search_log")
        == 360 + 19 * 30
    )


def test_reports_skip_other_clients_history_when_one_watermark_is_stale(
    spark, tmp_path, output, any_number_named
):
    inputs = deliver_inputs(
        spark,
        tmp_path,
        search_registry=[
            make_search_client(*entry) for entry in CLIENT_WATERMARKS.items()
        ],
        rank_registry=[
            make_rank_entry(watermark, client_id=client_id)
            for client_id, watermark in CLIENT_WATERMARKS.items()
        ],
    )
    for table, make_row in (("search_log", search), ("rank_observations", check)):
        write_input_file(
            tmp_path,
            table,
            [
                make_row("2021-01-25", client_id=client_id)
                for client_id in CLIENT_WATERMARKS
            ],
        )
        history_path = write_input_file(
            tmp_path,
            table,
            [make_row("2020-06-01", client_id=c) for c in CLIENT_WATERMARKS],
            row_group_size=1,
        )
        corrupt_row_group(history_path, 0)
        corrupt_row_group(history_path, 2)
    expected = [
        (2, day("2020-06-01")),
        *((client_id, day("2021-01-25")) for client_id in CLIENT_WATERMARKS),
    ]
    assert_rows(
        publish_search_report(inputs, output, RUN_DATE)
        .read()
        .select("client_id", "date"),
        expected,
    )
    assert_rows(
        publish_rank_reports(inputs, output, RUN_DATE, "keyword")
        .read()
        .select("client_id", "time"),
        expected,
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        inputs["search_log"].filter("ts > '2020-02-01'").collect()


def test_load_skips_other_clients_history_when_one_watermark_is_stale(
    spark, tmp_path, output, any_number_named
):
    inputs = deliver_inputs(
        spark,
        tmp_path,
        search_registry=[
            make_search_client(*entry) for entry in CLIENT_WATERMARKS.items()
        ],
    )
    first_days = {
        client_id: date.fromisoformat(watermark) + timedelta(days=1)
        for client_id, watermark in CLIENT_WATERMARKS.items()
    }
    old_rows = [
        row
        for client_id in CLIENT_WATERMARKS
        for row in make_search_pull(
            client_id, "2020-02-02", "/old", client_id=client_id
        )
    ]
    new_rows = [
        row
        for c in (1, 3)
        for row in make_search_pull(1_000 + c, str(first_days[c]), "/new", client_id=c)
    ]
    history_path = write_input_file(
        tmp_path, "report_responses", old_rows, row_group_size=2
    )
    write_input_file(tmp_path, "report_responses", new_rows)
    current_ledger(inputs, output, "search")
    corrupt_row_group(history_path, 0)
    corrupt_row_group(history_path, 2)
    assert_rows(
        load_search(inputs, output, RUN_DATE).read().select("client_id", "date"),
        first_days.items(),
    )
