"""Tests for the physical plan properties that keep jobs efficient on large inputs."""

import re
from collections import Counter

import pytest

from sitetally.operators.joins import join_lookup
from sitetally.operators.sessions import build_sessions, enrich_hits_with_session
from sitetally.queries import listings, ranks, responses, search
from sitetally.streaming.job import session_settings
from tests.building import hit, write_inputs
from tests.comparing import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (
            search.search_device_report,
            ["EqualTo(device,mobile)", "GreaterThanOrEqual(ts,", "LessThan(ts,"],
            "page",
        ),
        (
            search.search_month_change,
            ["GreaterThanOrEqual(ts,", "LessThan(ts,"],
            "query",
        ),
        (
            ranks.keyword_rank_report,
            ["In(device_code", "In(engine_code"],
            "features_shown",
        ),
        (responses.segment_catalog, ["EqualTo(resource,segments)"], "category"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, query, pushed, unread
):
    plan = get_executed_plan(query(spark, data_dir))
    ((pushed_filters, read_schema),) = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    )
    assert all(predicate in pushed_filters for predicate in pushed)
    assert f"{unread}:" not in read_schema


def test_unskewed_sessions_require_one_shuffle(spark, tmp_path):
    hits = [hit("2021-01-01", session_id=n // 2) for n in range(10_000)]
    sessions_df = build_sessions(
        write_inputs(spark, tmp_path, web_hits=hits)["web_hits"]
    )
    assert get_executed_plan(sessions_df).count("Exchange") == 1


def test_bot_session_is_split_across_partitions_even_with_identical_timestamps(
    spark, tmp_path
):
    hits = [hit("2021-01-01", session_id=n if n % 3 else 0) for n in range(60_000)]
    hits_df = write_inputs(spark, tmp_path, web_hits=hits)["web_hits"]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            enrich_hits_with_session(hits_df)
            .selectExpr("spark_partition_id()", "session_id", "time_on_page")
            .collect()
        )
    bot_hits_per_partition = Counter(
        partition_id for partition_id, session_id, _ in rows if session_id == 0
    )
    assert bot_hits_per_partition.total() == 20_000
    assert max(bot_hits_per_partition.values()) < 5_000


@pytest.mark.parametrize(
    ("query", "steps"),
    [
        (search.top_queries, 1),
        (search.brand_term_demand, 1),
        (listings.listing_match_status, 2),
    ],
)
def test_python_udfs_run_once_per_row_in_arrow_batches(spark, data_dir, query, steps):
    assert (
        re.findall(r"\w+EvalPython", get_executed_plan(query(spark, data_dir)))
        == ["ArrowEvalPython"] * steps
    )


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.agg({"value": "max", "count": "max"})
        )
