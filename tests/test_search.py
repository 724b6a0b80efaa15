import random
from datetime import timedelta
from fractions import Fraction
from functools import cache

import pytest

from sitetally.operators.classify import classify_queries
from sitetally.operators.search import add_pagination_columns
from sitetally.queries import cross_feed, cross_feed_sql, search, search_sql
from tests import brute_force
from tests.building import (
    at,
    check,
    day,
    make_input_df,
    read_rows,
    make_search_client,
    write_inputs,
)
from tests.building import search as logged
from tests.comparing import assert_matches_sql, assert_rows, connect_duckdb


def make_edge_case_tables():
    """Build search tables with nulls, ties, duplicates, empty and non-ASCII queries, zero impressions and unknown clients."""
    rng, rows = random.Random(10), []
    queries = [
        None,
        "",
        " ",
        "ACME",
        "acne near\tme",
        "why acme?",
        "旅館 🏕",
        "café\xa0roma",
        *"abcdefghijkl",
    ]
    for _ in range(600):
        impressions = rng.choice([0, 1, 1, 40])
        metrics = {
            "clicks": rng.randint(0, impressions),
            "position": rng.choice([1, 1.5, 2.49, 7, 90]) if impressions else 0,
        }
        rows.append(
            logged(
                at("2020-12-27") + timedelta(hours=rng.randrange(240)),
                client_id=rng.choice([1, 1, 1, 2, 3]),
                query=rng.choice(queries),
                device=rng.choice(["mobile", "Mobile", None]),
                impressions=impressions,
                **metrics,
            )
        )
    registry = [
        make_search_client(
            1, None, name="Acme", additional_branded_keyword="CAFÉ ROMA"
        ),
        make_search_client(2, None, additional_branded_keyword=""),
        make_search_client(4, None, name="Quiet", additional_branded_keyword="QUIET"),
    ]
    return {"search_log": rows + rows[:100], "search_registry": registry}


@pytest.fixture(scope="module", params=["sample tables", "odd rows"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample tables":
        return data_dir
    return write_inputs(
        spark, tmp_path_factory.mktemp("search"), **make_edge_case_tables()
    ).folder


@pytest.fixture(scope="module")
def log(folder):
    return brute_force.deduplicate(read_rows(folder, "search_log"), "log_id")


@pytest.fixture(scope="module")
def class_of(folder):
    brand_terms = {
        row["client_id"]: (row["name"], row["additional_branded_keyword"])
        for row in read_rows(folder, "search_registry")
    }
    return cache(
        lambda client_id, query: brute_force.classify_query(
            query, brand_terms.get(client_id, ())
        )
    )


def test_query_classification_edge_cases(spark):
    registry_df = make_input_df(
        spark,
        "search_registry",
        [
            make_search_client(1, None, name="Acme"),
            make_search_client(2, None, additional_branded_keyword=""),
        ],
    )
    expected = [
        (1, "acne", 75, "Branded", 0, 0),
        (1, "WHERE is\tmy ACME bank", 100, "Branded", 1, 1),
        (1, "none", 25, "Not Branded", 0, 0),
        (2, "hours? nearby\xa0open", 0, "Not Branded", 0, 0),
        (2, "", 0, "Not Branded", 0, 0),
        (3, "acme atm", 0, "Not Branded", 1, 0),
    ]
    queries_df = spark.createDataFrame(
        [row[:2] for row in expected], "client_id bigint, query string"
    )
    assert_rows(classify_queries(queries_df, registry_df), expected)


def test_query_classification(spark, folder, log, class_of):
    query_keys = {
        (row["client_id"], row["query"]) for row in log if row["query"] is not None
    }
    assert_rows(
        search.query_classification(spark, folder),
        [(*key, *class_of(*key)) for key in query_keys],
    )


def test_brand_share_weekly(spark, folder, log, class_of):
    def get_brand_class(row):
        return (
            "Hidden"
            if row["query"] is None
            else class_of(row["client_id"], row["query"])[1]
        )

    def get_client_week(row):
        return row["client_id"], row["ts"].date() - timedelta(row["ts"].weekday())

    expected = []
    for client_week, rows in brute_force.grouped(log, get_client_week).items():
        total_clicks = sum(row["clicks"] for row in rows)
        for brand_class, class_rows in brute_force.grouped(
            rows, get_brand_class
        ).items():
            metrics = brute_force.compute_search_metrics(class_rows)
            expected.append(
                (
                    *client_week,
                    brand_class,
                    *metrics,
                    metrics[0] / total_clicks if total_clicks else None,
                )
            )
    assert_rows(search.brand_share_weekly(spark, folder), expected)


def test_brand_term_demand(spark, folder, log):
    expected = []
    rows_by_client = brute_force.grouped(
        (row for row in log if row["query"] is not None), lambda row: row["client_id"]
    )
    for client in read_rows(folder, "search_registry"):
        for term in {
            term.lower()
            for term in (client["name"], client["additional_branded_keyword"])
            if term is not None
        }:
            rows = [
                row
                for row in rows_by_client[client["client_id"]]
                if brute_force.token_set(term, row["query"]) >= 75
            ]
            queries = {row["query"] for row in rows}
            fuzzy_match_count = sum(
                brute_force.token_set(term, query) < 100 for query in queries
            )
            expected.append(
                (
                    client["client_id"],
                    term,
                    len(queries),
                    fuzzy_match_count,
                    *brute_force.compute_search_metrics(rows)[:2],
                )
            )
    assert_rows(search.brand_term_demand(spark, folder), expected)


def test_top_queries(spark, folder, log, class_of):
    def get_group_key(row):
        return (
            row["client_id"],
            row["ts"].date().replace(day=1),
            class_of(row["client_id"], row["query"])[1],
        )

    expected = []
    for group_key, rows in brute_force.grouped(
        (row for row in log if row["query"] is not None), get_group_key
    ).items():
        totals = [
            (query, *brute_force.compute_search_metrics(query_rows))
            for query, query_rows in brute_force.grouped(
                rows, lambda r: r["query"]
            ).items()
        ]
        top_totals = sorted(totals, key=lambda total: (-total[1], -total[2], total[0]))[
            :10
        ]
        expected += [
            (*group_key, rank, *total) for rank, total in enumerate(top_totals, 1)
        ]
    assert_rows(search.top_queries(spark, folder), expected)


def test_position_quantiles_are_within_error_bound(spark, folder, log):
    groups = brute_force.grouped(
        (row for row in log if row["impressions"]),
        lambda row: (row["client_id"], row["device"]),
    )
    estimates = search.approx_position_quantiles(spark, folder).collect()
    assert {(row.client_id, row.device) for row in estimates} == groups.keys()
    for client_id, device, total, *positions in estimates:
        rows = groups[client_id, device]
        assert total == sum(row["impressions"] for row in rows)
        for quantile, position in zip((0.1, 0.5, 0.9), positions):
            assert position in {row["position"] for row in rows}
            assert (
                sum(row["impressions"] for row in rows if row["position"] < position)
                / total
                <= quantile + 0.005
            )
            assert (
                sum(row["impressions"] for row in rows if row["position"] <= position)
                / total
                >= quantile
            )


def test_click_curves_match_isotonic_min_max_formula(spark, folder, log, output):
    expected = []
    valid_rows = (
        row for row in log if row["impressions"] and row["device"] is not None
    )
    for device, rows in brute_force.grouped(
        valid_rows, lambda row: row["device"]
    ).items():
        rows_by_rank = brute_force.grouped(
            rows, lambda row: int(Fraction(row["position"]) + Fraction(1, 2))
        )
        ranks = sorted(rows_by_rank)
        clicks, impressions = zip(
            *(
                brute_force.compute_search_metrics(rows_by_rank[rank])[:2]
                for rank in ranks
            )
        )
        for i, rank in enumerate(ranks):
            fitted_ctr = min(
                max(
                    sum(clicks[a:b]) / sum(impressions[a:b])
                    for b in range(i + 1, len(ranks) + 1)
                )
                for a in range(i + 1)
            )
            expected.append(
                (
                    device,
                    rank,
                    clicks[i],
                    impressions[i],
                    clicks[i] / impressions[i],
                    fitted_ctr,
                )
            )
    assert_rows(search.click_curve_fit(spark, folder, output), expected)
    assert "basis_points" in spark.read.parquet(f"{output}/models/click_curves").columns


def test_page_click_shortfall_uses_per_device_click_curve(spark, tmp_path):
    rows = [
        logged("2021-01-01", page="/dull", position=1.2, clicks=30, impressions=100),
        logged("2021-01-01", page=None, position=1.0, clicks=70, impressions=100),
        logged("2021-01-01", page="/deep", position=9.0, clicks=0, impressions=50),
        logged(
            "2021-01-01",
            page="/desk",
            position=1.0,
            clicks=2,
            impressions=10,
            device="desktop",
        ),
        logged("2021-01-01", page="/nowhere", device=None),
        logged("2021-01-01", page="/unseen", position=0.0, clicks=0, impressions=0),
    ]
    assert_rows(
        search.page_click_shortfall(
            spark, write_inputs(spark, tmp_path, search_log=rows * 2).folder
        ),
        [
            (1, "/dull", 100, 30, 50.0, -4.0),
            (1, "/deep", 50, 0, 0.0, None),
            (1, "/desk", 10, 2, 2.0, 0.0),
        ],
    )


def test_pagination_covers_each_row_of_large_report_once(spark):
    report_df = spark.range(12_001).selectExpr(
        "if(id < 12000, 1, 2) AS client_id", "nullif(id, 0) AS place"
    )
    expected = [(1, n, n - n % 5000, 12_000, n or None) for n in range(12_000)] + [
        (2, 0, 0, 1, 12_000)
    ]
    assert_rows(add_pagination_columns(report_df, ["place"]), expected)


def test_incremental_report_weights_positions_and_resumes_from_watermark(
    spark, tmp_path, output
):
    rows = [
        logged("2021-01-31 23:59:59"),
        logged("2021-02-01 00:00", clicks=1, impressions=10, position=2.0),
        logged("2021-02-01 23:00", clicks=0, impressions=30, position=6.0, query=None),
        logged("2021-02-01 12:00", page=None),
        logged("2021-02-02 12:00", clicks=0, impressions=0, position=0.0),
        logged("2021-02-03 00:00"),
    ]
    input_dir = write_inputs(
        spark,
        tmp_path,
        search_log=rows * 2,
        search_registry=[make_search_client(1, "2021-1-31")],
    ).folder
    first_day_row = (
        1,
        "auto",
        day("2021-02-02"),
        day("2021-02-01"),
        "/",
        1,
        40,
        0.025,
        5.0,
    )
    second_day_row = (
        1,
        "auto",
        day("2021-02-03"),
        day("2021-02-02"),
        "/",
        0,
        0,
        None,
        None,
    )
    assert_rows(
        search.search_incremental_report(spark, input_dir, day("2021-02-02"), output),
        [first_day_row],
    )
    for _ in range(2):
        assert_rows(
            search.search_incremental_report(
                spark, input_dir, day("2021-02-03"), output
            ),
            [first_day_row, second_day_row],
        )


def test_topic_clusters_are_connected_components_per_client(spark, tmp_path):
    chain_rows = [
        logged("2021-01-01", query=f"q{n}", page=f"/{n + offset}")
        for n in range(60)
        for offset in (0, 1)
    ]
    disconnected_rows = [
        logged("2021-01-01", query="q0", page="/0", client_id=2),
        logged("2021-01-01", query="unseen", page="/0", clicks=0, impressions=0),
    ]
    input_dir = write_inputs(
        spark, tmp_path, search_log=chain_rows + disconnected_rows
    ).folder
    topics_df = search.query_topic_clusters(spark, input_dir)
    assert_matches_sql(
        topics_df, connect_duckdb(input_dir), search_sql.QUERY_TOPIC_CLUSTERS
    )
    assert_rows(
        topics_df.drop("query").distinct(),
        [(1, "q0", 60), (2, "q0", 1), (1, "unseen", 1)],
    )


def test_as_of_join_uses_latest_rank_on_or_before_search_date(spark, tmp_path):
    input_dir = write_inputs(
        spark,
        tmp_path,
        search_registry=[make_search_client(1, None)],
        search_log=[
            logged(f"2021-01-0{n} 01:00", query=" Boots ", device="desktop")
            for n in (1, 2, 3, 9)
        ],
        rank_observations=[
            check("2021-01-02 08:00", rank=9),
            check("2021-01-02 23:00", rank=4, engine_code=35, keyword="BOOTS"),
            check("2021-01-03 08:00", rank=1, domain="rival.example"),
            check("2021-01-05 08:00", rank=None),
        ],
    ).folder
    comparison_df = cross_feed.keyword_rank_vs_search(spark, input_dir)
    assert_matches_sql(
        comparison_df, connect_duckdb(input_dir), cross_feed_sql.KEYWORD_RANK_VS_SEARCH
    )
    assert_rows(
        comparison_df.selectExpr("day(date)", "day(observed_date)", "rank"),
        [(2, 2, 4), (3, 2, 4), (9, 5, None)],
    )
