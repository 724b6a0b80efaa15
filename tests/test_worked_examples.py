"""Tests that check reports on small inputs against hand-calculated results."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from sitetally.queries import crawl, cross_feed, ranks, registries, responses
from sitetally.queries import search as search_queries
from tests.building import (
    check,
    day,
    hit,
    listing,
    make_rank_entry,
    make_response,
    search,
    make_search_client,
    make_search_pull,
    write_inputs,
)
from tests.comparing import assert_rows

JAN_4 = day("2021-01-04")
FEB_1 = day("2021-02-01")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a query on them."""
    return lambda query, *args, **tables: query(
        spark, write_inputs(spark, tmp_path, **tables).folder, *args
    )


def make_crawl_errors_listing(*samples, **overrides):
    error_samples = [
        sample if isinstance(sample, dict) else {"pageUrl": sample}
        for sample in samples
    ]
    request = {"platform": "web", "category": "notFound"} | overrides
    return listing("crawl_errors", {"urlCrawlErrorSample": error_samples}, **request)


def test_segment_catalog_uses_latest_valid_listing(run):
    items = [
        {
            "id": "1",
            "segmentId": "s1",
            "name": "Buyers",
            "created": "May",
            "updated": "June",
        },
        {"updated": "June"},
    ]
    listings = [
        listing("segments", {"items": [{"id": "old"}]}, fetched_at="2021-01-01"),
        listing("segments", {"username": "ann", "items": items}),
        listing("segments", {"items": [{"id": "failed"}]}, http_status=500),
    ]
    assert_rows(
        run(responses.segment_catalog, list_responses=listings).drop(
            "kind", "type", "definition"
        ),
        [
            (1, 0, "ann", "1", "s1", "Buyers", "May", "June"),
            (1, 1, "ann", None, None, None, None, None),
        ],
    )


def test_account_catalog_lists_attributes_of_every_type(run):
    accounts = listing(
        "rank_accounts",
        {"accounts": [{"id": 42, "on": True}, {"note": None, "ids": [1, 34]}]},
    )
    assert_rows(
        run(responses.account_catalog, list_responses=[accounts]).select(
            "item_index", "attribute", "item_count", "value"
        ),
        [
            (0, "id", 2, "42"),
            (0, "on", 2, "true"),
            (1, "note", 2, None),
            (1, "ids", 2, "[1,34]"),
        ],
    )


def test_crawl_export_writes_one_csv_per_client_preserving_commas_quotes_and_unicode(
    run, output
):
    url = 'café/a,"b"\\世界'
    sample = {"pageUrl": url, "first_detected": "then", "last_crawled": "now"}
    run(
        crawl.crawl_error_report,
        output,
        list_responses=[
            make_crawl_errors_listing(sample),
            make_crawl_errors_listing("/x", client_id=2, category="other"),
        ],
    )
    headers = [
        "Error Category",
        "First Detected",
        "Last Crawled",
        "PageType",
        "pageUrl",
    ]
    for client_id, row in {
        1: ["notFound", "then", "now", "café", url],
        2: ["other", "", "", "", "/x"],
    }.items():
        (file,) = Path(output, "crawl_errors", f"client_id={client_id}").glob("*.csv")
        assert list(csv.reader(file.read_text(encoding="utf-8").splitlines())) == [
            headers,
            row,
        ]


def test_crawl_errors_are_summarized_by_page_type(run):
    samples = [
        {"pageUrl": "shop/a", "first_detected": ts}
        for ts in ("2021-01-31T23:00:00-02:00", "2021-01-30", "?")
    ]
    assert_rows(
        run(
            crawl.crawl_error_summary,
            list_responses=[make_crawl_errors_listing(*samples, "/b", {})],
        ).drop("client_id", "error_category"),
        [
            ("shop", 3, 1, day("2021-01-30"), 3.0),
            ("", 1, 1, None, None),
            (None, 1, 0, None, None),
        ],
    )


def test_malformed_listing_does_not_mark_crawl_errors_as_fixed(run):
    malformed = make_crawl_errors_listing() | {
        "body": '{"urlCrawlErrorSample":[]},"error":"quota"'
    }
    changes_df = run(
        crawl.crawl_error_changes,
        list_responses=[
            make_crawl_errors_listing("x"),
            make_crawl_errors_listing("a", "b"),
            make_crawl_errors_listing("b", "c"),
            malformed,
        ],
    )
    assert_rows(
        changes_df.select("page_url", "status"),
        [("a", "fixed"), ("b", "open"), ("c", "new")],
    )


def test_crawl_error_impact_joins_errors_to_traffic_by_path(run):
    impact_df = run(
        crawl.crawl_error_impact,
        list_responses=[
            make_crawl_errors_listing("a?x", "a", "b"),
            make_crawl_errors_listing("/a", category="soft404"),
        ],
        search_log=[search("2021-01-04", page="https://acme.example/a#top")] * 2,
        web_hits=[
            hit("2021-01-04", page="/a?y"),
            hit("2021-01-04", page="/a", hit_type="goal"),
        ],
    )
    assert_rows(
        impact_df,
        [(1, "/a", "notFound,soft404", 1, 10, 1), (1, "/b", "notFound", 0, 0, 0)],
    )


def test_joins_search_clicks_to_organic_sessions_on_landing_path(run):
    hits = [
        hit("2021-01-05", page="/?x", medium="organic"),
        hit("2021-01-05 01:00", hit_type="transaction", revenue=Decimal(5)),
        hit("2021-01-05", session_id=2, page="/b", medium="organic"),
        hit("2021-01-05", session_id=3, medium="cpc"),
    ]
    log = [search("2021-01-10 23:00", page="https://acme.example", clicks=4)]
    assert_rows(
        run(cross_feed.landing_page_search_traffic, search_log=log, web_hits=hits),
        [
            (1, JAN_4, "/", 4, 10, 1, 0, 1, Decimal("5.00"), 0.25),
            (1, JAN_4, "/b", 0, 0, 1, 1, 0, Decimal("0.00"), None),
        ],
    )


def test_scorecard_covers_closed_weeks_of_all_feeds(run):
    rank_checks = [
        check("2021-01-04", rank=10),
        check("2021-01-04", keyword="shoes", rank=1),
        check("2021-01-05", keyword="shoes", rank=11),
        check("2021-01-04", keyword="hats", domain="rival.example", rank=1),
    ]
    scorecard_df = run(
        cross_feed.client_weekly_scorecard,
        search_registry=[make_search_client(1, None)],
        search_log=[search("2021-01-04", client_id=2), search("2021-02-01")],
        web_hits=[hit("2021-01-06", hit_type="transaction", revenue=Decimal(7))],
        rank_observations=rank_checks,
    )
    assert_rows(
        scorecard_df,
        [
            (1, JAN_4, 1, Decimal("7.00"), 0, 0, 3, 1),
            (2, JAN_4, 0, Decimal("0.00"), 1, 10, 0, None),
        ],
    )


def test_untracked_queries_have_clicks_and_match_no_keyword(run):
    log = [
        search("2021-01-04", query=" BOOTS"),
        search("2021-01-04", query="Red  hats", position=4.0, impressions=30),
        search("2021-01-04", query="red hats"),
        search("2021-01-04", query="socks", clicks=0),
        search("2021-01-04", query="socks", client_id=2),
    ]
    untracked_df = run(
        cross_feed.untracked_queries,
        search_log=log,
        rank_observations=[check("2021-01-04")],
    )
    assert_rows(untracked_df, [(1, "red hats", 2, 40, 3.5, 2)])


def test_feed_coverage_flags_clients_without_registry_entries_or_data(run):
    coverage_df = run(
        cross_feed.client_feed_coverage,
        search_registry=[make_search_client(1, "2021-2-1")],
        search_log=[search("2021-01-04")] * 2,
        web_hits=[hit("2021-01-04")],
        rank_registry=[make_rank_entry("2021-02-30")] * 2,
    )
    assert_rows(
        coverage_df.drop("client_id"),
        [
            ("search", 1, 1, FEB_1, JAN_4, "ok"),
            ("traffic", 0, 1, None, JAN_4, "unregistered"),
            ("rank", 1, 0, None, None, "no_data"),
        ],
    )


def test_rows_received_two_or_more_days_after_event_date_are_late(run):
    log = [
        search("2021-01-04 23:00", received_at=ts)
        for ts in ("2021-01-05 23:59", "2021-01-06", "2021-01-09")
    ]
    assert_rows(
        run(
            cross_feed.late_data_loss, search_log=log * 2, web_hits=[hit("2021-01-04")]
        ),
        [("search", 1, 3, 2, 2 / 3, 1, 5), ("traffic", 1, 1, 0, 0.0, 0, 0)],
    )


def test_coverage_gaps_are_consecutive_days_without_complete_pull(run):
    pulls = [
        *make_search_pull(1, "2021-01-28"),
        make_search_pull(2, "2021-01-29", "/a")[0],
        *make_search_pull(3, "2021-01-31", "/a"),
    ]
    assert_rows(
        run(responses.load_coverage_gaps, report_responses=pulls).drop(
            "feed", "client_id", "sql_table_name"
        ),
        [
            (day("2021-01-29"), day("2021-01-30"), 2, 1),
            (FEB_1, day("2021-02-02"), 2, 0),
        ],
    )


def test_failure_rates_count_distinct_attempts_by_reason(run):
    attempts = [
        make_response(1, 0, body, http_status=status)
        for body, status in [(None, None), ("{}", 429), ("", 200), ("{", 200)]
    ]
    assert_rows(
        run(
            responses.fetch_failure_rates,
            report_responses=[*attempts, *attempts, make_response(1, 5, {})],
        ),
        [("search", day("2021-02-03"), 5, 2, 1, 1, 1, 1, 0.8)],
    )


def test_monthly_rank_uses_latest_check_on_listed_engine(run):
    rank_checks = [
        check("2021-01-04", rank=3, search_volume=9),
        check("2021-01-31 23:59", search_volume=8),
        check("2021-02-01", rank=5),
        check("2021-02-01", rank=1, engine_code=99),
    ]
    assert_rows(
        run(ranks.keyword_rank_report, rank_observations=rank_checks).select(
            "month_start", "rank", "search_volume"
        ),
        [(day("2021-01-01"), None, 8), (FEB_1, 5, None)],
    )


def test_rank_distribution_at_page_and_band_boundaries(run):
    boundary_ranks = [None, 1, 2, 5, 6, 10, 11, 15, 16, 20, 21, 30, 31, 100, 101]
    distribution_df = run(
        ranks.rank_distribution,
        rank_observations=[
            check("2021-01-04", keyword=str(n), rank=n, blended_rank=n)
            for n in boundary_ranks
        ],
        keyword_groups=[
            {"client_id": 1, "keyword": str(n), "keywordgroup": "All"}
            for n in boundary_ranks * 2
        ],
    )
    assert_rows(
        distribution_df,
        [(1, "acme.example", "All", 1, 34, JAN_4, 5, 4, 2, 5, 4, 2, 2, 2, 2)],
    )


def test_rank_movement_compares_consecutive_weeks(run):
    rank_by_week = {
        "2020-12-07": 9,
        "2020-12-21": None,
        "2020-12-28": 8,
        "2021-01-04": 3,
        "2021-01-11": 4,
        "2021-01-18": None,
    }
    movement_df = run(
        ranks.rank_movement,
        rank_observations=[check(ts, rank=rank) for ts, rank in rank_by_week.items()],
    )
    assert_rows(
        movement_df.select("week_key", "previous_rank", "gain", "status"),
        [
            (202050, None, None, "unchecked"),
            (202052, None, None, "unchecked"),
            (202053, None, None, "entered"),
            (202101, 8, 5, "up"),
            (202102, 3, -1, "down"),
            (202103, 4, None, "dropped"),
        ],
    )


def test_share_of_voice_ties_domains_with_equal_visits(run):
    domains = [("a", 1, 10), ("b", 10, 1000), ("c", 11, 500)]
    rank_checks = [
        check("2021-01-04", domain=domain, rank=rank, search_volume=volume)
        for domain, rank, volume in domains
    ]
    assert_rows(
        run(ranks.share_of_voice, rank_observations=rank_checks).drop(
            "client_id", "week_start"
        ),
        [("a", 3.0, 0.5, 1), ("b", 3.0, 0.5, 1), ("c", 0.0, 0.0, 3)],
    )


def test_spec_columns_are_sorted_before_renaming(run):
    spec = {
        "dimension": ["domain_a", "domain:raw_name", "domainB", None],
        "measures": ["rank", "rank"],
    }
    registry = [make_rank_entry(None, spec=spec), make_rank_entry(None, account_id="b")]
    columns_df = run(registries.rank_spec_columns, rank_registry=registry).filter(
        "account_id = 'a' AND ordinal > 3"
    )
    assert_rows(
        columns_df.select("ordinal", "role", "column_name", "in_all_specs"),
        [
            (4, "lineage", "account_id", True),
            (5, "dimension", "domain_raw_name", False),
            (6, "dimension", "domainB", False),
            (7, "dimension", "domain_a", False),
            (8, "measure", "rank", True),
        ],
    )


def test_cube_totals_match_across_grouping_sets(run):
    log = [
        search("2021-01-04"),
        search(
            "2021-01-05",
            device=None,
            query=None,
            clicks=3,
            impressions=30,
            position=6.0,
        ),
    ]
    assert_rows(
        run(search_queries.search_dimension_cube, search_log=log * 2).drop(
            "client_id", "week_start"
        ),
        [
            ("total", None, None, 4, 40, 0.1, 5.0, 1),
            ("page", None, "/", 4, 40, 0.1, 5.0, 1),
            ("device", "mobile", None, 1, 10, 0.1, 2.0, 1),
            ("device", None, None, 3, 30, 0.1, 6.0, 0),
            ("device_page", "mobile", "/", 1, 10, 0.1, 2.0, 1),
            ("device_page", None, "/", 3, 30, 0.1, 6.0, 0),
        ],
    )


def test_month_change_compares_pages_across_last_two_closed_months(run):
    log = [search("2020-12-31 23:00", page=page) for page in ("/up", "/lost")]
    log += [search("2021-01-01", page=page, clicks=3) for page in ("/up", "/new")] + [
        search("2021-02-01", page="/lost")
    ]
    assert_rows(
        run(search_queries.search_month_change, search_log=log).select(
            "page", "position", "click_change", "status"
        ),
        [("/up", 2.0, 2, "up"), ("/new", 2.0, 3, "new"), ("/lost", None, -1, "lost")],
    )


def test_competing_pages_require_at_least_twenty_percent_of_impressions(run):
    log = [
        search("2021-01-04", page=page, impressions=n)
        for page, n in {"/c": 41, "/b": 20, "/a": 20, "/d": 19}.items()
    ]
    competing_df = run(
        search_queries.competing_pages,
        search_log=[*log, search("2021-01-04", query="alone")],
    )
    assert_rows(competing_df, [(1, "boots", 3, 100, "/c", "/a", 0.41)])


def test_query_can_have_both_local_and_question_intent(run):
    log = [
        search("2021-01-04", query=query)
        for query in ("Where NEAR", "hours", "hours?", "boots", None)
    ]
    assert_rows(
        run(search_queries.page_intent_mix, search_log=log),
        [(1, "/", 4, 40, 2, 20, 1, 10, 0.5, 0.25)],
    )


def test_frequent_words_count_once_per_row(run):
    log = [
        search("2021-01-04", query=f"Near near {'why' if n < 10 else ''} rare{n}")
        for n in range(1_000)
    ]
    frequent_words_df = run(
        search_queries.approx_frequent_query_words, search_log=log + log[:5]
    )
    assert_rows(frequent_words_df, [("near", 1_000, "local"), ("why", 10, "question")])


def test_key_file_extension_is_appended_before_lowercasing(run):
    entry = {
        "sql_table_name": "views",
        "account_profile": " WP-5-1=77\n",
        "url": "http://a//",
    }
    registry = [
        entry | {"client_id": n, "key_name": name}
        for n, name in enumerate(["Key", "Key.p12", "Key.P12", None])
    ]
    assert_rows(
        run(registries.traffic_client_setup, traffic_registry=registry).select(
            "key_file", "site_url", "view_id"
        ),
        [
            (name, "http://a/", "77")
            for name in ("key.p12", "key.p12", "key.p12.p12", None)
        ],
    )


def test_registry_scan_shows_raw_and_parsed_watermarks(run):
    scan_df = run(
        registries.registry_scan,
        search_registry=[make_search_client(1, "2021-2-1")],
        rank_registry=[make_rank_entry("?")] * 2,
    )
    assert_rows(
        scan_df,
        [
            ("search", 1, None, "search_pages", "2021-2-1", FEB_1, 2, 1),
            ("rank", 1, "a", "ranks", "?", None, None, 2),
        ],
    )


def test_catalog_scan_counts_registry_entries_per_valid_report(run):
    definition = {"dimensions": "ga:date", "metrics": "ga:sessions, ga:bounces"}
    scan_df = run(
        registries.report_catalog_scan,
        traffic_catalog=[
            definition | {"sql_table_name": name, "filters": filters}
            for name, filters in ["a0", "b0", "bx"]
        ],
        rank_registry=[
            make_rank_entry(None),
            make_rank_entry(None, client_id=2),
            make_rank_entry(None, client_id=3, spec_json="{"),
        ],
    )
    assert_rows(
        scan_df.select(
            "feed",
            "sql_table_name",
            "grain",
            "dimensions",
            "measures",
            "filters",
            "entry_count",
        ),
        [
            (
                "traffic",
                "a",
                "daily",
                ["ga:date"],
                ["ga:sessions", "ga:bounces"],
                None,
                0,
            ),
            ("rank", "ranks", "weekly", ["keyword", "time"], ["rank"], None, 2),
        ],
    )
