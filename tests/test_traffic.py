import random
from datetime import timedelta
from decimal import Decimal

import pytest

from sitetally.functions.conditions import Condition
from sitetally.operators.sessions import build_sessions
from sitetally.operators.traffic import traffic_report
from sitetally.operators.traffic_specs import TrafficSpec
from sitetally.plans.log_reports import read_catalog, report_traffic
from sitetally.queries import traffic, traffic_sql
from tests.building import RUN_DATE, at, day, make_input_df, hit, write_inputs
from tests.comparing import assert_matches_sql, assert_rows, connect_duckdb


def test_session_is_not_split_across_midnight_or_time_slices(spark, any_hot_keys):
    hits = [
        hit("2021-01-01 23:58:00", hit_type="event", page=None, device="mobile"),
        hit("2021-01-01 23:58:00", page="/tie", device="desktop"),
        hit("2021-01-01 23:58:01.900"),
        hit("2021-01-02 00:30:00", hit_type="goal", revenue=Decimal(50)),
        hit("2021-01-02 01:58:01.800"),
        hit(
            "2021-01-02 02:00:00",
            hit_type="transaction",
            revenue=Decimal("-3.50"),
            page="/bye",
        ),
    ]
    sessions_df = build_sessions(make_input_df(spark, "web_hits", hits * 2))
    assert_rows(
        sessions_df.select(
            "date",
            "device",
            "landing_page",
            "exit_page",
            "hit_count",
            "pageviews",
            "time_on_page",
            "revenue",
        ),
        [(day("2021-01-01"), "mobile", None, "/bye", 6, 3, 1 + 7199, Decimal("-3.50"))],
    )


@pytest.fixture(scope="module")
def robot_data(spark, tmp_path_factory):
    """Write skewed hits with ties, nulls and duplicates, half of them in a single multi-day session."""
    rng = random.Random(3)
    hits = [
        hit(
            at("2021-01-30") + timedelta(milliseconds=rng.randrange(900) * 300_700),
            client_id=1 if n % 2 else rng.choice([1, 2]),
            session_id=0 if n % 2 else rng.randrange(200),
            page=rng.choice(["/", "/a?x", "/a#y", None]),
            device=rng.choice(["mobile", "Mobile", None]),
            source=rng.choice(["search", None]),
            medium=rng.choice(["organic", "organic", "referral", None]),
            hit_type=rng.choice(["pageview", "event", "goal", "transaction"]),
            revenue=rng.choice([None, Decimal("9.99")]),
        )
        for n in range(2000)
    ]
    return write_inputs(
        spark, tmp_path_factory.mktemp("robot"), web_hits=hits + hits[:300]
    ).folder


@pytest.mark.parametrize(
    "name",
    [
        "traffic_sessions",
        "traffic_report_filtered",
        "traffic_report_segmented",
        "traffic_page_report",
        "traffic_monthly_rollup",
    ],
)
def test_time_sliced_sessions_match_reference_sql(
    spark, robot_data, any_hot_keys, name
):
    assert_matches_sql(
        getattr(traffic, name)(spark, robot_data),
        connect_duckdb(robot_data),
        getattr(traffic_sql, name.upper()),
    )


def test_segment_requires_single_hit_to_match_all_conditions(spark, any_hot_keys):
    hits = [
        hit(
            "2021-01-01 10:00",
            session_id=1,
            device="mobile",
            source="blog",
            medium="cpc",
        ),
        hit("2021-01-01 10:01", session_id=1, source="search", medium="referral"),
        hit("2021-01-01 10:00", session_id=2, device="mobile"),
        hit(
            "2021-01-01 10:01",
            session_id=2,
            device="desktop",
            source="blog",
            medium="referral",
        ),
        hit(
            "2021-01-01 10:00",
            session_id=3,
            device="desktop",
            source="blog",
            medium="referral",
        ),
    ]
    segment = tuple(
        Condition(*args)
        for args in [
            ("source", "eq", "blog"),
            ("medium", "eq", "referral"),
            ("device", "eq", "mobile"),
        ]
    )
    spec = TrafficSpec(
        dimensions=(), metrics=("sessions", "pageviews"), segment=segment
    )
    assert_rows(
        traffic_report(make_input_df(spark, "web_hits", hits), spec), [(1, 1, 2)]
    )


def definition(name, **overrides):
    return {
        "sql_table_name": name,
        "metrics": "ga:sessions",
        "dimensions": "ga:medium",
        **overrides,
    }


def test_validates_each_catalog_definition_independently(spark):
    catalog = [
        definition(
            "good",
            filters="ga:pagePath==/a==b; ga:date==20210201",
            segments="sessions::condition::ga:medium%3D%3Dcpc",
        ),
        definition("twice"),
        definition("twice", metrics="ga:bounces"),
        definition("metric", metrics="ga:users"),
        definition("filter", filters="ga:medium=@org"),
        definition("segment", segments="users::condition::ga:medium==cpc"),
    ]
    ((specs, errors),) = read_catalog(make_input_df(spark, "traffic_catalog", catalog))
    filters = (
        Condition("page", "eq", "/a==b"),
        Condition("date", "eq", day("2021-02-01")),
    )
    assert specs == {
        "good": TrafficSpec(
            ("medium",), ("sessions",), filters, (Condition("medium", "eq", "cpc"),)
        )
    }
    assert errors == {
        "twice": "conflicting definitions",
        "metric": "unknown name 'ga:users'",
        "filter": "unreadable condition 'ga:medium=@org'",
        "segment": "unreadable segment 'users::condition::ga:medium==cpc'",
    }


def test_catalog_reports_store_only_listed_columns_and_log_invalid_definitions(
    spark, tmp_path, output
):
    inputs = write_inputs(
        spark,
        tmp_path,
        traffic_catalog=[
            definition("media"),
            definition("broken", dimensions="ga:city"),
        ],
        traffic_registry=[
            {
                "client_id": 1,
                "account_profile": "p",
                "sql_table_name": name,
                "last_pull_date": "2021-01-31",
            }
            for name in ("media", "broken")
        ],
        web_hits=[
            hit("2021-01-31 23:59"),
            hit("2021-02-01 00:01"),
            hit("2021-02-01 09:00", session_id=2, medium="cpc"),
        ],
    )
    for _ in range(2):
        run = report_traffic(inputs, output, RUN_DATE)
        assert_rows(run.tables["media"].read(), [(1, day("2021-02-01"), "cpc", 1)])
    assert_rows(
        run.store.logged().select("client_id", "detail"),
        [(None, "unknown name 'ga:city'"), (1, "unknown_table")],
    )


def test_audience_reach_approximates_exact_distinct_count(spark, large_data_dir):
    exact_counts = connect_duckdb(large_data_dir).sql(
        """SELECT (client_id, grain, date_trunc(grain, ts)::DATE), count(DISTINCT visitor_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM web_hits WHERE visitor_id IS NOT NULL)
           GROUP BY 1"""
    )
    estimates = {
        tuple(row[:3]): row.visitors
        for row in traffic.approx_audience_reach(spark, large_data_dir).collect()
    }
    assert estimates == pytest.approx(dict(exact_counts.fetchall()), rel=0.04, abs=1)


def test_audience_reach_counts_distinct_non_null_visitors_per_period(
    spark, tmp_path, output
):
    hits = [
        hit("2020-12-31 23:59"),
        hit("2021-01-01 00:00"),
        hit("2021-01-01 00:00", visitor_id=2),
        hit("2021-01-02 00:00", visitor_id=None),
    ]
    data_dir = write_inputs(spark, tmp_path, web_hits=hits * 2).folder
    expected = [
        (1, "day", day("2020-12-31"), 1),
        (1, "day", day("2021-01-01"), 2),
        (1, "week", day("2020-12-28"), 2),
        (1, "month", day("2020-12-01"), 1),
        (1, "month", day("2021-01-01"), 2),
    ]
    for _ in range(2):
        assert_rows(traffic.approx_audience_reach(spark, data_dir, output), expected)
