from sitetally.operators import ranks
from sitetally.operators.registry import rank_entries
from sitetally.plans.log_reports import publish_rank_reports
from tests.building import (
    RUN_DATE,
    check,
    day,
    make_input_df,
    make_rank_entry,
    write_inputs,
)
from tests.comparing import assert_rows


def test_pending_periods_around_week_53(spark):
    registry = [
        make_rank_entry("2020-12-23", account_id="mid-week"),
        make_rank_entry("2021-1-3", account_id="current"),
        make_rank_entry(
            "2020-11-30",
            "monthly",
            account_id="any other frequency",
            extraction_frequency="Weekly",
        ),
        make_rank_entry("2020-12-23", account_id="mismatch", extraction_frequency=None),
        make_rank_entry("2020-02-30", account_id="impossible"),
        make_rank_entry(
            "2020-12-23", account_id="line break", sql_table_name="ranks\n"
        ),
    ]
    entries_df = rank_entries(
        make_input_df(spark, "rank_registry", registry * 2), day("2021-01-04")
    )
    assert_rows(
        entries_df.select(
            "account_id", "start_period", "end_period", "status", "first_day"
        ),
        [
            ("mid-week", 202052, 202053, "due", day("2020-12-28")),
            ("current", 202053, 202053, "current", None),
            ("any other frequency", 202011, 202012, "due", day("2020-12-01")),
            ("mismatch", 202012, 202012, "grain_mismatch", None),
            ("impossible", None, 202053, "bad_mark", None),
            ("line break", 202052, 202053, "bad_table", None),
        ],
    )


def test_spec_reports_apply_all_filters_and_reject_unknown_filters(
    spark, tmp_path, output
):
    filters = {
        "none": [],
        "domain": [["domain", "eq", "acme.example"]],
        "two domains": [
            ["domain", "eq", "acme.example"],
            ["domain", "eq", "rival.example"],
        ],
        "two engine lists": [
            ["search_engine", [[1, 34], [2, 35]]],
            ["search_engine", [[2, 35], [1, 35]]],
        ],
        "no engines": [["search_engine", []]],
        "unknown": [["domain", "ne", "rival.example"]],
        "not a list": {"domain": "acme.example"},
    }
    inputs = write_inputs(
        spark,
        tmp_path,
        rank_registry=[
            make_rank_entry("2021-01-18", spec={"filter": value}, account_id=name)
            for name, value in filters.items()
        ],
        rank_observations=[
            check("2021-01-24 23:59", rank=90),
            check("2021-01-25 00:00", rank=80),
            check("2021-01-31 23:59", rank=1, search_volume=5),
            check("2021-02-01 00:00", rank=70),
            check(
                "2021-01-26",
                rank=2,
                domain="rival.example",
                device_code=2,
                engine_code=35,
            ),
        ],
    )
    for _ in range(2):
        run = publish_rank_reports(inputs, output, RUN_DATE, "keyword")
        assert_rows(
            run.read().select("account_id", "rank", "search_volume"),
            [
                ("none", 1, None),
                ("none", 2, None),
                ("domain", 1, None),
                ("two engine lists", 2, None),
            ],
        )
    assert_rows(
        run.store.logged().select("account_id", "detail"),
        [("unknown", "unknown_filter"), ("not a list", "unknown_filter")],
    )


def test_spec_without_dataset_is_rejected(spark, tmp_path, output):
    registry = [make_rank_entry("2021-01-18", spec={"dataset": None})]
    observations = [check("2021-01-26", rank=2)]
    inputs = write_inputs(
        spark, tmp_path, rank_registry=registry, rank_observations=observations
    )
    run = publish_rank_reports(inputs, output, RUN_DATE, "keyword")
    assert_rows(run.read(), [])
    assert_rows(run.store.logged().select("detail"), [("unknown_dataset",)])


def test_group_measures_use_custom_rank_rules(spark):
    observations = [
        check("2021-01-04", rank=1, blended_rank=1, search_volume=100),
        check(
            "2021-01-04",
            rank=2,
            blended_rank=3,
            search_volume=100,
            features_shown=["local_3pack"],
            features_held=[None],
        ),
        check(
            "2021-01-05",
            keyword="shoes",
            features_shown=["local_3pack"],
            features_held=["news", "local_3pack", None],
        ),
    ]
    groups = [
        {"client_id": 1, "keyword": keyword, "keywordgroup": "feet"}
        for keyword in ("boots", "boots", "shoes")
    ]
    measures = ranks.group_measures(
        ranks.RankRules(click_curve=(5000, 2500), bands={1: (3, 3)})
    )
    report_df = ranks.build_weekly_group_report(
        make_input_df(spark, "rank_observations", observations),
        make_input_df(spark, "keyword_groups", groups),
        measures,
    )
    expected = {
        "keyword_count": 2,
        "avg_rank": 2.0,
        "est_visits": 25.0,
        "est_blended_visits": 0.0,
        "blended_pos_band_1": 1,
        "universal_all_p1_space": 1,
        "universal_local_3pack_p1_opportunity": 1,
    }
    assert_rows(report_df.select(*expected), [tuple(expected.values())])


def test_engine_filter_matches_exact_device_engine_pairs(spark):
    observations = [
        check("2021-01-04", device_code=device, engine_code=engine)
        for device in (1, 2, 3)
        for engine in (34, 35)
    ]
    filtered_df = ranks.filter_by_engine_pairs(
        make_input_df(spark, "rank_observations", observations), [(1, 34), (2, 35)]
    )
    assert_rows(filtered_df.select("device_code", "engine_code"), [(1, 34), (2, 35)])
