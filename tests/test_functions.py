import random
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sitetally.functions import dates, html, json, listings, similarity, text, urls
from sitetally.functions.conditions import Condition
from sitetally.naming import sanitize_folder_name, make_unique_column_names
from tests import brute_force
from tests.building import card, day
from tests.comparing import assert_rows


def assert_maps(spark, function, cases, data_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", function(col("value"))).collect()) == cases


def test_parse_typed_date_accepts_only_valid_complete_dates(spark):
    valid = {
        "2021-01-25": day("2021-01-25"),
        "2021-1-5": day("2021-01-05"),
        "2020-02-29": day("2020-02-29"),
    }
    invalid = [
        "2021-02-30",
        "1/5/2021",
        " 2021-01-05",
        "2021-01-05\n",
        "2021-01-05T00",
        "2021-01",
        "0000-01-01",
        "",
        None,
    ]
    assert_maps(spark, dates.parse_typed_date, valid | dict.fromkeys(invalid))


def test_iso_timestamps_convert_to_utc_dates(spark):
    cases = {
        "2021-01-05T23:30:00.000Z": day("2021-01-05"),
        "2021-01-05T23:30:00-02:00": day("2021-01-06"),
        "2021-01-05T00:15+0030": day("2021-01-04"),
        "2021-01-05T00:15:00": day("2021-01-05"),
        "2021-01-05": day("2021-01-05"),
        **dict.fromkeys(
            [
                "2021-02-30T00:00:00Z",
                "2021-01-05T25:00:00Z",
                "2021",
                "yesterday",
                "",
                None,
            ]
        ),
    }
    assert_maps(
        spark, lambda value: dates.utc_date(dates.parse_iso_timestamp(value)), cases
    )


def test_period_keys_follow_iso_calendar_and_map_to_period_start(spark):
    days = [date(1998, 12, 20) + timedelta(days=n) for n in range(0, 12_000, 3)]
    day_col = col("day")
    weekly = lit(dates.WEEKLY)
    monthly = lit(dates.MONTHLY)
    period_keys_df = spark.createDataFrame([(d,) for d in days], "day date").select(
        day_col,
        dates.period_key(day_col, weekly).alias("week"),
        dates.period_key(day_col, monthly).alias("month"),
    )
    assert_rows(
        period_keys_df.select(
            "*",
            dates.period_start(col("week"), weekly),
            dates.period_start(col("month"), monthly),
        ),
        [
            (
                d,
                int(f"{d:%G%V}"),
                int(f"{d:%Y%m}"),
                d - timedelta(days=d.weekday()),
                d.replace(day=1),
            )
            for d in days
        ],
    )


@pytest.mark.parametrize(
    ("grain", "cases"),
    [
        (
            dates.WEEKLY,
            {
                202053: day("2020-12-28"),
                202501: day("2024-12-30"),
                202153: None,
                202100: None,
                202199: None,
            },
        ),
        (
            dates.MONTHLY,
            {
                202402: day("2024-02-01"),
                202113: None,
                202100: None,
                20211: None,
                10**15: None,
                -202101: None,
            },
        ),
    ],
)
def test_period_start_is_null_for_invalid_keys(spark, grain, cases):
    assert_maps(spark, lambda key: dates.period_start(key, lit(grain)), cases, "bigint")


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"read_to_end": false}',
    ]
    # Synthetic cases covering the kinds of malformed JSON that a lenient parser accepts.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}}',
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": [1,,2]}',
        '{"a": {"b": 1}',
        '{"a": "b',
    ]
    non_objects = ["[]", "3", '"{}"', "null", "<html>", "", None]
    assert_maps(
        spark,
        json.is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(malformed + non_objects, False),
    )


def test_parses_numbers_in_decimal_and_scientific_notation(spark):
    invalid_cases = dict.fromkeys(
        ["n/a", "", "-", "NaN", "Infinity", "1d", "0x10", None]
    )
    assert_maps(
        spark, json.to_double, {"3": 3.0, "-.5": -0.5, "1.2E3": 1200.0, **invalid_cases}
    )
    integer_cases = {
        "3": 3,
        "3.0": 3,
        "1.2E7": 12_000_000,
        "9007199254740993": 9007199254740993,
        "3.5": None,
        "1e30": None,
    }
    assert_maps(spark, json.to_whole, integer_cases | invalid_cases)


def test_term_normalizes_only_case_and_ascii_whitespace(spark):
    assert_maps(
        spark,
        text.term,
        {
            " Red\t BOOTS\n": "red boots",
            "Café\xa0Bar?": "café\xa0bar?",
            " ": "",
            None: None,
        },
    )


def test_extracts_path_page_type_and_domain_from_urls(spark):
    path_cases = {
        "https://a.example/X/?q=1#top": "/X/",
        "http://a.example": "/",
        "http://a.example?q=/x": "/",
        "": "/",
        None: None,
    }
    assert_maps(spark, urls.page_path, path_cases | {"rooms/a#b": "rooms/a"})
    assert_maps(
        spark, urls.rooted_path, path_cases | {"rooms/a#b": "/rooms/a", "//x": "//x"}
    )
    assert_maps(
        spark, urls.page_type, {"hotels/x/y": "hotels", "/x": "", "x": "x", None: None}
    )
    assert_maps(
        spark,
        urls.site_domain,
        {
            "https://www.a.example/": "a.example",
            "http://shop.www.b.example": "shop.www.b.example",
        },
    )


def test_clean_name_removes_only_first_occurrence_of_each_noise_token(spark):
    cases = {
        "Hotel A & B - Hotel": "A &amp; B Hotel",
        "HOTEL A-B": "HOTEL A-B",
        "\ta\xa0/ \\ !\n! hotel ": "a !",
        "- -": "-",
        "Hotel": "",
        None: None,
    }
    assert_maps(spark, listings.clean_name, cases)


def test_diamond_rating_is_selected_by_precedence_not_position(spark):
    cases = {
        card("A", ("black", 5), ("red", 1)): "Red Diamond Award: 1",
        card("A", ("black", 2), ("black", 50)): "Black Diamond Award: 5",
        card("A", ("gold", 3), ("red", 0), ("RED", 4)): "No Diamond Award Found",
        "rs_icon rs_diamond_red rs_diéamond_red--3": "Red Diamond Award: 3",
        None: None,
    }
    assert_maps(spark, listings.diamond_rating, cases)


@pytest.mark.parametrize(
    ("page", "contents"),
    [
        ('<div class="a x b"><div>in</div>&amp;</div>out', ["<div>in</div>&amp;"]),
        ("<DIV CLASS=x>upper</Div ><p class='x'>single</p>", ["upper", "single"]),
        (
            '<p class="x_list xx X">no</p><p data-class="x" title=\'class="x"\'>no</p>',
            [],
        ),
        (
            '<!-- <p class="x">no</p> --><script>"<p class=x>no</p>"</script><style><p class=x></style>',
            [],
        ),
        (
            '<p title="<b class=x> a > b" class="x">yes<!-- </p> --><i title="</p>"></p>',
            ['yes<!-- </p> --><i title="</p>">'],
        ),
        (
            '<p class="x">outer<p class="x">inner</p></p>',
            ['outer<p class="x">inner</p>', "inner"],
        ),
        ('<p class="x">1 < 2 and cut <b title="', ['1 < 2 and cut <b title="']),
        ('<p class="x"', []),
    ],
)
def test_html_class_selection_matches_browser_behavior(page, contents):
    assert list(html.iter_inner_html(page, ["x"])) == contents


def test_unterminated_tags_are_parsed_in_linear_time():
    assert list(html.iter_inner_html("<a x " * 200_000, ["x"])) == []


short_texts = st.text("abc é🏕", max_size=14)


@given(short_texts, short_texts)
def test_lcs_scores_match_brute_force(left, right):
    def compute_score(lcs_length, total_length):
        return (
            (400 * lcs_length + total_length) // (2 * total_length) if lcs_length else 0
        )

    assert compute_score(
        similarity.lcs_length(left, right), len(left) + len(right)
    ) == brute_force.ratio(left, right)
    window_size = min(len(left), len(right))
    assert compute_score(
        similarity.best_window_lcs_length(left, right), 2 * window_size
    ) == brute_force.partial(left, right)


def test_all_similarity_scorers_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aAbc1é料🏕 _-", k=rng.choice([0, 1, 3, 8, 20, 70])))
        for _ in range(600)
    ]
    pairs = [
        *zip(texts[::2], texts[1::2]),
        ("Grand Plaza", "Plaza Grand"),
        ("a a b", "b a"),
        ("!!", "!!"),
    ]
    score_cols = [
        scorer(col("left"), col("right")) for scorer in similarity.SCORERS.values()
    ]
    scored_df = spark.createDataFrame(
        [*pairs, (None, "a")], "left string, right string"
    ).select("*", *score_cols)
    assert_rows(
        scored_df,
        [
            *((*pair, *brute_force.similarity_scores(*pair)) for pair in pairs),
            (None, "a", 0, 0, 0, 0),
        ],
    )
    assert brute_force.similarity_scores("Grand Plaza", "Plaza Grand") == (
        45,
        45,
        100,
        100,
    )


def test_unknown_condition_operators_are_rejected():
    with pytest.raises(ValueError, match="unknown operator"):
        Condition("medium", "resembles", "organic")


@given(st.text())
def test_sanitize_folder_name_prevents_path_traversal(name):
    folder = sanitize_folder_name(name)
    assert folder[0].isalnum() and folder.replace("_", "").replace("-", "").isalnum()


def test_column_names_are_sanitized_and_unique():
    assert make_unique_column_names(["ga:date", "ga.date", "DATE", ""], ["date"]) == [
        "ga_date",
        "ga_date_",
        "DATE_",
        "_",
    ]
