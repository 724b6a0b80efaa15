"""Tests for the ML models, evaluated on held-out data."""

from statistics import mean

import pytest
from pyspark.ml import PipelineModel

from sitetally.models.click_curve import (
    get_click_curve,
    falling_rates,
    fit_click_curves,
)
from sitetally.models.conversion import conversion_examples, score_sessions
from sitetally.models.keyword_groups import classify_keywords, suggest_groups
from sitetally.models.listing_match import (
    train_and_score_matches,
    match_examples,
    score_matches,
)
from sitetally.queries import listings, ranks, traffic
from sitetally.sources.inputs import Inputs
from tests import brute_force
from tests.building import (
    card,
    check,
    fetch,
    make_input_df,
    hit,
    location,
    read_rows,
    search,
    write_inputs,
)
from tests.comparing import assert_rows


def test_isotonic_fit_pools_increasing_rates():
    assert falling_rates([5, 1, 9, 0], [10, 10, 30, 5]) == [0.5, 0.25, 0.25, 0.0]


def test_fitted_click_curve_is_usable_for_visit_estimates(spark):
    log_rows = [
        search("2021-01-01", position=1.49, clicks=3),
        search("2021-01-01", position=2.5, clicks=1),
    ]
    assert get_click_curve(
        fit_click_curves(make_input_df(spark, "search_log", log_rows)), "mobile", 4
    ) == (3000, 1000, 1000, 0)


@pytest.mark.parametrize(
    ("folder", "accuracy"), [("data_dir", 0.5), ("large_data_dir", 0.8)]
)
def test_suggested_groups_match_held_out_labels(request, spark, folder, accuracy):
    folder = request.getfixturevalue(folder)
    labels = {
        tuple(row.values())
        for row in read_rows(folder, "keyword_groups")
        if row["keywordgroup"] is not None
    }
    keywords = {
        (row["client_id"], row["keyword"])
        for row in read_rows(folder, "rank_observations")
    }
    suggestions = ranks.keyword_group_classifier(spark, folder).collect()
    assert sorted(row[:2] for row in suggestions) == sorted(keywords)
    assert {row[:2] for row in suggestions if row.is_labelled} == keywords & {
        label[:2] for label in labels
    }
    assert all(
        row.suggested_group is not None and 0 <= row.confidence <= 1
        for row in suggestions
    )
    assert (
        mean(
            (*row[:2], row.suggested_group) in labels
            for row in suggestions
            if row.is_labelled
        )
        >= accuracy
    )


def test_own_label_is_excluded_from_prediction_but_included_in_saved_model(
    spark, output
):
    keywords = [f"word{n}" for n in range(30)]
    observations_df = make_input_df(
        spark,
        "rank_observations",
        [check("2021-01-01", keyword=keyword) for keyword in keywords],
    )
    groups_df = make_input_df(
        spark,
        "keyword_groups",
        [{"client_id": 1, "keyword": k, "keywordgroup": k} for k in keywords],
    )
    assert all(
        row.suggested_group not in (None, row.keyword)
        for row in classify_keywords(observations_df, groups_df, output).collect()
    )
    new_keywords_df = spark.createDataFrame([("cheap WORD7",)], "keyword string")
    saved_rules_df = spark.read.parquet(f"{output}/models/keyword_groups")
    assert (
        suggest_groups(new_keywords_df, saved_rules_df).first().suggested_group
        == "word7"
    )


def test_suggested_group_is_null_without_labels(spark, tmp_path):
    input_dir = write_inputs(
        spark, tmp_path, rank_observations=[check("2021-01-01")]
    ).folder
    assert_rows(
        ranks.keyword_group_classifier(spark, input_dir),
        [(1, "boots", False, None, 0.0)],
    )


def test_match_model_meets_auc_threshold_without_label_leakage(
    spark, data_dir, tmp_path, output
):
    scored_rows = listings.listing_match_model(spark, data_dir, output).collect()
    labelled_rows = [row for row in scored_rows if row.label is not None]
    assert (
        brute_force.area_under_roc(
            [(row.label, row.probability) for row in labelled_rows]
        )
        >= 0.85
    )
    assert all(row.predicted == (row.probability >= 0.5) for row in scored_rows)

    inputs = Inputs(spark, data_dir)
    target_row = min(labelled_rows)
    saved_model_scores_df = score_matches(
        PipelineModel.load(f"{output}/models/listing_match"),
        match_examples(inputs["hotel_locations"], inputs["listing_pages"]),
    )
    assert_rows(
        saved_model_scores_df.filter("label IS NULL"),
        [row for row in scored_rows if row.label is None],
    )

    flipped_rows = [
        (
            row | {"reviewed_match": not target_row.label}
            if row["location_id"] == target_row.location_id
            else row
        )
        for row in read_rows(data_dir, "hotel_locations")
    ]
    rescored_df = train_and_score_matches(
        make_input_df(spark, "hotel_locations", flipped_rows),
        inputs["listing_pages"],
        str(tmp_path / "again"),
    )
    assert [
        row.probability for row in rescored_df.collect() if row[:3] == target_row[:3]
    ] == [target_row.probability]


def test_matches_are_scored_without_labels(spark, tmp_path):
    locations = [
        location(1, "Grand Plaza"),
        location(2, "Rose Inn", reviewed_match=True),
        location(2, "Rose Inn", reviewed_match=False),
    ]
    pages = [
        fetch("Grand Plaza", card("Grand Plaza")),
        fetch("Rose Inn", card("Whalebay Motel")),
    ]
    input_dir = write_inputs(
        spark, tmp_path, hotel_locations=locations, listing_pages=pages
    ).folder
    assert_rows(
        listings.listing_match_model(spark, input_dir).select(
            "location_id", "label", "predicted"
        ),
        [(1, None, True), (2, None, False)],
    )


def test_conversion_model_meets_auc_and_calibration_thresholds_on_held_out_sessions(
    spark, data_dir, duck, output
):
    scored_df = traffic.session_conversion_model(spark, data_dir, output=output)
    expected_sessions = duck.sql(
        """SELECT client_id, session_id, min(ts)::DATE AS date, bool_or(hit_type IN ('goal', 'transaction'))
           FROM web_hits GROUP BY ALL HAVING date >= '2021-01-18'"""
    )
    assert_rows(scored_df.drop("probability"), expected_sessions.fetchall())
    outcomes = [(row.converted, row.probability) for row in scored_df.collect()]
    assert brute_force.area_under_roc(outcomes) >= 0.62
    assert (
        abs(mean(converted - probability for converted, probability in outcomes))
        <= 0.04
    )

    unseen_df = conversion_examples(
        make_input_df(
            spark,
            "web_hits",
            [hit("2021-03-01", client_id=-1, page=None, medium="pigeon")],
        )
    )
    assert (
        0
        < score_sessions(PipelineModel.load(f"{output}/models/conversion"), unseen_df)
        .first()
        .probability
        < 1
    )


def test_conversions_are_scored_without_training_data(spark, tmp_path):
    input_dir = write_inputs(spark, tmp_path, web_hits=[hit("2021-02-01")]).folder
    assert traffic.session_conversion_model(
        spark, input_dir
    ).first().probability == pytest.approx(0.5)


def test_classifier_trains_on_labelled_keywords_without_rank_observations(
    spark, output
):
    labels = [
        {"client_id": 1, "keyword": f"{word} boots", "keywordgroup": "Footwear"}
        for word in ("blue", "cheap")
    ]
    observations_df = make_input_df(
        spark, "rank_observations", [check("2021-01-04", keyword="red boots")]
    )
    suggestions_df = classify_keywords(
        observations_df, make_input_df(spark, "keyword_groups", labels), output
    )
    assert_rows(
        suggestions_df.select("keyword", "is_labelled", "suggested_group"),
        [("red boots", False, "Footwear")],
    )
