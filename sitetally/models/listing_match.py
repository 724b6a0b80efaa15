"""Predict whether a location's first result card is the same hotel, using manually reviewed rows as labels."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    size,
    trim,
    try_divide,
    when,
)

from sitetally.functions.html import strip_markup
from sitetally.functions.listings import DEFAULT_SITE, ListingSite
from sitetally.functions.measures import alias_columns
from sitetally.functions.similarity import SCORERS, token_sort_ratio
from sitetally.functions.text import sorted_tokens, normalize_tokens
from sitetally.operators.joins import union_by_name
from sitetally.operators.listings import (
    LOCATION_COLUMNS,
    get_latest_pages,
    best_name_score,
    with_first_cards,
)
from sitetally.operators.rows import hash_bucket
from sitetally.parallel import run_concurrently
from sitetally.scratch import materialize

NUM_FOLDS = 3
REGULARIZATION = 0.01


def _build_features() -> dict[str, Column]:
    """Build the feature columns, each ranging from 0 (no evidence of a match) to 1."""
    card_name = strip_markup(col("card_name"))
    hotel_tokens, card_tokens = (
        array_distinct(sorted_tokens(name)) for name in (col("hotel_name"), card_name)
    )
    shared_token_count = size(array_intersect(hotel_tokens, card_tokens))
    features = {
        **{name: best_name_score(scorer) / 100 for name, scorer in SCORERS.items()},
        "text_score": token_sort_ratio(col("hotel_name"), card_name) / 100,
        "same_tokens": normalize_tokens(col("hotel_name"))
        == normalize_tokens(card_name),
        "own_tokens_shown": try_divide(shared_token_count, size(hotel_tokens)),
        "shown_tokens_own": try_divide(shared_token_count, size(card_tokens)),
        "city_on_card": lower("card_html").contains(
            lower(nullif(trim("city"), lit("")))
        ),
    }
    return {
        name: coalesce(feature.cast("double"), lit(0.0))
        for name, feature in features.items()
    }


def match_examples(
    sheet: DataFrame, pages: DataFrame, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Build one feature row per location whose first card has a name, with a `label` if its sheet rows agree."""
    label = when(
        F.min("reviewed_match") == F.max("reviewed_match"), F.min("reviewed_match")
    )
    locations = sheet.groupBy(*LOCATION_COLUMNS).agg(
        label.alias("label"), F.min("city").alias("city")
    )
    candidates = with_first_cards(
        locations, get_latest_pages(sheet, pages, site), site
    ).filter(col("card_name").isNotNull())
    return candidates.select(
        *LOCATION_COLUMNS, "card_name", "label", *alias_columns(_build_features())
    )


def fit_match_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled examples."""
    feature_cols = examples.drop(*LOCATION_COLUMNS, "card_name", "label").columns
    train_df = examples.dropna(subset="label").select(
        col("label").cast("double").alias("target"), *feature_cols
    )
    # Two synthetic rows (an all-ones positive and an all-zeros negative) act as a prior, so the fit works with few or no labels.
    prior_df = examples.sparkSession.range(0, 2, 1, 1).select(
        *(col("id").cast("double") for _ in train_df.columns)
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    regression = LogisticRegression(
        labelCol="target", regParam=REGULARIZATION, maxIter=50, tol=1e-4
    )
    return Pipeline(stages=[assembler, regression]).fit(train_df.union(prior_df))


def score_matches(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score rows from `match_examples`, returning the match `probability` and a boolean `predicted` column."""
    # Round to six decimals to mask floating-point noise in the coefficients caused by distributed summation order.
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(examples).select(
        *LOCATION_COLUMNS,
        "card_name",
        "label",
        probability.alias("probability"),
        (probability >= 0.5).alias("predicted"),
    )


def train_and_score_matches(
    sheet: DataFrame,
    pages: DataFrame,
    output_dir: str,
    site: ListingSite = DEFAULT_SITE,
) -> DataFrame:
    """Score every compared location, and store the model of all labels in `models/listing_match`.

    A labelled row is scored by a model that was fitted without its location's fold.
    """
    examples = materialize(match_examples(sheet, pages, site), "match-examples")
    fold = hash_bucket(["location_id"], NUM_FOLDS)
    is_labelled = col("label").isNotNull()

    def score_fold(holdout_fold: int) -> DataFrame:
        model = fit_match_model(examples.filter(fold != holdout_fold))
        return score_matches(
            model, examples.filter(is_labelled & (fold == holdout_fold))
        )

    def score_unlabelled() -> DataFrame:
        model = fit_match_model(examples)
        model.save(f"{output_dir}/models/listing_match")
        return score_matches(model, examples.filter(~is_labelled))

    return union_by_name(
        run_concurrently(
            sheet.sparkSession,
            [score_unlabelled, *(partial(score_fold, n) for n in range(NUM_FOLDS))],
        )
    )
