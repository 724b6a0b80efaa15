"""Predict the probability that a session converts (reaches a goal or a transaction) from its first hit alone."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    lower,
    pmod,
    regexp_count,
    substring_index,
    unix_seconds,
    weekday,
)

from sitetally.functions.measures import alias_columns
from sitetally.functions.urls import rooted_path
from sitetally.operators.sessions import SESSION_KEYS, get_session_starts
from sitetally.scratch import materialize

# Feature hashing fixes the model size regardless of the number of clients and sources, and handles unseen values.
NUM_HASHED_FEATURES = 1 << 16
# Precision of the prior on each coefficient. It is divided by the session count, so more data weakens regularization.
PRIOR_PRECISION = 10.0


def _build_features() -> dict[str, Column]:
    path = rooted_path(col("landing_page"))
    features = {
        "client": col("client_id"),
        "device": lower("device"),
        "source": lower("source"),
        "medium": lower("medium"),
        "section": lower(substring_index(path, "/", 2)),
        "depth": regexp_count(path, lit("/[^/]")),
        "quarter_of_day": pmod(floor(unix_seconds("started_at") / 21_600), lit(4)),
        "weekend": weekday("date") >= 5,
    }
    return {
        name: coalesce(column.cast("string"), lit(""))
        for name, column in features.items()
    }


def conversion_examples(web_hits: DataFrame) -> DataFrame:
    """Return one row per session with its `date`, the `converted` label and the features of its first hit."""
    converted = {"converted": col("hit_type").isin("goal", "transaction")}
    sessions = get_session_starts(
        web_hits, ["device", "source", "medium", "landing_page"], converted
    )
    return sessions.select(
        *SESSION_KEYS, "date", "converted", *alias_columns(_build_features())
    )


def fit_conversion_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression, aggregating sessions with the same features and label into one weighted row."""
    features = list(_build_features())
    # One synthetic session per class acts as a prior, so the fit is defined even without any training data.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        col("id") == 1, *(lit("") for _ in features)
    )
    training = examples.select("converted", *features).union(prior)
    weighted = training.groupBy(
        col("converted").cast("double").alias("label"), *features
    ).count()
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / training.count(),
        standardization=False,
        maxIter=50,
        tol=1e-3,
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=features, outputCol="features"
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted)


def score_sessions(model: PipelineModel, examples: DataFrame) -> DataFrame:
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(examples).select(
        *SESSION_KEYS, "date", "converted", probability
    )


def train_and_score_conversions(
    web_hits: DataFrame, output: str, score_from: date
) -> DataFrame:
    """Train on the sessions before `score_from`, save the model to `models/conversion`, and score the rest."""
    examples = materialize(conversion_examples(web_hits), "conversion-examples")
    model = fit_conversion_model(examples.filter(col("date") < score_from))
    model.save(f"{output}/models/conversion")
    return score_sessions(model, examples.filter(col("date") >= score_from))
