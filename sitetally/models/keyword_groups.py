"""Keyword group classification based on word features.

The model is a decision list (Yarowsky, *Decision Lists for Lexical Ambiguity Resolution*, 1994): each unigram and
bigram maps to the most frequent group among the keywords that contain it. A keyword is classified by its
highest-confidence rule. Training only requires counts, so it scales to any number of groups, and the rules are
human-readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count_if,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
)

from sitetally.functions.text import words
from sitetally.operators.joins import join_lookup
from sitetally.operators.ranks import get_group_memberships
from sitetally.operators.rows import hash_bucket, latest
from sitetally.scratch import materialize
from sitetally.sources.tables import save_snapshot

NUM_FOLDS = 10
# Pseudocount added to each rule's denominator, so that rare features get a lower confidence.
SMOOTHING = 1.0

_KEYWORD_KEYS = ("client_id", "keyword")
# Sentinel fold for unlabelled keywords. Its rules are trained on all labelled data.
_NO_FOLD = -1


def _extract_features(keyword: Column) -> Column:
    """Return the distinct unigrams and bigrams, plus an empty feature that falls back to the most frequent group."""
    unigrams = words(keyword)
    bigrams = regexp_extract_all(array_join(unigrams, " "), lit(r"(?=(\S+ \S+))\S+"), 1)
    return array_distinct(concat(unigrams, bigrams, array(lit(""))))


def _count_out_of_fold(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """For each key and `fold`, count the rows in all other folds."""
    counts = array(
        *(count_if(col("fold") != fold) for fold in range(_NO_FOLD, NUM_FOLDS))
    )
    counts_by_key = df.groupBy(*keys).agg(counts.alias(count_col))
    return counts_by_key.select(
        *keys, posexplode(count_col).alias("fold", count_col)
    ).withColumn("fold", col("fold") + _NO_FOLD)


def _learn_rules(labelled_keywords: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn one rule per `fold` and `feature`, holding out that fold's keywords."""
    features = labelled_keywords.select(
        *_KEYWORD_KEYS,
        "fold",
        explode(_extract_features(col("keyword"))).alias("feature"),
    )
    group_counts = _count_out_of_fold(
        features.join(labels, list(_KEYWORD_KEYS)), ["feature", "keywordgroup"], "hits"
    )
    order_cols = ["hits", "keywordgroup"]
    top_groups = latest(
        group_counts.filter(col("hits") > 0),
        ["fold", "feature"],
        order_cols,
        order_cols,
    )
    return top_groups.join(
        _count_out_of_fold(features, ["feature"], "seen"), ["fold", "feature"]
    ).select(
        "fold",
        "feature",
        col("keywordgroup").alias("suggested_group"),
        (col("hits") / (col("seen") + SMOOTHING)).alias("confidence"),
    )


def suggest_groups(keywords: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply trained rules to distinct rows with a `keyword` column, adding `suggested_group` and `confidence`."""
    features = keywords.withColumn(
        "feature", explode(_extract_features(col("keyword")))
    )
    matched_rules = join_lookup(
        features, rules, rules.drop("suggested_group", "confidence").columns, "left"
    )
    predictions = latest(
        matched_rules,
        keywords.columns,
        ["confidence", "suggested_group"],
        ["suggested_group", "confidence"],
    )
    return predictions.fillna({"confidence": 0.0})


def classify_keywords(
    observations: DataFrame, keyword_groups: DataFrame, output_dir: str
) -> DataFrame:
    """Suggest a group for every checked keyword, and store the rules in `models/keyword_groups`.

    The rules are learned from all labelled keywords, checked or not. A labelled keyword gets the suggestion of rules
    that were learned without it, so a disagreement with its labels is worth a look.
    """
    labels = get_group_memberships(keyword_groups)
    labelled_keywords = (
        labels.select(*_KEYWORD_KEYS)
        .distinct()
        .withColumn("fold", hash_bucket(_KEYWORD_KEYS, NUM_FOLDS))
    )
    observed_keywords = (
        observations.select(*_KEYWORD_KEYS)
        .distinct()
        .join(labelled_keywords, list(_KEYWORD_KEYS), "left")
    )
    keywords = observed_keywords.withColumn(
        "is_labelled", col("fold").isNotNull()
    ).fillna({"fold": _NO_FOLD})
    rules = materialize(_learn_rules(labelled_keywords, labels), "rules")
    save_snapshot(
        rules.filter(col("fold") == _NO_FOLD).drop("fold"),
        f"{output_dir}/models/keyword_groups",
    )
    return suggest_groups(keywords, rules).drop("fold")
