"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    lit,
    sequence,
    split,
    struct,
)

from sitetally.llm.phrase_mining import frequent_phrases
from sitetally.operators.joins import join_lookup
from sitetally.operators.numbering import add_row_index

# The score of a phrase whose parts occur only within that phrase.
MAX_SCORE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]


def score_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add the `score`, `left_count` and `right_count` of each candidate's lowest-scoring two-way split.

    A split scores `MAX_SCORE * count ** 2 // (left_count * right_count)`, in exact arithmetic. Ties go to the
    earliest split. `phrases` provides the counts of the parts.
    """
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
    for count_column, index_expr in (
        ("left_count", "cut"),
        ("right_count", "cut - n_words"),
    ):
        part_counts = phrases.select(
            "lang", col("phrase").alias("part"), col("count").alias(count_column)
        )
        part = expr(f"substring_index(phrase, ' ', {index_expr})")
        splits = join_lookup(
            splits.withColumn("part", part), part_counts, ["lang", "part"]
        )
    phrase_count, left_count, right_count = (
        f"CAST({name} AS decimal(19))"
        for name in ("count", "left_count", "right_count")
    )
    score = expr(
        f"{MAX_SCORE} * {phrase_count} * {phrase_count} DIV ({left_count} * {right_count})"
    ).alias("score")
    weakest = F.min(struct(score, "cut", "left_count", "right_count")).alias("weakest")
    return (
        splits.groupBy(*candidates.columns)
        .agg(weakest)
        .select(*candidates.columns, "weakest.*")
        .drop("cut")
    )


def drop_fragments(candidates: DataFrame, max_words: int, percent: int) -> DataFrame:
    """Drop candidates contained in a longer candidate whose count is at least `percent` percent of their own."""
    spans = [
        [start, length]
        for length in range(2, max_words)
        for start in range(1, max_words - length + 2)
    ]
    start, length = col("span")[0], col("span")[1]
    subphrases = (
        candidates.withColumn("span", explode(lit(spans).cast("array<array<int>>")))
        .filter((length < col("n_words")) & (start + length - 1 <= col("n_words")))
        .groupBy(
            "lang",
            array_join(F.slice(split("phrase", " "), start, length), " ").alias(
                "phrase"
            ),
        )
        .agg(F.max("count").alias("longer_count"))
    )
    is_standalone = col("longer_count").isNull() | (
        100 * col("longer_count") < percent * col("count")
    )
    return (
        candidates.join(subphrases, _PHRASE_KEY, "left")
        .filter(is_standalone)
        .drop("longer_count")
    )


def mine_collocations(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    fragment_percent: int = 50,
) -> DataFrame:
    """Return all collocations of two to `max_words` words, ranked within each `lang`.

    The result has `lang`, `rank` (1-based), `phrase`, `n_words`, `count`, the `left_count`, `right_count` and `score`
    from `score_weakest_splits`, and the language's `total_words`. Fragments of longer phrases are excluded. Ranking is
    by score, then count, both descending, with ties broken by the phrase's UTF-8 bytes. Nulls, duplicate rows, long
    texts, extra columns and empty tables are handled as in `frequent_phrases`.
    """
    phrases, totals = frequent_phrases(documents, min_count, max_words)
    candidates = drop_fragments(
        phrases.filter(col("n_words") > 1), max_words, fragment_percent
    )
    scored = score_weakest_splits(candidates, phrases).withColumns(
        {"by_score": -col("score"), "by_count": -col("count")}
    )
    ranked = add_row_index(scored, ["lang"], ["by_score", "by_count", "phrase"])
    rank = (col("row_index") + 1).alias("rank")
    return join_lookup(ranked, totals, ["lang"]).select(
        "lang",
        rank,
        "phrase",
        "n_words",
        "count",
        "left_count",
        "right_count",
        "score",
        "total_words",
    )
