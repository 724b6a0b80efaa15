"""Heuristic quality rules, stored as a table of per-document metrics and a bitmask of failed rules.

Scanning the text is the expensive step and happens once, in `build_quality_metrics`. Policies and ablations reuse
the stored bitmask, so evaluating a new policy only scans one integer column. All logic uses Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    btrim,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sitetally.llm.documents import compute_columns_once, unnest_rows, sanitized_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 3

# Failure conditions as SQL over the metric columns. A rule's position is its bit index, so only append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "short_words": "word_chars < 2.5 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "n_symbols > 0.2 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "few_lower_case_words": "n_lower_case_words < 0.5 * n_words",
    "many_exclamations": "n_exclamations > 0.3 * n_words",
    "bullet_lines": "n_bullet_lines > 0.9 * n_lines",
    "ellipsis_lines": "n_ellipsis_lines > 0.3 * n_lines",
    "unfinished_lines": "n_finished_lines < 0.12 * n_lines",
    "broken_encoding": "n_replacement_chars > 0.01 * word_chars",
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return a bitmask with the bit of each named rule set."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a document that fails none of the `fatal` rules and at most `tolerated` of the `warnings`."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        warning_count = bit_count(
            failed_bits.bitwiseAND(rules_to_bitmask(self.warnings))
        )
        return (failed_bits.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = QualityPolicy("base-1", fatal=("too_few_words", "repeated_phrases"))
WEB_POLICY = QualityPolicy(
    "web-1",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "few_lower_case_words",
        "many_exclamations",
        "broken_encoding",
    ),
    warnings=(
        "too_many_words",
        "short_words",
        "long_words",
        "repeated_lines",
        "bullet_lines",
        "ellipsis_lines",
        "unfinished_lines",
    ),
    tolerated=1,
)
STRICT_POLICY = QualityPolicy("strict-1", fatal=tuple(RULES))
POLICIES = (BASE_POLICY, WEB_POLICY, STRICT_POLICY)


def _windows(words: Column) -> Column:
    """Return each sliding window of WINDOW_WORDS words as a struct of its `phrase` and start position `at`."""
    first_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    return transform(
        first_words,
        lambda word, start: struct(
            concat_ws(
                " ", word, *(words[start + offset] for offset in range(1, WINDOW_WORDS))
            ).alias("phrase"),
            start.alias("at"),
        ),
    )


def _count_repeated_words(phrases: Column, positions: Column) -> Column:
    """Count the words covered by a repeated window. Windows must be sorted so that duplicates are adjacent."""
    repeat_starts = F.filter(
        positions,
        lambda _, i: (phrases[i] == get(phrases, i - 1))
        | (phrases[i] == get(phrases, i + 1)),
    )
    covered_positions = transform(
        repeat_starts,
        lambda start: array(*(start + offset for offset in range(WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(covered_positions)))


def _metric_columns(text: Column, lines: Column) -> dict[str, Column]:
    def count_lines_matching(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_lines_ending_with(pattern: str) -> Column:
        return size(
            F.filter(
                lines,
                lambda line: F.right(btrim(line, lit(" \t\r")), lit(3)).rlike(pattern),
            )
        )

    def count_occurrences(character: str) -> Column:
        return (octet_length(text) - octet_length(replace(text, lit(character)))) / len(
            character.encode()
        )

    return {
        "n_words": col("n_words"),
        "word_chars": col("word_chars"),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("phrases"), col("positions")),
        # Letters from caseless scripts count as lowercase.
        "n_lower_case_words": regexp_count(
            text, lit(r"[\p{Ll}\p{Lo}][^\x20\x09-\x0D]*")
        ),
        "n_exclamations": count_occurrences("!"),
        "n_replacement_chars": count_occurrences("�"),
        "n_bullet_lines": count_lines_matching(r"^\s*[-*•‣◦▪]\s"),
        "n_ellipsis_lines": count_lines_ending_with(r"(\.\.\.|…)$"),
        "n_finished_lines": count_lines_ending_with(r"[.!?\"'”»。！？]$"),
    }


def build_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the quality metric columns and `failed_bits`, a bitmask of the RULES that each document fails.

    Words are split on ASCII whitespace, and blank lines are not counted. Each row is measured independently on its
    full text, regardless of its id or any duplicates. Null text is treated as empty: all its metrics are 0 and it
    fails only `too_few_words`. Existing columns with the same names are replaced, and empty input returns no rows.
    Memory use per task is a few tens of times the size of the longest text.
    """
    df = documents.select(struct("*").alias("row"), sanitized_text().alias("text"))
    words = col("words")
    passthrough_cols = ["row", "text", "n_words", "word_chars"]
    df = compute_columns_once(
        df, ["row", "text"], words=regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    df = compute_columns_once(
        df,
        ["row", "text"],
        n_words=size(words),
        word_chars=length(array_join(words, "")),
        windows=_windows(words),
    )
    df = compute_columns_once(df, passthrough_cols, ordered=sort_array("windows"))
    df = compute_columns_once(
        df,
        passthrough_cols,
        phrases=col("ordered.phrase"),
        positions=col("ordered.at"),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    metric_cols = {
        name: value.cast("long")
        for name, value in _metric_columns(col("text"), col("lines")).items()
    }
    df = compute_columns_once(df, ["row"], **metric_cols)
    return evaluate_rules(unnest_rows(df, **{name: col(name) for name in metric_cols}))


def evaluate_rules(metrics_df: DataFrame) -> DataFrame:
    """Compute `failed_bits` from the metric columns. Use this to refresh stored metrics after adding to RULES."""
    rule_bits = (
        shiftleft(expr(condition).cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    return metrics_df.withColumn(
        "failed_bits", reduce(lambda left, right: left.bitwiseOR(right), rule_bits)
    )


def write_quality_metrics(documents: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics, without `text`, to a new Parquet directory and return the stored table."""
    metrics_df = build_quality_metrics(documents).drop("text")
    metrics_df.write.parquet(path)
    return documents.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Add the `kept` flag, the `policy` version applied, and the comma-separated names of the `failed_rules`."""
    failed_bits = col("failed_bits")
    failed_rules = concat_ws(
        ",",
        *(
            when(failed_bits.bitwiseAND(rules_to_bitmask([rule])) != 0, rule)
            for rule in RULES
        ),
    )
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(failed_bits),
            "policy": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with their original columns unchanged."""
    metrics_df = build_quality_metrics(
        documents.select("text", struct("*").alias("document"))
    )
    return metrics_df.filter(policy.keeps(col("failed_bits"))).select("document.*")


def _aggregate_by_failed_bits(
    metrics_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return metrics_df.groupBy(*group_cols, "failed_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def compute_rule_ablations(
    metrics_df: DataFrame,
    policy: QualityPolicy = WEB_POLICY,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the extra documents and words the policy would keep without each `rule`, grouped by `group_cols`.

    `fails_with_bits` is the bitmask of other rules that fail together with that rule at least once, and
    `implied_bits` is the bitmask of those that always do.
    """
    rule_masks = array(
        *(
            struct(lit(rule).alias("rule"), lit(rules_to_bitmask([rule])).alias("mask"))
            for rule in RULES
        )
    )
    failed_bits = col("failed_bits")
    mask = col("mask")
    fails_rule = failed_bits.bitwiseAND(mask) != 0
    other_bits = failed_bits.bitwiseAND(bitwise_not(mask))
    is_regained = policy.keeps(other_bits) & ~policy.keeps(failed_bits)
    return (
        _aggregate_by_failed_bits(metrics_df, group_cols)
        .select("*", inline(rule_masks))
        .groupBy(*group_cols, "rule")
        .agg(
            _sum_if("documents", fails_rule).alias("documents_failing"),
            _sum_if("documents", is_regained).alias("documents_regained"),
            _sum_if("words", is_regained).alias("words_regained"),
            bit_or(when(fails_rule, other_bits)).alias("fails_with_bits"),
            bit_and(when(fails_rule, other_bits)).alias("implied_bits"),
        )
    )


def compare_policies(
    metrics_df: DataFrame,
    policies: Sequence[QualityPolicy] = POLICIES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count kept documents, rejected documents and kept words per `policy` version, grouped by `group_cols`."""
    policy_results = (
        struct(
            lit(policy.version).alias("policy"),
            policy.keeps(col("failed_bits")).alias("kept"),
        )
        for policy in policies
    )
    return (
        _aggregate_by_failed_bits(metrics_df, group_cols)
        .select("*", inline(array(*policy_results)))
        .groupBy(*group_cols, "policy")
        .agg(
            _sum_if("documents", col("kept")).alias("documents_kept"),
            _sum_if("documents", ~col("kept")).alias("documents_rejected"),
            _sum_if("words", col("kept")).alias("words_kept"),
        )
    )
