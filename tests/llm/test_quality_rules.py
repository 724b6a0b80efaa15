"""Tests for quality metrics, filtering policies and rule ablations."""

import random
import re
from collections import Counter

from sitetally.llm.quality_rules import (
    POLICIES,
    RULES,
    QualityPolicy,
    apply_policy,
    build_quality_metrics,
    compare_policies,
    filter_by_policy,
    rules_to_bitmask,
    compute_rule_ablations,
    write_quality_metrics,
)
from sitetally.llm.queries import quality_rule_verdicts
from sitetally.scratch import materialize
from tests.building import read_rows
from tests.comparing import assert_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_table,
    documents,
    generate_prose,
    make_long_text,
    with_placeholder_columns,
    write_tables,
)

CLEAN_TEXT = generate_prose(random.Random(1), 6)


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *metrics, n_repeated, len(words) < 50 or 100 * n_repeated > 50 * len(words)


def test_metrics_match_reference(spark, tmp_path):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices([*"aA#| \n\r 🏕", " a ", " b "], k=rng.randint(0, 150)))
        for _ in range(300)
    ]
    boundary_texts = [
        " ".join(["x"] * repeats + [f"w{n}" for n in range(25)])
        for repeats in (24, 25, 26)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                *boundary_texts,
                make_long_text(),
                "a " * 200_000,
            ]
        ),
        (None, CLEAN_TEXT),
        (3, "x"),
    ]
    result_df = quality_rule_verdicts(
        spark, write_tables(tmp_path, documents=to_arrow_table(rows))
    )
    assert_rows(
        result_df.select(result_df.columns[:7]),
        [(doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows],
    )
    assert_rows(result_df.where("base_failed AND kept"), [])


def test_each_rule_flags_a_violating_text(spark, output):
    words = CLEAN_TEXT.split()
    lines = CLEAN_TEXT.split("\n")
    failing_texts = {
        "too_few_words": lines[0],
        "repeated_phrases": " ".join([lines[0]] * 5),
        "too_many_words": make_long_text(),
        "short_words": " ".join(word[:2] for word in words),
        "long_words": " ".join(word * 5 for word in words),
        "many_symbols": " | ".join(words),
        "repeated_lines": CLEAN_TEXT + "\nMore." * 5,
        "few_lower_case_words": CLEAN_TEXT.upper(),
        "many_exclamations": "! ".join(words),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}.. " for line in lines),
        "unfinished_lines": CLEAN_TEXT.replace(".", ""),
        "broken_encoding": CLEAN_TEXT.replace("a", "�"),
    }
    metrics_df = write_quality_metrics(
        documents(spark, enumerate([*failing_texts.values(), CLEAN_TEXT, None])), output
    )
    *failed_rows, clean_row, null_row = (
        apply_policy(metrics_df).orderBy("doc_id").collect()
    )
    assert list(failing_texts) == list(RULES) and "text" not in metrics_df.columns
    assert [
        rule
        for rule, row in zip(RULES, failed_rows)
        if rule not in row.failed_rules.split(",")
    ] == []
    assert (clean_row.kept, clean_row.failed_bits, clean_row.policy) == (
        True,
        0,
        "web-1",
    )
    assert (null_row.kept, null_row.failed_rules) == (False, "too_few_words")


def test_ablations_and_policy_comparisons_need_only_bitmask_and_word_count(spark):
    short_bit = rules_to_bitmask(["too_few_words"])
    long_bit = rules_to_bitmask(["long_words"])
    bullet_bit = rules_to_bitmask(["bullet_lines"])
    rows = [
        (0, 100),
        (short_bit, 1),
        (short_bit, 2),
        (short_bit | long_bit, 4),
        (long_bit | bullet_bit, 80),
        (short_bit | long_bit | bullet_bit, 16),
    ]
    metrics_df = spark.createDataFrame(rows, "failed_bits long, n_words long")
    policy = QualityPolicy(
        "test-2", ("too_few_words",), ("long_words", "bullet_lines"), tolerated=1
    )
    assert_rows(
        compute_rule_ablations(metrics_df, policy).where("documents_failing > 0"),
        [
            ("too_few_words", 4, 3, 7, long_bit | bullet_bit, 0),
            ("long_words", 3, 1, 80, short_bit | bullet_bit, 0),
            ("bullet_lines", 2, 1, 80, short_bit | long_bit, long_bit),
        ],
    )
    assert_rows(
        compare_policies(metrics_df, POLICIES),
        [("base-1", 2, 4, 180), ("web-1", 1, 5, 100), ("strict-1", 1, 5, 100)],
    )


def test_filter_preserves_extra_columns_without_python_udfs_or_shuffle(spark):
    input_df = materialize(
        documents(spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (2, None)]), "documents"
    )
    filtered_df = filter_by_policy(
        with_placeholder_columns(input_df, "n_words", "row", "document", "failed_bits")
    )
    assert_rows(
        filtered_df, [(1, CLEAN_TEXT, "n_words", "row", "document", "failed_bits")] * 2
    )
    plan = get_executed_plan(filtered_df)
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("sort_array") == 1
    )
    assert_rows(
        build_quality_metrics(with_placeholder_columns(input_df.limit(0), "n_words")),
        [],
    )


def test_policy_agrees_with_quality_labels_on_sample_documents(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    rows = quality_rule_verdicts(spark, data_dir).where("NOT base_failed").collect()
    is_correct = [
        row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
