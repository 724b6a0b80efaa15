"""Detect license names, notices and license text in documents, using Spark SQL expressions with no shuffle.

A single pass over each document's words prefilters the signatures by keyword, so only candidate patterns are run.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    when,
    zip_with,
)

from sitetally.llm.documents import compute_columns_once, unnest_rows, sanitized_text
from sitetally.llm.license_signatures import (
    CONFIDENCE_BY_PRIORITY,
    SIGNATURES,
    Signature,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SIGNATURE_SCHEMA = "struct<rule: int, label: string, priority: int, pattern: string>"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _large_literal(value: object, schema: str) -> Column:
    """Build a large literal from JSON. Spark parses it once, during query planning."""
    return from_json(lit(json.dumps(value)), schema)


def _prefilter_signatures(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the signatures whose keyword appears in `words`."""
    by_keyword: dict[str, list[dict]] = {}
    for rule_index, (label, priority, keyword, pattern) in enumerate(signatures):
        entry = {
            "rule": rule_index,
            "label": label,
            "priority": priority,
            "pattern": f" ({pattern})(?= )",
        }
        by_keyword.setdefault(keyword, []).append(entry)
    signature_map = _large_literal(
        by_keyword, f"map<string, array<{_SIGNATURE_SCHEMA}>>"
    )
    matched_keywords = array_intersect(
        words, _large_literal(list(by_keyword), "array<string>")
    )
    return flatten(transform(matched_keywords, lambda keyword: signature_map[keyword]))


def _find_matches(normalized_text: Column, signature: Column) -> Column:
    """Return all matches of a signature, located by wrapping each in `<` and `>`, which never occur in a word."""

    def extract_detections(words: Column) -> Column:
        starts = array_compact(
            transform(words, lambda word, i: when(word.startswith("<"), i))
        )
        ends = array_compact(
            transform(words, lambda word, i: when(word.endswith(">"), i))
        )
        metadata_cols = [
            signature[name].alias(name) for name in ("rule", "label", "priority")
        ]
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(
                start.alias("first_word"), end.alias("last_word"), *metadata_cols
            ),
        )

    marked_words = split(
        trim(regexp_replace(normalized_text, signature["pattern"], lit(" <$1>"))), " "
    )
    return flatten(transform(array(marked_words), extract_detections))


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other["first_word"] <= detection["last_word"]) & (
        detection["first_word"] <= other["last_word"]
    )
    contains = (other["first_word"] <= detection["first_word"]) & (
        detection["last_word"] <= other["last_word"]
    )
    same_span = (other["first_word"] == detection["first_word"]) & (
        other["last_word"] == detection["last_word"]
    )
    wins_tie = contains & (~same_span | (other["rule"] < detection["rule"]))
    return when(other["priority"] == detection["priority"], wins_tie).otherwise(
        overlaps & (other["priority"] > detection["priority"])
    )


def _mark_suppressed(detections: Column, radius: Column) -> Column:
    """Flag each detection suppressed by another within `radius` array elements. Input must be sorted by position."""

    def add_suppressed_flag(detection: Column, index: Column) -> Column:
        neighbors = F.slice(
            detections, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
        )
        return detection.withField(
            "suppressed", exists(neighbors, lambda other: _suppresses(other, detection))
        )

    return transform(detections, add_suppressed_flag)


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each document for licenses, adding `n_words`, `detections`, `licenses` and `score` columns.

    `detections` holds all matches, `licenses` the sorted distinct labels of the unsuppressed ones, and `score` the
    confidence of the highest-priority license.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased. Each detection has a
    zero-based `first_word` and `last_word`, its signature's index as `rule`, a `label`, a `priority` and a
    `suppressed` flag. A detection is suppressed if it overlaps one of higher priority or is contained in one of equal
    priority. If two have the same span and priority, the earlier signature wins.

    The full text of every row is scanned, regardless of its id or any duplicates. Null text is treated as empty, and
    the score is 0 if no license is found. Existing columns with these four names are overwritten, and empty input
    returns no rows. Memory use per task is a few tens of times the size of the longest text.
    """
    df = documents.select(struct("*").alias("row"), sanitized_text())
    lowercase_text = translate("text", _UPPER_CASE, _UPPER_CASE.lower())
    df = compute_columns_once(
        df, ["row"], words=regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0)
    )
    df = compute_columns_once(
        df,
        ["row", "words"],
        n_words=size("words"),
        tried=_prefilter_signatures(col("words"), signatures),
    )

    passthrough_cols = ["row", "n_words"]
    normalized_text = col("spaced")
    detections = col("found")
    joined_words = when(
        size("tried") > 0, concat(lit(" "), array_join("words", " "), lit(" "))
    )
    df = compute_columns_once(df, [*passthrough_cols, "tried"], spaced=joined_words)
    df = compute_columns_once(
        df,
        [*passthrough_cols, "spaced"],
        matching=F.filter("tried", lambda s: rlike(normalized_text, s["pattern"])),
    )
    matches = flatten(
        transform(
            "matching", lambda signature: _find_matches(normalized_text, signature)
        )
    )
    df = compute_columns_once(
        df, [*passthrough_cols, "matching"], found=sort_array(matches)
    )

    # A signature has at most one match starting at each word, which bounds the distance between overlapping
    # detections in the sorted array.
    max_span = array_max(
        transform(detections, lambda d: d["last_word"] - d["first_word"] + 1)
    )
    df = compute_columns_once(
        df, [*passthrough_cols, "found"], reach=max_span * size("matching")
    )
    df = compute_columns_once(
        df, passthrough_cols, detections=_mark_suppressed(detections, col("reach"))
    )

    valid_detections = F.filter(
        "detections", lambda d: ~d["suppressed"] & d["label"].isNotNull()
    )
    confidence_map = create_map(
        *(lit(value) for pair in CONFIDENCE_BY_PRIORITY.items() for value in pair)
    )
    return unnest_rows(
        df,
        n_words=col("n_words").cast("long"),
        detections=col("detections"),
        licenses=sort_array(array_distinct(valid_detections["label"])),
        score=coalesce(
            try_element_at(confidence_map, array_max(valid_detections["priority"])),
            lit(0.0),
        ),
    )
