"""Tests for license detection. The license notices are synthetic test data."""

import random
import re

from sitetally.llm.license_signatures import SIGNATURES, Signature
from sitetally.llm.licenses import WORD_PATTERN, scan_licenses
from sitetally.llm.queries import license_labels
from sitetally.scratch import materialize
from tests.comparing import assert_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_table,
    documents,
    make_long_text,
    with_placeholder_columns,
    write_tables,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Er kam mit Absicht, a licensed pilot of the general public.": [],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0-with-llvm-exception"
    ],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License, version 3 or later": ["agpl-3.0-or-later"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License,"
    " or (at your option) any later version": ["gpl-2.0-or-later"],
    "Dual: GPLv2 / BSD 3-Clause": ["bsd-3-clause", "gpl-2.0"],
    "CC BY-NC-SA 4.0, photo CC BY": ["cc-by", "cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd-3.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "This is not licensed under the MIT License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that": ["isc"],
    "Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this software": [
        "mit"
    ],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
}
BASE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def tokenize_words(text):
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def reference_detections(text, signatures):
    """Match every signature without the keyword prefilter and resolve overlaps by pairwise comparison."""
    normalized = f" {' '.join(tokenize_words(text))} "
    detections = []
    for rule_id, (label, priority, _, pattern) in enumerate(signatures):
        for match in re.finditer(f" (?:{pattern})(?= )", normalized):
            detections.append(
                (
                    normalized.count(" ", 0, match.start()),
                    normalized.count(" ", 0, match.end()) - 1,
                    rule_id,
                    label,
                    priority,
                )
            )

    def suppresses(other, hit):
        if other[4] != hit[4]:
            return other[4] > hit[4] and other[0] <= hit[1] and hit[0] <= other[1]
        return (
            other[2] < hit[2]
            if other[:2] == hit[:2]
            else other[0] <= hit[0] and hit[1] <= other[1]
        )

    return [
        (*hit, any(suppresses(other, hit) for other in detections))
        for hit in sorted(detections)
    ]


def test_assigns_most_specific_labels_without_python_udfs_or_shuffle(spark):
    input_df = with_placeholder_columns(
        materialize(documents(spark, enumerate(NOTICES)), "notices"),
        "score",
        "words",
        "row",
    )
    scanned_df = scan_licenses(input_df)
    assert {row.text: row.licenses for row in scanned_df.collect()} == NOTICES
    assert_rows(
        scanned_df.select("text", "detections"),
        [(text, reference_detections(text, SIGNATURES)) for text in NOTICES],
    )
    assert all(
        (0.5 < row.score <= 1) == bool(row.licenses) and row.words == "words"
        for row in scanned_df.collect()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(scanned_df))
    assert_rows(scan_licenses(input_df.limit(0)), [])


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(1)
    patterns = [
        "a",
        "a b",
        "a b",
        "a [^ ]+ c",
        "(?:b )?a(?: c)*",
        "c a",
        "a(?: [bc]){3,6}",
        "a a a",
        "d a",
    ]
    signatures = [
        Signature(f"l{n}", 1 + n % 3 // 2, "a", pattern)
        for n, pattern in enumerate(patterns)
    ]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 120))) for _ in range(150)]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), signatures)
    assert_rows(
        scanned_df.select("doc_id", "detections"),
        enumerate(reference_detections(text, signatures) for text in texts),
    )


def test_has_over_300_unique_signatures_each_containing_its_keyword():
    assert len(set(SIGNATURES)) == len(SIGNATURES) > 300
    assert [
        signature
        for signature in SIGNATURES
        if signature.keyword not in signature.pattern
    ] == []


def test_counts_base_phrases_at_any_position(spark, tmp_path):
    rng = random.Random(2)
    parts = [
        "MIT",
        "apache",
        "General Public",
        "License",
        "license",
        "lesser",
        "MİT",
        "é",
        "2",
        " ",
        " ",
        "_",
        "-\n",
    ]
    random_texts = ["".join(rng.choices(parts, k=60)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        *random_texts,
        f"{make_long_text()} MIT license",
        "mit license, " * 20_000,
    ]
    rows = [*enumerate(texts), (None, "mit license"), (3, "x")]

    def build_expected_row(doc_id, text):
        words = tokenize_words(text)
        matches = [
            (pos, label)
            for phrase, label in BASE_PHRASES.items()
            for pos in range(len(words))
            if tuple(words[pos : pos + len(phrase)]) == phrase
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(words),
            len(matches),
            min(positions, default=None),
            max(positions, default=None),
            labels,
        )

    actual = license_labels(
        spark, write_tables(tmp_path, documents=to_arrow_table(rows))
    ).collect()
    assert sorted((row[:6] for row in actual), key=repr) == sorted(
        (build_expected_row(*row) for row in rows), key=repr
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
