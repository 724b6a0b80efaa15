"""Tests for patience diff and cross-document deduplication of line blocks."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitetally.llm import patience
from sitetally.llm.line_dedup import remove_repeated_blocks
from sitetally.llm.patience import iter_aligned_blocks, find_common_lines, patience_diff
from sitetally.llm.queries import deduplicated_lines
from tests.building import read_rows
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sentence,
    make_long_text,
    with_placeholder_columns,
)

sequences = st.lists(st.integers(0, 8), max_size=15)


def test_patience_diff_anchors_on_unique_lines_and_aligns_gaps():
    assert patience_diff("xA..B.yC", "CzA.B.w") == [(1, 2), (2, 3), (4, 4), (5, 5)]
    assert patience_diff("A...", "...A") == [(0, 3)]


@settings(deadline=None, database=None)
@given(sequences, sequences)
def test_matches_are_increasing_and_common_blocks_cover_all_shared_lines(
    later, earlier
):
    matches = patience_diff(later, earlier)
    assert all(later[i] == earlier[j] for i, j in matches)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1]
        for prev, curr in zip(matches, matches[1:])
    )
    assert all(
        bytes(later[block[0] : block[-1] + 1]) in bytes(earlier)
        for block in iter_aligned_blocks(later, earlier, 0)
    )
    shared_spans = [
        (i, i + 1, earlier.index(line))
        for i, line in enumerate(later)
        if line in earlier
    ]
    assert find_common_lines(later, earlier, [1] * len(later), shared_spans, 1, 1) == {
        i for i, _, _ in shared_spans
    }


def test_find_common_lines_returns_only_aligned_lines(monkeypatch):
    moved_and_edited = "DEFxxab.cyyG", "ab,cDEFzzG", [1] * 12, [(0, 3, 4), (5, 7, 0)], 3
    assert find_common_lines(*moved_and_edited, max_gap=1) == {0, 1, 2, 5, 6, 8}
    assert find_common_lines(*moved_and_edited, max_gap=0) == {0, 1, 2}
    monkeypatch.setattr(patience, "patience_diff", lambda *_: [])
    assert find_common_lines(*moved_and_edited, max_gap=1) == set()


def reference_line_dedup(texts, min_bytes=40, boilerplate_documents=100):
    """Yield each deduplicated text and the indices of its removed lines.

    Boilerplate lines and runs of at least `min_bytes` bytes are removed if they appear in an earlier text.
    """
    doc_frequency = Counter(
        line for text in texts for line in set(map(str.strip, text.split("\n")))
    )
    boilerplate = {
        (line,)
        for line, count in doc_frequency.items()
        if count > boilerplate_documents
    }
    seen = set()
    for text in texts:
        lines, runs, removed = text.split("\n"), set(), set()
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + min_bytes + 1, len(non_blank)) + 1):
                run = tuple(lines[i].strip() for i in non_blank[start:end])
                if len("".join(run).encode()) >= min_bytes or run in boilerplate:
                    runs.add(run)
                    removed.update(
                        range(non_blank[start], [*non_blank, len(lines)][end])
                        if run in seen
                        else ()
                    )
        seen |= runs
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


@pytest.mark.parametrize("holders", [1, 12, 10_000])
def test_removes_shared_moved_and_repeated_blocks_at_any_boilerplate_threshold(
    spark, holders
):
    rng = random.Random(1)
    passages = [
        generate_prose(rng, 3),
        sentence(rng, 15),
        "Home\nAbout us\n\nOur shops\nTerms of sale\nContact form",
        "Yes.",
    ]
    passages += [f"Part {n}\n  {sentence(rng, 12)} \r\n\nEnd {n}" for n in range(25)]
    texts = [
        "\n".join(
            rng.choice(
                [sentence(rng), *rng.choices(passages[: rng.choice([4, 99])], k=2)]
            )
            for _ in range(6)
        )
        for _ in range(80)
    ]
    deduped_df = remove_repeated_blocks(
        documents(spark, enumerate(texts)), max_gap=0, boilerplate_documents=holders
    )
    expected = reference_line_dedup(texts, boilerplate_documents=holders)
    assert_rows(
        deduped_df, [(doc_id, *result) for doc_id, result in enumerate(expected)]
    )


def test_removes_isolated_short_line_only_above_boilerplate_threshold(spark):
    rng = random.Random(3)
    doc_lines = [
        (sentence(rng, 20), line, sentence(rng, 20))
        for line in ["Share this"] * 101 + ["Yes."] * 100
    ]
    deduped_df = remove_repeated_blocks(
        documents(spark, enumerate(map("\n".join, doc_lines)))
    )
    assert_rows(
        deduped_df,
        [
            (
                (n, "\n".join(lines[::2]), [1])
                if 0 < n <= 100
                else (n, "\n".join(lines), [])
            )
            for n, lines in enumerate(doc_lines)
        ],
    )


def test_removes_edited_block_of_short_lines_and_ignores_within_document_repeats(spark):
    menu = "Home\nAbout us\nOur shops\n{}\nTerms of sale\nContact form"
    texts = [
        menu.format("Cart (0)"),
        menu.format("Cart (3)"),
        "Home\nOur shops",
        "}\n" * 500,
        "if (late) {\nrun();\n}",
    ]
    deduped_df = remove_repeated_blocks(documents(spark, enumerate(texts)))
    assert_rows(
        deduped_df.select("doc_id", "text"),
        enumerate([texts[0], "Cart (3)", *texts[2:]]),
    )


def test_handles_edge_case_rows(spark):
    block = generate_prose(random.Random(2), 2)
    long_text = make_long_text()
    rows = [
        (1, block),
        (1, block),
        (1, "Other text."),
        (None, f"Mine.\n{block}"),
        (2, block),
        (2, block),
    ]
    rows += [
        (3, long_text),
        (4, f"New start.\n{long_text}"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    extra_cols = ["row", "lines", "doc_order"]
    deduped_df = remove_repeated_blocks(
        with_placeholder_columns(documents(spark, rows), *extra_cols, "removed_lines")
    )
    expected = [
        *rows[:3],
        (None, "Mine."),
        (2, ""),
        (2, ""),
        (3, long_text),
        (4, "New start."),
        *rows[8:],
    ]
    assert_rows(
        deduped_df.drop("removed_lines"), [(*row, *extra_cols) for row in expected]
    )


def test_query_matches_brute_force_on_sample_documents(spark, data_dir):
    ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
        )
    )
    input_df = documents(spark, zip(ids, texts))
    exact = dict(zip(ids, reference_line_dedup(texts)))
    assert_rows(
        remove_repeated_blocks(input_df, max_gap=0),
        [(doc_id, *result) for doc_id, result in exact.items()],
    )

    # The query also aligns across edits, so any extra lines it removes must be short and appear in earlier documents.
    actual = {row.doc_id: row for row in deduplicated_lines(spark, data_dir).collect()}
    seen = set()
    for doc_id, text in zip(ids, texts):
        actual_lines, exact_lines = (
            Counter(deduped.split("\n"))
            for deduped in (actual[doc_id].text, exact[doc_id][0])
        )
        extra_removed = exact_lines - actual_lines
        assert actual_lines <= exact_lines and all(
            line.strip() in seen and len(line.strip()) < 40 for line in extra_removed
        )
        assert (
            actual[doc_id].n_removed_lines
            == len(exact[doc_id][1]) + extra_removed.total()
        )
        seen.update(map(str.strip, text.split("\n")))
