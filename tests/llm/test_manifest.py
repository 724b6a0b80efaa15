"""Tests for Merkle manifests, checked against full reference trees built in plain Python."""

import random
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from sitetally.llm.manifest import read_manifest, write_manifest
from sitetally.llm.merkle import TreeShape
from tests.comparing import assert_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sentence,
    make_long_text,
    with_placeholder_columns,
)

INPUT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def fold(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // span, arity)
            proof.append(
                (
                    "".join(groups[group_index][:position]),
                    "".join(groups[group_index][position + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


def reference_proofs(rows, arity=16):
    """Return (doc_id, leaf, subroot, root, proof) for each row."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0], leaf_of(row))):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    grouped_rows = [by_source[source] for source in sources]
    trees = [
        reference_merkle_tree(list(map(leaf_of, source_rows)), arity)
        for source_rows in grouped_rows
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row[0], leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            grouped_rows, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return rows for sources with sizes near powers of 3 and names that sort differently in UTF-8 and UTF-16."""
    rng = random.Random(1)
    sizes = {
        None: 2,
        "": 1,
        "B": 3,
        "a": 4,
        "é": 9,
        "\uffff": 10,
        "🏕": 27,
        "c": 28,
        "d": 1,
        "hot": 250,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-50, 2_000), len(sources))
    return [
        (doc_id, source, "aa", 7, sentence(rng)) for doc_id, source in zip(ids, sources)
    ]


@pytest.mark.parametrize(("stride", "stored"), [(2, [0, 2, 4, 6]), (4, [0, 4, 8])])
def test_proofs_match_full_tree_when_only_some_levels_are_stored(
    spark, rows, output, stride, stored
):
    written = write_manifest(
        spark.createDataFrame(rows, INPUT_SCHEMA), output, shape=TreeShape(3, stride)
    )
    assert sorted(level.name for level in Path(output, "rows").iterdir()) == [
        f"level-{level}" for level in stored
    ]
    manifest = read_manifest(spark, output)
    expected = reference_proofs(rows, 3)
    assert written.root == manifest.root == expected[0][3]
    assert_rows(manifest.proofs(), expected)


def test_audit_detects_changed_new_and_missing_rows_without_shuffling_text(
    spark, rows, output
):
    manifest = write_manifest(spark.createDataFrame(rows, INPUT_SCHEMA), output)
    proofs_by_id = {proof[0]: proof for proof in reference_proofs(rows)}
    edited = (*rows[0][:4], "Edited.")
    moved = (rows[1][0], "elsewhere", *rows[1][2:])
    current_df = spark.createDataFrame(
        [edited, moved, (9_999, "hot", None, None, "New."), *rows[3:]], INPUT_SCHEMA
    )
    expected = [
        (*proofs_by_id[row[0]], fold(leaf_of(row), proofs_by_id[row[0]][4]), False)
        for row in (edited, moved)
    ]
    expected += [
        (9_999, *[None] * 5, False),
        *((*proofs_by_id[row[0]], manifest.root, True) for row in rows[3:]),
    ]
    audit_df = manifest.audit(current_df)
    assert_rows(audit_df, expected)
    assert "text#" not in get_executed_plan(audit_df)
    assert_rows(manifest.missing(current_df), [proofs_by_id[rows[2][0]][:2]])
    assert_rows(
        manifest.proofs(spark.createDataFrame([rows[40]] * 2, INPUT_SCHEMA)),
        [proofs_by_id[rows[40][0]]],
    )


@pytest.mark.parametrize("later_stride", [2, 3])
def test_changes_since_reports_added_removed_and_changed_rows(
    spark, rows, tmp_path, later_stride
):
    before = [*rows, (None, "a", None, None, None)]
    edited = (*rows[0][:4], "")
    moved = (rows[1][0], "elsewhere", *rows[1][2:])
    new = (9_999, "hot", "aa", 4, "New.")
    after = [edited, moved, new, new, rows[3], *rows[3:]]
    earlier = write_manifest(
        spark.createDataFrame(before, INPUT_SCHEMA),
        f"{tmp_path}/1",
        shape=TreeShape(3, 2),
    )
    later = write_manifest(
        spark.createDataFrame(after, INPUT_SCHEMA),
        f"{tmp_path}/2",
        shape=TreeShape(3, later_stride),
    )
    expected = [
        (edited[0], 1, 1, "changed"),
        (moved[0], 1, 1, "changed"),
        (9_999, 2, 0, "added"),
    ]
    expected += [
        (rows[2][0], 0, 1, "removed"),
        (rows[3][0], 1, 0, "added"),
        (None, 0, 1, "removed"),
    ]
    assert_rows(later.changes_since(earlier), expected)
    assert_rows(later.changes_since(later), [])
    compared_leaf_count = (
        later.rows.leaves_unlike(earlier.rows).filter("tree = '=hot'").count()
    )
    assert compared_leaf_count == (9 if later_stride == 2 else 252)
    with pytest.raises(ValueError, match="different fields"):
        later.changes_since(replace(earlier, fields=["text"]))


def test_handles_edge_case_rows(spark, output):
    rows = [
        (doc_id, "a", "", 0, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "-", make_long_text()])
    ]
    rows += [*[(1, "a", "aa", 3, "Tie")] * 2, (None, "a", "aa", 2, "No"), (None,) * 5]
    input_df = with_placeholder_columns(
        spark.createDataFrame(rows, INPUT_SCHEMA),
        "tree",
        "index",
        "digest",
        "id_order",
        "root",
    )
    manifest = write_manifest(input_df, output)
    assert_rows(manifest.proofs(), reference_proofs(rows))
    assert_rows(
        manifest.audit(input_df).select("leaf", "verified"),
        [(leaf_of(row), True) for row in rows],
    )


def test_single_leaf_is_the_root_and_empty_manifest_has_no_root(spark, tmp_path):
    row = (1, "a", "aa", 2, "Hi")
    input_df = spark.createDataFrame([row], INPUT_SCHEMA)
    assert_rows(
        write_manifest(input_df, f"{tmp_path}/one").proofs(),
        [(1, *[leaf_of(row)] * 3, [])],
    )
    empty_manifest = write_manifest(input_df.limit(0), f"{tmp_path}/none")
    assert empty_manifest.root is None
    assert_rows(empty_manifest.audit(input_df).select("verified"), [(False,)])
    assert_rows(
        empty_manifest.changes_since(read_manifest(spark, f"{tmp_path}/one")),
        [(1, 0, 1, "removed")],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_manifest(input_df, f"{tmp_path}/one")
