"""Tests for the pipeline from raw documents to packed sequences, and for queries on empty tables."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from sitetally.llm import decontamination, queries
from sitetally.scratch import materialize
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_table,
    documents,
    generate_prose,
    sentence,
    make_long_text,
    with_placeholder_columns,
    write_tables,
)
from tests.llm.test_packing import assert_packed


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(1)
    first = generate_prose(rng)
    second = generate_prose(rng)
    third = generate_prose(rng)
    benchmark_text = sentence(rng, 30)
    rows = [
        *[(1, first)] * 2,
        (2, f"{second}\n{first.splitlines()[1]}"),
        (3, first),
        (4, first.replace("\n", " ") + " More."),
        (5, f"{generate_prose(rng)} {benchmark_text}"),
        (6, generate_prose(rng).replace(" ", " ### ")),
        (None, third),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    input_dir = write_tables(
        tmp_path, benchmark=pa.table({"item_id": [1], "text": [benchmark_text]})
    )
    docs_df = spark.createDataFrame(to_arrow_table(rows)).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "string(NULL) AS lang"
    )
    docs_df = with_placeholder_columns(
        docs_df, "row", "removed_lines", "n_words", "doc_order", "start"
    )

    ids_by_stage, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        assert docs_df.dtypes == input_dtypes
        assert all(
            row.n_chars == len(row.text) and list(row[4:]) == docs_df.columns[4:]
            for row in docs_df.collect()
        )
        ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs_df.collect())
    assert ids_by_stage == {
        "quality_rules": [0, 1, 1, 2, 3, 4, 5],
        "line_dedup": [0, 1, 1, 2, 4, 5],
        "near_duplicates": [0, 1, 2, 5],
        "decontamination": [0, 1, 2],
    }
    assert_packed(
        corpus_pipeline.pack(spark, docs_df, input_dir).collect(),
        [(1, first), (2, second), (None, third)],
        2048,
        1,
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, name, stage
):
    duplicate_row = (2, "Written twice over.")
    rows = [
        (1, make_long_text()),
        (None, "Without an id."),
        *enumerate(EDGE_CASE_TEXTS, 10),
        duplicate_row,
        duplicate_row,
    ]
    input_dir = write_tables(
        tmp_path,
        benchmark=pa.table({"item_id": [1], "text": ["An item that no text contains"]}),
    )
    extra_cols = ["row", "removed_lines", "doc_order", "start", "component_id"]
    result_df = stage(
        spark, with_placeholder_columns(documents(spark, rows), *extra_cols), input_dir
    )
    if name == "packing":
        assert_packed(result_df.collect(), rows, 2048, 1)
    else:
        assert_rows(
            result_df,
            [
                (*row, *extra_cols)
                for row in (rows[:-1] if name == "near_duplicates" else rows)
            ],
        )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.quality_rule_verdicts,
        queries.license_labels,
        queries.language_predictions,
        queries.quality_scores,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    ids = pa.array([], pa.int64())
    texts = pa.array([], pa.string())
    labels = pa.array([], pa.int32())
    input_dir = write_tables(
        tmp_path,
        documents=pa.table({"doc_id": ids, "text": texts, "lang": texts}),
        labels=pa.table({"doc_id": ids, "quality": labels, "toxic": labels}),
        benchmark=pa.table({"item_id": ids, "text": texts}),
    )
    assert query(spark, input_dir).collect() == []


def test_decontamination_fits_on_all_input_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    fit_row_counts = []
    original_fit = decontamination.fit_latent_space

    def count_and_fit(texts_df, *args):
        fit_row_counts.append(texts_df.count())
        return original_fit(texts_df, *args)

    monkeypatch.setattr(decontamination, "fit_latent_space", count_and_fit)
    rows = [(n, sentence(rng, 30)) for n in range(3_000)]
    input_dir = write_tables(
        tmp_path, benchmark=pa.table({"item_id": [1], "text": [rows[0][1]]})
    )
    assert_rows(
        corpus_pipeline.decontaminate(spark, documents(spark, rows), input_dir),
        rows[1:],
    )
    assert fit_row_counts == [len(rows) + 1]


def test_decontamination_fit_needs_one_python_worker_per_task(
    spark, tmp_path, monkeypatch, capsys
):
    original_fit = decontamination.fit_latent_space

    def explain_and_fit(texts_df, *args):
        texts_df.explain()
        return original_fit(texts_df, *args)

    monkeypatch.setattr(decontamination, "fit_latent_space", explain_and_fit)
    rows = [(n, sentence(random.Random(n), 30)) for n in range(5)]
    input_dir = write_tables(
        tmp_path, benchmark=pa.table({"item_id": [1], "text": [rows[0][1]]})
    )
    assert_rows(
        corpus_pipeline.decontaminate(spark, documents(spark, rows), input_dir),
        rows[1:],
    )
    plan = capsys.readouterr().out
    assert "Union" in plan and "EvalPython" not in plan


def test_packing_plan_is_read_without_python_workers(spark, capsys):
    rows = [(n, generate_prose(random.Random(n))) for n in range(5)]
    pieces_df = corpus_pipeline.pack(spark, documents(spark, rows), "")
    pieces_df.explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan
    assert_packed(pieces_df.collect(), rows, 2048, 1)
