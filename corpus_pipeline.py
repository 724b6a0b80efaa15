"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes a session, the previous stage's output and the input table directory. All stages except the last
preserve the input schema. Every stage handles null ids, duplicate rows, texts of any length and arbitrary extra
columns, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from sitetally.llm.decontamination import drop_contaminated
from sitetally.llm.documents import unnest_rows
from sitetally.llm.jaccard_join import drop_near_duplicates
from sitetally.llm.line_dedup import remove_repeated_blocks
from sitetally.llm.quality_rules import WORD_PATTERN, filter_by_policy
from sitetally.llm.queries import piece_layout, read_table
from sitetally.scratch import create_scratch_folder, scratch_scope
from sitetally.sources.tables import save_snapshot


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the web quality policy. Null and empty texts are dropped."""
    return filter_by_policy(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents that lose all their words.

    If an `n_chars` column exists, it is recomputed for modified texts. Null and empty texts pass through unchanged,
    and duplicate rows are either all kept or all dropped.
    """
    passthrough_struct = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_blocks(
        docs.select("doc_id", "text", passthrough_struct)
    )
    is_modified = size("removed_lines") > 0
    updates = {"text": col("text")}
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = when(
            is_modified, length("text").cast(n_chars_type)
        ).otherwise(col("row.n_chars"))
    return unnest_rows(
        deduped_df.filter(~is_modified | col("text").rlike(WORD_PATTERN)), **updates
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Duplicate rows fall into the same cluster. Texts with no words, including nulls, never match and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in the packed training sequences.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed.
    """
    return piece_layout(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def _run_first_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Run the first `num_stages` stages and materialize the result. Intermediate data is freed once consumed."""
    if not num_stages:
        return read_table(spark, sf_dir, "documents")
    name, stage = STAGES[num_stages - 1]
    scratch_dir = create_scratch_folder(spark, name)
    with scratch_scope():
        return save_snapshot(
            stage(spark, _run_first_stages(spark, sf_dir, num_stages - 1), sf_dir),
            f"{scratch_dir}/rows",
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the `documents` table. Each stage's output is written to Parquet and read back for the next."""
    return _run_first_stages(spark, sf_dir, len(STAGES))
