"""Shared helpers for operators on document tables: document keys, pass-through columns and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sitetally.operators.joins import join_lookup
from sitetally.scratch import materialize

BROADCAST_ROWS = 500_000
LAST_ID = 2**63 - 1
KEY = ("doc_order", "doc_variant")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key() -> list[Column]:
    """Return the KEY columns, which identify and order documents even if ids are null or duplicated.

    Rows with the same id and text are one document. Null ids sort last, and a hash of the text breaks ties.
    """
    return [
        coalesce(doc_id(), lit(LAST_ID)).alias(KEY[0]),
        xxhash64("text").alias(KEY[1]),
    ]


def nest_rows(documents: DataFrame) -> DataFrame:
    """Select KEY and nest all input columns in a `row` struct, avoiding name collisions with operator columns."""
    return documents.select(*document_key(), struct("*").alias("row"))


def unnest_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `columns`, replacing fields with the same name (case-insensitive)."""
    row_columns = [
        columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *row_columns, *(column.alias(name) for name, column in columns.items())
    )


def with_struct_fields(documents: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    rows = documents.select(struct("*").alias("row"), fields.alias("added"))
    return unnest_rows(
        rows,
        **{name: col("added")[name] for name in rows.schema["added"].dataType.names},
    )


def compute_columns_once(
    rows: DataFrame, keep_columns: Sequence[str], **columns: Column
) -> DataFrame:
    """Select `keep_columns` and add expensive `columns` so that downstream steps do not recompute them.

    Spark would inline them into the filters and lambdas that use them, unless they appear to be nondeterministic.
    """
    always_true = spark_partition_id() >= 0
    return rows.select(
        *keep_columns,
        *(when(always_true, column).alias(name) for name, column in columns.items()),
    )


def join_narrow_table(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a materialized lookup table with a few fixed-width columns.

    Tables of up to BROADCAST_ROWS rows are broadcast to avoid shuffling the wide rows. This does not affect the result.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_lookup(rows, lookup, keys, how)


def keep_first_per_group(documents: DataFrame, group_members: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping one row per duplicate group and all ungrouped rows.

    `group_members` has the KEY of every grouped row, and a `first` struct with the KEY of the row to keep.
    """
    key_counts = group_members.groupBy(
        *KEY, (struct(*KEY) == col("first")).alias("stays")
    ).count()
    affected_keys = materialize(
        key_counts.filter("NOT stays OR count > 1"), "near-duplicates"
    )
    rows = nest_rows(documents)
    deduplicated = join_narrow_table(rows, affected_keys, KEY, "left_anti")
    if not (repeated_keys := affected_keys.filter("stays")).isEmpty():
        deduplicated = deduplicated.unionByName(
            join_narrow_table(rows, repeated_keys, KEY, "left_semi").dropDuplicates(
                list(KEY)
            )
        )
    return deduplicated.select("row.*")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the `text` and `label` of the documents for up to `max_examples` labelled ids, sampled by id hash.

    `labels` has `doc_id` and `label` (0 or 1). Rows with a null in either are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = labels.select(doc_id(), col("label").cast("int")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
    )
    sampled_labels = materialize(sampled_labels.limit(max_examples), "examples")
    return join_narrow_table(
        documents.select(doc_id(), "text"), sampled_labels, ["doc_id"]
    ).select(sanitized_text(), "label")
