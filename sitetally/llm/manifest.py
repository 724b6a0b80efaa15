"""Merkle manifest for a dataset: a single root hash covering all rows, with a compact inclusion proof for each row.

    <path>/rows/level-<n>/     one tree per source, built over its rows; its root is called a *subroot*
    <path>/sources/level-<n>/  one tree built over the subroots
    <path>/header/             the root hash and settings, written last

Given the root, a row can be verified from its proof alone, using `row_digest` and `merkle.root_from_proof`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    struct,
    when,
)

from sitetally.llm.documents import LAST_ID, doc_id
from sitetally.llm.merkle import (
    PROOF_SCHEMA,
    MerkleForest,
    TreeShape,
    sha256_concat,
    root_from_proof,
)
from sitetally.operators.joins import join_lookup
from sitetally.scratch import materialize
from sitetally.sources.tables import save_snapshot

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding each as `<UTF-8 byte length>:<value>`, or as `-` if it is null."""

    def encode_field(name: str) -> Column:
        value = col(name).cast("string")
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return sha256_concat(*map(encode_field, fields))


def _id_order() -> Column:
    return coalesce(doc_id(), lit(LAST_ID)).alias("id_order")


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. `root` is None for an empty dataset."""

    root: str | None
    fields: Sequence[str]
    rows: MerkleForest
    sources: MerkleForest

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for all rows, or those whose `doc_id` is in `ids`."""
        leaves_df = self.rows.leaves.select(
            "doc_id", "id_order", "tree", "index", col("digest").alias("leaf")
        )
        if ids is not None:
            leaves_df = materialize(
                join_lookup(
                    leaves_df, ids.select(_id_order()).distinct(), ["id_order"]
                ),
                "wanted-leaves",
            )
        return self._with_proofs(leaves_df).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def audit(self, documents: DataFrame) -> DataFrame:
        """Verify the current contents of each row of `documents` against the manifest.

        The result has the recorded `proofs` columns, the `folded_root` recomputed from the row and the recorded
        sibling hashes, and a `verified` flag for whether it matches the root. Each row is compared with the first leaf
        that has the same digest, falling back to the first with the same id. A row with no matching leaf is
        unverified and has no proof.
        """

        def first_leaf_by(key: str, alias: str) -> DataFrame:
            return self.rows.leaves.groupBy(key).agg(
                F.min(struct("tree", "index", "digest")).alias(alias)
            )

        audit_df = documents.select(
            doc_id(), _id_order(), row_digest(self.fields).alias("digest")
        )
        audit_df = join_lookup(
            audit_df, first_leaf_by("digest", "equal"), ["digest"], "left"
        )
        audit_df = join_lookup(
            audit_df, first_leaf_by("id_order", "same_id"), ["id_order"], "left"
        )
        audit_df = audit_df.select(
            "doc_id",
            col("digest").alias("claimed"),
            coalesce("equal", "same_id").alias("node"),
        )
        audit_df = materialize(
            audit_df.select("doc_id", "claimed", "node.*").withColumnRenamed(
                "digest", "leaf"
            ),
            "claims",
        )
        computed_root = root_from_proof(col("claimed"), col("proof")).alias(
            "folded_root"
        )
        return (
            self._with_proofs(audit_df)
            .select("doc_id", "leaf", "subroot", "root", "proof", computed_root)
            .withColumn(
                "verified", coalesce(col("folded_root") == col("root"), lit(False))
            )
        )

    def missing(self, documents: DataFrame) -> DataFrame:
        """Return the `doc_id` and `leaf` of recorded rows whose id no longer appears in `documents`."""
        missing_df = join_lookup(
            self.rows.leaves,
            documents.select(_id_order()).distinct(),
            ["id_order"],
            "left_anti",
        )
        return missing_df.select("doc_id", col("digest").alias("leaf"))

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each `doc_id` whose rows differ from a previous release, using only the two manifests.

        The result has `rows_added`, `rows_removed` and `change`: "added", "removed", or "changed" if both counts are
        nonzero. Duplicate rows are counted individually, null is treated as a regular id, and a row that moved to
        another source counts as changed. Leaves of subtrees shared by both releases are skipped.
        """
        if tuple(self.fields) != tuple(previous.fields):
            raise ValueError("manifests of different fields cannot be compared")
        new_df = self.rows.leaves_unlike(previous.rows)
        old_df = previous.rows.leaves_unlike(self.rows)
        deltas_df = new_df.withColumn("gain", lit(1)).unionByName(
            old_df.withColumn("gain", lit(-1))
        )
        net_deltas_df = (
            deltas_df.groupBy("doc_id", "tree", "digest")
            .agg(F.sum("gain").alias("gain"))
            .filter("gain != 0")
        )
        counts_df = net_deltas_df.groupBy("doc_id").agg(
            expr("sum(greatest(gain, 0)) AS rows_added"),
            expr("sum(greatest(-gain, 0)) AS rows_removed"),
        )
        change_type = when(col("rows_removed") == 0, "added").when(
            col("rows_added") == 0, "removed"
        )
        return counts_df.withColumn("change", change_type.otherwise("changed"))

    def _with_proofs(self, leaves_df: DataFrame) -> DataFrame:
        root_df = self.sources.roots.select(
            "tree",
            col("digest").alias("root"),
            array().cast(PROOF_SCHEMA).alias("proof"),
        )
        sources_df = self.sources.leaves.join(
            leaves_df.select(col("tree").alias("source")).distinct(), "source"
        )
        source_proofs_df = self.sources.with_proofs(
            materialize(sources_df.drop("width"), "wanted-sources"), root_df
        )
        return self.rows.with_proofs(
            leaves_df,
            source_proofs_df.selectExpr(
                "source AS tree", "digest AS subroot", "root", "proof"
            ),
        )


def write_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Write a manifest of the given `fields` to `path`, which must not already contain one.

    `documents` must have `doc_id` and `source` columns. Every row becomes a leaf, including duplicates. Within a
    source, leaves are sorted by id (nulls last), then by digest. Subroots are sorted by the UTF-8 bytes of their
    source (nulls first). Null and empty fields hash differently, other columns are ignored, and empty input produces
    a manifest with no root. Texts are hashed on read and never shuffled, so their length is limited only by what
    Spark can read. `shape.stride` does not affect any digest or proof.
    """
    tree_key = coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "tree"
    )
    leaves_df = materialize(
        documents.select(
            tree_key, doc_id(), _id_order(), row_digest(fields).alias("digest")
        ),
        "leaves",
    )
    row_forest = MerkleForest.write(
        leaves_df, ["id_order", "digest"], f"{path}/rows", shape
    )
    subroots_df = row_forest.roots.selectExpr("'' AS tree", "tree AS source", "digest")
    source_forest = MerkleForest.write(
        subroots_df, ["source"], f"{path}/sources", shape
    )
    settings = {
        "fields": lit(list(fields)),
        "arity": lit(shape.arity),
        "stride": lit(shape.stride),
    }
    header_df = save_snapshot(
        source_forest.roots.agg(F.max("digest").alias("root")).withColumns(settings),
        f"{path}/header",
    )
    return Manifest(header_df.first().root, tuple(fields), row_forest, source_forest)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest written by `write_manifest`. A partially written manifest has no header and raises an error."""
    header = spark.read.parquet(f"{path}/header").first()
    shape = TreeShape(header.arity, header.stride)
    row_forest, source_forest = (
        MerkleForest.read(spark, f"{path}/{subdir}", shape)
        for subdir in ("rows", "sources")
    )
    return Manifest(header.root, tuple(header.fields), row_forest, source_forest)
