"""Merkle trees stored as tables, with only every few levels persisted.

Between two stored levels, a tree splits into aligned subtrees of bounded size. Proofs need their internal nodes, so
these are recomputed from each subtree's stored descendants, used to extract the sibling digests, and then discarded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from sitetally.operators.joins import join_lookup
from sitetally.operators.numbering import add_row_index
from sitetally.scratch import materialize, list_folder
from sitetally.sources.tables import save_snapshot

# One step per level, from the node upwards: the concatenated digests of its left siblings and of its right siblings.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"
# Subtree size is capped because each subtree is collected into a single row.
MAX_SUBTREE_NODES = 1 << 16

_SUBTREE_KEY = ["tree", "subtree"]


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: each group of `arity` consecutive nodes shares a parent, and every `stride`-th level is stored."""

    arity: int = 16
    stride: int = 2

    def __post_init__(self) -> None:
        if self.arity < 2 or self.stride < 1 or self.span > MAX_SUBTREE_NODES:
            raise ValueError(
                f"need arity >= 2, stride >= 1 and arity ** stride <= {MAX_SUBTREE_NODES}"
            )

    @property
    def span(self) -> int:
        """Number of nodes in one stored level that descend from a single node of the next stored level."""
        return self.arity**self.stride


def sha256_concat(*parts: Column) -> Column:
    """Return the SHA-256 of the concatenated strings as lowercase hex."""
    return sha2(concat(*parts), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf and the sibling digests in its proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha256_concat(step["before"], node, step["after"]),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof into one digest, level by level and from left to right."""
    return sha256_concat(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        )
    )


def _ancestor_index(span: int) -> Column:
    return expr(f"index DIV {span}")


def _concat_digests(tier_col: str, start: Column, count: Column | int) -> Column:
    return array_join(F.slice(tier_col, start + 1, count), "")


def _subtree_height(shape: TreeShape) -> Column:
    """Return the number of levels that exist in a subtree. A tree ends at the first level with a single node."""
    return sum(
        (col("width") > shape.arity**height).cast("int")
        for height in range(shape.stride)
    )


def _build_subtrees(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Build one row per `subtree`, with the stored nodes in `tier_0`, their parents in `tier_1`, and so on."""

    def hash_parents(tier_col: str) -> Column:
        group_starts = sequence(lit(0), size(tier_col) - 1, lit(shape.arity))
        return transform(
            group_starts,
            lambda start: sha256_concat(_concat_digests(tier_col, start, shape.arity)),
        )

    sorted_digests = sort_array(collect_list(struct("index", "digest")))["digest"]
    subtrees = nodes.groupBy(*_SUBTREE_KEY).agg(
        F.max("width").alias("width"), sorted_digests.alias("tier_0")
    )
    for height in range(shape.stride):
        subtrees = subtrees.withColumn(
            f"tier_{height + 1}", hash_parents(f"tier_{height}")
        )
    return subtrees


def _subtree_proof_steps(shape: TreeShape) -> Column:
    """Return the proof steps from the node at `index` to the root of its subtree."""

    def build_step(height: int) -> Column:
        tier_col = f"tier_{height}"
        pos = expr(f"int(index % {shape.span} DIV {shape.arity**height})")
        n_left = pos % shape.arity
        before = _concat_digests(tier_col, pos - n_left, n_left)
        after = _concat_digests(tier_col, pos + 1, shape.arity - 1 - n_left)
        return struct(before.alias("before"), after.alias("after"))

    return F.slice(
        array(*map(build_step, range(shape.stride))), 1, _subtree_height(shape)
    )


@dataclass(frozen=True)
class MerkleForest:
    """The stored levels of a set of Merkle trees, ordered from the leaves up.

    Each node has a `tree`, an `index` within a level of `width` nodes, and a `digest`. The root of a shorter tree is
    repeated in the levels above it, so the last level contains exactly the roots.
    """

    levels: Sequence[DataFrame]
    shape: TreeShape

    @classmethod
    def write(
        cls, leaves: DataFrame, order_by: Sequence[str], path: str, shape: TreeShape
    ) -> MerkleForest:
        """Write a tree over the `digest`s of each non-null `tree`, sorted by `order_by`. Leaves keep their columns."""
        indexed_leaves = add_row_index(leaves, ["tree"], order_by)
        indexed_leaves = indexed_leaves.withColumnsRenamed(
            {"row_index": "index", "total_rows": "width"}
        )
        levels = [save_snapshot(indexed_leaves, f"{path}/level-0")]
        max_width = levels[0].agg(F.max("width")).first()[0] or 0
        root_by_height = array(
            *(col(f"tier_{height}")[0] for height in range(shape.stride + 1))
        )
        while shape.span ** (len(levels) - 1) < max(max_width, 2):
            next_level = _build_subtrees(
                levels[-1].withColumn("subtree", _ancestor_index(shape.span)), shape
            ).select(
                "tree",
                col("subtree").alias("index"),
                expr(f"(width - 1) DIV {shape.span} + 1").alias("width"),
                root_by_height[_subtree_height(shape)].alias("digest"),
            )
            levels.append(
                save_snapshot(next_level, f"{path}/level-{len(levels) * shape.stride}")
            )
        return cls(levels, shape)

    @classmethod
    def read(cls, spark: SparkSession, path: str, shape: TreeShape) -> MerkleForest:
        n_levels = sum(name.startswith("level-") for name in list_folder(spark, path))
        return cls(
            [
                spark.read.parquet(f"{path}/level-{level_idx * shape.stride}")
                for level_idx in range(n_levels)
            ],
            shape,
        )

    @property
    def leaves(self) -> DataFrame:
        return self.levels[0]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("tree", "digest")

    def leaves_unlike(self, other: MerkleForest) -> DataFrame:
        """Return the leaves, excluding those whose lowest stored ancestor matches `other` in position and digest."""
        if self.shape != other.shape:
            return self.leaves
        changed_nodes = self.levels[1].join(
            other.levels[1], ["tree", "index", "digest"], "left_anti"
        )
        subtrees = materialize(
            changed_nodes.selectExpr("tree", "index AS subtree"), "differing-subtrees"
        )
        leaves = self.leaves.withColumn("subtree", _ancestor_index(self.shape.span))
        return leaves.join(subtrees, _SUBTREE_KEY, "left_semi").drop("subtree")

    def with_proofs(self, targets: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add a `proof` column to rows that reference a leaf by `tree` and `index`; null if the leaf does not exist.

        `root_proofs` has one row per `tree`, with the `proof` that continues above its root. Its other columns are
        added too. Proofs are built top-down, so steps shared by many leaves are shuffled once and complete proofs are
        never shuffled. Only the subtrees above a target leaf are rehashed.
        """
        extra_cols = root_proofs.drop("tree", "proof").columns
        proofs = root_proofs.withColumn("index", lit(0).cast("long"))
        for level_idx, level in reversed(list(enumerate(self.levels[:-1]))):
            ancestors = targets.select(
                "tree", _ancestor_index(self.shape.span**level_idx).alias("index")
            ).distinct()
            requested = (ancestors if level_idx else targets).withColumn(
                "subtree", _ancestor_index(self.shape.span)
            )
            nodes = level.withColumn("subtree", _ancestor_index(self.shape.span))
            subtrees = _build_subtrees(
                nodes.join(
                    requested.select(_SUBTREE_KEY).distinct(), _SUBTREE_KEY, "left_semi"
                ),
                self.shape,
            )
            subtrees = subtrees.join(
                proofs.withColumnRenamed("index", "subtree"), _SUBTREE_KEY
            )
            proof = concat(_subtree_proof_steps(self.shape), "proof").alias("proof")
            proofs = join_lookup(requested, subtrees, _SUBTREE_KEY, "left").select(
                *requested.drop("subtree").columns, *extra_cols, proof
            )
        return proofs
