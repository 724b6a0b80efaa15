"""Near-duplicate detection using an exact Jaccard self-join on each document's set of word shingles.

Identical sets are deduplicated first. `jaccard_screen` then groups the distinct sets into candidate clusters. Each
cluster is partitioned into tiles of bounded size, and a task self-joins a tile using the `pigeonhole` index,
verifying candidates against their full sets. When only groups are needed, tasks return component labels, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    nvl2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sitetally.llm.arrays import from_binary, owners, to_binary
from sitetally.llm.documents import (
    KEY,
    join_narrow_table,
    document_key,
    keep_first_per_group,
)
from sitetally.llm.jaccard_screen import (
    Shingling,
    find_candidate_clusters,
    build_set_profiles,
)
from sitetally.llm.pigeonhole import (
    JaccardThreshold,
    merge_similar_sets,
    iter_verified_pairs,
)
from sitetally.llm.tasks import BatchColumns, map_slices, with_text_columns
from sitetally.operators.components import find_connected_components
from sitetally.operators.joins import join_lookup
from sitetally.scratch import materialize

TILE_SHINGLES = 800_000
# Fixed per-set overhead added to the shingle count, which bounds the number of sets in a tile.
_SET_WEIGHT = 64
_TILE_KEY = ("cluster", "part", "other_part")


def _num_parts(part_size: int, condition: Column | None = None) -> Column:
    weight = col("n_shingles") + _SET_WEIGHT
    return ceil(
        F.sum(weight if condition is None else when(condition, weight).otherwise(0))
        / part_size
    )


def _hashed_part(num_parts_col: str) -> Column:
    return pmod(xxhash64("set_id"), num_parts_col)


def _replicate_to_tiles(
    members: DataFrame, own_part: Column, num_other_parts: Column
) -> DataFrame:
    """Replicate each member to every tile that pairs its `own_part` with one of the first `num_other_parts` parts."""
    tiles = members.withColumn("own_part", own_part).withColumn(
        "met", explode(sequence(lit(0), num_other_parts - 1))
    )
    return tiles.withColumns(
        {"part": least("own_part", "met"), "other_part": greatest("own_part", "met")}
    )


def _with_shingles(
    members: DataFrame, documents: DataFrame, shingling: Shingling
) -> DataFrame:
    """Replace the members' KEY columns with `shingles`. A text is shingled once, before replication to tiles."""
    texts = join_narrow_table(
        documents.select(*document_key(), "text"), members, KEY
    ).drop(*KEY)
    deduped = texts.dropDuplicates(["cluster", "set_id"])
    return with_text_columns(
        deduped, lambda batch: [to_binary(*shingling.sets(batch))], "shingles binary"
    ).drop("text")


def _unpack_shingle_sets(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return from_binary(rows["shingles"], np.uint64)


def _join_tiles(tiles: DataFrame, shingling: Shingling) -> DataFrame:
    """Return each set's new `root` per tile: the `pivot` if connected to it, otherwise another representative set."""

    def join_tile(tile: pa.Table) -> pa.Table:
        pivot = tile["pivot"][0].as_py()
        # XOR gives the pivot the smallest label, which is the one a merge keeps.
        labels = (tile["root"].to_numpy() ^ pivot).view(np.uint64)
        merged = merge_similar_sets(
            *_unpack_shingle_sets(tile), labels, shingling.threshold
        )
        return pa.table(
            {
                "cluster": tile["cluster"],
                "set_id": tile["set_id"],
                "root": merged.view(np.int64) ^ pivot,
            }
        )

    grouped = tiles.select(*_TILE_KEY, "set_id", "root", "pivot", "shingles").groupBy(
        *_TILE_KEY
    )
    return materialize(
        grouped.applyInArrow(join_tile, "cluster long, set_id long, root long"),
        "tile-roots",
    )


def _join_with_pivots(
    members: DataFrame, documents: DataFrame, shingling: Shingling
) -> DataFrame:
    """Self-join each part together with its cluster's pivot (the most typical set). Most clusters have one part."""
    is_pivot = col("set_id") == col("pivot")
    parts = when(is_pivot, sequence(lit(0), col("parts") - 1)).otherwise(
        array(_hashed_part("parts"))
    )
    tiles = _with_shingles(members, documents, shingling).withColumn(
        "part", explode(parts)
    )
    return _join_tiles(
        tiles.withColumns({"other_part": col("part"), "root": col("set_id")}), shingling
    )


def _prune_unmatchable_sets(members: DataFrame, shingling: Shingling) -> DataFrame:
    """Filter out sets that have too many unshared shingles to reach the threshold within their cluster."""

    def explode_shingles(batch: pa.RecordBatch) -> BatchColumns:
        shingles, bounds = _unpack_shingle_sets(batch)
        return (
            *batch.select(["cluster", "set_id"]).take(owners(bounds)).columns,
            shingles,
        )

    sets = members.select("cluster", "set_id", "shingles")
    exploded = map_slices(
        sets, explode_shingles, "cluster long, set_id long, shingle long", "shingles"
    )
    frequencies = exploded.groupBy("cluster", "shingle").agg(
        count("*").alias("holders"), F.min("set_id").alias("set_id")
    )
    unshared_counts = (
        frequencies.filter("holders = 1")
        .groupBy("cluster", "set_id")
        .agg(count("*").alias("own"))
    )
    num_shared = col("n_shingles") - coalesce("own", lit(0))
    can_match = shingling.threshold.links(
        num_shared, col("n_shingles"), greatest(num_shared, "smallest")
    )
    return (
        members.join(unshared_counts, ["cluster", "set_id"], "left")
        .filter(can_match)
        .drop("own")
    )


def _join_across_parts(
    members: DataFrame, documents: DataFrame, shingling: Shingling, tile_shingles: int
) -> DataFrame:
    """In multi-part clusters, compare the sets not yet connected to the pivot against all other sets."""
    members = materialize(
        _with_shingles(members, documents, shingling), "large-clusters"
    )
    members = materialize(_prune_unmatchable_sets(members, shingling), "large-clusters")
    is_unconnected = col("root") != col("pivot")
    part_counts = members.groupBy("cluster").agg(
        _num_parts(tile_shingles // 2, is_unconnected).alias("loose_parts"),
        _num_parts(tile_shingles // 2, ~is_unconnected).alias("core_parts"),
    )
    own_part = when(is_unconnected, _hashed_part("loose_parts")).otherwise(
        col("loose_parts") + _hashed_part("core_parts")
    )
    num_other_parts = col("loose_parts") + when(
        is_unconnected, col("core_parts")
    ).otherwise(0)
    return _join_tiles(
        _replicate_to_tiles(
            join_lookup(members, part_counts.filter("loose_parts > 0"), ["cluster"]),
            own_part,
            num_other_parts,
        ),
        shingling,
    )


def _find_set_components(
    documents: DataFrame, profiles: DataFrame, shingling: Shingling, tile_shingles: int
) -> DataFrame:
    """Return the connected `component` of each `set_id` that is similar to at least one other set."""
    members = materialize(
        find_candidate_clusters(documents, profiles, shingling), "cluster-members"
    )
    cluster_stats = members.groupBy("cluster").agg(
        _num_parts(tile_shingles).alias("parts"),
        max_by("set_id", struct("probes", "set_id")).alias("pivot"),
        F.min("n_shingles").alias("smallest"),
    )
    members = materialize(
        join_lookup(members, cluster_stats, ["cluster"]), "tile-members"
    )
    roots = _join_with_pivots(members, documents, shingling)
    if not (multipart_members := members.filter("parts > 1")).isEmpty():
        multipart_members = materialize(
            multipart_members.join(roots.distinct(), ["cluster", "set_id"]),
            "tile-members",
        )
        roots = roots.unionByName(
            _join_across_parts(multipart_members, documents, shingling, tile_shingles)
        )
    edges = roots.filter("set_id <> root").select("set_id", "root", "cluster")
    return find_connected_components(edges.toDF("left", "right", "area")).toDF(
        "set_id", "component"
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, percent: int, tile_shingles: int
) -> DataFrame:
    """Return each row's profile with its group's `component_id`, `component_size` and `first` document KEY."""
    shingling = Shingling(shingle_words, JaccardThreshold(percent))
    profiles = build_set_profiles(documents, shingling)
    components = _find_set_components(documents, profiles, shingling, tile_shingles)
    group_key = {
        "set_id": coalesce("component", "set_id"),
        "set_check": nvl2("component", lit(0), "set_check"),
    }
    rows = materialize(
        join_lookup(
            profiles.drop("entries"), components, ["set_id"], "left"
        ).withColumns(group_key),
        "groups",
    )
    group_stats = (
        rows.filter("n_shingles > 0")
        .groupBy(*group_key)
        .agg(
            F.min("doc_id").alias("smallest"),
            count("*").alias("size"),
            F.min(struct(*KEY)).alias("first"),
        )
    )
    return join_lookup(rows, group_stats, list(group_key), "left").withColumns(
        {
            "component_id": coalesce("smallest", "doc_id"),
            "component_size": coalesce("size", lit(1)),
        }
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Assign every row to a connected component of near-duplicate documents.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `component_size`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct n-grams of
    `shingle_words` words, or a single shingle of all its words if it has fewer. Two documents match if the Jaccard
    similarity of their sets is at least `percent` percent. Shingles are compared by 64-bit hashes. `tile_shingles`
    bounds a task's memory and does not change the result.

    A null or blank text has an empty set and matches nothing. Matching uses only the text, so duplicate rows land
    in the same group, while rows that only share an id may not. A null id counts toward the group size but is
    ignored when choosing `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    rows = _assign_duplicate_groups(documents, shingle_words, percent, tile_shingles)
    return rows.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each of the `near_duplicate_groups`.

    All columns are preserved. Null ids sort last, and a hash of the text breaks ties. Among rows with the same id
    and text, an arbitrary one is kept.
    """
    duplicates = _assign_duplicate_groups(
        documents, shingle_words, percent, tile_shingles
    ).filter("component_size > 1")
    return keep_first_per_group(documents, duplicates)


class SimilarPairs(NamedTuple):
    """Similarity join result. Documents with the same shingle set form a class, identified by its smallest id."""

    # `class_id`, `other_class_id` and `similarity`, with one row per pair of matching classes.
    pairs: DataFrame
    # `doc_id` and `class_id` of every row with at least one word.
    members: DataFrame


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Return all pairs of distinct shingle sets that match, as defined in `near_duplicate_groups`.

    Documents with identical sets are not expanded into pairs. The number of pairs is quadratic in the size of a
    group of near-duplicates, so prefer `near_duplicate_groups` when group membership is enough.
    """
    shingling = Shingling(shingle_words, JaccardThreshold(percent))

    def join_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        ids = tile["set_id"].to_numpy()
        parts = tile["own_part"].to_numpy()
        is_diagonal = key[1] == key[2]
        for left, right, similarity in iter_verified_pairs(
            *_unpack_shingle_sets(tile),
            shingling.threshold,
            lambda a, b: is_diagonal | (parts[a] != parts[b]),
        ):
            pair_ids = np.minimum(ids[left], ids[right]), np.maximum(
                ids[left], ids[right]
            )
            yield pa.record_batch(
                [*pair_ids, similarity], ["set_id", "other_set", "similarity"]
            )

    profiles = build_set_profiles(documents, shingling)
    sets = materialize(
        find_candidate_clusters(documents, profiles, shingling), "tile-members"
    )
    part_counts = sets.groupBy("cluster").agg(
        _num_parts(tile_shingles // 2).alias("parts")
    )
    members = join_lookup(
        _with_shingles(sets, documents, shingling), part_counts, ["cluster"]
    )
    tiles = _replicate_to_tiles(members, _hashed_part("parts"), col("parts"))
    set_pairs = (
        tiles.groupBy(*_TILE_KEY)
        .applyInArrow(join_tile, "set_id long, other_set long, similarity double")
        .distinct()
    )

    non_empty = profiles.filter("n_shingles > 0")
    classes = non_empty.groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    class_pairs = join_lookup(
        join_lookup(set_pairs, classes, ["set_id"]),
        classes.toDF("other_set", "other"),
        ["other_set"],
    )
    return SimilarPairs(
        class_pairs.selectExpr(
            "least(class_id, other) class_id",
            "greatest(class_id, other) other_class_id",
            "similarity",
        ),
        join_lookup(non_empty, classes, ["set_id"]).select("doc_id", "class_id"),
    )
