"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from sitetally.operators.joins import join_lookup
from sitetally.parallel import register_pickle_by_value
from sitetally.scratch import materialize

register_pickle_by_value(__name__)

EDGES_PER_CHUNK = 1_000_000


def _contract_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a chunk of edges to the root of its component within that chunk."""
    codes, nodes = pd.factorize(pd.concat([edges["left"], edges["right"]]))
    # Choose roots by hash rather than by value, so that long chains of sorted ids contract quickly.
    hash_order = np.argsort(pd.util.hash_array(nodes.to_numpy()))
    left, right = np.split(np.argsort(hash_order)[codes], 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    edge_index_by_root = np.empty(len(nodes), dtype=np.int64)
    edge_index_by_root[root[left]] = np.arange(len(edges))
    nodes = nodes[hash_order]
    return pd.DataFrame(
        {
            "area": edges["area"].to_numpy()[edge_index_by_root[root]],
            "node": nodes,
            "root": nodes[root],
        }
    )


def _contract_edges_in_chunks(
    batches: Iterator[pd.DataFrame], chunk_edges: int
) -> Iterator[pd.DataFrame]:
    chunk: list[pd.DataFrame] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_edges:
            yield _contract_edges(pd.concat(chunk))
            chunk = []
    if chunk:
        yield _contract_edges(pd.concat(chunk))


def find_connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return one row per `node`, with `component` set to a representative node of its connected component.

    `edges` must have non-null `left`, `right` and `area` columns. `area` is a partitioning hint that co-locates
    related edges, such as those of one client; it only affects performance. Each task contracts chunks of up to
    roughly `chunk_edges` edges, and roots that share a node form the smaller graph for the next pass. Areas that fit
    in one chunk converge in a single pass; a giant component takes a number of passes logarithmic in its size.
    """
    output_schema = edges.select(
        "area", col("left").alias("node"), col("right").alias("root")
    ).schema
    contract = partial(_contract_edges_in_chunks, chunk_edges=chunk_edges)
    star_edges = materialize(
        edges.hint("rebalance", "area").mapInPandas(contract, output_schema), "stars"
    )
    roots = star_edges.groupBy("node").agg(
        F.min("root").alias("component"), F.max("root").alias("last_root")
    )
    labels = roots.drop("last_root")
    if not roots.where(col("component") != col("last_root")).count():
        return labels
    cross_chunk_edges = join_lookup(star_edges, labels, ["node"]).where(
        col("root") != col("component")
    )
    next_edges = cross_chunk_edges.groupBy(
        col("root").alias("left"), col("component").alias("right")
    )
    merged_labels = find_connected_components(
        next_edges.agg(F.min("area").alias("area")), chunk_edges
    ).toDF("component", "merged")
    return join_lookup(labels, merged_labels, ["component"], "left").select(
        "node", coalesce("merged", "component").alias("component")
    )
