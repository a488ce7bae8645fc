"""Connected components of a large graph, computed by recursively contracting subgraphs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.session import materialize_as_parquet

BATCHES_PER_SUBGRAPH = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every `node` to its `root`, the smallest node in its connected component.

    `edges` is a materialized edge list with two long columns. Each task finds the components of bounded subgraphs,
    and a node's edges may span many of them. Conflicting local roots for a node are linked in a smaller graph, which
    is solved recursively.
    """
    edges = edges.toDF("node", "other")
    bidirectional_df = edges.union(edges.select("other", "node"))
    partitioned_df = bidirectional_df.repartitionByRange(
        "node", "other"
    ).sortWithinPartitions("node", "other")
    local_roots_df = materialize_as_parquet(
        partitioned_df.mapInArrow(_find_local_components, "node long, claim long")
    )
    roots_df = materialize_as_parquet(
        local_roots_df.groupBy("node").agg(F.min("claim").alias("root"))
    )
    conflicts_df = materialize_as_parquet(
        local_roots_df.join(roots_df, "node")
        .filter("claim != root")
        .select("claim", "root")
        .distinct()
    )
    if conflicts_df.isEmpty():
        return roots_df
    resolved_df = connected_components(conflicts_df).toDF("root", "settled")
    return materialize_as_parquet(
        roots_df.join(resolved_df, "root", "left").select(
            "node", F.coalesce("settled", "root").alias("root")
        )
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for subgraph_batches in batched(batches, BATCHES_PER_SUBGRAPH):
        edges = pa.Table.from_batches(subgraph_batches)
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["other"]]), return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "claim": nodes[_find_roots(len(nodes), *np.split(endpoints, 2))],
            }
        )


def _find_roots(node_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    parent = np.arange(node_count)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent
