"""Connected components of a graph given as a DataFrame of edges.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), whose iteration count grows logarithmically with path length. Before each iteration, every
task contracts its own edges locally, which resolves most small components immediately. Neighbours are only
aggregated, never collected into lists, so nodes can have any degree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.sources.workspace import materialize

_EDGES_PER_CONTRACTION = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` must have two non-null bigint columns. Edge direction and duplicate edges are ignored.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    oriented_edges = _contract(oriented_edges)
    while not _has_converged(oriented_edges):
        oriented_edges = _contract(
            _small_star(materialize(_large_star(oriented_edges), "links"))
        )
    roots = (
        oriented_edges.select("low")
        .distinct()
        .selectExpr("low AS node", "low AS component")
    )
    return oriented_edges.toDF("node", "component").unionByName(roots)


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, true AS points), struct(low AS node, false AS points)))"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest")),
        "lowest",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges), F.expr("low = node"), "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges), F.expr("high = node"))
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _contract(edges: DataFrame) -> DataFrame:
    """Contract edges within each partition, coalescing first because larger partitions merge more components."""
    distinct_edges = materialize(edges.distinct(), "links")
    num_partitions = distinct_edges.count() // _EDGES_PER_CONTRACTION + 1
    return materialize(
        distinct_edges.coalesce(num_partitions).mapInArrow(
            _contract_edge_batches, "high bigint, low bigint"
        ),
        "links",
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered_edges += batch.num_rows
        if num_buffered_edges >= _EDGES_PER_CONTRACTION:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, num_buffered_edges = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Replace ``edges`` with one edge from each non-root node to the smallest node in its local component."""
    nodes, indexes = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = union_roots(np.arange(len(nodes)), indexes.reshape(2, -1))
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
    )


def union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the 2 x N array ``edges`` into the union-find ``roots`` and return each node's smallest connected node."""
    roots = roots.copy()
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
