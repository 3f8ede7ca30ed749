"""Exact detection of near-duplicate embeddings by cosine similarity, using a dual-tree traversal of a cover tree.

Identical vectors are deduplicated first. Spark builds and prunes the top of the tree (``cover_cells``). Each cell's
subtree is built once and materialized, and each remaining cell pair is traversed in one task (``cover_tree``).
Pruning depends on the data: for uniformly distributed high-dimensional vectors almost no cell pairs are pruned, and
the cost is quadratic in the number of vectors.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import expand_counts
from tripstrata.llm.cover_cells import partition_into_cells
from tripstrata.llm.cover_tree import (
    CoverTree,
    compute_tree_order,
    compute_level_radii,
    find_linked_ranges,
)
from tripstrata.llm.vectors import to_unit_vectors, filter_valid_vectors
from tripstrata.operators.components import connected_components, union_roots
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.sources.workspace import materialize

_PAIR_BATCH_SIZE = 2**20

# Callback that takes the vectors of a cell pair and their linked ranges, in the format of ``find_linked_ranges``.
LinkHandler = Callable[[pa.Table, Iterator[np.ndarray]], Iterator[pa.RecordBatch]]


def find_embedding_components(
    embeddings: DataFrame, min_cosine: float = 0.95, cell_rows: int = 2**14
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` (true for a component's smallest id) for each ``vec_id``.

    Two vectors of the same dimension are linked if their cosine similarity, in double precision, is at least
    ``min_cosine``. Links are counted and merged within each task, so a cluster of n near duplicates never expands
    to n * n rows.

    Only ``vec_id`` and ``embedding`` are read. Null vectors, zero vectors and vectors with a null or non-finite
    element have no links. Duplicate ids count once, rows with a null id are dropped, and empty input returns no rows.
    """
    id_mapping, distinct = _deduplicate_vectors(embeddings)
    schema = "vec_id bigint, links bigint, anchor bigint"
    partials = materialize(
        _traverse_cell_pairs(
            distinct, min_cosine, cell_rows, _emit_link_counts_and_anchors, schema
        ),
        "links",
    )
    link_counts = partials.groupBy(F.col("vec_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(partials.select("vec_id", "anchor"))
    node_stats = materialize(link_counts.join(components, "node", "left"), "components")
    linked = id_mapping.join(node_stats, F.expr("original = node"))

    ids = embeddings.select(F.col("vec_id").cast("bigint")).dropna().distinct()
    component = F.coalesce("component", "original", "vec_id")
    return ids.join(linked, "vec_id", "left").select(
        "vec_id",
        F.expr("coalesce(links - 1, 0) AS n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    embeddings: DataFrame, min_cosine: float = 0.95, cell_rows: int = 2**14
) -> DataFrame:
    """Return the id pairs ``one`` < ``other`` of all linked distinct vectors, using each vector's smallest id."""
    _, distinct = _deduplicate_vectors(embeddings)
    return _traverse_cell_pairs(
        distinct, min_cosine, cell_rows, _emit_pairs, "one bigint, other bigint"
    )


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each valid ``vec_id`` with its canonical id (``original``), and the distinct vectors with ``copies`` counts."""
    digest = F.struct(
        *(
            F.xxhash64(F.lit(seed), F.size("embedding"), "embedding")
            for seed in range(2)
        )
    )
    vectors = materialize(
        filter_valid_vectors(embeddings).withColumn("digest", digest), "vectors"
    )
    groups = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("original"), F.expr("count(*) AS copies")
    )
    duplicates = broadcast_if_small(materialize(groups.where("copies > 1"), "copies"))
    with_original = vectors.join(duplicates, "digest", "left").withColumn(
        "original", F.coalesce("original", "vec_id")
    )
    distinct = with_original.where("vec_id = original").select(
        "vec_id", "embedding", F.expr("coalesce(copies, 1) AS copies")
    )
    return with_original.select("vec_id", "original"), distinct


def _traverse_cell_pairs(
    vectors: DataFrame,
    min_cosine: float,
    cell_rows: int,
    handler: LinkHandler,
    schema: str,
) -> DataFrame:
    radii = compute_level_radii(min_cosine)
    assigned, pairs = partition_into_cells(vectors, min_cosine, cell_rows)

    def build_subtree(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("vec_id")
        order, depths = compute_tree_order(to_unit_vectors(cell["embedding"]), radii)
        columns = {name: cell[name].take(order) for name in cell.column_names}
        return pa.table(
            columns | {"place": np.arange(len(order), dtype=np.int32), "depth": depths}
        )

    def traverse_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by(
            [("cell", "ascending"), ("place", "ascending")]
        )
        points = to_unit_vectors(rows["embedding"])
        depths = rows["depth"].to_numpy()
        right_start = np.flatnonzero(depths == 0)[-1]
        right_tree = CoverTree(points[right_start:], depths[right_start:], radii)
        left_tree = (
            CoverTree(points[:right_start], depths[:right_start], radii)
            if right_start
            else right_tree
        )
        offsets = np.array([[0], [0], [right_start], [right_start]])
        yield from handler(
            rows,
            (
                ranges + offsets
                for ranges in find_linked_ranges(left_tree, right_tree, min_cosine)
            ),
        )

    subtree_schema = assigned.selectExpr(
        "*", "0 AS place", "0 AS depth"
    ).schema.toNullable()
    subtrees = materialize(
        assigned.groupBy("cell").applyInArrow(build_subtree, subtree_schema), "subtrees"
    )
    pair_cells = pairs.withColumn(
        "cell", F.explode(F.array_distinct(F.array("one", "other")))
    )
    return (
        subtrees.join(broadcast_if_small(pair_cells), "cell")
        .groupBy("one", "other")
        .applyInArrow(traverse_pair, schema)
    )


def _emit_link_counts_and_anchors(
    rows: pa.Table, linked: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked vector's count of linked copies, including its own, and its local component root (``anchor``)."""
    ids = rows["vec_id"].to_numpy()
    cumulative_copies = np.append(0, np.cumsum(rows["copies"].to_numpy()))
    link_deltas, chain_deltas = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))
    for ranges in linked:
        mirrored = ranges[:, ranges[0] != ranges[2]][[2, 3, 0, 1]]
        start, end, other_start, other_end = np.hstack([ranges, mirrored])
        neighbour_counts = cumulative_copies[other_end] - cumulative_copies[other_start]
        np.add.at(
            link_deltas,
            np.append(start, end),
            np.append(neighbour_counts, -neighbour_counts),
        )
        np.add.at(
            chain_deltas, np.append(start + 1, end), np.repeat([1, -1], len(start))
        )
        roots = union_roots(roots, ranges[[0, 2]])
    # All points in a linked range are connected, at least via the paired range, so union each with its predecessor.
    chained_idx = np.flatnonzero(np.cumsum(chain_deltas))
    roots = union_roots(roots, np.stack([chained_idx, chained_idx - 1]))
    link_counts = np.cumsum(link_deltas)[:-1]
    yield pa.record_batch(
        {"vec_id": ids, "links": link_counts, "anchor": ids[roots]}
    ).filter(link_counts > 0)


def _emit_pairs(
    rows: pa.Table, linked: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    ids = rows["vec_id"].to_numpy()
    for start, end, other_start, other_end in linked:
        range_idx, offset = expand_counts(end - start)
        left_idx = start[range_idx] + offset
        right_starts = np.maximum(other_start[range_idx], left_idx + 1)
        counts = other_end[range_idx] - right_starts
        for batch in np.array_split(
            np.arange(len(left_idx)), counts.sum() // _PAIR_BATCH_SIZE + 1
        ):
            row, offset = expand_counts(counts[batch])
            pair_ids = np.sort(
                [ids[left_idx[batch][row]], ids[right_starts[batch][row] + offset]],
                axis=0,
            )
            yield pa.record_batch({"one": pair_ids[0], "other": pair_ids[1]})
