"""The upper levels of a cover tree, which Spark builds and traverses until every cell fits in one task.

Each cell is identified by the id of its centre vector and stores its covering radius. At each level, oversized cells
are split among new centres, one of which is the parent's centre. A table of candidate cell pairs that may still
contain a link is propagated to each level and pruned using those radii.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import to_list_array
from tripstrata.llm.cover_tree import EPSILON, cosine_to_distance
from tripstrata.llm.sampling import hash_uniform
from tripstrata.llm.vectors import to_unit_vectors
from tripstrata.llm.words import mix
from tripstrata.operators.frames import broadcast_if_small, union_all
from tripstrata.sources.workspace import materialize

_MAX_CHILDREN = 64
# Approximate number of vectors sampled per cell as candidate centres. Affects performance, never the result.
_CENTRE_CANDIDATES = 1024


def partition_into_cells(
    vectors: DataFrame, min_cosine: float, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Partition ``vectors`` into cells of at most ``cell_rows`` rows.

    Returns the vectors with a ``cell`` column, and the candidate cell pairs (``one``, ``other``) to compare. Each
    embedding dimension gets a separate tree. Every cell is paired with itself, and other pairs appear once.
    """
    with_length = vectors.withColumn("length", F.size("embedding"))
    roots = with_length.groupBy("length").agg(
        F.expr("min(vec_id) AS cell"), F.expr("count(*) AS size")
    )
    cells = materialize(
        roots.withColumns({"radius": F.lit(2.0), "centre": F.array(F.lit(0.0))}),
        "cells",
    )
    assigned = with_length.join(broadcast_if_small(cells), "length").select(
        *vectors.columns, "cell"
    )
    pairs = cells.selectExpr("cell AS one", "cell AS other")
    leaves = []

    while not (
        oversized := cells.where(F.col("size") > cell_rows).select("cell", "size")
    ).isEmpty():
        leaves.append(assigned.join(broadcast_if_small(oversized), "cell", "anti"))
        reassigned = _split_oversized_cells(
            assigned.join(broadcast_if_small(oversized), "cell"), cell_rows
        )
        children = reassigned.groupBy("parent", "cell").agg(
            F.expr("count(*) AS size"),
            F.max("distance").alias("radius"),
            F.max("centre").alias("centre"),
        )
        unchanged = (
            cells.where(F.col("size") <= cell_rows)
            .withColumn("parent", F.col("cell"))
            .select(children.columns)
        )
        cells = materialize(children.union(unchanged), "cells")
        pairs = materialize(
            _find_child_pairs(pairs, cells, float(cosine_to_distance(min_cosine))),
            "pairs",
        )
        assigned = reassigned.select(assigned.columns)
    return union_all([*leaves, assigned]), pairs


def _find_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand ``pairs`` into the child cell pairs whose bounding balls are within ``max_distance`` of each other."""
    left, right = (broadcast_if_small(cells).alias(name) for name in "ab")
    distance = F.expr(
        "sqrt(aggregate(zip_with(a.centre, b.centre, (x, y) -> (x - y) * (x - y)), 0d, (s, x) -> s + x))"
    )
    return (
        pairs.join(left, F.expr("one = a.parent"))
        .join(right, F.expr("other = b.parent"))
        .where("one != other OR a.cell <= b.cell")
        .where(distance <= F.expr("a.radius + b.radius") + (max_distance + EPSILON))
        .selectExpr("a.cell AS one", "b.cell AS other")
    )


def _split_oversized_cells(members: DataFrame, cell_rows: int) -> DataFrame:
    """Reassign the vectors of oversized cells to the nearest new centre, salting each cell into slices.

    Adds each vector's ``parent`` cell, its ``distance`` from the new centre and, on centre rows only, the unit
    vector ``centre``.
    """

    def select_cell_centres(candidates: pa.Table) -> pa.Table:
        ordered = candidates.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
        num_centres = min(
            max(math.ceil(1.5 * ordered["size"][0].as_py() / cell_rows), 4),
            _MAX_CHILDREN,
            len(ordered),
        )
        return ordered.take(
            list(_select_centres(to_unit_vectors(ordered["embedding"]), num_centres))
        )

    with_draw = members.withColumn(
        "draw",
        F.when(F.expr("vec_id = cell"), -1.0).otherwise(hash_uniform("vec_id", "size")),
    )
    candidates = with_draw.where(F.expr("draw * size") < _CENTRE_CANDIDATES)
    centres = materialize(
        candidates.groupBy("cell").applyInArrow(select_cell_centres, candidates.schema),
        "centres",
    )

    num_slices = F.ceil(F.col("size") / cell_rows)
    salted = members.withColumn("slice", F.pmod(F.xxhash64("vec_id"), num_slices))
    replicated_centres = centres.withColumn(
        "slice", F.explode(F.sequence(F.lit(0).cast("bigint"), num_slices - 1))
    )
    schema = salted.selectExpr(
        "*", "cell AS parent", "0d AS distance", "cast(null AS array<double>) AS centre"
    ).schema
    cogrouped = salted.groupBy("cell", "slice").cogroup(
        replicated_centres.groupBy("cell", "slice")
    )
    return materialize(
        cogrouped.applyInArrow(_assign_to_centres, schema.toNullable()), "vectors"
    )


def _select_centres(points: np.ndarray, num_centres: int) -> Iterator[int]:
    """Yield the indices of the selected centres, starting with the first point.

    Alternates between the point farthest from the centres so far, to shrink radii, and the next unselected point,
    to split dense clusters.
    """
    max_similarity = np.full(len(points), -1.0)
    centre_idx = 0
    for i in range(num_centres):
        yield centre_idx
        max_similarity = np.maximum(max_similarity, points @ points[centre_idx])
        max_similarity[centre_idx] = np.inf
        centre_idx = int(
            np.argmax(np.isfinite(max_similarity))
            if i % 2
            else np.argmin(max_similarity)
        )


def _assign_to_centres(members: pa.Table, centres: pa.Table) -> pa.Table:
    ids = members["vec_id"].to_numpy()
    centre_ids = centres["vec_id"].to_numpy()
    centre_points = to_unit_vectors(centres["embedding"])
    points = to_unit_vectors(members["embedding"]) if len(ids) else centre_points[:0]
    # Deterministic jitter breaks ties so that parallel vectors spread across cells. Each centre stays in its own cell.
    jitter = (
        mix(mix(ids.view(np.uint64))[:, None] + centre_ids.view(np.uint64))
        / 2**64
        * 1e-12
    )
    nearest = np.where(
        ids[:, None] == centre_ids, np.inf, points @ centre_points.T + jitter
    ).argmax(axis=1)
    is_centre = ids == centre_ids[nearest]
    new_columns = {
        "cell": centre_ids[nearest],
        "parent": members["cell"],
        "distance": np.linalg.norm(points - centre_points[nearest], axis=1),
        "centre": to_list_array(points[is_centre].ravel(), is_centre * points.shape[1]),
    }
    return pa.table(
        {name: members[name] for name in members.column_names} | new_columns
    )
