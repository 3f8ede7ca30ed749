"""Cover trees over the unit vectors of one task, and their dual-tree traversal (Beygelzimer et al., 2006).

Distances are chord lengths on the unit sphere. The radius halves at each level. Each node is covered by children
whose centres are more than that radius apart and include the node's own centre. Points are stored in depth-first
order, so a node is a contiguous range that starts with its centre.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tripstrata.llm.batches import expand_counts

# Tolerance that exceeds the rounding error of a chord distance computed from a dot product.
EPSILON = 1e-6
_NODE_BATCH_SIZE = 128


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def compute_level_radii(min_cosine: float) -> list[float]:
    """Return the level radii between the root and the leaves: the distance threshold times powers of 2 down to 1/4."""
    max_distance = max(cosine_to_distance(min_cosine), 1e-3)
    return [
        max_distance * 2.0**power
        for power in range(math.ceil(math.log2(2 / max_distance)) - 1, -3, -1)
    ]


def compute_tree_order(
    points: np.ndarray, radii: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first order of the points and, in that order, the first level at which each is a centre."""
    order = np.arange(len(points))
    depths = np.full(len(points), len(radii) + 1, np.int32)
    depths[0] = 0
    for depth, radius in enumerate(radii, 1):
        starts = np.flatnonzero(depths < depth)
        ends = np.append(starts[1:], len(points))
        for start, end in zip(
            starts[ends > starts + 1], ends[ends > starts + 1], strict=True
        ):
            assignments = _build_epsilon_net(points[order[start:end]], radius)
            is_centre = assignments == np.arange(end - start)
            permutation = np.lexsort([~is_centre, assignments])
            order[start:end] = order[start:end][permutation]
            depths[start + np.flatnonzero(is_centre[permutation])[1:]] = depth
    return order, depths


def _build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within ``radius``. A point becomes a centre if no earlier centre covers it."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    uncovered = np.arange(len(points))
    while uncovered.size:
        batch = uncovered[:_NODE_BATCH_SIZE]
        is_separated = points[batch] @ points[batch].T < min_cosine
        is_centre = np.ones(len(batch), bool)
        for i in range(len(batch)):
            if is_centre[i]:
                is_centre[i + 1 :] &= is_separated[i, i + 1 :]
        centres = batch[is_centre]
        uncovered = np.append(batch[~is_centre], uncovered[_NODE_BATCH_SIZE:])
        cosines = points[uncovered] @ points[centres].T
        is_covered = cosines.max(axis=1) >= min_cosine
        assignments[uncovered[is_covered]] = centres[cosines[is_covered].argmax(axis=1)]
        uncovered = uncovered[~is_covered]
    return assignments


@dataclass(frozen=True)
class Level:
    """The nodes of one tree level: each node's point range and the maximum distance from its centre to its points."""

    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray


class CoverTree:
    def __init__(self, points: np.ndarray, depths: np.ndarray, radii: list[float]):
        """``points`` and ``depths`` must be in the order returned by ``compute_tree_order`` for the same ``radii``."""
        self.points, self.levels = points, []
        for depth in range(len(radii) + 2):
            starts = np.flatnonzero(depths <= depth)
            ends = np.append(starts[1:], len(points))
            distances = np.linalg.norm(
                points - points[np.repeat(starts, ends - starts)], axis=1
            )
            self.levels.append(
                Level(starts, ends, np.maximum.reduceat(distances, starts))
            )

    def children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each child of ``nodes``, return its parent's index in ``nodes`` and its own index in the next level."""
        level = self.levels[depth]
        next_level = self.levels[depth + 1]
        start, end = (
            np.searchsorted(next_level.starts, bounds[nodes])
            for bounds in (level.starts, level.ends)
        )
        parent_idx, offset = expand_counts(end - start)
        return parent_idx, start[parent_idx] + offset


def find_linked_ranges(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield fully linked range pairs as four-row arrays: start and end in ``left``, then start and end in ``right``.

    Every point pair with a cosine of at least ``min_cosine`` is in exactly one range pair. A node pair is pruned if
    its distance lower bound exceeds the threshold, and emitted whole if its upper bound is within it. A self-join
    yields each pair in one direction only, and also includes each point in one range that is paired with itself.
    """
    max_distance = cosine_to_distance(min_cosine)

    def visit(
        depth: int, nodes_a: np.ndarray, nodes_b: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[np.ndarray]:
        level_a = left.levels[depth]
        level_b = right.levels[depth]
        cosines = (
            left.points[level_a.starts[nodes_a]]
            @ right.points[level_b.starts[nodes_b]].T
        )
        cutoff = (
            level_a.radii[nodes_a]
            + level_b.radii[nodes_b].max()
            + max_distance
            + EPSILON
        )
        row, column = np.divmod(
            np.flatnonzero(is_candidate & (cosines >= (1 - cutoff**2 / 2)[:, None])),
            len(nodes_b),
        )
        a = nodes_a[row]
        b = nodes_b[column]
        cosine = cosines[row, column]
        distance = cosine_to_distance(cosine)
        radius_sum = level_a.radii[a] + level_b.radii[b]
        is_canonical = a <= b if left is right else True
        is_match = is_canonical & np.where(
            radius_sum == 0,
            cosine >= min_cosine,
            distance + radius_sum + EPSILON <= max_distance,
        )
        if left is right:
            is_match |= (a == b) & (radius_sum == 0)
        if is_match.any():
            match_a, match_b = a[is_match], b[is_match]
            yield np.stack(
                [
                    level_a.starts[match_a],
                    level_a.ends[match_a],
                    level_b.starts[match_b],
                    level_b.ends[match_b],
                ]
            )

        is_pending = np.zeros(cosines.shape, bool)
        is_pending[row, column] = (
            is_canonical
            & ~is_match
            & (radius_sum > 0)
            & (distance - radius_sum - EPSILON <= max_distance)
        )
        del cosines, row, column, a, b, cosine, distance, radius_sum
        if not is_pending.any():
            return
        pending_rows = np.flatnonzero(is_pending.any(axis=1))
        parents_a, children_a = left.children(depth, nodes_a[pending_rows])
        for start in range(0, len(children_a), _NODE_BATCH_SIZE):
            batch_mask = is_pending[
                pending_rows[parents_a[start : start + _NODE_BATCH_SIZE]]
            ]
            pending_columns = np.flatnonzero(batch_mask.any(axis=0))
            parents_b, children_b = right.children(depth, nodes_b[pending_columns])
            batch_a = children_a[start : start + _NODE_BATCH_SIZE]
            yield from visit(
                depth + 1,
                batch_a,
                children_b,
                batch_mask.take(pending_columns[parents_b], axis=1),
            )

    root = np.zeros(1, np.int64)
    return visit(0, root, root, np.ones((1, 1), bool))
