"""Test near-duplicate detection on embeddings against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.llm.support import embeddings
from tests.support import assert_matches_sql, collect_sorted_rows
from tripstrata.llm import duckdb_sql, queries
from tripstrata.llm.cover_cells import partition_into_cells
from tripstrata.llm.cover_tree import (
    CoverTree,
    compute_tree_order,
    compute_level_radii,
    find_linked_ranges,
)
from tripstrata.llm.embedding_duplicates import (
    find_embedding_components,
    find_similar_pairs,
)


def normalize_vectors(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def generate_mixed_points(seed, num_points, dim):
    """Generate scattered points and clusters whose spread ranges from far below to far above the distance threshold."""
    rng = np.random.default_rng(seed)
    centres = normalize_vectors(rng.normal(size=(6, dim)))
    cluster_ids = rng.integers(0, 6, num_points)
    scales = np.array([0, 0.01, 0.15, 0.25, 0.5, 9])[cluster_ids, None] / np.sqrt(dim)
    return (
        centres[cluster_ids] + scales * rng.normal(size=(num_points, dim))
    ) * rng.integers(1, 4, (num_points, 1))


def build_cover_tree(points, min_cosine):
    order, depths = compute_tree_order(points, compute_level_radii(min_cosine))
    return CoverTree(points[order], depths, compute_level_radii(min_cosine))


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = build_cover_tree(normalize_vectors(generate_mixed_points(0, 600, 4)), 0.95)
    radii = compute_level_radii(0.95)
    assert np.allclose(np.diff(np.log2(radii)), -1)
    for depth, radius in enumerate(radii, 1):
        parent_level, level = tree.levels[depth - 1 : depth + 1]
        assert set(parent_level.starts) <= set(level.starts)
        assert level.radii.max() <= radius + 1e-9
        parent = np.searchsorted(parent_level.starts, level.starts, side="right")
        centres = tree.points[level.starts]
        are_siblings = np.triu(parent[:, None] == parent, 1)
        assert (
            np.linalg.norm(centres[:, None] - centres, axis=2)[are_siblings] > radius
        ).all()


@pytest.mark.parametrize("min_cosine", [0.3, 0.95, 0.9999])
@pytest.mark.parametrize("length", [2, 5, 64])
def test_traversal_reports_each_similar_pair_once(length, min_cosine):
    points = normalize_vectors(generate_mixed_points(length, 900, length))
    left = build_cover_tree(points[:500], min_cosine)
    other = build_cover_tree(points[500:], min_cosine)
    for right in (other, left):
        pair_counts = np.zeros((500, len(right.points)), int)
        for ranges in find_linked_ranges(left, right, min_cosine):
            for left_start, left_end, right_start, right_end in ranges.T:
                pair_counts[left_start:left_end, right_start:right_end] += 1
        expected = left.points @ right.points.T >= min_cosine
        assert not (
            np.triu(pair_counts - expected) if right is left else pair_counts - expected
        ).any()


def test_components_match_brute_force_with_multilevel_cells(spark, tmp_path):
    angles = np.linspace(0, 3, 12)
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 6))])
    points = np.vstack(
        [
            generate_mixed_points(1, 500, 8),
            chain,
            np.arange(1.0, 61)[:, None] * np.ones(8),
        ]
    )
    embeddings_df = embeddings(spark, list(enumerate(points)))
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    components = find_embedding_components(embeddings_df, cell_rows=40)
    assert_matches_sql(components, duckdb_sql.NEAR_DUPLICATE_EMBEDDINGS, str(tmp_path))

    _, unique_indices = np.unique(points, axis=0, return_index=True)
    similar_pairs = np.argwhere(
        np.triu(normalize_vectors(points) @ normalize_vectors(points).T >= 0.95, 1)
    )
    expected = similar_pairs[np.isin(similar_pairs, unique_indices).all(axis=1)]
    assert collect_sorted_rows(
        find_similar_pairs(embeddings_df, cell_rows=200)
    ) == list(map(tuple, expected))


def test_distant_cell_pairs_are_pruned(spark):
    points = np.random.default_rng(2).normal(size=(3000, 3))
    assigned_df, pairs_df = partition_into_cells(
        embeddings(spark, list(enumerate(points))).select("vec_id", "embedding"),
        0.99,
        100,
    )
    cell_sizes = [
        size for _, size in collect_sorted_rows(assigned_df.groupBy("cell").count())
    ]
    assert (sum(cell_sizes), max(cell_sizes) <= 100) == (3000, True)
    assert pairs_df.count() < len(cell_sizes) ** 2 / 2 / 4


def test_handles_edge_case_rows(spark, tmp_path):
    invalid = [
        (10, None),
        (11, [0.0, 0.0]),
        (12, [1.0, None]),
        (13, [np.nan, 1.0]),
        (14, [np.inf, 1.0]),
        (15, []),
    ]
    valid = [
        (3, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (5, [1.0]),
        (6, [-1.0, 0.0]),
    ]
    embeddings(spark, [*valid, *invalid * 2, (None, [1.0, 0.0])]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_rows(
        queries.near_duplicate_embeddings(spark, str(tmp_path))
    ) == [
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 2, 2, False),
        *((vec_id, 0, vec_id, True) for vec_id in (5, 6, *range(10, 16))),
    ]


def test_handles_empty_input(spark):
    assert find_embedding_components(embeddings(spark, [])).count() == 0
