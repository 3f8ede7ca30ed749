"""Test approximate nearest neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import embeddings
from tests.support import collect_sorted_rows
from tripstrata.llm import queries
from tripstrata.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
)
from tripstrata.llm.neighbours import (
    IndexSettings,
    build_index,
    find_nearest_neighbours,
    search,
    tune_distance_ratio,
)
from tripstrata.sources.tables import read_table


def recall(result, points, query_ids):
    """Return recall@10, asserting that each query has ten neighbours in rank order with exact distances."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_sorted_rows(result):
        neighbours_by_query[query_id].append((score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
        assert score == pytest.approx(
            np.linalg.norm(points[query_id] - points[vec_id]), abs=1e-12
        )
    assert sorted(neighbours_by_query) == list(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours))
        assert len(neighbours) == 10
        order = np.argsort(
            np.linalg.norm(points - points[query_id], axis=1), kind="stable"
        )
        hits += len(
            {vec_id for _, vec_id in neighbours} & set(order[order != query_id][:10])
        )
    return hits / 10 / len(neighbours_by_query)


def test_recall_on_uniformly_distributed_vectors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    points = np.array([vector for _, vector in rows])
    assert (
        recall(
            queries.nearest_embeddings(spark, data_dir),
            points,
            range(0, len(points), 100),
        )
        >= 0.95
    )


def test_clustered_vectors_with_many_duplicates_probe_few_posting_lists(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 5, (40, 12))[rng.integers(0, 40, 4500)] + rng.normal(
        size=(4500, 12)
    )
    points[::3] = points[0]
    vectors = embeddings(spark, list(enumerate(points))).select("vec_id", "embedding")
    index = build_index(
        vectors,
        IndexSettings(list_rows=40, sample_components=12 * 1500, shard_rows=100),
    )
    ratio = tune_distance_ratio(index, 10)

    assert index.vectors.where(F.size("lists") > 0).count() == 4500 < index.sizes.sum()
    assert (
        np.mean([len(index.graph.search(point, ratio, 11)) for point in points[:60]])
        < len(index.lists) / 5
    )
    assert (
        recall(
            search(index, vectors.where("vec_id % 25 = 0"), 10, ratio),
            points,
            range(0, 4500, 25),
        )
        >= 0.95
    )


def test_clusters_are_balanced_and_boundary_vectors_replicated():
    points = np.square(np.arange(1.0, 61))[:, None]
    assert sorted(fit_balanced_centroids(points, 3).ravel()) == pytest.approx(
        points.reshape(3, 20).mean(axis=1)
    )

    centroids = np.array([[0.0, 0], [10, 0], [10, 0.1]])
    nearest, is_assigned = assign_posting_lists(
        np.array([[1.0, 0], [4.9, 0]]), centroids, replicas=3, ratio=1.1
    )
    assert [
        list_ids[mask].tolist()
        for list_ids, mask in zip(nearest, is_assigned, strict=True)
    ] == [[0], [0, 1]]


def test_graph_search_finds_centroids_within_distance_ratio():
    rng = np.random.default_rng(1)
    graph = CentroidGraph.of(rng.normal(size=(2000, 6)))
    for query in rng.normal(size=(50, 6)):
        distances = np.linalg.norm(graph.centroids - query, axis=1)
        assert set(graph.search(query, 1.5, 1)) == set(
            np.flatnonzero(distances <= 1.5 * distances.min())
        )


def test_handles_edge_case_rows_and_ties(spark):
    invalid = [
        (10, None),
        (11, [0.0, 0.0]),
        (12, [1.0, None]),
        (13, [np.nan, 1.0]),
        (14, [np.inf, 1.0]),
        (15, []),
    ]
    valid = [
        (1, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (5, [1.0]),
    ]
    embeddings_df = embeddings(spark, [*valid, *invalid, (None, [1.0, 0.0])])
    query_df = embeddings_df.where("vec_id IN (1, 5) OR vec_id >= 10")
    assert collect_sorted_rows(find_nearest_neighbours(embeddings_df, query_df)) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 2.0),
    ]


def test_handles_empty_input(spark):
    df = embeddings(spark, [(1, [1.0])])
    for result in (
        find_nearest_neighbours(df, df.limit(0)),
        find_nearest_neighbours(df.limit(0), df),
    ):
        assert result.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]
        assert result.count() == 0
