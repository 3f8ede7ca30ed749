"""Approximate nearest neighbour search using balanced posting lists (Chen et al., "SPANN", 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to several
lists. A query traverses an in-memory centroid graph and selects the lists whose centroids are within a given ratio of
the nearest centroid's distance. Lists are concatenated and split into equal-sized shards, so a skewed list is spread
across many tasks while small lists share one. Distances are Euclidean, and reported distances are exact in double
precision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.llm.batches import to_list_array, find_run_starts, expand_counts
from tripstrata.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
)
from tripstrata.llm.sampling import bounded_sample
from tripstrata.llm.vectors import (
    to_matrix,
    pairwise_squared_distances,
    filter_valid_vectors,
)
from tripstrata.operators.frames import broadcast_if_small, create_local_df, union_all
from tripstrata.sources.workspace import materialize

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_COMPONENTS_PER_BATCH = 2**23
_SAMPLE_ROWS_PER_LIST = 8


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building and tuning an index.

    Centroids are fitted on a sample of at most ``sample_components`` vector components, with about one centroid per
    ``list_rows`` vectors, limited by the sample size. Every vector is then assigned to up to ``replicas`` posting
    lists within ``boundary_ratio``. The search ratio is tuned to the smallest value at which ``tuning_queries``
    sampled vectors reach the target ``recall`` against their exact neighbours in the full dataset. Each task processes
    about ``shard_rows`` postings and the same number of queries.
    """

    list_rows: int = 128
    replicas: int = 4
    boundary_ratio: float = 1.1
    sample_components: int = 2**23
    tuning_queries: int = 128
    recall: float = 0.98
    shard_rows: int = 2**14


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index that assigns vectors to posting lists.

    ``vectors`` is a materialized table of ``vec_id``, ``embedding`` and each vector's posting ``lists``. The ``lists``
    and ``sizes`` arrays hold the posting list id and length for each centroid in ``graph``.
    """

    vectors: DataFrame
    graph: CentroidGraph
    lists: np.ndarray
    sizes: np.ndarray
    settings: IndexSettings


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the distance).

    Both inputs must have ``vec_id`` and ``embedding``; other columns are ignored. A query's candidates are the vectors
    of the same dimension, excluding the one with its own id. If there are fewer than ``k``, all are returned. Ties are
    broken by the smaller id. Rows with a null id or an invalid embedding (one with no direction, such as a zero
    vector) are ignored, and duplicate ids count once. If either input is empty, the result is empty.
    """
    vectors, valid_queries = (
        materialize(filter_valid_vectors(df), "vectors") for df in (embeddings, queries)
    )
    dimensions = (
        valid_queries.select(F.size("embedding"))
        .intersect(vectors.select(F.size("embedding")))
        .collect()
    )
    results = [
        _rank_top_k(create_local_df(vectors.sparkSession, [], _CANDIDATE_SCHEMA), k)
    ]
    for (dim,) in dimensions:
        index = build_index(vectors.where(F.size("embedding") == dim), settings)
        results.append(
            search(
                index,
                valid_queries.where(F.size("embedding") == dim),
                k,
                tune_distance_ratio(index, k),
            )
        )
    return union_all(results)


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> PostingIndex:
    """Build an index over a non-empty set of valid vectors of the same dimension."""
    max_sample_rows = max(
        settings.sample_components // len(vectors.first().embedding), 1
    )
    sample = np.unique(
        to_matrix(
            bounded_sample(vectors, "vec_id", max_sample_rows).toArrow()["embedding"]
        ),
        axis=0,
    )
    num_centroids = min(
        math.ceil(vectors.count() / settings.list_rows),
        math.ceil(len(sample) / _SAMPLE_ROWS_PER_LIST),
    )
    centroids = fit_balanced_centroids(sample, num_centroids)

    @F.arrow_udf("array<int>")
    def assign_lists(embeddings: pa.Array) -> pa.Array:
        nearest, is_assigned = assign_posting_lists(
            to_matrix(embeddings), centroids, settings.replicas, settings.boundary_ratio
        )
        return to_list_array(
            nearest[is_assigned].astype(np.int32), is_assigned.sum(axis=1)
        )

    assigned = materialize(
        vectors.select("vec_id", "embedding", assign_lists("embedding").alias("lists")),
        "postings",
    )
    # Drop lists that contain only replicas, so that any n lists hold at least n distinct vectors.
    postings_by_list = assigned.select(
        F.posexplode("lists").alias("choice", "list")
    ).groupBy("list")
    sizes = (
        postings_by_list.agg(F.expr("count(*) AS size"), F.min("choice").alias("best"))
        .where("best = 0")
        .toArrow()
    )
    list_ids, sizes = (
        sizes.sort_by("list")[name].to_numpy() for name in ("list", "size")
    )
    return PostingIndex(
        assigned, CentroidGraph.of(centroids[list_ids]), list_ids, sizes, settings
    )


def tune_distance_ratio(index: PostingIndex, k: int) -> float:
    """Return the distance ratio at which queries sampled from the index reach the configured recall."""
    sample = bounded_sample(
        index.vectors, "vec_id", index.settings.tuning_queries
    ).toArrow()
    ground_truth = materialize(
        find_exact_neighbours(index.vectors, sample, k), "neighbours"
    )
    neighbour_lists = (
        index.vectors.join(broadcast_if_small(ground_truth), "vec_id")
        .select("query_id", "lists")
        .collect()
    )
    if not neighbour_lists:
        return 1.0
    queries = dict(
        zip(sample["vec_id"].to_pylist(), to_matrix(sample["embedding"]), strict=True)
    )
    distances = {
        query_id: np.linalg.norm(index.graph.centroids - query, axis=1)
        for query_id, query in queries.items()
    }
    neighbour_centroids = [
        (query_id, np.flatnonzero(np.isin(index.lists, list_ids)))
        for query_id, list_ids in neighbour_lists
    ]
    required_ratios = [
        distances[query_id][indices].min() / max(distances[query_id].min(), 1e-30)
        for query_id, indices in neighbour_centroids
    ]

    # Start with the ratio an exact centroid search would need, then widen it in case the graph search misses centroids.
    for ratio in np.quantile(
        required_ratios, np.linspace(index.settings.recall, 1, 5), method="higher"
    ) * (1 + 1e-9):
        selected = {
            query_id: set(index.graph.search(query, ratio, k + 1))
            for query_id, query in queries.items()
        }
        if (
            np.mean(
                [
                    not selected[query_id].isdisjoint(indices)
                    for query_id, indices in neighbour_centroids
                ]
            )
            >= index.settings.recall
        ):
            break
    return float(ratio)


def search(index: PostingIndex, queries: DataFrame, k: int, ratio: float) -> DataFrame:
    """Search the posting lists within ``ratio`` times each query's distance to its nearest centroid.

    ``queries`` must contain only valid vectors. The output is as described in ``find_nearest_neighbours``.
    """
    graph = index.graph
    list_ids = index.lists
    shard_rows = index.settings.shard_rows
    end_offsets = np.cumsum(index.sizes)
    first_shards = (end_offsets - index.sizes) // shard_rows
    last_shards = (end_offsets - 1) // shard_rows

    @F.arrow_udf("array<struct<shard: bigint, lists: array<int>>>")
    def route_to_shards(embeddings: pa.Array) -> pa.Array:
        rows = []
        for query in to_matrix(embeddings):
            selected = np.sort(graph.search(query, ratio, k + 1))
            list_indices, shard_offsets = expand_counts(
                last_shards[selected] - first_shards[selected] + 1
            )
            shards, counts = np.unique(
                first_shards[selected][list_indices] + shard_offsets, return_counts=True
            )
            lists_by_shard = to_list_array(list_ids[selected][list_indices], counts)
            rows.append(
                pa.StructArray.from_arrays([shards, lists_by_shard], ["shard", "lists"])
            )
        return to_list_array(pa.concat_arrays(rows), list(map(len, rows)))

    num_blocks = max(math.ceil(queries.count() / shard_rows), 1)
    block = F.pmod(F.hash("vec_id"), F.lit(num_blocks)).alias("block")
    routed_queries = queries.select(
        "vec_id", "embedding", block, F.inline(route_to_shards("embedding"))
    )

    layout = pa.table({"list": list_ids, "end": end_offsets, "size": index.sizes})
    position = F.col("end") - 1 - F.pmod(F.xxhash64("vec_id"), F.col("size"))
    postings = (
        index.vectors.select("vec_id", "embedding", F.explode("lists").alias("list"))
        .join(broadcast_if_small(queries.sparkSession.createDataFrame(layout)), "list")
        .select(
            "vec_id", "embedding", "list", F.floor(position / shard_rows).alias("shard")
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
    )

    def scan(shard_queries: pa.Table, shard_postings: pa.Table) -> pa.Table:
        return _scan_shard(shard_queries, shard_postings, k)

    shards = routed_queries.groupBy("shard", "block").cogroup(
        postings.groupBy("shard", "block")
    )
    return _rank_top_k(shards.applyInArrow(scan, _CANDIDATE_SCHEMA), k)


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Brute-force search all valid ``vectors`` for a small set of ``queries``, giving the ground truth for recall."""
    search_partition = partial(
        _search_batches,
        queries["vec_id"].to_numpy(),
        to_matrix(queries["embedding"]),
        k,
    )
    return _rank_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(
            search_partition, _CANDIDATE_SCHEMA
        ),
        k,
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` per query. A vector found in several lists gets one dense rank and is returned once."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _search_batches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = _knn_candidates(
            query_ids,
            queries,
            batch["vec_id"].to_numpy(),
            to_matrix(batch["embedding"]),
            k,
        )
        yield from _merge_top_k(candidates, k).to_batches()


def _scan_shard(shard_queries: pa.Table, shard_postings: pa.Table, k: int) -> pa.Table:
    """Compare each posting list in a shard against the queries that selected it."""

    def iter_candidates() -> Iterator[tuple[np.ndarray, ...]]:
        query_ids = shard_queries["vec_id"].to_numpy()
        queries = to_matrix(shard_queries["embedding"])
        vec_ids = shard_postings["vec_id"].to_numpy()
        vectors = to_matrix(shard_postings["embedding"])
        list_ids = shard_postings["list"].to_numpy()
        lists_by_query = shard_queries["lists"].combine_chunks()
        query_indices = expand_counts(lists_by_query.value_lengths().to_numpy())[0]
        selected_lists = lists_by_query.flatten().to_numpy()
        for list_id in np.intersect1d(selected_lists, list_ids):
            query_rows = query_indices[selected_lists == list_id]
            in_list = list_ids == list_id
            yield from _knn_candidates(
                query_ids[query_rows],
                queries[query_rows],
                vec_ids[in_list],
                vectors[in_list],
                k,
            )

    return _merge_top_k(
        iter_candidates() if len(shard_queries) and len(shard_postings) else iter(()), k
    )


def _knn_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query ids, vector ids and exact distances for all vectors within rounding error of the ``k`` nearest."""
    batch_size = max(_COMPONENTS_PER_BATCH // vectors.size, 1)
    kth = min(k, len(vec_ids) - 1)
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch = queries[start : start + batch_size]
        squared_distances = pairwise_squared_distances(batch, vectors)
        cutoffs = np.partition(squared_distances, kth, axis=1)[:, kth] * (
            1 + 1e-9
        ) + 1e-9 * np.square(batch).sum(axis=1)
        query_rows, vector_rows = np.nonzero(
            ~(squared_distances > cutoffs[:, None]) & (batch_ids[:, None] != vec_ids)
        )
        yield batch_ids[query_rows], vec_ids[vector_rows], np.sqrt(
            np.square(batch[query_rows] - vectors[vector_rows]).sum(axis=1)
        )


def _merge_top_k(candidates: Iterator[tuple[np.ndarray, ...]], k: int) -> pa.Table:
    """Return the ``k`` nearest distinct vectors per query, periodically pruning buffered candidates to bound memory."""

    def prune_to_top_k(batches: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query_ids, vec_ids, scores = map(np.concatenate, zip(*batches, strict=True))
        order = np.lexsort([vec_ids, scores, query_ids])
        order = order[find_run_starts(query_ids[order], vec_ids[order])]
        order = order[
            expand_counts(
                np.diff(find_run_starts(query_ids[order]), append=len(order))
            )[1]
            < k
        ]
        return query_ids[order], vec_ids[order], scores[order]

    buffer = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    rows_since_prune = 0
    for batch in candidates:
        buffer.append(batch)
        if (rows_since_prune := rows_since_prune + len(batch[0])) > 2**20:
            buffer = [prune_to_top_k(buffer)]
            rows_since_prune = 0
    return pa.table(list(prune_to_top_k(buffer)), ["query_id", "vec_id", "score"])
