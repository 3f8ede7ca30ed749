"""Cluster exact and near-duplicate documents.

Each text is represented as a weighted set of word shingles. Two texts are linked by an edge if their weighted Jaccard
similarity is at least the threshold, and clusters are the connected components of the resulting graph.

1. Compute a DartMinHash signature for each text and split it into LSH bands. Texts with identical shingles are
   deduplicated to one representative.
2. Texts that match on a band share a bucket. Compute the exact similarity of each to the bucket's leader, its most
   central text, so a bucket of n texts yields only n - 1 pairs regardless of its size.
3. If a bucket's non-leader texts still span multiple clusters, use prefix filtering to find all remaining candidate
   pairs among them. Buckets are never capped or expanded into all pairs.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm import darts
from tripstrata.llm.batches import (
    to_list_array,
    prepare_for_python_udf,
    find_run_starts,
    expand_counts,
    to_python_strings,
    iter_text_chunks,
)
from tripstrata.llm.prefix_filter import find_candidate_pairs
from tripstrata.llm.words import GOLDEN_GAMMA, TokenizedWords, is_not_space
from tripstrata.operators.components import connected_components
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.sources.workspace import materialize

_SIGNATURE_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    Texts are split on whitespace and lowercased. ``weighting`` sets the weight of a shingle that occurs n times in a
    text: n for ``count``, 1 for ``presence``, and floor(1 + log2(n)) for ``damped``. Damping prevents heavily repeated
    filler from linking otherwise unrelated texts.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With the defaults, this
    false negative rate is 3e-6 at 0.8 and 1e-8 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: Literal["count", "damped", "presence"] = "damped"
    bands: int = 32
    band_size: int = 5


def find_near_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each ``doc_id`` to a near-duplicate cluster.

    Returns one row per ``doc_id`` with ``class_id`` (the smallest id in its cluster), ``kept`` (whether it is that
    id) and ``rows`` (its input row count).

    Only ``doc_id`` and ``text`` are read, and texts are never truncated. The threshold is inclusive. A text shorter
    than the shingle size is treated as a single shingle. Null texts and texts without words form one cluster. Rows
    with the same id are treated as one document, which can match on any of its texts. Rows with a null id are
    ignored and omitted from the output. Empty input returns no rows.
    """
    texts = prepare_for_python_udf(
        docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
    )
    raw_signatures = texts.mapInArrow(
        partial(_compute_signatures, similarity),
        "doc_id bigint, digest binary, buckets array<bigint>",
    )
    signatures = materialize(raw_signatures, "signatures")
    representatives = materialize(
        signatures.groupBy("digest").agg(F.min("doc_id").alias("node")), "originals"
    )
    exact_edges = (
        signatures.select("doc_id", "digest")
        .join(representatives, "digest")
        .selectExpr("doc_id AS one", "node AS other")
    )

    buckets = signatures.withColumnRenamed("doc_id", "node").join(
        representatives, ["node", "digest"], "semi"
    )
    members = _find_shared_buckets(
        buckets.select("node", F.explode("buckets").alias("bucket"))
    )
    candidates = materialize(
        members.selectExpr("node AS doc_id").distinct(), "candidates"
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "doc_id", "semi")
    raw_shingles = candidate_texts.mapInArrow(
        partial(_expand_weighted_shingles, similarity),
        "node bigint, elements array<bigint>",
    )
    shingles = materialize(raw_shingles.distinct(), "shingles")

    leader_pairs = (
        members.where("node != leader")
        .selectExpr("node AS one", "leader AS other")
        .distinct()
    )
    clusters = connected_components(
        exact_edges.union(
            _filter_similar_pairs(leader_pairs, shingles, similarity.threshold)
        )
    )
    clusters = _merge_linked_clusters(
        materialize(clusters, "classes"), members, shingles, similarity.threshold
    )

    row_counts = signatures.groupBy("doc_id").agg(F.expr("count(*) AS rows"))
    cluster_id = F.coalesce("component", "doc_id")
    return row_counts.join(clusters, F.expr("doc_id = node"), "left").select(
        "doc_id",
        cluster_id.alias("class_id"),
        (cluster_id == F.col("doc_id")).alias("kept"),
        "rows",
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each cluster, with all its columns.

    If several rows share that id, one with the lexicographically greatest text is kept. Rows with a null id are
    always kept.
    """
    clusters = find_near_duplicate_clusters(docs, similarity)
    duplicate_ids = materialize(
        clusters.where("NOT kept OR rows > 1").select("doc_id", "kept"), "surplus"
    )
    packed = docs.select("doc_id", F.struct("*").alias("document"))
    retained = packed.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    if not (repeated_ids := duplicate_ids.where("kept")).isEmpty():
        repeated_rows = packed.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
        deduplicated = repeated_rows.groupBy("doc_id").agg(
            F.expr("max_by(document, coalesce(document.text, '')) AS document")
        )
        retained = retained.union(deduplicated)
    return retained.select("document.*")


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for buckets with at least two nodes.

    The leader is the node with the largest total size across its buckets. Among edited versions of a text, this is
    the one closest to the original, which matches most of the others.
    """
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.expr("count(*) AS size")).where("size > 1")
    )
    shared_entries = entries.join(
        broadcast_if_small(materialize(bucket_sizes, "buckets")), "bucket"
    )
    nodes = shared_entries.groupBy("node").agg(
        F.sum("size").alias("company"), F.collect_set("bucket").alias("buckets")
    )
    scored_members = materialize(
        nodes.select("node", "company", F.explode("buckets").alias("bucket")), "members"
    )
    leaders = scored_members.groupBy("bucket").agg(
        F.expr("min_by(node, (-company, node)) AS leader")
    )
    return scored_members.drop("company").join(
        broadcast_if_small(materialize(leaders, "leaders")), "bucket"
    )


def _merge_linked_clusters(
    clusters: DataFrame, members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Merge clusters linked by similar pairs in which neither node is the leader of a bucket they share."""
    non_leaders = members.where("node != leader").join(clusters, "node", "left")
    labelled = materialize(
        non_leaders.select(
            "bucket", "node", F.coalesce("component", "node").alias("group")
        ),
        "members",
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(F.expr("min(group) < max(group) AS mixed"))
        .where("mixed")
    )
    unresolved = labelled.join(
        broadcast_if_small(materialize(mixed_buckets, "buckets")), "bucket", "semi"
    )
    nodes = materialize(unresolved.select("node", "group").distinct(), "unsettled")
    if nodes.isEmpty():
        return clusters
    shingle_sets = shingles.join(broadcast_if_small(nodes), "node")
    edges = materialize(
        _filter_similar_pairs(
            find_candidate_pairs(shingle_sets, threshold),
            shingle_sets.drop("group"),
            threshold,
        ),
        "links",
    )
    return clusters if edges.isEmpty() else connected_components(clusters.union(edges))


def _filter_similar_pairs(
    pairs: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``pairs`` whose exact Jaccard similarity is at least ``threshold``."""
    joined = pairs.join(shingles.toDF("one", "these"), "one").join(
        shingles.toDF("other", "those"), "other"
    )
    overlap = F.size(F.array_intersect("these", "those"))
    min_overlap = (threshold / (1 + threshold) - 1e-12) * (
        F.size("these") + F.size("those")
    )
    return joined.where(overlap >= min_overlap).select("one", "other")


def _compute_weighted_shingles(
    texts: Sequence[str], similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and weight of each text's distinct shingles, sorted by text index and hash."""
    text_indices, shingles = TokenizedWords(texts, is_not_space).shingles(
        similarity.shingle_words
    )
    for text_shingles in np.split(shingles, find_run_starts(text_indices)):
        text_shingles.sort()
    starts = find_run_starts(text_indices, shingles)
    counts = np.diff(starts, append=len(shingles))
    weights = {
        "count": counts,
        "damped": np.log2(2 * counts).astype(np.int64),
        "presence": np.sign(counts),
    }
    return text_indices[starts], shingles[starts], weights[similarity.weighting]


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bands = similarity.bands
    for chunk in iter_text_chunks(batches, _SIGNATURE_CHUNK_BYTES):
        text_indices, shingles, weights = _compute_weighted_shingles(
            to_python_strings(chunk["text"]), similarity
        )
        counts = np.bincount(text_indices, minlength=chunk.num_rows)
        shingles_by_text = np.split(
            np.column_stack([shingles.view(np.int64), weights]), np.cumsum(counts)[:-1]
        )
        digests = [
            hashlib.blake2b(text_shingles.tobytes(), digest_size=16).digest()
            for text_shingles in shingles_by_text
        ]
        signatures = darts.signatures(
            text_indices,
            shingles,
            weights,
            chunk.num_rows,
            bands * similarity.band_size,
        )
        buckets = to_list_array(
            darts.compute_band_keys(signatures[counts > 0], bands)
            .view(np.int64)
            .ravel(),
            (counts > 0) * bands,
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "digest": digests, "buckets": buckets}
        )


def _expand_weighted_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each shingle of weight w into w distinct elements, reducing weighted Jaccard to plain set Jaccard."""
    for chunk in iter_text_chunks(batches):
        text_indices, shingles, weights = _compute_weighted_shingles(
            to_python_strings(chunk["text"]), similarity
        )
        shingle_indices, copy_indices = expand_counts(weights)
        elements = (
            shingles[shingle_indices] + copy_indices.view(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)
        sizes = np.bincount(text_indices[shingle_indices], minlength=chunk.num_rows)
        yield pa.record_batch(
            {"node": chunk["doc_id"], "elements": to_list_array(elements, sizes)}
        )
