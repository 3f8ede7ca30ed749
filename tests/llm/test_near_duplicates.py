"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows
from tripstrata.llm import darts
from tripstrata.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_clusters,
    remove_near_duplicates,
)
from tripstrata.llm.prefix_filter import find_candidate_pairs
from tripstrata.llm.words import TokenizedWords, mix, is_not_space
from tripstrata.operators.frames import create_local_df


def get_shingle_weights(text):
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: count.bit_length() for shingle, count in counts.items()})


def brute_force_clusters(texts):
    weights, cluster_ids = list(map(get_shingle_weights, texts)), list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            5 * (weights[i] & weights[j]).total()
            >= 4 * (weights[i] | weights[j]).total()
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def compute_signature(weights, length=4000):
    indices = np.flatnonzero(weights)
    elements = mix(indices.astype(np.uint64) + np.uint64(1))
    return darts.signatures(
        np.zeros(len(indices), np.int64), elements, weights[indices], 1, length
    )[0]


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 7), (5, 0.4), (60, 3), (60, 900), (50_000, 2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    left, right = np.random.default_rng(elements).exponential(scale, (2, elements))
    right[1::7] = 0
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (
        compute_signature(left) == compute_signature(right)
    ).mean() == pytest.approx(similarity, abs=0.03)
    assert len(set(compute_signature(left))) == 4000


def test_word_hashes_are_independent_of_adjacent_texts():
    words = TokenizedWords(["Über  den\tFluß", "", " ", "fluß über"], is_not_space)
    hashes = words.hashes().tolist()
    assert words.text_of.tolist() == [0, 0, 0, 3, 3]
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 2, 0]


def test_clusters_match_brute_force(spark):
    original = prose("original", 130)
    passage = prose("passage", 60)
    chain = [prose("chain", 100)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 2, step))
    threshold_words = prose("border", 49).split()
    texts = [
        *(apply_random_edits(original, 1 + seed % 6, seed) for seed in range(90)),
        *(f"{passage} {prose(seed, 2 + seed % 20)}" for seed in range(60)),
        *chain,
        *(f"{prose('line', 9)} " * repeats for repeats in (2, 5, 6, 40, 70)),
        *[prose("copied", 40)] * 30,
        *(prose(seed, 50) for seed in range(100, 120)),
        " ".join(threshold_words),
        " ".join([*threshold_words[:20], "other", *threshold_words[21:]]),
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts)
    clusters = collect_sorted_rows(
        find_near_duplicate_clusters(documents(spark, list(enumerate(texts))))
    )
    assert clusters == [
        (doc_id, cluster_id, doc_id == cluster_id, 1)
        for doc_id, cluster_id in enumerate(expected)
    ]
    assert 60 < len(set(expected)) < 140


def test_prefix_filter_prunes_candidates_without_false_negatives(spark):
    rng = random.Random(1)
    sets = [
        {*rng.sample(range(22), rng.randint(14, 20)), *range(100 * n, 100 * n + n % 4)}
        for n in range(1, 121)
    ]
    schema = "node bigint, group bigint, elements array<bigint>"
    sets_df = create_local_df(
        spark, [(n, n % 50, list(elements)) for n, elements in enumerate(sets)], schema
    )
    candidates = {
        frozenset(pair)
        for pair in collect_sorted_rows(find_candidate_pairs(sets_df, 0.8))
    }
    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if a % 50 != b % 50]
    similar = {
        frozenset((a, b))
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert len(similar) > 50
    assert similar <= candidates
    assert len(candidates) < len(pairs) * 0.7


def test_shared_passage_alone_yields_no_candidate_pairs(spark):
    sets_df = spark.range(2000).selectExpr(
        "id AS node",
        "id AS group",
        "concat(sequence(1L, 60L), sequence(100 * id + 100, 100 * id + 109)) AS elements",
    )
    assert find_candidate_pairs(sets_df, 0.8).isEmpty()


@pytest.mark.parametrize(
    ("weighting", "expected"),
    [("count", [0, 1, 2, 2]), ("damped", [0, 1, 2, 3]), ("presence", [0, 0, 2, 3])],
)
def test_weighting_modes_for_repeated_shingles(spark, weighting, expected):
    texts = [
        "a b c d e f " * 3,
        "a b c d e f " * 30,
        *(prose(seed, 30) + " buy now" * 300 for seed in range(2)),
    ]
    clusters = find_near_duplicate_clusters(
        documents(spark, list(enumerate(texts))), SimilarityConfig(weighting=weighting)
    )
    assert collect_sorted_rows(clusters, "doc_id", "class_id") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 50_000)
    retained = [
        (1, None),
        (4, "Two words"),
        (6, long_text),
        (8, "repeated row"),
        (9, "second text"),
        *[(None, "x")] * 2,
    ]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, "two\tWORDS "),
        (7, apply_random_edits(long_text, 40, 0)),
        (8, "repeated row"),
    ]
    linked_by_shared_id = [(9, "first text"), (10, "first text"), (11, "second text")]
    docs = documents(spark, retained + duplicates + linked_by_shared_id)
    result = remove_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result) == collect_sorted_rows(
        documents(spark, retained)
    )


def test_duplicate_rows_do_not_multiply_comparisons(spark):
    text = prose("repeated", 200)
    docs = documents(
        spark, [(1, text), (2, apply_random_edits(text, 1, 0))]
    ).selectExpr("*", "explode(sequence(1, 3000))")
    assert collect_sorted_rows(find_near_duplicate_clusters(docs)) == [
        (1, 1, True, 3000),
        (2, 1, False, 3000),
    ]


def test_handles_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).count() == 0
