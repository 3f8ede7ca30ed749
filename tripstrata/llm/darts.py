"""Weighted MinHash signatures (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a weight-by-rank plane of "darts", the points of a unit-rate Poisson process. Their positions depend
only on hashes, so all sets share the same darts. A dart hits a set if it lies below the set's weight for that element.
Each dart maps to one signature coordinate, which keeps its lowest-ranked hit. Two sets then agree in a coordinate
with probability equal to their weighted Jaccard similarity, independently of the other coordinates.

Darts are generated only up to the rank at which all k coordinates are hit: about k log k darts per set, rather than
k per element.
"""

import math

import numpy as np

from tripstrata.llm.batches import expand_counts
from tripstrata.llm.words import GOLDEN_GAMMA, mix

# CDF of the Poisson distribution with mean 1, scaled to the 32-bit hash range.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(count) for count in range(13)]) * 2**32
).astype(np.uint64)
_HALF_WORD_BITS = np.uint64(32)


def signatures(
    set_idx: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Return one signature of ``num_hashes`` dart hashes per set, or all zeros for an empty set.

    The three parallel arrays list each set's distinct elements, as 64-bit hashes, with their positive weights. The
    result is correct for any such weights, but weights far below 1 are slower to process.
    """
    total_weights = np.bincount(set_idx, weights, num_sets)
    is_pending = total_weights > 0
    rank_limits = (
        num_hashes * (math.log(num_hashes) + 2) / np.where(is_pending, total_weights, 1)
    )
    min_ranks = np.full(num_sets * num_hashes, np.inf)
    min_darts = np.zeros(num_sets * num_hashes, np.uint64)
    while is_pending.any():
        pending_idx = np.flatnonzero(is_pending[set_idx])
        element_idx, darts, ranks = _generate_darts(
            elements[pending_idx],
            weights[pending_idx],
            rank_limits[set_idx[pending_idx]],
        )
        coordinates = (darts >> _HALF_WORD_BITS) * np.uint64(
            num_hashes
        ) >> _HALF_WORD_BITS
        flat_idx = (set_idx[pending_idx] * num_hashes)[element_idx] + coordinates.view(
            np.int64
        )
        np.minimum.at(min_ranks, flat_idx, ranks)
        is_min = ranks == min_ranks[flat_idx]
        min_darts[flat_idx[is_min]] = darts[is_min]
        is_pending &= np.isinf(min_ranks).reshape(num_sets, num_hashes).any(axis=1)
        rank_limits *= 2
    return min_darts.reshape(num_sets, num_hashes)


def compute_band_keys(signature_rows: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return one hash per band."""
    num_sets, num_hashes = signature_rows.shape
    return mix(
        signature_rows.reshape(num_sets, num_bands, num_hashes // num_bands).sum(axis=2)
    )


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, hash and rank of every dart below its element's weight and rank limit.

    The weight axis is split into strips 0-1, 1-2, 2-4 and so on, and each strip along the rank axis into cells of
    unit area.
    """
    element_idx, strip = expand_counts(
        np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    )
    widths = np.exp2(np.maximum(strip - 1, 0))
    weight_limits = weights[element_idx] / widths - (strip > 0)
    cell_limits = rank_limits[element_idx] * widths
    strip_seeds = mix(elements[element_idx] + strip.view(np.uint64) * GOLDEN_GAMMA)

    strip_idx, cell = expand_counts(np.ceil(cell_limits).astype(np.int64))
    cell_seeds = mix(strip_seeds[strip_idx] + cell.view(np.uint64) * GOLDEN_GAMMA)

    cell_idx, dart_idx = expand_counts(
        np.searchsorted(
            _POISSON_CDF_THRESHOLDS, cell_seeds >> _HALF_WORD_BITS, side="right"
        )
    )
    dart_seeds = mix(cell_seeds[cell_idx] + dart_idx.view(np.uint64) * GOLDEN_GAMMA)
    strip_idx = strip_idx[cell_idx]
    weight_pos = (dart_seeds >> _HALF_WORD_BITS) / 2**32
    rank_pos = cell[cell_idx] + dart_seeds.astype(np.uint32) / 2**32
    hit_idx = np.flatnonzero(
        (weight_pos < weight_limits[strip_idx]) & (rank_pos < cell_limits[strip_idx])
    )
    strip_idx = strip_idx[hit_idx]
    return (
        element_idx[strip_idx],
        mix(dart_seeds[hit_idx]),
        rank_pos[hit_idx] / widths[strip_idx],
    )
