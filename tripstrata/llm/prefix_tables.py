"""Vectorized BPE encoding that fills the last-token tables for a batch of pieces, one byte position at a time."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tripstrata.llm.batches import to_list_array
from tripstrata.llm.vocabulary import Vocabulary

# Below this many remaining pieces, vectorization overhead outweighs the gain, so each is finished individually.
_MIN_VECTORIZED_PIECES = 32
# Use a prime so that token pairs are distributed evenly across cache slots.
_PAIR_CACHE_SIZE = 1_048_573


class PrefixTables:
    """The dynamic program from ``Vocabulary.extend_table``, vectorized across pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._count = len(vocabulary.tokens)
        self._lengths = np.array(vocabulary.lengths)
        self._shorter = np.array(vocabulary.shorter)
        merged_ids = np.array(list(vocabulary.halves), int)
        merge_pairs = np.array(list(vocabulary.halves.values()), int)
        self._halves = np.full((self._count, 2), -1)
        self._halves[merged_ids] = merge_pairs.reshape(-1, 2)
        self._pairs = pd.Index(self._halves[merged_ids] @ [self._count, 1])
        self._merged = np.append(merged_ids, self._count + 1)
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each of ``pieces``."""
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        data = pc.binary_join(to_list_array(pieces, [len(pieces)]), b"")[0].as_py()
        ends = np.cumsum(lengths)
        last_tokens = self._fill(data, ends - lengths, ends)

        # Backtrack from the end of each piece to recover its token boundaries.
        is_token_end = np.zeros(len(data), bool)
        positions = ends
        starts = ends - lengths
        while (active := positions > starts).any():
            positions = positions[active]
            starts = starts[active]
            is_token_end[positions - 1] = True
            positions = positions - self._lengths[last_tokens[positions - 1]]
        positions = np.flatnonzero(is_token_end)
        return to_list_array(
            last_tokens[positions].astype(np.int32),
            np.diff(np.searchsorted(positions, ends), prepend=0),
        )

    def _fill(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return, for each byte, the longest token ending there that is compatible with the preceding token."""
        last_tokens = self.vocabulary.longest_tokens(
            data, np.repeat(ends, ends - starts)
        )
        prefix_length = 1
        while True:
            active = starts + prefix_length < ends
            starts, ends = starts[active], ends[active]
            if len(starts) < _MIN_VECTORIZED_PIECES:
                break
            positions = starts + prefix_length
            prefix_length = prefix_length + 1
            while positions.size:
                lengths = self._lengths[last_tokens[positions]]
                needs_check = (lengths > 1) & (lengths < prefix_length)
                positions = positions[needs_check]
                lengths = lengths[needs_check]
                positions = positions[
                    ~self._may_follow(
                        last_tokens[positions - lengths], last_tokens[positions]
                    )
                ]
                last_tokens[positions] = self._shorter[last_tokens[positions]]
        for start, end in zip(starts, ends, strict=True):
            table = last_tokens[start : start + prefix_length].tolist()
            last_tokens[start:end] = self.vocabulary.extend_table(
                table, data[start:end]
            )
        return last_tokens

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check token pair compatibility using a direct-mapped cache.

        Each entry packs the pair key with the result in the lowest bit, and is overwritten on collision.
        """
        pair_keys = left * self._count + right
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._verdicts[slots]
        if (misses := np.flatnonzero(entries >> 1 != pair_keys)).size:
            entries[misses] = self._verdicts[slots[misses]] = 2 * pair_keys[
                misses
            ] + self._undo_merges(left[misses], right[misses])
        return entries & 1 == 1

    def _undo_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of ``Vocabulary.may_follow``."""
        is_compatible = np.zeros(len(left), bool)
        indices = np.arange(len(left))
        rank_limit = self._count + 1
        while indices.size:
            is_valid = (
                self._merged[self._pairs.get_indexer(left * self._count + right)]
                >= rank_limit
            )
            inner_left = self._halves[left, 1]
            inner_right = self._halves[right, 0]
            split_right = (inner_right >= 0) & ((right >= left) | (inner_left < 0))
            are_bytes = ~split_right & (inner_left < 0)
            is_compatible[indices[is_valid & are_bytes]] = True
            next_state = np.where(
                split_right, [right + 1, left, inner_right], [left, inner_left, right]
            )
            indices, (rank_limit, left, right) = (
                indices[is_valid & ~are_bytes],
                next_state[:, is_valid & ~are_bytes],
            )
        return is_compatible
