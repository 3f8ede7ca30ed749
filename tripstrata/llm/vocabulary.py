"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Dropping the last token from a prefix's encoding therefore gives the encoding of a shorter prefix, and exactly one of
the tokens ending at a given byte is compatible with the preceding encoding. A table of each prefix's last token is
filled left to right in linear time, and the encoding is recovered by backtracking. Appending bytes only extends the
table.
"""

import base64
import math
import os
from collections.abc import Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd

from tripstrata.llm.pieces import SPLIT_PATTERN


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is also its ID, and lower ranks are merged first."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.split_pattern = split_pattern
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = [len(token or b"") for token in self.tokens]
        self._longest = max(self.lengths)
        self.halves: dict[int, tuple[int, int]] = {}
        # For each token, the ID of its longest proper suffix that is also a token.
        self.shorter = [-1] * len(self.tokens)
        self._merges: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(self.tokens):
            if self.lengths[rank] > 1:
                self._add_merge(token, ranks)
                self.shorter[rank] = next(
                    ranks[token[i:]] for i in range(1, len(token)) if token[i:] in ranks
                )

        # Build a token trie. Each prefix's node is keyed by its parent node and its last byte.
        prefixes = sorted(
            {token[:end] for token in ranks for end in range(1, len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in prefixes]
        )
        self._token_of_node = np.array([ranks.get(prefix, -1) for prefix in prefixes])

    def _add_merge(self, token: bytes, ranks: Mapping[bytes, int]) -> None:
        """Find and record the pair of tokens that merges into ``token``, given the lower-ranked merges."""
        for i in range(1, len(token)):
            pair = ranks.get(token[:i]), ranks.get(token[i:])
            both_exist = all(
                part is not None and (self.lengths[part] == 1 or part in self.halves)
                for part in pair
            )
            if both_exist and self.may_follow(*pair):
                self.halves[ranks[token]], self._merges[pair] = pair, ranks[token]
                return
        raise ValueError(f"The token {token!r} is no merge of tokens of lower rank")

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether the two tokens are the BPE encoding of their concatenated bytes.

        Their merges are undone in reverse order. At each step, the pair spanning the boundary must not take priority
        over the merge just undone. Among merges of equal rank, the leftmost takes priority.
        """
        halves = self.halves
        merges = self._merges
        rank_limit = math.inf
        while merges.get((left, right), math.inf) >= rank_limit:
            if right in halves and (right >= left or left not in halves):
                rank_limit, right = right + 1, halves[right][0]
            elif left in halves:
                rank_limit, left = left, halves[left][1]
            else:
                return True
        return False

    def longest_tokens(self, data: bytes, piece_ends: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each byte within its piece. ``piece_ends`` has one entry per byte."""
        byte_values = np.frombuffer(data, np.uint8)
        longest = np.empty(len(data), np.int64)
        positions = np.arange(len(data))
        nodes = np.full(len(data), -1)
        while positions.size:
            nodes = self._edges.get_indexer(nodes * 256 + byte_values[positions])
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            tokens = self._token_of_node[nodes]
            longest[positions[tokens >= 0]] = tokens[tokens >= 0]
            has_next = positions + 1 < piece_ends[positions]
            positions = positions[has_next] + 1
            nodes = nodes[has_next]
        return longest

    def extend_table(self, last_tokens: list[int], piece: bytes) -> list[int]:
        """Extend the last-token table in place from a prefix of ``piece`` to all of it, and return the table."""
        overlap = min(len(last_tokens), self._longest)
        lengths = self.lengths
        may_follow = cache(self.may_follow)
        tail = piece[len(last_tokens) - overlap :]
        for token in self.longest_tokens(tail, np.full(len(tail), len(tail)))[
            overlap:
        ].tolist():
            while 1 < lengths[token] <= len(last_tokens) and not may_follow(
                last_tokens[-lengths[token]], token
            ):
                token = self.shorter[token]
            last_tokens.append(token)
        return last_tokens

    def read_table(self, last_tokens: list[int]) -> list[int]:
        """Backtrack through the last-token table to recover the encoding of its longest prefix."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(last_tokens[end - 1])
            end -= self.lengths[ids[-1]]
        return ids[::-1]

    def splice(self, before: list[int], middle: bytes, after: list[int]) -> list[int]:
        """Encode one piece, given its new ``middle`` bytes and the existing tokens ``before`` and ``after`` them.

        Surrounding tokens are re-encoded only until the token pairs at both boundaries are valid.
        """
        before = list(before)
        after = list(after)
        table = []
        window_size = 1
        while True:
            ids = self.read_table(self.extend_table(table, middle))
            if before and (not ids or not self.may_follow(before[-1], ids[0])):
                middle = self.decode(before[-window_size:]) + middle
                before = before[:-window_size]
                table = []
            elif after and ids and not self.may_follow(ids[-1], after[0]):
                middle = middle + self.decode(after[:window_size])
                after = after[window_size:]
            else:
                return before + ids + after
            window_size *= 2

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def load_vocabulary(
    file_name: str, folder: str | None = None, split_pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a file with one Base64 token and rank per line. ``folder`` defaults to the ``TOKENIZER_DIR`` env var."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    lines = filter(
        None, map(bytes.split, Path(folder, file_name).read_bytes().splitlines())
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
    )
