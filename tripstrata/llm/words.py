"""Vectorized 64-bit word hashing for batches of text. Hashes are deterministic across processes and runs."""

from collections.abc import Callable, Sequence

import numpy as np

from tripstrata.llm.batches import expand_counts

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

CharacterPredicate = Callable[[np.ndarray], np.ndarray]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def is_not_space(characters: np.ndarray) -> np.ndarray:
    return ~np.strings.isspace(characters)


def is_alphanumeric(characters: np.ndarray) -> np.ndarray:
    return np.strings.isalnum(characters)


class TokenizedWords:
    """The lowercased words of ``texts``, defined as maximal runs of characters that satisfy ``is_word_char``.

    Words from all texts are stored in flat arrays. ``text_of`` holds each word's text index and ``lengths`` its
    length in characters.
    """

    def __init__(self, texts: Sequence[str], is_word_char: CharacterPredicate):
        lowered = [text.lower() for text in texts]
        code_points = np.frombuffer(
            "\n".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
        )
        word_mask = is_word_char(
            np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
        )[code_points]
        self._starts, ends = (
            (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1).reshape(-1, 2).T
        )
        self.lengths = ends - self._starts

        text_ends = np.cumsum([len(text) + 1 for text in lowered], dtype=np.int64)
        self.counts = np.diff(np.searchsorted(self._starts, text_ends), prepend=0)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

        # Prefix sums of a polynomial rolling hash give the hash of any substring from its start and end offsets.
        self._sums = np.cumsum(
            np.full(len(code_points), GOLDEN_GAMMA).cumprod() * code_points
        )
        self._shifts = np.full(len(code_points), _GOLDEN_GAMMA_INVERSE).cumprod()[
            self._starts
        ]

    def hashes(self, characters: int | None = None) -> np.ndarray:
        """Return the hash of each word, optionally truncated to a prefix of length ``characters``."""
        lengths = (
            self.lengths if characters is None else np.minimum(self.lengths, characters)
        )
        return mix(
            (self._sums[self._starts + lengths - 1] - self._sums[self._starts - 1])
            * self._shifts
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle of ``width`` consecutive words.

        A shorter text yields a single shingle, or none if it has no words.
        """
        text_indices, positions = expand_counts(
            np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        )
        starts = (np.cumsum(self.counts) - self.counts)[text_indices] + positions
        word_hashes = np.append(self.hashes(), np.zeros(width, np.uint64))
        word_counts = self.counts[text_indices]
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            shingles = shingles * GOLDEN_GAMMA + word_hashes[starts + offset] * (
                word_counts > offset
            )
        return text_indices, mix(shingles)
