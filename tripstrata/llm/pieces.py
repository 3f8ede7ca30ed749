"""Pre-tokenization: split texts into pieces that are byte-pair encoded independently."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex

# Matches contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHARACTER_CLASSES = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE_CLASS = 1

# Letters and numbers added after Unicode 16. tiktoken splits them as symbols, and our token ids must match its output.
_NEW_UNICODE_CHARACTER = re.compile(
    r"[^\x00-\u0557](?<=[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    r"\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    r"\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    r"\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    r"\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed"
    r"\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U00033479\U0003d000-\U0003fc3f])"
)


def split(text: str, pattern: str) -> list[str]:
    return [
        text[match.start() : match.end()]
        for match in regex.finditer(pattern, _mask_new_unicode_characters(text))
    ]


def pretokenize_batch(
    texts: Sequence[str], pattern: str
) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all ``texts`` as a flat array, with each text's start offset and a final end offset."""
    if pattern != SPLIT_PATTERN:
        pieces_by_text = [pa.array(split(text, pattern), pa.binary()) for text in texts]
        return pa.concat_arrays(pieces_by_text), np.cumsum(
            [0, *map(len, pieces_by_text)]
        )
    joined_text = "".join(texts)
    boundaries = np.cumsum([0, *map(len, texts)])
    starts = _find_default_piece_starts(joined_text, boundaries)
    utf8_bytes = joined_text.encode()
    # Convert character offsets to byte offsets: every byte that is not a UTF-8 continuation byte starts a character.
    byte_offsets = np.flatnonzero(
        np.frombuffer(utf8_bytes + b" ", np.uint8) >> 6 != 0b10
    )[starts].astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(),
        len(starts) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)],
    )
    return pieces, np.searchsorted(starts, boundaries)


def _find_default_piece_starts(joined_text: str, boundaries: np.ndarray) -> np.ndarray:
    """Return piece start offsets for the texts delimited by ``boundaries``, using a vectorized ``SPLIT_PATTERN``."""
    code_points = np.frombuffer(f"{joined_text} ".encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    class_lookup[unique_code_points] = [
        match.lastindex
        for match in _CHARACTER_CLASSES.finditer(
            _mask_new_unicode_characters("".join(map(chr, unique_code_points)))
        )
    ]
    classes = class_lookup[code_points]
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[boundaries] = True
    is_start = is_boundary | np.append(True, classes[1:] != classes[:-1])

    # The last character of a whitespace run is its own piece, or a prefix of the next piece if it is a plain space.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _WHITESPACE_CLASS) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_spaces], is_start[last_spaces + 1] = True, code_points[
        last_spaces
    ] != ord(" ")

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[
                (code_points[positions + offset] == ord(letter))
                & ~is_boundary[positions + offset]
            ]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start)


def _mask_new_unicode_characters(text: str) -> str:
    return _NEW_UNICODE_CHARACTER.sub("\N{REPLACEMENT CHARACTER}", text)
