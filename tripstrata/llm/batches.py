"""Helpers for processing Arrow batches in bounded-size chunks, with lists stored as flat arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripstrata.operators.frames import repartition_if_small

# Small enough that per-character numeric arrays for one chunk fit in the CPU cache.
CHUNK_BYTES = 2**18
# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
_ROW_BYTES = 2**9

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Repartition a small text DataFrame across all cores and limit the size of Arrow batches sent to Python.

    By default a batch can reach 64 MB, with several copies held off-heap, where executor memory is tightest.
    If the session has no batch size configured, a smaller one is set and remains in effect for the session.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)
    return repartition_if_small(df)


def enable_malloc_reuse() -> None:
    """Make malloc reuse freed array memory across chunks, avoiding repeated page faults.

    malloc returns freed memory to the OS unless a larger block has already been freed, so this allocates and frees
    a large block. Its pages are never touched.
    """
    np.empty(2**24, np.uint8)


def iter_chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (offset, length) for consecutive row ranges of about ``chunk_bytes`` of text. Rows are never split."""
    enable_malloc_reuse()
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    _, offsets, lengths = np.unique(
        (sizes.cumsum() - sizes) // chunk_bytes, return_index=True, return_counts=True
    )
    return zip(offsets.tolist(), lengths.tolist(), strict=True)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``chunk_bytes`` of data in the ``text`` column."""
    for batch in batches:
        for offset, length in iter_chunk_bounds(batch["text"], chunk_bytes):
            yield batch.slice(offset, length)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return [text or "" for text in texts.to_numpy(zero_copy_only=False)]


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split the flat ``values`` into consecutive lists of the given ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group i into ``counts[i]`` elements. Return each element's group index and zero-based offset in it."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in the jointly sorted ``keys`` columns."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)
