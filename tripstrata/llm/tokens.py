"""Tokenization: encoding text, decoding token IDs, and incrementally re-encoding edited text.

All functions operate row by row, so there is no shuffle, and extra columns, duplicate rows and empty input need no
special handling. Null text is treated as empty. There are no special tokens: their literal forms are encoded as
ordinary text.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import quoted_col
from tripstrata.llm.batches import (
    to_list_array,
    prepare_for_python_udf,
    iter_chunk_bounds,
    expand_counts,
    to_python_strings,
    iter_text_chunks,
)
from tripstrata.llm.pieces import split, pretokenize_batch
from tripstrata.llm.prefix_tables import PrefixTables
from tripstrata.llm.vocabulary import Vocabulary

_ENCODE_BATCH_BYTES = 2**20
_DECODE_BATCH_ROWS = 256


class Tokenizer:
    """Executor-side encoder and decoder. Pre-tokenized pieces are deduplicated per chunk before encoding."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    @cached_property
    def _tables(self) -> PrefixTables:
        return PrefixTables(self.vocabulary)

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(self.vocabulary.tokens, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = []
        for offset, length in iter_chunk_bounds(texts, _ENCODE_BATCH_BYTES):
            pieces, text_offsets = pretokenize_batch(
                to_python_strings(texts.slice(offset, length)),
                self.vocabulary.split_pattern,
            )
            dict_encoded = pieces.dictionary_encode()
            ids_by_piece = self._tables.encode(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            encoded_chunks.append(
                pa.ListArray.from_arrays(
                    ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
                )
            )
        return pa.concat_arrays(encoded_chunks)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        token_bytes = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        joined = pc.binary_join(
            to_list_array(
                token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    def reencode(self, previous_ids: list[int], text: str) -> list[int]:
        """Encode ``text``, reusing the token IDs of its previous version wherever the edit does not affect them."""
        vocabulary = self.vocabulary
        old_bytes = vocabulary.decode(previous_ids)
        new_bytes = text.encode()
        token_ends = np.cumsum([0, *map(vocabulary.lengths.__getitem__, previous_ids)])
        old_pieces, new_pieces = (
            split(version, vocabulary.split_pattern)
            for version in (old_bytes.decode(), text)
        )
        prefix_len, suffix_len = _common_prefix_suffix_lengths(old_pieces, new_pieces)
        changed_pieces = new_pieces[prefix_len : len(new_pieces) - suffix_len]
        start = len("".join(old_pieces[:prefix_len]).encode())
        end = start + len(
            "".join(old_pieces[prefix_len : len(old_pieces) - suffix_len]).encode()
        )
        first, last = np.searchsorted(token_ends, [start, end])

        if len(changed_pieces) == 1 and len(old_pieces) == len(new_pieces):
            # A single piece can be very long, so also reuse its tokens outside the changed byte range.
            delta = len(new_bytes) - len(old_bytes)
            prefix_size, suffix_size = _common_prefix_suffix_lengths(
                old_bytes[start:end], new_bytes[start : end + delta]
            )
            left = np.searchsorted(token_ends, start + prefix_size, side="right") - 1
            right = np.searchsorted(token_ends, end - suffix_size)
            changed_bytes = new_bytes[token_ends[left] : token_ends[right] + delta]
            middle_ids = vocabulary.splice(
                previous_ids[first:left], changed_bytes, previous_ids[right:last]
            )
        else:
            middle_ids = self._tables.encode(
                pa.array(changed_pieces, pa.binary())
            ).values.to_pylist()
        return previous_ids[:first] + middle_ids + previous_ids[last:]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize every row of ``docs``, replacing ``text`` with ``token_ids``."""
    tokenizer = Tokenizer(vocabulary)
    return _replace_text(
        docs, {"token_ids": "array<int>"}, lambda texts: [tokenizer.encode(texts)]
    )


def round_trip_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` in every row of ``docs`` with ``packed_ids`` and the bytes ``decoded`` from those IDs.

    IDs are packed as little-endian 32-bit integers, the format that training jobs memory-map.
    """
    tokenizer = Tokenizer(vocabulary)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        id_lists = tokenizer.encode(texts)
        packed = [
            ids.astype("<u4").tobytes()
            for ids in id_lists.to_numpy(zero_copy_only=False)
        ]
        return [pa.array(packed, pa.binary()), tokenizer.decode(id_lists)]

    return _replace_text(
        docs, {"packed_ids": "binary", "decoded": "binary"}, round_trip
    )


def encode_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the token IDs of the full ``text``, encoding each match of the split pattern separately."""
    tokenizer = Tokenizer(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    return encode(text)


def encode_incremental(
    previous_ids: Column, text: Column, vocabulary: Vocabulary
) -> Column:
    """Return the same IDs as ``encode_text``, reusing ``previous_ids`` (nullable) from before an edit or append."""
    tokenizer = Tokenizer(vocabulary)

    @F.arrow_udf("array<int>")
    def reencode(id_lists: pa.Array, texts: pa.Array) -> pa.Array:
        rows = (
            (ids.as_py() or [], text.as_py() or "")
            for ids, text in zip(id_lists, texts, strict=True)
        )
        return pa.array(
            [np.array(tokenizer.reencode(*row), np.int32) for row in rows],
            pa.list_(pa.int32()),
        )

    return reencode(previous_ids, text)


def encoded_with_mask(text: Column, spans: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids`` and a ``mask`` that is true for tokens inside ``spans``.

    Spans must be sorted and disjoint. The text is split at span boundaries first, so no token crosses one.
    """
    tokenizer = Tokenizer(vocabulary)

    @F.arrow_udf("struct<ids: array<int>, mask: array<boolean>>")
    def encode_with_mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        segments, counts = [], []
        for row_text, row_spans in zip(
            to_python_strings(texts), span_lists.to_pylist(), strict=True
        ):
            boundaries = [
                0,
                *(span[key] for span in row_spans or [] for key in ("start", "end")),
                len(row_text),
            ]
            segments += [row_text[start:end] for start, end in pairwise(boundaries)]
            counts.append(len(boundaries) - 1)
        ids_by_segment = tokenizer.encode(pa.array(segments, pa.string()))
        mask = np.repeat(
            expand_counts(np.array(counts))[1] % 2 == 1,
            ids_by_segment.value_lengths().to_numpy(),
        )
        offsets = ids_by_segment.offsets.take(np.cumsum([0, *counts]))
        columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (ids_by_segment.values, pa.array(mask))
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "mask"])

    return encode_with_mask(text, spans)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ``ids`` to bytes. Return null if the array is null or contains a null or out-of-vocabulary ID."""
    tokenizer = Tokenizer(vocabulary)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                tokenizer.decode(id_lists.slice(start, _DECODE_BATCH_ROWS))
                for start in starts
            ]
        )

    return decode(ids)


def _replace_text(
    docs: DataFrame, new_cols: Mapping[str, str], convert: Callable[[pa.Array], list]
) -> DataFrame:
    """Replace ``text`` with the columns that ``convert`` derives from it, overwriting any with the same names.

    Unlike a scalar UDF, this yields results chunk by chunk and never holds a whole batch's output in memory.
    """
    other_cols = docs.drop("text", *new_cols).columns
    # Use positional aliases because Spark cannot pass a column with a dot in its name to Python.
    df = docs.select(
        "text", *(quoted_col(name).alias(f"_{i}") for i, name in enumerate(other_cols))
    )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _ENCODE_BATCH_BYTES):
            yield pa.record_batch(
                [*chunk.columns[1:], *convert(chunk["text"])],
                [*chunk.column_names[1:], *new_cols],
            )

    schema = (
        df.drop("text")
        .withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in new_cols.items()}
        )
        .schema
    )
    return (
        prepare_for_python_udf(df)
        .mapInArrow(convert_batches, schema)
        .toDF(*other_cols, *new_cols)
    )


def _common_prefix_suffix_lengths(left: Sequence, right: Sequence) -> tuple[int, int]:
    """Return the lengths of the common prefix and of the common suffix of the remainder."""
    prefix_len = len(commonprefix([left, right]))
    return prefix_len, len(
        commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
    )
