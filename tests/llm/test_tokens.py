"""Tests for byte-pair encoding (BPE), checked against tiktoken and a naive reference implementation."""

import hashlib
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows
from tripstrata.llm import queries, tokens
from tripstrata.llm.pieces import SPLIT_PATTERN, split, pretokenize_batch
from tripstrata.llm.vocabulary import Vocabulary, load_vocabulary
from tripstrata.operators.frames import create_local_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    *" \nal1!'é漢😀\xa0\x1c",
    "  ",
    "aa",
    "the",
    "ing",
    "'ll",
    "000",
    "--",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
HYPOTHESIS_SETTINGS = settings(max_examples=600, deadline=None, database=None)


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokens.Tokenizer(vocabulary)


def reference_bpe_encode(ranks, piece):
    parts = [bytes([byte]) for byte in piece]
    while candidates := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        index = min(candidates)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@HYPOTHESIS_SETTINGS
@given(st.text("abc", max_size=30).map(str.encode))
def test_extend_table_stores_last_token_of_each_prefix(piece):
    merges = [b"aa", b"bc", b"ab", b"aaa", b"abc", b"aaaa", b"ca", b"bcbc", b"abab"]
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(merges)}
    small_vocabulary = Vocabulary(ranks)
    midpoint = len(piece) // 2
    expected = [
        reference_bpe_encode(ranks, piece[:end])[-1] for end in range(1, len(piece) + 1)
    ]
    assert (
        small_vocabulary.extend_table(
            small_vocabulary.extend_table([], piece[:midpoint]), piece
        )
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(TEXT_STRATEGY | st.text())
def test_token_ids_match_tiktoken(encoder, library, text):
    assert encoder.encode(pa.array([text])).to_pylist() == [library(text)]


def test_batch_encoding_matches_tiktoken(encoder, library, vocabulary):
    rng = random.Random(0)
    words = [token.decode(errors="ignore").strip() for token in vocabulary.tokens]
    joined_words = ["".join(rng.choices(words, k=6)) for _ in range(9000)]
    char_runs = [
        "".join(rng.choices(alphabet, k=rng.randrange(90)))
        for alphabet in ("a", "ab", "=-", "漢字の") * 500
    ]
    assert encoder.encode(pa.array(joined_words + char_runs)).to_pylist() == list(
        map(library, joined_words + char_runs)
    )


def test_unicode_pretokenization_matches_tiktoken():
    characters = "".join(
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    for pattern in (r"\p{L}", r"\p{N}", r"\s"):
        reference_encoding = tiktoken.Encoding(
            "bytes", pat_str=pattern, mergeable_ranks=BYTE_RANKS, special_tokens={}
        )
        ids = tokens.Tokenizer(Vocabulary(BYTE_RANKS, pattern)).encode(
            pa.array([characters])
        )
        assert ids.to_pylist() == [reference_encoding.encode_ordinary(characters)]
    assert pretokenize_batch([characters], SPLIT_PATTERN)[0].cast(
        "string"
    ).to_pylist() == split(characters, SPLIT_PATTERN)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(TEXT_STRATEGY | st.text("' \nlsre", max_size=8), min_size=1, max_size=5)
)
def test_batch_pretokenization_matches_per_text_split(texts):
    pieces, offsets = pretokenize_batch(texts, SPLIT_PATTERN)
    pieces_per_text = [
        pieces[start:end].cast("string").to_pylist() for start, end in pairwise(offsets)
    ]
    assert pieces_per_text == [split(text, SPLIT_PATTERN) for text in texts]


@HYPOTHESIS_SETTINGS
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_reencode_matches_full_encoding(encoder, library, prefix, old, new, suffix):
    text = prefix + new + suffix
    assert encoder.reencode(library(prefix + old + suffix), text) == library(text)


@HYPOTHESIS_SETTINGS
@given(*[st.text("aehinrt", max_size=25)] * 4)
def test_reencode_handles_edit_within_word(encoder, library, prefix, old, new, suffix):
    text = prefix + new + suffix
    assert encoder.reencode(library(prefix + old + suffix), text) == library(text)


def test_reencode_processes_only_bytes_near_edit(vocabulary, library, monkeypatch):
    word = prose(0, 2000).replace(" ", "")
    encoded_byte_counts = []
    original_extend_table = vocabulary.extend_table

    def spy_extend_table(table, piece):
        encoded_byte_counts.append(len(piece) - len(table))
        return original_extend_table(table, piece)

    monkeypatch.setattr(Vocabulary, "extend_table", staticmethod(spy_extend_table))
    for text in (word[:4000] + "the" + word[4003:], word + "ing"):
        assert tokens.Tokenizer(vocabulary).reencode(library(word), text) == library(
            text
        )
    assert 0 < sum(encoded_byte_counts) < 100


def test_round_trip_handles_edge_cases(spark, library, tmp_path):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\x00 \r\n",
        prose(0, 40_000),
        "z" * 5000,
        "ñ😀" * 50,
    ]
    rows = [*enumerate(texts), (4, texts[4])]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def make_expected_row(doc_id, text):
        ids = library(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert collect_sorted_rows(
        queries.token_round_trip(spark, str(tmp_path))
    ) == sorted(make_expected_row(*row) for row in rows)


def test_encode_documents_keeps_other_columns_and_overwrites_token_ids(
    spark, vocabulary, library
):
    input_df = create_local_df(
        spark,
        [("own", "a cat", [1.5])],
        "token_ids string, text string, `a.b` array<double>",
    )
    result_df = tokens.encode_documents(input_df, vocabulary)
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        ["a.b", "token_ids"],
        [([1.5], library("a cat"))],
    )


def test_encode_and_decode_column_functions(spark, vocabulary, library):
    rows = [
        (1, library("a cat"), "a cart"),
        (2, None, "new"),
        (3, library("gone"), None),
        (4, [], ""),
    ]
    edits_df = create_local_df(spark, rows, "id int, ids array<int>, text string")
    updated_df = edits_df.select(
        "id", tokens.encode_incremental(F.col("ids"), F.col("text"), vocabulary)
    )
    assert collect_sorted_rows(updated_df) == [
        (row_id, library(text or "")) for row_id, _, text in rows
    ]
    assert (
        collect_sorted_rows(
            edits_df.limit(0).select(tokens.encode_text(F.col("text"), vocabulary))
        )
        == []
    )

    id_lists = [
        library("né"),
        library("😀漢")[:1],
        [],
        None,
        [1, None],
        [-1],
        [len(vocabulary.tokens)],
    ]
    ids_df = create_local_df(spark, enumerate(id_lists), "id int, ids array<int>")
    decoded_bytes = [
        value
        for _, value in collect_sorted_rows(
            ids_df.select("id", tokens.decoded(F.col("ids"), vocabulary))
        )
    ]
    assert decoded_bytes == [
        "né".encode(),
        vocabulary.tokens[id_lists[1][0]],
        b"",
        None,
        None,
        None,
        None,
    ]


def test_invalid_or_missing_vocabulary_raises(monkeypatch):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="no merge"):
        Vocabulary(BYTE_RANKS | {b"abc": 256})
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        load_vocabulary(queries.VOCABULARY_FILE)
