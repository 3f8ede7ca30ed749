"""Parquet-to-Parquet tests for the corpus commands. The insult, email, credential and chat turns are synthetic."""

from itertools import count

import pytest

from tests.llm.support import documents, embeddings, prose
from tests.support import collect_sorted_rows
from tripstrata.llm.commands import main
from tripstrata.llm.queries import VOCABULARY_FILE
from tripstrata.llm.secret_ledger import SecretLedger
from tripstrata.operators.frames import create_local_df


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes DataFrame arguments to Parquet, runs a command and reads its output."""
    paths = (str(tmp_path / f"table-{i}") for i in count())

    def write_parquet(df):
        df.write.parquet(path := next(paths))
        return path

    def run_command(*args):
        argv = [arg if isinstance(arg, str) else write_parquet(arg) for arg in args]
        assert main([*argv, "--output", output_path := next(paths)]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_commands_can_be_chained(spark, run, vocabulary):
    clean = [(n, prose(n, 40), "ab"[n % 2]) for n in range(80)] + [
        (80, "see kim@example.org", "a")
    ]
    toxic = [(n, prose(n, 40) + " snarfles", "a") for n in range(100, 130)]
    labels = create_local_df(
        spark, [(n, int(n >= 100)) for n in range(125)], "doc_id bigint, toxic int"
    )

    docs = run(
        "drop-toxic",
        documents(spark, [*clean, *toxic, (200, clean[0][1] + " more", "a")]),
        labels,
    )
    docs = run("redact-personal-data", run("drop-near-duplicates", docs))
    tokens = run(
        "encode",
        run("mix", docs, "--weight", "a=1", "--volume", "2", "--max-repeats", "2"),
        VOCABULARY_FILE,
    )

    expected = [row[:2] for row in clean[:80:2]] + [(80, "see [REDACTED]")]
    decoded = [
        (doc_id, vocabulary.decode(ids).decode())
        for doc_id, ids in collect_sorted_rows(tokens, "doc_id", "token_ids")
    ]
    assert decoded == sorted(expected * 2)


def test_secret_ledger_persists_across_runs(spark, run, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    first_batch = [(1, "token=abcdefgh12"), (2, "plain")]
    run("redact-secrets", documents(spark, first_batch), ledger_path)
    result = run(
        "redact-secrets",
        documents(spark, [*first_batch, (3, first_batch[0][1]), (4, "new")]),
        ledger_path,
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (1, "[REDACTED]"),
        (2, "plain"),
        (3, "[REDACTED]"),
        (4, "new"),
    ]
    assert SecretLedger(spark, ledger_path).entries().count() == 3


def test_extract_text_and_format_preferences_commands(spark, run, vocabulary):
    page = (
        1,
        "https://example.org/a",
        "<nav>Home</nav><article><p>Fish &amp; chips</p></article>",
    )
    pages = create_local_df(spark, [page], "page_id bigint, url string, html string")
    assert collect_sorted_rows(run("extract-text", pages), "text") == [
        ("Fish & chips",)
    ]

    rows = [
        (1, None, 0, "user", "Hi"),
        (1, True, 1, "assistant", "Hello"),
        (1, False, 1, "assistant", "No"),
    ]
    turns = create_local_df(
        spark,
        rows,
        "pair_id bigint, is_chosen boolean, turn int, role string, text string",
    )
    examples = run("format-preferences", turns, VOCABULARY_FILE)
    assert collect_sorted_rows(examples, "chosen", "rejected") == [
        ("Hello<|im_end|>\n", "No<|im_end|>\n")
    ]


def test_neighbours_and_group_embeddings_commands(spark, run):
    vectors = embeddings(spark, [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 5.0])])
    assert collect_sorted_rows(
        run("neighbours", vectors, vectors.where("vec_id = 1"), "--count", "1")
    ) == [(1, 1, 2, 1.0)]
    assert collect_sorted_rows(
        run("group-embeddings", vectors), "vec_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 3)]


def test_missing_table_or_column_exits_with_error(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "numbers"))
    assert [
        main(["drop-near-duplicates", str(tmp_path / name)])
        for name in ("absent", "numbers")
    ] == [1, 1]
