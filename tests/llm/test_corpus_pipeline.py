"""End-to-end tests for the corpus pipeline. The insult and the credential are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows
from tripstrata.operators.frames import create_local_df


def write_tables(spark, output_dir, rows, labels):
    documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, vocabulary, tmp_path):
    clean = [(n, prose(n, 60), ["a", "b", "c", None][n % 4]) for n in range(120)]
    toxic = [(n, prose(n, 60) + " snarfles", "a") for n in range(120, 160)]
    duplicates = [
        clean[0],
        (200, clean[1][1], "c"),
        (201, clean[2][1] + " more", "a"),
        (203, "", "a"),
    ]
    edge_cases = [
        (202, None, "a"),
        (204, "use token=abcdefgh12 here", "a"),
        (None, prose("long", 30_000), "a"),
    ]
    labels = [(n, int(n >= 120)) for n in range(150)]
    data_dir = write_tables(
        spark, tmp_path, clean + toxic + duplicates + edge_cases, labels
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        results[name] = spark.read.parquet(str(tmp_path / name))
        assert name == "tokens" or results[name].dtypes == docs.dtypes
        docs = results[name]

    assert collect_sorted_rows(results["toxicity"]) == collect_sorted_rows(
        documents(spark, clean + duplicates + edge_cases)
    )
    assert collect_sorted_rows(results["near_duplicates"]) == collect_sorted_rows(
        documents(spark, clean + edge_cases)
    )
    edge_cases[1] = (204, "use [REDACTED] here", "a")
    assert collect_sorted_rows(results["secrets"]) == collect_sorted_rows(
        documents(spark, clean + edge_cases)
    )

    mixed = collect_sorted_rows(results["mixing"], "doc_id", "text")
    total_words = sum(len((text or "").split()) for _, text, _ in clean + edge_cases)
    assert set(mixed) <= {row[:2] for row in clean + edge_cases}
    assert max(Counter(mixed).values()) == 2
    assert (
        abs(sum(len(text.split()) for _, text in mixed) - 1.5 * total_words)
        <= 30_000 / 2
    )
    encoded = collect_sorted_rows(results["tokens"], "doc_id", "token_ids")
    assert [
        (doc_id, vocabulary.decode(ids).decode()) for doc_id, ids in encoded
    ] == mixed


def test_handles_empty_input(spark, vocabulary, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (result.columns, result.count()) == (
        ["doc_id", "source", "token_ids", "n_tokens"],
        0,
    )
