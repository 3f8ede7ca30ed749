"""Tests for toxicity scoring. All insults and group names are fictional."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows
from tripstrata.llm import queries
from tripstrata.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    sigmoid,
)
from tripstrata.llm.toxicity import (
    fit_toxicity,
    with_toxicity_score,
    drop_toxic_documents,
)
from tripstrata.operators.frames import create_local_df
from tripstrata.sources.tables import read_table

SPARSE_ROWS = SparseRows(
    np.array([3, 0, 2]), np.array([0, 2, 3, 1, 2]), np.array([1.0, 0.5, 2.0, 1.0, -1.0])
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture
def machine():
    rng = np.random.default_rng(1)
    return FactorizationMachine(
        np.array([0.3]), rng.normal(size=4), rng.normal(size=(4, 3)) / 2
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, prose(doc_id, 30) + " Snarfles!" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (999, 1), (200, 0)]
    docs_df = documents(spark, [*rows, rows[0], (None, "snarfles"), (200, None)])
    return fit_toxicity(
        docs_df,
        make_labels_df(
            spark,
            [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
            + edge_case_labels,
        ),
    )


def test_factorization_machine_sums_all_pairwise_interactions(machine):
    expected_logits = []
    for row in ({0: 1.0, 2: 0.5, 3: 2.0}, {}, {1: 1.0, 2: -1.0}):
        interactions = sum(
            machine.factors[i] @ machine.factors[j] * row[i] * row[j]
            for i, j in combinations(row, 2)
        )
        expected_logits.append(
            0.3
            + sum(machine.weights[i] * value for i, value in row.items())
            + interactions
        )
    assert machine.probabilities(SPARSE_ROWS) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_gradients_match_finite_differences(machine):
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - machine.probabilities(SPARSE_ROWS))).mean()

    gradients = machine.gradients(SPARSE_ROWS, labels)
    for parameter, gradient in zip(
        (machine.bias, machine.weights, machine.factors), gradients, strict=True
    ):
        for index in np.ndindex(parameter.shape):
            loss_before = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_term_interactions_that_linear_model_misses(spark):
    rng, rows, true_labels = random.Random(0), [], {}
    for doc_id in range(1500):
        insult = rng.choice(["vermix", "pestox"])
        group = rng.choice(["zorbs", "quuxes"])
        mention = rng.choice(
            ["", "", "", insult, group, f"{insult} {group}", f"{group} are {insult}"]
        )
        rows.append((doc_id, f"{prose(doc_id, 12)} {mention}"))
        true_labels[doc_id] = int(
            " " in mention and (insult == "vermix") == (group == "zorbs")
        )
    docs_df = documents(spark, rows)
    labels_df = make_labels_df(spark, list(true_labels.items())[:1100])

    def count_held_out_errors(rank):
        model = fit_toxicity(docs_df, labels_df, training=TrainingConfig(rank=rank))
        scores = collect_sorted_rows(
            with_toxicity_score(docs_df.where("doc_id >= 1100"), model),
            "doc_id",
            "score",
        )
        return sum((score >= 0.5) != true_labels[doc_id] for doc_id, score in scores)

    assert count_held_out_errors(rank=8) == 0
    assert count_held_out_errors(rank=0) > 20


def test_repeated_term_scores_higher_than_single_occurrence(spark):
    term_counts = {doc_id: (0, 0, 0, 1, 3, 9)[doc_id % 6] for doc_id in range(360)}
    docs_df = documents(
        spark,
        [
            (doc_id, prose(doc_id, 30) + " vermix" * count)
            for doc_id, count in term_counts.items()
        ],
    )
    model = fit_toxicity(
        docs_df,
        make_labels_df(
            spark, [(doc_id, int(term_counts[doc_id] > 1)) for doc_id in range(300)]
        ),
    )
    scores = collect_sorted_rows(
        with_toxicity_score(docs_df.where("doc_id >= 300"), model), "doc_id", "score"
    )
    assert {(term_counts[doc_id], score >= 0.5) for doc_id, score in scores} == {
        (0, False),
        (1, False),
        (3, True),
        (9, True),
    }


def test_scoring_handles_edge_cases_without_truncating_text(spark, model):
    long_text = prose("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " SNARFLED"),
        (5, "snarfles"),
        (5, "snarfles"),
        (None, "?!"),
    ]
    docs_df = documents(spark, rows)
    scores = collect_sorted_rows(with_toxicity_score(docs_df, model), "doc_id", "score")
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [4, 5, 5]
    assert len(scores) == len(rows)
    assert 0 < scores[0][1] == scores[1][1] == scores[2][1]
    assert collect_sorted_rows(
        drop_toxic_documents(docs_df, model)
    ) == collect_sorted_rows(docs_df.where("doc_id IS NULL OR doc_id < 4"))
    assert with_toxicity_score(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1), (2, 1)], True)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, is_toxic):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    scores = set(
        collect_sorted_rows(
            with_toxicity_score(
                docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
            ),
            "score",
        )
    )
    assert [score >= 0.5 for (score,) in scores] == [is_toxic]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.1"
    true_labels = dict(
        collect_sorted_rows(read_table(spark, data_dir, "labels"), "doc_id", "toxic")
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids))
        for doc_id, toxic in true_labels.items()
    ]
    make_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    scores = collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path)))
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in scores
        if is_held_out and doc_id in true_labels
    ]
    assert (len(scores), len(outcomes)) == (10_000, len(held_out_ids))
    assert outcomes.count((1, 1)) > 0.85 * sum(toxic for toxic, _ in outcomes)
    assert outcomes.count((0, 1)) < 0.01 * len(outcomes)
