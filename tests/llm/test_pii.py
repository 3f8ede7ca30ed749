"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows
from tripstrata.llm import queries
from tripstrata.llm.boosting import fit_calibration, fit_trees
from tripstrata.llm.factorization import sigmoid
from tripstrata.llm.pii import fit_pii, redact_personal_data, with_pii_spans
from tripstrata.llm.pii_candidates import find_base_spans
from tripstrata.llm.pii_examples import SPANS_SCHEMA, generate_synthetic_examples
from tripstrata.llm.spans import redact_spans
from tripstrata.operators.frames import create_local_df


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_valid_card_number(text):
    doubled = [sum(map(int, str(digit * 2))) for digit in extract_digits(text)[-2::-2]]
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(doubled + extract_digits(text)[::-2]) % 10 == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    ("card", r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
]
TEXT_FRAGMENTS = [
    *"a_é😀@.- (+0",
    "@b.c",
    "255",
    "256",
    "1.2",
    "4111111111111111",
    "55501",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def found(model, text):
    return [(kind, text[start:end]) for kind, start, end in model.find([text])[0]]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    matches = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text)
    )
    assert find_base_spans(text) == [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def test_trees_learn_interaction_and_calibration_inverts_affine_transform():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (4000, 3)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 4)
    assert (
        (fit_trees(features[:3000], labels[:3000], 20, 3).scores(features[3000:]) > 0)
        == labels[3000:]
    ).all()

    log_odds = rng.normal(0, 2, 50_000)
    coefficients = fit_calibration(
        4 * log_odds + 2, rng.random(50_000) < sigmoid(log_odds)
    )
    assert coefficients == pytest.approx((0.25, -0.5), abs=0.03)


def test_recall_and_precision_on_held_out_passages(spark, model):
    passages = (
        generate_synthetic_examples(spark, 400, seed=1)
        .withColumn("found", model.spans(F.col("text")))
        .collect()
    )
    labeled, predicted = (
        {
            (row_index, offset)
            for row_index, passage in enumerate(passages)
            for _, *bounds in passage[column]
            for offset in range(*bounds)
        }
        for column in ("spans", "found")
    )
    assert len(labeled & predicted) > 0.98 * len(labeled)
    assert len(labeled & predicted) > 0.9 * len(predicted)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please call 2025550143 after six.", [("loose_phone", "2025550143")]),
        ("Your order 2025550143 has left.", []),
        ("We saw 1 250 000 people on 2024-03-15 at 10:30:00.", []),
        ("Ask for Kim, (202) 555-0143.", [("loose_phone", "(202) 555-0143")]),
        (
            "Send it to kim [at] example [dot] org today",
            [("loose_email", "kim [at] example [dot] org")],
        ),
        (
            "Paid from DE89 3704 0044 0532 0130 00 in May",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("Her SSN is 219-09-9999.", [("ssn", "219-09-9999")]),
        (
            "Seen from 2001:db8:85a3::8a2e:370 once",
            [("ipv6", "2001:db8:85a3::8a2e:370")],
        ),
        ("Use std::vector here", []),
        (
            "renée.k@example.org",
            [("email", "e.k@example.org"), ("loose_email", "renée.k@example.org")],
        ),
        ("order 4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        (
            "at +1 (202) 555-0143 192.0.2.144 now",
            [("ip", "192.0.2.144"), ("loose_phone", "+1 (202) 555-0143")],
        ),
    ],
)
def test_detection_uses_format_and_context(model, text, expected):
    assert found(model, text) == expected


def test_long_character_runs_avoid_quadratic_time(model):
    text = (
        "a" * 300_000 + " @ " + "7" * 300_000 + " " + ":" * 100_000 + " kim@example.org"
    )
    assert found(model, text) == [("email", "kim@example.org")]


def test_redaction_handles_edge_cases_and_preserves_schema(spark, model):
    long_text = prose(0, 40_000)
    pii_text = "😀 10.0.0.1, call 202-555-0143"
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text + " a@b.co"),
            (4, pii_text),
            (4, pii_text),
            (None, "clean"),
        ],
    )
    redacted = "😀 [REDACTED], call [REDACTED]"
    expected = [
        (1, None),
        (2, ""),
        (3, long_text + " [REDACTED]"),
        (4, redacted),
        (4, redacted),
        (None, "clean"),
    ]
    assert collect_sorted_rows(
        redact_personal_data(docs_df, model)
    ) == collect_sorted_rows(documents(spark, expected))
    assert redact_personal_data(docs_df, model).dtypes == docs_df.dtypes
    assert with_pii_spans(docs_df.limit(0), model).count() == 0


def test_falls_back_to_base_spans_without_training_examples(spark):
    model = fit_pii(
        create_local_df(
            spark, [(None, None), ("", [])], f"text string, spans {SPANS_SCHEMA}"
        )
    )
    assert found(model, "call 202-555-0143 or a@b.co") == [("email", "a@b.co")]


def test_overlapping_spans_merge_into_one_placeholder(spark):
    cases = {
        "_cdef": [(0, 2)],
        "a_f": [(3, 5), (1, 4), (2, 3)],
        "_c_": [(3, 6), (0, 1), (1, 2)],
        "abcdef": [],
    }
    rows = [
        (expected, [("kind", *span) for span in spans])
        for expected, spans in cases.items()
    ]
    spans_df = create_local_df(spark, rows, f"expected string, spans {SPANS_SCHEMA}")
    results = collect_sorted_rows(
        spans_df.select("expected", redact_spans(F.lit("abcdef"), F.col("spans"), "_"))
    )
    assert results == [(expected, expected) for expected in sorted(cases)]


def test_report_lists_spans_by_kind_and_hashes_base_spans(spark, tmp_path):
    text = "😀 +12025550143, 10.0.0.1 and a@b.co; call 202-555-0143"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "email:29:35,ip:16:24,phone:2:14"
    assert collect_sorted_rows(queries.personal_data_report(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},loose_phone:42:54",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
