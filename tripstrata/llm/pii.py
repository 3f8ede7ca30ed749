"""PII detection and redaction using gradient-boosted trees over candidate spans.

Strict patterns produce base spans, which are always kept. Loose patterns produce many overlapping candidates.
Boosted trees score each candidate from its format and context, scores are calibrated on held-out candidates, and
per-kind thresholds select the spans to redact. Overlaps are resolved in favour of the highest probability.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import (
    prepare_for_python_udf,
    iter_chunk_bounds,
    to_python_strings,
    iter_text_chunks,
)
from tripstrata.llm.boosting import BoostedTrees, fit_calibration, fit_trees
from tripstrata.llm.factorization import sigmoid
from tripstrata.llm.pii_candidates import (
    KINDS,
    LEARNED_KINDS,
    Span,
    find_base_spans,
    features,
    proposals,
)
from tripstrata.llm.pii_examples import ARROW_SPANS_TYPE, SPANS_SCHEMA
from tripstrata.llm.sampling import bounded_sample, hash_uniform
from tripstrata.llm.spans import PLACEHOLDER, redact_spans, unpack_with_text
from tripstrata.sources.workspace import materialize

_SCORING_BATCH_SIZE = 4096
_CALIBRATION_FRACTION = 0.25


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with calibration parameters (slope, offset) and per-kind probability thresholds.

    Candidates whose kind has no threshold are skipped, so a model with no thresholds returns only base spans.
    """

    trees: BoostedTrees | None
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def chances(self, feature_matrix: np.ndarray) -> np.ndarray:
        slope, offset = self.calibration
        return sigmoid(slope * self.trees.scores(feature_matrix) + offset)

    def spans(self, text: Column) -> Column:
        """Return the PII spans (``kind``, ``start``, ``end``) in the full ``text``, sorted by kind and start.

        Null and empty texts return an empty array.
        """

        @F.arrow_udf(SPANS_SCHEMA)
        def detect_pii(texts: pa.Array) -> pa.Array:
            chunks = (
                to_python_strings(texts.slice(offset, length))
                for offset, length in iter_chunk_bounds(texts)
            )
            return pa.array(
                [spans for chunk in chunks for spans in self.find(chunk)],
                ARROW_SPANS_TYPE,
            )

        return detect_pii(text)

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        accepted = [[] for _ in texts]
        candidates = (
            (row, span) for row, text in enumerate(texts) for span in proposals(text)
        )
        for batch in batched(
            ((row, span) for row, span in candidates if span.kind in self.thresholds),
            _SCORING_BATCH_SIZE,
        ):
            probs = self.chances(
                np.array([features(texts[row], span) for row, span in batch], float)
            )
            for (row, span), prob in zip(batch, probs.tolist(), strict=True):
                if prob >= self.thresholds[span.kind]:
                    accepted[row].append((prob, span))
        return [
            _resolve_overlapping_spans(find_base_spans(text), scored_spans, len(text))
            for text, scored_spans in zip(texts, accepted, strict=True)
        ]


def fit_pii(
    examples_df: DataFrame,
    max_candidates: int = 100_000,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Train a PII model from ``text`` and its ground-truth ``spans``.

    A candidate is positive if it matches a ground-truth span on kind, start and end. Training uses a deterministic
    sample of at most ``max_candidates`` candidates. Candidates from a quarter of the texts are held out for
    calibration and threshold tuning, where a false negative costs ``false_negative_cost`` times a false positive.
    Rows are deduplicated and nulls are treated as empty. Kinds with no positive training example are never predicted.
    """
    labelled_df = examples_df.select(
        "text", "spans", F.xxhash64("text").alias("passage")
    ).mapInArrow(
        _label_candidates,
        "passage bigint, place int, kind string, features array<double>, is_right boolean",
    )
    keyed_df = labelled_df.withColumn("key", F.xxhash64("passage", "place")).distinct()
    sample_df = bounded_sample(
        materialize(keyed_df, "proposals"), "key", max_candidates
    )
    table = sample_df.withColumn(
        "held_out", hash_uniform("passage") < _CALIBRATION_FRACTION
    ).toArrow()
    kinds, labels, held_out = (
        table[name].to_numpy() for name in ("kind", "is_right", "held_out")
    )
    if held_out.all() or not held_out.any():
        return PiiModel(None, (1.0, 0.0), {})

    feature_matrix = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])
    calibration = fit_calibration(
        trees.scores(feature_matrix[held_out]), labels[held_out]
    )
    probs = PiiModel(trees, calibration, {}).chances(feature_matrix[held_out])
    thresholds = {
        kind: _find_min_cost_threshold(
            probs[kinds[held_out] == kind],
            labels[held_out & (kinds == kind)],
            false_negative_cost,
        )
        for kind in LEARNED_KINDS
        if labels[~held_out & (kinds == kind)].any()
    }
    return PiiModel(trees, calibration, thresholds)


def with_pii_spans(docs_df: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column with the PII detected in ``text``, replacing any existing column of that name.

    Texts are never truncated. Ties between overlapping candidates go to the earlier span, then the longer one.
    Only ``text`` is read, so nulls in other columns, duplicate rows and empty input pass through.
    """
    return prepare_for_python_udf(docs_df).withColumn(
        "spans", model.spans(F.col("text"))
    )


def redact_personal_data(
    docs_df: DataFrame, model: PiiModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace PII in ``text`` with ``placeholder``, preserving all rows and columns. Null text stays null."""
    annotated_df = prepare_for_python_udf(docs_df).select(
        F.struct("*").alias("document"), model.spans(F.col("text")).alias("spans")
    )
    return unpack_with_text(
        annotated_df, redact_spans(F.col("document.text"), F.col("spans"), placeholder)
    )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    field_types = {
        "passage": pa.int64(),
        "place": pa.int32(),
        "kind": pa.string(),
        "features": pa.list_(pa.float64()),
    }
    row_type = pa.struct(field_types | {"is_right": pa.bool_()})

    def label_example(example: dict) -> Iterator[tuple]:
        text = example["text"] or ""
        true_spans = {
            Span(span["kind"], span["start"], span["end"])
            for span in filter(None, example["spans"] or [])
        }
        for index, span in enumerate(proposals(text)):
            yield example["passage"], index, span.kind, list(
                map(float, features(text, span))
            ), span in true_spans

    rows = (
        row
        for chunk in iter_text_chunks(batches)
        for example in chunk.to_pylist()
        for row in label_example(example)
    )
    for batch in batched(rows, _SCORING_BATCH_SIZE):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))


def _find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Grid-search the lowest-cost threshold, breaking ties by distance to the optimum under perfect calibration."""
    grid = np.linspace(0.1, 0.9, 17)
    predictions = probs >= grid[:, None]
    costs = (predictions & ~labels).sum(axis=1) + false_negative_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        grid[np.lexsort([np.abs(grid - 1 / (1 + false_negative_cost)), costs])[0]]
    )


def _resolve_overlapping_spans(
    base_spans: list[Span], scored_spans: list[tuple[float, Span]], text_length: int
) -> list[Span]:
    """Merge base spans with non-overlapping candidates, selected greedily by descending probability.

    Candidates fully covered by base spans are omitted but still suppress lower-ranked candidates they overlap.
    """
    selected = list(base_spans)
    if scored_spans:
        base_mask = np.zeros(text_length, bool)
        candidate_mask = np.zeros(text_length, bool)
        for span in base_spans:
            base_mask[span.start : span.end] = True
        for _, span in sorted(
            scored_spans, key=lambda pair: (-pair[0], pair[1].start, -pair[1].end)
        ):
            if not candidate_mask[span.start : span.end].any():
                candidate_mask[span.start : span.end] = True
                if not base_mask[span.start : span.end].all():
                    selected.append(span)
    return sorted(selected, key=lambda span: (KINDS.index(span.kind), span.start))
