"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are the 64-bit hashes of its words and their stems. Spark counts each term by label and selects those
significantly associated with one label. The model then learns a weight per term, plus latent factors that capture
pairwise interactions, such as an insult co-occurring with the name of a group. A term that repeats within a text is
weighted more heavily than a single, possibly incidental, occurrence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import (
    to_list_array,
    prepare_for_python_udf,
    iter_chunk_bounds,
    find_run_starts,
    to_python_strings,
    iter_text_chunks,
)
from tripstrata.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from tripstrata.llm.sampling import bounded_sample
from tripstrata.llm.words import TokenizedWords, is_alphanumeric
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.sources.workspace import materialize

# Prefixes of these lengths approximate a word's stem, so word forms unseen in training still match.
STEM_LENGTHS = (4, 5, 6)
# Critical value of the G statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
# A term that shifts the odds by a factor of 20 has feature value 1. Weaker terms need larger, more penalized weights.
_LOG_ODDS_SCALE = 3.0
# That feature value applies at this term frequency, and scales linearly with frequency up to the cap.
_TYPICAL_OCCURRENCES = 1.5
_OCCURRENCE_CAP = 4
_COUNT_BATCH_BYTES = 2**20
_FILTER_SLOTS = 2**20


@dataclass(frozen=True)
class TermVocabulary:
    """The sorted hashes of a model's terms and their feature values."""

    hashes: np.ndarray
    values: np.ndarray

    def entries(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as one integer per in-vocabulary term, packing its feature index and capped count."""
        text_indices, terms = hash_terms(texts)
        prefilter = np.zeros(_FILTER_SLOTS, bool)
        prefilter[self.hashes & (_FILTER_SLOTS - 1)] = True
        candidates = np.flatnonzero(prefilter[terms & (_FILTER_SLOTS - 1)])
        features = np.searchsorted(self.hashes, terms[candidates], side="right") - 1
        in_vocab = self.hashes[features] == terms[candidates]
        keys, counts = np.unique(
            text_indices[candidates][in_vocab] * 2**32 + features[in_vocab],
            return_counts=True,
        )
        text_indices, features = np.divmod(keys, 2**32)
        entries = features * _OCCURRENCE_CAP + np.minimum(counts, _OCCURRENCE_CAP) - 1
        return to_list_array(
            entries.astype(np.int32), np.bincount(text_indices, minlength=len(texts))
        )

    def rows(self, entries: pa.ListArray) -> SparseRows:
        features, repeats = np.divmod(entries.flatten().to_numpy(), _OCCURRENCE_CAP)
        values = self.values[features] * (repeats + 1) / _TYPICAL_OCCURRENCES
        return SparseRows(entries.value_lengths().to_numpy(), features, values)


@dataclass(frozen=True)
class ToxicityModel:
    terms: TermVocabulary
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the full ``text`` is toxic. Null and empty texts have no terms."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for offset, length in iter_chunk_bounds(texts):
                rows = self.terms.rows(
                    self.terms.entries(to_python_strings(texts.slice(offset, length)))
                )
                scores[offset : offset + length] = self.machine.probabilities(rows)
            return pa.array(scores)

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 200_000,
    max_terms: int = 2**14,
    max_entries: int = 2**23,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    The model is fitted on a deterministic sample of at most ``max_documents`` labelled IDs. Its vocabulary is the
    ``max_terms`` most informative terms, truncated so that their total document frequency in the sample is at most
    ``max_entries``. Only these feature entries are collected to the driver, never the text.

    Null IDs and null labels are ignored, an ID with conflicting labels is treated as toxic, and examples are
    deduplicated by text and label. Unless both classes are present, all texts get the same score, which is below
    0.5 unless every label is toxic.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi"), "labels"
    )
    sampled_labels = materialize(
        bounded_sample(matched_labels, "doc_id", max_documents), "labels"
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled.select("text", F.col("toxic").cast("boolean")).distinct(), "examples"
    )

    terms = _select_informative_terms(examples, max_terms, max_entries)
    encoded = prepare_for_python_udf(examples).mapInArrow(
        partial(_encode_features, terms), "entries array<int>, toxic boolean"
    )
    # Sort the rows so the model does not depend on input partitioning.
    table = materialize(encoded, "examples").orderBy("toxic", "entries").toArrow()
    features = terms.rows(table["entries"].combine_chunks())
    targets = table["toxic"].to_numpy().astype(float)
    return ToxicityModel(
        terms, fit_factorization_machine(features, targets, len(terms.hashes), training)
    )


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity ``score`` of each row's ``text``, replacing any existing column of that name.

    Only ``text`` is read, so nulls in other columns, duplicate rows and empty input pass through unchanged.
    """
    return prepare_for_python_udf(docs).withColumn("score", model.score(F.col("text")))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``text`` scores strictly below ``threshold``."""
    return prepare_for_python_udf(docs).where(model.score(F.col("text")) < threshold)


def hash_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem occurrence."""
    words = TokenizedWords(texts, is_alphanumeric)
    text_indices = [words.text_of]
    terms = [words.hashes()]
    for length in STEM_LENGTHS:
        long_enough = words.lengths >= length
        text_indices.append(words.text_of[long_enough])
        terms.append(words.hashes(length)[long_enough] + np.uint64(length))
    return np.concatenate(text_indices), np.concatenate(terms).view(np.int64)


def _select_informative_terms(
    examples: DataFrame, max_terms: int, max_entries: int
) -> TermVocabulary:
    """Select the top terms by a G-test against the label, deriving feature values from their log-odds shift."""
    total, toxic_total = examples.agg(F.count("toxic"), F.count_if("toxic")).first()
    if toxic_total in (0, total):
        return TermVocabulary(np.empty(0, np.int64), np.empty(0))
    base_rate = toxic_total / total
    doc_freq = F.col("holders")
    toxic_freq = F.col("toxic")
    cells = [
        (toxic_freq, doc_freq * base_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - base_rate)),
        (toxic_total - toxic_freq, (total - doc_freq) * base_rate),
        (
            total - toxic_total - doc_freq + toxic_freq,
            (total - doc_freq) * (1 - base_rate),
        ),
    ]
    g_statistic = 2 * sum(
        F.when(obs > 0, obs * F.log(obs / expected)).otherwise(0)
        for obs, expected in cells
    )
    shift = F.abs(
        F.log(
            (toxic_freq + base_rate)
            / (doc_freq - toxic_freq + 1 - base_rate)
            * (1 - base_rate)
            / base_rate
        )
    )
    ranked = (
        prepare_for_python_udf(examples)
        .mapInArrow(_count_terms, "term bigint, holders bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
        .select("term", "holders", g_statistic.alias("statistic"), shift.alias("shift"))
        .where(F.col("statistic") >= _G_TEST_CRITICAL_VALUE)
        .orderBy(F.desc("statistic"), "term")
        .limit(max_terms)
        .toArrow()
    )
    selected = ranked.filter(
        np.cumsum(ranked["holders"].to_numpy()) <= max_entries
    ).sort_by("term")
    return TermVocabulary(
        selected["term"].to_numpy(),
        np.square(selected["shift"].to_numpy() / _LOG_ODDS_SCALE),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _COUNT_BATCH_BYTES):
        text_indices, terms = hash_terms(to_python_strings(chunk["text"]))
        order = np.argsort(terms, kind="stable")
        unique_indices = order[find_run_starts(terms[order], text_indices[order])]
        starts = find_run_starts(terms[unique_indices])
        is_toxic = (
            chunk["toxic"]
            .to_numpy(zero_copy_only=False)[text_indices[unique_indices]]
            .astype(np.int64)
        )
        counts = {
            "holders": np.diff(starts, append=len(unique_indices)),
            "toxic": np.add.reduceat(is_toxic, starts),
        }
        yield pa.record_batch({"term": terms[unique_indices][starts], **counts})


def _encode_features(
    terms: TermVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        yield pa.record_batch(
            {
                "entries": terms.entries(to_python_strings(chunk["text"])),
                "toxic": chunk["toxic"],
            }
        )
