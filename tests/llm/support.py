"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.frames import create_local_df

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = "score spans document kept class_id node rows size copies group ticket blob_id path changed layout".split()
DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"


def prose(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdgklmnr" for vowel in "aeiouü"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    records = [
        (doc_id, text, *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(
        create_local_df(spark, records, DOCUMENT_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    records = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    ]
    return with_conflicting_columns(
        create_local_df(
            spark, records, "vec_id bigint, embedding array<double>"
        ).repartition(3)
    )
