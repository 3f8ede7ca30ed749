"""Corpus pipeline: filter toxic documents, remove near-duplicates, redact secrets, mix sources and tokenize.

Every stage takes a session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, regardless of column names. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.mixing import mix_sources
from tripstrata.llm.near_duplicates import remove_near_duplicates
from tripstrata.llm.queries import TRAINING_MIX, VOCABULARY_FILE, fit_toxicity_model
from tripstrata.llm.secret_ledger import SecretLedger
from tripstrata.llm.tokens import encode_documents
from tripstrata.llm.toxicity import drop_toxic_documents
from tripstrata.llm.vocabulary import load_vocabulary
from tripstrata.sources.tables import read_table
from tripstrata.sources.workspace import materialize, new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled rows and drop rows scoring 0.5 or more. Null text is treated as empty."""
    return drop_toxic_documents(docs, fit_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return remove_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped and null text stays null."""
    return SecretLedger(spark, new_workspace(spark, "ledger")).redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times, keeping its id, so that each source meets its target word count."""
    return mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, untruncated ``token_ids`` and ``n_tokens`` per row. Null text has no tokens."""
    encoded_df = encode_documents(
        docs.select("doc_id", "source", "text"), load_vocabulary(VOCABULARY_FILE)
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
