"""Predefined queries that run the corpus operators on a directory of tables.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id`` and ``toxic``; ``pages`` has
``page_id``, ``url`` and ``html``; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.embedding_duplicates import find_embedding_components
from tripstrata.llm.mixing import MixConfig, plan_mix
from tripstrata.llm.near_duplicates import find_near_duplicate_clusters
from tripstrata.llm.neighbours import find_nearest_neighbours
from tripstrata.llm.pii import fit_pii, with_pii_spans
from tripstrata.llm.pii_candidates import BASE_KINDS
from tripstrata.llm.pii_examples import generate_synthetic_examples
from tripstrata.llm.secret_ledger import BASE_RULES, SecretLedger
from tripstrata.llm.style_tree import extract_main_text
from tripstrata.llm.tokens import round_trip_documents
from tripstrata.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity_score
from tripstrata.llm.vocabulary import load_vocabulary
from tripstrata.sources.tables import read_table
from tripstrata.sources.workspace import new_workspace

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_repeats=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and whether it is in the 20% holdout set."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = with_toxicity_score(docs_df, fit_toxicity_model(docs_df, data_dir))
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of those matched by the strict patterns."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _build_span_report(
        with_pii_spans(docs_df, fit_pii(generate_synthetic_examples(spark))), BASE_KINDS
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "class_id", "kept")


def training_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to ``TRAINING_MIX``."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours, among all vectors, of each vector whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 100 = 0"), k=10
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(VOCABULARY_FILE)
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip_documents(docs_df, vocabulary).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page with site boilerplate removed."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree, connected component and keep flag at a cosine similarity threshold of 0.95."""
    return find_embedding_components(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger, with counts and a hash of the base rule matches."""
    ledger = SecretLedger(spark, new_workspace(spark, "ledger"))
    kinds = F.lit([rule.kind for rule in ledger.rules])

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], F.array_position(kinds, span["kind"]), span.alias("span")
        )

    spans_df = ledger.scan(read_table(spark, data_dir, "documents"))
    sorted_spans_df = spans_df.withColumn(
        "spans", F.sort_array(F.transform("spans", with_sort_key))["span"]
    )
    return _build_span_report(sorted_spans_df, [rule.kind for rule in BASE_RULES])


def fit_toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs_df`` using the ``labels`` table, excluding the 20% holdout set."""
    return fit_toxicity(
        docs_df,
        read_table(docs_df.sparkSession, data_dir, "labels").where(~_is_held_out()),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
