"""CLI commands for the corpus operators. Each reads Parquet, so commands can be chained through ``--output``."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripstrata.cli import create_command_parser, run_command
from tripstrata.cli.commands import (
    OUTPUT_ARGS,
    CommandGroup,
    argument,
    key_value_option,
    write_or_show,
)
from tripstrata.llm.embedding_duplicates import find_embedding_components
from tripstrata.llm.mixing import MixConfig, mix_sources
from tripstrata.llm.near_duplicates import SimilarityConfig, remove_near_duplicates
from tripstrata.llm.neighbours import find_nearest_neighbours
from tripstrata.llm.pii import fit_pii, redact_personal_data
from tripstrata.llm.pii_examples import generate_synthetic_examples
from tripstrata.llm.preferences import format_preferences, with_token_masks
from tripstrata.llm.secret_ledger import SecretLedger
from tripstrata.llm.style_tree import extract_main_text
from tripstrata.llm.tokens import encode_documents
from tripstrata.llm.toxicity import fit_toxicity, drop_toxic_documents
from tripstrata.llm.vocabulary import load_vocabulary
from tripstrata.sources.datasets import read_dataset

COMMANDS = CommandGroup()

_DOCUMENTS_ARG = argument("documents", "table with doc_id and text")
_EMBEDDINGS_ARG = argument("embeddings", "table with vec_id and embedding")
_VOCABULARY_ARGS = (
    argument("ranks", "name of the file of byte-pair ranks"),
    argument("--tokenizers", "folder of that file; by default TOKENIZER_DIR"),
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = create_command_parser(
        "tripstrata.llm", "Prepare text for language-model training.", COMMANDS
    )
    return run_command(parser.parse_args(argv))


@COMMANDS.add(
    "extract-text", argument("pages", "table with page_id, url and html"), *OUTPUT_ARGS
)
def extract_text(spark: SparkSession, options: Namespace) -> None:
    """Extract the main text of each page."""
    write_or_show(extract_main_text(read_dataset(spark, options.pages)), options)


@COMMANDS.add(
    "drop-toxic",
    _DOCUMENTS_ARG,
    argument(
        "labels", "table with doc_id and toxic, 0 or 1, for some of the documents"
    ),
    argument(
        "--threshold", "score from which a document goes", type=float, default=0.5
    ),
    *OUTPUT_ARGS,
)
def drop_toxic(spark: SparkSession, options: Namespace) -> None:
    """Train a classifier on the labelled documents and drop all documents it scores as toxic."""
    docs = read_dataset(spark, options.documents)
    model = fit_toxicity(docs, read_dataset(spark, options.labels))
    write_or_show(drop_toxic_documents(docs, model, options.threshold), options)


@COMMANDS.add(
    "drop-near-duplicates",
    _DOCUMENTS_ARG,
    argument(
        "--threshold",
        "similarity from which texts are linked",
        type=float,
        default=SimilarityConfig.threshold,
    ),
    *OUTPUT_ARGS,
)
def drop_near_duplicates(spark: SparkSession, options: Namespace) -> None:
    """Keep one document per cluster of exact and near duplicates."""
    write_or_show(
        remove_near_duplicates(
            read_dataset(spark, options.documents), SimilarityConfig(options.threshold)
        ),
        options,
    )


@COMMANDS.add(
    "redact-personal-data",
    _DOCUMENTS_ARG,
    argument(
        "--examples",
        "table with text and its true spans to learn from; by default made-up ones",
    ),
    *OUTPUT_ARGS,
)
def redact_personal(spark: SparkSession, options: Namespace) -> None:
    """Replace personal data with a placeholder."""
    examples = (
        read_dataset(spark, options.examples)
        if options.examples
        else generate_synthetic_examples(spark)
    )
    write_or_show(
        redact_personal_data(read_dataset(spark, options.documents), fit_pii(examples)),
        options,
    )


@COMMANDS.add(
    "redact-secrets",
    _DOCUMENTS_ARG,
    argument("ledger", "folder that keeps the searches of all runs"),
    *OUTPUT_ARGS,
)
def redact_secrets(spark: SparkSession, options: Namespace) -> None:
    """Replace secrets with a placeholder, scanning only texts not already in the ledger."""
    write_or_show(
        SecretLedger(spark, options.ledger).redact(
            read_dataset(spark, options.documents)
        ),
        options,
    )


@COMMANDS.add(
    "mix",
    argument("documents", "table with doc_id, source and text"),
    key_value_option(
        "--weight",
        "a source's weight; if none is given, all weigh the same",
        "SOURCE=WEIGHT",
    ),
    argument(
        "--volume",
        "words of the mix per word of the documents",
        type=float,
        default=MixConfig.volume,
    ),
    argument(
        "--max-repeats",
        "most copies of a document",
        type=int,
        default=MixConfig.max_repeats,
    ),
    *OUTPUT_ARGS,
)
def mix(spark: SparkSession, options: Namespace) -> None:
    """Downsample and upsample documents so that each source's share of words matches its weight."""
    weights = {source: float(weight) for source, weight in options.weight} or [1]
    config = MixConfig(weights, options.volume, options.max_repeats)
    write_or_show(mix_sources(read_dataset(spark, options.documents), config), options)


@COMMANDS.add("encode", _DOCUMENTS_ARG, *_VOCABULARY_ARGS, *OUTPUT_ARGS)
def encode(spark: SparkSession, options: Namespace) -> None:
    """Encode each document as token ids."""
    vocabulary = load_vocabulary(options.ranks, options.tokenizers)
    write_or_show(
        encode_documents(read_dataset(spark, options.documents), vocabulary), options
    )


@COMMANDS.add(
    "format-preferences",
    argument("turns", "table with pair_id, is_chosen, turn, role and text"),
    *_VOCABULARY_ARGS,
    *OUTPUT_ARGS,
)
def format_pairs(spark: SparkSession, options: Namespace) -> None:
    """Render chosen and rejected conversations as a prompt and two masked completions."""
    vocabulary = load_vocabulary(options.ranks, options.tokenizers)
    write_or_show(
        with_token_masks(
            format_preferences(read_dataset(spark, options.turns)), vocabulary
        ),
        options,
    )


@COMMANDS.add(
    "neighbours",
    _EMBEDDINGS_ARG,
    argument("queries", "table with vec_id and embedding"),
    argument("--count", "neighbours per query", type=int, default=10),
    *OUTPUT_ARGS,
)
def neighbours(spark: SparkSession, options: Namespace) -> None:
    """Find the nearest neighbours of each query embedding."""
    embeddings = read_dataset(spark, options.embeddings)
    queries = read_dataset(spark, options.queries)
    write_or_show(find_nearest_neighbours(embeddings, queries, options.count), options)


@COMMANDS.add(
    "group-embeddings",
    _EMBEDDINGS_ARG,
    argument(
        "--min-cosine", "cosine from which vectors are linked", type=float, default=0.95
    ),
    *OUTPUT_ARGS,
)
def group_embeddings(spark: SparkSession, options: Namespace) -> None:
    """Group near-duplicate embeddings by cosine similarity."""
    write_or_show(
        find_embedding_components(
            read_dataset(spark, options.embeddings), options.min_cosine
        ),
        options,
    )
