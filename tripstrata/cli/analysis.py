"""Commands for data quality checks, the gold table, models and the built-in queries."""

from argparse import Namespace

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tripstrata.catalog import discover_queries
from tripstrata.cli.commands import (
    OUTPUT_ARGS,
    CommandGroup,
    argument,
    write_or_show,
    layer,
)
from tripstrata.models import distance, duration, fare, tips
from tripstrata.models.training import split_by_pickup, save_model
from tripstrata.quality.profile import profile_columns
from tripstrata.quality.validation import (
    compare_layer_columns,
    split_by_quality,
    validate_silver_values,
)
from tripstrata.reports.gold import build_gold, update_gold
from tripstrata.reports.star import StarSchema
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.storage import require_source_outside_target

COMMANDS = CommandGroup()

_QUERIES = discover_queries()
_MODELS = {"fare": fare, "duration": duration, "distance": distance, "tips": tips}
_MODEL_ARGS = (
    argument("kind", "what is predicted", choices=_MODELS),
    layer("bronze"),
    argument("model", "its location"),
)


@COMMANDS.add("profile", layer("layer"), *OUTPUT_ARGS)
def profile(spark: SparkSession, options: Namespace) -> None:
    """Report nulls, distinct values and ranges for every column in a layer."""
    write_or_show(profile_columns(read_dataset(spark, options.layer)), options)


@COMMANDS.add("compare-values", layer("bronze"), layer("silver"), *OUTPUT_ARGS)
def compare_values(spark: SparkSession, options: Namespace) -> None:
    """List records that are missing, duplicated or have an incorrect ratio in silver."""
    write_or_show(
        validate_silver_values(
            read_dataset(spark, options.bronze), read_dataset(spark, options.silver)
        ),
        options,
    )


@COMMANDS.add("compare-columns", layer("bronze"), layer("silver"), *OUTPUT_ARGS)
def compare_columns(spark: SparkSession, options: Namespace) -> None:
    """Compare checksums to report which bronze columns are unchanged in silver."""
    write_or_show(
        compare_layer_columns(
            read_dataset(spark, options.bronze), read_dataset(spark, options.silver)
        ),
        options,
    )


@COMMANDS.add(
    "silver-valid",
    layer("bronze"),
    layer("silver"),
    argument("quarantine", "dataset for the other rows"),
)
def silver_valid(spark: SparkSession, options: Namespace) -> None:
    """Overwrite silver with valid trips and quarantine the rest with their validation result."""
    for target in (options.silver, options.quarantine):
        require_source_outside_target(spark, options.bronze, target)
    split_by_quality(
        read_dataset(spark, options.bronze), options.silver, options.quarantine
    )


@COMMANDS.add(
    "gold", layer("silver"), argument("zones", "the zones table"), layer("gold")
)
def gold(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the gold table of trips and revenue per day and pickup zone."""
    build_gold(spark, options.silver, read_dataset(spark, options.zones), options.gold)


@COMMANDS.add(
    "gold-update",
    layer("silver"),
    argument("unkeyed", "the table in which upsert keeps records without a trip_id"),
    argument("zones", "the zones table"),
    argument("file_sums", "table that keeps each silver file's sums between runs"),
    layer("gold"),
)
def gold_update(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update gold after an upsert, reading only the silver files that changed."""
    zones_df = read_dataset(spark, options.zones)
    update_gold(
        spark,
        [options.silver, options.unkeyed],
        zones_df,
        options.file_sums,
        options.gold,
    )


@COMMANDS.add(
    "star",
    layer("silver"),
    argument("zones", "the zones table"),
    argument("gold", "folder or bucket"),
)
def star(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the trip fact table and its date and zone dimensions; print the fact row count."""
    print(
        StarSchema(spark, options.gold).build(
            options.silver, read_dataset(spark, options.zones)
        )
    )


@COMMANDS.add(
    "train",
    *_MODEL_ARGS,
    argument("--before", "learn only from pickups before this time"),
)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train a model and save it to a new path."""
    model_module = _MODELS[options.kind]
    trips_df = read_dataset(spark, options.bronze)
    if options.before:
        trips_df, _ = split_by_pickup(trips_df, options.before)
    save_model(model_module.train(model_module.records(trips_df)), options.model)


@COMMANDS.add("score", *_MODEL_ARGS, *OUTPUT_ARGS)
def score(spark: SparkSession, options: Namespace) -> None:
    """Score trips with a saved model."""
    model_module = _MODELS[options.kind]
    write_or_show(
        model_module.score(
            PipelineModel.load(options.model),
            model_module.records(read_dataset(spark, options.bronze)),
        ),
        options,
    )


@COMMANDS.add(
    "query",
    argument(
        "name", "one of: " + ", ".join(_QUERIES), choices=_QUERIES, metavar="name"
    ),
    argument("data_dir", "folder of input tables"),
    *OUTPUT_ARGS,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    write_or_show(_QUERIES[options.name](spark, options.data_dir), options)
