"""Command registration helpers and shared CLI arguments."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripstrata.plans.silver import TAXI_RULE, SilverRule
from tripstrata.schema import DATASET_NAME
from tripstrata.sources.datasets import dataset_path

Handler = Callable[[SparkSession, Namespace], None]


class Argument(NamedTuple):
    name: str
    settings: dict


def argument(name: str, description: str, **kwargs: object) -> Argument:
    return Argument(name, {"help": description, **kwargs})


class CommandGroup:
    """A registry of subcommands. Each handler's docstring is used as its help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[str, tuple[Argument, ...], Handler]] = []

    def add(self, name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._declared.append((name, arguments, handler))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        for name, arguments, handler in self._declared:
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for arg in arguments:
                parser.add_argument(arg.name, **arg.settings)


def layer(name: str) -> Argument:
    description = (
        f"folder or bucket that holds {DATASET_NAME}, or a dataset named *.parquet"
    )
    return argument(name, description, type=dataset_path)


def key_value_option(name: str, description: str, metavar: str) -> Argument:
    """Define a repeatable option that takes a ``NAME=VALUE`` pair."""

    def parse_pair(text: str) -> tuple[str, str]:
        key, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected {metavar}")
        return key, value

    return argument(
        name, description, type=parse_pair, action="append", default=[], metavar=metavar
    )


SOURCE_ARG = argument("source", "folder whose *.csv files are read")
TYPES_ARG = key_value_option("--type", "declare a column's type", "COLUMN=TYPE")
SILVER_RULE_ARGS = (
    argument(
        "--drop",
        "columns that silver leaves out",
        nargs="*",
        default=TAXI_RULE.drop,
        metavar="COLUMN",
    ),
    argument(
        "--ratio",
        "the ratio that silver adds",
        nargs=3,
        default=(TAXI_RULE.ratio_name, TAXI_RULE.numerator, TAXI_RULE.denominator),
        metavar=("NAME", "NUMERATOR", "DENOMINATOR"),
    ),
)
OUTPUT_ARGS = (
    argument(
        "--output",
        "write the whole result as Parquet to this new location instead of showing its start",
    ),
    argument("--show", "rows to show", type=int, default=50),
)


def parse_declared_types(options: Namespace) -> dict[str, str]:
    return {name.lower(): data_type.lower() for name, data_type in options.type}


def parse_silver_rule(options: Namespace) -> SilverRule:
    return SilverRule(tuple(options.drop), *options.ratio)


def write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
