"""Command-line interface. Results go to stdout, logs go to stderr, and a job error exits with status 1."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tripstrata.cli import analysis, daily, upkeep
from tripstrata.cli.commands import CommandGroup
from tripstrata.errors import JobError
from tripstrata.session import get_session
from tripstrata.sources.object_store import ObjectStore

log = logging.getLogger("tripstrata")


def create_command_parser(
    program: str, description: str, *groups: CommandGroup
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for group in groups:
        group.add_to(subparsers)
    return parser


def build_parser() -> argparse.ArgumentParser:
    description = "Bronze, silver and gold tables of taxi trips."
    return create_command_parser(
        "tripstrata", description, daily.COMMANDS, upkeep.COMMANDS, analysis.COMMANDS
    )


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(build_parser().parse_args(argv))


def run_command(options: argparse.Namespace) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = get_session(f"tripstrata {options.command}")
        ObjectStore.from_environment(os.environ).connect(spark)
        options.run(spark, options)
    except JobError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        log.error(
            "The input has no column %s", error.getMessageParameters()["objectName"]
        )
        return 1
    return 0
