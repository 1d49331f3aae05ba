"""Command-line interface with one subcommand per job.

Exit code 0 means success. Exit code 2 tells a scheduler to stop: the arguments or input were
rejected, a model failed its quality gate, drift is critical, or expired files remain.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.cli import data, models, reports, streams
from riskloom.cli.arguments import Commands
from riskloom.errors import JobRefused
from riskloom.functions.verdicts import EXIT_ABORTED
from riskloom.session import build_session

logger = logging.getLogger("riskloom")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job specified by ``argv`` and return its exit code."""
    parser = ArgumentParser(prog="riskloom", description=__doc__)
    commands = Commands(parser)
    for module in (data, models, streams, reports):
        module.add_commands(commands)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        succeeded = args.run(spark or build_session(f"riskloom {args.command}"), args)
    except (JobRefused, ValueError, FileExistsError) as error:
        logger.error("%s", error)
        return EXIT_ABORTED
    return EXIT_ABORTED if succeeded is False else 0
