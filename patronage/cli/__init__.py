"""Command-line interface for running jobs manually or from a scheduler."""

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from patronage.cli import analyses, batch, streams
from patronage.session import get_spark_session
from patronage.support.scratch import scratch_scope

log = logging.getLogger("patronage")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job named in `argv`, creating a Spark session if none is given. Return exit code 1 on invalid input."""
    parser = argparse.ArgumentParser(
        prog="patronage", description="Score, segment and follow customers on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in (*batch.COMMANDS, *streams.COMMANDS, *analyses.COMMANDS):
        command.add_to(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with (
            nullcontext(spark) if spark else get_spark_session()
        ) as session, scratch_scope(session):
            options.run(session, options)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
