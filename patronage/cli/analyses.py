"""Commands for the predefined queries."""

from argparse import Action, Namespace

from pyspark.sql import SparkSession

from patronage.cli.arguments import (
    OPTIONAL_OUTPUT_ARG,
    CommandGroup,
    argument,
    write_or_preview,
)
from patronage.queries.index import all_queries

COMMANDS = CommandGroup()


class _ListQueriesAction(Action):
    """List the available queries and, like `--help`, exit before a Spark session is started."""

    def __call__(self, parser, *_) -> None:
        for name, query_fn in all_queries().items():
            print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")
        parser.exit()


@COMMANDS.taking(
    argument("name", "the query to run", choices=all_queries(), metavar="name"),
    argument("folder", "the data folder, with one Parquet table per name"),
    argument(
        "--list",
        "say what each query does, and exit",
        action=_ListQueriesAction,
        nargs=0,
    ),
    OPTIONAL_OUTPUT_ARG,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data folder."""
    write_or_preview(all_queries()[options.name](spark, options.folder), options)
