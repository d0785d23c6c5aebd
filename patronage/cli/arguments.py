"""Command registration helpers and shared CLI arguments."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.plans.clustering import DEFAULT_SETTINGS, ClusterSettings

Argument = tuple[str, dict]
Job = Callable[[SparkSession, Namespace], None]

_PREVIEW_ROWS = 50
_PREVIEW_WIDTH = 60


def argument(name: str, description: str, **kwargs) -> Argument:
    """Define a CLI argument. Extra keyword arguments are passed to `argparse`."""
    return name, {"help": description, **kwargs}


def day(name: str, description: str, **kwargs) -> Argument:
    """Define an ISO date argument."""
    return argument(
        name, description, type=date.fromisoformat, metavar="YYYY-MM-DD", **kwargs
    )


def table(name: str, description: str) -> Argument:
    """Define an argument for a table name or Parquet path, to be loaded with `read`."""
    return argument(
        name, f"{description}: a table name, or a Parquet path if it holds a slash"
    )


LEDGER_ARG = table("ledger", "the purchases")
ACTIONS_ARG = table("--actions", "the action catalog (default: built in)")
AS_OF_ARG = day(
    "--as-of",
    "the day that recency is measured from (default: today)",
    default=date.today(),
)
OUTPUT_ARG = argument("output", "the folder to write")
OPTIONAL_OUTPUT_ARG = argument(
    "--output",
    "a new folder for the whole result as Parquet (default: print its first rows)",
)
TILES_ARG = argument("--tiles", "the number of score levels", type=int, default=5)
CLUSTERING_ARGS = (
    argument(
        "--clusters", "the number of clusters", type=int, default=DEFAULT_SETTINGS.k
    ),
    argument(
        "--labels",
        "one name per cluster, best first",
        nargs="+",
        default=DEFAULT_SETTINGS.labels,
    ),
    argument(
        "--starts",
        "the number of random starts",
        type=int,
        default=DEFAULT_SETTINGS.restarts,
    ),
    argument(
        "--seed", "the seed of the starts", type=int, default=DEFAULT_SETTINGS.seed
    ),
)


@dataclass(frozen=True)
class Command:
    """A job and its arguments. The job's name and docstring become the command's name and help text."""

    job: Job
    arguments: tuple[Argument, ...]

    def add_to(self, subparsers) -> None:
        """Register the command as an `argparse` subparser."""
        name = self.job.__name__.replace("_", "-")
        summary = self.job.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        for flag, kwargs in self.arguments:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.job)


class CommandGroup(list[Command]):
    """A group of commands."""

    def taking(self, *arguments: Argument) -> Callable[[Job], Job]:
        """Return a decorator that registers a job as a command with the given arguments."""

        def register(job: Job) -> Job:
            self.append(Command(job, arguments))
            return job

        return register


def read(spark: SparkSession, source: str | None) -> DataFrame | None:
    """Load `source` as a Parquet path if it contains a slash, otherwise as a table. Return None if it is None."""
    if source is None:
        return None
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def write_or_preview(df: DataFrame, options: Namespace) -> None:
    """Write the DataFrame as Parquet if `OPTIONAL_OUTPUT_ARG` is set, otherwise show its first rows."""
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_PREVIEW_ROWS, _PREVIEW_WIDTH)


def cluster_settings(options: Namespace) -> ClusterSettings:
    """Build `ClusterSettings` from the parsed `CLUSTERING_ARGS`."""
    return ClusterSettings(
        options.clusters, tuple(options.labels), options.starts, options.seed
    )
