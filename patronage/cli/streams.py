"""Commands for the streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.cli.arguments import (
    ACTIONS_ARG,
    AS_OF_ARG,
    OUTPUT_ARG,
    CommandGroup,
    argument,
    read,
)
from patronage.clustering.model import ClusterModel
from patronage.plans.baseline import load_edges
from patronage.schema import (
    DELIVERY_SCHEMA,
    LEDGER_SCHEMA,
    PURCHASE_SCHEMA,
    SCORE_TABLE_SCHEMA,
)
from patronage.sources.file_streams import MAX_BATCH_BYTES, read_parquet_stream
from patronage.streaming import branch_report, clusters, customers, ledger
from patronage.streaming.runner import finish

COMMANDS = CommandGroup()

_MODEL_ARG = argument("model", "the folder of a saved cluster model")
_STREAM_ARGS = (
    argument("landing", "the folder in which Parquet files arrive"),
    OUTPUT_ARG,
    argument(
        "--every",
        "the time between batches, such as '5 minutes' (default: catch up and stop)",
    ),
    argument(
        "--batch-bytes",
        "the most bytes that one batch takes",
        type=int,
        default=MAX_BATCH_BYTES,
    ),
)


@COMMANDS.taking(*_STREAM_ARGS)
def stream_totals(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update each customer's last purchase, order count and spend."""
    finish(
        customers.start_customer_totals(
            _read_stream(spark, options, PURCHASE_SCHEMA), options.output, options.every
        )
    )


@COMMANDS.taking(
    *_STREAM_ARGS,
    argument("edges", "the folder of frozen edges"),
    AS_OF_ARG,
    ACTIONS_ARG
)
def stream_segments(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update each customer's scores, segment and action."""
    purchases = _read_stream(spark, options, PURCHASE_SCHEMA)
    edges = load_edges(spark, options.edges)
    catalog = read(spark, options.actions)
    finish(
        customers.start_customer_segments(
            purchases, options.output, edges, options.as_of, catalog, options.every
        )
    )


@COMMANDS.taking(
    *_STREAM_ARGS,
    argument("--quiet-days", "the longest harmless pause", type=int, default=90)
)
def stream_alerts(spark: SparkSession, options: Namespace) -> None:
    """Open, close and retract win-back alerts."""
    purchases = _read_stream(spark, options, PURCHASE_SCHEMA)
    finish(
        customers.start_lapse_alerts(
            purchases, options.output, options.quiet_days, options.every
        )
    )


@COMMANDS.taking(*_STREAM_ARGS)
def stream_ledger(spark: SparkSession, options: Namespace) -> None:
    """Ingest purchases into a deduplicated ledger."""
    finish(
        ledger.start_clean_ledger(
            _read_stream(spark, options, PURCHASE_SCHEMA), options.output, options.every
        )
    )


@COMMANDS.taking(*_STREAM_ARGS)
def stream_days(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update daily purchases, buyers and revenue."""
    finish(
        ledger.start_daily_profile(
            _read_stream(spark, options, LEDGER_SCHEMA), options.output, options.every
        )
    )


@COMMANDS.taking(*_STREAM_ARGS, ACTIONS_ARG)
def stream_report(spark: SparkSession, options: Namespace) -> None:
    """Update the company-wide report as branch lists arrive."""
    files = _read_stream(spark, options, DELIVERY_SCHEMA)
    catalog = read(spark, options.actions)
    finish(
        branch_report.start_branch_report(files, options.output, catalog, options.every)
    )


@COMMANDS.taking(*_STREAM_ARGS, _MODEL_ARG)
def stream_clusters(spark: SparkSession, options: Namespace) -> None:
    """Assign incoming score rows to clusters using a saved model."""
    scores = _read_stream(spark, options, SCORE_TABLE_SCHEMA)
    model = ClusterModel.load(spark, options.model)
    finish(
        clusters.start_cluster_assignment(scores, options.output, model, options.every)
    )


@COMMANDS.taking(
    *_STREAM_ARGS,
    _MODEL_ARG,
    argument("half_life", "the customers after which weight has halved", type=float)
)
def stream_centres(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update centroids from incoming score rows, starting from a saved model."""
    scores = _read_stream(spark, options, SCORE_TABLE_SCHEMA)
    model = ClusterModel.load(spark, options.model)
    finish(
        clusters.start_moving_centres(
            scores, options.output, model, options.half_life, options.every
        )
    )


def _read_stream(
    spark: SparkSession, options: Namespace, schema: StructType
) -> DataFrame:
    return read_parquet_stream(spark, options.landing, schema, options.batch_bytes)
