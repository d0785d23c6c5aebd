"""Commands for the batch jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from patronage.cli.arguments import (
    ACTIONS_ARG,
    AS_OF_ARG,
    CLUSTERING_ARGS,
    LEDGER_ARG,
    OUTPUT_ARG,
    OPTIONAL_OUTPUT_ARG,
    TILES_ARG,
    CommandGroup,
    argument,
    cluster_settings,
    day,
    write_or_preview,
    read,
    table,
)
from patronage.clustering.model import ClusterModel
from patronage.functions.spellings import ParseOptions
from patronage.operators.ledger import transaction_quality
from patronage.operators.points import sample_points
from patronage.operators.summaries import segment_distribution
from patronage.plans import baseline, clustering, deliveries, history, upkeep, warehouse
from patronage.plans.campaigns import run_campaign_export
from patronage.plans.chain import run_pipeline
from patronage.plans.nightly import run_nightly
from patronage.plans.report import run_chart_points, run_report
from patronage.plans.scoring import (
    run_scoring,
    run_scoring_with_exports,
    score_customers,
)
from patronage.sources.tables import select_purchase_columns

COMMANDS = CommandGroup()

_PURCHASE_FILE_ARG = argument("source", "a CSV file or folder of purchases")
_SEGMENT_FILE_ARG = argument("source", "a segment file")
_FILES_ARG = table("files", "delivered files, one per row")
_SCORES_ARG = table("scores", "scored customers")
_EDGES_ARG = argument("edges", "the folder of frozen edges")
_CORRECTIONS_ARG = table("corrections", "changes to orders")
_MISSING_ARG = argument(
    "--missing",
    "a text that stands for no date or number, such as N/A",
    action="append",
    default=[],
)
_PARSE_ARGS = (
    argument(
        "--date-format",
        "a further date pattern, such as MM/dd/yyyy",
        action="append",
        default=[],
    ),
    _MISSING_ARG,
)
_RULE_INPUT_ARGS = (
    LEDGER_ARG,
    argument(
        "--column",
        "a purchase column's name in the table",
        action="append",
        default=[],
        metavar="NAME=OWN",
    ),
    AS_OF_ARG,
    argument("--window-days", "count only the purchases of this many days", type=int),
)


@COMMANDS.taking(*_RULE_INPUT_ARGS, ACTIONS_ARG, OPTIONAL_OUTPUT_ARG)
def rules(spark: SparkSession, options: Namespace) -> None:
    """Rank customers with ntile scores, a rule-based segment and a recommended action."""
    purchases = _load_purchases(spark, options)
    catalog = read(spark, options.actions)
    write_or_preview(
        warehouse.segment_by_rules(
            purchases, options.as_of, catalog, options.window_days
        ),
        options,
    )


@COMMANDS.taking(*_RULE_INPUT_ARGS, OPTIONAL_OUTPUT_ARG)
def distribution(spark: SparkSession, options: Namespace) -> None:
    """Report the size, mean metrics and revenue share of each rule-based segment."""
    write_or_preview(
        segment_distribution(_compute_rule_segments(spark, options)), options
    )


@COMMANDS.taking(*_RULE_INPUT_ARGS, OUTPUT_ARG, ACTIONS_ARG)
def campaigns(spark: SparkSession, options: Namespace) -> None:
    """Export a contact list per rule-based segment and language."""
    run_campaign_export(
        _compute_rule_segments(spark, options),
        options.output,
        read(spark, options.actions),
    )


@COMMANDS.taking(_PURCHASE_FILE_ARG, OUTPUT_ARG, AS_OF_ARG, TILES_ARG, *_PARSE_ARGS)
def score(spark: SparkSession, options: Namespace) -> None:
    """Score customers using exact quantiles and write a score file."""
    run_scoring(
        spark,
        options.source,
        options.output,
        options.as_of,
        options.tiles,
        _build_parse_options(options),
    )


@COMMANDS.taking(LEDGER_ARG, _FILES_ARG, OUTPUT_ARG, AS_OF_ARG, TILES_ARG, *_PARSE_ARGS)
def score_with_exports(spark: SparkSession, options: Namespace) -> None:
    """Write a score file from the ledger combined with shop exports."""
    ledger = read(spark, options.ledger)
    files = read(spark, options.files)
    run_scoring_with_exports(
        ledger,
        files,
        options.output,
        options.as_of,
        options.tiles,
        _build_parse_options(options),
    )


@COMMANDS.taking(
    LEDGER_ARG, _FILES_ARG, _CORRECTIONS_ARG, OUTPUT_ARG, AS_OF_ARG, ACTIONS_ARG
)
def nightly(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the ledger, shop exports and corrections, and publish every customer's segment."""
    sources = [
        read(spark, source)
        for source in (options.ledger, options.files, options.corrections)
    ]
    run_nightly(*sources, options.output, options.as_of, read(spark, options.actions))


@COMMANDS.taking(
    argument("source", "a score file"),
    OUTPUT_ARG,
    *CLUSTERING_ARGS,
    ACTIONS_ARG,
    _MISSING_ARG
)
def cluster(spark: SparkSession, options: Namespace) -> None:
    """Cluster customers with k-means and write a segment file."""
    settings = cluster_settings(options)
    catalog = read(spark, options.actions)
    clustering.run_clustering(
        spark, options.source, options.output, settings, catalog, options.missing
    )


@COMMANDS.taking(
    _SEGMENT_FILE_ARG,
    argument("--segment", "report on this label only, in any case"),
    ACTIONS_ARG,
    OPTIONAL_OUTPUT_ARG,
)
def report(spark: SparkSession, options: Namespace) -> None:
    """Validate a segment file and report on its labels."""
    result = run_report(
        spark, options.source, options.segment, read(spark, options.actions)
    )
    write_or_preview(result.report, options)
    if not options.output:
        write_or_preview(result.revenue(), options)


@COMMANDS.taking(
    _SEGMENT_FILE_ARG,
    argument("--sample", "draw this many points per segment", type=int),
    OPTIONAL_OUTPUT_ARG,
)
def points(spark: SparkSession, options: Namespace) -> None:
    """Extract the data points for the segment chart."""
    chart_points = run_chart_points(spark, options.source)
    write_or_preview(
        sample_points(chart_points, options.sample) if options.sample else chart_points,
        options,
    )


@COMMANDS.taking(
    _PURCHASE_FILE_ARG,
    argument("folder", "where the stages are kept"),
    AS_OF_ARG,
    *CLUSTERING_ARGS,
    *_PARSE_ARGS,
    ACTIONS_ARG,
    OPTIONAL_OUTPUT_ARG
)
def chain(spark: SparkSession, options: Namespace) -> None:
    """Run the scoring, clustering and reporting pipeline, skipping completed stages."""
    settings = cluster_settings(options)
    catalog = read(spark, options.actions)
    result = run_pipeline(
        spark,
        options.source,
        options.folder,
        options.as_of,
        settings,
        catalog,
        _build_parse_options(options),
    )
    write_or_preview(result, options)


@COMMANDS.taking(
    _SCORES_ARG,
    argument("model", "the folder to save the model in"),
    *CLUSTERING_ARGS,
    OPTIONAL_OUTPUT_ARG
)
def fit_model(spark: SparkSession, options: Namespace) -> None:
    """Fit and save a cluster model."""
    write_or_preview(
        clustering.run_model_fit(
            read(spark, options.scores), options.model, cluster_settings(options)
        ),
        options,
    )


@COMMANDS.taking(
    _SCORES_ARG,
    argument("model", "the folder of a saved model"),
    ACTIONS_ARG,
    OPTIONAL_OUTPUT_ARG,
)
def apply_model(spark: SparkSession, options: Namespace) -> None:
    """Segment scored customers with a saved cluster model."""
    model = ClusterModel.load(spark, options.model)
    catalog = read(spark, options.actions)
    write_or_preview(
        clustering.build_segment_file_rows(read(spark, options.scores), model, catalog),
        options,
    )


@COMMANDS.taking(LEDGER_ARG, _EDGES_ARG, AS_OF_ARG, TILES_ARG)
def freeze_edges(spark: SparkSession, options: Namespace) -> None:
    """Compute and save score bin edges from purchases before the as-of date."""
    baseline.run_edge_freeze(
        read(spark, options.ledger), options.edges, options.as_of, options.tiles
    )


@COMMANDS.taking(LEDGER_ARG, _EDGES_ARG, AS_OF_ARG, OPTIONAL_OUTPUT_ARG)
def score_frozen(spark: SparkSession, options: Namespace) -> None:
    """Score customers against saved bin edges."""
    write_or_preview(
        baseline.run_frozen_scoring(
            read(spark, options.ledger), options.edges, options.as_of
        ),
        options,
    )


@COMMANDS.taking(LEDGER_ARG, _EDGES_ARG, AS_OF_ARG, OPTIONAL_OUTPUT_ARG)
def drift(spark: SparkSession, options: Namespace) -> None:
    """Measure drift in the customer distribution against saved bin edges."""
    write_or_preview(
        baseline.run_drift_check(
            read(spark, options.ledger), options.edges, options.as_of
        ),
        options,
    )


@COMMANDS.taking(LEDGER_ARG, AS_OF_ARG, OPTIONAL_OUTPUT_ARG)
def audit(spark: SparkSession, options: Namespace) -> None:
    """Count ledger rows with data quality issues per load month."""
    write_or_preview(
        transaction_quality(read(spark, options.ledger), options.as_of).orderBy(
            "load_month"
        ),
        options,
    )


@COMMANDS.taking(_FILES_ARG, OUTPUT_ARG)
def load_exports(spark: SparkSession, options: Namespace) -> None:
    """Load new shop exports into a typed table, quarantining bad files and records."""
    deliveries.run_export_load(read(spark, options.files), options.output)


@COMMANDS.taking(
    _FILES_ARG,
    argument("quarantine", "where refused files are kept"),
    ACTIONS_ARG,
    OPTIONAL_OUTPUT_ARG,
)
def branch_reports(spark: SparkSession, options: Namespace) -> None:
    """Validate every branch list and report on each valid one."""
    files = read(spark, options.files)
    catalog = read(spark, options.actions)
    write_or_preview(
        deliveries.run_list_reports(files, options.quarantine, catalog), options
    )


@COMMANDS.taking(
    LEDGER_ARG,
    OUTPUT_ARG,
    day("first", "a day of the first month"),
    day("last", "a day of the last month"),
    argument("--redo", "replace months that are finished already", action="store_true"),
    argument(
        "--spells", "also merge new snapshots into the spell table in this folder"
    ),
)
def snapshots(spark: SparkSession, options: Namespace) -> None:
    """Backfill month-end segment snapshots."""
    purchases = read(spark, options.ledger)
    history.run_snapshot_backfill(
        purchases, options.output, options.first, options.last, options.redo
    )
    if options.spells:
        history.run_spell_update(spark, options.output, options.spells)


@COMMANDS.taking(
    table("batch", "newly loaded ledger rows"),
    OUTPUT_ARG,
    argument("batch_id", "the name of the batch"),
)
def refresh_metrics(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of ledger rows into the stored customer totals."""
    upkeep.run_metrics_refresh(
        read(spark, options.batch), options.output, options.batch_id
    )


@COMMANDS.taking(LEDGER_ARG, _CORRECTIONS_ARG, OUTPUT_ARG)
def correct_orders(spark: SparkSession, options: Namespace) -> None:
    """Merge cancelled and replaced orders into a stored copy of the ledger."""
    upkeep.run_order_corrections(
        read(spark, options.ledger), read(spark, options.corrections), options.output
    )


@COMMANDS.taking(LEDGER_ARG, _SCORES_ARG, OUTPUT_ARG, AS_OF_ARG)
def merge_scores(spark: SparkSession, options: Namespace) -> None:
    """Upsert recomputed quantile scores into a stored copy of a score table."""
    new_scores = score_customers(read(spark, options.ledger), options.as_of)
    upkeep.run_score_upsert(read(spark, options.scores), new_scores, options.output)


def _build_parse_options(options: Namespace) -> ParseOptions:
    return ParseOptions(tuple(options.date_format), tuple(options.missing))


def _load_purchases(spark: SparkSession, options: Namespace) -> DataFrame:
    column_mapping = dict(pair.partition("=")[::2] for pair in options.column)
    return select_purchase_columns(
        read(spark, options.ledger), column_mapping, options.ledger
    )


def _compute_rule_segments(spark: SparkSession, options: Namespace) -> DataFrame:
    return warehouse.segment_purchases(
        _load_purchases(spark, options), options.as_of, options.window_days
    )
