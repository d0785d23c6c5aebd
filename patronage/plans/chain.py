"""Resumable pipeline that runs the scoring, clustering and report stages."""

import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.spellings import STRICT_PARSING, ParseOptions
from patronage.operators.reports import aggregate_by_label, merge_sums
from patronage.plans.clustering import DEFAULT_SETTINGS, ClusterSettings, run_clustering
from patronage.plans.report import build_report_from_sums
from patronage.plans.scoring import run_scoring
from patronage.schema import SCORE_COLUMNS
from patronage.sources.segment_file import read_segments
from patronage.sources.stages import is_finished, mark_finished
from patronage.support.scratch import materialize

TILES = 5

log = logging.getLogger(__name__)


def run_pipeline(
    spark: SparkSession,
    source: str,
    output_dir: str,
    as_of: date | datetime,
    settings: ClusterSettings = DEFAULT_SETTINGS,
    catalog: DataFrame | None = None,
    parse_options: ParseOptions = STRICT_PARSING,
) -> DataFrame:
    """Build `<output_dir>/scores`, `<output_dir>/segments` and the report from the purchase CSV at `source`.

    The report also lists each segment's score combinations in `triples`. A stage is skipped if it already
    completed with the same input files and settings. Use `run_scoring`, `run_clustering` or `run_report`
    to run a single stage.
    """
    scores_path = f"{output_dir}/scores"
    segments_path = f"{output_dir}/segments"
    _run_stage_if_stale(
        spark, run_scoring, source, scores_path, as_of, TILES, parse_options
    )
    _run_stage_if_stale(
        spark, run_clustering, scores_path, segments_path, settings, catalog
    )
    sums_df = materialize(
        aggregate_by_label(
            read_segments(spark, segments_path, extra=SCORE_COLUMNS), by=SCORE_COLUMNS
        )
    )
    report_df = build_report_from_sums(
        merge_sums(sums_df), segments_path, None, catalog
    ).report
    score_triples = F.array_join(
        F.sort_array(F.collect_list(F.concat(*SCORE_COLUMNS))), ","
    ).alias("triples")
    return report_df.join(
        sums_df.groupBy("segment").agg(score_triples), "segment"
    ).orderBy("sort_position")


def _run_stage_if_stale(
    spark: SparkSession,
    stage_fn: Callable[..., object],
    source: str,
    output: str,
    *settings: object,
) -> None:
    """Run a stage unless it already completed with the same input files and settings."""
    file_metadata_df = (
        spark.read.format("binaryFile")
        .load(source)
        .select("path", "length", "modificationTime")
    )
    fingerprint = repr(
        [
            _compute_checksum(item) if isinstance(item, DataFrame) else item
            for item in (file_metadata_df, *settings)
        ]
    )
    if is_finished(spark, output, fingerprint):
        log.info("Keeping the finished stage %s", output)
        return
    stage_fn(spark, source, output, *settings)
    mark_finished(spark, output, fingerprint)


def _compute_checksum(df: DataFrame) -> int | None:
    return df.agg(F.bit_xor(F.xxhash64(F.to_json(F.struct(*df.columns))))).first()[0]
