"""Contact lists for campaign tools."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.actions import add_localized_actions
from patronage.sources.csv_files import create_export_reader, write_csv
from patronage.support.small import log_table

LANGUAGES = ("en", "es")
_CAMPAIGN_SCHEMA = "customer_id string, action string, segment string, language string"

log = logging.getLogger(__name__)


def run_campaign_export(
    segments: DataFrame, output: str, catalog: DataFrame | None = None
) -> dict[str, int]:
    """Overwrite `output` with contact lists partitioned by segment and language, excluding null customer IDs.

    A customer is listed in each language that has an action for their segment. Returns the number of
    customers per segment with no action in any language.
    """
    with_actions_df = add_localized_actions(
        segments.filter(F.col("customer_id").isNotNull()), catalog
    )
    wide_df = with_actions_df.select(
        "customer_id",
        "segment",
        *[F.col(f"action_{lang}").alias(lang) for lang in LANGUAGES],
    )
    contacts_df = wide_df.unpivot(
        ["customer_id", "segment"], list(LANGUAGES), "language", "action"
    ).dropna(subset="action")
    write_csv(contacts_df, output, folders=["segment", "language"])

    no_action_counts_df = wide_df.groupBy("segment").agg(
        F.count_if(F.coalesce(*LANGUAGES).isNull()).alias("customers")
    )
    return dict(
        log_table(
            log,
            "Customers left without an action",
            no_action_counts_df.filter(F.col("customers") > 0),
        )
    )


def read_campaign_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read all contact lists in an export into one DataFrame."""
    contacts_df = create_export_reader(spark).csv(path, _CAMPAIGN_SCHEMA)
    return contacts_df.select("customer_id", "language", "segment", "action")
