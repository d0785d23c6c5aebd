"""Recommended actions for each segment.

A catalog is a lookup table with one row per `segment` and the string columns `recommended_action`,
`action_en`, `action_es` and `report_action`. Labels must match exactly. If no catalog is provided,
the defaults below are used.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.rules import FALLBACK_SEGMENT, RULE_LABELS
from patronage.support.joins import lookup
from patronage.support.small import create_small_df

NO_ACTION = "\N{EM DASH}"
MAX_INLINE_ACTIONS = 100

_ADVICE = {
    "Champions": (
        "Thank them and invite a friend",
        "Dales las gracias e invita a un amigo",
        "Referral invitation",
    ),
    "Loyal": (
        "Offer the next tier and membership",
        "Ofrece la gama superior y la membresía",
        "Membership offer",
    ),
    "New Customers": ("Help them get started", "Ayúdales a empezar", None),
    "At Risk": (
        "Bring them back with a voucher",
        "Recupéralos con un vale",
        "Comeback voucher",
    ),
    "Potential": (
        "Suggest what to buy next",
        "Sugiere la próxima compra",
        "Next-buy tips",
    ),
    "Lost": (
        "Make one last generous offer",
        "Haz una última oferta generosa",
        "Final offer",
    ),
}


def default_catalog(spark: SparkSession) -> DataFrame:
    """Create a catalog from the built-in actions."""
    rows = [
        (segment, f"{en} / {es}", en, es, report_action)
        for segment, (en, es, report_action) in _ADVICE.items()
    ]
    schema = "segment string, recommended_action string, action_en string, action_es string, report_action string"
    return create_small_df(spark, rows, schema)


def filter_standard_entries(
    spark: SparkSession, catalog: DataFrame | None = None
) -> DataFrame:
    """Filter the catalog to the standard rule segments. The result is always small enough to apply without a join."""
    return (catalog or default_catalog(spark)).filter(
        F.col("segment").isin(*RULE_LABELS)
    )


def add_rule_actions(
    segments: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Add the bilingual `recommended_action`, defaulting to the fallback segment's action."""
    catalog = catalog or default_catalog(segments.sparkSession)
    fallback = (
        catalog.filter(F.col("segment") == FALLBACK_SEGMENT)
        .select("recommended_action")
        .first()
    )
    return _add_action_texts(
        segments, catalog, {"recommended_action": fallback[0] if fallback else None}
    )


def add_localized_actions(
    segments: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Add `action_en` and `action_es`, defaulting to null."""
    return _add_action_texts(segments, catalog, {"action_en": None, "action_es": None})


def add_report_actions(
    summary: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Add the short `action` used in the report, defaulting to a dash."""
    return _add_action_texts(
        summary, catalog, {"report_action": NO_ACTION}
    ).withColumnRenamed("report_action", "action")


def _add_action_texts(
    segments: DataFrame, catalog: DataFrame | None, fallbacks: Mapping[str, str | None]
) -> DataFrame:
    """Add action columns by inlining a small catalog, which preserves row order, or by joining a large one."""
    catalog = (catalog or default_catalog(segments.sparkSession)).select(
        "segment", *fallbacks
    )
    entries = catalog.take(MAX_INLINE_ACTIONS + 1)
    if len(entries) > MAX_INLINE_ACTIONS:
        segments = lookup(segments, catalog, ["segment"], "left")
        action_exprs = {name: [F.col(name)] for name in fallbacks}
    else:
        action_exprs = {
            name: [
                F.when(F.col("segment") == row.segment, row[name]) for row in entries
            ]
            for name in fallbacks
        }
    return segments.withColumns(
        {
            name: F.coalesce(*action_exprs[name], F.lit(fallback).cast("string"))
            for name, fallback in fallbacks.items()
        }
    )
