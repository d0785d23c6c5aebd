"""Segment history as spells (SCD Type 2): runs of consecutive snapshots in which a customer's segment is unchanged."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.support.joins import join_null_safe

SPELL_KEY = ("customer_id", "valid_from")


def build_spells_from_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Build the full spell history from a series of snapshots. Windows are partitioned by customer."""
    history_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    numbered_df = snapshots_df.select(
        "customer_id",
        "snapshot_date",
        "segment",
        F.lag("segment").over(history_window).alias("previous"),
        (
            F.count("*").over(Window.partitionBy("customer_id"))
            - F.row_number().over(history_window)
            + 1
        ).alias("remaining"),
    )
    spell_starts_df = numbered_df.filter(
        ~F.col("segment").eqNullSafe(F.col("previous"))
    )
    snapshot_count = F.col("remaining") - F.lead("remaining", 1, 0).over(history_window)
    spell_cols = _spell_columns(
        F.col("snapshot_date"),
        F.lead("snapshot_date").over(history_window),
        F.col("segment"),
        snapshot_count,
    )
    return spell_starts_df.select("customer_id", *spell_cols)


def compute_spell_changes(
    spells_df: DataFrame, snapshot_df: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return the spells that the snapshot extends, closes or opens. Previously closed spells are excluded."""
    new_segments_df = snapshot_df.select(
        "customer_id", F.col("segment").alias("new_segment")
    )
    joined_df = join_null_safe(
        spells_df.filter("is_current"), new_segments_df, ["customer_id"], "full"
    )
    is_unchanged = F.col("segment").eqNullSafe(F.col("new_segment"))
    updated_spell_cols = _spell_columns(
        F.col("valid_from"),
        F.when(~is_unchanged, snapshot_date),
        F.col("segment"),
        F.col("snapshots") + is_unchanged.cast("int"),
    )
    new_spell_cols = _spell_columns(
        F.lit(snapshot_date), F.lit(None).cast("date"), F.col("new_segment"), F.lit(1)
    )
    candidates = F.array(
        F.struct(*updated_spell_cols), F.when(~is_unchanged, F.struct(*new_spell_cols))
    )
    return joined_df.select("customer_id", F.inline(candidates)).filter(
        F.col("segment").isNotNull()
    )


def _spell_columns(
    valid_from: Column, valid_to: Column, segment: Column, snapshot_count: Column
) -> list[Column]:
    return [
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        segment.alias("segment"),
        valid_to.isNull().alias("is_current"),
        snapshot_count.cast("int").alias("snapshots"),
    ]
