"""Exact error and ranking metrics for predictions, computed without a single-partition sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import safe_divide
from patronage.operators.ranking import with_running_totals
from patronage.support.joins import lookup
from patronage.support.scratch import materialize


def evaluate_probabilities(
    predictions: DataFrame, outcome_col: str, probability_col: str
) -> DataFrame:
    """Return one row with `customers`, `mean_squared_error` and `area_under_roc` (null unless both classes occur)."""
    class_counts = predictions.groupBy(probability_col).agg(
        F.count_if(outcome_col).alias("yes"),
        F.count_if(~F.col(outcome_col)).alias("no"),
    )
    ranked = with_running_totals(
        class_counts, [probability_col], {"no_so_far": F.col("no")}
    )
    n_pos = F.col("yes").cast("double")
    n_neg = F.col("no").cast("double")
    prob = F.col(probability_col)
    return ranked.agg(
        F.sum(F.col("yes") + F.col("no")).alias("customers"),
        safe_divide(
            F.sum(n_pos * (1 - prob) ** 2 + n_neg * prob**2), F.sum(n_pos + n_neg)
        ).alias("mean_squared_error"),
        safe_divide(
            F.sum(n_pos * (F.col("no_so_far") - n_neg / 2)), F.sum(n_pos) * F.sum(n_neg)
        ).alias("area_under_roc"),
    )


def evaluate_amounts(
    predictions: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Return one row with `customers`, both totals, `mean_absolute_error` and Spearman's `rank_correlation`.

    Ties get their average rank, computed from a count per value, so the many zero-spend customers
    collapse to a single row for ranking.
    """
    pairs = predictions.select(
        F.col(actual_col).alias("actual"), F.col(predicted_col).alias("predicted")
    )
    counts = (
        pairs.unpivot([], pairs.columns, "side", "value")
        .groupBy("side", "value")
        .count()
    )
    cumulative = with_running_totals(
        counts, ["value"], {"so_far": F.col("count")}, by=["side"]
    )
    ranks = materialize(
        cumulative.select(
            "side", "value", (F.col("so_far") - (F.col("count") - 1) / 2).alias("rank")
        )
    )
    for side in pairs.columns:
        side_ranks = (
            ranks.filter(F.col("side") == side).drop("side").toDF(side, f"{side}_rank")
        )
        pairs = lookup(pairs, side_ranks, [side])
    stddev_product = F.stddev_pop("actual_rank") * F.stddev_pop("predicted_rank")
    return pairs.agg(
        F.count("*").alias("customers"),
        F.sum("actual").alias("actual_total"),
        F.sum("predicted").alias("predicted_total"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mean_absolute_error"),
        safe_divide(F.covar_pop("actual_rank", "predicted_rank"), stddev_product).alias(
            "rank_correlation"
        ),
    )


def compute_label_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the labelled row count and accuracy per `label`, plus an overall row with a null label."""
    is_correct = (F.col("truth") == F.col("predicted")).cast("double")
    labelled = predictions.dropna(subset="label").withColumn("truth", F.col("label"))
    return labelled.rollup("label").agg(
        F.count("*").alias("rows"), F.avg(is_correct).alias("accuracy")
    )
