"""Document selection: fold assignment, training samples and filtering by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.blocks import text_bytes
from patronage.support.joins import lookup
from patronage.support.scratch import materialize


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a materialized sample (draw, label, text) of at most `max_rows` labelled documents.

    `draw` is a hash of the id. The rows with the smallest hashes are selected, so the sample and its order
    do not depend on partitioning. Null ids and labels are skipped. Duplicate ids are reduced to one row
    with the maximum label and text.
    """
    valid = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    matched = (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    hashed = materialize(matched.withColumn("draw", F.xxhash64("doc_id")))
    # Pre-filter to low hashes so the single-task limit gets a bounded input, however many labels there are.
    fraction = 2 * (max_rows + 100) / max(hashed.count(), 1)
    sampled = (
        hashed.filter(F.col("draw") < (fraction - 0.5) * 2**64)
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = lookup(
        docs.select("doc_id", text_bytes().alias("text")), sampled, ["doc_id"]
    )
    return materialize(texts.groupBy("draw", "label").agg(F.max("text").alias("text")))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs`, with all columns, whose `doc_id` is among the distinct ids in `ids`."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs`, with all columns, whose `doc_id` is not among the distinct ids in `ids`."""
    return _join_on_ids(docs, ids, "left_anti")


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup(packed, ids.select("doc_id"), ["doc_id"], how).select("row.*")
