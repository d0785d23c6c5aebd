"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns. All stages handle empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from patronage.llm.decontamination import drop_contaminated
from patronage.llm.jaccard import drop_near_duplicates
from patronage.llm.packing import pack_sequences, explode_sequence_pieces
from patronage.llm.pseudonyms import pseudonymize
from patronage.llm.quality import drop_low_quality, fit_quality
from patronage.llm.queries import TOKENIZER, get_pseudonym_key
from patronage.llm.tokens import tokenizer_path
from patronage.sources.tables import load_table
from patronage.support.scratch import scratch_path, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop the documents it rejects.

    Null text is treated as empty. If no document is labelled, all documents are kept.
    """
    return drop_low_quality(
        docs, fit_quality(docs, load_table(spark, sf_dir, "labels"))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows with no id or no words are always kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII using the session's key. All rows are kept, and null text stays null."""
    return pseudonymize(docs, get_pseudonym_key(spark), spans=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return the pieces with their ids. Null text is treated as empty."""
    return explode_sequence_pieces(pack_sequences(docs, tokenizer_path(TOKENIZER)))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each result to shared scratch storage and reading it back.

    A stage's intermediate tables are removed as soon as its result is written.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
