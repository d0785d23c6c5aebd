"""Predefined corpus queries, each taking a SparkSession and a corpus directory.

The directory contains the Parquet tables documents, labels, benchmark, pages and embeddings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.corpus import in_fold
from patronage.llm.decontamination import flag_contamination
from patronage.llm.extraction import extract_articles
from patronage.llm.jaccard import find_near_duplicates
from patronage.llm.lattice import PieceModel
from patronage.llm.likelihood import score_likelihood
from patronage.llm.packing import pack_sequences, explode_sequence_pieces
from patronage.llm.pseudonyms import pseudonymize
from patronage.llm.quality import fit_quality, score_quality
from patronage.llm.search import top_k_search
from patronage.llm.shards import write_training_order
from patronage.llm.tokens import tokenizer_path
from patronage.llm.toxicity import fit_toxicity, score_toxicity
from patronage.sources.tables import load_table
from patronage.support.scratch import scratch_path

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# Spark redacts config values from its logs when the key contains "secret".
SECRET_SETTING = "spark.patronage.pseudonym.secret"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. The default is public, so use it only to test on synthetic data."""
    return spark.conf.get(SECRET_SETTING, "public trial key").encode()


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five folds from training."""
    docs = load_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality(docs, load_table(spark, sf_dir, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(load_table(spark, sf_dir, "pages"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return flag_contamination(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard >= 0.8 on five-word shingles)."""
    return find_near_duplicates(load_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors = load_table(spark, sf_dir, "embeddings")
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = explode_sequence_pieces(
        pack_sequences(
            load_table(spark, sf_dir, "documents"), tokenizer_path(TOKENIZER)
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document likelihood under subword lattice and word unigram models, holding out one of seven folds."""
    piece_model = PieceModel.load(tokenizer_path(PIECES))
    return score_likelihood(
        load_table(spark, sf_dir, "documents"), piece_model, held_out=in_fold(7, 2)
    )


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade each document's toxicity from 0 (clean) to 3, holding out one of five folds from training."""
    docs = load_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(
        docs, load_table(spark, sf_dir, "labels").filter(~held_out), split_flag_into=3
    )
    scored_docs = score_toxicity(docs, model)
    return scored_docs.select(
        "doc_id", "toxic", "severity", "grade", "p_toxic", held_out.alias("held_out")
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of the replaced PII."""
    docs = pseudonymize(
        load_table(spark, sf_dir, "documents"), get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id", "text", F.size("pii_spans").alias("n_replaced"), "pii_spans"
    )


def training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shuffled shards of 16-bit token ids, and return the location of each sequence."""
    docs = load_table(spark, sf_dir, "documents")
    sequences = pack_sequences(
        docs, tokenizer_path(TOKENIZER), id_bytes=2, block_bytes=6 * 1024 * 1024
    )
    return write_training_order(
        sequences, scratch_path(spark, "training-order"), key=b"epoch 0"
    )
