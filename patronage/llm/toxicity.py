"""Grade toxicity severity with cumulative-link ordinal regression on sparse word and stem counts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.blocks import (
    ALPHANUMERIC,
    TextBlock,
    WordSpans,
    find,
    run_starts,
    iter_text_blocks,
    text_bytes,
)
from patronage.llm.corpus import sample_labelled_docs
from patronage.llm.ordinal import SparseMatrix, exceedance, fit_ordinal

# Byte lengths of the word prefixes that approximate stems, so unseen inflections match in any language.
STEM_BYTES = (4, 5, 6)
# A term must pass a likelihood-ratio test at the 1% level to become a feature.
MIN_G_STATISTIC = 6.63
# A term is abusive if at least this fraction of the labelled documents containing it are toxic.
ABUSIVE_SHARE = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, weights for each term and the length feature, and ascending thresholds between grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self) -> Column:
        """Return an array column of P(grade > 0), P(grade > 1) and so on for each row's full `text`."""

        def score_texts(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for block in iter_text_blocks(texts):
                margins[block.rows] = _extract_features(block, self.terms).times(
                    self.weights
                )
            offsets = np.arange(len(texts) + 1) * len(self.thresholds)
            return pa.ListArray.from_arrays(
                offsets, exceedance(margins, self.thresholds).ravel()
            )

        return F.arrow_udf(score_texts, "array<double>")(text_bytes())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    split_flag_into: int | None = None,
    max_rows: int = 20_000,
    l1: float = 0.3,
) -> ToxicityModel:
    """Fit a model on at most `max_rows` labelled documents, where `label_col` holds a grade from 0 (clean) upwards.

    For binary labels, `split_flag_into` bins the toxic documents into that many grades of similar size,
    based on how many abusive terms they contain.

    Spark counts all terms in the sample and selects every one that is significantly more common in toxic
    documents. The model is then fitted on a sparse matrix of those terms with at most `max_rows` rows.
    Null ids and labels are dropped, and rows are deduplicated by id. If there are no toxic examples, the
    model classifies every text as clean.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows)
    terms, is_abusive = _select_toxic_terms(sample)
    schema = "draw long, label int, columns array<int>, values array<float>"
    examples = (
        sample.mapInArrow(partial(_build_training_examples, terms), schema)
        .toArrow()
        .sort_by("draw")
    )
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    features = SparseMatrix(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(examples), len(terms) + 1),
    )
    grades = np.maximum(examples["label"].to_numpy(), 0)
    if split_flag_into and grades.any():
        abuse_scores = features.times(np.append(is_abusive, False))
        bin_edges = np.quantile(
            abuse_scores[grades > 0], np.arange(1, split_flag_into) / split_flag_into
        )
        grades = np.where(grades > 0, 1 + np.searchsorted(bin_edges, abuse_scores), 0)
    return ToxicityModel(terms, *fit_ordinal(features, grades, l1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `severity` (the expected grade), `grade` (the median), `p_toxic` and `toxic` to every row.

    `p_toxic` is the probability of a grade above 0, and `toxic` is true when it exceeds 0.5. Existing
    columns with these names are overwritten and all others are kept. Null text is treated as empty,
    long texts are not truncated, and duplicate rows are preserved. No shuffle is required.
    """
    exceedance_probs = F.col("severity")
    grade = F.size(F.filter(exceedance_probs, lambda prob: prob > 0.5))
    return docs.withColumn("severity", model.exceedance()).withColumns(
        {
            "severity": F.aggregate(
                exceedance_probs, F.lit(0.0), lambda acc, prob: acc + prob
            ),
            "grade": grade,
            "p_toxic": F.coalesce(F.get(exceedance_probs, 0), F.lit(0.0)),
            "toxic": grade > 0,
        }
    )


def _select_toxic_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes of terms significantly over-represented in toxic documents, and a mask of abusive ones."""
    base_rate = sample.agg(F.avg((F.col("label") > 0).cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    doc_count = F.col("documents")
    toxic_count = F.col("toxic")

    def g_contribution(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (doc_count * expected_rate))
        ).otherwise(0)

    selected_terms = (
        sample.mapInArrow(
            _count_document_frequencies, "term long, documents long, toxic long"
        )
        .groupBy("term")
        .agg(F.sum(doc_count).alias("documents"), F.sum(toxic_count).alias("toxic"))
        .withColumn(
            "g",
            g_contribution(toxic_count, base_rate)
            + g_contribution(doc_count - toxic_count, 1 - base_rate),
        )
        .filter((toxic_count > doc_count * base_rate) & (F.col("g") >= MIN_G_STATISTIC))
        .select("term", (toxic_count >= doc_count * ABUSIVE_SHARE).alias("abusive"))
        .toArrow()
        .sort_by("term")
    )
    return selected_terms["term"].to_numpy(), selected_terms["abusive"].to_numpy()


def _extract_terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, and of every stem that is shorter than its word."""
    rows = words.rows()
    term_arrays = [(rows, words.hashes())]
    for stem_length in STEM_BYTES:
        longer_word_idx = np.flatnonzero(words.lengths > stem_length)
        term_arrays.append(
            (rows[longer_word_idx], words.hashes(stem_length)[longer_word_idx])
        )
    rows, hashes = map(np.concatenate, zip(*term_arrays))
    return rows, hashes.view(np.int64)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            rows, terms = _extract_terms(block.words(ALPHANUMERIC))
            encoded = pa.array(terms).dictionary_encode()
            flat_idx = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(block) + rows
            )
            term_idx, row_idx = np.divmod(flat_idx[run_starts(flat_idx)], len(block))
            is_toxic = batch["label"][block.rows].to_numpy() > 0
            toxic_counts = np.bincount(
                term_idx[is_toxic[row_idx]], minlength=len(encoded.dictionary)
            )
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "documents": np.bincount(term_idx),
                    "toxic": toxic_counts,
                }
            )


def _extract_features(block: TextBlock, terms: np.ndarray) -> SparseMatrix:
    """Return log-scaled term counts, plus a final length feature that offsets chance matches in long texts."""
    words = block.words(ALPHANUMERIC)
    rows, hashes = _extract_terms(words)
    match_idx, columns = find(hashes, terms)
    num_features = len(terms) + 1
    flat_idx = np.concatenate(
        [
            rows[match_idx] * num_features + columns,
            np.arange(len(block)) * num_features + len(terms),
        ]
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    rows, columns = np.divmod(flat_idx, num_features)
    values = np.where(
        columns < len(terms), np.log1p(counts), -np.log1p(words.counts / 1000)[rows]
    )
    return SparseMatrix(rows, columns, values, (len(block), num_features))


def _build_training_examples(
    terms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            features = _extract_features(block, terms)
            offsets = np.searchsorted(features.rows, np.arange(len(block) + 1))
            yield pa.record_batch(
                {
                    "draw": batch["draw"][block.rows],
                    "label": batch["label"][block.rows],
                    "columns": pa.ListArray.from_arrays(
                        offsets, features.columns.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets, features.values.astype(np.float32)
                    ),
                }
            )
