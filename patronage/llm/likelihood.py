"""Document likelihood scoring with a subword lattice model and a word unigram baseline.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended to each
document. The lattice likelihood is computed once per distinct word, regardless of its frequency.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.blocks import (
    TextBlock,
    limit_arrow_batch_size,
    iter_text_blocks,
    text_bytes,
)
from patronage.llm.lattice import Lattice, PieceModel
from patronage.support.joins import lookup
from patronage.support.scratch import materialize

# Maximum word length in the common-word lookup table, which bounds the table's size.
MAX_COMMON_WORD_BYTES = 40
_TEXT_BLOCK_BYTES = 4 * 1024 * 1024
_LATTICE_BLOCK_BYTES = 128 * 1024
_LEVELS_PER_DOUBLING = 8
_SUM_COLUMNS = ("known", "log_count", "log_lattice")


def score_likelihood(
    docs: DataFrame,
    piece_model: PieceModel,
    held_out: Column | None = None,
    adapt_passes: int = 1,
    prior_strength: float = 10_000,
    common_words: int = 200_000,
) -> DataFrame:
    """Score each row of `docs`, returning doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    `score` is the log10 probability of the full text, summed over all segmentations under `piece_model`.
    The piece scores are first adapted to the training set (all rows not `held_out`) with `adapt_passes`
    iterations of expectation-maximisation; the subword vocabulary stays fixed. `base_score` is the log10
    probability under a word unigram model of the training set with add-one smoothing, and `n_known`
    counts the tokens seen in training.

    Each task keeps the scores of at most `common_words` frequent words in memory. The remaining words are
    joined to the full score table, free of hot keys. This setting does not affect the result.

    Null text is treated as empty and contains only the end token. Duplicate rows are counted and scored
    separately, a null `held_out` is treated as false, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = docs.select(
        "doc_id", is_held_out.alias("held_out"), text_bytes().alias("text")
    )
    word_counts = materialize(
        texts.drop("doc_id")
        .mapInArrow(_count_words, "word binary, uses long, trained long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained"))
    )
    train_counts = word_counts.filter(F.col("trained") > 0).drop("uses")
    n_train_docs = texts.filter(~F.col("held_out")).count()
    n_words, n_distinct = train_counts.agg(F.sum("trained"), F.count("*")).first()
    train_tokens = (n_words or 0) + n_train_docs
    vocab_size = n_distinct + (n_train_docs > 0)

    model = piece_model
    for _ in range(adapt_passes):
        model = piece_model.adapted(
            _expected_piece_counts(train_counts, model, n_train_docs), prior_strength
        )
    schema = (
        "word binary, uses long, known double, log_count double, log_lattice double"
    )
    doc_sums = _sum_per_document(
        texts,
        materialize(word_counts.mapInArrow(partial(_score_words, model), schema)),
        common_words,
    )
    n_tokens = F.col("words") + 1
    return doc_sums.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            + math.log10(n_train_docs + 1)
            - n_tokens * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (F.col("log_lattice") + math.log10(model.probabilities[0])).alias("score"),
    )


def _split_words(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words in a block and the word count of each text."""
    words = block.words()
    offsets = pa.py_buffer(np.append(0, np.cumsum(words.lengths)).astype(np.int32))
    data = pa.py_buffer(block.data.lower().translate(None, b" \t\n\v\f\r"))
    return (
        pa.Array.from_buffers(pa.binary(), len(words.lengths), [None, offsets, data]),
        words.counts,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"], _TEXT_BLOCK_BYTES):
            words, counts = _split_words(block)
            encoded = words.dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            train_mask = np.repeat(
                ~batch["held_out"][block.rows].to_numpy(zero_copy_only=False), counts
            )
            total_counts, train_counts = (
                np.bincount(ids, minlength=len(encoded.dictionary))
                for ids in (word_ids, word_ids[train_mask])
            )
            yield pa.record_batch(
                {
                    "word": encoded.dictionary,
                    "uses": total_counts,
                    "trained": train_counts,
                }
            )


def _expected_piece_counts(
    train_counts: DataFrame, model: PieceModel, n_train_docs: int
) -> np.ndarray:
    """Compute expected piece counts over the training set. Only one value per piece is collected to the driver."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.probabilities))
        for batch in batches:
            for block in iter_text_blocks(batch["word"], _LATTICE_BLOCK_BYTES):
                counts += Lattice(model, block).expected_uses(
                    batch["trained"][block.rows].to_numpy()
                )
        yield pa.record_batch(
            {"node": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = (
        train_counts.mapInArrow(count_pieces, "node long, uses double")
        .groupBy("node")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(len(model.probabilities))
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    counts[0] = n_train_docs
    return counts


def _score_words(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        log_likelihoods = np.zeros(len(batch))
        for block in iter_text_blocks(batch["word"], _LATTICE_BLOCK_BYTES):
            log_likelihoods[block.rows] = Lattice(
                model, block
            ).log_likelihoods() / math.log(10)
        train_counts = batch["trained"].to_numpy()
        scores = [
            (train_counts > 0).astype(float),
            np.log10(train_counts + 1),
            log_likelihoods,
        ]
        yield pa.record_batch(
            [batch["word"], batch["uses"], *scores], ["word", "uses", *_SUM_COLUMNS]
        )


def _most_frequent_words(word_scores: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent short words, using a frequency histogram to avoid a global sort."""
    short_words = word_scores.filter(F.length("word") <= MAX_COMMON_WORD_BYTES)
    bucket_col = F.floor(F.log2("uses") * _LEVELS_PER_DOUBLING)
    histogram = sorted(short_words.groupBy(bucket_col).count().collect(), reverse=True)
    cumulative_counts = accumulate(n_words for _, n_words in histogram)
    cutoff_bucket = next(
        (
            bucket
            for (bucket, _), n_words in zip(histogram, cumulative_counts)
            if n_words > limit
        ),
        -1,
    )
    return (
        short_words.filter(bucket_col > cutoff_bucket)
        .drop("uses")
        .toArrow()
        .combine_chunks()
    )


def _sum_per_document(
    texts: DataFrame, word_scores: DataFrame, common_words: int
) -> DataFrame:
    """Return the word count and summed word scores for each row of `texts`."""
    common_scores = _most_frequent_words(word_scores, common_words)

    def sum_common_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = {
            name: np.append(common_scores[name].to_numpy(), 0) for name in _SUM_COLUMNS
        }
        for batch in batches:
            for block in iter_text_blocks(batch["text"], _TEXT_BLOCK_BYTES):
                words, counts = _split_words(block)
                rows = np.repeat(np.arange(len(block)), counts)
                indices = (
                    pc.index_in(words, common_scores["word"]).fill_null(-1).to_numpy()
                )
                rare_positions = np.flatnonzero(indices < 0)
                offsets = np.searchsorted(
                    rows[rare_positions], np.arange(len(block) + 1)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block.rows],
                        "held_out": batch["held_out"][block.rows],
                        "words": counts,
                        **{
                            name: np.bincount(
                                rows, values[name][indices], len(block)
                            ).astype(float)
                            for name in _SUM_COLUMNS
                        },
                        "rare": pa.ListArray.from_arrays(
                            offsets, words.take(rare_positions)
                        ),
                    }
                )

    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, held_out boolean, words long,"
        " known double, log_count double, log_lattice double, rare array<binary>"
    )
    partial_sums = materialize(
        texts.mapInArrow(sum_common_scores, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_scores = lookup(
        partial_sums.select("row", F.explode("rare").alias("word")),
        word_scores,
        ["word"],
    )
    rare_sums = rare_scores.groupBy("row").agg(
        *[F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS]
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))
        for name in _SUM_COLUMNS
    }
    return partial_sums.join(rare_sums, "row", "left").withColumns(totals)
