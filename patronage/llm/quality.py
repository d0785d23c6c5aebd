"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Training
runs in parallel on shards of the sample, and the optimiser states are averaged after every epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.blocks import (
    TextBlock,
    WordSpans,
    mix64,
    ngram_hashes,
    run_starts,
    iter_text_blocks,
    text_bytes,
)
from patronage.llm.corpus import sample_labelled_docs
from patronage.support.scratch import checkpoint

FEATURE_BITS = 18
THRESHOLD = 0.3
ROWS_PER_SHARD = 2_500
MAX_SHARDS = 32

# Maps each byte to its word-shape class: uppercase letter, other letter, digit, or the punctuation mark itself.
_CHAR_SHAPES = np.array(
    [
        ord(
            "a"
            if byte > 127 or char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )
        for byte, char in enumerate(map(chr, range(256)))
    ]
)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning-rate schedule (alpha, beta) and the L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.0

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from the accumulated gradients and squared gradients in `state`."""
        grad_sums, sq_grad_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one example."""
        active_state = state.take(features, axis=1)
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        sq_grad_sums = active_state[1] + gradient**2
        state[0][features] = (
            active_state[0]
            + gradient
            - (np.sqrt(sq_grad_sums) - np.sqrt(active_state[1])) / self.alpha * weights
        )
        state[1][features] = sq_grad_sums


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight for each of the 2 ** FEATURE_BITS hashed features."""

    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that a row's full `text` is high quality. Null text is treated as empty."""

        def score_texts(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for block in iter_text_blocks(texts):
                rows, features, values = _extract_features(block)
                margins[block.rows] = np.bincount(
                    rows, self.weights[features] * values, len(block)
                )
            return pa.array(_sigmoid(margins))

        return F.arrow_udf(score_texts, "double")(text_bytes())


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    epochs: int = 3,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train on at most `max_rows` documents that `labels` marks as high (1) or low (0) quality.

    Null ids and labels are skipped, and rows are deduplicated by id. With no labelled documents,
    the model scores every text as 0.5.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows)
    state = np.zeros((2, 1 << FEATURE_BITS))
    if n_shards := min(-(-sample.count() // ROWS_PER_SHARD), MAX_SHARDS):
        shard_id = F.pmod("draw", F.lit(n_shards)).cast("int")
        shuffled = checkpoint(
            sample.repartitionById(n_shards, shard_id).sortWithinPartitions("draw")
        )
        for _ in range(epochs):
            states = shuffled.mapInArrow(
                partial(_train_shard, ftrl, state), "state binary"
            ).toArrow()["state"]
            state = np.mean(
                [
                    np.frombuffer(shard_state.as_buffer(), np.float32)
                    for shard_state in states
                ],
                0,
                float,
            ).reshape(2, -1)
    return QualityModel(ftrl.weights(state))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`) columns, without a shuffle.

    Existing columns with those names are overwritten and all others are preserved. Null, empty and
    duplicate texts are scored like any other, and long texts are not truncated.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows for which `score_quality` predicts 1, leaving their columns unchanged."""
    return docs.filter(model.score() >= threshold)


def _train_shard(
    ftrl: FtrlParams, start: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    state = start.copy()
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            rows, features, values = _extract_features(block)
            offsets = np.searchsorted(rows, np.arange(len(block) + 1))
            for label, row_start, row_end in zip(
                batch["label"][block.rows].to_pylist(), offsets, offsets[1:]
            ):
                ftrl.learn(
                    state,
                    features[row_start:row_end],
                    values[row_start:row_end],
                    label > 0,
                )
    yield pa.record_batch({"state": [state.astype(np.float32).tobytes()]})


def _extract_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sparse feature matrix as (row, feature, value) arrays, sorted by row.

    Features are the unigrams and bigrams of words and word shapes. Each value is the square root of the
    term frequency divided by the word count, which normalises for text length. Feature 0 is the bias.
    """
    words = block.words()
    hashes = words.hashes()
    remaining = words.remaining()
    row_bits = words.rows() << FEATURE_BITS
    keys = [np.arange(len(block)) << FEATURE_BITS]
    for tokens in (hashes, _shape_hashes(words, hashes, remaining)):
        for ngram_size in (1, 2):
            feature = (
                ngram_hashes(tokens, remaining, ngram_size)
                >> np.uint64(64 - FEATURE_BITS)
            ).view(np.int64)
            keys.append(row_bits | np.maximum(feature, 1))
    keys = np.sort(np.concatenate(keys))
    group_starts = run_starts(keys)
    rows = keys[group_starts] >> FEATURE_BITS
    features = keys[group_starts] & ((1 << FEATURE_BITS) - 1)
    values = np.sqrt(
        np.diff(group_starts, append=len(keys)) / np.maximum(words.counts, 1)[rows]
    )
    values[features == 0] = 1
    return rows, features, values


def _shape_hashes(
    words: WordSpans, hashes: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last character class, its length bucket, and whether the next word repeats it."""
    data = np.frombuffer(words.data, np.uint8)
    is_repeated = (hashes == np.roll(hashes, -1)) & (remaining > 1)
    first = _CHAR_SHAPES[data[words.starts]]
    last = _CHAR_SHAPES[data[words.starts + words.lengths - 1]]
    return mix64(
        (
            first << 16
            | last << 8
            | np.minimum(words.lengths // 4, 5) << 1
            | is_repeated
        ).view(np.uint64)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
