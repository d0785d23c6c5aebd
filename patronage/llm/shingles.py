"""Build word shingle sets and find the shingles that each document shares with others.

A shingle that is unique to one document contributes to no intersection. Most documents have too many unique
shingles to reach the similarity threshold, and the rest can be compared by their shared shingles alone.
Shingles are represented as 64-bit hashes, called tokens, and are shuffled in packed arrays rather than one per row.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.blocks import (
    TextBlock,
    find,
    ngram_hashes,
    run_starts,
    iter_text_blocks,
)
from patronage.support.joins import shuffle_partitions

TOKENS_PER_BUCKET = 1_000_000
# The prefilter samples the tokens in this fraction of the hash range.
PREFILTER_FRACTION = 1 / 3
# A token in at least this many documents of one block is a hot key, and is spread over all buckets to avoid skew.
FREQUENT_IN_BLOCK = 16

# The modulus and multiplier of the MINSTD generator, which spread evenly spaced ids over the buckets.
_PRIME, _SCATTER = 2**31 - 1, 48271
_ENTRY_SCHEMA = (
    "bucket int, tokens array<long>, owners array<long>, holders array<long>"
)


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their sets of `width`-word shingles have a Jaccard index of at least `percent`."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def min_overlap(self, size):
        """Return the minimum number of tokens that a set of this size must share with any similar set."""
        return (size * self.percent + 99) // 100


def summarize_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """For each (doc_id, text), return its shingle set's `digest`, `size` and prefilter sample size (`examined`)."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                rows, tokens = _token_sets(block, similarity.width)
                sizes = np.bincount(rows, minlength=len(block))
                sets = np.split(tokens, np.cumsum(sizes)[:-1])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block.rows],
                        "digest": [
                            hashlib.sha256(doc_tokens).digest()[:16]
                            for doc_tokens in sets
                        ],
                        "size": sizes,
                        "examined": np.bincount(
                            rows[_in_prefilter_sample(tokens)], minlength=len(block)
                        ),
                    }
                )

    return texts.mapInArrow(
        summarize_batches, "doc_id long, digest binary, size long, examined long"
    )


def find_candidate_sets(
    texts: DataFrame, sets: DataFrame, similarity: Similarity, sieve: bool = False
) -> DataFrame:
    """Return the `sets` (doc_id, size, examined, copies) that share enough tokens with other `texts` to possibly match.

    Output columns: doc_id, size, copies, `tokens` (shared tokens only, rarest first), `prefix` and `family`.
    Every similar set contains one of the first `prefix` tokens. Sets in the same family share a token
    that is about as rare as their prefix tokens, so they tend to be similar.

    With `sieve`, this acts as a prefilter that samples only part of the hash range. That can add false
    positives, but never drops a candidate.
    """
    examined = F.col("examined" if sieve else "size")
    total = sets.agg(F.sum(examined)).first()[0] or 0
    buckets = max(
        -(-total // TOKENS_PER_BUCKET),
        min(shuffle_partitions(sets.sparkSession), 1 + total // 100_000),
    )

    def group_by_bucket(df: DataFrame):
        return df.repartitionById(buckets, "bucket").groupBy("bucket")

    entries = texts.mapInArrow(
        partial(_partition_tokens, similarity.width, sieve, buckets, total),
        _ENTRY_SCHEMA,
    )
    shared_tokens = group_by_bucket(entries).applyInArrow(
        lambda bucket: _emit_shared_tokens(bucket, buckets), _ENTRY_SCHEMA
    )
    bucketed_sets = sets.select(
        (F.pmod("doc_id", F.lit(_PRIME)) * _SCATTER % _PRIME % buckets)
        .cast("int")
        .alias("bucket"),
        "doc_id",
        "size",
        "copies",
        examined.alias("examined"),
    )
    schema = "doc_id long, size long, copies long, tokens array<long>, prefix long, family long"
    return (
        group_by_bucket(shared_tokens)
        .cogroup(group_by_bucket(bucketed_sets))
        .applyInArrow(
            lambda left, right: _build_candidate_sets(left, right, similarity), schema
        )
    )


def _owner_bucket(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return doc_ids % _PRIME * _SCATTER % _PRIME % buckets


def _in_prefilter_sample(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.uint64) < np.uint64(PREFILTER_FRACTION * 2**64)


def _token_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted, distinct (row, token) pairs. A text of fewer than `width` words yields one token."""
    words = block.words()
    rows, remaining = words.rows(), words.remaining()
    is_complete = remaining >= np.minimum(words.counts, width)[rows]
    rows = rows[is_complete]
    tokens = ngram_hashes(words.hashes(), remaining, width).view(np.int64)[is_complete]
    for doc_tokens in np.split(tokens, run_starts(rows)[1:]):
        doc_tokens.sort()
    distinct_idx = run_starts(rows, tokens)
    return rows[distinct_idx], tokens[distinct_idx]


def _pack_buckets(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with that bucket's values of each column collected into an array."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts = run_starts(bucket[order])
    offsets = np.append(starts, len(order))
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]].astype(np.int32), **arrays})


def _unpack_buckets(entries: pa.Table) -> list[np.ndarray]:
    return [
        entries[name].combine_chunks().flatten().to_numpy()
        for name in ("tokens", "owners", "holders")
    ]


def _partition_tokens(
    width: int, sieve: bool, buckets: int, total: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition tokens into buckets.

    Frequent tokens carry an estimated document frequency. To avoid skew, only one of their entries per
    block goes to the token's bucket; the rest are partitioned by document id.
    """
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            rows, tokens = _token_sets(block, width)
            if sieve:
                rows, tokens = (
                    values[_in_prefilter_sample(tokens)] for values in (rows, tokens)
                )
            doc_ids = batch["doc_id"][block.rows].to_numpy()[rows]
            distinct_tokens, counts = np.unique(tokens, return_counts=True)
            is_frequent = counts >= FREQUENT_IN_BLOCK
            positions, frequent_idx = find(tokens, distinct_tokens[is_frequent])
            doc_freqs = np.zeros(len(tokens), np.int64)
            doc_freqs[positions] = counts[is_frequent][frequent_idx] * max(
                1, total // max(len(tokens), 1)
            )
            repeat_positions = np.delete(
                positions, np.unique(frequent_idx, return_index=True)[1]
            )
            bucket = tokens % buckets
            bucket[repeat_positions] = _owner_bucket(doc_ids[repeat_positions], buckets)
            yield _pack_buckets(
                bucket, tokens=tokens, owners=doc_ids, holders=doc_freqs
            )


def _emit_shared_tokens(entries: pa.Table, buckets: int) -> pa.Table:
    """Compute the document frequency of each token in a bucket, and re-bucket the shared tokens by document id."""
    tokens, doc_ids, estimated_freqs = _unpack_buckets(entries)
    _, token_idx, doc_freqs = np.unique(tokens, return_inverse=True, return_counts=True)
    np.maximum.at(doc_freqs, token_idx, estimated_freqs)
    shared = np.flatnonzero(doc_freqs[token_idx] > 1)
    bucket = _owner_bucket(doc_ids[shared], buckets)
    return pa.table(
        _pack_buckets(
            bucket,
            tokens=tokens[shared],
            owners=doc_ids[shared],
            holders=doc_freqs[token_idx[shared]],
        )
    )


def _build_candidate_sets(
    entries: pa.Table, sets: pa.Table, similarity: Similarity
) -> pa.Table:
    tokens, entry_doc_ids, doc_freqs = _unpack_buckets(entries)
    doc_order = np.argsort(entry_doc_ids)
    doc_ids, sizes, examined = (
        sets[name].to_numpy() for name in ("doc_id", "size", "examined")
    )
    starts, ends = (
        np.searchsorted(entry_doc_ids[doc_order], doc_ids, side)
        for side in ("left", "right")
    )
    min_shared = similarity.min_overlap(sizes) - (sizes - examined)
    candidate_rows = []
    shared_tokens = []
    prefix_lengths = []
    families = []
    for row in np.flatnonzero(ends - starts >= min_shared):
        entry_idx = doc_order[starts[row] : ends[row]]
        entry_idx = entry_idx[np.unique(tokens[entry_idx], return_index=True)[1]]
        if (prefix_length := len(entry_idx) - min_shared[row] + 1) > 0:
            entry_idx = entry_idx[np.argsort(doc_freqs[entry_idx], kind="stable")]
            max_prefix_freq = doc_freqs[entry_idx[:prefix_length]].max(initial=0)
            similar_freq_idx = entry_idx[
                (2 * doc_freqs[entry_idx] >= max_prefix_freq)
                & (doc_freqs[entry_idx] <= 2 * max_prefix_freq)
            ]
            candidate_rows.append(row)
            shared_tokens.append(tokens[entry_idx])
            prefix_lengths.append(prefix_length)
            families.append(
                tokens[similar_freq_idx].min() if len(similar_freq_idx) else 0
            )
    return (
        sets.select(["doc_id", "size", "copies"])
        .take(pa.array(candidate_rows, pa.int64()))
        .append_column("tokens", [pa.array(shared_tokens, pa.list_(pa.int64()))])
        .append_column("prefix", [pa.array(prefix_lengths, pa.int64())])
        .append_column("family", [pa.array(families, pa.int64())])
    )
