"""Vectorized word tokenization and hashing over size-bounded text blocks within a Spark task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 12_000_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup tables marking which byte values belong to a word: all but ASCII whitespace, or only letters and digits.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a size.

    Each task holds several copies of a batch outside the JVM heap, where Spark cannot spill them.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values across parallel arrays."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def find(hashes: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up `hashes` in the sorted array `targets` and return the indices of the matches in each array."""
    mask = (1 << 20) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[targets.view(np.int64) & mask] = True
    hash_indices = np.flatnonzero(prefilter[hashes.view(np.int64) & mask])
    target_indices = np.minimum(
        np.searchsorted(targets, hashes[hash_indices]), len(targets) - 1
    )
    is_match = targets[target_indices] == hashes[hash_indices]
    return hash_indices[is_match], target_indices[is_match]


@dataclass(frozen=True)
class WordSpans:
    """The words of a block as ordered byte spans. `counts` holds the word count of each text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of each word's text within the block."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.starts)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes, ignoring ASCII case."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data.lower() + bytes(8), strides=1
        )
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * (
            1
            + np.arange(len(word_indices))
            - np.repeat(np.cumsum(extra_chunks) - extra_chunks, extra_chunks)
        )
        chunks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(chunks) + offsets.view(np.uint64) * _STEP)
        )
        return hashes + lengths.view(np.uint64) * _STEP


def ngram_hashes(word_hashes: np.ndarray, remaining: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram that starts at each word, truncating it at the end of its text."""
    combined = word_hashes.copy()
    for offset in range(1, n):
        combined *= _STEP
        combined[:-offset] += word_hashes[offset:] * (remaining[:-offset] > offset)
    return mix64(combined)


@dataclass(frozen=True)
class TextBlock:
    """The texts in the `rows` slice of a batch. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    rows: slice
    data: bytes
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, alphabet: bytes = NOT_SPACE) -> WordSpans:
        """Tokenize each text into maximal runs of the bytes marked in `alphabet`."""
        in_word = np.frombuffer(self.data.translate(alphabet), bool)
        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(in_word[boundaries[:-1]])
        starts = boundaries[runs]
        return WordSpans(
            self.data,
            starts,
            boundaries[runs + 1] - starts,
            np.diff(np.searchsorted(starts, self.bounds)),
        )


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split a `text_bytes` column into blocks of whole texts. A text longer than `max_bytes` gets its own block."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        block_bounds = bounds[start : end + 1]
        yield TextBlock(
            slice(start, end),
            data[block_bounds[0] : block_bounds[-1]].to_pybytes(),
            block_bounds - block_bounds[0],
        )
        start = end
    pa.default_memory_pool().release_unused()
