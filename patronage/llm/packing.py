"""Pack documents into training sequences with the Sum-of-Squares bin packing algorithm.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm is online, so
each partition is tokenized and packed in one pass, without a shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm.blocks import (
    BLOCK_BYTES,
    limit_arrow_batch_size,
    iter_text_blocks,
    text_bytes,
)
from patronage.llm.tokens import Encoder, read_tokenizer

# A sequence id is the partition id followed by a zero-based, per-partition counter of this many bits.
POSITION_BITS = 32
_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at index `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` token ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer that tracks open context windows and a histogram of their fill levels in tokens."""

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding `size` tokens minimises the sum of squared histogram counts.

        Level 0 means a new window. Empty and full windows are not counted. Ties go to the fuller window.
        """
        max_level = self.length - size
        source_counts = self.levels[: max_level + 1]
        target_counts = self.levels[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[max_level] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return max_level - int(np.argmin(cost_delta[::-1]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any completed windows. Full windows are split off an oversized document first."""
        while len(piece.ids) > self.length:
            head, piece = piece.cut(self.length)
            yield [head]
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self.levels[level] -= 1
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self.length:
            yield window
        else:
            self._windows[level].append(window)
            self.levels[level] += 1

    def close(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. If `top_up` is set, split the emptiest windows to fill the fullest."""
        pending = deque(
            window for level in sorted(self._windows) for window in self._windows[level]
        )
        self._windows.clear()
        self.levels[:] = 0
        while pending:
            window = pending.pop()
            free_space = self.length - sum(len(piece.ids) for piece in window)
            while top_up and free_space and pending:
                piece = pending[0].pop()
                if len(piece.ids) > free_space:
                    piece, remainder = piece.cut(free_space)
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
                window.append(piece)
                free_space -= len(piece.ids)
            yield window


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    eos_id: int = 0,
    id_bytes: int = 4,
    top_up: bool = True,
    max_open: int = 8_192,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `length` tokens.

    Returns sequence_id, n_tokens, ids, pieces and padding. Each document is tokenized in full and
    terminated with `eos_id`. `ids` holds little-endian unsigned integers of `id_bytes` bytes each. `pieces`
    lists (doc_id, start, length, doc_tokens, offset) in order. `padding` is `length - n_tokens`, or 0 if
    `n_tokens` is a power of two, since such a sequence needs no padding.

    Open windows are flushed at the end of each partition, or when their count reaches `max_open`. With
    `top_up`, a flush leaves at most one partially filled window at the cost of a few extra splits. Text is
    tokenized in blocks of `block_bytes`; larger blocks are faster but use more memory, with identical output.

    Every row is packed, including duplicates and rows with a null id. Null text is treated as empty and
    produces only `eos_id`. Other columns are ignored. The output depends on the partitioning but not on
    row order within a partition, so task retries are deterministic.
    """
    vocabulary = read_tokenizer(tokenizer_file)
    if (
        length < 1
        or id_bytes not in (2, 4)
        or eos_id < 0
        or max(eos_id, *vocabulary.ids.values()) >= 256**id_bytes
    ):
        raise ValueError(
            f"cannot make sequences of {length} ids of {id_bytes} bytes each with this tokenizer"
        )
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    id_dtype = np.dtype(f"<u{id_bytes}")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(length)
        encoder = None
        next_id = 0
        for batch in filter(len, batches):
            if encoder is None:
                encoder = Encoder(vocabulary)
                next_id = batch["partition"][0].as_py() << POSITION_BITS
            for block in iter_text_blocks(batch["text"], block_bytes):
                windows = []
                for doc_id, ids in zip(
                    batch["doc_id"][block.rows].to_pylist(), encoder.encode(block)
                ):
                    windows += packer.add(
                        Piece(
                            doc_id,
                            0,
                            len(ids) + 1,
                            np.append(ids, eos_id).astype(id_dtype),
                        )
                    )
                    if packer.levels.sum() >= max_open:
                        windows += packer.close(top_up)
                yield _build_sequence_batch(windows, next_id, schema)
                next_id += len(windows)
        yield _build_sequence_batch(list(packer.close(top_up)), next_id, schema)

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    sorted_texts = texts.withColumn("text", text_bytes()).sortWithinPartitions(
        "doc_id", "text"
    )
    sequences = sorted_texts.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, schema
    )
    padding = F.when(F.bit_count("n_tokens") > 1, length - F.col("n_tokens")).otherwise(
        0
    )
    return sequences.withColumn("padding", padding)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece: sequence_id, doc_id, start, length, doc_tokens, offset and ids."""
    id_bytes = F.expr("length(ids) div n_tokens")
    piece_ids = F.substring(
        "ids",
        (F.col("offset") * id_bytes + 1).cast("int"),
        (F.col("length") * id_bytes).cast("int"),
    )
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids", "n_tokens")
    return pieces.withColumn("ids", piece_ids).drop("n_tokens")


def _build_sequence_batch(
    windows: list[list[Piece]], first_id: int, schema: StructType
) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in enumerate(windows, first_id):
        pieces, offset = [], 0
        for piece in window:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        ids = b"".join(piece.ids for piece in window)
        rows.append(
            {
                "sequence_id": sequence_id,
                "n_tokens": offset,
                "ids": ids,
                "pieces": pieces,
            }
        )
    return pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
