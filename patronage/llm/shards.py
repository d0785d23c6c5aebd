"""Sharded storage of token ids in training order, for sequential reads that can resume at any step.

A keyed Feistel permutation assigns each sequence a slot without a sort or a lookup table. Slot s is stored
in shard s // slots_per_shard at a fixed stride, so a reader needs only the manifest to seek to it.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.feistel import Permutation
from patronage.llm.packing import POSITION_BITS
from patronage.support import filesystem

MANIFEST_FILE = "manifest.json"
_SLOTS_PER_READ = 1_024
_INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, crc32 long, doc_ids array<long>"


@dataclass(frozen=True)
class Manifest:
    """The layout of a completed output folder. A slot is `length` little-endian unsigned ids of `id_bytes` each."""

    slots: int
    slots_per_shard: int
    length: int
    id_bytes: int
    pad_id: int

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.length * self.id_bytes

    @property
    def shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.slots // self.slots_per_shard)


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:07d}.bin"


def write_training_order(
    sequences: DataFrame,
    folder: str,
    key: bytes,
    length: int = 1024,
    pad_id: int = 0,
    slots_per_shard: int = 16_384,
) -> DataFrame:
    """Write the full output of `pack_sequences` to a new folder, in the order determined by `key`.

    Returns the index, which is also saved in the folder: slot, shard, byte_offset, sequence_id, n_tokens,
    crc32 (of the slot's bytes, including padding) and doc_ids.

    The input is evaluated twice (first to count it) and shuffled once; materialize it beforehand to trade
    disk space for time. Tasks are safe to retry: a shard is moved to its final name only when complete,
    and every attempt writes the same bytes. The manifest is written last.

    Empty input produces a manifest with no shards, and extra columns are ignored. Raises ValueError if the
    folder is not empty, a sequence is too long, or sequence ids are null, duplicated or have gaps.
    """
    spark = sequences.sparkSession
    if filesystem.list_entry_names(spark, folder):
        raise ValueError(f"{folder} is not empty")
    partition_ids, counts, id_bytes = _count_sequences_per_partition(sequences, length)
    manifest = Manifest(int(counts.sum()), slots_per_shard, length, id_bytes, pad_id)
    uri = filesystem.to_uri(spark, folder)
    slot = _slot(partition_ids, np.cumsum(counts) - counts, key, manifest.slots)
    index = (
        sequences.select(
            slot.alias("slot"),
            "sequence_id",
            "n_tokens",
            "ids",
            F.col("pieces.doc_id").alias("doc_ids"),
        )
        .repartitionById(
            max(manifest.shards, 1), F.expr(f"int(slot div {slots_per_shard})")
        )
        .sortWithinPartitions("slot")
        .mapInArrow(partial(_write_shard, uri, manifest), _INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    if index.count() != manifest.slots:
        raise RuntimeError("the sequences changed while they were written")
    fs, path = FileSystem.from_uri(uri)
    with fs.open_output_stream(f"{path}/{MANIFEST_FILE}") as stream:
        stream.write(json.dumps(asdict(manifest)).encode())
    return index


def read_training_order(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences from a completed folder, starting at `first_slot`, for a training loop without Spark."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST_FILE}") as stream:
        manifest = Manifest(**json.loads(stream.read()))
    first_shard, slots_to_skip = divmod(
        min(first_slot, manifest.slots), manifest.slots_per_shard
    )
    for shard in range(first_shard, manifest.shards):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as stream:
            stream.seek(slots_to_skip * manifest.stride if shard == first_shard else 0)
            while data := stream.read(_SLOTS_PER_READ * manifest.stride):
                yield from np.frombuffer(data, f"<u{manifest.id_bytes}").reshape(
                    -1, manifest.length
                )


def _count_sequences_per_partition(
    sequences: DataFrame, length: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Validate the sequences and return the sorted packing partition ids, their counts, and the bytes per token id."""
    position = F.col("sequence_id").bitwiseAND((1 << POSITION_BITS) - 1)
    count = F.count("*")
    is_contiguous = F.sum(position).eqNullSafe(F.shiftright(count * (count - 1), 1)) & (
        F.max(position) == count - 1
    )
    has_valid_lengths = (
        F.count_if(F.col("ids").isNotNull() & F.col("n_tokens").between(1, length))
        == count
    )
    stats = (
        sequences.groupBy(F.shiftright("sequence_id", POSITION_BITS).alias("run"))
        .agg(
            count.alias("size"),
            (is_contiguous & has_valid_lengths).alias("sound"),
            F.max(F.try_divide(F.length("ids"), "n_tokens")).alias("id_bytes"),
        )
        .toArrow()
        .sort_by("run")
    )
    if not all(stats["sound"].to_pylist()):
        raise ValueError(
            f"expected all sequences of one packing, each once and of at most {length} tokens"
        )
    return (
        stats["run"].to_numpy(),
        stats["size"].to_numpy(),
        int(stats["id_bytes"].to_numpy().max(initial=2)),
    )


def _slot(
    partition_ids: np.ndarray, offsets: np.ndarray, key: bytes, num_slots: int
) -> Column:
    def permute(sequence_ids: pa.Array) -> pa.Array:
        partition_id, position = np.divmod(sequence_ids.to_numpy(), 1 << POSITION_BITS)
        indices = offsets[np.searchsorted(partition_ids, partition_id)] + position
        return pa.array(
            map(
                Permutation(key, num_slots, "training order").forward, indices.tolist()
            ),
            pa.int64(),
        )

    return F.arrow_udf(permute, "long")("sequence_id")


def _write_shard(
    uri: str, manifest: Manifest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (first_batch := next(batches, None)):
        return
    shard = first_batch["slot"][0].as_py() // manifest.slots_per_shard
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}/.attempt-{uuid.uuid4().hex}"
    slots_written = 0
    padding = manifest.pad_id.to_bytes(manifest.id_bytes, "little") * manifest.length
    with fs.open_output_stream(temp_path) as stream:
        for batch in chain([first_batch], batches):
            positions = slots_written + np.arange(len(batch))
            if not np.array_equal(
                batch["slot"].to_numpy(), shard * manifest.slots_per_shard + positions
            ):
                raise RuntimeError("the sequences changed while they were written")
            checksums = []
            for ids in batch["ids"]:
                record = (ids.as_py() + padding)[: manifest.stride]
                stream.write(record)
                checksums.append(zlib.crc32(record))
            slots_written += len(batch)
            yield pa.record_batch(
                {
                    "slot": batch["slot"],
                    "shard": np.full(len(batch), shard),
                    "byte_offset": positions * manifest.stride,
                    "sequence_id": batch["sequence_id"],
                    "n_tokens": batch["n_tokens"],
                    "crc32": checksums,
                    "doc_ids": batch["doc_ids"],
                }
            )
    fs.move(temp_path, f"{path}/{shard_name(shard)}")
