import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm.blocks import iter_text_blocks
from patronage.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_sequences,
    explode_sequence_pieces,
)
from patronage.llm.queries import TOKENIZER
from patronage.llm.shards import read_training_order, shard_name, write_training_order
from patronage.llm.tokens import Encoder, read_tokenizer, tokenizer_path
from patronage.support.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\t\r\x1c\x85  　aé日7.!'🙂",
    "'s",
    "'ll",
    " the",
    "ing,",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def file():
    return tokenizer_path(TOKENIZER)


@pytest.fixture(scope="module")
def encoder(file):
    return Encoder(read_tokenizer(file))


@pytest.fixture(scope="module")
def plain_ids(file):
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def sequences(spark, file):
    docs = documents(spark, [(i, generate_text(i % 70, i)) for i in range(150)])
    return materialize(pack_sequences(docs, file, length=64, id_bytes=2))


def encode_texts(encoder, texts):
    blocks = iter_text_blocks(pa.array([text.encode() for text in texts], pa.binary()))
    return [ids.tolist() for block in blocks for ids in encoder.encode(block)]


def make_piece(size):
    return Piece(0, 0, size, np.zeros(size))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6)
)
def test_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_encoder_handles_long_whitespace_run(encoder, plain_ids):
    text = "a" + " " * 1_100_000 + "b"
    assert encode_texts(encoder, [text]) == [plain_ids(text)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(tokenizer_path("word_bpe_49k.json"))


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(20)

    def placement_cost(level, size):
        counts = packer.levels.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for size in (rng.randint(1, 20) for _ in range(600)):
        candidate_levels = [
            level for level in range(21 - size) if level == 0 or packer.levels[level]
        ]
        assert packer.best_level(size) == min(
            candidate_levels, key=lambda level: (placement_cost(level, size), -level)
        )
        list(packer.add(make_piece(size)))


def test_fills_nearly_all_windows_exactly_without_splitting_pieces():
    packer = SumOfSquaresPacker(100)
    sizes = random.Random(2).sample([34, 33, 33] * 1_000, 3_000)
    full_windows = [window for size in sizes for window in packer.add(make_piece(size))]
    assert (
        len(full_windows) > 950
        and len(full_windows) + len(list(packer.close(top_up=False))) < 1_020
    )


@pytest.mark.parametrize(
    "options", [{}, {"top_up": False, "id_bytes": 2}, {"max_open": 3}]
)
def test_every_token_is_packed_exactly_once(spark, file, plain_ids, options):
    edge_cases = EDGE_CASE_ROWS if not options else EDGE_CASE_ROWS[:3]
    rows = [(i, generate_text(i * 7 % 300, i)) for i in range(120)] + edge_cases
    packed_df = pack_sequences(
        with_conflicting_columns(documents(spark, rows)), file, length=256, **options
    )
    expected = {doc_id: [*plain_ids(text), 0] for doc_id, text in rows}
    lengths = Counter()
    coverage_deltas = defaultdict(int)
    for row in (
        explode_sequence_pieces(packed_df).orderBy("sequence_id", "offset").collect()
    ):
        ids = np.frombuffer(row.ids, f"<u{options.get('id_bytes', 4)}").tolist()
        assert ids and ids == expected[row.doc_id][row.start : row.start + row.length]
        assert (row.offset, row.doc_tokens) == (
            lengths[row.sequence_id],
            len(expected[row.doc_id]),
        )
        lengths[row.sequence_id] += row.length
        coverage_deltas[row.doc_id, row.start] += 1
        coverage_deltas[row.doc_id, row.start + row.length] -= 1
    doc_counts = Counter(doc_id for doc_id, _ in rows)
    boundaries = {(doc_id, 0): count for doc_id, count in doc_counts.items()}
    boundaries |= {
        (doc_id, len(expected[doc_id])): -count for doc_id, count in doc_counts.items()
    }
    assert {
        pos: count for pos, count in coverage_deltas.items() if count
    } == boundaries and max(lengths.values()) == 256
    assert options or sum(length < 256 for length in lengths.values()) <= 3


@pytest.mark.parametrize("text, figures", [("a b", (3, 1021)), ("a b c", (4, 0))])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, file, text, figures):
    assert pack_sequences(documents(spark, [(1, text)]), file).select(
        "n_tokens", "padding"
    ).collect() == [figures]


def test_packing_is_independent_of_row_order_within_partition(spark, file):
    rows = [(i, generate_text(i % 40, i)) for i in range(60)]
    packed_dfs = [
        pack_sequences(documents(spark, data).coalesce(1), file, length=64)
        for data in (rows, rows[::-1])
    ]
    assert_same_rows(*packed_dfs)


def test_shards_store_each_sequence_once_and_resume_from_any_slot(sequences, out):
    index = (
        write_training_order(sequences, out, b"one", 64, pad_id=9, slots_per_shard=50)
        .orderBy("slot")
        .collect()
    )
    stored = list(read_training_order(out))
    sequences_by_id = {row.sequence_id: row for row in sequences.collect()}
    assert [row.slot for row in index] == list(range(len(stored))) and len(stored) > 150
    assert (
        sorted(row.sequence_id for row in index)
        == sorted(sequences_by_id)
        != [row.sequence_id for row in index]
    )
    for row, ids in zip(index, stored):
        sequence = sequences_by_id[row.sequence_id]
        assert ids.tolist() == np.frombuffer(sequence.ids, "<u2").tolist() + [9] * (
            64 - row.n_tokens
        )
        assert row.doc_ids == [piece.doc_id for piece in sequence.pieces]
        assert (
            zlib.crc32(
                Path(out, shard_name(row.shard)).read_bytes()[row.byte_offset :][:128]
            )
            == row.crc32
        )
    for slot in (1, 49, 50, 137, len(stored), len(stored) + 500):
        assert np.array_equal(
            list(islice(read_training_order(out, slot), 60)), stored[slot : slot + 60]
        )


def test_training_order_depends_only_on_key(sequences, tmp_path):
    def round_trip(df, name, key):
        write_training_order(df, str(tmp_path / name), key, 64)
        return (tmp_path / name / shard_name(0)).read_bytes()

    variant_df = sequences.repartition(5).selectExpr(
        "*", "'own' AS slot", "'own' AS shard", "'own' AS run"
    )
    assert (
        round_trip(sequences, "a", b"one")
        == round_trip(variant_df, "b b", b"one")
        != round_trip(sequences, "c", b"two")
    )


def test_rejects_invalid_sequence_ids_and_non_empty_output_folder(
    sequences, out, tmp_path
):
    null_id_df = sequences.selectExpr(
        "nullif(sequence_id, 0) AS sequence_id", "n_tokens", "ids", "pieces"
    )
    for invalid_df in (
        sequences.union(sequences),
        sequences.filter("sequence_id != 1"),
        null_id_df,
    ):
        with pytest.raises(ValueError, match="one packing"):
            write_training_order(invalid_df, out, b"one", 64)
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(ValueError, match="not empty"):
        write_training_order(sequences, str(tmp_path), b"one", 64)


def test_empty_input_writes_manifest_without_shards(spark, file, out):
    assert (
        write_training_order(
            pack_sequences(documents(spark, []), file), out, b"one"
        ).collect()
        == []
    )
    assert json.loads(Path(out, "manifest.json").read_text())[
        "slots"
    ] == 0 and not list(read_training_order(out))
