"""Encode full texts as token ids with a pretrained byte-level BPE tokenizer."""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from patronage.llm.blocks import TextBlock

# The regex that a byte-level pre-tokenizer uses to split text before applying BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points from 256 upward.
_VISIBLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class Vocabulary(NamedTuple):
    """The contents of a tokenizer file, and a mapping from each non-special token's bytes to its id."""

    content: str
    ids: dict[bytes, int]


def read_tokenizer(path: str) -> Vocabulary:
    """Read a `tokenizers` JSON file. Only plain byte-level BPE is accepted."""
    content = Path(path).read_text(encoding="utf-8")
    config = json.loads(content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain = (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
    )
    all_added_special = all(
        token["special"] for token in config.get("added_tokens", [])
    )
    if not (
        config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and is_plain
        and all_added_special
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    special_ids = {token["id"] for token in config.get("added_tokens", [])}
    vocab = {
        text: token_id
        for text, token_id in config["model"]["vocab"].items()
        if token_id not in special_ids
    }
    return Vocabulary(
        content,
        {
            text.translate(byte_decoder).encode("latin-1"): token_id
            for text, token_id in vocab.items()
        },
    )


class Encoder:
    """Produces the same ids as `tokenizers`, about ten times as fast. Special tokens are encoded as ordinary text.

    No token spans from a visible character into whitespace, or from a letter into punctuation, so texts are
    split at those boundaries. Each distinct word in a block is encoded once by tiktoken, and its ids are reused.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._content, ranks = vocabulary
        self._merger = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, block: TextBlock) -> list[np.ndarray]:
        """Return the token ids of each text in a block. The texts must be valid UTF-8."""
        split_offsets = _safe_split_offsets(block)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(),
            len(split_offsets) - 1,
            [None, pa.py_buffer(split_offsets), pa.py_buffer(block.data)],
        ).dictionary_encode()
        text_starts = np.searchsorted(split_offsets, block.bounds)
        is_nonempty = np.diff(text_starts) > 0
        encode_separately = pc.binary_length(words.dictionary).to_numpy() == 1
        encode_separately[
            words.indices.to_numpy()[
                np.append(
                    text_starts[:-1][is_nonempty], text_starts[1:][is_nonempty] - 1
                )
            ]
        ] = True

        # Interior words start with whitespace and end with a visible character, so they can be encoded in one call.
        # Single punctuation marks and each text's first and last words could merge with their neighbours if batched.
        order = np.argsort(encode_separately, kind="stable")
        distinct_words = words.dictionary.take(order)
        _, byte_offsets, data = distinct_words.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64, len(distinct_words) + 1)
        num_interior = len(order) - int(encode_separately.sum())
        ids = np.concatenate(
            [
                self._ids(text)
                for text in [
                    data[: byte_offsets[num_interior]],
                    *distinct_words[num_interior:].to_pylist(),
                ]
            ]
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, "right"
        )
        ids_per_word = pa.LargeListArray.from_arrays(token_offsets, ids).take(
            np.argsort(order)[words.indices.to_numpy()]
        )
        return np.split(
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[text_starts[1:-1]],
        )

    def _ids(self, data: bytes | pa.Buffer) -> np.ndarray:
        text = str(data, "utf-8")
        try:
            return self._merger.encode_to_numpy(text)
        except ValueError:
            # Fall back to `tokenizers`: tiktoken's regex fails on runs of about a million characters of one class.
            tokenizer = Tokenizer.from_str(self._content)
            tokenizer.encode_special_tokens = True
            return np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )


def _safe_split_offsets(block: TextBlock) -> np.ndarray:
    """Return the byte offsets of the text boundaries and of token boundaries that are cheap to detect.

    Texts are split before a space or line feed that follows visible ASCII or a character from U+00C0 to
    U+07FF, and before a comma or period between a lowercase letter and such whitespace.
    """
    data = np.frombuffer(block.data, np.uint8)
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    is_space = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    is_visible = ((curr_byte > 0x20) & (curr_byte < 0x7F)) | (
        (prev_byte >= 0xC3) & (prev_byte <= 0xDF)
    )
    is_punct = (
        ((curr_byte == ord(",")) | (curr_byte == ord(".")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_visible & is_space
    is_boundary[1:-2] |= is_punct & is_space
    is_boundary[block.bounds] = True
    return np.flatnonzero(is_boundary)
