"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from daybook.llm.batches import (
    broadcast,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    expand_ranges,
)

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_DTYPE = np.dtype("<u4")

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def token_pieces(
    documents: DataFrame, tokenizer_file: str, *, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of at most ``capacity`` ids.

    Only a document's first piece can be shorter than ``capacity``. ``start`` is the piece's token
    offset in the document, and ``ids`` holds its token ids as little-endian 32-bit integers.
    ``tokenizer_file`` is a ``tokenizers`` JSON file; it is read once and broadcast to executors.

    A null or empty text produces one piece containing only ``eos_id``. Duplicate rows produce
    duplicate pieces, a null ``doc_id`` stays null, and empty input returns no rows.
    """
    tokenizer_bc = broadcast(
        Tokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    eos = np.array([eos_id], TOKEN_DTYPE)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        ids = [np.concatenate([tokenizer_bc.value.encode(text), eos]) for text in texts]
        token_counts = np.array([len(doc_tokens) for doc_tokens in ids])
        piece_counts = -(-token_counts // capacity)
        doc_idx, piece_idx = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        stop = (
            token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        start = np.maximum(stop - capacity, 0)
        offsets = (lengths_to_offsets(stop - start) * TOKEN_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.concatenate(ids, dtype=TOKEN_DTYPE)),
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
            }
        )

    return map_batches(select_id_and_text(documents), tokenize_batch, PIECE_SCHEMA)


class Tokenizer:
    """Encodes text using a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids about five times as fast.
    Other definitions, and any text that ``tiktoken`` rejects, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._fast = _as_tiktoken(json.loads(definition))
        self._general: tokenizers.Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the text, without truncation."""
        if self._fast is None:
            return self._encode_generally(text)
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            return self._encode_generally(text)

    def _encode_generally(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = tokenizers.Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )


def _as_tiktoken(definition: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer definition to an equivalent ``tiktoken`` encoding.

    Returns None unless it is a plain byte-level BPE whose ids follow its merge order.
    """
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
    )
    if not is_plain_bpe:
        return None
    special = {token["content"]: token["id"] for token in added}
    vocabulary = {
        token: rank for token, rank in model["vocab"].items() if token not in special
    }
    merge_ids = [
        vocabulary.get("".join(pair).replace(" ", ""), -1) for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)) or len(vocabulary) != 256 + len(merge_ids):
        return None
    char_to_byte = _byte_level_alphabet()
    ranks = {
        bytes(map(char_to_byte.get, token)): rank for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def _byte_level_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Visible Latin-1 characters map to their own byte; other bytes use code points from U+0100 up.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }
