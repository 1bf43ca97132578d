"""Byte-level BPE encoding and decoding of Arrow arrays inside Spark tasks.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, ID_TYPE)`` reads without copying.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm.arrays import unflatten_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")
DEFAULT_FILE = "byte_bpe_50k.json"
MAX_SPECIAL_TOKEN_LENGTH = 24

# Alphabetic words of up to this many bytes use vectorized merges. Everything else falls back to ``tokenizers``.
_MAX_PLAIN_WORD_LENGTH = 32

# Byte-level vocabularies map printable bytes to themselves and the remaining bytes to U+0100 and up, in order.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_SYMBOL = {byte: 256 + rank for rank, byte in enumerate(_UNPRINTABLE)}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

# The tokenizer, the token id of each byte, the merge pairs in rank order and the merged token id of each pair.
# A plain tuple, so broadcasting it does not depend on any class from this package.
MergeTables = tuple[Tokenizer, np.ndarray, pd.Index, np.ndarray]


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file as text, defaulting to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Spark ships the required data to the executors, so they need no local copy. Raises ``ValueError`` unless it is
    a plain byte-level BPE, since only then does encoding a text in chunks give the same ids as encoding it whole.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        config["model"]["type"] != "BPE"
        or config["normalizer"]
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer without a normalizer or a prefix space"
        )
    for token in config["added_tokens"]:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        is_plain = not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _mark_word_starts(token_bytes).any()
        )
        if not is_plain or len(token_bytes) > MAX_SPECIAL_TOKEN_LENGTH:
            raise ValueError(f"unsupported added token {token['content']!r}")
    return definition


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 ``data`` where the tokenizer splits regardless of context.

    Splits occur before a space or newline that follows a visible character of one or two bytes, between such
    a newline and an ASCII letter, and before sentence punctuation that follows an ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = _IS_LETTER.take(data)
    is_newline = data == ord("\n")
    is_whitespace = is_newline | (data == ord(" "))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (is_visible[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & _IS_PUNCTUATION.take(data[1:])
    )
    is_start[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    return is_start


def parse_merge_tables(definition: str) -> MergeTables:
    """Parse a tokenizer definition. This dominates ``Vocabulary`` setup cost, so share the result across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = json.loads(definition)["model"]
    vocab = model["vocab"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    byte_ids = np.array(
        [vocab[chr(_BYTE_TO_SYMBOL.get(byte, byte))] for byte in range(256)]
    )
    pairs = pd.Index([vocab[left] << 32 | vocab[right] for left, right in merges])
    return (
        tokenizer,
        byte_ids,
        pairs,
        np.array([vocab[left + right] for left, right in merges]),
    )


class Vocabulary:
    """A BPE encoder that matches ``tokenizers`` output but runs much faster by encoding each distinct word once."""

    def __init__(self, definition: str | MergeTables):
        tables = (
            parse_merge_tables(definition)
            if isinstance(definition, str)
            else definition
        )
        self._tokenizer, self._byte_ids, self._pairs, self._merged = tables

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids without adding special tokens. Nulls are treated as empty strings."""
        data, offsets = flatten_bytes(texts)
        is_start = _mark_word_starts(data)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = unflatten_bytes(data, starts).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._encode_words(words.dictionary.cast(pa.string())).take(words.indices)
        )
        return unflatten_bytes(ids, word_offsets[np.searchsorted(starts, offsets)])

    def encode_one(self, text: str) -> np.ndarray:
        """Return the token ids of a single text. Faster than ``encode`` for short input."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words batched into matrices by symbol count. Each merge moves a word to the next narrower matrix."""
        data, offsets = flatten_bytes(words)
        is_alphabetic = pc.match_substring_regex(words, r"^ ?\p{L}+$").to_numpy(
            zero_copy_only=False
        )
        lengths = np.where(
            is_alphabetic & (np.diff(offsets) <= _MAX_PLAIN_WORD_LENGTH),
            np.diff(offsets),
            0,
        )
        encoded_rows = [np.flatnonzero(lengths == 0)]
        ids = [
            pa.array(
                [
                    self.encode_one(word).tobytes()
                    for word in words.take(encoded_rows[0]).to_pylist()
                ],
                pa.binary(),
            )
        ]

        active_rows = encoded_rows[0][:0]
        symbols = np.zeros((0, lengths.max(initial=0)), np.int64)
        for width in range(symbols.shape[1], 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            active_rows = np.append(active_rows, new_rows)
            symbols = np.vstack(
                [
                    symbols,
                    self._byte_ids[data[offsets[new_rows, None] + np.arange(width)]],
                ]
            )
            is_merged, merged_symbols = self._merge_once(symbols)
            final_ids = symbols[~is_merged].astype(ID_TYPE)
            encoded_rows.append(active_rows[~is_merged])
            ids.append(
                unflatten_bytes(
                    final_ids.ravel(),
                    np.arange(len(final_ids) + 1) * width * ID_TYPE.itemsize,
                )
            )
            active_rows = active_rows[is_merged]
            symbols = merged_symbols
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(encoded_rows)))

    def _merge_once(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's leftmost lowest-rank pair. Return a mask of the merged rows and their new symbols."""
        num_rows = len(symbols)
        num_pairs = symbols.shape[1] - 1
        pairs = (symbols[:, :-1] << 32 | symbols[:, 1:]).ravel()
        # View as unsigned so that unknown pairs (-1) rank last.
        ranks = (
            self._pairs.get_indexer(pairs).view(np.uintp).reshape(num_rows, num_pairs)
        )
        min_ranks = ranks.min(axis=1, initial=len(self._merged))
        is_merged = min_ranks < len(self._merged)
        symbols = symbols[is_merged]
        ranks = ranks[is_merged]
        min_ranks = min_ranks[is_merged]
        if not len(symbols):
            return is_merged, symbols[:, 1:]
        merge_positions = ranks.argmin(axis=1)
        merged_symbols = np.where(
            np.arange(num_pairs) < merge_positions[:, None],
            symbols[:, :-1],
            symbols[:, 1:],
        )
        merged_symbols[np.arange(len(merge_positions)), merge_positions] = self._merged[
            min_ranks
        ]
        return is_merged, merged_symbols


class TokenBytes:
    """A lookup table from token id to bytes."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        id_to_bytes = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        for symbols, token_id in config["model"]["vocab"].items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = symbols.translate(_SYMBOL_TO_BYTE).encode(
                    "latin-1"
                )
        self._unknown = max(id_to_bytes) + 1
        self._table = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.binary(),
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of ``ids`` and the token offsets. Unknown ids map to empty bytes."""
        return flatten_bytes(self._table.take(np.minimum(ids, self._unknown)))

    def continues_character(self, token_id: int) -> bool:
        """Return whether the token starts with a UTF-8 continuation byte."""
        return self._table[token_id].as_py()[0] >> 6 == 0b10

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids, offsets = flatten_bytes(packed_ids)
        data, token_offsets = self.spell(ids.view(ID_TYPE))
        texts = unflatten_bytes(data, token_offsets[offsets // ID_TYPE.itemsize])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
