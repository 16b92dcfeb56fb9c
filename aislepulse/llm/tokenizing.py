"""Encode text as token ids inside Spark tasks, using a `tokenizers` file.

Most words in a corpus are repeats. A byte-level tokenizer never merges across certain boundaries,
so texts are split at those boundaries and the library encodes each distinct piece only once.
"""

import json
import os
import string
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from aislepulse.llm.arrays import Ragged, mix64, lengths_to_offsets, texts_to_bytes

MAX_TOKENIZER_BYTES = 64 << 20

# Each cache slot takes 64 bytes: the piece's bytes, byte length, token ids and token count.
_SLOT_BITS = 19
_KEY_BYTES, _MOST_IDS = 24, 9
_SLOT_DTYPE = np.dtype([("key", "<u8", 3), ("count", "<u4"), ("ids", "<u4", _MOST_IDS)])

_PIECES_PER_TEXT = 128
_TEXTS_PER_CALL = 64

_ASCII_LETTERS = string.ascii_letters.encode()
_BLANKS = b" \n"
_NON_LETTER_ASCII = bytes(byte for byte in range(0x80) if byte not in _ASCII_LETTERS)
# UTF-8 lead bytes of characters that are guaranteed not to be whitespace.
_VISIBLE_LEAD_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xEF)]
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors, where `encoder_for` loads it."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder, whose cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Caching encoder that matches `Tokenizer.encode` on full texts, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            str(token) for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._may_cut = _is_plain_byte_level(json.loads(definition))
        self._slots = np.zeros(1 << _SLOT_BITS, _SLOT_DTYPE)

        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in self._added else token
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text. `texts` must not contain nulls."""
        if not self._may_cut:
            return self._by_library(texts)
        text_bytes = texts_to_bytes(texts)
        boundaries = self._cuts(texts, text_bytes)
        pieces = _to_string_array(
            Ragged(text_bytes.values, boundaries)
        ).dictionary_encode()
        ids = self._encode_distinct(texts_to_bytes(pieces.dictionary)).take(
            pieces.indices.to_numpy()
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _cuts(self, texts: pa.Array, text_bytes: Ragged) -> np.ndarray:
        """Return the byte offsets that are guaranteed token boundaries.

        Boundaries fall before the last space or newline preceding a word, and between an ASCII
        letter and a following ASCII non-letter. Texts containing an added token are not split.
        """
        data = text_bytes.values.tobytes()
        is_boundary = _word_start_mask(data, text_bytes.offsets)
        is_boundary[1:-1] |= (
            _byte_membership_mask(data, _ASCII_LETTERS)[:-1]
            & _byte_membership_mask(data, _NON_LETTER_ASCII)[1:]
        )
        for token in (token for token in self._added if token.encode() in data):
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_boundary[text_bytes.offsets[row] : text_bytes.offsets[row + 1]] = (
                    False
                )
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_distinct(self, pieces: Ragged) -> Ragged:
        """Return each piece's token ids, using the cache on an exact key match and encoding misses."""
        keys = _build_piece_keys(pieces)
        slot_indices = mix64(
            keys[:, 0] + mix64(keys[:, 1] + mix64(keys[:, 2]))
        ) >> np.uint64(64 - _SLOT_BITS)
        slots = self._slots.take(slot_indices.view(np.int64))
        misses = np.flatnonzero(
            (slots["key"] != keys).any(axis=1) | (slots["count"] == 0)
        )
        encoded = self._encode_new(pieces.take(misses))

        is_cacheable = (pieces.lengths[misses] < _KEY_BYTES) & (
            encoded.lengths <= _MOST_IDS
        )
        entries = np.zeros(is_cacheable.sum(), _SLOT_DTYPE)
        entries["key"], entries["count"] = (
            keys[misses[is_cacheable]],
            encoded.lengths[is_cacheable],
        )
        entries["ids"] = _pad_rows(
            encoded.take(np.flatnonzero(is_cacheable)), _MOST_IDS
        )
        self._slots[slot_indices[misses[is_cacheable]]] = entries

        cached_ids = slots["ids"][np.arange(_MOST_IDS) < slots["count"][:, None]]
        lengths = np.concatenate([slots["count"], encoded.lengths])
        rows = np.arange(len(keys))
        rows[misses] = len(keys) + np.arange(len(misses))
        return Ragged(
            np.concatenate([cached_ids, encoded.values]), lengths_to_offsets(lengths)
        ).take(rows)

    def _encode_new(self, pieces: Ragged) -> Ragged:
        """Encode pieces, appending word-initial ones to the previous piece to reduce tokenizer calls."""
        data = pieces.values.tobytes()
        joins_previous = _word_start_mask(data, pieces.offsets)[pieces.offsets]
        joins_previous[::_PIECES_PER_TEXT] = False
        joins_previous &= not any(token.encode() in data for token in self._added)
        ids = self._by_library(
            _to_string_array(Ragged(pieces.values, pieces.offsets[~joins_previous]))
        ).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), pieces.offsets),
        )

    def _by_library(self, texts: pa.Array) -> Ragged:
        rows = [
            encoding.ids
            for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(rows), np.uint32)
        return Ragged(ids, lengths_to_offsets(list(map(len, rows))))


def _byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def _word_start_mask(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Flag each space or newline followed by a known non-whitespace character in the same row."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (
        _byte_membership_mask(data, _BLANKS)[:-1]
        & _byte_membership_mask(data, _VISIBLE_LEAD_BYTES)[1:]
    )
    mask[offsets - 1] = False
    return mask


def _to_string_array(rows: Ragged) -> pa.Array:
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_string(), len(rows.offsets) - 1, buffers)


def _build_piece_keys(pieces: Ragged) -> np.ndarray:
    """Pack each piece's bytes and length into a three-integer cache key, or zeros if too long."""
    short_indices = np.flatnonzero(pieces.lengths < _KEY_BYTES)
    keys = np.zeros((len(pieces.lengths), _KEY_BYTES), np.uint8)
    keys[short_indices] = _pad_rows(pieces.take(short_indices), _KEY_BYTES)
    keys[short_indices, -1] = pieces.lengths[short_indices]
    return keys.view("<u8")


def _pad_rows(rows: Ragged, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows.lengths), width), rows.values.dtype)
    matrix[np.arange(width) < rows.lengths[:, None]] = rows.values
    return matrix


def _is_plain_byte_level(config: dict) -> bool:
    """Check for standard byte-level pre-tokenization with tokens that map exactly to input bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and set(ByteLevel.alphabet()).issubset(map(str, config["model"]["vocab"]))
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )
