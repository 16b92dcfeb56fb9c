"""Hashing and word splitting on whole slices of texts at once, for use inside tasks."""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

WHITESPACE = string.whitespace.encode()

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Rows of different lengths: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> "Ragged":
        lists = lists.combine_chunks()
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def sums(self) -> np.ndarray:
        """The sum of each row, which does not depend on the other rows."""
        filled = np.flatnonzero(self.lengths)
        sums = np.zeros(len(self.offsets) - 1)
        sums[filled] = np.add.reduceat(
            self.values, self.offsets[filled], dtype=np.float64
        )
        return sums

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the marked values."""
        places = np.flatnonzero(keep)
        return Ragged(self.values[places], np.searchsorted(places, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in that order."""
        lengths = self.lengths[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def with_last(self, value: int) -> "Ragged":
        """The same rows with one more value at the end of each."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers. Different numbers stay different."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start if laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it, and the first."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `np.unique` with `return_inverse`, but faster where most values repeat."""
    encoded = pc.dictionary_encode(pa.array(values))
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, ranks.take(encoded.indices.to_numpy())


def look_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """The value of each wanted key in a sorted array of keys, or else the default."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)


def texts_to_bytes(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> Ragged:
    """The bytes of each text, none of which is null, between those given."""
    texts = texts.cast(pa.large_binary())
    if before or after:
        head, tail, glue = (
            pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
        )
        texts = pc.binary_join_element_wise(head, texts, tail, glue)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Ragged:
    """A 64-bit hash of each word of each text, with A to Z read as lower case.

    Words are the runs between the separators, which are ASCII characters and include the space.
    """
    folding = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    raw = texts_to_bytes(texts, before=b" ")
    folded = raw.values.tobytes().translate(folding) + b" " * 8
    in_word = np.frombuffer(folded, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    return Ragged(
        _hash_spans(folded, starts, lengths), np.searchsorted(starts, raw.offsets)
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans eight bytes at a time. `data` goes on for eight bytes after the last span."""
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_part(places: np.ndarray, left: np.ndarray) -> np.ndarray:
        part = eight_bytes_at[places] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        return mix64(mix64(part) + left.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_part(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    owners = np.repeat(long, further)
    skipped = 8 * concat_ranges(np.ones_like(long), further)
    np.add.at(
        hashes, owners, hash_part(starts[owners] + skipped, lengths[owners] - skipped)
    )
    return hashes
