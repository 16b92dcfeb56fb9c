"""Latent semantic analysis of short passages: TF-IDF weights and a distributed randomised SVD.

Each text is split into 16-word half-passages, and each pair of adjacent halves forms a passage. A
word counts once per half, which reduces the weight of repetition. Words are hashed into a fixed
number of terms, so no table here grows with the corpus.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aislepulse.llm.arrays import (
    WHITESPACE,
    Ragged,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
)
from aislepulse.llm.tasks import Batches, sum_over_partitions, iter_text_slices

HALF_PASSAGE_WORDS = 16
PASSAGE_WORDS = 2 * HALF_PASSAGE_WORDS
TERM_BITS = 18

# Term 0 is reserved for padding and has zero weight.
_NUM_TERMS = (1 << TERM_BITS) + 1
_SEPARATORS = WHITESPACE + string.punctuation.encode()
_OVERSAMPLING = 8
# Small enough that a text slice's vectors stay in the CPU cache while they are summed.
_FIT_SLICE_BYTES = 1 << 17


class Passages(NamedTuple):
    """A batch of overlapping passages.

    `halves` holds the term ids of every half-passage. For each passage, `first` is the index of
    its first half, `text` the index of its source text, and `word` its starting word offset.
    """

    halves: np.ndarray
    first: np.ndarray
    text: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, words: Ragged) -> "Passages":
        """Split texts into passages. A short text yields one; a text with no words yields none."""
        counts = np.maximum(
            -(-words.lengths // HALF_PASSAGE_WORDS) - 1, words.lengths > 0
        )
        offsets = lengths_to_offsets(counts + 1)
        halves = np.zeros((offsets[-1], HALF_PASSAGE_WORDS), np.int32)
        terms = (words.values >> np.uint64(64 - TERM_BITS)) + np.uint64(1)
        halves.reshape(-1)[
            concat_ranges(offsets[:-1] * HALF_PASSAGE_WORDS, words.lengths)
        ] = terms
        halves.sort(axis=1)
        halves[:, 1:][halves[:, 1:] == halves[:, :-1]] = 0
        first_half = concat_ranges(offsets[:-1], counts)
        text_index = np.repeat(np.arange(len(counts)), counts)
        return cls(
            halves,
            first_half,
            text_index,
            (first_half - offsets[text_index]) * HALF_PASSAGE_WORDS,
        )

    def runs(self, chunk_size: int) -> Iterator["Passages"]:
        """Yield the passages in chunks of at most `chunk_size`."""
        for start in range(0, len(self.first), chunk_size):
            first, text_index, word_offset = (
                column[start : start + chunk_size] for column in self[1:]
            )
            yield Passages(
                self.halves[first[0] : first[-1] + 2],
                first - first[0],
                text_index,
                word_offset,
            )


class LatentSpace(NamedTuple):
    """IDF-weighted term `vectors`, indexed through `rows`. Out-of-vocabulary terms map to row 0."""

    rows: np.ndarray
    vectors: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's TF-IDF vector onto the singular vectors."""
        half_vectors = np.zeros(
            (len(passages.halves), self.vectors.shape[1]), np.float32
        )
        for row_indices in self.rows[passages.halves].T:
            half_vectors += self.vectors.take(row_indices, axis=0)
        return half_vectors[passages.first] + half_vectors[passages.first + 1]


def hash_normalized_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text, ignoring case and ASCII punctuation."""
    return hash_words(pc.utf8_lower(texts), _SEPARATORS)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the IDF of every term over all half-passages, and the number of passages."""

    def count_terms(frequencies: np.ndarray, batches: Batches) -> None:
        n_passages = 0
        for batch in iter_text_slices(batches):
            passages = Passages.of(hash_normalized_words(batch["text"]))
            frequencies += np.bincount(passages.halves.ravel(), minlength=_NUM_TERMS)
            n_passages += len(passages.first)
        frequencies[0] = n_passages

    frequencies = sum_over_partitions(texts.select("text"), count_terms, (_NUM_TERMS,))
    n_passages = int(frequencies[0])
    idf = np.log1p((n_passages + 1) / (frequencies + 1)).astype(np.float32)
    idf[0] = 0
    return idf, n_passages


def fit_space(
    texts: DataFrame,
    idf: np.ndarray,
    terms: np.ndarray,
    rank: int,
    power_iterations: int = 0,
    at_once: int = 50_000,
) -> LatentSpace:
    """Compute the leading right singular vectors of the passage-term matrix restricted to `terms`.

    Each passage is L2-normalised over all terms, then scaled by its text's `weight`. The matrix is
    never collected; tasks only multiply by it (Halko et al., "Finding Structure with Randomness",
    2011). Tasks process at most `at_once` passages at a time, which affects only rounding.
    """
    terms = np.union1d(terms, [0])
    term_to_row = np.zeros(_NUM_TERMS, np.int32)
    term_to_row[terms] = np.arange(len(terms))
    basis = np.random.default_rng(0).standard_normal((len(terms), rank + _OVERSAMPLING))
    for _ in range(1 + power_iterations):
        basis = np.linalg.qr(_gram_product(texts, idf, term_to_row, basis, at_once)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _gram_product(texts, idf, term_to_row, basis, at_once)
    )
    top_eigenvectors = eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][:, ::-1][
        :, :rank
    ]
    return LatentSpace(
        term_to_row, (idf[terms, None] * (basis @ top_eigenvectors)).astype(np.float32)
    )


def _gram_product(
    texts: DataFrame,
    idf: np.ndarray,
    term_to_row: np.ndarray,
    basis: np.ndarray,
    at_once: int,
) -> np.ndarray:
    """Compute `A.T @ A @ basis` for the passage-term matrix `A`, without storing its zeros."""
    row_idf = np.append(0, idf[term_to_row > 0])[:, None]
    sketch = LatentSpace(term_to_row, (row_idf * basis).astype(np.float32))
    broadcast_state = texts.sparkSession.sparkContext.broadcast((idf, sketch))

    def accumulate_product(product: np.ndarray, batches: Batches) -> None:
        idf, sketch = broadcast_state.value
        for batch in iter_text_slices(batches, _FIT_SLICE_BYTES):
            weights = batch["weight"].to_numpy().astype(np.float32)
            for chunk in Passages.of(hash_normalized_words(batch["text"])).runs(
                at_once
            ):
                vectors = sketch.embed(chunk)
                vectors *= (weights[chunk.text] ** 2 / _squared_norms(chunk, idf))[
                    :, None
                ]
                half_vectors = np.zeros(
                    (len(chunk.halves), vectors.shape[1]), np.float32
                )
                half_vectors[chunk.first] = vectors
                half_vectors[chunk.first + 1] += vectors
                _scatter_add(product, sketch.rows[chunk.halves], half_vectors)

    product = sum_over_partitions(texts, accumulate_product, basis.shape)
    broadcast_state.destroy()
    return row_idf * product


def _squared_norms(passages: Passages, idf: np.ndarray) -> np.ndarray:
    """Return each passage's squared TF-IDF norm. A term in both halves has term frequency 2."""
    terms = np.hstack(
        [passages.halves[passages.first], passages.halves[passages.first + 1]]
    )
    terms.sort(axis=1)
    squared_idf = idf[terms] ** 2
    in_both_halves = terms[:, 1:] == terms[:, :-1]
    return squared_idf.sum(axis=1) + 2 * (squared_idf[:, 1:] * in_both_halves).sum(
        axis=1
    )


def _scatter_add(
    totals: np.ndarray, row_indices: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each vector to `totals` in place at all of its `row_indices`, skipping row 0.

    Rows that receive the same number of vectors are summed in one step, which is faster than
    `np.add.at`.
    """
    sources, positions = np.nonzero(row_indices)
    targets = row_indices[sources, positions]
    sources = sources[np.argsort(targets)]
    unique_targets, counts = np.unique(targets, return_counts=True)
    offsets = np.cumsum(counts) - counts
    for count in np.unique(counts):
        group_indices = np.flatnonzero(counts == count)
        vector_indices = sources[offsets[group_indices] + np.arange(count)[:, None]]
        totals[unique_targets[group_indices]] += vectors.take(
            vector_indices, axis=0
        ).sum(axis=0)
