"""A byte-level language model based on online logistic context mixing.

The design follows Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression"
(2005). Five predictors, whose hashed contexts are the last 0 to 4 bytes, each give log odds for the
next bit. A mixer computes their weighted sum, with the weights selected by a gate based on context
frequency, and an adaptive probability map refines the result. ASCII letters are lowercased.

Predictor counts are aggregated over the whole training corpus. The mixer and map are trained
online: first on the corpus, then on each scored text, updating after each block is coded.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from aislepulse.llm.arrays import mix64, texts_to_bytes, run_start_mask
from aislepulse.llm.frames import text_or_empty, prepare_documents
from aislepulse.llm.tasks import (
    Columns,
    aggregate_text_counts,
    map_groups,
    map_partitions,
    map_texts,
)
from aislepulse.scratch import materialize

MAX_ORDER = 4
NUM_PREDICTORS = MAX_ORDER + 1
# Contexts hash into 2 ** TABLE_BITS buckets of 128 bytes, which bounds the broadcast size.
TABLE_BITS = 19

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
_BOUNDARY_BYTE = b"\xff"
_PRIOR_COUNT = 0.4
_NUM_GATES = NUM_PREDICTORS + 3
_MAP_LEVELS = 33

# A window is a byte plus the four before it. The rest of its 64 bits can store a position.
_POSITION_BITS = 64 - 8 * NUM_PREDICTORS
_WINDOWS_AT_ONCE = 1 << 21
_INPUT_BATCH_SIZE = 1 << 12
_FIRST_BLOCK, _LARGEST_BLOCK = 256, 2048
_LANE_WINDOWS = 1 << 16
_TRAINING_BLOCK = 128
_EPOCHS = 2

# A bucket is a binary tree over one nibble: node 1 is the root, 16 to 31 are the leaves.
_NIBBLE_TREE_PATHS = (np.arange(16, 32)[:, None] >> np.arange(3, -1, -1)).astype(
    np.intp
)
_SUM_BY_BIT = np.tile(np.eye(8, dtype=np.float32), (NUM_PREDICTORS, 1))
_ONE_HOT = np.eye(_NUM_GATES, dtype=np.float32)
_MAP_CENTERS = (np.arange(8) * _MAP_LEVELS + _MAP_LEVELS // 2).astype(np.float32)
_NUM_WEIGHTS = _NUM_GATES * NUM_PREDICTORS * 8


class MixingModel(NamedTuple):
    """The broadcast predictor counts and the trained mixer state."""

    counts: Broadcast
    state: np.ndarray


class Mixer:
    """Gated weights and a probability map, updated with one AdaGrad step per block.

    `caution` is the initial squared-gradient accumulator, which keeps the first steps small.
    """

    def __init__(self, state: np.ndarray, rate: float, caution: float):
        self.state = state.astype(np.float32)
        self._weights = self.state[:_NUM_WEIGHTS].reshape(_NUM_GATES, -1)
        self._map = self.state[_NUM_WEIGHTS:]
        self._rate = np.float32(rate)
        self._squares = np.float32(caution)

    @staticmethod
    def untrained() -> np.ndarray:
        """Return the initial state: higher weights for longer contexts and a zeroed map."""
        weights = np.arange(1, NUM_PREDICTORS + 1) / math.comb(NUM_PREDICTORS + 1, 2)
        return np.concatenate(
            [np.tile(np.repeat(weights, 8), _NUM_GATES), np.zeros(8 * _MAP_LEVELS)]
        )

    def code(self, inputs: np.ndarray, gates: np.ndarray) -> float:
        """Return a block's code length in bits. `inputs` are log odds of the observed bits."""
        logits = (inputs * self._weights.take(gates, axis=0)) @ _SUM_BY_BIT
        max_offset = _MAP_LEVELS // 2
        bins = (
            np.rint(2 * logits).clip(-max_offset, max_offset) + _MAP_CENTERS
        ).astype(np.intp)
        odds_against = np.exp(np.minimum(-logits - self._map.take(bins), 80))
        self._coded = inputs, gates, bins, odds_against
        return float(np.log1p(odds_against).sum(dtype=np.float64)) / math.log(2)

    def learn(self, sample_weights: np.ndarray | None = None) -> None:
        """Update the state from the last coded block, optionally weighting each byte."""
        inputs, gates, bins, odds_against = self._coded
        errors = odds_against / (1 + odds_against)
        if sample_weights is not None:
            errors *= sample_weights[:, None]
        weight_grad = _ONE_HOT.take(gates, axis=0).T @ (
            inputs * (errors @ _SUM_BY_BIT.T)
        )
        bin_errors = np.bincount(bins.ravel(), errors.ravel(), self._map.size).reshape(
            8, -1
        )
        # Keep the map antisymmetric so that the probabilities of 0 and 1 still sum to one.
        map_grad = bin_errors - bin_errors[:, ::-1]
        gradient = np.concatenate(
            [weight_grad.ravel(), map_grad.ravel()], dtype=np.float32
        )
        self._squares = self._squares + gradient * gradient
        self.state += self._rate * gradient / np.sqrt(self._squares)


def fit_mixing_model(
    training_df: DataFrame, table_bits: int = TABLE_BITS
) -> MixingModel:
    """Fit a model on every byte of `text`. With no training data, each byte costs 8 bits."""
    texts = training_df.select(text_or_empty().alias("text"))
    windows = materialize(aggregate_text_counts(texts, _count_windows, "window long"))
    counts = training_df.sparkSession.sparkContext.broadcast(
        _count_contexts(windows, table_bits)
    )
    return MixingModel(counts, _train_mixer(windows, counts))


def compute_mixing_scores(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Return each document's `n_bytes`, total code length in `bits`, and `bits_per_byte`.

    The end-of-text marker is also coded and counts as one extra byte, so it is the only cost of a
    null or empty text. Rows are scored independently, so identical texts get the same score. Rows
    with a null id are dropped, duplicate ids are deduplicated, other columns are ignored, and
    empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        n_bytes = texts_to_bytes(batch["text"]).lengths
        bits = compute_code_lengths(batch["text"], model.counts.value, model.state)
        return {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "bits": bits}

    scores = map_texts(
        prepare_documents(docs), score_batch, "doc_id long, n_bytes long, bits double"
    )
    return scores.withColumn("bits_per_byte", col("bits") / (col("n_bytes") + 1))


def compute_code_lengths(
    texts: pa.Array, counts: np.ndarray, state: np.ndarray
) -> np.ndarray:
    """Return each text's code length in bits, adapting a new mixer from `state` per text."""
    windows, starts, stops = _build_byte_windows(texts)
    loaded = range(0)
    bits = np.zeros(len(texts))
    for row, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist())):
        mixer = Mixer(state, rate=0.02, caution=100)
        block_size = _FIRST_BLOCK
        while start < stop:
            end = min(start + block_size, stop)
            if end > loaded.stop:
                loaded = range(start, start + _WINDOWS_AT_ONCE)
                distinct, inverse = _unique_windows(windows[loaded.start : loaded.stop])
                inputs, gates = predict_log_odds(distinct, counts)
            block = inverse[start - loaded.start : end - loaded.start]
            bits[row] += mixer.code(inputs.take(block, axis=0), gates.take(block))
            if end < stop:
                mixer.learn()
            start = end
            block_size = min(2 * block_size, _LARGEST_BLOCK)
    return bits


def predict_log_odds(
    windows: np.ndarray, counts: np.ndarray, held_out_count: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's log odds per bit of each window's last byte, and the window's gate.

    Training subtracts a byte's own occurrence via `held_out_count` (leave-one-out). Otherwise the
    mixer would overfit to rare contexts.
    """
    inputs = np.empty((len(windows), NUM_PREDICTORS * 8), np.float32)
    gates = np.empty(len(windows), np.intp)
    for start in range(0, len(windows), _INPUT_BATCH_SIZE):
        chunk = slice(start, start + _INPUT_BATCH_SIZE)
        buckets, nibbles = _hash_context_buckets(
            windows[chunk], len(counts).bit_length() - 1
        )
        paths = np.tile(_NIBBLE_TREE_PATHS[nibbles].reshape(-1, 8), NUM_PREDICTORS)
        nodes = np.repeat(32 * buckets, 4).reshape(paths.shape) + paths
        bit_counts = counts.take(nodes) + np.float32(_PRIOR_COUNT - held_out_count)
        inputs[chunk] = np.log(
            bit_counts / (counts.take(nodes ^ 1) + np.float32(_PRIOR_COUNT))
        )
        totals = counts.take(32 * buckets[:, :, 0] + 1) - held_out_count
        gates[chunk] = (
            (totals > 0).sum(axis=1) + (totals[:, -1] >= 8) + (totals[:, -1] >= 64)
        )
    return inputs, gates


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a strided view with each window in the low five bytes, and each text's range in it."""
    padded = texts_to_bytes(
        texts, before=_BOUNDARY_BYTE * MAX_ORDER, after=_BOUNDARY_BYTE
    )
    lowercased = padded.values.tobytes().lower() + bytes(8)
    view = np.ndarray(len(padded.values), "<u8", lowercased, strides=1)
    return view, padded.offsets[:-1], padded.offsets[1:] - MAX_ORDER


def _unique_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique windows and inverse indices, packing in the positions to sort only once."""
    packed = windows << np.uint64(_POSITION_BITS)
    packed |= np.arange(len(windows), dtype=np.uint64)
    packed.sort()
    sorted_windows = packed >> np.uint64(_POSITION_BITS)
    is_new = run_start_mask(sorted_windows)
    ranks = np.empty(len(windows), np.int32)
    ranks[packed.view(np.int64) & (2**_POSITION_BITS - 1)] = np.cumsum(
        is_new, dtype=np.int32
    )
    return sorted_windows[is_new], ranks - 1


def _count_windows(batch: pa.RecordBatch) -> Iterator[Columns]:
    windows, _, stops = _build_byte_windows(batch["text"])
    is_coded = np.ones(len(windows), bool)
    is_coded[stops[:, None] + np.arange(MAX_ORDER)] = False
    for start in range(0, len(windows), _WINDOWS_AT_ONCE):
        chunk = slice(start, start + _WINDOWS_AT_ONCE)
        coded = (windows[chunk] & np.uint64((1 << 8 * NUM_PREDICTORS) - 1))[
            is_coded[chunk]
        ]
        distinct, counts = np.unique(coded, return_counts=True)
        yield {"window": distinct.view(np.int64), "count": counts}


def _hash_context_buckets(
    windows: np.ndarray, table_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return context buckets and observed nibbles, indexed by window, order and nibble position."""
    byte = windows >> np.uint64(8 * MAX_ORDER)
    history = windows.astype(np.uint32)
    nibbles = np.stack([byte >> np.uint64(4), byte & np.uint64(15)], axis=1)
    orders = np.arange(NUM_PREDICTORS, dtype=np.uint64)
    suffixes = history[:, None] >> (8 * (MAX_ORDER - orders))
    contexts = (suffixes << np.uint64(8)) | ((orders + 1) << 5)
    byte_prefix = np.stack([np.zeros_like(byte), nibbles[:, 0] + np.uint64(16)], axis=1)
    buckets = mix64(contexts[:, :, None] | byte_prefix[:, None, :]) >> np.uint64(
        64 - table_bits
    )
    return buckets.view(np.int64), nibbles.view(np.int64)[:, None, :]


def _count_contexts(windows: DataFrame, table_bits: int) -> np.ndarray:
    """Count the visits to each node of each bucket's tree across the corpus."""

    def count_leaves(batch: pa.RecordBatch) -> Columns:
        buckets, nibbles = _hash_context_buckets(
            batch["window"].to_numpy().view(np.uint64), table_bits
        )
        nodes, inverse = np.unique(
            (32 * buckets + 16 + nibbles).ravel(), return_inverse=True
        )
        weights = np.repeat(batch["count"].to_numpy(), 2 * NUM_PREDICTORS)
        return {"node": nodes, "count": np.bincount(inverse, weights)}

    partial = map_partitions(
        windows, lambda batches: map(count_leaves, batches), "node int, count double"
    )
    totals = (
        partial.groupBy("node")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counts = np.zeros((1 << table_bits, 32), np.float32)
    counts.put(totals["node"].to_numpy(), totals["count"].to_numpy())
    for width in (8, 4, 2, 1):
        children = counts[:, 2 * width : 4 * width]
        counts[:, width : 2 * width] = children[:, ::2] + children[:, 1::2]
    return counts


def _train_mixer(windows: DataFrame, counts: Broadcast) -> np.ndarray:
    """Train one mixer per shard of the corpus windows and average the resulting states."""

    def train_shard(shard: pa.Table) -> Columns:
        shuffled = shard.take(
            np.argsort(mix64(shard["window"].to_numpy().view(np.uint64)))
        )
        inputs, gates = predict_log_odds(
            shuffled["window"].to_numpy().view(np.uint64), counts.value, 1
        )
        sample_weights = shuffled["count"].to_numpy().astype(np.float32)
        mixer = Mixer(Mixer.untrained(), rate=0.05, caution=10)
        for start in [*range(0, len(shard), _TRAINING_BLOCK)] * _EPOCHS:
            block = slice(start, start + _TRAINING_BLOCK)
            mixer.code(inputs[block], gates[block])
            mixer.learn(sample_weights[block])
        return {"place": np.arange(len(mixer.state)), "value": mixer.state}

    n_shards = 1 + windows.count() // _LANE_WINDOWS
    sharded = windows.withColumn("lane", pmod(xxhash64("window"), lit(n_shards)))
    states = map_groups(sharded, "lane", train_shard, "place long, value float")
    state = Mixer.untrained()
    for index, value in states.groupBy("place").avg("value").collect():
        state[index] = value
    return state
