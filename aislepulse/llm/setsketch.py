"""SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each register stores the minimum of one exponential variate per element, quantized to a power of
`BASE` to fit in a byte. The collision probability of a register for two sets is at least their
Jaccard similarity.
"""

import math

import numpy as np

from aislepulse.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64

NUM_REGISTERS = 256
BASE = 1.125
RATE = 20.0

_SEARCH_STEPS = 24


def compute_sketches(sets: Ragged) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set produces all zeros.

    Each element updates random registers with increasing, exponentially spaced values, and stops
    once it cannot lower any register. A large set therefore costs about one step per element.
    """
    minima = np.full((len(sets.lengths), NUM_REGISTERS), np.inf)
    elements = sets.values
    set_indices = sets.owners
    last_values = np.zeros(len(sets.values))
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws, num_draws + min(1 + num_draws // 2, 256), dtype=np.uint64
        )
        random_bits = mix64(
            elements + (draw_indices[:, None] + np.uint64(1)) * GOLDEN_RATIO_64
        )
        uniform = ((random_bits >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53
        values = last_values - np.cumsum(np.log(uniform), axis=0) / NUM_REGISTERS
        register_indices = set_indices * NUM_REGISTERS + (
            random_bits.view(np.int64) & (NUM_REGISTERS - 1)
        )
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_values = values[-1][active]
        num_draws += len(draw_indices)
    return np.clip(np.floor(1 - np.log(minima / RATE) / math.log(BASE)), 0, 255).astype(
        np.uint8
    )


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(first, second)


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate <= `miss_rate` at `threshold`."""
    widths = range(1, NUM_REGISTERS + 1)
    miss_rates = {
        width: (1 - threshold**width) ** (NUM_REGISTERS // width) for width in widths
    }
    return max(
        (width for width, rate in miss_rates.items() if rate <= miss_rate), default=1
    )


class JointLikelihood:
    """The likelihood of each pair's Jaccard similarity, given both sketches and both set sizes.

    Uses the counts of greater, equal and smaller registers, which are more informative than the
    count of equal registers alone.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        sizes: tuple[np.ndarray, np.ndarray],
    ):
        self._counts = [mask.sum(axis=1) for mask in (first > second, first < second)]
        self._counts.append(NUM_REGISTERS - sum(self._counts))
        self._shares = [size / (sizes[0] + sizes[1]) for size in sizes]
        self.ceiling = np.minimum(*sizes) / np.maximum(*sizes)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood at the given similarity."""
        first, second = self._shares
        p_greater, p_less = (
            -np.log1p(-(fraction - other_fraction * similarity) * (BASE - 1) / BASE)
            / math.log(BASE)
            for fraction, other_fraction in ((first, second), (second, first))
        )
        probabilities = np.maximum([p_greater, p_less, 1 - p_greater - p_less], 1e-300)
        return (self._counts * np.log(probabilities)).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search (the likelihood is unimodal)."""
        low = np.zeros_like(self.ceiling)
        high = self.ceiling
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_at(left) < self.log_at(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Run a likelihood-ratio test with a false negative rate <= `miss_rate` at `threshold`."""
        mle = self.estimate()
        is_plausible = self.log_at(threshold) - self.log_at(mle) >= math.log(miss_rate)
        return (self.ceiling >= threshold - 1e-9) & ((mle >= threshold) | is_plausible)
