"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), estimated with Spark.

Text is normalized to lowercase letters and marks; each run of other characters becomes one boundary
symbol. Symbols take 16 bits, so a 4-gram packs into 64 bits with its last symbol in the high bits.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, log2, shiftrightunsigned, when

from aislepulse.llm.arrays import (
    Ragged,
    distinct_values,
    look_up,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from aislepulse.operators.relational import create_small_dataframe, stack
from aislepulse.scratch import materialize

ORDER = 4
SYMBOL_BITS = 16

_BOUNDARY_SYMBOL = ord(" ")
_MAX_LETTER_CODE_POINT = 0x3FFFF
_SURROGATES = range(0xD800, 0xE000)
_DISCOUNT_RANGE = (0.1, 0.9)


class CharacterModel(NamedTuple):
    """One language's model, stored as two sorted hash arrays and their associated values.

    An n-gram's probability is its discounted probability (`shares`) plus its context's backoff
    weight times the probability of the n-gram without its first symbol.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


def extract_char_ngrams(texts: pa.Array) -> Ragged:
    """Return the n-gram ending at each symbol, padding both ends of each text with boundaries."""
    padded = [f"{' ' * (ORDER - 1)}{text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    symbols = Ragged(
        _build_symbol_table().take(code_points),
        lengths_to_offsets([len(text) for text in padded]),
    )
    padding = np.full(len(padded), ORDER - 1)

    keep_mask = symbols.values != _BOUNDARY_SYMBOL
    keep_mask[1:] |= symbols.values[:-1] != _BOUNDARY_SYMBOL
    keep_mask[concat_ranges(symbols.offsets[:-1], padding)] = True
    symbols = symbols.where(keep_mask)

    data = np.concatenate([np.zeros(ORDER - 1, "<u2"), symbols.values])
    ngrams = np.ndarray(len(symbols.values), "<u8", data, strides=2)
    is_scored = np.ones(len(ngrams), bool)
    is_scored[concat_ranges(symbols.offsets[:-1], padding)] = False
    return Ragged(ngrams[is_scored], lengths_to_offsets(symbols.lengths - padding))


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the surprisal in bits of each n-gram's last symbol given its context."""
    lookup_keys = []
    for order in range(1, ORDER + 1):
        suffixes = ngrams >> np.uint64(SYMBOL_BITS * (ORDER - order))
        # Lookups are several times faster when the hashes are sorted.
        lookup_keys.append(
            [
                distinct_values(hashes)
                for hashes in _hash_ngrams(suffixes, np.uint64(order))
            ]
        )
    for model in models:
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for (ngram_hashes, ngram_indices), (
            context_hashes,
            context_indices,
        ) in lookup_keys:
            probability *= look_up(model.contexts, model.backoffs, context_hashes, 1)[
                context_indices
            ]
            probability += look_up(model.grams, model.shares, ngram_hashes, 0)[
                ngram_indices
            ]
        yield -np.log2(probability)


def estimate_models(counts: DataFrame, max_ngrams: int) -> dict[str, CharacterModel]:
    """Estimate one model per `lang` from the `gram` and `count` columns, sorted by language.

    All counts contribute to the estimate. The models hold at most `max_ngrams` n-grams in total;
    beyond that, each language's rarest are pruned and their probability mass goes to lower orders.
    """
    return dict(
        estimate_variants(counts.withColumn("variant", lit(0)), max_ngrams)
    ).get(0, {})


def estimate_variants(
    counts: DataFrame, max_ngrams: int
) -> Iterator[tuple[int, dict[str, CharacterModel]]]:
    """Yield each `variant` in ascending order with its models (see `estimate_models`).

    Spark estimates all variants together. Their models are collected one variant at a time.
    """
    model_keys = ["variant", "lang"]
    levels = [
        materialize(
            counts.select(*model_keys, "gram", "count", lit(ORDER).alias("order"))
        )
    ]
    for order in range(ORDER - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct preceding symbols.
        suffix = shiftrightunsigned("gram", SYMBOL_BITS).alias("gram")
        levels.append(
            levels[-1]
            .groupBy(*model_keys, suffix)
            .count()
            .withColumn("order", lit(order))
        )
    context = expr(f"gram & (shiftleft(1L, {SYMBOL_BITS} * (`order` - 1)) - 1)")
    ngrams = materialize(stack(*levels).withColumn("context", context))

    count = col("count")
    count_bucket = when(count < 4, count).otherwise(
        F.pow(2, floor(log2(count))).cast("long")
    )
    by_bucket = ngrams.groupBy(*model_keys, "order", count_bucket.alias("least"))
    histograms = defaultdict(list)
    for row in by_bucket.agg(F.count("*").alias("grams")).collect():
        histograms[row.variant].append(row)
    cutoffs = {
        variant: _compute_count_cutoffs(rows, max_ngrams)
        for variant, rows in histograms.items()
    }
    cutoff_table = create_small_dataframe(
        ngrams.sparkSession,
        [
            (variant, *cutoff)
            for variant in cutoffs
            for cutoff in cutoffs[variant].items()
        ],
        "variant int, lang string, cutoff double",
    )

    context_keys = [*model_keys, "order", "context"]
    totals = ngrams.groupBy(*context_keys).agg(F.sum(count).alias("total"))
    frequent = ngrams.join(cutoff_table, model_keys).where(count >= col("cutoff"))
    # The totals look small on disk, but across all variants they are too large to broadcast.
    frequent = materialize(frequent.join(totals.hint("merge"), context_keys))
    for variant in sorted(histograms):
        variant_ngrams = frequent.where(col("variant") == variant)
        table = variant_ngrams.select(
            "lang", "order", "gram", "count", "total"
        ).toArrow()
        counts_of_counts = {
            (row.lang, row.order, row.least): row.grams for row in histograms[variant]
        }
        models = {
            lang: _build_model(
                table.filter(pc.equal(table["lang"], lang)),
                _estimate_discounts(counts_of_counts, lang),
            )
            for lang in sorted(cutoffs[variant])
        }
        yield variant, models


def _compute_count_cutoffs(histogram: list[Row], max_ngrams: int) -> dict[str, float]:
    """Return the lowest count cutoff that fits each language in an equal share of `max_ngrams`."""
    by_language = defaultdict(lambda: defaultdict(int))
    for row in histogram:
        by_language[row.lang][row.least] += row.grams
    cutoffs = dict.fromkeys(by_language, np.inf)
    for lang, bucket_sizes in by_language.items():
        budget = max_ngrams // len(by_language)
        for min_count in sorted(bucket_sizes, reverse=True):
            if (budget := budget - bucket_sizes[min_count]) >= 0:
                cutoffs[lang] = float(min_count)
    return cutoffs


def _estimate_discounts(counts_of_counts: dict[tuple, int], lang: str) -> np.ndarray:
    """Estimate each order's discount from the number of n-grams with counts of one and two."""
    n1, n2 = (
        np.array(
            [
                counts_of_counts.get((lang, order, count), 0)
                for order in range(ORDER + 1)
            ]
        )
        for count in (1, 2)
    )
    return np.clip((n1 + 1) / (n1 + 2 * n2 + 2), *_DISCOUNT_RANGE)


def _build_model(table: pa.Table, discounts: np.ndarray) -> CharacterModel:
    order, ngram, count, total = (
        table[name].to_numpy() for name in table.column_names[1:]
    )
    ngram_hashes, context_hashes = _hash_ngrams(
        ngram.view(np.uint64), order.astype(np.uint64)
    )
    sort_indices = np.argsort(ngram_hashes)
    discounted_probs = ((count - discounts[order]) / total)[sort_indices]
    contexts, context_indices = np.unique(
        context_hashes[sort_indices], return_inverse=True
    )
    backoffs = 1 - np.bincount(context_indices, discounted_probs, len(contexts)).astype(
        np.float64
    )
    return CharacterModel(
        ngram_hashes[sort_indices],
        discounted_probs.astype(np.float32),
        contexts,
        backoffs.astype(np.float32),
    )


def _hash_ngrams(
    ngrams: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of n-grams of the given `order` and of their contexts."""
    one = np.uint64(1)
    contexts = ngrams & ((one << SYMBOL_BITS * (order - one)) - one)
    return mix64(ngrams) + order, mix64(contexts) + order


@cache
def _build_symbol_table() -> np.ndarray:
    """Map code points to symbols. Rare letters beyond 16 bits share the unused surrogate range."""
    table = np.full(sys.maxunicode + 1, _BOUNDARY_SYMBOL, "<u2")
    for character in map(chr, range(_MAX_LETTER_CODE_POINT + 1)):
        if unicodedata.category(character)[0] in "LM":
            code_point = ord(character.lower()[0])
            is_bmp = code_point < 1 << SYMBOL_BITS
            table[ord(character)] = (
                code_point if is_bmp else _SURROGATES[code_point % len(_SURROGATES)]
            )
    return table
