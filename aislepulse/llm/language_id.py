"""Language identification by minimum cross-entropy over character n-gram models.

A text in an unseen language still has a best-scoring model, but with a high cross-entropy. Each
language therefore gets a rejection threshold, calibrated by cross-validation on all labelled texts.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    percentile,
    pmod,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from aislepulse.llm.arrays import Ragged, distinct_values
from aislepulse.llm.frames import (
    deduplicate_by_id,
    text_or_empty,
    prepare_documents,
    exclude_by_ids,
)
from aislepulse.llm.kneser_ney import (
    CharacterModel,
    extract_char_ngrams,
    estimate_variants,
    compute_surprisals,
)
from aislepulse.llm.tasks import (
    Batches,
    Columns,
    aggregate_text_counts,
    map_partitions,
    map_texts,
    iter_text_slices,
)
from aislepulse.operators.relational import stack
from aislepulse.scratch import materialize

UNDETERMINED = "und"

# Maximum n-grams across all models, at up to 24 bytes each. Bounds the broadcast size.
MAX_NGRAMS = 2_000_000
# Number of cross-validation folds. Each fold is scored by models trained on the others.
CALIBRATION_FOLDS = 10
# Sampling noise shifts the cross-entropy of n symbols by up to CHANCE_BITS / sqrt(n) bits.
CHANCE_BITS = 6.0

_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double, rejected boolean, "
    "cross_entropy double, rival_entropy double, n_symbols long"
)


class LanguageIdentifier(NamedTuple):
    """Per-language character models and their rejection thresholds in bits per symbol."""

    models: dict[str, CharacterModel]
    limits: dict[str, float]


def fit_language_identifier(
    labelled_docs: DataFrame, rejection_rate: float = 0.001, max_grams: int = MAX_NGRAMS
) -> LanguageIdentifier:
    """Train on the full `text` of every row that contains a letter and has a non-null `lang`.

    The same texts calibrate the rejection thresholds using out-of-fold scores. A language whose
    texts all fall in one fold, such as one with a single text, cannot be scored out of fold and
    may get no threshold.

    A threshold rejects at most `rejection_rate` of the calibration texts. It is also never below
    the midpoint of their cross-entropies under the best and runner-up models, where the runner-up
    approximates how a related but unseen language would score.
    """
    examples = labelled_docs.select(
        text_or_empty().alias("text"), col("lang").cast("string")
    )
    examples = examples.where(col("lang").isNotNull() & _has_letter())
    # Assign folds by content hash so that duplicate texts cannot leak across folds.
    fold = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) + 1
    examples = examples.withColumn("fold", fold)
    # Texts with the same fold and language share most n-grams, so sort to count them together.
    sorted_examples = examples.sortWithinPartitions("fold", "lang")
    counts = aggregate_text_counts(
        sorted_examples, _count_ngrams, "lang string, fold long, gram long"
    )

    variants = estimate_variants(_build_cross_validation_counts(counts), max_grams)
    _, models = next(variants, (0, {}))
    scores = [
        _score_held_out_folds(examples, fold_models)
        for fold_models in _batch_fold_models(variants, max_grams)
    ]
    return LanguageIdentifier(
        models, _limits(stack(*scores), rejection_rate) if scores else {}
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `lang_pred` and a `rejected` flag for each document, based only on its full text.

    `cross_entropy` and `rival_entropy` are the bits per symbol under the best and runner-up models,
    and `score`, from 0 to 1, is the tempered posterior of the predicted language. Ties are broken
    alphabetically by language. A text that is null, empty or has no letters is `und` with score 0,
    and rejected. If the identifier has no models, all other texts are also `und`, but not rejected.

    Rows with a null id are dropped, rows with the same id count as one document, and other columns
    are ignored. Empty input returns no rows.
    """
    return _predict(prepare_documents(docs), identifier)


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the documents rejected by `identify_languages`, preserving all columns."""
    return exclude_by_ids(
        deduplicate_by_id(docs), identify_languages(docs, identifier).where("rejected")
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
    ngrams_by_key = defaultdict(list)
    keys = zip(batch["lang"].to_pylist(), batch["fold"].to_pylist())
    for key, ngrams in zip(keys, extract_char_ngrams(batch["text"]).rows()):
        ngrams_by_key[key].append(ngrams)
    for (lang, fold), ngram_arrays in ngrams_by_key.items():
        ngrams, counts = np.unique(np.concatenate(ngram_arrays), return_counts=True)
        yield {
            "lang": pa.repeat(lang, len(ngrams)),
            "fold": pa.repeat(fold, len(ngrams)),
            "gram": ngrams.view(np.int64),
            "count": counts,
        }


def _build_cross_validation_counts(counts: DataFrame) -> DataFrame:
    """Sum the n-gram counts for each `variant`: the held-out fold, or 0 for the full dataset."""
    variant_sums = [
        F.sum(when(col("fold") != held_out_fold, col("count")))
        for held_out_fold in range(CALIBRATION_FOLDS + 1)
    ]
    totals = counts.groupBy("lang", "gram").agg(array(*variant_sums).alias("sums"))
    return totals.select(
        "lang", "gram", posexplode("sums").alias("variant", "count")
    ).dropna()


def _batch_fold_models(
    variants: Iterator[tuple[int, dict[str, CharacterModel]]], max_grams: int
) -> Iterator[dict[int, LanguageIdentifier]]:
    """Yield the per-fold models in batches of at most `max_grams` n-grams in total."""
    fold_models, total_ngrams = {}, 0
    for fold, models in variants:
        n_ngrams = sum(len(model.grams) for model in models.values())
        if fold_models and total_ngrams + n_ngrams > max_grams:
            yield fold_models
            fold_models, total_ngrams = {}, 0
        fold_models[fold] = LanguageIdentifier(models, {})
        total_ngrams += n_ngrams
    if fold_models:
        yield fold_models


def _score_held_out_folds(
    examples: DataFrame, fold_models: dict[int, LanguageIdentifier]
) -> DataFrame:
    """Materialize the out-of-fold predictions, then destroy the model broadcast."""
    broadcast_models = examples.sparkSession.sparkContext.broadcast(fold_models)

    def score_partition(batches: Batches) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            for fold in pc.unique(batch["fold"]).to_pylist():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                yield _predict_slice(fold_batch, broadcast_models.value[fold])

    # Skip texts whose language has no model for their fold: they would inflate another threshold.
    has_model = lit(False)
    for fold, identifier in fold_models.items():
        has_model |= (col("fold") == fold) & col("lang").isin([*identifier.models])
    texts = examples.where(has_model).select(
        lit(0).cast("long").alias("doc_id"), "text", "fold"
    )
    scores = materialize(
        map_partitions(
            texts.sortWithinPartitions("fold"), score_partition, _PREDICTION_SCHEMA
        )
    )
    broadcast_models.destroy()
    return scores


def _predict(texts: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    broadcast_identifier = texts.sparkSession.sparkContext.broadcast(identifier)
    return map_texts(
        texts,
        lambda batch: _predict_slice(batch, broadcast_identifier.value),
        _PREDICTION_SCHEMA,
    )


def _predict_slice(batch: pa.RecordBatch, identifier: LanguageIdentifier) -> Columns:
    ngrams = extract_char_ngrams(batch["text"])
    n_symbols = np.maximum(ngrams.lengths, 1)
    unique_ngrams, inverse_indices = distinct_values(ngrams.values)
    languages = [*identifier.models] or [UNDETERMINED]
    entropies = np.zeros((len(languages), len(batch)))
    for lang_index, surprisals in enumerate(
        compute_surprisals([*identifier.models.values()], unique_ngrams)
    ):
        entropies[lang_index] = (
            Ragged(surprisals.take(inverse_indices), ngrams.offsets).sums() / n_symbols
        )

    best_indices = entropies.argmin(axis=0)
    sorted_entropies = np.sort(entropies, axis=0)
    # Symbols are strongly correlated, so scale the evidence by sqrt(n) rather than n.
    posterior = 1 / np.exp2(
        (sorted_entropies[0] - sorted_entropies) * np.sqrt(n_symbols)
    ).sum(axis=0)
    thresholds = np.array([identifier.limits.get(lang, np.inf) for lang in languages])
    exceeds_threshold = (
        sorted_entropies[0] - CHANCE_BITS / np.sqrt(n_symbols)
        > thresholds[best_indices]
    )
    has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
        zero_copy_only=False
    )
    has_prediction = has_letter & bool(identifier.models)
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": [
            languages[i] if is_valid else UNDETERMINED
            for i, is_valid in zip(best_indices, has_prediction)
        ],
        "score": posterior * has_prediction,
        "rejected": ~has_letter | exceeds_threshold,
        "cross_entropy": pa.array(sorted_entropies[0], mask=~has_prediction),
        "rival_entropy": pa.array(
            sorted_entropies[:2][-1], mask=~has_prediction | (len(languages) < 2)
        ),
        "n_symbols": ngrams.lengths,
    }


def _limits(predictions: DataFrame, rejection_rate: float) -> dict[str, float]:
    """Compute the rejection threshold for each predicted language.

    Values are rounded up to keep the percentile aggregation small.
    """
    entropy = col("cross_entropy")
    adjusted_entropy = ceil((entropy - CHANCE_BITS / sqrt("n_symbols")) * 100) / 100
    midpoint = avg((entropy + coalesce("rival_entropy", 2 * entropy)) / 2)
    threshold = greatest(
        percentile(adjusted_entropy, 1 - rejection_rate), F.round(midpoint, 2)
    )
    return dict(
        predictions.where(entropy.isNotNull())
        .groupBy("lang_pred")
        .agg(threshold)
        .collect()
    )
