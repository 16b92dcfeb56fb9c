"""Word-level unigram model with add-one smoothing, used as a baseline for other language models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    zeroifnull,
)

from aislepulse.llm.arrays import Ragged, hash_words, look_up
from aislepulse.llm.frames import text_or_empty, prepare_documents
from aislepulse.llm.tasks import Columns, aggregate_text_counts, map_texts
from aislepulse.operators.relational import null_safe_join
from aislepulse.scratch import materialize

# Maximum number of most frequent words to broadcast, at 16 bytes each.
COMMON_WORDS = 500_000

# Sentinel in the 64-bit word hash space for the EOS token appended to every text.
_END_TOKEN = np.int64(0)


def compute_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Compute each document's `n_tokens`, in-vocabulary `n_known` and log10 probability `base_score`.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an EOS token. The model
    counts all `train_tokens` tokens in `train_docs`. Common words use a broadcast lookup and only
    rare words are joined with their counts, so frequent words never become hot join keys.

    Null or empty texts contain only the EOS token; long texts are not truncated. Rows without an id
    are dropped, the rest are deduplicated by id, and other columns are ignored. Empty input
    produces no rows.
    """
    train_docs = train_docs.select(text_or_empty().alias("text"))
    counts = materialize(aggregate_text_counts(train_docs, _count_tokens, "token long"))
    frequency_buckets = counts.groupBy(floor(log2("count")).alias("magnitude")).agg(
        F.min("count").alias("least"),
        count("*").alias("types"),
        F.sum("count").alias("tokens"),
    )
    n_types, n_tokens, cutoff = 0, 0, np.inf
    for row in sorted(frequency_buckets.collect(), reverse=True):
        n_types = n_types + row.types
        n_tokens = n_tokens + row.tokens
        cutoff = row.least if n_types <= max_common_words else cutoff

    is_common = col("count") >= float(cutoff)
    common_scores = materialize(
        _score_common_words(prepare_documents(docs), counts.where(is_common))
    )
    rare_tokens = common_scores.select("doc_id", explode("rare").alias("token"))
    rare_scores = (
        null_safe_join(rare_tokens, counts.where(~is_common), ["token"])
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_sum")
        )
    )
    log_counts = col("common_sum") + zeroifnull("rare_sum")
    return common_scores.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * np.log10(n_tokens + n_types + 1)).alias(
            "base_score"
        ),
    )


def _tokenize(texts: pa.Array) -> Ragged:
    word_hashes = hash_words(texts)
    return Ragged(word_hashes.values.view(np.int64), word_hashes.offsets).with_last(
        _END_TOKEN
    )


def _count_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
    tokens, counts = np.unique(_tokenize(batch["text"]).values, return_counts=True)
    yield {"token": tokens, "count": counts}


def _score_common_words(docs: DataFrame, common_counts: DataFrame) -> DataFrame:
    table = common_counts.toArrow().sort_by("token")
    lookup = table["token"].to_numpy(), np.log10(table["count"].to_numpy() + 1)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        tokens = _tokenize(batch["text"])
        unique_tokens, inverse_indices = np.unique(tokens.values, return_inverse=True)
        log_counts = look_up(*broadcast_lookup.value, unique_tokens, 0)[inverse_indices]
        rare_tokens = tokens.where(log_counts == 0)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.lengths,
            "n_common": tokens.lengths - rare_tokens.lengths,
            "common_sum": Ragged(log_counts, tokens.offsets).sums(),
            "rare": rare_tokens.to_arrow(),
        }

    schema = (
        "doc_id long, n_tokens long, n_common long, common_sum double, rare array<long>"
    )
    return map_texts(docs, score_batch, schema)
