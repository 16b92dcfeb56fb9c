"""Detect benchmark items, including edited or paraphrased ones, in training documents.

Every corpus passage is compared with the benchmark passages in a latent semantic space. Candidates
are then verified by word-level longest common subsequence (LCS). If the overlap is only moderate,
the item's answer must also appear nearby. The corpus is scanned, never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from aislepulse.llm.arrays import Ragged
from aislepulse.llm.frames import (
    deduplicate_by_id,
    text_or_empty,
    prepare_documents,
    exclude_by_ids,
)
from aislepulse.llm.latent_space import (
    HALF_PASSAGE_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_space,
    compute_idf,
    hash_normalized_words,
)
from aislepulse.llm.tasks import Columns, map_texts
from aislepulse.operators.relational import create_small_dataframe, stack
from aislepulse.scratch import materialize

# Shorter passages are too weak a signal unless they match verbatim.
MIN_FUZZY_MATCH_WORDS = 10
# Shorter items occur in many texts by chance, so they must match the entire text.
MIN_EXACT_MATCH_WORDS = 3
# An item without an answer is a completion task; this many trailing words serve as its answer.
CLOSING_WORDS = 3

_PASSAGE_BATCH_SIZE = 512
_FITS_PER_CORE = 4
_MATCH_FIELDS = ("doc_id", "item_id", "word", "cosine", "overlap", "has_answer")


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and resource limits for decontamination.

    A passage is a candidate if it reaches `candidate_share` of a verbatim copy's cosine similarity.
    It matches if it contains `min_overlap` of an item's passage in order, or
    `min_overlap_with_answer` along with the answer, or `min_quote` consecutive words.

    The latent space has `rank` dimensions and is fitted on the items and all corpus passages, with
    at most `fit_passages` in memory per task. Items are processed in blocks of `block_bytes`, which
    bounds the data collected and broadcast: each block is released before the next is loaded.
    """

    candidate_share: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.45
    min_quote: int = 13
    rank: int = 192
    fit_passages: int = 50_000
    block_bytes: int = 1 << 20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair where the document contains the item.

    The benchmark has `item_id`, `text` and an optional `answer`. Each row describes the best
    matching passage (the earliest on ties): its starting `word` offset, latent `cosine`, `overlap`
    and `has_answer`. Matching ignores case and ASCII punctuation. An item of one or two words must
    match the entire text.

    Null and empty texts on either side never match, and long texts are searched in full. Rows with
    a null id are dropped, duplicate document or item ids are deduplicated, other columns are
    ignored, and empty input on either side returns no rows.
    """
    spark = docs.sparkSession
    texts = prepare_documents(docs)
    field_types = (
        "long",
        dict(benchmark.dtypes)["item_id"],
        "long",
        "double",
        "double",
        "boolean",
    )
    schema = ", ".join(map(" ".join, zip(_MATCH_FIELDS, field_types)))
    idf, n_passages = compute_idf(texts)
    # Each fit task emits a full matrix, so scale the partition count with cores, not corpus size.
    corpus = texts.select("text").coalesce(
        _FITS_PER_CORE * spark.sparkContext.defaultParallelism
    )

    def search_block(items: list[Row]) -> DataFrame:
        words = hash_normalized_words(pa.array([item.text for item in items]))
        passages = Passages.of(words)
        # Cap the corpus's total weight at that of the items so it does not dominate the fit.
        corpus_weight = math.sqrt(min(1, len(passages.first) / max(n_passages, 1)))
        training_df = stack(
            create_small_dataframe(
                spark,
                [(item.text, 1.0) for item in items],
                "text string, weight double",
            ),
            corpus.withColumn("weight", lit(corpus_weight)),
        )
        terms = passages.halves.ravel()
        space = fit_space(
            training_df, idf, terms, config.rank, at_once=config.fit_passages
        )
        index = spark.sparkContext.broadcast(
            _Index.of(items, words, passages, space, config)
        )
        matches = materialize(
            map_texts(texts, lambda batch: index.value.search(batch), schema)
        )
        index.destroy()
        return matches

    results = [
        search_block(items)
        for items in _iter_benchmark_blocks(benchmark, config.block_bytes)
    ]
    return stack(create_small_dataframe(spark, [], schema), *results)


def summarize_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Aggregate matches to one row per document. See `find_benchmark_matches` for edge cases.

    A `contaminated` document contains `n_items` items. `item_id`, `overlap` and `cosine` describe
    the match with the highest overlap, with ties broken by the greatest item id.
    """
    best_match = F.max(struct("overlap", "item_id", "cosine")).alias("closest")
    matches = find_benchmark_matches(docs, benchmark, config)
    match_stats = matches.groupBy("doc_id").agg(count("*").alias("n_items"), best_match)
    all_docs = (
        prepare_documents(docs).select("doc_id").join(match_stats, "doc_id", "left")
    )
    return all_docs.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "closest.item_id",
        zeroifnull("closest.overlap").alias("overlap"),
        "closest.cosine",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents flagged by `find_benchmark_matches`, preserving all columns."""
    return exclude_by_ids(
        deduplicate_by_id(docs), find_benchmark_matches(docs, benchmark, config)
    )


def max_windowed_lcs_length(
    pattern: Sequence[int], words: Sequence[int], window_size: int
) -> int:
    """Return the maximum LCS length between `pattern` and any `window_size` consecutive `words`."""
    masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << position
    match_masks = [masks.get(word, 0) for word in words]
    best = 0
    upper_bound = _lcs_length(match_masks, len(pattern))
    for start in (position for position, mask in enumerate(match_masks) if mask):
        best = max(
            best, _lcs_length(match_masks[start : start + window_size], len(pattern))
        )
        if best == upper_bound:
            break
    return best


def _lcs_length(match_masks: list[int], length: int) -> int:
    """Compute the LCS length with the bit-parallel algorithm of Crochemore et al. (2001)."""
    unmatched = full_mask = (1 << length) - 1
    for mask in filter(None, match_masks):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return length - unmatched.bit_count()


def _runs(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield blocks of items with at least one word, ending each once it reaches `block_bytes`."""
    answer = (
        col("answer").cast("string") if "answer" in benchmark.columns else lit(None)
    )
    items = benchmark.select(
        "item_id",
        text_or_empty().alias("text"),
        coalesce(answer, lit("")).alias("answer"),
    )
    items = deduplicate_by_id(items, "item_id").where(
        col("text").rlike(r"[^\s\p{Punct}]")
    )
    block, n_bytes = [], 0
    for item in items.orderBy("item_id").toLocalIterator():
        block.append(item)
        n_bytes += len(item.text.encode()) + len(item.answer.encode())
        if n_bytes >= block_bytes:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


class _Query(NamedTuple):
    """An item's passage, its answer, and the word count from passage start to item end."""

    item_id: object
    words: list[int]
    answer: bytes
    words_to_end: int


class _Index(NamedTuple):
    """A search index over one block of benchmark items, broadcast to the executors."""

    queries: list[_Query]
    directions: np.ndarray
    lengths: np.ndarray
    space: LatentSpace
    settings: DecontaminationConfig

    @classmethod
    def of(
        cls,
        items: list[Row],
        words: Ragged,
        passages: Passages,
        space: LatentSpace,
        config: DecontaminationConfig,
    ) -> "_Index":
        texts = list(words.rows())
        answers = list(
            hash_normalized_words(pa.array([item.answer for item in items])).rows()
        )
        queries = []
        for row, start in zip(passages.text.tolist(), passages.word.tolist()):
            answer = answers[row] if len(answers[row]) else texts[row][-CLOSING_WORDS:]
            passage = texts[row][start : start + PASSAGE_WORDS]
            words_to_end = len(texts[row]) - start
            queries.append(
                _Query(
                    items[row].item_id, passage.tolist(), answer.tobytes(), words_to_end
                )
            )
        vectors = space.embed(passages)
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
        return cls(
            queries, np.ascontiguousarray(vectors.T / norms), norms, space, config
        )

    def search(self, batch: pa.RecordBatch) -> Columns:
        """Return the best match for each document and item in a batch."""
        words = hash_normalized_words(batch["text"])
        doc_ids = batch["doc_id"].to_pylist()
        texts, matches = list(words.rows()), {}
        for row, start, query, cosine in self._candidates(Passages.of(words)):
            key = doc_ids[row], query.item_id
            best_overlap = matches[key]["overlap"] if key in matches else 0
            if best_overlap == 1:
                continue
            overlap, has_answer = self._check(query, texts[row], start)
            if overlap > best_overlap:
                matches[key] = dict(
                    zip(_MATCH_FIELDS, (*key, start, cosine, overlap, has_answer))
                )
        return {
            name: [match[name] for match in matches.values()] for name in _MATCH_FIELDS
        }

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, _Query, float]]:
        """Yield the text index, word offset, query and cosine of each candidate passage pair.

        A copy of a query surrounded by unrelated words has cosine |query| / |passage|. Thresholding
        relative to that value, rather than 1, keeps short items detectable in full-length passages.
        """
        thresholds = self.settings.candidate_share * self.lengths
        for batch in passages.runs(_PASSAGE_BATCH_SIZE):
            vectors = self.space.embed(batch)
            projections = vectors @ self.directions
            rows, columns = np.divmod(
                np.flatnonzero(projections >= thresholds), len(thresholds)
            )
            cosines = projections[rows, columns] / np.linalg.norm(vectors[rows], axis=1)
            queries = map(self.queries.__getitem__, columns)
            yield from zip(
                batch.text[rows], batch.word[rows].tolist(), queries, cosines.tolist()
            )

    def _check(self, query: _Query, text: np.ndarray, start: int) -> tuple[float, bool]:
        """Return the overlap around a passage (0 if too low) and whether the answer is nearby."""
        n_words = len(query.words)
        context_start = max(0, start - HALF_PASSAGE_WORDS)
        if n_words < MIN_EXACT_MATCH_WORDS and len(text) > n_words:
            return 0, False
        answer_end = (
            start + 2 * PASSAGE_WORDS + query.words_to_end + len(query.answer) // 8
        )
        has_answer = query.answer in text[context_start:answer_end].tobytes()
        if n_words < MIN_FUZZY_MATCH_WORDS:
            threshold, window_size = 1, n_words
        elif has_answer:
            threshold = self.settings.min_overlap_with_answer
            window_size = n_words + n_words // 2
        else:
            threshold = self.settings.min_overlap
            window_size = n_words + n_words // 2
        context = text[
            context_start : start + PASSAGE_WORDS + HALF_PASSAGE_WORDS
        ].tolist()
        context_words = set(context)
        n_present = sum(word in context_words for word in query.words)
        ngram_size = self.settings.min_quote
        if n_present >= ngram_size and not _runs(query.words, ngram_size).isdisjoint(
            _runs(context, ngram_size)
        ):
            threshold = 0
        if n_present / n_words < threshold:
            return 0, has_answer
        overlap = max_windowed_lcs_length(query.words, context, window_size) / n_words
        return overlap if overlap >= threshold else 0, has_answer
