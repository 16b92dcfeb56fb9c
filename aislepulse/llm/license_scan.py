"""License text detection by diagonal voting, using only built-in Spark functions.

Each word trigram in a document is joined to its positions in the templates. Copied license text
produces many matches on one diagonal, defined as document position minus template position. An
inserted or deleted word shifts later matches to a neighbouring diagonal, so nearby diagonals are
merged. Each span with enough votes is then verified against its template.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_sort,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    from_json,
    get,
    greatest,
    inline,
    lag,
    length,
    levenshtein,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    row_number,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from aislepulse.llm.frames import prepare_documents, filter_by_ids
from aislepulse.llm.license_templates import TEMPLATES, LicenseTemplate
from aislepulse.scratch import materialize

NGRAM_WORDS = 3

# Minimum fraction of a template's n-grams that must match for a span to become a candidate.
MIN_VOTE_SHARE = 0.3
MIN_SIMILARITY = 0.8
# Broadcast the templates up to this total word count; above it, use a shuffle join.
BROADCAST_WORDS = 500_000

# Words are delimited by non-alphanumeric ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_NORMALIZATION_CHARS = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)

_VOTING_COLUMNS = ("template", "length", "needed", "drift")


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per match: `doc_id`, `label`, `exact`, `start`, `stop` and `similarity`.

    A span covers the zero-based word range [`start`, `stop`). Its similarity is one minus the
    normalised character edit distance. Every occurrence of an exact template is reported. Among
    overlapping fuzzy matches only the best is kept, with ties broken by template order.

    Null and empty texts have no spans, and long texts are not truncated. Rows with a null id are
    dropped, rows with the same id count as one document, and other columns are ignored. Empty
    input returns no rows.
    """
    return _scan(docs, templates, min_similarity)[0]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Aggregate license matches to one row per document. See `find_license_spans` for edge cases.

    `n_words` is the word count and `n_base` the number of exact-template matches, the first and
    last of which start at `first_word` and `last_word`. `base_labels` lists their labels and
    `labels` lists those of all spans. `score` is the highest similarity, or 0 if nothing matched.
    """

    def concat_labels(label: Column) -> Column:
        return array_join(array_sort(collect_set(label)), ",")

    is_exact, (spans, word_counts) = col("exact"), _scan(
        docs, templates, MIN_SIMILARITY
    )
    span_summary = spans.groupBy("doc_id").agg(
        count_if(is_exact).alias("n_base"),
        F.min(when(is_exact, col("start"))).alias("first_word"),
        F.max(when(is_exact, col("start"))).alias("last_word"),
        concat_labels(when(is_exact, col("label"))).alias("base_labels"),
        concat_labels(col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return word_counts.join(span_summary, "doc_id", "left").fillna(defaults)


def _scan(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the spans and each document's `n_words`. Only candidates are tokenised twice."""
    texts = prepare_documents(docs)
    template_df = _build_template_df(docs.sparkSession, templates)
    template_ngrams = template_df.select(
        *_VOTING_COLUMNS, _explode_ngrams("wording", "place")
    )
    if (
        sum(len(_split_words(template.text)) for template in templates)
        <= BROADCAST_WORDS
    ):
        template_df = broadcast(template_df)
        template_ngrams = broadcast(template_ngrams)

    votes = materialize(_count_votes_by_diagonal(texts, template_ngrams))
    candidates = materialize(_merge_diagonals(votes.where(col("template").isNotNull())))
    excerpts = _extract_candidate_words(
        filter_by_ids(texts, candidates), candidates
    ).join(template_df, "template")
    spans = _resolve_overlapping_spans(_verify_spans(excerpts, min_similarity))
    return spans, votes.select("doc_id", "n_words").distinct()


def _split_words(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(*_NORMALIZATION_CHARS)).split(" ")
        if word
    ]


def _build_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a DataFrame of each template's words, minimum votes and maximum diagonal gap."""
    rows = []
    for template_id, (label, text, is_exact, keywords) in enumerate(templates):
        words = _split_words(text)
        n_ngrams = len(words) - NGRAM_WORDS + 1
        if n_ngrams < 1:
            raise ValueError(
                f"the template {text!r} has fewer than {NGRAM_WORDS} words"
            )
        min_votes, max_gap = (
            (n_ngrams, 0)
            if is_exact
            else (n_ngrams * MIN_VOTE_SHARE, min(len(words) // 3, 12))
        )
        rows.append(
            {
                "template": template_id,
                "label": label,
                "exact": is_exact,
                "needed": min_votes,
                "drift": max_gap,
            }
            | {
                "wording": words,
                "length": len(words),
                "key_words": _split_words(keywords),
            }
        )
    schema = (
        "array<struct<template int, label string, exact boolean, needed double, drift int, "
        "wording array<string>, length int, key_words array<string>>>"
    )
    parsed = from_json(lit(json.dumps(rows)), schema)
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _with_words(texts: DataFrame) -> DataFrame:
    words = array_remove(split(translate("text", *_NORMALIZATION_CHARS), " "), "")
    return texts.withColumn("words", words).drop("text")


def _explode_ngrams(words_col: str, position_col: str) -> Column:
    """Return a `select` expression that explodes words into n-gram positions and `gram` hashes.

    An array shorter than one n-gram produces a single row of nulls.
    """

    def hash_ngram(first_word: Column, index: Column) -> Column:
        return xxhash64(
            first_word,
            *(get(words_col, index + offset) for offset in range(1, NGRAM_WORDS)),
        )

    n_ngrams = greatest(size(words_col) - (NGRAM_WORDS - 1), lit(0))
    hashes = transform(F.slice(words_col, 1, n_ngrams), hash_ngram)
    return posexplode_outer(hashes).alias(position_col, "gram")


def _count_votes_by_diagonal(texts: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Count the n-gram matches on each diagonal, with their `low` and `high` template positions.

    Each text's first n-gram is kept even if unmatched, so that every text reports its `n_words`.
    """
    tokenized = _with_words(texts).withColumn("n_words", size("words").cast("long"))
    return (
        tokenized.select("doc_id", "n_words", _explode_ngrams("words", "word"))
        .join(template_ngrams, "gram", "left")
        .where(col("template").isNotNull() | (zeroifnull("word") == 0))
        .withColumn("diagonal", col("word") - col("place"))
        .groupBy("doc_id", "n_words", *_VOTING_COLUMNS, "diagonal")
        .agg(
            count("*").alias("votes"),
            F.min("place").alias("low"),
            F.max("place").alias("high"),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return a span for each band with enough votes."""
    diagonal = col("diagonal")
    window = Window.partitionBy("doc_id", "template").orderBy(diagonal)
    starts_new_band = diagonal - lag(diagonal).over(window) > col("drift")
    return (
        diagonals.withColumn("is_apart", starts_new_band)
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy("doc_id", *_VOTING_COLUMNS, "band")
        .agg(
            F.sum("votes").alias("votes"),
            greatest(min_by(diagonal, struct("low", diagonal)), lit(0)).alias("start"),
            (max_by(diagonal, struct("high", diagonal)) + col("length")).alias("stop"),
        )
        .where(col("votes") >= col("needed"))
    )


def _extract_candidate_words(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the words of each candidate span, tokenising each document only once."""

    def attach_excerpt(span: Column) -> Column:
        return span.withField(
            "quote", F.slice("words", span.start + 1, span.stop - span.start)
        )

    spans = collect_list(struct("template", "start", "stop")).alias("spans")
    spans_by_doc = (
        candidates.where(col("stop") > col("start")).groupBy("doc_id").agg(spans)
    )
    tokenized = _with_words(texts.join(spans_by_doc, "doc_id"))
    return tokenized.select("doc_id", inline(transform("spans", attach_excerpt)))


def _verify_spans(excerpts: DataFrame, min_similarity: float) -> DataFrame:
    """Filter spans by required keywords and similarity, and add the ranking score `merit`."""
    span_text = array_join("quote", " ")
    template_text = array_join("wording", " ")
    max_length = greatest(length(span_text), length(template_text))
    edit_distance = col("edits")
    return (
        excerpts.where(size(array_except("key_words", "quote")) == 0)
        .withColumn(
            "edits",
            when(span_text == template_text, 0).otherwise(
                levenshtein(span_text, template_text)
            ),
        )
        .select(
            "doc_id",
            "template",
            "label",
            "exact",
            col("start").cast("long"),
            (col("start") + size("quote")).cast("long").alias("stop"),
            (1 - edit_distance / max_length).alias("similarity"),
            (max_length - 2 * edit_distance).alias("merit"),
        )
        .where(col("similarity") >= when(col("exact"), 1.0).otherwise(min_similarity))
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all exact-template matches and the best fuzzy match in each overlapping group.

    Related licenses share most of their notice text, so one passage can match several templates.
    """
    position_window = Window.partitionBy("doc_id", "exact").orderBy(
        "start", "template", "stop"
    )
    max_previous_stop = F.max("stop").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_window = Window.partitionBy("doc_id", "exact", "passage")
    rank = row_number().over(overlap_window.orderBy(desc("merit"), "template", "start"))
    return (
        spans.withColumn(
            "is_apart", (col("start") + col("stop")) / 2 > max_previous_stop
        )
        .withColumn("passage", count_if("is_apart").over(position_window))
        .withColumn("rank", rank)
        .where(col("exact") | (col("rank") == 1))
        .select("doc_id", "label", "exact", "start", "stop", "similarity")
    )
