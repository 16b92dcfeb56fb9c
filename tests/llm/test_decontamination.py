"""Tests that decontamination detects injected synthetic benchmark items without false positives."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from aislepulse.llm.decontamination import (
    DecontaminationConfig,
    find_benchmark_matches,
    max_windowed_lcs_length,
    summarize_contamination,
)
from aislepulse.llm.latent_space import (
    Passages,
    fit_space,
    compute_idf,
    hash_normalized_words,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_document,
    create_documents_df,
    replace_words,
    generate_text,
    get_texts_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

BENCHMARK_ITEMS = {
    item_id: generate_text(("item", item_id), 15 + item_id % 60)
    for item_id in range(300)
}
EDGE_CASE_ITEMS = [
    (900, None),
    (901, ""),
    (902, "?!"),
    (None, generate_text("nameless", 20)),
    (0, BENCHMARK_ITEMS[0]),
]


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "item_id bigint, text string")
    )


def make_contaminated_document(doc_id, passage):
    prefix = generate_text(("before", doc_id), doc_id % 50)
    suffix = generate_text(("after", doc_id), doc_id % 37)
    return make_document(doc_id, f"{prefix} {passage} {suffix}")


def paraphrase_item(item_id):
    """Return a benchmark item's text with a fifth of its words replaced and a few inserted."""
    rng = random.Random(item_id)
    n_words = len(BENCHMARK_ITEMS[item_id].split())
    words = replace_words(
        BENCHMARK_ITEMS[item_id], rng.sample(range(n_words), n_words // 5), item_id
    ).split()
    for _ in range(n_words // 10):
        words.insert(rng.randrange(n_words), "indeed")
    return " ".join(words)


def compute_lcs_length(left, right):
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        prev_lengths = list(lengths)
        for j, right_word in enumerate(right, start=1):
            longest = max(prev_lengths[j], lengths[j - 1])
            lengths[j] = prev_lengths[j - 1] + 1 if left_word == right_word else longest
    return lengths[-1]


@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2, st.integers(1, 14))
@settings(deadline=None, database=None)
def test_windowed_lcs_matches_dynamic_programming_reference(query, words, window_size):
    lengths = [
        compute_lcs_length(query, words[start:][:window_size])
        for start in range(len(words) + 1)
    ]
    assert max_windowed_lcs_length(query, words, window_size) == max(lengths)


def test_distributed_svd_matches_exact_svd(spark):
    texts = [
        f"{generate_text(i % 5, 28)} {generate_text(('own', i), 4)}" for i in range(60)
    ]
    docs_df = create_documents_df(
        spark, [make_document(*pair) for pair in enumerate(texts)]
    )
    idf, n_passages = compute_idf(docs_df)
    passages = Passages.of(hash_normalized_words(pa.array(texts)))
    space = fit_space(
        docs_df.withColumn("weight", lit(1.0)), idf, passages.halves.ravel(), 5, 1
    )

    terms = np.unique(passages.halves)
    tfidf = (passages.halves.reshape(60, -1, 1) == terms).sum(axis=1) * idf[terms]
    row_norms = np.linalg.norm(tfidf, axis=1, keepdims=True)
    singular_values = np.linalg.norm(space.embed(passages) / row_norms, axis=0)
    assert n_passages == 60
    assert singular_values == pytest.approx(
        np.linalg.svdvals(tfidf / row_norms)[:5], rel=1e-3
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 60_000], ids=["one block", "two blocks"]
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, block_bytes):
    rows = [
        make_contaminated_document(n, item.title().replace(" ", ",\n"))
        for n, item in BENCHMARK_ITEMS.items()
    ]
    rows += [
        make_contaminated_document(1_000 + i, paraphrase_item(i))
        for i in BENCHMARK_ITEMS
    ]
    rows += [
        make_contaminated_document(2_000 + i, BENCHMARK_ITEMS[0]) for i in range(600)
    ]
    rows += [
        make_document(3_000, f"{generate_text('far', 60_000)} {BENCHMARK_ITEMS[7]}")
    ]
    expected_matches = {(n + base, n) for n in BENCHMARK_ITEMS for base in (0, 1_000)}
    expected_matches |= {(2_000 + i, 0) for i in range(600)} | {(3_000, 7)}
    rows += [
        make_contaminated_document(4_000 + n, " ".join(reversed(item.split())))
        for n, item in BENCHMARK_ITEMS.items()
    ]
    rows += [
        make_contaminated_document(5_000 + n, " ".join(item.split()[2:8]))
        for n, item in BENCHMARK_ITEMS.items()
    ]

    docs_df = create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    benchmark_df = create_benchmark_df(
        spark, [*BENCHMARK_ITEMS.items(), *EDGE_CASE_ITEMS]
    )
    config = DecontaminationConfig(fit_passages=999, block_bytes=block_bytes)
    matches_df = find_benchmark_matches(docs_df, benchmark_df, config)
    assert collect_sorted_rows(matches_df.select("doc_id", "item_id")) == sorted(
        expected_matches
    )


def test_partial_match_requires_answer_or_long_quote(spark):
    question = generate_text("question", 30)
    paraphrase = replace_words(question, range(0, 26, 2), "loose")
    rows = [
        make_contaminated_document(1, f"{paraphrase} Answer: 42 Zebras!"),
        make_contaminated_document(2, f"{paraphrase} Answer: 7 lions"),
    ]
    rows += [
        make_contaminated_document(3, "who painted it"),
        make_contaminated_document(4, "who then painted it"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows += [
        make_contaminated_document(n_words, " ".join(question.split()[4:][:n_words]))
        for n_words in (12, 13)
    ]
    items = [("q1", question, "42 zebras"), ("q2", "Who painted it?", None)]
    benchmark_df = create_df(spark, items, "item_id string, text string, answer string")

    summaries = collect_by_id(
        summarize_contamination(create_documents_df(spark, rows), benchmark_df)
    )
    assert summaries.keys() == get_texts_by_id(rows).keys()
    contaminated = {
        row.doc_id: row[2:5] for row in summaries.values() if row.contaminated
    }
    assert contaminated.pop(13)[1] == "q1"
    assert contaminated == {1: (1, "q1", 17 / 30), 3: (1, "q2", 1)}


def test_very_short_items_do_not_match_inside_longer_documents(spark):
    rows = [
        make_contaminated_document(1, "yes"),
        make_contaminated_document(2, "of course"),
        make_document(3, "Of course."),
        make_document(4, "of"),
    ]
    benchmark_df = create_benchmark_df(spark, [(1, "Yes!"), (2, "of course")])
    matches_df = find_benchmark_matches(create_documents_df(spark, rows), benchmark_df)
    assert collect_sorted_rows(matches_df.select("doc_id", "item_id")) == [(3, 2)]


def test_benchmark_without_words_flags_no_documents(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS[:4])
    summary_df = summarize_contamination(
        docs_df, create_benchmark_df(spark, EDGE_CASE_ITEMS[:3])
    )
    assert set(collect_sorted_rows(summary_df.drop("doc_id"))) == {
        (False, 0, None, 0, None)
    }


def test_latent_space_fit_uses_all_passages_regardless_of_per_task_limit(spark):
    rows = [make_contaminated_document(i, BENCHMARK_ITEMS[i % 5]) for i in range(120)]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, [*BENCHMARK_ITEMS.items()][:5])

    def compute_cosines(**config_overrides):
        matches_df = find_benchmark_matches(
            docs_df, benchmark_df, DecontaminationConfig(rank=24, **config_overrides)
        )
        return dict(collect_sorted_rows(matches_df.select("doc_id", "cosine")))

    baseline = compute_cosines()
    assert len(baseline) == len(rows)
    assert compute_cosines(fit_passages=7) == pytest.approx(baseline, abs=1e-4)
