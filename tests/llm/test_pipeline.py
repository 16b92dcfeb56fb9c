"""Tests that each pipeline stage removes only the expected documents."""

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    create_documents_df,
    replace_words,
    generate_text,
    get_texts_by_id,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCUMENTS = [
    make_document(i, generate_text(i, 100, lang), lang)
    for i, lang in enumerate(["aa", "bb"] * 50)
]
FOREIGN, COPY, NEAR_COPY, LEAK = range(200, 204)
ROWS = [
    *CLEAN_DOCUMENTS,
    make_document(FOREIGN, generate_text("foreign", 100, "dd"), None),
    make_document(COPY, CLEAN_DOCUMENTS[0][1]),
    make_document(NEAR_COPY, replace_words(CLEAN_DOCUMENTS[2][1], [50], "near")),
    make_document(LEAK, f"{generate_text('leak', 100)} {BENCHMARK_ITEM}"),
    *EDGE_CASE_DOCUMENTS,
]
NO_LETTER_IDS = {corpus.NULL_TEXT, corpus.EMPTY, corpus.BLANK, corpus.NO_LETTER}
REMOVED_IDS_BY_STAGE = {
    "language_id": {FOREIGN, corpus.UNUSUAL, *NO_LETTER_IDS},
    "exact_dedup": {0, corpus.NULL_TEXT},
    "near_dedup": {COPY, NEAR_COPY},
    "decontamination": {LEAK},
    "packing": set(),
}


@pytest.fixture(scope="module")
def data_dir(corpus_dir):
    return corpus_dir(documents=ROWS, benchmark=[(1, BENCHMARK_ITEM)])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_removes_only_expected_documents(spark, data_dir, name, stage):
    docs_df = create_documents_df(spark, ROWS)
    result_df = stage(spark, docs_df, data_dir)
    ids = [doc_id for (doc_id,) in collect_sorted_rows(result_df.select("doc_id"))]
    assert set(ids) == get_texts_by_id(ROWS).keys() - REMOVED_IDS_BY_STAGE[name]
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes and len(ids) == len(set(ids))


def test_pipeline_chains_stages(spark, data_dir):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    assert get_texts_by_id(ROWS).keys() - packed_ids == set().union(
        *REMOVED_IDS_BY_STAGE.values()
    ) - {COPY}


def test_empty_corpus_produces_no_sequences(spark, corpus_dir):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, corpus_dir(benchmark=[(1, BENCHMARK_ITEM)]))
        )
        == []
    )
