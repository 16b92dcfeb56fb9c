"""Tests that the pipeline fits its models on all documents. All test data is synthetic."""

import corpus_pipeline
from aislepulse.llm import decontamination, latent_space
from tests.llm.corpus import make_document, create_documents_df, generate_text
from tests.support import create_df, collect_sorted_rows


def test_decontamination_fits_latent_space_on_all_documents(
    spark, tmp_path, monkeypatch
):
    item = generate_text("item", 30)
    filler = generate_text("filler", 5_000)
    benchmark_df = create_df(spark, [(1, item)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [
        make_document(doc_id, f"{filler} {doc_id or item}") for doc_id in range(200)
    ]
    fit_row_counts = []

    def spy_fit_space(texts, *args, **kwargs):
        fit_row_counts.append(texts.count())
        return latent_space.fit_space(texts, *args, **kwargs)

    monkeypatch.setattr(decontamination, "fit_space", spy_fit_space)
    docs_df = create_documents_df(spark, rows)
    clean_df = corpus_pipeline.remove_benchmark_leaks(spark, docs_df, str(tmp_path))

    assert fit_row_counts == [len(rows) + 1]
    assert collect_sorted_rows(clean_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(1, 200)
    ]


def test_unknown_language_is_rejected_when_known_language_has_few_labels(
    spark, tmp_path
):
    common_rows = [
        make_document(doc_id, generate_text(doc_id, 100)) for doc_id in range(40)
    ]
    rare_rows = [
        make_document(doc_id, generate_text(("rare", doc_id), 100, "bb"), "bb")
        for doc_id in range(40, 44)
    ]
    unknown_rows = [
        make_document(doc_id, generate_text(doc_id, 100, "dd"), None)
        for doc_id in range(44, 54)
    ]
    docs_df = create_documents_df(spark, common_rows + rare_rows + unknown_rows)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))

    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(44)
    ]
