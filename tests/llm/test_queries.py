"""Tests for corpus queries on realistic tables, compared with reference SQL where available."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

from aislepulse.llm import queries, queries_sql, tables
from tests.llm.corpus import collect_by_id, make_document, generate_text, words_of
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.near_copies: queries_sql.NEAR_DUPLICATES,
    queries.license_labels: queries_sql.LICENSE_PHRASES,
    queries.url_verdicts: queries_sql.MATCHING_URL_RULES,
}
QUERIES_WITHOUT_SQL = [
    queries.text_scores,
    queries.languages,
    queries.stored_token_ids,
    queries.shuffled_shards,
    queries.benchmark_leaks,
    queries.packed_sequences,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql(spark, sample_dir, query):
    sql_columns = run_sql(
        sample_dir, f"FROM ({REFERENCE_SQL[query]}) LIMIT 0"
    ).column_names
    assert_matches_sql(
        query(spark, sample_dir).select(sql_columns), sample_dir, REFERENCE_SQL[query]
    )


@pytest.mark.parametrize("query", [*REFERENCE_SQL, *QUERIES_WITHOUT_SQL])
def test_handles_empty_tables(spark, corpus_dir, query):
    assert collect_sorted_rows(query(spark, corpus_dir())) == []


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.languages(spark, sample_dir).where("held_out")
    predictions_df = held_out_df.join(
        tables.read_documents(spark, sample_dir), "doc_id"
    )
    assert (
        predictions_df.agg(avg(expr("int(lang = lang_pred AND NOT rejected)"))).first()[
            0
        ]
        > 0.97
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{t}.parquet") for t in ("documents", "benchmark")
    )
    passages = [text.casefold() for text in items["text"].to_pylist()]
    texts = {row["doc_id"]: row["text"].casefold() for row in docs.to_pylist()}
    expected = {
        doc_id: any(passage in text for passage in passages)
        for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_leaks(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(collect_sorted_rows(result_df)) == expected


def test_text_scores_exclude_held_out_documents_from_training(spark, corpus_dir):
    held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in range(-20, 20)
    }
    rows = [
        make_document(i, generate_text(i, 50, "dd" if is_held_out else "aa"))
        for i, is_held_out in held_out.items()
    ]
    scores = collect_by_id(queries.text_scores(spark, corpus_dir(documents=rows)))

    train_tokens = sum(
        len(words_of(row[1])) + 1 for row in rows if not held_out[row[0]]
    )
    for doc_id, is_held_out in held_out.items():
        assert scores[doc_id][1:5] == (
            is_held_out,
            51,
            1 if is_held_out else 51,
            train_tokens,
        )
        assert (
            scores[doc_id].score < 0
            and (scores[doc_id].bits_per_byte > 4) == is_held_out
        )
