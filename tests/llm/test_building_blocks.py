"""Tests for the helpers shared by all corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from aislepulse.llm import frames, tasks
from aislepulse.llm.arrays import hash_words
from aislepulse.llm.link_groups import find_connected_components
from aislepulse.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_texts_by_id,
    words_of,
)
from tests.support import get_executed_plan, create_df, collect_sorted_rows

TEXTS = st.lists(st.text("aA b\n\x0b\x00É é", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(["skipped", *texts])[1:])
    words = [words_of(text) for text in texts]
    assert hashed.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashed.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_long_word_hash_depends_on_chunk_order():
    first, second = "a" * 8, "b" * 8
    hashed = hash_words(pa.array([f"{first}{second}{first} {first}{first}{second}"]))
    assert hashed.values[0] != hashed.values[1]


def test_text_slices_respect_size_limit_and_isolate_oversized_text():
    batch = pa.record_batch({"text": ["ab", "cd", "e", "x" * 9, "", "f"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in tasks.iter_text_slices(iter([batch]), 4)
    ]
    assert slices == [["ab", "cd"], ["e"], ["x" * 9], ["", "f"]]


def test_prepare_documents_deduplicates_by_id(spark):
    prepared_df = frames.prepare_documents(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    assert collect_sorted_rows(prepared_df) == list(
        get_texts_by_id(EDGE_CASE_DOCUMENTS).items()
    )


@pytest.mark.parametrize(
    ("most", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_exclude_by_ids_broadcasts_only_within_threshold(
    spark, monkeypatch, most, join
):
    monkeypatch.setattr(frames, "BROADCAST_IDS", most)
    docs_df = spark.range(5).toDF("doc_id")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        remaining_df = frames.exclude_by_ids(docs_df, docs_df.where("doc_id < 3"))
        assert join in get_executed_plan(remaining_df)
    assert collect_sorted_rows(remaining_df) == [(3,), (4,)]


def test_salted_join_distributes_hot_key_without_aqe(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", expr("if(id % 3 = 0, -1, id % 5000)")
    )
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, spark_conf):
        joined_df = frames.salted_join(
            skewed_df, skewed_df.groupBy("key").count(), "key", "count", "id"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_arrays_are_summed_over_all_partitions(spark):
    def accumulate(total, batches):
        for batch in batches:
            np.add.at(total.reshape(-1), batch["id"].to_numpy() % total.size, 1)

    total = tasks.sum_over_partitions(
        spark.range(200_000, numPartitions=3), accumulate, (2, 50_000)
    )
    assert (total == 2).all()


@pytest.mark.parametrize("partitions", [1, 5])
def test_finds_connected_components_of_chain_and_star_graphs(spark, partitions):
    edges = [(5, 3), (3, 9), (9, 1), (7, 5), (7, 5), (20, 22), (21, 22)]
    components_df = find_connected_components(
        create_df(spark, edges, "a bigint, b bigint").repartition(partitions)
    )
    assert dict(collect_sorted_rows(components_df)) == {
        3: 1,
        5: 1,
        7: 1,
        9: 1,
        21: 20,
        22: 20,
    }
