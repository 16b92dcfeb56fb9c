"""Skew-resistant exact deduplication.

Duplicates are aggregated in three stages: within each task, then by digest and salt, then across
salts. Every stage also groups by the full text, so digest collisions never merge different texts.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, pmod, sha2, xxhash64

from aislepulse.llm.frames import (
    deduplicate_by_id,
    salted_join,
    prepare_documents,
    filter_by_ids,
    exclude_by_ids,
)
from aislepulse.llm.tasks import Columns, map_texts
from aislepulse.scratch import materialize

_LOCAL_BYTES = 16 << 20


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, n_salts: int = 64, hash_fn: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return `keep_id`, `group_size`, `kept` and the text's `digest` for each document.

    Among identical texts, the largest `doc_id` is kept. Null text is treated as empty, and texts
    are compared in full regardless of length. Rows with a null id are dropped, duplicate ids are
    deduplicated, other columns are ignored, and empty input returns no rows.
    """
    texts = prepare_documents(docs)
    digest_column = hash_fn(col("text")).cast("string").alias("digest")
    digests = materialize(texts.select("doc_id", digest_column))
    shared_digests = materialize(
        digests.groupBy("digest").count().where(col("count") > 1)
    )
    candidates = materialize(
        salted_join(digests, shared_digests, "digest", "count", "doc_id")
    )

    # A text with a unique digest has no duplicates, so it does not need to be shuffled.
    unique_docs = exclude_by_ids(digests, candidates).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    resolved = _resolve_duplicate_groups(
        filter_by_ids(texts, candidates).select("*", digest_column), n_salts
    )
    is_kept = col("doc_id") == col("keep_id")
    return resolved.unionByName(unique_docs).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, preserving all columns."""
    return exclude_by_ids(
        deduplicate_by_id(docs), find_exact_duplicates(docs).where(~col("kept"))
    )


def _resolve_duplicate_groups(texts: DataFrame, n_salts: int) -> DataFrame:
    """Select each text's `keep_id` in stages, then propagate it back to each stage's members."""
    schema = (
        "digest string, text string, winner long, group_size long, members array<long>"
    )
    local = materialize(map_texts(texts, _deduplicate_batch, schema, _LOCAL_BYTES))
    salted = materialize(
        _merge_duplicate_groups(local, pmod(xxhash64("winner"), lit(n_salts)))
    )
    resolved = _merge_duplicate_groups(salted, lit(0)).select(
        explode("members").alias("doc_id"),
        col("winner").alias("keep_id"),
        "group_size",
        "digest",
    )
    for stage in (salted, local):
        members = stage.select(col("winner").alias("doc_id"), "members")
        resolved = resolved.join(members, "doc_id").withColumn(
            "doc_id", explode("members")
        )
        resolved = resolved.drop("members")
    return resolved


def _deduplicate_batch(batch: pa.RecordBatch) -> Columns:
    groups = pa.table(batch).group_by(["digest", "text"], use_threads=False)
    deduped = groups.aggregate(
        [("doc_id", "max"), ("doc_id", "count"), ("doc_id", "list")]
    )
    aliases = {
        "doc_id_max": "winner",
        "doc_id_count": "group_size",
        "doc_id_list": "members",
    }
    return {
        aliases.get(name, name): deduped[name].combine_chunks()
        for name in deduped.column_names
    }


def _merge_duplicate_groups(partial_groups: DataFrame, salt: Column) -> DataFrame:
    return partial_groups.groupBy("digest", salt.alias("salt"), "text").agg(
        F.max("winner").alias("winner"),
        F.sum("group_size").alias("group_size"),
        collect_list("winner").alias("members"),
    )
