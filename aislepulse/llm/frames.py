"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    translate,
    xxhash64,
)

from aislepulse.scratch import materialize

# Broadcast up to this many ids (16 MB) to avoid shuffling the texts.
BROADCAST_IDS = 2_000_000

ROWS_PER_SALT = 128
# Only the largest groups are salted. Any other group holds at most 1 / SALTED_GROUPS of the rows.
SALTED_GROUPS = 16_384


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `content` for each key.

    Duplicate ids are rare, so ids are checked first and full rows are shuffled only if needed.
    """
    rows = rows.where(col(key).isNotNull())
    if rows.groupBy(key).count().where(col("count") > 1).isEmpty():
        return rows
    row_struct = struct("*")
    selected_row = max_by(row_struct, struct(content, to_json(row_struct)))
    return rows.groupBy(key).agg(selected_row.alias("row")).select("row.*")


def prepare_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with `doc_id` as a long, a non-null `text` and `extra_cols`."""
    return deduplicate_by_id(docs.select("doc_id", "text", *extra_cols)).select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`."""
    return _join_ids(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`."""
    return _join_ids(docs, ids, "left_anti")


def salted_join(
    rows: DataFrame, groups: DataFrame, key: str, size_col: str, id_col: str
) -> DataFrame:
    """Join `rows` to `groups` on `key`, salting skewed keys to spread them across tasks.

    `groups` has one row per non-null `key`, with its row count in `size_col`. It is read twice, so
    it should be materialized. Each salted group is replicated once per `ROWS_PER_SALT` rows.
    """
    skewed_keys = materialize(
        groups.where(col(size_col) > ROWS_PER_SALT)
        .groupBy(xxhash64(key).alias("_key_hash"))
        .agg(ceil(F.max(size_col) / ROWS_PER_SALT).alias("_salts"))
        .orderBy(desc("_salts"))
        .limit(SALTED_GROUPS)
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(skewed_keys), xxhash64(key) == col("_key_hash"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_salts")

    replicated_groups = add_salt(groups, explode(sequence(lit(0), n_salts - 1)))
    salted_rows = add_salt(rows, pmod(xxhash64(id_col), n_salts))
    return salted_rows.join(replicated_groups, [key, "_salt"]).drop("_salt")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = materialize(ids.select("doc_id"))
    if ids.count() <= BROADCAST_IDS:
        ids = broadcast(ids)
    return docs.alias("docs").join(
        ids.alias("ids"), expr("docs.doc_id = ids.doc_id"), how
    )
