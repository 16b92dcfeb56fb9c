"""Queries that run each corpus operator on a full table with production settings."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, regexp_extract

from aislepulse.folder import HadoopDirectory
from aislepulse.llm import tables
from aislepulse.llm.context_mixing import fit_mixing_model, compute_mixing_scores
from aislepulse.llm.decontamination import summarize_contamination
from aislepulse.llm.exact_dedup import find_exact_duplicates
from aislepulse.llm.frames import deduplicate_by_id, text_or_empty
from aislepulse.llm.language_id import fit_language_identifier, identify_languages
from aislepulse.llm.license_scan import scan_licenses
from aislepulse.llm.near_dedup import find_near_duplicates
from aislepulse.llm.packing import pack_documents
from aislepulse.llm.sharding import assign_shards
from aislepulse.llm.token_store import read_token_ids, write_token_ids
from aislepulse.llm.unigram import compute_unigram_scores
from aislepulse.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, split_urls
from aislepulse.operators.relational import null_safe_join
from aislepulse.scratch import get_shared_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048

NEAR_DUPLICATE_THRESHOLD = 0.85

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

NUM_SHARDS = 40
# Size of a record in a shard, excluding its text.
RECORD_OVERHEAD_BYTES = 16


def tokenizer_path() -> str:
    """Return the production tokenizer's path, based on the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a context-mixing model and a unigram baseline.

    Both models are trained on six of seven folds; the remaining fold is flagged as `held_out`.
    """
    docs = deduplicate_by_id(tables.read_documents(spark, data_dir))
    is_held_out = _in_fold(2, of=7)
    train_docs = docs.where(~is_held_out)
    baseline = compute_unigram_scores(docs, train_docs)
    return baseline.join(
        compute_mixing_scores(docs, fit_mixing_model(train_docs)), "doc_id"
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-math.log10(2) * col("bits")).alias("score"),
        "bits_per_byte",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, training on four of five folds and holding out the other."""
    docs = deduplicate_by_id(tables.read_documents(spark, data_dir))
    is_held_out = _in_fold(0, of=5)
    return identify_languages(
        docs, fit_language_identifier(docs.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "cross_entropy",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token id files and return each document's offset, length and checksum."""
    path = HadoopDirectory(spark, get_shared_dir(spark)).make_temporary("token-ids")
    write_token_ids(
        tables.read_documents(spark, data_dir), path, tokenizer_path(), END_ID
    )
    stored = read_token_ids(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation.

    A page maps to the document whose id ends its URL path. It counts as bad if that document is
    labelled as toxic or low quality.
    """
    pages = tables.read_pages(spark, data_dir)
    doc_id = (
        regexp_extract("path", r"/(\d+)(/|\.html?)?\z", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    page_doc_ids = split_urls(pages).select("page_id", doc_id).dropna()
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    labelled_pages = null_safe_join(
        page_doc_ids, tables.labels(spark, data_dir), ["doc_id"]
    )
    return filter_urls(
        pages, labelled_pages.select("page_id", is_bad.alias("bad")), URL_RULES
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(
        tables.read_documents(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, along with its record size and text checksum."""
    return assign_shards(tables.read_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
        "position",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(tables.read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    duplicates = find_exact_duplicates(tables.read_documents(spark, data_dir))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the closest benchmark item."""
    return summarize_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in sequences with no repeated source or text."""
    return pack_documents(
        tables.read_documents(spark, data_dir), tokenizer_path(), SEQUENCE_TOKENS
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
