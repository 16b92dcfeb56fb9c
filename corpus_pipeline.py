"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. The
first four filter documents and pass all input columns through unchanged, regardless of their names.
Every stage drops rows without a `doc_id`, treats rows with the same `doc_id` as one document, reads
long texts without truncation, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from aislepulse.llm import tables
from aislepulse.llm.decontamination import drop_contaminated
from aislepulse.llm.exact_dedup import drop_exact_duplicates
from aislepulse.llm.language_id import drop_unidentified, fit_language_identifier
from aislepulse.llm.near_dedup import drop_near_duplicates
from aislepulse.llm.packing import pack_documents
from aislepulse.llm.queries import SEQUENCE_TOKENS, tokenizer_path
from aislepulse.scratch import materialize

NEAR_DUPLICATE_THRESHOLD = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts it cannot identify.

    Texts that are null, empty or have no letters are dropped. Documents with a null `lang` are
    classified like any other.
    """
    return drop_unidentified(docs, fit_language_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID per cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_THRESHOLD)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed training sequence.

    A null or empty text takes one EOS token. A document with a null `source` may share a sequence
    with any source.
    """
    return pack_documents(docs, tokenizer_path(), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
