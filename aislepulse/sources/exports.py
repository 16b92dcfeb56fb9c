"""Readers for CSV exports of shop events.

Column order varies between files, and rejected records are reported with their line number. Spark's
CSV reader supports neither, so exports are read as numbered lines and joined to each file's header.

The headers are materialized before the join so that Spark has size statistics for them. As long as
they are small enough to broadcast, the lines are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    first,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    reverse,
    size,
    struct,
    transform,
    transform_values,
)

from aislepulse.functions.text import csv_field, split_csv_line, unquote
from aislepulse.operators.relational import null_safe_join, with_column_evaluated_once
from aislepulse.schemas import EXPORT_FIELDS
from aislepulse.scratch import materialize


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read all gzip and uncompressed CSV files under a directory as string columns."""
    return read_records(spark, path).select("file_name", *EXPORT_FIELDS)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse the files under a directory as `parse_records` does, numbering lines from 1."""
    lines = _stage_lines(spark, path)
    block_window = Window.partitionBy("file_name").orderBy("block")
    blocks = (
        lines.groupBy("file_name", "block")
        .agg(
            count("*").alias("lines"),
            F.max("row").alias("last_row"),
            min_by("line_text", "row").alias("first_line"),
        )
        .select(
            "file_name",
            "block",
            (F.sum("lines").over(block_window) - col("last_row")).alias("shift"),
            first("first_line").over(block_window).alias("header"),
        )
    )
    joined = null_safe_join(
        lines, materialize(_with_header_indexes(blocks)), ["file_name", "block"]
    )
    numbered = joined.withColumn("line_no", col("row") + col("shift"))
    return _split_fields(numbered.where(col("line_no") > 1))


def parse_records(lines: DataFrame) -> DataFrame:
    """Split the non-empty lines after each file's header into fields.

    Each known field becomes a string column, and `record` maps every header name to its value.
    Empty fields are '', fields missing from the line or the header are null, and extra fields are
    ignored. If a column name is duplicated, the last occurrence is used.
    """
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"),
        min_by("line_text", "line_no").alias("header"),
    )
    joined = null_safe_join(
        lines, materialize(_with_header_indexes(headers)), ["file_name"]
    )
    return _split_fields(joined.where(col("line_no") > col("header_line")))


def _stage_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stage all lines under a directory, with a `row` ID that increases within each file `block`.

    Gzip files are not splittable, so the single task reading each one only writes its lines to
    Parquet. Downstream work is then evenly distributed regardless of input file sizes.
    """
    return materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line_text"),
        )
    )


def _with_header_indexes(headers: DataFrame) -> DataFrame:
    """Replace `header` with the positions of all columns (`indexes`) and known fields (`known`)."""
    header = col("header")

    def last_index(name: Column) -> Column:
        return (size(header) - array_position(reverse(header), name)).cast("int")

    names = array_distinct(header)
    known_indexes = [col("indexes")[name].alias(name) for name in EXPORT_FIELDS]
    return (
        with_column_evaluated_once(
            headers, "header", transform(split_csv_line(header), unquote)
        )
        .withColumn("indexes", map_from_arrays(names, transform(names, last_index)))
        .withColumn("known", struct(*known_indexes))
        .drop("header")
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    text, tokens = col("line_text"), col("tokens")
    return with_column_evaluated_once(
        lines.where(text != ""), "tokens", split_csv_line(text)
    ).select(
        "file_name",
        "line_no",
        "line_text",
        *(csv_field(tokens, col("known")[name]).alias(name) for name in EXPORT_FIELDS),
        transform_values("indexes", lambda _, index: csv_field(tokens, index)).alias(
            "record"
        ),
    )
