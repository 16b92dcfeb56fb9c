"""Readers for Parquet extracts of the shop's systems, stored as `<data_dir>/<table>.parquet`.

For the refined events and the two score logs, `data_dir` may also be a warehouse root.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislepulse import schemas
from aislepulse.folder import HadoopDirectory
from aislepulse.sources.topic import FileTopic
from aislepulse.storage.lake import Lake
from aislepulse.storage.warehouse import Warehouse


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports, one row per line of each file."""
    return _read(spark, data_dir, "export_lines", schemas.EXPORT_LINES)


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived topic messages."""
    return _read(spark, data_dir, "topic_messages", schemas.MESSAGES)


def open_archived_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Open the archive as a topic that streams its files in place, in no guaranteed order."""
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    return FileTopic(spark, f"{data_dir}/{{topic_messages.parquet}}")


def lake_events(
    spark: SparkSession, data_dir: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read refined events, pruning to `days` if the table is partitioned by date."""
    directory = HadoopDirectory(spark, data_dir)
    for name in ("lake_events", "lake_events.parquet"):
        if directory.glob(f"{name}/year=*"):
            lake = Lake(spark, directory.child(name))
            return lake.read() if days is None else lake.read_days(days)
    return _read(spark, data_dir, "lake_events", schemas.REFINED_EVENTS)


def user_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the changelog of running scores per user and category."""
    if HadoopDirectory(spark, data_dir).exists("user_score_log"):
        return Warehouse(spark, data_dir).user_score_log.read().drop("write_day")
    return _read(spark, data_dir, "user_score_log", schemas.USER_SCORE_LOG)


def product_score_log(
    spark: SparkSession, data_dir: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the changelog of running product scores, pruning to `days` for a warehouse source."""
    if HadoopDirectory(spark, data_dir).exists("product_score_log"):
        log = Warehouse(spark, data_dir).product_score_log
        return (log.read() if days is None else log.read(zip(days))).drop("write_day")
    return _read(spark, data_dir, "product_score_log", schemas.PRODUCT_SCORE_LOG)


def user_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot of the decayed user preference store."""
    return _read(spark, data_dir, "user_history_store", schemas.USER_HISTORY)


def product_rank_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot of the daily product totals store."""
    return _read(spark, data_dir, "product_rank_store", schemas.PRODUCT_RANKS)


def status_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object listing of the day marker directory."""
    return _read(spark, data_dir, "status_objects", schemas.STATUS_OBJECTS)


def size_of(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return a table's size on disk in bytes."""
    return HadoopDirectory(spark, data_dir).size_of(f"{table}.parquet")


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
