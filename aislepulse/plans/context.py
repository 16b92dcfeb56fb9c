"""Default dates and scratch storage helpers for the named queries."""

import logging
import math
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from aislepulse.scratch import new_scratch_path
from aislepulse.sources import tables
from aislepulse.storage.table import save_table
from aislepulse.storage.warehouse import Warehouse
from aislepulse.streaming.runner import Pace

log = logging.getLogger(__name__)

# The extracts' snapshot time, the run date due at that time, and the first date in the lake.
AS_OF = datetime(2024, 3, 3, 2, tzinfo=UTC)
RUN_DATE = date(2024, 3, 2)
FIRST_DAY = date(2024, 2, 5)

# Models are trained on events before this cutoff and evaluated on the rest.
HOLDOUT_FROM = datetime(2024, 2, 25, tzinfo=UTC)

# Bounds on the input bytes per state partition when replaying a table.
_MIN_BYTES_PER_TASK = 1024**2
_MAX_BYTES_PER_TASK = 8 * 1024**3


def resolve_output_path(
    spark: SparkSession, name: str, out_dir: str | None = None
) -> str:
    """Return an output path under `out_dir` if provided, otherwise a new scratch path."""
    path = f"{out_dir.rstrip('/')}/{name}" if out_dir else new_scratch_path(spark, name)
    log.info("writing %s to %s", name, path)
    return path


def save_and_reload(
    df: DataFrame, name: str, out_dir: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save `df` as a table, overwriting any previous output, and read it back."""
    return save_table(
        df, resolve_output_path(df.sparkSession, name, out_dir), partition_by
    ).read()


def create_empty_warehouse(
    spark: SparkSession, lake_format: str = "parquet"
) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(
        spark, resolve_output_path(spark, "warehouse"), lake_format=lake_format
    )


def create_warehouse_with_lake(
    events: DataFrame, lake_format: str = "parquet"
) -> Warehouse:
    """Create a warehouse and import the refined `events` into its lake."""
    warehouse = create_empty_warehouse(events.sparkSession, lake_format)
    warehouse.lake.import_events(events)
    return warehouse


def build_replay_config(
    spark: SparkSession, data_dir: str, table: str = "topic_messages"
) -> Pace:
    """Build a config to drain a file topic, scaling files and state partitions to the table size."""
    table_bytes = tables.size_of(spark, data_dir, table)
    cores = spark.sparkContext.defaultParallelism
    usable_cores = min(cores, table_bytes / _MIN_BYTES_PER_TASK)
    num_tasks = math.ceil(max(2, usable_cores, table_bytes / _MAX_BYTES_PER_TASK))
    return Pace(intake=num_tasks, state_partitions=num_tasks)
