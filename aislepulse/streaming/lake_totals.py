"""Daily product totals, updated incrementally from the refined events table."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from aislepulse.functions.events import event_day, has_event_time, is_event_type
from aislepulse.operators.relational import create_small_dataframe, stack
from aislepulse.storage.lake import day_partition
from aislepulse.storage.swap import Batch
from aislepulse.storage.table import Table
from aislepulse.storage.warehouse import Warehouse
from aislepulse.streaming.runner import Pace, start_stream

_MEASURES = ("events", "purchases", "daily_score")
_PRODUCT_DAY = ("event_day", "category_code", "product_id")


class DailyProductTotals:
    """Event count, purchase count and score per day and product, with no limit on lateness.

    Rows from each new file are added to their day's totals. Each day partition also stores a row
    with the `file_name` of every processed file. If one of those is no longer in the lake, the day
    was compacted, corrected or reloaded, and is recomputed from its current files.
    """

    def __init__(self, warehouse: Warehouse):
        self.lake = warehouse.lake
        self.progress_path = warehouse.progress_path("daily_product_totals")
        self.days = Table(
            warehouse.spark,
            warehouse.path("daily_product_totals"),
            "event_day date, category_code string, product_id string, events bigint, "
            "purchases bigint, daily_score bigint, file_name string",
            partition_by=["event_day"],
        )

    def start(self, config: Pace) -> StreamingQuery:
        """Start merging new rows into the daily totals. `config.intake` is measured in files."""
        increments = _compute_increments(self.lake.stream(config.intake), "file_name")
        return start_stream(increments, self._merge, self.progress_path, config)

    def read(self) -> DataFrame:
        """Return the totals for all days."""
        return self.days.read().where(col("file_name").isNull()).drop("file_name")

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        batch_files = _group_files_by_day(batch_df)
        stored_files = self.days.files((day,) for day in batch_files)
        self.days.rewrite(
            stored_files, lambda df: self._updated(df, batch_df, batch_files), batch
        )

    def _updated(
        self,
        stored_df: DataFrame,
        batch_df: DataFrame,
        batch_files: dict[date, set[str]],
    ) -> DataFrame:
        processed_files = _group_files_by_day(stored_df)
        new_files = []
        stale_days = []
        recompute_paths = []
        for day, names in batch_files.items():
            paths = self.lake.files([day_partition(day)])
            current_files = {path.rpartition("/")[2] for path in paths}
            if processed_files[day] | names <= current_files:
                new_files += [(day, name) for name in names - processed_files[day]]
            else:
                new_files += [(day, name) for name in current_files]
                stale_days.append(day)
                recompute_paths += paths

        new_files_df = create_small_dataframe(
            stored_df.sparkSession, new_files, "event_day date, file_name string"
        )
        increments = batch_df.join(new_files_df, new_files_df.columns, "semi").drop(
            "file_name"
        )
        valid_df = stack(stored_df, increments).where(
            ~col("event_day").isin(stale_days)
        )
        combined_df = stack(
            valid_df,
            _compute_increments(self.lake.read_files(recompute_paths)),
            new_files_df,
        )
        sums = [F.sum(name).alias(name) for name in _MEASURES]
        return (
            combined_df.groupBy(*_PRODUCT_DAY, "file_name")
            .agg(*sums)
            .hint("rebalance", "event_day")
        )


def _compute_increments(events: DataFrame, *extra_columns: str) -> DataFrame:
    return events.where(has_event_time()).select(
        event_day(),
        "category_code",
        "product_id",
        lit(1).alias("events"),
        when(is_event_type("purchase"), 1).otherwise(0).alias("purchases"),
        col("event_weight").alias("daily_score"),
        *extra_columns,
    )


def _group_files_by_day(df: DataFrame) -> dict[date, set[str]]:
    files = defaultdict(set)
    for day, name in df.select("event_day", "file_name").dropna().distinct().collect():
        files[day].add(name)
    return files
