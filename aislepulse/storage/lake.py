"""The refined events table: one row per event, partitioned by UTC event date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislepulse.functions.times import date_parts
from aislepulse.schemas import DATE_PARTS, REFINED_EVENTS
from aislepulse.session import small_tasks
from aislepulse.storage.table import CompactionResult, Partition, Table

NULL_DATE_PARTITION: Partition = (None, None, None)


class Lake(Table):
    """The refined events table. Events with a null event time go to `NULL_DATE_PARTITION`."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path, REFINED_EVENTS, DATE_PARTS, file_format)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for the given days."""
        return self.read(map(day_partition, days))

    def import_events(self, events: DataFrame) -> None:
        """Append externally refined events, partitioning them by event date."""
        with small_tasks(events.sparkSession):
            self.append(events.withColumns(date_parts("event_time")))

    def compact_day(self, day: date) -> CompactionResult:
        """Compact the small files left by streaming writes in one day's partition."""
        return self.compact(day_partition(day))


def cluster_by_day(events: DataFrame) -> DataFrame:
    """Rebalance events so each day is written as a few evenly sized files, regardless of skew."""
    return events.hint("rebalance", *DATE_PARTS)


def day_partition(day: date) -> Partition:
    """Return the partition values for a day."""
    return (day.year, day.month, day.day)
