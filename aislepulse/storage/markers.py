"""Day markers: empty objects written by the stream to tell the nightly job that a day is closed."""

import logging
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from aislepulse.folder import HadoopDirectory
from aislepulse.operators.gate import parse_day_markers
from aislepulse.operators.relational import create_small_dataframe
from aislepulse.rules import MARKER_KEY
from aislepulse.schemas import STATUS_OBJECTS

log = logging.getLogger(__name__)


class DayMarkers:
    """Manages the markers under a root directory, at most one per calendar day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        self._marked: set[date] = set()

    def is_closed(self, day: date) -> bool:
        """Return whether a marker exists for the day."""
        return self.root.exists(MARKER_KEY % day)

    def mark(self, day: date) -> None:
        """Mark a day as closed, leaving any existing marker unchanged."""
        if not self.is_closed(day) and self.root.put_if_absent(MARKER_KEY % day):
            log.info("closed day %s", day)
        self._marked.add(day)

    def mark_all(self, df: DataFrame) -> None:
        """Mark each distinct `closed_day` in `df` as closed, in chronological order."""
        days = df.select("closed_day").where(
            year("closed_day").between(MINYEAR, MAXYEAR)
        )
        for day in sorted({day for (day,) in days.distinct().collect()} - self._marked):
            self.mark(day)

    def days(self) -> set[date]:
        """Return the days that have a marker."""
        return {
            marker.closed_day for marker in parse_day_markers(self.listing()).collect()
        }

    def listing(self) -> DataFrame:
        """List the markers as rows of `object_key` and `modified_at`."""
        markers = [
            (entry.name, entry.modified_at)
            for entry in self.root.glob(MARKER_KEY % "*")
        ]
        return create_small_dataframe(self.spark, markers, STATUS_OBJECTS)
