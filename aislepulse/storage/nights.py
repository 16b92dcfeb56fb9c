"""Persistent state of the nightly job: finished and pending run dates, and each run's output."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislepulse.folder import HadoopDirectory
from aislepulse.layouts import StoreLayout
from aislepulse.storage.keyed import ExpiringStore
from aislepulse.storage.table import Table


class RunMarkers:
    """Tracks finished and deferred run dates using empty marker objects."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)

    def finished(self) -> set[date]:
        """Return the dates that have been written to both nightly stores."""
        return self._dates("finished")

    def waiting(self) -> set[date]:
        """Return the unfinished dates that were requested before their day marker existed."""
        return self._dates("waiting") - self.finished()

    def note_finished(self, days: Iterable[date]) -> None:
        """Mark the runs for the given dates as finished."""
        for day in days:
            self._folder.put_if_absent(f"finished/{day}")

    def note_waiting(self, days: Iterable[date]) -> None:
        """Mark the given dates as deferred until their day markers exist."""
        for day in set(days) - self._dates("waiting"):
            self._folder.put_if_absent(f"waiting/{day}")

    def _dates(self, state: str) -> set[date]:
        entries = self._folder.glob(f"{state}/[0-9]*")
        return {
            date.fromisoformat(entry.name.removeprefix(f"{state}/"))
            for entry in entries
        }


class NightlyStore(ExpiringStore):
    """An expiring store that also retains each run date's entries in the `runs` table.

    This lets a late run restore entries that expired only because that run was missing.
    """

    def __init__(self, spark: SparkSession, path: str, layout: StoreLayout):
        super().__init__(spark, path, layout)
        self.runs = Table(
            spark, f"{path}_runs", f"{layout.schema}, run_date date", ["run_date"]
        )

    def record(self, entries: DataFrame, run_dates: Collection[date]) -> DataFrame:
        """Overwrite the partitions for `run_dates` with `entries`, and read the new files back."""
        existing_files = self.runs.files((day,) for day in run_dates)
        return self.runs.read_files(self.runs.replace(existing_files, entries))

    def newest_run(self) -> date:
        """Return the latest run date with recorded entries, or `date.min` if there is none."""
        days = (
            entry.name.removeprefix("run_date=")
            for entry in self.runs.root.glob("run_date=*")
        )
        return max(map(date.fromisoformat, days), default=date.min)
