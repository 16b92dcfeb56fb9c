"""Storage shared by the streaming application and the nightly job, under one root path."""

from pyspark.sql import SparkSession

from aislepulse.folder import HadoopDirectory
from aislepulse.layouts import PRODUCT_RANKS, PRODUCT_SCORES, USER_HISTORY, USER_SCORES
from aislepulse.storage.answers import ServingSnapshot
from aislepulse.storage.cache import ScoreCache
from aislepulse.storage.keyed import ExpiringStore
from aislepulse.storage.lake import Lake
from aislepulse.storage.markers import DayMarkers
from aislepulse.storage.nights import NightlyStore, RunMarkers
from aislepulse.storage.swap import REPLACED
from aislepulse.storage.table import Table


class Warehouse:
    """Entry point to the shop's tables, stores, markers and streaming checkpoints.

    Attributes:
        lake: the refined events table, which may be an existing external table.
        markers: completion markers for closed days.
        user_scores, product_scores: running scores, maintained by the streaming job.
        user_score_log, product_score_log: full history of running scores, by `write_day`.
        user_history, product_ranks: decayed preferences and daily totals, updated nightly.
        run_dates: the nightly job's completed and pending run dates.
        answers: the latest serving snapshot published for the storefront.
        cache: optional cache to which the jobs mirror their writes to the four stores.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cache: ScoreCache | None = None,
        lake_path: str | None = None,
        lake_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cache = cache
        self.lake = Lake(spark, lake_path or self.path("lake_events"), lake_format)
        self.markers = DayMarkers(spark, self.root)
        self.user_scores = ExpiringStore(spark, self.path("user_scores"), USER_SCORES)
        self.product_scores = ExpiringStore(
            spark, self.path("product_scores"), PRODUCT_SCORES
        )
        self.user_score_log = self._log("user_score_log", USER_SCORES.schema)
        self.product_score_log = self._log("product_score_log", PRODUCT_SCORES.schema)
        self.user_history = NightlyStore(spark, self.path("user_history"), USER_HISTORY)
        self.product_ranks = NightlyStore(
            spark, self.path("product_ranks"), PRODUCT_RANKS
        )
        self.run_dates = RunMarkers(spark, self.path("nightly"))
        self.answers = ServingSnapshot(spark, self.path("answers"))

    @property
    def running_stores(self) -> tuple[ExpiringStore, ...]:
        """The stores maintained by the streaming job."""
        return self.user_scores, self.product_scores

    @property
    def nightly_stores(self) -> tuple[NightlyStore, ...]:
        """The stores maintained by the nightly job."""
        return self.user_history, self.product_ranks

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def progress_path(self, stream_name: str) -> str:
        """Return the stream's checkpoint location, which holds its source offsets and state."""
        return self.path(f"_progress/{stream_name}")

    def replaced_folders(self) -> list[str]:
        """List the directories of files superseded by later runs, across all tables."""
        entries = HadoopDirectory(self.spark, self.root).glob(f"*/{REPLACED}/*")
        warehouse_paths = {self.path(entry.name) for entry in entries}
        return sorted(warehouse_paths.union(self.lake.replaced_folders()))

    def _log(self, name: str, schema: str) -> Table:
        return Table(
            self.spark, self.path(name), f"{schema}, write_day date", ["write_day"]
        )
