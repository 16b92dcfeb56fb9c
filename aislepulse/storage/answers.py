"""Precomputed storefront responses, supporting point lookups without a full scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislepulse.storage.keyed import BUCKETS, bucket_for_key
from aislepulse.storage.table import Table

_SCHEMA = (
    "request string, lookup_key string, members array<string>, scores array<bigint>, "
    "valid_until timestamp, bucket int"
)


class ServingSnapshot:
    """A table with one row per `request` and `lookup_key`, hash-partitioned and sorted by key."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.table = Table(spark, path, _SCHEMA, partition_by=["request", "bucket"])
        self.buckets = buckets

    def publish(self, responses: DataFrame) -> None:
        """Overwrite all responses, removing keys that have expired since the last publish."""
        partition_cols = self.table.partition_by
        bucketed = responses.withColumn(
            "bucket", bucket_for_key(col("lookup_key"), self.buckets)
        )
        ordered = bucketed.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, "lookup_key"
        )
        self.table.replace(self.table.files(), ordered)

    def read(self) -> DataFrame:
        """Read all responses."""
        return self.table.read().drop("bucket")

    def look_up(self, request: str, key: str) -> DataFrame:
        """Return the response for a key, or an empty DataFrame if there is none."""
        in_bucket = col("bucket") == bucket_for_key(lit(key), self.buckets)
        responses = self.table.read([(request,)])
        return responses.where(in_bucket & (col("lookup_key") == key)).drop("bucket")
