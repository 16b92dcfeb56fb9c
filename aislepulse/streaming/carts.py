"""Streaming cart-to-purchase conversion tracking.

A stream-stream join would put all rows of a hot key in one task. Instead, each micro-batch is
merged into the stored rows with batch DataFrame operations and written idempotently by batch ID.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when
from pyspark.sql.streaming import StreamingQuery

from aislepulse.functions.events import is_event_type, event_time_if_type
from aislepulse.functions.text import all_non_empty
from aislepulse.functions.times import HOUR, add_duration
from aislepulse.operators.relational import get_max_timestamp, stack
from aislepulse.operators.timelines import with_running_aggregates
from aislepulse.rules import ALLOWED_LATENESS
from aislepulse.sources.topic import Topic
from aislepulse.storage.swap import Batch
from aislepulse.storage.table import Table
from aislepulse.storage.warehouse import Warehouse
from aislepulse.streaming.runner import Pace, read_on_time_events, start_stream


class CartConversions:
    """Tracks whether each cart event led to a purchase of that product within `conversion_window`.

    The table's 'open' partition holds the carts and purchases that future messages could still
    affect. Each micro-batch rewrites only that partition and appends to the 'settled' one.
    """

    def __init__(self, warehouse: Warehouse, conversion_window: timedelta = HOUR):
        self.patience = conversion_window
        self.progress_path = warehouse.progress_path("cart_conversions")
        self.moments = Table(
            warehouse.spark,
            warehouse.path("cart_conversions"),
            "user_id string, product_id string, event_time timestamp, is_cart boolean, "
            "purchased_at timestamp, status string",
            partition_by=["status"],
        )

    def start(self, topic: Topic, config: Pace) -> StreamingQuery:
        """Start matching on-time carts to purchases. Events must be read in arrival order."""
        events = (
            read_on_time_events(topic, config)
            .where(
                is_event_type("cart", "purchase")
                & all_non_empty("user_id", "product_id")
            )
            .withColumns(
                {
                    "is_cart": is_event_type("cart"),
                    "purchased_at": event_time_if_type("purchase"),
                }
            )
            .select(
                "user_id",
                "product_id",
                "event_time",
                "is_cart",
                "purchased_at",
                "received_at",
            )
        )
        return start_stream(events, self._merge, self.progress_path, config)

    def read(self) -> DataFrame:
        """Return each cart's conversion status, which is provisional for open carts."""
        return (
            self.moments.read()
            .where("is_cart")
            .select(
                "user_id",
                "product_id",
                col("event_time").alias("carted_at"),
                "purchased_at",
            )
            .withColumn("converted", col("purchased_at").isNotNull())
        )

    def _merge(self, batch_df: DataFrame, batch: Batch) -> None:
        watermark = get_max_timestamp(batch_df, "received_at") - ALLOWED_LATENESS
        purchased_at = col("purchased_at")
        deadline = add_duration("event_time", self.patience)
        is_settled = least(purchased_at, deadline) <= watermark

        def match_purchases(open_df: DataFrame) -> DataFrame:
            keys = ["user_id", "product_id"]
            events = (
                stack(open_df, batch_df)
                .groupBy(*keys, "event_time")
                .agg(
                    F.max("is_cart").alias("is_cart"),
                    F.min(purchased_at).alias("purchased_at"),
                )
            )
            return (
                with_running_aggregates(
                    events, keys, "event_time", from_now={"purchased_at": F.min}
                )
                .where(col("is_cart") | ~is_settled)
                .withColumn("status", when(is_settled, "settled").otherwise("open"))
                .withColumn(
                    "purchased_at", when(purchased_at <= deadline, purchased_at)
                )
            )

        self.moments.rewrite(self.moments.files([("open",)]), match_purchases, batch)
        self.moments.compact_if_due(batch, ("settled",))
