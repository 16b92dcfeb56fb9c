"""Product catalog table, updated incrementally from event messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from aislepulse.functions.events import has_event_time
from aislepulse.functions.text import empty_as_null, all_non_empty
from aislepulse.functions.times import parse_event_time
from aislepulse.operators.refine import decode
from aislepulse.operators.relational import with_column_evaluated_once
from aislepulse.schemas import MESSAGE_ID
from aislepulse.sources.topic import Topic
from aislepulse.storage.keyed import KeyedTable
from aislepulse.storage.warehouse import Warehouse
from aislepulse.streaming.runner import Pace, start_stream

_FIELDS = ("event_time", "product_id", "category_id", "category_code", "brand", "price")
_PRICE_PATTERN = r"^[0-9]{1,12}(\.[0-9]{1,2})?\z"


class ProductCatalog:
    """Each product's latest category, brand and price, with first and last seen timestamps.

    Each field takes its latest valid value, so a message without a brand does not clear the stored
    one, and a late message only updates fields that no newer message has set.
    """

    def __init__(self, warehouse: Warehouse):
        self.progress_path = warehouse.progress_path("product_catalog")
        self.products = KeyedTable(
            warehouse.spark,
            warehouse.path("product_catalog"),
            "product_id string, category_id string, category_path string, brand string, "
            "price_cents bigint, first_seen timestamp, last_seen timestamp",
            keys=["product_id"],
        )

    def start(self, topic: Topic, config: Pace) -> StreamingQuery:
        """Start a query that upserts the products in each micro-batch."""
        price = when(
            col("price").rlike(_PRICE_PATTERN), col("price").try_cast("decimal(14, 2)")
        )
        fields = {
            "category_id": empty_as_null("category_id"),
            "category_path": empty_as_null("category_code"),
            "brand": empty_as_null("brand"),
            "price_cents": (price * 100).cast("bigint"),
        }
        raw_events = decode(topic.stream(config.intake), _FIELDS)
        products = (
            with_column_evaluated_once(
                raw_events, "event_time", parse_event_time("event_time")
            )
            .where(has_event_time() & all_non_empty("product_id"))
            .groupBy("product_id")
            .agg(
                *(
                    _latest_non_null(value).alias(name)
                    for name, value in fields.items()
                ),
                F.min("event_time").alias("first_seen"),
                F.max("event_time").alias("last_seen"),
            )
        )
        return start_stream(products, self.products.upsert, self.progress_path, config)

    def read(self) -> DataFrame:
        """Return all products."""
        return self.products.read()


def _latest_non_null(value: Column) -> Column:
    versioned_value = struct(
        "event_time", "received_at", *MESSAGE_ID, value.alias("value")
    )
    return F.max(when(value.isNotNull(), versioned_value))["value"]
