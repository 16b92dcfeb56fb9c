"""Revenue metrics, computed from raw messages because the refined table omits brand and price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from aislepulse.functions.events import event_day, has_event_time, is_event_type
from aislepulse.functions.text import empty_as_null
from aislepulse.operators.refine import decode, enrich, deduplicate_events
from aislepulse.schemas import EXPORT_FIELDS

_PRICE_PATTERN = r"\A\d{1,9}(\.\d{1,2})?\z"


def compute_brand_revenue(messages: DataFrame) -> DataFrame:
    """Aggregate deduplicated purchases and their revenue by day, category and brand.

    Missing brands are reported as null. `unpriced` counts purchases without a parseable price.
    """
    purchases = enrich(decode(messages, EXPORT_FIELDS)).where(
        has_event_time() & is_event_type("purchase")
    )
    price = col("price")
    cents = when(
        price.rlike(_PRICE_PATTERN),
        (price.try_cast("decimal(11,2)") * 100).cast("bigint"),
    )
    return (
        deduplicate_events(purchases, ["category_code", "brand", "price"])
        .withColumn("cents", cents)
        .groupBy(event_day(), "category_code", empty_as_null("brand").alias("brand"))
        .agg(
            count("*").alias("purchases"),
            count_if(col("cents").isNull()).alias("unpriced"),
            zeroifnull(F.sum("cents")).alias("revenue_cents"),
        )
    )
