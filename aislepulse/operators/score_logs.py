"""Compact, rebuild and audit the append-only logs of running scores."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    to_json,
    xxhash64,
)

from aislepulse.functions.times import MINUTE, period_index, period_start
from aislepulse.layouts import PRODUCT_SCORES, StoreLayout
from aislepulse.operators.scores import compute_running_totals


def get_latest_product_writes(log: DataFrame) -> DataFrame:
    """Return each product's latest row and its number of `writes`, excluding replayed batches."""
    return (
        log.groupBy(*PRODUCT_SCORES.entry)
        .agg(
            F.max(struct("written_at", "batch_id", "pop_score", "event_time")).alias(
                "last"
            ),
            count_distinct("written_at", "batch_id").alias("writes"),
        )
        .select("*", "last.*")
        .select(*log.columns, "writes")
    )


def simulate_product_score_log(
    events: DataFrame, trigger_interval: timedelta = MINUTE
) -> DataFrame:
    """Return the running scores a stream would log at every multiple of `trigger_interval`.

    The window processes one row per product and trigger, regardless of message volume.
    """
    trigger_at = period_start(
        period_index("received_at", trigger_interval) + 1, trigger_interval
    )
    keys = [trigger_at.alias("trigger_at"), "category_code", "product_id"]
    running_window = Window.partitionBy(*PRODUCT_SCORES.entry).orderBy("trigger_at")
    return compute_running_totals(events, keys, "pop_score").withColumns(
        {
            "pop_score": F.sum("pop_score").over(running_window),
            "event_time": F.max("event_time").over(running_window),
        }
    )


def summarize_stream_runs(log: DataFrame, layout: StoreLayout) -> DataFrame:
    """Summarize each stream run in a log, including its number of replayed rows.

    A new run starts when the batch ID decreases or repeats with different totals, which means the
    checkpoint and its aggregation state were lost. The window processes one row per trigger.
    """
    batch_window = Window.orderBy("written_at", "batch_id")
    replayed_rows = F.sum("count") - count_distinct(struct(*layout.entry))
    totals_checksum = bit_xor(xxhash64(to_json(struct(*layout.entry, layout.score))))
    batch_id_delta = col("batch_id") - lag("batch_id").over(batch_window)
    totals_changed = col("totals") != lag("totals").over(batch_window)
    return (
        log.groupBy("written_at", "batch_id", *layout.entry, layout.score)
        .count()
        .groupBy("written_at", "batch_id")
        .agg(
            F.sum("count").alias("row_count"),
            replayed_rows.alias("replayed_rows"),
            totals_checksum.alias("totals"),
        )
        .withColumn(
            "restarts", (batch_id_delta < 0) | ((batch_id_delta == 0) & totals_changed)
        )
        .withColumn("run", count_if("restarts").over(batch_window) + 1)
        .groupBy("run")
        .agg(
            F.min("written_at").alias("first_write"),
            F.max("written_at").alias("last_write"),
            count("*").alias("batches"),
            F.sum("row_count").alias("row_count"),
            F.sum("replayed_rows").alias("replayed_rows"),
        )
    )
