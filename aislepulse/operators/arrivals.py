"""Completeness and lateness metrics for messages arriving on the topic."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from aislepulse.functions.events import event_weight, has_event_time
from aislepulse.functions.times import MINUTE, add_duration, seconds_between
from aislepulse.operators.relational import null_safe_join
from aislepulse.operators.timelines import with_running_aggregates
from aislepulse.rules import ALLOWED_LATENESS, EVENT_KEY
from aislepulse.schemas import MESSAGE_ID
from aislepulse.scratch import materialize

CANDIDATE_LATENESS_MINUTES = (1, 5, 10, 30, 60, 360, 1440)


def find_late_arrivals(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return messages that lagged the maximum event time seen so far by at least `lateness`.

    `at_risk` flags messages whose event has no on-time duplicate, so a stream may have dropped it.
    """
    arrivals = _with_max_event_time(events)
    on_time_events = (
        arrivals.where(~_is_late(lateness))
        .groupBy(*EVENT_KEY)
        .agg(lit(True).alias("safe"))
    )
    return null_safe_join(
        arrivals.where(_is_late(lateness)), on_time_events, EVENT_KEY, "left"
    ).select(
        *MESSAGE_ID,
        "event_time",
        "newest_time",
        seconds_between("event_time", "newest_time").alias("seconds_behind"),
        col("safe").isNull().alias("at_risk"),
    )


def estimate_watermark_losses(
    events: DataFrame, lateness_minutes: Sequence[int] = CANDIDATE_LATENESS_MINUTES
) -> DataFrame:
    """Estimate the distinct events and total score a stream may drop for each watermark delay.

    The maximum event time never decreases, so an event is at risk if and only if its first
    occurrence is late.
    """
    first_arrivals = (
        _with_max_event_time(events)
        .groupBy(*EVENT_KEY)
        .agg(F.min("newest_time").alias("newest_time"))
    )

    def build_loss_metrics(delay_minutes: int) -> Column:
        at_risk = _is_late(delay_minutes * MINUTE)
        return struct(
            lit(delay_minutes).alias("allowance_minutes"),
            count_if(at_risk).alias("events_at_risk"),
            try_divide(count_if(at_risk), count("*")).alias("share_at_risk"),
            zeroifnull(F.sum(when(at_risk, event_weight()))).alias("score_at_risk"),
        )

    totals = first_arrivals.agg(
        array(*map(build_loss_metrics, lateness_minutes)).alias("losses")
    )
    return totals.select(inline("losses"))


def compute_partition_health(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count messages, missing offsets, missing event times and delayed messages per topic partition."""
    offset_span = F.max("msg_offset") - F.min("msg_offset") + 1
    return events.groupBy("partition_id").agg(
        count("*").alias("messages"),
        (offset_span - count("*")).alias("missing_offsets"),
        count_if(~has_event_time()).alias("untimed"),
        count_if(add_duration("event_time", lateness) <= col("received_at")).alias(
            "delayed"
        ),
        F.max("received_at").alias("last_received_at"),
    )


def _with_max_event_time(events: DataFrame) -> DataFrame:
    """Return messages with an event time, adding the maximum event time so far as `newest_time`.

    The running maximum is computed over distinct arrival times, however many messages share one.
    """
    arrivals = materialize(
        events.where(has_event_time()).select(*MESSAGE_ID, "received_at", *EVENT_KEY)
    )
    max_by_arrival = arrivals.groupBy("received_at").agg(
        F.max("event_time").alias("newest_time")
    )
    running_max = with_running_aggregates(
        max_by_arrival, [], "received_at", until_now={"newest_time": F.max}
    )
    return null_safe_join(arrivals, running_max, ["received_at"])


def _is_late(lateness: timedelta) -> Column:
    return add_duration("event_time", lateness) <= col("newest_time")
