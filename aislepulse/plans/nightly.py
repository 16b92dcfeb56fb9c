"""Nightly job queries: readiness checks, scoring and store upserts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislepulse.functions.times import DAY, date_range, in_date_range
from aislepulse.jobs import nightly
from aislepulse.operators import scores
from aislepulse.operators.gate import get_run_states
from aislepulse.operators.ranking import product_order, rank_all
from aislepulse.operators.relational import null_safe_join, stack
from aislepulse.plans.context import (
    FIRST_DAY,
    RUN_DATE,
    create_empty_warehouse,
    save_and_reload,
    create_warehouse_with_lake,
)
from aislepulse.scratch import materialize
from aislepulse.sources import tables
from aislepulse.storage.warehouse import Warehouse


def daily_batch_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly job for one date, and return the stored entries."""
    days = [*nightly.get_input_days(run_date), run_date]
    events = tables.lake_events(spark, data_dir, days)
    warehouse = create_warehouse_with_lake(
        events.where(in_date_range("event_time", days[0], run_date))
    )
    nightly.run_nightly(warehouse, run_date, nightly.due_at(run_date))
    return _read_stores_after_run(warehouse, run_date).drop("run_date")


def daily_batch_catchup(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = RUN_DATE
) -> DataFrame:
    """Backfill nightly runs for all dates marked complete, and return the store contents."""
    warehouse = create_empty_warehouse(spark)
    events = tables.lake_events(
        spark, data_dir, nightly.get_input_days(*date_range(first, last))
    )
    nightly.catch_up(
        warehouse, first, last, events, tables.status_objects(spark, data_dir)
    )
    return _read_stores_after_run(warehouse, last)


def recover_missed_nights(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = RUN_DATE
) -> DataFrame:
    """Backfill, then write overdue markers and run those dates as of their scheduled times."""
    warehouse = create_empty_warehouse(spark)
    events = tables.lake_events(spark, data_dir)
    status_objects = tables.status_objects(spark, data_dir)
    nightly.catch_up(warehouse, first, last, events, status_objects)
    before = materialize(_read_stores_after_run(warehouse, last).drop("score"))

    overdue = get_run_states(status_objects, events, first, last).where(
        col("state") == "marker_missing"
    )
    warehouse.markers.mark_all(overdue.withColumnRenamed("run_date", "closed_day"))
    nightly.catch_up(
        warehouse,
        first,
        last,
        events,
        stack(status_objects, warehouse.markers.listing()),
    )
    # Force a sort-merge join: entries compress so well that Spark would broadcast hundreds of MB.
    unchanged = before.withColumn("recovered", lit(False)).hint("merge")
    after = null_safe_join(
        _read_stores_after_run(warehouse, last), unchanged, before.columns, "left"
    )
    return after.fillna(True, "recovered")


def closed_day_gate(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = RUN_DATE + DAY,
) -> DataFrame:
    """Report whether each run date is ready, still open or overdue for its completion marker."""
    status_objects = tables.status_objects(spark, data_dir)
    events = tables.lake_events(spark, data_dir)
    return get_run_states(status_objects, events, first, last)


def user_pref_decay(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute time-decayed preference scores per user and category over three days."""
    events = tables.lake_events(spark, data_dir, nightly.get_input_days(run_date))
    return scores.compute_decayed_preferences(events, run_date)


def daily_product_ranks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank all products in each category by total score on the day before the run date."""
    events = tables.lake_events(spark, data_dir, [run_date - DAY])
    totals = scores.compute_previous_day_totals(events, run_date)
    return rank_all(totals, ["category_code"], product_order("daily_score"))


def upsert_user_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert one run's preferences into the existing store, purging expired users."""
    store = create_empty_warehouse(spark).user_history
    now = nightly.due_at(run_date)
    store.load(tables.user_history_store(spark, data_dir))
    events = tables.lake_events(spark, data_dir, nightly.get_input_days(run_date))
    nightly.upsert_preferences(events, store, run_date, now)
    return store.read(now)


def upsert_yesterday_ranks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert one day's product totals into the existing store, purging expired categories."""
    store = create_empty_warehouse(spark).product_ranks
    now = nightly.due_at(run_date)
    store.load(tables.product_rank_store(spark, data_dir))
    events = tables.lake_events(spark, data_dir, [run_date - DAY])
    nightly.upsert_product_totals(events, store, run_date, now)
    return store.read(now)


def decay_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill decayed preferences for all run dates, partitioned by run date."""
    preferences = scores.compute_rolling_preferences(
        tables.lake_events(spark, data_dir)
    )
    return save_and_reload(preferences, "preference_snapshots", out_dir, ["run_date"])


def _read_stores_after_run(warehouse: Warehouse, run_date: date) -> DataFrame:
    return nightly.union_nightly_stores(
        warehouse, lambda store: store.read(nightly.due_at(run_date))
    )
