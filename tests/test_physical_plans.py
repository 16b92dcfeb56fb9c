"""Tests for the physical plan properties that let jobs scale on a large cluster."""

import re
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from aislepulse.operators.relational import null_safe_join
from aislepulse.plans import ingestion, nightly, serving, shoppers, streams
from aislepulse.scratch import materialize, get_shared_dir
from aislepulse.session import temporary_settings
from aislepulse.sources import tables
from aislepulse.storage.warehouse import Warehouse
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_nightly_scan_pushes_down_date_filter_and_prunes_columns(spark, sample_dir):
    plan = get_executed_plan(nightly.user_pref_decay(spark, sample_dir))
    assert "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan
    assert "user_session" not in plan
    assert plan.count("Exchange") == 1


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    data_dir = str(
        shutil.copytree(awkward_dir, tmp_path_factory.mktemp("partitioned") / "shop")
    )
    Warehouse(spark, data_dir).lake.import_events(
        tables.lake_events(spark, awkward_dir)
    )
    return data_dir


@pytest.mark.parametrize(
    ("query", "days"),
    [
        (nightly.user_pref_decay, {28, 29, 1}),
        (nightly.upsert_user_history, {28, 29, 1}),
        (shoppers.category_top_users, {28, 29, 1}),
        (streams.events_to_user_top3, {28, 29, 1}),
        (nightly.daily_product_ranks, {1}),
        (nightly.upsert_yesterday_ranks, {1}),
    ],
)
def test_date_bounded_queries_prune_partitions(
    spark, partitioned_dir, monkeypatch, query, days
):
    original_lake_events = tables.lake_events
    scans = []

    def spy_lake_events(*args):
        scans.append(original_lake_events(*args))
        return scans[-1]

    monkeypatch.setattr(tables, "lake_events", spy_lake_events)
    assert not query(spark, partitioned_dir).isEmpty()
    input_paths = " ".join(file for scan in scans for file in scan.inputFiles())
    assert set(map(int, re.findall(r"/day=(\w+)/", input_paths))) == days


def test_category_menu_pushes_down_written_at_filter(spark, sample_dir):
    plan = get_executed_plan(serving.serve_categories(spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(written_at", plan)


def test_rankings_apply_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(serving.serve_category_top5(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_user_filter_is_pushed_down_to_every_scan(spark, awkward_dir):
    plan = get_executed_plan(serving.serve_user_top3(spark, awkward_dir, user_id="u11"))
    assert plan.count("EqualTo(user_id,u11)") == plan.count("FileScan") > 0


def test_filter_does_not_duplicate_message_parsing(spark, sample_dir):
    events_df = ingestion.enrich_events(spark, sample_dir).where(
        "day = 4 AND event_weight > 0"
    )
    plan = get_executed_plan(events_df)
    assert (plan.count("json_tuple"), plan.count("RLIKE")) == (1, 1)
    assert "Exchange" not in plan and "Python" not in plan


def test_skewed_key_is_split_when_joined_to_own_aggregate(spark):
    key = when(col("id") % 3 > 0, col("id")).alias("key")
    df = spark.range(30_000, numPartitions=8).select(
        key, sha1(F.bin("id")).alias("text")
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with temporary_settings(spark, skew_join_settings):
        assert "skew=true" in get_executed_plan(
            null_safe_join(df, df.groupBy("key").count(), ["key"])
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
