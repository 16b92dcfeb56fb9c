"""Tests for keyed tables, expiring stores and their replication to the cache."""

import json
import random
import re
import uuid
from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rand, sha1

from aislepulse.functions.times import HOUR, MICROSECOND
from aislepulse.jobs.nightly import run_nightly
from aislepulse.layouts import USER_HISTORY
from aislepulse.storage.keyed import ExpiringStore, KeyedTable
from aislepulse.storage.swap import write_of
from tests.support import (
    parse_utc,
    get_executed_plan,
    create_df,
    sort_rows,
    collect_sorted_rows,
)

START = parse_utc("2024-03-08")
HISTORY_TTL = USER_HISTORY.lifetime


def test_upsert_keeps_latest_value_and_limits_revision_count(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id string, score int", ["id"], max_revisions=2
    )
    for rows in ([("a", 9), (None, 9), ("", 9)], [("a", 1)], [(None, 2)], [("b", 3)]):
        table.upsert(create_df(spark, rows, "id string, score int"))
    assert collect_sorted_rows(table.read()) == [(None, 2), ("", 9), ("a", 1), ("b", 3)]
    assert len(set(map(write_of, table.revisions.files()))) == 2


@pytest.mark.parametrize("purges", [False, True], ids=["unpurged", "purged"])
def test_expiring_store_matches_in_memory_ttl_model(spark, tmp_path, purges):
    store, rng, now = (
        ExpiringStore(spark, str(tmp_path), USER_HISTORY),
        random.Random(1),
        START,
    )
    users = [None, "", *"abcdefghijklmn"]
    entries = {}
    expiry_by_user = {}
    for interval in (
        HOUR,
        HISTORY_TTL / 2,
        HISTORY_TTL / 2,
        HISTORY_TTL / 2 - MICROSECOND,
        HISTORY_TTL / 2,
    ):
        now += interval
        updates = [
            (user, rng.choice("xyz"), rng.random(), now)
            for user in rng.sample(users, 10)
        ]
        store.upsert(create_df(spark, updates, USER_HISTORY.schema))
        if purges:
            store.tidy(now, turn=0)
        for user, category, score, _ in updates:
            if expiry_by_user.get(user, now) <= now:
                entries[user] = {}
            entries[user][category], expiry_by_user[user] = (
                score,
                now,
            ), now + HISTORY_TTL

    assert collect_sorted_rows(store.read(now)) == sort_rows(
        (user, category, *entry, expires_at)
        for user, expires_at in expiry_by_user.items()
        for category, entry in entries[user].items()
        if expires_at > now
    )
    assert collect_sorted_rows(store.read(now + HISTORY_TTL)) == []


def test_purge_removes_expired_keys_and_keeps_old_entries_of_unexpired_keys(
    spark, warehouse
):
    store = warehouse.user_history
    stale_time = START - 5 * HISTORY_TTL
    snapshot = [
        ("gone", "x", 1, stale_time),
        ("live", "x", 1, stale_time),
        ("live", "y", 1, START),
    ]
    store.load(create_df(spark, snapshot, USER_HISTORY.schema))
    store.purge(START)
    stored_df = store.revisions.read().select("user_id", "category_code")
    assert collect_sorted_rows(stored_df) == [("live", "x"), ("live", "y")]


def create_user_entries_df(spark, num_users):
    columns = {
        "category_code": lit("x"),
        "final_score": rand(0),
        "written_at": lit(START),
    }
    return (
        spark.range(num_users)
        .select(sha1(F.bin("id")).alias("user_id"))
        .withColumns(columns)
    )


def test_small_upserts_do_not_read_or_rewrite_large_snapshot(
    spark, tmp_path, monkeypatch
):
    store = ExpiringStore(
        spark, str(tmp_path), USER_HISTORY, max_revisions=4, buckets=2
    )
    store.load(create_user_entries_df(spark, 50_000))
    table, opened_files = store.revisions, set()
    snapshot_files = table.files().keys()
    read_files = table.read_files
    monkeypatch.setattr(
        table,
        "read_files",
        lambda files: opened_files.update(files) or read_files(files),
    )

    for batch_id in range(32):
        store.upsert(
            create_df(
                spark, [(f"u{batch_id % 9}", "x", batch_id, START)], USER_HISTORY.schema
            )
        )
        store.tidy(START, batch_id)

    assert opened_files and all("kind=changes" in name for name in opened_files)
    assert (
        snapshot_files <= table.files().keys()
        and len(list(tmp_path.rglob("*.parquet"))) <= 10
    )
    assert store.read(START).count() == 50_009
    assert collect_sorted_rows(store.read(START, "u4").select("final_score")) == [(31,)]


def test_large_changes_are_compacted_into_snapshot_of_scheduled_bucket(spark, tmp_path):
    store = ExpiringStore(
        spark, str(tmp_path), USER_HISTORY, max_revisions=2, buckets=2
    )
    for write in (store.load, store.upsert, store.upsert):
        write(create_user_entries_df(spark, 1_000))
    store.tidy(START, turn=3)
    partitions = collect_sorted_rows(
        store.revisions.read().select("bucket", "kind").distinct()
    )
    assert partitions == [(0, "changes"), (0, "snapshot"), (1, "snapshot")]


def test_key_lookup_prunes_to_single_bucket(spark, warehouse):
    users_df = create_user_entries_df(spark, 100)
    warehouse.user_history.load(users_df)
    plan = get_executed_plan(
        warehouse.user_history.read(START, users_df.first().user_id)
    )
    assert re.search(r"PartitionFilters: .*bucket#\d+ = \d", plan)


def make_recording_client(output_dir):
    """Return a factory for fake executor-side Redis clients that write each request to a file."""

    def pipeline(transaction):
        commands = []
        return SimpleNamespace(
            hset=lambda key, mapping: commands.append(("hset", key, mapping)),
            zadd=lambda key, mapping: commands.append(("zadd", key, mapping)),
            pexpireat=lambda key, when: commands.append(
                ("pexpireat", key, {"at": when})
            ),
            execute=lambda: (output_dir / f"{uuid.uuid4()}.request").write_text(
                json.dumps(commands)
            ),
        )

    return lambda: nullcontext(SimpleNamespace(pipeline=pipeline))
