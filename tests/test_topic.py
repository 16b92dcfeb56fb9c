"""Tests for Kafka and file-backed topics. Broker addresses are fake and are never contacted."""

import pytest
from pyspark.sql.functions import spark_partition_id

from aislepulse import schemas
from aislepulse.functions.times import MINUTE
from aislepulse.sources.topic import (
    EventTimeTopic,
    FileTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from aislepulse.streaming.runner import Pace, start_stream
from tests.support import (
    parse_utc,
    get_executed_plan,
    create_df,
    create_messages_df,
    make_payload,
    collect_sorted_rows,
)


def test_kafka_reads_from_earliest_offset_without_consumer_group(spark):
    topic = open_topic(spark, "kafka://a:9092,b:9092/clicks", {"minPartitions": "64"})
    assert topic.read_options(intake=2_000) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "2000",
        "minPartitions": "64",
    }


def test_kafka_url_requires_topic(spark):
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic(spark, "kafka://a:9092")


def test_from_kafka_maps_records_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_kafka(
        create_df(spark, [(None, b"{}", 2, 7, parse_utc("2024-03-03"))], kafka_schema)
    )
    assert messages_df.dtypes == create_df(spark, [], schemas.MESSAGES).dtypes
    assert collect_sorted_rows(messages_df) == [(2, 7, parse_utc("2024-03-03"), b"{}")]


def create_unsent_messages_df(spark, minutes):
    rows = [
        (parse_utc("2024-03-03") + minute * MINUTE, 1, b"%d" % minute)
        for minute in minutes
    ]
    return create_df(
        spark, rows, "event_time timestamp, line_no bigint, payload binary"
    )


def test_to_kafka_sorts_by_time_with_one_shuffle_and_one_task_per_partition(spark):
    records_df = to_kafka(
        create_unsent_messages_df(spark, range(50_000, 0, -100)), partitions=3
    )
    rows = records_df.withColumn("task", spark_partition_id()).collect()
    for partition in range(3):
        minutes = [
            int(row.value) for row in rows if row.partition == row.task == partition
        ]
        assert len(minutes) > 130 and minutes == sorted(minutes)
    assert len(rows) == 500 and get_executed_plan(records_df).count("Exchange") == 1


def test_kafka_publish_has_default_options_but_requires_partition_count(spark):
    topic = open_topic(spark, "kafka://a:9092/clicks", {"kafka.acks": "all"})
    options = topic.write_options()
    assert (options["kafka.compression.type"], options["kafka.acks"]) == (
        "snappy",
        "all",
    )
    with pytest.raises(ValueError, match="partitions="):
        topic.publish(create_unsent_messages_df(spark, [1]))


def test_publish_assigns_unique_offsets_and_uses_event_time_as_arrival_time(
    spark, tmp_path
):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    for minutes in ([2, 0, 1], [3]):
        topic.publish(create_unsent_messages_df(spark, minutes))
    expected = [
        (offset, parse_utc("2024-03-03") + offset * MINUTE) for offset in range(4)
    ]
    assert (
        collect_sorted_rows(topic.read().select("msg_offset", "received_at"))
        == expected
    )


def test_event_time_topic_keeps_arrival_time_when_event_time_is_missing(
    spark, tmp_path
):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    topic.replay(
        create_messages_df(spark, [make_payload("2020-01-05 10:00:00"), b"ping"]),
        files=1,
    )
    arrival_times = collect_sorted_rows(
        EventTimeTopic(topic).read().select("received_at")
    )
    assert arrival_times == [
        (parse_utc("2020-01-05 10:00"),),
        (parse_utc("2024-03-03"),),
    ]


def test_replayed_archive_streams_in_arrival_order(spark, tmp_path):
    archive = [
        (0, offset, parse_utc("2024-03-03") - offset * MINUTE, None)
        for offset in range(40)
    ]
    topic = FileTopic(spark, str(tmp_path / "topic"), messages_per_file=5)
    batches = []
    topic.replay(create_df(spark, archive, schemas.MESSAGES), files=2)

    start_stream(
        topic.stream(intake=3).select("received_at"),
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)),
        str(tmp_path / "progress"),
        Pace(),
    ).awaitTermination()

    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == sorted(
        (row[2],) for row in archive
    )
