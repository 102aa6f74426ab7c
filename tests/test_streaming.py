"""Streaming jobs: equality with batch, restarts without repeats, and late rows against the watermark."""

from __future__ import annotations

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.frames import assert_same_rows, spark_rows
from tickframe.plans import batch, streams
from tickframe.sources.tables import stream_table
from tickframe.streaming import live

KAFKA_SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                          ("partition", pa.int32()), ("offset", pa.int64()),
                          ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def write_topic_files(folder: str, batches: list[list[dict]]) -> None:
    """One Parquet file per batch of made-up quote records, in the columns of a Kafka source."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for i, records in enumerate(batches):
        rows = []
        for rec in records:
            rows.append({"key": None, "value": json.dumps(rec).encode(), "topic": "quotes", "partition": 0,
                         "offset": offset, "timestamp": datetime.datetime(2025, 3, 3, tzinfo=datetime.timezone.utc),
                         "timestampType": 1})
            offset += 1
        pq.write_table(pa.Table.from_pylist(rows, KAFKA_SCHEMA), os.path.join(folder, f"part-{i:03d}.parquet"))


def quote(seconds: int, close: float) -> dict:
    # Made-up quote at a number of seconds after midnight UTC on 2025-03-03.
    ms = int(datetime.datetime(2025, 3, 3, tzinfo=datetime.timezone.utc).timestamp() * 1000) + seconds * 1000
    return {"symbol": "AAA", "timestamp": ms, "open": close, "high": close, "low": close, "close": close,
            "volume": 1.0, "previous_close": close}


def test_live_job_equals_batch(spark, sf_tiny, scratch):
    actual = spark_rows(streams.live_quote_processing(spark, sf_tiny, work=os.path.join(scratch, "live")))
    expected = spark_rows(batch.topic_window_average(spark, sf_tiny))
    assert_same_rows(actual, expected, "live windows")


def test_quote_table_equals_decoded_topic(spark, odd_dir, scratch):
    actual = spark_rows(streams.stream_quotes_to_parquet(spark, odd_dir, work=os.path.join(scratch, "q")))
    assert_same_rows(actual, spark_rows(batch.decode_messages(spark, odd_dir)), "quote table")


def test_restart_keeps_each_record_once(spark, odd_dir, scratch):
    topic = os.path.join(scratch, "topic", "messages.parquet")
    rows = pq.read_table(os.path.join(odd_dir, "messages.parquet")).to_pylist()
    half = len(rows) // 2
    os.makedirs(topic)
    pq.write_table(pa.Table.from_pylist(rows[:half]), os.path.join(topic, "part-000.parquet"))
    work = os.path.join(scratch, "work")
    base = os.path.dirname(topic)
    first = streams.stream_quotes_to_parquet(spark, base, work=work).count()
    assert first == half
    pq.write_table(pa.Table.from_pylist(rows[half:]), os.path.join(topic, "part-001.parquet"))
    table = streams.stream_quotes_to_parquet(spark, base, work=work)
    assert table.count() == len(rows)
    assert table.select("partition", "offset").distinct().count() == len(rows)
    archive_work = os.path.join(scratch, "archive")
    archived = streams.archive_topic(spark, base, work=archive_work)
    assert archived.select("partition", "offset").distinct().count() == archived.count()
    assert_same_rows(spark_rows(archived.select("partition", "offset")),
                     spark_rows(batch.valid_messages(spark, odd_dir).select("partition", "offset")), "archive")


def test_late_rows_follow_the_watermark(spark, scratch):
    base = os.path.join(scratch, "late")
    write_topic_files(os.path.join(base, "messages.parquet"),
                      [[quote(10, 10.0)], [quote(400, 3.0)], [quote(20, 30.0)], [quote(30, 99.0)]])
    work = os.path.join(scratch, "late-work")
    stream = stream_table(spark, base, "messages", max_files_per_trigger=1)
    live.run_live_processing(stream, f"{work}/quotes", live.batch_folder_sink(f"{work}/updates"),
                             f"{work}/checkpoints")
    updates = spark.read.parquet(f"{work}/updates").orderBy("batch_id", "window_start").collect()
    got = [(u.batch_id, u.window_start.minute, u.moving_avg) for u in updates]
    # Batch 2's row is late but counts: the watermark moves only after the batch.
    assert got == [(0, 0, 10.0), (1, 5, 3.0), (2, 0, 20.0)]
    assert spark.read.parquet(f"{work}/quotes").count() == 4


def test_topic_job_runs_on_until_a_query_fails(spark, scratch, monkeypatch):
    base, work = os.path.join(scratch, "topic-job"), os.path.join(scratch, "topic-work")
    write_topic_files(os.path.join(base, "messages.parquet"), [[quote(10, 10.0)], [quote(20, 30.0)]])
    # No broker here: the topic's records come from files.
    monkeypatch.setattr(live, "kafka_stream", lambda spark, servers, topic, offsets: stream_table(
        spark, base, topic, max_files_per_trigger=1))
    finished = live.start_quote_table(live.decode_messages(stream_table(spark, base, "messages")), f"{work}/other",
                                      f"{work}/other-checkpoint")
    finished.awaitTermination()
    write = live.batch_folder_sink(f"{work}/updates")

    def sink(batch, batch_id):
        if batch_id == 1:
            raise OSError("disk full")
        write(batch, batch_id)

    with pytest.raises(StreamingQueryException, match="disk full"):
        live.run_live_topic(spark, "broker:9092", "messages", f"{work}/quotes", sink, f"{work}/checkpoints", "earliest")
    assert not spark.streams.active
    assert [u.moving_avg for u in spark.read.parquet(f"{work}/updates").collect()] == [10.0]


def test_stream_publisher_equals_batch(spark, sf_tiny, scratch):
    actual = streams.stream_publish_quotes(spark, sf_tiny, work=os.path.join(scratch, "pub"))
    assert_same_rows(spark_rows(actual), spark_rows(batch.publish_quotes(spark, sf_tiny)), "publisher")
