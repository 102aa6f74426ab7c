"""Price alerts sent once whatever the batches, and symbols whose returns move alike."""

from __future__ import annotations

import datetime
import math
import os
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.frames import assert_same_rows, spark_rows
from tests.test_streaming import quote, write_topic_files
from tickframe.operators import similarity
from tickframe.plans import batch, streams
from tickframe.sources.tables import stream_table
from tickframe.streaming import alerts

UTC = datetime.timezone.utc


def expected_alerts(rows, threshold: float) -> dict[tuple, set[tuple]]:
    """Records that may stand for each alert, from decoded records in Python."""
    found: dict[tuple, set[tuple]] = {}
    for r in rows:
        prices = (r.close, r.previous_close)
        if r.symbol is None or r.micros is None or any(p is None or not math.isfinite(p) or p <= 0 for p in prices):
            continue
        local = (datetime.datetime(1970, 1, 1, tzinfo=UTC) + datetime.timedelta(microseconds=r.micros)).astimezone(ZoneInfo("America/New_York"))
        change = r.close / r.previous_close - 1
        if local.weekday() < 5 and local.time() >= datetime.time(9, 30) and abs(change) >= threshold:
            key = (r.symbol, local.date(), "up" if change > 0 else "down")
            found.setdefault(key, set()).add((r.partition, r.offset, r.micros, r.close, change))
    return found


def assert_alerts(table, expected) -> None:
    rows = spark_rows(table)
    assert len(rows) == len(expected) and {r[:3] for r in rows} == set(expected)
    assert all(r[3:] in expected[r[:3]] for r in rows)


def test_alerts_are_sent_once_across_stops(spark, sf_small, scratch):
    decoded = batch.decode_messages(spark, sf_small).selectExpr("*", "unix_micros(event_time) AS micros").collect()
    threshold = 0.01
    expected = expected_alerts(decoded, threshold)
    assert len(expected) > 10
    assert_alerts(streams.live_price_alerts(spark, sf_small, os.path.join(scratch, "once"), threshold), expected)

    rows = pq.read_table(os.path.join(sf_small, "messages.parquet"))
    order = np.random.default_rng(4).permutation(len(rows))
    topic, work = os.path.join(scratch, "messages.parquet"), os.path.join(scratch, "work")
    os.makedirs(topic)
    for part, piece in enumerate(np.array_split(order, 3)):  # a stop after each part, and every part again as retries
        for copy in "ab":
            pq.write_table(rows.take(pa.array(piece)), os.path.join(topic, f"part-{part}{copy}.parquet"))
        table = streams.live_price_alerts(spark, scratch, work, threshold)
    assert_alerts(table, expected)


def test_alert_comes_with_the_first_batch_that_crosses(spark, scratch):
    # Made-up quotes of Monday 2025-03-03; 14:30 UTC is 09:30 in New York.
    opening = 14 * 3600 + 1800
    move = lambda seconds, close: quote(seconds, close) | {"previous_close": 100.0}
    batches = [[move(opening - 1, 200.0), move(opening, 104.0)], [move(opening + 60, 105.5)], [move(opening + 120, 120.0), move(opening, 94.0)],
               [move(opening + 5 * 86400, 200.0), move(opening, 0.0), quote(opening, 5.0) | {"previous_close": 0.0}]]
    write_topic_files(os.path.join(scratch, "messages.parquet"), batches)
    out = os.path.join(scratch, "alerts")
    stream = stream_table(spark, scratch, "messages", max_files_per_trigger=1)
    alerts.start_price_alerts(stream, out, os.path.join(scratch, "checkpoint")).awaitTermination()
    found = sorted((r.direction, r.offset) for r in spark.read.parquet(out).collect())
    assert found == [("down", 4), ("up", 2)]


def test_similar_symbols_are_the_same_in_any_blocks(spark, sf_small):
    quotes = batch.complete_quotes(spark, sf_small)
    one = spark_rows(similarity.similar_symbols(quotes, block=10_000))
    assert one
    assert_same_rows(spark_rows(similarity.similar_symbols(quotes, block=7)), one, "small blocks")


def test_correlations_over_common_days():
    pick = np.random.default_rng(3)
    there = (pick.random((12, 40)) < 0.6).astype(float)
    values = pick.normal(size=(12, 40))
    values[0] = 0.25  # constant everywhere
    values[1, 1:] = 1e-7 * values[1, 1:]  # nearly all of its spread lies on one day
    values[2] = 5.0 + 1e-6 * values[2]  # small moves around a large value
    values *= there
    found, n = similarity.correlations((values, there), (values, there), 10)
    for i in range(12):
        for j in range(12):
            common = (there[i] * there[j]).astype(bool)
            assert n[i, j] == common.sum()
            if common.sum() < 10 or 0 in (i, j):
                assert np.isnan(found[i, j])
            else:
                assert abs(found[i, j] - np.corrcoef(values[i, common], values[j, common])[0, 1]) < 1e-7


def test_similar_symbols_of_an_empty_table(spark, sf_small):
    assert similarity.similar_symbols(batch.complete_quotes(spark, sf_small).where("false")).count() == 0
