"""Stored layouts, merged tables, corrected averages, coverage and live forecasts. Hand-made quotes are made up for the tests."""

from __future__ import annotations

import datetime
import math
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, spark_rows
from tickframe.operators import prices, quotes, storage
from tickframe.operators.coverage import window_coverage
from tickframe.plans import batch, streams
from tickframe.schema import QUOTE_FIELDS
from tickframe.sources.tables import read_table, stream_table
from tickframe.streaming import corrections

UTC = datetime.timezone.utc
at = lambda minute, second=0, hour=10: datetime.datetime(2025, 3, 3, hour, minute, second, tzinfo=UTC)


def test_coverage_of_a_small_watchlist(spark):
    rows = [("A", at(1)), ("A", at(17)), ("A", at(17)), ("B", at(44, 59)), (None, at(59)), ("A", None)]
    watched = [("A", True, at(0, 0, 9)), ("B", True, at(20, 1)), ("never", True, at(0, 0, 1)), ("off", False, at(0, 0, 1)), ("late", True, at(50))]
    got = window_coverage(spark.createDataFrame(rows, "symbol string, event_time timestamp"),
                          spark.createDataFrame(watched, "symbol string, active boolean, added_at timestamp"))
    minutes = lambda micros: (micros - int(at(0).timestamp()) * 10**6) // 60_000_000
    assert sorted((s, minutes(a), minutes(b), n) for s, a, b, n in spark_rows(got)) == [
        ("A", 5, 15, 2), ("A", 20, 45, 5), ("B", 25, 40, 3), ("never", 0, 45, 9)]


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_store_holds_the_same_rows_in_small_files(spark, which, request, scratch):
    folder = request.getfixturevalue(which)
    path, limit = os.path.join(scratch, "store"), 100
    report = {r.symbol: r for r in batch.symbol_store(spark, folder, path, limit).collect()}
    table = read_table(spark, folder, "quotes")
    stored = storage.read_by_symbol(spark, path)
    assert_same_rows(spark_rows(stored.select(*table.columns)), spark_rows(table), "store")
    files = spark.read.parquet(f"{path}/rows").groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) <= limit
    assert all(r.quotes / limit <= r.files <= 2 + 2 * r.quotes / limit for r in report.values())
    symbol = max((s for s in report if s), key=lambda s: report[s].quotes)
    few = storage.read_by_symbol(spark, path, [symbol])
    assert few.select(F.input_file_name()).distinct().count() == report[symbol].files < len(files)
    assert_same_rows(spark_rows(quotes.symbol_series(few, symbol).drop("seq", "position")), spark_rows(batch.symbol_series(spark, folder, symbol).drop("seq", "position")), "series")
    assert storage.read_by_symbol(spark, path, ["no such symbol"]).count() == 0


def test_rebuilt_table_holds_every_quote_once(spark, odd_dir, scratch):
    table, archive = read_table(spark, odd_dir, "quotes"), read_table(spark, odd_dir, "archive")
    before = sorted(os.listdir(odd_dir))
    got = spark_rows(storage.rebuild_quote_table(table, archive, os.path.join(scratch, "a"), 1000))
    key = lambda row: tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)
    expected: dict[tuple, list[bool]] = {}
    for source, rows in enumerate((table, batch.decode_archive(spark, odd_dir))):
        for row in rows.select(*QUOTE_FIELDS).collect():
            if row.symbol is not None and row.timestamp is not None:
                expected.setdefault(key(row), [False, False])[source] = True
    assert {key(r[:8]): [*r[9:]] for r in got} == expected and len(got) == len(expected)
    again = storage.rebuild_quote_table(table.union(table).orderBy(F.rand(3)), archive.union(archive), os.path.join(scratch, "b"), 1000)
    assert_same_rows(spark_rows(again), got, "repeated input")
    assert sorted(os.listdir(odd_dir)) == before


def test_latest_price_before_each_row(spark):
    pick = random.Random(5)
    moments = [at(0) + datetime.timedelta(seconds=600 * pick.randint(0, 400)) for _ in range(300)]
    symbol = lambda: "hot" if pick.random() < 0.9 else pick.choice("ab")
    values = [(symbol(), t, i % 50, float(i)) for i, t in enumerate(moments)]
    rows = [(i, symbol(), t) for i, t in enumerate(moments[::2])] + [(999, "none", at(0)), (998, None, at(0))]
    found = prices.latest_before(spark.createDataFrame(rows, "id int, symbol string, event_time timestamp"),
                                 spark.createDataFrame(values, "symbol string, event_time timestamp, seq long, value double"), "price", 3600)
    tied = {}
    for s, t, seq, v in values:
        tied.setdefault((s, t, seq), set()).add(v)
    for r in found.collect():
        earlier = [(t, seq) for s, t, seq, _ in values if s == r.symbol and t < r.event_time.replace(tzinfo=r.event_time.tzinfo or UTC)]
        assert r.price in tied[(r.symbol, *max(earlier))] if earlier else r.price is None


def test_late_quotes_correct_closed_windows(spark, odd_dir, scratch):
    rows = pq.read_table(os.path.join(odd_dir, "quotes.parquet"))
    order = np.random.default_rng(2).permutation(len(rows))
    base, work = os.path.join(scratch, "quotes"), os.path.join(scratch, "work")
    os.makedirs(os.path.join(base, "quotes.parquet"))
    seen = 0
    for part, end in enumerate((len(rows) // 3, len(rows) // 2, len(rows))):  # each part comes after a stop
        for i, piece in enumerate(np.array_split(order[seen:end], 3)):
            pq.write_table(rows.take(pa.array(np.sort(piece))), os.path.join(base, "quotes.parquet", f"part-{part}-{i}.parquet"))
        seen = end
        stream = stream_table(spark, base, "quotes", max_files_per_trigger=1)
        corrections.start_window_corrections(stream, f"{work}/sums", f"{work}/checkpoint", merge_every=2).awaitTermination()
        got = corrections.corrected_averages(spark, f"{work}/sums")
        assert_same_rows(spark_rows(got.drop("closes")), spark_rows(batch.window_average(spark, base)), f"after part {part}")
    once = streams.correct_window_averages(spark, base, os.path.join(scratch, "once"))
    assert_same_rows(spark_rows(once), spark_rows(got), "one batch")
