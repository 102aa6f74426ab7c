"""Small hand-built inputs with known answers, including the odd cases the tables rarely show."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.codec import decode_quote
from tickframe.functions.timefn import local_wall_clock
from tickframe.operators import indicators as ind
from tickframe.operators import ingest
from tickframe.operators import samples as smp
from tickframe.operators.ordering import with_position

UTC = datetime.timezone.utc
QUOTES = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("timestamp", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "volume", "previous_close"]],
    T.StructField("event_time", T.TimestampType()), T.StructField("seq", T.LongType()),
])


def series(spark, closes, symbol="AAA", volumes=None):
    """Made-up quotes one minute apart with the given closes."""
    start = datetime.datetime(2025, 3, 3, 15, tzinfo=UTC)
    rows = []
    for i, c in enumerate(closes):
        t = start + datetime.timedelta(minutes=i)
        vol = 100.0 if volumes is None else volumes[i]
        rows.append((symbol, int(t.timestamp() * 1000), c, c, c, c, vol, c, t, i))
    return spark.createDataFrame(rows, QUOTES)


def ramp(n=40):
    return [float(i) for i in range(1, n + 1)]


def test_ramp_features(spark):
    rows = ind.feature_table(series(spark, ramp())).orderBy("seq").collect()
    assert len(rows) == 31
    first = rows[0]
    assert first.close == 10 and first.price_diff == 1
    assert math.isclose(first.returns, 1 / 9)
    assert math.isclose(first.volatility, 0.0352219146, rel_tol=1e-9)
    assert first.moving_avg_5 == 8 and first.moving_avg_10 == 5.5


def _symbol_seq(row):
    return row.symbol, row.seq


@pytest.mark.parametrize("bucket_rows", [10, 13, 1 << 20])
def test_bucket_size_does_not_change_indicators(spark, bucket_rows):
    quotes = series(spark, ramp(60), "AAA").unionByName(series(spark, [float(v % 7) for v in range(50)], "BBB"))
    got = ind.add_indicators(ind.quote_series(quotes), bucket_rows).drop("pos").collect()
    want = ind.add_indicators(ind.quote_series(quotes)).drop("pos").collect()
    assert sorted(got, key=_symbol_seq) == sorted(want, key=_symbol_seq)


@pytest.mark.parametrize("bucket_rows", [21, 25, 1 << 20])
def test_bucket_size_does_not_change_samples(spark, bucket_rows):
    gappy = ramp(90)
    gappy[40] = None
    quotes = series(spark, gappy, "AAA").unionByName(series(spark, [float(v % 11 + 1) for v in range(70)], "BBB"))
    got, _ = smp.prepared_samples(quotes, bucket_rows=bucket_rows)
    want, _ = smp.prepared_samples(quotes)
    cols = ["symbol", "idx", "x", "y", "split", "r"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
    assert got.count() == 90 - 10 - 29 + 70 - 29


def test_zero_and_null_close(spark):
    zero = ramp()
    zero[19] = 0.0
    assert ind.feature_table(series(spark, zero)).count() == 26
    null = ramp()
    null[19] = None
    assert ind.feature_table(series(spark, null)).count() == 21
    nan = ramp()
    nan[19] = float("nan")
    assert ind.feature_table(series(spark, nan)).count() == 21


def test_null_volume_drops_one_row(spark):
    vols = [100.0] * 40
    vols[19] = None
    quotes = series(spark, ramp(), volumes=vols)
    assert ind.feature_table(quotes).count() == 30
    assert smp.sequences(quotes).count() == 10


def test_ramp_samples_and_split(spark):
    quotes = series(spark, ramp())
    samples = smp.training_samples(quotes).orderBy("idx").collect()
    assert len(samples) == 11
    assert [s.split for s in samples].count("train") == 8
    assert math.isclose(samples[0].y, 20 / 30)
    assert all(v[5] == 0 for v in samples[0].x)


def test_flat_series_scales_to_zero(spark):
    rows = smp.scale_features(series(spark, [5.0] * 40)).collect()
    assert rows and all(getattr(r, f) == 0 for r in rows for f in ["close", "returns", "moving_avg_5", "price_diff"])


@pytest.mark.parametrize("n,expected", [(29, 0), (30, 1), (33, 4), (34, 5)])
def test_short_series(spark, n, expected):
    quotes = series(spark, ramp(n))
    assert smp.sequences(quotes).count() == expected
    status = smp.training_readiness(quotes).collect()[0].status
    assert status == ("ok" if n == 34 else "too_short")


@pytest.mark.parametrize("n_train,ranges", [(8, [(2, 4), (4, 6), (6, 8)]), (11, [(5, 7), (7, 9), (9, 11)])])
def test_fold_ranges(spark, n_train, ranges):
    n = -(-n_train * 5 // 4)
    while (4 * n) // 5 != n_train:
        n += 1
    samples = spark.range(n).select(F.lit("AAA").alias("symbol"), F.col("id").alias("idx"), F.lit(n).alias("n"))
    folds = smp.fold_assignments(samples).where("role = 'test'").groupBy("fold").agg(
        F.min("idx").alias("lo"), F.max("idx").alias("hi")).orderBy("fold").collect()
    assert [(r.lo, r.hi + 1) for r in folds] == ranges


def test_payloads(spark):
    fetched = datetime.datetime(2025, 3, 3, 15, 0, 0, 123456, tzinfo=UTC)
    # Made-up poll responses.
    rows = [("A", fetched, 200, "{}"), ("B", fetched, 200, '{"c": null}'), ("C", fetched, 200, "[1]"),
            ("D", fetched, 429, '{"c": 1}'), ("E", fetched, 200, '{"c": "1.5", "v": 3}'), ("F", fetched, 200, None),
            ("G", fetched, 200, '{"c": 1} trailing')]
    df = spark.createDataFrame(rows, "symbol string, fetched_at timestamp, status int, body string")
    normalized = {r.symbol: r for r in ingest.normalize_payloads(df).collect()}
    assert set(normalized) == {"A", "B", "D", "E"}
    assert normalized["A"].close == 0.0 and normalized["B"].close is None and normalized["B"].open == 0.0
    assert normalized["E"].close is None and normalized["E"].volume == 3.0
    published = {r.symbol: r for r in ingest.publish_quotes(df).collect()}
    assert set(published) == {"A", "B", "E"}
    assert published["A"].timestamp == int(fetched.timestamp() * 1000)
    rejects = {r.symbol: r.reason for r in ingest.fetch_rejects(df).collect()}
    assert rejects == {"C": "not_object", "D": "http_error", "F": "not_object", "G": "not_object"}


def test_bad_json(spark):
    # Made-up message texts: string timestamp, quoted price, extra key, truncated text.
    texts = ['{"symbol": "A", "timestamp": "2025-03-03 10:00:00", "close": 1}',
             '{"symbol": "B", "timestamp": 5, "close": "1.5"}',
             '{"symbol": "C", "timestamp": 5, "close": 2, "extra": [1, 2]}',
             '{"symbol": "D", "timestamp": 5, "clo']
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(decode_quote(F.col("text")).alias("d")).select("d.*").collect()
    assert rows[0].symbol == "A" and rows[0].timestamp is None and rows[0].close == 1.0
    assert rows[1].close is None and rows[1].timestamp == 5
    assert rows[2].close == 2.0
    assert all(v is None for v in rows[3])


def test_clock_change(spark):
    times = [datetime.datetime(2024, 11, 3, 5, 30, tzinfo=UTC), datetime.datetime(2024, 11, 3, 6, 30, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    local = [r.lt for r in df.select(local_wall_clock(F.col("t")).alias("lt")).collect()]
    assert local == [datetime.datetime(2024, 11, 3, 1, 30)] * 2


def test_positions_are_dense_whatever_the_chunks(spark):
    start = datetime.datetime(2025, 3, 3, tzinfo=UTC)
    rows = [("AB"[i % 2] if i % 5 else None, None if i % 7 == 0 else start + datetime.timedelta(hours=i // 3), i) for i in range(200)]
    df = spark.createDataFrame(rows, "symbol string, event_time timestamp, seq long")
    order = lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or start, r[2])
    expected = {r[2]: i for i, r in enumerate(sorted(rows, key=order))}
    for seconds in (3_600, 86_400, 10**9):
        assert {r.seq: r.pos for r in with_position(df, across=True, chunk_seconds=seconds).collect()} == expected


def test_quote_gaps_across_buckets(spark):
    from tickframe.operators.quotes import quote_gaps
    start = datetime.datetime(2025, 3, 3, 15, tzinfo=UTC)
    minutes = [0, 1, 2, 10, 11, 30, 31, 32, 33, 50]
    rows = [("AAA", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, start + datetime.timedelta(minutes=m), i)
            for i, m in enumerate(minutes)]
    quotes = spark.createDataFrame(rows, QUOTES)
    for bucket_rows in (2, 3, 1 << 20):
        got = sorted((r.seq, r.gap_ms) for r in quote_gaps(quotes, 300, bucket_rows).collect())
        assert got == [(3, 480_000), (5, 1_140_000), (9, 1_020_000)]
