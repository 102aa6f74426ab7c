"""Jobs must see files that were added to a table since the session last read it."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tickframe.plans import batch

START = datetime.datetime(2025, 3, 3, 15, tzinfo=datetime.timezone.utc)
PRICES = ["open", "high", "low", "close", "volume", "previous_close"]


def write_quotes(path: str, first: int, count: int) -> None:
    times = [START + datetime.timedelta(minutes=i) for i in range(first, first + count)]
    columns = {"symbol": ["AAA"] * count, "timestamp": [int(t.timestamp() * 1000) for t in times],
               **{p: [1.0 + i % 3 for i in range(first, first + count)] for p in PRICES},
               "event_time": pa.array(times, pa.timestamp("us", "UTC")), "seq": list(range(first, first + count))}
    pq.write_table(pa.table(columns), path)


def test_new_files_are_read(spark, tmp_path):
    folder = tmp_path / "quotes.parquet"
    folder.mkdir()
    write_quotes(f"{folder}/a.parquet", 0, 60)
    jobs = [batch.quote_returns, batch.sorted_quotes, batch.holdout_split]
    before = [job(spark, str(tmp_path)).count() for job in jobs]
    write_quotes(f"{folder}/b.parquet", 60, 40)
    spark.catalog.refreshByPath(str(folder))
    assert before == [60, 60, 31]
    assert [job(spark, str(tmp_path)).count() for job in jobs] == [100, 100, 71]


def test_stale_quotes_and_copies(spark):
    from tickframe.operators.quotes import stale_quotes
    closes = [5.0, 5.0, 5.0, 6.0, 6.0, None, None]
    rows = [("A", i, c, c, c, c, 1.0, 1.0, START + datetime.timedelta(minutes=i), i) for i, c in enumerate(closes)]
    rows.append((*rows[1][:-1], 99))  # the same quote sent again
    names = "symbol string, timestamp long, open double, high double, low double, close double, volume double, previous_close double, event_time timestamp, seq long"
    assert sorted(r.seq for r in stale_quotes(spark.createDataFrame(rows, names)).collect()) == [1, 2, 4]
