"""Reading JSON texts. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tickframe.functions import codec
from tickframe.functions.json_text import parse
from tickframe.operators import ingest
from tickframe.schema import QUOTE_SCHEMA

NOTHING = dict(symbol=None, timestamp=None, close=None)


def test_strictness():
    assert parse(' {"a": [1, "x"]} ')[1]
    assert not any(parse(t)[1] for t in ("", "{} ]", '{"a":NaN}', '{"a":1,"a":1}', "{'a':1}", "[" * 100_000))


def test_explicit_null_beside_nan(spark):
    df = spark.createDataFrame([("A", '{"o":1,"h":null,"c":NaN}'), ("B", '{"c":"NaN"}'), ("C", '{"c":1}]')], "symbol string, body string")
    rows = ingest.normalize_payloads(df.withColumn("status", F.lit(200)).withColumn("fetched_at", F.current_timestamp())).collect()
    assert [(r.symbol, r.open, r.high, r.low, str(r.close)) for r in rows] == [("A", 1.0, None, 0.0, "nan"), ("B", 0.0, 0.0, 0.0, "None")]


def test_long_numbers_and_deep_nesting_are_json():
    assert parse("9" * 5000)[:2] == (True, True) and parse('{"close":-' + "9" * 5000 + "}")[1]
    assert parse("[" * 20_000 + "]" * 20_000)[:2] == (True, True)
    assert parse('{"a":' * 20_000 + '{"b":1,"b":2}' + "}" * 20_000)[:2] == (True, False)


def test_ordinary_records_are_read_alike_by_both_readers(spark):
    values = ["1", "0", "-0", "-0.0", "-3.25", "1e5", "1.5E-3", "5.0", "null", '"7"', "NaN", "01", "1.", "123456789012345678901234567890", "0.1234567890123456789", "true"]
    keys = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "previous_close"]
    record = lambda stamp, price, gap="": "{" + f",{gap}".join(f'"{k}":{gap}' + {"symbol": '"Ä b"', "timestamp": stamp}.get(k, price) for k in keys) + "}"
    texts = [record("5", v) for v in values] + [record(v, "2.5", " ") for v in values] + [record("5", "1") + t for t in (" ", "x", "\n", "\x00")]
    texts += [record("5", "1").replace("Ä b", s) for s in ("a\\u00e9", "tab\there", "", "a'b/")] + [None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    both = codec.with_json(df, F.col("text")).withColumn("exact", codec.exact_json(F.coalesce("text", F.lit("")), QUOTE_SCHEMA))
    for row in both.collect():
        assert repr((row.strict, row.is_object, row["keys"], row.record)) == repr(tuple(row.exact)), texts[row.i]
