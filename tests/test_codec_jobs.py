"""Topic, response and archive jobs against plain-Python versions of their rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.frames import assert_same_rows, python_rows, spark_rows
from tickframe.functions.codec import decode_quote
from tickframe.plans import batch

FOLDERS = ["sf_small", "odd_dir"]


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("which", FOLDERS)
def test_decode_messages(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = []
    for m in table(folder, "messages"):
        d = brute.decode_value(m["value"])
        expected.append((m["partition"], m["offset"], *[d[f] for f in brute.QUOTE_FIELDS],
                         brute.instant_ms(d["timestamp"])))
    actual = spark_rows(batch.decode_messages(spark, folder))
    assert_same_rows(actual, python_rows(expected), "decode_messages")


@pytest.mark.parametrize("which", FOLDERS)
def test_valid_and_rejected_messages_split_the_topic(spark, which, request):
    folder = request.getfixturevalue(which)
    valid, rejects = [], []
    for m in table(folder, "messages"):
        ok, reason = brute.is_strict(m["value"])
        if ok:
            valid.append((m["partition"], m["offset"], m["value"]))
        else:
            rejects.append((m["partition"], m["offset"], m["value"], reason))
    assert_same_rows(spark_rows(batch.valid_messages(spark, folder)), python_rows(valid), "valid_messages")
    assert_same_rows(spark_rows(batch.message_rejects(spark, folder)), python_rows(rejects), "message_rejects")


@pytest.mark.parametrize("which", FOLDERS)
def test_message_format_census(spark, which, request):
    folder = request.getfixturevalue(which)
    counts = dict.fromkeys(["invalid_utf8", "invalid_json", "not_object", "current", "old", "other_object"], 0)
    for m in table(folder, "messages"):
        counts[brute.message_kind(m["value"])] += 1
    actual = spark_rows(batch.message_format_census(spark, folder))
    assert_same_rows(actual, python_rows(counts.items()), "message_format_census")


@pytest.mark.parametrize("which", FOLDERS)
def test_response_jobs(spark, which, request):
    folder = request.getfixturevalue(which)
    normalized, published, rejects = [], [], []
    for r in table(folder, "responses"):
        prices = brute.normalize_body(r["body"])
        if prices is not None:
            normalized.append((r["symbol"], r["fetched_at"], r["status"], *prices.values()))
        if prices is not None and r["status"] < 400:
            ms = int((r["fetched_at"] - brute.instant_ms(0)).total_seconds() * 1_000_000) // 1000
            published.append((r["symbol"], ms, *prices.values(), brute.instant_ms(ms)))
        else:
            reason = "http_error" if r["status"] >= 400 else "not_object"
            rejects.append((r["symbol"], r["fetched_at"], r["status"], r["body"], reason))
    assert_same_rows(spark_rows(batch.normalize_payloads(spark, folder)), python_rows(normalized), "normalize")
    assert_same_rows(spark_rows(batch.responses_to_quotes(spark, folder)), python_rows(published), "to_quotes")
    assert_same_rows(spark_rows(batch.fetch_rejects(spark, folder)), python_rows(rejects), "fetch_rejects")
    # The published value decodes back to the same eight fields.
    pub = batch.publish_quotes(spark, folder)
    back = pub.select(decode_quote(F.col("value").cast("string")).alias("d")).select("d.*")
    assert_same_rows(spark_rows(back), [row[:-1] for row in python_rows(published)], "publish round trip")


@pytest.mark.parametrize("which", FOLDERS)
def test_decode_archive(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = []
    for a in table(folder, "archive"):
        d = brute.decode_line(a["line"])
        if d is not None:
            expected.append((a["line_no"], d["symbol"], d["timestamp"], *[d[f] for f in brute.PRICES],
                             d["event_time"], d["old_format"]))
    assert_same_rows(spark_rows(batch.decode_archive(spark, folder)), python_rows(expected), "decode_archive")


def test_encode_quotes_round_trip(spark, odd_dir):
    encoded = batch.encode_quotes(spark, odd_dir)
    decoded = encoded.select("seq", decode_quote(F.col("value").cast("string")).alias("d")).select("seq", "d.*")
    quotes = spark.read.parquet(os.path.join(odd_dir, "quotes.parquet"))
    original = quotes.select("seq", *brute.QUOTE_FIELDS)
    actual, expected = spark_rows(decoded), spark_rows(original)
    # NaN may come back as NaN or NULL; compare with NaN read as NULL on both sides.
    assert_same_rows([tuple(None if v == "NaN" else v for v in row) for row in actual],
                     [tuple(None if v == "NaN" else v for v in row) for row in expected], "encode round trip")
