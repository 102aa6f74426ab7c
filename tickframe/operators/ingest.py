"""From poll responses to quote messages: the poller's data path as Spark operators.

A response yields a quote when its status is below 400 and its body is one
JSON object. Body keys ``o h l c v pc`` fill ``open high low close volume
previous_close``. An absent key gives 0.0 and an explicit ``null`` gives
NULL. A quoted or non-numeric value gives NULL, and integers become doubles.
Everything works on a table or on ``responses`` read as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.codec import encode_quote, event_time_from_millis, with_json
from tickframe.schema import BODY_KEYS, BODY_SCHEMA, QUOTE_FIELDS


def _with_prices(responses: DataFrame) -> DataFrame:
    parsed = with_json(responses, F.col("body"), BODY_SCHEMA)

    def price(key: str) -> F.Column:
        return F.when(F.array_contains("keys", key), F.col("record").getField(key)).otherwise(F.lit(0.0))

    prices = [price(key).alias(field) for key, field in BODY_KEYS]
    return parsed.select(*responses.columns, "is_object", *prices)


def normalize_payloads(responses: DataFrame) -> DataFrame:
    """Quote prices of every response whose body is a JSON object, whatever its status."""
    rows = _with_prices(responses).where(F.col("is_object"))
    return rows.select("symbol", "fetched_at", "status", *[field for _, field in BODY_KEYS])


def _quotes_from_responses(responses: DataFrame) -> DataFrame:
    rows = _with_prices(responses).where(F.col("is_object") & (F.col("status") < 400))
    return rows.select("symbol", F.unix_millis("fetched_at").alias("timestamp"), *[f for _, f in BODY_KEYS])


def publish_quotes(responses: DataFrame) -> DataFrame:
    """Canonical keyless quote messages of the successful fetches.

    ``value`` is UTF-8 JSON with exactly the eight quote keys, NULLs written
    as ``null``. ``timestamp`` is the fetch time in epoch milliseconds,
    truncated. Repeated responses give repeated messages.
    """
    quotes = _quotes_from_responses(responses)
    return quotes.select(*QUOTE_FIELDS, encode_quote(*QUOTE_FIELDS).alias("value"))


def fetch_rejects(responses: DataFrame) -> DataFrame:
    """Responses that yield no quote, with ``reason`` 'http_error' or 'not_object'.

    With :func:`publish_quotes` this splits ``responses`` exactly.
    """
    checked = with_json(responses, F.col("body"), BODY_SCHEMA)
    rejected = checked.where((F.col("status") >= 400) | ~F.col("is_object"))
    reason = F.when(F.col("status") >= 400, F.lit("http_error")).otherwise(F.lit("not_object"))
    return rejected.select("symbol", "fetched_at", "status", "body", reason.alias("reason"))


def responses_to_quotes(responses: DataFrame) -> DataFrame:
    """Quote rows straight from responses, as the stream sink stores them, without the topic."""
    quotes = _quotes_from_responses(responses)
    return quotes.select(*QUOTE_FIELDS, event_time_from_millis(F.col("timestamp")).alias("event_time"))
