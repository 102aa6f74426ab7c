"""tickframe: market-quote analytics on Spark.

Decodes quote feeds, keeps a Parquet quote table and five-minute averages up
to date with Structured Streaming, derives per-symbol indicators, prepares
scaled training samples with chronological splits, trains and scores one
forecaster per symbol, and reports forecast errors. Every operator is a plain
``DataFrame -> DataFrame`` function; jobs in :mod:`tickframe.plans` and
:mod:`tickframe.streaming` compose them.
"""

from tickframe.schema import FEATURES, QUOTE_FIELDS, QUOTE_SCHEMA

__all__ = ["FEATURES", "QUOTE_FIELDS", "QUOTE_SCHEMA"]
