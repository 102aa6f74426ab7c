"""Batch jobs over a folder of quote tables.

Each function takes a session and the folder holding ``<table>.parquet``
datasets. It reads the tables it needs and returns the job's result as a
lazy DataFrame. Parameters that a deployment would set (symbol lists, the
top-n size, the display zone) are keyword arguments with the service's
defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.codec import encode_quote
from tickframe.functions.timefn import NEW_YORK
from tickframe.operators import archive as arc
from tickframe.operators import indicators as ind
from tickframe.operators import ingest, messages
from tickframe.operators import metrics as met
from tickframe.operators import quotes as qt
from tickframe.operators import coverage, prices, reports, routing, samples, similarity, storage, windows
from tickframe.schema import QUOTE_FIELDS
from tickframe.session import work_folder
from tickframe.sources.tables import read_table

# Symbols of the default training run.
DEFAULT_SYMBOLS = ("QZV", "JXQ", "VQK")

# Symbol of the default single-series view.
DEFAULT_SERIES_SYMBOL = "QZV"


def _quotes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quotes")


# Poll responses ------------------------------------------------------------------------------------------------

def normalize_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Six quote prices of every response body that is a JSON object."""
    return ingest.normalize_payloads(read_table(spark, base, "responses"))


def publish_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quote messages of the successful fetches (the poller's data path)."""
    return ingest.publish_quotes(read_table(spark, base, "responses"))


def fetch_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Responses that yield no quote, with the reason."""
    return ingest.fetch_rejects(read_table(spark, base, "responses"))


def responses_to_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quote rows backfilled from responses without the topic."""
    return ingest.responses_to_quotes(read_table(spark, base, "responses"))


def encode_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Every quote row as a UTF-8 JSON message value.

    To put the values on a topic, pass the result to
    :func:`tickframe.sources.kafka.publish_values`.
    """
    return _quotes(spark, base).select("seq", encode_quote(*QUOTE_FIELDS).alias("value"))


# The topic -----------------------------------------------------------------------------------------------------

def topic_window_average(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute average close per symbol of the decoded topic, in one batch.

    This is what the live job's aggregate holds once every record has
    arrived in one micro-batch, so nothing is late.
    """
    return windows.windowed_average(messages.decode_messages(read_table(spark, base, "messages")))


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every topic record decoded into quote fields, permissively."""
    return messages.decode_messages(read_table(spark, base, "messages"))


def valid_messages(spark: SparkSession, base: str) -> DataFrame:
    """Topic records that are valid UTF-8 and strict JSON."""
    return messages.valid_messages(read_table(spark, base, "messages"))


def message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Topic records that cannot be decoded, with the reason."""
    return messages.message_rejects(read_table(spark, base, "messages"))


def message_format_census(spark: SparkSession, base: str) -> DataFrame:
    """Topic record counts by format generation and failure kind."""
    return messages.message_format_census(read_table(spark, base, "messages"))


# The archive ---------------------------------------------------------------------------------------------------

def decode_archive(spark: SparkSession, base: str, zone: str = NEW_YORK) -> DataFrame:
    """Archive lines read back into quote rows, old records at their recovered time."""
    return arc.decode_archive(read_table(spark, base, "archive"), zone)


def archive_window_average(spark: SparkSession, base: str, zone: str = NEW_YORK) -> DataFrame:
    """Five-minute average close per symbol rebuilt from the archive."""
    return arc.archive_window_average(read_table(spark, base, "archive"), zone)


# The quote table -----------------------------------------------------------------------------------------------

def filter_symbols(spark: SparkSession, base: str, symbols: Sequence[str] | None = DEFAULT_SYMBOLS) -> DataFrame:
    """Quote rows of the listed symbols."""
    return qt.filter_symbols(_quotes(spark, base), symbols)


def symbol_series(spark: SparkSession, base: str, symbol: str = DEFAULT_SERIES_SYMBOL) -> DataFrame:
    """One symbol's quotes with positions."""
    return qt.symbol_series(_quotes(spark, base), symbol)


def complete_quotes(spark: SparkSession, base: str) -> DataFrame:
    return qt.complete_quotes(_quotes(spark, base))


def symbol_counts(spark: SparkSession, base: str) -> DataFrame:
    return qt.symbol_counts(_quotes(spark, base))


def distinct_symbols(spark: SparkSession, base: str) -> DataFrame:
    return qt.distinct_symbols(_quotes(spark, base))


def top_symbols(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return qt.top_symbols(_quotes(spark, base), n)


def top_symbol_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return qt.top_symbol_rows(_quotes(spark, base), n)


def sorted_quotes(spark: SparkSession, base: str) -> DataFrame:
    return qt.sorted_quotes(_quotes(spark, base))


def preview_quotes(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return qt.preview_quotes(_quotes(spark, base), n)


def quote_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return qt.quote_quality_report(_quotes(spark, base))


def quote_gaps(spark: SparkSession, base: str, min_seconds: int = 300) -> DataFrame:
    """Consecutive quotes of a symbol more than ``min_seconds`` apart."""
    return qt.quote_gaps(_quotes(spark, base), min_seconds)


def stale_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quotes whose prices repeat the symbol's previous quote exactly."""
    return qt.stale_quotes(_quotes(spark, base))


def window_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Runs of five-minute windows in which an active watchlist symbol has no quote."""
    return coverage.window_coverage(_quotes(spark, base), read_table(spark, base, "watchlist"))


def daily_bars(spark: SparkSession, base: str, zone: str = NEW_YORK) -> DataFrame:
    """One price bar per symbol and local day."""
    return prices.daily_bars(_quotes(spark, base), zone)


def similar_symbols(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """The symbols whose daily returns move most like each symbol's, to see which stocks carry the same risk."""
    return similarity.similar_symbols(_quotes(spark, base), top)


def rebuild_quote_table(spark: SparkSession, base: str, out: str | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    """Every quote of the table and the archive once, written as a new table in large files."""
    out = out or work_folder(spark, "rebuilt")
    return storage.rebuild_quote_table(_quotes(spark, base), read_table(spark, base, "archive"), out, rows_per_file)


def symbol_store(spark: SparkSession, base: str, out: str | None = None, rows_per_file: int = 20_000) -> DataFrame:
    """Write the quote table laid out by symbol; per symbol its quotes, times and number of files."""
    symbols = storage.write_by_symbol(_quotes(spark, base), out or work_folder(spark, "symbols"), rows_per_file)
    return symbols.select("symbol", "quotes", "first_time", "last_time", (symbols["last_file"] - symbols["first_file"] + 1).alias("files"))


def local_time_labels(spark: SparkSession, base: str, zone: str = NEW_YORK) -> DataFrame:
    return reports.local_time_labels(_quotes(spark, base), zone)


def price_report(spark: SparkSession, base: str, n: int = 5, zone: str = NEW_YORK) -> DataFrame:
    return reports.price_report(_quotes(spark, base), n, zone)


def window_average(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_average(_quotes(spark, base))


def late_quote_audit(spark: SparkSession, base: str) -> DataFrame:
    return windows.late_quote_audit(_quotes(spark, base))


# Indicators ----------------------------------------------------------------------------------------------------

def quote_returns(spark: SparkSession, base: str) -> DataFrame:
    return ind.quote_returns(_quotes(spark, base))


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    return ind.rolling_volatility(_quotes(spark, base))


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return ind.moving_averages(_quotes(spark, base))


def price_diff(spark: SparkSession, base: str) -> DataFrame:
    return ind.price_diff(_quotes(spark, base))


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    return ind.feature_table(_quotes(spark, base))


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    return ind.feature_vectors(_quotes(spark, base))


def latest_indicators(spark: SparkSession, base: str) -> DataFrame:
    return ind.latest_indicators(_quotes(spark, base))


# Scaling and samples -------------------------------------------------------------------------------------------

def scaler_fit(spark: SparkSession, base: str) -> DataFrame:
    return samples.scaler_fit(_quotes(spark, base))


def scaler_fit_train_only(spark: SparkSession, base: str) -> DataFrame:
    return samples.scaler_fit_train_only(_quotes(spark, base))


def scale_features(spark: SparkSession, base: str) -> DataFrame:
    return samples.scale_features(_quotes(spark, base))


def unscale_close(spark: SparkSession, base: str) -> DataFrame:
    return samples.unscale_close(_quotes(spark, base))


def sequences(spark: SparkSession, base: str) -> DataFrame:
    return samples.sequences(_quotes(spark, base))


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return samples.holdout_split(_quotes(spark, base))


def cv_folds(spark: SparkSession, base: str) -> DataFrame:
    return samples.cv_folds(_quotes(spark, base))


def training_samples(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Scaled 20-step samples with their split; the scaler table (min and max) is stored under ``out``.

    So are the feature rows, which both the scalers and the samples are made from.
    """
    out = out or work_folder(spark, "samples")
    prepared = samples.with_split(samples.cut_sequences(samples.store_scaled_rows(_quotes(spark, base), out)))
    return prepared.select("symbol", "idx", "event_time", "x", "y", "split")


def training_samples_train_fit(spark: SparkSession, base: str) -> DataFrame:
    return samples.training_samples_train_fit(_quotes(spark, base))


def training_readiness(spark: SparkSession, base: str) -> DataFrame:
    return samples.training_readiness(_quotes(spark, base))


def model_routing(spark: SparkSession, base: str) -> DataFrame:
    return routing.model_routing(_quotes(spark, base), read_table(spark, base, "watchlist"))


# Forecast errors -----------------------------------------------------------------------------------------------

def forecast_metrics(spark: SparkSession, base: str) -> DataFrame:
    return met.forecast_metrics(read_table(spark, base, "forecasts"))


def model_drift(spark: SparkSession, base: str) -> DataFrame:
    """Holdout error of each symbol's latest forecasting run against the run before."""
    return met.model_drift(read_table(spark, base, "forecasts"))


def forecast_skill(spark: SparkSession, base: str) -> DataFrame:
    """Whether stored forecasts beat the last price known before them."""
    return prices.forecast_skill(read_table(spark, base, "forecasts"), _quotes(spark, base))


def cv_summary(spark: SparkSession, base: str) -> DataFrame:
    return met.cv_summary(read_table(spark, base, "forecasts"))


def last_value_baseline(spark: SparkSession, base: str) -> DataFrame:
    return met.last_value_baseline(_quotes(spark, base))


def last_value_cv_summary(spark: SparkSession, base: str) -> DataFrame:
    return met.last_value_cv_summary(_quotes(spark, base))
