"""Streaming jobs run to completion over a folder of quote tables.

The topic is read from the ``messages`` table as a file stream, which has
the columns of a Kafka source. Each job streams everything available
(``availableNow``), then returns what its sinks hold. Outputs and
checkpoints go to a new folder (see :func:`tickframe.session.work_folder`)
unless ``work`` names one; rerunning with the same ``work`` resumes from
the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import work_folder
from tickframe.sources.tables import stream_table
from tickframe.streaming import alerts, corrections, live

DECODED_COLUMNS = ["partition", "offset", "symbol", "timestamp", "open", "high", "low", "close", "volume",
                   "previous_close", "event_time"]


def stream_quotes_to_parquet(spark: SparkSession, base: str, work: str | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Append every decoded topic record to the Parquet quote table; return the table."""
    work = work or work_folder(spark, "quote-table")
    decoded = live.decode_messages(stream_table(spark, base, "messages"))
    live.start_quote_table(decoded, f"{work}/quotes", f"{work}/checkpoints/quote_table", trigger).awaitTermination()
    return spark.read.parquet(f"{work}/quotes").select(*DECODED_COLUMNS)


def _run_live(spark: SparkSession, base: str, work: str | None, trigger: dict | None) -> str:
    work = work or work_folder(spark, "live")
    live.run_live_processing(stream_table(spark, base, "messages"), f"{work}/quotes",
                             live.batch_folder_sink(f"{work}/window_updates"), f"{work}/checkpoints", trigger)
    return work


def window_average_updates(spark: SparkSession, base: str, work: str | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """The update feed of the live job: changed windows per micro-batch, tagged with ``batch_id``."""
    work = _run_live(spark, base, work, trigger)
    feed = spark.read.parquet(f"{work}/window_updates")
    return feed.select(F.col("batch_id").cast("long").alias("batch_id"), "window_start", "window_end", "symbol",
                       "moving_avg")


def live_quote_processing(spark: SparkSession, base: str, work: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Run the live job and return each window's latest five-minute average close."""
    work = _run_live(spark, base, work, trigger)
    return live.latest_windows(spark.read.parquet(f"{work}/window_updates"))


def archive_topic(spark: SparkSession, base: str, work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Replay the topic into the JSON-lines archive; return its (partition, offset, line) index."""
    work = work or work_folder(spark, "archive")
    query = live.start_archiver(stream_table(spark, base, "messages"), f"{work}/archive", f"{work}/archive_index",
                                f"{work}/rejects", f"{work}/checkpoints/archiver", trigger)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/archive_index").select("partition", "offset", "line")


def stream_publish_quotes(spark: SparkSession, base: str, work: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """The poller's data path as a stream: responses in, keyless quote messages out, with a checkpoint.

    Here the sink is a Parquet folder with the quote fields and ``value``; on
    a broker, :func:`tickframe.streaming.live.start_publisher` with
    ``fmt="kafka"`` writes ``value`` to the topic instead.
    """
    work = work or work_folder(spark, "publish")
    query = live.start_publisher(stream_table(spark, base, "responses"), f"{work}/checkpoints/publisher",
                                 fmt="parquet", options={"path": f"{work}/published"}, trigger=trigger)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/published")


def correct_window_averages(spark: SparkSession, base: str, work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Five-minute average closes that late quotes still correct, from the quote table read as a stream."""
    work = work or work_folder(spark, "corrections")
    corrections.start_window_corrections(stream_table(spark, base, "quotes"), f"{work}/window_sums", f"{work}/checkpoints/corrections",
                                         trigger).awaitTermination()
    return corrections.corrected_averages(spark, f"{work}/window_sums")


def live_price_alerts(spark: SparkSession, base: str, work: str | None = None, threshold: float = alerts.THRESHOLD,
                      trigger: dict | None = None) -> DataFrame:
    """Alerts on symbols that moved far from their previous close, one per trading day and direction; return the alert table."""
    work = work or work_folder(spark, "alerts")
    alerts.start_price_alerts(stream_table(spark, base, "messages"), f"{work}/alerts", f"{work}/checkpoints/alerts", threshold,
                              trigger).awaitTermination()
    return spark.read.parquet(f"{work}/alerts")
