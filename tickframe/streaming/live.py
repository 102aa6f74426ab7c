"""Structured Streaming jobs over the quote topic and the poll responses.

* :func:`start_quote_table`: every decoded record appended to the Parquet
  quote table, late and undecodable ones included, with no watermark.
* :func:`start_window_feed`: the five-minute average close per symbol,
  one minute of watermark, emitted in update mode after each micro-batch.
* :func:`run_live_processing`: both of them from one decoded stream. They
  run as two queries with their own checkpoints, so each recovers on its
  own, and the job ends when either stops.
* :func:`run_live_topic`: the same job on a broker's topic, until stopped.
* :func:`start_archiver`: a replay of the topic into the JSON-lines archive,
  with undecodable records quarantined.
* :func:`start_publisher`: poll responses turned into quote messages on a sink.

Every query takes a checkpoint folder and resumes from it after a stop.
Sinks written with ``foreachBatch`` overwrite a folder named after the
batch id, so a batch replayed after a failure replaces its own output
instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.archive import archive_line
from tickframe.operators.ingest import publish_quotes
from tickframe.operators.messages import decode_messages, with_strictness
from tickframe.operators.windows import WATERMARK_DELAY, WINDOW_SECONDS, windowed_average
from tickframe.schema import TIME
from tickframe.sources.kafka import kafka_stream

BatchSink = Callable[[DataFrame, int], None]


def _apply_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def batch_folder_sink(folder: str, fmt: str = "parquet") -> BatchSink:
    """``foreachBatch`` sink writing each micro-batch to ``<folder>/batch_id=<id>``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")
    return write


def start_quote_table(decoded: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                      query_name: str | None = None) -> StreamingQuery:
    """Append every decoded record to the Parquet quote table, exactly once across restarts."""
    writer = (decoded.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return _apply_trigger(writer, trigger).start()


def window_feed(decoded: DataFrame, watermark: str = WATERMARK_DELAY, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The watermarked five-minute average close per symbol of a decoded stream."""
    return windowed_average(decoded.withWatermark(TIME, watermark), seconds)


def start_window_feed(decoded: DataFrame, sink: BatchSink | str, checkpoint: str, trigger: dict | None = None,
                      watermark: str = WATERMARK_DELAY, seconds: int = WINDOW_SECONDS) -> StreamingQuery:
    """Emit the windows that changed in each micro-batch (update mode).

    ``sink`` is a ``foreachBatch`` function or the name of a sink format
    such as ``"console"``.
    """
    writer = (window_feed(decoded, watermark, seconds).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint))
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(sink).option("truncate", "false")
    return _apply_trigger(writer, trigger).start()


def await_first_stop(queries: list[StreamingQuery], seconds: float = 1.0, drain: bool = False) -> None:
    """Block until one of these queries stops, then stop the others; a failure is raised.

    With ``drain``, a query that ends without failing lets the others finish.
    Other queries of the session play no part.
    """
    try:
        while active := [q for q in queries if q.isActive]:
            ended = [q for q in queries if q not in active]
            if any(q.exception() for q in ended) or (ended and not drain):
                break
            active[0].awaitTermination(seconds)  # raises its failure
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        query.awaitTermination()


def run_live_processing(messages: DataFrame, quote_table: str, window_sink: BatchSink | str, checkpoints: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Decode the topic once and keep the quote table and the window averages up to date.

    ``checkpoints`` holds one checkpoint folder per query. The call returns
    after the first query stops; with the default ``availableNow`` trigger
    that is once everything available has been processed.
    """
    decoded = decode_messages(messages)
    queries = [
        start_quote_table(decoded, quote_table, f"{checkpoints}/quote_table", trigger),
        start_window_feed(decoded, window_sink, f"{checkpoints}/window_feed", trigger),
    ]
    await_first_stop(queries, drain=trigger is None or "availableNow" in trigger or "once" in trigger)
    return queries


def run_live_topic(spark: SparkSession, servers: str, topic: str, quote_table: str, window_sink: BatchSink | str,
                   checkpoints: str, starting_offsets: str = "latest", trigger: dict | None = None) -> list[StreamingQuery]:
    """Run the live job on a broker's topic until one of its queries stops or fails.

    Each micro-batch starts as soon as the one before it ends, unless
    ``trigger`` says otherwise. A restarted job resumes from ``checkpoints``.
    """
    return run_live_processing(kafka_stream(spark, servers, topic, starting_offsets), quote_table, window_sink, checkpoints,
                               trigger or {"processingTime": "0 seconds"})


def latest_windows(updates: DataFrame) -> DataFrame:
    """Final value of each window in an update feed: the one of its latest batch."""
    last = updates.groupBy("window_start", "symbol").agg(
        F.max_by(F.struct("window_end", "moving_avg"), F.col("batch_id")).alias("v"))
    return last.select("window_start", F.col("v.window_end").alias("window_end"), "symbol",
                       F.col("v.moving_avg").alias("moving_avg"))


def start_archiver(messages: DataFrame, archive_folder: str, index_folder: str, rejects_folder: str,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Replay the topic into the JSON-lines archive.

    Valid records (UTF-8, strict JSON of any type) become lines of their
    original text with carriage returns and line feeds removed. Their
    ``(partition, offset, line)`` also goes to an index table. Other records
    go to the rejects folder with their reason. Nothing is deduplicated.
    Start the query from the earliest offset; after a stop it resumes from
    its checkpoint.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = with_strictness(batch).persist()
        valid = checked.where("_strict").select("partition", "offset", archive_line(F.col("value")).alias("line"))
        valid.select("line").write.mode("overwrite").text(f"{archive_folder}/batch_id={batch_id}")
        valid.write.mode("overwrite").parquet(f"{index_folder}/batch_id={batch_id}")
        reason = F.when(~F.col("_utf8"), F.lit("invalid_utf8")).otherwise(F.lit("invalid_json"))
        (checked.where(~F.col("_strict")).select("partition", "offset", "value", reason.alias("reason"))
         .write.mode("overwrite").parquet(f"{rejects_folder}/batch_id={batch_id}"))
        checked.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _apply_trigger(writer, trigger).start()


def start_publisher(responses: DataFrame, checkpoint: str, fmt: str = "kafka", options: dict[str, str] | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Publish one keyless quote message per successful fetch.

    With ``fmt="kafka"`` and :func:`tickframe.sources.kafka.kafka_write_options`
    the ``value`` column goes to the topic; any other sink format receives
    the full quote rows.
    """
    quotes = publish_quotes(responses)
    rows = quotes.select("value") if fmt == "kafka" else quotes
    writer = rows.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return _apply_trigger(writer, trigger).start()
