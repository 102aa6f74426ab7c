"""A stored table of window averages that quotes correct at any time after their window has closed.

Each micro-batch adds the sums and counts of its own rows, in a folder named after the
batch, so a batch that is replayed replaces its own share. Reading adds the shares up.
From time to time all shares so far are merged into one, so that reading stays cheap.
Earlier quotes are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators.windows import WINDOW_SECONDS
from tickframe.schema import KEY, TIME

WINDOW_KEYS = ["window_start", "window_end", KEY]


def _add_up(shares: DataFrame) -> DataFrame:
    return shares.groupBy(*WINDOW_KEYS).agg(F.sum("total").alias("total"), F.sum("closes").alias("closes"))


def _shares(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The latest merged share and the batches after it; with ``before``, only of batches before that one.

    Batches lie in ``merged=-1/batch_id=N``. ``merged=N`` holds the batches before N.
    """
    stored = spark.read.parquet(path)
    if before is not None:
        stored = stored.where((F.col("merged") < before) & (F.col("batch_id") < before))
    last = stored.agg(F.max("merged")).first()[0]
    last = -1 if last is None else last
    return stored.where((F.col("merged") == last) | ((F.col("merged") == -1) & (F.col("batch_id") >= last)))


def start_window_corrections(quotes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, seconds: int = WINDOW_SECONDS,
                             merge_every: int = 50) -> StreamingQuery:
    """Keep the table at ``path`` right for every quote of a stream, however late it arrives.

    Every ``merge_every`` batches the shares before the current batch are merged.
    After a stop the query resumes from its checkpoint and counts no row twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % merge_every == 0:
            merged = _add_up(_shares(batch.sparkSession, path, batch_id))
            merged.write.mode("overwrite").parquet(f"{path}/merged={batch_id}/batch_id=-1")
        windows = batch.where(F.col(TIME).isNotNull()).groupBy(F.window(TIME, f"{seconds} seconds").alias("w"), KEY)
        sums = windows.agg(F.sum("close").alias("total"), F.count("close").alias("closes"))
        (sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), KEY, "total", "closes")
         .write.mode("overwrite").parquet(f"{path}/merged=-1/batch_id={batch_id}"))

    writer = quotes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def corrected_averages(spark: SparkSession, path: str) -> DataFrame:
    """The average close per window and symbol as of the last batch, and the number of closes behind it."""
    sums = _add_up(_shares(spark, path))
    return sums.select(*WINDOW_KEYS, F.when(F.col("closes") > 0, F.col("total") / F.col("closes")).alias("moving_avg"), "closes")
