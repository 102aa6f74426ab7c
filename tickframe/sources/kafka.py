"""The quote topic on a Kafka broker.

These need the ``org.apache.spark:spark-sql-kafka-0-10_2.13`` package on the
classpath. A Kafka source yields ``key, value, topic, partition, offset,
timestamp, timestampType``, the same columns as the ``messages`` table, so
every decoding operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``. A new query starts at ``starting_offsets``; a
    restarted one resumes from its checkpoint whatever this says."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_backfill(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read everything the topic holds now, earliest to latest, as a batch."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load())


def kafka_write_options(servers: str, topic: str) -> dict[str, str]:
    """Options for ``write``/``writeStream.format("kafka")`` of a ``value`` column, without key."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def publish_values(df: DataFrame, servers: str, topic: str) -> None:
    """Write the ``value`` column of ``df`` to ``topic`` as one keyless record per row (a batch write)."""
    df.select("value").write.format("kafka").options(**kafka_write_options(servers, topic)).save()
