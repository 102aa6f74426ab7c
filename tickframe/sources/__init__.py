"""Readers and writers for the quote tables, the quote topic and the archive."""

from tickframe.sources.tables import read_table
from tickframe.sources.kafka import kafka_backfill, kafka_stream, kafka_write_options, publish_values

__all__ = ["kafka_backfill", "kafka_stream", "kafka_write_options", "publish_values", "read_table"]
