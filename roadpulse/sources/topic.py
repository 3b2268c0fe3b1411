"""The message topic as a stream, and publishing messages to it.

Two equivalent inputs carry the same record layout (``MESSAGE_SCHEMA``):

* a landed folder of Parquet files written in arrival order, read with the
  file stream source under an explicit schema (never inferred);
* a Kafka topic, read from the earliest retained offset. Kafka's (partition,
  offset) pair identifies a record, so it becomes the record id. The Kafka
  connector jar is not bundled with Spark; this path is provided for
  deployments that ship it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas

# Bits reserved for the offset when a Kafka (partition, offset) becomes one id.
_OFFSET_BITS = 40


def landed_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed topic folder at ``path`` (files matching ``file_glob``)."""
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 **options: str) -> DataFrame:
    """Stream a Kafka topic from its earliest offset in the message layout."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .options(**options).load())
    msg_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
    return raw.select(msg_id.alias("msg_id"), F.col("topic"),
                      F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("arrived_at"),
                      F.col("key").alias("msg_key"), F.col("value").alias("payload"))


def write_message_folder(messages: DataFrame, path: str) -> None:
    """Land messages (``msg_key``, ``payload`` text) as Parquet files in a new folder."""
    (messages.select("msg_key", F.col("payload").cast("binary").alias("payload"))
     .write.parquet(path))


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish messages to Kafka with leader-only acknowledgement."""
    (messages.select(F.col("msg_key").alias("key"), F.col("payload").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "1")
     .option("topic", topic).save())


def split_path(table_file: str) -> tuple[str, str]:
    """(folder, file name) of a single-file table, for ``landed_stream``."""
    return os.path.dirname(table_file) or ".", os.path.basename(table_file)
