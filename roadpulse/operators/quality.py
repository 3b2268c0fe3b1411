"""Health of the feed: copies, redeliveries, offsets, rates and decode outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators import messages


def duplicate_landing_rows(landed: DataFrame) -> DataFrame:
    """msg_ids the landing wrote more than once: msg_id, copies (rows)."""
    return (landed.groupBy("msg_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def redelivered_messages(landed: DataFrame) -> DataFrame:
    """Payloads held by two or more distinct records.

    Columns: first_seq, copies (distinct msg_id), first_arrival, last_arrival
    and valid (the payload decodes to an event). Payloads are compared byte
    for byte; the partial aggregate merges copies map-side before the shuffle.
    """
    dec = messages.decoded_once(messages.decoded(landed).select(
        "seq", "payload", "arrived_at", F.col("reason").isNull().alias("valid"))).distinct()
    grouped = (dec.groupBy("payload")
               .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"),
                    F.min("arrived_at").alias("first_arrival"),
                    F.max("arrived_at").alias("last_arrival"),
                    F.max("valid").alias("valid")))
    return (grouped.where(F.col("copies") >= 2)
            .select("first_seq", "copies", "first_arrival", "last_arrival", "valid"))


def offset_audit(landed: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, range, missing offsets and repeats."""
    return (landed.groupBy("topic", "kafka_partition")
            .agg(F.count_distinct("kafka_offset").alias("records"),
                 F.min("kafka_offset").alias("min_offset"),
                 F.max("kafka_offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("_rows"))
            .select("topic", "kafka_partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                    .alias("missing"),
                    (F.col("_rows") - F.col("records")).alias("repeated_rows")))


def ingest_rate_monitor(landed: DataFrame) -> DataFrame:
    """Per minute of arrival: records, valid events and rejects."""
    out = messages.outcomes(landed)
    return (out.groupBy(F.window("arrived_at", "1 minute").start.alias("minute"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("outcome") == "ok").alias("valid"),
                 F.count_if(F.col("outcome") != "ok").alias("rejected")))


def decode_quality_report(landed: DataFrame) -> DataFrame:
    """Per UTC day of arrival and decoding outcome: records."""
    out = messages.outcomes(landed)
    return (out.groupBy(F.to_date("arrived_at").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("records")))

