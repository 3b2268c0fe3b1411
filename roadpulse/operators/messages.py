"""From landed messages to valid events and quarantined rejects.

The landing may write a batch twice, so a record can appear as identical
rows; every job counts it once. Copies decode identically, so decoding runs
first (a narrow, map-side projection) and copies are removed after it, on the
few columns a job keeps. Copy removal is a hash aggregate without any
aggregated value: it needs no sort, and its map-side step collapses a record
copied many times before the shuffle.

Catalyst moves filters on grouped columns below the aggregate, and would move
them below the decoding too, which then ran twice per record. So the decoded
rows pass a filter on the id of their task: other filters are never moved past
that, and each record is decoded once.

A payload the broker delivered twice under two message ids is *not* a copy:
it is two records and both count, as they did in the original processing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import codec


def records(messages: DataFrame) -> DataFrame:
    """Landed messages with ``seq`` (the landing id) next to the original columns."""
    return messages.withColumn("seq", F.col("msg_id"))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per landed record: identical landing copies collapse."""
    return records(messages).distinct()


def decoded(messages: DataFrame) -> DataFrame:
    """Every message decoded and classified; not yet de-duplicated."""
    return codec.decode_payloads(records(messages))


def decoded_once(decoded_df: DataFrame) -> DataFrame:
    """The same rows, behind a filter that no other one is moved past."""
    return decoded_df.withColumn("_task", F.spark_partition_id()).where("_task >= 0").drop("_task")


def valid_rows(messages: DataFrame, columns=codec.EVENT_COLUMNS) -> DataFrame:
    """``seq`` and some columns of every valid row, landing copies included. Works on streams too."""
    keep = ["seq", *[c for c in columns if c != "seq"]]
    return decoded_once(decoded(messages).select(*keep, "reason")).where(F.col("reason").isNull()).drop("reason")


def valid_events(messages: DataFrame, columns=codec.EVENT_COLUMNS) -> DataFrame:
    """Typed driving events, one per distinct valid record.

    Columns: ``seq`` plus the requested event columns (by default all of
    seq, driver_id, travel_id, date_x, time_x, event_time, lat, lon, speed,
    event_type, arrived_at). Name those a job needs: only they are shuffled.
    """
    return valid_rows(messages, columns).distinct()


def classified(messages: DataFrame) -> DataFrame:
    """Every distinct record decoded: the event columns, ``reason``, and the ``payload`` of rejected records.

    A valid event's payload says nothing that its columns don't, and would be most of the row.
    """
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    return decoded(messages).select(*codec.EVENT_COLUMNS, payload, "reason").distinct()


def events_from_decoded(decoded_df: DataFrame) -> DataFrame:
    """Valid events out of an already decoded (and de-duplicated) frame."""
    return decoded_df.where(F.col("reason").isNull()).select(*codec.EVENT_COLUMNS)


def rejects_from_decoded(decoded_df: DataFrame) -> DataFrame:
    """Quarantine rows out of an already decoded frame."""
    return (decoded_df.where(F.col("reason").isNotNull())
            .select("seq", F.col("payload").cast("string").alias("payload"), "reason"))


def rejected_rows(messages: DataFrame) -> DataFrame:
    """seq, payload text and the first reason of every row that cannot become an event,
    landing copies included. Works on streams too."""
    rows = decoded(messages).select("seq", F.col("payload").cast("string").alias("payload"), "reason")
    return decoded_once(rows).where(F.col("reason").isNotNull())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Records that cannot become events: seq, payload text and the first reason."""
    return rejected_rows(messages).distinct()


def message_values(messages: DataFrame) -> DataFrame:
    """Each distinct record's payload as text, key dropped: seq, value."""
    return records(messages).select("seq", F.col("payload").cast("string").alias("value")).distinct()


def outcomes(messages: DataFrame) -> DataFrame:
    """One row per distinct record: seq, arrived_at and outcome ('ok' or a reason)."""
    rows = decoded(messages).select("seq", "arrived_at", F.coalesce("reason", F.lit("ok")).alias("outcome"))
    return decoded_once(rows).distinct()
