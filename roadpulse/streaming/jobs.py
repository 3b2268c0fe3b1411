"""Structured Streaming jobs: from the topic to events, counts and tables.

Every job reads the message stream, decodes it with the same expressions as
the batch jobs, and logs each micro-batch through ``foreachBatch`` (see
:mod:`roadpulse.sources.changelog`), so replays and restarts change nothing.
Offsets live in each query's checkpoint folder, so a stopped job resumes where
it left off.

Late data
---------
Vehicles buffer events while offline and deliver them up to days later, in any
order. No watermark could tell these from the last ones. So a micro-batch logs
what can be merged in any order, and never reads what earlier ones logged: its
valid events for counts, or its own latest fix of each travel for positions.
Readers merge the log: a record that arrived in two batches counts once, and
the results equal those of a batch run however late or often an event arrives.
The work of a micro-batch depends on its own events alone, whatever the job's age.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from roadpulse import schemas
from roadpulse.functions import codec
from roadpulse.operators import insights, messages
from roadpulse.sources import changelog

TRIGGER = "5 seconds"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


POSITION_LOG_SCHEMA = _schema(("travel_id", StringType()), ("driver_id", StringType()),
                              ("seq", LongType()), ("event_time", TimestampType()),
                              ("lat", StringType()), ("lon", StringType()), ("speed", DoubleType()))
RECORD_LOG_SCHEMA = _schema(("seq", LongType()), ("topic", StringType()),
                            ("kafka_partition", IntegerType()), ("kafka_offset", LongType()),
                            ("arrived_at", TimestampType()), ("msg_key", BinaryType()),
                            ("payload", BinaryType()))
REPORT_LOG_SCHEMA = _schema(("travel_id", StringType()), ("last_arrival", TimestampType()), ("driver_id", StringType()),
                            ("first_event", TimestampType()), ("last_event", TimestampType()),
                            ("events", LongType()), ("manoeuvres", LongType()))
REJECT_LOG_SCHEMA = _schema(("seq", LongType()), ("payload", StringType()), ("reason", StringType()))


@dataclass(frozen=True)
class Locations:
    """Where one streaming job keeps its output log and its checkpoint."""
    output: str
    checkpoint: str

    @staticmethod
    def under(root: str, name: str) -> "Locations":
        return Locations(os.path.join(root, name, "log"), os.path.join(root, name, "checkpoint"))


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Every record of the stream decoded and classified (stateless)."""
    return messages.decoded(stream)


def _start(df: DataFrame, writer, loc: Locations, available_now: bool,
           name: str) -> StreamingQuery:
    w = (df.writeStream.outputMode("append").foreachBatch(writer)
         .option("checkpointLocation", loc.checkpoint).queryName(name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER)
    return w.start()


def await_done(query: StreamingQuery, timeout_s: int = 1800) -> None:
    """Wait for an ``availableNow`` run to finish; raise if it failed or hung."""
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


# Records -----------------------------------------------------------------------------

def start_ingest(stream: DataFrame, loc: Locations, available_now: bool = False) -> StreamingQuery:
    """Land every record in the fixed record layout with ``seq``; copies of a
    record are removed on read (see :func:`ingested`)."""
    rows = messages.records(stream).select(*RECORD_LOG_SCHEMA.names)
    return _start(rows, changelog.batch_writer(loc.output), loc, available_now, "stream_ingest")


def ingested(spark, loc: Locations) -> DataFrame:
    """The landed records, each once."""
    return (changelog.read_log(spark, loc.output, RECORD_LOG_SCHEMA)
            .drop(changelog.BATCH_COL).distinct())


# Counts -----------------------------------------------------------------------------

def start_events(stream: DataFrame, loc: Locations, available_now: bool = False) -> StreamingQuery:
    """Logs the valid events, from which every live count is read (see :func:`live_events`)."""
    return _start(messages.valid_rows(stream), changelog.batch_writer(loc.output), loc, available_now, "events")


def live_events(spark, loc: Locations, since: str | None = None, columns=codec.EVENT_COLUMNS) -> DataFrame:
    """``seq`` and some columns of the valid events logged so far, each event once.

    The batch operators give the live counts from these. With ``since`` (an
    instant) only later events count, and older files are skipped by their
    statistics. Name the columns that a count needs: only they are read and shuffled.
    """
    log = changelog.read_log(spark, loc.output, schemas.EVENT_SCHEMA)
    if since is not None:
        log = log.where(F.col("event_time") >= F.to_timestamp(F.lit(since)))
    return log.select("seq", *[c for c in columns if c != "seq"]).distinct()


def start_last_positions(stream: DataFrame, loc: Locations,
                         available_now: bool = False) -> StreamingQuery:
    """Logs each micro-batch's latest GPS fix per travel."""
    writer = changelog.batch_writer(loc.output, insights.last_positions)
    return _start(messages.valid_rows(stream), writer, loc, available_now, "last_positions")


def live_positions(spark, loc: Locations) -> DataFrame:
    """Latest GPS fix per travel so far; a late fix wins only if newer by event time, then seq."""
    log = changelog.read_log(spark, loc.output, POSITION_LOG_SCHEMA)
    return insights.last_positions(log.withColumn("event_type", F.lit(schemas.GPS)))


# Reports ------------------------------------------------------------------------------

def start_reports(stream: DataFrame, root: str, quiet_s: int = schemas.IDLE_TIMEOUT_S, disorder: str = "1 millisecond",
                  available_now: bool = False) -> StreamingQuery:
    """Logs one report on every stretch of a travel in which no two events arrive over ``quiet_s`` apart.

    Time is the time of arrival. Spark keeps the sums of open stretches alone
    and drops them once reported, so the state doesn't grow with the job's age.
    A stretch is reported when the topic's own clock, its latest arrival, has
    passed its end; a pause of exactly ``quiet_s`` continues it, so the clock runs a
    millisecond behind (the broker's own unit). Where records can land behind
    later ones, ``disorder`` is how far, and reports wait that much longer.
    """
    events = (messages.valid_rows(stream, ["travel_id", "driver_id", "event_time", "event_type", "arrived_at"])
              .withWatermark("arrived_at", disorder).dropDuplicatesWithinWatermark(["seq"]))
    quiet = F.session_window("arrived_at", f"{quiet_s} seconds")
    reports = events.groupBy("travel_id", quiet.alias("stretch")).agg(
        F.max("arrived_at").alias("last_arrival"), F.min(F.struct("event_time", "seq", "driver_id")).alias("first"),
        F.max("event_time").alias("last_event"), F.count("*").alias("events"),
        F.count_if(insights.is_manoeuvre(F.col("event_type"))).alias("manoeuvres"))
    rows = reports.select("travel_id", "last_arrival", "first.driver_id", F.col("first.event_time").alias("first_event"),
                          "last_event", "events", "manoeuvres")
    return _start(rows, changelog.batch_writer(os.path.join(root, "reports")), Locations(root, os.path.join(root, "checkpoint")),
                  available_now, "travel_reports")


# Tables -----------------------------------------------------------------------------

def start_tables(stream: DataFrame, root: str, available_now: bool = False) -> StreamingQuery:
    """Logs valid events and, with their reason, rejected payloads, from one decode per micro-batch.

    The stored tables are brought up to date from the events logged since their
    last update (see :mod:`roadpulse.operators.upkeep`).
    """
    dec = decoded_stream(stream).select(*codec.EVENT_COLUMNS, "payload", "reason")
    logs = {"log": messages.events_from_decoded, "quarantine": messages.rejects_from_decoded}
    writers = [changelog.batch_writer(os.path.join(root, name), part) for name, part in logs.items()]

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            for writer in writers:
                writer(df, batch_id)
        finally:
            df.unpersist()

    return _start(dec, write, Locations(root, os.path.join(root, "checkpoint")), available_now, "tables")


def start_quarantine(stream: DataFrame, root: str, available_now: bool = False) -> StreamingQuery:
    """Logs rejected payloads with their reason, for jobs whose own rows are kept in operator state."""
    return _start(messages.rejected_rows(stream), changelog.batch_writer(os.path.join(root, "quarantine")),
                  Locations(root, os.path.join(root, "quarantine-checkpoint")), available_now, "quarantine")


def quarantine(spark, root: str) -> DataFrame:
    """The rejected payloads so far, each once."""
    return changelog.read_log(spark, os.path.join(root, "quarantine"), REJECT_LOG_SCHEMA).drop(changelog.BATCH_COL).distinct()
