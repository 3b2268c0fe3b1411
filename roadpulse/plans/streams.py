"""Ready-to-run streaming jobs over a landed topic folder.

Each function starts its Structured Streaming job(s) on the landed topic
(``vehicle_messages.parquet`` in ``folder`` by default, or any folder of
arrival-ordered files via ``landed``/``glob``), runs it until everything
available is processed (``availableNow``), and returns the resulting table
read from its log. Output logs and checkpoints go to a new folder
under the session's shared checkpoint folder. For a long-running deployment
use :mod:`roadpulse.streaming.jobs` directly with a processing-time trigger.
"""

from __future__ import annotations

import argparse
import os
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.operators import counts, insights, messages, tables, upkeep
from roadpulse.session import materialize, use_utc, work_dir
from roadpulse.sources import changelog, topic
from roadpulse.sources import tables as src
from roadpulse.sources.daily import DayTables
from roadpulse.streaming import jobs
from roadpulse.streaming.jobs import Locations

TOPIC_GLOB = f"{src.MESSAGES}.parquet"
#: Names of the stored tables in summaries.
TITLES = {"raw": "raw_events", "totals": "travel_totals", "windows": "window_counts"}


def _stream(spark: SparkSession, folder: str, glob: str | None, max_files: int | None):
    use_utc(spark)
    return topic.landed_stream(spark, folder, glob or TOPIC_GLOB, max_files)


def _run(spark, folder, name, starter, glob=None, max_files=None, **kw) -> Locations:
    loc = Locations.under(work_dir(spark, name), name)
    q = starter(_stream(spark, folder, glob, max_files), loc, available_now=True, **kw)
    jobs.await_done(q)
    return loc


def stream_ingest(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Every landed record once, read as a stream from the earliest record."""
    loc = _run(spark, folder, "stream_ingest", jobs.start_ingest, glob, max_files)
    return jobs.ingested(spark, loc)


def _live(spark: SparkSession, folder: str, name: str, glob: str | None, max_files: int | None,
          columns=("travel_id", "event_type", "event_time")) -> DataFrame:
    return jobs.live_events(spark, _run(spark, folder, name, jobs.start_events, glob, max_files), columns=columns)


def interval_counts_stream(spark: SparkSession, folder: str, glob: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Live 5 s interval counts, as of the last micro-batch."""
    return counts.interval_counts(_live(spark, folder, "interval_counts", glob, max_files))


def sliding_counts_stream(spark: SparkSession, folder: str, glob: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Live sliding-minute counts, as of the last micro-batch."""
    return counts.sliding_counts(_live(spark, folder, "sliding_counts", glob, max_files))


def running_totals_stream(spark: SparkSession, folder: str, glob: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Live running totals with every intermediate value."""
    return counts.running_totals(_live(spark, folder, "running_totals", glob, max_files))


def expiring_totals_stream(spark: SparkSession, folder: str, glob: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Live running totals that restart after an idle hour."""
    return counts.expiring_totals(_live(spark, folder, "expiring_totals", glob, max_files))


def danger_alerts_stream(spark: SparkSession, folder: str, glob: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Live dangerous-driving alert table."""
    columns = ("driver_id", "travel_id", "event_type", "event_time")
    return insights.danger_alerts(_live(spark, folder, "danger_alerts", glob, max_files, columns))


def last_position_stream(spark: SparkSession, folder: str, glob: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Live latest GPS position per travel."""
    return jobs.live_positions(spark, _run(spark, folder, "last_positions", jobs.start_last_positions, glob, max_files))


def travel_report_stream(spark: SparkSession, folder: str, glob: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """A report on each travel once nothing has arrived from it for an hour; later events start its next one."""
    root = work_dir(spark, "reports")
    for start in (jobs.start_reports, jobs.start_quarantine):
        jobs.await_done(start(_stream(spark, folder, glob, max_files), root, available_now=True))
    log = changelog.read_log(spark, os.path.join(root, "reports"), jobs.REPORT_LOG_SCHEMA)
    return log.drop(changelog.BATCH_COL)


def resume_after_stop(spark: SparkSession, folder: str, glob: str | None = None,
                      stops: int = 1) -> DataFrame:
    """Running totals stopped after a micro-batch and restarted from the same
    checkpoint ``stops`` times, then run to the end: final total per key."""
    use_utc(spark)
    name = "resume_totals"
    loc = Locations.under(work_dir(spark, name), name)
    for _ in range(stops):
        q = jobs.start_events(_stream(spark, folder, glob, 1), loc)
        _one_batch(q)
        q.stop()
    jobs.await_done(jobs.start_events(_stream(spark, folder, glob, None), loc, available_now=True))
    totals = counts.running_totals(jobs.live_events(spark, loc))
    return counts.current_totals(totals).select("travel_id", "event_type", "total_count")


def _one_batch(query, timeout_s: int = 600) -> None:
    """Wait until the query has committed at least one micro-batch."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        if query.exception() is not None:
            raise query.exception()
        progress = query.recentProgress
        if any(p.get("numInputRows", 0) > 0 for p in progress):
            return
        time.sleep(0.2)
    raise TimeoutError("no micro-batch committed")


# The whole processing -----------------------------------------------------------------

def _stores(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"raw": src.read_raw_store(spark, folder), "totals": src.read_totals_store(spark, folder),
            "windows": src.read_windows_store(spark, folder)}


def start_telemetry_processor(spark: SparkSession, topic_folder: str, root: str,
                              glob: str | None = None, max_files: int | None = None,
                              available_now: bool = False, kafka: dict[str, str] | None = None):
    """Start the whole streaming job and return its query.

    Settings taken at start: the landed topic (``topic_folder`` and ``glob``)
    or the options of a Kafka source, and ``root``, which holds the logs, the
    tables and the checkpoint. The topic is decoded once
    for all outputs. Without ``available_now`` the query triggers every 5
    seconds and runs until stopped. Restarted with the same ``root`` it
    resumes where it stopped.
    """
    use_utc(spark)
    stream = (topic.kafka_stream(spark, **kafka) if kafka
              else _stream(spark, topic_folder, glob, max_files))
    return jobs.start_tables(stream, root, available_now)


def write_tables(spark: SparkSession, store_folder: str, root: str) -> dict[str, DataFrame]:
    """Brings the raw, totals and window tables under ``root`` up to date, and returns them.

    The first update starts from the existing stores. Each one applies the
    events logged since the one before and writes only the days that these change.
    """
    own = upkeep.begin(spark, os.path.join(root, "tables"), _stores(spark, store_folder))
    log = changelog.read_log(spark, os.path.join(root, "log"), schemas.EVENT_SCHEMA, own.facts.get("batch", -1))
    last = log.agg(F.max(changelog.BATCH_COL)).first()[0]
    if last is not None:  # batches that are logged meanwhile are left to the next update
        upkeep.update(own, log.where(F.col(changelog.BATCH_COL) <= last), batch=last)
    return {name: upkeep.read(own, name) for name in upkeep.KEYS}


def telemetry_processor(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files: int | None = None, output_root: str | None = None) -> DataFrame:
    """The whole streaming job over everything landed so far: raw table with
    quarantine, expiring totals and window counts from one topic, merged into
    the existing stores and written.

    Returns one row per table: table_name, row_count, count_sum.
    """
    root = output_root or work_dir(spark, "telemetry")
    jobs.await_done(start_telemetry_processor(spark, folder, root, glob, max_files, True))
    return tables.table_summary(**write_tables(spark, folder, root))


def raw_event_ingest(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Stream messages into the raw table merged with the stored one; rejects go to the quarantine."""
    root = work_dir(spark, "raw_ingest")
    jobs.await_done(jobs.start_tables(_stream(spark, folder, glob, max_files), root, True))
    events = jobs.live_events(spark, Locations(os.path.join(root, "log"), ""))
    return tables.merge_raw(src.read_raw_store(spark, folder), events)


def _upserted(count: DataFrame) -> DataFrame:
    return tables.count_upsert(counts.with_record_date(count))


def travel_totals_job(spark: SparkSession, folder: str, glob: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Stream expiring totals into the stored totals table."""
    totals = expiring_totals_stream(spark, folder, glob, max_files)
    return tables.merge_counts(src.read_totals_store(spark, folder), _upserted(totals))


def travel_windows_job(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Stream sliding window counts into the stored window table."""
    windows = sliding_counts_stream(spark, folder, glob, max_files)
    return tables.merge_counts(src.read_windows_store(spark, folder), _upserted(windows))


def daily_store_update(spark: SparkSession, folder: str, cut: str | None = None,
                       output_root: str | None = None) -> DataFrame:
    """The stored tables with all records before ``cut`` (an instant, by default the last
    midnight before the latest arrival), brought up to date with those since.

    Returns one row per table that compares its keys before and after:
    table_name, added_rows, removed_rows, kept_rows and changed_travels. The
    rejected payloads of the new records are under ``quarantine``.
    """
    use_utc(spark)
    root = output_root or work_dir(spark, "daily-update")
    landed = src.read_messages(spark, folder)
    at = F.to_timestamp(F.lit(cut)) if cut else F.date_trunc("day", F.lit(landed.agg(F.max("arrived_at")).first()[0]))
    fresh = F.col("arrived_at") >= at
    own = upkeep.begin(spark, root, _stores(spark, folder))
    upkeep.update(own, messages.valid_rows(landed.where(~fresh)))
    before = DayTables(spark, root)
    messages.rejected_messages(landed.where(fresh)).write.mode("overwrite").parquet(
        os.path.join(root, "quarantine", f"{own.next:08d}"))
    upkeep.update(own, messages.valid_rows(landed.where(fresh)))
    return reduce(DataFrame.unionByName, [upkeep.compare(before, own, name).select(F.lit(title).alias("table_name"), "*")
                                          for name, title in TITLES.items()])


def _backfilled(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw, totals and window tables and the quarantine, from everything retained."""
    use_utc(spark)
    landed = src.read_messages(spark, folder)
    # Decode once: the four outputs read the same decoded records.
    decoded = materialize(messages.classified(landed))
    events = messages.events_from_decoded(decoded)
    stores = _stores(spark, folder)
    return {
        "raw": tables.merge_raw(stores["raw"], events),
        "totals": tables.merge_counts(stores["totals"], _upserted(counts.expiring_totals(events))),
        "windows": tables.merge_counts(stores["windows"], _upserted(counts.sliding_counts(events))),
        "quarantine": messages.rejects_from_decoded(decoded),
    }


def history_backfill(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """The whole processing once, in batch, over everything retained: writes the
    raw, totals and window tables and the quarantine to new folders, then summarises them."""
    root = output_root or work_dir(spark, "backfill")
    for name, df in _backfilled(spark, folder).items():
        df.write.parquet(os.path.join(root, name))
    read = {n: spark.read.parquet(os.path.join(root, n)) for n in ("raw", "totals", "windows")}
    return tables.table_summary(read["raw"], read["totals"], read["windows"])


def driver_erasure(spark: SparkSession, folder: str, driver: str | None = None,
                   output_root: str | None = None) -> DataFrame:
    """The stored tables without one driver, who asked to be erased: their raw
    events, and the counts of every travel they drove.

    Works on the tables under ``output_root``; where there are none yet, they
    are first written from everything retained. The driver stays erased: later
    updates leave them out, and erasing them again removes nothing. Without
    ``driver`` it is the one with the most raw rows. Returns removed_rows,
    kept_rows and kept_travels per table.
    """
    use_utc(spark)
    root = output_root or work_dir(spark, "erasure")
    own = upkeep.begin(spark, root, _stores(spark, folder))
    if not own.days("events"):
        upkeep.update(own, messages.valid_rows(src.read_messages(spark, folder)))
    if driver is None:
        drives = upkeep.read(own, "raw").groupBy("driverid").agg(F.count("*").alias("n"))
        driver = drives.agg(F.min_by("driverid", F.struct(-F.col("n"), "driverid"))).first()[0]
    before = {name: upkeep.read(own, name).agg(F.count("*").alias("before")) for name in upkeep.KEYS}
    upkeep.erase(own, driver)
    counted = [before[name].join(upkeep.read(own, name).agg(F.count("*").alias("kept_rows"), F.count_distinct("travelid").alias(
        "kept_travels"))).select(F.lit(title).alias("table_name"), (F.col("before") - F.col("kept_rows")).alias("removed_rows"),
                                 "kept_rows", "kept_travels") for name, title in TITLES.items()]
    return reduce(DataFrame.unionByName, counted)


def event_publisher(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish the stored events as keyless JSON messages to a message folder,
    then read the folder back: msg_key, payload and the key it carries."""
    use_utc(spark)
    path = output or work_dir(spark, "published")
    topic.write_message_folder(tables.publish_payloads(src.read_raw_store(spark, folder)), path)
    back = spark.read.parquet(path)
    doc = F.from_json(F.col("payload").cast("string"),
                      "driverId string, travelId string, dateX string, timeX string")
    return back.select("msg_key", F.col("payload").cast("string").alias("payload"),
                       doc.driverId.alias("driverid"), doc.travelId.alias("travelid"),
                       doc.dateX.alias("datex"), doc.timeX.alias("timex"))


def main(argv=None) -> None:
    """Run the streaming job until stopped, writing the merged tables at intervals.

    ``--topic`` (or ``--servers`` and ``--subscribe`` for Kafka), ``--store``
    and ``--checkpoint`` are taken at start.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--topic", help="landed topic folder")
    parser.add_argument("--glob", default="*.parquet", help="file name pattern in the topic folder")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--subscribe", help="Kafka topic")
    parser.add_argument("--store", required=True, help="folder of the existing stored tables")
    parser.add_argument("--checkpoint", required=True, help="shared folder for logs, tables and checkpoints")
    parser.add_argument("--write-every", type=int, default=3600, help="seconds between written table versions")
    args = parser.parse_args(argv)
    if not args.topic and not (args.servers and args.subscribe):
        parser.error("name a landed topic folder, or Kafka servers and a topic")
    spark = SparkSession.builder.appName("telemetry-processor").getOrCreate()
    kafka = {"bootstrap_servers": args.servers, "topic": args.subscribe} if args.servers else None
    query = start_telemetry_processor(spark, args.topic, args.checkpoint, args.glob, kafka=kafka)
    while not query.awaitTermination(args.write_every):
        write_tables(spark, args.store, args.checkpoint)


if __name__ == "__main__":
    main()
