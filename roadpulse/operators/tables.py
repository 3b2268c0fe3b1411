"""Keyed tables of raw events and counts, and the reads their keys serve.

The stored tables are key-value tables where a write to an existing key
replaces the row. Here a table is a DataFrame resolved to one row per key:
the last write wins, decided by an explicit order (arrival, then ``seq``; for
merges, new writes over stored ones). Resolution is an aggregate with
``max_by``, which sorts its rows. Counts are partially resolved before the
shuffle. Raw events, whose keys have few writes each, are dealt by key over all
shuffle partitions first, so that no task sorts a whole file of them.

Keys:

* raw events: (driverid, travelid, datex, timex); same-second events of a
  travel collapse to the last one.
* counts: (travelid, totalcount, recorddate), without the event type, so a
  later write of any type with the same count on the same day replaces the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import codec
from roadpulse.operators import sequence
from roadpulse.session import dealt_by

RAW_KEY = list(schemas.RAW_KEY)
COUNT_KEY = list(schemas.COUNT_KEY)
RAW_VALUES = ["lat", "lon", "speed", "eventtype"]
# Width of the count buckets that split a travel's stored counts into blocks.
COUNT_BLOCK = 4096


def storage_columns(events: DataFrame) -> DataFrame:
    """Decoded events under the stored table's lower-case column names, with seq."""
    return events.select("seq", *[F.col(c).alias(s) for c, s in schemas.COLUMN_TO_STORED.items()])


def raw_upsert(events: DataFrame) -> DataFrame:
    """Raw event table: per key, the values of its last event in arrival order.

    Columns: driverid, travelid, datex, timex, lat, lon, speed, eventtype, seq.
    Rewriting a batch is harmless: a repeated event has the same arrival order.
    """
    stored = events.select(
        "seq", "arrived_at",
        *[F.col(c).alias(s) for c, s in schemas.COLUMN_TO_STORED.items()])
    last = F.max_by(F.struct(*RAW_VALUES, "seq"), F.struct("arrived_at", "seq"))
    return (stored.groupBy(*RAW_KEY).agg(last.alias("r"))
            .select(*RAW_KEY, *[F.col(f"r.{c}").alias(c) for c in RAW_VALUES], "r.seq"))


def merge_raw(store: DataFrame, events: DataFrame) -> DataFrame:
    """Stored raw table merged with later events; a key with an event takes
    its last one, other keys keep the stored row unchanged. Events may come more than once."""
    new = events.select(
        F.lit(1).alias("_src"), "arrived_at", "seq",
        *[F.col(c).alias(s) for c, s in schemas.COLUMN_TO_STORED.items()])
    old = store.select(F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("arrived_at"),
                       F.lit(None).cast("long").alias("seq"), *store.columns)
    last = F.max_by(F.struct(*RAW_VALUES), F.struct("_src", "arrived_at", "seq"))
    return (dealt_by(new.unionByName(old), *RAW_KEY).groupBy(*RAW_KEY).agg(last.alias("r"))
            .select(*RAW_KEY, *[F.col(f"r.{c}").alias(c) for c in RAW_VALUES]))


LOSSLESS_COUNT_KEY = ["travelid", "eventtype", "timestamp"]


def count_upsert(records: DataFrame, lossless: bool = False) -> DataFrame:
    """Count table under (travelid, totalcount, recorddate): per key the record
    with the latest emitted_at gives eventtype and timestamp.

    With ``lossless`` the key is (travelid, eventtype, timestamp) instead, so
    no record of another type or an earlier write is overwritten.
    """
    if lossless:
        return records.select(F.col("travel_id").alias("travelid"),
                              F.col("event_type").alias("eventtype"),
                              F.col("total_count").alias("totalcount"),
                              F.col("emitted_at").alias("timestamp"),
                              F.col("record_date").alias("recorddate"))
    last = F.max_by(F.struct("event_type", "emitted_at"), F.col("emitted_at"))
    return (records.groupBy(F.col("travel_id").alias("travelid"),
                            F.col("total_count").alias("totalcount"),
                            F.col("record_date").alias("recorddate"))
            .agg(last.alias("r"))
            .select("travelid", F.col("r.event_type").alias("eventtype"), "totalcount",
                    F.col("r.emitted_at").alias("timestamp"), "recorddate"))


def merge_counts(store: DataFrame, upserts: DataFrame, lossless: bool = False) -> DataFrame:
    """Stored count table merged with later rows of the same key layout."""
    cols = [f.name for f in schemas.COUNT_TABLE_SCHEMA.fields]
    key = LOSSLESS_COUNT_KEY if lossless else COUNT_KEY
    values = [c for c in cols if c not in key]
    new = upserts.select(F.lit(1).alias("_src"), *cols)
    old = store.select(F.lit(0).alias("_src"), *cols)
    last = F.max_by(F.struct(*values), F.struct("_src", "timestamp"))
    return (new.unionByName(old).groupBy(*key).agg(last.alias("r"))
            .select(*[F.col(c) if c in key else F.col(f"r.{c}").alias(c) for c in cols]))


def table_summary(raw: DataFrame, totals: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per table: table_name, row_count, count_sum (sum of totalcount;
    for the raw table its row count)."""
    def summary(df, name, col):
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                      F.coalesce(F.sum(col), F.lit(0)).cast("long").alias("count_sum"))
    return (summary(raw, "raw_events", F.lit(1))
            .unionByName(summary(totals, "travel_totals", F.col("totalcount")))
            .unionByName(summary(windows, "window_counts", F.col("totalcount"))))


# Reads served by the table keys ------------------------------------------------

def events_by_driver(raw: DataFrame, driver: str, travel: str | None = None,
                     date: str | None = None, time_from: str | None = None,
                     time_to: str | None = None) -> DataFrame:
    """A driver's stored events, optionally for one travel, one date text and an
    inclusive range of time text; a narrower filter needs the wider ones."""
    if date is not None and travel is None:
        raise ValueError("a date needs a travel")
    if (time_from is not None or time_to is not None) and date is None:
        raise ValueError("a time range needs a date")
    cond = F.col("driverid") == F.lit(driver)
    if travel is not None:
        cond &= F.col("travelid") == F.lit(travel)
    if date is not None:
        cond &= F.col("datex") == F.lit(date)
    if time_from is not None:
        cond &= F.col("timex") >= F.lit(time_from)
    if time_to is not None:
        cond &= F.col("timex") <= F.lit(time_to)
    return raw.where(cond)


def events_by_travel(raw: DataFrame, travel: str) -> DataFrame:
    """A travel's stored events, whichever driver they carry."""
    return raw.where(F.col("travelid") == F.lit(travel))


def counts_by_travel(counts: DataFrame, travel: str, lo: int | None = None,
                     hi: int | None = None) -> DataFrame:
    """A travel's stored counts, optionally with lo <= totalcount <= hi."""
    cond = F.col("travelid") == F.lit(travel)
    if lo is not None:
        cond &= F.col("totalcount") >= F.lit(lo)
    if hi is not None:
        cond &= F.col("totalcount") <= F.lit(hi)
    return counts.where(cond)


def counts_by_event_type(counts: DataFrame, event_type: str) -> DataFrame:
    """Fleet-wide stored counts of one event type (exact text)."""
    return counts.where(F.col("eventtype") == F.lit(event_type))


def busiest(df: DataFrame, col: str) -> DataFrame:
    """One-row frame holding the value of ``col`` with the most rows (ties: smallest)."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .agg(F.min(F.struct(-F.col("count"), F.col(col))).alias("b"))
            .select(F.col(f"b.{col}").alias(col)))


def event_order(raw: DataFrame) -> DataFrame:
    """Each driver's stored rows numbered in the store's own order (travelid,
    datex, timex as binary text) and, for rows naming a real instant, in time
    order (instant, then travelid)."""
    keyed = raw.select(*RAW_KEY)
    by_text = sequence.positions(keyed, ["driverid"], ["travelid", "datex", "timex"],
                                 F.col("travelid"), "position", lambda travel: F.substring(travel, 1, 3))
    timed = (keyed.withColumn("_t", codec.event_instant(F.col("datex"), F.col("timex")))
             .where(F.col("_t").isNotNull()))
    by_time = sequence.positions(timed, ["driverid"], ["_t", "travelid"],
                                 sequence.hour_block(F.col("_t")), "time_position")
    return (by_text.join(by_time.select(*RAW_KEY, "time_position"), RAW_KEY, "left")
            .select(*RAW_KEY, "position", "time_position"))


def count_order(counts: DataFrame) -> DataFrame:
    """Each travel's stored counts numbered by totalcount, then recorddate; the
    highest position is the travel's peak."""
    keyed = counts.select(*COUNT_KEY)
    numbered = sequence.positions(keyed, ["travelid"], ["totalcount", "recorddate"],
                                  sequence.bucket_block(F.col("totalcount"), COUNT_BLOCK), "position")
    size = keyed.groupBy("travelid").agg(F.count(F.lit(1)).alias("_n"))
    return (numbered.join(size, "travelid")
            .select(*COUNT_KEY, "position", (F.col("position") == F.col("_n")).alias("is_peak")))


def stored_current_totals(totals: DataFrame) -> DataFrame:
    """Latest stored total per (travelid, eventtype): newest timestamp, ties by
    larger totalcount; rows without type or timestamp are skipped."""
    latest = F.max_by(F.struct("totalcount", "timestamp", "recorddate"),
                      F.struct("timestamp", "totalcount"))
    return (totals.where(F.col("eventtype").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("travelid", "eventtype").agg(latest.alias("r"))
            .select("travelid", "eventtype", "r.totalcount", "r.timestamp", "r.recorddate"))


def record_dates(totals: DataFrame, windows: DataFrame) -> DataFrame:
    """Stored count rows with the day derived from their timestamp, and whether
    it agrees with the stored day."""
    def derive(df, source):
        derived = F.date_format("timestamp", schemas.RECORD_DATE_FORMAT)
        return df.select(F.lit(source).alias("source"), "travelid", "totalcount", "recorddate",
                         derived.alias("derived_date"),
                         (derived == F.col("recorddate")).alias("agrees"))
    return derive(totals, "totals").unionByName(derive(windows, "windows"))


def legacy_events(raw: DataFrame) -> DataFrame:
    """Stored raw rows typed as events with their instant; ``event_time`` is null
    when the date or time text is not a real instant."""
    return raw.select(
        *[F.col(s).alias(c) for c, s in schemas.COLUMN_TO_STORED.items()],
        codec.event_instant(F.col("datex"), F.col("timex")).alias("event_time"))


LEGACY_COLUMNS = ("driver_id", "travel_id", "date_x", "time_x", "event_time", "lat", "lon",
                  "speed", "event_type")


def store_overlap(store: DataFrame, upserted: DataFrame) -> DataFrame:
    """Keys held by both the old store and the new raw table: whether the
    values agree (nulls equal) and the two event types."""
    s = store.select(*RAW_KEY, *[F.col(c).alias(f"s_{c}") for c in RAW_VALUES])
    t = upserted.select(*RAW_KEY, *[F.col(c).alias(f"t_{c}") for c in RAW_VALUES])
    same = F.lit(True)
    for c in RAW_VALUES:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
    return (s.join(t, RAW_KEY)
            .select(*RAW_KEY, same.alias("same"), F.col("s_eventtype").alias("store_eventtype"),
                    F.col("t_eventtype").alias("topic_eventtype")))


def export_counts_json(counts: DataFrame) -> DataFrame:
    """Count rows rendered as JSON for outside readers, time shown at fixed UTC-7."""
    shown = F.date_format(F.from_utc_timestamp("timestamp", "-07:00"), "yyyy-MM-dd HH:mm:ss")
    doc = F.to_json(F.struct(F.col("travelid").alias("travelId"),
                             F.col("eventtype").alias("eventType"),
                             F.col("totalcount").alias("totalCount"),
                             shown.alias("timeStamp"),
                             F.col("recorddate").alias("recordDate")),
                    {"ignoreNullFields": "false"})
    return counts.select("travelid", "totalcount", "recorddate", doc.alias("json"))


def publish_payloads(raw: DataFrame) -> DataFrame:
    """Stored rows as keyless wire messages: msg_key (null), payload and the key."""
    payload = codec.encode_event(*[F.col(s) for s in schemas.COLUMN_TO_STORED.values()])
    return raw.select(F.lit(None).cast("binary").alias("msg_key"), payload.alias("payload"),
                      *RAW_KEY)


def key_collisions(events: DataFrame) -> DataFrame:
    """Raw keys hit by two or more events: events, distinct_types, kept_seq."""
    kept = F.max_by(F.col("seq"), F.struct("arrived_at", "seq"))
    return (events.groupBy("driver_id", "travel_id", "date_x", "time_x")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("event_type").alias("distinct_types"),
                 kept.alias("kept_seq"))
            .where(F.col("events") >= 2))


def reconcile_raw_with_counts(events: DataFrame, upserted: DataFrame) -> DataFrame:
    """Per travel: counted events, stored raw rows, and how many collapsed."""
    counted = events.groupBy("travel_id").agg(F.count(F.lit(1)).alias("counted"))
    stored = (upserted.groupBy(F.col("travelid").alias("travel_id"))
              .agg(F.count(F.lit(1)).alias("stored")))
    return (counted.join(stored, "travel_id", "full")
            .select("travel_id", F.coalesce("counted", F.lit(0)).alias("counted"),
                    F.coalesce("stored", F.lit(0)).alias("stored"))
            .withColumn("collapsed", F.col("counted") - F.col("stored")))
