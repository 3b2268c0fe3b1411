"""Counts of event types per travel: per interval, running, expiring, sliding.

All counts are keyed by (travel_id, event_type) as exact text and timed by an
event-time column (``event_time`` by default; pass an arrival-time column to
count by when events arrived instead). Intervals and windows are aligned to
the Unix epoch and half-open, [start, end).

Scale notes
-----------
* Events are first reduced to one row per (key, 5 s interval) with a partial
  (map-side) hash aggregate. Everything ordered in time (running and expiring
  totals) works on those interval rows, so a key's window partition holds at
  most one row per 5 s of its life, however many events it sent.
* A sliding window's count changes only where an event enters or leaves it. So
  events are dealt by key once and these changes are summed in time order: one sort,
  which can spill, and no table of windows in memory.
* Running and expiring totals share one partitioning (travel, type) and one
  sort; the per-key window steps are stacked without another exchange.
* What is sorted per key is dealt over all of the session's shuffle partitions.
  Adaptive execution would merge these by their compressed size, and such rows take
  many times as much when sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.session import dealt_by

KEY = list(schemas.EVENT_KEY)


def _seconds(n: int) -> str:
    return f"{n} seconds"


def record_date(ts: Column) -> Column:
    """The UTC day of an instant as yyyy-MM-dd text (UTC session)."""
    return F.date_format(ts, schemas.RECORD_DATE_FORMAT)


def interval_counts(events: DataFrame, time_col: str = "event_time",
                    interval_s: int = schemas.INTERVAL_S) -> DataFrame:
    """Events per (travel_id, event_type, interval): interval_end, event_count."""
    w = F.window(F.col(time_col), _seconds(interval_s))
    return (events.groupBy(*KEY, w.alias("w")).count()
            .select(*KEY, F.col("w.end").alias("interval_end"),
                    F.col("count").alias("event_count")))


def travel_totals(events: DataFrame) -> DataFrame:
    """Events per (travel_id, event_type) since the travel began: total_count."""
    return events.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total_count"))


def _key_order() -> Window:
    return Window.partitionBy(*KEY).orderBy("interval_end")


def running_totals(events: DataFrame, time_col: str = "event_time",
                   interval_s: int = schemas.INTERVAL_S) -> DataFrame:
    """Running count per key at the end of every interval holding its events.

    Columns: travel_id, event_type, emitted_at, total_count. Nothing expires.
    """
    running = _key_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dealt_by(interval_counts(events, time_col, interval_s), *KEY)
            .select(*KEY, F.col("interval_end").alias("emitted_at"),
                    F.sum("event_count").over(running).alias("total_count")))


def expiring_totals(events: DataFrame, time_col: str = "event_time",
                    interval_s: int = schemas.INTERVAL_S,
                    idle_timeout_s: int = schemas.IDLE_TIMEOUT_S) -> DataFrame:
    """Running count per key that restarts after an idle gap.

    A run starts at a key's first interval and again at each interval whose
    end is more than ``idle_timeout_s`` after the previous interval's end; a
    gap of exactly ``idle_timeout_s`` continues the run. Columns: travel_id,
    event_type, emitted_at, total_count.
    """
    return totals_with_expiry(interval_counts(events, time_col, interval_s), idle_timeout_s)


def totals_with_expiry(intervals: DataFrame,
                       idle_timeout_s: int | None = schemas.IDLE_TIMEOUT_S) -> DataFrame:
    """Running totals over interval counts; ``None`` disables expiry."""
    intervals = dealt_by(intervals, *KEY)
    order = _key_order()
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum("event_count").over(running)
    if idle_timeout_s is None:
        return intervals.select(*KEY, F.col("interval_end").alias("emitted_at"),
                                cum.alias("total_count"))
    gap = F.unix_seconds("interval_end") - F.unix_seconds(F.lag("interval_end").over(order))
    flagged = intervals.withColumn("restart", F.coalesce(gap > idle_timeout_s, F.lit(True)))
    # The running sum before the latest restart is the base of the current run;
    # running sums never fall, so a running max of the bases finds it.
    base = F.max(F.when(F.col("restart"), F.col("cum") - F.col("event_count"))).over(running)
    return (flagged.withColumn("cum", cum)
            .select(*KEY, F.col("interval_end").alias("emitted_at"),
                    (F.col("cum") - base).alias("total_count")))


def sliding_counts(events: DataFrame, time_col: str = "event_time",
                   window_s: int = schemas.WINDOW_S, slide_s: int = schemas.SLIDE_S) -> DataFrame:
    """Events per key in each sliding window holding any: emitted_at (window end), total_count."""
    def next_end(second: Column) -> Column:
        return (F.floor(second / slide_s) + 1) * slide_s

    second = F.unix_seconds(time_col)
    enters = F.struct(next_end(second).alias("end"), F.lit(1).alias("change"))
    leaves = F.struct(next_end(second + window_s).alias("end"), F.lit(-1).alias("change"))
    order = Window.partitionBy(*KEY).orderBy("end")
    steps = (dealt_by(events.where(F.col(time_col).isNotNull()), *KEY)
             .select(*KEY, F.inline(F.array(enters, leaves)))
             .select(*KEY, "end", F.sum("change").over(order).alias("total_count"),
                     F.lead("end").over(order).alias("until"))
             .where((F.col("total_count") > 0) & (F.col("until") > F.col("end"))))
    ends = F.sequence("end", F.col("until") - slide_s, F.lit(slide_s).cast("bigint"))
    return (steps.select(*KEY, F.explode(ends).alias("end"), "total_count")
            .select(*KEY, F.timestamp_seconds("end").alias("emitted_at"), "total_count"))


def with_record_date(counts: DataFrame) -> DataFrame:
    """Stamped count records: adds record_date, the UTC day of emitted_at."""
    return counts.select(*KEY, "total_count", "emitted_at",
                         record_date(F.col("emitted_at")).alias("record_date"))


def current_totals(totals: DataFrame) -> DataFrame:
    """The latest total per key: total_count and emitted_at of its newest row."""
    latest = F.max_by(F.struct("total_count", "emitted_at"), F.col("emitted_at"))
    return (totals.groupBy(*KEY).agg(latest.alias("r"))
            .select(*KEY, "r.total_count", "r.emitted_at"))


def peak_windows(windows: DataFrame) -> DataFrame:
    """Per key: peak_count, first_peak_end (earliest window end holding it), windows."""
    best = F.min(F.struct((-F.col("total_count")).alias("neg"), F.col("emitted_at")))
    return (windows.groupBy(*KEY)
            .agg(best.alias("b"), F.count(F.lit(1)).alias("windows"))
            .select(*KEY, (-F.col("b.neg")).alias("peak_count"),
                    F.col("b.emitted_at").alias("first_peak_end"), "windows"))


def windows_at(events: DataFrame, boundary: Column, window_s: int = schemas.WINDOW_S,
               keys=KEY, time_col: str = "event_time") -> DataFrame:
    """Counts per key of the events in [boundary - window_s, boundary)."""
    start = boundary - F.expr(f"INTERVAL {window_s} SECONDS")
    return (events.where((F.col(time_col) >= start) & (F.col(time_col) < boundary))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("total_count"))
            .withColumn("window_end", boundary))


def last_boundary(as_of: str, slide_s: int = schemas.SLIDE_S) -> Column:
    """The latest multiple of ``slide_s`` seconds since the epoch at or before ``as_of``."""
    ts = F.to_timestamp(F.lit(as_of))
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(slide_s * 1_000_000)) * slide_s)
