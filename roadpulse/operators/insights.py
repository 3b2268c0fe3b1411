"""Analyses of driving behaviour and vehicle movement over valid events.

Dangerous-driving alerts, driver profiles and rankings, travel tracks and
summaries, and live "as of" views. Everything is a built-in aggregate or
window; the only per-group ordered steps (tracks, gaps, sessions) use the
skew-safe helpers in :mod:`roadpulse.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import geo
from roadpulse.operators import counts, sequence


# Width of the share buckets that split a fleet-wide ranking into blocks.
SHARE_BLOCK = 1 / 1024


def is_manoeuvre(event_type: Column) -> Column:
    """True for the four manoeuvre types (exact text); GPS and others are not."""
    return event_type.isin(*schemas.MANOEUVRES)


# Alerts ------------------------------------------------------------------------

def danger_alerts(events: DataFrame, threshold: int = 5, window_s: int = schemas.WINDOW_S,
                  slide_s: int = schemas.SLIDE_S) -> DataFrame:
    """(driver, travel, sliding window) groups with at least ``threshold``
    manoeuvres: window_start, window_end, manoeuvres."""
    w = F.window("event_time", f"{window_s} seconds", f"{slide_s} seconds")
    return (events.where(is_manoeuvre(F.col("event_type")))
            .groupBy("driver_id", "travel_id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("manoeuvres"))
            .where(F.col("manoeuvres") >= threshold)
            .select("driver_id", "travel_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "manoeuvres"))


def danger_episodes(alerts: DataFrame) -> DataFrame:
    """Overlapping alert windows of a (driver, travel) merged into episodes.

    In window_start order, a window joins the current episode when it starts at
    or before the latest window_end seen so far in it. Columns: episode_start,
    episode_end, peak_manoeuvres, windows.
    """
    group = ["driver_id", "travel_id"]
    order = Window.partitionBy(*group).orderBy("window_start", "window_end")
    seen = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = alerts.withColumn("_new", F.coalesce(F.col("window_start") > seen, F.lit(True)))
    numbered = starts.withColumn(
        "_episode", F.sum(F.col("_new").cast("long")).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(*group, "_episode")
            .agg(F.min("window_start").alias("episode_start"),
                 F.max("window_end").alias("episode_end"),
                 F.max("manoeuvres").alias("peak_manoeuvres"),
                 F.count(F.lit(1)).alias("windows"))
            .drop("_episode"))


def dangerous_now(events: DataFrame, as_of: str, threshold: int = 5) -> DataFrame:
    """Travels with at least ``threshold`` manoeuvres in the latest complete
    minute window at ``as_of``: driver_id, travel_id, window_end, manoeuvres."""
    b = counts.last_boundary(as_of)
    return (counts.windows_at(events.where(is_manoeuvre(F.col("event_type"))), b,
                              keys=["driver_id", "travel_id"])
            .where(F.col("total_count") >= threshold)
            .select("driver_id", "travel_id", "window_end",
                    F.col("total_count").alias("manoeuvres")))


def current_window_counts(events: DataFrame, as_of: str) -> DataFrame:
    """Per-key counts of the latest complete minute window at ``as_of``."""
    b = counts.last_boundary(as_of)
    return (counts.windows_at(events, b, keys=list(schemas.EVENT_KEY))
            .select("travel_id", "event_type", "window_end", "total_count"))


def current_travels(events: DataFrame, as_of: str, idle_s: int = schemas.IDLE_TIMEOUT_S) -> DataFrame:
    """Travels still going at ``as_of``: their latest event up to then is at
    most ``idle_s`` seconds old. driver_id, last_event_time, events."""
    t = F.to_timestamp(F.lit(as_of))
    last = F.max_by(F.struct("event_time", "driver_id"), F.struct("event_time", "seq"))
    return (events.where(F.col("event_time") <= t)
            .groupBy("travel_id").agg(last.alias("l"), F.count(F.lit(1)).alias("events"))
            .where(F.unix_micros(t) - F.unix_micros(F.col("l.event_time")) <= idle_s * 1_000_000)
            .select("travel_id", F.col("l.driver_id").alias("driver_id"),
                    F.col("l.event_time").alias("last_event_time"), "events"))


# Driver profiles ------------------------------------------------------------------

def _shares(events: DataFrame, group: list[str]) -> DataFrame:
    n = F.count(F.lit(1))
    et = F.col("event_type")
    braking = F.count_if(et == schemas.HARD_BRAKING)
    turning = F.count_if(et.isin(*schemas.TURNS))
    accel = F.count_if(et == schemas.ACCELERATION)
    return (events.groupBy(*group)
            .agg(n.alias("events"), braking.alias("_b"), turning.alias("_t"), accel.alias("_a"))
            .select(*group, "events",
                    (F.col("_b") / F.col("events")).alias("braking_share"),
                    (F.col("_t") / F.col("events")).alias("turning_share"),
                    (F.col("_a") / F.col("events")).alias("acceleration_share"),
                    ((F.col("_b") + F.col("_t") + F.col("_a")) / F.col("events"))
                    .alias("manoeuvre_share")))


def driver_event_rates(events: DataFrame) -> DataFrame:
    """Per driver: events, and braking, turning, acceleration and manoeuvre shares."""
    return _shares(events, ["driver_id"])


def _band(share: Column, cut_safe: float, cut_unsafe: float) -> Column:
    return (F.when(share < cut_safe, F.lit("safe"))
            .when(share >= cut_unsafe, F.lit("unsafe"))
            .otherwise(F.lit("moderate")))


def driver_ranking(rates: DataFrame, cut_safe: float = 0.2, cut_unsafe: float = 0.3) -> DataFrame:
    """Drivers ranked by ascending manoeuvre share (ties share a rank, the next
    skips) and banded safe / moderate / unsafe.

    Only the distinct shares are ordered, in blocks, so no single task has to
    sort the whole fleet.
    """
    ranked = sequence.ranks(rates.select("driver_id", "manoeuvre_share"), [],
                            "manoeuvre_share", sequence.bucket_block(F.col("manoeuvre_share"), SHARE_BLOCK))
    return ranked.select("driver_id", "manoeuvre_share", F.col("rank").cast("long").alias("rank"),
                         _band(F.col("manoeuvre_share"), cut_safe, cut_unsafe).alias("category"))


def weekly_driver_ranking(events: DataFrame, cut_safe: float = 0.2,
                          cut_unsafe: float = 0.3) -> DataFrame:
    """Driver ranking per calendar week (Monday 00:00 UTC)."""
    weekly = _shares(events.withColumn("week_start", F.to_date(F.date_trunc("week", "event_time"))),
                     ["week_start", "driver_id"])
    ranked = sequence.ranks(weekly.select("week_start", "driver_id", "events", "manoeuvre_share"),
                            ["week_start"], "manoeuvre_share",
                            sequence.bucket_block(F.col("manoeuvre_share"), SHARE_BLOCK))
    return ranked.select("week_start", "driver_id", "events", "manoeuvre_share",
                         F.col("rank").cast("long").alias("rank"),
                         _band(F.col("manoeuvre_share"), cut_safe, cut_unsafe).alias("category"))


def driver_daily_summary(events: DataFrame) -> DataFrame:
    """Per driver and UTC day: travels, events, manoeuvres and hard brakings."""
    et = F.col("event_type")
    return (events.withColumn("day", F.to_date("event_time"))
            .groupBy("driver_id", "day")
            .agg(F.count_distinct("travel_id").alias("travels"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(is_manoeuvre(et)).alias("manoeuvres"),
                 F.count_if(et == schemas.HARD_BRAKING).alias("hard_brakings")))


def fleet_daily_event_mix(events: DataFrame) -> DataFrame:
    """Per UTC day and event type: events, distinct travels and drivers."""
    return (events.withColumn("day", F.to_date("event_time"))
            .groupBy("day", "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("travel_id").alias("travels"),
                 F.count_distinct("driver_id").alias("drivers")))


# Positions and tracks -------------------------------------------------------------------

def last_positions(events: DataFrame) -> DataFrame:
    """The latest GPS fix per travel (event_time, then seq)."""
    fix = F.struct("driver_id", "seq", "event_time", "lat", "lon", "speed")
    return (events.where(F.col("event_type") == schemas.GPS)
            .groupBy("travel_id").agg(F.max_by(fix, F.struct("event_time", "seq")).alias("p"))
            .select("travel_id", "p.driver_id", "p.seq", "p.event_time", "p.lat", "p.lon",
                    "p.speed"))


def travel_tracks(events: DataFrame) -> DataFrame:
    """Distance (km, haversine) and initial bearing between consecutive usable
    GPS fixes of each travel, ordered by event_time, then seq."""
    fixes = (events.where(F.col("event_type") == schemas.GPS)
             .select("travel_id", "seq", "event_time",
                     geo.coordinate(F.col("lat")).alias("la"),
                     geo.coordinate(F.col("lon")).alias("lo"))
             .where(geo.usable(F.col("la"), F.col("lo"))))
    paired = sequence.previous_row(fixes, ["travel_id"], ["event_time", "seq"],
                                   sequence.hour_block(F.col("event_time")), ["seq", "la", "lo"])
    return (paired.where(F.col("prev_seq").isNotNull())
            .select("travel_id", "seq", F.col("prev_seq"), "event_time",
                    geo.haversine_km(F.col("prev_la"), F.col("prev_lo"), F.col("la"), F.col("lo"))
                    .alias("distance_km"),
                    geo.bearing_deg(F.col("prev_la"), F.col("prev_lo"), F.col("la"), F.col("lo"))
                    .alias("bearing_deg")))


def travel_distance(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per travel with any valid event: legs and their summed distance_km."""
    travels = events.select("travel_id").distinct()
    legs = tracks.groupBy("travel_id").agg(F.count(F.lit(1)).alias("legs"),
                                          F.sum("distance_km").alias("distance_km"))
    return (travels.join(legs, "travel_id", "left")
            .select("travel_id", F.coalesce("legs", F.lit(0)).cast("long").alias("legs"),
                    F.coalesce("distance_km", F.lit(0.0)).alias("distance_km")))


def travel_summary(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """One line per travel: driver (of the earliest event), first and last
    event, duration_s, events, manoeuvres, max_speed and distance_km (the sum
    of its track legs, 0 without any)."""
    first_driver = F.min_by(F.col("driver_id"), F.struct("event_time", "seq"))
    per_travel = (events.groupBy("travel_id")
                  .agg(first_driver.alias("driver_id"),
                       F.min("event_time").alias("first_event"),
                       F.max("event_time").alias("last_event"),
                       F.count(F.lit(1)).alias("events"),
                       F.count_if(is_manoeuvre(F.col("event_type"))).alias("manoeuvres"),
                       F.max("speed").alias("max_speed")))
    distances = tracks.groupBy("travel_id").agg(F.sum("distance_km").alias("distance_km"))
    return (per_travel.join(distances, "travel_id", "left")
            .select("travel_id", "driver_id", "first_event", "last_event",
                    (F.unix_seconds("last_event") - F.unix_seconds("first_event"))
                    .alias("duration_s"),
                    "events", "manoeuvres", "max_speed",
                    F.coalesce("distance_km", F.lit(0.0)).alias("distance_km")))


def hotspot_grid_counts(events: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Manoeuvres with a usable position per map cell and type: events, drivers."""
    scale = int(round(1 / cell_deg))
    la = geo.coordinate(F.col("lat"))
    lo = geo.coordinate(F.col("lon"))
    located = (events.where(is_manoeuvre(F.col("event_type")))
               .select("driver_id", "event_type", la.alias("la"), lo.alias("lo"))
               .where(geo.usable(F.col("la"), F.col("lo"))))
    return (located.groupBy(geo.grid_cell(F.col("la"), scale).alias("cell_lat"),
                            geo.grid_cell(F.col("lo"), scale).alias("cell_lon"),
                            "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("driver_id").alias("drivers")))


# Gaps and sessions -------------------------------------------------------------------

def _with_previous_time(events: DataFrame) -> DataFrame:
    slim = events.select("travel_id", "seq", "event_time")
    return sequence.previous_row(slim, ["travel_id"], ["event_time", "seq"],
                                 sequence.hour_block(F.col("event_time")), ["event_time"])


def idle_gaps(events: DataFrame, idle_s: int = schemas.IDLE_TIMEOUT_S) -> DataFrame:
    """Pauses of more than ``idle_s`` between consecutive events of a travel."""
    gap = F.unix_seconds("event_time") - F.unix_seconds("prev_event_time")
    return (_with_previous_time(events)
            .select("travel_id", F.col("prev_event_time").alias("gap_start"),
                    F.col("event_time").alias("gap_end"), gap.alias("gap_s"))
            .where(F.col("gap_s") > idle_s))


def travel_sessions(events: DataFrame, idle_s: int = schemas.IDLE_TIMEOUT_S) -> DataFrame:
    """Driving sessions of each travel, split at pauses of more than ``idle_s``."""
    gap = F.unix_seconds("event_time") - F.unix_seconds("prev_event_time")
    starts = _with_previous_time(events).withColumn(
        "_start", F.when(F.col("prev_event_time").isNull() | (gap > idle_s), 1).otherwise(0))
    numbered = sequence.running_sum(starts, ["travel_id"], ["event_time", "seq"],
                                    sequence.hour_block(F.col("event_time")),
                                    F.col("_start").cast("long"), "session_no")
    return (numbered.groupBy("travel_id", "session_no")
            .agg(F.min("event_time").alias("session_start"),
                 F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("events")))


# Speed ------------------------------------------------------------------------

def speed_profile_by_travel(events: DataFrame) -> DataFrame:
    """Per travel: events, min, max, mean and sample standard deviation of speed."""
    return (events.groupBy("travel_id")
            .agg(F.count(F.lit(1)).alias("events"), F.min("speed").alias("min_speed"),
                 F.max("speed").alias("max_speed"), F.avg("speed").alias("avg_speed"),
                 F.stddev_samp("speed").alias("std_speed")))


def speed_histogram_by_type(events: DataFrame, bucket_width: int = 10) -> DataFrame:
    """Events per event type and speed bucket of ``bucket_width`` units.

    Speeds beyond what a bucket number can hold count in the outermost buckets.
    """
    most = float(2 ** 62)
    speed = F.greatest(F.lit(-most), F.least(F.lit(most), F.col("speed")))
    bucket = (F.floor(speed / bucket_width) * bucket_width).cast("long")
    return (events.groupBy("event_type", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("events")))


def late_arrivals(events: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Events that reached the topic more than ``tolerance_s`` after they happened."""
    lateness = (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(1e6)
    return (events.select("seq", "travel_id", "driver_id", "event_time", "arrived_at",
                          lateness.alias("lateness_s"))
            .where(F.col("lateness_s") > tolerance_s))
