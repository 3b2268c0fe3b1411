"""Follow-up views for fleet staff: stops, monthly trends, alert delays, shared accounts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadpulse import schemas
from roadpulse.functions import geo
from roadpulse.operators import insights, sequence
from roadpulse.session import materialize

STOP_COLUMNS = ("source string, travel_id string, stop_start timestamp, stop_end timestamp, duration_s bigint, "
                "fixes bigint, driver_id string, lat double, lon double")


def stop_points(events: DataFrame, radius_m: float = 50, shortest_s: int = 180) -> DataFrame:
    """Places where a travel stood still for at least ``shortest_s``.

    A stop begins at a fix with speed 0 and takes in the next ones while they
    stand within ``radius_m`` of its first. Spark cuts each travel into its
    stretches of speed 0 and drops the short ones; where stops begin inside a
    stretch depends on each stop before, so a small function walks it.
    """
    lat, lon = geo.coordinate(F.col("lat")), geo.coordinate(F.col("lon"))
    fixes = events.where((F.col("event_type") == schemas.GPS) & geo.usable(lat, lon)).select(
        "source", "travel_id", "driver_id", "seq", "event_time", "speed", lat.cast("double").alias("lat"),
        lon.cast("double").alias("lon"))
    order = Window.partitionBy("source", "travel_id").orderBy("event_time", "seq")
    standing = fixes.withColumn("stretch", F.count_if(~F.col("speed").eqNullSafe(0.0)).over(order)).where("speed = 0")
    whole = Window.partitionBy("source", "travel_id", "stretch")
    lasted = F.unix_seconds(F.max("event_time").over(whole)) - F.unix_seconds(F.min("event_time").over(whole))
    long_enough = standing.withColumn("lasted", lasted).where(F.col("lasted") >= shortest_s).drop("lasted")

    def stops(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
        rows = batches.sort_values(["event_time", "seq"], ignore_index=True)
        at, phi, lam = rows["event_time"], np.radians(rows["lat"].to_numpy()), np.radians(rows["lon"].to_numpy())
        found, first = [], 0
        while first < len(rows):
            a = (np.sin((phi[first:] - phi[first]) / 2) ** 2
                 + np.cos(phi[first]) * np.cos(phi[first:]) * np.sin((lam[first:] - lam[first]) / 2) ** 2)
            away = np.flatnonzero(2000 * geo.EARTH_RADIUS_KM * np.arcsin(np.sqrt(a)) > radius_m)
            end = first + int(away[0]) if len(away) else len(rows)
            lasted = int((at[end - 1] - at[first]).total_seconds())
            if lasted >= shortest_s:
                r = rows.iloc[first]
                found.append((r["source"], r["travel_id"], at[first], at[end - 1], lasted, end - first, r["driver_id"],
                              r["lat"], r["lon"]))
            first = end
        return pd.DataFrame(found, columns=[c.split()[0] for c in STOP_COLUMNS.split(", ")])

    return long_enough.groupBy("source", "travel_id", "stretch").applyInPandas(stops, STOP_COLUMNS)


def map_playback(events: DataFrame, longest_s: int = 3600) -> DataFrame:
    """Where every travel was at each full minute, by its latest position then.

    A minute counts if the travel also has a later position, at most
    ``longest_s`` after the earlier one. Each position and the one before it
    give the minutes from the one to the other.
    """
    lat, lon = geo.coordinate(F.col("lat")), geo.coordinate(F.col("lon"))
    known = ["event_time", "driver_id", "lat", "lon", "speed"]
    fixes = (events.where((F.col("event_type") == schemas.GPS) & geo.usable(lat, lon))
             .groupBy("travel_id", "event_time").agg(F.max_by(F.struct(*known[1:]), "seq").alias("fix"))
             .select("travel_id", "event_time", "fix.*"))
    paired = sequence.previous_row(fixes, ["travel_id"], ["event_time"], sequence.hour_block(F.col("event_time")), known)
    at, before = F.unix_seconds("event_time"), F.unix_seconds("prev_event_time")
    first = F.when(at - before <= longest_s, F.floor(before / 60) + 1).otherwise(F.ceil(at / 60))
    last = F.floor(at / 60)
    minutes = paired.withColumn("minute", F.explode(F.when(first <= last, F.sequence(first, last)))).withColumn(
        "minute", F.timestamp_seconds(F.col("minute") * 60))
    fix = F.when(F.col("minute") == F.col("event_time"), F.struct(*known)).otherwise(
        F.struct(*[F.col(f"prev_{c}").alias(c) for c in known]))
    return minutes.select("minute", "travel_id", fix.alias("fix")).select(
        "minute", "travel_id", "fix.driver_id", "fix.lat", "fix.lon", "fix.speed",
        (F.unix_seconds("minute") - F.unix_seconds("fix.event_time")).alias("age_s"))


def monthly_trend(events: DataFrame) -> DataFrame:
    """Per driver and month the share of manoeuvres, and its change from the calendar month before."""
    months = (events.groupBy("driver_id", F.trunc("event_time", "month").alias("month"))
              .agg(F.count("*").alias("events"),
                   (F.count_if(insights.is_manoeuvre(F.col("event_type"))) / F.count("*")).alias("manoeuvre_share")))
    order = Window.partitionBy("driver_id").orderBy("month")
    before = F.when(F.lag("month").over(order) == F.add_months("month", -1), F.lag("manoeuvre_share").over(order))
    return months.withColumn("share_change", F.col("manoeuvre_share") - before)


def alert_latency(events: DataFrame, threshold: int = 5) -> DataFrame:
    """How long after each alert window closed its last manoeuvre arrived."""
    w = F.window("event_time", f"{schemas.WINDOW_S} seconds", f"{schemas.SLIDE_S} seconds")
    delay = (F.unix_micros("last_arrival") - F.unix_micros("window_end")) / F.lit(1e6)
    return (events.where(insights.is_manoeuvre(F.col("event_type")))
            .groupBy("driver_id", "travel_id", w.alias("w"))
            .agg(F.count("*").alias("n"), F.max("arrived_at").alias("last_arrival")).where(F.col("n") >= threshold)
            .select("driver_id", "travel_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "last_arrival").withColumn("delay_s", delay))


def shared_accounts(events: DataFrame, idle_s: int = schemas.IDLE_TIMEOUT_S) -> DataFrame:
    """How many travels each driver id had under way at once.

    A travel is under way between its events, but for silences of more than
    ``idle_s``. Each part adds one at its start and takes it away at its end;
    the running sum of a driver's changes is the number under way.
    """
    order = Window.partitionBy("driver_id", "travel_id").orderBy("event_time")
    gap = F.unix_seconds("event_time") - F.unix_seconds(F.lag("event_time").over(order))
    begins = F.coalesce((gap > idle_s).cast("int"), F.lit(1))
    parts = materialize(events.select("driver_id", "travel_id", "event_time").distinct().withColumn("begins", begins)
                        .withColumn("part", F.sum("begins").over(order)).groupBy("driver_id", "travel_id", "part")
                        .agg(F.min("event_time").alias("start"), F.max("event_time").alias("stop")))
    changes = (parts.where("start < stop").select("driver_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("by")))))
        .groupBy("driver_id", "col.at").agg(F.sum("col.by").alias("by")))
    # A shared id can have a large part of all travels, so its changes are summed day by day.
    day = F.floor(F.unix_seconds("at") / 86400)
    summed = sequence.running_sum(materialize(changes), ["driver_id"], ["at"], day, F.col("by"), "n")
    busy = sequence.previous_row(summed, ["driver_id"], ["at"], day, ["at", "n"]).where("prev_at IS NOT NULL")
    lasted = F.unix_seconds("at") - F.unix_seconds("prev_at")
    peaks = busy.groupBy("driver_id").agg(
        F.max(F.struct(F.col("prev_n").alias("n"), (-F.unix_micros("prev_at")).alias("early"))).alias("peak"),
        F.sum(F.when(F.col("prev_n") >= 2, lasted).otherwise(0)).alias("overlap_s"))
    travels = parts.groupBy("driver_id").agg(F.countDistinct("travel_id").alias("travels"))
    return travels.join(peaks, "driver_id", "left").select(
        "driver_id", "travels", F.coalesce("peak.n", F.lit(0)).cast("bigint").alias("peak_travels"),
        F.timestamp_micros(-F.col("peak.early")).alias("first_peak"), F.coalesce("overlap_s", F.lit(0)).alias("overlap_s"))


def travel_reopenings(events: DataFrame, delay_s: int = 86_400) -> DataFrame:
    """Events that arrived over ``delay_s`` after they happened, with the totals they correct.

    One row per late event: seq, travel_id, driver_id, event_type, event_time,
    arrived_at, reported_total (events of the travel and type that came in time) and
    corrected_total (all of them).
    """
    late = F.unix_micros("arrived_at") - F.unix_micros("event_time") > delay_s * 1_000_000
    marked = events.withColumn("late", late)
    totals = marked.groupBy("travel_id", "event_type").agg(
        F.count_if(~F.col("late")).alias("reported_total"), F.count("*").alias("corrected_total")).where(
        "reported_total < corrected_total")
    return marked.where("late").join(totals, ["travel_id", "event_type"]).select(
        "seq", "travel_id", "driver_id", "event_type", "event_time", "arrived_at", "reported_total", "corrected_total")


def unusual_travels(events: DataFrame, fewest: int = 30, least: float = 3.0) -> DataFrame:
    """Travels driven much more wildly or calmly than the driver's others.

    deviation compares the travel's share of manoeuvres with that of all other travels of the
    driver together, in standard errors of two equal shares; it is positive for a wilder travel.
    Only travels with ``fewest`` events here and elsewhere, and a deviation of ``least`` either way, are returned.
    """
    travels = materialize(events.groupBy("driver_id", "travel_id").agg(
        F.count("*").alias("events"), F.count_if(insights.is_manoeuvre(F.col("event_type"))).alias("wild")))
    drivers = travels.groupBy("driver_id").agg(F.sum("events").alias("all_events"), F.sum("wild").alias("all_wild"))
    others, overall = F.col("all_events") - F.col("events"), F.col("all_wild") / F.col("all_events")
    compared = (travels.where(F.col("events") >= fewest).join(drivers, "driver_id")
                .where((others >= fewest) & F.col("all_wild").between(1, F.col("all_events") - 1))
                .withColumn("manoeuvre_share", F.col("wild") / F.col("events"))
                .withColumn("usual_share", (F.col("all_wild") - F.col("wild")) / others))
    error = F.sqrt(overall * (1 - overall) * (1 / F.col("events") + 1 / others))
    return (compared.withColumn("deviation", (F.col("manoeuvre_share") - F.col("usual_share")) / error)
            .where(F.abs("deviation") >= least)
            .select("driver_id", "travel_id", "events", "manoeuvre_share", "usual_share", "deviation"))
