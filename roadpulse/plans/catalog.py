"""Ready-to-run jobs over a folder of tables.

Each function takes a SparkSession and a folder holding the tables as
``<name>.parquet`` (vehicle_messages, travel_store, total_counts_store,
window_counts_store, driver_assessments) and returns a DataFrame; nothing is
collected. The session time zone is pinned to UTC, since every day and clock
text in these jobs is UTC.

Parameterised reads (a driver, a travel, an instant) take their parameters as
arguments; when none are given they use an example drawn from the data: the
shared fleet account for driver lookups, the travel with the most stored rows
for travel lookups, and the latest arrival on the topic for "as of" views.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import codec
from roadpulse.operators import approx, counts, followup, forecast, insights, messages, profiles, quality, sharing, tables
from roadpulse.session import materialize, use_utc, work_dir
from roadpulse.sources import tables as src

EXAMPLE_DRIVER = "40417730"
EXAMPLE_EVENT_TYPE = "Hard Braking"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return src.read_messages(spark, folder)


KEY_TIME = ("travel_id", "event_type", "event_time")


def _events(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Valid events with only ``columns`` (all event columns when none)."""
    return messages.valid_events(_messages(spark, folder), columns or codec.EVENT_COLUMNS)


def _shared_events(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Valid events for a job that reads them in more than one branch.

    Each branch would otherwise decode the topic again (they prune the copy
    removal differently, so Spark cannot reuse one exchange); writing the slim
    event table once to the checkpoint folder is far cheaper than a second
    JSON pass.
    """
    return materialize(_events(spark, folder, *columns))


def _stored(df: DataFrame, name: str, output: str | None) -> DataFrame:
    """Write ``df`` as table ``name`` and return the table as read back.

    ``output`` must not exist yet, so that no table is replaced by mistake.
    Without it the table goes to a new folder under the shared checkpoint folder.
    """
    path = output or work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _busiest_value(df: DataFrame, col: str) -> str | None:
    row = tables.busiest(df, col).first()
    return row[0] if row else None


def _latest_arrival(spark: SparkSession, folder: str) -> str:
    latest = F.date_format(F.max("arrived_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return _messages(spark, folder).agg(latest).first()[0] or "1970-01-01 00:00:00"


# Decoding ---------------------------------------------------------------------

def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid driving events decoded from the topic."""
    return _events(spark, folder)


def rejected_messages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine: records with the first reason they were rejected for,
    written to the quarantine table."""
    return _stored(messages.rejected_messages(_messages(spark, folder)), "quarantine", output)


def message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's payload as text, without the message key."""
    return messages.message_values(_messages(spark, folder))


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events written back as wire JSON payloads."""
    ev = _events(spark, folder)
    payload = codec.encode_event(F.col("driver_id"), F.col("travel_id"), F.col("date_x"),
                                 F.col("time_x"), F.col("lat"), F.col("lon"), F.col("speed"),
                                 F.col("event_type"))
    return ev.select("seq", payload.alias("payload"))


def event_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Date and time text of each JSON-object record and the instant they name."""
    dec = messages.decoded(_messages(spark, folder))
    named = F.col("is_object") & F.col("date_x").isNotNull() & F.col("time_x").isNotNull()
    rows = messages.decoded_once(dec.select("seq", "date_x", "time_x", "event_time", named.alias("_named")))
    return rows.where(F.col("_named")).drop("_named").distinct()


def event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The (travel, event type) key of every valid event."""
    ev = _events(spark, folder, "travel_id", "event_type")
    return ev.select("seq", "travel_id", "event_type")


def storage_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events under the stored table's column names."""
    return tables.storage_columns(_events(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events that reached the topic more than a minute after they happened."""
    ev = _events(spark, folder, "travel_id", "driver_id", "event_time", "arrived_at")
    return insights.late_arrivals(ev)


# Counts ----------------------------------------------------------------------

def interval_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per travel and type in each 5 s interval."""
    return counts.interval_counts(_events(spark, folder, *KEY_TIME))


def travel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Events per travel and type since the travel began."""
    return counts.travel_totals(_events(spark, folder, "travel_id", "event_type"))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per travel and type at the end of each interval."""
    return counts.running_totals(_events(spark, folder, *KEY_TIME))


def expiring_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running count that restarts after an idle hour."""
    return counts.expiring_totals(_events(spark, folder, *KEY_TIME))


def sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per travel and type over the last minute, every 10 s."""
    return counts.sliding_counts(_events(spark, folder, *KEY_TIME))


def total_records(spark: SparkSession, folder: str) -> DataFrame:
    """Expiring totals stamped with their day, ready to store."""
    return counts.with_record_date(counts.expiring_totals(_events(spark, folder, *KEY_TIME)))


def window_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding window counts stamped with their day, ready to store."""
    return counts.with_record_date(counts.sliding_counts(_events(spark, folder, *KEY_TIME)))


def current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The latest expiring total per travel and type."""
    return counts.current_totals(counts.expiring_totals(_events(spark, folder, *KEY_TIME)))


def travel_peak_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest minute per travel and type."""
    return counts.peak_windows(counts.sliding_counts(_events(spark, folder, *KEY_TIME)))


# Keyed tables ------------------------------------------------------------------

def raw_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The raw event table: last write per (driver, travel, date, time), written."""
    return _stored(tables.raw_upsert(_events(spark, folder)), "raw_events", output)


def totals_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Expiring totals stored under (travel, count, day), written."""
    recs = counts.with_record_date(counts.expiring_totals(_events(spark, folder, *KEY_TIME)))
    return _stored(tables.count_upsert(recs), "travel_totals", output)


def window_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Sliding window counts stored under (travel, count, day), written."""
    recs = counts.with_record_date(counts.sliding_counts(_events(spark, folder, *KEY_TIME)))
    return _stored(tables.count_upsert(recs), "window_counts", output)


def events_by_driver(spark: SparkSession, folder: str, driver: str = EXAMPLE_DRIVER,
                     travel: str | None = None, date: str | None = None,
                     time_from: str | None = None, time_to: str | None = None) -> DataFrame:
    """A driver's stored events, optionally narrowed to a travel, date and times."""
    use_utc(spark)
    return tables.events_by_driver(src.read_raw_store(spark, folder), driver, travel, date,
                                   time_from, time_to)


def events_by_travel(spark: SparkSession, folder: str, travel: str | None = None) -> DataFrame:
    """A travel's stored events (default: the travel with the most stored rows)."""
    use_utc(spark)
    raw = src.read_raw_store(spark, folder)
    travel = travel if travel is not None else _busiest_value(raw, "travelid")
    return tables.events_by_travel(raw, travel)


def totals_by_travel(spark: SparkSession, folder: str, travel: str | None = None,
                     lo: int | None = None, hi: int | None = None) -> DataFrame:
    """A travel's stored running totals, optionally within a count range."""
    use_utc(spark)
    tot = src.read_totals_store(spark, folder)
    travel = travel if travel is not None else _busiest_value(tot, "travelid")
    return tables.counts_by_travel(tot, travel, lo, hi)


def windows_by_travel(spark: SparkSession, folder: str, travel: str | None = None,
                      lo: int | None = None, hi: int | None = None) -> DataFrame:
    """A travel's stored window counts, optionally within a count range."""
    use_utc(spark)
    win = src.read_windows_store(spark, folder)
    travel = travel if travel is not None else _busiest_value(win, "travelid")
    return tables.counts_by_travel(win, travel, lo, hi)


def totals_by_event_type(spark: SparkSession, folder: str,
                         event_type: str = EXAMPLE_EVENT_TYPE) -> DataFrame:
    """Fleet-wide stored running totals of one event type."""
    use_utc(spark)
    return tables.counts_by_event_type(src.read_totals_store(spark, folder), event_type)


def windows_by_event_type(spark: SparkSession, folder: str,
                          event_type: str = EXAMPLE_EVENT_TYPE) -> DataFrame:
    """Fleet-wide stored window counts of one event type."""
    use_utc(spark)
    return tables.counts_by_event_type(src.read_windows_store(spark, folder), event_type)


def event_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's stored events numbered in store order and in time order."""
    use_utc(spark)
    return tables.event_order(src.read_raw_store(spark, folder))


def count_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each travel's stored totals ordered by count, then day, with its peak."""
    use_utc(spark)
    return tables.count_order(src.read_totals_store(spark, folder))


def record_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored count rows with their derived day and whether it agrees."""
    use_utc(spark)
    return tables.record_dates(src.read_totals_store(spark, folder),
                               src.read_windows_store(spark, folder))


def stored_current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored total per travel and event type."""
    use_utc(spark)
    return tables.stored_current_totals(src.read_totals_store(spark, folder))


def export_counts_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals rendered as JSON with the time at fixed UTC-7."""
    use_utc(spark)
    return tables.export_counts_json(src.read_totals_store(spark, folder))


def legacy_store_migration(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The old raw-event export typed as events with a real instant, written;
    rows whose date or time text names no real instant go to a quarantine
    table beside it."""
    use_utc(spark)
    root = output or work_dir(spark, "legacy_migration")
    typed = tables.legacy_events(src.read_raw_store(spark, folder))
    readable = F.col("event_time").isNotNull()
    _stored(typed.where(~readable).drop("event_time"), "quarantine", root + "/quarantine")
    return _stored(typed.where(readable).select(*tables.LEGACY_COLUMNS), "events", root + "/events")


def store_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys both the old store and the topic hold, and whether they agree."""
    store = src.read_raw_store(spark, folder)
    return tables.store_overlap(store, tables.raw_upsert(_events(spark, folder)))


def same_second_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-table keys hit by more than one event."""
    ev = _events(spark, folder,
                 "driver_id", "travel_id", "date_x", "time_x", "event_type", "arrived_at")
    return tables.key_collisions(ev)


def raw_vs_totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per travel, counted events versus rows the raw table kept."""
    ev = _shared_events(spark, folder)
    return tables.reconcile_raw_with_counts(ev, tables.raw_upsert(ev))


# Insights ------------------------------------------------------------------------

def danger_alerts(spark: SparkSession, folder: str, threshold: int = 5) -> DataFrame:
    """Minutes in which a driver's travel has at least ``threshold`` manoeuvres."""
    ev = _events(spark, folder, "driver_id", "travel_id", "event_type", "event_time")
    return insights.danger_alerts(ev, threshold)


def danger_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping alert windows merged into one episode each."""
    ev = _events(spark, folder, "driver_id", "travel_id", "event_type", "event_time")
    return insights.danger_episodes(insights.danger_alerts(ev, 5))


def driver_event_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver, shares of braking, turning and acceleration."""
    return insights.driver_event_rates(_events(spark, folder, "driver_id", "event_type"))


def driver_ranking(spark: SparkSession, folder: str, cut_safe: float = 0.2,
                   cut_unsafe: float = 0.3) -> DataFrame:
    """Drivers ranked by manoeuvre share and banded."""
    rates = insights.driver_event_rates(_events(spark, folder, "driver_id", "event_type"))
    return insights.driver_ranking(rates, cut_safe, cut_unsafe)


def weekly_driver_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Driver ranking per calendar week."""
    ev = _events(spark, folder, "driver_id", "event_type", "event_time")
    return insights.weekly_driver_ranking(ev)


def last_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest GPS fix of every travel."""
    ev = _events(spark, folder,
                 "travel_id", "driver_id", "event_time", "lat", "lon", "speed", "event_type")
    return insights.last_positions(ev)


def travel_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and bearing between consecutive GPS fixes of each travel."""
    ev = _events(spark, folder, "travel_id", "event_type", "event_time", "lat", "lon")
    return insights.travel_tracks(ev)


def travel_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Total distance per travel along its GPS track."""
    ev = _shared_events(spark, folder, "travel_id", "event_type", "event_time", "lat", "lon")
    return insights.travel_distance(ev, insights.travel_tracks(ev))


def travel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One dashboard line per travel."""
    ev = _shared_events(spark, folder, "travel_id", "driver_id", "event_time", "event_type",
                        "speed", "lat", "lon")
    return insights.travel_summary(ev, insights.travel_tracks(ev))


def driver_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and day: travels, events, manoeuvres, hard brakings."""
    ev = _events(spark, folder, "driver_id", "travel_id", "event_time", "event_type")
    return insights.driver_daily_summary(ev)


def fleet_daily_event_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet-wide events per day and type, with travels and drivers."""
    ev = _events(spark, folder, "event_time", "event_type", "travel_id", "driver_id")
    return insights.fleet_daily_event_mix(ev)


def hotspot_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Manoeuvres per 0.01-degree map cell and type."""
    ev = _events(spark, folder, "driver_id", "event_type", "lat", "lon")
    return insights.hotspot_grid_counts(ev)


def idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pauses of more than an hour inside a travel."""
    return insights.idle_gaps(_events(spark, folder, "travel_id", "event_time"))


def travel_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Driving sessions of each travel, split at idle hours."""
    return insights.travel_sessions(_events(spark, folder, "travel_id", "event_time"))


def speed_profile_by_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Speed statistics per travel."""
    return insights.speed_profile_by_travel(_events(spark, folder, "travel_id", "speed"))


def speed_histogram_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Speed distribution per event type in 10-unit buckets."""
    return insights.speed_histogram_by_type(_events(spark, folder, "event_type", "speed"))


def current_travels(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Travels still going at ``as_of`` (default: the latest arrival)."""
    as_of = as_of or _latest_arrival(spark, folder)
    ev = _events(spark, folder, "travel_id", "driver_id", "event_time")
    return insights.current_travels(ev, as_of)


def current_window_counts(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Counts of the latest complete minute window at ``as_of``."""
    as_of = as_of or _latest_arrival(spark, folder)
    return insights.current_window_counts(_events(spark, folder, *KEY_TIME), as_of)


def dangerous_now(spark: SparkSession, folder: str, as_of: str | None = None,
                  threshold: int = 5) -> DataFrame:
    """Travels manoeuvring dangerously in the latest complete minute at ``as_of``."""
    as_of = as_of or _latest_arrival(spark, folder)
    ev = _events(spark, folder, "driver_id", "travel_id", "event_type", "event_time")
    return insights.dangerous_now(ev, as_of, threshold)


# Feed health ---------------------------------------------------------------------

def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads the topic delivered more than once."""
    return quality.redelivered_messages(_messages(spark, folder))


def duplicate_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records the landing wrote more than once."""
    return quality.duplicate_landing_rows(_messages(spark, folder))


def offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Offset gaps and repeats per topic partition."""
    return quality.offset_audit(_messages(spark, folder))


def ingest_rate_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Records, valid events and rejects per minute of arrival."""
    return quality.ingest_rate_monitor(_messages(spark, folder))


def decode_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records per day of arrival and decoding outcome."""
    return quality.decode_quality_report(_messages(spark, folder))


# Estimates -----------------------------------------------------------------------

def approx_distinct_travels_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct travels per day."""
    return approx.distinct_travels_daily(_events(spark, folder, "event_time", "travel_id"))


def approx_active_drivers_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct drivers per hour."""
    return approx.active_drivers_hourly(_events(spark, folder, "event_time", "driver_id"))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate speed percentiles per event type."""
    return approx.speed_quantiles(_events(spark, folder, "event_type", "speed"))


def approx_heavy_travels(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty travels that sent the most events."""
    return approx.heavy_travels(_events(spark, folder, "travel_id"), 20)


# Driver profiles -----------------------------------------------------------------

def driver_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with at least 100 events in three behaviour profiles."""
    ev = _events(spark, folder, "driver_id", "event_type")
    return profiles.driver_clusters(insights.driver_event_rates(ev))


def driver_rating_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """A safety rating predicted for every driver from behaviour and manual ratings."""
    rates = insights.driver_event_rates(_events(spark, folder, "driver_id", "event_type"))
    return profiles.predict_ratings(rates, profiles.latest_ratings(src.read_assessments(spark, folder)))


def driver_rating_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the rating model; one row per rating class describes it."""
    rates = insights.driver_event_rates(_events(spark, folder, "driver_id", "event_type"))
    ratings = profiles.latest_ratings(src.read_assessments(spark, folder))
    model = profiles.fit_rating_model(rates, ratings)
    path = model_path or work_dir(spark, "driver-rating-model")
    return profiles.rating_model_summary(model, ratings, path)


def fuzzy_driver_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy degrees of safe, moderate and unsafe driving per driver."""
    ev = _events(spark, folder, "driver_id", "event_type")
    return profiles.fuzzy_scores(insights.driver_event_rates(ev))


# Follow-up ---------------------------------------------------------------------

def travel_stop_points(spark: SparkSession, folder: str) -> DataFrame:
    """Places where a travel of either fleet stood still for several minutes, for the map."""
    columns = ("travel_id", "driver_id", "event_time", "event_type", "speed", "lat", "lon")
    fleets = [messages.valid_events(read, columns).withColumn("source", F.lit(name)) for name, read in (
        (src.MESSAGES, _messages(spark, folder)), (src.DELIVERIES, src.read_messages(spark, folder, src.DELIVERIES)))]
    return followup.stop_points(fleets[0].unionByName(fleets[1]))


def map_playback(spark: SparkSession, folder: str) -> DataFrame:
    """Where every vehicle was at each full minute, to replay past traffic on the map."""
    return followup.map_playback(_events(spark, folder, "travel_id", "driver_id", "event_time", "event_type", "lat", "lon", "speed"))


def driver_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Share of manoeuvres per driver and month, and its change, for training follow-up."""
    return followup.monthly_trend(_events(spark, folder, "driver_id", "event_type", "event_time"))


def alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay of each alert window's last manoeuvre, to size the delay of live alerts."""
    return followup.alert_latency(_events(spark, folder, "driver_id", "travel_id", "event_type", "event_time", "arrived_at"))


def shared_driver_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Travels under way at once per driver id: shared ids distort driver profiles."""
    return followup.shared_accounts(_events(spark, folder, "driver_id", "travel_id", "event_time"))


def travel_reopenings(spark: SparkSession, folder: str) -> DataFrame:
    """Events over a day late, with the totals of their travel before and after them."""
    return followup.travel_reopenings(_shared_events(
        spark, folder, "travel_id", "driver_id", "event_type", "event_time", "arrived_at"))


def unusual_travels(spark: SparkSession, folder: str) -> DataFrame:
    """Travels much wilder or calmer than the driver's others: fatigue, trouble, or somebody else at the wheel."""
    return followup.unusual_travels(_events(spark, folder, "driver_id", "travel_id", "event_type"))


def shareable_tracks(spark: SparkSession, folder: str, secret: str | None = None, hidden_m: float = 500,
                     output: str | None = None) -> DataFrame:
    """Movement data for outside partners, without who drove and where travels begin and end.

    Written to ``output``, which must not exist yet, or to a new folder.
    """
    ev = _shared_events(spark, folder, "travel_id", "event_time", "event_type", "speed", "lat", "lon")
    return _stored(sharing.shareable_tracks(ev, secret, hidden_m), "shareable-tracks", output)


def danger_forecast(spark: SparkSession, folder: str, split: str = "2026-03-20 00:00:00", model_path: str | None = None) -> DataFrame:
    """The chance that a travel turns dangerous within five minutes, at each of its full minutes from ``split`` (UTC) on.

    The model learns from what happened before ``split``. It is kept under ``model_path``, which must
    not exist yet, or in a new folder, to score live minutes with ``forecast.score``.
    """
    ev = _shared_events(spark, folder, "travel_id", "driver_id", "event_type", "event_time")
    split_s = int(datetime.fromisoformat(split).replace(tzinfo=timezone.utc).timestamp())
    scored = materialize(forecast.minutes(ev))
    model = forecast.fit(ev, scored, split_s)
    model.write().save(model_path or work_dir(spark, "danger-forecast-model"))
    return forecast.score(model, scored.where(F.col("minute") >= split_s))
