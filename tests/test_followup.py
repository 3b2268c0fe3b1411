"""Follow-up views and live views against plain Python, on sample tables and edge cases."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from golden import MESSAGE_DDL, message_rows
from pyspark.sql import functions as F

from roadpulse.operators import followup, insights, messages
from roadpulse.plans import catalog
from roadpulse.sources import tables as src

MANOEUVRES = ("Aggressive Right", "Aggressive Left", "Sudden Acceleration", "Hard Braking")


@pytest.fixture(scope="module")
def events(spark):
    return [r.asDict() | {"source": name} for name in (src.MESSAGES, src.DELIVERIES) for r in
            messages.valid_events(src.read_messages(spark, data_dir("sf0.001"), name)).collect()]


def km(a, b):
    p, q, l, m = (math.radians(float(x)) for x in (a["lat"], b["lat"], a["lon"], b["lon"]))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_stop_points(spark, events):
    travels = defaultdict(list)
    for e in events:
        try:
            lat, lon = float(e["lat"]), float(e["lon"])
        except (TypeError, ValueError):
            continue
        if e["event_type"] == "GPS" and (lat, lon) != (0, 0) and abs(lat) <= 90 and abs(lon) <= 180:
            travels[e["source"], e["travel_id"]].append(e)
    expected = set()
    for (source, travel), own in travels.items():
        stop = []
        for e in [*sorted(own, key=lambda e: (e["event_time"], e["seq"])), None]:
            if stop and (e is None or e["speed"] != 0 or km(stop[0], e) > 0.05):
                s = int((stop[-1]["event_time"] - stop[0]["event_time"]).total_seconds())
                if s >= 180:
                    expected.add((source, travel, stop[0]["event_time"], stop[-1]["event_time"], s, len(stop),
                                  stop[0]["driver_id"], float(stop[0]["lat"]), float(stop[0]["lon"])))
                stop = []
            if e and e["speed"] == 0:
                stop.append(e)
    assert expected
    assert {tuple(r) for r in catalog.travel_stop_points(spark, data_dir("sf0.001")).collect()} == expected


def test_map_playback(spark, events):
    travels = defaultdict(dict)
    for e in sorted(events, key=lambda e: e["seq"]):
        lat, lon = e["lat"] or "", e["lon"] or ""
        plain = all(re.fullmatch(r"-?[0-9]+([.][0-9]+)?", x) for x in (lat, lon))
        if (e["source"] == src.MESSAGES and e["event_type"] == "GPS" and plain and (float(lat), float(lon)) != (0, 0)
                and abs(float(lat)) <= 90 and abs(float(lon)) <= 180):
            travels[e["travel_id"]][int(e["event_time"].replace(tzinfo=dt.timezone.utc).timestamp())] = e
    expected = set()
    for travel, fixes in travels.items():
        times = sorted(fixes)
        for minute in range(-(-times[0] // 60) * 60, times[-1] + 1, 60):
            k = bisect.bisect_left(times, minute)
            before = minute if times[k] == minute else times[k - 1]
            if times[k] - before <= 3600:
                e = fixes[before]
                expected.add((dt.datetime.fromtimestamp(minute, dt.timezone.utc).replace(tzinfo=None), travel, e["driver_id"],
                              e["lat"], e["lon"], e["speed"], minute - before))
    rows = catalog.map_playback(spark, data_dir("sf0.001")).select(
        F.date_format("minute", "yyyy-MM-dd HH:mm:ss"), "travel_id", "driver_id", "lat", "lon", "speed", "age_s").collect()
    assert expected and len(rows) == len(expected)
    assert {tuple(r) for r in rows} == {(f"{e[0]:%Y-%m-%d %H:%M:%S}", *e[1:]) for e in expected}


def test_a_fix_without_speed_ends_a_stop(spark):
    fixes = [("s", "T", "D", k, k * 100, None if k == 2 else 0.0, "47.5", "11.5", "GPS") for k in range(5)]
    events = spark.createDataFrame(fixes, "source string, travel_id string, driver_id string, seq long, at long, speed double, "
                                          "lat string, lon string, event_type string")
    assert followup.stop_points(events.withColumn("event_time", F.timestamp_seconds("at"))).count() == 0


def test_monthly_trend(spark, events):
    months = defaultdict(list)
    for e in events:
        if e["source"] == src.MESSAGES:
            months[e["driver_id"], e["event_time"].date().replace(day=1)].append(e["event_type"] in MANOEUVRES)
    share = {k: sum(v) / len(v) for k, v in months.items()}
    for r in catalog.driver_monthly_trend(spark, data_dir("sf0.001")).collect():
        before = share.get((r.driver_id, (r.month - dt.timedelta(days=1)).replace(day=1)))
        own = months.pop((r.driver_id, r.month))
        assert r.events == len(own) and r.manoeuvre_share == share[r.driver_id, r.month]
        assert r.share_change == (None if before is None else r.manoeuvre_share - before)
    assert not months


def test_alert_latency(spark, events):
    rows = catalog.alert_latency(spark, data_dir("sf0.001")).collect()
    assert len(rows) == catalog.danger_alerts(spark, data_dir("sf0.001")).count() > 0
    for r in rows:
        last = max(e["arrived_at"] for e in events if (e["driver_id"], e["travel_id"]) == (r.driver_id, r.travel_id)
                   and e["event_type"] in MANOEUVRES and r.window_start <= e["event_time"] < r.window_end)
        assert r.last_arrival == last and r.delay_s == pytest.approx((last - r.window_end).total_seconds(), abs=1e-7)


def test_shared_accounts(spark, events):
    times = defaultdict(lambda: defaultdict(set))
    for e in events:
        if e["source"] == src.MESSAGES:
            times[e["driver_id"]][e["travel_id"]].add(int(e["event_time"].timestamp()))
    rows = {r.driver_id: r for r in catalog.shared_driver_accounts(spark, data_dir("sf0.001")).collect()}
    assert set(rows) == set(times)
    for driver, travels in times.items():
        parts = []
        for own in travels.values():
            own = sorted(own)
            start = own[0]
            for a, b in zip(own, [*own[1:], math.inf], strict=True):
                if b - a > 3600:
                    parts.append((start, a))
                    start = b
        cuts = sorted({x for p in parts if p[0] < p[1] for x in p})
        busy = [(sum(a <= c < b for a, b in parts), c, d - c) for c, d in zip(cuts, cuts[1:], strict=False)]
        peak = max((n for n, _, _ in busy), default=0)
        first = min((c for n, c, _ in busy if n == peak), default=None)
        r = rows[driver]
        assert (r.travels, r.peak_travels, r.overlap_s) == (len(travels), peak, sum(d for n, _, d in busy if n >= 2))
        assert (r.first_peak and int(r.first_peak.timestamp())) == first


def test_live_views_at_the_edge_of_an_hour(spark):
    events = messages.valid_events(spark.createDataFrame(message_rows(), MESSAGE_DDL)).where("travel_id = 'A'")
    last = events.agg(F.date_format(F.max("event_time") + F.expr("INTERVAL 3600 SECONDS"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert insights.current_travels(events, last).count() == 1
    assert insights.current_travels(events, f"{last}.9").count() == 0


def test_huge_speeds_have_a_bucket(spark):
    events = spark.createDataFrame([("GPS", 1e300), ("GPS", 57.0)], "event_type string, speed double")
    assert sorted(r.bucket for r in insights.speed_histogram_by_type(events).collect())[0] == 50


def test_clock_of_an_object_with_a_nested_value(spark, tmp_path):
    payload = b'{"dateX":"17/05/2031","timeX":"08:45:30","lat":{"a":1}}'
    row = list(message_rows()[0])
    spark.createDataFrame([(*row[:6], payload)], MESSAGE_DDL).write.parquet(f"{tmp_path}/vehicle_messages.parquet")
    assert [r.date_x for r in catalog.event_clock(spark, str(tmp_path)).collect()] == ["17/05/2031"]


def test_reopened_travels(spark, events):
    late = lambda e: e["arrived_at"] - e["event_time"] > dt.timedelta(days=1)
    own = [e for e in events if e["source"] == src.MESSAGES]
    every = Counter((e["travel_id"], e["event_type"]) for e in own)
    in_time = Counter((e["travel_id"], e["event_type"]) for e in own if not late(e))
    expected = {(e["seq"], in_time[e["travel_id"], e["event_type"]], every[e["travel_id"], e["event_type"]]) for e in own if late(e)}
    rows = catalog.travel_reopenings(spark, data_dir("sf0.001")).collect()
    assert {(r.seq, r.reported_total, r.corrected_total) for r in rows} == expected and len(rows) == len(expected)


def test_one_second_decides_whether_an_event_is_late(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [(k, "t", "d", "GPS", at, at + dt.timedelta(days=1, microseconds=k)) for k in range(3)]
    table = spark.createDataFrame(rows, "seq long, travel_id string, driver_id string, event_type string, event_time timestamp, "
                                        "arrived_at timestamp")
    assert {(r.seq, r.reported_total, r.corrected_total) for r in followup.travel_reopenings(table).collect()} == {(1, 1, 3), (2, 1, 3)}
