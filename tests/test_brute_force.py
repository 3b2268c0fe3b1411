"""Jobs without reference SQL, checked against plain-Python computations over
the decoded events of the sample tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from roadpulse.operators import counts, insights
from roadpulse.plans import catalog, streams

MANOEUVRES = {"Aggressive Right", "Aggressive Left", "Sudden Acceleration", "Hard Braking"}


@pytest.fixture(scope="module")
def events(spark):
    return catalog.decode_events(spark, data_dir("sf0.01")).collect()


def _usable(lat, lon):
    import re
    if lat is None or lon is None:
        return None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", lat) or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", lon):
        return None
    a, b = Decimal(lat), Decimal(lon)
    if not (-90 <= a <= 90 and -180 <= b <= 180) or (a == 0 and b == 0):
        return None
    return a, b


def test_tracks_and_distance(spark, events):
    fixes = defaultdict(list)
    for e in events:
        p = _usable(e.lat, e.lon) if e.event_type == "GPS" else None
        if p:
            fixes[e.travel_id].append((e.event_time, e.seq, float(p[0]), float(p[1])))
    expected = {}
    for travel, fs in fixes.items():
        fs.sort()
        for (t0, s0, la0, lo0), (t1, s1, la1, lo1) in zip(fs, fs[1:]):
            p1, p2 = math.radians(la0), math.radians(la1)
            dl = math.radians(lo1 - lo0)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
            d = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))
            y = math.sin(dl) * math.cos(p2)
            x = math.cos(p1) * math.sin(p2) - math.sin(p1) * math.cos(p2) * math.cos(dl)
            b = None if (la0, lo0) == (la1, lo1) else (math.degrees(math.atan2(y, x)) + 360) % 360
            expected[(travel, s1)] = (s0, d, b)
    got = catalog.travel_tracks(spark, data_dir("sf0.01")).collect()
    assert len(got) == len(expected)
    for r in got:
        s0, d, b = expected[(r.travel_id, r.seq)]
        assert r.prev_seq == s0 and abs(r.distance_km - d) < 1e-9
        assert (r.bearing_deg is None) == (b is None)
        if b is not None:
            assert abs(r.bearing_deg - b) < 1e-7 or abs(abs(r.bearing_deg - b) - 360) < 1e-7
    dist = {r.travel_id: (r.legs, r.distance_km)
            for r in catalog.travel_distance(spark, data_dir("sf0.01")).collect()}
    assert set(dist) == {e.travel_id for e in events}
    for travel, (legs, km) in dist.items():
        mine = [v for k, v in expected.items() if k[0] == travel]
        assert legs == len(mine) and abs(km - sum(v[1] for v in mine)) < 1e-6


def test_hotspot_cells(spark, events):
    expected = defaultdict(lambda: [0, set()])
    for e in events:
        p = _usable(e.lat, e.lon) if e.event_type in MANOEUVRES else None
        if p:
            k = (math.floor(p[0] * 100), math.floor(p[1] * 100), e.event_type)
            expected[k][0] += 1
            expected[k][1].add(e.driver_id)
    got = {(r.cell_lat, r.cell_lon, r.event_type): (r.events, r.drivers)
           for r in catalog.hotspot_grid_counts(spark, data_dir("sf0.01")).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in expected.items()}


def test_summary_and_speed_profile(spark, events):
    by_travel = defaultdict(list)
    for e in events:
        by_travel[e.travel_id].append(e)
    summary = {r.travel_id: r for r in catalog.travel_summary(spark, data_dir("sf0.01")).collect()}
    profile = {r.travel_id: r for r in
               catalog.speed_profile_by_travel(spark, data_dir("sf0.01")).collect()}
    for travel, evs in by_travel.items():
        first = min(evs, key=lambda e: (e.event_time, e.seq))
        s = summary[travel]
        assert s.driver_id == first.driver_id and s.events == len(evs)
        assert s.manoeuvres == sum(e.event_type in MANOEUVRES for e in evs)
        assert s.duration_s == int((max(e.event_time for e in evs) - first.event_time).total_seconds())
        speeds = [e.speed for e in evs]
        p = profile[travel]
        assert (p.min_speed, p.max_speed) == (min(speeds), max(speeds))
        assert abs(p.avg_speed - sum(speeds) / len(speeds)) < 1e-9


def test_as_of_views_match_sliding_windows(spark):
    folder = data_dir("sf0.01")
    as_of = "2026-03-10 18:00:07"
    ev = catalog.decode_events(spark, folder)
    b = dt.datetime(2026, 3, 10, 18, 0, 0)
    expected = {(r.travel_id, r.event_type): r.total_count
                for r in counts.sliding_counts(ev).collect() if r.emitted_at == b}
    got = {(r.travel_id, r.event_type): r.total_count
           for r in catalog.current_window_counts(spark, folder, as_of).collect()}
    assert got == expected
    alerts = {(r.driver_id, r.travel_id): r.manoeuvres
              for r in insights.danger_alerts(ev, 3).collect() if r.window_end == b}
    now = {(r.driver_id, r.travel_id): r.manoeuvres
           for r in catalog.dangerous_now(spark, folder, as_of, threshold=3).collect()}
    assert now == alerts


@pytest.mark.parametrize("window_s,slide_s", [(60, 10), (60, 7), (5, 20), (10, 10)])
def test_sliding_windows_of_any_length(spark, window_s, slide_s):
    # Made-up seconds of one travel: before 1970, in the same second, on window borders and after long gaps.
    seconds = [-61.5, -1.0, 0.0, 0.0, 9.999, 10.0, 59.5, 60.0, 70.0, 4000.25, 4060.0, 4061.0]
    rows = [("t", kind, s) for s in seconds for kind in ("GPS", "Hard Braking") if kind == "GPS" or s > 9]
    events = spark.createDataFrame([*rows, ("t", "GPS", None)], "travel_id string, event_type string, s double")
    timed = events.withColumn("event_time", F.timestamp_micros((F.col("s") * 1_000_000).cast("long")))
    expected = defaultdict(int)
    for _, kind, s in rows:
        for end in range(-200 * slide_s, 5000, slide_s):
            expected[kind, end] += end - window_s <= s < end
    got = counts.sliding_counts(timed, window_s=window_s, slide_s=slide_s).select(
        "event_type", F.unix_seconds("emitted_at").alias("end"), "total_count").collect()
    assert sorted(tuple(r) for r in got) == sorted((*key, n) for key, n in expected.items() if n)


def test_current_travels(spark, events):
    as_of = dt.datetime(2026, 3, 10, 18, 0, 0)
    last = {}
    n = defaultdict(int)
    for e in events:
        if e.event_time <= as_of:
            n[e.travel_id] += 1
            if e.travel_id not in last or (e.event_time, e.seq) > last[e.travel_id][:2]:
                last[e.travel_id] = (e.event_time, e.seq, e.driver_id)
    expected = {t: (v[2], v[0], n[t]) for t, v in last.items()
                if (as_of - v[0]).total_seconds() <= 3600}
    got = {r.travel_id: (r.driver_id, r.last_event_time, r.events)
           for r in catalog.current_travels(spark, data_dir("sf0.01"), "2026-03-10 18:00:00").collect()}
    assert got == expected


def test_export_json(spark):
    rows = catalog.export_counts_json(spark, data_dir("sf0.01")).collect()
    stored = {(r.travelid, r.totalcount, r.recorddate): r
              for r in catalog.totals_by_event_type(spark, data_dir("sf0.01")).collect()}
    for r in rows:
        doc = json.loads(r.json)
        assert set(doc) == {"travelId", "eventType", "totalCount", "timeStamp", "recordDate"}
        s = stored.get((r.travelid, r.totalcount, r.recorddate))
        if s is not None and s.timestamp is not None:
            shown = (s.timestamp - dt.timedelta(hours=7)).strftime("%Y-%m-%d %H:%M:%S")
            assert doc["timeStamp"] == shown


def test_publisher_round_trip(spark, scratch):
    folder = data_dir("sf0.01")
    out = streams.event_publisher(spark, folder, output=scratch + "/published").collect()
    store = spark.read.parquet(folder + "/travel_store.parquet").collect()
    assert len(out) == len(store)
    back = {(r.driverid, r.travelid, r.datex, r.timex): json.loads(r.payload) for r in out}
    for s in store:
        doc = back[(s.driverid, s.travelid, s.datex, s.timex)]
        assert (doc["lat"], doc["lon"], doc["speed"], doc["eventType"]) == \
            (s.lat, s.lon, s.speed, s.eventtype)
    assert all(r.msg_key is None for r in out)


def test_weekly_ranking_and_fuzzy_scores(spark, events):
    weekly = catalog.weekly_driver_ranking(spark, data_dir("sf0.01")).collect()
    by_week = defaultdict(list)
    for r in weekly:
        by_week[r.week_start].append(r)
        assert r.week_start.weekday() == 0
    for rows in by_week.values():
        for r in rows:
            assert r["rank"] == 1 + sum(o.manoeuvre_share < r.manoeuvre_share for o in rows)
    for r in catalog.fuzzy_driver_scores(spark, data_dir("sf0.01")).collect():
        degrees = (r.safe_degree, r.moderate_degree, r.unsafe_degree)
        assert all(0.0 <= d <= 1.0 for d in degrees)
        assert r.rating == ("safe", "moderate", "unsafe")[degrees.index(max(degrees))]
