"""Shared movement data and the danger forecast, on sample tables and small made-up events."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import math
import os
import re
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roadpulse.operators import forecast, insights, messages, sharing
from roadpulse.plans import catalog
from roadpulse.sources import tables as src

MANOEUVRES = ("Aggressive Right", "Aggressive Left", "Sudden Acceleration", "Hard Braking")
EVENTS = "travel_id string, seq long, event_time timestamp, lat string, lon string, speed double, event_type string"
START = dt.datetime(2026, 3, 1, 12)
SPLIT = "2026-03-20 00:00:00"


def metres(a, b):
    p, q, l, m = (math.radians(x) for x in (a[0], b[0], a[1], b[1]))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_tracks(spark, scratch, folder):
    travels = defaultdict(list)
    for e in messages.valid_events(src.read_messages(spark, data_dir(folder))).collect():
        plain = all(re.fullmatch(r"-?[0-9]+([.][0-9]+)?", x or "") for x in (e.lat, e.lon))
        if e.event_type in ("GPS", *MANOEUVRES) and plain:
            at = float(e.lat), float(e.lon)
            if at != (0, 0) and abs(at[0]) <= 90 and abs(at[1]) <= 180:
                travels[e.travel_id].append((e.event_time, e.seq, at, e.speed, e.event_type))
    expected = set()
    for travel, own in travels.items():
        own.sort(key=lambda e: e[:2])
        name = hmac.new(b"made-up secret", travel.encode(), hashlib.sha256).hexdigest()
        expected |= {(name, at, *place, speed, kind) for at, _, place, speed, kind in own
                     if min(metres(own[0][2], place), metres(own[-1][2], place)) > 500}
    path = f"{scratch}/shared"
    rows = catalog.shareable_tracks(spark, data_dir(folder), "made-up secret", output=path).collect()
    assert expected and len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert spark.read.parquet(path).columns == ["travel_alias", "event_time", "lat", "lon", "speed", "event_type"]


def test_ends_of_a_travel_stay_hidden(spark):
    """A travel that passes its start again, one that never leaves it, and one without usable positions."""
    places = {"round": (47.0, 47.1, 47.0, 47.2, 47.2, 47.3), "short": (47.0, 47.001), "lost": (0, 0)}
    rows = [(t, k, START + dt.timedelta(minutes=k), str(lat), "0" if t == "lost" else "9.5", 50.0, "GPS")
            for t, own in places.items() for k, lat in enumerate(own)]
    events = spark.createDataFrame([*rows, (*rows[1][:1], 99, *rows[1][2:])], EVENTS)
    shared = sharing.shareable_tracks(events, "a").collect()
    assert sorted(r.lat for r in shared) == [47.1, 47.2, 47.2]
    names = [{r.travel_alias for r in sharing.shareable_tracks(events, secret).collect()} for secret in ("a", "b", None, None, "", "")]
    assert names[0] == {r.travel_alias for r in shared} and len(set.union(*names)) == 6


def test_the_secret_is_in_no_plan(spark):
    plan = sharing.shareable_tracks(spark.createDataFrame([], EVENTS), "made-up secret")
    assert "made-up secret" not in plan._jdf.queryExecution().toString() and plan.count() == 0


def test_dangerous_minutes(spark):
    """Five brakings at 12:07:05: the windows with all of them begin from 12:06:10 to 12:07:00."""
    rows = [("t", "d", k, START + dt.timedelta(seconds=425), "Hard Braking") for k in range(5)]
    events = spark.createDataFrame(rows, "travel_id string, driver_id string, seq long, event_time timestamp, event_type string")
    starts = [r.window_start for r in insights.danger_alerts(events).collect()]
    expected = {m for m in range(-10, 20) if any(
        0 <= (s - START).total_seconds() - 60 * m < 300 for s in starts)}
    found = forecast.dangerous_minutes(events).withColumn("minute", F.timestamp_seconds("minute")).collect()
    assert {(r.minute - START).total_seconds() / 60 for r in found} == expected and len(found) == len(expected)


def test_forecast_ranks_dangerous_minutes_higher(spark, scratch):
    folder = data_dir("sf0.1")
    rows = catalog.danger_forecast(spark, folder, SPLIT, f"{scratch}/model").collect()
    events = catalog._events(spark, folder, "travel_id", "driver_id", "event_type", "event_time").where(F.col("event_time") >= SPLIT)
    due = {tuple(r) for r in events.select("travel_id", F.timestamp_seconds(
        (F.floor(F.unix_seconds("event_time") / 60) + 1) * 60)).distinct().collect()}
    at_split = {(r.travel_id, r.minute) for r in rows if r.minute == dt.datetime.fromisoformat(SPLIT)}
    assert {(r.travel_id, r.minute) for r in rows} - at_split == due and len(rows) == len(due | at_split)
    dangerous = {tuple(r) for r in forecast.dangerous_minutes(events).select("travel_id", F.timestamp_seconds("minute")).collect()}
    assert all(0 <= r.score <= 1 for r in rows)
    ranked = sorted(rows, key=lambda r: r.score)
    lower = pairs = 0
    for r in ranked:
        if (r.travel_id, r.minute) in dangerous:
            pairs += lower
        else:
            lower += 1
    assert pairs / (lower * (len(rows) - lower)) > 0.75
    assert os.path.isdir(f"{scratch}/model") and PipelineModel.load(f"{scratch}/model").stages


def _made_up_traffic(spark, changed=False):
    """Twenty travels that brake at random moments, from an hour before the split to an hour after it."""
    split = dt.datetime.fromisoformat(SPLIT)
    rows = []
    for t in range(20):
        for k in range(720):
            at = split + dt.timedelta(seconds=10 * k - 3600 + t)
            wild = hashlib.sha256(f"{t} {k // 30} {k}".encode()).digest()[0] % 10 < (t + k // 60) % 9
            if changed and at >= split + dt.timedelta(minutes=30):
                wild = not wild
            rows.append((f"t{t}", f"d{t % 7}", len(rows), at, "Hard Braking" if wild else "GPS"))
    return spark.createDataFrame(rows, "travel_id string, driver_id string, seq long, event_time timestamp, event_type string")


def test_later_events_change_no_score(spark):
    split_s = int(dt.datetime.fromisoformat(SPLIT).replace(tzinfo=dt.timezone.utc).timestamp())
    scores = []
    for changed in (False, True):
        events = _made_up_traffic(spark, changed).repartition(3 + changed)
        scored = forecast.minutes(events)
        model = forecast.fit(events, scored, split_s)
        scores.append({(r.travel_id, r.minute): r.score for r in forecast.score(model, scored).collect()})
    until = dt.datetime.fromisoformat(SPLIT) + dt.timedelta(minutes=30)
    early = {k for k in scores[0] if k[1] <= until}
    assert early and all(scores[0][k] == scores[1][k] for k in early) and scores[0] != scores[1]


def test_forecast_without_anything_to_learn_from(spark):
    events = _made_up_traffic(spark)
    for split_s, rows in ((0, events), (2 ** 33, events.where("event_type = 'GPS'")), (0, events.limit(0))):
        scored = forecast.minutes(rows)
        result = forecast.score(forecast.fit(rows, scored, split_s), scored).collect()
        assert all(0 <= r.score <= 1 for r in result) and len(result) == scored.count()
