"""Payload classification and decoding, case by case and against a plain
Python decoder over whole sample tables."""

from __future__ import annotations

import datetime as dt

import pytest
import plain_decoder
from conftest import data_dir
from pyspark.sql import functions as F

from roadpulse.functions import codec
from roadpulse.operators import messages
from roadpulse.sources import tables as src

# A valid payload; every case below is made up for the test and changes one thing.
GOOD = ('{"driverId":"10293847","travelId":"0f1e2d3c-4b5a-4697-8879-6a5b4c3d2e1f",'
        '"dateX":"17/05/2031","timeX":"08:45:30","lat":"12.345678","lon":"98.765432",'
        '"speed":57.0,"eventType":"GPS"}')

CASES = [
    ("valid", GOOD.encode(), None),
    ("speed missing", GOOD.replace(',"speed":57.0', "").encode(), None),
    ("speed null", GOOD.replace("57.0", "null").encode(), None),
    ("speed text", GOOD.replace("57.0", '"57.5"').encode(), None),
    ("speed word", GOOD.replace("57.0", '"fast"').encode(), "bad_speed"),
    ("speed with a letter", GOOD.replace("57.0", '"57d"').encode(), "bad_speed"),
    ("speed NaN text", GOOD.replace("57.0", '"NaN"').encode(), "bad_speed"),
    ("speed bare NaN", GOOD.replace("57.0", "NaN").encode(), "malformed"),
    ("second object", (GOOD.replace('"lat":"12.345678",', "") + ' {"lat": 9}').encode(), None),
    ("key in a second object", (GOOD.replace('"driverId":"10293847",', "") + ' {"driverId": 9}').encode(),
     "missing_key"),
    ("speed empty", GOOD.replace("57.0", '""').encode(), "bad_speed"),
    ("extra field", GOOD.replace('"GPS"}', '"GPS","fw":"1.2.3"}').encode(), "unknown_field"),
    ("lower-case key", GOOD.replace("travelId", "travelid").encode(), "unknown_field"),
    ("driver number", GOOD.replace('"10293847"', "10293847").encode(), None),
    ("lat number", GOOD.replace('"12.345678"', "46.50").encode(), None),
    ("object value", GOOD.replace('"GPS"', '{"a":1}').encode(), "malformed"),
    ("truncated", GOOD[:40].encode(), "malformed"),
    ("null", b"null", "malformed"),
    ("array", ("[" + GOOD + "]").encode(), "malformed"),
    ("empty", b"", "malformed"),
    ("single quotes", GOOD.replace('"', "'").encode(), "malformed"),
    ("trailing text", (GOOD + " #ok").encode(), None),
    ("extra brace", (GOOD + "}").encode(), None),
    ("travel missing", GOOD.replace('"travelId":"0f1e2d3c-4b5a-4697-8879-6a5b4c3d2e1f",', "").encode(),
     "missing_key"),
    ("type null", GOOD.replace('"GPS"', "null").encode(), "missing_key"),
    ("empty object", b"{}", "missing_key"),
    ("impossible date", GOOD.replace("17/05/2031", "31/02/2031").encode(), "bad_time"),
    ("unpadded date", GOOD.replace("17/05/2031", "1/9/2019").encode(), "bad_time"),
    ("iso date", GOOD.replace("17/05/2031", "2019-09-29").encode(), "bad_time"),
    ("hour 24", GOOD.replace("08:45:30", "24:00:01").encode(), "bad_time"),
    ("spaced time", GOOD.replace("08:45:30", "19: 21: 04").encode(), "bad_time"),
    ("invalid utf-8", GOOD.replace("10293847", "6544").encode()[:20] + b"\xff\xfe" + GOOD.encode()[20:],
     "malformed"),
    ("pretty printed", GOOD.replace(",", ",\n  ").encode(), None),
    ("field named twice", GOOD.replace('"GPS"}', '"GPS","eventType":"Hard Braking"}').encode(),
     "malformed"),
]


def _frame(spark, payloads):
    rows = [(i, dt.datetime(2024, 1, 31, 12, 0, 0), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_id long, arrived_at timestamp, payload binary")


@pytest.mark.parametrize("label,payload,reason", CASES, ids=[c[0] for c in CASES])
def test_payload_case(spark, label, payload, reason):
    row = codec.decode_payloads(messages.records(_frame(spark, [payload]))).first()
    assert row.reason == reason
    assert plain_decoder.decode(payload)[0] == reason


def test_numbers_keep_their_written_text(spark):
    payload = GOOD.replace('"10293847"', "10293847").replace('"12.345678"', "46.50").encode()
    row = messages.valid_events(_frame(spark, [payload])).first()
    assert (row.driver_id, row.lat, row.speed) == ("10293847", "46.50", 57.0)


def test_missing_speed_is_zero_and_text_speed_converts(spark):
    df = messages.valid_events(_frame(spark, [CASES[1][1], CASES[3][1]]))
    assert sorted(r.speed for r in df.collect()) == [0.0, 57.5]


def test_landing_copies_count_once_and_redeliveries_twice(spark):
    rows = [(1, dt.datetime(2024, 1, 31, 12), GOOD.encode())] * 3 + \
           [(2, dt.datetime(2024, 1, 31, 12, 0, 5), GOOD.encode())]
    df = spark.createDataFrame(rows, "msg_id long, arrived_at timestamp, payload binary")
    assert sorted(r.seq for r in messages.valid_events(df).collect()) == [1, 2]


def test_encoding_round_trips(spark):
    ev = messages.valid_events(_frame(spark, [c[1] for c in CASES if c[2] is None]))
    payload = codec.encode_event(*[F.col(c) for c in ("driver_id", "travel_id", "date_x", "time_x",
                                                      "lat", "lon", "speed", "event_type")])
    again = ev.select(F.col("seq").alias("msg_id"), "arrived_at",
                      payload.cast("binary").alias("payload"))
    cols = ["seq", "driver_id", "travel_id", "date_x", "time_x", "event_time", "lat", "lon",
            "speed", "event_type"]
    assert sorted(messages.valid_events(again).select(cols).collect()) == \
        sorted(ev.select(cols).collect())


def test_null_fields_are_written(spark):
    df = spark.createDataFrame([("d", None, "17/05/2031", "08:45:30", None, None, None, "GPS")],
                               "a string, b string, c string, d string, e string, f string, "
                               "g double, h string")
    text = df.select(codec.encode_event(*[F.col(c) for c in "abcdefgh"]).alias("j")).first().j
    assert '"travelId":null' in text and '"speed":null' in text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_agrees_with_plain_python(spark, folder):
    msgs = src.read_messages(spark, data_dir(folder))
    got = {r.seq: r for r in messages.decoded(msgs).select(
        "seq", "payload", "reason", "driver_id", "travel_id", "lat", "lon", "speed", "event_type"
    ).dropDuplicates(["seq"]).collect()}
    for seq, r in got.items():
        reason, fields = plain_decoder.decode(r.payload)
        assert reason == r.reason, (seq, r.payload[:120])
        if fields:
            assert (r.driver_id, r.travel_id, r.lat, r.lon, r.speed, r.event_type) == (
                fields["driverId"], fields["travelId"], fields["lat"], fields["lon"],
                fields["speed"], fields["eventType"])
