"""A hand-made fixture of seven events (made up for the tests) with its
window and idle-gap boundary cases."""

from __future__ import annotations

import datetime as dt
import json

DAY = dt.datetime(2024, 1, 31)

# seq, driver, travel, time of day, speed, type
EVENTS = [
    (1, "d1", "A", "12:00:01", 50.0, "GPS"),
    (2, "d1", "A", "12:00:03", 60.0, "Hard Braking"),
    (3, "d1", "A", "12:00:03", 20.0, "Hard Braking"),      # same raw key as row 2
    (4, "d1", "A", "12:00:10", 40.0, "GPS"),               # on a window boundary
    (5, "d2", "B", "12:00:12", 90.0, "Aggressive Left"),
    (6, "d1", "A", "13:00:04", 30.0, "Hard Braking"),      # interval gap of 3,600 s
    (7, "d2", "B", "13:00:16", 70.0, "Aggressive Left"),   # interval gap of 3,605 s
]


def payload(e) -> bytes:
    seq, driver, travel, time_x, speed, kind = e
    return json.dumps({"driverId": driver, "travelId": travel, "dateX": "31/01/2024",
                       "timeX": time_x, "lat": "12.345678", "lon": "98.765432",
                       "speed": speed, "eventType": kind}).encode()


def message_rows(events=EVENTS):
    rows = []
    for e in events:
        h, m, s = map(int, e[3].split(":"))
        at = DAY.replace(hour=h, minute=m, second=s) + dt.timedelta(milliseconds=500)
        rows.append((e[0], "fleet", 0, e[0], at, None, payload(e)))
    return rows


MESSAGE_DDL = ("msg_id long, topic string, kafka_partition int, kafka_offset long, "
               "arrived_at timestamp, msg_key binary, payload binary")


def t(hms: str) -> dt.datetime:
    h, m, s = map(int, hms.split(":"))
    return DAY.replace(hour=h, minute=m, second=s)
