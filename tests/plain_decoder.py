"""A plain-Python decoder of event payloads, used as a brute-force check.

It applies the classification rules one message at a time with the standard
json module, independently of the Spark expressions under test.
"""

from __future__ import annotations

import datetime as dt
import json
import re

WIRE = ("driverId", "travelId", "dateX", "timeX", "lat", "lon", "speed", "eventType")
KEYS = ("driverId", "travelId", "dateX", "timeX", "eventType")


class _Raw(str):
    """A JSON number kept as the text it was written as."""


_decoder = json.JSONDecoder(parse_float=_Raw, parse_int=_Raw,
                            parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)),
                            object_pairs_hook=lambda pairs: pairs)


def _instant(d, t):
    if not (isinstance(d, str) and isinstance(t, str)):
        return None
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", d) or not re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return dt.datetime.strptime(f"{d} {t}", "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def decode(payload: bytes | None):
    """(reason, fields) where reason is None for a valid event."""
    if payload is None:
        return "malformed", None
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None
    try:
        obj, _ = _decoder.raw_decode(text.lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(obj, list) or (obj and not isinstance(obj[0], tuple)):
        return "malformed", None
    if obj == [] and not text.strip().startswith("{"):
        return "malformed", None
    names = [k for k, _ in obj]
    if len(set(names)) != len(names):
        return "malformed", None
    if any(isinstance(v, list) for _, v in obj):
        return "malformed", None
    fields = dict(obj)
    if any(k not in WIRE for k in names):
        return "unknown_field", None
    sp = fields.get("speed")
    if sp is None:
        speed = 0.0
    else:
        named = re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", str(sp))
        speed = float(str(sp)) if named else None
        if speed is None:
            return "bad_speed", None
    if any(fields.get(k) is None for k in KEYS):
        return "missing_key", None
    out = {k: _text(fields.get(k)) for k in WIRE if k != "speed"}
    out["speed"] = speed
    out["event_time"] = _instant(out["dateX"], out["timeX"])
    if out["event_time"] is None:
        return "bad_time", None
    return None, out
