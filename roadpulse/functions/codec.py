"""JSON codec of driving events, written as built-in Spark expressions.

Decoding stays inside the JVM: the payload is parsed once by ``from_json``
into the eight wire fields, checked, and projected to typed columns, so the
whole step is one projection with no Python on the executors.

A payload is classified by the first rule that applies:

* ``malformed``: not valid UTF-8, empty, not one JSON object (``null``, an
  array, truncated text, single quotes), or an object or array as a field value.
  Text after the closing brace is ignored.
* ``unknown_field``: a field name other than the eight wire names, exact case.
* ``bad_speed``: ``speed`` is text that is not a number (empty text included).
* ``missing_key``: driverId, travelId, dateX, timeX or eventType absent or null.
* ``bad_time``: dateX and timeX are not a real ``dd/MM/yyyy HH:mm:ss`` instant
  with two digits per field and four for the year.

Field values keep their exact text; a JSON number in a text field becomes the
number as written. A missing or null speed decodes to 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas

TEXT_FIELDS = ("driverId", "travelId", "dateX", "timeX", "lat", "lon", "eventType")
KEY_FIELDS = ("driverId", "travelId", "dateX", "timeX", "eventType")

# A JSON number literal, as the JSON grammar writes it.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Speed text that names a number.
_SPEED_RE = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
# A flat object at the start of a payload, without what follows it.
_FIRST_OBJECT = r'^\s*+\{(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+\}'
_CLOCK_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
EVENT_CLOCK_PATTERN = f"{schemas.EVENT_DATE_FORMAT} {schemas.EVENT_TIME_FORMAT}"


def _known_keys() -> Column:
    return F.array(*[F.lit(k) for k in schemas.WIRE_FIELDS])


def event_instant(date_x: Column, time_x: Column) -> Column:
    """The UTC instant named by date and time text, or null if not a real one.

    The text must be exactly ``dd/MM/yyyy`` and ``HH:mm:ss`` (two digits per
    field, four for the year); impossible dates and times give null.
    """
    clock = F.concat(date_x, F.lit(" "), time_x)
    return F.when(clock.rlike(_CLOCK_RE), F.try_to_timestamp(clock, F.lit(EVENT_CLOCK_PATTERN)))


def event_date_text(ts: Column) -> Column:
    """Inverse of `event_instant`: the date text of an instant (UTC session)."""
    return F.date_format(ts, schemas.EVENT_DATE_FORMAT)


def event_time_text(ts: Column) -> Column:
    """Inverse of `event_instant`: the time text of an instant (UTC session)."""
    return F.date_format(ts, schemas.EVENT_TIME_FORMAT)


def _as_encoded() -> Column:
    """Whether a parsed payload is written exactly as ``encode_event`` writes one without nulls.

    Such a payload is one flat object of the eight fields with only ``speed``
    unquoted, which one comparison tells; all others (null for those that lack a
    field) need the full checks.
    """
    parts, before = [], "{"
    for field in schemas.WIRE_FIELDS:
        quote = "" if field == "speed" else '"'
        parts += [F.lit(f'{before}"{field}":{quote}'), F.col("rec")[field]]
        before = quote + ","
    nested = F.substring(F.col("rec")["speed"], 1, 1).isin("{", "[")
    return (F.size("_keys") == len(schemas.WIRE_FIELDS)) & (F.col("text") == F.concat(*parts, F.lit(quote + "}"))) & ~nested


_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Parse each payload once into a map of field name to field text; adds
    ``text``, ``rec`` (that map), ``_keys``, ``as_encoded``, ``is_object`` and ``is_flat``.

    ``is_object`` is true for valid UTF-8 that begins with a JSON object, and
    ``is_flat`` if that also holds no nested value and names no field twice. A payload with no bracket after its
    opening brace can only be a flat object, so only the rare other payloads
    pay for a Variant parse to walk their shape.
    """
    text = F.col("text")
    plain = (F.instr(text, "[") == 0) & (F.position(F.lit("{"), text, F.instr(text, "{") + 1) == 0)
    flat = F.schema_of_variant(F.try_parse_json(text)).rlike(r"(?s)^OBJECT<(?!.*(?:OBJECT|ARRAY)<)")
    keys = F.col("_keys")
    an_object = F.col("rec").isNotNull() & text.rlike(r"^\s*\{")
    well_formed = (an_object & (F.size(F.array_distinct(keys)) == F.size(keys))
                   & F.when(plain, F.lit(True)).otherwise(F.coalesce(flat, F.lit(False))))
    return (messages
            .withColumn("text", F.col("payload").cast("string"))
            .withColumn("rec", F.from_json(F.col("text"), "map<string,string>", _PARSE_OPTIONS))
            .withColumn("_keys", F.map_keys(F.col("rec")))
            .withColumn("as_encoded", _as_encoded())
            .withColumn("is_object", F.coalesce(F.is_valid_utf8(text) & an_object, F.lit(False)))
            .withColumn("is_flat", F.coalesce(
                F.is_valid_utf8(text) & F.when(F.col("as_encoded"), F.lit(True)).otherwise(well_formed), F.lit(False))))


def _field_text(field: str) -> Column:
    """Exact text of a field: strings as parsed, numbers as written."""
    literals = F.regexp_extract_all("first_object", F.lit(rf'"{field}"\s*:\s*({_NUMBER})'), F.lit(1))
    return F.coalesce(F.try_element_at(literals, F.lit(1)), F.col("rec")[field])


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Classify and decode every message.

    Input: ``seq`` plus ``payload`` (binary) and any other columns, which are
    kept. Output adds the decoded event columns and ``reason``, which is null
    for a valid event and otherwise the first rejection rule that applies.
    """
    parsed = parse_payloads(messages)
    text_fields = "|".join(TEXT_FIELDS)
    parsed = parsed.withColumn(
        "has_number", F.when(F.col("as_encoded"), F.lit(False)).otherwise(
            F.col("text").rlike(rf'"(?:{text_fields})"\s*:\s*-?[0-9]'))).withColumn(
        "first_object", F.when(F.col("has_number"), F.regexp_extract("text", _FIRST_OBJECT, 0)))
    cols = {schemas.WIRE_TO_COLUMN[f]: _field_text(f) for f in TEXT_FIELDS}
    speed_text = F.col("rec")["speed"]
    speed = F.when(speed_text.isNull(), F.lit(0.0)).when(
        speed_text.rlike(_SPEED_RE), speed_text.try_cast("double"))
    decoded = parsed.select(
        "*",
        *[c.alias(name) for name, c in cols.items()],
        speed.alias("speed"),
    ).withColumn("event_time", event_instant(F.col("date_x"), F.col("time_x")))

    missing_key = F.lit(False)
    for f in KEY_FIELDS:
        missing_key = missing_key | F.col(schemas.WIRE_TO_COLUMN[f]).isNull()
    unknown = F.when(F.col("as_encoded"), F.lit(False)).otherwise(F.size(F.array_except(F.col("_keys"), _known_keys())) > 0)
    reason = (F.when(~F.col("is_flat"), F.lit("malformed"))
              .when(unknown, F.lit("unknown_field"))
              .when(F.col("speed").isNull(), F.lit("bad_speed"))
              .when(missing_key, F.lit("missing_key"))
              .when(F.col("event_time").isNull(), F.lit("bad_time")))
    return decoded.withColumn("reason", reason).drop("rec", "has_number", "first_object", "is_flat", "as_encoded", "_keys")


EVENT_COLUMNS = ("seq", "driver_id", "travel_id", "date_x", "time_x", "event_time",
                 "lat", "lon", "speed", "event_type", "arrived_at")


def encode_event(driver_id: Column, travel_id: Column, date_x: Column, time_x: Column,
                 lat: Column, lon: Column, speed: Column, event_type: Column) -> Column:
    """Wire JSON of an event: the eight fields, exact names, nulls kept."""
    record = F.struct(driver_id.alias("driverId"), travel_id.alias("travelId"),
                      date_x.alias("dateX"), time_x.alias("timeX"), lat.alias("lat"),
                      lon.alias("lon"), speed.cast("double").alias("speed"),
                      event_type.alias("eventType"))
    return F.to_json(record, {"ignoreNullFields": "false"})
