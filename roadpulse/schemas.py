"""Fixed schemas and shared constants.

The wire format, the stored tables and the count records are declared here
once; nothing is ever inferred from the data.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Field names of the JSON event, in wire order and exact case.
WIRE_FIELDS = ("driverId", "travelId", "dateX", "timeX", "lat", "lon", "speed", "eventType")

# Wire field -> decoded column name.
WIRE_TO_COLUMN = {
    "driverId": "driver_id",
    "travelId": "travel_id",
    "dateX": "date_x",
    "timeX": "time_x",
    "lat": "lat",
    "lon": "lon",
    "speed": "speed",
    "eventType": "event_type",
}

# Decoded column -> column of the stored raw-event table (lower-cased wire names).
COLUMN_TO_STORED = {
    "driver_id": "driverid",
    "travel_id": "travelid",
    "date_x": "datex",
    "time_x": "timex",
    "lat": "lat",
    "lon": "lon",
    "speed": "speed",
    "event_type": "eventtype",
}

# Event types a vehicle reports; every type except GPS is a manoeuvre.
GPS = "GPS"
MANOEUVRES = ("Aggressive Right", "Aggressive Left", "Sudden Acceleration", "Hard Braking")
HARD_BRAKING = "Hard Braking"
TURNS = ("Aggressive Right", "Aggressive Left")
ACCELERATION = "Sudden Acceleration"

# Text layout of the event clock and of stored days.
EVENT_DATE_FORMAT = "dd/MM/yyyy"
EVENT_TIME_FORMAT = "HH:mm:ss"
RECORD_DATE_FORMAT = "yyyy-MM-dd"

# Durations of the processing, in seconds.
INTERVAL_S = 5          # one micro-batch
WINDOW_S = 60           # sliding window length
SLIDE_S = 10            # sliding window step
IDLE_TIMEOUT_S = 3600   # a key idle for longer than this restarts its count

# Reasons a message is quarantined, in the order they are checked.
REJECT_REASONS = ("malformed", "unknown_field", "bad_speed", "missing_key", "bad_time")

MESSAGE_SCHEMA = StructType([
    StructField("msg_id", LongType()),
    StructField("topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("msg_key", BinaryType()),
    StructField("payload", BinaryType()),
])

# A valid event; ``seq`` is the id of its message.
EVENT_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("driver_id", StringType()),
    StructField("travel_id", StringType()),
    StructField("date_x", StringType()),
    StructField("time_x", StringType()),
    StructField("event_time", TimestampType()),
    StructField("lat", StringType()),
    StructField("lon", StringType()),
    StructField("speed", DoubleType()),
    StructField("event_type", StringType()),
    StructField("arrived_at", TimestampType()),
])

RAW_TABLE_SCHEMA = StructType([
    StructField("driverid", StringType()),
    StructField("travelid", StringType()),
    StructField("datex", StringType()),
    StructField("timex", StringType()),
    StructField("lat", StringType()),
    StructField("lon", StringType()),
    StructField("speed", DoubleType()),
    StructField("eventtype", StringType()),
])

COUNT_TABLE_SCHEMA = StructType([
    StructField("travelid", StringType()),
    StructField("eventtype", StringType()),
    StructField("totalcount", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("recorddate", StringType()),
])

RAW_KEY = ("driverid", "travelid", "datex", "timex")
COUNT_KEY = ("travelid", "totalcount", "recorddate")
EVENT_KEY = ("travel_id", "event_type")
