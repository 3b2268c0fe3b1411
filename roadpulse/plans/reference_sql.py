"""DuckDB statements of what the batch jobs return, used to test them.

Each entry states one job's result in plain SQL over the tables registered as
views under their own names (vehicle_messages, travel_store,
total_counts_store, window_counts_store, driver_assessments). They are
independent of the Spark code: the JSON decoding, for example, is restated
with DuckDB's own JSON functions. Timestamps are TIMESTAMPTZ in UTC.
"""

from __future__ import annotations

# Every distinct landed record decoded and classified (reason NULL = valid).
DECODED_RECORDS = r"""
decoded_records AS (
  WITH rec AS (
    SELECT DISTINCT msg_id AS seq, arrived_at, payload FROM vehicle_messages
  ), txt AS (
    SELECT seq, arrived_at, payload, try(decode(payload)) AS t FROM rec
  ), obj AS (
    SELECT *, coalesce(regexp_extract(t, '^\s*(\{(?:[^{}\[\]"]|"(?:[^"\\]|\\.)*")*\})', 1), '') AS o
    FROM txt
  ), parsed AS (
    SELECT *, (o <> '' AND json_valid(o)) AS is_object FROM obj
  ), fields AS (
    SELECT seq, arrived_at, payload, t, o, is_object,
      CASE WHEN is_object THEN json_keys(o) END AS ks,
      CASE WHEN is_object THEN json_type(o, '$.speed') END AS speed_type,
      CASE WHEN is_object THEN json_extract_string(o, '$.speed') END AS speed_text,
      CASE WHEN is_object THEN
        CASE json_type(o, '$.driverId') WHEN 'VARCHAR' THEN json_extract_string(o, '$.driverId')
          WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN json_extract_string(o, '$.driverId')
          ELSE nullif(regexp_extract(o, '"driverId"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), '') END END AS driver_id,
      CASE WHEN is_object THEN
        CASE json_type(o, '$.travelId') WHEN 'VARCHAR' THEN json_extract_string(o, '$.travelId')
          WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN json_extract_string(o, '$.travelId')
          ELSE nullif(regexp_extract(o, '"travelId"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), '') END END AS travel_id,
      CASE WHEN is_object THEN
        CASE json_type(o, '$.dateX') WHEN 'VARCHAR' THEN json_extract_string(o, '$.dateX')
          WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN json_extract_string(o, '$.dateX')
          ELSE nullif(regexp_extract(o, '"dateX"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), '') END END AS date_x,
      CASE WHEN is_object THEN
        CASE json_type(o, '$.timeX') WHEN 'VARCHAR' THEN json_extract_string(o, '$.timeX')
          WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN json_extract_string(o, '$.timeX')
          ELSE nullif(regexp_extract(o, '"timeX"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), '') END END AS time_x,
      CASE WHEN is_object THEN
        CASE json_type(o, '$.lat') WHEN 'VARCHAR' THEN json_extract_string(o, '$.lat')
          WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN json_extract_string(o, '$.lat')
          ELSE nullif(regexp_extract(o, '"lat"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), '') END END AS lat,
      CASE WHEN is_object THEN
        CASE json_type(o, '$.lon') WHEN 'VARCHAR' THEN json_extract_string(o, '$.lon')
          WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN json_extract_string(o, '$.lon')
          ELSE nullif(regexp_extract(o, '"lon"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), '') END END AS lon,
      CASE WHEN is_object THEN
        CASE json_type(o, '$.eventType') WHEN 'VARCHAR' THEN json_extract_string(o, '$.eventType')
          WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN json_extract_string(o, '$.eventType')
          ELSE nullif(regexp_extract(o, '"eventType"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), '') END END AS event_type
    FROM parsed
  ), typed AS (
    SELECT *,
      CASE WHEN speed_type IS NULL OR speed_type = 'NULL' THEN 0.0
           WHEN speed_type = 'VARCHAR' THEN try_cast(speed_text AS DOUBLE)
           WHEN speed_type = 'BOOLEAN' THEN NULL
           ELSE try_cast(speed_text AS DOUBLE) END AS speed,
      CASE WHEN regexp_full_match(date_x, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            AND regexp_full_match(time_x, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN timezone('UTC', try_strptime(date_x || ' ' || time_x, '%d/%m/%Y %H:%M:%S')) END
        AS event_time
    FROM fields
  )
  SELECT seq, arrived_at, payload, is_object, driver_id, travel_id, date_x, time_x, lat, lon,
         speed, event_type, event_time,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN len(list_filter(ks, lambda k: k NOT IN ('driverId', 'travelId', 'dateX', 'timeX',
                                                  'lat', 'lon', 'speed', 'eventType'))) > 0
           THEN 'unknown_field'
         WHEN speed IS NULL THEN 'bad_speed'
         WHEN driver_id IS NULL OR travel_id IS NULL OR date_x IS NULL OR time_x IS NULL
              OR event_type IS NULL THEN 'missing_key'
         WHEN event_time IS NULL THEN 'bad_time'
    END AS reason
  FROM typed
), valid_events AS (
  SELECT seq, driver_id, travel_id, date_x, time_x, event_time, lat, lon, speed, event_type,
         arrived_at
  FROM decoded_records WHERE reason IS NULL
)"""


def _with(body: str) -> str:
    return "WITH " + DECODED_RECORDS.strip() + "\n" + body.strip()


MANOEUVRE_LIST = "('Aggressive Right', 'Aggressive Left', 'Sudden Acceleration', 'Hard Braking')"

# Events per travel, type and epoch-aligned 5 s interval.
INTERVAL_COUNTS = _with("""
SELECT travel_id, event_type,
       to_timestamp((epoch(event_time)::BIGINT // 5 + 1) * 5) AS interval_end,
       count(*)::BIGINT AS event_count
FROM valid_events GROUP BY ALL
""")

# Events per travel and type.
TRAVEL_TOTALS = _with("""
SELECT travel_id, event_type, count(*)::BIGINT AS total_count FROM valid_events GROUP BY ALL
""")

# Running count per key at each interval end.
RUNNING_TOTALS = _with("""
, iv AS (
  SELECT travel_id, event_type, (epoch(event_time)::BIGINT // 5 + 1) * 5 AS end_s, count(*) AS n
  FROM valid_events GROUP BY ALL
)
SELECT travel_id, event_type, to_timestamp(end_s) AS emitted_at,
       (sum(n) OVER (PARTITION BY travel_id, event_type ORDER BY end_s))::BIGINT AS total_count
FROM iv
""")

# Running count per key that restarts after a gap of more than 3600 s.
EXPIRING_TOTALS = _with("""
, iv AS (
  SELECT travel_id, event_type, (epoch(event_time)::BIGINT // 5 + 1) * 5 AS end_s, count(*) AS n
  FROM valid_events GROUP BY ALL
), gaps AS (
  SELECT *, end_s - lag(end_s) OVER (PARTITION BY travel_id, event_type ORDER BY end_s) AS gap
  FROM iv
), runs AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 3600 THEN 1 ELSE 0 END)
            OVER (PARTITION BY travel_id, event_type ORDER BY end_s) AS run
  FROM gaps
)
SELECT travel_id, event_type, to_timestamp(end_s) AS emitted_at,
       (sum(n) OVER (PARTITION BY travel_id, event_type, run ORDER BY end_s))::BIGINT AS total_count
FROM runs
""")

# Events per key in 60 s windows sliding every 10 s.
SLIDING_COUNTS = _with("""
SELECT travel_id, event_type,
       to_timestamp((epoch(event_time)::BIGINT // 10 + i) * 10) AS emitted_at,
       count(*)::BIGINT AS total_count
FROM valid_events, range(1, 7) AS slides(i)
GROUP BY ALL
""")

# Manoeuvre alerts per (driver, travel, sliding window) at threshold 5.
DANGER_ALERTS = _with(f"""
SELECT driver_id, travel_id,
       to_timestamp((epoch(event_time)::BIGINT // 10 + i) * 10 - 60) AS window_start,
       to_timestamp((epoch(event_time)::BIGINT // 10 + i) * 10) AS window_end,
       count(*)::BIGINT AS manoeuvres
FROM valid_events, range(1, 7) AS slides(i)
WHERE event_type IN {MANOEUVRE_LIST}
GROUP BY ALL HAVING count(*) >= 5
""")

# Travels whose share of manoeuvres differs from that of the driver's others.
UNUSUAL_TRAVELS = _with(f"""
SELECT a.driver_id, a.travel_id, a.n AS events, a.k / a.n AS manoeuvre_share, b.k / b.n AS usual_share,
       (a.k / a.n - b.k / b.n) / sqrt((a.k + b.k) / (a.n + b.n) * (1 - (a.k + b.k) / (a.n + b.n)) * (1 / a.n + 1 / b.n))
         AS deviation
FROM (SELECT driver_id, travel_id, count(*)::BIGINT AS n, count(*) FILTER (WHERE event_type IN {MANOEUVRE_LIST}) AS k
      FROM valid_events GROUP BY ALL) a,
     LATERAL (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE event_type IN {MANOEUVRE_LIST}) AS k
              FROM valid_events o WHERE o.driver_id = a.driver_id AND o.travel_id <> a.travel_id) b
WHERE a.n >= 30 AND b.n >= 30 AND a.k + b.k NOT IN (0, a.n + b.n) AND abs(deviation) >= 3
""")

# Behaviour shares per driver.
DRIVER_EVENT_RATES = _with("""
SELECT driver_id, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE event_type = 'Hard Braking') / count(*) AS braking_share,
  count(*) FILTER (WHERE event_type IN ('Aggressive Right', 'Aggressive Left')) / count(*)
    AS turning_share,
  count(*) FILTER (WHERE event_type = 'Sudden Acceleration') / count(*) AS acceleration_share,
  count(*) FILTER (WHERE event_type IN ('Hard Braking', 'Aggressive Right', 'Aggressive Left',
                                        'Sudden Acceleration')) / count(*) AS manoeuvre_share
FROM valid_events GROUP BY driver_id
""")

# Latest GPS fix per travel.
LAST_POSITIONS = _with("""
SELECT travel_id, arg_max(driver_id, (event_time, seq)) AS driver_id,
       max((event_time, seq))[2] AS seq, max(event_time) AS event_time,
       arg_max(lat, (event_time, seq)) AS lat, arg_max(lon, (event_time, seq)) AS lon,
       arg_max(speed, (event_time, seq)) AS speed
FROM valid_events WHERE event_type = 'GPS' GROUP BY travel_id
""")

# Raw table: last event per (driver, travel, date, time) in arrival order.
RAW_UPSERT = _with("""
SELECT driver_id AS driverid, travel_id AS travelid, date_x AS datex, time_x AS timex,
       arg_max(lat, (arrived_at, seq)) AS lat, arg_max(lon, (arrived_at, seq)) AS lon,
       arg_max(speed, (arrived_at, seq)) AS speed, arg_max(event_type, (arrived_at, seq)) AS eventtype,
       max((arrived_at, seq))[2] AS seq
FROM valid_events GROUP BY ALL
""")

# Expiring totals stamped with their UTC day.
TOTAL_RECORDS = EXPIRING_TOTALS.replace(
    "SELECT travel_id, event_type, to_timestamp(end_s) AS emitted_at,",
    "SELECT travel_id, event_type, strftime(to_timestamp(end_s), '%Y-%m-%d') AS record_date,"
    " to_timestamp(end_s) AS emitted_at,")

# Sliding counts stamped with their UTC day.
WINDOW_RECORDS = _with("""
SELECT travel_id, event_type, count(*)::BIGINT AS total_count,
       to_timestamp((epoch(event_time)::BIGINT // 10 + i) * 10) AS emitted_at,
       strftime(to_timestamp((epoch(event_time)::BIGINT // 10 + i) * 10), '%Y-%m-%d') AS record_date
FROM valid_events, range(1, 7) AS slides(i)
GROUP BY ALL
""")

# The newest expiring total per key.
CURRENT_TOTALS = "SELECT travel_id, event_type, arg_max(total_count, emitted_at) AS total_count, " \
    "max(emitted_at) AS emitted_at FROM (" + EXPIRING_TOTALS + ") GROUP BY ALL"

# Busiest minute per key.
TRAVEL_PEAK_WINDOWS = "SELECT travel_id, event_type, max(total_count) AS peak_count, " \
    "min(emitted_at) FILTER (WHERE total_count = pk) AS first_peak_end, count(*)::BIGINT AS windows " \
    "FROM (SELECT *, max(total_count) OVER (PARTITION BY travel_id, event_type) AS pk FROM (" \
    + SLIDING_COUNTS + ")) GROUP BY ALL"

# Composite key of every valid event.
EVENT_KEYS = _with("SELECT seq, travel_id, event_type FROM valid_events")

# Valid events under the stored column names.
STORAGE_COLUMNS = _with("""
SELECT seq, driver_id AS driverid, travel_id AS travelid, date_x AS datex, time_x AS timex,
       lat, lon, speed, event_type AS eventtype FROM valid_events
""")

# Events that reached the topic more than 60 s after they happened.
LATE_ARRIVALS = _with("""
SELECT seq, travel_id, driver_id, event_time, arrived_at,
       (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS lateness_s
FROM valid_events WHERE (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 > 60
""")

# Daily activity per driver.
DRIVER_DAILY_SUMMARY = _with(f"""
SELECT driver_id, CAST(event_time AS DATE) AS day, count(DISTINCT travel_id)::BIGINT AS travels,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type IN {MANOEUVRE_LIST})::BIGINT AS manoeuvres,
       count(*) FILTER (WHERE event_type = 'Hard Braking')::BIGINT AS hard_brakings
FROM valid_events GROUP BY ALL
""")

# Fleet-wide daily mix of event types.
FLEET_DAILY_EVENT_MIX = _with("""
SELECT CAST(event_time AS DATE) AS day, event_type, count(*)::BIGINT AS events,
       count(DISTINCT travel_id)::BIGINT AS travels, count(DISTINCT driver_id)::BIGINT AS drivers
FROM valid_events GROUP BY ALL
""")

# Speed histogram per event type.
SPEED_HISTOGRAM_BY_TYPE = _with("""
SELECT event_type, (floor(speed / 10) * 10)::BIGINT AS bucket, count(*)::BIGINT AS events
FROM valid_events GROUP BY ALL
""")

# Raw keys written by two or more events.
SAME_SECOND_COLLISIONS = _with("""
SELECT driver_id, travel_id, date_x, time_x, count(*)::BIGINT AS events,
       count(DISTINCT event_type)::BIGINT AS distinct_types, max((arrived_at, seq))[2] AS kept_seq
FROM valid_events GROUP BY ALL HAVING count(*) >= 2
""")

# Pauses of more than an hour between consecutive events of a travel.
IDLE_GAPS = _with("""
SELECT travel_id, gap_start, gap_end, gap_s FROM (
  SELECT travel_id, lag(event_time) OVER w AS gap_start, event_time AS gap_end,
         (epoch(event_time) - epoch(lag(event_time) OVER w))::BIGINT AS gap_s
  FROM valid_events WINDOW w AS (PARTITION BY travel_id ORDER BY event_time, seq)
) WHERE gap_s > 3600
""")

# Driving sessions of each travel.
TRAVEL_SESSIONS = _with("""
SELECT travel_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS events
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > 3600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY travel_id ORDER BY event_time, seq)::BIGINT AS session_no
  FROM (SELECT *, lag(event_time) OVER (PARTITION BY travel_id ORDER BY event_time, seq) AS prev
        FROM valid_events)
) GROUP BY ALL
""")

# Decoding outcome per day of arrival.
DECODE_QUALITY_REPORT = _with("""
SELECT CAST(arrived_at AS DATE) AS day, coalesce(reason, 'ok') AS outcome, count(*)::BIGINT AS records
FROM decoded_records GROUP BY ALL
""")

# Feed health per minute of arrival.
INGEST_RATE_MONITOR = _with("""
SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected
FROM decoded_records GROUP BY ALL
""")

# Redelivered payloads.
REDELIVERED_MESSAGES = _with("""
SELECT min(seq) AS first_seq, count(*)::BIGINT AS copies, min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival, bool_or(reason IS NULL) AS valid
FROM decoded_records GROUP BY payload HAVING count(*) >= 2
""")

# Alert windows merged into episodes.
DANGER_EPISODES = "SELECT driver_id, travel_id, min(window_start) AS episode_start, " \
    "max(window_end) AS episode_end, max(manoeuvres) AS peak_manoeuvres, count(*)::BIGINT AS windows " \
    "FROM (SELECT *, sum(CASE WHEN seen IS NULL OR window_start > seen THEN 1 ELSE 0 END) OVER " \
    "(PARTITION BY driver_id, travel_id ORDER BY window_start, window_end) AS ep FROM (SELECT *, " \
    "max(window_end) OVER (PARTITION BY driver_id, travel_id ORDER BY window_start, window_end " \
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM (" + DANGER_ALERTS + "))) " \
    "GROUP BY driver_id, travel_id, ep"

# Drivers ranked by manoeuvre share and banded.
DRIVER_RANKING = "SELECT driver_id, manoeuvre_share, " \
    "(rank() OVER (ORDER BY manoeuvre_share))::BIGINT AS rank, " \
    "CASE WHEN manoeuvre_share < 0.2 THEN 'safe' WHEN manoeuvre_share >= 0.3 THEN 'unsafe' " \
    "ELSE 'moderate' END AS category FROM (" + DRIVER_EVENT_RATES + ")"

# Landing copies.
DUPLICATE_LANDING_ROWS = """
SELECT msg_id, count(*)::BIGINT AS copies FROM vehicle_messages GROUP BY msg_id HAVING count(*) > 1
"""

# Offset audit per topic partition.
OFFSET_AUDIT = """
SELECT topic, kafka_partition, count(DISTINCT kafka_offset)::BIGINT AS records,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       (max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset))::BIGINT AS missing,
       (count(*) - count(DISTINCT kafka_offset))::BIGINT AS repeated_rows
FROM vehicle_messages GROUP BY ALL
"""

# Stored count rows with their derived day.
RECORD_DATES = """
SELECT 'totals' AS source, travelid, totalcount, recorddate,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS derived_date,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') = recorddate AS agrees
FROM total_counts_store
UNION ALL
SELECT 'windows', travelid, totalcount, recorddate,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d'),
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') = recorddate
FROM window_counts_store
"""

# Latest stored total per travel and type.
STORED_CURRENT_TOTALS = """
SELECT travelid, eventtype, arg_max(totalcount, ("timestamp", totalcount)) AS totalcount,
       max("timestamp") AS "timestamp", arg_max(recorddate, ("timestamp", totalcount)) AS recorddate
FROM total_counts_store WHERE eventtype IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""

# A driver's stored events (the shared fleet account).
EVENTS_BY_DRIVER = "SELECT * FROM travel_store WHERE driverid = '40417730'"

# Stored totals and windows of one event type.
TOTALS_BY_EVENT_TYPE = "SELECT * FROM total_counts_store WHERE eventtype = 'Hard Braking'"
WINDOWS_BY_EVENT_TYPE = "SELECT * FROM window_counts_store WHERE eventtype = 'Hard Braking'"


def _busiest_travel(table: str) -> str:
    return (f"SELECT * FROM {table} WHERE travelid = (SELECT travelid FROM {table} "
            f"WHERE travelid IS NOT NULL GROUP BY travelid ORDER BY count(*) DESC, travelid LIMIT 1)")


EVENTS_BY_TRAVEL = _busiest_travel("travel_store")
TOTALS_BY_TRAVEL = _busiest_travel("total_counts_store")
WINDOWS_BY_TRAVEL = _busiest_travel("window_counts_store")

# Stored rows numbered per driver in text order and in time order.
EVENT_ORDER = """
WITH t AS (
  SELECT driverid, travelid, datex, timex,
    CASE WHEN regexp_full_match(datex, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
          AND regexp_full_match(timex, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(datex || ' ' || timex, '%d/%m/%Y %H:%M:%S') END AS ts
  FROM travel_store
)
SELECT driverid, travelid, datex, timex,
  (row_number() OVER (PARTITION BY driverid ORDER BY travelid , datex ,
                       timex ))::BIGINT AS position,
  CASE WHEN ts IS NOT NULL THEN (row_number() OVER (PARTITION BY driverid, ts IS NULL
                                                    ORDER BY ts, travelid ))::BIGINT END
    AS time_position
FROM t
"""

# Stored totals per travel ordered by count and day.
COUNT_ORDER = """
SELECT travelid, totalcount, recorddate,
  (row_number() OVER (PARTITION BY travelid ORDER BY totalcount, recorddate ))::BIGINT AS position,
  row_number() OVER (PARTITION BY travelid ORDER BY totalcount, recorddate )
    = count(*) OVER (PARTITION BY travelid) AS is_peak
FROM total_counts_store
"""

# The old raw export typed, rows naming a real instant only.
LEGACY_STORE_MIGRATION = """
SELECT * FROM (
  SELECT driverid AS driver_id, travelid AS travel_id, datex AS date_x, timex AS time_x,
    CASE WHEN regexp_full_match(datex, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
          AND regexp_full_match(timex, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN timezone('UTC', try_strptime(datex || ' ' || timex, '%d/%m/%Y %H:%M:%S')) END AS event_time,
    lat, lon, speed, eventtype AS event_type
  FROM travel_store
) WHERE event_time IS NOT NULL
"""


# Date and time text of every record holding a flat JSON object, and their instant.
EVENT_CLOCK = _with("""
SELECT seq, date_x, time_x, event_time FROM decoded_records
WHERE is_object AND date_x IS NOT NULL AND time_x IS NOT NULL
""")

# The "as of" instant of the live views: the latest arrival on the topic.
_AS_OF = "(SELECT max(arrived_at) FROM vehicle_messages)"
_BOUNDARY = f"to_timestamp((epoch({_AS_OF})::DOUBLE // 10)::BIGINT * 10)"

# Travels whose latest event up to the instant is at most an hour old.
CURRENT_TRAVELS = _with(f"""
SELECT travel_id, arg_max(driver_id, (event_time, seq)) AS driver_id,
       max(event_time) AS last_event_time, count(*)::BIGINT AS events
FROM valid_events WHERE event_time <= {_AS_OF}
GROUP BY travel_id
HAVING epoch({_AS_OF}) - epoch(max(event_time)) <= 3600
""")

# Counts of the latest complete minute window at the instant.
CURRENT_WINDOW_COUNTS = _with(f"""
SELECT travel_id, event_type, {_BOUNDARY} AS window_end, count(*)::BIGINT AS total_count
FROM valid_events
WHERE event_time >= {_BOUNDARY} - INTERVAL 60 SECOND AND event_time < {_BOUNDARY}
GROUP BY ALL
""")

# Travels with at least five manoeuvres in that window.
DANGEROUS_NOW = _with(f"""
SELECT driver_id, travel_id, {_BOUNDARY} AS window_end, count(*)::BIGINT AS manoeuvres
FROM valid_events
WHERE event_time >= {_BOUNDARY} - INTERVAL 60 SECOND AND event_time < {_BOUNDARY}
  AND event_type IN {MANOEUVRE_LIST}
GROUP BY ALL HAVING count(*) >= 5
""")


# Manoeuvres with a usable position per 0.01-degree cell and type.
HOTSPOT_GRID_COUNTS = _with(f"""
, located AS (
  SELECT driver_id, event_type,
         CAST(lat AS DECIMAL(38, 20)) AS la, CAST(lon AS DECIMAL(38, 20)) AS lo
  FROM valid_events
  WHERE event_type IN {MANOEUVRE_LIST}
    AND regexp_full_match(lat, '-?[0-9]+(\\.[0-9]+)?')
    AND regexp_full_match(lon, '-?[0-9]+(\\.[0-9]+)?')
)
SELECT floor(la * 100)::BIGINT AS cell_lat, floor(lo * 100)::BIGINT AS cell_lon, event_type,
       count(*)::BIGINT AS events, count(DISTINCT driver_id)::BIGINT AS drivers
FROM located
WHERE la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180 AND NOT (la = 0 AND lo = 0)
GROUP BY ALL
""")


# Driver ranking per calendar week (weeks start on Monday).
WEEKLY_DRIVER_RANKING = _with(f"""
, weekly AS (
  SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, driver_id,
         count(*)::BIGINT AS events,
         count(*) FILTER (WHERE event_type IN {MANOEUVRE_LIST}) / count(*) AS manoeuvre_share
  FROM valid_events GROUP BY ALL
)
SELECT week_start, driver_id, events, manoeuvre_share,
       (rank() OVER (PARTITION BY week_start ORDER BY manoeuvre_share))::BIGINT AS rank,
       CASE WHEN manoeuvre_share < 0.2 THEN 'safe' WHEN manoeuvre_share >= 0.3 THEN 'unsafe'
            ELSE 'moderate' END AS category
FROM weekly
""")

# Speed statistics per travel.
SPEED_PROFILE_BY_TRAVEL = _with("""
SELECT travel_id, count(*)::BIGINT AS events, min(speed) AS min_speed, max(speed) AS max_speed,
       avg(speed) AS avg_speed, stddev_samp(speed) AS std_speed
FROM valid_events GROUP BY travel_id
""")

# Keys the old store and the new raw table both hold.
STORE_OVERLAP_AUDIT = "SELECT s.driverid, s.travelid, s.datex, s.timex, " \
    "(s.lat IS NOT DISTINCT FROM t.lat AND s.lon IS NOT DISTINCT FROM t.lon " \
    "AND s.speed IS NOT DISTINCT FROM t.speed AND s.eventtype IS NOT DISTINCT FROM t.eventtype) " \
    "AS same, s.eventtype AS store_eventtype, t.eventtype AS topic_eventtype " \
    "FROM travel_store s JOIN (" + RAW_UPSERT + ") t USING (driverid, travelid, datex, timex)"

# Counted events versus stored raw rows per travel.
RAW_VS_TOTALS_RECONCILIATION = "SELECT coalesce(c.travel_id, r.travelid) AS travel_id, " \
    "coalesce(c.n, 0)::BIGINT AS counted, coalesce(r.n, 0)::BIGINT AS stored, " \
    "(coalesce(c.n, 0) - coalesce(r.n, 0))::BIGINT AS collapsed FROM (" \
    + TRAVEL_TOTALS.replace("SELECT travel_id, event_type, count(*)::BIGINT AS total_count "
                            "FROM valid_events GROUP BY ALL",
                            "SELECT travel_id, count(*) AS n FROM valid_events GROUP BY ALL") \
    + ") c FULL JOIN (SELECT travelid, count(*) AS n FROM (" + RAW_UPSERT + ") GROUP BY travelid) r " \
    "ON c.travel_id = r.travelid"


# The stored raw table merged with the topic's events (the topic's later writes win).
RAW_EVENT_INGEST = _with("""
, writes AS (
  SELECT driverid, travelid, datex, timex, lat, lon, speed, eventtype,
         0 AS src, NULL::TIMESTAMPTZ AS arrived_at, NULL::BIGINT AS seq
  FROM travel_store
  UNION ALL
  SELECT driver_id, travel_id, date_x, time_x, lat, lon, speed, event_type, 1, arrived_at, seq
  FROM valid_events
)
SELECT driverid, travelid, datex, timex,
       arg_max(lat, (src, coalesce(arrived_at, '1970-01-01'::TIMESTAMPTZ), coalesce(seq, 0))) AS lat,
       arg_max(lon, (src, coalesce(arrived_at, '1970-01-01'::TIMESTAMPTZ), coalesce(seq, 0))) AS lon,
       arg_max(speed, (src, coalesce(arrived_at, '1970-01-01'::TIMESTAMPTZ), coalesce(seq, 0))) AS speed,
       arg_max(eventtype, (src, coalesce(arrived_at, '1970-01-01'::TIMESTAMPTZ), coalesce(seq, 0)))
         AS eventtype
FROM writes GROUP BY ALL
""")


REFERENCE_SQL = {
    "decode_events": _with("SELECT * FROM valid_events"),
    "interval_counts": INTERVAL_COUNTS,
    "travel_totals": TRAVEL_TOTALS,
    "running_totals": RUNNING_TOTALS,
    "expiring_totals": EXPIRING_TOTALS,
    "sliding_counts": SLIDING_COUNTS,
    "danger_alerts": DANGER_ALERTS,
    "driver_event_rates": DRIVER_EVENT_RATES,
    "unusual_travels": UNUSUAL_TRAVELS,
    "last_positions": LAST_POSITIONS,
    "raw_upsert": RAW_UPSERT,
    "total_records": TOTAL_RECORDS,
    "window_records": WINDOW_RECORDS,
    "current_totals": CURRENT_TOTALS,
    "travel_peak_windows": TRAVEL_PEAK_WINDOWS,
    "event_keys": EVENT_KEYS,
    "storage_columns": STORAGE_COLUMNS,
    "late_arrivals": LATE_ARRIVALS,
    "driver_daily_summary": DRIVER_DAILY_SUMMARY,
    "fleet_daily_event_mix": FLEET_DAILY_EVENT_MIX,
    "speed_histogram_by_type": SPEED_HISTOGRAM_BY_TYPE,
    "same_second_collisions": SAME_SECOND_COLLISIONS,
    "idle_gaps": IDLE_GAPS,
    "travel_sessions": TRAVEL_SESSIONS,
    "decode_quality_report": DECODE_QUALITY_REPORT,
    "ingest_rate_monitor": INGEST_RATE_MONITOR,
    "redelivered_messages": REDELIVERED_MESSAGES,
    "danger_episodes": DANGER_EPISODES,
    "driver_ranking": DRIVER_RANKING,
    "duplicate_landing_rows": DUPLICATE_LANDING_ROWS,
    "offset_audit": OFFSET_AUDIT,
    "record_dates": RECORD_DATES,
    "stored_current_totals": STORED_CURRENT_TOTALS,
    "events_by_driver": EVENTS_BY_DRIVER,
    "events_by_travel": EVENTS_BY_TRAVEL,
    "totals_by_travel": TOTALS_BY_TRAVEL,
    "windows_by_travel": WINDOWS_BY_TRAVEL,
    "totals_by_event_type": TOTALS_BY_EVENT_TYPE,
    "windows_by_event_type": WINDOWS_BY_EVENT_TYPE,
    "event_order": EVENT_ORDER,
    "count_order": COUNT_ORDER,
    "legacy_store_migration": LEGACY_STORE_MIGRATION,
    "event_clock": EVENT_CLOCK,
    "current_travels": CURRENT_TRAVELS,
    "current_window_counts": CURRENT_WINDOW_COUNTS,
    "dangerous_now": DANGEROUS_NOW,
    "hotspot_grid_counts": HOTSPOT_GRID_COUNTS,
    "weekly_driver_ranking": WEEKLY_DRIVER_RANKING,
    "speed_profile_by_travel": SPEED_PROFILE_BY_TRAVEL,
    "store_overlap_audit": STORE_OVERLAP_AUDIT,
    "raw_vs_totals_reconciliation": RAW_VS_TOTALS_RECONCILIATION,
    "raw_event_ingest": RAW_EVENT_INGEST,
}
