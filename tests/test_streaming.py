"""Streams equal batch: several micro-batches, a restart, a replayed input."""

from __future__ import annotations

import datetime as dt
import os

from golden import MESSAGE_DDL, message_rows

from roadpulse import schemas
from roadpulse.operators import counts, insights, messages
from roadpulse.plans import streams

CHUNKS = [(0, 3), (3, 5), (5, 7)]


def _land(spark, folder, rows, chunks=CHUNKS):
    for i, (a, b) in enumerate(chunks):
        (spark.createDataFrame(rows[a:b], MESSAGE_DDL).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, f"chunk-{i:03d}")))
    return folder + "/*"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _batch_events(spark, rows):
    return messages.valid_events(spark.createDataFrame(rows, MESSAGE_DDL))


def test_count_streams_equal_batch(spark, scratch):
    rows = message_rows()
    rows = rows + [rows[1]]          # a landing copy of one record
    landed = _land(spark, os.path.join(scratch, "in"), rows, [(0, 3), (3, 5), (5, 8)])
    ev = _batch_events(spark, rows)
    cases = [
        (streams.interval_counts_stream, counts.interval_counts(ev)),
        (streams.sliding_counts_stream, counts.sliding_counts(ev)),
        (streams.running_totals_stream, counts.running_totals(ev)),
        (streams.expiring_totals_stream, counts.expiring_totals(ev)),
        (streams.danger_alerts_stream, insights.danger_alerts(ev, 5)),
        (streams.last_position_stream, insights.last_positions(ev)),
    ]
    for run, expected in cases:
        got = run(spark, landed, glob="*.parquet", max_files=1)
        assert _rows(got, expected.columns) == _rows(expected, expected.columns), run.__name__


def test_totals_resume_after_stops(spark, scratch):
    rows = message_rows()
    landed = _land(spark, os.path.join(scratch, "in"), rows)
    got = streams.resume_after_stop(spark, landed, glob="*.parquet", stops=2)
    expected = counts.travel_totals(_batch_events(spark, rows))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_ingest_emits_each_record_once(spark, scratch):
    rows = message_rows()
    landed = _land(spark, os.path.join(scratch, "in"), rows + rows[:2], [(0, 3), (3, 7), (7, 9)])
    got = streams.stream_ingest(spark, landed, glob="*.parquet", max_files=1)
    assert sorted(r.seq for r in got.collect()) == [r[0] for r in rows]


def test_far_ahead_clock_does_not_hide_other_vehicles(spark, scratch):
    rows = message_rows()
    ahead = list(rows[4])
    ahead[0], ahead[3] = 100, 100
    ahead[6] = ahead[6].replace(b'"12:00:12"', b'"19:00:12"')   # device clock 7 h ahead
    rows = rows[:4] + [tuple(ahead)] + rows[4:]
    landed = _land(spark, os.path.join(scratch, "in"), rows, [(0, 4), (4, 5), (5, 8)])
    got = streams.sliding_counts_stream(spark, landed, glob="*.parquet", max_files=1)
    expected = counts.sliding_counts(_batch_events(spark, rows))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_processor_equals_backfill(spark, scratch):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    streamed = streams.telemetry_processor(spark, folder, output_root=os.path.join(scratch, "s"))
    batch = streams.history_backfill(spark, folder, output_root=os.path.join(scratch, "b"))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_late_event_still_counts_in_running_totals(spark, scratch):
    rows = message_rows()
    late = list(rows[0])
    late[0], late[3] = 50, 50
    late[4] = rows[-1][4]            # an 12:00:01 fix arriving after 13:00:16
    rows = rows + [tuple(late)]
    landed = _land(spark, os.path.join(scratch, "in"), rows, [(0, 3), (3, 5), (5, 7), (7, 8)])
    got = streams.resume_after_stop(spark, landed, glob="*.parquet", stops=1)
    expected = counts.travel_totals(_batch_events(spark, rows))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_table_jobs_equal_batch_merges(spark):
    from roadpulse.operators import tables
    from roadpulse.sources import tables as src
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    events = _batch_from_folder(spark, folder)
    raw = streams.raw_event_ingest(spark, folder)
    expected = tables.merge_raw(src.read_raw_store(spark, folder), events)
    assert _rows(raw, expected.columns) == _rows(expected, expected.columns)
    key = ["travelid", "totalcount", "recorddate"]
    totals = streams.travel_totals_job(spark, folder)
    expected = tables.merge_counts(src.read_totals_store(spark, folder), tables.count_upsert(
        counts.with_record_date(counts.expiring_totals(events))))
    cols = key + ["timestamp"]
    assert _rows(totals, cols) == _rows(expected, cols)
    windows = streams.travel_windows_job(spark, folder)
    expected = tables.merge_counts(src.read_windows_store(spark, folder), tables.count_upsert(
        counts.with_record_date(counts.sliding_counts(events))))
    assert _rows(windows, cols) == _rows(expected, cols)


def _batch_from_folder(spark, folder):
    from roadpulse.sources import tables as src
    return messages.valid_events(src.read_messages(spark, folder))


def test_continuous_processor_equals_backfill(spark, scratch):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    root = os.path.join(scratch, "live")
    query = streams.start_telemetry_processor(spark, folder, root, "vehicle_messages.parquet")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    from roadpulse.operators import tables
    live = tables.table_summary(**streams.write_tables(spark, folder, root))
    batch = streams.history_backfill(spark, folder, output_root=os.path.join(scratch, "b"))
    assert sorted(live.collect()) == sorted(batch.collect())


def test_tables_are_complete_when_partitions_arrive_one_after_another(spark, scratch):
    """Files hold one topic partition each, so most events come hours late."""
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    messages_in = spark.read.parquet(f"{folder}/vehicle_messages.parquet")
    for k in range(4):
        (messages_in.where(f"kafka_partition % 4 = {k}").coalesce(1)
         .write.parquet(os.path.join(scratch, "in", f"chunk-{k}")))
    landed, root = os.path.join(scratch, "in", "*"), os.path.join(scratch, "out")
    query = streams.start_telemetry_processor(spark, landed, root, "*.parquet", 1, True)
    query.awaitTermination()
    from roadpulse.operators import tables
    written = streams.write_tables(spark, folder, root)
    batch = streams.history_backfill(spark, folder, output_root=os.path.join(scratch, "b"))
    assert sorted(tables.table_summary(**written).collect()) == sorted(batch.collect())
    got = streams.stream_ingest(spark, landed, "*.parquet", 1)
    assert sorted(r.seq for r in got.collect()) == sorted(r.msg_id for r in messages_in.select("msg_id").distinct().collect())
    resumed = streams.resume_after_stop(spark, landed, "*.parquet", stops=2)
    expected = counts.travel_totals(_batch_from_folder(spark, folder))
    assert _rows(resumed, expected.columns) == _rows(expected, expected.columns)


def reports(rows, quiet=3600):
    """Reports of (travel, arrival, event time, seq, driver, type) rows, one travel at a time."""
    found, latest = set(), max(r[1] for r in rows)
    for travel in {r[0] for r in rows}:
        own = sorted(r for r in rows if r[0] == travel)
        cuts = [0, *[k for k in range(1, len(own)) if (own[k][1] - own[k - 1][1]).total_seconds() > quiet], len(own)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            part = own[a:b]
            if (latest - part[-1][1]).total_seconds() > quiet:
                found.add((travel, part[-1][1], min(r[2:5] for r in part)[2], min(r[2] for r in part), max(r[2] for r in part),
                           len(part), sum(r[5] in schemas.MANOEUVRES for r in part)))
    return found


def test_reports_on_quiet_travels(spark, scratch):
    """Each stretch is reported once, whatever the batches, with landing copies in a later batch."""
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    landed = spark.read.parquet(f"{folder}/vehicle_messages.parquet").orderBy("msg_id").toPandas()
    for k in range(5):
        part = landed.iloc[k * len(landed) // 5:(k + 1) * len(landed) // 5 + 3]  # three rows land again in the next file
        os.makedirs(f"{scratch}/in/{k}")
        part.to_parquet(f"{scratch}/in/{k}/part.parquet", coerce_timestamps="us")
    events = _batch_from_folder(spark, folder).select("travel_id", "arrived_at", "event_time", "seq", "driver_id", "event_type")
    expected = reports([tuple(r) for r in events.collect()])
    assert len(expected) > 10
    for where, glob, files in ((folder, None, None), (f"{scratch}/in/*", "*.parquet", 1)):
        found = [tuple(r) for r in streams.travel_report_stream(spark, where, glob, files).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_a_pause_of_exactly_an_hour_goes_on(spark, scratch):
    rows = [list(message_rows()[0]) for _ in range(4)]
    for k, (row, s) in enumerate(zip(rows, (0, 3600, 7200.001, 20000), strict=True)):
        row[0] = row[3] = k
        row[4] = dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)
    landed = _land(spark, f"{scratch}/in", [tuple(r) for r in rows], [(0, 1), (1, 4)])
    found = streams.travel_report_stream(spark, landed, "*.parquet", 1).orderBy("last_arrival").collect()
    assert [r.events for r in found] == [2, 1]
