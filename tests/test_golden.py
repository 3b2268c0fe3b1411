"""The hand-made fixture: boundaries of intervals, windows and idle gaps."""

from __future__ import annotations

from golden import MESSAGE_DDL, message_rows, t

from roadpulse.operators import counts, messages, tables


def _events(spark):
    return messages.valid_events(spark.createDataFrame(message_rows(), MESSAGE_DDL))


def test_travel_totals(spark):
    got = {(r.travel_id, r.event_type): r.total_count
           for r in counts.travel_totals(_events(spark)).collect()}
    assert got == {("A", "GPS"): 2, ("A", "Hard Braking"): 3, ("B", "Aggressive Left"): 2}


def test_raw_table_keeps_last_write_of_a_second(spark):
    raw = tables.raw_upsert(_events(spark)).collect()
    assert len(raw) == 6
    hb = [r for r in raw if r.timex == "12:00:03"][0]
    assert (hb.seq, hb.speed) == (3, 20.0)


def test_expiring_totals(spark):
    got = sorted((r.travel_id, r.event_type, r.emitted_at, r.total_count)
                 for r in counts.expiring_totals(_events(spark)).collect())
    assert got == sorted([
        ("A", "GPS", t("12:00:05"), 1), ("A", "Hard Braking", t("12:00:05"), 2),
        ("A", "GPS", t("12:00:15"), 2), ("B", "Aggressive Left", t("12:00:15"), 1),
        ("A", "Hard Braking", t("13:00:05"), 3), ("B", "Aggressive Left", t("13:00:20"), 1)])


def test_running_totals_never_restart(spark):
    got = {(r.travel_id, r.emitted_at): r.total_count
           for r in counts.running_totals(_events(spark)).collect()
           if r.event_type == "Aggressive Left"}
    assert got == {("B", t("12:00:15")): 1, ("B", t("13:00:20")): 2}


def test_totals_under_the_stored_key(spark):
    recs = counts.with_record_date(counts.expiring_totals(_events(spark)))
    got = sorted((r.travelid, r.totalcount, r.eventtype, r.timestamp)
                 for r in tables.count_upsert(recs).collect())
    assert got == [("A", 1, "GPS", t("12:00:05")), ("A", 2, "GPS", t("12:00:15")),
                   ("A", 3, "Hard Braking", t("13:00:05")),
                   ("B", 1, "Aggressive Left", t("13:00:20"))]


def test_sliding_counts(spark):
    rows = counts.sliding_counts(_events(spark)).collect()
    assert len(rows) == 31
    assert sum(r.total_count for r in rows) == 6 * 7
    gps = {r.emitted_at: r.total_count for r in rows
           if (r.travel_id, r.event_type) == ("A", "GPS")}
    assert gps[t("12:00:10")] == 1 and gps[t("12:00:20")] == 2 and gps[t("12:01:10")] == 1
