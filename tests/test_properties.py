"""Properties: partitioning never changes a result, replayed batches change
nothing, the lossless key keeps every record, random payloads decode as the
plain decoder says."""

from __future__ import annotations

import datetime as dt
import os

import plain_decoder
from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.functions import codec
from roadpulse.operators import counts, messages, tables
from roadpulse.plans import catalog
from roadpulse.sources import changelog


def test_partition_count_never_changes_results(spark):
    folder = data_dir("sf0.01")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append({name: sorted(getattr(catalog, name)(spark, folder).collect())
                        for name in ("expiring_totals", "travel_sessions", "event_order",
                                     "driver_ranking")})
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_replayed_batch_changes_nothing(spark, scratch):
    write = changelog.batch_writer(os.path.join(scratch, "log"))
    ev = catalog.decode_events(spark, data_dir("sf0.001"))
    first = ev.where(F.col("seq") % 2 == 0)
    second = ev.where(F.col("seq") % 2 == 1)
    write(first, 0)
    write(second, 1)
    write(second, 1)                      # the same batch written again after a retry
    log = changelog.read_log(spark, os.path.join(scratch, "log"), ev.schema)
    assert sorted(log.drop("batch_id").collect()) == sorted(ev.collect())


def test_lossless_count_key_keeps_every_record(spark):
    ev = catalog.decode_events(spark, data_dir("sf0.01"))
    recs = counts.with_record_date(counts.expiring_totals(ev))
    assert tables.count_upsert(recs, lossless=True).count() == recs.count()
    assert tables.count_upsert(recs).count() < recs.count()


GOOD = {"driverId": "20029782", "travelId": "6afc8fae-0848-41bb-9ca6-4137501d8355",
        "dateX": "02/03/2026", "timeX": "07:25:08", "lat": "47.386146", "lon": "10.780469",
        "speed": 66.0, "eventType": "GPS"}

# Made-up payload pieces for the test: each field may be dropped, nulled, made a
# number, given odd text, or renamed; the text may be cut short or get a tail.
values = st.one_of(st.none(), st.text(max_size=6), st.integers(-5, 99999),
                   st.floats(allow_nan=False, allow_infinity=False, width=32),
                   st.sampled_from(["31/02/2026", "1/3/2026", "24:00:01", "fast", "", "57.5",
                                    "Hard Braking", "GPS "]))
payloads = st.builds(
    lambda drops, changes, rename, cut, tail: _payload(drops, changes, rename, cut, tail),
    st.sets(st.sampled_from(sorted(GOOD)), max_size=2),
    st.dictionaries(st.sampled_from(sorted(GOOD)), values, max_size=3),
    st.booleans(), st.integers(0, 400), st.sampled_from(["", " ", "}", " #x", "\n"]))


def _payload(drops, changes, rename, cut, tail):
    import json
    doc = {k: v for k, v in GOOD.items() if k not in drops}
    doc.update(changes)
    text = json.dumps(doc)
    if rename:
        text = text.replace('"lon"', '"Lon"')
    if cut < len(text) // 3:
        text = text[:cut]
    return (text + tail).encode()


@settings(max_examples=5, deadline=None)
@given(st.lists(payloads, min_size=50, max_size=80))
def test_random_payloads_decode_like_the_plain_decoder(spark, batch):
    rows = [(i, dt.datetime(2026, 3, 2), p) for i, p in enumerate(batch)]
    df = spark.createDataFrame(rows, "msg_id long, arrived_at timestamp, payload binary")
    got = {r.seq: r for r in codec.decode_payloads(messages.records(df)).collect()}
    for i, p in enumerate(batch):
        reason, fields = plain_decoder.decode(p)
        assert got[i].reason == reason, p
        if fields:
            assert (got[i].driver_id, got[i].lat, got[i].speed, got[i].event_type) == (
                fields["driverId"], fields["lat"], fields["speed"], fields["eventType"]), p
