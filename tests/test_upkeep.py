"""Stored tables brought up to date step by step equal those made at once."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.operators import counts, tables
from roadpulse.plans import streams
from roadpulse.sources import changelog

START = dt.datetime(2026, 3, 30, 22, 0)


def event(seq, travel, seconds, kind="GPS", driver="d1", late=0):
    at = START + dt.timedelta(seconds=seconds)
    return (seq, driver, travel, at.strftime("%d/%m/%Y"), at.strftime("%H:%M:%S"), at, "47.1", "9.1", 50.0, kind,
            at + dt.timedelta(seconds=late))


def made_up_events():
    """Travels over midnight, over days, with long pauses, and a quiet one; some events share a second."""
    pick = random.Random(8)
    rows = []
    for travel in range(12):
        at = pick.randrange(0, 3 * 86400)
        for _ in range(pick.choice([3, 60, 150])):
            at += pick.choice([0, 5, 5, 30, 1800, 3599, 3600, 3601, 3605, 40000 if travel == 3 else 5])
            rows.append(event(len(rows), f"t{travel}", at, pick.choice(["GPS", "GPS", "Hard Braking"]), f"d{travel % 5}", pick.randrange(99)))
    return rows



def test_merged_raw_events_use_every_shuffle_partition(spark):
    """Merged partitions would let the memory of one task grow with the topic. Copies of an event change nothing."""
    events = spark.createDataFrame(made_up_events(), schemas.EVENT_SCHEMA)
    store = spark.createDataFrame([], schemas.RAW_TABLE_SCHEMA)
    merged = tables.merge_raw(store, events.unionByName(events))
    assert merged.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert Counter(merged.collect()) == Counter(tables.raw_upsert(events).drop("seq").collect())


def stores(spark):
    first = START.strftime("%Y-%m-%d")
    count = [("t1", "GPS", n, START, day) for n in range(1, 9) for day in (first, "2026-04-01", "2026-4-1", "odd")]
    raw = [("d1", "t1", day, "22:00:00", None, None, None, "gps ") for day in ("30/03/2026", "1/4/2026", "31/02/2026", "01/04/2026")]
    return {"raw": spark.createDataFrame(raw, schemas.RAW_TABLE_SCHEMA),
            "totals": spark.createDataFrame(count, schemas.COUNT_TABLE_SCHEMA),
            "windows": spark.createDataFrame(count[:5], schemas.COUNT_TABLE_SCHEMA)}


def at_once(own, events):
    upsert = lambda count: tables.count_upsert(counts.with_record_date(count(events)))
    return {"raw": tables.merge_raw(own["raw"], events), "totals": tables.merge_counts(own["totals"], upsert(counts.expiring_totals)),
            "windows": tables.merge_counts(own["windows"], upsert(counts.sliding_counts))}


def rows_of(df):
    """The rows; a count table leaves the type open where two were counted at one moment."""
    return Counter(tuple(r) for r in (df.drop("eventtype") if "totalcount" in df.columns else df).collect())


def test_long_logs_are_read_from_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(changelog, "GROUP", 5)
    write = changelog.batch_writer(scratch)
    schema = spark.range(1).schema
    for k in range(23):
        write(spark.range(k, k + 2, numPartitions=1), k)
        if k % 9 == 0:
            write(spark.range(k, k + 2, numPartitions=1), k)  # a batch that ran again
    expected = sorted((x, k) for k in range(23) for x in (k, k + 1))
    log = changelog.read_log(spark, scratch, schema)
    assert sorted(tuple(r) for r in log.collect()) == expected
    folders = {os.path.dirname(f) for f in log.inputFiles()}
    assert len(folders) == 4 + 3
    later = changelog.read_log(spark, scratch, schema, after=16)
    assert sorted(tuple(r) for r in later.collect()) == [r for r in expected if r[1] > 16]
    assert changelog.read_log(spark, os.path.join(scratch, "nothing"), schema).count() == 0


@pytest.mark.parametrize("batches", [60])
def test_processor_work_does_not_grow(spark, scratch, batches, monkeypatch):
    """Every micro-batch reads its own rows alone, and the tables equal those of one run."""
    monkeypatch.setattr(changelog, "GROUP", 10)
    landed = spark.read.parquet(f"{data_dir('sf0.001')}/vehicle_messages.parquet")
    parts = landed.withColumn("part", F.pmod(F.xxhash64("msg_id"), F.lit(batches)))  # so nearly all events come late
    parts.repartition(1).write.partitionBy("part").parquet(f"{scratch}/in")
    root = f"{scratch}/out"
    query = streams.start_telemetry_processor(spark, f"{scratch}/in/*", root, "*.parquet", 1, True)
    query.awaitTermination()
    read = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert len(read) == batches and sum(read) == landed.count()
    summary = tables.table_summary(**streams.write_tables(spark, data_dir("sf0.001"), root))
    again = tables.table_summary(**streams.write_tables(spark, data_dir("sf0.001"), root))  # nothing new
    batch = streams.history_backfill(spark, data_dir("sf0.001"), output_root=f"{scratch}/batch")
    assert sorted(summary.collect()) == sorted(again.collect()) == sorted(batch.collect())
