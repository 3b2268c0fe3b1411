"""Physical plans: no Python in batch jobs, pruned scans, few shuffles."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from pyspark.sql import functions as F

from roadpulse.functions import codec
from roadpulse.operators import counts, messages
from roadpulse.plans import catalog, streams

BATCH_JOBS = ["decode_events", "interval_counts", "expiring_totals", "sliding_counts",
              "raw_upsert", "totals_upsert", "danger_alerts", "travel_tracks", "travel_sessions",
              "event_order", "driver_ranking", "hotspot_grid_counts", "redelivered_messages"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
    assert not re.search(r"EvalPython|InPandas|PythonUDF", plan)


def test_topic_scan_reads_only_needed_columns(spark):
    plan = _plan(catalog.interval_counts(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("topic" not in s and "kafka" not in s and "msg_key" not in s
                           for s in schemas)


def test_sliding_counts_shuffles_once_after_copy_removal(spark):
    plan = _plan(catalog.sliding_counts(spark, data_dir("sf0.001")))
    hashed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(hashed) == 2
    assert hashed[0].startswith("travel_id") and "seq" in hashed[1]


def test_sliding_counts_keep_no_table_of_windows_in_memory(spark):
    plan = _plan(catalog.sliding_counts(spark, data_dir("sf0.001")))
    aggregates = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)
    assert len(aggregates) == 2 and all("seq" in keys for keys in aggregates)  # the removal of copies


@pytest.mark.parametrize("count", [counts.sliding_counts, counts.running_totals, counts.expiring_totals])
def test_sorted_counts_use_every_shuffle_partition(spark, count):
    """Merged partitions would let the memory of one task grow with the topic."""
    events = spark.range(100).select(F.col("id").cast("string").alias("travel_id"), F.concat(F.lit("type "), F.col("id") % 3).alias("event_type"),
                                     F.timestamp_seconds("id").alias("event_time"))
    assert count(events).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_live_counts_read_only_needed_columns(spark):
    plan = _plan(streams.sliding_counts_stream(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("speed" not in s and "driver_id" not in s for s in schemas)


def test_stored_lookup_pushes_its_filter_to_the_scan(spark):
    plan = _plan(catalog.totals_by_event_type(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(eventtype,Hard Braking\)", plan)


def test_copies_are_removed_without_sorting_and_records_decoded_once(spark):
    for name in ("decode_events", "interval_counts", "event_clock", "message_values", "decode_quality_report", "redelivered_messages"):
        df = getattr(catalog, name)(spark, data_dir("sf0.001"))
        plan = _plan(df.where(F.col(df.columns[0]).isNotNull()))
        assert "SortAggregate" not in plan, name
        assert len(re.findall(r"from_json\(", plan)) == (name != "message_values"), name


def test_decoding_stays_within_what_the_jvm_compiles(spark):
    """The JVM only interprets methods of over 8,000 bytes, which takes several times as long."""
    landed = spark.read.parquet(data_dir("sf0.001") + "/vehicle_messages.parquet")
    for df in (messages.valid_rows(landed), messages.decoded(landed).select(*codec.EVENT_COLUMNS, "payload", "reason")):
        code = df._jdf.queryExecution().debug().codegenToSeq()
        assert max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())) < 8000


def test_payloads_as_encoded_skip_the_full_checks(spark):
    event = '{"driverId":"1","travelId":"%s","dateX":"02/03/2026","timeX":"06:53:00","lat":"48.3","lon":"11.3","speed":%s,"eventType":"GPS"}'
    texts = [event % ("t", "76.0"), event % ("t", '{"a":1}'), event % ('t\\"', "1"), event % ("t", "1") + "x", event.replace('"1"', "1") % ("t", "1"),
             event % ('t","lat":"48.3', "1")]  # made-up payloads: nested, escaped, continued, unquoted, a field named twice
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, payload string").withColumn("payload", F.col("payload").cast("binary"))
    assert [r[0] for r in codec.parse_payloads(rows).orderBy("seq").select("as_encoded").collect()] == [True, False, False, False, False, False]
    got = codec.decode_payloads(rows).orderBy("seq").select("reason", "driver_id").collect()
    assert [tuple(r) for r in got] == [(None, "1"), ("malformed", "1"), (None, "1"), (None, "1"), (None, "1"), ("malformed", "1")]


def test_only_rejected_records_keep_their_payload(spark):
    landed = spark.read.parquet(data_dir("sf0.001") + "/vehicle_messages.parquet")
    rows = messages.classified(landed)
    kept = rows.groupBy(F.col("reason").isNull(), F.col("payload").isNull()).count().collect()
    assert {r[:2] for r in kept} == {(True, True), (False, False)}
    assert sum(r["count"] for r in kept) == landed.select("msg_id").distinct().count()
    assert len(re.findall(r"from_json\(", _plan(rows))) == 1


def test_streams_decode_each_record_once(spark):
    plan = _plan(messages.valid_rows(spark.read.parquet(data_dir("sf0.001") + "/vehicle_messages.parquet")))
    assert len(re.findall(r"from_json\(", plan)) == 1
    assert "DataFilters: []" in plan
