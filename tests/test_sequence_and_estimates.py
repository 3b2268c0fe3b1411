"""Skew-safe ordered helpers equal plain windows; estimates meet their bounds;
profile models obey their laws."""

from __future__ import annotations

import math
import random

from conftest import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.operators import insights, messages, profiles, sequence
from roadpulse.sources import tables as src


def _skewed(spark, n=4000):
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else f"g{rnd.randrange(40)}"   # a third... and more, in one group
        rows.append((g, i, rnd.randrange(0, 10 * 3600), rnd.random()))
    rows.append((None, n, 5, 0.5))                          # a null group
    return spark.createDataFrame(rows, "g string, seq long, t long, x double") \
        .withColumn("ts", F.timestamp_seconds("t"))


def test_positions_and_previous_row_match_windows(spark):
    df = _skewed(spark)
    w = Window.partitionBy("g").orderBy("ts", "seq")
    expected = df.select("seq", F.row_number().over(w).alias("p"),
                         F.lag("seq").over(w).alias("prev_seq"),
                         F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"))
    block = sequence.hour_block(F.col("ts"))
    pos = sequence.positions(df, ["g"], ["ts", "seq"], block, "p").select("seq", "p")
    prev = sequence.previous_row(df, ["g"], ["ts", "seq"], block, ["seq"]).select("seq", "prev_seq")
    run = sequence.running_sum(df, ["g"], ["ts", "seq"], block, F.col("x"), "s").select("seq", "s")
    got = pos.join(prev, "seq").join(run, "seq")
    exp = {r.seq: (r.p, r.prev_seq, round(r.s, 6)) for r in expected.collect()}
    assert {r.seq: (r.p, r.prev_seq, round(r.s, 6)) for r in got.collect()} == exp


def test_blocks_of_blocks_change_nothing(spark):
    df = _skewed(spark).withColumn("name", F.md5(F.col("seq").cast("string")))
    w = Window.partitionBy("g").orderBy("name")
    expected = {r.seq: r.p for r in df.select("seq", F.row_number().over(w).alias("p")).collect()}
    found = sequence.positions(df, ["g"], ["name"], F.substring("name", 1, 4), "p", lambda b: F.substring(b, 1, 1))
    assert {r.seq: r.p for r in found.collect()} == expected


def test_ranks_match_rank_window(spark):
    df = _skewed(spark).withColumn("v", F.round("x", 2))
    exp = {r.seq: r.r for r in df.select("seq", F.rank().over(Window.orderBy("v")).alias("r")).collect()}
    got = sequence.ranks(df, [], "v", sequence.bucket_block(F.col("v"), 1 / 16))
    assert {r.seq: r["rank"] for r in got.collect()} == exp


def _events(spark):
    return messages.valid_events(src.read_messages(spark, data_dir("sf0.01")))


def test_clusters_are_a_fixed_point(spark):
    rates = insights.driver_event_rates(_events(spark))
    out = profiles.driver_clusters(rates).join(rates, "driver_id").collect()
    centres = {r.cluster: (r.c_braking, r.c_turning, r.c_acceleration) for r in out}
    assert len(centres) == 3
    for c, centre in centres.items():
        members = [r for r in out if r.cluster == c]
        for i, f in enumerate(profiles.SHARES):
            assert abs(sum(m[f] for m in members) / len(members) - centre[i]) < 1e-9
    for r in out:
        d = {c: sum((r[f] - v[i]) ** 2 for i, f in enumerate(profiles.SHARES))
             for c, v in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-12


def test_held_out_rating_predictions(spark):
    ev = _events(spark)
    rates = insights.driver_event_rates(ev)
    labels = profiles.latest_ratings(src.read_assessments(spark, data_dir("sf0.01")))
    pred = profiles.predict_ratings(rates, labels)
    joined = (pred.join(labels, "driver_id").join(rates.where("events >= 100"), "driver_id")
              .collect())
    assert joined
    assert sum(r.predicted_rating == r.rating for r in joined) / len(joined) >= 0.6
    assert pred.count() == rates.count()


def test_kept_rating_model_reloads_and_predicts(spark, scratch):
    from pyspark.ml import PipelineModel

    from roadpulse.plans import catalog
    summary = catalog.driver_rating_model(spark, data_dir("sf0.01"),
                                          model_path=scratch + "/model").collect()
    assert {r.rating for r in summary} <= set(profiles.RATINGS)
    model = PipelineModel.load(summary[0].model_path)
    rates = insights.driver_event_rates(_events(spark))
    scored = model.transform(rates).select("prediction").collect()
    assert len(scored) == rates.count()
    assert {int(r.prediction) for r in scored} <= {0, 1, 2}
