"""Forecast of dangerous driving: the chance of an alert within the next minutes.

A travel gets a score at every full minute that follows one with events. What
the score rests on happened before that minute: manoeuvres of the last minute and
the last five, their share in the last hour, and the driver's usual share on
earlier days. All are small whole numbers, so that the minutes to learn from
shrink to a table of bounded size, counted on the way to the shuffle, and the
model doesn't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.operators import insights

MINUTE_S = 60
FEATURES = ["last_minute", "last_five", "hour_share", "usual_share"]
#: Largest counted manoeuvres of one and of five minutes, and the steps that a share is rounded to.
MOST_IN_ONE, MOST_IN_FIVE, SHARE_STEPS = 15, 40, 40


def _share(manoeuvres: Column, events: Column) -> Column:
    """A share in whole steps, drawn towards one in four while there are few events."""
    known = F.coalesce(manoeuvres, F.lit(0)) + 5, F.coalesce(events, F.lit(0)) + 20
    return F.floor(known[0] * SHARE_STEPS / known[1]).cast("int")


def minutes(events: DataFrame) -> DataFrame:
    """travel_id, minute (seconds since the epoch) and features of every minute to score.

    Windows order one row per minute of a travel and one per day of a driver, however many events those hold.
    """
    at = F.unix_seconds("event_time")
    panes = (events.groupBy("travel_id", "driver_id", ((F.floor(at / MINUTE_S) + 1) * MINUTE_S).alias("minute"))
             .agg(F.count("*").alias("n"), F.count_if(insights.is_manoeuvre(F.col("event_type"))).alias("m")))
    day = F.floor((F.col("minute") - MINUTE_S) / 86_400)
    before = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    usual = (panes.groupBy("driver_id", day.alias("day")).agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
             .select("driver_id", "day", _share(F.sum("m").over(before), F.sum("n").over(before)).alias("usual_share")))
    known = panes.withColumn("day", day).join(usual, ["driver_id", "day"]).groupBy("travel_id", "minute").agg(
        F.sum("n").alias("n"), F.sum("m").alias("m"), F.max("usual_share").alias("usual_share"))
    order = Window.partitionBy("travel_id").orderBy("minute")
    five, hour = order.rangeBetween(-4 * MINUTE_S, 0), order.rangeBetween(-59 * MINUTE_S, 0)
    return known.select(
        "travel_id", "minute", F.least("m", F.lit(MOST_IN_ONE)).cast("int").alias("last_minute"),
        F.least(F.sum("m").over(five), F.lit(MOST_IN_FIVE)).cast("int").alias("last_five"),
        _share(F.sum("m").over(hour), F.sum("n").over(hour)).alias("hour_share"), "usual_share")


def dangerous_minutes(events: DataFrame, threshold: int = 5, ahead_s: int = 300) -> DataFrame:
    """travel_id and minute of every full minute that an alert window begins in or at most ``ahead_s`` after."""
    start = F.floor(F.unix_seconds("window_start") / MINUTE_S) * MINUTE_S
    return insights.danger_alerts(events, threshold).select(
        "travel_id", F.explode(F.sequence(start - ahead_s + MINUTE_S, start, F.lit(MINUTE_S).cast("long"))).alias("minute")).distinct()


def fit(events: DataFrame, scored: DataFrame, split_s: int, threshold: int = 5, ahead_s: int = 300) -> PipelineModel:
    """The model, learned from those minutes whose outcome was known at ``split_s``.

    ``scored`` holds the features of :func:`minutes`. One made example of each outcome keeps the
    model defined where no travel, or every one, turned dangerous.
    """
    past = events.where(F.unix_seconds("event_time") < split_s)
    outcome = dangerous_minutes(past, threshold, ahead_s).withColumn("label", F.lit(1.0))
    known = scored.where(F.col("minute") + ahead_s + schemas.WINDOW_S <= split_s)
    examples = (known.join(outcome, ["travel_id", "minute"], "left").groupBy(*FEATURES, F.coalesce("label", F.lit(0.0)).alias("label"))
                .agg(F.count("*").cast("double").alias("weight")))
    made = events.sparkSession.createDataFrame(
        [(0, 0, 0, 0, 0.0, 1.0), (MOST_IN_ONE, MOST_IN_FIVE, SHARE_STEPS, SHARE_STEPS, 1.0, 1.0)], examples.schema)
    table = examples.unionByName(made).coalesce(1).sortWithinPartitions(*FEATURES, "label", "weight")
    model = LogisticRegression(weightCol="weight", regParam=0.001, family="binomial")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), model]).fit(table)


def score(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """travel_id, minute and score (0 to 1) of minutes with their features."""
    return model.transform(scored).select("travel_id", F.timestamp_seconds("minute").alias("minute"),
                                          vector_to_array("probability")[1].alias("score"))
