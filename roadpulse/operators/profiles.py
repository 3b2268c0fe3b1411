"""Driver profiles: behaviour clusters, learned safety ratings and fuzzy scores.

All three work on one row per driver (the behaviour shares of
:func:`roadpulse.operators.insights.driver_event_rates`), so their input grows
with the fleet, not with the events; the events are reduced to it by a
distributed aggregate first. Models are fitted with Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.session import materialize

SHARES = ["braking_share", "turning_share", "acceleration_share"]
RATINGS = ("safe", "moderate", "unsafe")


# Clustering ------------------------------------------------------------------------

def _assign(points: DataFrame, centres: list[tuple[float, ...]]) -> DataFrame:
    """Nearest centre per point (ties to the lower cluster number)."""
    dists = []
    for i, c in enumerate(centres):
        d = sum((F.col(f) - F.lit(v)) ** 2 for f, v in zip(SHARES, c))
        dists.append(F.struct(d.alias("d"), F.lit(i).alias("cluster")))
    return points.withColumn("cluster", F.least(*dists)["cluster"].cast("int"))


def _centres(assigned: DataFrame, k: int) -> list[tuple[float, ...]] | None:
    rows = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in SHARES]).collect()
    if len(rows) < k:
        return None
    by = {r.cluster: tuple(float(r[f]) for f in SHARES) for r in rows}
    return [by[i] for i in range(k)]


def driver_clusters(rates: DataFrame, k: int = 3, min_events: int = 100, seed: int = 7) -> DataFrame:
    """Drivers with at least ``min_events`` events grouped into ``k`` behaviour
    profiles by their braking, turning and acceleration shares.

    Spark ML's k-means finds the profiles; Lloyd rounds then run until no
    driver moves, so every centre is exactly the mean of its members and every
    driver sits with its nearest centre. Only the ``k`` centres ever reach the
    driver program. Columns: driver_id, cluster, c_braking, c_turning,
    c_acceleration.
    """
    points = materialize(rates.where(F.col("events") >= min_events).select("driver_id", *SHARES))
    features = VectorAssembler(inputCols=SHARES, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-7, featuresCol="features").fit(features)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    assigned = _assign(points, centres)
    while True:
        means = _centres(assigned, k)
        if means is None:
            break
        reassigned = _assign(points, means)
        moved = (reassigned.alias("n").join(assigned.alias("o"), "driver_id")
                 .where(F.col("n.cluster") != F.col("o.cluster")).limit(1).count())
        centres, assigned = means, reassigned
        if moved == 0:
            break
    final = _centres(assigned, k) or centres
    table = assigned.sparkSession.createDataFrame(
        [(i, *c) for i, c in enumerate(final)],
        "cluster int, c_braking double, c_turning double, c_acceleration double")
    return assigned.join(F.broadcast(table), "cluster").select(
        "driver_id", "cluster", "c_braking", "c_turning", "c_acceleration")


# Learned ratings -------------------------------------------------------------------

def latest_ratings(assessments: DataFrame) -> DataFrame:
    """Per driver the latest rating (assessed_on, then larger assessment_id),
    trimmed and lower-cased, pending (null) ratings skipped, known values only."""
    rating = F.lower(F.trim(F.col("rating")))
    latest = F.max_by(rating, F.struct("assessed_on", "assessment_id"))
    return (assessments.where(F.col("rating").isNotNull())
            .groupBy("driver_id").agg(latest.alias("rating"))
            .where(F.col("rating").isin(*RATINGS)))


FEATURES = ["manoeuvre_share", *SHARES]


def _label(rating: Column) -> Column:
    """Class index of a rating text: 0 safe, 1 moderate, 2 unsafe."""
    return (F.array_position(F.array(*[F.lit(r) for r in RATINGS]), rating) - 1).cast("double")


def _rating_text(prediction: Column) -> Column:
    return F.element_at(F.array(*[F.lit(r) for r in RATINGS]), prediction.cast("int") + 1)


def rating_estimator() -> Pipeline:
    """Scaled behaviour shares -> multinomial logistic regression."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=0.01, maxIter=100, tol=1e-5)
    return Pipeline(stages=[assembler, scaler, lr])


def fit_rating_model(rates: DataFrame, ratings: DataFrame) -> PipelineModel:
    """Fit the rating model on every labelled driver."""
    train = rates.join(ratings, "driver_id").withColumn("label", _label(F.col("rating")))
    return rating_estimator().fit(train)


def _predict(model: PipelineModel, drivers: DataFrame) -> DataFrame:
    return (model.transform(drivers)
            .select("driver_id", _rating_text(F.col("prediction")).alias("predicted_rating")))


def predict_ratings(rates: DataFrame, ratings: DataFrame, folds: int = 4) -> DataFrame:
    """A predicted rating for every driver with events.

    Labelled drivers are predicted by cross-fitting: they are split into
    ``folds`` groups by a hash of their id, and each group is predicted by a
    model fitted without it, so no driver's own label shapes its prediction.
    If the others all have one rating, that is predicted.
    Unlabelled drivers use the model fitted on all labels.
    Columns: driver_id, predicted_rating.
    """
    fold = F.pmod(F.xxhash64("driver_id"), F.lit(folds))
    rates = materialize(rates)
    labelled = materialize(rates.join(ratings, "driver_id")
                           .withColumn("label", _label(F.col("rating"))).withColumn("_fold", fold))
    full = rating_estimator().fit(labelled)
    out = _predict(full, rates.join(ratings, "driver_id", "left_anti"))
    for k in range(folds):
        train = labelled.where(F.col("_fold") != k)
        test = labelled.where(F.col("_fold") == k)
        known = [r.rating for r in train.select("rating").distinct().limit(2).collect()]
        out = out.unionByName(_predict(rating_estimator().fit(train), test) if len(known) > 1 else test.select(
            "driver_id", F.lit(known[0] if known else RATINGS[0]).alias("predicted_rating")))
    return out


def rating_model_summary(model: PipelineModel, ratings: DataFrame, path: str) -> DataFrame:
    """One row per rating class of the kept model: intercept and coefficient per
    (standardised) feature, labelled drivers carrying it, and the saved path, which must be new."""
    model.write().save(path)
    lr = model.stages[-1]
    coef = lr.coefficientMatrix.toArray()
    rows = [(RATINGS[i], float(lr.interceptVector[i]), *[float(x) for x in coef[i]], path)
            for i in range(coef.shape[0])]
    table = ratings.sparkSession.createDataFrame(
        rows, "rating string, intercept double, "
        + ", ".join(f"w_{f} double" for f in FEATURES) + ", model_path string")
    support = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("labelled_drivers"))
    return table.join(support, "rating", "left")


# Fuzzy scores ----------------------------------------------------------------------

def _ramp_up(x: Column, lo: float, hi: float) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), (x - F.lit(lo)) / F.lit(hi - lo)))


def _ramp_down(x: Column, lo: float, hi: float) -> Column:
    return F.lit(1.0) - _ramp_up(x, lo, hi)


# Breakpoints of the membership functions, as shares of all events: a
# manoeuvre share is "low" below 0.15 and fully "high" from 0.40; a hard
# braking share is fully "high" from 0.15.
SHARE_LOW, SHARE_MID_LO, SHARE_MID_HI, SHARE_HIGH = 0.15, 0.22, 0.30, 0.40
BRAKING_LOW, BRAKING_HIGH = 0.10, 0.15


def fuzzy_scores(rates: DataFrame) -> DataFrame:
    """Degrees in [0, 1] to which each driver is safe, moderate and unsafe.

    Rules (min for AND, max for OR):
    * safe     <- manoeuvre share is low AND braking share is not high;
    * moderate <- manoeuvre share is medium;
    * unsafe   <- manoeuvre share is high OR braking share is high.
    ``rating`` is the label with the highest degree (ties: the safer one).
    """
    s, b = F.col("manoeuvre_share"), F.col("braking_share")
    low = _ramp_down(s, SHARE_LOW, SHARE_MID_LO + 0.03)
    medium = F.least(_ramp_up(s, SHARE_LOW, SHARE_MID_LO), _ramp_down(s, SHARE_MID_HI, SHARE_HIGH))
    high = _ramp_up(s, SHARE_MID_HI, SHARE_HIGH)
    braking_high = _ramp_up(b, BRAKING_LOW, BRAKING_HIGH)
    scored = rates.select(
        "driver_id", "events", "manoeuvre_share", "braking_share",
        F.least(low, F.lit(1.0) - braking_high).alias("safe_degree"),
        medium.alias("moderate_degree"),
        F.greatest(high, braking_high).alias("unsafe_degree"))
    best = F.greatest(F.struct(F.col("safe_degree").alias("d"), F.lit(3).alias("o"), F.lit("safe").alias("r")),
                      F.struct(F.col("moderate_degree").alias("d"), F.lit(2).alias("o"), F.lit("moderate").alias("r")),
                      F.struct(F.col("unsafe_degree").alias("d"), F.lit(1).alias("o"), F.lit("unsafe").alias("r")))
    return scored.withColumn("rating", best["r"])

