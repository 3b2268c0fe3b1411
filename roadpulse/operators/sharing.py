"""Movement data that can leave the house: no names, and no homes or workplaces."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions import geo


def shareable_tracks(events: DataFrame, secret: str | None = None, hidden_m: float = 500) -> DataFrame:
    """Positions of each travel, but for those within ``hidden_m`` of its first or last one.

    travel_alias is a keyed hash (HMAC-SHA256) of the travel's id: the same under
    the same secret, and not to be found by hashing known ids without it. No secret or an
    empty one means a random one, under which no later run can be linked to this one.
    The secret is used on one row per travel, in a function, so that it is in no plan or event log.
    Events that say the same give one row; travels that never leave the hidden area give none.
    """
    key = (secret or secrets.token_hex(32)).encode()

    @F.pandas_udf("string")
    def alias(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: hmac.new(key, x.encode(), hashlib.sha256).hexdigest())

    lat, lon = geo.coordinate(F.col("lat")), geo.coordinate(F.col("lon"))
    placed = events.where(F.col("event_type").isin(schemas.GPS, *schemas.MANOEUVRES) & geo.usable(lat, lon)).select(
        "travel_id", "seq", "event_time", lat.cast("double").alias("lat"), lon.cast("double").alias("lon"), "speed", "event_type")
    position, order = F.struct("lat", "lon"), F.struct("event_time", "seq")
    ends = placed.groupBy("travel_id").agg(F.min_by(position, order).alias("first"), F.max_by(position, order).alias("last"))
    far = [geo.haversine_km(F.col(f"{end}.lat"), F.col(f"{end}.lon"), F.col("lat"), F.col("lon")) * 1000 > hidden_m
           for end in ("first", "last")]
    return (placed.join(ends.withColumn("travel_alias", alias("travel_id")), "travel_id").where(far[0] & far[1])
            .select("travel_alias", "event_time", "lat", "lon", "speed", "event_type").distinct())
