"""Batch readers for the landed topic and the stored tables.

Each reader selects the declared columns only, so the Parquet scan reads just
what a job uses once Catalyst prunes the rest, and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas

MESSAGES = "vehicle_messages"
DELIVERIES = "delivery_messages"
RAW_STORE = "travel_store"
TOTALS_STORE = "total_counts_store"
WINDOWS_STORE = "window_counts_store"
ASSESSMENTS = "driver_assessments"


def table_path(folder: str, name: str) -> str:
    """Path of table `name` in a folder of `<name>.parquet` tables."""
    return os.path.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Decoding is the CPU-heavy first step; a small landing (one file, one row
    group) would otherwise decode in a single task. Large landings already
    scan in many splits and are left untouched, so no extra shuffle is added
    at scale. The spread is round-robin, so it cannot concentrate copies of
    one record in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return df.repartition(cores) if splits < cores else df


def read_messages(spark: SparkSession, folder: str, name: str = MESSAGES) -> DataFrame:
    """A landed topic as stored, landing copies included."""
    return spread(_read(spark, table_path(folder, name), schemas.MESSAGE_SCHEMA))


def read_raw_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw-event table (one row per driver, travel, date, time)."""
    return _read(spark, table_path(folder, RAW_STORE), schemas.RAW_TABLE_SCHEMA)


def read_totals_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored running-totals table."""
    return _read(spark, table_path(folder, TOTALS_STORE), schemas.COUNT_TABLE_SCHEMA)


def read_windows_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sliding-window count table."""
    return _read(spark, table_path(folder, WINDOWS_STORE), schemas.COUNT_TABLE_SCHEMA)


def read_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Manual safety ratings of drivers."""
    return spark.read.parquet(table_path(folder, ASSESSMENTS)).select(
        "assessment_id", "driver_id", "assessed_on", "rating", "assessor", "remark")
