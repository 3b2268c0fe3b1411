"""Logs of micro-batches, of which a reader opens few folders however long the job runs.

A streaming job writes each micro-batch to a folder of its own in overwrite
mode, so a retried or replayed batch changes nothing. When a group of batches
is complete, its last one also writes the whole group as one folder of few
files. A reader takes the merged groups and, of single batches, only those of the group
under way. No batch reads or rewrites an earlier group, so its work doesn't
grow with the job's age.

The single batches of merged groups are never read again. A retention rule
on ``batches`` may expire them; the library deletes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COL = "batch_id"
#: Batches to a group.
GROUP = 100


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder of any file system that Spark reads; none if there is no such folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def _group(path: str, kind: str, group: int) -> str:
    return os.path.join(path, kind, f"group-{group:08d}")


def _read(spark: SparkSession, schema: StructType, base: str | None, *paths: str) -> DataFrame:
    full = StructType([*schema.fields, StructField(BATCH_COL, LongType())])
    reader = spark.read.schema(full)
    return (reader.option("basePath", base) if base else reader).parquet(*paths)


def batch_writer(path: str, prepare=None):
    """A ``foreachBatch`` function that logs each batch, as ``prepare`` makes it, under ``path``."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = prepare(df) if prepare else df
        group = batch_id // GROUP
        single = _group(path, "batches", group)
        out.write.mode("overwrite").parquet(os.path.join(single, f"{BATCH_COL}={batch_id}"))
        if (batch_id + 1) % GROUP == 0:
            _read(df.sparkSession, out.schema, single, single).write.mode("overwrite").parquet(_group(path, "groups", group))
    return write


def read_log(spark: SparkSession, path: str, schema: StructType, after: int = -1) -> DataFrame:
    """The batches of a log with a number above ``after``, with their ``batch_id``."""
    merged = [int(name.rpartition("-")[2]) for name in folder_names(spark, os.path.join(path, "groups"))]
    if merged and "_SUCCESS" not in folder_names(spark, _group(path, "groups", merged[-1])):
        merged.pop()  # being written
    parts = [_group(path, "groups", g) for g in merged if (g + 1) * GROUP > after + 1]
    log = _read(spark, schema, None, *parts) if parts else None
    single = _group(path, "batches", merged[-1] + 1 if merged else 0)
    if folder_names(spark, single):
        tail = _read(spark, schema, single, single)
        log = tail if log is None else log.unionByName(tail)
    if log is None:
        return spark.createDataFrame([], StructType([*schema.fields, StructField(BATCH_COL, LongType())]))
    return log.where(F.col(BATCH_COL) > after) if after >= 0 else log
