"""Session settings the jobs rely on.

All times are UTC: event clocks, record days and windows. `use_utc` pins the
session time zone, since day and text conversions in Spark follow it.

Streaming jobs and lineage cuts need a shared, durable folder. `work_dir`
takes it from the session's `spark.checkpoint.dir` (the folder the cluster
names for checkpoints). Only when that is unset on a local master does it make
a private folder, as tests do; on a cluster an unset folder is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; streaming state and "
                "lineage cuts must outlive any single machine")
        root = tempfile.mkdtemp(prefix="roadpulse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def dealt_by(rows, *columns):
    """Rows that are equal in ``columns`` in one partition, of as many as ``spark.sql.shuffle.partitions`` says.

    Adaptive execution would merge partitions by their compressed size, and
    rows take many times as much when they are sorted or hashed.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used before iterative steps that read the same small table many times, so
    each round does not recompute it from the raw topic, and so a lost
    executor is recovered from the written files rather than the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
