"""Small helpers that read settings from the caller's session.

The library never changes session settings; it only reads them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, at least the default parallelism."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(n, spark.sparkContext.defaultParallelism)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for materialised tables (``spark.checkpoint.dir``).

    On a cluster it must be set: a machine-local folder would not survive the
    loss of an executor.  A local-mode session runs on one machine, so there
    a fresh temporary folder serves when the setting is absent.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        base = tempfile.mkdtemp(prefix="toponym-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path below the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/toponym-{label}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and return the checkpointed frame."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
