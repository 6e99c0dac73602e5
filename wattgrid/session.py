"""Where jobs keep checkpoints and written tables.

Everything a job writes goes under the shared folder named by the session's
``spark.checkpoint.dir``.  On a cluster that setting must name a folder every
executor can reach (HDFS, S3, ...).  Only a local-mode session without the
setting gets a fresh scratch folder, which is then also used as the RDD
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder shared by all executors; "
            "jobs write their checkpoints and tables there"
        )
    value = tempfile.mkdtemp(prefix="wattgrid-")
    spark.conf.set(CHECKPOINT_KEY, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def adjusted(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    """A session like ``spark``, on the same cluster, with some settings changed; ``spark`` itself keeps its own."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def with_tasks(spark: SparkSession, tasks: int) -> SparkSession:
    """``spark``, or a session like it if its shuffles have fewer than ``tasks`` tasks.

    Adaptive execution still joins small tasks, but only to a size that takes hundreds of megabytes once unpacked, not gigabytes.
    """
    key = "spark.sql.shuffle.partitions"
    if tasks <= int(spark.conf.get(key)):
        return spark
    return adjusted(spark, {key: tasks, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"})


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used for small results that a plan reads several times (fitted models,
    category lists), so they are computed once and their lineage is cut.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
