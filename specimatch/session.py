"""Session helpers: the shared work folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints, ledgers and report outputs.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session with
    no setting gets a fresh private folder (that is what tests use); on a
    cluster an unset setting is an error, because a machine-local folder is not
    visible to other executors and does not survive their loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")).removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    base = tempfile.mkdtemp(prefix="specimatch-")
    sc.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable sub-folder of the work folder for one job's tables."""
    return os.path.join(work_dir(spark), "specimatch", *parts)


class Scratch:
    """A folder of intermediate tables in the shared work folder, made for one run.

    A stored table cuts the lineage like a checkpoint, survives lost executors,
    and tells the planner its true size.  ``remove`` deletes the folder, which
    nobody else knows of.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = job_dir(spark, "scratch", uuid.uuid4().hex)

    def store(self, df: DataFrame) -> DataFrame:
        path = os.path.join(self.path, uuid.uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
