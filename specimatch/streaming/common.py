"""Shared pieces of the streaming jobs: the event stream and the run loop.

Streams read the event table with its declared schema and run with the
``availableNow`` trigger, so a call processes everything not yet processed
and stops; the checkpoint in the shared work folder makes a restart resume
exactly where the last run ended.  Stateful jobs keep their state as
append-only logs partitioned so that a batch reads and rewrites only the
partitions it touches; every batch function is idempotent, because
``foreachBatch`` may replay a batch after a failure.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.plans.common import output_root, read_if_written
from specimatch.sources.schemas import CHARGE_EVENT

STREAM_MRN_AS_OF = "2024-04-01 00:00:00"


def event_stream(spark: SparkSession, tables_dir: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """The event table read as a stream, in storage order, with its declared schema.

    The table is a single file, a folder of files, or a folder partitioned by
    date.  A batch takes new files up to ``bytes_per_batch``, one file at least.
    """
    table = os.path.join(tables_dir, "um_charge_event_st.parquet")
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(CHARGE_EVENT).option("maxBytesPerTrigger", bytes_per_batch)
    if store.getFileStatus(path).isDirectory():
        return reader.option("recursiveFileLookup", True).parquet(table)
    return reader.option("pathGlobFilter", "um_charge_event_st*.parquet").parquet(tables_dir)


def stream_dir(spark: SparkSession, tables_dir: str, name: str,
               config: StudyConfig = DEFAULT_CONFIG, output_dir: str | None = None) -> str:
    return os.path.join(output_root(spark, tables_dir, config, output_dir), "streams", name)


def run_batches(stream: DataFrame, folder: str,
                handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle`` on every new micro-batch until the input is exhausted."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    written = read_if_written(spark, path)
    return spark.createDataFrame([], schema) if written is None else written


def values_in(col: str, values: list) -> F.Column:
    """Partition filter on a short list of values taken from a batch."""
    return F.col(col).isin(values) if values else F.lit(False)
