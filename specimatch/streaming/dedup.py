"""Streaming de-duplication of repeated event rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.sources.schemas import EVENT_COLUMNS
from specimatch.streaming.common import event_stream, stream_dir


def streaming_event_dedup(spark: SparkSession, tables_dir: str,
                          config: StudyConfig = DEFAULT_CONFIG,
                          output_dir: str | None = None) -> DataFrame:
    """Each distinct event row once, however late its copies arrive.

    ``dropDuplicates`` over all nine columns keeps every seen row in the
    state store (no watermark, so no copy is ever let through); the file sink
    and the checkpoint together give exactly-once output across restarts.
    For very large state, run with the RocksDB state store provider.
    """
    folder = stream_dir(spark, tables_dir, "event_dedup", config, output_dir)
    sink = os.path.join(folder, "rows")
    query = (
        event_stream(spark, tables_dir).dropDuplicates(list(EVENT_COLUMNS))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(event_stream(spark, tables_dir).schema).parquet(sink).select(
        *EVENT_COLUMNS
    )
