"""Running micro-order counts per study unit and local hour from the event stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.functions.timewindow import in_window_sql
from specimatch.operators.cohort import key_presence
from specimatch.plans.common import load_tables
from specimatch.plans.report import SPAN_END, SPAN_START
from specimatch.streaming.common import (
    event_stream,
    read_or_empty,
    run_batches,
    stream_dir,
    values_in,
)
from specimatch.streaming.keyed import keyed_study_events

ITEM_SCHEMA = "pt_location string, arrival_hour timestamp_ntz, kind string, item string, arrival_date date"
COUNT_COLUMNS = ["pt_location", "arrival_hour", "micro_orders", "patients"]


def streaming_micro_arrivals(spark: SparkSession, tables_dir: str,
                             config: StudyConfig = DEFAULT_CONFIG,
                             output_dir: str | None = None) -> DataFrame:
    """Distinct micro orders and patients per (unit, local hour), kept current per batch.

    Each batch appends the (unit, hour, item) pairs it has not seen before to
    a log partitioned by arrival date, then recounts only the dates it
    touched and replaces those partitions of the count table.  Late rows land
    in their own arrival hour; none is dropped.
    """
    folder = stream_dir(spark, tables_dir, "micro_arrivals", config, output_dir)
    seen_path, sink = os.path.join(folder, "seen"), os.path.join(folder, "counts")
    tables = load_tables(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ev = batch.where(in_window_sql("in_lab_dt_tm", SPAN_START, SPAN_END, config.zone))
        keyed = keyed_study_events(ev, tables, SPAN_END, config, config.micro_orders)
        hour = F.expr("CAST(concat(substring(CAST(in_lab_local AS STRING), 1, 13), ':00:00') "
                      "AS TIMESTAMP_NTZ)")
        base = keyed.select("pt_location", hour.alias("arrival_hour"),
                            F.to_date("in_lab_local").alias("arrival_date"),
                            "accession_display", "patient_name", "mrn")
        orders = base.where("accession_display IS NOT NULL").select(
            "pt_location", "arrival_hour", F.lit("order").alias("kind"),
            F.col("accession_display").alias("item"), "arrival_date")
        patients = base.select(
            "pt_location", "arrival_hour", F.lit("patient").alias("kind"),
            F.to_json(F.struct("patient_name", "mrn")).alias("item"), "arrival_date")
        items = orders.unionByName(patients).distinct().persist()
        dates = [r[0] for r in items.select("arrival_date").distinct().collect()]
        if dates:
            seen = read_or_empty(spark, seen_path, ITEM_SCHEMA).where(values_in("arrival_date", dates))
            cols = ["pt_location", "arrival_hour", "kind", "item"]
            key_presence(items, seen, cols, "left_anti").write.mode("append").partitionBy(
                "arrival_date").parquet(seen_path)
            counts = spark.read.parquet(seen_path).where(values_in("arrival_date", dates)).groupBy(
                "pt_location", "arrival_hour", "arrival_date").agg(
                F.count_if(F.col("kind") == "order").alias("micro_orders"),
                F.count_if(F.col("kind") == "patient").alias("patients"))
            counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "arrival_date").parquet(sink)
        items.unpersist()

    run_batches(event_stream(spark, tables_dir), folder, handle)
    return read_or_empty(
        spark, sink, "pt_location string, arrival_hour timestamp_ntz, micro_orders bigint, "
        "patients bigint, arrival_date date").select(*COUNT_COLUMNS)
