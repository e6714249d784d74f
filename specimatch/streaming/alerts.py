"""One alert per patient, unit and day once both a CBC and a micro order have arrived."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.functions.timewindow import local_to_utc_sql
from specimatch.operators.cohort import key_presence
from specimatch.plans.common import load_tables
from specimatch.streaming.common import (
    STREAM_MRN_AS_OF,
    event_stream,
    read_or_empty,
    run_batches,
    stream_dir,
    values_in,
)
from specimatch.streaming.keyed import keyed_study_events

KEYS = ["alert_date", "patient_name", "mrn", "pt_location"]
FIRSTS_SCHEMA = ("alert_date date, patient_name string, mrn string, pt_location string, "
                 "family string, first_in_lab timestamp_ntz")
ALERT_COLUMNS = KEYS + ["first_cbc_in_lab", "first_micro_in_lab"]


def _day_arrivals(keyed: DataFrame, config: StudyConfig) -> DataFrame:
    """Arrivals between 04:00:00 and 23:59:59 of their own local day."""
    day = F.to_date("in_lab_local")
    start = F.expr(local_to_utc_sql(
        "make_timestamp_ntz(year(__d), month(__d), day(__d), "
        f"{config.early_start.hour}, {config.early_start.minute}, {config.early_start.second})",
        config.zone))
    end = F.expr(local_to_utc_sql("make_timestamp_ntz(year(__d), month(__d), day(__d), 23, 59, 59)",
                                  config.zone))
    return keyed.withColumn("__d", day).where(
        F.col("in_lab_dt_tm").between(start, end)
    ).withColumnRenamed("__d", "alert_date")


def _complete(firsts: DataFrame) -> DataFrame:
    g = firsts.groupBy(*KEYS).agg(
        F.min(F.when(F.col("family") == "cbc", F.col("first_in_lab"))).alias("first_cbc_in_lab"),
        F.min(F.when(F.col("family") == "micro", F.col("first_in_lab"))).alias("first_micro_in_lab"),
    )
    return g.where("first_cbc_in_lab IS NOT NULL AND first_micro_in_lab IS NOT NULL")


def streaming_new_match_alerts(spark: SparkSession, tables_dir: str,
                               config: StudyConfig = DEFAULT_CONFIG,
                               output_dir: str | None = None) -> DataFrame:
    """Alert each (day, patient key, unit) once, as soon as both test families have arrived.

    Each batch appends its per-key first arrivals to a log partitioned by
    day, re-derives the keys of the touched days and appends to the outbox
    only keys not alerted before.  The returned result holds the earliest
    arrivals over everything seen, late rows included.
    """
    folder = stream_dir(spark, tables_dir, "match_alerts", config, output_dir)
    log_path, outbox = os.path.join(folder, "firsts"), os.path.join(folder, "outbox")
    tables = load_tables(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = keyed_study_events(batch, tables, STREAM_MRN_AS_OF, config)
        firsts = _day_arrivals(keyed, config).groupBy(*KEYS, "family").agg(
            F.min("in_lab_local").alias("first_in_lab")).persist()
        dates = [r[0] for r in firsts.select("alert_date").distinct().collect()]
        if dates:
            firsts.write.mode("append").partitionBy("alert_date").parquet(log_path)
            current = _complete(spark.read.parquet(log_path).where(values_in("alert_date", dates)))
            sent = read_or_empty(spark, outbox, ",".join(
                [FIRSTS_SCHEMA.split(", family")[0], "first_cbc_in_lab timestamp_ntz",
                 "first_micro_in_lab timestamp_ntz", "batch_id long"])).where(
                values_in("alert_date", dates))
            key_presence(current, sent, KEYS, "left_anti").withColumn(
                "batch_id", F.lit(batch_id)).write.mode("append").partitionBy(
                "alert_date").parquet(outbox)
        firsts.unpersist()

    run_batches(event_stream(spark, tables_dir), folder, handle)
    return _complete(read_or_empty(spark, log_path, FIRSTS_SCHEMA)).select(*ALERT_COLUMNS)
