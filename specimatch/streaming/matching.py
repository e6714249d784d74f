"""Continuous pairing of CBC and micro accessions of one key within a time tolerance."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.operators.cohort import key_presence
from specimatch.operators.pairs import band_join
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

KEYS = ["patient_name", "mrn", "pt_location"]
BUCKETS = 32
TOLERANCE_HOURS = 12
ARRIVAL_SCHEMA = ("patient_name string, mrn string, pt_location string, family string, "
                  "accession string, arrival_utc timestamp_ntz, arrival timestamp_ntz, "
                  "key_bucket int")
MATCH_COLUMNS = KEYS + ["cbc_accession_nbr", "micro_accession_nbr", "cbc_in_lab", "micro_in_lab"]


KEY_BUCKET_SQL = f"CAST(pmod(xxhash64({', '.join(KEYS)}), {BUCKETS}) AS INT)"


def accession_arrivals(keyed: DataFrame) -> DataFrame:
    """Earliest arrival of each (key, family, displayed accession), with its key bucket."""
    return keyed.groupBy(*KEYS, "family", F.col("accession_display").alias("accession")).agg(
        F.min("in_lab_dt_tm").alias("arrival_utc"), F.min("in_lab_local").alias("arrival")
    ).withColumn("key_bucket", F.expr(KEY_BUCKET_SQL))


def pairs_within(arrivals: DataFrame, hours: int = TOLERANCE_HOURS) -> DataFrame:
    """CBC x micro accessions of one key whose first arrivals lie within ``hours``."""
    first = arrivals.groupBy(*KEYS, "family", "accession").agg(
        F.min("arrival_utc").alias("arrival_utc"), F.min("arrival").alias("arrival"))
    cbc = first.where("family = 'cbc'").select(
        *KEYS, F.col("accession").alias("cbc_accession_nbr"),
        F.col("arrival_utc").alias("cbc_utc"), F.col("arrival").alias("cbc_in_lab"))
    micro = first.where("family = 'micro'").select(
        *KEYS, F.col("accession").alias("micro_accession_nbr"),
        F.col("arrival_utc").alias("micro_utc"), F.col("arrival").alias("micro_in_lab"))
    return band_join(cbc, micro, KEYS, "cbc_utc", "micro_utc", hours * 3600).select(*MATCH_COLUMNS)


def streaming_enrollment_match(spark: SparkSession, tables_dir: str,
                               config: StudyConfig = DEFAULT_CONFIG,
                               output_dir: str | None = None) -> DataFrame:
    """Pairs of CBC and micro accessions of one key arriving within twelve hours.

    Batches append per-accession first arrivals to a log bucketed by key,
    re-pair only the touched buckets and append each new pair once to the
    match table.  The result is derived from the log, so an accession whose
    earliest arrival moves (a late row) is paired by its final arrival.
    """
    folder = stream_dir(spark, tables_dir, "enrollment_match", config, output_dir)
    log_path, matches = os.path.join(folder, "arrivals"), os.path.join(folder, "matches")
    tables = load_tables(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = keyed_study_events(batch, tables, STREAM_MRN_AS_OF, config)
        arrivals = accession_arrivals(keyed).persist()
        buckets = [r[0] for r in arrivals.select("key_bucket").distinct().collect()]
        if buckets:
            arrivals.write.mode("append").partitionBy("key_bucket").parquet(log_path)
            current = pairs_within(
                spark.read.parquet(log_path).where(values_in("key_bucket", buckets)))
            done = read_or_empty(spark, matches, ", ".join(
                ["patient_name string", "mrn string", "pt_location string",
                 "cbc_accession_nbr string", "micro_accession_nbr string",
                 "cbc_in_lab timestamp_ntz", "micro_in_lab timestamp_ntz", "batch_id long",
                 "key_bucket int"])).where(values_in("key_bucket", buckets))
            key_presence(current, done, KEYS + ["cbc_accession_nbr", "micro_accession_nbr"],
                         "left_anti").withColumn("batch_id", F.lit(batch_id)).withColumn(
                "key_bucket", F.expr(KEY_BUCKET_SQL)).write.mode("append").partitionBy(
                "key_bucket").parquet(matches)
        arrivals.unpersist()

    run_batches(event_stream(spark, tables_dir), folder, handle)
    return pairs_within(read_or_empty(spark, log_path, ARRIVAL_SCHEMA))
