"""What the study does with the reported matches: accrual, specimen requests, research data."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.functions.timewindow import minutes_between_sql
from specimatch.operators.cohort import null_safe_keys
from specimatch.operators.extracts import REPORT_COLUMNS
from specimatch.operators.runs import RUN_AS_OF, schedule_runs, whole_day
from specimatch.plans.backfill_jobs import KEYS, backfill_rows

PATIENT = ["patient_name", "mrn"]
SECRET_SETTING = "spark.specimatch.secret"
_PROCESS_SECRET = secrets.token_hex(32)


def enrollment_accrual(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG,
                       output_dir: str | None = None) -> DataFrame:
    """Per day, the patients and specimens reported for the first time, and the totals so far."""
    rows = backfill_rows(spark, tables_dir, config, output_dir)
    specimens = rows.groupBy(*PATIENT, "cbc_accession_nbr").agg(F.min("run_date").alias("report_date"))
    patients = specimens.groupBy(*PATIENT).agg(F.min("report_date").alias("report_date"))
    new = (
        patients.selectExpr("report_date", "1 AS patient", "0 AS specimen")
        .unionByName(specimens.where("cbc_accession_nbr IS NOT NULL").selectExpr(
            "report_date", "0 AS patient", "1 AS specimen"))
        .groupBy("report_date").agg(F.sum("patient").alias("p"), F.sum("specimen").alias("s"))
    )
    days = schedule_runs(spark, whole_day(config)).select(F.to_date(RUN_AS_OF).alias("report_date"))
    daily = days.join(new, "report_date", "left").selectExpr(
        "report_date", "coalesce(p, 0L) AS new_patients", "coalesce(s, 0L) AS new_specimens")
    so_far = Window.orderBy("report_date")  # one row per day
    return daily.select("*", F.sum("new_patients").over(so_far).alias("total_patients"),
                        F.sum("new_specimens").over(so_far).alias("total_specimens"))


def specimen_request_list(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG,
                          output_dir: str | None = None) -> DataFrame:
    """The blood specimens to request after each run, each only after the first run that reports it.

    Specimens without an accession cannot be told apart between days, so they
    are requested once a day.
    """

    def values(column: str, condition: str = "true") -> Column:
        return F.array_sort(F.collect_set(F.when(F.expr(condition), F.col(column))))

    per_run = backfill_rows(spark, tables_dir, config, output_dir).groupBy(
        RUN_AS_OF, "run_date", *KEYS, "cbc_accession_nbr").agg(
        F.min("cbc_date_time_in_lab").alias("cbc_in_lab"),
        values("cbc_result", "assay = 'WBC'").alias("wbc"),
        values("cbc_result", "assay = 'Abs Neut'").alias("abs_neut"),
        values("micro_order_procedure").alias("micro_orders"),
        values("micro_accession_nbr").alias("micro_accessions"))
    facts = ["cbc_in_lab", "wbc", "abs_neut", "micro_orders", "micro_accessions"]
    day = F.when(F.col("cbc_accession_nbr").isNull(), F.col("run_date")).alias("__day")
    first = per_run.groupBy(*KEYS, "cbc_accession_nbr", day).agg(
        F.min(F.struct(RUN_AS_OF, *facts)).alias("first"))
    return first.select(f"first.{RUN_AS_OF}", *KEYS, "cbc_accession_nbr", *[f"first.{f}" for f in facts])


def study_dataset(spark: SparkSession, tables_dir: str, secret: str | None = None,
                  config: StudyConfig = DEFAULT_CONFIG, output_dir: str | None = None) -> DataFrame:
    """The distinct matched results for researchers, with ids in place of names and numbers.

    Ids are keyed hashes (HMAC-SHA256), so they stay the same under one secret
    and cannot be recomputed without it.  The secret comes from the argument or
    the setting ``spark.specimatch.secret``; without either, a random one serves
    this process alone.  It is applied in Python so that it never shows in a
    query plan or an event log.
    """
    key = (secret or spark.conf.get(SECRET_SETTING, None) or _PROCESS_SECRET).encode("utf-8")

    @F.pandas_udf("string")
    def keyed_hash(originals: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in originals:
            yield batch.map(lambda o: hmac.new(key, o.encode("utf-8"), hashlib.sha256).hexdigest())

    def pseudonym(*columns: str) -> Column:
        return keyed_hash(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))

    def minutes(column: str) -> Column:
        return F.expr(minutes_between_sql("__start", column))

    rows = backfill_rows(spark, tables_dir, config, output_dir).select(*REPORT_COLUMNS)
    starts = rows.groupBy(*[F.col(c).alias(f"__s_{c}") for c in PATIENT]).agg(
        F.min(F.least("cbc_date_time_in_lab", "micro_date_time_in_lab")).alias("__start"))
    return rows.distinct().join(starts, null_safe_keys(PATIENT, [f"__s_{c}" for c in PATIENT])).select(
        pseudonym(*PATIENT).alias("subject_id"),
        pseudonym(*PATIENT, "cbc_accession_nbr").alias("cbc_specimen_id"),
        pseudonym(*PATIENT, "micro_accession_nbr").alias("micro_specimen_id"),
        minutes("cbc_date_time_in_lab").alias("cbc_minutes"),
        minutes("micro_date_time_in_lab").alias("micro_minutes"),
        "cbc_order_procedure", "pt_location", "cbc_activity_type", "assay", "cbc_result",
        "reference_low", "reference_high", "micro_order_procedure", "micro_activity_type")
