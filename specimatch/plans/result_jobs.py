"""Measurements beside the report: cell counts at each micro order, results from text exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.operators.asof import latest_before
from specimatch.operators.extracts import study_events
from specimatch.operators.filters import accepted_performances
from specimatch.operators.lookups import attach_meaning
from specimatch.plans.common import load_tables
from specimatch.sources.text_import import read_text_export

WHITE_COUNT, ABSOLUTE_NEUTROPHILS = 2750000001, 2750000002


def cell_counts_at_micro_order(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG,
                               wbc: int = WHITE_COUNT, abs_neut: int = ABSOLUTE_NEUTROPHILS) -> DataFrame:
    """For every micro order of the study units, the patient's latest cell counts up to its arrival.

    A count may come from any unit and be of any age; a correction performed
    later replaces its original.
    """
    tables = load_tables(spark, tables_dir)
    orders = study_events(tables.events.where("in_lab_dt_tm IS NOT NULL"), tables, config, config.micro_orders).select(
        "patient_id", "accession_nbr", "in_lab_dt_tm").distinct()
    performed = attach_meaning(accepted_performances(tables.perform_result, tables.code_value, config)
                               .where("result_value_numeric IS NOT NULL"), "result_type_cd", "type_tag", tables.code_value)
    counts = tables.events.where("in_lab_dt_tm IS NOT NULL").select("result_id", "patient_id", "in_lab_dt_tm").join(
        tables.lab_result.where(F.col("task_assay_cd").isin(wbc, abs_neut)).select("result_id", "task_assay_cd"),
        "result_id").join(performed.where("type_tag IN ('3', '8')").select(
            "result_id", "perform_dt_tm", "perform_result_id", "result_value_numeric"), "result_id")
    measured = F.struct("in_lab_dt_tm", "perform_dt_tm", "perform_result_id", "result_value_numeric")
    known = counts.select("patient_id", "in_lab_dt_tm", F.when(F.col("task_assay_cd") == wbc, measured).alias("wbc"),
                          F.when(F.col("task_assay_cd") == abs_neut, measured).alias("abs_neut"))
    found = latest_before(orders, known, "patient_id", "in_lab_dt_tm", ["wbc", "abs_neut"])
    return found.select("patient_id", "accession_nbr", "in_lab_dt_tm", *[
        column for kind in ("wbc", "abs_neut") for column in (
            F.col(f"{kind}.result_value_numeric").alias(kind), F.col(f"{kind}.in_lab_dt_tm").alias(f"{kind}_in_lab"))])


def import_text_export(spark: SparkSession, export_path: str, name: str, output_dir: str) -> DataFrame:
    """Load a text export of a source table; return all rows with the values that did not fit.

    Rows whose values all fit are added to ``<output_dir>/<name>``, the others to
    ``<output_dir>/<name>_rejects`` with each bad column and its original text.
    """
    rows = read_text_export(spark, export_path, name)
    clean, rejects = os.path.join(output_dir, name), os.path.join(output_dir, f"{name}_rejects")
    rows.where("size(unreadable) = 0").drop("unreadable").write.mode("append").parquet(clean)
    rows.where("size(unreadable) > 0").write.mode("append").parquet(rejects)
    return spark.read.schema(rows.drop("unreadable").schema).parquet(clean).withColumn(
        "unreadable", F.array().cast("array<string>")).unionByName(spark.read.schema(rows.schema).parquet(rejects))
