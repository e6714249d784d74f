"""What the report leaves out: events lost on the way, specimens missed by the run times."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.operators.cohort import null_safe_keys
from specimatch.operators.extracts import cbc_extract_wide, micro_extract_wide
from specimatch.operators.filters import (
    accepted_performances,
    assay_allowed_sql,
    facility_allowed_sql,
    family_sql,
    in_list_sql,
)
from specimatch.operators.runs import RUN_AS_OF, assign_day_schedule, twice_daily, whole_day
from specimatch.plans.common import load_tables

CUTOFFS = (time(10, 5), time(10, 36), time(13, 36))


def report_row_losses(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per run, test family and first reason: the order events that the report leaves out, and those kept.

    Every side joined here has one row per key, so each event is counted once per run.
    """
    tables = load_tables(spark, tables_dir)
    performed = accepted_performances(tables.perform_result, tables.code_value, config).join(
        tables.reference_range.selectExpr("reference_range_factor_id", "true AS has_range"),
        "reference_range_factor_id", "left").groupBy("result_id").agg(
        F.coalesce(F.bool_or("has_range"), F.lit(False)).alias("ranged"))
    results = tables.lab_result.selectExpr("result_id", f"{assay_allowed_sql('task_assay_cd', config)} AS assay_ok")
    encounters = tables.encounter.selectExpr(
        "encntr_id", f"coalesce({in_list_sql('loc_nurse_unit_cd', config.units)}, false) AS unit_ok")
    people = tables.person.selectExpr("person_id AS patient_id", "true AS person_ok")
    orders = tables.events.where(in_list_sql("catalog_cd", config.study_orders)).selectExpr(
        "in_lab_dt_tm", "encntr_id", "patient_id", f"{family_sql('catalog_cd', config)} AS family",
        f"{facility_allowed_sql('patient_fac_cd', config)} AS facility_ok",
        f"CASE WHEN {in_list_sql('catalog_cd', config.cbc_orders)} THEN result_id END AS result_id",
        *[c for c in tables.events.columns if c == "in_lab_date"])
    events = assign_day_schedule(orders, twice_daily(config), config.zone)
    reason = F.expr("""CASE WHEN NOT facility_ok THEN 'facility' WHEN unit_ok IS NULL THEN 'no_encounter'
        WHEN NOT unit_ok THEN 'unit' WHEN person_ok IS NULL THEN 'no_person' WHEN family = 'micro' THEN 'kept'
        WHEN result_id IS NULL THEN 'no_result_id' WHEN assay_ok IS NULL THEN 'no_result' WHEN NOT assay_ok THEN 'assay'
        WHEN ranged IS NULL THEN 'not_verified' WHEN NOT ranged THEN 'no_range' ELSE 'kept' END""")
    joined = events.join(encounters, "encntr_id", "left").join(people, "patient_id", "left").join(
        results, "result_id", "left").join(performed, "result_id", "left")
    return joined.groupBy(RUN_AS_OF, F.upper("family").alias("test_type"), reason.alias("reason")).agg(
        F.count("*").alias("event_rows"))


def report_cutoff_comparison(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG,
                             cutoffs: tuple[time, ...] = CUTOFFS) -> DataFrame:
    """Per cutoff and unit: the blood specimens that the day's two runs find or miss, and how soon they find them.

    Both sides are reduced to the first arrival in each window before they meet,
    so the match has one row per specimen whatever the number of results and orders.
    """
    tables = load_tables(spark, tables_dir)
    tagged = assign_day_schedule(tables.events, whole_day(config), config.zone)
    last = time(23, 59, 59)
    ends = [(datetime.combine(datetime.min, c) - timedelta(seconds=1)).time() for c in cutoffs]
    windows = [(config.late_start, last), *[(config.early_start, end) for end in ends]]
    who = [RUN_AS_OF, *config.match_keys]

    def at(clock: time) -> Column:
        return F.to_date(RUN_AS_OF).cast("timestamp_ntz") + F.expr(f"INTERVAL '{clock}' HOUR TO SECOND")

    def first_arrivals(extract: DataFrame, kind: str, *more: str) -> DataFrame:
        arrival = F.col(f"{kind}_date_time_in_lab")
        return extract.groupBy(*who, *more).agg(*[
            F.min(F.when(arrival.between(at(start), at(end)), arrival)).alias(f"{kind}_{i}")
            for i, (start, end) in enumerate(windows)])

    micro = first_arrivals(micro_extract_wide(tagged, tables, config), "micro").withColumnsRenamed(
        {k: f"__m_{k}" for k in who})
    specimens = first_arrivals(cbc_extract_wide(tagged, tables, config), "cbc", "cbc_accession_nbr").join(
        micro, null_safe_keys(who, [f"__m_{k}" for k in who]))

    def wait(i: int) -> Column:
        """Minutes until the run of a window, from when both tests had arrived; null if the run lacks one."""
        ready = F.when(F.col(f"cbc_{i}").isNotNull() & F.col(f"micro_{i}").isNotNull(), F.greatest(f"cbc_{i}", f"micro_{i}"))
        return F.timestamp_diff("MICROSECOND", ready, at(windows[i][1])) / 60_000_000

    compared = F.explode(F.array(*[
        F.struct(F.lit(cutoff.isoformat("seconds")).alias("cutoff"), F.coalesce(wait(i), wait(0)).alias("wait"))
        for i, cutoff in enumerate(cutoffs, 1)]))
    return specimens.select("pt_location", compared.alias("c")).groupBy("c.cutoff", "pt_location").agg(
        F.count("c.wait").alias("found"), F.count_if(F.col("c.wait").isNull()).alias("missed"),
        F.avg("c.wait").alias("mean_wait_minutes"))
