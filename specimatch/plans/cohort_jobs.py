"""Per-run cohort views derived from the two extracts of one report run."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_AS_OF, DEFAULT_CONFIG, StudyConfig
from specimatch.functions.timewindow import (
    local_to_utc_sql,
    minutes_between_sql,
    utc_bound,
    utc_bound_sql,
    utc_to_local_sql,
)
from specimatch.operators.cohort import key_presence, null_safe_keys
from specimatch.operators.extracts import public_cbc, public_micro, study_events
from specimatch.operators.lookups import attach_display, mrn_at_moment
from specimatch.operators.runs import SingleRun, assign_single_run
from specimatch.plans.common import load_tables, output_root
from specimatch.plans.report import SPAN_END, SPAN_START, run_extracts
from specimatch.sources.schemas import EVENT_COLUMNS
from specimatch.sources.tables import read_ingested, read_ingested_events

KEYS = ["patient_name", "mrn", "pt_location"]


def _extracts(spark: SparkSession, tables_dir: str, run: SingleRun, config: StudyConfig):
    return run_extracts(load_tables(spark, tables_dir), run, config)


def enrolled_patients(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One line per matched key: CBC and micro rows, their product and first arrivals."""
    cbc, micro = _extracts(spark, tables_dir, SingleRun.at(as_of, config), config)
    c = cbc.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("cbc_rows"),
                               F.min("cbc_date_time_in_lab").alias("first_cbc_in_lab"))
    m = micro.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("micro_rows"),
                                 F.min("micro_date_time_in_lab").alias("first_micro_in_lab"))
    m = m.select(*[F.col(k).alias(f"__m_{k}") for k in KEYS], "micro_rows", "first_micro_in_lab")
    j = c.join(m, null_safe_keys(KEYS, [f"__m_{k}" for k in KEYS]))
    return j.select(*KEYS, "cbc_rows", "micro_rows",
                    (F.col("cbc_rows") * F.col("micro_rows")).alias("report_rows"),
                    "first_cbc_in_lab", "first_micro_in_lab")


def pending_cbc_specimens(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                          config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """CBC rows whose key has no micro order in the window yet."""
    cbc, micro = _extracts(spark, tables_dir, SingleRun.at(as_of, config), config)
    return public_cbc(key_presence(cbc, micro, KEYS, "left_anti"))


def specimen_discard_deadline(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                              retention_hours: int = 24, config: StudyConfig = DEFAULT_CONFIG
                              ) -> DataFrame:
    """Pending CBC specimens with the time left before the lab may discard them, soonest first.

    Both spans are elapsed time, so a clock change between the moments does not
    stretch them; specimens past the limit stay with negative minutes.
    """
    arrived = pending_cbc_specimens(spark, tables_dir, as_of, config).groupBy(
        *KEYS, "cbc_accession_nbr").agg(F.min("cbc_date_time_in_lab").alias("cbc_in_lab"))
    discard = f"({local_to_utc_sql('cbc_in_lab', config.zone)} + INTERVAL {int(retention_hours)} HOURS)"
    now = utc_bound(SingleRun.at(as_of, config).as_of, config.zone)
    return (
        arrived.withColumn("__discard", F.expr(discard))
        .withColumn("discard_at", F.expr(utc_to_local_sql("__discard", config.zone)))
        .withColumn("__now", now)
        .withColumn("minutes_left", F.expr(minutes_between_sql("__now", "__discard")))
        .orderBy("discard_at").select(*KEYS, "cbc_accession_nbr", "cbc_in_lab", "discard_at", "minutes_left")
    )


def micro_without_cbc(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Micro rows whose key has no verified CBC result in the window."""
    cbc, micro = _extracts(spark, tables_dir, SingleRun.at(as_of, config), config)
    return public_micro(key_presence(micro, cbc, KEYS, "left_anti"))


def cbc_panel_completeness(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                           config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Assays present per CBC accession, flagging the white count and absolute neutrophils."""
    cbc, _ = _extracts(spark, tables_dir, SingleRun.at(as_of, config), config)
    g = cbc.groupBy(*KEYS, "cbc_accession_nbr").agg(
        F.array_sort(F.collect_set("assay")).alias("assays"),
        F.count(F.lit(1)).alias("results"),
    )
    return g.select(*KEYS, "cbc_accession_nbr", "assays",
                    F.array_contains("assays", "WBC").alias("has_wbc"),
                    F.array_contains("assays", "Abs Neut").alias("has_abs_neut"), "results")


PLAIN_DECIMAL = "'^-?[0-9]+([.][0-9]+)?\\\\z'"


def _less(a: str, b: str) -> str:
    """Whether the plain decimal text ``a`` is below ``b``, exact at any length; else NULL.

    Without leading zeros, numbers of as many integer digits compare like text.
    """

    def size(x: str) -> str:
        whole = f"ltrim('0', substring_index(ltrim('-', {x}), '.', 1))"
        part = f"rtrim('0', CASE WHEN {x} LIKE '%.%' THEN substring_index({x}, '.', -1) ELSE '' END)"
        return f"concat(lpad(length({whole}), 10, '0'), {whole}, '.', {part})"

    def negative(x: str) -> str:
        return f"({x} LIKE '-%' AND {x} RLIKE '[1-9]')"

    return (f"(CASE WHEN {a} RLIKE {PLAIN_DECIMAL} AND {b} RLIKE {PLAIN_DECIMAL} THEN "
            f"CASE WHEN {negative(a)} <> {negative(b)} THEN {negative(a)} "
            f"WHEN {negative(a)} THEN {size(b)} < {size(a)} ELSE {size(a)} < {size(b)} END END)")


def abnormal_cbc_results(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                         config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """CBC rows whose plain decimal value lies below the shown low or above the shown high."""
    cbc, _ = _extracts(spark, tables_dir, SingleRun.at(as_of, config), config)
    low, high = _less("cbc_result", "reference_low"), _less("reference_high", "cbc_result")
    flag = F.expr(f"CASE WHEN {low} THEN 'L' WHEN {high} THEN 'H' END")
    rows = public_cbc(cbc)
    return rows.withColumn("flag", flag).where("flag IS NOT NULL")


def dual_test_patients(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                       config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keys with both a CBC and a micro order arriving in the run's window (no results read)."""
    tables = load_tables(spark, tables_dir)
    run = SingleRun.at(as_of, config)
    ev = study_events(assign_single_run(tables.events, run, config.zone), tables, config)
    ev = mrn_at_moment(ev, "person_id", utc_bound_sql(run.as_of, config.zone), tables.person_alias)
    ev = attach_display(ev, "loc_nurse_unit_cd", "pt_location", tables.code_value)

    def arrivals(family: str) -> Column:
        return F.count_distinct(F.when(F.col("family") == family, F.struct("accession_nbr", "in_lab_dt_tm")))

    return ev.groupBy(*KEYS).agg(
        arrivals("cbc").alias("cbc_events"), arrivals("micro").alias("micro_events")
    ).where("cbc_events > 0 AND micro_events > 0")


def cross_unit_misses(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patients with both tests in the window but never in a common unit."""
    cbc, micro = _extracts(spark, tables_dir, SingleRun.at(as_of, config), config)
    who = ["patient_name", "mrn"]
    c = cbc.select(*KEYS).distinct()
    m = micro.select(*KEYS).distinct()
    common = key_presence(c, m, KEYS, "left_semi").select(*who).distinct()
    c_locs = c.groupBy(*who).agg(F.array_sort(F.collect_set("pt_location")).alias("cbc_locations"))
    m_locs = m.groupBy(*who).agg(F.array_sort(F.collect_set("pt_location")).alias("micro_locations"))
    m_locs = m_locs.select(*[F.col(k).alias(f"__m_{k}") for k in who], "micro_locations")
    both = c_locs.join(m_locs, null_safe_keys(who, [f"__m_{k}" for k in who]))
    return key_presence(both, common, who, "left_anti").select(
        *who, "cbc_locations", "micro_locations"
    )


def namesake_match_risk(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                        end: str = SPAN_END, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report pairings that join two different persons on name, MRN and unit."""
    cbc, micro = _extracts(spark, tables_dir, SingleRun.between(start, end), config)
    c = cbc.selectExpr(*KEYS, "person_id AS cbc_person_id").distinct()
    m = micro.selectExpr(*[f"{k} AS __m_{k}" for k in KEYS], "person_id AS micro_person_id").distinct()
    return c.join(m, null_safe_keys(KEYS, [f"__m_{k}" for k in KEYS])).where(
        "cbc_person_id <> micro_person_id").select(*KEYS, "cbc_person_id", "micro_person_id")


def _span_micro(spark: SparkSession, tables_dir: str, start: str, end: str, config: StudyConfig) -> DataFrame:
    _, micro = _extracts(spark, tables_dir, SingleRun.between(start, end), config)
    return micro


def micro_order_volume_by_unit_hour(spark: SparkSession, tables_dir: str,
                                    config: StudyConfig = DEFAULT_CONFIG, start: str = SPAN_START,
                                    end: str = SPAN_END) -> DataFrame:
    """Micro orders and patients per study unit and local arrival hour over the span."""
    micro = _span_micro(spark, tables_dir, start, end, config)
    hour = F.expr("CAST(concat(substring(CAST(micro_date_time_in_lab AS STRING), 1, 13), "
                  "':00:00') AS TIMESTAMP_NTZ)")
    return micro.withColumn("arrival_hour", hour).groupBy("pt_location", "arrival_hour").agg(
        F.count_distinct("micro_accession_nbr").alias("micro_orders"),
        F.count_distinct(F.struct("patient_name", "mrn")).alias("patients"),
    )


def top_micro_orders_per_unit(spark: SparkSession, tables_dir: str, top: int = 5,
                              config: StudyConfig = DEFAULT_CONFIG, start: str = SPAN_START,
                              end: str = SPAN_END) -> DataFrame:
    """The most frequent micro orders of each study unit over the span (a top-k report)."""
    micro = _span_micro(spark, tables_dir, start, end, config)
    counts = micro.groupBy("pt_location", "micro_order_procedure").agg(
        F.count_distinct("micro_accession_nbr").alias("orders")
    )
    rank = F.row_number().over(
        Window.partitionBy("pt_location").orderBy(
            F.col("orders").desc(), F.col("micro_order_procedure").asc_nulls_last()
        )
    )
    return counts.withColumn("order_rank", rank.cast("int")).where(F.col("order_rank") <= top).select(
        "pt_location", "order_rank", "micro_order_procedure", "orders"
    )


def lab_event_ingest(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG,
                     output_dir: str | None = None) -> DataFrame:
    """Load events with declared types into a table partitioned by UTC arrival date.

    Every row is kept; an empty accession becomes NULL; rows without arrival
    go to the NULL-date partition.  A rerun replaces the partitions it writes.
    """
    path = os.path.join(output_root(spark, tables_dir, config, output_dir), "lab_events")
    ev = load_tables(spark, tables_dir).events
    out = ev.withColumn("accession_nbr", F.expr("nullif(accession_nbr, '')")).withColumn(
        "in_lab_date", F.expr("CAST(in_lab_dt_tm AS DATE)")
    )
    # Range partitioning by date and time gives few, time-ordered files per date and
    # splits a busy date over several tasks.
    # A hash of the row spreads the rows without an arrival.
    out = out.repartitionByRange("in_lab_date", "in_lab_dt_tm", F.xxhash64(*EVENT_COLUMNS))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "in_lab_date"
    ).parquet(path)
    return read_ingested_events(spark, path)


def lab_result_ingest(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG,
                      output_dir: str | None = None) -> DataFrame:
    """Load results and performances into tables partitioned by UTC arrival date.

    A row is stored once for each date on which events of its result arrived,
    and under the NULL date where none did; empty text becomes NULL.  Returns the
    performances.  A rerun replaces both tables whole, as a late event can move
    a result out of the NULL date.
    """
    root = os.path.join(output_root(spark, tables_dir, config, output_dir), "lab_results")
    t = load_tables(spark, tables_dir)
    arrivals = t.events.where("result_id IS NOT NULL AND in_lab_dt_tm IS NOT NULL").selectExpr(
        "result_id", "CAST(in_lab_dt_tm AS DATE) AS in_lab_date").distinct()
    performed = t.perform_result.withColumns(
        {c: F.expr(f"nullif({c}, '')") for c in ("result_value_alpha", "ascii_text")})
    for name, table, key in (("lab_result", t.lab_result, "result_id"),
                             ("perform_result", performed, "perform_result_id")):
        dated = table.join(arrivals, "result_id", "left").select(*table.columns, "in_lab_date")
        dated.repartitionByRange("in_lab_date", key).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy("in_lab_date").parquet(os.path.join(root, name))
    return read_ingested(spark, os.path.join(root, "perform_result"), "perform_result")
