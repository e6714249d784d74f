"""Data-quality audits: what the report's joins drop, duplicates, conflicts and sketches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_AS_OF, DEFAULT_CONFIG, StudyConfig
from specimatch.functions.timewindow import utc_bound_sql, utc_to_local_sql
from specimatch.operators.extracts import render_performances
from specimatch.operators.filters import accepted_status_filter
from specimatch.operators.lookups import (
    attach_display,
    attach_meaning,
    mrn_as_of_table,
    mrn_candidates,
    valid_at,
)
from specimatch.operators.names import normalize_name
from specimatch.plans.common import load_tables, output_root
from specimatch.sources.schemas import EVENT_COLUMNS
from specimatch.sources.tables import read_table

PARTS = 8  # over which the events of one key are dealt out


def _keys(df: DataFrame, col: str, alias: str, unique: bool = True) -> DataFrame:
    """Key column of a lookup side; tables promised unique on it need no distinct."""
    keys = df.selectExpr(f"{col} AS {alias}")
    return keys if unique else keys.distinct()


def _attach_partner(events: DataFrame, col: str, table: DataFrame, key: str, out_col: str) -> DataFrame:
    """Add the unique ``key`` of ``table`` that equals ``col``, NULL where it is missing.

    The table grows with the events, so every task holds only its share of it.
    A control patient has a tenth of all events: the events of one key are dealt
    out to parts, each with its own copy of the key.
    """
    keys = table.selectExpr(f"{key} AS {out_col}", f"explode(sequence(0L, {PARTS - 1}L)) AS __key_part")
    part = F.expr(f"pmod(xxhash64(in_lab_dt_tm, accession_nbr), {PARTS})")
    return events.withColumn("__part", part).join(
        keys.hint("shuffle_hash"), (F.col(col) == F.col(out_col)) & (F.col("__part") == F.col("__key_part")), "left"
    ).drop("__part", "__key_part")


def orphan_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows whose encounter, person, result or performance is missing, by reason."""
    t = load_tables(spark, tables_dir)
    df = _attach_partner(t.events, "encntr_id", t.encounter, "encntr_id", "__e")
    df = _attach_partner(df, "patient_id", t.person, "person_id", "__p")
    df = df.join(_keys(t.lab_result, "result_id", "__r"), F.col("result_id") == F.col("__r"), "left")
    df = df.join(_keys(t.perform_result, "result_id", "__f", unique=False), F.col("__r") == F.col("__f"), "left")
    counts = df.agg(
        F.count_if(F.col("__e").isNull()).alias("no_encounter"),
        F.count_if(F.col("__p").isNull()).alias("no_person"),
        F.count_if(F.col("result_id").isNotNull() & F.col("__r").isNull()).alias("no_result"),
        F.count_if(F.col("__r").isNotNull() & F.col("__f").isNull()).alias("no_performance"),
    )
    return counts.selectExpr(
        "stack(4, 'no_encounter', no_encounter, 'no_person', no_person, 'no_result', no_result,"
        " 'no_performance', no_performance) AS (reason, event_rows)"
    ).selectExpr("reason", "CAST(event_rows AS BIGINT) AS event_rows")


CHECKED_CODES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("encounter", ("loc_nurse_unit_cd", "loc_facility_cd")),
    ("um_charge_event_st", ("catalog_cd", "activity_type_cd", "patient_fac_cd")),
    ("lab_result", ("task_assay_cd",)),
    ("perform_result", ("result_status_cd", "result_type_cd", "service_resource_cd",
                        "result_code_set_cd")),
)


def unknown_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes (not NULL, not 0) used in the lab tables with no dictionary row."""
    t = load_tables(spark, tables_dir)
    frames = {"encounter": t.encounter, "um_charge_event_st": t.events,
              "lab_result": t.lab_result, "perform_result": t.perform_result}
    used = None
    for table, cols in CHECKED_CODES:
        pairs = ", ".join(f"'{c}', {c}" for c in cols)
        part = (
            frames[table].selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, code)")
            .where("code IS NOT NULL AND code <> 0")
            .groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(table))
        )
        used = part if used is None else used.unionByName(part)
    known = t.code_value.select(F.col("code_value").alias("__c"))
    return used.join(known, F.col("code") == F.col("__c"), "left_anti").select(
        "table_name", "column_name", "code", "rows"
    )


def missing_reference_range_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performances without a usable reference range, by assay and reason."""
    t = load_tables(spark, tables_dir)
    pr = t.perform_result.select("result_id", "reference_range_factor_id").join(
        t.lab_result.select("result_id", "task_assay_cd"), "result_id"
    )
    rr = _keys(t.reference_range, "reference_range_factor_id", "__rr")
    df = pr.join(rr, F.col("reference_range_factor_id") == F.col("__rr"), "left").withColumn(
        "reason",
        F.expr("CASE WHEN reference_range_factor_id IS NULL THEN 'null_id' "
               "WHEN __rr IS NULL THEN 'no_row' END"),
    )
    return df.where("reason IS NOT NULL").groupBy("task_assay_cd", "reason").agg(
        F.count(F.lit(1)).alias("performances")
    )


def duplicate_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows stored more than once, with their number of copies."""
    ev = read_table(spark, tables_dir, "um_charge_event_st")
    return ev.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def corrected_result_history(spark: SparkSession, tables_dir: str,
                             config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Results performed more than once: status history and disagreeing accepted values."""
    t = load_tables(spark, tables_dir)
    pr = t.perform_result.join(t.lab_result.select("result_id", "task_assay_cd"), "result_id")
    repeated = pr.groupBy("result_id").agg(F.count(F.lit(1)).alias("__n")).where("__n >= 2")
    rows = pr.join(repeated.select("result_id"), "result_id", "left_semi")
    acc = accepted_status_filter(t.code_value, config).selectExpr("code_value AS __acc")
    rows = rows.join(acc, F.col("result_status_cd") == F.col("__acc"), "left")
    rows = attach_meaning(rows, "result_status_cd", "__meaning", t.code_value)
    rows = render_performances(rows, t, config)
    agg = rows.groupBy("result_id").agg(
        F.count(F.lit(1)).alias("performances"),
        F.count("__acc").alias("accepted"),
        F.collect_list(F.expr(
            "struct(perform_dt_tm IS NULL AS nl, coalesce(perform_dt_tm, "
            "TIMESTAMP_NTZ '1970-01-01 00:00:00') AS at, perform_result_id AS id, "
            "__meaning AS meaning)")).alias("__hist"),
        F.countDistinct(F.expr("CASE WHEN __acc IS NOT NULL THEN rendered END"))
        .alias("rendered_values"),
    )
    return agg.select(
        "result_id", "performances", "accepted",
        F.expr("transform(array_sort(__hist), x -> x.meaning)").alias("statuses"),
        "rendered_values",
    )


def mrn_overlap_audit(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """People with two or more distinct MRNs valid at one moment, and the one chosen."""
    t = load_tables(spark, tables_dir)
    at = utc_bound_sql(as_of, config.zone)
    cands = mrn_candidates(t.person_alias).where(valid_at(at))
    multi = cands.groupBy("person_id").agg(
        F.countDistinct("alias").alias("candidates"),
        F.array_sort(F.collect_set("alias")).alias("aliases"),
    ).where("candidates >= 2")
    chosen = mrn_as_of_table(t.person, t.person_alias, at).withColumnRenamed("mrn", "chosen")
    return multi.join(chosen, "person_id").select("person_id", "candidates", "chosen", "aliases")


def accession_patient_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed accessions carried by events of two or more patients."""
    ev = read_table(spark, tables_dir, "um_charge_event_st").select(
        F.expr("trim(accession_nbr)").alias("accession"), "patient_id"
    ).where("accession IS NOT NULL AND accession <> ''")
    return ev.groupBy("accession").agg(
        F.countDistinct("patient_id").alias("patients"),
        F.array_sort(F.collect_set("patient_id")).alias("patient_ids"),
        F.count(F.lit(1)).alias("event_rows"),
    ).where("patients >= 2")


def study_lists(config: StudyConfig = DEFAULT_CONFIG) -> list[tuple[str, int]]:
    return (
        [("unit", c) for c in config.units]
        + [("cbc_order", c) for c in config.cbc_orders]
        + [("micro_order", c) for c in config.micro_orders]
        + [("assay", c) for c in config.assays]
        + [("facility", c) for c in config.facilities]
    )


def allow_list_validation(spark: SparkSession, tables_dir: str,
                          config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every configured study-list code checked against the code dictionary."""
    cv = load_tables(spark, tables_dir).code_value
    lists = spark.createDataFrame(study_lists(config), "list_name string, code bigint")
    side = cv.select(F.col("code_value").alias("__c"), "code_set", "display", "active_ind")
    return lists.join(side, F.col("code") == F.col("__c"), "left").select(
        "list_name", "code", F.col("__c").isNotNull().alias("present"), "code_set", "display",
        "active_ind",
    )


LOAD_RULES = ("no_arrival", "no_accession", "no_encounter", "no_person", "unknown_order")


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event row with the load rules it breaks (empty when clean)."""
    t = load_tables(spark, tables_dir)
    df = _attach_partner(t.events, "encntr_id", t.encounter, "encntr_id", "__e")
    df = _attach_partner(df, "patient_id", t.person, "person_id", "__p")
    orders = F.broadcast(_keys(t.code_value, "code_value", "__o"))  # a dictionary of fixed size
    df = df.join(orders, F.col("catalog_cd") == F.col("__o"), "left")
    reasons = F.expr(
        "filter(array("
        "CASE WHEN in_lab_dt_tm IS NULL THEN 'no_arrival' END, "
        "CASE WHEN accession_nbr IS NULL OR trim(accession_nbr) = '' THEN 'no_accession' END, "
        "CASE WHEN __e IS NULL THEN 'no_encounter' END, "
        "CASE WHEN __p IS NULL THEN 'no_person' END, "
        "CASE WHEN __o IS NULL THEN 'unknown_order' END), x -> x IS NOT NULL)"
    )
    return df.select(*EVENT_COLUMNS, reasons.alias("reasons"))


def quarantine_bad_events(spark: SparkSession, tables_dir: str,
                          config: StudyConfig = DEFAULT_CONFIG, output_dir: str | None = None
                          ) -> DataFrame:
    """Split events into a clean and a quarantine table; return the quarantined rows.

    Both tables are written in one pass as the two partitions of one dataset,
    so together they always equal the input.
    """
    path = os.path.join(output_root(spark, tables_dir, config, output_dir), "event_load")
    classified = classify_events(spark, tables_dir).withColumn(
        "status", F.expr("CASE WHEN size(reasons) = 0 THEN 'clean' ELSE 'quarantine' END")
    )
    classified.write.mode("overwrite").partitionBy("status").parquet(path)
    return spark.read.schema(classified.schema).parquet(path).where("status = 'quarantine'").select(
        *EVENT_COLUMNS, "reasons"
    )


def name_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only in case or spacing (after Unicode NFC)."""
    per = load_tables(spark, tables_dir).person.where("name_full_formatted IS NOT NULL")
    named = per.select("name_full_formatted").withColumn(
        "normalized_name", normalize_name(F.col("name_full_formatted"))
    )
    return named.groupBy("normalized_name").agg(
        F.array_sort(F.collect_set("name_full_formatted")).alias("variants"),
        F.count(F.lit(1)).alias("persons"),
    ).where("size(variants) >= 2")


def _unit_day_events(spark: SparkSession, tables_dir: str, config: StudyConfig) -> DataFrame:
    t = load_tables(spark, tables_dir)
    enc = t.encounter.select(F.col("encntr_id").alias("__enc"), "loc_nurse_unit_cd")
    ev = t.events.where("in_lab_dt_tm IS NOT NULL").join(enc, F.col("encntr_id") == F.col("__enc"))
    ev = attach_display(ev, "loc_nurse_unit_cd", "unit_display", t.code_value)
    return ev.select(
        F.expr(f"to_date({utc_to_local_sql('in_lab_dt_tm', config.zone)})").alias("in_lab_date"),
        "unit_display", "patient_id",
        F.expr("nullif(trim(accession_nbr), '')").alias("accession"),
    )


def unit_daily_lab_census(spark: SparkSession, tables_dir: str,
                          config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct patients and accessions with lab arrivals per local day and unit."""
    ev = _unit_day_events(spark, tables_dir, config)
    return ev.groupBy("in_lab_date", "unit_display").agg(
        F.countDistinct("patient_id").alias("patients"),
        F.countDistinct("accession").alias("accessions"),
        F.count(F.lit(1)).alias("event_rows"),
    )


def approx_distinct_patients_unit_day(spark: SparkSession, tables_dir: str,
                                      config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per local day and unit (about 12 KB a group)."""
    ev = _unit_day_events(spark, tables_dir, config)
    return ev.groupBy("in_lab_date", "unit_display").agg(
        F.approx_count_distinct("patient_id", 0.01).cast("bigint").alias("patients_estimate"),
        F.count(F.lit(1)).alias("event_rows"),
    )


def _verified(t, config: StudyConfig) -> DataFrame:
    acc = accepted_status_filter(t.code_value, config).selectExpr("code_value AS __acc")
    pr = t.perform_result.join(acc, F.col("result_status_cd") == F.col("__acc"), "left_semi")
    return pr.join(t.lab_result.select("result_id", "task_assay_cd"), "result_id")


def assay_value_quantiles(spark: SparkSession, tables_dir: str,
                          config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of accepted numeric results per assay."""
    t = load_tables(spark, tables_dir)
    v = _verified(t, config).where("result_value_numeric IS NOT NULL").select(
        "task_assay_cd", F.col("result_value_numeric").cast("double").alias("v")
    )
    q = v.groupBy("task_assay_cd").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("v", [0.05, 0.5, 0.95], 10000).alias("__q"),
    )
    return q.select("task_assay_cd", "values", F.col("__q")[0].alias("p05"),
                    F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p95"))


def _first_arrival_dates(t, config: StudyConfig) -> DataFrame:
    """Local date of the earliest arrival of each result id."""
    return (
        t.events.where("in_lab_dt_tm IS NOT NULL AND result_id IS NOT NULL")
        .groupBy("result_id").agg(F.min("in_lab_dt_tm").alias("__first"))
        .select("result_id",
                F.expr(f"to_date({utc_to_local_sql('__first', config.zone)})").alias("in_lab_date"))
    )


def daily_assay_stats(spark: SparkSession, tables_dir: str,
                      config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted performances and their numeric spread per local arrival day and assay."""
    t = load_tables(spark, tables_dir)
    v = _verified(t, config).join(_first_arrival_dates(t, config), "result_id")
    return v.groupBy("in_lab_date", "task_assay_cd").agg(
        F.count(F.lit(1)).alias("performances"),
        F.count("result_value_numeric").alias("numeric_count"),
        F.min("result_value_numeric").alias("min_value"),
        F.max("result_value_numeric").alias("max_value"),
        # exact decimal sum over the count (16 decimals) before the one rounding to double
        F.expr("CAST(sum(result_value_numeric) / CAST(count(result_value_numeric) AS DECIMAL(10,0))"
               " AS DOUBLE)").alias("mean_value"),
    )


def result_status_breakdown(spark: SparkSession, tables_dir: str,
                            config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Performances per local arrival day and status meaning."""
    t = load_tables(spark, tables_dir)
    pr = t.perform_result.select("result_id", "result_status_cd").join(
        t.lab_result.select("result_id"), "result_id"
    ).join(_first_arrival_dates(t, config), "result_id")
    pr = attach_meaning(pr, "result_status_cd", "status_meaning", t.code_value)
    return pr.groupBy("in_lab_date", "status_meaning").agg(
        F.count(F.lit(1)).alias("performances")
    )
