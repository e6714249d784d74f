"""Jobs exposing each lookup and rendering rule over whole source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_AS_OF, DEFAULT_CONFIG, StudyConfig
from specimatch.functions.timewindow import (
    date_text,
    datetime_text,
    stamp_text,
    utc_bound_sql,
    utc_to_local_sql,
)
from specimatch.operators.extracts import range_bounds, render_performances
from specimatch.operators.filters import (
    accepted_performances,
    accepted_status_codes as status_codes,
    family_sql,
    facility_allowed_sql,
    in_list_sql,
)
from specimatch.operators.lookups import (
    attach_decimals,
    attach_display,
    attach_meaning,
    mrn_as_of_table,
    mrn_at,
    plain_long_text,
)
from specimatch.functions.values import format_accession, format_decimal
from specimatch.plans.common import load_tables
from specimatch.sources.schemas import EVENT_COLUMNS
from specimatch.sources.tables import read_table

DEFAULT_SCAN_START = "2024-01-15 04:00:00"
DEFAULT_SCAN_END = "2024-01-15 23:59:59"


def code_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lab event with the displays of its order, activity, facility and unit."""
    t = load_tables(spark, tables_dir)
    enc = t.encounter.select(F.col("encntr_id").alias("__enc"), "loc_nurse_unit_cd")
    df = t.events.join(enc, F.col("encntr_id") == F.col("__enc"), "left").drop("__enc")
    df = attach_display(df, "catalog_cd", "order_display", t.code_value)
    df = attach_display(df, "activity_type_cd", "activity_display", t.code_value)
    df = attach_display(df, "patient_fac_cd", "facility_display", t.code_value)
    df = attach_display(df, "loc_nurse_unit_cd", "unit_display", t.code_value)
    return df.select(*EVENT_COLUMNS, "order_display", "activity_display", "facility_display",
                     "unit_display")


def result_type_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type tag (dictionary meaning of the result type) of every performance."""
    t = load_tables(spark, tables_dir)
    df = attach_meaning(t.perform_result.select("perform_result_id", "result_type_cd"),
                        "result_type_cd", "type_tag", t.code_value)
    return df.select("perform_result_id", "type_tag")


def mrn_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
              config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The MRN of every person at one local moment."""
    t = load_tables(spark, tables_dir)
    return mrn_as_of_table(t.person, t.person_alias, utc_bound_sql(as_of, config.zone))


def long_text_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text of every narrative."""
    return plain_long_text(load_tables(spark, tables_dir).long_text)


def accession_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display form of every distinct raw accession (NULL included once)."""
    ev = read_table(spark, tables_dir, "um_charge_event_st").select("accession_nbr").distinct()
    return ev.withColumn("accession_display", format_accession("accession_nbr"))


def _performances_with_assay(t) -> DataFrame:
    return t.perform_result.join(t.lab_result.select("result_id", "task_assay_cd"), "result_id")


def numeric_result_format(spark: SparkSession, tables_dir: str,
                          config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Display text of every numeric result with its analyzer/assay decimals."""
    t = load_tables(spark, tables_dir)
    df = attach_decimals(_performances_with_assay(t).where("result_value_numeric IS NOT NULL"),
                         "service_resource_cd", "task_assay_cd", "decimals", t.result_format, config)
    return df.select("perform_result_id", "decimals",
                     format_decimal("result_value_numeric", "decimals").alias("numeric_text"))


def result_rendering(spark: SparkSession, tables_dir: str,
                     config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The shown result of every performance whose result exists."""
    t = load_tables(spark, tables_dir)
    df = render_performances(_performances_with_assay(t), t, config)
    return df.select("perform_result_id", "type_tag", "rendered")


def reference_range_bounds(spark: SparkSession, tables_dir: str,
                           config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Shown low and high bounds of every reference range."""
    t = load_tables(spark, tables_dir)
    return range_bounds(t.reference_range, t, config).select(
        "reference_range_factor_id", "reference_low", "reference_high"
    )


def verified_results(spark: SparkSession, tables_dir: str,
                     config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every performance with an accepted status, tied to its assay."""
    t = load_tables(spark, tables_dir)
    pr = accepted_performances(t.perform_result, t.code_value, config)
    df = pr.join(t.lab_result.select("result_id", "task_assay_cd"), "result_id")
    df = attach_meaning(df, "result_status_cd", "status_meaning", t.code_value)
    return df.select("perform_result_id", "result_id", "task_assay_cd", "status_meaning")


def accepted_status_codes(spark: SparkSession, tables_dir: str,
                          config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct status codes that count as verified."""
    return status_codes(load_tables(spark, tables_dir).code_value, config)


WINDOW_SCAN_SQL = """
SELECT * FROM {events}
WHERE in_lab_dt_tm BETWEEN convert_timezone(:zone, 'UTC', to_timestamp_ntz(:start_date))
                       AND convert_timezone(:zone, 'UTC', to_timestamp_ntz(:end_date))
"""


def window_event_scan(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_SCAN_START,
                      end_date: str = DEFAULT_SCAN_END, config: StudyConfig = DEFAULT_CONFIG
                      ) -> DataFrame:
    """Raw events between two local bound texts (named SQL parameters), both inclusive."""
    events = read_table(spark, tables_dir, "um_charge_event_st")
    return spark.sql(
        WINDOW_SCAN_SQL,
        args={"start_date": start_date, "end_date": end_date, "zone": config.zone},
        events=events,
    )


def local_time_rendering(spark: SparkSession, tables_dir: str,
                         config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Local wall-clock forms of every arrival."""
    ev = read_table(spark, tables_dir, "um_charge_event_st").where("in_lab_dt_tm IS NOT NULL")
    local = F.expr(utc_to_local_sql("in_lab_dt_tm", config.zone))
    return ev.select("in_lab_dt_tm", local.alias("in_lab_local")).select(
        "in_lab_dt_tm", "in_lab_local",
        date_text(F.col("in_lab_local")).alias("local_date"),
        datetime_text(F.col("in_lab_local")).alias("local_datetime"),
        stamp_text(F.col("in_lab_local")).alias("local_stamp"),
    )


def allow_list_filter(spark: SparkSession, tables_dir: str,
                      config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Study-unit events of study orders at allowed facilities, labelled by family."""
    t = load_tables(spark, tables_dir)
    ev = t.events.where(
        f"{in_list_sql('catalog_cd', config.study_orders)} AND "
        f"{facility_allowed_sql('patient_fac_cd', config)}"
    )
    enc = t.encounter.select(F.col("encntr_id").alias("__enc"), "loc_nurse_unit_cd").where(
        in_list_sql("loc_nurse_unit_cd", config.units)
    )
    return (
        ev.join(enc, F.col("encntr_id") == F.col("__enc"))
        .select(*EVENT_COLUMNS, "loc_nurse_unit_cd",
                F.expr(family_sql("catalog_cd", config)).alias("family"))
    )


def patient_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with both its encounter's unit and its patient's name."""
    t = load_tables(spark, tables_dir)
    enc = t.encounter.select(F.col("encntr_id").alias("__enc"), "loc_nurse_unit_cd")
    per = t.person.select(F.col("person_id").alias("__pid"), "name_full_formatted")
    return (
        t.events.join(enc, F.col("encntr_id") == F.col("__enc"))
        .join(per, F.col("patient_id") == F.col("__pid"))
        .select(*EVENT_COLUMNS, "loc_nurse_unit_cd", "name_full_formatted")
    )


def event_mrn_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arrived event with the patient's MRN valid at the arrival instant."""
    t = load_tables(spark, tables_dir)
    ev = t.events.where("in_lab_dt_tm IS NOT NULL")
    return mrn_at(ev, "patient_id", "in_lab_dt_tm", t.person_alias).select(*EVENT_COLUMNS, "mrn")
