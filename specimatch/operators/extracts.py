"""CBC and micro extracts of one or many report runs.

Both extracts start from run-tagged events (see ``runs``), keep the study
orders at allowed facilities, and inner-join the encounter (study unit) and
the person.  The CBC side adds the result, every accepted performance and its
reference range, and renders value and bounds.  Rows are then de-duplicated on
the grouping keys of the report - person id, name, raw accession, local
arrival and codes - before the MRN and display lookups, so the lookups run
once per output row and visibly equal rows may remain (person ids differ).

The *wide* frames keep ``run_as_of``, ``person_id``, the raw accession and the
moment a row was known beside the public columns; ``public_*`` projects and sorts
them.  A row is known once all rows joined for it are loaded; of rows that are
equal on the grouping keys the first to be known counts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.functions.timewindow import utc_to_local_sql
from specimatch.functions.values import (
    format_decimal_sql,
    render_result_sql,
    shown_high_sql,
    shown_low_sql,
)
from specimatch.operators.filters import (
    accepted_performances,
    assay_allowed_sql,
    family_sql,
    study_order_events,
    study_unit_encounters,
)
from specimatch.operators.lookups import (
    attach_accession_display,
    attach_decimals,
    attach_display,
    attach_meaning,
    attach_plain_text,
    mrn_at_unique_rows,
)
from specimatch.operators.runs import RUN_AS_OF, RUN_AT_UTC, prune_dates
from specimatch.sources.tables import LabTables

CBC_COLUMNS: tuple[str, ...] = (
    "patient_name", "cbc_accession_nbr", "mrn", "cbc_date_time_in_lab", "cbc_order_procedure",
    "pt_location", "cbc_activity_type", "assay", "cbc_result", "reference_low", "reference_high",
)
MICRO_COLUMNS: tuple[str, ...] = (
    "patient_name", "micro_accession_nbr", "mrn", "micro_date_time_in_lab",
    "micro_order_procedure", "pt_location", "micro_activity_type",
)
REPORT_COLUMNS: tuple[str, ...] = CBC_COLUMNS + (
    "micro_accession_nbr", "micro_date_time_in_lab", "micro_order_procedure",
    "micro_activity_type",
)
# Sort keys: the output columns in order, the raw accession in place of its display.
CBC_SORT: tuple[str, ...] = tuple(
    "cbc_raw_accession" if c == "cbc_accession_nbr" else c for c in CBC_COLUMNS
)
MICRO_SORT: tuple[str, ...] = tuple(
    "micro_raw_accession" if c == "micro_accession_nbr" else c for c in MICRO_COLUMNS
)


def study_events(tagged: DataFrame, tables: LabTables, config: StudyConfig = DEFAULT_CONFIG,
                 orders: tuple[int, ...] | None = None) -> DataFrame:
    """Run-tagged events of study orders joined to a study-unit encounter and a person."""
    ev = study_order_events(tagged, orders or config.study_orders, config)
    enc = study_unit_encounters(tables.encounter, config)
    per = tables.person.selectExpr("person_id", "name_full_formatted AS patient_name")
    return (
        ev.join(enc, "encntr_id")
        .join(per, F.expr("patient_id = person_id"))
        .withColumn("family", F.expr(family_sql("catalog_cd", config)))
    )


def render_performances(
    df: DataFrame, tables: LabTables, config: StudyConfig = DEFAULT_CONFIG,
    assay_col: str = "task_assay_cd", out_col: str = "rendered",
) -> DataFrame:
    """Add ``type_tag``, ``numeric_text`` and the shown result ``out_col`` to performance rows."""
    df = attach_meaning(df, "result_type_cd", "type_tag", tables.code_value)
    df = attach_decimals(df, "service_resource_cd", assay_col, "decimals", tables.result_format,
                         config)
    df = attach_plain_text(df, "long_text_id", "__plain", tables.long_text)
    df = attach_display(df, "result_code_set_cd", "__coded", tables.code_value)
    df = df.withColumn("numeric_text",
                       F.expr(format_decimal_sql("result_value_numeric", "decimals")))
    shown = render_result_sql(
        "type_tag", "result_value_alpha", "numeric_text", "long_text_id", "__plain",
        utc_to_local_sql("result_value_dt_tm", config.zone), "ascii_text", "__coded",
    )
    return df.withColumn(out_col, F.expr(shown)).drop("__plain", "__coded")


def range_bounds(df: DataFrame, tables: LabTables, config: StudyConfig = DEFAULT_CONFIG,
                 resource_col: str = "service_resource_cd", assay_col: str = "task_assay_cd"
                 ) -> DataFrame:
    """Add the shown ``reference_low``/``reference_high`` of range rows."""
    df = attach_decimals(df, resource_col, assay_col, "__rr_dec", tables.result_format, config)
    return df.withColumns(
        {
            "reference_low": F.expr(
                shown_low_sql("normal_ind", format_decimal_sql("normal_low", "__rr_dec"))),
            "reference_high": F.expr(
                shown_high_sql("normal_ind", format_decimal_sql("normal_high", "__rr_dec"))),
        }
    ).drop("__rr_dec")


def results_between(tables: LabTables, start_local, end_local, zone: str) -> LabTables:
    """The tables with ingested results cut to the arrival dates between two local times."""
    return replace(tables, lab_result=prune_dates(tables.lab_result, start_local, end_local, zone),
                   perform_result=prune_dates(tables.perform_result, start_local, end_local, zone))


def cbc_performance_rows(tagged: DataFrame, tables: LabTables,
                         config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (run, event, accepted performance) that passes every CBC filter."""
    ev = study_events(tagged, tables, config, config.cbc_orders)
    return result_rows(ev, tables.lab_result.where(assay_allowed_sql("task_assay_cd", config)), tables, config)


def result_rows(events: DataFrame, lab_result: DataFrame, tables: LabTables,
                config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per event and accepted performance of its result, rendered with its reference range."""
    ev = events.withColumnRenamed("updt_dt_tm", "event_updt_dt_tm")
    by = ["result_id"]
    if "in_lab_date" in lab_result.columns:  # ingested: a result lies under each arrival date
        by.append("in_lab_date")
        ev = ev.withColumn("in_lab_date", F.expr("CAST(in_lab_dt_tm AS DATE)"))
    res = lab_result.select(*by, "task_assay_cd")
    pr = accepted_performances(tables.perform_result, tables.code_value, config).selectExpr(
        "perform_result_id", *by, "result_type_cd", "reference_range_factor_id",
        "service_resource_cd", "long_text_id", "result_value_alpha", "result_value_numeric",
        "result_value_dt_tm", "ascii_text", "result_code_set_cd",
        "updt_dt_tm AS perform_updt_dt_tm",
    )
    rrf = tables.reference_range.selectExpr(
        "reference_range_factor_id", "normal_ind", "normal_low", "normal_high",
        "service_resource_cd AS range_resource_cd", "task_assay_cd AS range_assay_cd",
    )
    rows = ev.join(res, by).join(pr, by).join(rrf, "reference_range_factor_id")
    rows = render_performances(rows, tables, config, out_col="cbc_result")
    rows = range_bounds(rows, tables, config, "range_resource_cd", "range_assay_cd")
    rows = attach_display(rows, "task_assay_cd", "assay", tables.code_value)
    return rows.withColumn("in_lab_local", F.expr(utc_to_local_sql("in_lab_dt_tm", config.zone)))


def _first_known(rows: DataFrame, prefix: str) -> DataFrame:
    """The distinct rows and the UTC moment ``<prefix>_known_at`` at which each was first known."""
    keys = [c for c in rows.columns if c != "known_at"]
    return rows.groupBy(*keys).agg(F.min("known_at").alias(f"{prefix}_known_at"))


def _finish(keys: DataFrame, tables: LabTables, prefix: str) -> DataFrame:
    """MRN at the run time, displays and accession form for de-duplicated rows."""
    df = mrn_at_unique_rows(keys, "person_id", RUN_AT_UTC, tables.person_alias)
    df = attach_display(df, "catalog_cd", f"{prefix}_order_procedure", tables.code_value)
    df = attach_display(df, "loc_nurse_unit_cd", "pt_location", tables.code_value)
    df = attach_display(df, "activity_type_cd", f"{prefix}_activity_type", tables.code_value)
    return attach_accession_display(df, f"{prefix}_raw_accession", f"{prefix}_accession_nbr")


def cbc_extract_wide(tagged: DataFrame, tables: LabTables,
                     config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return unique_cbc(cbc_performance_rows(tagged, tables, config), tables)


def unique_cbc(rows: DataFrame, tables: LabTables) -> DataFrame:
    """The wide CBC extract of run-tagged ``result_rows``."""
    keys = rows.selectExpr(
        RUN_AS_OF, RUN_AT_UTC, "person_id", "patient_name", "accession_nbr AS cbc_raw_accession",
        "in_lab_local AS cbc_date_time_in_lab", "catalog_cd", "loc_nurse_unit_cd",
        "activity_type_cd", "assay", "cbc_result", "reference_low", "reference_high",
        "greatest(event_updt_dt_tm, perform_updt_dt_tm) AS known_at",
    )
    return _finish(_first_known(keys, "cbc"), tables, "cbc")


def micro_extract_wide(tagged: DataFrame, tables: LabTables,
                       config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    return unique_micro(study_events(tagged, tables, config, config.micro_orders), tables, config)


def unique_micro(events: DataFrame, tables: LabTables, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The wide micro extract of run-tagged events joined to encounter and person."""
    keys = events.selectExpr(
        RUN_AS_OF, RUN_AT_UTC, "person_id", "patient_name", "accession_nbr AS micro_raw_accession",
        f"{utc_to_local_sql('in_lab_dt_tm', config.zone)} AS micro_date_time_in_lab",
        "catalog_cd", "loc_nurse_unit_cd", "activity_type_cd", "updt_dt_tm AS known_at",
    )
    return _finish(_first_known(keys, "micro"), tables, "micro")


def public_cbc(wide: DataFrame, with_run: bool = False) -> DataFrame:
    lead = [RUN_AS_OF] if with_run else []
    return wide.orderBy(*lead, *CBC_SORT).select(*lead, *CBC_COLUMNS)


def public_micro(wide: DataFrame, with_run: bool = False) -> DataFrame:
    lead = [RUN_AS_OF] if with_run else []
    return wide.orderBy(*lead, *MICRO_SORT).select(*lead, *MICRO_COLUMNS)
