"""Allow-list predicates and the accepted-status semi join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.functions.values import sql_list, sql_str


def in_list_sql(code: str, codes: tuple[int, ...]) -> str:
    """Code is one of the list (Spark turns long lists into a hash set)."""
    return f"{code} IN ({sql_list(codes)})"


def null_or_in_sql(code: str, codes: tuple[int, ...]) -> str:
    """Code is NULL or one of the list."""
    return f"({code} IS NULL OR {code} IN ({sql_list(codes)}))"


def in_list(code: str, codes: tuple[int, ...]) -> Column:
    return F.expr(in_list_sql(code, codes))


def facility_allowed_sql(code: str, config: StudyConfig = DEFAULT_CONFIG) -> str:
    return null_or_in_sql(code, config.facilities)


def assay_allowed_sql(code: str, config: StudyConfig = DEFAULT_CONFIG) -> str:
    return null_or_in_sql(code, config.assays)


def family_sql(catalog_cd: str, config: StudyConfig = DEFAULT_CONFIG) -> str:
    """'cbc' or 'micro' for a study order, else NULL."""
    return (f"CASE WHEN {in_list_sql(catalog_cd, config.cbc_orders)} THEN 'cbc' "
            f"WHEN {in_list_sql(catalog_cd, config.micro_orders)} THEN 'micro' END")


def study_order_events(
    events: DataFrame, orders: tuple[int, ...], config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Events of the given orders at an allowed facility."""
    return events.where(
        f"{in_list_sql('catalog_cd', orders)} AND {facility_allowed_sql('patient_fac_cd', config)}"
    )


def study_unit_encounters(encounter: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Encounters in a study unit, as (encntr_id, loc_nurse_unit_cd)."""
    return encounter.select("encntr_id", "loc_nurse_unit_cd").where(
        in_list_sql("loc_nurse_unit_cd", config.units)
    )


def accepted_status_codes(code_value: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct status codes of the verification code set with an accepted meaning."""
    meanings = ", ".join(sql_str(m) for m in config.accepted_meanings)
    return (
        code_value.where(f"code_set = {int(config.status_code_set)} AND cdf_meaning IN ({meanings})")
        .select("code_value", "cdf_meaning")
        .distinct()
    )


def accepted_status_filter(code_value: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of the accepted statuses; a semi join needs no de-duplication."""
    meanings = ", ".join(sql_str(m) for m in config.accepted_meanings)
    return code_value.where(
        f"code_set = {int(config.status_code_set)} AND cdf_meaning IN ({meanings})"
    )


def accepted_performances(
    perform_result: DataFrame, code_value: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Performances whose status is accepted (uncorrelated IN as a left semi join)."""
    codes = accepted_status_filter(code_value, config).selectExpr("code_value AS __status")
    return perform_result.join(codes, F.expr("result_status_cd = __status"), "left_semi")
