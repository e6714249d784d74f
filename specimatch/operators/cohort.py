"""Matching CBC and micro extracts on patient keys, NULL equal to NULL.

The match is an equi-join on ANDed null-safe equalities, so the planner keeps
a hash or sort-merge strategy (no nested loop), and adaptive execution splits
a hot key.  Every CBC row pairs with every micro row of its key: the fan-out
is the report's meaning, not an accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.operators.extracts import CBC_SORT, MICRO_SORT, REPORT_COLUMNS
from specimatch.operators.runs import RUN_AS_OF


def null_safe_keys(left_cols: list[str], right_cols: list[str]) -> Column:
    """AND of ``left <=> right`` over paired column names (names must be distinct)."""
    return F.expr(" AND ".join(f"`{lc}` <=> `{rc}`" for lc, rc in zip(left_cols, right_cols)))


def match_wide(cbc_wide: DataFrame, micro_wide: DataFrame,
               config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pair CBC and micro rows of the same run and keys.

    Output keeps both sides' person ids and raw accessions for audits, and
    ``known_at``, the UTC moment from which both sides were loaded, if they tell it.
    """
    keys = [RUN_AS_OF, *config.match_keys]
    micro = micro_wide.selectExpr(
        *[f"{k} AS __m_{k}" for k in keys], "person_id AS micro_person_id",
        "micro_raw_accession", "micro_accession_nbr", "micro_date_time_in_lab",
        "micro_order_procedure", "micro_activity_type",
        *[c for c in micro_wide.columns if c == "micro_known_at"],
    )
    cbc = cbc_wide.withColumnRenamed("person_id", "cbc_person_id")
    cond = null_safe_keys(keys, [f"__m_{k}" for k in keys])
    matched = cbc.join(micro, cond, "inner").drop(*[f"__m_{k}" for k in keys])
    if not {"cbc_known_at", "micro_known_at"} <= set(matched.columns):
        return matched
    return matched.withColumn("known_at", F.greatest("cbc_known_at", "micro_known_at")).drop("cbc_known_at", "micro_known_at")


def report_sort_keys() -> list[str]:
    """CBC order, then micro order within each CBC row."""
    return list(CBC_SORT) + [c for c in MICRO_SORT if c not in CBC_SORT]


def public_report(matched: DataFrame, with_run: bool = False) -> DataFrame:
    lead = [RUN_AS_OF] if with_run else []
    return matched.orderBy(*lead, *report_sort_keys()).select(*lead, *REPORT_COLUMNS)


def key_presence(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Left rows whose keys do (``left_semi``) or do not (``left_anti``) occur on the right."""
    r = right.selectExpr(*[f"`{k}` AS `__r_{k}`" for k in keys]).distinct()
    return left.join(r, null_safe_keys(keys, [f"__r_{k}" for k in keys]), how)
