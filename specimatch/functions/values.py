"""Rendering of result values, range bounds and accession numbers.

Helpers build Spark SQL expression text over column names and return one
``Column`` (``F.expr``), which keeps plans compact and the expressions inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored numbers have this many decimals; a longer format appends zeros.
STORED_DECIMALS = 6


def sql_list(codes) -> str:
    return ", ".join(str(int(c)) for c in codes)


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def blank_to_null_sql(value: str) -> str:
    return f"nullif({value}, '')"


def blank_to_null(value: str) -> Column:
    """The empty string counts as NULL, as in the lab database."""
    return F.expr(blank_to_null_sql(value))


def trim_to_null(value: str) -> Column:
    """Strip spaces at both ends; a blank result is NULL."""
    return F.expr(f"nullif(trim({value}), '')")


def format_decimal_sql(value: str, decimals: str) -> str:
    """Exact decimal to display text with a per-row number of decimals.

    Rounds halves away from zero, writes exactly ``decimals`` digits after the
    point (none for 0) and no thousands separator.  ``round`` needs a literal
    scale, so there is one branch per scale.
    """
    branches = " ".join(
        f"WHEN {d} THEN CAST(CAST(round({value}, {d}) AS DECIMAL(38,{d})) AS STRING)"
        for d in range(STORED_DECIMALS + 1)
    )
    longest = f"CAST(CAST({value} AS DECIMAL(38,{STORED_DECIMALS})) AS STRING)"
    return (f"(CASE {decimals} {branches} ELSE CASE WHEN {decimals} > {STORED_DECIMALS} "
            f"THEN concat({longest}, repeat('0', {decimals} - {STORED_DECIMALS})) END END)")


def format_decimal(value: str, decimals: str) -> Column:
    return F.expr(format_decimal_sql(value, decimals))


def format_accession_sql(raw: str) -> str:
    """Trimmed accession; 18 digits are grouped 5-4-3-6 with hyphens; '' is NULL."""
    t = f"trim({raw})"
    grouped = (f"concat_ws('-', substring({t}, 1, 5), substring({t}, 6, 4), "
               f"substring({t}, 10, 3), substring({t}, 13, 6))")
    return f"nullif(CASE WHEN {t} RLIKE '^[0-9]{{18}}\\\\z' THEN {grouped} ELSE {t} END, '')"


def format_accession(raw: str) -> Column:
    return F.expr(format_accession_sql(raw))


def shown_low_sql(normal_ind: str, low_text: str) -> str:
    """The low bound is shown for indicator 1 (low) and 3 (both)."""
    return f"(CASE WHEN {normal_ind} IN (1, 3) THEN {low_text} END)"


def shown_high_sql(normal_ind: str, high_text: str) -> str:
    """The high bound is shown for indicator 2 (high) and 3 (both)."""
    return f"(CASE WHEN {normal_ind} IN (2, 3) THEN {high_text} END)"


def render_result_sql(
    tag: str, alpha: str, numeric_text: str, long_text_id: str, plain_text: str,
    value_local: str, ascii_text: str, coded_display: str,
) -> str:
    """The shown result, chosen by the result type tag.

    '1' narrative; '2' alpha; '3'/'8' formatted number; '4' alpha and/or
    narrative (alpha with a non-space character and a text id gives
    'alpha - text', a missing text counting as empty); '6' local date; '7'
    text; '9' coded answer; '11' local date and time; anything else is NULL.
    Empty strings are NULL throughout.
    """
    a = f"nullif({alpha}, '')"
    has_text = f"coalesce({long_text_id} > 0, false)"
    visible = f"coalesce(length(trim({a})) > 0, false)"
    tag4 = (f"CASE WHEN {has_text} AND {visible} THEN concat({a}, ' - ', coalesce({plain_text}, '')) "
            f"WHEN {has_text} THEN {plain_text} ELSE {a} END")
    v = f"CAST({value_local} AS STRING)"
    return (
        f"nullif(CASE {tag} WHEN '1' THEN {plain_text} WHEN '2' THEN {a} "
        f"WHEN '3' THEN trim({numeric_text}) WHEN '8' THEN trim({numeric_text}) "
        f"WHEN '4' THEN {tag4} WHEN '6' THEN substring({v}, 1, 10) WHEN '7' THEN {ascii_text} "
        f"WHEN '9' THEN {coded_display} WHEN '11' THEN substring({v}, 1, 19) END, '')"
    )
