"""Reference SQL (DuckDB) for the report jobs at their default parameters."""

from __future__ import annotations

from specimatch.config import DEFAULT_AS_OF
from specimatch.functions.timewindow import report_window
from specimatch.plans.duck_fragments import CBC_COLS, MICRO_COLS, REPORT_COLS, extract_ctes

_W = report_window(DEFAULT_AS_OF)
_CTES = extract_ctes(_W.start, _W.end, _W.as_of)

CBC_EXTRACT_SQL = _CTES + f"SELECT {CBC_COLS} FROM cbc"
MICRO_EXTRACT_SQL = _CTES + f"SELECT {MICRO_COLS} FROM micro"
ENROLLMENT_REPORT_SQL = _CTES + f"SELECT {REPORT_COLS} FROM report"
ENROLLMENT_REPORT_RANGE_SQL = (
    extract_ctes("2024-01-01 00:00:00", "2024-03-31 23:59:59", "2024-03-31 23:59:59")
    + f"SELECT {REPORT_COLS} FROM report"
)

_REPORT_ORDER = (
    "patient_name ASC NULLS FIRST, cbc_raw_accession ASC NULLS FIRST, mrn ASC NULLS FIRST, "
    "cbc_date_time_in_lab ASC NULLS FIRST, cbc_order_procedure ASC NULLS FIRST, "
    "pt_location ASC NULLS FIRST, cbc_activity_type ASC NULLS FIRST, assay ASC NULLS FIRST, "
    "cbc_result ASC NULLS FIRST, reference_low ASC NULLS FIRST, reference_high ASC NULLS FIRST, "
    "micro_raw_accession ASC NULLS FIRST, micro_date_time_in_lab ASC NULLS FIRST, "
    "micro_order_procedure ASC NULLS FIRST, micro_activity_type ASC NULLS FIRST"
)
_TIME_COLS = {"cbc_date_time_in_lab", "micro_date_time_in_lab"}
_COLS = [c.strip() for c in REPORT_COLS.split(",")]


def _text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if c in _TIME_COLS else c


def _csv(c: str) -> str:
    t = _text(c)
    return (f"coalesce(CASE WHEN regexp_matches({t}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({t}, '\"', '\"\"') || '\"' ELSE {t} END, '')")


def _html(c: str) -> str:
    t = _text(c)
    esc = f"replace(replace(replace({t}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    return f"'<td>' || coalesce({esc}, 'None') || '</td>'"


REPORT_CSV_EXPORT_SQL = _CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY {_REPORT_ORDER}) AS BIGINT) AS record_no,
  {" || ',' || ".join(_csv(c) for c in _COLS)} AS record
FROM report
"""

REPORT_HTML_DIGEST_SQL = _CTES + f""",
numbered AS (
  SELECT row_number() OVER (ORDER BY {_REPORT_ORDER}) - 1 AS i,
    {" || ".join(_html(c) for c in _COLS)} AS cells FROM report)
SELECT '<table><tr><th></th>' || {" || ".join(f"'<th>{c}</th>'" for c in _COLS)} || '</tr>'
  || coalesce(string_agg('<tr><th>' || CAST(i AS VARCHAR) || '</th>' || cells || '</tr>', ''
     ORDER BY i), '') || '</table>' AS html, count(*) AS rows
FROM numbered
"""
