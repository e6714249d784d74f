"""Reference SQL (DuckDB) for the lookup and rendering jobs at default parameters."""

from __future__ import annotations

from specimatch.config import DEFAULT_AS_OF, DEFAULT_CONFIG as C
from specimatch.plans.duck_fragments import (
    codes,
    fmt_accession,
    fmt_decimal,
    lit,
    mrn_cte,
    plain_text,
    render,
    to_local,
    utc_bound,
)

EVENT_COLS = ("e.result_id, e.encntr_id, e.patient_id, e.accession_nbr, e.in_lab_dt_tm, "
              "e.catalog_cd, e.activity_type_cd, e.patient_fac_cd, e.updt_dt_tm")

CODE_DECODE_SQL = f"""
SELECT {EVENT_COLS}, c1.display AS order_display, c2.display AS activity_display,
       c3.display AS facility_display, c4.display AS unit_display
FROM um_charge_event_st e
LEFT JOIN encounter enc ON enc.encntr_id = e.encntr_id
LEFT JOIN code_value c1 ON c1.code_value = e.catalog_cd
LEFT JOIN code_value c2 ON c2.code_value = e.activity_type_cd
LEFT JOIN code_value c3 ON c3.code_value = e.patient_fac_cd
LEFT JOIN code_value c4 ON c4.code_value = enc.loc_nurse_unit_cd
"""

RESULT_TYPE_TAG_SQL = """
SELECT pr.perform_result_id, cv.cdf_meaning AS type_tag
FROM perform_result pr LEFT JOIN code_value cv ON cv.code_value = pr.result_type_cd
"""

MRN_AS_OF_SQL = f"""
WITH {mrn_cte(utc_bound(DEFAULT_AS_OF))}
SELECT p.person_id, m.mrn FROM person p LEFT JOIN mrn m ON m.person_id = p.person_id
"""

LONG_TEXT_PLAIN_SQL = f"""
SELECT long_text_id, {plain_text('long_text')} AS plain_text FROM long_text
"""

ACCESSION_FORMAT_SQL = f"""
SELECT accession_nbr, {fmt_accession('accession_nbr')} AS accession_display
FROM (SELECT DISTINCT accession_nbr FROM um_charge_event_st)
"""

_FMT = """fmt AS (SELECT service_resource_cd, task_assay_cd, max(decimals) AS decimals
        FROM result_format GROUP BY service_resource_cd, task_assay_cd)"""

NUMERIC_RESULT_FORMAT_SQL = f"""
WITH {_FMT}
SELECT pr.perform_result_id, coalesce(f.decimals, 2) AS decimals,
       {fmt_decimal('pr.result_value_numeric', 'coalesce(f.decimals, 2)')} AS numeric_text
FROM perform_result pr JOIN lab_result r ON r.result_id = pr.result_id
LEFT JOIN fmt f ON f.service_resource_cd = pr.service_resource_cd
               AND f.task_assay_cd = r.task_assay_cd
WHERE pr.result_value_numeric IS NOT NULL
"""

RENDERED_CTE = f"""{_FMT},
plain AS (SELECT long_text_id, {plain_text('long_text')} AS plain_text FROM long_text),
rendered AS (
  SELECT pr.*, r.task_assay_cd, tt.cdf_meaning AS type_tag,
    {render('tt.cdf_meaning', 'pr.result_value_alpha',
            fmt_decimal('pr.result_value_numeric', 'coalesce(f.decimals, 2)'),
            'pr.long_text_id', 'lt.plain_text', 'pr.result_value_dt_tm', 'pr.ascii_text',
            'cs.display')} AS rendered
  FROM perform_result pr JOIN lab_result r ON r.result_id = pr.result_id
  LEFT JOIN code_value tt ON tt.code_value = pr.result_type_cd
  LEFT JOIN fmt f ON f.service_resource_cd = pr.service_resource_cd
                 AND f.task_assay_cd = r.task_assay_cd
  LEFT JOIN plain lt ON lt.long_text_id = pr.long_text_id AND pr.long_text_id > 0
  LEFT JOIN code_value cs ON cs.code_value = pr.result_code_set_cd)"""

RESULT_RENDERING_SQL = f"""
WITH {RENDERED_CTE}
SELECT perform_result_id, type_tag, rendered FROM rendered
"""

REFERENCE_RANGE_BOUNDS_SQL = f"""
WITH {_FMT}
SELECT rrf.reference_range_factor_id,
  CASE WHEN rrf.normal_ind IN (1, 3) THEN
    {fmt_decimal('rrf.normal_low', 'coalesce(f.decimals, 2)')} END AS reference_low,
  CASE WHEN rrf.normal_ind IN (2, 3) THEN
    {fmt_decimal('rrf.normal_high', 'coalesce(f.decimals, 2)')} END AS reference_high
FROM reference_range_factor rrf
LEFT JOIN fmt f ON f.service_resource_cd = rrf.service_resource_cd
               AND f.task_assay_cd = rrf.task_assay_cd
"""

ACCEPTED_CODES_CTE = f"""accepted AS (
  SELECT DISTINCT code_value, cdf_meaning FROM code_value
  WHERE code_set = {C.status_code_set}
    AND cdf_meaning IN ({', '.join(lit(m) for m in C.accepted_meanings)}))"""

VERIFIED_CTE = f"""{ACCEPTED_CODES_CTE},
verified AS (
  SELECT pr.perform_result_id, pr.result_id, r.task_assay_cd, cv.cdf_meaning AS status_meaning,
         pr.result_value_numeric
  FROM perform_result pr JOIN lab_result r ON r.result_id = pr.result_id
  LEFT JOIN code_value cv ON cv.code_value = pr.result_status_cd
  WHERE pr.result_status_cd IN (SELECT code_value FROM accepted))"""

VERIFIED_RESULTS_SQL = f"""
WITH {VERIFIED_CTE}
SELECT perform_result_id, result_id, task_assay_cd, status_meaning FROM verified
"""

ACCEPTED_STATUS_CODES_SQL = f"""
WITH {ACCEPTED_CODES_CTE}
SELECT code_value, cdf_meaning FROM accepted
"""

WINDOW_EVENT_SCAN_SQL = f"""
SELECT * FROM um_charge_event_st
WHERE in_lab_dt_tm BETWEEN {utc_bound('2024-01-15 04:00:00')} AND {utc_bound('2024-01-15 23:59:59')}
"""

_LOCAL = to_local("in_lab_dt_tm")
LOCAL_TIME_RENDERING_SQL = f"""
SELECT in_lab_dt_tm, {_LOCAL} AS in_lab_local, strftime({_LOCAL}, '%Y-%m-%d') AS local_date,
       strftime({_LOCAL}, '%Y-%m-%d %H:%M:%S') AS local_datetime,
       strftime({_LOCAL}, '%Y%m%d%H%M%S') AS local_stamp
FROM um_charge_event_st WHERE in_lab_dt_tm IS NOT NULL
"""

ALLOW_LIST_FILTER_SQL = f"""
SELECT {EVENT_COLS}, enc.loc_nurse_unit_cd,
  CASE WHEN e.catalog_cd IN ({codes(C.cbc_orders)}) THEN 'cbc' ELSE 'micro' END AS family
FROM um_charge_event_st e JOIN encounter enc ON enc.encntr_id = e.encntr_id
WHERE enc.loc_nurse_unit_cd IN ({codes(C.units)})
  AND e.catalog_cd IN ({codes(C.study_orders)})
  AND (e.patient_fac_cd IS NULL OR e.patient_fac_cd IN ({codes(C.facilities)}))
"""

PATIENT_EVENTS_SQL = f"""
SELECT {EVENT_COLS}, enc.loc_nurse_unit_cd, p.name_full_formatted
FROM um_charge_event_st e JOIN encounter enc ON enc.encntr_id = e.encntr_id
JOIN person p ON p.person_id = e.patient_id
"""

EVENT_MRN_AT_ARRIVAL_SQL = f"""
WITH best AS (
  SELECT patient_id, in_lab_dt_tm, alias AS mrn FROM (
    SELECT k.patient_id, k.in_lab_dt_tm, a.alias, row_number() OVER (
      PARTITION BY k.patient_id, k.in_lab_dt_tm
      ORDER BY a.beg_effective_dt_tm DESC, a.alias DESC) AS rn
    FROM (SELECT DISTINCT patient_id, in_lab_dt_tm FROM um_charge_event_st
          WHERE in_lab_dt_tm IS NOT NULL) k
    JOIN person_alias a ON a.person_id = k.patient_id
    WHERE a.alias_type = 'MRN' AND a.alias IS NOT NULL
      AND a.beg_effective_dt_tm <= k.in_lab_dt_tm
      AND (a.end_effective_dt_tm IS NULL OR a.end_effective_dt_tm > k.in_lab_dt_tm))
  WHERE rn = 1)
SELECT {EVENT_COLS}, b.mrn FROM um_charge_event_st e
LEFT JOIN best b ON b.patient_id = e.patient_id AND b.in_lab_dt_tm = e.in_lab_dt_tm
WHERE e.in_lab_dt_tm IS NOT NULL
"""
