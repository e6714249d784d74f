"""Reference SQL (DuckDB) for the exact audit jobs at default parameters."""

from __future__ import annotations

from specimatch.config import DEFAULT_AS_OF, DEFAULT_CONFIG as C
from specimatch.plans.audit_jobs import CHECKED_CODES, study_lists
from specimatch.plans.duck_fragments import lit, mrn_cte, to_local, utc_bound
from specimatch.plans.lookup_jobs_sql import ACCEPTED_CODES_CTE, EVENT_COLS, RENDERED_CTE

ORPHAN_EVENT_AUDIT_SQL = """
WITH f AS (
  SELECT e.result_id,
    NOT EXISTS (SELECT 1 FROM encounter x WHERE x.encntr_id = e.encntr_id) AS no_encounter,
    NOT EXISTS (SELECT 1 FROM person x WHERE x.person_id = e.patient_id) AS no_person,
    e.result_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM lab_result x WHERE x.result_id = e.result_id) AS no_result,
    EXISTS (SELECT 1 FROM lab_result x WHERE x.result_id = e.result_id) AND NOT EXISTS (
      SELECT 1 FROM perform_result x WHERE x.result_id = e.result_id) AS no_performance
  FROM um_charge_event_st e)
SELECT 'no_encounter' AS reason, count(*) FILTER (WHERE no_encounter) AS event_rows FROM f
UNION ALL SELECT 'no_person', count(*) FILTER (WHERE no_person) FROM f
UNION ALL SELECT 'no_result', count(*) FILTER (WHERE no_result) FROM f
UNION ALL SELECT 'no_performance', count(*) FILTER (WHERE no_performance) FROM f
"""

UNKNOWN_CODE_AUDIT_SQL = (
    "WITH used AS ("
    + " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS code FROM {table}"
        for table, cols in CHECKED_CODES for col in cols
    )
    + ")\nSELECT table_name, column_name, code, count(*) AS rows FROM used "
    "WHERE code IS NOT NULL AND code <> 0 "
    "AND code NOT IN (SELECT code_value FROM code_value) GROUP BY ALL"
)

MISSING_REFERENCE_RANGE_AUDIT_SQL = """
SELECT r.task_assay_cd,
  CASE WHEN pr.reference_range_factor_id IS NULL THEN 'null_id' ELSE 'no_row' END AS reason,
  count(*) AS performances
FROM perform_result pr JOIN lab_result r ON r.result_id = pr.result_id
WHERE pr.reference_range_factor_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM reference_range_factor f
  WHERE f.reference_range_factor_id = pr.reference_range_factor_id)
GROUP BY ALL
"""

DUPLICATE_EVENT_AUDIT_SQL = """
SELECT result_id, encntr_id, patient_id, accession_nbr, in_lab_dt_tm, catalog_cd,
  activity_type_cd, patient_fac_cd, updt_dt_tm, count(*) AS copies
FROM um_charge_event_st GROUP BY ALL HAVING count(*) > 1
"""

CORRECTED_RESULT_HISTORY_SQL = f"""
WITH {RENDERED_CTE}, {ACCEPTED_CODES_CTE},
rows AS (
  SELECT rd.result_id, rd.perform_result_id, rd.perform_dt_tm, rd.rendered,
    rd.result_status_cd IN (SELECT code_value FROM accepted) AS ok, cv.cdf_meaning AS meaning
  FROM rendered rd LEFT JOIN code_value cv ON cv.code_value = rd.result_status_cd)
SELECT result_id, count(*) AS performances, count(*) FILTER (WHERE ok) AS accepted,
  list(meaning ORDER BY perform_dt_tm ASC NULLS LAST, perform_result_id) AS statuses,
  count(DISTINCT rendered) FILTER (WHERE ok) AS rendered_values
FROM rows GROUP BY result_id HAVING count(*) >= 2
"""

_AT = utc_bound(DEFAULT_AS_OF)
MRN_OVERLAP_AUDIT_SQL = f"""
WITH {mrn_cte(_AT)},
c AS (SELECT person_id, alias FROM person_alias
      WHERE alias_type = 'MRN' AND alias IS NOT NULL AND beg_effective_dt_tm <= {_AT}
        AND (end_effective_dt_tm IS NULL OR end_effective_dt_tm > {_AT}))
SELECT c.person_id, count(DISTINCT c.alias) AS candidates, any_value(m.mrn) AS chosen,
  list_sort(list(DISTINCT c.alias)) AS aliases
FROM c JOIN person p ON p.person_id = c.person_id LEFT JOIN mrn m ON m.person_id = c.person_id
GROUP BY c.person_id HAVING count(DISTINCT c.alias) >= 2
"""

ACCESSION_PATIENT_CONFLICTS_SQL = """
SELECT trim(accession_nbr, ' ') AS accession, count(DISTINCT patient_id) AS patients,
  list_sort(list(DISTINCT patient_id)) AS patient_ids, count(*) AS event_rows
FROM um_charge_event_st
WHERE accession_nbr IS NOT NULL AND trim(accession_nbr, ' ') <> ''
GROUP BY 1 HAVING count(DISTINCT patient_id) >= 2
"""


def _lists_values() -> str:
    return ", ".join(f"({lit(n)}, {c})" for n, c in study_lists(C))


ALLOW_LIST_VALIDATION_SQL = f"""
SELECT l.list_name, CAST(l.code AS BIGINT) AS code, cv.code_value IS NOT NULL AS present,
  cv.code_set, cv.display, cv.active_ind
FROM (VALUES {_lists_values()}) AS l(list_name, code)
LEFT JOIN code_value cv ON cv.code_value = l.code
"""

QUARANTINE_BAD_EVENTS_SQL = f"""
WITH r AS (
  SELECT {EVENT_COLS}, list_filter([
    CASE WHEN e.in_lab_dt_tm IS NULL THEN 'no_arrival' END,
    CASE WHEN e.accession_nbr IS NULL OR trim(e.accession_nbr, ' ') = '' THEN 'no_accession' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM encounter x WHERE x.encntr_id = e.encntr_id)
         THEN 'no_encounter' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM person x WHERE x.person_id = e.patient_id)
         THEN 'no_person' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM code_value x WHERE x.code_value = e.catalog_cd)
         THEN 'unknown_order' END], lambda x: x IS NOT NULL) AS reasons
  FROM um_charge_event_st e)
SELECT * FROM r WHERE len(reasons) > 0
"""

_UNIT_DAY = f"""
WITH ev AS (
  SELECT CAST({to_local('e.in_lab_dt_tm')} AS DATE) AS in_lab_date, cv.display AS unit_display,
    e.patient_id, nullif(trim(e.accession_nbr, ' '), '') AS accession
  FROM um_charge_event_st e JOIN encounter enc ON enc.encntr_id = e.encntr_id
  LEFT JOIN code_value cv ON cv.code_value = enc.loc_nurse_unit_cd
  WHERE e.in_lab_dt_tm IS NOT NULL)
"""

UNIT_DAILY_LAB_CENSUS_SQL = _UNIT_DAY + """
SELECT in_lab_date, unit_display, count(DISTINCT patient_id) AS patients,
  count(DISTINCT accession) AS accessions, count(*) AS event_rows
FROM ev GROUP BY ALL
"""

_FIRST = f"""first AS (
  SELECT result_id, CAST({to_local('min(in_lab_dt_tm)')} AS DATE) AS in_lab_date
  FROM um_charge_event_st WHERE in_lab_dt_tm IS NOT NULL AND result_id IS NOT NULL
  GROUP BY result_id)"""

DAILY_ASSAY_STATS_SQL = f"""
WITH {ACCEPTED_CODES_CTE}, {_FIRST}
SELECT f.in_lab_date, r.task_assay_cd, count(*) AS performances,
  count(pr.result_value_numeric) AS numeric_count, min(pr.result_value_numeric) AS min_value,
  max(pr.result_value_numeric) AS max_value,
  CAST(avg(pr.result_value_numeric) AS DOUBLE) AS mean_value
FROM perform_result pr JOIN lab_result r ON r.result_id = pr.result_id
JOIN first f ON f.result_id = pr.result_id
WHERE pr.result_status_cd IN (SELECT code_value FROM accepted)
GROUP BY ALL
"""

RESULT_STATUS_BREAKDOWN_SQL = f"""
WITH {_FIRST}
SELECT f.in_lab_date, cv.cdf_meaning AS status_meaning, count(*) AS performances
FROM perform_result pr JOIN lab_result r ON r.result_id = pr.result_id
JOIN first f ON f.result_id = pr.result_id
LEFT JOIN code_value cv ON cv.code_value = pr.result_status_cd
GROUP BY ALL
"""

PATIENT_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT a.person_id, a.alias_type, trim(a.alias, ' ') AS k
  FROM person_alias a JOIN person p ON p.person_id = a.person_id
  WHERE a.alias IS NOT NULL AND trim(a.alias, ' ') <> ''),
hubs AS (SELECT alias_type, k, min(person_id) AS hub FROM links GROUP BY ALL),
e AS (SELECT l.person_id AS a, h.hub AS b FROM links l JOIN hubs h
      ON h.alias_type = l.alias_type AND h.k = l.k WHERE l.person_id <> h.hub),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(a, b) AS (SELECT a, b FROM u UNION SELECT r.a, u.b FROM reach r JOIN u ON r.b = u.a),
comp AS (SELECT a AS person_id, least(a, min(b)) AS cluster_id FROM reach GROUP BY a),
c AS (SELECT p.person_id, coalesce(comp.cluster_id, p.person_id) AS cluster_id
      FROM person p LEFT JOIN comp ON comp.person_id = p.person_id)
SELECT person_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""
