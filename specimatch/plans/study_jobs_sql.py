"""Reference SQL (DuckDB) for accrual, specimen requests and MRN periods."""

from __future__ import annotations

from specimatch.plans.backfill_jobs_sql import TWICE

ENROLLMENT_ACCRUAL_SQL = TWICE + """,
first_specimens AS (SELECT patient_name, mrn, cbc_accession_nbr, CAST(min(run_as_of) AS DATE) AS d
  FROM report GROUP BY ALL),
first_patients AS (SELECT patient_name, mrn, min(d) AS d FROM first_specimens GROUP BY ALL),
report_days AS (SELECT DISTINCT CAST(run_as_of AS DATE) AS report_date FROM runs)
SELECT report_date,
  (SELECT count(*) FROM first_patients WHERE d = report_date) AS new_patients,
  (SELECT count(cbc_accession_nbr) FROM first_specimens WHERE d = report_date) AS new_specimens,
  (SELECT count(*) FROM first_patients WHERE d <= report_date) AS total_patients,
  (SELECT count(cbc_accession_nbr) FROM first_specimens WHERE d <= report_date) AS total_specimens
FROM report_days
"""


def _values(column: str, condition: str = "true") -> str:
    return (f"coalesce(list_sort(list(DISTINCT {column}) FILTER "
            f"(WHERE {column} IS NOT NULL AND {condition})), [])")


SPECIMEN_REQUEST_LIST_SQL = TWICE + f""",
per_run AS (SELECT run_as_of, patient_name, mrn, pt_location, cbc_accession_nbr,
  min(cbc_date_time_in_lab) AS cbc_in_lab, {_values('cbc_result', "assay = 'WBC'")} AS wbc,
  {_values('cbc_result', "assay = 'Abs Neut'")} AS abs_neut,
  {_values('micro_order_procedure')} AS micro_orders,
  {_values('micro_accession_nbr')} AS micro_accessions
  FROM report GROUP BY run_as_of, patient_name, mrn, pt_location, cbc_accession_nbr)
SELECT r.* FROM per_run r WHERE NOT EXISTS (
  SELECT 1 FROM per_run e WHERE e.run_as_of < r.run_as_of
    AND e.patient_name IS NOT DISTINCT FROM r.patient_name AND e.mrn IS NOT DISTINCT FROM r.mrn
    AND e.pt_location IS NOT DISTINCT FROM r.pt_location
    AND e.cbc_accession_nbr IS NOT DISTINCT FROM r.cbc_accession_nbr
    AND (r.cbc_accession_nbr IS NOT NULL OR CAST(e.run_as_of AS DATE) = CAST(r.run_as_of AS DATE)))
"""

MRN_TIMELINE_SQL = """
WITH a AS (
  SELECT person_id, alias, beg_effective_dt_tm AS b, end_effective_dt_tm AS e FROM person_alias
  WHERE alias_type = 'MRN' AND alias IS NOT NULL AND person_id IN (SELECT person_id FROM person)
    AND (end_effective_dt_tm IS NULL OR end_effective_dt_tm > beg_effective_dt_tm)),
moments AS (SELECT person_id, b AS t FROM a UNION SELECT person_id, e FROM a WHERE e IS NOT NULL),
held AS (
  SELECT m.person_id, m.t, arg_max(alias, row(b, alias)) AS mrn FROM moments m
  LEFT JOIN a ON a.person_id = m.person_id AND b <= t AND (e IS NULL OR e > t) GROUP BY ALL),
steps AS (SELECT *, lag(mrn) OVER (PARTITION BY person_id ORDER BY t) AS before FROM held),
periods AS (
  SELECT person_id, mrn, t AS valid_from, lead(t) OVER (PARTITION BY person_id ORDER BY t) AS valid_to
  FROM steps WHERE mrn IS DISTINCT FROM before)
SELECT * FROM periods WHERE mrn IS NOT NULL
"""

LAB_RESULT_INGEST_SQL = """
WITH arrivals AS (SELECT DISTINCT result_id, CAST(in_lab_dt_tm AS DATE) AS in_lab_date
  FROM um_charge_event_st WHERE in_lab_dt_tm IS NOT NULL)
SELECT p.* REPLACE (nullif(result_value_alpha, '') AS result_value_alpha,
  nullif(ascii_text, '') AS ascii_text), in_lab_date
FROM perform_result p LEFT JOIN arrivals a ON a.result_id = p.result_id
"""
