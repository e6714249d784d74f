"""Reference SQL (DuckDB) for what the report leaves out."""

from __future__ import annotations

from specimatch.config import DEFAULT_CONFIG as C
from specimatch.plans.backfill_jobs_sql import EARLY, LATE
from specimatch.plans.duck_fragments import codes, daily_runs_cte, extract_ctes, to_utc

REPORT_ROW_LOSSES_SQL = f"""WITH {daily_runs_cte([EARLY, LATE])},
verified AS (SELECT * FROM perform_result WHERE result_status_cd IN (SELECT code_value FROM code_value
  WHERE code_set = 1901 AND cdf_meaning IN ('VERIFIED', 'AUTOVERIFIED', 'CORRECTED'))),
seen AS (SELECT r.run_as_of, e.*, e.catalog_cd IN ({codes(C.cbc_orders)}) AS is_cbc
  FROM um_charge_event_st e JOIN runs r ON e.in_lab_dt_tm BETWEEN r.start_utc AND r.end_utc
  WHERE e.catalog_cd IN ({codes(C.study_orders)}))
SELECT run_as_of, CASE WHEN is_cbc THEN 'CBC' ELSE 'MICRO' END AS test_type,
  CASE WHEN patient_fac_cd NOT IN ({codes(C.facilities)}) THEN 'facility'
    WHEN encntr_id NOT IN (SELECT encntr_id FROM encounter) THEN 'no_encounter'
    WHEN encntr_id NOT IN (SELECT encntr_id FROM encounter WHERE loc_nurse_unit_cd IN ({codes(C.units)})) THEN 'unit'
    WHEN patient_id NOT IN (SELECT person_id FROM person) THEN 'no_person'
    WHEN NOT is_cbc THEN 'kept' WHEN result_id IS NULL THEN 'no_result_id'
    WHEN result_id NOT IN (SELECT result_id FROM lab_result) THEN 'no_result'
    WHEN result_id IN (SELECT result_id FROM lab_result WHERE task_assay_cd NOT IN ({codes(C.assays)})) THEN 'assay'
    WHEN result_id NOT IN (SELECT result_id FROM verified) THEN 'not_verified'
    WHEN result_id NOT IN (SELECT result_id FROM verified JOIN reference_range_factor USING (reference_range_factor_id))
      THEN 'no_range' ELSE 'kept' END AS reason, count(*) AS event_rows
FROM seen GROUP BY ALL
"""

# Early runs before each cutoff, the late run and the whole day, all with the MRN of the day's end.
_DAY_END = to_utc("d + TIME '23:59:59'")
_RUNS = f"""days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)),
slots(run_kind, s, e) AS (VALUES ('10:05:00', TIME '04:00:00', TIME '10:04:59'), ('10:36:00', TIME '04:00:00', TIME '10:35:59'),
  ('13:36:00', TIME '04:00:00', TIME '13:35:59'), ('late', TIME '10:00:00', TIME '23:59:59'),
  ('day', TIME '04:00:00', TIME '23:59:59')),
runs AS (SELECT run_kind, d + e AS run_as_of, {to_utc('d + s')} AS start_utc, {to_utc('d + e')} AS end_utc,
  {_DAY_END} AS run_at_utc FROM days, slots)"""

REPORT_CUTOFF_COMPARISON_SQL = extract_ctes(runs_cte=_RUNS) + """,
arrivals AS (SELECT run_kind, run_as_of, patient_name, mrn, pt_location, cbc_accession_nbr,
    greatest(min(cbc_date_time_in_lab), min(micro_date_time_in_lab)) AS ready FROM report GROUP BY ALL),
specimens AS (SELECT run_kind, run_as_of, row(CAST(run_as_of AS DATE), patient_name, mrn, pt_location, cbc_accession_nbr) AS specimen,
    pt_location, epoch_us(run_as_of - ready) / 60000000.0 AS wait FROM arrivals),
cutoffs(cutoff) AS (VALUES ('10:05:00'), ('10:36:00'), ('13:36:00')),
first_runs AS (SELECT cutoff, specimen, arg_min(wait, run_as_of) AS wait
  FROM specimens JOIN cutoffs ON run_kind IN (cutoff, 'late') GROUP BY ALL),
waits AS (SELECT c.cutoff, s.pt_location, f.wait FROM specimens s CROSS JOIN cutoffs c
  LEFT JOIN first_runs f ON f.cutoff = c.cutoff AND f.specimen IS NOT DISTINCT FROM s.specimen WHERE s.run_kind = 'day')
SELECT cutoff, pt_location, count(wait) AS found, count(*) - count(wait) AS missed, avg(wait) AS mean_wait_minutes
FROM waits GROUP BY ALL
"""
