"""Reference SQL (DuckDB) for the final results of the streaming jobs."""

from __future__ import annotations

from specimatch.plans.cohort_jobs_sql import MICRO_ORDER_VOLUME_BY_UNIT_HOUR_SQL
from specimatch.plans.duck_fragments import extract_ctes, fmt_accession, to_utc, utc_bound

STREAMING_EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM um_charge_event_st"

STREAMING_MICRO_ARRIVALS_SQL = MICRO_ORDER_VOLUME_BY_UNIT_HOUR_SQL

_MRN_AT = utc_bound("2024-04-01 00:00:00")
_DAY_RUNS = f"""days AS (SELECT CAST(range AS DATE) AS d
  FROM range(DATE '2023-12-01', DATE '2024-05-01', INTERVAL 1 DAY)),
runs AS (SELECT 'day' AS run_kind, d + TIME '23:59:59' AS run_as_of,
  {to_utc("d + TIME '04:00:00'")} AS start_utc, {to_utc("d + TIME '23:59:59'")} AS end_utc,
  {_MRN_AT} AS run_at_utc FROM days)"""

_KEYED = """,
k AS (SELECT b.run_as_of, b.patient_name, m.mrn, cv.display AS pt_location, b.accession_nbr,
        b.in_lab_dt_tm, b.in_lab_local,
        CASE WHEN b.catalog_cd IN (2730000001, 2730000002) THEN 'cbc'
             WHEN b.catalog_cd BETWEEN 2730000101 AND 2730000159 THEN 'micro' END AS fam
      FROM base b LEFT JOIN mrn m ON m.person_id = b.person_id AND m.run_at_utc = b.run_at_utc
      LEFT JOIN code_value cv ON cv.code_value = b.loc_nurse_unit_cd)"""

STREAMING_NEW_MATCH_ALERTS_SQL = extract_ctes(runs_cte=_DAY_RUNS) + _KEYED + """
SELECT CAST(run_as_of AS DATE) AS alert_date, patient_name, mrn, pt_location,
  min(in_lab_local) FILTER (WHERE fam = 'cbc') AS first_cbc_in_lab,
  min(in_lab_local) FILTER (WHERE fam = 'micro') AS first_micro_in_lab
FROM k WHERE fam IS NOT NULL GROUP BY ALL
HAVING min(in_lab_local) FILTER (WHERE fam = 'cbc') IS NOT NULL
   AND min(in_lab_local) FILTER (WHERE fam = 'micro') IS NOT NULL
"""

_ALL_TIME = extract_ctes("1900-01-01 00:00:00", "2100-01-01 00:00:00", "2024-04-01 00:00:00")

STREAMING_ENROLLMENT_MATCH_SQL = _ALL_TIME + _KEYED + f""",
a AS (SELECT patient_name, mrn, pt_location, fam, {fmt_accession('accession_nbr')} AS acc,
        min(in_lab_dt_tm) AS utc, min(in_lab_local) AS loc
      FROM k WHERE fam IS NOT NULL GROUP BY ALL)
SELECT c.patient_name, c.mrn, c.pt_location, c.acc AS cbc_accession_nbr,
  m.acc AS micro_accession_nbr, c.loc AS cbc_in_lab, m.loc AS micro_in_lab
FROM a c JOIN a m
  ON c.patient_name IS NOT DISTINCT FROM m.patient_name AND c.mrn IS NOT DISTINCT FROM m.mrn
 AND c.pt_location IS NOT DISTINCT FROM m.pt_location
WHERE c.fam = 'cbc' AND m.fam = 'micro'
  AND abs(epoch_us(m.utc) - epoch_us(c.utc)) <= CAST(43200000000 AS BIGINT)
"""
