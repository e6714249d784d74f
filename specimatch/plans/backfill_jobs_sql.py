"""Reference SQL (DuckDB) for the multi-run jobs."""

from __future__ import annotations

from specimatch.plans.duck_fragments import REPORT_COLS, daily_runs_cte, extract_ctes, to_local, to_utc

EARLY = ("early", "04:00:00", "10:35:59")
LATE = ("late", "10:00:00", "23:59:59")
WHOLE = ("day", "04:00:00", "23:59:59")

TWICE = extract_ctes(runs_cte=daily_runs_cte([EARLY, LATE]))
DAY = extract_ctes(runs_cte=daily_runs_cte([WHOLE]))
ALL = extract_ctes(runs_cte=daily_runs_cte([EARLY, LATE, WHOLE]))

DAILY_ENROLLMENT_BACKFILL_SQL = TWICE + f"SELECT run_as_of, {REPORT_COLS} FROM report"

BACKFILL_RUN_SUMMARY_SQL = TWICE + """,
per_run AS (SELECT run_as_of, count(*) AS report_rows,
  count(DISTINCT row(patient_name, mrn, pt_location)) AS matched_keys,
  count(DISTINCT cbc_accession_nbr) AS cbc_accessions,
  count(DISTINCT micro_accession_nbr) AS micro_accessions FROM report GROUP BY run_as_of)
SELECT r.run_as_of, coalesce(report_rows, 0) AS report_rows,
  coalesce(matched_keys, 0) AS matched_keys, coalesce(cbc_accessions, 0) AS cbc_accessions,
  coalesce(micro_accessions, 0) AS micro_accessions
FROM runs r LEFT JOIN per_run p ON p.run_as_of = r.run_as_of
"""

ENROLLMENT_LEDGER_UPSERT_SQL = TWICE + f"""
SELECT {REPORT_COLS}, min(run_as_of) AS first_seen_as_of, max(run_as_of) AS last_seen_as_of,
  count(DISTINCT run_as_of) AS runs_seen
FROM report GROUP BY ALL
"""

UNIT_DAILY_MATCH_COUNTS_SQL = DAY + """
SELECT CAST(run_as_of AS DATE) AS report_date, pt_location,
  count(DISTINCT row(patient_name, mrn)) AS matched_keys,
  count(DISTINCT cbc_accession_nbr) AS cbc_accessions,
  count(DISTINCT micro_accession_nbr) AS micro_accessions, count(*) AS report_rows
FROM report GROUP BY ALL
"""

WINDOW_OVERLAP_REPEATS_SQL = TWICE + f"""
SELECT CAST(run_as_of AS DATE) AS run_date, {REPORT_COLS}
FROM report GROUP BY ALL HAVING count(DISTINCT run_as_of) >= 2
"""

WINDOW_GAP_MISSES_SQL = ALL + """,
day_keys AS (
  SELECT CAST(run_as_of AS DATE) AS run_date, patient_name, mrn, pt_location,
    min(cbc_date_time_in_lab) AS cbc_first_in_lab, min(micro_date_time_in_lab) AS micro_first_in_lab
  FROM report WHERE run_kind = 'day' GROUP BY ALL),
run_keys AS (
  SELECT DISTINCT CAST(run_as_of AS DATE) AS run_date, patient_name, mrn, pt_location
  FROM report WHERE run_kind <> 'day')
SELECT d.* FROM day_keys d WHERE NOT EXISTS (
  SELECT 1 FROM run_keys k WHERE k.run_date = d.run_date
    AND k.patient_name IS NOT DISTINCT FROM d.patient_name
    AND k.mrn IS NOT DISTINCT FROM d.mrn AND k.pt_location IS NOT DISTINCT FROM d.pt_location)
"""

SPECIMEN_AGE_AT_MATCH_SQL = TWICE + f""",
g AS (SELECT run_as_of, patient_name, mrn, pt_location, cbc_accession_nbr, micro_accession_nbr,
  min(cbc_date_time_in_lab) AS cbc_in_lab, min(micro_date_time_in_lab) AS micro_in_lab
  FROM report GROUP BY ALL)
SELECT *, CAST(trunc((epoch_us({to_utc('micro_in_lab')}) - epoch_us({to_utc('cbc_in_lab')}))
  / 60000000.0) AS BIGINT) AS minutes_after_cbc FROM g
"""

LATE_VERIFICATION_LOSS_SQL = DAY + """,
p AS (SELECT run_as_of, run_at_utc, perform_result_id,
  greatest(max(perform_updt_dt_tm), min(event_updt_dt_tm)) AS loaded
  FROM cbc_perf GROUP BY ALL)
SELECT CAST(run_as_of AS DATE) AS in_lab_date, count(*) AS total_performances,
  count(*) FILTER (WHERE loaded > run_at_utc) AS late_performances
FROM p GROUP BY 1
"""

UNIT_DAILY_MATCH_RATE_SQL = DAY + """,
p AS (SELECT DISTINCT run_as_of, patient_name, mrn, pt_location FROM cbc),
m AS (SELECT DISTINCT run_as_of, patient_name, mrn, pt_location FROM micro)
SELECT CAST(p.run_as_of AS DATE) AS report_date, p.pt_location, count(*) AS cbc_patients,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM m WHERE m.run_as_of = p.run_as_of
    AND m.patient_name IS NOT DISTINCT FROM p.patient_name AND m.mrn IS NOT DISTINCT FROM p.mrn
    AND m.pt_location IS NOT DISTINCT FROM p.pt_location)) AS matched_patients,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM m WHERE m.run_as_of = p.run_as_of
    AND m.patient_name IS NOT DISTINCT FROM p.patient_name AND m.mrn IS NOT DISTINCT FROM p.mrn
    AND m.pt_location IS NOT DISTINCT FROM p.pt_location)) AS DOUBLE) / count(*) AS match_rate
FROM p GROUP BY ALL
"""

LATE_ENROLLMENT_CATCH_UP_SQL = TWICE + f"""
SELECT {REPORT_COLS}, {to_local('min(known_at)')} AS available_at
FROM report GROUP BY {REPORT_COLS} HAVING NOT bool_or(known_at <= run_at_utc)
"""

BACKFILL_REFRESH_SQL = TWICE + """,
moments AS (SELECT range AS refreshed_at, lead(range) OVER (ORDER BY range) IS NULL AS is_last
  FROM range(TIMESTAMP '2024-01-08', TIMESTAMP '2024-04-23', INTERVAL 7 DAY)),
stored AS (SELECT refreshed_at, run_as_of, count(*) AS rows_after
  FROM moments JOIN report ON known_at <= refreshed_at OR is_last GROUP BY ALL),
steps AS (SELECT *, coalesce(lag(rows_after) OVER (PARTITION BY run_as_of ORDER BY refreshed_at), 0) AS rows_before
  FROM stored)
SELECT refreshed_at, run_as_of, rows_before, rows_after FROM steps WHERE rows_after <> rows_before
"""
