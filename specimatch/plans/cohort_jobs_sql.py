"""Reference SQL (DuckDB) for the per-run cohort jobs at default parameters."""

from __future__ import annotations

from specimatch.config import DEFAULT_AS_OF, DEFAULT_CONFIG as C
from specimatch.functions.timewindow import report_window
from specimatch.plans.duck_fragments import CBC_COLS, MICRO_COLS, codes, extract_ctes

_W = report_window(DEFAULT_AS_OF)
RUN = extract_ctes(_W.start, _W.end, _W.as_of)
SPAN = extract_ctes("2024-01-01 00:00:00", "2024-03-31 23:59:59", "2024-03-31 23:59:59")


def same(a: str, b: str, cols=("patient_name", "mrn", "pt_location")) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


ENROLLED_PATIENTS_SQL = RUN + f""",
c AS (SELECT patient_name, mrn, pt_location, count(*) AS cbc_rows,
             min(cbc_date_time_in_lab) AS first_cbc_in_lab FROM cbc GROUP BY ALL),
m AS (SELECT patient_name, mrn, pt_location, count(*) AS micro_rows,
             min(micro_date_time_in_lab) AS first_micro_in_lab FROM micro GROUP BY ALL)
SELECT c.patient_name, c.mrn, c.pt_location, cbc_rows, micro_rows,
       cbc_rows * micro_rows AS report_rows, first_cbc_in_lab, first_micro_in_lab
FROM c JOIN m ON {same('c', 'm')}
"""

PENDING_CBC_SPECIMENS_SQL = RUN + f"""
SELECT {CBC_COLS} FROM cbc c WHERE NOT EXISTS (SELECT 1 FROM micro m WHERE {same('c', 'm')})
"""

MICRO_WITHOUT_CBC_SQL = RUN + f"""
SELECT {MICRO_COLS} FROM micro m WHERE NOT EXISTS (SELECT 1 FROM cbc c WHERE {same('c', 'm')})
"""

CBC_PANEL_COMPLETENESS_SQL = RUN + """,
p AS (SELECT patient_name, mrn, pt_location, cbc_accession_nbr,
  coalesce(list_sort(list(DISTINCT assay) FILTER (WHERE assay IS NOT NULL)), []::VARCHAR[])
    AS assays, count(*) AS results FROM cbc GROUP BY ALL)
SELECT patient_name, mrn, pt_location, cbc_accession_nbr, assays,
  list_contains(assays, 'WBC') AS has_wbc, list_contains(assays, 'Abs Neut') AS has_abs_neut,
  results FROM p
"""


def _exact(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST({col} AS DECIMAL(38,18)) END)")


ABNORMAL_CBC_RESULTS_SQL = RUN + f""",
f AS (SELECT {CBC_COLS}, CASE WHEN {_exact('cbc_result')} < {_exact('reference_low')} THEN 'L'
      WHEN {_exact('cbc_result')} > {_exact('reference_high')} THEN 'H' END AS flag FROM cbc)
SELECT * FROM f WHERE flag IS NOT NULL
"""

DUAL_TEST_PATIENTS_SQL = RUN + f""",
k AS (SELECT b.patient_name, m.mrn, cv.display AS pt_location, b.accession_nbr, b.in_lab_dt_tm,
        CASE WHEN b.catalog_cd IN ({codes(C.cbc_orders)}) THEN 'cbc'
             WHEN b.catalog_cd IN ({codes(C.micro_orders)}) THEN 'micro' END AS fam
      FROM base b LEFT JOIN mrn m ON m.person_id = b.person_id AND m.run_at_utc = b.run_at_utc
      LEFT JOIN code_value cv ON cv.code_value = b.loc_nurse_unit_cd),
c AS (SELECT patient_name, mrn, pt_location,
        count(DISTINCT row(accession_nbr, in_lab_dt_tm)) AS cbc_events
      FROM k WHERE fam = 'cbc' GROUP BY ALL),
mm AS (SELECT patient_name, mrn, pt_location,
        count(DISTINCT row(accession_nbr, in_lab_dt_tm)) AS micro_events
      FROM k WHERE fam = 'micro' GROUP BY ALL)
SELECT c.patient_name, c.mrn, c.pt_location, cbc_events, micro_events
FROM c JOIN mm ON {same('c', 'mm')}
"""

CROSS_UNIT_MISSES_SQL = RUN + f""",
c AS (SELECT DISTINCT patient_name, mrn, pt_location FROM cbc),
m AS (SELECT DISTINCT patient_name, mrn, pt_location FROM micro),
common AS (SELECT DISTINCT c.patient_name, c.mrn FROM c JOIN m ON {same('c', 'm')}),
cl AS (SELECT patient_name, mrn, coalesce(list_sort(list(DISTINCT pt_location) FILTER (
         WHERE pt_location IS NOT NULL)), []::VARCHAR[]) AS cbc_locations FROM c GROUP BY ALL),
ml AS (SELECT patient_name, mrn, coalesce(list_sort(list(DISTINCT pt_location) FILTER (
         WHERE pt_location IS NOT NULL)), []::VARCHAR[]) AS micro_locations FROM m GROUP BY ALL)
SELECT cl.patient_name, cl.mrn, cbc_locations, micro_locations
FROM cl JOIN ml ON {same('cl', 'ml', ('patient_name', 'mrn'))}
WHERE NOT EXISTS (SELECT 1 FROM common x WHERE {same('x', 'cl', ('patient_name', 'mrn'))})
"""

NAMESAKE_MATCH_RISK_SQL = SPAN + """
SELECT DISTINCT patient_name, mrn, pt_location, cbc_person_id, micro_person_id
FROM report WHERE cbc_person_id <> micro_person_id
"""

MICRO_ORDER_VOLUME_BY_UNIT_HOUR_SQL = SPAN + """
SELECT pt_location, date_trunc('hour', micro_date_time_in_lab) AS arrival_hour,
  count(DISTINCT micro_accession_nbr) AS micro_orders,
  count(DISTINCT row(patient_name, mrn)) AS patients
FROM micro GROUP BY ALL
"""

TOP_MICRO_ORDERS_PER_UNIT_SQL = SPAN + """,
n AS (SELECT pt_location, micro_order_procedure, count(DISTINCT micro_accession_nbr) AS orders
      FROM micro GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pt_location
        ORDER BY orders DESC, micro_order_procedure ASC NULLS LAST) AS INTEGER) AS order_rank
      FROM n)
SELECT pt_location, order_rank, micro_order_procedure, orders FROM r WHERE order_rank <= 5
"""

LAB_EVENT_INGEST_SQL = """
SELECT result_id, encntr_id, patient_id, nullif(accession_nbr, '') AS accession_nbr, in_lab_dt_tm,
  catalog_cd, activity_type_cd, patient_fac_cd, updt_dt_tm, CAST(in_lab_dt_tm AS DATE) AS in_lab_date
FROM um_charge_event_st
"""
