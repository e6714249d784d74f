"""Reference SQL (DuckDB) for the cell counts."""

from __future__ import annotations

from specimatch.config import DEFAULT_CONFIG as C
from specimatch.plans.duck_fragments import codes


def _latest(assay: int, name: str) -> str:
    return f"""{name} AS (SELECT o.patient_id, o.accession_nbr, o.in_lab_dt_tm, c.value, c.at FROM orders o JOIN counts c
    ON c.patient_id = o.patient_id AND c.at <= o.in_lab_dt_tm AND c.task_assay_cd = {assay}
  QUALIFY row_number() OVER (PARTITION BY o.patient_id, o.accession_nbr, o.in_lab_dt_tm
    ORDER BY c.at DESC, c.perform_dt_tm DESC NULLS LAST, c.perform_result_id DESC) = 1)"""


def _same(name: str) -> str:
    return (f"{name}.patient_id = o.patient_id AND {name}.in_lab_dt_tm = o.in_lab_dt_tm "
            f"AND {name}.accession_nbr IS NOT DISTINCT FROM o.accession_nbr")


CELL_COUNTS_AT_MICRO_ORDER_SQL = f"""WITH orders AS (
  SELECT DISTINCT e.patient_id, e.accession_nbr, e.in_lab_dt_tm FROM um_charge_event_st e
  JOIN encounter USING (encntr_id) JOIN person p ON p.person_id = e.patient_id
  WHERE e.in_lab_dt_tm IS NOT NULL AND loc_nurse_unit_cd IN ({codes(C.units)}) AND catalog_cd IN ({codes(C.micro_orders)})
    AND (patient_fac_cd IS NULL OR patient_fac_cd IN ({codes(C.facilities)}))),
counts AS (SELECT e.patient_id, e.in_lab_dt_tm AS at, r.task_assay_cd, p.perform_dt_tm, p.perform_result_id,
    p.result_value_numeric AS value
  FROM um_charge_event_st e JOIN lab_result r USING (result_id) JOIN perform_result p USING (result_id)
  JOIN code_value t ON t.code_value = p.result_type_cd AND t.cdf_meaning IN ('3', '8')
  WHERE p.result_value_numeric IS NOT NULL AND p.result_status_cd IN (SELECT code_value FROM code_value
    WHERE code_set = 1901 AND cdf_meaning IN ('VERIFIED', 'AUTOVERIFIED', 'CORRECTED'))),
{_latest(2750000001, 'w')},
{_latest(2750000002, 'n')}
SELECT o.*, w.value AS wbc, w.at AS wbc_in_lab, n.value AS abs_neut, n.at AS abs_neut_in_lab
FROM orders o LEFT JOIN w ON {_same('w')} LEFT JOIN n ON {_same('n')}
"""
