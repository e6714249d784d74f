"""Declared schemas of the ten source tables.

Ids and codes are ``bigint`` (most exceed 2^31); stored date-times are
``timestamp_ntz`` holding UTC; measurements are ``decimal(18,6)``.  Reading
with these schemas means an empty input keeps its types and a file with a
drifting type fails loudly instead of being inferred differently.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()
DEC = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PERSON = _schema(
    ("person_id", L), ("name_full_formatted", S), ("birth_dt_tm", TS), ("updt_dt_tm", TS)
)
PERSON_ALIAS = _schema(
    ("person_alias_id", L), ("person_id", L), ("alias_type", S), ("alias", S),
    ("beg_effective_dt_tm", TS), ("end_effective_dt_tm", TS),
)
ENCOUNTER = _schema(
    ("encntr_id", L), ("person_id", L), ("loc_nurse_unit_cd", L), ("loc_facility_cd", L),
    ("reg_dt_tm", TS), ("disch_dt_tm", TS),
)
CHARGE_EVENT = _schema(
    ("result_id", L), ("encntr_id", L), ("patient_id", L), ("accession_nbr", S),
    ("in_lab_dt_tm", TS), ("catalog_cd", L), ("activity_type_cd", L),
    ("patient_fac_cd", L), ("updt_dt_tm", TS),
)
LAB_RESULT = _schema(("result_id", L), ("task_assay_cd", L), ("catalog_cd", L))
PERFORM_RESULT = _schema(
    ("perform_result_id", L), ("result_id", L), ("result_status_cd", L),
    ("result_type_cd", L), ("reference_range_factor_id", L), ("service_resource_cd", L),
    ("long_text_id", L), ("result_value_alpha", S), ("result_value_numeric", DEC),
    ("result_value_dt_tm", TS), ("ascii_text", S), ("result_code_set_cd", L),
    ("perform_dt_tm", TS), ("updt_dt_tm", TS),
)
LONG_TEXT = _schema(("long_text_id", L), ("long_text", S))
CODE_VALUE = _schema(
    ("code_value", L), ("code_set", I), ("cdf_meaning", S), ("display", S), ("active_ind", I)
)
REFERENCE_RANGE = _schema(
    ("reference_range_factor_id", L), ("normal_ind", I), ("normal_low", DEC),
    ("normal_high", DEC), ("service_resource_cd", L), ("task_assay_cd", L),
)
RESULT_FORMAT = _schema(("service_resource_cd", L), ("task_assay_cd", L), ("decimals", I))

SCHEMAS: dict[str, T.StructType] = {
    "person": PERSON,
    "person_alias": PERSON_ALIAS,
    "encounter": ENCOUNTER,
    "um_charge_event_st": CHARGE_EVENT,
    "lab_result": LAB_RESULT,
    "perform_result": PERFORM_RESULT,
    "long_text": LONG_TEXT,
    "code_value": CODE_VALUE,
    "reference_range_factor": REFERENCE_RANGE,
    "result_format": RESULT_FORMAT,
}

EVENT_COLUMNS: tuple[str, ...] = tuple(CHARGE_EVENT.fieldNames())
