"""A hand-written extract in which each patient exercises one rule of the report.

All names, codes and accessions below are made up for the test.
"""

from datetime import datetime, time

import pytest

from specimatch.config import StudyConfig
from specimatch.operators.cohort import match_wide, public_report
from specimatch.operators.extracts import cbc_extract_wide, micro_extract_wide
from specimatch.operators.runs import SingleRun, assign_single_run
from specimatch.sources import schemas
from specimatch.sources.sinks import csv_record
from specimatch.sources.tables import LabTables

CONFIG = StudyConfig(
    units=tuple(range(100, 108)), cbc_orders=(201, 202), micro_orders=(301, 302),
    assays=(0, 701, 702), facilities=(0, 601), cutoff=time(10, 36),
)
AS_OF = "2024-01-15 09:00:00"  # window 04:00-09:00 local = 09:00-14:00 UTC


def ts(h, m=0, s=0):
    return datetime(2024, 1, 15, h, m, s)


def build(spark):
    people, aliases, encs, events, results, perfs = [], [], [], [], [], []
    rid = [1000]

    def add_cbc(p, enc, acc, at, assay=701, status=801, rr=3, fac=601, value="7.25"):
        rid[0] += 1
        events.append((rid[0], enc, p, acc, at, 201, 501, fac, at))
        results.append((rid[0], assay, 201))
        perfs.append((rid[0] * 10, rid[0], status, 903, rr, 1, 0, None, value, None, None, None,
                      at, at))

    def add_micro(p, enc, acc, at, order=301, fac=601):
        events.append((None, enc, p, acc, at, order, 502, fac, at))

    for p in range(1, 16):
        people.append((p, f"Name{p}", None, ts(0)))
        if p != 4:
            aliases.append((p * 10, p, "MRN", f"M{p}", datetime(2020, 1, 1), datetime(2100, 1, 1)))
        unit = 108 if p == 11 else 100
        encs.append((p * 100, p, unit, None, ts(0), None))
        fac = {9: 699, 10: None}.get(p, 601)
        cbc_at = {5: ts(8, 59, 59), 6: ts(14)}.get(p, ts(10))
        micro_at = ts(9) if p == 6 else ts(11)
        status = {7: 804, 14: 805}.get(p, 801)
        assay = {10: None, 15: 799}.get(p, 701)
        rr = 6 if p == 8 else 3
        add_cbc(p, p * 100, f"C{p}", cbc_at, assay=assay, status=status, rr=rr, fac=fac)
        if p == 1:
            add_cbc(p, p * 100, "C1", ts(10), assay=702)
        if p == 12:
            perfs.append((rid[0] * 10 + 1, rid[0], 803, 903, 3, 1, 0, None, "8.0", None, None, None,
                          ts(10), ts(10)))
        if p == 2:
            continue
        micro_enc = p * 100
        if p in (3, 13):
            micro_enc = p * 100 + 1
            encs.append((micro_enc, p, 101 if p == 3 else 100, None, ts(0), None))
        add_micro(p, micro_enc, f"U{p}", micro_at, fac=fac)
        if p == 1:
            add_micro(p, micro_enc, "V1", micro_at, order=302)
            add_micro(p, micro_enc, f"U{p}", micro_at)  # the same event stored twice
    codes = (
        [(100 + i, 1, None, f"Unit {100 + i}", 1) for i in range(10)]
        + [(201, 2, None, "CBC", 1), (202, 2, None, "CBC Diff", 1), (301, 2, None, "Blood Culture", 1),
           (302, 2, None, "Urine Culture", 1), (501, 3, None, "Hematology", 1), (502, 3, None, "Micro", 1),
           (701, 4, None, "WBC", 1), (702, 4, None, "Abs Neut", 1), (799, 4, None, "Platelets", 1)]
        + [(801 + i, 1901, m, m, 1) for i, m in enumerate(
            ["VERIFIED", "AUTOVERIFIED", "CORRECTED", "PERFORMED"])]
        + [(805, 5, "VERIFIED", "VERIFIED", 1)]
        + [(901 + i, 6, str(i + 1), f"type {i + 1}", 1) for i in range(11)]
    )
    ranges = [(i, None if i == 5 else i, i + 1.25, i + 10.75, 1, 701) for i in range(6)]

    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    from decimal import Decimal

    perfs = [p[:8] + (Decimal(p[8]),) + p[9:] for p in perfs]
    ranges = [(a, b, Decimal(str(c)), Decimal(str(d)), e, f) for a, b, c, d, e, f in ranges]
    return LabTables(
        person=df(people, schemas.PERSON),
        person_alias=df(aliases, schemas.PERSON_ALIAS),
        encounter=df(encs, schemas.ENCOUNTER),
        events=df(events, schemas.CHARGE_EVENT),
        lab_result=df(results, schemas.LAB_RESULT),
        perform_result=df(perfs, schemas.PERFORM_RESULT),
        long_text=df([], schemas.LONG_TEXT),
        code_value=df(codes, schemas.CODE_VALUE),
        reference_range=df(ranges, schemas.REFERENCE_RANGE),
        result_format=df([(1, 701, 1), (1, 702, 2), (2, 701, 0)], schemas.RESULT_FORMAT),
    )


@pytest.fixture(scope="module")
def golden(spark):
    t = build(spark)
    tagged = assign_single_run(t.events, SingleRun.at(AS_OF, CONFIG), CONFIG.zone)
    cbc = cbc_extract_wide(tagged, t, CONFIG)
    micro = micro_extract_wide(tagged, t, CONFIG)
    return cbc, micro, public_report(match_wide(cbc, micro, CONFIG))


def test_counts(golden):
    cbc, micro, rep = golden
    assert cbc.count() == 10
    assert micro.count() == 13
    assert rep.count() == 10


def test_rows_per_patient(golden):
    _, _, rep = golden
    per = {r.patient_name: r["count"] for r in rep.groupBy("patient_name").count().collect()}
    assert per == {"Name1": 4, "Name4": 1, "Name6": 1, "Name10": 1, "Name12": 2, "Name13": 1}


def test_patient_13_as_csv(golden):
    _, _, rep = golden
    row = rep.where("patient_name = 'Name13'")
    text = row.select(csv_record(row, rep.columns).alias("r")).first().r
    assert text == ("Name13,C13,M13,2024-01-15 05:00:00,CBC,Unit 100,Hematology,WBC,7.3,4.3,13.8,"
                    "U13,2024-01-15 06:00:00,Blood Culture,Micro")


def test_null_mrn_matches_null_mrn(golden):
    _, _, rep = golden
    assert rep.where("patient_name = 'Name4' AND mrn IS NULL").count() == 1
