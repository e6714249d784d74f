"""The parameterised window scan on a small made-up event table."""

import os
from datetime import datetime

from specimatch.plans.lookup_jobs import window_event_scan
from specimatch.sources.schemas import CHARGE_EVENT


def test_bounds_are_inclusive_to_the_microsecond(spark, out_dir):
    # made-up events; local 2024-01-15 04:00:00-05:00:00 is 09:00:00-10:00:00 UTC
    rows = [
        (1, 10, 100, "A", datetime(2024, 1, 15, 9, 0, 0), 1, 1, 1, datetime(2024, 1, 15)),
        (2, 10, 100, "B", datetime(2024, 1, 15, 10, 0, 0), 1, 1, 1, datetime(2024, 1, 15)),
        (3, 10, 100, "C", datetime(2024, 1, 15, 10, 0, 0, 500000), 1, 1, 1, datetime(2024, 1, 15)),
        (4, 10, 100, "D", datetime(2024, 1, 15, 8, 59, 59, 999999), 1, 1, 1, datetime(2024, 1, 15)),
        (5, 10, 100, "E", None, 1, 1, 1, datetime(2024, 1, 15)),
        (2, 10, 100, "B", datetime(2024, 1, 15, 10, 0, 0), 1, 1, 1, datetime(2024, 1, 15)),
    ]
    spark.createDataFrame(rows, CHARGE_EVENT).write.parquet(
        os.path.join(out_dir, "um_charge_event_st.parquet"))
    got = window_event_scan(spark, out_dir, "2024-01-15 04:00:00", "2024-01-15 05:00:00")
    assert sorted(r.result_id for r in got.collect()) == [1, 2, 2]
    empty = window_event_scan(spark, out_dir, "2024-01-15 05:00:00", "2024-01-15 04:00:00")
    assert empty.count() == 0


def test_event_audits_on_made_up_rows(spark, out_dir):
    from specimatch.plans.audit_jobs import accession_patient_conflicts, duplicate_event_audit
    from specimatch.plans.lookup_jobs import accession_format

    t = datetime(2024, 1, 15, 9, 0, 0)
    # made-up events: padded and empty accessions, NULLs, and a row stored three times
    rows = [
        (None, 10, 100, " 001012024015004512", t, 1, None, None, t),
        (None, 10, 100, " 001012024015004512", t, 1, None, None, t),
        (None, 10, 100, " 001012024015004512", t, 1, None, None, t),
        (7, 11, 101, "001012024015004512 ", t, 1, 2, 0, t),
        (8, 12, 102, "   ", t, 1, 2, 0, t),
        (9, 12, 102, None, None, 1, 2, 0, t),
        (9, 13, 103, None, None, 1, 2, 0, t),
    ]
    spark.createDataFrame(rows, CHARGE_EVENT).write.parquet(
        os.path.join(out_dir, "um_charge_event_st.parquet"))
    dups = duplicate_event_audit(spark, out_dir).collect()
    assert [(r.accession_nbr, r.copies) for r in dups] == [(" 001012024015004512", 3)]
    conflicts = accession_patient_conflicts(spark, out_dir).collect()
    assert [(r.accession, r.patients, list(r.patient_ids), r.event_rows) for r in conflicts] == [
        ("001012024015004512", 2, [100, 101], 4)]
    shown = {r.accession_nbr: r.accession_display for r in accession_format(spark, out_dir).collect()}
    assert shown == {" 001012024015004512": "00101-2024-015-004512",
                     "001012024015004512 ": "00101-2024-015-004512", "   ": None, None: None}
