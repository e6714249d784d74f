"""Expected results, worked out by hand, for one day in a made-up lab.

The early run takes local arrivals from 04:00 to 10:35:59, the late run those from 10:00 to 23:59:59.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from specimatch.plans import audit_jobs, backfill_jobs, cohort_jobs, coverage_jobs, identity_jobs, lookup_jobs, report
from specimatch.plans import result_jobs, study_jobs
from tests.made_up import CORRECTED, LONG_AGO, OTHER_UNIT, OUTSIDE, PERFORMED, URINE_CULTURE, Lab, at

EARLY, LATE = datetime(2024, 1, 15, 10, 35, 59), datetime(2024, 1, 15, 23, 59, 59)


@pytest.fixture(scope="module")
def lab():
    lab = Lab()
    lab.ada = lab.person("ADA", "A1")  # found by the early run; her result is corrected after it
    lab.corrected = lab.cbc(lab.ada, "C1", "15 14:00", "7")
    lab.perform(lab.corrected, "6.5", "15 16:00", CORRECTED)
    lab.micro(lab.ada, "M1", "15 15:00")
    bob = lab.person("BOB", "B1")  # his tests fall into different windows
    lab.cbc(bob, "C2", "15 14:00")
    lab.micro(bob, "M2", "15 17:00")
    cyd = lab.person("CYD", "C1")  # tested in two units
    lab.cbc(cyd, "C3", "15 17:00")
    lab.micro(lab.visit(cyd[0], OTHER_UNIT), "M3", "15 17:30")
    lab.doe, lab.other_doe = lab.person("DOE"), lab.person("DOE")  # namesakes without a number
    lab.cbc(lab.doe, "C4", "15 18:00")
    lab.micro(lab.other_doe, "M4", "15 18:30")
    lab.eve = lab.person("EVE")  # gets a new number; her blood count is loaded two days later
    lab.alias(lab.eve[0], "E1", LONG_AGO, at("15 20:00"))
    lab.alias(lab.eve[0], "E2", at("15 20:00"), None)
    lab.cbc(lab.eve, "C5", "15 19:00", loaded="17 12:00")
    lab.micro(lab.eve, "M5", "15 19:30")
    lab.micro(lab.eve, "M6", "15 20:00", URINE_CULTURE)
    fay = lab.person("FAY", "F1")  # one copy of her event is in time, another is late
    result = lab.cbc(fay, "C6", "15 19:00")
    lab.event(fay, "C6", "15 19:00", lab.rows["lab_result"][-1][2], result, loaded="20 12:00")
    lab.cbc(lab.person("GUS", "G1"), "C7", "15 18:00", status=PERFORMED)
    lab.cbc(lab.person("HAL", "H1", OUTSIDE), "C8", "15 18:00")
    lab.cbc(lab.person("IDA", "I1"), "C9", "15 18:00", range_id=77)
    return lab


@pytest.fixture(scope="module")
def folder(spark, lab, tmp_path_factory):
    return lab.write(spark, str(tmp_path_factory.mktemp("lab")))


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_one_copy_loaded_in_time_is_enough(spark, folder):
    assert rows(backfill_jobs.late_verification_loss(spark, folder)) == [(date(2024, 1, 15), 7, 1)]


def test_rows_that_no_run_delivered(spark, folder):
    late = backfill_jobs.late_enrollment_catch_up(spark, folder)
    assert rows(late, "patient_name", "mrn", "cbc_result", "micro_accession_nbr", "available_at") == [
        ("ADA", "A1", "6.50", "M1", datetime(2024, 1, 15, 11)), ("EVE", "E2", "7.00", "M5", datetime(2024, 1, 17, 7)),
        ("EVE", "E2", "7.00", "M6", datetime(2024, 1, 17, 7))]


def test_refresh_log(spark, folder):
    moments = [datetime(2024, 1, 15, 15, 30), datetime(2024, 1, 16), datetime(2024, 1, 22)]
    assert rows(backfill_jobs.backfill_refresh(spark, folder, moments=moments)) == [
        (moments[0], EARLY, 0, 1), (moments[1], EARLY, 1, 2), (moments[1], LATE, 0, 1), (moments[2], LATE, 1, 3)]


def test_requests_and_accrual(spark, folder):
    requests = study_jobs.specimen_request_list(spark, folder)
    assert rows(requests, "run_as_of", "patient_name", "cbc_accession_nbr", "wbc", "micro_orders", "micro_accessions") == [
        (EARLY, "ADA", "C1", ["6.50", "7.00"], ["Blood Culture"], ["M1"]),
        (LATE, "DOE", "C4", ["7.00"], ["Blood Culture"], ["M4"]),
        (LATE, "EVE", "C5", ["7.00"], ["Blood Culture", "Urine Culture"], ["M5", "M6"])]
    accrual = {r[0]: r[1:] for r in rows(study_jobs.enrollment_accrual(spark, folder))}
    assert len(accrual) == 91 and accrual[date(2024, 1, 14)] == (0, 0, 0, 0)
    assert accrual[date(2024, 1, 15)] == (3, 3, 3, 3) and accrual[date(2024, 3, 31)] == (0, 0, 3, 3)


def test_patients_that_the_report_misses(spark, folder, lab):
    assert rows(backfill_jobs.window_gap_misses(spark, folder)) == [
        (date(2024, 1, 15), "BOB", "B1", "Unit A", datetime(2024, 1, 15, 9), datetime(2024, 1, 15, 12))]
    assert rows(cohort_jobs.cross_unit_misses(spark, folder)) == [("CYD", "C1", ["Unit A"], ["Unit B"])]
    assert rows(cohort_jobs.namesake_match_risk(spark, folder)) == [("DOE", None, "Unit A", lab.doe[0], lab.other_doe[0])]


def test_losses_by_reason(spark, folder):
    assert rows(coverage_jobs.report_row_losses(spark, folder)) == sorted([
        (EARLY, "CBC", "kept", 2), (EARLY, "MICRO", "kept", 1), (LATE, "CBC", "kept", 5), (LATE, "CBC", "no_range", 1),
        (LATE, "CBC", "not_verified", 1), (LATE, "CBC", "unit", 1), (LATE, "MICRO", "kept", 6)], key=repr)


def test_cutoffs(spark, folder):
    found = {r[0]: r[1:] for r in rows(coverage_jobs.report_cutoff_comparison(spark, folder))}
    assert {c: (unit, n, missed) for c, (unit, n, missed, _) in found.items()} == {
        "10:05:00": ("Unit A", 3, 1), "10:36:00": ("Unit A", 3, 1), "13:36:00": ("Unit A", 4, 0)}
    # ADA waits from 10:00 for the early run, DOE from 13:30 and EVE from 14:30 for the late one.
    assert found["10:05:00"][3] == pytest.approx((4 + 59 / 60 + 629 + 59 / 60 + 569 + 59 / 60) / 3)


def test_numbers_over_time(spark, folder, lab):
    held = [r for r in rows(identity_jobs.mrn_timeline(spark, folder)) if r[0] == lab.eve[0]]
    assert held == [(lab.eve[0], "E1", LONG_AGO, at("15 20:00")), (lab.eve[0], "E2", at("15 20:00"), None)]
    events = lookup_jobs.event_mrn_at_arrival(spark, folder)
    assert events.count() == len(lab.rows["um_charge_event_st"])
    assert rows(events.where(f"patient_id = {lab.eve[0]}"), "accession_nbr", "mrn") == [("C5", "E1"), ("M5", "E1"), ("M6", "E2")]


def test_corrections(spark, folder, lab):
    assert rows(audit_jobs.corrected_result_history(spark, folder)) == [(lab.corrected, 2, 2, ["VERIFIED", "CORRECTED"], 2)]
    counts = result_jobs.cell_counts_at_micro_order(spark, folder)
    ada = [r[1:] for r in rows(counts) if r[0] == lab.ada[0]]
    assert ada == [("M1", at("15 15:00"), Decimal("6.500000"), at("15 14:00"), None, None)]


def test_digest_is_the_same_in_any_pieces(spark, folder, out_dir, monkeypatch):
    whole = report.report_html_digest(spark, folder, output_dir=out_dir).first()
    monkeypatch.setattr(report, "ROWS_PER_PIECE", 2)
    assert report.report_html_digest(spark, folder, output_dir=out_dir).first() == whole and whole["rows"] == 3
