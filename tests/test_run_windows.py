"""Windows of scheduled runs and discard deadlines against plain Python."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from specimatch.plans.backfill_jobs import report_window_runs
from specimatch.plans.cohort_jobs import pending_cbc_specimens, specimen_discard_deadline
from specimatch.sources.tables import read_table

ZONE, UTC = ZoneInfo("America/New_York"), ZoneInfo("UTC")


def utc(local):
    return local.replace(tzinfo=ZONE).astimezone(UTC).replace(tzinfo=None)


def test_run_windows_across_the_clock_change(spark, sf001):
    arrivals = [r[0] for r in read_table(spark, sf001, "um_charge_event_st").select("in_lab_dt_tm").collect() if r[0]]
    rows = report_window_runs(spark, sf001, "2024-03-09", "2024-03-11").orderBy("run_as_of").collect()
    assert [r["run_as_of"].strftime("%d %H:%M") for r in rows] == [
        f"{d} {t}" for d in ("09", "10", "11") for t in ("10:35", "23:59")]
    for r in rows:
        start, end = utc(r["window_start"]), utc(r["window_end"])
        assert (r["window_start_utc"], r["window_end_utc"]) == (start, end)
        assert r["event_rows"] == sum(start <= a <= end for a in arrivals)


def test_discard_deadlines_in_elapsed_time(spark, sf001):
    as_of = "2024-01-15 23:59:59"
    first = {}
    for r in pending_cbc_specimens(spark, sf001, as_of).collect():
        key = (r["patient_name"], r["mrn"], r["pt_location"], r["cbc_accession_nbr"])
        first[key] = min(first.get(key, r["cbc_date_time_in_lab"]), r["cbc_date_time_in_lab"])
    rows = specimen_discard_deadline(spark, sf001, as_of, retention_hours=6).collect()
    assert {tuple(r[:4]): r["cbc_in_lab"] for r in rows} == first and len(rows) == len(first)
    for r in rows:
        assert r["discard_at"] == r["cbc_in_lab"] + timedelta(hours=6)
        left = r["discard_at"] - datetime.fromisoformat(as_of)
        assert r["minutes_left"] == int(left.total_seconds() / 60)
