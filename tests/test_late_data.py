"""Stored reports follow the tables when rows are loaded late, corrected or removed."""

import os
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from specimatch.config import DEFAULT_CONFIG
from specimatch.operators.extracts import REPORT_COLUMNS
from specimatch.operators.runs import twice_daily
from specimatch.plans import backfill_jobs, study_jobs
from specimatch.sources.schemas import SCHEMAS
from specimatch.sources.tables import LabTables, read_table
from tests.compare import rows_of_spark

STORED = [backfill_jobs.daily_enrollment_backfill, backfill_jobs.backfill_run_summary,
          backfill_jobs.enrollment_ledger_upsert, backfill_jobs.window_overlap_repeats, backfill_jobs.window_gap_misses,
          backfill_jobs.specimen_age_at_match, study_jobs.enrollment_accrual, study_jobs.specimen_request_list]


def write(df, folder, name, mode="append"):
    df.write.mode(mode).parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def growing(spark, sf001, out_dir):
    """A copy of the tables without the events and performances loaded after January."""
    for name in SCHEMAS:
        df = read_table(spark, sf001, name)
        late = "updt_dt_tm >= '2024-02-01'" if name in ("um_charge_event_st", "perform_result") else "false"
        write(df.where(f"NOT ({late})"), out_dir, name)
    return out_dir


def results(spark, tables, out):
    return {job.__name__: sorted(map(repr, rows_of_spark(job(spark, tables, output_dir=out)))) for job in STORED}


def test_refreshes_equal_backfills_of_what_was_known(spark, odd, out_dir):
    tables = LabTables.load(spark, odd)
    rows = backfill_jobs.backfill_rows(spark, odd, DEFAULT_CONFIG, out_dir)
    log = backfill_jobs.backfill_refresh(spark, odd, output_dir=out_dir).collect()
    for moment in (datetime(2024, 1, 22), datetime(2024, 3, 4)):
        known = f"updt_dt_tm <= '{moment}'"
        cut = replace(tables, events=tables.events.where(known), perform_result=tables.perform_result.where(known))
        fresh = backfill_jobs.schedule_report_wide(cut, twice_daily()).select("run_as_of", *REPORT_COLUMNS).collect()
        stored = backfill_jobs.rows_known_at(rows, moment).select("run_as_of", *REPORT_COLUMNS).collect()
        assert sorted(map(repr, stored)) == sorted(map(repr, fresh))
        after = {}
        for r in sorted(log, key=lambda r: r["refreshed_at"]):
            if r["refreshed_at"] <= moment:
                assert r["rows_after"] > r["rows_before"] == after.get(r["run_as_of"], 0)
                after[r["run_as_of"]] = r["rows_after"]
        assert after == Counter(r["run_as_of"] for r in fresh)


def test_late_rows_reach_every_stored_report(spark, sf001, growing):
    out = os.path.join(growing, "out")
    before = backfill_jobs.enrollment_ledger_upsert(spark, growing, output_dir=out).count()
    store = backfill_jobs.refresh_backfill(spark, growing, output_dir=out)
    old = store.versions()
    for name in ("um_charge_event_st", "perform_result"):
        write(read_table(spark, sf001, name).where("updt_dt_tm >= '2024-02-01'"), growing, name)
    after = results(spark, growing, out)
    fresh = results(spark, growing, os.path.join(growing, "fresh"))
    assert after == fresh and len(after["enrollment_ledger_upsert"]) > before
    # Nothing that arrived in the first days was loaded after January, so these stay as they were.
    kept = [d for d, version in store.versions().items() if version == old[d]]
    assert 5 <= len(kept) < 31 and max(kept).isoformat() < "2024-02-01"


def test_a_removed_patient_leaves_the_stored_reports(spark, growing):
    out = os.path.join(growing, "out")
    rows = backfill_jobs.daily_enrollment_backfill(spark, growing, output_dir=out)
    name = rows.where("patient_name IS NOT NULL").first()["patient_name"]
    people = read_table(spark, growing, "person")
    rest = spark.createDataFrame(people.where(people["name_full_formatted"] != name).collect(), people.schema)
    write(rest, growing, "person", "overwrite")
    left = backfill_jobs.daily_enrollment_backfill(spark, growing, output_dir=out)
    assert left.where(left["patient_name"] == name).count() == 0 < left.count()
