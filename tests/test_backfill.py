"""Backfill and ledger: resumable, idempotent, equal to one-run-at-a-time results."""

import os

from pyspark.sql import functions as F

from specimatch.plans import backfill_jobs, report
from specimatch.operators.extracts import REPORT_COLUMNS


def newest_file(path):
    return max(os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs)


def test_backfill_resumes_without_rewriting(spark, odd, out_dir):
    store = backfill_jobs.refresh_backfill(spark, odd, output_dir=out_dir, chunk_days=31)
    versions, stamp = store.versions(), newest_file(store.path)
    assert len(versions) == 91 and len(set(versions.values())) == 3
    backfill_jobs.refresh_backfill(spark, odd, output_dir=out_dir, chunk_days=31)
    assert store.versions() == versions and newest_file(store.path) == stamp


def test_backfill_run_equals_single_run(spark, odd, out_dir):
    rows = backfill_jobs.daily_enrollment_backfill(spark, odd, output_dir=out_dir)
    for as_of in ("2024-01-15 10:35:59", "2024-02-20 23:59:59"):
        one = report.enrollment_report(spark, odd, as_of, output_dir=out_dir)
        got = rows.where(F.col("run_as_of") == F.lit(as_of).cast("timestamp_ntz")).drop("run_as_of")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(
            map(tuple, one.collect()), key=repr)


def test_summary_lists_every_run(spark, odd, out_dir):
    summary = backfill_jobs.backfill_run_summary(spark, odd, output_dir=out_dir)
    assert summary.count() == 182


def test_ledger_is_idempotent(spark, odd, out_dir):
    first = backfill_jobs.enrollment_ledger_upsert(spark, odd, output_dir=out_dir, days_per_merge=20)
    rows1 = sorted(map(tuple, first.collect()), key=repr)
    again = backfill_jobs.enrollment_ledger_upsert(spark, odd, output_dir=out_dir)
    assert sorted(map(tuple, again.collect()), key=repr) == rows1
    assert first.select(*REPORT_COLUMNS).distinct().count() == first.count()


def test_ledger_does_not_depend_on_session_zone(spark, odd, out_dir):
    import tempfile

    base = sorted(map(tuple, backfill_jobs.enrollment_ledger_upsert(
        spark, odd, output_dir=out_dir).collect()), key=repr)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        other = backfill_jobs.enrollment_ledger_upsert(
            spark, odd, output_dir=tempfile.mkdtemp(prefix="specimatch-zone-"))
        got = sorted(map(tuple, other.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == base
