"""Research data without identities, and window jobs on ingested or ready tables."""

import contextlib
import io
import os

from specimatch.plans import report, study_jobs
from specimatch.plans.backfill_jobs import backfill_rows, backfill_run_summary
from specimatch.plans.cohort_jobs import lab_event_ingest, lab_result_ingest
from specimatch.sources.tables import LabTables
from tests.compare import rows_of_spark


def test_study_dataset_links_without_identities(spark, odd, out_dir):
    reported = backfill_rows(spark, odd, study_jobs.DEFAULT_CONFIG, out_dir).select(
        *study_jobs.REPORT_COLUMNS).distinct()
    data = study_jobs.study_dataset(spark, odd, secret="made up for this test", output_dir=out_dir)
    rows = data.collect()
    assert len(rows) == reported.count() > 0
    for column, originals in (("subject_id", ["patient_name", "mrn"]),
                              ("cbc_specimen_id", ["patient_name", "mrn", "cbc_accession_nbr"]),
                              ("micro_specimen_id", ["patient_name", "mrn", "micro_accession_nbr"])):
        assert len({r[column] for r in rows}) == reported.select(*originals).distinct().count()
        assert all(r[column] for r in rows)
    first = {}
    for r in rows:
        first[r["subject_id"]] = min(first.get(r["subject_id"], 10 ** 9), r["cbc_minutes"], r["micro_minutes"])
    assert set(first.values()) == {0}
    again = study_jobs.study_dataset(spark, odd, secret="made up for this test", output_dir=out_dir)
    other = study_jobs.study_dataset(spark, odd, secret="another one", output_dir=out_dir)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))
    assert not {r["subject_id"] for r in other.collect()} & set(first)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        data.explain("extended")
    assert "made up for this test" not in plan.getvalue()


def test_ingested_results_give_the_same_extract_from_fewer_dates(spark, sf0001, out_dir):
    lab_event_ingest(spark, sf0001, output_dir=out_dir)
    lab_result_ingest(spark, sf0001, output_dir=out_dir)
    again = lab_result_ingest(spark, sf0001, output_dir=out_dir)
    assert again.select("perform_result_id", "in_lab_date").distinct().count() == again.count()
    tables = LabTables.load(spark, sf0001, os.path.join(out_dir, "lab_events"),
                            os.path.join(out_dir, "lab_results"))
    pruned = report.cbc_extract(spark, tables)
    plain = report.cbc_extract(spark, sf0001)
    assert sorted(map(repr, rows_of_spark(pruned))) == sorted(map(repr, rows_of_spark(plain)))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        pruned.explain("formatted")
    for table in ("lab_events", "lab_result", "perform_result"):
        scans = [s for s in plan.getvalue().split("\n\n") if "Scan parquet" in s and f"/{table}]" in s]
        assert scans and all("PartitionFilters" in s and "in_lab_date" in s.split("PartitionFilters")[1] for s in scans)


def test_digest_without_row_numbers(spark, odd, out_dir):
    plain = report.report_html_digest(spark, odd, output_dir=out_dir, row_numbers=False).first()["html"]
    numbered = report.report_html_digest(spark, odd, output_dir=out_dir).first()["html"]
    assert "<th>0</th>" in numbered and "<th>0</th>" not in plain
    assert plain.count("<th>") == len(report.REPORT_COLUMNS)


def test_summary_of_chosen_days(spark, odd, out_dir):
    few = backfill_run_summary(spark, odd, output_dir=out_dir, first_day="2024-02-01", last_day="2024-02-03").collect()
    assert len(few) == 6
    every = {repr(r) for r in backfill_run_summary(spark, odd, output_dir=out_dir).collect()}
    assert {repr(r) for r in few} < every and len(every) == 182
