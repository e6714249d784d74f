"""CSV folder, digest and outbox of a report run, including an empty run and a rerun."""

import glob
import os

from pyspark.sql import functions as F

from specimatch.operators.extracts import REPORT_COLUMNS
from specimatch.plans import report

RANGE_RUN = "2024-01-15 23:59:59"
EMPTY_RUN = "2024-01-15 03:59:59"


def _csv_text(folder):
    files = sorted(glob.glob(os.path.join(folder, "part-*")))
    return "".join(open(f, encoding="utf-8").read() for f in files)


def test_csv_folder_round_trip(spark, sf001, out_dir):
    pub = report.ReportPublication(spark, sf001, RANGE_RUN, output_dir=out_dir)
    folder = pub.write_csv()
    assert folder.endswith("20240115235959")
    text = _csv_text(folder)
    lines = text.split("\n")
    assert lines[0] == ",".join(REPORT_COLUMNS)
    assert text.endswith("\n")
    records = [r.record for r in pub.csv_records().collect()]
    assert lines[1:-1] == records
    nos = [r.record_no for r in pub.csv_records().collect()]
    assert nos == list(range(1, len(records) + 1))
    # parsed back, the records give the report rows as text
    import csv
    import io

    parsed = list(csv.reader(io.StringIO(text)))[1:]

    def as_text(v):
        if v is None:
            return ""
        return v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else str(v)

    expected = [[as_text(v) for v in r] for r in pub.report().collect()]
    assert parsed == expected


def test_rerun_overwrites(spark, sf001, out_dir):
    pub = report.ReportPublication(spark, sf001, RANGE_RUN, output_dir=out_dir)
    pub.publish()
    first = _csv_text(pub.csv_path)
    report.ReportPublication(spark, sf001, RANGE_RUN, output_dir=out_dir).publish()
    assert _csv_text(pub.csv_path) == first
    outbox = spark.read.parquet(pub.outbox_path)
    assert outbox.where(F.col("run_stamp").cast("string") == pub.stamp).count() == 1


def test_empty_report_is_written_and_announced(spark, sf001, out_dir):
    pub = report.ReportPublication(spark, sf001, EMPTY_RUN, output_dir=out_dir).publish()
    assert pub.report().count() == 0
    assert _csv_text(pub.csv_path) == ",".join(REPORT_COLUMNS) + "\n"
    digest = pub.digest().first()
    assert digest.rows == 0
    assert digest.html.startswith("<table><tr><th></th><th>patient_name</th>")
    assert digest.html.endswith("</tr></table>")
    row = report.message_outbox(spark, sf001, EMPTY_RUN, output_dir=out_dir).first()
    assert row.report_rows == 0
    assert row.subject == "Enrollment candidates 2024-01-15 04:00:00 to 2024-01-15 03:59:59"
    assert row.body.startswith("<h2>" + row.subject + "</h2> <br> <table>")
    assert row.attachment == pub.csv_path


def test_digest_numbers_rows_from_zero(spark, sf001, out_dir):
    html = report.report_html_digest(spark, sf001, RANGE_RUN, output_dir=out_dir).first()
    for i in range(html.rows):
        assert f"<tr><th>{i}</th>" in html.html
    assert f"<tr><th>{html.rows}</th>" not in html.html


def test_message_without_row_numbers(spark, sf001, out_dir):
    numbered = report.message_outbox(spark, sf001, RANGE_RUN, output_dir=out_dir).first()
    plain = report.message_outbox(spark, sf001, RANGE_RUN, output_dir=out_dir, row_numbers=False).first()
    assert numbered.report_rows == plain.report_rows > 0
    assert "<tr><th>0</th>" in numbered.body and "<tr><th>0</th>" not in plain.body
    assert "<table><tr><th>patient_name</th>" in plain.body
