"""Report runs on other days, including the spring change of clocks, against DuckDB."""

import pytest

from specimatch.functions.timewindow import report_window
from specimatch.plans import report
from specimatch.plans.duck_fragments import REPORT_COLS, extract_ctes
from tests.compare import assert_same, duck

RUNS = ["2024-03-10 10:35:59", "2024-03-10 23:59:59", "2024-03-11 07:15:00",
        "2024-02-29 12:00:00", "2024-01-01 03:59:59"]


@pytest.mark.parametrize("as_of", RUNS)
def test_report_on_day(spark, sf001, out_dir, as_of):
    w = report_window(as_of)
    sql = extract_ctes(w.start, w.end, w.as_of) + f"SELECT {REPORT_COLS} FROM report"
    got = report.enrollment_report(spark, sf001, as_of, output_dir=out_dir)
    assert_same(got, duck(sf001), sql)
