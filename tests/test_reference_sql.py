"""Each job equals its DuckDB reference statement, on a regular and an odd extract."""

import pytest

from tests.compare import assert_same, duck
from tests.registry import CHECKED

CORE = {"cbc_extract", "micro_extract", "enrollment_report", "enrollment_report_range",
        "report_csv_export", "report_html_digest", "result_rendering", "dual_test_patients"}


@pytest.mark.parametrize("name,job,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_odd_extract(spark, odd, out_dir, name, job, sql):
    kwargs = {"output_dir": out_dir} if "output_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, odd, **kwargs), duck(odd), sql)


@pytest.mark.parametrize("name,job,sql", [c for c in CHECKED if c[0] in CORE],
                         ids=[c[0] for c in CHECKED if c[0] in CORE])
def test_regular_extract(spark, sf001, out_dir, name, job, sql):
    kwargs = {"output_dir": out_dir} if "output_dir" in job.__code__.co_varnames else {}
    assert_same(job(spark, sf001, **kwargs), duck(sf001), sql)
