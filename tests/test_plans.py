"""Physical plan checks: pushed time bounds, no cartesian product, no Python in the report."""

from specimatch.plans import report


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_bounds_reach_the_scan(spark, sf001):
    plan = _plan(report.cbc_extract(spark, sf001))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")]
    assert pushed and any("GreaterThanOrEqual(in_lab_dt_tm" in s and "LessThanOrEqual(in_lab_dt_tm"
                          in s for s in pushed)
    assert plan.count("um_charge_event_st.parquet]") == 1


def test_no_cartesian_or_python_in_report(spark, sf001):
    plan = _plan(report.enrollment_report_range(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(report.micro_extract(spark, sf001))
    assert "perform_result" not in plan  # the micro extract never touches results


def test_report_from_ingested_events_prunes_dates(spark, odd, out_dir):
    import os

    from specimatch.plans.cohort_jobs import lab_event_ingest

    lab_event_ingest(spark, odd, output_dir=out_dir)
    path = os.path.join(out_dir, "lab_events")
    pruned = report.cbc_extract(spark, odd, events_path=path)
    plan = _plan(pruned)
    filters = [line for line in plan.split("\n") if line.startswith("PartitionFilters")]
    assert any("in_lab_date" in f and ">=" in f for f in filters)
    raw = report.cbc_extract(spark, odd)
    assert sorted(map(tuple, pruned.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)


def test_day_schedule_uses_an_equi_join_with_the_runs_table(spark, sf001):
    from specimatch.plans.backfill_jobs import unit_daily_match_counts

    plan = _plan(unit_daily_match_counts(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan
    assert "__utc_day" in plan  # events meet runs on their UTC arrival date
