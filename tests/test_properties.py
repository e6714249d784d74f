"""Properties of the match and the extracts."""

import random

import pandas as pd

from specimatch.operators.cohort import match_wide, public_report
from specimatch.operators.extracts import cbc_extract_wide, micro_extract_wide, public_cbc
from specimatch.operators.runs import SingleRun, assign_single_run
from specimatch.plans.common import load_tables
from specimatch.plans.lookup_jobs import local_time_rendering

RUN = SingleRun.between("2024-01-01 00:00:00", "2024-03-31 23:59:59")


def test_null_safe_match_equals_pandas_merge(spark):
    rnd = random.Random(7)
    names, mrns, units = ["A", "B", None], ["1", None], ["U1", "U2", None]

    def rows(prefix, n):
        return [(rnd.choice(names), rnd.choice(mrns), rnd.choice(units), f"{prefix}{i}")
                for i in range(n)]

    c_rows, m_rows = rows("c", 40), rows("m", 30)
    c = spark.createDataFrame(
        [(None, 1, n, m, u, a, a) for n, m, u, a in c_rows],
        "run_as_of timestamp_ntz, person_id bigint, patient_name string, mrn string, "
        "pt_location string, cbc_raw_accession string, cbc_accession_nbr string")
    m = spark.createDataFrame(
        [(None, 2, n, mm, u, a, a, None, None, None) for n, mm, u, a in m_rows],
        "run_as_of timestamp_ntz, person_id bigint, patient_name string, mrn string, "
        "pt_location string, micro_raw_accession string, micro_accession_nbr string, "
        "micro_date_time_in_lab timestamp_ntz, micro_order_procedure string, "
        "micro_activity_type string")
    got = sorted(
        (r.cbc_accession_nbr, r.micro_accession_nbr)
        for r in match_wide(c, m).collect()
    )
    cp = pd.DataFrame(c_rows, columns=["patient_name", "mrn", "pt_location", "cbc"])
    mp = pd.DataFrame(m_rows, columns=["patient_name", "mrn", "pt_location", "micro"])
    merged = pd.merge(cp, mp, how="inner")
    assert got == sorted(zip(merged["cbc"], merged["micro"]))


def test_repeated_events_change_nothing(spark, sf001):
    t = load_tables(spark, sf001)
    doubled = t.with_events(t.events.unionByName(t.events))
    once = public_cbc(cbc_extract_wide(assign_single_run(t.events, RUN), t))
    twice = public_cbc(cbc_extract_wide(assign_single_run(doubled.events, RUN), doubled))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_fan_out_is_cbc_rows_times_micro_rows(spark, sf001):
    t = load_tables(spark, sf001)
    tagged = assign_single_run(t.events, RUN)
    cbc, micro = cbc_extract_wide(tagged, t), micro_extract_wide(tagged, t)
    keys = ["patient_name", "mrn", "pt_location"]
    rep = public_report(match_wide(cbc, micro))
    per_key = {tuple(r[:3]): r[3] for r in rep.groupBy(*keys).count().collect()}
    c = {tuple(r[:3]): r[3] for r in cbc.groupBy(*keys).count().collect()}
    m = {tuple(r[:3]): r[3] for r in micro.groupBy(*keys).count().collect()}
    expected = {k: c[k] * m[k] for k in c if k in m}
    assert per_key == expected
    assert sum(per_key.values()) > 0


def test_report_order(spark, sf001):
    t = load_tables(spark, sf001)
    tagged = assign_single_run(t.events, RUN)
    rep = public_report(match_wide(cbc_extract_wide(tagged, t), micro_extract_wide(tagged, t)))
    names = [r.patient_name for r in rep.collect()]
    def key(n):
        return (n is not None, n.encode("utf-8") if n else b"")
    assert names == sorted(names, key=key)


def test_session_zone_does_not_matter(spark, sf0001):
    before = sorted(map(tuple, local_time_rendering(spark, sf0001).collect()), key=repr)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = sorted(map(tuple, local_time_rendering(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_lookups_keep_row_count(spark, odd):
    from specimatch.plans.lookup_jobs import code_decode, result_rendering

    t = load_tables(spark, odd)
    assert code_decode(spark, odd).count() == t.events.count()
    in_results = t.perform_result.join(t.lab_result.select("result_id"), "result_id").count()
    assert result_rendering(spark, odd).count() == in_results
