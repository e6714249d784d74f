"""Approximate jobs within their error bounds; Python-side helpers against brute force."""

import math

import pandas as pd

from specimatch.operators.names import normalize_name_value
from specimatch.plans import audit_jobs, identity_jobs
from specimatch.plans.common import load_tables


def test_distinct_patient_estimates(spark, sf001):
    exact = {(r.in_lab_date, r.unit_display): r.patients
             for r in audit_jobs.unit_daily_lab_census(spark, sf001).collect()}
    est = {(r.in_lab_date, r.unit_display): (r.patients_estimate, r.event_rows)
           for r in audit_jobs.approx_distinct_patients_unit_day(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    rel = []
    for k, n in exact.items():
        e = est[k][0]
        if n < 100:
            assert abs(e - n) <= 2
        rel.append(abs(e - n) / n)
    assert max(rel) <= 0.15
    assert sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)


def test_quantile_estimates(spark, sf001):
    t = load_tables(spark, sf001)
    vals = audit_jobs._verified(t, audit_jobs.DEFAULT_CONFIG).where(
        "result_value_numeric IS NOT NULL").select("task_assay_cd", "result_value_numeric")
    exact = vals.toPandas()
    exact["v"] = exact["result_value_numeric"].astype(float)
    got = audit_jobs.assay_value_quantiles(spark, sf001).toPandas()
    for _, row in got.iterrows():
        mask = exact["task_assay_cd"].isna() if pd.isna(row.task_assay_cd) else (
            exact["task_assay_cd"] == row.task_assay_cd)
        v = sorted(exact.loc[mask, "v"])
        assert len(v) == row["values"]
        for q, est in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            def rank(p):
                return v[min(len(v) - 1, max(0, math.ceil(p * len(v)) - 1))]
            lo, hi = rank(max(q - 0.01, 0)), rank(min(q + 0.01, 1))
            near = rank(q)
            slack = 0 if len(v) >= 100 else 1
            i_lo = max(0, v.index(lo) - slack)
            i_hi = min(len(v) - 1, len(v) - 1 - v[::-1].index(hi) + slack)
            ok = v[i_lo] <= est <= v[i_hi] or abs(est - near) <= 0.05 * abs(near)
            assert ok, (row.task_assay_cd, q, est, lo, hi)


def test_name_variants_against_pandas(spark, odd):
    people = load_tables(spark, odd).person.toPandas().dropna(subset=["name_full_formatted"])
    people["norm"] = people["name_full_formatted"].map(normalize_name_value)
    expected = {}
    for norm, grp in people.groupby("norm"):
        variants = sorted(set(grp["name_full_formatted"]), key=lambda s: s.encode("utf-8"))
        if len(variants) >= 2:
            expected[norm] = (tuple(variants), len(grp))
    got = {r.normalized_name: (tuple(r.variants), r.persons)
           for r in audit_jobs.name_variant_audit(spark, odd).collect()}
    assert got == expected


def test_name_normalization_rules():
    # made-up names for the test
    assert normalize_name_value("DOE,  Jane ") == "doe, jane"
    assert normalize_name_value("CAFÉ, A") == "café, a"
    assert normalize_name_value(None) is None


def test_propensity_uses_only_known_outcomes(spark, sf0001):
    scored = identity_jobs.micro_order_propensity(spark, sf0001).toPandas()
    outcomes = identity_jobs.specimen_outcomes(spark, sf0001).toPandas()
    assert len(scored) == len(outcomes)
    assert scored["score"].between(0, 1).all()
    s = scored.copy()
    s["day"] = pd.to_datetime(s["cbc_in_lab"]).dt.normalize()
    s["hour"] = pd.to_datetime(s["cbc_in_lab"]).dt.hour
    known = pd.to_datetime(s["cbc_in_lab"]).dt.tz_localize("America/New_York") + pd.Timedelta(hours=12)
    s["known"] = known.dt.tz_localize(None).dt.normalize()
    w = 20.0
    for _, r in s.iterrows():
        prev = s[s["known"] < r["day"]]
        a = (prev["followed"].sum() + 1) / (len(prev) + 2)
        unit = prev[prev["pt_location"].fillna("\0") == (r["pt_location"] or "\0")]
        u = (unit["followed"].sum() + w * a) / (len(unit) + w)
        cell = unit[unit["hour"] == r["hour"]]
        expected = (cell["followed"].sum() + w * u) / (len(cell) + w)
        assert math.isclose(r["score"], expected, rel_tol=1e-9)
