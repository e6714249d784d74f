"""Scalar rules: window, zones, rendering, bounds, numbers, accessions, sinks."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from specimatch.config import StudyConfig
from specimatch.functions.timewindow import report_window, utc_bound, utc_to_local_sql
from specimatch.functions.values import (
    format_accession,
    format_decimal,
    render_result_sql,
    shown_high_sql,
    shown_low_sql,
)
from specimatch.sources.sinks import csv_field, html_escape


@pytest.mark.parametrize(
    "as_of,cutoff,start",
    [
        ("2024-01-15 03:59:59", "10:36:00", "2024-01-15 04:00:00"),
        ("2024-01-15 10:35:59", "10:36:00", "2024-01-15 04:00:00"),
        ("2024-01-15 10:36:00", "10:36:00", "2024-01-15 10:00:00"),
        ("2024-01-15 12:00:00", "13:36:00", "2024-01-15 04:00:00"),
    ],
)
def test_report_window(as_of, cutoff, start):
    h, m, s = (int(x) for x in cutoff.split(":"))
    from datetime import time

    w = report_window(as_of, StudyConfig(cutoff=time(h, m, s)))
    assert w.start == datetime.fromisoformat(start)
    assert w.end == datetime.fromisoformat(as_of)


def test_early_run_before_start_is_empty():
    assert report_window("2024-01-15 03:59:59").is_empty


def test_local_to_utc_in_spring_gap(spark):
    row = spark.range(1).select(utc_bound("2024-03-10 02:30:00").alias("u")).first()
    assert row.u == datetime(2024, 3, 10, 7, 30)


def test_utc_to_local_at_spring_change(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 3, 10, 6, 59, 59),), (datetime(2024, 3, 10, 7, 0, 0),)], "t timestamp_ntz"
    )
    got = [r.l for r in df.select(F.expr(utc_to_local_sql("t")).alias("l")).collect()]
    assert got == [datetime(2024, 3, 10, 1, 59, 59), datetime(2024, 3, 10, 3, 0, 0)]


def _render(spark, rows):
    schema = ("tag string, alpha string, num string, lt bigint, plain string, "
              "v timestamp_ntz, ascii string, coded string")
    df = spark.createDataFrame(rows, schema)
    expr = render_result_sql("tag", "alpha", "num", "lt", "plain", utc_to_local_sql("v"),
                             "ascii", "coded")
    return [r[0] for r in df.select(F.expr(expr)).collect()]


def test_render_result_branches(spark):
    t = datetime(2024, 1, 15, 2, 0, 0)
    rows = [
        ("4", "pos", None, 9, "note", None, None, None),
        ("4", None, None, 9, "note", None, None, None),
        ("4", "  ", None, 9, "note", None, None, None),
        ("4", "pos", None, 0, "note", None, None, None),
        ("4", "pos", None, None, None, None, None, None),
        ("4", "pos", None, 9, None, None, None, None),
        ("6", None, None, None, None, t, None, None),
        ("11", None, None, None, None, t, None, None),
        ("5", "x", "1", 1, "y", t, "z", "w"),
        ("10", "x", "1", 1, "y", t, "z", "w"),
        (None, "x", "1", 1, "y", t, "z", "w"),
        ("2", "", None, None, None, None, None, None),
        ("2", " a ", None, None, None, None, None, None),
        ("3", None, "7.3", None, None, None, None, None),
        ("7", None, None, None, None, None, "free", None),
        ("9", None, None, None, None, None, None, "Positive"),
        ("1", None, None, 3, "narrative", None, None, None),
    ]
    assert _render(spark, rows) == [
        "pos - note", "note", "note", "pos", "pos", "pos - ", "2024-01-14",
        "2024-01-14 21:00:00", None, None, None, None, " a ", "7.3", "free", "Positive",
        "narrative",
    ]


def test_range_bounds(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (4,), (None,)], "ind int")
    got = df.select(F.expr(shown_low_sql("ind", "'L'")), F.expr(shown_high_sql("ind", "'H'")))
    assert [tuple(r) for r in got.collect()] == [
        (None, None), ("L", None), (None, "H"), ("L", "H"), (None, None), (None, None)
    ]


def test_format_decimal(spark):
    df = spark.createDataFrame(
        [("1234.25", 1), ("2.5", 0), ("0.5", 2), ("-0.4", 0), ("-2.5", 0), ("12.000001", 6)],
        "v string, d int",
    ).withColumn("v", F.col("v").cast("decimal(18,6)"))
    got = [r[0] for r in df.select(format_decimal("v", "d")).collect()]
    assert got == ["1234.3", "3", "0.50", "0", "-3", "12.000001"]


def test_format_accession(spark):
    df = spark.createDataFrame(
        [("001012024015004512",), ("  001012024015004512 ",), ("H24-004512",), ("   ",), (None,),
         ("00101202401500451",)],
        "a string",
    )
    got = [r[0] for r in df.select(format_accession("a")).collect()]
    assert got == ["00101-2024-015-004512", "00101-2024-015-004512", "H24-004512", None, None,
                   "00101202401500451"]


def test_csv_field_and_html_escape(spark):
    df = spark.createDataFrame([('DOE, J "x"',), (None,), ("a b",), ("<b>&",)], "s string")
    got = [tuple(r) for r in df.select(csv_field(F.col("s")), html_escape(F.col("s"))).collect()]
    assert got == [('"DOE, J ""x"""', 'DOE, J "x"'), ("", None), ("a b", "a b"),
                   ("<b>&", "&lt;b&gt;&amp;")]


def test_conform_gives_declared_names_and_types(spark):
    from decimal import Decimal

    from specimatch.sources.schemas import LAB_RESULT
    from specimatch.sources.tables import conform

    # a result set as a database driver returns it: upper-case names, decimal ids
    raw = spark.createDataFrame(
        [(Decimal("3500000000001"), Decimal("2750000001"), Decimal("2730000001"))],
        "RESULT_ID decimal(20,2), TASK_ASSAY_CD decimal(20,2), CATALOG_CD decimal(20,2)",
    )
    out = conform(raw, "lab_result")
    assert out.schema == LAB_RESULT
    assert out.first().result_id == 3500000000001


def test_window_start_for_a_column_of_run_times(spark):
    from specimatch.functions.timewindow import window_start_col

    runs = ["2024-01-15 03:59:59", "2024-01-15 10:35:59", "2024-01-15 10:36:00",
            "2024-03-10 23:59:59"]
    df = spark.createDataFrame([(datetime.fromisoformat(r),) for r in runs], "t timestamp_ntz")
    got = [r.s for r in df.select(window_start_col(F.col("t")).alias("s")).collect()]
    assert got == [report_window(r).start for r in runs]
