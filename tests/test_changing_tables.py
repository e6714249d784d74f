"""Tables that change between jobs, come in several layouts, or hold nothing unusual."""

import os

from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG
from specimatch.functions.values import format_accession, format_decimal
from specimatch.operators.ordering import number_rows
from specimatch.plans.audit_jobs import quarantine_bad_events
from specimatch.plans.cohort_jobs import _less, lab_event_ingest
from specimatch.plans.common import load_tables, output_root
from specimatch.sources.schemas import SCHEMAS
from specimatch.sources.tables import read_table
from specimatch.streaming.dedup import streaming_event_dedup

EVENTS = "um_charge_event_st"


def table_path(folder, name=EVENTS):
    return os.path.join(folder, f"{name}.parquet")


def rows(df):
    return sorted(map(str, df.collect()))


def test_stream_reads_a_growing_folder_of_files(spark, sf0001, out_dir):
    events = read_table(spark, sf0001, EVENTS)
    early, late = events.where("encntr_id % 3 <> 0"), events.where("encntr_id % 3 = 0")
    path, out = table_path(out_dir), os.path.join(out_dir, "out")
    early.repartition(3).write.parquet(path)
    assert rows(streaming_event_dedup(spark, out_dir, output_dir=out)) == rows(early.distinct())
    # Late rows and copies of rows that the stream has seen.
    late.union(early.limit(50)).write.mode("append").parquet(path)
    assert rows(streaming_event_dedup(spark, out_dir, output_dir=out)) == rows(events.distinct())


def test_stream_reads_a_table_partitioned_by_date(spark, sf0001, out_dir):
    events = read_table(spark, sf0001, EVENTS)
    events.withColumn("in_lab_date", F.to_date("in_lab_dt_tm")).repartition(1).write.partitionBy(
        "in_lab_date").parquet(table_path(out_dir))
    found = streaming_event_dedup(spark, out_dir, output_dir=os.path.join(out_dir, "out"))
    assert found.count() == events.distinct().count()


def test_jobs_see_files_added_during_a_session(spark, sf0001, out_dir):
    for name in SCHEMAS:
        read_table(spark, sf0001, name).write.parquet(table_path(out_dir, name))
    before = load_tables(spark, out_dir).events.count()
    read_table(spark, sf0001, EVENTS).limit(10).write.mode("append").parquet(table_path(out_dir))
    assert load_tables(spark, out_dir).events.count() == before + 10


def test_every_row_of_a_large_sorted_frame_gets_its_number(spark):
    wide = spark.range(250_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 50).alias("v"))
    numbered = number_rows(wide.orderBy("k"))
    got = numbered.agg(F.count("*"), F.count_distinct("row_no"), F.min("row_no"), F.max("row_no")).first()
    assert tuple(got) == (250_000, 250_000, 1, 250_000)
    ends = {r["row_no"]: r["k"] for r in numbered.where("row_no IN (1, 250000)").collect()}
    assert tuple(wide.agg(F.min("k"), F.max("k")).first()) == (ends[1], ends[250_000])


def test_outputs_stay_in_place_when_settings_change(spark, monkeypatch, out_dir):
    from dataclasses import replace

    other = replace(DEFAULT_CONFIG, recipients=("someone@example.org",))
    first = output_root(spark, "s3a://bucket/tables", DEFAULT_CONFIG)
    monkeypatch.chdir(out_dir)
    assert output_root(spark, "s3a://bucket/tables/", other) == first
    assert output_root(spark, "s3a://bucket/tables", replace(other, study="b")) != first


def test_clean_and_empty_event_tables(spark, sf0001, out_dir):
    clean = os.path.join(out_dir, "clean")
    for name in SCHEMAS:
        df = read_table(spark, sf0001, name)
        if name == EVENTS:
            df = df.limit(0)
        df.write.parquet(table_path(clean, name))
    assert quarantine_bad_events(spark, clean, output_dir=os.path.join(out_dir, "q")).count() == 0
    assert lab_event_ingest(spark, clean, output_dir=os.path.join(out_dir, "i")).count() == 0


def test_line_feeds_and_long_numbers(spark):
    raw = spark.createDataFrame([("001012024015000001\n",), ("001012024015000001",)], "a string")
    assert [r[0] for r in raw.select(format_accession("a")).collect()] == [
        "001012024015000001\n", "00101-2024-015-000001"]
    nine = "9" * 60
    pairs = [("5.3\n", "6"), (nine, nine + ".5"), (nine + ".5", nine), ("-2", "-1"), ("-0.0", "0"), ("07", "10")]
    got = spark.createDataFrame(pairs, "a string, b string").selectExpr(_less("a", "b")).collect()
    assert [r[0] for r in got] == [None, True, False, True, False, True]
    value = spark.sql("SELECT CAST(1.25 AS DECIMAL(18,6)) AS v, 8 AS d")
    assert value.select(format_decimal("v", "d")).first()[0] == "1.25000000"
