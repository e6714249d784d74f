"""Joins in which most rows share a key still give every task its share of the rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimatch.operators.lookups import attach_plain_text
from specimatch.plans.audit_jobs import classify_events
from specimatch.plans.backfill_jobs import performances_with_texts
from specimatch.plans.common import load_tables
from specimatch.plans.run_log import CBC_ORDER, ever_listed, listed_at_run
from tests.made_up import CBC, Lab


@pytest.fixture()
def shuffled(spark):
    """Joins as on large tables: no side is small enough to be sent to every task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_share(df: DataFrame) -> float:
    """The part of all rows that the busiest task holds."""
    tasks = [r["task"] for r in df.withColumn("task", F.spark_partition_id()).collect()]
    return max(tasks.count(t) for t in set(tasks)) / len(tasks)


def test_performances_without_a_text_are_spread(shuffled):
    rows = shuffled.range(1000).selectExpr(
        "id AS perform_result_id", "CASE WHEN id < 3 THEN id + 6 WHEN id < 500 THEN 0 WHEN id = 500 THEN -5 END AS long_text_id")
    texts = shuffled.createDataFrame([(-5, "never"), (0, "never"), (6, "six"), (7, "seven")], "long_text_id long, long_text string")
    found = attach_plain_text(rows, "long_text_id", "text", texts)
    assert {(r["long_text_id"], r["text"]) for r in found.collect()} == {
        (6, "six"), (7, "seven"), (8, None), (0, None), (-5, None), (None, None)}
    assert found.count() == 1000
    assert largest_share(found) < 0.3


def test_rows_of_a_frequent_code_are_spread(shuffled):
    rows = shuffled.range(1000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-15 12:00:00' + make_dt_interval(0, 0, id) AS in_lab_dt_tm", "if(id < 10, 2, 1) AS catalog_cd",
        "TIMESTAMP_NTZ '2024-01-16 12:00:00' AS run_as_of")
    lists = shuffled.createDataFrame([("cbc_order", 1, None, None), ("cbc_order", 1, None, None)],
                                     "list string, code long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    for found in (ever_listed(rows, lists, CBC_ORDER), listed_at_run(rows, lists, CBC_ORDER)):
        assert found.columns == rows.columns
        assert found.count() == 990
        assert largest_share(found) < 0.3


def test_narratives_of_marked_performances_are_spread(shuffled, tmp_path):
    lab = Lab()
    result = lab.cbc(lab.person("A"), "A1", "15 12:00")
    for _ in range(400):
        lab.perform(result, "7", "15 13:00")
    found = performances_with_texts(load_tables(shuffled, lab.write(shuffled, str(tmp_path))))
    assert found.count() == 401
    assert largest_share(found) < 0.3


def test_events_of_one_busy_patient_are_spread(shuffled, tmp_path):
    lab = Lab()
    control = lab.person("Control")
    for n in range(400):
        lab.event(control, f"C{n}", "15 12:00", CBC)
    lab.event((1, 2), "lost", "15 12:00", CBC)
    found = classify_events(shuffled, lab.write(shuffled, str(tmp_path)))
    assert [(r["accession_nbr"], r["reasons"]) for r in found.where("size(reasons) > 0").collect()] == [
        ("lost", ["no_encounter", "no_person"])]
    assert found.count() == 401
    assert largest_share(found) < 0.5
