"""Load jobs: the partitioned ingest and the clean/quarantine split keep every row once."""

import os

from specimatch.plans.audit_jobs import quarantine_bad_events
from specimatch.plans.cohort_jobs import lab_event_ingest
from specimatch.plans.common import load_tables


def test_ingest_rerun_replaces_its_partitions(spark, odd, out_dir):
    n = load_tables(spark, odd).events.count()
    assert lab_event_ingest(spark, odd, output_dir=out_dir).count() == n
    again = lab_event_ingest(spark, odd, output_dir=out_dir)
    assert again.count() == n
    assert again.where("in_lab_date IS NULL").count() == again.where("in_lab_dt_tm IS NULL").count()
    dates = os.listdir(os.path.join(out_dir, "lab_events"))
    assert "in_lab_date=__HIVE_DEFAULT_PARTITION__" in dates


def test_clean_and_quarantined_rows_equal_the_input(spark, odd, out_dir):
    quarantined = quarantine_bad_events(spark, odd, output_dir=out_dir)
    clean = spark.read.parquet(os.path.join(out_dir, "event_load", "status=clean"))
    assert clean.count() + quarantined.count() == load_tables(spark, odd).events.count()
    assert quarantined.where("size(reasons) = 0").count() == 0
