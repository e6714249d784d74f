"""Streams: final results equal the batch forms, and a restart repeats nothing."""

from specimatch.plans.cohort_jobs import micro_order_volume_by_unit_hour
from specimatch.streaming.arrivals import streaming_micro_arrivals
from specimatch.streaming.dedup import streaming_event_dedup
from specimatch.streaming.matching import streaming_enrollment_match


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedup_restart_repeats_nothing(spark, odd, out_dir):
    first = _rows(streaming_event_dedup(spark, odd, output_dir=out_dir))
    again = _rows(streaming_event_dedup(spark, odd, output_dir=out_dir))
    assert first == again
    assert len(first) == len(set(first))


def test_arrivals_equal_batch_counts(spark, odd, out_dir):
    stream = _rows(streaming_micro_arrivals(spark, odd, output_dir=out_dir))
    assert stream == _rows(micro_order_volume_by_unit_hour(spark, odd))
    assert _rows(streaming_micro_arrivals(spark, odd, output_dir=out_dir)) == stream


def test_match_table_holds_each_pair_once(spark, odd, out_dir):
    import os

    result = streaming_enrollment_match(spark, odd, output_dir=out_dir)
    streaming_enrollment_match(spark, odd, output_dir=out_dir)
    matches = spark.read.parquet(os.path.join(out_dir, "streams", "enrollment_match", "matches"))
    keys = ["patient_name", "mrn", "pt_location", "cbc_accession_nbr", "micro_accession_nbr"]
    assert matches.count() == matches.select(*keys).distinct().count() == result.count()


def test_alerts_sent_once_per_key(spark, odd, out_dir):
    import os

    from specimatch.streaming.alerts import KEYS, streaming_new_match_alerts

    result = streaming_new_match_alerts(spark, odd, output_dir=out_dir)
    streaming_new_match_alerts(spark, odd, output_dir=out_dir)
    outbox = spark.read.parquet(os.path.join(out_dir, "streams", "match_alerts", "outbox"))
    assert outbox.count() == outbox.select(*KEYS).distinct().count() == result.count()
