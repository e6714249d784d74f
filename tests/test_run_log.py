"""Irregular runs with dated study lists against single runs with fixed lists."""

from dataclasses import replace
from datetime import datetime

from specimatch.config import DEFAULT_CONFIG
from specimatch.operators.cohort import public_report
from specimatch.operators.runs import SingleRun
from specimatch.plans.common import load_tables
from specimatch.plans.report import report_wide
from specimatch.plans.run_log import replay_run_log

LEFT = datetime(2024, 2, 1)  # half of the units leave the study at this moment


def test_each_run_equals_a_single_run_with_the_lists_of_its_moment(spark, sf001):
    tables = load_tables(spark, sf001)
    staying = DEFAULT_CONFIG.units[::2]
    lists = [("unit", u, None, None if u in staying else LEFT) for u in DEFAULT_CONFIG.units]
    lists += [(name, c, datetime(2020, 1, 1), None) for name, codes in {
        "cbc_order": DEFAULT_CONFIG.cbc_orders, "micro_order": DEFAULT_CONFIG.micro_orders,
        "assay": DEFAULT_CONFIG.assays, "facility": DEFAULT_CONFIG.facilities}.items() for c in codes]
    lists.append(("unit", 2710000140, LEFT, datetime(2024, 2, 2)))  # a visit of one day
    runs = [datetime(2024, 1, 15, 9, 12, 33), datetime(2024, 1, 31, 23, 59, 59), LEFT, datetime(2024, 2, 1, 19),
            datetime(2024, 2, 20, 3, 59, 59), datetime(2024, 2, 20, 22), datetime(2024, 2, 20, 22)]
    got = replay_run_log(
        tables, spark.createDataFrame([(r,) for r in runs], "run_as_of timestamp_ntz"),
        spark.createDataFrame(lists, "list string, code long, valid_from timestamp_ntz, valid_to timestamp_ntz")).collect()
    total = 0
    for run in set(runs):
        units = DEFAULT_CONFIG.units if run < LEFT else staying
        if run.date() == LEFT.date():
            units += (2710000140,)
        config = replace(DEFAULT_CONFIG, units=units)
        single = public_report(report_wide(tables, SingleRun.at(run, config), config)).collect()
        assert sorted(repr(tuple(r)[1:]) for r in got if r["run_as_of"] == run) == sorted(repr(tuple(r)) for r in single)
        total += len(single)
    assert len(got) == total > 0
