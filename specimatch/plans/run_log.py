"""The enrollment report for any table of run times, with study lists that change over time.

People start the report by hand at irregular moments, several times a day, and
units join the study or leave it.  Each run must use the codes of its own moment.

Events are filtered by the codes that were ever valid, joined and rendered once.
Only then do they meet the runs: every run is repeated for the clock hours of
its window, so the interval join is an equi-join on the hour and an exact test.
The dated lists are semi joins on code and validity at the run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.functions.timewindow import local_to_utc, window_start_col
from specimatch.operators.cohort import match_wide, public_report
from specimatch.operators.extracts import result_rows, unique_cbc, unique_micro
from specimatch.operators.runs import RUN_AS_OF, RUN_AT_UTC
from specimatch.sources.tables import LabTables

UNIT, CBC_ORDER, MICRO_ORDER, ASSAY, FACILITY = "unit", "cbc_order", "micro_order", "assay", "facility"
# The event or result column that each list applies to; a NULL assay or facility always passes.
COLUMNS = {UNIT: "loc_nurse_unit_cd", CBC_ORDER: "catalog_cd", MICRO_ORDER: "catalog_cd",
           ASSAY: "task_assay_cd", FACILITY: "patient_fac_cd"}
OPTIONAL = (ASSAY, FACILITY)
PARTS = 64  # over which the rows of one code are dealt out


def hourly_windows(run_log: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct run with its UTC window, once for each UTC hour that the window touches.

    Runs whose window ends before it starts have no row.
    """
    return run_log.select(RUN_AS_OF).where(f"{RUN_AS_OF} IS NOT NULL").distinct().select(
        RUN_AS_OF, local_to_utc(window_start_col(F.col(RUN_AS_OF), config), config.zone).alias("start_utc"),
        local_to_utc(F.col(RUN_AS_OF), config.zone).alias(RUN_AT_UTC)
    ).where(F.col("start_utc") <= F.col(RUN_AT_UTC)).withColumn("hour", F.explode(F.sequence(
        _hour("start_utc"), _hour(RUN_AT_UTC))))


def _hour(utc: str) -> Column:
    """Hours since 1970, whatever the session time zone."""
    return F.expr(f"timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', {utc})")


def assign_runs(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Each row once per run whose window holds its arrival ``in_lab_dt_tm``."""
    return rows.withColumn("hour", _hour("in_lab_dt_tm")).join(windows, "hour").where(
        F.col("in_lab_dt_tm").between(F.col("start_utc"), F.col(RUN_AT_UTC))).drop("hour", "start_utc")


def codes(study_lists: DataFrame, name: str) -> DataFrame:
    """(code, valid_from, valid_to) of one list; NULL is a code of its own where it always passes."""
    found = study_lists.where(F.col("list") == name).selectExpr("code AS listed_code", "valid_from", "valid_to")
    if name not in OPTIONAL:
        return found
    return found.unionByName(study_lists.sparkSession.range(1).selectExpr(
        "CAST(NULL AS BIGINT) AS listed_code", "CAST(NULL AS TIMESTAMP_NTZ) AS valid_from",
        "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to"))


def on_lists(rows: DataFrame, study_lists: DataFrame, names: tuple[str, ...], spread_by: str,
             valid: str = "true") -> DataFrame:
    """Rows whose codes are on each of the lists in an entry that is ``valid``.

    A few codes cover most rows.  Each code is listed once per part, and the
    values of ``spread_by`` deal its rows out to the parts, so no task gets them all.
    """
    rows = rows.withColumn("part", F.expr(f"pmod(xxhash64({spread_by}), {PARTS})"))
    for name in names:
        listed = codes(study_lists, name).withColumn("listed_part", F.expr(f"explode(sequence(0L, {PARTS - 1}L))"))
        same = F.col(COLUMNS[name]).eqNullSafe(F.col("listed_code")) & (F.col("part") == F.col("listed_part"))
        rows = rows.join(listed, same & F.expr(valid), "left_semi")
    return rows.drop("part")


def ever_listed(rows: DataFrame, study_lists: DataFrame, *names: str, spread_by: str = "in_lab_dt_tm") -> DataFrame:
    """Rows whose codes were on each of the lists at any time."""
    return on_lists(rows, study_lists, names, spread_by)


def listed_at_run(rows: DataFrame, study_lists: DataFrame, *names: str) -> DataFrame:
    """Run-tagged rows whose codes are on each of the lists at the run time."""
    return on_lists(rows, study_lists, names, "in_lab_dt_tm", f"(valid_from IS NULL OR valid_from <= {RUN_AS_OF}) "
                    f"AND (valid_to IS NULL OR valid_to > {RUN_AS_OF})")


def replay_run_log(tables: LabTables, run_log: DataFrame, study_lists: DataFrame,
                   config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The report rows of every distinct run of ``run_log``, with ``run_as_of`` first.

    ``run_log`` has local run times ``run_as_of``.  ``study_lists`` has (list,
    code, valid_from, valid_to) with local times, the end exclusive and NULL for
    an open side.  Both may have any size.  The lists in ``config`` are not used.
    """
    windows = hourly_windows(run_log, config)
    people = tables.person.selectExpr("person_id", "name_full_formatted AS patient_name")
    units = ever_listed(tables.encounter.select("encntr_id", "loc_nurse_unit_cd"), study_lists, UNIT,
                        spread_by="encntr_id")

    def events(order: str) -> DataFrame:
        return ever_listed(tables.events, study_lists, order, FACILITY).join(units, "encntr_id").join(
            people, F.col("patient_id") == F.col("person_id"))

    assays = ever_listed(tables.lab_result, study_lists, ASSAY, spread_by="result_id")
    results = result_rows(events(CBC_ORDER), assays, tables, config)
    cbc = listed_at_run(assign_runs(results, windows), study_lists, CBC_ORDER, FACILITY, UNIT, ASSAY)
    micro = listed_at_run(assign_runs(events(MICRO_ORDER), windows), study_lists, MICRO_ORDER, FACILITY, UNIT)
    return public_report(match_wide(unique_cbc(cbc, tables), unique_micro(micro, tables, config), config), with_run=True)
