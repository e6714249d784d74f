"""Replays of many report runs in one pass over the events.

Runs follow a day schedule (see ``operators.runs``): each event meets only
the runs of its own local day, so replaying 182 runs costs one scan and one
set of joins, not 182.  The backfill is stored by run date together with a mark
of the data behind each day.  A later call compares the marks and replays just
the days whose data has changed, so a stopped backfill resumes without redoing
finished days, and no day stays behind when rows are loaded late or corrected.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, SPAN_FIRST_DAY, SPAN_LAST_DAY, StudyConfig
from specimatch.functions.timewindow import (
    local_literal,
    local_to_utc_sql,
    minutes_between_sql,
    now_local,
    utc_to_local,
)
from specimatch.operators.cohort import key_presence, match_wide, null_safe_keys, report_sort_keys
from specimatch.operators.extracts import (
    REPORT_COLUMNS,
    cbc_extract_wide,
    cbc_performance_rows,
    micro_extract_wide,
    results_between,
)
from specimatch.operators.filters import study_order_events
from specimatch.operators.lookups import join_texts
from specimatch.operators.runs import (
    RUN_AS_OF,
    RUN_AT_UTC,
    DaySchedule,
    assign_day_schedule,
    schedule_runs,
    twice_daily,
    whole_day,
)
from specimatch.plans.common import load_tables, output_root
from specimatch.plans.day_store import DayStore, batches
from specimatch.sources.tables import LabTables, read_table

KEYS = ["patient_name", "mrn", "pt_location"]
CHUNK_DAYS = 31


def schedule_report_wide(tables: LabTables, schedule: DaySchedule,
                         config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Matched rows of every scheduled run, keyed by ``run_as_of``."""
    tagged = assign_day_schedule(tables.events, schedule, config.zone)
    tables = results_between(tables, f"{schedule.first_day} 00:00:00", f"{schedule.last_day} 23:59:59",
                             config.zone)
    return match_wide(cbc_extract_wide(tagged, tables, config),
                      micro_extract_wide(tagged, tables, config), config)


def performances_with_texts(tables: LabTables) -> DataFrame:
    """Every performance with a hash of its narrative; the text's id leads, as in the marks of days stored before."""
    texts = tables.long_text.select("long_text_id", F.xxhash64("long_text").alias("text_hash"))
    return join_texts(tables.perform_result, texts).select(
        "long_text_id", *[c for c in tables.perform_result.columns if c != "long_text_id"], "text_hash")


def day_marks(tables: LabTables, schedule: DaySchedule, config: StudyConfig) -> dict[date, str]:
    """Per day of the schedule: a text that changes with any row its reports may depend on.

    It holds the number of study order events in the day's windows, their latest
    load and an order-free sum of hashes over these events and the encounters,
    people, aliases, results and texts they lead to.  The dictionaries and the
    study's settings count for every day.
    """

    def total(*columns: str) -> Column:
        return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))

    def part(kind: str, key: str, table: DataFrame) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), F.xxhash64(*table.columns).alias("hash"))

    events = study_order_events(assign_day_schedule(tables.events, schedule, config.zone), config.study_orders,
                                config).withColumn("run_date", F.to_date(RUN_AS_OF))
    parts = part("encounter", "encntr_id", tables.encounter)
    for more in (part("person", "person_id", tables.person), part("person", "person_id", tables.person_alias),
                 part("result", "result_id", tables.lab_result),
                 part("result", "result_id", performances_with_texts(tables))):
        parts = parts.unionByName(more)
    led_to = events.selectExpr("run_date", """inline(array(
        struct('encounter' AS kind, encntr_id AS id), struct('person' AS kind, patient_id AS id),
        struct('result' AS kind, result_id AS id)))""").distinct().join(parts, ["kind", "id"])
    own = events.groupBy("run_date").agg(
        F.count("*").alias("events"), F.max("updt_dt_tm").alias("latest"), total(*tables.events.columns).alias("content"))
    related = led_to.groupBy("run_date").agg(total("kind", "id", "hash").alias("related"))
    found = own.join(related, "run_date", "left").select(
        "run_date", F.concat_ws(" ", "events", F.col("latest").cast("string"), "content", "related").alias("mark"))
    always = [str(d.agg(total(*d.columns)).first()[0]) for d in (tables.code_value, tables.reference_range, tables.result_format)]
    always.append(str(crc32(repr(config).encode())))
    by_day = {r["run_date"]: r["mark"] for r in found.collect()}
    days = {r["d"] for r in schedule_runs(tables.events.sparkSession, schedule).select(F.to_date(RUN_AS_OF).alias("d")).collect()}
    return {d: " ".join([by_day.get(d, "0"), *always]) for d in days}


def refresh_backfill(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG,
                     output_dir: str | None = None, first_day: str = SPAN_FIRST_DAY,
                     last_day: str = SPAN_LAST_DAY, chunk_days: int = CHUNK_DAYS) -> DayStore:
    """Replay the days of the span whose data is new or has changed; return the store of all days."""
    store = DayStore(spark, os.path.join(output_root(spark, tables_dir, config, output_dir), "backfill"))
    tables = load_tables(spark, tables_dir)
    schedule = twice_daily(config, first_day, last_day)
    marks = day_marks(tables, schedule, config)
    for days in batches(store.outdated(marks), chunk_days):
        rows = schedule_report_wide(tables, schedule.on(days), config).withColumn("run_date", F.to_date(RUN_AS_OF))
        store.replace(rows, {d: marks[d] for d in days})
    return store


def backfill_rows(spark: SparkSession, tables_dir: str, config: StudyConfig,
                  output_dir: str | None, first_day: str = SPAN_FIRST_DAY,
                  last_day: str = SPAN_LAST_DAY) -> DataFrame:
    """The report rows of every run of the span on the tables as they are now."""
    store = refresh_backfill(spark, tables_dir, config, output_dir, first_day, last_day)
    rows = store.read(date.fromisoformat(first_day), date.fromisoformat(last_day))
    if rows is not None:
        return rows
    tables = load_tables(spark, tables_dir)  # every run was empty
    empty = schedule_report_wide(tables, twice_daily(config, first_day, last_day), config).limit(0)
    return empty.withColumn("run_date", F.to_date(RUN_AS_OF))


def daily_enrollment_backfill(spark: SparkSession, tables_dir: str,
                              config: StudyConfig = DEFAULT_CONFIG,
                              output_dir: str | None = None, first_day: str = SPAN_FIRST_DAY,
                              last_day: str = SPAN_LAST_DAY) -> DataFrame:
    """Report rows of the early and late run of every day, labelled by run time."""
    rows = backfill_rows(spark, tables_dir, config, output_dir, first_day, last_day)
    return rows.orderBy(RUN_AS_OF, *report_sort_keys()).select(RUN_AS_OF, *REPORT_COLUMNS)


def backfill_run_summary(spark: SparkSession, tables_dir: str,
                         config: StudyConfig = DEFAULT_CONFIG,
                         output_dir: str | None = None, first_day: str = SPAN_FIRST_DAY,
                         last_day: str = SPAN_LAST_DAY) -> DataFrame:
    """One line per replayed run, empty runs included."""
    rows = backfill_rows(spark, tables_dir, config, output_dir, first_day, last_day)
    per_run = rows.groupBy(RUN_AS_OF).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct(F.struct(*KEYS)).alias("matched_keys"),
        F.count_distinct("cbc_accession_nbr").alias("cbc_accessions"),
        F.count_distinct("micro_accession_nbr").alias("micro_accessions"),
    )
    runs = schedule_runs(spark, twice_daily(config, first_day, last_day)).select(RUN_AS_OF)
    counts = ["report_rows", "matched_keys", "cbc_accessions", "micro_accessions"]
    return runs.join(per_run, RUN_AS_OF, "left").fillna(0, counts).select(
        RUN_AS_OF, *[F.col(c).cast("bigint").alias(c) for c in counts]
    )


def enrollment_ledger_upsert(spark: SparkSession, tables_dir: str,
                             config: StudyConfig = DEFAULT_CONFIG,
                             output_dir: str | None = None, days_per_merge: int = CHUNK_DAYS) -> DataFrame:
    """Merge the runs up to now, in order, into a ledger of distinct report rows.

    A report row carries its arrival times and no window leaves its run's day,
    so each row of the ledger belongs to one day and a merge replaces only the
    days that have a new run or whose reports have changed.  Merging again
    changes nothing, and a stopped merge resumes at the first day not merged.
    """
    rows = backfill_rows(spark, tables_dir, config, output_dir)
    root = output_root(spark, tables_dir, config, output_dir)
    past = F.col(RUN_AS_OF) <= local_literal(now_local(config.zone))
    runs = schedule_runs(spark, twice_daily(config)).where(past).groupBy(F.to_date(RUN_AS_OF).alias("run_date")).count()
    versions = DayStore(spark, os.path.join(root, "backfill")).versions()
    marks = {r["run_date"]: f"{versions[r['run_date']]} {r['count']}" for r in runs.collect()}
    ledger = DayStore(spark, os.path.join(root, "ledger"))

    def merged(reported: DataFrame) -> DataFrame:
        return reported.groupBy(*REPORT_COLUMNS, "run_date").agg(
            F.min(RUN_AS_OF).alias("first_seen_as_of"), F.max(RUN_AS_OF).alias("last_seen_as_of"),
            F.count_distinct(RUN_AS_OF).cast("bigint").alias("runs_seen"))

    for days in batches(ledger.outdated(marks), days_per_merge):
        ledger.replace(merged(rows.where(F.col("run_date").isin(days) & past)), {d: marks[d] for d in days})
    found = ledger.read(date.fromisoformat(SPAN_FIRST_DAY), date.fromisoformat(SPAN_LAST_DAY))
    return (merged(rows.limit(0)) if found is None else found).drop("run_date")


def report_window_runs(spark: SparkSession, tables_dir: str, first_date: str = SPAN_FIRST_DAY,
                       last_date: str = SPAN_LAST_DAY, config: StudyConfig = DEFAULT_CONFIG
                       ) -> DataFrame:
    """The window of every scheduled run, local and UTC, and the lab events that arrived in it."""
    schedule = twice_daily(config, first_date, last_date)
    events = read_table(spark, tables_dir, "um_charge_event_st").select("in_lab_dt_tm")
    counts = assign_day_schedule(events, schedule, config.zone).groupBy(RUN_AS_OF).count()
    return schedule_runs(spark, schedule).join(counts, RUN_AS_OF, "left").select(
        RUN_AS_OF, "window_start", F.col(RUN_AS_OF).alias("window_end"),
        F.expr(local_to_utc_sql("window_start", config.zone)).alias("window_start_utc"),
        F.expr(local_to_utc_sql(RUN_AS_OF, config.zone)).alias("window_end_utc"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("event_rows"))


def _day_matches(spark: SparkSession, tables_dir: str, config: StudyConfig) -> DataFrame:
    """Per day and key that both extracts of the whole day hold (04:00:00-23:59:59 local,
    MRN at the end): the rows, accessions and first arrival of either side.

    Each side is reduced to its keys before they meet, so no report row is built.
    """
    tables = load_tables(spark, tables_dir)
    tagged = assign_day_schedule(tables.events, whole_day(config), config.zone)
    who = [RUN_AS_OF, *KEYS]

    def side(extract: DataFrame, kind: str) -> DataFrame:
        return extract.groupBy(*who).agg(
            F.count(F.lit(1)).alias(f"{kind}_rows"),
            F.collect_set(f"{kind}_accession_nbr").alias(f"{kind}_accessions"),
            F.min(f"{kind}_date_time_in_lab").alias(f"{kind}_first_in_lab"))

    micro = side(micro_extract_wide(tagged, tables, config), "micro").withColumnsRenamed(
        {k: f"__m_{k}" for k in who})
    return side(cbc_extract_wide(tagged, tables, config), "cbc").join(
        micro, null_safe_keys(who, [f"__m_{k}" for k in who])).withColumn("run_date", F.to_date(RUN_AS_OF))


def unit_daily_match_counts(spark: SparkSession, tables_dir: str,
                            config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patients, accessions and report rows of each day's whole-day report per unit."""
    none = "CAST(NULL AS STRING)"
    parts = _day_matches(spark, tables_dir, config).selectExpr(
        "run_date AS report_date", "pt_location", f"""inline(concat(
            array(struct({none} AS cbc, {none} AS micro, 1L AS patients, cbc_rows * micro_rows AS pairs)),
            transform(cbc_accessions, a -> struct(a AS cbc, {none} AS micro, 0L AS patients, 0L AS pairs)),
            transform(micro_accessions, a -> struct({none} AS cbc, a AS micro, 0L AS patients, 0L AS pairs))))""")
    return parts.groupBy("report_date", "pt_location").agg(
        F.sum("patients").alias("matched_keys"),
        F.count_distinct("cbc").alias("cbc_accessions"),
        F.count_distinct("micro").alias("micro_accessions"),
        F.sum("pairs").alias("report_rows"),
    )


def window_overlap_repeats(spark: SparkSession, tables_dir: str,
                           config: StudyConfig = DEFAULT_CONFIG,
                           output_dir: str | None = None) -> DataFrame:
    """Distinct report rows delivered by both runs of one day."""
    rows = backfill_rows(spark, tables_dir, config, output_dir)
    return (
        rows.groupBy("run_date", *REPORT_COLUMNS)
        .agg(F.count_distinct(RUN_AS_OF).alias("__runs"))
        .where("__runs >= 2")
        .select("run_date", *REPORT_COLUMNS)
    )


def window_gap_misses(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG,
                      output_dir: str | None = None) -> DataFrame:
    """Keys pairing in the whole-day report but in neither run of that day."""
    day_keys = _day_matches(spark, tables_dir, config).select(
        "run_date", *KEYS, "cbc_first_in_lab", "micro_first_in_lab")
    runs = backfill_rows(spark, tables_dir, config, output_dir).select("run_date", *KEYS)
    return key_presence(day_keys, runs, ["run_date", *KEYS], "left_anti")


def specimen_age_at_match(spark: SparkSession, tables_dir: str,
                          config: StudyConfig = DEFAULT_CONFIG,
                          output_dir: str | None = None) -> DataFrame:
    """Minutes from CBC arrival to micro arrival for each reported accession pair and run."""
    rows = backfill_rows(spark, tables_dir, config, output_dir)
    g = rows.groupBy(RUN_AS_OF, *KEYS, "cbc_accession_nbr", "micro_accession_nbr").agg(
        F.min("cbc_date_time_in_lab").alias("cbc_in_lab"),
        F.min("micro_date_time_in_lab").alias("micro_in_lab"),
    )
    elapsed = F.expr(minutes_between_sql(local_to_utc_sql("cbc_in_lab", config.zone),
                                         local_to_utc_sql("micro_in_lab", config.zone)))
    return g.withColumn("minutes_after_cbc", elapsed).select(
        RUN_AS_OF, *KEYS, "cbc_accession_nbr", "micro_accession_nbr", "cbc_in_lab",
        "micro_in_lab", "minutes_after_cbc",
    )


def late_verification_loss(spark: SparkSession, tables_dir: str,
                           config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, CBC performances of the whole-day window loaded after the day's last run.

    Of repeated event rows one loaded in time is enough.
    """
    tables = load_tables(spark, tables_dir)
    tagged = assign_day_schedule(tables.events, whole_day(config), config.zone)
    rows = cbc_performance_rows(tagged, tables, config)
    per_perf = rows.groupBy(RUN_AS_OF, RUN_AT_UTC, "perform_result_id").agg(
        F.greatest(F.max("perform_updt_dt_tm"), F.min("event_updt_dt_tm")).alias("__loaded")
    )
    return per_perf.groupBy(F.to_date(RUN_AS_OF).alias("in_lab_date")).agg(
        F.count(F.lit(1)).alias("total_performances"),
        F.count_if(F.col("__loaded") > F.col(RUN_AT_UTC)).alias("late_performances"),
    )


def late_enrollment_catch_up(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG,
                             output_dir: str | None = None) -> DataFrame:
    """Report rows that every run missed because data behind them was loaded later.

    ``available_at`` is the first local moment at which a report of any of their
    runs would have had them.  The specimens may still be there to request.
    """
    found = backfill_rows(spark, tables_dir, config, output_dir).groupBy(*REPORT_COLUMNS).agg(
        F.min("known_at").alias("known_at"), F.bool_or(F.col("known_at") <= F.col(RUN_AT_UTC)).alias("delivered"))
    return found.where(~F.col("delivered")).select(
        *REPORT_COLUMNS, utc_to_local(F.col("known_at"), config.zone).alias("available_at"))


def weekly_moments(first: str = "2024-01-08", last: str = "2024-04-22") -> list[datetime]:
    """Midnights (UTC) a week apart, both ends included."""
    at, end = datetime.fromisoformat(first), datetime.fromisoformat(last)
    return [at + timedelta(weeks=n) for n in range((end - at).days // 7 + 1)]


def rows_known_at(rows: DataFrame, moment: datetime) -> DataFrame:
    """The stored reports as they were on the data loaded up to a UTC moment."""
    return rows.where(F.col("known_at") <= F.lit(moment).cast("timestamp_ntz"))


def backfill_refresh(spark: SparkSession, tables_dir: str, config: StudyConfig = DEFAULT_CONFIG,
                     output_dir: str | None = None, moments: list[datetime] | None = None) -> DataFrame:
    """Bring the stored reports of all runs up to date and log which runs each refresh changed.

    Only days whose data has changed are written.  A load can add rows to the
    report of any past run and removes none, and every stored row tells when it
    was known, so the log of all refreshes (UTC ``moments``, weekly by default)
    comes from one pass.  The last refresh also counts what was loaded after it.
    """
    at = F.array(*[F.lit(m).cast("timestamp_ntz") for m in sorted(moments or weekly_moments())])
    refresh = F.coalesce(F.get(F.filter(at, lambda m: m >= F.col("known_at")), F.lit(0)), F.element_at(at, -1))
    added = backfill_rows(spark, tables_dir, config, output_dir).groupBy(
        refresh.alias("refreshed_at"), RUN_AS_OF).agg(F.count("*").alias("added"))
    so_far = Window.partitionBy(RUN_AS_OF).orderBy("refreshed_at")  # one row per refresh
    return added.withColumn("rows_after", F.sum("added").over(so_far)).select(
        "refreshed_at", RUN_AS_OF, (F.col("rows_after") - F.col("added")).alias("rows_before"), "rows_after")


def unit_daily_match_rate(spark: SparkSession, tables_dir: str,
                          config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per local day and study unit: CBC patients of the whole-day window, how many of
    them also had a micro order there, and the share matched."""
    tables = load_tables(spark, tables_dir)
    tagged = assign_day_schedule(tables.events, whole_day(config), config.zone)
    cbc = cbc_extract_wide(tagged, tables, config)
    micro = micro_extract_wide(tagged, tables, config)
    who = [RUN_AS_OF, *KEYS]
    patients = cbc.select(*who).distinct()
    matched = key_presence(patients, micro.select(*who).distinct(), who, "left_semi").withColumn(
        "__m", F.lit(1))
    m = matched.selectExpr(*[f"`{k}` AS `__x_{k}`" for k in who], "__m")
    joined = patients.join(m, null_safe_keys(who, [f"__x_{k}" for k in who]), "left")
    g = joined.groupBy(F.to_date(RUN_AS_OF).alias("report_date"), "pt_location").agg(
        F.count(F.lit(1)).alias("cbc_patients"),
        F.count("__m").alias("matched_patients"),
    )
    return g.withColumn("match_rate", (F.col("matched_patients") / F.col("cbc_patients")).cast("double"))
