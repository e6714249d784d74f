"""Report runs: which events each run's window holds.

A run is identified by its local run time ``run_as_of``; its window has local
bounds, both inclusive, compared with the stored UTC arrival after converting
the bounds.  One run filters with constant bounds that reach the parquet scan.
A day schedule (for example the early and late run of every day) assigns all
events to all runs in one pass: the small runs table (days x slots, with its
UTC windows) is joined to the events on the UTC arrival date, then each pair
gets the exact window test, so there is no range join and no per-event zone
conversion.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, SPAN_FIRST_DAY, SPAN_LAST_DAY, StudyConfig
from specimatch.functions.timewindow import (
    local_literal,
    parse_local,
    report_window,
    utc_bound,
    utc_bound_sql,
)

RUN_AS_OF = "run_as_of"
RUN_AT_UTC = "run_at_utc"
# A calendar day used only for clock-time arithmetic of the schedule slots.
_ANY_DAY = date(2000, 1, 3)


@dataclass(frozen=True)
class SingleRun:
    """One run: explicit local bounds and the moment the MRN is taken at."""

    start: datetime
    end: datetime
    as_of: datetime

    @classmethod
    def at(cls, as_of: str | datetime, config: StudyConfig = DEFAULT_CONFIG) -> "SingleRun":
        w = report_window(as_of, config)
        return cls(w.start, w.end, w.as_of)

    @classmethod
    def between(cls, start: str | datetime, end: str | datetime) -> "SingleRun":
        e = parse_local(end)
        return cls(parse_local(start), e, e)


@dataclass(frozen=True)
class DaySchedule:
    """Runs at fixed local times on every day of a span.

    Each slot is (window start, run time); the run's window ends at its run
    time and the MRN is taken at the run time.  ``days`` may name some days of
    the span; without it every day counts.
    """

    slots: tuple[tuple[time, time], ...]
    first_day: str = SPAN_FIRST_DAY
    last_day: str = SPAN_LAST_DAY
    days: tuple[date, ...] = ()

    def on(self, days: list[date]) -> "DaySchedule":
        """The same runs on the given days only."""
        return replace(self, first_day=min(days).isoformat(), last_day=max(days).isoformat(), days=tuple(days))

    @classmethod
    def report_runs(
        cls, run_times: tuple[time, ...], config: StudyConfig = DEFAULT_CONFIG,
        first_day: str = SPAN_FIRST_DAY, last_day: str = SPAN_LAST_DAY,
    ) -> "DaySchedule":
        """Slots of report runs at the given local times, windows by the report rule."""
        slots = []
        for t in run_times:
            w = report_window(datetime.combine(_ANY_DAY, t), config)
            slots.append((w.start.time(), t))
        return cls(tuple(slots), first_day, last_day)


def twice_daily(config: StudyConfig = DEFAULT_CONFIG, first_day: str = SPAN_FIRST_DAY,
                last_day: str = SPAN_LAST_DAY) -> DaySchedule:
    """The early run just before the cutoff and the late run at the end of the day."""
    early = (datetime.combine(_ANY_DAY, config.cutoff) - timedelta(seconds=1)).time()
    return DaySchedule.report_runs((early, time(23, 59, 59)), config, first_day, last_day)


def whole_day(config: StudyConfig = DEFAULT_CONFIG, first_day: str = SPAN_FIRST_DAY,
              last_day: str = SPAN_LAST_DAY) -> DaySchedule:
    """One window per day from the early start to the end of the day."""
    return DaySchedule(((config.early_start, time(23, 59, 59)),), first_day, last_day)


def _at(day: Column, t: time) -> Column:
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(t.hour), F.lit(t.minute),
        F.lit(t.second),
    )


def prune_dates(events: DataFrame, start_local, end_local, zone: str) -> DataFrame:
    """On a table partitioned by UTC arrival date, keep only the dates a window touches."""
    if "in_lab_date" not in events.columns:
        return events
    return events.where(
        F.col("in_lab_date").between(
            F.expr(f"CAST({utc_bound_sql(start_local, zone)} AS DATE)"),
            F.expr(f"CAST({utc_bound_sql(end_local, zone)} AS DATE)"),
        )
    )


def assign_single_run(events: DataFrame, run: SingleRun, zone: str = DEFAULT_CONFIG.zone) -> DataFrame:
    """Events in the run's window, tagged with the run; NULL arrivals never qualify."""
    return prune_dates(events, run.start, run.end, zone).where(
        F.col("in_lab_dt_tm").between(utc_bound(run.start, zone), utc_bound(run.end, zone))
    ).withColumns(
        {RUN_AS_OF: local_literal(run.as_of), RUN_AT_UTC: utc_bound(run.as_of, zone)}
    )


# Upper bound on the runs of one schedule that may be broadcast: the runs table
# grows with days x slots of the schedule, never with the data.
MAX_BROADCAST_RUNS = 200_000


def schedule_size(schedule: DaySchedule) -> int:
    first = datetime.strptime(schedule.first_day, "%Y-%m-%d")
    last = datetime.strptime(schedule.last_day, "%Y-%m-%d")
    return ((last - first).days + 1) * len(schedule.slots)


def schedule_windows(spark: SparkSession, schedule: DaySchedule,
                     zone: str = DEFAULT_CONFIG.zone) -> DataFrame:
    """Every run with its UTC window, once per UTC date the window touches.

    Zones are converted here, on days x slots rows, instead of on every event.
    """
    runs = schedule_runs(spark, schedule).select(
        RUN_AS_OF,
        F.expr(f"convert_timezone('{zone}', 'UTC', window_start)").alias("__start_utc"),
        F.expr(f"convert_timezone('{zone}', 'UTC', {RUN_AS_OF})").alias("__end_utc"),
    )
    return runs.withColumn(RUN_AT_UTC, F.col("__end_utc")).withColumn(
        "__utc_day",
        F.explode(F.sequence(F.to_date("__start_utc"), F.to_date("__end_utc"))),
    )


def assign_day_schedule(
    events: DataFrame, schedule: DaySchedule, zone: str = DEFAULT_CONFIG.zone
) -> DataFrame:
    """Each event once per scheduled run whose window holds it.

    Events meet the runs of their UTC arrival date through an equi-join with
    the small runs table (broadcast: its size is bounded by the schedule),
    then the exact window test; no per-event time-zone conversion is needed.
    """
    first = datetime.strptime(schedule.first_day, "%Y-%m-%d")
    last = datetime.strptime(schedule.last_day, "%Y-%m-%d")
    # Coarse constant bounds first so the scan can skip row groups outside the span.
    lo, hi = first.replace(hour=0, minute=0, second=0), last.replace(hour=23, minute=59, second=59)
    coarse = prune_dates(events, lo, hi, zone).where(
        F.col("in_lab_dt_tm").between(utc_bound(lo, zone), utc_bound(hi, zone))
    )
    runs = schedule_windows(events.sparkSession, schedule, zone)
    if schedule_size(schedule) <= MAX_BROADCAST_RUNS:
        runs = F.broadcast(runs)
    return (
        coarse.join(runs, F.expr("CAST(in_lab_dt_tm AS DATE)") == F.col("__utc_day"))
        .where(F.col("in_lab_dt_tm").between(F.col("__start_utc"), F.col("__end_utc")))
        .drop("__utc_day", "__start_utc", "__end_utc")
    )


def schedule_runs(spark: SparkSession, schedule: DaySchedule) -> DataFrame:
    """Every scheduled run as (run_as_of, window_start), empty runs included."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(schedule.first_day).cast("date"), F.lit(schedule.last_day).cast("date"))
        ).alias("d")
    )
    if schedule.days:
        days = days.where(F.col("d").isin(list(schedule.days)))
    slots = F.array(
        *[F.struct(_at(F.col("d"), end).alias("as_of"), _at(F.col("d"), start).alias("start"))
          for start, end in schedule.slots]
    )
    return days.select(F.explode(slots).alias("r")).select(
        F.col("r.as_of").alias(RUN_AS_OF), F.col("r.start").alias("window_start")
    )

