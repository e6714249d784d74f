"""Report window rule, time-zone conversion and local time texts.

Stored times are ``timestamp_ntz`` meaning UTC.  Conversions use
``convert_timezone`` with explicit zones so the results never depend on the
session time zone.  Texts are cut from the string cast of a ``timestamp_ntz``
(``date_format`` would route through the session zone).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from specimatch.config import DEFAULT_CONFIG, StudyConfig

TEXT_FORMAT = "%Y-%m-%d %H:%M:%S"


def now_local(zone: str = DEFAULT_CONFIG.zone) -> datetime:
    """The current wall-clock time of the zone, truncated to the second."""
    from zoneinfo import ZoneInfo

    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)


def parse_local(text: str | datetime, zone: str = DEFAULT_CONFIG.zone) -> datetime:
    """Parse ``yyyy-MM-dd HH:mm:ss`` local wall-clock text, keeping the time.

    ``"now"`` is the current local time, read once, so one value fixes both
    the window and the MRN moment of a run.
    """
    if isinstance(text, datetime):
        return text.replace(microsecond=0)
    if text.strip().lower() == "now":
        return now_local(zone)
    return datetime.strptime(text.strip(), TEXT_FORMAT)


def as_text(value: datetime) -> str:
    return value.strftime(TEXT_FORMAT)


@dataclass(frozen=True)
class ReportWindow:
    """Local bounds of one report run; both ends are inclusive."""

    as_of: datetime
    start: datetime
    end: datetime

    @property
    def is_empty(self) -> bool:
        return self.start > self.end


def report_window(as_of: str | datetime, config: StudyConfig = DEFAULT_CONFIG) -> ReportWindow:
    """Start at the early start before the cutoff, else at the late start; end at as_of."""
    run = parse_local(as_of, config.zone)
    start_time = config.early_start if run.time() < config.cutoff else config.late_start
    return ReportWindow(run, datetime.combine(run.date(), start_time), run)


def window_start_col(as_of: Column, config: StudyConfig = DEFAULT_CONFIG) -> Column:
    """The report window start for a column of local run times."""
    day = F.to_date(as_of)
    cutoff = F.lit(config.cutoff.strftime("%H:%M:%S"))
    clock = F.substring(as_of.cast("string"), 12, 8)

    def at(t: time) -> Column:
        return F.make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day),
            F.lit(t.hour), F.lit(t.minute), F.lit(t.second),
        )

    return F.when(clock < cutoff, at(config.early_start)).otherwise(at(config.late_start))


def local_literal_sql(value: str | datetime) -> str:
    return f"TIMESTAMP_NTZ '{as_text(parse_local(value))}'"


def local_literal(value: str | datetime) -> Column:
    """A local wall-clock literal as ``timestamp_ntz`` (never via the session zone)."""
    return F.expr(local_literal_sql(value))


def local_to_utc(ts: Column, zone: str = DEFAULT_CONFIG.zone) -> Column:
    """Local wall-clock time to UTC; a time in the spring gap moves forward."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)


def utc_to_local(ts: Column, zone: str = DEFAULT_CONFIG.zone) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def local_to_utc_sql(ts: str, zone: str = DEFAULT_CONFIG.zone) -> str:
    return f"convert_timezone('{zone}', 'UTC', {ts})"


def utc_to_local_sql(ts: str, zone: str = DEFAULT_CONFIG.zone) -> str:
    return f"convert_timezone('UTC', '{zone}', {ts})"


def minutes_between_sql(start: str, end: str) -> str:
    """Whole minutes from start to end, truncated toward zero, whatever the session time zone."""
    return f"CAST(CAST({end} - {start} AS INTERVAL MINUTE) AS BIGINT)"


def utc_bound_sql(value: str | datetime, zone: str = DEFAULT_CONFIG.zone) -> str:
    return local_to_utc_sql(local_literal_sql(value), zone)


def utc_bound(value: str | datetime, zone: str = DEFAULT_CONFIG.zone) -> Column:
    """A constant UTC bound from local text; Catalyst folds it into a literal
    that reaches the parquet scan as a pushed filter."""
    return F.expr(utc_bound_sql(value, zone))


def date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a ``timestamp_ntz``."""
    return F.substring(ts.cast("string"), 1, 10)


def datetime_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a ``timestamp_ntz``; fractions are dropped."""
    return F.substring(ts.cast("string"), 1, 19)


def stamp_text(ts: Column) -> Column:
    """Compact ``yyyyMMddHHmmss`` stamp of a ``timestamp_ntz``."""
    return F.translate(datetime_text(ts), "- :", "")


def local_date(ts_utc: Column, zone: str = DEFAULT_CONFIG.zone) -> Column:
    """Local calendar date of a UTC instant."""
    return F.to_date(utc_to_local(ts_utc, zone))


def in_window_sql(ts_utc: str, start_local, end_local, zone: str = DEFAULT_CONFIG.zone) -> str:
    """Arrival between two local bounds, both inclusive, compared in UTC.

    The bounds are converted, not the column, so the predicate stays a plain
    range on the stored column and is pushed to the scan.
    """
    return (f"{ts_utc} BETWEEN {utc_bound_sql(start_local, zone)} "
            f"AND {utc_bound_sql(end_local, zone)}")
