"""Catalogue of the library's jobs by name, for the command line and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from specimatch.plans import audit_jobs, backfill_jobs, cohort_jobs, coverage_jobs, identity_jobs, lookup_jobs, report, study_jobs
from specimatch.streaming.alerts import streaming_new_match_alerts
from specimatch.streaming.arrivals import streaming_micro_arrivals
from specimatch.streaming.dedup import streaming_event_dedup
from specimatch.streaming.matching import streaming_enrollment_match

_MODULES = (report, lookup_jobs, audit_jobs, cohort_jobs, backfill_jobs, coverage_jobs, identity_jobs, study_jobs)
_SKIP = {"load_tables", "output_root", "run_extracts", "report_wide", "schedule_report_wide",
         "refresh_backfill", "backfill_rows", "classify_events", "specimen_outcomes", "study_lists"}


def catalogue() -> dict[str, Callable]:
    """Every public job: a function of (spark, tables_dir, ...) returning a DataFrame."""
    jobs: dict[str, Callable] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and not name.startswith("_") and name not in _SKIP
                    and getattr(fn, "__module__", None) == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")):
                jobs[name] = fn
    for fn in (streaming_event_dedup, streaming_micro_arrivals, streaming_new_match_alerts,
               streaming_enrollment_match):
        jobs[fn.__name__] = fn
    return jobs
