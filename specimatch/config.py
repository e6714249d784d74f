"""Study configuration: time zone, report window rule and code allow-lists.

All lists are plain tuples of dictionary codes so the same operators serve any
pair of test families.  The defaults describe the study the report was written
for; pass a different ``StudyConfig`` to run another one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import time


def code_range(first: int, last: int) -> tuple[int, ...]:
    """Inclusive run of consecutive dictionary codes."""
    return tuple(range(first, last + 1))


@dataclass(frozen=True)
class StudyConfig:
    # Names the folder of the study's outputs.
    study: str = "enrollment"
    # Wall-clock zone of the sites; stored times are UTC.
    zone: str = "America/New_York"
    # Report window rule: a run before the cutoff starts at early_start,
    # later runs start at late_start; the window ends at the run time.
    early_start: time = time(4, 0, 0)
    late_start: time = time(10, 0, 0)
    cutoff: time = time(10, 36, 0)
    # Nurse units taking part in the study.
    units: tuple[int, ...] = code_range(2710000101, 2710000111)
    # Orderables of the two test families.
    cbc_orders: tuple[int, ...] = (2730000001, 2730000002)
    micro_orders: tuple[int, ...] = code_range(2730000101, 2730000159)
    # Assays kept on CBC results (a NULL assay is always kept).
    assays: tuple[int, ...] = (0,) + code_range(2750000001, 2750000005)
    # Patient facilities kept (a NULL facility is always kept).
    facilities: tuple[int, ...] = (0,) + code_range(2720000001, 2720000077)
    # Result statuses that count as verified.
    status_code_set: int = 1901
    accepted_meanings: tuple[str, ...] = ("VERIFIED", "AUTOVERIFIED", "CORRECTED")
    # Display decimals when an analyzer/assay pair has no format row.
    default_decimals: int = 2
    # Columns the CBC and micro extracts are matched on (NULL equals NULL).
    match_keys: tuple[str, ...] = ("patient_name", "mrn", "pt_location")
    # Notification settings.
    recipients: tuple[str, ...] = ("lab-study@example.org",)
    subject_prefix: str = "Enrollment candidates"

    @property
    def study_orders(self) -> tuple[int, ...]:
        return self.cbc_orders + self.micro_orders


DEFAULT_CONFIG = StudyConfig()

# Fixed run time used when a job is called without one, so that repeated runs
# give the same answer.  Production callers pass the real run time.
DEFAULT_AS_OF = "2024-01-15 23:59:59"

# Local calendar span replayed by the backfill jobs.
SPAN_FIRST_DAY = "2024-01-01"
SPAN_LAST_DAY = "2024-03-31"
