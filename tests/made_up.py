"""A small lab written as tables: tests add people, specimens and orders and name only what matters.

All names, numbers and results are made up.  Times are UTC; the lab is five hours behind.
"""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from specimatch.sources.schemas import SCHEMAS

UNIT, OTHER_UNIT, OUTSIDE = 2710000101, 2710000102, 2710000140
CBC, BLOOD_CULTURE, URINE_CULTURE = 2730000001, 2730000101, 2730000102
WBC, ABS_NEUT = 2750000001, 2750000002
VERIFIED, CORRECTED, PERFORMED = 2760000001, 2760000002, 2760000003
NUMERIC = 2770000003
LONG_AGO = datetime(2020, 1, 1)


def at(text: str) -> datetime:
    """A moment of January 2024: ``15 14:30`` is the 15th at half past two."""
    day, clock = text.split()
    return datetime.fromisoformat(f"2024-01-{int(day):02} {clock}")


class Lab:
    def __init__(self):
        self.rows: dict[str, list[tuple]] = {name: [] for name in SCHEMAS}
        self.ids = 1000
        names = {UNIT: "Unit A", OTHER_UNIT: "Unit B", OUTSIDE: "Elsewhere", CBC: "CBC", BLOOD_CULTURE: "Blood Culture",
                 URINE_CULTURE: "Urine Culture", WBC: "WBC", ABS_NEUT: "Abs Neut"}
        self.rows["code_value"] = [(code, 1, None, name, 1) for code, name in names.items()] + [
            (VERIFIED, 1901, "VERIFIED", "Verified", 1), (CORRECTED, 1901, "CORRECTED", "Corrected", 1),
            (PERFORMED, 1901, "PERFORMED", "Performed", 1), (NUMERIC, 1500, "3", "Numeric", 1)]
        self.rows["reference_range_factor"] = [(1, 3, Decimal("4"), Decimal("10"), 9, WBC)]

    def new_id(self) -> int:
        self.ids += 1
        return self.ids

    def person(self, name: str, mrn: str | None = None, unit: int = UNIT) -> tuple[int, int]:
        """(person id, encounter id)"""
        person, visit = self.new_id(), self.new_id()
        self.rows["person"].append((person, name, None, LONG_AGO))
        self.rows["encounter"].append((visit, person, unit, None, LONG_AGO, None))
        if mrn:
            self.alias(person, mrn, LONG_AGO, None)
        return person, visit

    def alias(self, person: int, mrn: str, since: datetime, until: datetime | None) -> None:
        self.rows["person_alias"].append((self.new_id(), person, "MRN", mrn, since, until))

    def visit(self, person: int, unit: int) -> tuple[int, int]:
        """Another encounter of a person."""
        visit = self.new_id()
        self.rows["encounter"].append((visit, person, unit, None, LONG_AGO, None))
        return person, visit

    def event(self, who: tuple[int, int], accession: str, arrived: str, order: int, result: int | None = None,
              loaded: str | None = None) -> None:
        self.rows["um_charge_event_st"].append(
            (result, who[1], who[0], accession, at(arrived), order, None, None, at(loaded or arrived)))

    def cbc(self, who: tuple[int, int], accession: str, arrived: str, value: str = "7", assay: int = WBC, loaded: str | None = None,
            status: int = VERIFIED, range_id: int = 1) -> int:
        """A blood count result with one performance; returns the result's id."""
        result = self.new_id()
        self.rows["lab_result"].append((result, assay, CBC))
        self.event(who, accession, arrived, CBC, result)
        self.perform(result, value, loaded or arrived, status, range_id)
        return result

    def perform(self, result: int, value: str, loaded: str, status: int = VERIFIED, range_id: int = 1) -> int:
        performance = self.new_id()
        self.rows["perform_result"].append((performance, result, status, NUMERIC, range_id, 9, 0, None, Decimal(value),
                                            None, None, None, at(loaded), at(loaded)))
        return performance

    def micro(self, who: tuple[int, int], accession: str, arrived: str, order: int = BLOOD_CULTURE, loaded: str | None = None) -> None:
        self.event(who, accession, arrived, order, loaded=loaded)

    def write(self, spark, folder: str) -> str:
        for name, rows in self.rows.items():
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
        return folder
