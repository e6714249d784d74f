"""Results kept per calendar day, each with a mark of the data it was made from.

A day whose mark has changed is out of date and gets a new version; all other
days stay as they are.  New rows lie in a folder of their own until the log of
days names their version, so readers never see half a day and a stopped job
goes on with the first day that the log lacks.  Folders of replaced versions
are no longer read and may be deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.plans.common import read_if_written

LOG = "run_date date, mark string, version string, entry long"


@dataclass(frozen=True)
class DayStore:
    """The folder of one result; its rows carry the column ``run_date``."""

    spark: SparkSession
    path: str

    def log(self) -> list:
        """The entry that counts for each day; never more rows than days."""
        log = read_if_written(self.spark, os.path.join(self.path, "days"))
        return [] if log is None else log.groupBy("run_date").agg(
            *[F.max_by(c, "entry").alias(c) for c in ("mark", "version")], F.max("entry").alias("entry")).collect()

    def versions(self) -> dict[date, str]:
        """The version of each day, which changes when the day is written anew."""
        return {r["run_date"]: r["version"] for r in self.log()}

    def outdated(self, marks: dict[date, str]) -> list[date]:
        """The days of ``marks`` that were never written or from other data."""
        known = {r["run_date"]: r["mark"] for r in self.log()}
        return sorted(d for d, mark in marks.items() if known.get(d) != mark)

    def replace(self, rows: DataFrame, marks: dict[date, str]) -> None:
        """Store the rows of the days of ``marks``; a day without rows is stored as empty."""
        entry = max((r["entry"] for r in self.log()), default=0) + 1
        version = f"v{entry}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", "run_date").parquet(
            os.path.join(self.path, "rows"))
        self.spark.createDataFrame([(d, mark, version, entry) for d, mark in marks.items()], LOG).coalesce(1).write.mode(
            "append").parquet(os.path.join(self.path, "days"))

    def read(self, first_day: date, last_day: date) -> DataFrame | None:
        """The rows of the days between two dates that count, or None where no day ever had rows."""
        rows = read_if_written(self.spark, os.path.join(self.path, "rows"))
        if rows is None:
            return None
        days: dict[str, list[date]] = {}
        for day, version in self.versions().items():
            if first_day <= day <= last_day:
                days.setdefault(version, []).append(day)
        # Only partition columns, so other versions and days are not even listed as files to read.
        wanted = F.lit(False)
        for version, of_version in days.items():
            wanted |= (F.col("version") == version) & F.col("run_date").isin(of_version)
        return rows.where(wanted).drop("version")


def batches(days: Iterable[date], size: int) -> Iterator[list[date]]:
    """Days in order, at most ``size`` at a time."""
    days = sorted(days)
    for i in range(0, len(days), size):
        yield days[i:i + size]
