"""As-of lookup: the latest earlier row of the same key, however old.

A key's rows are taken day by day.  Within a day a running maximum finds the
latest row so far; what earlier days leave is carried over one row per key and
day.  So a busy key is spread over its days, and no window holds all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asked: DataFrame, known: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """``asked`` (distinct rows with ``key`` and ``at``) with the greatest of each value up to ``at``.

    ``known`` has ``key``, ``at`` and one column per value: a struct whose first
    field is ``at``, or null, so that the greatest is the latest.  Both ends count.
    """
    day = F.to_date(at).alias("__day")
    per_day = known.groupBy(key, day).agg(*[F.max(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    # Every day with a question or a value gets what the days before it left.
    days = per_day.join(asked.select(key, day).distinct(), [key, "__day"], "full")
    carried = days.select(key, "__day", *[F.max(v).over(earlier).alias(f"__{v}") for v in values])
    rows = known.select(key, at, *values, F.lit(None).alias("__asked")).unionByName(
        asked.select(key, at, F.struct(*asked.columns).alias("__asked")), allowMissingColumns=True)
    so_far = Window.partitionBy(key, "__day").orderBy(at)  # rows of one moment count together
    found = rows.withColumn("__day", F.to_date(at)).select(
        key, "__day", "__asked", *[F.max(v).over(so_far).alias(v) for v in values]).where("__asked IS NOT NULL")
    return found.join(carried, [key, "__day"], "left").select(
        "__asked.*", *[F.coalesce(v, f"__{v}").alias(v) for v in values])
