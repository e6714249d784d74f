"""Consecutive row numbers in a sorted frame without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specimatch.session import work_dir


def number_rows(sorted_df: DataFrame, out_col: str = "row_no", start: int = 1) -> DataFrame:
    """Number the rows of a sorted frame in order, from ``start``.

    The sorted rows are stored once with their partition and position, so that
    all later steps see the same order.  Each partition is numbered on its own
    and shifted by the sizes of the partitions before it (a table of one row per
    partition), so no task ever sees the whole frame.
    """
    work_dir(sorted_df.sparkSession)  # makes sure a checkpoint folder is configured
    tagged = sorted_df.withColumn("__part", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id()
    ).checkpoint()
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, ["__offset"])
    within = Window.partitionBy("__part").orderBy("__pos")
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(out_col, F.col("__offset") + F.row_number().over(within) + (start - 1))
        .drop("__part", "__pos", "__offset")
    )
