"""Band join: pairs of rows of the same key whose instants lie within a tolerance.

Both sides carry a time bucket of the tolerance's width; one side is
repeated into its neighbouring buckets, so the join is an equi-join on
(key, bucket) followed by the exact distance test.  A key with many rows is
thus split by time and never compared all against all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimatch.operators.cohort import null_safe_keys


def epoch_micros_sql(ts: str) -> str:
    """Microseconds since 1970 of a ``timestamp_ntz`` (no session zone involved)."""
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {ts})"


def band_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
              tolerance_seconds: int) -> DataFrame:
    """Rows of ``left`` x ``right`` with equal keys (NULL equal) and |t_l - t_r| <= tolerance.

    Column names other than the keys must differ between the sides; the
    right side's keys are dropped from the output.
    """
    width = tolerance_seconds * 1_000_000
    lb = left.withColumn("__b", F.expr(f"floor({epoch_micros_sql(left_ts)} / {width})"))
    rb = right.withColumn("__b0", F.expr(f"floor({epoch_micros_sql(right_ts)} / {width})"))
    rb = rb.withColumn("__rb", F.explode(F.array(F.col("__b0") - 1, F.col("__b0"),
                                                 F.col("__b0") + 1))).drop("__b0")
    rb = rb.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                   *[c for c in rb.columns if c not in keys])
    cond = null_safe_keys(keys, [f"__r_{k}" for k in keys]) & (F.col("__b") == F.col("__rb"))
    joined = lb.join(rb, cond)
    within = F.expr(
        f"abs({epoch_micros_sql(right_ts)} - {epoch_micros_sql(left_ts)}) <= {width}"
    )
    return joined.where(within).drop("__b", "__rb", *[f"__r_{k}" for k in keys])
