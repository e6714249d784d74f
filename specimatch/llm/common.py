"""What several operators share: reading tables, checked broadcasts, training samples."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``, from any store that Spark reads."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def row_id() -> Column:
    """The id of a document; one without an id gets a hash of its text instead."""
    return F.coalesce("doc_id", F.xxhash64(F.lit("text"), "text"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hint a broadcast only where the counted rows are few; else leave the join to Spark.

    ``df`` should be cheap to count: a checkpointed or stored table of narrow rows.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """True for the documents of one fold by the CRC of their id; they never train a model.

    Documents without an id are held out of every model.
    """
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                    max_rows: int, *columns: Column) -> DataFrame:
    """(doc_id, text, columns, label) of at most ``max_rows`` labelled documents outside the held-out fold.

    The choice is by a hash of the id, so it is random to the labels and the
    same in every run.  The sample is bounded, hence safe to broadcast.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & ~held_out("doc_id", folds, fold))
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *columns).join(
        F.broadcast(chosen), "doc_id")
