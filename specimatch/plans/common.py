"""Shared plumbing of the jobs: table loading and output folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from specimatch.config import StudyConfig
from specimatch.session import job_dir
from specimatch.sources.tables import LabTables, read_ingested_events


def load_tables(spark: SparkSession, tables_dir: str | LabTables,
                events_path: str | None = None) -> LabTables:
    """The source tables of one folder as they are now, with files added since the last job.

    ``events_path`` names an ingested, date-partitioned event table to read in
    place of the raw events, so windowed jobs prune partitions.  Tables that are
    ready, read from a database for example, are taken as they are.
    """
    if isinstance(tables_dir, LabTables):
        return tables_dir if events_path is None else tables_dir.with_events(
            read_ingested_events(spark, events_path))
    return LabTables.load(spark, tables_dir, events_path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The dataset at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def output_root(spark: SparkSession, tables_dir: str, config: StudyConfig,
                output_dir: str | None = None) -> str:
    """Folder of a job's outputs for one extract and study.

    The name depends on where the tables are and on the study's name only, so
    ledgers, backfills and stream checkpoints go on after the code, another
    setting or the working directory has changed.  Give a changed study its own
    name to start it afresh.
    """
    if output_dir:
        return output_dir
    if isinstance(tables_dir, LabTables):
        raise ValueError("name an output_dir for tables that come from no folder")
    place = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    key = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, config.study, key)
