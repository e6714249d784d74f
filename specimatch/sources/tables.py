"""Readers for the lab tables (parquet or JDBC), always with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from specimatch.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table straight from the lab database, split on a numeric column.

    Columns are cast to the declared schema so that downstream code sees the
    same types as from parquet (databases often return ids as decimals).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), name)


def read_ingested(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table written by an ingest job, partitioned by UTC arrival date."""
    date = StructField("in_lab_date", DateType(), True)
    return spark.read.schema(StructType(SCHEMAS[name].fields + [date])).parquet(path)


def read_ingested_events(spark: SparkSession, path: str) -> DataFrame:
    """The ingested event table."""
    return read_ingested(spark, path, "um_charge_event_st")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Give a result its declared lower-case column names and types."""
    by_lower = {c.lower(): c for c in df.columns}
    schema = SCHEMAS[name]
    return df.select(
        *[df[by_lower[f.name]].cast(f.dataType).alias(f.name) for f in schema.fields]
    )


@dataclass(frozen=True)
class LabTables:
    """The ten source tables of one extract, as lazy DataFrames."""

    person: DataFrame
    person_alias: DataFrame
    encounter: DataFrame
    events: DataFrame
    lab_result: DataFrame
    perform_result: DataFrame
    long_text: DataFrame
    code_value: DataFrame
    reference_range: DataFrame
    result_format: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str,
             events_path: str | None = None, results_path: str | None = None) -> "LabTables":
        """Load the tables; ``events_path`` names an ingested event table
        partitioned by ``in_lab_date`` to read instead of the raw events.

        ``results_path`` likewise names the folder of ingested results.  These
        hold a result once per arrival date, so they serve the jobs that report
        on a window, not those that count results.
        """

        def r(name: str) -> DataFrame:
            if results_path and name in ("lab_result", "perform_result"):
                return read_ingested(spark, os.path.join(results_path, name), name)
            return read_table(spark, tables_dir, name)

        events = r("um_charge_event_st") if events_path is None else read_ingested_events(
            spark, events_path)
        return cls(
            person=r("person"),
            person_alias=r("person_alias"),
            encounter=r("encounter"),
            events=events,
            lab_result=r("lab_result"),
            perform_result=r("perform_result"),
            long_text=r("long_text"),
            code_value=r("code_value"),
            reference_range=r("reference_range_factor"),
            result_format=r("result_format"),
        )

    def with_events(self, events: DataFrame) -> "LabTables":
        """The same tables with another event source (a stream or a pre-filtered table)."""
        return LabTables(
            self.person, self.person_alias, self.encounter, events, self.lab_result,
            self.perform_result, self.long_text, self.code_value, self.reference_range,
            self.result_format,
        )
