"""The enrollment report: extracts, the match, and its CSV, digest and outbox.

A run materialises its matched rows once as a table in the run's folder; the
returned report, the CSV records, the digest and the outbox row are all read
from that table, so each output is computed from the same rows and a lost
executor recomputes only from the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.config import (
    DEFAULT_AS_OF,
    DEFAULT_CONFIG,
    SPAN_FIRST_DAY,
    SPAN_LAST_DAY,
    StudyConfig,
)
from specimatch.functions.timewindow import as_text, local_literal, report_window
from specimatch.operators.cohort import match_wide, public_report, report_sort_keys
from specimatch.operators.extracts import (
    REPORT_COLUMNS,
    cbc_extract_wide,
    micro_extract_wide,
    public_cbc,
    public_micro,
    results_between,
)
from specimatch.operators.ordering import number_rows
from specimatch.operators.runs import SingleRun, assign_single_run
from specimatch.plans.common import load_tables, output_root
from specimatch.sources.sinks import csv_header, csv_record, html_cell, html_header
from specimatch.sources.tables import LabTables

SPAN_START = f"{SPAN_FIRST_DAY} 00:00:00"
SPAN_END = f"{SPAN_LAST_DAY} 23:59:59"
ROWS_PER_PIECE = 10_000


def run_extracts(tables: LabTables, run: SingleRun, config: StudyConfig = DEFAULT_CONFIG
                 ) -> tuple[DataFrame, DataFrame]:
    tagged = assign_single_run(tables.events, run, config.zone)
    tables = results_between(tables, run.start, run.end, config.zone)
    return cbc_extract_wide(tagged, tables, config), micro_extract_wide(tagged, tables, config)


def report_wide(tables: LabTables, run: SingleRun, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    cbc, micro = run_extracts(tables, run, config)
    return match_wide(cbc, micro, config)


def cbc_extract(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                config: StudyConfig = DEFAULT_CONFIG, events_path: str | None = None) -> DataFrame:
    """Verified CBC results of study-unit patients that arrived in the run's window."""
    tables = load_tables(spark, tables_dir, events_path)
    cbc, _ = run_extracts(tables, SingleRun.at(as_of, config), config)
    return public_cbc(cbc)


def micro_extract(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                  config: StudyConfig = DEFAULT_CONFIG, events_path: str | None = None
                  ) -> DataFrame:
    """Microbiology orders of study-unit patients that arrived in the run's window."""
    tables = load_tables(spark, tables_dir, events_path)
    _, micro = run_extracts(tables, SingleRun.at(as_of, config), config)
    return public_micro(micro)


def enrollment_report_range(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                            end: str = SPAN_END, config: StudyConfig = DEFAULT_CONFIG,
                            events_path: str | None = None) -> DataFrame:
    """The report for explicit local bounds (both inclusive); the MRN is taken at the end."""
    tables = load_tables(spark, tables_dir, events_path)
    return public_report(report_wide(tables, SingleRun.between(start, end), config))


class ReportPublication:
    """One run of the report and its published outputs."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                 config: StudyConfig = DEFAULT_CONFIG, output_dir: str | None = None,
                 events_path: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.events_path = events_path
        self.config = config
        self.window = report_window(as_of, config)
        self.stamp = self.window.as_of.strftime("%Y%m%d%H%M%S")
        root = output_root(spark, tables_dir, config, output_dir)
        self.rows_path = os.path.join(root, "report_rows", f"run_{self.stamp}")
        self.csv_path = os.path.join(root, "report_csv", f"enrollment_candidates_{self.stamp}")
        self.outbox_path = os.path.join(root, "outbox")
        self._materialized = False

    # -- rows -------------------------------------------------------------
    def materialize(self) -> "ReportPublication":
        if not self._materialized:
            tables = load_tables(self.spark, self.tables_dir, self.events_path)
            run = SingleRun(self.window.start, self.window.end, self.window.as_of)
            report_wide(tables, run, self.config).write.mode("overwrite").parquet(self.rows_path)
            self._materialized = True
        return self

    def wide(self) -> DataFrame:
        self.materialize()
        return self.spark.read.parquet(self.rows_path)

    def report(self) -> DataFrame:
        return public_report(self.wide())

    # -- CSV --------------------------------------------------------------
    def _records(self) -> DataFrame:
        sorted_rows = self.wide().orderBy(*report_sort_keys())
        return sorted_rows.select(csv_record(sorted_rows, list(REPORT_COLUMNS)).alias("record"))

    def write_csv(self) -> str:
        header = self.spark.range(1).select(F.lit(csv_header(list(REPORT_COLUMNS))).alias("record"))
        header.coalesce(1).unionByName(self._records()).write.mode("overwrite").option(
            "lineSep", "\n"
        ).text(self.csv_path)
        return self.csv_path

    def csv_records(self) -> DataFrame:
        return number_rows(self._records(), "record_no").select("record_no", "record").orderBy(
            "record_no"
        )

    # -- digest -----------------------------------------------------------
    def digest(self, row_numbers: bool = True) -> DataFrame:
        wide = self.wide()
        cells = F.concat(*[html_cell(wide, c) for c in REPORT_COLUMNS])
        header = html_header(list(REPORT_COLUMNS))
        if not row_numbers:
            header = header.replace("<th></th>", "", 1)
        number = "'<th>', i, '</th>', " if row_numbers else ""
        rows = number_rows(wide.orderBy(*report_sort_keys()).select(cells.alias("cells")), "i", 0).selectExpr(
            f"i div {ROWS_PER_PIECE} AS piece", "i", f"concat('<tr>', {number}cells, '</tr>') AS html")
        # Rows are joined to pieces of bounded size first, so the last task only puts these together.
        pieces = rows.groupBy("piece").agg(
            F.expr("listagg(html) WITHIN GROUP (ORDER BY i)").alias("html"), F.count("*").alias("rows"))
        agg = pieces.agg(F.expr("listagg(html) WITHIN GROUP (ORDER BY piece)").alias("body"), F.sum("rows").alias("rows"))
        html = F.concat(F.lit(header), F.coalesce("body", F.lit("")), F.lit("</table>"))
        return agg.select(html.alias("html"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))

    # -- outbox -----------------------------------------------------------
    def subject(self) -> str:
        return (f"{self.config.subject_prefix} {as_text(self.window.start)} to "
                f"{as_text(self.window.end)}")

    def outbox_row(self, row_numbers: bool = True) -> DataFrame:
        subject = self.subject()
        return self.digest(row_numbers).select(
            F.array(*[F.lit(r) for r in self.config.recipients]).alias("recipients"),
            F.lit(subject).alias("subject"),
            F.concat(F.lit(f"<h2>{subject}</h2> <br> "), F.col("html"), F.lit(" <br>")).alias("body"),
            F.lit(self.csv_path).alias("attachment"),
            F.col("rows").alias("report_rows"),
            local_literal(self.window.as_of).alias("run_as_of"),
            F.lit(self.stamp).alias("run_stamp"),
        )

    def write_outbox(self, row_numbers: bool = True) -> str:
        self.outbox_row(row_numbers).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("run_stamp").parquet(self.outbox_path)
        return self.outbox_path

    def publish(self, row_numbers: bool = True) -> "ReportPublication":
        self.materialize()
        self.write_csv()
        self.write_outbox(row_numbers)
        return self


def enrollment_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      config: StudyConfig = DEFAULT_CONFIG, output_dir: str | None = None,
                      events_path: str | None = None) -> DataFrame:
    """Every verified CBC result paired with every micro order of the same patient
    name, MRN and unit in the run's window; writes the CSV and the outbox row."""
    pub = ReportPublication(spark, tables_dir, as_of, config, output_dir, events_path)
    return pub.publish().report()


def report_csv_export(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      config: StudyConfig = DEFAULT_CONFIG, output_dir: str | None = None
                      ) -> DataFrame:
    """Write the report CSV folder stamped with the run time; return its data records."""
    pub = ReportPublication(spark, tables_dir, as_of, config, output_dir)
    pub.write_csv()
    return pub.csv_records()


def report_html_digest(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                       config: StudyConfig = DEFAULT_CONFIG, output_dir: str | None = None,
                       row_numbers: bool = True) -> DataFrame:
    """The report as one escaped HTML table, its rows numbered unless told otherwise."""
    return ReportPublication(spark, tables_dir, as_of, config, output_dir).digest(row_numbers)


def message_outbox(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                   config: StudyConfig = DEFAULT_CONFIG, output_dir: str | None = None,
                   row_numbers: bool = True) -> DataFrame:
    """Compose and store the run's notification, its rows numbered unless told otherwise; return its outbox row."""
    pub = ReportPublication(spark, tables_dir, as_of, config, output_dir).publish(row_numbers)
    return spark.read.parquet(pub.outbox_path).where(F.col("run_stamp").cast("string") == pub.stamp).select(
        "recipients", "subject", "body", "attachment", "report_rows"
    )
