"""Report sinks: CSV records, HTML digest rows and the notification outbox.

Texts are produced by Spark expressions so that the files are written by the
executors in report order; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specimatch.functions.timewindow import datetime_text


def field_text(col: Column, data_type: T.DataType) -> Column:
    """A value as report text: times as yyyy-MM-dd HH:mm:ss, others as strings."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return datetime_text(col)
    return col.cast("string")


def csv_field(text: Column) -> Column:
    """Quote a field holding a comma, quote, CR or LF, doubling inner quotes; NULL is empty."""
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def csv_record(df: DataFrame, columns: list[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(",", *[csv_field(field_text(F.col(c), types[c])) for c in columns])


def csv_header(columns: list[str]) -> str:
    def q(name: str) -> str:
        if any(ch in name for ch in ',"\r\n'):
            return '"' + name.replace('"', '""') + '"'
        return name

    return ",".join(q(c) for c in columns)


def html_escape(text: Column) -> Column:
    """Escape &, < and > (quotes and everything else are kept)."""
    s = F.replace(text, F.lit("&"), F.lit("&amp;"))
    s = F.replace(s, F.lit("<"), F.lit("&lt;"))
    return F.replace(s, F.lit(">"), F.lit("&gt;"))


def html_cell(df: DataFrame, column: str) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    value = F.coalesce(html_escape(field_text(F.col(column), types[column])), F.lit("None"))
    return F.concat(F.lit("<td>"), value, F.lit("</td>"))


def html_header(columns: list[str]) -> str:
    def esc(s: str) -> str:
        return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")

    return "<table><tr><th></th>" + "".join(f"<th>{esc(c)}</th>" for c in columns) + "</tr>"
