"""Source tables from text exports, where a value may not fit its declared type.

Every field is read as text under the declared column names and then cast.  A
value that does not fit becomes NULL and is listed beside the row, so one bad
value neither ends the load nor touches other columns.  Records may span lines,
so one task reads a whole file; large tables are best exported in many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType, StructType

from specimatch.sources.schemas import SCHEMAS


def fitted(text: Column, kind: DataType) -> Column:
    """The text as a value of a type, or NULL if it is none.

    Databases write ids and codes with decimals, as in ``17.00``.  No digit may be lost.
    """
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, (IntegralType, DecimalType)):
        exact = text.try_cast(DecimalType(38, 18))
        value = exact.try_cast(kind)
        return F.when(value.cast(DecimalType(38, 18)) == exact, value)
    return text.try_cast(kind)


def read_text_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows of a comma-separated export with a header, in the declared types of a source table.

    ``unreadable`` lists the values that do not fit as ``column=text``, in column
    order.  Texts may hold commas, quotes and line breaks; an empty one is NULL.
    """
    schema = SCHEMAS[name]
    texts = StructType()
    for field in schema.fields:
        texts = texts.add(field.name, StringType())
    raw = spark.read.schema(texts).csv(path, header=True, multiLine=True, escape='"', lineSep="\n", enforceSchema=False,
                                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    bad = [F.when(F.col(f.name).isNotNull() & fitted(F.col(f.name), f.dataType).isNull(), F.concat(F.lit(f"{f.name}="), f.name))
           for f in schema.fields if not isinstance(f.dataType, StringType)]
    return raw.select(*[fitted(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields],
                      F.array_compact(F.array(*bad)).alias("unreadable"))
