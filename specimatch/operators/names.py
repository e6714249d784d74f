"""Name normalisation for the namesake audit (Arrow-batched pandas UDF).

Spark has no Unicode normalisation function, so this one helper runs in
Python on Arrow batches: NFC, Unicode default lower case, white space runs
collapsed to one space, then trimmed.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def normalize_name_value(name: str | None) -> str | None:
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).lower()
    return _SPACE_RUN.sub(" ", folded).strip(" ")


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_value, na_action="ignore")
