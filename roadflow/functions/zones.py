"""Zone spellings and their comparison key.

Districts arrive spelled in many ways: case, spaces, no-break spaces, hyphens
and composed or decomposed accents. The comparison key is the spelling put in
Unicode NFC, lower-cased, with every run of white space or hyphens replaced by
one space, and trimmed. Spark has no NFC function, so the key is computed by a
small Arrow-batched helper over the *distinct* spellings only and joined back;
callers aggregate before the join so the big side never reaches Python.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SEPARATOR_RUN = re.compile(r"[\s\-]+")


def zone_key_of(zone: str | None) -> str | None:
    """The comparison key of one spelling; None stays None."""
    if zone is None:
        return None
    return _SEPARATOR_RUN.sub(" ", unicodedata.normalize("NFC", zone).lower()).strip()


def _zone_keys(zones: pd.Series) -> pd.Series:
    return zones.map(zone_key_of, na_action="ignore")


# Arrow-batched zone key of a string column. Marked non-deterministic only so
# the optimizer evaluates it once where it is written, instead of copying it
# into every filter pushed below it.
zone_key = F.pandas_udf(_zone_keys, StringType()).asNondeterministic()


def zone_key_table(df: DataFrame, zone_col: str = "zone", key_col: str = "zone_key") -> DataFrame:
    """One row per distinct non-null spelling in ``zone_col`` with its key."""
    return (
        df.select(zone_col)
        .where(F.col(zone_col).isNotNull())
        .distinct()
        .withColumn(key_col, zone_key(F.col(zone_col)))
    )
