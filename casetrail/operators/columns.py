"""Column-set operators: conforming a table to the names and types a job expects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType


def conform(df: DataFrame, renames: dict[str, str] | None = None, dates=(), drops=()) -> DataFrame:
    """Rename the columns that exist, coerce date columns (NULL when unparseable)
    and drop identifying columns that a downstream job must not see.

    Missing names are ignored, so the same call serves tables of slightly
    different vintages.
    """
    present = set(df.columns)
    renames = {k: v for k, v in (renames or {}).items() if k in present}
    if renames:
        df = df.withColumnsRenamed(renames)
    types = dict(df.dtypes)
    coerce = {c: F.col(c).try_cast("date") for c in dates if c in types and types[c] != DateType().simpleString()}
    if coerce:
        df = df.withColumns(coerce)
    gone = [c for c in drops if c in df.columns]
    return df.drop(*gone) if gone else df
