"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Texts that analysts' exports use for a missing value (compared case-sensitively,
# after trimming spaces).
MISSING_TOKENS = ("", "null", "NULL", "na", "N/A", "n/a", "unknown", "Unknown")


def blank_to_null(c: Column) -> Column:
    """Trim spaces (only U+0020; tabs survive) and turn an empty result into NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def tokens_to_null(c: Column, tokens=MISSING_TOKENS) -> Column:
    """Trim spaces and turn any placeholder token into NULL."""
    t = F.trim(c)
    return F.when(~t.isin(list(tokens)), t)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_strings(df: DataFrame, cols=None, how=blank_to_null) -> DataFrame:
    """Apply one cleansing expression to every (or the given) string column at once."""
    cols = string_columns(df) if cols is None else list(cols)
    return df.withColumns({c: how(F.col(c)) for c in cols}) if cols else df


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULL with a default per column (``Unknown``, empty text, 0 ...)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
