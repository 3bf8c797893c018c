"""Numeric expressions: exact rounding of ratios, finite defaults, 0/1 flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def round_ratio(num: Column, den: Column, places: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` are integers (counts, day sums).  The rounding is done in
    exact integer arithmetic, so 100 * 1 / 8 = 12.5 and 2 / 3 = 0.67 regardless of
    how the quotient would be represented as a double.  NULL when ``den`` is 0 or
    NULL.
    """
    unit = 10**places
    n = num.cast("long") * F.lit(scale * unit)
    d = den.cast("long")
    a = F.abs(n) * 2 + d
    b = d * 2
    q = (a - F.pmod(a, b)) / b  # exact integer quotient
    return F.when(d != 0, F.signum(n) * q / F.lit(float(unit))).cast("double")


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round a decimal-valued expression half away from zero."""
    return F.round(c, places).cast("double")


def cents(c: Column) -> Column:
    """A money amount as a whole number of cents (amounts carry two decimals)."""
    return F.round(c.cast("decimal(38,6)") * 100, 0).cast("long")


def finite_or(c: Column, value: float = 0.0) -> Column:
    """Cast to double; NULL, NaN and infinities become ``value``."""
    d = c.try_cast("double")
    bad = d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf")))
    return F.when(bad, F.lit(float(value))).otherwise(d)


def booleans_to_int(df: DataFrame) -> DataFrame:
    """Every boolean column becomes 0/1, keeping NULL."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, BooleanType)]
    return df.withColumns({c: F.col(c).cast("int") for c in cols}) if cols else df
