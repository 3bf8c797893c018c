"""Survivorship: one row per entity built from its records' first known values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_non_null(df: DataFrame, key: str, cols, order) -> DataFrame:
    """One row per non-NULL ``key``; each column independently takes its first
    non-NULL value when the entity's rows are ordered by ``order`` (a list of
    columns, ascending).  NULL when no row has a value.

    ``min_by`` skips rows whose ordering is NULL, so masking the ordering where the
    value is NULL yields the first non-NULL value.  It is a partial aggregate: a
    hot entity (one officer filing a tenth of all reports) is reduced on the map
    side before the shuffle.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(c) for c in cols]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def first_row(df: DataFrame, key: str, order, cols=None) -> DataFrame:
    """One whole row per non-NULL ``key``: the row that comes first by ``order``
    (remaining columns break ties deterministically)."""
    cols = [c for c in (cols or df.columns) if c != key]
    rest = [c for c in cols if c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(packed).alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])
    )
