"""Data-quality operators: rule flags, the blocking gate, de-duplication, column checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add a 0/1 column per named rule (1 = the row breaks it; NULL counts as 0)
    and their sum as ``blocking_issue_count``, in one projection."""
    flags = {name: F.coalesce(cond.cast("int"), F.lit(0)) for name, cond in rules.items()}
    df = df.withColumns(flags)
    total = sum((F.col(n) for n in rules), F.lit(0))
    return df.withColumn("blocking_issue_count", total.cast("int"))


def keep_valid(df: DataFrame) -> DataFrame:
    """Rows with no blocking issue."""
    return df.filter(F.col("blocking_issue_count") == 0)


def latest_per_key(df: DataFrame, key: str, order: str = "ingested_at", within=()) -> DataFrame:
    """One row per non-NULL key (and per value of the columns ``within``): the copy with
    the greatest ``order`` value.

    Copies with equal ``order`` are broken by comparing the remaining columns, so
    the choice is deterministic.  Written as a grouped ``max`` of a struct, which
    Spark aggregates partially on the map side before the shuffle, so a key with
    many copies never gathers them in one place.
    """
    others = [c for c in df.columns if c not in (key, order, *within)]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in others])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key, *within)
        .agg(F.max(packed).alias("_best"))
        .select(key, *within, *[F.col(f"_best.{c}").alias(c) for c in [order] + others])
        .select(*df.columns)
    )


def require_columns(df: DataFrame, required) -> DataFrame:
    """Fail early on duplicate column names or on a missing required column."""
    cols = df.columns
    dupes = sorted({c for c in cols if cols.count(c) > 1})
    if dupes:
        raise ValueError(f"duplicate columns: {dupes}")
    missing = [c for c in required if c not in cols]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df
