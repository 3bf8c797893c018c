"""Aggregate shapes from which the reports are composed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio


def count_by(df: DataFrame, keys, id_col: str = "crime_case_key", name: str = "cases") -> DataFrame:
    """Exact distinct count of ``id_col``, grouped by ``keys`` (or global when empty)."""
    agg = F.count_distinct(F.col(id_col)).alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def share_of_total(df: DataFrame, measure: str, name: str = "pct", places: int = 2, within=None) -> DataFrame:
    """Percentage of ``measure`` in the total (or within the ``within`` groups).

    The total is an aggregate of the already-aggregated rows, joined back by a
    window over the small result, so no second pass over the base data happens.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return df.withColumn(name, round_ratio(F.col(measure), F.sum(measure).over(w), places, scale=100))


def period_change(df: DataFrame, keys, period: str, measure: str) -> DataFrame:
    """Percent change of ``measure`` from the previous *observed* period of each group.

    Adds ``previous_<measure>`` and ``change_pct``; a group's first period has no
    previous value and is dropped.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    prev = F.lag(measure).over(w)
    out = df.withColumn("_prev", prev).filter(F.col("_prev").isNotNull())
    return out.withColumn(
        "change_pct", round_ratio(F.col(measure) - F.col("_prev"), F.col("_prev"), 2, scale=100)
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be a total order), ranked 1..k.

    Sort plus limit plans as a TakeOrderedAndProject: each partition keeps its own
    top k, and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    if rank_name:
        top = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top


def top_value_per_group(df: DataFrame, keys, col: str, name: str) -> DataFrame:
    """Most frequent non-NULL value of ``col`` per group; ties go to the lowest value."""
    return df.groupBy(*keys).agg(F.mode(F.col(col), deterministic=True).alias(name))


def composition(df: DataFrame, row_keys, col: str, measure: str, values, places: int = 2) -> DataFrame:
    """Zero-filled cross-tabulation in long form, with each cell's share of its row.

    ``df`` holds counts per (row keys, ``col``); ``values`` has the values of ``col`` to show, as
    a list or as an array column.  Each row key gets one row per value, to which the counts are
    joined.
    """
    if not isinstance(values, Column):
        values = F.array(*map(F.lit, values)).cast(f"array<{dict(df.dtypes)[col]}>")
    grid = df.select(*row_keys).distinct().withColumn(col, F.explode(values))
    counts = df.groupBy(*row_keys, col).agg(F.sum(measure).alias(measure))
    filled = grid.join(counts, [*row_keys, col], "left").fillna(0, [measure])
    return share_of_total(filled.select(*row_keys, col, F.col(measure).cast("long")), measure, "pct", places, within=row_keys)


def unpivot_measures(df: DataFrame, ids, measures, label: str = "measure", value: str = "value") -> DataFrame:
    """Turn measure columns into labelled rows."""
    return df.unpivot(list(ids), list(measures), label, value)


def union_all(frames, distinct: bool = False) -> DataFrame:
    """The rows of all frames, matched by column name; a column that a frame lacks is NULL."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return out.distinct() if distinct else out
