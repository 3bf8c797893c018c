"""Row numbers and surrogate keys, computed without one task that sees every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir


def number_rows(df: DataFrame, order: list[Column], name: str, within=()) -> DataFrame:
    """Add ``name``: the 1-based position of each row by ``order``, counted anew for each
    value of the columns ``within`` (NULL is a value like any other).

    A global ``row_number`` would pull every row, or every row of a large group, into one
    task.  Here the rows are ranged over the tasks and sorted, and written with their place
    in their task; a place plus the number of rows that earlier tasks hold is the position.
    The table of those numbers has one row per task and group that meet.  Only one shuffle
    moves the rows, so give this the columns that are needed and no more.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "numbered")
    keys = [F.col(c).asc_nulls_first() for c in within] + list(order)
    placed = (
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumns({"_task": F.spark_partition_id(), "_place": F.monotonically_increasing_id()})
    )
    placed.write.parquet(path)
    rows = spark.read.schema(placed.schema).parquet(path)
    runs = rows.groupBy("_task", *within).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(
        F.col("_task").alias("_of"), *[F.col(c).alias(f"_of_{c}") for c in within],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    if not within:
        shifts = F.broadcast(shifts)  # one row per task
    same = F.col("_task") == F.col("_of")
    for c in within:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return rows.join(shifts, same).select(*df.columns, (F.col("_place") + F.col("_shift")).alias(name))


def dense_key(df: DataFrame, order, key_name: str) -> DataFrame:
    """Add ``key_name`` as the first column: the 1-based rank of each row by the columns
    ``order`` (ascending, NULLs first).  Rows must be distinct on ``order``."""
    numbered = number_rows(df, [F.col(c).asc_nulls_first() for c in order], key_name)
    return numbered.select(key_name, *df.columns)
