"""Reading corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, as it is stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once to the shared work folder and read it back.

    What follows then starts from files that every executor can read, so neither
    several uses nor a lost executor compute the frame again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Keys of some tens of bytes that may be sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000
# A group of more than one in so many rows counts as hot.  There are fewer than this many.
HOT_SHARE = 1000


def small_side(keys: DataFrame) -> DataFrame:
    """``keys`` (a stored table), to be sent to every task if it is small enough for that."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of their group, both stored tables; ``groups.group_size`` is the
    number of a group's rows.

    One group may hold a third of all rows.  Hot groups are sent to every task, so that their
    rows stay where they are; only the others are shuffled."""
    hot = F.col("group_size") * HOT_SHARE > F.lit(groups.agg(F.sum("group_size")).first()[0] or 0)
    few = F.broadcast(groups.where(hot))
    return rows.join(few, key).unionByName(
        rows.join(few.select(key), key, "left_anti").join(groups.where(~hot), key))
