"""The fact stored by crime month, so that date filters prune files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_by_month(fact: DataFrame, dates: DataFrame, path: str) -> DataFrame:
    """Write ``fact`` to the new folder ``path``, one partition per ``crime_month`` (the first
    day of the month; NULL without a crime date), and read it back.

    Rows are ranged over the tasks by month and case: a busy month is spread over several
    tasks and files, and quiet ones do not leave a file per task.
    """
    months = dates.select(F.col("date_key").alias("crime_date_key"), F.trunc("full_date", "month").alias("crime_month"))
    dated = fact.join(months, "crime_date_key", "left").select(*fact.columns, "crime_month")
    dated.repartitionByRange("crime_month", "crime_case_key").write.partitionBy("crime_month").parquet(path)
    return fact.sparkSession.read.schema(dated.schema).parquet(path)
