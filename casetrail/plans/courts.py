"""How severely courts judge, given what comes before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .feeds import FEED_CTES_SQL

CUSTODIAL = "Guilty - Custodial"


def court_severity(crimes: DataFrame, cases: DataFrame) -> DataFrame:
    """Custodial cases per court beside the number expected if every court sent people to prison
    as often as all courts together do for the same crime type and the same kind of defendant
    (convicted before, or not).  Cases without a verdict are left out.

    Cases are counted once per court, crime type and kind of defendant; the rates and the
    expected numbers come from these few counts.
    """
    # An earlier conviction exists exactly when the first one is earlier.
    convicted = cases.where(F.col("verdict").startswith("Guilty")).groupBy("defendant_national_id").agg(
        F.min("verdict_date").alias("first_conviction"))
    judged = cases.where("verdict is not null").select(
        "court_name", "verdict", "verdict_date", "defendant_national_id", F.col("linked_crime_id").alias("crime_id"))
    counts = (
        judged.join(crimes.select("crime_id", "crime_type"), "crime_id").join(convicted, "defendant_national_id", "left")
        .groupBy("court_name", "crime_type", F.coalesce(F.col("first_conviction") < F.col("verdict_date"), F.lit(False)).alias("has_record"))
        .agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col("verdict") == CUSTODIAL).alias("custodial"))
    )
    alike = Window.partitionBy("crime_type", "has_record")
    rate = F.sum("custodial").over(alike) / F.sum("cases").over(alike)
    return counts.withColumn("expected", F.col("cases") * rate).groupBy("court_name").agg(
        F.sum("cases").alias("cases"), F.sum("custodial").alias("custodial"), F.sum("expected").alias("expected"),
    ).withColumn("ratio", F.try_divide("custodial", "expected"))


COURT_SEVERITY_SQL = f"""WITH {FEED_CTES_SQL},
judged AS (
  SELECT k.court_name, c.crime_type, (k.verdict = '{CUSTODIAL}')::INT AS custodial,
    EXISTS (SELECT 1 FROM accepted_cases e WHERE e.defendant_national_id = k.defendant_national_id AND e.case_id <> k.case_id
            AND e.verdict_date < k.verdict_date AND starts_with(e.verdict, 'Guilty')) AS has_record
  FROM accepted_cases k JOIN accepted_crimes c ON c.crime_id = k.linked_crime_id WHERE k.verdict IS NOT NULL),
rated AS (SELECT *, avg(custodial) OVER (PARTITION BY crime_type, has_record) AS rate FROM judged)
SELECT court_name, count(*) AS cases, sum(custodial)::BIGINT AS custodial, sum(rate) AS expected,
       CASE WHEN sum(rate) <> 0 THEN sum(custodial) / sum(rate) END AS ratio
FROM rated GROUP BY court_name"""
