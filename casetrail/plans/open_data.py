"""Court cases as open data in which nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import exact_age
from .feeds import _AGE, FEED_CTES_SQL

# Places and period that each level tells, from fine to coarse.
LEVELS = ((("country", "city"), "month"), (("country",), "quarter"), (("country",), "year"), ((), "year"))
PERSON_COLUMNS = ("crime_type", "victim_gender", "age_band")
RELEASE_COLUMNS = ("level", "country", "city", "period_start", "crime_type", "victim_gender", "age_band", "verdict", "cases")


def anonymous_cases(crimes: DataFrame, cases: DataFrame, k: int = 5) -> DataFrame:
    """Case counts per verdict, each at the finest level whose group holds at least ``k`` different
    victims and ``k`` different defendants.

    A group that is too small goes on to the next level, where only such remainders are grouped
    anew; what is too small at every level is counted without any detail (level 5).  NULLs are
    equal to each other.  The joined cases and each level's list of publishable groups are stored,
    so every level reads the cases once.
    """
    age = exact_age(F.col("crime_date"), F.col("victim_date_of_birth"))
    band = F.when(age < 18, "under 18").when(age < 35, "18-34").when(age < 65, "35-64").when(age >= 65, "65 and over")
    facts = crimes.select(
        "crime_id", "country", "city", "crime_date", "crime_type", "victim_gender", band.alias("age_band"), "victim_national_id")
    rows = cases.select(F.col("linked_crime_id").alias("crime_id"), "verdict", "defendant_national_id").join(facts, "crime_id")
    groups = []
    for places, period in LEVELS:
        shown = [F.col(c) if c in places else F.lit(None).cast("string").alias(c) for c in ("country", "city")]
        groups.append(F.struct(*shown, F.trunc("crime_date", period).alias("period_start"), *PERSON_COLUMNS))
    rows = rows.select("verdict", "victim_national_id", "defendant_national_id", *[g.alias(f"group{i}") for i, g in enumerate(groups, 1)]).checkpoint()
    left = rows.withColumn("level", F.lit(None).cast("int"))
    for i in range(1, len(LEVELS) + 1):
        large = left.where("level is null").groupBy(f"group{i}").agg(
            F.count_distinct("victim_national_id").alias("victims"), F.count_distinct("defendant_national_id").alias("defendants"),
        ).where((F.col("victims") >= k) & (F.col("defendants") >= k)).select(f"group{i}", F.lit(i).alias("found")).checkpoint()
        left = left.join(large, f"group{i}", "left").withColumn("level", F.coalesce("level", "found")).drop("found")
    own = F.coalesce(*[F.when(F.col("level") == i, F.col(f"group{i}")) for i in range(1, len(LEVELS) + 1)])
    last = len(LEVELS) + 1
    return left.groupBy(
        F.coalesce("level", F.lit(last)).alias("level"), own.alias("own"), F.when(F.col("level").isNotNull(), F.col("verdict")).alias("verdict"),
    ).agg(F.count(F.lit(1)).alias("cases")).select("level", "own.*", "verdict", "cases").select(*RELEASE_COLUMNS)


def _level_sql(i: int, k: int = 5) -> str:
    places, period = LEVELS[i - 1]
    shown = ", ".join(f"{c if c in places else 'NULL::VARCHAR'} AS {c}" for c in ("country", "city"))
    keys = f"{shown}, date_trunc('{period}', crime_date)::DATE AS period_start, {', '.join(PERSON_COLUMNS)}"
    by = ", ".join([*places, f"date_trunc('{period}', crime_date)", *PERSON_COLUMNS])
    return f"""sized{i} AS (
  SELECT *, count(DISTINCT victim_national_id) OVER same AS victims, count(DISTINCT defendant_national_id) OVER same AS defendants
  FROM rest{i - 1} WINDOW same AS (PARTITION BY {by})),
rest{i} AS (SELECT * EXCLUDE (victims, defendants) FROM sized{i} WHERE victims < {k} OR defendants < {k}),
shown{i} AS (SELECT {i} AS level, {keys}, verdict, count(*) AS cases FROM sized{i} WHERE victims >= {k} AND defendants >= {k} GROUP BY ALL)"""


_AGE_SQL = _AGE.format(on="c.crime_date", born="c.victim_date_of_birth")
OPEN_DATA_SQL = f"""WITH {FEED_CTES_SQL},
rest0 AS (
  SELECT c.country, c.city, c.crime_date, c.crime_type, c.victim_gender, k.verdict, c.victim_national_id, k.defendant_national_id,
    CASE WHEN {_AGE_SQL} < 18 THEN 'under 18' WHEN {_AGE_SQL} < 35 THEN '18-34' WHEN {_AGE_SQL} < 65 THEN '35-64' ELSE '65 and over' END AS age_band
  FROM accepted_cases k JOIN accepted_crimes c ON c.crime_id = k.linked_crime_id),
{", ".join(_level_sql(i) for i in range(1, len(LEVELS) + 1))}
{" UNION ALL ".join(f"SELECT * FROM shown{i}" for i in range(1, len(LEVELS) + 1))}
UNION ALL SELECT 5, NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*) FROM rest4 HAVING count(*) > 0"""
