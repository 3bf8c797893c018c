"""Following crimes and people into custody, from the accepted feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .feeds import FEED_CTES_SQL


def _month(day: Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def prison_population(records: DataFrame) -> DataFrame:
    """Distinct people held per prison on the first day of every month from the earliest
    to the latest start of an imprisonment.

    The day of release no longer counts, and overlapping records of one person in one
    prison count once.  A stay becomes one arrival and one departure, so the rows do not
    multiply with its length; months are filled in only after counting.
    """
    start, release = F.col("imprisonment_start_date"), F.col("release_date")

    def census(day: Column) -> Column:  # the first census on or after a day
        return _month(day) + (F.dayofmonth(day) > 1).cast("int")

    end = records.agg(F.max(_month(start)) + 1).scalar()
    stays = (
        records.select("prison_name", "defendant_national_id", census(start).alias("first"),
                       F.least(census(release), end).alias("end"))  # least() passes over NULL
        .where("first < end")
        # One stay per first month: what a person's window below sorts is bounded by months.
        .groupBy("prison_name", "defendant_national_id", "first").agg(F.max("end").alias("end"))
    )
    earlier = Window.partitionBy("prison_name", "defendant_national_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stays = stays.withColumn("first", F.greatest("first", F.max("end").over(earlier))).where("first < end")
    moves = stays.select("prison_name", F.explode(F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("n")), F.struct(F.col("end").alias("month"), F.lit(-1).alias("n")),
    )).alias("move")).groupBy("prison_name", "move.month").agg(F.sum("move.n").alias("change"))
    by_month = Window.partitionBy("prison_name").orderBy("month")
    held = moves.select(
        "prison_name", "month", F.sum("change").over(by_month).alias("inmates"), F.lead("month").over(by_month).alias("next"))
    return held.where("inmates > 0").select(
        "prison_name", F.explode(F.sequence("month", F.col("next") - 1)).alias("month"), "inmates",
    ).select("prison_name", F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("census_date"), "inmates")


def reoffence_after_release(crimes: DataFrame, cases: DataFrame, records: DataFrame, keep=()) -> DataFrame:
    """For every record with a release date, the person's next crime after that day, and for how
    many days after the release crimes are known at all.  Columns of ``records`` named in ``keep``
    are carried along.

    A person's crimes and releases are merged into one line of days, on which the next crime is
    looked up by one ordered pass.  Each day is on it once, so nobody's line is longer than the
    calendar, however many cases a person has.
    """
    committed = cases.select("defendant_national_id", F.col("linked_crime_id").alias("crime_id")).join(
        crimes.select("crime_id", "crime_date"), "crime_id")
    person = ["defendant_national_id"]
    crime_days = committed.groupBy(*person, F.col("crime_date").alias("day")).agg(F.min("crime_id").alias("crime_id"))
    released = records.where("release_date is not null").select("record_id", *person, "release_date", *keep)
    release_days = released.select(*person, F.col("release_date").alias("day")).distinct()
    line = crime_days.unionByName(release_days, allowMissingColumns=True).where("day is not null")
    after = Window.partitionBy(*person).orderBy(F.unix_date("day")).rangeBetween(1, Window.unboundedFollowing)
    crime = F.when(F.col("crime_id").isNotNull(), F.struct("day", "crime_id"))
    found = line.withColumn("next", F.first(crime, ignorenulls=True).over(after)).groupBy(
        *person, F.col("day").alias("release_date")).agg(F.first("next").alias("next"))
    last = crimes.agg(F.max("crime_date")).first()[0]
    observed = F.greatest(F.datediff(F.lit(last).cast("date"), F.col("release_date")), F.lit(0))
    return released.join(found, [*person, "release_date"], "left").select(
        "record_id", *person, "release_date", F.col("next.crime_id").alias("next_crime_id"),
        F.col("next.day").alias("next_crime_date"), F.datediff("next.day", "release_date").alias("days_to_next"),
        F.coalesce(observed, F.lit(0)).alias("observed_days"), *keep)


def reoffending_curve(releases: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per release reason, of the share that has offended again within a
    number of days; one row for each day on which somebody does.

    ``releases`` is the result of :func:`reoffence_after_release` with ``release_reason``.  A release
    without a next crime counts as at risk for as long as it could be observed.  Only counts per
    reason and day are ordered, so a window is never longer than the calendar.
    """
    days = releases.groupBy("release_reason", F.coalesce("days_to_next", "observed_days").alias("day")).agg(
        F.count(F.lit(1)).alias("followed"), F.count("days_to_next").alias("reoffended"))
    reason = Window.partitionBy("release_reason")
    at_risk = F.sum("followed").over(reason.orderBy(F.desc("day")))
    free = F.product(1 - F.col("reoffended") / F.col("at_risk")).over(reason.orderBy("day"))
    return days.withColumn("at_risk", at_risk).withColumn("share", 1 - free).where("reoffended > 0").select(
        "release_reason", "day", "at_risk", "reoffended", "share")


PRISON_POPULATION_SQL = f"""WITH {FEED_CTES_SQL},
census AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(imprisonment_start_date)),
    date_trunc('month', max(imprisonment_start_date)), INTERVAL 1 MONTH)) AS DATE) AS census_date FROM accepted_records)
SELECT prison_name, census_date, count(DISTINCT defendant_national_id) AS inmates
FROM accepted_records JOIN census ON imprisonment_start_date <= census_date AND (release_date IS NULL OR release_date > census_date)
GROUP BY ALL"""


def crime_to_custody_funnel(crimes: DataFrame, cases: DataFrame, records: DataFrame) -> DataFrame:
    """Crimes per type and year, and how many of them led to a case, a conviction, a prison
    term and a release.  A crime counts once per stage, however many cases it has."""
    prison = records.groupBy(F.col("linked_case_id").alias("case_id")).agg(
        F.lit(True).alias("imprisoned"), F.bool_or(F.col("release_date").isNotNull()).alias("released"))
    courts = cases.join(prison, "case_id", "left").groupBy(F.col("linked_crime_id").alias("crime_id")).agg(
        F.lit(True).alias("with_case"), F.bool_or(F.col("verdict").startswith("Guilty")).alias("convicted"),
        F.bool_or("imprisoned").alias("imprisoned"), F.bool_or("released").alias("released"))
    return crimes.join(courts, "crime_id", "left").groupBy("crime_type", F.year("crime_date").alias("crime_year")).agg(
        F.count(F.lit(1)).alias("reported"), *[F.count_if(c).alias(c) for c in ("with_case", "convicted", "imprisoned", "released")])


CRIME_TO_CUSTODY_SQL = f"""WITH {FEED_CTES_SQL}
SELECT c.crime_type, CAST(year(c.crime_date) AS INTEGER) AS crime_year, count(DISTINCT c.crime_id) AS reported,
  count(DISTINCT k.linked_crime_id) AS with_case,
  count(DISTINCT c.crime_id) FILTER (WHERE starts_with(k.verdict, 'Guilty')) AS convicted,
  count(DISTINCT c.crime_id) FILTER (WHERE r.record_id IS NOT NULL) AS imprisoned,
  count(DISTINCT c.crime_id) FILTER (WHERE r.release_date IS NOT NULL) AS released
FROM accepted_crimes c LEFT JOIN accepted_cases k ON k.linked_crime_id = c.crime_id
LEFT JOIN accepted_records r ON r.linked_case_id = k.case_id GROUP BY ALL"""

REOFFENCE_SQL = f"""WITH {FEED_CTES_SQL},
released AS (SELECT record_id, defendant_national_id, release_date FROM accepted_records WHERE release_date IS NOT NULL),
followed AS (
  SELECT r.record_id, min((c.crime_date, c.crime_id)) AS next
  FROM released r JOIN accepted_cases k USING (defendant_national_id) JOIN accepted_crimes c ON c.crime_id = k.linked_crime_id
  WHERE c.crime_date > r.release_date GROUP BY r.record_id)
SELECT record_id, defendant_national_id, release_date, next[2] AS next_crime_id, next[1] AS next_crime_date,
       next[1] - release_date AS days_to_next,
       greatest((SELECT max(crime_date) FROM accepted_crimes) - release_date, 0) AS observed_days
FROM released LEFT JOIN followed USING (record_id)"""

REOFFENDING_CURVE_SQL = f"""WITH followed AS ({REOFFENCE_SQL}),
reasons AS (WITH {FEED_CTES_SQL} SELECT record_id, release_reason FROM accepted_records),
releases AS (SELECT release_reason, days_to_next, coalesce(days_to_next, observed_days) AS day FROM followed JOIN reasons USING (record_id)),
events AS (SELECT release_reason, day, count(*) AS reoffended FROM releases WHERE days_to_next IS NOT NULL GROUP BY ALL),
risks AS (
  SELECT e.release_reason, e.day, e.reoffended, count(*) AS at_risk
  FROM events e JOIN releases r ON r.release_reason IS NOT DISTINCT FROM e.release_reason AND r.day >= e.day GROUP BY ALL)
SELECT release_reason, day, at_risk, reoffended,
       1 - product(1 - reoffended / at_risk) OVER (PARTITION BY release_reason ORDER BY day) AS share FROM risks"""
