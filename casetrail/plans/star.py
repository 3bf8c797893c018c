"""The star schema: a case spine, twelve dimensions and the case-grain fact.

Spine: accepted crimes inner-joined to accepted cases on the crime ID, then
left-joined to accepted corrections records on the case ID.  Crime, place and
victim fields come from police, defendant fields from court.

Every surrogate key is the 1-based rank of its natural key (see
``operators.keys.dense_key``), so keys are reproducible for a given input and the
fact and dimensions always agree.  All thirteen tables of one build are written
into a fresh run folder and published together by a pointer file, so readers never
see a mix of runs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import exact_age
from ..ml.concurrency import run_concurrently
from ..operators.joins import lookup_key
from ..operators.keys import dense_key
from ..operators.quality import require_columns
from ..operators.survivorship import first_non_null, first_row
from ..session import configure_session, new_work_dir
from ..sources.feeds import feeds_version, finished_folders, load_feeds
from .feeds import FEED_CTES_SQL, accepted_cases, accepted_crimes, accepted_records

DIMENSIONS = [
    "dim_date", "dim_crime_type", "dim_city", "dim_geolocation", "dim_court", "dim_judge",
    "dim_officer", "dim_victim", "dim_defendant", "dim_sentence_type", "dim_verdict_type",
    "dim_release_reason",
]
STAR_TABLES = ["fact_crime_case"] + DIMENSIONS

FACT_COLUMNS = [
    "crime_case_key", "crime_id", "case_id", "record_id", "crime_type_key", "city_key",
    "geolocation_key", "court_key", "judge_key", "officer_key", "victim_key", "defendant_key",
    "sentence_type_key", "verdict_type_key", "release_reason_key", "crime_date_key",
    "verdict_date_key", "imprisonment_start_date_key", "release_date_key", "sentence_duration",
    "sentence_duration_months", "bail_amount", "fine_amount", "is_missing_location_flag",
    "is_missing_verdict_flag", "has_corrections_record_flag", "is_still_incarcerated_flag",
    "is_duration_invalid_flag",
]

SPINE_CRIME = [
    "crime_id", "crime_type", "crime_date", "country", "city", "latitude", "longitude", "officer_id",
    "victim_national_id", "victim_full_name", "victim_date_of_birth", "victim_age", "victim_gender",
    "victim_nationality",
]
SPINE_CASE = [
    "case_id", "verdict", "verdict_date", "judge_id", "court_name", "sentence_type", "sentence_months",
    "bail_amount", "fine_amount", "defendant_national_id", "defendant_full_name",
    "defendant_date_of_birth", "defendant_age",
]
SPINE_RECORD = ["record_id", "imprisonment_start_date", "release_date", "release_reason"]
DATE_ROLES = {
    "crime": "crime_date",
    "verdict": "verdict_date",
    "imprisonment_start": "imprisonment_start_date",
    "release": "release_date",
}


def case_spine(crimes: DataFrame, cases: DataFrame, records: DataFrame | None) -> DataFrame:
    """Accepted crimes x accepted cases (inner, on crime ID) x records (left, on case ID).

    Crimes with no case drop out; a crime with two cases gives two rows.  Without
    corrections the record columns are typed NULLs.
    """
    require_columns(crimes, SPINE_CRIME + ["ingested_at"])
    require_columns(cases, SPINE_CASE + ["linked_crime_id", "ingested_at"])
    c = crimes.select(*SPINE_CRIME, F.col("ingested_at").alias("crime_ingested_at"))
    k = cases.select(
        F.col("linked_crime_id").alias("crime_id"), *SPINE_CASE, F.col("ingested_at").alias("case_ingested_at")
    )
    if records is None:
        r_cols = [
            F.lit(None).cast("string").alias("record_id"),
            F.lit(None).cast("date").alias("imprisonment_start_date"),
            F.lit(None).cast("date").alias("release_date"),
            F.lit(None).cast("string").alias("release_reason"),
            F.lit(None).cast("timestamp").alias("record_ingested_at"),
        ]
        return c.join(k.select("*", *r_cols), "crime_id")
    require_columns(records, SPINE_RECORD + ["linked_case_id", "ingested_at"])
    r = records.select(
        F.col("linked_case_id").alias("case_id"), *SPINE_RECORD, F.col("ingested_at").alias("record_ingested_at")
    )
    # Cases meet their records first: the wide crimes are then moved once.
    return c.join(k.join(r, "case_id", "left"), "crime_id")


def _category_dim(spine: DataFrame, src: str, name: str, key: str) -> DataFrame:
    values = spine.select(F.col(src).alias(name)).filter(F.col(name).isNotNull()).distinct()
    return dense_key(values, [name], key)


def dim_date(spine: DataFrame) -> DataFrame:
    """Every non-NULL date seen in any of the four roles; gaps stay gaps."""
    dates = spine.select(F.explode(F.array(*[F.col(c) for c in DATE_ROLES.values()])).alias("full_date"))
    dates = dates.filter(F.col("full_date").isNotNull()).distinct()
    keyed = dense_key(dates, ["full_date"], "date_key")
    d = F.col("full_date")
    return keyed.select(
        "date_key", "full_date",
        F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"), F.date_format(d, "EEEE").alias("day_name"),
    )


def dim_crime_type(spine: DataFrame) -> DataFrame:
    return _category_dim(spine, "crime_type", "crime_type", "crime_type_key")


def dim_city(spine: DataFrame) -> DataFrame:
    """City and country pairs; a missing city is ``Unknown`` within its country."""
    pairs = spine.filter(F.col("country").isNotNull()).select(
        F.coalesce(F.col("city"), F.lit("Unknown")).alias("city_name"), F.col("country").alias("country_name")
    ).distinct()
    return dense_key(pairs, ["city_name", "country_name"], "city_key")


def dim_geolocation(spine: DataFrame) -> DataFrame:
    pts = spine.select("latitude", "longitude").dropna().distinct()
    return dense_key(pts, ["latitude", "longitude"], "geolocation_key")


def dim_court(spine: DataFrame) -> DataFrame:
    return _category_dim(spine, "court_name", "court_name", "court_key")


def dim_sentence_type(spine: DataFrame) -> DataFrame:
    return _category_dim(spine, "sentence_type", "sentence_type", "sentence_type_key")


def dim_verdict_type(spine: DataFrame) -> DataFrame:
    return _category_dim(spine, "verdict", "verdict_type", "verdict_type_key")


def dim_release_reason(spine: DataFrame) -> DataFrame:
    return _category_dim(spine, "release_reason", "release_reason", "release_reason_key")


def dim_judge(cases: DataFrame) -> DataFrame:
    """Judges of all accepted cases, attributes by survivorship (ingestion, case ID)."""
    j = first_non_null(
        cases, "judge_id", ["judge_name", "judge_gender", "judge_years_of_experience"], ["ingested_at", "case_id"]
    )
    return dense_key(j, ["judge_id"], "judge_key").select(
        "judge_key", "judge_id", "judge_name", "judge_gender", "judge_years_of_experience"
    )


def dim_officer(crimes: DataFrame) -> DataFrame:
    """Officers of all accepted crimes, name and badge by survivorship."""
    o = first_non_null(crimes, "officer_id", ["officer_name", "badge_number"], ["ingested_at", "crime_id"])
    return dense_key(o, ["officer_id"], "officer_key").select("officer_key", "officer_id", "officer_name", "badge_number")


def corrected_age(born, on, given):
    """(age, flag): the exact age when the birth date is known, else the given age;
    the flag is true only when both ages exist and differ."""
    computed = exact_age(on, born)
    age = F.coalesce(computed, given)
    flag = F.coalesce(computed.isNotNull() & given.isNotNull() & (computed != given), F.lit(False))
    return age, flag


def dim_victim(spine: DataFrame) -> DataFrame:
    """One whole row per victim ID (earliest ingested spine row), age corrected to
    that row's crime date."""
    cols = ["victim_full_name", "victim_date_of_birth", "victim_age", "victim_gender", "victim_nationality",
            "crime_date"]
    v = first_row(spine, "victim_national_id", ["crime_ingested_at", "crime_id"],
                  ["crime_ingested_at", "crime_id"] + cols)
    age, flag = corrected_age(F.col("victim_date_of_birth"), F.col("crime_date"), F.col("victim_age"))
    v = v.select(
        "victim_national_id", "victim_full_name", "victim_date_of_birth", age.alias("victim_age"),
        "victim_gender", "victim_nationality", flag.alias("victim_is_age_corrected_flag"),
    )
    return dense_key(v, ["victim_national_id"], "victim_key")


def dim_defendant(spine: DataFrame, records: DataFrame | None) -> DataFrame:
    """Defendants of the spine: survivorship by case ingestion, the name imputed
    from corrections when no court row has one, and the age corrected to the
    person's earliest crime date."""
    court_side = first_non_null(
        spine, "defendant_national_id",
        ["record_id", "defendant_full_name", "defendant_date_of_birth", "defendant_age"],
        ["case_ingested_at", "case_id", "record_id"],
    )
    earliest = spine.groupBy("defendant_national_id").agg(F.min("crime_date").alias("_first_crime"))
    d = court_side.join(earliest, "defendant_national_id", "left")
    if records is not None:
        corr = first_non_null(records, "defendant_national_id", ["defendant_full_name"], ["ingested_at", "record_id"])
        d = d.join(corr.withColumnRenamed("defendant_full_name", "_corr_name"), "defendant_national_id", "left")
    else:
        d = d.withColumn("_corr_name", F.lit(None).cast("string"))
    name = F.coalesce(F.col("defendant_full_name"), F.col("_corr_name"))
    imputed = F.col("defendant_full_name").isNull() & name.isNotNull()
    age, flag = corrected_age(F.col("defendant_date_of_birth"), F.col("_first_crime"), F.col("defendant_age"))
    d = d.select(
        "defendant_national_id", "record_id", name.alias("defendant_full_name"), age.alias("defendant_age"),
        imputed.alias("is_cross_imputed_flag"), flag.alias("defendant_is_age_corrected_flag"),
    )
    return dense_key(d, ["defendant_national_id"], "defendant_key")


# The columns that identify a row of each dimension, and the spine's columns that name them.
NATURAL_KEYS = {
    "dim_crime_type": {"crime_type": "crime_type"},
    "dim_city": {"_city_name": "city_name", "country": "country_name"},
    "dim_geolocation": {"latitude": "latitude", "longitude": "longitude"},
    "dim_court": {"court_name": "court_name"},
    "dim_judge": {"judge_id": "judge_id"},
    "dim_officer": {"officer_id": "officer_id"},
    "dim_victim": {"victim_national_id": "victim_national_id"},
    "dim_defendant": {"defendant_national_id": "defendant_national_id"},
    "dim_sentence_type": {"sentence_type": "sentence_type"},
    "dim_verdict_type": {"verdict": "verdict_type"},
    "dim_release_reason": {"release_reason": "release_reason"},
}
# Dimensions that grow with the cases.
LARGE_DIMENSIONS = ("dim_geolocation", "dim_victim", "dim_defendant")
FACT_IDS = ["crime_id", "case_id", "record_id"]
FACT_SOURCES = [
    *FACT_IDS, "crime_type", "country", "city", "latitude", "longitude", "court_name", "judge_id", "officer_id",
    "victim_national_id", "defendant_national_id", "sentence_type", "verdict", "release_reason", *DATE_ROLES.values(),
    "sentence_months", "bail_amount", "fine_amount",
]


def fact_rows(spine: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per row of ``spine``, which has its fact key, with every dimension key, measures
    and flags.

    The keys of large dimensions are looked up for narrow rows and brought back by the fact key.
    The whole rows are then shuffled once, not once per dimension."""
    f = spine.withColumn(
        "_city_name", F.when(F.col("country").isNotNull(), F.coalesce(F.col("city"), F.lit("Unknown")))
    )
    found = []
    for dim, pairs in NATURAL_KEYS.items():
        key = dim.replace("dim_", "") + "_key"
        if dim in LARGE_DIMENSIONS:
            named = spine.select("crime_case_key", *pairs).dropna(subset=list(pairs))
            found.append(lookup_key(named, dims[dim], pairs, key).select("crime_case_key", key))
        else:
            f = lookup_key(f, dims[dim], pairs, key)
    for keys in found:
        f = f.join(keys, "crime_case_key", "left")
    for role, col in DATE_ROLES.items():
        f = lookup_key(f, dims["dim_date"], {col: "full_date"}, "date_key", f"{role}_date_key")
    start, release = F.col("imprisonment_start_date"), F.col("release_date")
    gap = F.datediff(release, start)
    f = f.withColumns(
        {
            "sentence_duration": F.when(gap >= 0, gap).cast("int"),
            "sentence_duration_months": F.col("sentence_months").cast("int"),
            "is_missing_location_flag": F.col("latitude").isNull() | F.col("longitude").isNull(),
            "is_missing_verdict_flag": F.col("verdict_date").isNull(),
            "has_corrections_record_flag": F.col("record_id").isNotNull(),
            "is_still_incarcerated_flag": start.isNotNull() & release.isNull(),
            "is_duration_invalid_flag": F.when(start.isNotNull() & release.isNotNull(), release < start),
        }
    )
    return f.select(*FACT_COLUMNS)


def with_fact_key(spine: DataFrame, after: int = 0) -> DataFrame:
    """What the fact needs of ``spine``, with ``crime_case_key`` (the rank by the three IDs),
    counted on from ``after``.  The rows are stored with their rank, so reading them again is cheap."""
    return dense_key(spine.select(*FACT_SOURCES), FACT_IDS, "crime_case_key").withColumn(
        "crime_case_key", F.col("crime_case_key") + after)


def fact_crime_case(spine: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The case-grain fact."""
    return fact_rows(with_fact_key(spine), dims)


def build_dimensions(crimes: DataFrame, cases: DataFrame, records: DataFrame | None, spine: DataFrame, finish) -> dict:
    """All twelve dimensions, each handed with its name to ``finish``, which stores it.

    They do not depend on each other and most are small, so they are built side by side."""
    dims = {
        "dim_date": lambda: dim_date(spine),
        "dim_crime_type": lambda: dim_crime_type(spine),
        "dim_city": lambda: dim_city(spine),
        "dim_geolocation": lambda: dim_geolocation(spine),
        "dim_court": lambda: dim_court(spine),
        "dim_judge": lambda: dim_judge(cases),
        "dim_officer": lambda: dim_officer(crimes),
        "dim_victim": lambda: dim_victim(spine),
        "dim_defendant": lambda: dim_defendant(spine, records),
        "dim_sentence_type": lambda: dim_sentence_type(spine),
        "dim_verdict_type": lambda: dim_verdict_type(spine),
        "dim_release_reason": lambda: dim_release_reason(spine),
    }
    return dict(zip(dims, run_concurrently([lambda name=name: finish(name, dims[name]()) for name in dims])))


def build_star_tables(crimes: DataFrame, cases: DataFrame, records: DataFrame | None, work: str) -> dict:
    """Build all thirteen tables from the accepted sets.  The spine is written once
    to ``work`` and every table is derived from that copy."""
    spark = crimes.sparkSession
    spine_path = f"{work}/spine"
    case_spine(crimes, cases, records).write.mode("overwrite").parquet(spine_path)
    spine = spark.read.parquet(spine_path)
    if spine.isEmpty():
        raise ValueError("case spine is empty")

    def store(name: str, rows: DataFrame) -> DataFrame:
        path = f"{work}/tables/{name}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    stored = build_dimensions(crimes, cases, records, spine, store)
    fact_path = f"{work}/tables/fact_crime_case"
    fact_crime_case(spine, stored).write.mode("overwrite").parquet(fact_path)
    stored["fact_crime_case"] = spark.read.parquet(fact_path)
    return stored


def publish(spark: SparkSession, base: str, run_dir: str) -> None:
    """Make ``run_dir`` the current run of ``base``: all thirteen tables switch together, once
    the note that names it is complete.  Earlier notes stay, so readers always find one."""
    runs = finished_folders(spark, f"{base}/_runs", "run")
    number = max(map(int, runs), default=0) + 1
    spark.createDataFrame([(run_dir,)], "folder string").coalesce(1).write.text(f"{base}/_runs/run={number}")


def current_run(spark: SparkSession, base: str) -> str:
    """The folder of the published run under ``base``."""
    runs = finished_folders(spark, f"{base}/_runs", "run")
    return spark.read.text(runs[max(runs, key=int)]).first().value


def read_star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The published star under ``base``, as DataFrames by table name."""
    run_dir = current_run(spark, base)
    return {t: spark.read.parquet(f"{run_dir}/tables/{t}") for t in STAR_TABLES}


def store_accepted(spark: SparkSession, police: DataFrame, court: DataFrame, corrections: DataFrame | None,
                   run_dir: str) -> dict[str, DataFrame]:
    """The accepted crimes, cases and records of the three raw feeds, stored under ``run_dir``.

    Each set is stored before its children are checked against it, so no feed is cleansed and
    shuffled again for the sets that follow."""
    def store(name: str, rows: DataFrame) -> DataFrame:
        path = f"{run_dir}/accepted/{name}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    found = {"crimes": store("crimes", accepted_crimes(police))}
    found["cases"] = store("cases", accepted_cases(court, found["crimes"]))
    if corrections is not None:
        found["records"] = store("records", accepted_records(corrections, found["cases"]))
    return found


def build_star(spark: SparkSession, police: DataFrame, court: DataFrame, corrections: DataFrame | None,
               base: str) -> dict[str, DataFrame]:
    """Full rebuild of the star under ``base`` from the three raw feeds.

    Accepted sets are stored next to the tables (they feed the officer and judge
    dimensions and the models).  Corrections are optional.
    """
    run_dir = f"{base}/run-{uuid.uuid4().hex}"
    return finish_star(spark, store_accepted(spark, police, court, corrections, run_dir), base, run_dir)


def finish_star(spark: SparkSession, found: dict[str, DataFrame], base: str, run_dir: str) -> dict[str, DataFrame]:
    """Build and publish the star of the accepted sets stored under ``run_dir``."""
    build_star_tables(found["crimes"], found["cases"], found.get("records"), run_dir)
    publish(spark, base, run_dir)
    return read_star(spark, base)


@dataclass
class _Build:
    """What is stored for one state of the feeds: the accepted sets, and the star once it is asked for."""

    base: str
    run_dir: str
    accepted: dict[str, DataFrame]
    star: dict[str, DataFrame] | None = None


_BUILDS: dict[tuple, _Build] = {}


def _build_for(spark: SparkSession, data_dir: str) -> _Build:
    configure_session(spark)
    key = feeds_version(spark, data_dir)
    if key not in _BUILDS:
        feeds = load_feeds(spark, data_dir)
        base = new_work_dir(spark, "star")
        run_dir = f"{base}/run-{uuid.uuid4().hex}"
        _BUILDS[key] = _Build(base, run_dir, store_accepted(spark, *feeds.values(), run_dir))
    return _BUILDS[key]


def star_for(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The star of ``data_dir`` (built on first use), as DataFrames over the stored
    tables; the same frames are handed out on later calls."""
    build = _build_for(spark, data_dir)
    if build.star is None:
        build.star = finish_star(spark, build.accepted, build.base, build.run_dir)
    return dict(build.star)


def accepted_for(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The accepted crimes, cases and records of ``data_dir``.  They are stored on first use;
    the star, which is built from them, is not needed for it."""
    return dict(_build_for(spark, data_dir).accepted)


# --- reference SQL ------------------------------------------------------------------
# The star stated in DuckDB SQL on top of the feeds' reference CTEs; the tests
# compare every table with it.

_AGE_SQL = (
    "(year({on}) - year({born}) - CASE WHEN month({on}) < month({born}) OR "
    "(month({on}) = month({born}) AND day({on}) < day({born})) THEN 1 ELSE 0 END)"
)

STAR_CTES_SQL = FEED_CTES_SQL + f""",
spine AS (
  SELECT c.crime_id, c.crime_type, c.crime_date, c.country, c.city, c.latitude, c.longitude, c.officer_id,
    c.victim_national_id, c.victim_full_name, c.victim_date_of_birth, c.victim_age, c.victim_gender,
    c.victim_nationality, c.ingested_at AS crime_ingested_at,
    k.case_id, k.verdict, k.verdict_date, k.judge_id, k.court_name, k.sentence_type, k.sentence_months,
    k.bail_amount, k.fine_amount, k.defendant_national_id, k.defendant_full_name, k.defendant_date_of_birth,
    k.defendant_age, k.ingested_at AS case_ingested_at,
    r.record_id, r.imprisonment_start_date, r.release_date, r.release_reason, r.ingested_at AS record_ingested_at
  FROM accepted_crimes c JOIN accepted_cases k ON k.linked_crime_id = c.crime_id
  LEFT JOIN accepted_records r ON r.linked_case_id = k.case_id),
dim_date AS (
  SELECT row_number() OVER (ORDER BY full_date) AS date_key, full_date, CAST(month(full_date) AS INTEGER) AS month,
    strftime(full_date, '%B') AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
    CAST(year(full_date) AS INTEGER) AS year, strftime(full_date, '%A') AS day_name
  FROM (SELECT DISTINCT d AS full_date FROM (
          SELECT crime_date AS d FROM spine UNION ALL SELECT verdict_date FROM spine
          UNION ALL SELECT imprisonment_start_date FROM spine UNION ALL SELECT release_date FROM spine)
        WHERE d IS NOT NULL)),
dim_crime_type AS (SELECT row_number() OVER (ORDER BY crime_type) AS crime_type_key, crime_type
  FROM (SELECT DISTINCT crime_type FROM spine WHERE crime_type IS NOT NULL)),
dim_city AS (SELECT row_number() OVER (ORDER BY city_name, country_name) AS city_key, city_name, country_name
  FROM (SELECT DISTINCT coalesce(city, 'Unknown') AS city_name, country AS country_name FROM spine
        WHERE country IS NOT NULL)),
dim_geolocation AS (SELECT row_number() OVER (ORDER BY latitude, longitude) AS geolocation_key, latitude, longitude
  FROM (SELECT DISTINCT latitude, longitude FROM spine WHERE latitude IS NOT NULL AND longitude IS NOT NULL)),
dim_court AS (SELECT row_number() OVER (ORDER BY court_name) AS court_key, court_name
  FROM (SELECT DISTINCT court_name FROM spine WHERE court_name IS NOT NULL)),
dim_judge AS (SELECT row_number() OVER (ORDER BY judge_id) AS judge_key, * FROM (
  SELECT judge_id,
    first(judge_name ORDER BY ingested_at NULLS FIRST, case_id) FILTER (WHERE judge_name IS NOT NULL) AS judge_name,
    first(judge_gender ORDER BY ingested_at NULLS FIRST, case_id) FILTER (WHERE judge_gender IS NOT NULL) AS judge_gender,
    first(judge_years_of_experience ORDER BY ingested_at NULLS FIRST, case_id)
      FILTER (WHERE judge_years_of_experience IS NOT NULL) AS judge_years_of_experience
  FROM accepted_cases WHERE judge_id IS NOT NULL GROUP BY judge_id)),
dim_officer AS (SELECT row_number() OVER (ORDER BY officer_id) AS officer_key, * FROM (
  SELECT officer_id,
    first(officer_name ORDER BY ingested_at NULLS FIRST, crime_id) FILTER (WHERE officer_name IS NOT NULL) AS officer_name,
    first(badge_number ORDER BY ingested_at NULLS FIRST, crime_id) FILTER (WHERE badge_number IS NOT NULL) AS badge_number
  FROM accepted_crimes WHERE officer_id IS NOT NULL GROUP BY officer_id)),
victim_first AS (
  SELECT * FROM spine WHERE victim_national_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY victim_national_id ORDER BY crime_ingested_at NULLS FIRST, crime_id,
    victim_full_name NULLS FIRST, victim_date_of_birth NULLS FIRST, victim_age NULLS FIRST, victim_gender NULLS FIRST,
    victim_nationality NULLS FIRST, crime_date NULLS FIRST) = 1),
dim_victim AS (SELECT row_number() OVER (ORDER BY victim_national_id) AS victim_key, victim_national_id,
    victim_full_name, victim_date_of_birth,
    CAST(coalesce({_AGE_SQL.format(on='crime_date', born='victim_date_of_birth')}, victim_age) AS INTEGER) AS victim_age,
    victim_gender, victim_nationality,
    coalesce({_AGE_SQL.format(on='crime_date', born='victim_date_of_birth')} <> victim_age, false)
      AS victim_is_age_corrected_flag
  FROM victim_first),
defendant_court AS (
  SELECT defendant_national_id,
    first(record_id ORDER BY case_ingested_at NULLS FIRST, case_id, record_id NULLS FIRST) FILTER (WHERE record_id IS NOT NULL) AS record_id,
    first(defendant_full_name ORDER BY case_ingested_at NULLS FIRST, case_id, record_id NULLS FIRST)
      FILTER (WHERE defendant_full_name IS NOT NULL) AS court_name_,
    first(defendant_date_of_birth ORDER BY case_ingested_at NULLS FIRST, case_id, record_id NULLS FIRST)
      FILTER (WHERE defendant_date_of_birth IS NOT NULL) AS dob,
    first(defendant_age ORDER BY case_ingested_at NULLS FIRST, case_id, record_id NULLS FIRST) FILTER (WHERE defendant_age IS NOT NULL) AS given_age,
    min(crime_date) AS first_crime
  FROM spine WHERE defendant_national_id IS NOT NULL GROUP BY defendant_national_id),
defendant_corr AS (
  SELECT defendant_national_id,
    first(defendant_full_name ORDER BY ingested_at NULLS FIRST, record_id) FILTER (WHERE defendant_full_name IS NOT NULL) AS corr_name
  FROM accepted_records WHERE defendant_national_id IS NOT NULL GROUP BY defendant_national_id),
dim_defendant AS (SELECT row_number() OVER (ORDER BY d.defendant_national_id) AS defendant_key,
    d.defendant_national_id, d.record_id, coalesce(d.court_name_, c.corr_name) AS defendant_full_name,
    CAST(coalesce({_AGE_SQL.format(on='d.first_crime', born='d.dob')}, d.given_age) AS INTEGER) AS defendant_age,
    (d.court_name_ IS NULL AND c.corr_name IS NOT NULL) AS is_cross_imputed_flag,
    coalesce({_AGE_SQL.format(on='d.first_crime', born='d.dob')} <> d.given_age, false)
      AS defendant_is_age_corrected_flag
  FROM defendant_court d LEFT JOIN defendant_corr c USING (defendant_national_id)),
dim_sentence_type AS (SELECT row_number() OVER (ORDER BY sentence_type) AS sentence_type_key, sentence_type
  FROM (SELECT DISTINCT sentence_type FROM spine WHERE sentence_type IS NOT NULL)),
dim_verdict_type AS (SELECT row_number() OVER (ORDER BY verdict_type) AS verdict_type_key, verdict_type
  FROM (SELECT DISTINCT verdict AS verdict_type FROM spine WHERE verdict IS NOT NULL)),
dim_release_reason AS (SELECT row_number() OVER (ORDER BY release_reason) AS release_reason_key, release_reason
  FROM (SELECT DISTINCT release_reason FROM spine WHERE release_reason IS NOT NULL)),
fact_crime_case AS (
  SELECT row_number() OVER (ORDER BY s.crime_id, s.case_id, s.record_id NULLS FIRST) AS crime_case_key,
    s.crime_id, s.case_id, s.record_id, ct.crime_type_key, ci.city_key, g.geolocation_key, co.court_key,
    j.judge_key, o.officer_key, v.victim_key, df.defendant_key, st.sentence_type_key, vt.verdict_type_key,
    rr.release_reason_key, d1.date_key AS crime_date_key, d2.date_key AS verdict_date_key,
    d3.date_key AS imprisonment_start_date_key, d4.date_key AS release_date_key,
    CAST(CASE WHEN s.release_date - s.imprisonment_start_date >= 0
              THEN s.release_date - s.imprisonment_start_date END AS INTEGER) AS sentence_duration,
    s.sentence_months AS sentence_duration_months, s.bail_amount, s.fine_amount,
    (s.latitude IS NULL OR s.longitude IS NULL) AS is_missing_location_flag,
    (s.verdict_date IS NULL) AS is_missing_verdict_flag,
    (s.record_id IS NOT NULL) AS has_corrections_record_flag,
    (s.imprisonment_start_date IS NOT NULL AND s.release_date IS NULL) AS is_still_incarcerated_flag,
    CASE WHEN s.imprisonment_start_date IS NOT NULL AND s.release_date IS NOT NULL
         THEN s.release_date < s.imprisonment_start_date END AS is_duration_invalid_flag
  FROM spine s
  LEFT JOIN dim_crime_type ct ON ct.crime_type = s.crime_type
  LEFT JOIN dim_city ci ON ci.country_name = s.country AND ci.city_name = coalesce(s.city, 'Unknown')
  LEFT JOIN dim_geolocation g ON g.latitude = s.latitude AND g.longitude = s.longitude
  LEFT JOIN dim_court co ON co.court_name = s.court_name
  LEFT JOIN dim_judge j ON j.judge_id = s.judge_id
  LEFT JOIN dim_officer o ON o.officer_id = s.officer_id
  LEFT JOIN dim_victim v ON v.victim_national_id = s.victim_national_id
  LEFT JOIN dim_defendant df ON df.defendant_national_id = s.defendant_national_id
  LEFT JOIN dim_sentence_type st ON st.sentence_type = s.sentence_type
  LEFT JOIN dim_verdict_type vt ON vt.verdict_type = s.verdict
  LEFT JOIN dim_release_reason rr ON rr.release_reason = s.release_reason
  LEFT JOIN dim_date d1 ON d1.full_date = s.crime_date
  LEFT JOIN dim_date d2 ON d2.full_date = s.verdict_date
  LEFT JOIN dim_date d3 ON d3.full_date = s.imprisonment_start_date
  LEFT JOIN dim_date d4 ON d4.full_date = s.release_date)"""

# One query per star table.
STAR_TABLE_SQL = {t: f"WITH {STAR_CTES_SQL}\nSELECT * FROM {t}" for t in STAR_TABLES}
