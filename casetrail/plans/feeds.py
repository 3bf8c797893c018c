"""The three feeds' cleansing, blocking rules, de-duplication and parent checks.

Each feed is flattened, every string is trimmed (empty becomes NULL), values are
parsed and canonicalised, and each blocking rule becomes a 0/1 column summed into
``blocking_issue_count``.  A row passes locally when that count is 0.  Accepted
rows are the passing rows whose parent is accepted (crimes have no parent), and
one row per business key survives: the copy with the latest ingestion instant.

The same functions serve the batch path (whole tables at once) and every
micro-batch of the streaming jobs, so both give the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import (
    CORRECTIONS_DATE_LAYOUTS,
    CRIME_TIME_LAYOUT,
    DEFENDANT_BIRTH_LAYOUTS,
    VERDICT_DATE_LAYOUTS,
    VICTIM_BIRTH_LAYOUTS,
    duration_months,
    exact_age,
    parse_date,
    parse_timestamp,
    release_status,
)
from ..functions.ids import canonical_id, is_business_key
from ..functions.text import clean_strings
from ..operators.joins import keep_with_parent, orphans_of
from ..operators.quality import apply_rules, keep_valid, latest_per_key

# The thirteen crime types a police report may carry (compared case-sensitively).
CRIME_TYPES = (
    "Theft", "Burglary", "Assault", "Fraud", "Drug Possession", "Robbery", "Vandalism",
    "Cybercrime", "DUI", "Homicide", "Money Laundering", "Bribery", "Smuggling",
)
# Allowed court case statuses.
CASE_STATUSES = ("Closed", "Under Appeal")

POLICE_COLUMNS = [
    "crime_id", "crime_type", "crime_ts", "crime_date", "country", "city", "latitude", "longitude",
    "officer_id", "officer_name", "badge_number", "victim_national_id", "victim_full_name",
    "victim_date_of_birth", "victim_age", "victim_gender", "victim_nationality", "narrative",
    "ingested_at", "event_date",
]
POLICE_RULES = [
    "crime_id_invalid", "crime_type_invalid", "crime_date_invalid",
    "victim_national_id_invalid", "victim_dob_invalid", "age_mismatch",
]
COURT_COLUMNS = [
    "case_id", "linked_crime_id", "crime_type", "case_status", "verdict", "verdict_date", "judge_id",
    "judge_name", "judge_gender", "court_name", "judge_years_of_experience", "bail_amount",
    "fine_amount", "sentence_type", "sentence_months", "defendant_national_id", "defendant_full_name",
    "defendant_date_of_birth", "defendant_age", "defendant_gender", "defendant_nationality",
    "ingested_at", "event_date",
]
COURT_RULES = [
    "case_id_invalid", "linked_crime_id_invalid", "case_status_invalid", "defendant_id_invalid",
    "verdict_date_invalid", "negative_bail", "negative_fine", "age_mismatch",
]
CORRECTIONS_COLUMNS = [
    "record_id", "linked_case_id", "defendant_national_id", "defendant_full_name", "prison_name",
    "imprisonment_start_date", "release_date", "release_reason", "release_status", "ingested_at",
    "event_date",
]
CORRECTIONS_RULES = [
    "record_id_invalid", "linked_case_id_invalid", "defendant_id_invalid", "start_date_invalid",
    "release_date_invalid", "release_before_start",
]


def flatten(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Lift (possibly nested) fields to named top-level columns in one select."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


POLICE_FIELDS = {
    "crime_id": "crime_id", "source_system": "source_system", "crime_type": "crime_type",
    "crime_date_raw": "crime_date", "country": "location.country", "city": "location.city",
    "latitude": "location.latitude", "longitude": "location.longitude",
    "officer_id": "arresting_officer.officer_id", "officer_name": "arresting_officer.officer_name",
    "badge_number": "arresting_officer.badge_number", "victim_id_raw": "victim.national_id",
    "victim_full_name": "victim.full_name", "victim_dob_raw": "victim.date_of_birth",
    "victim_age": "victim.age", "victim_gender": "victim.gender", "victim_nationality": "victim.nationality",
    "narrative": "narrative", "ingested_raw": "_ingested_at",
}

COURT_FIELDS = {
    "case_id": "case_id", "source_system": "source_system", "linked_crime_id": "linked_crime_id",
    "crime_type": "crime_type", "case_status": "case_status", "verdict": "verdict",
    "verdict_date_raw": "verdict_date", "judge_id": "judge.judge_id", "judge_name": "judge.judge_name",
    "judge_gender": "judge.judge_gender", "court_name": "judge.court_name",
    "judge_years_of_experience": "judge.years_of_experience", "bail_amount": "bail_amount",
    "fine_amount": "fine_amount", "sentence_type": "sentence_type",
    "sentence_duration": "sentence_duration", "sentence_unit": "sentence_unit",
    "defendant_id_raw": "defendant.national_id", "defendant_full_name": "defendant.full_name",
    "defendant_dob_raw": "defendant.date_of_birth", "defendant_age": "defendant.age",
    "defendant_gender": "defendant.gender", "defendant_nationality": "defendant.nationality",
    "ingested_raw": "_ingested_at",
}

CORRECTIONS_FIELDS = {
    "record_id": "record_id", "source_system": "source_system", "linked_case_id": "linked_case_id",
    "defendant_id_raw": "defendant.national_id", "defendant_full_name": "defendant.full_name",
    "prison_name": "prison_name", "start_raw": "imprisonment_start_date", "release_raw": "release_date",
    "release_reason": "release_reason", "ingested_raw": "_ingested_at",
}


def cleanse_police(raw: DataFrame, keep=()) -> DataFrame:
    """Flatten, trim, parse and flag police messages (silver shape, before the gate).
    Columns of ``raw`` named in ``keep`` are carried along."""
    df = clean_strings(flatten(raw, POLICE_FIELDS | {c: c for c in keep}))
    crime_ts = parse_timestamp(F.col("crime_date_raw"), CRIME_TIME_LAYOUT)
    df = df.withColumns(
        {
            "crime_ts": crime_ts,
            "crime_date": F.to_date(crime_ts),
            "victim_national_id": canonical_id(F.col("victim_id_raw")),
            "victim_date_of_birth": parse_date(F.col("victim_dob_raw"), VICTIM_BIRTH_LAYOUTS),
            "ingested_at": parse_timestamp(F.col("ingested_raw")),
        }
    )
    df = df.withColumn("event_date", F.coalesce(F.col("crime_date"), F.to_date("ingested_at")))
    age = exact_age(F.col("crime_date"), F.col("victim_date_of_birth"))
    return apply_rules(
        df,
        {
            "crime_id_invalid": ~is_business_key(F.col("crime_id"), "CR"),
            "crime_type_invalid": ~F.coalesce(F.col("crime_type").isin(list(CRIME_TYPES)), F.lit(False)),
            "crime_date_invalid": F.col("crime_ts").isNull(),
            "victim_national_id_invalid": F.col("victim_national_id").isNull(),
            "victim_dob_invalid": F.col("victim_date_of_birth").isNull(),
            "age_mismatch": F.col("victim_age") != age,
        },
    )


def cleanse_court(raw: DataFrame, keep=()) -> DataFrame:
    """Flatten, trim, parse and flag court messages.  An unparseable birth date
    passes (the age check then has nothing to compare)."""
    df = clean_strings(flatten(raw, COURT_FIELDS | {c: c for c in keep}))
    df = df.withColumns(
        {
            "verdict_date": parse_date(F.col("verdict_date_raw"), VERDICT_DATE_LAYOUTS),
            "defendant_national_id": canonical_id(F.col("defendant_id_raw")),
            "defendant_date_of_birth": parse_date(F.col("defendant_dob_raw"), DEFENDANT_BIRTH_LAYOUTS),
            "sentence_months": duration_months(F.col("sentence_duration"), F.col("sentence_unit")),
            "ingested_at": parse_timestamp(F.col("ingested_raw")),
        }
    )
    df = df.withColumn("event_date", F.coalesce(F.col("verdict_date"), F.to_date("ingested_at")))
    age = exact_age(F.col("verdict_date"), F.col("defendant_date_of_birth"))
    return apply_rules(
        df,
        {
            "case_id_invalid": ~is_business_key(F.col("case_id"), "CASE"),
            "linked_crime_id_invalid": ~is_business_key(F.col("linked_crime_id"), "CR"),
            "case_status_invalid": ~F.coalesce(F.col("case_status").isin(list(CASE_STATUSES)), F.lit(False)),
            "defendant_id_invalid": F.col("defendant_national_id").isNull(),
            "verdict_date_invalid": F.col("verdict_date").isNull(),
            "negative_bail": F.col("bail_amount") < 0,
            "negative_fine": F.col("fine_amount") < 0,
            "age_mismatch": F.col("defendant_age") != age,
        },
    )


def cleanse_corrections(raw: DataFrame, keep=()) -> DataFrame:
    """Flatten, trim, parse and flag corrections messages.  A release on the start
    date passes; an absent release means the person is still imprisoned."""
    df = clean_strings(flatten(raw, CORRECTIONS_FIELDS | {c: c for c in keep}))
    df = df.withColumns(
        {
            "defendant_national_id": canonical_id(F.col("defendant_id_raw")),
            "imprisonment_start_date": parse_date(F.col("start_raw"), CORRECTIONS_DATE_LAYOUTS),
            "release_date": parse_date(F.col("release_raw"), CORRECTIONS_DATE_LAYOUTS),
            "ingested_at": parse_timestamp(F.col("ingested_raw")),
        }
    )
    df = df.withColumns(
        {
            "release_status": release_status(F.col("release_date")),
            "event_date": F.coalesce(F.col("imprisonment_start_date"), F.to_date("ingested_at")),
        }
    )
    return apply_rules(
        df,
        {
            "record_id_invalid": ~is_business_key(F.col("record_id"), "COR"),
            "linked_case_id_invalid": ~is_business_key(F.col("linked_case_id"), "CASE"),
            "defendant_id_invalid": F.col("defendant_national_id").isNull(),
            "start_date_invalid": F.col("imprisonment_start_date").isNull(),
            "release_date_invalid": F.col("release_raw").isNotNull() & F.col("release_date").isNull(),
            "release_before_start": F.col("release_date") < F.col("imprisonment_start_date"),
        },
    )


FEED_KEYS_BY_NAME = {"police": "crime_id", "court": "case_id", "corrections": "record_id"}
CLEANSERS = {"police": cleanse_police, "court": cleanse_court, "corrections": cleanse_corrections}
COLUMNS = {"police": POLICE_COLUMNS, "court": COURT_COLUMNS, "corrections": CORRECTIONS_COLUMNS}
RULES = {"police": POLICE_RULES, "court": COURT_RULES, "corrections": CORRECTIONS_RULES}

# Parent checks: child columns -> columns of the parent's accepted rows.
COURT_PARENT = {"linked_crime_id": "crime_id"}
CORRECTIONS_PARENT = {"linked_case_id": "case_id", "defendant_national_id": "defendant_national_id"}


def locally_valid(cleansed: DataFrame, feed: str) -> DataFrame:
    """Rows that break no blocking rule, in the feed's curated columns."""
    return keep_valid(cleansed).select(*COLUMNS[feed])


def accepted_crimes(police_raw: DataFrame) -> DataFrame:
    """Accepted crimes: valid police rows, one per crime_id (latest ingestion)."""
    return latest_per_key(locally_valid(cleanse_police(police_raw), "police"), "crime_id")


def accepted_cases(court_raw: DataFrame, crimes: DataFrame) -> DataFrame:
    """Accepted cases: valid court rows whose crime is accepted, one per case_id."""
    valid = locally_valid(cleanse_court(court_raw), "court")
    return latest_per_key(keep_with_parent(valid, crimes, COURT_PARENT), "case_id")


def accepted_records(corrections_raw: DataFrame, cases: DataFrame) -> DataFrame:
    """Accepted corrections records: valid rows whose case is accepted with the
    same canonical defendant ID, one per record_id."""
    valid = locally_valid(cleanse_corrections(corrections_raw), "corrections")
    return latest_per_key(keep_with_parent(valid, cases, CORRECTIONS_PARENT), "record_id")


def accepted(police_raw: DataFrame, court_raw: DataFrame, corrections_raw: DataFrame | None):
    """The three accepted sets, parents first."""
    crimes = accepted_crimes(police_raw)
    cases = accepted_cases(court_raw, crimes)
    records = accepted_records(corrections_raw, cases) if corrections_raw is not None else None
    return crimes, cases, records


def orphan_queue(court_raw: DataFrame, corrections_raw: DataFrame, crimes: DataFrame, cases: DataFrame) -> DataFrame:
    """Locally valid court and corrections rows with no accepted parent, kept for replay.

    One row per feed and business key; ``parent_id`` is the link of the latest
    passing copy; ``reason`` is ``identity_mismatch`` when a corrections record's
    case is accepted but with another defendant, else ``missing_parent``.
    """
    court_valid = locally_valid(cleanse_court(court_raw), "court")
    court_keys = court_valid.select("case_id").distinct()
    court_orphans = orphans_of(court_keys, keep_with_parent(court_valid, crimes, COURT_PARENT).select("case_id"),
                               {"case_id": "case_id"})
    court_latest = latest_per_key(court_valid, "case_id").select(
        F.lit("court").alias("feed"), F.col("case_id").alias("business_id"),
        F.col("linked_crime_id").alias("parent_id"), F.lit("missing_parent").alias("reason"),
    )
    court_out = court_latest.join(court_orphans.withColumnRenamed("case_id", "business_id"), "business_id", "left_semi")

    corr_valid = locally_valid(cleanse_corrections(corrections_raw), "corrections")
    corr_matched = keep_with_parent(corr_valid, cases, CORRECTIONS_PARENT).select("record_id")
    corr_latest = latest_per_key(corr_valid, "record_id")
    corr_orphan = orphans_of(corr_latest, corr_matched, {"record_id": "record_id"})
    case_ids = cases.select(F.col("case_id").alias("linked_case_id")).distinct()
    corr_out = (
        corr_orphan.join(case_ids.withColumn("_case_ok", F.lit(True)), "linked_case_id", "left")
        .select(
            F.lit("corrections").alias("feed"), F.col("record_id").alias("business_id"),
            F.col("linked_case_id").alias("parent_id"),
            F.when(F.col("_case_ok"), F.lit("identity_mismatch")).otherwise(F.lit("missing_parent")).alias("reason"),
        )
    )
    return court_out.select("feed", "business_id", "parent_id", "reason").unionByName(corr_out)


# --- reference SQL ------------------------------------------------------------------
# The same rules stated in DuckDB SQL over the raw tables ``police_feed``,
# ``court_feed`` and ``corrections_feed``.  The tests compare the Spark jobs with it.
# Layout checks use full-match regular expressions first, because DuckDB's date
# parser also accepts single-digit days and months.

_T = "nullif(trim({0}), '')"
_CANON = (
    "CASE WHEN regexp_full_match(upper({0}), '(\\d{{9}}|ID-\\d{{5}}-\\d{{4}}|\\d{{3}}-\\d{{3}}-\\d{{3}}|\\d{{4}} \\d{{5}}|NID\\d{{9}})') "
    "THEN regexp_replace(upper({0}), '[^0-9]', '', 'g') END"
)
_AGE = (
    "(year({on}) - year({born}) - CASE WHEN month({on}) < month({born}) OR "
    "(month({on}) = month({born}) AND day({on}) < day({born})) THEN 1 ELSE 0 END)"
)


def _date_sql(col: str, layouts: list[tuple[str, str]]) -> str:
    parts = [f"CASE WHEN regexp_full_match({col}, '{rx}') THEN CAST(try_strptime({col}, '{fmt}') AS DATE) END"
             for rx, fmt in layouts]
    return f"coalesce({', '.join(parts)})"


def _key_sql(col: str, prefix: str) -> str:
    return f"(NOT coalesce(regexp_full_match({col}, '{prefix}-[0-9A-F]{{32}}'), false))::INT"


def _latest_order(columns, key: str) -> str:
    """The latest copy first; equal instants are broken by the remaining columns,
    greatest first, as ``operators.quality.latest_per_key`` does."""
    rest = [c for c in columns if c not in (key, "ingested_at")]
    return ", ".join(["ingested_at DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in rest])


_CRIME_TYPES_SQL = ", ".join(f"'{t}'" for t in CRIME_TYPES)
_INGESTED_SQL = "timezone('UTC', try_cast(nullif(trim(_ingested_at), '') AS TIMESTAMPTZ))"

POLICE_FLAGGED_SQL = f"""
police_clean AS (
  SELECT {_T.format('crime_id')} AS crime_id, {_T.format('crime_type')} AS crime_type,
    {_T.format('crime_date')} AS crime_date_raw, {_T.format('location.country')} AS country,
    {_T.format('location.city')} AS city, location.latitude AS latitude, location.longitude AS longitude,
    {_T.format('arresting_officer.officer_id')} AS officer_id,
    {_T.format('arresting_officer.officer_name')} AS officer_name,
    {_T.format('arresting_officer.badge_number')} AS badge_number,
    {_T.format('victim.national_id')} AS victim_id_raw, {_T.format('victim.full_name')} AS victim_full_name,
    {_T.format('victim.date_of_birth')} AS victim_dob_raw, victim.age AS victim_age,
    {_T.format('victim.gender')} AS victim_gender, {_T.format('victim.nationality')} AS victim_nationality,
    {_T.format('narrative')} AS narrative, {_INGESTED_SQL} AS ingested_at
  FROM police_feed),
police_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(crime_date_raw, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}')
      THEN try_strptime(crime_date_raw, '%Y-%m-%dT%H:%M:%S') END AS crime_ts,
    {_CANON.format('victim_id_raw')} AS victim_national_id,
    {_date_sql('victim_dob_raw', [('\\d{4}-\\d{2}-\\d{2}', '%Y-%m-%d')])} AS victim_date_of_birth
  FROM police_clean),
police_flagged AS (
  SELECT *, CAST(crime_ts AS DATE) AS crime_date, coalesce(CAST(crime_ts AS DATE), CAST(ingested_at AS DATE)) AS event_date,
    {_key_sql('crime_id', 'CR')} AS crime_id_invalid,
    (NOT coalesce(crime_type IN ({_CRIME_TYPES_SQL}), false))::INT AS crime_type_invalid,
    (crime_ts IS NULL)::INT AS crime_date_invalid,
    (victim_national_id IS NULL)::INT AS victim_national_id_invalid,
    (victim_date_of_birth IS NULL)::INT AS victim_dob_invalid,
    coalesce((victim_age <> {_AGE.format(on='CAST(crime_ts AS DATE)', born='victim_date_of_birth')})::INT, 0) AS age_mismatch
  FROM police_parsed),
police_valid AS (
  SELECT {', '.join(POLICE_COLUMNS)} FROM police_flagged
  WHERE crime_id_invalid + crime_type_invalid + crime_date_invalid + victim_national_id_invalid
        + victim_dob_invalid + age_mismatch = 0),
accepted_crimes AS (
  SELECT * FROM police_valid QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY {_latest_order(POLICE_COLUMNS, "crime_id")}) = 1)"""

COURT_FLAGGED_SQL = f"""
court_clean AS (
  SELECT {_T.format('case_id')} AS case_id, {_T.format('linked_crime_id')} AS linked_crime_id,
    {_T.format('crime_type')} AS crime_type, {_T.format('case_status')} AS case_status,
    {_T.format('verdict')} AS verdict, {_T.format('verdict_date')} AS verdict_date_raw,
    {_T.format('judge.judge_id')} AS judge_id, {_T.format('judge.judge_name')} AS judge_name,
    {_T.format('judge.judge_gender')} AS judge_gender, {_T.format('judge.court_name')} AS court_name,
    judge.years_of_experience AS judge_years_of_experience, bail_amount, fine_amount,
    {_T.format('sentence_type')} AS sentence_type, sentence_duration, {_T.format('sentence_unit')} AS sentence_unit,
    {_T.format('defendant.national_id')} AS defendant_id_raw,
    {_T.format('defendant.full_name')} AS defendant_full_name,
    {_T.format('defendant.date_of_birth')} AS defendant_dob_raw, defendant.age AS defendant_age,
    {_T.format('defendant.gender')} AS defendant_gender, {_T.format('defendant.nationality')} AS defendant_nationality,
    {_INGESTED_SQL} AS ingested_at
  FROM court_feed),
court_parsed AS (
  SELECT *,
    {_date_sql('verdict_date_raw', [('\\d{2}/\\d{2}/\\d{4}', '%m/%d/%Y'), ('\\d{2}-[A-Za-z]{3}-\\d{4}', '%d-%b-%Y')])} AS verdict_date,
    {_CANON.format('defendant_id_raw')} AS defendant_national_id,
    {_date_sql('defendant_dob_raw', [('\\d{2}/\\d{2}/\\d{4}', '%d/%m/%Y')])} AS defendant_date_of_birth,
    CAST(CASE WHEN lower(sentence_unit) IN ('year', 'years') THEN sentence_duration * 12
              WHEN lower(sentence_unit) IN ('month', 'months') THEN sentence_duration END AS INTEGER) AS sentence_months
  FROM court_clean),
court_flagged AS (
  SELECT *, coalesce(verdict_date, CAST(ingested_at AS DATE)) AS event_date,
    {_key_sql('case_id', 'CASE')} AS case_id_invalid,
    {_key_sql('linked_crime_id', 'CR')} AS linked_crime_id_invalid,
    (NOT coalesce(case_status IN ('Closed', 'Under Appeal'), false))::INT AS case_status_invalid,
    (defendant_national_id IS NULL)::INT AS defendant_id_invalid,
    (verdict_date IS NULL)::INT AS verdict_date_invalid,
    coalesce((bail_amount < 0)::INT, 0) AS negative_bail,
    coalesce((fine_amount < 0)::INT, 0) AS negative_fine,
    coalesce((defendant_age <> {_AGE.format(on='verdict_date', born='defendant_date_of_birth')})::INT, 0) AS age_mismatch
  FROM court_parsed),
court_valid AS (
  SELECT {', '.join(COURT_COLUMNS)} FROM court_flagged
  WHERE case_id_invalid + linked_crime_id_invalid + case_status_invalid + defendant_id_invalid
        + verdict_date_invalid + negative_bail + negative_fine + age_mismatch = 0),
accepted_cases AS (
  SELECT * FROM court_valid WHERE linked_crime_id IN (SELECT crime_id FROM accepted_crimes)
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY {_latest_order(COURT_COLUMNS, "case_id")}) = 1)"""

_CORR_DATES = [('\\d{2}\\.\\d{2}\\.\\d{4}', '%d.%m.%Y'), ('\\d{4}-\\d{2}-\\d{2}', '%Y-%m-%d')]
CORRECTIONS_FLAGGED_SQL = f"""
corrections_clean AS (
  SELECT {_T.format('record_id')} AS record_id, {_T.format('linked_case_id')} AS linked_case_id,
    {_T.format('defendant.national_id')} AS defendant_id_raw,
    {_T.format('defendant.full_name')} AS defendant_full_name, {_T.format('prison_name')} AS prison_name,
    {_T.format('imprisonment_start_date')} AS start_raw, {_T.format('release_date')} AS release_raw,
    {_T.format('release_reason')} AS release_reason, {_INGESTED_SQL} AS ingested_at
  FROM corrections_feed),
corrections_parsed AS (
  SELECT *, {_CANON.format('defendant_id_raw')} AS defendant_national_id,
    {_date_sql('start_raw', _CORR_DATES)} AS imprisonment_start_date,
    {_date_sql('release_raw', _CORR_DATES)} AS release_date
  FROM corrections_clean),
corrections_flagged AS (
  SELECT *, CASE WHEN release_date IS NULL THEN 'Still Imprisoned' ELSE 'Released' END AS release_status,
    coalesce(imprisonment_start_date, CAST(ingested_at AS DATE)) AS event_date,
    {_key_sql('record_id', 'COR')} AS record_id_invalid,
    {_key_sql('linked_case_id', 'CASE')} AS linked_case_id_invalid,
    (defendant_national_id IS NULL)::INT AS defendant_id_invalid,
    (imprisonment_start_date IS NULL)::INT AS start_date_invalid,
    (release_raw IS NOT NULL AND release_date IS NULL)::INT AS release_date_invalid,
    coalesce((release_date < imprisonment_start_date)::INT, 0) AS release_before_start
  FROM corrections_parsed),
corrections_valid AS (
  SELECT {', '.join(CORRECTIONS_COLUMNS)} FROM corrections_flagged
  WHERE record_id_invalid + linked_case_id_invalid + defendant_id_invalid + start_date_invalid
        + release_date_invalid + release_before_start = 0),
accepted_records AS (
  SELECT * FROM corrections_valid v
  WHERE EXISTS (SELECT 1 FROM accepted_cases c
                WHERE c.case_id = v.linked_case_id AND c.defendant_national_id = v.defendant_national_id)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY {_latest_order(CORRECTIONS_COLUMNS, "record_id")}) = 1)"""

# All feed CTEs, parents first (a WITH list without the WITH keyword).
FEED_CTES_SQL = ",".join([POLICE_FLAGGED_SQL, COURT_FLAGGED_SQL, CORRECTIONS_FLAGGED_SQL])

ACCEPTED_CRIMES_SQL = f"WITH {FEED_CTES_SQL}\nSELECT * FROM accepted_crimes"
ACCEPTED_CASES_SQL = f"WITH {FEED_CTES_SQL}\nSELECT * FROM accepted_cases"
ACCEPTED_RECORDS_SQL = f"WITH {FEED_CTES_SQL}\nSELECT * FROM accepted_records"

ORPHAN_QUEUE_SQL = f"""WITH {FEED_CTES_SQL}
SELECT * FROM (
  SELECT 'court' AS feed, case_id AS business_id, linked_crime_id AS parent_id, 'missing_parent' AS reason
  FROM court_valid WHERE case_id NOT IN (SELECT case_id FROM accepted_cases)
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY {_latest_order(COURT_COLUMNS, "case_id")}) = 1)
UNION ALL
SELECT * FROM (
  SELECT 'corrections', record_id, linked_case_id,
         CASE WHEN linked_case_id IN (SELECT case_id FROM accepted_cases) THEN 'identity_mismatch' ELSE 'missing_parent' END
  FROM corrections_valid WHERE record_id NOT IN (SELECT record_id FROM accepted_records)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY {_latest_order(CORRECTIONS_COLUMNS, "record_id")}) = 1)"""
