"""Declared schemas of the three feeds and of the analyst extract.

Every field is nullable and every date arrives as text; the schemas are declared
once so that batch reads, stream reads and JSON decoding agree, and a missing
column fails early instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, D, L = StringType(), IntegerType(), DoubleType(), LongType()

PERSON = _s(
    ("national_id", S), ("full_name", S), ("date_of_birth", S), ("age", I), ("gender", S), ("nationality", S)
)

POLICE_SCHEMA = _s(
    ("crime_id", S),
    ("source_system", S),
    ("crime_type", S),
    ("crime_date", S),
    ("location", _s(("country", S), ("city", S), ("latitude", D), ("longitude", D))),
    ("arresting_officer", _s(("officer_id", S), ("officer_name", S), ("badge_number", S))),
    ("victim", PERSON),
    ("narrative", S),
    ("_data_quality_flag", S),
    ("_ingested_at", S),
)

COURT_SCHEMA = _s(
    ("case_id", S),
    ("source_system", S),
    ("linked_crime_id", S),
    ("crime_type", S),
    ("case_status", S),
    ("verdict", S),
    ("verdict_date", S),
    (
        "judge",
        _s(("judge_id", S), ("judge_name", S), ("judge_gender", S), ("court_name", S), ("years_of_experience", I)),
    ),
    ("bail_amount", D),
    ("fine_amount", D),
    ("sentence_type", S),
    ("sentence_duration", I),
    ("sentence_unit", S),
    ("defendant", PERSON),
    ("_ingested_at", S),
)

CORRECTIONS_SCHEMA = _s(
    ("record_id", S),
    ("source_system", S),
    ("linked_case_id", S),
    ("defendant", _s(("national_id", S), ("full_name", S))),
    ("prison_name", S),
    ("imprisonment_start_date", S),
    ("release_date", S),
    ("release_reason", S),
    ("_ingested_at", S),
)

FEED_SCHEMAS = {"police": POLICE_SCHEMA, "court": COURT_SCHEMA, "corrections": CORRECTIONS_SCHEMA}

# Business key and parent link of each feed.
FEED_KEYS = {"police": "crime_id", "court": "case_id", "corrections": "record_id"}
FEED_PARENTS = {"police": None, "court": "linked_crime_id", "corrections": "linked_case_id"}

LANDING_SCHEMA = _s(
    ("line_id", L), ("batch_id", S), ("feed", S), ("file_name", S), ("line_no", I), ("line", S)
)

EXTRACT_SCHEMA = _s(
    ("extract_id", L),
    ("latitude", D),
    ("longitude", D),
    ("crime_year", I),
    ("crime_month", I),
    ("crime_day", I),
    ("crime_type", S),
    ("city", S),
    ("country", S),
    ("victim_nationality", S),
    ("narrative", S),
)
