"""Feed rules, parent checks, the batch funnel and landing lines.

The hand-written records below are made up for the tests; IDs, names and dates
are not real.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from casetrail.plans import feeds as FD
from casetrail.plans import star as ST
from casetrail.schemas import CORRECTIONS_SCHEMA, COURT_SCHEMA, POLICE_SCHEMA
from casetrail.sources.feeds import load_feeds, load_table
from casetrail.sources.landing import decode_messages, line_kind, to_messages

HEX = "0123456789ABCDEF0123456789ABCDEF"


def police_row(crime_id=f"CR-{HEX}", age=30, dob="1990-01-01", when="2020-06-01T10:00:00",
               ingested="2026-01-05T00:00:00+00:00", narrative="n", victim_id="000000001"):
    return Row(crime_id, "src", "Theft", when, Row("Merovan", "Brenacque", 44.0, 2.0), Row("OFC-00000001", "A B", "BD-1"),
               Row(victim_id, "V W", dob, age, "Female", "Sarnth"), narrative, None, ingested)


def court_row(case_id=f"CASE-{HEX}", link=f"CR-{HEX}", fine=None, bail=None, age=40, dob="01/01/1980",
              verdict_date="06/01/2020", defendant="000000002", ingested="2026-01-05T00:00:00+00:00"):
    return Row(case_id, "src", link, "Theft", "Closed", "Guilty - Fine Only", verdict_date,
               Row("JDG-00000001", "J K", "Male", "Court A", 10), bail, fine, "Fine", 12, "months",
               Row(defendant, "D E", dob, age, "Male", "Lusitra"), ingested)


def corrections_row(record_id=f"COR-{HEX}", link=f"CASE-{HEX}", defendant="000000002", start="2020-07-01",
                    release=None, reason=None, ingested="2026-01-05T00:00:00+00:00"):
    return Row(record_id, "src", link, Row(defendant, "D E"), "Prison", start, release, reason, ingested)


def test_court_edge_cases_pass(spark):
    rows = [
        court_row(case_id=f"CASE-{HEX[:-1]}1", fine=0.0),
        court_row(case_id=f"CASE-{HEX[:-1]}2", age=None),
        court_row(case_id=f"CASE-{HEX[:-1]}3", dob="31/02/1980"),
        court_row(case_id=f"CASE-{HEX[:-1]}4", fine=-1.0),
        court_row(case_id=f"CASE-{HEX[:-1]}5", age=45),
    ]
    out = FD.cleanse_court(spark.createDataFrame(rows, COURT_SCHEMA))
    flags = {r["case_id"][-1]: r["blocking_issue_count"] for r in out.collect()}
    assert flags == {"1": 0, "2": 0, "3": 0, "4": 1, "5": 1}


def test_release_rules(spark):
    rows = [
        corrections_row(record_id=f"COR-{HEX[:-1]}1", release="01.07.2020"),
        corrections_row(record_id=f"COR-{HEX[:-1]}2", release="2020-06-30"),
        corrections_row(record_id=f"COR-{HEX[:-1]}3", release=None),
        corrections_row(record_id=f"COR-{HEX[:-1]}4", release="not a date"),
    ]
    out = FD.cleanse_corrections(spark.createDataFrame(rows, CORRECTIONS_SCHEMA)).collect()
    got = {r["record_id"][-1]: (r["blocking_issue_count"], r["release_status"]) for r in out}
    assert got == {"1": (0, "Released"), "2": (1, "Released"), "3": (0, "Still Imprisoned"), "4": (1, "Still Imprisoned")}


def test_valid_copy_wins_over_later_invalid_copy(spark):
    rows = [police_row(age=30, ingested="2026-01-05T00:00:00+00:00", narrative="valid"),
            police_row(age=99, ingested="2026-01-06T00:00:00+00:00", narrative="invalid")]
    crimes = FD.accepted_crimes(spark.createDataFrame(rows, POLICE_SCHEMA)).collect()
    assert [r["narrative"] for r in crimes] == ["valid"]


def test_latest_offset_instant_wins(spark):
    rows = [police_row(ingested="2026-01-05T01:30:00+02:00", narrative="earlier"),
            police_row(ingested="2026-01-05T00:00:00+00:00", narrative="later")]
    crimes = FD.accepted_crimes(spark.createDataFrame(rows, POLICE_SCHEMA)).collect()
    assert [r["narrative"] for r in crimes] == ["later"]


def test_identity_check_on_corrections(spark):
    crimes = FD.accepted_crimes(spark.createDataFrame([police_row()], POLICE_SCHEMA))
    cases = FD.accepted_cases(spark.createDataFrame([court_row(defendant="000000002")], COURT_SCHEMA), crimes)
    rows = [corrections_row(record_id=f"COR-{HEX[:-1]}1", defendant="ID-00000-0002"),
            corrections_row(record_id=f"COR-{HEX[:-1]}2", defendant="000000003")]
    records = FD.accepted_records(spark.createDataFrame(rows, CORRECTIONS_SCHEMA), cases).collect()
    assert [r["record_id"][-1] for r in records] == ["1"]


def test_padded_keys_are_trimmed(spark):
    crimes = FD.accepted_crimes(spark.createDataFrame([police_row(crime_id=f"  CR-{HEX} ")], POLICE_SCHEMA)).collect()
    assert [r["crime_id"] for r in crimes] == [f"CR-{HEX}"]


def test_orphans_are_not_accepted(spark, sf001):
    feeds = load_feeds(spark, sf001)
    acc = ST.accepted_for(spark, sf001)
    queue = FD.orphan_queue(feeds["court"], feeds["corrections"], acc["crimes"], acc["cases"])
    court_orphans = queue.filter(F.col("feed") == "court").select(F.col("business_id").alias("case_id"))
    assert court_orphans.join(acc["cases"], "case_id").count() == 0
    assert set(r[0] for r in queue.select("reason").distinct().collect()) <= {"missing_parent", "identity_mismatch"}


@pytest.mark.parametrize("line,kind", [
    ("{bad", "invalid"), ("", "blank"), ("   ", "blank"), ("﻿", "blank"), ("{}", "object"), ("[]", "invalid"),
    ("null", "invalid"), ("42", "invalid"), ('"x"', "invalid"), ('{"crime_id": "CR-1"', "invalid"),
    ('{"crime_id": "CR-1"}', "object"),
])
def test_line_kinds(spark, line, kind):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(line_kind(F.col("line"))).first()[0] == kind


def test_wrong_json_types_become_null(spark):
    line = ('{"crime_id": "CR-1", "victim": {"age": "thirty-one", "national_id": 123456789}, '
            '"location": {"latitude": "41,5", "longitude": 2.5}}')
    out = decode_messages(spark.createDataFrame([(line,)], "line string"), "police").first()
    assert out["crime_id"] == "CR-1" and out["victim"]["age"] is None and out["victim"]["national_id"] is None
    assert out["location"]["latitude"] is None and out["location"]["longitude"] == 2.5


def test_landing_messages(spark, sf001):
    lines = load_table(spark, sf001, "landing_lines")
    msgs = to_messages(lines)
    kinds = lines.groupBy(line_kind(F.col("line")).alias("k")).count().collect()
    valid = {r["k"]: r["count"] for r in kinds}.get("object", 0)
    assert msgs.count() == valid == msgs.select("line_id").distinct().count()
    assert msgs.filter(F.col("topic") == "police").filter(~F.col("key").startswith("CR") & F.col("key").isNotNull()).count() <= 10
