"""Reports that follow people, places and rules through the feeds, against reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from casetrail import jobs
from casetrail.plans import courts, custody, history, hotspots, identity, open_data, rule_cost
from tests.conftest import assert_same, data_root, duck_over

REFERENCES = {
    "reoffending_curve": custody.REOFFENDING_CURVE_SQL,
    "court_severity": courts.COURT_SEVERITY_SQL,
    "crime_hotspots": hotspots.HOTSPOTS_SQL,
    "open_data_release": open_data.OPEN_DATA_SQL,
    "identity_repair": identity.IDENTITY_REPAIR_SQL,
    "file_history": history.FILE_HISTORY_SQL,
    "rule_cost": rule_cost.RULE_COST_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(REFERENCES))
def test_matches_reference(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    assert_same(getattr(jobs, name)(spark, path), REFERENCES[name], duck_over(path))


def test_curve_by_hand(spark):
    rows = [  # releases made up for this test
        ("Parole", 10, 100), ("Parole", None, 10), ("Parole", None, 5), ("Parole", 20, 30), (None, 3, 3), ("Bail", None, 50)]
    got = custody.reoffending_curve(spark.createDataFrame(rows, "release_reason string, days_to_next int, observed_days int"))
    assert {(r[0], r[1]): (r[2], r[3], round(r[4], 9)) for r in got.collect()} == {
        ("Parole", 10): (3, 1, round(1 / 3, 9)), ("Parole", 20): (1, 1, 1.0), (None, 3): (1, 1, 1.0)}


def test_hotspot_without_spread_has_no_score(spark):
    places = spark.createDataFrame([(1.005, 1.005), (5.005, 5.005), (90.0, 180.0), (91.0, 0.0), (float("nan"), 1.0), (None, 2.0)], "latitude double, longitude double")
    got = hotspots.crime_hotspots(places).collect()
    assert len(got) == 3 and all(r["z_score"] is None and r["is_hotspot"] is False for r in got)
    assert hotspots.crime_hotspots(places.limit(0)).count() == 0


def test_history_ignores_repeats_and_merges_one_instant(spark):
    t = [datetime.datetime(2026, 1, day) for day in range(1, 5)]
    rows = [  # copies made up for this test
        ("A", None, "x", 1), ("A", t[0], "x", 1), ("A", t[1], "y", None), ("A", t[1], None, 1), ("A", t[2], "y", None), ("A", t[3], "y", None), ("B", t[0], None, None)]
    copies = spark.createDataFrame(rows, "id string, ingested_at timestamp, name string, age int")
    got = history.versions(copies, "id").orderBy("id", "version")
    assert [tuple(r)[:5] for r in got.collect()] == [
        ("A", 1, None, t[1], None), ("A", 2, t[1], t[2], "name"), ("A", 3, t[2], None, "age"), ("B", 1, t[0], None, None)]
    again = copies.unionByName(copies.where(F.col("ingested_at") == t[3]).withColumn("ingested_at", F.lit(datetime.datetime(2026, 2, 1))))
    assert sorted(history.versions(again, "id").collect(), key=str) == sorted(got.collect(), key=str)


def test_open_data_shows_only_groups_of_many(spark, sf01):
    released = jobs.open_data_release(spark, sf01)
    assert not {c for c in released.columns if "id" in c or "name" in c}
    shown = released.where("level < 5").groupBy("level", "country", "city", "period_start", "crime_type", "victim_gender", "age_band")
    assert shown.agg(F.sum("cases").alias("n")).where("n < 5").isEmpty()


def test_repaired_messages_are_accepted_when_sent(spark, sf01):
    """A repaired police message passes the feed's rules and keeps its layout."""
    from casetrail.plans import feeds as FD
    from casetrail.plans import star as ST
    from casetrail.sources.feeds import load_feeds

    feeds, acc = load_feeds(spark, sf01), ST.accepted_for(spark, sf01)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/repaired"
    proposed = identity.identity_repair(spark, feeds, acc["crimes"], acc["cases"], path).where("proposed_id is not null")
    for feed in ("police", "court", "corrections"):
        messages = spark.read.parquet(f"{path}/{feed}")
        assert messages.columns == feeds[feed].columns
        valid = FD.locally_valid(FD.CLEANSERS[feed](messages), feed)
        assert valid.select(FD.FEED_KEYS_BY_NAME[feed]).distinct().count() == proposed.where(F.col("feed") == feed).count()
