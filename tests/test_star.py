"""The accepted feeds and every star table against the reference SQL."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from casetrail.plans import feeds as FD
from casetrail.plans import star as ST
from casetrail.sources.feeds import load_feeds
from tests.conftest import assert_same


@pytest.fixture(scope="module")
def star(spark, sf01):
    return ST.star_for(spark, sf01)


@pytest.fixture(scope="module")
def acc(spark, sf01, star):
    return ST.accepted_for(spark, sf01)


@pytest.mark.parametrize(
    "name,sql", [("crimes", FD.ACCEPTED_CRIMES_SQL), ("cases", FD.ACCEPTED_CASES_SQL), ("records", FD.ACCEPTED_RECORDS_SQL)]
)
def test_accepted_sets(acc, duck01, name, sql):
    assert_same(acc[name], sql, duck01)


@pytest.mark.parametrize("table", ST.STAR_TABLES)
def test_star_table(star, duck01, table):
    assert_same(star[table], ST.STAR_TABLE_SQL[table], duck01)


def test_fact_keys_resolve(star):
    fact = star["fact_crime_case"]
    assert fact.count() == fact.select("crime_case_key").distinct().count()
    for dim, key in [("dim_crime_type", "crime_type_key"), ("dim_victim", "victim_key"), ("dim_date", "crime_date_key")]:
        dim_key = key if dim != "dim_date" else "date_key"
        missing = fact.filter(fact[key].isNotNull()).join(
            star[dim].withColumnRenamed(dim_key, key), key, "left_anti"
        )
        assert missing.count() == 0


def test_accepted_sets_need_no_star(spark, sf001, monkeypatch):
    monkeypatch.setattr(ST, "_BUILDS", {})
    monkeypatch.setattr(ST, "build_star_tables", lambda *_: pytest.fail("the star was built"))
    assert set(ST.accepted_for(spark, sf001)) == {"crimes", "cases", "records"}


def test_children_are_checked_against_stored_parents(spark, sf001, tmp_path, monkeypatch):
    parents = []

    def cases(court, crimes):
        parents.append(crimes)
        return FD.accepted_cases(court, crimes)

    monkeypatch.setattr(ST, "accepted_cases", cases)
    ST.store_accepted(spark, *load_feeds(spark, sf001).values(), str(tmp_path))
    assert all(f"{tmp_path}/accepted/crimes" in file for file in parents[0].inputFiles())


def test_whole_rows_are_shuffled_once_for_all_large_dimensions(spark, sf01, star, capsys):
    spine = ST.case_spine(*ST.accepted_for(spark, sf01).values()).select(*ST.FACT_SOURCES).limit(10)
    rows = spark.createDataFrame(spine.collect(), spine.schema).withColumn("crime_case_key", F.col("sentence_months").cast("long"))
    dims = {n: star[n] if n in ("dim_geolocation", "dim_victim", "dim_defendant") else F.broadcast(star[n]) for n in ST.DIMENSIONS}
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        ST.fact_rows(rows, dims).explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sum("bail_amount" in columns for columns in shuffled) == 1
