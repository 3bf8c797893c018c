"""Custody, quarantine and monthly storage against reference SQL and their promises."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from casetrail import jobs
from casetrail.ml import jobs as ml_jobs
from casetrail.plans import custody, quarantine
from casetrail.plans import reports as R
from casetrail.plans import star as ST
from tests.conftest import assert_same


@pytest.mark.parametrize("name,sql", [
    ("prison_population", custody.PRISON_POPULATION_SQL),
    ("crime_to_custody_funnel", custody.CRIME_TO_CUSTODY_SQL),
    ("reject_quarantine", quarantine.REJECT_QUARANTINE_SQL),
    ("reoffence_after_release", custody.REOFFENCE_SQL),
])
def test_matches_reference(spark, sf001, duck001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sql, duck001)


def test_overlapping_stays_count_once(spark):
    d = datetime.date
    rows = [  # records made up for this test
        ("North", "1", d(2024, 1, 1), d(2024, 3, 1)), ("North", "1", d(2024, 2, 10), None), ("North", "1", d(2024, 1, 20), d(2024, 1, 25)),
        ("North", "2", d(2024, 1, 2), d(2024, 2, 1)), (None, "1", d(2024, 4, 30), None), (None, "2", d(2024, 3, 2), d(2024, 4, 2)),
    ]
    schema = "prison_name string, defendant_national_id string, imprisonment_start_date date, release_date date"
    held = {(r[0], r[1].month): r[2] for r in custody.prison_population(spark.createDataFrame(rows, schema)).collect()}
    assert held == {("North", 1): 1, ("North", 2): 1, ("North", 3): 1, ("North", 4): 1, (None, 4): 1}


def test_monthly_fact_prunes_and_keeps_all_rows(spark, sf001):
    star = ST.star_for(spark, sf001)
    stored = jobs.fact_by_month(spark, sf001)
    fact = star["fact_crime_case"]
    assert stored.drop("crime_month").exceptAll(fact).isEmpty() and stored.count() == fact.count()
    asked = R.Filters(years=(2023,))
    view = R.case_view(star, filters=asked, fact=stored)
    assert view.count() == R.case_view(star, filters=asked).count()
    files = stored.where(F.year("crime_month") == 2023).select(F.input_file_name()).distinct().count()
    assert 0 < files < len(stored.inputFiles())


def test_enriched_extract_keeps_every_row(spark, sf001):
    clean, rich = ml_jobs.extract_cleaning(spark, sf001), ml_jobs.enriched_extract(spark, sf001)
    assert rich.select(*clean.columns).exceptAll(clean).isEmpty() and rich.count() == clean.count()
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    assert rich.where(placed != F.col("kmeans_cluster").isNotNull()).isEmpty()


def test_fitted_profile_covers_all_clustered_cases(spark, sf001):
    profile = ml_jobs.fitted_cluster_profile(spark, sf001)
    assert profile.agg(F.sum("cases")).first()[0] == ml_jobs.case_clustering(spark, sf001).count()
