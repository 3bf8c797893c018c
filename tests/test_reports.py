"""Every report against its reference SQL, and the laws the reports promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casetrail import jobs
from casetrail.plans import reports as R
from casetrail.plans import star as ST
from tests.conftest import assert_same


@pytest.fixture(scope="module")
def star(spark, sf01):
    return ST.star_for(spark, sf01)


@pytest.mark.parametrize("name", sorted(R.REPORT_SQL))
def test_report_matches_reference(spark, sf01, star, duck01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same(df, R.report_sql(name), duck01)


def test_shares_sum_to_100(star):
    total = star and R.crime_type_share(star).agg(F.sum("pct")).first()[0]
    assert abs(total - 100) < 0.1


def test_completed_trend_drops_one_month(star):
    assert R.completed_month_trend(star).count() == R.cases_by_month(star).count() - 1


def test_filters_are_a_conjunction(star):
    f = R.Filters(years=(2022, 2023), crime_types=("Theft",), countries=(), cities=())
    view = R.filtered_case_view(star, f)
    assert view.filter(~F.col("year").isin(2022, 2023) | (F.col("crime_type") != "Theft")).count() == 0
    everything = R.filtered_case_view(star, R.Filters())
    assert everything.count() <= star["fact_crime_case"].count()
    by_year = {r["year"]: r["cases"] for r in R.cases_by_year(star).collect()}
    assert R.filtered_case_view(star, R.Filters(years=(2022,))).count() <= by_year[2022]


def test_filtered_reports_shrink(star):
    f = R.Filters(crime_types=("Fraud",))
    shares = R.crime_type_share(star, f).collect()
    assert [r["crime_type"] for r in shares] == ["Fraud"] and shares[0]["pct"] == 100.0


def test_release_trend_year_filter_uses_release_date(star):
    f = R.Filters(years=(2025,))
    assert {r["year"] for r in R.release_trend(star, f).collect()} <= {2025}


def test_avg_days_served_equals_avg_sentence(star):
    a = R.avg_sentence(star).first()
    b = R.avg_days_served(star).first()
    assert a["avg_sentence_days"] == b["avg_days_served"] and a["cases"] == b["cases"]
