"""The report catalogue over the star schema.

Every report takes the star (a dict of DataFrames by table name, see
``plans.star.read_star``) and optional ``Filters``, and returns a lazy DataFrame.

A report joins the fact only to the dimensions it names, with inner joins, so a
fact row whose key for a used dimension is NULL does not count.  When filters are
given, the crime type, city and date (in the chosen role) dimensions are always
joined, as a filtered case view requires them.

"Cases" is the number of distinct ``crime_case_key`` values.  The fact is unique
on that key and every join is many-to-one, so the count of joined rows equals it:
reports count rows, which aggregates partially on the map side instead of needing
a distinct-count shuffle.

Percentages and means are rounded half away from zero with exact integer
arithmetic (``functions.numeric.round_ratio``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import cents, round_ratio
from ..operators.aggregates import composition, period_change, share_of_total, top_k, unpivot_measures


@dataclass(frozen=True)
class Filters:
    """A conjunction of IN-lists; an empty list means no restriction.

    ``years`` apply to the date in ``date_role`` (crime, verdict or release).
    """

    years: tuple = field(default_factory=tuple)
    crime_types: tuple = field(default_factory=tuple)
    countries: tuple = field(default_factory=tuple)
    cities: tuple = field(default_factory=tuple)
    date_role: str = "crime"


DATE_ROLE_KEYS = {
    "crime": "crime_date_key",
    "verdict": "verdict_date_key",
    "imprisonment_start": "imprisonment_start_date_key",
    "release": "release_date_key",
}

# Dimension name -> (table, fact key, attributes carried into the case view).
DIMENSIONS = {
    "crime_type": ("dim_crime_type", "crime_type_key", ["crime_type"]),
    "city": ("dim_city", "city_key", ["city_name", "country_name"]),
    "court": ("dim_court", "court_key", ["court_name"]),
    "judge": ("dim_judge", "judge_key", ["judge_name"]),
    "verdict_type": ("dim_verdict_type", "verdict_type_key", ["verdict_type"]),
    "sentence_type": ("dim_sentence_type", "sentence_type_key", ["sentence_type"]),
    "release_reason": ("dim_release_reason", "release_reason_key", ["release_reason"]),
    "victim": ("dim_victim", "victim_key", ["victim_age"]),
    "defendant": ("dim_defendant", "defendant_key", ["defendant_age"]),
}
DATE_ATTRIBUTES = ["full_date", "year", "month", "month_name", "day_name"]


# Dimension joins carry no hints: the dimensions are stored tables with known
# sizes, so the planner broadcasts the small ones (autoBroadcastJoinThreshold) and
# adaptive execution re-plans from the actual sizes; a dimension that grows with
# the fact (victims, defendants) is shuffle-joined.


def _join_date(f: DataFrame, star: dict, role: str) -> DataFrame:
    d = star["dim_date"].select(
        F.col("date_key").alias(DATE_ROLE_KEYS[role]), *[F.col(a).alias(f"{role}_{a}") for a in DATE_ATTRIBUTES]
    )
    return f.join(d, DATE_ROLE_KEYS[role], "inner")


def _join_dim(f: DataFrame, star: dict, name: str, how: str = "inner") -> DataFrame:
    table, key, attrs = DIMENSIONS[name]
    d = star[table].select(key, *attrs)
    return f.join(d, key, how)


def case_view(star: dict, dims=(), dates=(), filters: Filters | None = None, fact: DataFrame | None = None) -> DataFrame:
    """The fact inner-joined to the named dimensions and date roles, then filtered.

    A ``fact`` stored by crime month (``plans.monthly``) is read only for the years asked for.
    """
    dims, dates = list(dims), list(dates)
    if filters is not None:
        dims += [d for d in ("crime_type", "city") if d not in dims]
        if filters.date_role not in dates:
            dates.append(filters.date_role)
    f = star["fact_crime_case"] if fact is None else fact
    if "crime_month" in f.columns:
        if filters is not None and filters.years and filters.date_role == "crime":
            f = f.filter(F.year("crime_month").isin(list(filters.years)))
        f = f.drop("crime_month")  # the date dimension has a column of this name
    for d in dims:
        f = _join_dim(f, star, d)
    for role in dates:
        f = _join_date(f, star, role)
    if filters is not None:
        f = slice_cases(f, filters)
    return f


def slice_cases(view: DataFrame, filters: Filters) -> DataFrame:
    """Keep cases whose values are in every non-empty list (exact, case-sensitive)."""
    conds = []
    if filters.years:
        conds.append(F.col(f"{filters.date_role}_year").isin(list(filters.years)))
    if filters.crime_types:
        conds.append(F.col("crime_type").isin(list(filters.crime_types)))
    if filters.countries:
        conds.append(F.col("country_name").isin(list(filters.countries)))
    if filters.cities:
        conds.append(F.col("city_name").isin(list(filters.cities)))
    for c in conds:
        view = view.filter(c)
    return view


def n_cases(name: str = "cases") -> Column:
    return F.count(F.lit(1)).alias(name)


# --- filters and headline sizes -------------------------------------------------


def filtered_case_view(star: dict, filters: Filters) -> DataFrame:
    """One row per case kept by the filters, with its year in the chosen role."""
    v = case_view(star, filters=filters)
    return v.select(
        "crime_case_key", F.col(f"{filters.date_role}_year").alias("year"), "crime_type", "country_name", "city_name"
    )


def filter_options(star: dict) -> DataFrame:
    """Sorted choices of each filter among counted cases: years, types, countries, cities."""
    v = case_view(star, ["crime_type", "city"], ["crime"])
    opts = (
        v.select(
            F.explode(
                F.array(
                    F.struct(F.lit("year").alias("filter"), F.col("crime_year").cast("string").alias("value"),
                             F.col("crime_year").cast("long").alias("num")),
                    *[
                        F.struct(F.lit(name).alias("filter"), F.col(col).alias("value"),
                                 F.lit(None).cast("long").alias("num"))
                        for name, col in (("crime_type", "crime_type"), ("country", "country_name"),
                                          ("city", "city_name"))
                    ],
                )
            ).alias("o")
        )
        .select("o.*")
        .distinct()
    )
    w = Window.partitionBy("filter").orderBy(F.col("num").asc_nulls_last(), F.col("value"))
    return opts.select("filter", "value", F.row_number().over(w).cast("int").alias("position"))


def month_options(star: dict, filters: Filters | None = None) -> DataFrame:
    """The calendar months in which a case of the selection falls, all years together."""
    v = case_view(star, filters=filters or Filters())
    return v.select(F.col("crime_month").alias("month"), F.col("crime_month_name").alias("month_name")).distinct()


def overview_totals(star: dict, filters: Filters | None = None) -> DataFrame:
    f = case_view(star, filters=filters) if filters else star["fact_crime_case"]
    return f.agg(
        n_cases("total_cases"), F.count_distinct("crime_type_key").alias("crime_types")
    )


def star_cardinalities(star: dict) -> DataFrame:
    """Fact rows and distinct type, city-name, court-name and judge-name counts.

    Each figure is a scalar subquery over its own table, so the tables are never
    combined row by row.
    """
    spark = star["fact_crime_case"].sparkSession
    return spark.range(1).select(
        star["fact_crime_case"].agg(F.count(F.lit(1))).scalar().alias("fact_rows"),
        star["dim_crime_type"].agg(F.count_distinct("crime_type")).scalar().alias("crime_types"),
        star["dim_city"].agg(F.count_distinct("city_name")).scalar().alias("city_names"),
        star["dim_court"].agg(F.count_distinct("court_name")).scalar().alias("court_names"),
        star["dim_judge"].agg(F.count_distinct("judge_name")).scalar().alias("judge_names"),
    )


# --- time --------------------------------------------------------------------


def cases_by_year(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, dates=["crime"], filters=filters)
    return v.groupBy(F.col("crime_year").alias("year")).agg(n_cases())


def cases_by_month(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, dates=["crime"], filters=filters)
    return v.groupBy(
        F.col("crime_year").alias("year"), F.col("crime_month").alias("month"), F.col("crime_month_name").alias("month_name")
    ).agg(n_cases())


def cases_by_day(star: dict, month: int | None = None, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, dates=["crime"], filters=filters)
    if month is not None:
        v = v.filter(F.col("crime_month") == month)
    return v.groupBy(
        F.col("crime_full_date").alias("full_date"), F.col("crime_day_name").alias("day_name"),
        F.dayofmonth("crime_full_date").alias("day_of_month"),
    ).agg(n_cases())


def cases_by_weekday(star: dict, filters: Filters | None = None) -> DataFrame:
    """Cases per weekday; ``weekday_number`` is 1 for Monday to 7 for Sunday."""
    v = case_view(star, dates=["crime"], filters=filters)
    return v.groupBy(
        F.col("crime_day_name").alias("day_name"), (F.weekday("crime_full_date") + 1).cast("int").alias("weekday_number")
    ).agg(n_cases())


def completed_month_trend(star: dict, filters: Filters | None = None) -> DataFrame:
    """Monthly counts without the latest month, complete or not."""
    m = cases_by_month(star, filters)
    latest = F.max(F.struct("year", "month")).over(Window.partitionBy())
    return m.withColumn("_latest", latest).filter(F.struct("year", "month") != F.col("_latest")).drop("_latest")


def peak_month(star: dict, filters: Filters | None = None) -> DataFrame:
    m = cases_by_month(star, filters)
    return top_k(m, [F.desc("cases"), F.asc("year"), F.asc("month")], 1, rank_name=None)


def avg_monthly_cases(star: dict, filters: Filters | None = None, completed_only: bool = False) -> DataFrame:
    m = completed_month_trend(star, filters) if completed_only else cases_by_month(star, filters)
    return m.agg(
        round_ratio(F.sum("cases"), F.count(F.lit(1)), 2).alias("avg_cases"), F.count(F.lit(1)).alias("months")
    )


# --- crime types and places --------------------------------------------------------


def crime_type_share(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, ["crime_type"], filters=filters)
    counts = v.groupBy("crime_type").agg(n_cases())
    out = share_of_total(counts, "cases", "pct")
    return out.withColumn("pct_label", F.format_string("%.2f%%", F.col("pct")))


def cases_by_type_year(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, ["crime_type"], ["crime"], filters=filters)
    return v.groupBy("crime_type", F.col("crime_year").alias("year")).agg(n_cases("rows"))


def _city_counts(star: dict, filters: Filters | None) -> DataFrame:
    return case_view(star, ["city"], filters=filters).groupBy("city_name", "country_name").agg(n_cases())


def top_cities(star: dict, k: int = 10, filters: Filters | None = None) -> DataFrame:
    ranked = top_k(_city_counts(star, filters), [F.desc("cases"), F.asc("city_name"), F.asc("country_name")], k)
    return ranked.select("rank", "city_name", "country_name", "cases")


def avg_cases_per_city(star: dict, filters: Filters | None = None) -> DataFrame:
    """Mean cases per city *name*: the Unknown cities of all countries form one group."""
    per_name = case_view(star, ["city"], filters=filters).groupBy("city_name").agg(n_cases())
    return per_name.agg(F.avg(F.col("cases").cast("double")).alias("avg_cases"))


def city_crime_mix(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, ["city", "crime_type"], filters=filters)
    return v.groupBy("city_name", "country_name", "crime_type").agg(n_cases())


def top_city_crime_grid(star: dict, k_cities: int = 10, k_types: int = 10, filters: Filters | None = None) -> DataFrame:
    """The top cities against the most common types within them, zero-filled."""
    cities = top_cities(star, k_cities, filters).select("city_name", "country_name")
    mix = city_crime_mix(star, filters).join(cities, ["city_name", "country_name"], "left_semi")
    types = top_k(mix.groupBy("crime_type").agg(F.sum("cases").alias("cases")),
                  [F.desc("cases"), F.asc("crime_type")], k_types, rank_name=None)
    type_list = [r[0] for r in types.select("crime_type").collect()]  # at most k_types names
    mix = mix.filter(F.col("crime_type").isin(type_list))
    grid = composition(
        cities.join(mix, ["city_name", "country_name"], "left"), ["city_name", "country_name"],
        "crime_type", "cases", type_list,
    )
    return grid.select("city_name", "country_name", "crime_type", "cases")


def cases_by_city_year(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, ["city"], ["crime"], filters=filters)
    return v.groupBy("city_name", "country_name", F.col("crime_year").alias("year")).agg(n_cases())


def _city_changes(star: dict, filters: Filters | None) -> DataFrame:
    yearly = cases_by_city_year(star, filters)
    out = period_change(yearly, ["city_name", "country_name"], "year", "cases")
    return out.select(
        "city_name", "country_name", "year", "cases", F.col("_prev").alias("previous_year_cases"), "change_pct"
    )


def city_yoy_growth(star: dict, k: int = 10, filters: Filters | None = None) -> DataFrame:
    order = [F.desc("change_pct"), F.asc("city_name"), F.asc("country_name"), F.asc("year")]
    return top_k(_city_changes(star, filters), order, k, rank_name=None)


def city_yoy_swings(star: dict, k: int = 10, filters: Filters | None = None) -> DataFrame:
    ch = _city_changes(star, filters)
    order = [F.desc(F.abs(F.col("change_pct"))), F.asc("city_name"), F.asc("country_name"), F.asc("year")]
    return top_k(ch, order, k, rank_name=None)


# --- verdicts and courts --------------------------------------------------------------

OUTCOMES = ("Guilty", "Not Guilty", "Unknown")


def verdict_outcome(verdict: Column) -> Column:
    """Guilty for any verdict starting with Guilty, Not Guilty for exactly that,
    otherwise Unknown (dismissals and missing verdicts)."""
    return (
        F.when(verdict.startswith("Guilty"), F.lit("Guilty"))
        .when(verdict == "Not Guilty", F.lit("Not Guilty"))
        .otherwise(F.lit("Unknown"))
    )


def verdict_share(star: dict, filters: Filters | None = None) -> DataFrame:
    counts = case_view(star, ["verdict_type"], filters=filters).groupBy("verdict_type").agg(n_cases())
    return share_of_total(counts, "cases", "pct")


def conviction_rate(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, ["verdict_type"], filters=filters)
    outcome = verdict_outcome(F.col("verdict_type"))
    agg = v.agg(
        F.count_if(outcome.isin("Guilty", "Not Guilty")).alias("adjudicated_cases"),
        F.count_if(outcome == "Guilty").alias("guilty_cases"),
    )
    rate = F.coalesce(round_ratio(F.col("guilty_cases"), F.col("adjudicated_cases"), 2, scale=100), F.lit(0.0))
    return agg.withColumn("conviction_rate", rate)


def verdicts_by_type(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, ["crime_type", "verdict_type"], filters=filters)
    return v.groupBy("crime_type", "verdict_type").agg(n_cases())


def verdict_composition(star: dict, filters: Filters | None = None) -> DataFrame:
    """Guilty / Not Guilty / Unknown shares within each crime type, zero-filled.
    A case without a verdict key counts as Unknown."""
    v = case_view(star, ["crime_type"], filters=filters)
    v = _join_dim(v, star, "verdict_type", how="left")
    counts = v.groupBy("crime_type", verdict_outcome(F.col("verdict_type")).alias("outcome")).agg(n_cases())
    return composition(counts, ["crime_type"], "outcome", "cases", OUTCOMES)


def top_courts(star: dict, k: int = 10, filters: Filters | None = None) -> DataFrame:
    counts = case_view(star, ["court"], filters=filters).groupBy("court_name").agg(n_cases())
    return top_k(counts, [F.desc("cases"), F.asc("court_name")], k).select("rank", "court_name", "cases")


def court_workload(star: dict, top_only: bool = False, k: int = 10, filters: Filters | None = None) -> DataFrame:
    """Cases per court and verdict year; a year filter stays on the crime date."""
    if filters is not None and filters.date_role != "crime":
        filters = Filters(filters.years, filters.crime_types, filters.countries, filters.cities, "crime")
    v = case_view(star, ["court"], ["verdict"], filters=filters)
    if top_only:
        v = v.join(top_courts(star, k, filters).select("court_name"), "court_name", "left_semi")
    return v.groupBy("court_name", F.col("verdict_year").alias("verdict_year")).agg(n_cases())


# --- sentences and time to verdict ----------------------------------------------------


def sentence_type_counts(star: dict, filters: Filters | None = None) -> DataFrame:
    return case_view(star, ["sentence_type"], filters=filters).groupBy("sentence_type").agg(n_cases())


def _mean_2(values: Column, name: str) -> Column:
    """Mean of non-NULL integer values rounded to 2 places; NULL when none."""
    return round_ratio(F.sum(values), F.count(values), 2).alias(name)


def sentence_by_type(star: dict, imprisoned_only: bool = False, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, ["crime_type"], filters=filters)
    if imprisoned_only:
        v = v.filter(F.col("imprisonment_start_date_key").isNotNull())
    return v.groupBy("crime_type").agg(n_cases(), _mean_2(F.col("sentence_duration"), "avg_sentence_days"))


def _verdict_gaps(star: dict, dims=(), filters: Filters | None = None, exclude_negative: bool = True) -> DataFrame:
    v = case_view(star, dims, ["crime", "verdict"], filters=filters)
    v = v.withColumn("gap", F.datediff("verdict_full_date", "crime_full_date"))
    return v.filter(F.col("gap") >= 0) if exclude_negative else v


def avg_days_to_verdict(star: dict, filters: Filters | None = None) -> DataFrame:
    g = _verdict_gaps(star, filters=filters)
    return g.agg(F.avg(F.col("gap").cast("double")).alias("avg_days"), n_cases())


def days_to_verdict_by_type(star: dict, exclude_negative: bool = True, filters: Filters | None = None) -> DataFrame:
    g = _verdict_gaps(star, ["crime_type"], filters, exclude_negative)
    return g.groupBy("crime_type").agg(n_cases(), _mean_2(F.col("gap"), "avg_days"))


def judge_turnaround(star: dict, filters: Filters | None = None) -> DataFrame:
    """Cases and mean days to verdict per judge *name* and court."""
    g = _verdict_gaps(star, ["judge", "court"], filters)
    return g.groupBy("judge_name", "court_name").agg(n_cases(), _mean_2(F.col("gap"), "avg_days"))


# --- imprisonment and release ---------------------------------------------------------


def _imprisoned() -> Column:
    return F.col("imprisonment_start_date_key").isNotNull()


def imprisoned_total(star: dict, filters: Filters | None = None) -> DataFrame:
    f = case_view(star, filters=filters) if filters else star["fact_crime_case"]
    return f.filter(_imprisoned()).agg(n_cases("imprisoned_cases"))


def still_incarcerated(star: dict, filters: Filters | None = None) -> DataFrame:
    f = case_view(star, filters=filters) if filters else star["fact_crime_case"]
    f = f.filter(_imprisoned() & F.col("release_date_key").isNull())
    return f.agg(n_cases("still_incarcerated_cases"))


def imprisoned_by_type(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, ["crime_type"], filters=filters).filter(_imprisoned())
    return v.groupBy("crime_type").agg(n_cases("imprisoned_cases"))


def imprisonment_rate(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, ["crime_type"], filters=filters)
    out = v.groupBy("crime_type").agg(n_cases("total_cases"), F.count_if(_imprisoned()).alias("imprisoned_cases"))
    return out.withColumn(
        "imprisonment_pct", round_ratio(F.col("imprisoned_cases"), F.col("total_cases"), 2, scale=100)
    )


def avg_sentence(star: dict, filters: Filters | None = None) -> DataFrame:
    f = case_view(star, filters=filters) if filters else star["fact_crime_case"]
    f = f.filter(_imprisoned())
    return f.agg(_mean_2(F.col("sentence_duration"), "avg_sentence_days"), F.count("sentence_duration").alias("cases"))


def avg_days_served(star: dict, filters: Filters | None = None) -> DataFrame:
    """Mean release minus start, read through the date dimension."""
    v = case_view(star, dates=["imprisonment_start", "release"], filters=filters)
    gap = F.datediff("release_full_date", "imprisonment_start_full_date")
    v = v.withColumn("gap", gap).filter(F.col("gap") >= 0)
    return v.agg(_mean_2(F.col("gap"), "avg_days_served"), n_cases())


def _released(star: dict, dims, filters: Filters | None) -> DataFrame:
    v = case_view(star, dims, filters=filters)
    return v.filter(F.col("release_date_key").isNotNull())


def release_reasons(star: dict, filters: Filters | None = None) -> DataFrame:
    v = _released(star, ["release_reason"], filters)
    return v.groupBy("release_reason").agg(n_cases("released_cases"))


def release_reasons_by_type(star: dict, filters: Filters | None = None) -> DataFrame:
    """Released cases per type and reason with each reason's share in the type,
    zero-filled over the reasons present among released cases."""
    v = _released(star, ["crime_type", "release_reason"], filters)
    counts = v.groupBy("crime_type", "release_reason").agg(n_cases("released_cases"))
    reasons = counts.agg(F.collect_set("release_reason")).scalar()
    return composition(counts, ["crime_type"], "release_reason", "released_cases", reasons)


def release_trend(star: dict, filters: Filters | None = None) -> DataFrame:
    """Released cases per release month; a year filter applies to the release date."""
    if filters is not None and filters.date_role != "release":
        filters = Filters(filters.years, filters.crime_types, filters.countries, filters.cities, "release")
    v = case_view(star, dates=["release"], filters=filters)
    return v.groupBy(
        F.col("release_year").alias("year"), F.col("release_month").alias("month"),
        F.col("release_month_name").alias("month_name"),
    ).agg(n_cases("released_cases"))


# --- people and money ------------------------------------------------------------------


def age_profile(star: dict, filters: Filters | None = None) -> DataFrame:
    v = case_view(star, ["crime_type", "victim", "defendant"], filters=filters)
    v = v.filter(F.col("victim_age").isNotNull() & F.col("defendant_age").isNotNull())
    return v.groupBy("crime_type").agg(
        n_cases(), _mean_2(F.col("victim_age"), "avg_victim_age"), _mean_2(F.col("defendant_age"), "avg_defendant_age")
    )


def age_by_role(star: dict, filters: Filters | None = None) -> DataFrame:
    """Mean age of victims and of defendants per crime type, one row per role.  Unlike in
    ``age_profile``, a case with only one of the two ages counts for that role."""
    v = case_view(star, ["victim", "defendant"], filters=filters or Filters())
    means = v.groupBy("crime_type").agg(*[
        round_ratio(F.sum(age), F.count(age), 1).alias(role)
        for role, age in (("Victim", "victim_age"), ("Defendant", "defendant_age"))])
    return unpivot_measures(means, ["crime_type"], ["Victim", "Defendant"], "role", "average_age")


def bail_and_fines(star: dict, filters: Filters | None = None) -> DataFrame:
    """Mean and count of non-negative bail and fine amounts per type (sums in cents)."""
    v = case_view(star, ["crime_type"], filters=filters)
    bail = F.when(F.col("bail_amount") >= 0, cents(F.col("bail_amount")))
    fine = F.when(F.col("fine_amount") >= 0, cents(F.col("fine_amount")))
    return v.groupBy("crime_type").agg(
        F.count(bail).alias("bail_cases"), round_ratio(F.sum(bail), F.count(bail) * 100, 2).alias("avg_bail"),
        F.count(fine).alias("fine_cases"), round_ratio(F.sum(fine), F.count(fine) * 100, 2).alias("avg_fine"),
    )


def officer_workload(star: dict, filters: Filters | None = None) -> DataFrame:
    """Cases per arresting officer with the officer's surviving name and badge and
    the share of all counted cases.  One officer can file a large share of all
    reports; the count is a partial aggregate, so that officer's rows are reduced
    on every task before the shuffle."""
    v = case_view(star, filters=filters)
    counts = v.groupBy("officer_key").agg(n_cases())
    officers = star["dim_officer"].select("officer_key", "officer_id", "officer_name", "badge_number")
    named = counts.join(officers, "officer_key")
    total = counts.join(officers, "officer_key").agg(F.sum("cases")).scalar()  # no task sees all officers
    out = named.withColumn("pct", round_ratio(F.col("cases"), total, 2, scale=100))
    return out.select("officer_id", "officer_name", "badge_number", "cases", "pct")


# --- headline facts ---------------------------------------------------------------------


def _insight(df: DataFrame, name: str, label: Column, measure: Column, order) -> DataFrame:
    best = top_k(df, order, 1, rank_name=None)
    return best.select(F.lit(name).alias("insight"), label.alias("label"), measure.cast("double").alias("measure"))


def key_insights(star: dict, filters: Filters | None = None) -> DataFrame:
    """Most and least common type, top city, largest yearly rise, highest and lowest
    imprisonment rate and top release reason; an insight is absent when its source
    is empty."""
    share = crime_type_share(star, filters)
    city_label = F.concat_ws(", ", F.col("city_name"), F.col("country_name"))
    rate = imprisonment_rate(star, filters)
    parts = [
        _insight(share, "most_common_type", F.col("crime_type"), F.col("cases"), [F.desc("cases"), F.asc("crime_type")]),
        _insight(share, "least_common_type", F.col("crime_type"), F.col("cases"), [F.asc("cases"), F.asc("crime_type")]),
        _insight(top_cities(star, 1, filters), "top_city", city_label, F.col("cases"), [F.asc("rank")]),
        _insight(city_yoy_growth(star, 1, filters), "largest_yearly_rise", city_label, F.col("change_pct"),
                 [F.desc("change_pct"), F.asc("city_name"), F.asc("country_name"), F.asc("year")]),
        _insight(rate, "highest_imprisonment_rate", F.col("crime_type"), F.col("imprisonment_pct"),
                 [F.desc("imprisonment_pct"), F.asc("crime_type")]),
        _insight(rate, "lowest_imprisonment_rate", F.col("crime_type"), F.col("imprisonment_pct"),
                 [F.asc("imprisonment_pct"), F.asc("crime_type")]),
        _insight(release_reasons(star, filters), "top_release_reason", F.col("release_reason"),
                 F.col("released_cases"), [F.desc("released_cases"), F.asc("release_reason")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL ------------------------------------------------------------------
# Each report stated in DuckDB SQL over the star's reference CTEs
# (``plans.star.STAR_CTES_SQL``).  Cases are counted with COUNT(DISTINCT) here, as
# the definition says; the Spark reports count rows, which the fact's unique key
# makes equal.


def _rr(num: str, den: str, scale: int = 100, places: int = 2) -> str:
    """Round scale * num / den half away from zero in integer arithmetic."""
    unit = 10**places
    return (f"CASE WHEN ({den}) <> 0 THEN CAST(sign({num}) * ((abs({num}) * {2 * scale * unit} + ({den})) "
            f"// (2 * ({den}))) AS DOUBLE) / {unit} END")


_F = "fact_crime_case f"
_CT = "JOIN dim_crime_type ct ON ct.crime_type_key = f.crime_type_key"
_CI = "JOIN dim_city ci ON ci.city_key = f.city_key"
_DC = "JOIN dim_date dc ON dc.date_key = f.crime_date_key"
_DV = "JOIN dim_date dv ON dv.date_key = f.verdict_date_key"
_DS = "JOIN dim_date ds ON ds.date_key = f.imprisonment_start_date_key"
_DR = "JOIN dim_date dr ON dr.date_key = f.release_date_key"
_CO = "JOIN dim_court co ON co.court_key = f.court_key"
_JU = "JOIN dim_judge ju ON ju.judge_key = f.judge_key"
_VT = "JOIN dim_verdict_type vt ON vt.verdict_type_key = f.verdict_type_key"
_ST = "JOIN dim_sentence_type st ON st.sentence_type_key = f.sentence_type_key"
_RR = "JOIN dim_release_reason rr ON rr.release_reason_key = f.release_reason_key"
_VI = "JOIN dim_victim vi ON vi.victim_key = f.victim_key"
_DF = "JOIN dim_defendant df ON df.defendant_key = f.defendant_key"
_N = "count(DISTINCT f.crime_case_key)"

_BY_MONTH = f"SELECT dc.year, dc.month, dc.month_name, {_N} AS cases FROM {_F} {_DC} GROUP BY ALL"
_TOP_CITIES = (f"SELECT CAST(row_number() OVER (ORDER BY cases DESC, city_name, country_name) AS INTEGER) AS rank, * "
               f"FROM (SELECT ci.city_name, ci.country_name, {_N} AS cases FROM {_F} {_CI} GROUP BY ALL) "
               f"QUALIFY rank <= 10")
_CITY_CHANGES = (
    f"SELECT city_name, country_name, year, cases, prev AS previous_year_cases, {_rr('cases - prev', 'prev')} AS change_pct "
    f"FROM (SELECT *, lag(cases) OVER (PARTITION BY city_name, country_name ORDER BY year) AS prev "
    f"FROM (SELECT ci.city_name, ci.country_name, dc.year, {_N} AS cases FROM {_F} {_CI} {_DC} GROUP BY ALL)) "
    f"WHERE prev IS NOT NULL"
)
_SHARE = "SELECT *, {pct} AS pct FROM (SELECT {col}, {n} AS cases FROM {src} GROUP BY ALL)"
_OUTCOME = ("CASE WHEN starts_with(vt.verdict_type, 'Guilty') THEN 'Guilty' WHEN vt.verdict_type = 'Not Guilty' "
            "THEN 'Not Guilty' ELSE 'Unknown' END")
_GAP = "(dv.full_date - dc.full_date)"
_RATE = (f"SELECT *, {_rr('imprisoned_cases', 'total_cases')} AS imprisonment_pct FROM (SELECT ct.crime_type, "
         f"{_N} AS total_cases, count(DISTINCT f.crime_case_key) FILTER (WHERE f.imprisonment_start_date_key IS NOT NULL) "
         f"AS imprisoned_cases FROM {_F} {_CT} GROUP BY ALL)")
_TYPE_SHARE = _SHARE.format(pct=_rr("cases", "sum(cases) OVER ()"), col="ct.crime_type", n=_N, src=f"{_F} {_CT}")
_RELEASED = f"SELECT rr.release_reason, {_N} AS released_cases FROM {_F} {_RR} WHERE f.release_date_key IS NOT NULL GROUP BY ALL"

REPORT_SQL = {
    "overview_totals": "SELECT count(DISTINCT crime_case_key) AS total_cases, count(DISTINCT crime_type_key) AS crime_types FROM fact_crime_case",
    "star_cardinalities": (
        "SELECT (SELECT count(*) FROM fact_crime_case) AS fact_rows, (SELECT count(DISTINCT crime_type) FROM dim_crime_type) AS crime_types, "
        "(SELECT count(DISTINCT city_name) FROM dim_city) AS city_names, (SELECT count(DISTINCT court_name) FROM dim_court) AS court_names, "
        "(SELECT count(DISTINCT judge_name) FROM dim_judge) AS judge_names"
    ),
    "filter_options": (
        f"SELECT filter, value, CAST(row_number() OVER (PARTITION BY filter ORDER BY num NULLS LAST, value) AS INTEGER) AS position FROM ("
        f"SELECT DISTINCT 'year' AS filter, CAST(dc.year AS VARCHAR) AS value, dc.year AS num FROM {_F} {_CT} {_CI} {_DC} UNION ALL "
        f"SELECT DISTINCT 'crime_type', ct.crime_type, NULL FROM {_F} {_CT} {_CI} {_DC} UNION ALL "
        f"SELECT DISTINCT 'country', ci.country_name, NULL FROM {_F} {_CT} {_CI} {_DC} UNION ALL "
        f"SELECT DISTINCT 'city', ci.city_name, NULL FROM {_F} {_CT} {_CI} {_DC})"
    ),
    "filtered_case_view": (
        f"SELECT f.crime_case_key, dc.year, ct.crime_type, ci.country_name, ci.city_name FROM {_F} {_CT} {_CI} {_DC} "
        f"WHERE dc.year IN (2023) AND ct.crime_type IN ('Theft', 'Fraud')"
    ),
    "cases_by_year": f"SELECT dc.year, {_N} AS cases FROM {_F} {_DC} GROUP BY ALL",
    "cases_by_month": _BY_MONTH,
    "cases_by_day": (f"SELECT dc.full_date, dc.day_name, CAST(day(dc.full_date) AS INTEGER) AS day_of_month, {_N} AS cases "
                     f"FROM {_F} {_DC} GROUP BY ALL"),
    "cases_by_weekday": (f"SELECT dc.day_name, CAST(isodow(dc.full_date) AS INTEGER) AS weekday_number, {_N} AS cases "
                         f"FROM {_F} {_DC} GROUP BY ALL"),
    "completed_month_trend": (f"SELECT * FROM ({_BY_MONTH}) WHERE year * 100 + month < "
                              f"(SELECT max(year * 100 + month) FROM ({_BY_MONTH}))"),
    "peak_month": f"SELECT * FROM ({_BY_MONTH}) ORDER BY cases DESC, year, month LIMIT 1",
    "avg_monthly_cases": f"SELECT {_rr('sum(cases)', 'count(*)', scale=1)} AS avg_cases, count(*) AS months FROM ({_BY_MONTH})",
    "crime_type_share": f"SELECT *, printf('%.2f%%', pct) AS pct_label FROM ({_TYPE_SHARE})",
    "cases_by_type_year": f"SELECT ct.crime_type, dc.year, count(*) AS rows FROM {_F} {_CT} {_DC} GROUP BY ALL",
    "top_cities": _TOP_CITIES,
    "avg_cases_per_city": f"SELECT avg(cases) AS avg_cases FROM (SELECT ci.city_name, {_N} AS cases FROM {_F} {_CI} GROUP BY ALL)",
    "city_crime_mix": f"SELECT ci.city_name, ci.country_name, ct.crime_type, {_N} AS cases FROM {_F} {_CI} {_CT} GROUP BY ALL",
    "top_city_crime_grid": (
        f"SELECT tc.city_name, tc.country_name, tt.crime_type, coalesce(m.cases, 0) AS cases FROM ({_TOP_CITIES}) tc "
        f"CROSS JOIN (SELECT crime_type FROM (SELECT ct.crime_type, {_N} AS cases FROM {_F} {_CI} {_CT} "
        f"JOIN ({_TOP_CITIES}) t2 ON t2.city_name = ci.city_name AND t2.country_name = ci.country_name GROUP BY ALL) "
        f"ORDER BY cases DESC, crime_type LIMIT 10) tt "
        f"LEFT JOIN (SELECT ci.city_name, ci.country_name, ct.crime_type, {_N} AS cases FROM {_F} {_CI} {_CT} GROUP BY ALL) m "
        f"ON m.city_name = tc.city_name AND m.country_name = tc.country_name AND m.crime_type = tt.crime_type"
    ),
    "cases_by_city_year": f"SELECT ci.city_name, ci.country_name, dc.year, {_N} AS cases FROM {_F} {_CI} {_DC} GROUP BY ALL",
    "city_yoy_growth": f"SELECT * FROM ({_CITY_CHANGES}) ORDER BY change_pct DESC, city_name, country_name, year LIMIT 10",
    "city_yoy_swings": f"SELECT * FROM ({_CITY_CHANGES}) ORDER BY abs(change_pct) DESC, city_name, country_name, year LIMIT 10",
    "verdict_share": _SHARE.format(pct=_rr("cases", "sum(cases) OVER ()"), col="vt.verdict_type", n=_N, src=f"{_F} {_VT}"),
    "conviction_rate": (
        f"SELECT adjudicated_cases, guilty_cases, coalesce({_rr('guilty_cases', 'adjudicated_cases')}, 0.0) AS conviction_rate "
        f"FROM (SELECT count(DISTINCT f.crime_case_key) FILTER (WHERE {_OUTCOME} IN ('Guilty', 'Not Guilty')) AS adjudicated_cases, "
        f"count(DISTINCT f.crime_case_key) FILTER (WHERE {_OUTCOME} = 'Guilty') AS guilty_cases FROM {_F} {_VT})"
    ),
    "verdicts_by_type": f"SELECT ct.crime_type, vt.verdict_type, {_N} AS cases FROM {_F} {_CT} {_VT} GROUP BY ALL",
    "verdict_composition": (
        f"SELECT t.crime_type, o.outcome, coalesce(c.cases, 0) AS cases, "
        f"{_rr('coalesce(c.cases, 0)', 'sum(coalesce(c.cases, 0)) OVER (PARTITION BY t.crime_type)')} AS pct "
        f"FROM (SELECT DISTINCT ct.crime_type FROM {_F} {_CT}) t "
        f"CROSS JOIN (VALUES ('Guilty'), ('Not Guilty'), ('Unknown')) o(outcome) "
        f"LEFT JOIN (SELECT ct.crime_type, {_OUTCOME} AS outcome, {_N} AS cases FROM {_F} {_CT} "
        f"LEFT JOIN dim_verdict_type vt ON vt.verdict_type_key = f.verdict_type_key GROUP BY ALL) c "
        f"ON c.crime_type = t.crime_type AND c.outcome = o.outcome"
    ),
    "top_courts": (f"SELECT CAST(row_number() OVER (ORDER BY cases DESC, court_name) AS INTEGER) AS rank, * FROM "
                   f"(SELECT co.court_name, {_N} AS cases FROM {_F} {_CO} GROUP BY ALL) QUALIFY rank <= 10"),
    "court_workload": f"SELECT co.court_name, dv.year AS verdict_year, {_N} AS cases FROM {_F} {_CO} {_DV} GROUP BY ALL",
    "sentence_type_counts": f"SELECT st.sentence_type, {_N} AS cases FROM {_F} {_ST} GROUP BY ALL",
    "sentence_by_type": (f"SELECT ct.crime_type, {_N} AS cases, "
                         f"{_rr('sum(f.sentence_duration)', 'count(f.sentence_duration)', scale=1)} AS avg_sentence_days "
                         f"FROM {_F} {_CT} GROUP BY ALL"),
    "avg_days_to_verdict": f"SELECT avg({_GAP}) AS avg_days, {_N} AS cases FROM {_F} {_DC} {_DV} WHERE {_GAP} >= 0",
    "days_to_verdict_by_type": (f"SELECT ct.crime_type, {_N} AS cases, {_rr(f'sum({_GAP})', 'count(*)', scale=1)} AS avg_days "
                                f"FROM {_F} {_CT} {_DC} {_DV} WHERE {_GAP} >= 0 GROUP BY ALL"),
    "judge_turnaround": (f"SELECT ju.judge_name, co.court_name, {_N} AS cases, "
                         f"{_rr(f'sum({_GAP})', 'count(*)', scale=1)} AS avg_days "
                         f"FROM {_F} {_JU} {_CO} {_DC} {_DV} WHERE {_GAP} >= 0 GROUP BY ALL"),
    "imprisoned_total": "SELECT count(DISTINCT crime_case_key) AS imprisoned_cases FROM fact_crime_case WHERE imprisonment_start_date_key IS NOT NULL",
    "still_incarcerated": ("SELECT count(DISTINCT crime_case_key) AS still_incarcerated_cases FROM fact_crime_case "
                           "WHERE imprisonment_start_date_key IS NOT NULL AND release_date_key IS NULL"),
    "imprisoned_by_type": (f"SELECT ct.crime_type, {_N} AS imprisoned_cases FROM {_F} {_CT} "
                           f"WHERE f.imprisonment_start_date_key IS NOT NULL GROUP BY ALL"),
    "imprisonment_rate": _RATE,
    "avg_sentence": (f"SELECT {_rr('sum(sentence_duration)', 'count(sentence_duration)', scale=1)} AS avg_sentence_days, "
                     f"count(sentence_duration) AS cases FROM fact_crime_case WHERE imprisonment_start_date_key IS NOT NULL"),
    "avg_days_served": (f"SELECT {_rr('sum(dr.full_date - ds.full_date)', 'count(*)', scale=1)} AS avg_days_served, {_N} AS cases "
                        f"FROM {_F} {_DS} {_DR} WHERE dr.full_date >= ds.full_date"),
    "release_reasons": _RELEASED,
    "release_reasons_by_type": (
        f"SELECT t.crime_type, r.release_reason, coalesce(c.n, 0) AS released_cases, "
        f"{_rr('coalesce(c.n, 0)', 'sum(coalesce(c.n, 0)) OVER (PARTITION BY t.crime_type)')} AS pct "
        f"FROM (SELECT DISTINCT ct.crime_type FROM {_F} {_CT} {_RR} WHERE f.release_date_key IS NOT NULL) t "
        f"CROSS JOIN (SELECT DISTINCT rr.release_reason FROM {_F} {_CT} {_RR} WHERE f.release_date_key IS NOT NULL) r "
        f"LEFT JOIN (SELECT ct.crime_type, rr.release_reason, {_N} AS n FROM {_F} {_CT} {_RR} "
        f"WHERE f.release_date_key IS NOT NULL GROUP BY ALL) c ON c.crime_type = t.crime_type AND c.release_reason = r.release_reason"
    ),
    "release_trend": f"SELECT dr.year, dr.month, dr.month_name, {_N} AS released_cases FROM {_F} {_DR} GROUP BY ALL",
    "age_profile": (f"SELECT ct.crime_type, {_N} AS cases, {_rr('sum(vi.victim_age)', 'count(*)', scale=1)} AS avg_victim_age, "
                    f"{_rr('sum(df.defendant_age)', 'count(*)', scale=1)} AS avg_defendant_age FROM {_F} {_CT} {_VI} {_DF} "
                    f"WHERE vi.victim_age IS NOT NULL AND df.defendant_age IS NOT NULL GROUP BY ALL"),
    "bail_and_fines": (
        "SELECT crime_type, count(bail) AS bail_cases, " + _rr("sum(bail)", "count(bail) * 100", scale=1)
        + " AS avg_bail, count(fine) AS fine_cases, " + _rr("sum(fine)", "count(fine) * 100", scale=1) + " AS avg_fine "
        f"FROM (SELECT ct.crime_type, CASE WHEN f.bail_amount >= 0 THEN CAST(round(f.bail_amount * 100) AS BIGINT) END AS bail, "
        f"CASE WHEN f.fine_amount >= 0 THEN CAST(round(f.fine_amount * 100) AS BIGINT) END AS fine FROM {_F} {_CT}) GROUP BY ALL"
    ),
    "month_options": (
        f"SELECT DISTINCT dc.month, dc.month_name FROM {_F} {_CT} {_CI} {_DC} WHERE dc.year IN (2023) AND ct.crime_type IN ('Theft', 'Fraud')"
    ),
    "age_by_role": " UNION ALL ".join(
        f"SELECT ct.crime_type, '{role}' AS role, {_rr(f'sum({age})', f'count({age})', scale=1, places=1)} AS average_age "
        f"FROM {_F} {_CT} {_CI} {_DC} {_VI} {_DF} GROUP BY ct.crime_type"
        for role, age in (("Victim", "vi.victim_age"), ("Defendant", "df.defendant_age"))
    ),
    "officer_workload": (
        f"SELECT o.officer_id, o.officer_name, o.badge_number, count(DISTINCT f.crime_case_key) AS cases, "
        f"{_rr('count(DISTINCT f.crime_case_key)', 'sum(count(DISTINCT f.crime_case_key)) OVER ()')} AS pct "
        f"FROM {_F} JOIN dim_officer o ON o.officer_key = f.officer_key GROUP BY ALL"
    ),
    "key_insights": (
        f"(SELECT 'most_common_type' AS insight, crime_type AS label, CAST(cases AS DOUBLE) AS measure FROM ({_TYPE_SHARE}) "
        f"ORDER BY cases DESC, crime_type LIMIT 1) UNION ALL "
        f"(SELECT 'least_common_type', crime_type, cases FROM ({_TYPE_SHARE}) ORDER BY cases, crime_type LIMIT 1) UNION ALL "
        f"(SELECT 'top_city', city_name || ', ' || country_name, cases FROM ({_TOP_CITIES}) WHERE rank = 1) UNION ALL "
        f"(SELECT 'largest_yearly_rise', city_name || ', ' || country_name, change_pct FROM ({_CITY_CHANGES}) "
        f"ORDER BY change_pct DESC, city_name, country_name, year LIMIT 1) UNION ALL "
        f"(SELECT 'highest_imprisonment_rate', crime_type, imprisonment_pct FROM ({_RATE}) ORDER BY imprisonment_pct DESC, crime_type LIMIT 1) UNION ALL "
        f"(SELECT 'lowest_imprisonment_rate', crime_type, imprisonment_pct FROM ({_RATE}) ORDER BY imprisonment_pct, crime_type LIMIT 1) UNION ALL "
        f"(SELECT 'top_release_reason', release_reason, released_cases FROM ({_RELEASED}) ORDER BY released_cases DESC, release_reason LIMIT 1)"
    ),
}


def report_sql(name: str) -> str:
    """A report's reference SQL as one runnable DuckDB query over the raw feeds."""
    from .star import STAR_CTES_SQL

    return f"WITH {STAR_CTES_SQL}\nSELECT * FROM ({REPORT_SQL[name]})"
