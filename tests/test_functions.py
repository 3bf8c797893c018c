"""Column functions and generic operators on small hand-made inputs.

All rows here are made up for the tests; IDs and names are not real.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from casetrail.functions.dates import (
    CORRECTIONS_DATE_LAYOUTS,
    VERDICT_DATE_LAYOUTS,
    date_from_parts,
    duration_months,
    exact_age,
    parse_date,
)
from casetrail.functions.ids import canonical_id
from casetrail.functions.numeric import finite_or, round_ratio
from casetrail.functions.text import blank_to_null, tokens_to_null
from casetrail.operators.aggregates import composition, period_change, top_k
from casetrail.operators.keys import dense_key
from casetrail.operators.quality import latest_per_key
from casetrail.operators.survivorship import first_non_null
from casetrail.session import configure_session


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_to_null_trims_spaces_only(spark):
    assert col_values(spark, ["   ", " a ", "b\t", None], blank_to_null) == [None, "a", "b\t", None]


def test_tokens_to_null(spark):
    vals = ["", " na ", "N/A", "Unknown", "unknown", "NULL", "None", " x "]
    assert col_values(spark, vals, tokens_to_null) == [None, None, None, None, None, None, "None", "x"]


def test_canonical_id_layouts(spark):
    good = ["123456789", "ID-12345-6789", "123-456-789", "1234 56789", " nid123456789 "]
    assert col_values(spark, good, canonical_id) == ["123456789"] * 5
    bad = ["12345678", "12-3456-789", "", None, "123456789\t", "123456789\n", "NID12345678"]
    assert col_values(spark, bad, canonical_id) == [None] * len(bad)


def test_verdict_dates(spark):
    parse = lambda c: parse_date(c, VERDICT_DATE_LAYOUTS)
    ok = col_values(spark, ["03/05/2024", "05-Mar-2024", "05-MAR-2024", "05-mar-2024"], parse)
    assert ok == [dt.date(2024, 3, 5)] * 4
    assert col_values(spark, ["3/5/2024", "02/30/2024", "03/05/2024 x", "2024-03-05"], parse) == [None] * 4


def test_corrections_dates(spark):
    parse = lambda c: parse_date(c, CORRECTIONS_DATE_LAYOUTS)
    assert col_values(spark, ["05.03.2024", "2024-03-05", "20240305"], parse) == [dt.date(2024, 3, 5)] * 2 + [None]


def test_exact_age_on_leap_birthday(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2023, 2, 28)), (dt.date(2000, 2, 29), dt.date(2023, 3, 1)),
         (dt.date(1990, 6, 15), dt.date(2020, 6, 15)), (None, dt.date(2020, 1, 1))],
        "born date, on date",
    )
    assert [r[0] for r in df.select(exact_age(F.col("on"), F.col("born"))).collect()] == [22, 23, 30, None]


def test_exact_age_before_and_after_birth(spark):
    days = [dt.date(y, m, d) for y in (1999, 2000, 2001) for m, d in ((1, 1), (2, 28), (3, 1), (12, 31))]
    pairs = spark.createDataFrame([(a, b) for a in days for b in days], "on date, born date")
    found = pairs.select("on", "born", exact_age(F.col("on"), F.col("born"))).collect()
    assert all(age == on.year - born.year - ((on.month, on.day) < (born.month, born.day)) for on, born, age in found)


def test_filter_on_an_age_parses_each_date_once(spark):
    texts = spark.range(1).select(F.col("id").cast("string").alias("on"), F.col("id").cast("string").alias("born"))
    dates = texts.select(*[parse_date(F.col(c), ["yyyy-MM-dd"]).alias(c) for c in texts.columns])
    kept = dates.select(exact_age(F.col("on"), F.col("born")).alias("age")).where("age = 30")
    plan = kept._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line.count("gettimestamp") for line in plan if "Filter" in line] == [2]


def test_duration_months(spark):
    df = spark.createDataFrame([(2, "Years"), (7, "month"), (3, "weeks"), (1, "YEAR"), (None, "years")], "n int, u string")
    out = [r[0] for r in df.select(duration_months(F.col("n"), F.col("u"))).collect()]
    assert out == [24, 7, None, 12, None]


def test_date_from_parts(spark):
    df = spark.createDataFrame([(2024, 4, 31), (2024, 2, 29), (2023, 2, 29), (None, 1, 1)], "y int, m int, d int")
    out = [r[0] for r in df.select(date_from_parts(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert out == [None, dt.date(2024, 2, 29), None, None]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (-1, 8), (1, 0), (1, 200), (1, 3)], "n long, d long")
    out = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, scale=100)).collect()]
    assert out == [12.5, 66.67, -12.5, None, 0.5, 33.33]
    df2 = spark.createDataFrame([(201, 200)], "n long, d long")
    assert df2.select(round_ratio(F.col("n"), F.col("d"), 2)).first()[0] == 1.01  # 1.005 rounds up


def test_finite_or(spark):
    df = spark.createDataFrame([(1.5,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "v double")
    assert [r[0] for r in df.select(finite_or(F.col("v"))).collect()] == [1.5, 0.0, 0.0, 0.0, 0.0]


def test_latest_per_key_keeps_latest_and_is_deterministic(spark):
    rows = [("K1", 1, "old"), ("K1", 3, "new"), ("K1", 2, "mid"), ("K2", 5, "b"), ("K2", 5, "a"), (None, 9, "x")]
    df = spark.createDataFrame(rows, "k string, ingested_at int, v string")
    out = {r["k"]: r["v"] for r in latest_per_key(df, "k").collect()}
    assert out == {"K1": "new", "K2": "b"}


def test_survivorship_takes_first_non_null_per_column(spark):
    df = spark.createDataFrame([("E", 1, None, "x"), ("E", 2, "a", "y"), ("F", 1, None, None)],
                               "k string, t int, name string, badge string")
    out = {r["k"]: (r["name"], r["badge"]) for r in first_non_null(df, "k", ["name", "badge"], ["t"]).collect()}
    assert out == {"E": ("a", "x"), "F": (None, None)}


def test_dense_key_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("v")).distinct()
    fast = dense_key(df, ["v"], "k").orderBy("v").collect()
    ref = df.withColumn("k", F.row_number().over(Window.orderBy("v"))).orderBy("v").collect()
    assert [(r["v"], r["k"]) for r in fast] == [(r["v"], r["k"]) for r in ref]


def test_period_change_uses_previous_observed_period(spark):
    df = spark.createDataFrame([("c", 2020, 10), ("c", 2022, 15)], "city string, year int, cases long")
    out = period_change(df, ["city"], "year", "cases").collect()
    assert [(r["year"], r["change_pct"]) for r in out] == [(2022, 50.0)]


def test_top_k_ranks_with_tie_breaks(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7)], "name string, n long")
    out = top_k(df, [F.desc("n"), F.asc("name")], 2).collect()
    assert [(r["rank"], r["name"]) for r in out] == [(1, "c"), (2, "a")]


def test_composition_zero_fills(spark):
    df = spark.createDataFrame([("T1", "A", 3), ("T1", "B", 1), ("T2", "A", 2)], "t string, o string, n long")
    out = {(r["t"], r["o"]): (r["n"], r["pct"]) for r in composition(df, ["t"], "o", "n", ["A", "B", "C"]).collect()}
    assert out == {("T1", "A"): (3, 75.0), ("T1", "B"): (1, 25.0), ("T1", "C"): (0, 0.0),
                   ("T2", "A"): (2, 100.0), ("T2", "B"): (0, 0.0), ("T2", "C"): (0, 0.0)}


def test_conform_renames_coerces_and_drops(spark):
    from casetrail.operators.columns import conform

    # Made-up rows for the test.
    df = spark.createDataFrame([("2024-03-05", "x", "secret"), ("not a date", "y", "secret")], "d string, n string, pii string")
    out = conform(df, {"n": "name", "absent": "other"}, dates=["d"], drops=["pii", "absent"])
    assert out.columns == ["d", "name"]
    assert [r["d"] for r in out.collect()] == [dt.date(2024, 3, 5), None]


def test_lookup_any_tolerates_repeated_loads(spark):
    from casetrail.operators.joins import lookup_any

    fact = spark.createDataFrame([(1, 10), (1, 10), (2, 20)], "k int, v int")
    dim = spark.createDataFrame([(1, "a"), (1, "a"), (3, "c")], "k int, name string")
    assert sorted(tuple(r) for r in lookup_any(fact, dim, "k").collect()) == [(1, 10, "a")]


def test_line_kind_takes_exactly_one_object(spark):
    from casetrail.sources.landing import line_kind

    # Made-up lines, most of them deliberately broken.
    kinds = {
        '{"a":1}': "object", ' {"a":1}\t': "object", '{"a":1}\r': "object", '{"a":1,"a":2}': "object", "{}": "object",
        '{"a":1} {"b":2}': "invalid", '{"a":1}}': "invalid", '{"a":1} junk}': "invalid", '{"a":1},': "invalid",
        '{"a":1},{"b":2}': "invalid", '{"a":1}] [': "invalid", '{"a":1}} {': "invalid", "[]": "invalid",
        "null": "invalid", "{bad": "invalid", '"x"': "invalid", " ": "blank", "\ufeff": "blank",
    }
    df = spark.createDataFrame([(x,) for x in kinds], "line string")
    got = {r["line"]: r["kind"] for r in df.select("line", line_kind(F.col("line")).alias("kind")).collect()}
    assert got == kinds


def test_ingestion_times_need_a_date(spark):
    from casetrail.functions.dates import parse_timestamp

    df = spark.createDataFrame([("12:30",), ("2026-01-05T01:02:03.000004+02:00",), ("2026-01-05",)], "t string")
    assert [r[0] is None for r in df.select(parse_timestamp(F.col("t"))).collect()] == [True, False, True]


def test_counts_and_unions(spark):
    from casetrail.operators.aggregates import count_by, union_all

    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("b", 2)], "k string, id int")
    assert {tuple(r) for r in count_by(df, ["k"], "id", "n").collect()} == {("a", 1), ("b", 1)}
    assert count_by(df, [], "id", "n").first().n == 2
    both = union_all([df, df.select("k")], distinct=True)
    assert {tuple(r) for r in both.collect()} == {("a", 1), ("a", None), ("b", 2), ("b", None)}


def test_stored_ids_take_half_their_length(spark, tmp_path):
    configure_session(spark)
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    ids.coalesce(1).write.parquet(f"{tmp_path}/ids")
    assert sum(f.stat().st_size for f in (tmp_path / "ids").glob("*.parquet")) < 20_000 * 32 * 0.7
