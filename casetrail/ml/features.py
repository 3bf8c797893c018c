"""Case features, shared label indexes and class bookkeeping for the models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import finite_or
from ..operators.keys import dense_key

NUMERIC_FEATURES = [
    "crime_year", "crime_month", "crime_quarter", "crime_weekday", "victim_age", "defendant_age",
    "judge_experience", "sentence_duration", "is_missing_location", "has_corrections_record",
    "is_still_incarcerated",
]
CATEGORICAL_FEATURES = ["crime_type", "city_name", "country_name", "court_name", "victim_gender"]
LABEL = "verdict_type"
INDEXED_COLUMNS = CATEGORICAL_FEATURES + [LABEL]
CASE_FEATURE_COLUMNS = ["crime_case_key"] + NUMERIC_FEATURES + CATEGORICAL_FEATURES + [LABEL]


def feature_base(star: dict) -> DataFrame:
    """One row per fact row with every model input; missing numbers (NULL, NaN,
    infinities) become 0 and missing categories ``Unknown``.  Also carries
    ``is_missing_verdict`` and ``crime_type_key`` for the clustering jobs."""
    f = star["fact_crime_case"]
    d = star["dim_date"].select(
        F.col("date_key").alias("crime_date_key"), F.col("year").alias("crime_year"),
        F.col("month").alias("crime_month"), F.col("quarter").alias("crime_quarter"),
        F.dayofweek("full_date").alias("crime_weekday"),
    )
    joins = [
        (d, "crime_date_key"),
        (star["dim_crime_type"].select("crime_type_key", "crime_type"), "crime_type_key"),
        (star["dim_city"].select("city_key", "city_name", "country_name"), "city_key"),
        (star["dim_court"].select("court_key", "court_name"), "court_key"),
        (star["dim_judge"].select("judge_key", F.col("judge_years_of_experience").alias("judge_experience")), "judge_key"),
        (star["dim_victim"].select("victim_key", "victim_age", "victim_gender"), "victim_key"),
        (star["dim_defendant"].select("defendant_key", "defendant_age"), "defendant_key"),
        (star["dim_verdict_type"].select("verdict_type_key", "verdict_type"), "verdict_type_key"),
    ]
    for dim, key in joins:
        f = f.join(dim, key, "left")
    flags = {
        "is_missing_location": F.col("is_missing_location_flag"),
        "has_corrections_record": F.col("has_corrections_record_flag"),
        "is_still_incarcerated": F.col("is_still_incarcerated_flag"),
        "is_missing_verdict": F.col("is_missing_verdict_flag"),
    }
    f = f.withColumns({k: v.cast("int") for k, v in flags.items()})
    numeric = {c: finite_or(F.col(c)) for c in NUMERIC_FEATURES + ["is_missing_verdict"]}
    cats = {c: F.coalesce(F.col(c), F.lit("Unknown")) for c in CATEGORICAL_FEATURES}
    f = f.withColumns({**numeric, **cats})
    return f.select(*CASE_FEATURE_COLUMNS, "is_missing_verdict", "crime_type_key")


def case_features(star: dict) -> DataFrame:
    return feature_base(star).select(*CASE_FEATURE_COLUMNS)


def label_index(features: DataFrame, columns=INDEXED_COLUMNS) -> DataFrame:
    """Per column, each non-NULL value's frequency and 0-based index by descending
    frequency, ties by ascending value (the order MLlib's StringIndexer uses).  An
    unseen value maps to the column's number of values."""
    long = features.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p")
    ).select("p.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("column_name").orderBy(
        F.desc("frequency"), F.asc("value")
    )
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def indexer_from(labels: DataFrame, columns=INDEXED_COLUMNS, suffix: str = "_idx") -> PipelineModel:
    """One StringIndexerModel per column holding its fitted label order (unseen
    values in their own bucket), so training and decoding share one index.  The
    label lists are category sets, bounded by the number of distinct values."""
    rows = labels.select("column_name", "value", "idx").collect()
    stages = []
    for c in columns:
        ordered = [v for _, v in sorted((r["idx"], r["value"]) for r in rows if r["column_name"] == c)]
        stages.append(StringIndexerModel.from_labels(ordered, inputCol=c, outputCol=c + suffix, handleInvalid="keep"))
    return PipelineModel(stages)


def labels_of(indexer: PipelineModel, column: str) -> list:
    """The fitted labels of one column, in index order."""
    return next(m.labels for m in indexer.stages if m.getInputCol() == column)


def stratified_split(df: DataFrame, label: str = LABEL, order: str = "crime_case_key", fraction: float = 0.8) -> DataFrame:
    """Deterministic per-class split: the first round(fraction * n) rows of each
    class by ``order`` train (half to even, clamped to 1..n-1; a singleton trains).

    The within-class position is a global dense rank of (class, order) minus the
    class's first rank, so a class holding most rows is still ranked across many
    tasks instead of one window partition.
    """
    labelled = df.filter(F.col(label).isNotNull())
    ranked = dense_key(labelled.select(label, order), [label, order], "_rank")
    per_class = ranked.groupBy(label).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    t = F.bround(F.col("_n") * fraction, 0)
    t = F.when(F.col("_n") == 1, 1).otherwise(F.least(F.greatest(t, F.lit(1)), F.col("_n") - 1))
    joined = ranked.join(per_class, label)
    pos = F.col("_rank") - F.col("_first") + 1
    return joined.select(order, label, F.when(pos <= t, "train").otherwise("test").alias("split"))


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per class: rows and weight N / (C * rows), counted over all labelled rows."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    classes = F.count(F.lit(1)).over(Window.partitionBy())
    return counts.withColumn("weight", (total / (classes * F.col("rows"))).cast("double"))


# --- reference SQL ------------------------------------------------------------------
# DuckDB statements over the star's reference CTEs (``plans.star.STAR_CTES_SQL``).

CASE_FEATURES_CTE = """case_features AS (
  SELECT f.crime_case_key,
    coalesce(CAST(d.year AS DOUBLE), 0) AS crime_year, coalesce(CAST(d.month AS DOUBLE), 0) AS crime_month,
    coalesce(CAST(d.quarter AS DOUBLE), 0) AS crime_quarter,
    coalesce(CAST(dayofweek(d.full_date) + 1 AS DOUBLE), 0) AS crime_weekday,
    coalesce(CAST(v.victim_age AS DOUBLE), 0) AS victim_age, coalesce(CAST(df.defendant_age AS DOUBLE), 0) AS defendant_age,
    coalesce(CAST(j.judge_years_of_experience AS DOUBLE), 0) AS judge_experience,
    coalesce(CAST(f.sentence_duration AS DOUBLE), 0) AS sentence_duration,
    coalesce(CAST(f.is_missing_location_flag AS DOUBLE), 0) AS is_missing_location,
    coalesce(CAST(f.has_corrections_record_flag AS DOUBLE), 0) AS has_corrections_record,
    coalesce(CAST(f.is_still_incarcerated_flag AS DOUBLE), 0) AS is_still_incarcerated,
    coalesce(ct.crime_type, 'Unknown') AS crime_type, coalesce(ci.city_name, 'Unknown') AS city_name,
    coalesce(ci.country_name, 'Unknown') AS country_name, coalesce(co.court_name, 'Unknown') AS court_name,
    coalesce(v.victim_gender, 'Unknown') AS victim_gender, vt.verdict_type, f.crime_type_key
  FROM fact_crime_case f
  LEFT JOIN dim_date d ON d.date_key = f.crime_date_key
  LEFT JOIN dim_crime_type ct ON ct.crime_type_key = f.crime_type_key
  LEFT JOIN dim_city ci ON ci.city_key = f.city_key
  LEFT JOIN dim_court co ON co.court_key = f.court_key
  LEFT JOIN dim_judge j ON j.judge_key = f.judge_key
  LEFT JOIN dim_victim v ON v.victim_key = f.victim_key
  LEFT JOIN dim_defendant df ON df.defendant_key = f.defendant_key
  LEFT JOIN dim_verdict_type vt ON vt.verdict_type_key = f.verdict_type_key),
verdict_split AS (
  SELECT crime_case_key, verdict_type,
    CASE WHEN pos <= CASE WHEN n = 1 THEN 1 ELSE least(greatest(round_even(0.8 * n, 0), 1), n - 1) END
         THEN 'train' ELSE 'test' END AS split
  FROM (SELECT crime_case_key, verdict_type,
          row_number() OVER (PARTITION BY verdict_type ORDER BY crime_case_key) AS pos,
          count(*) OVER (PARTITION BY verdict_type) AS n
        FROM case_features WHERE verdict_type IS NOT NULL))"""


def _with_features(select: str) -> str:
    from ..plans.star import STAR_CTES_SQL

    return f"WITH {STAR_CTES_SQL},\n{CASE_FEATURES_CTE}\n{select}"


def _label_index_select() -> str:
    parts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM case_features" for c in INDEXED_COLUMNS)
    return (f"SELECT column_name, value, count(*) AS frequency, "
            f"CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS idx "
            f"FROM ({parts}) WHERE value IS NOT NULL GROUP BY column_name, value")


CASE_FEATURES_SQL = _with_features(f"SELECT {', '.join(CASE_FEATURE_COLUMNS)} FROM case_features")
LABEL_INDEX_SQL = _with_features(_label_index_select())
VERDICT_SPLIT_SQL = _with_features("SELECT * FROM verdict_split")
CLASS_WEIGHTS_SQL = _with_features(
    "SELECT verdict_type, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS weight FROM "
    "(SELECT verdict_type, count(*) AS rows FROM case_features WHERE verdict_type IS NOT NULL GROUP BY verdict_type)"
)
