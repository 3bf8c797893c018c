"""Evaluation: confusion matrices, per-class and overall classification metrics,
cluster profiles and silhouettes, all computed as distributed aggregates."""

from __future__ import annotations

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio


def confusion_matrix(preds: DataFrame, actual: str = "actual_verdict", predicted: str = "predicted_verdict") -> DataFrame:
    """Count per (actual, predicted) pair that occurs."""
    return preds.groupBy(F.col(actual).alias("actual_verdict"), F.col(predicted).alias("predicted_verdict")).agg(
        F.count(F.lit(1)).alias("cases")
    )


def per_class_metrics(preds: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class with test rows; a zero
    denominator gives 0."""
    cm = confusion_matrix(preds)
    support = cm.groupBy(F.col("actual_verdict").alias("verdict_type")).agg(F.sum("cases").alias("support"))
    predicted = cm.groupBy(F.col("predicted_verdict").alias("verdict_type")).agg(F.sum("cases").alias("_pred"))
    correct = cm.filter(F.col("actual_verdict") == F.col("predicted_verdict")).select(
        F.col("actual_verdict").alias("verdict_type"), F.col("cases").alias("_ok")
    )
    m = support.join(predicted, "verdict_type", "left").join(correct, "verdict_type", "left").fillna({"_pred": 0, "_ok": 0})
    p = F.when(F.col("_pred") > 0, F.col("_ok") / F.col("_pred")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("_ok") / F.col("support")).otherwise(F.lit(0.0))
    m = m.withColumns({"precision": p.cast("double"), "recall": r.cast("double")})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return m.withColumn("f1", f1.cast("double")).select(
        "verdict_type", "precision", "recall", "f1", F.col("support").cast("long")
    )


def classification_metrics(preds: DataFrame) -> DataFrame:
    """Accuracy; support-weighted precision, recall and F1; macro F1 (the plain mean
    of per-class F1)."""
    pc = per_class_metrics(preds)
    n = F.sum("support")
    return pc.agg(
        (F.sum(F.col("recall") * F.col("support")) / n).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("weighted_f1"),
        F.avg("f1").alias("macro_f1"),
    )


def majority_by_group(train: DataFrame, group: str, label: str) -> DataFrame:
    """Most frequent label per group; ties go to the lowest label."""
    return train.groupBy(group).agg(F.mode(F.col(label), deterministic=True).alias("_majority"))


def cluster_profile(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Per cluster: cases, share, most common crime type and city (ties to the lowest
    value), and mean victim and defendant age (features, missing already 0)."""
    prof = assigned.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("cases"),
        F.mode("crime_type", deterministic=True).alias("top_crime_type"),
        F.mode("city_name", deterministic=True).alias("top_city"),
        round_ratio(F.sum(F.col("victim_age").cast("long")), F.count(F.lit(1))).alias("avg_victim_age"),
        round_ratio(F.sum(F.col("defendant_age").cast("long")), F.count(F.lit(1))).alias("avg_defendant_age"),
    )
    prof = prof.withColumn("pct", round_ratio(F.col("cases"), F.sum("cases").over(Window.partitionBy()), 2, scale=100))
    return prof.select(F.col(cluster).cast("int").alias("cluster"), "cases", "pct", "top_crime_type", "top_city",
                       "avg_victim_age", "avg_defendant_age")


def cluster_summary(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Per cluster: cases, mean sentence duration (2 places), corrections and
    incarceration rates (4 places)."""
    n = F.count(F.lit(1))
    return assigned.groupBy(F.col(cluster).cast("int").alias("cluster")).agg(
        n.alias("cases"),
        round_ratio(F.sum(F.col("sentence_duration").cast("long")), n, 2).alias("avg_sentence_duration"),
        round_ratio(F.sum(F.col("has_corrections_record").cast("long")), n, 4).alias("corrections_rate"),
        round_ratio(F.sum(F.col("is_still_incarcerated").cast("long")), n, 4).alias("incarceration_rate"),
    )


def silhouette(df: DataFrame, features: str = "features", prediction: str = "prediction") -> float:
    """Mean silhouette under squared Euclidean distance (MLlib's evaluator, which
    works from per-cluster sums, so the cost is linear in the rows)."""
    ev = ClusteringEvaluator(featuresCol=features, predictionCol=prediction, metricName="silhouette",
                             distanceMeasure="squaredEuclidean")
    return float(ev.evaluate(df))


def labelled_silhouette(df: DataFrame, coords, label: str) -> DataFrame:
    """Silhouette of the clustering given by a text ``label`` column over points
    made of ``coords``; with the number of points and clusters."""
    idx = StringIndexer(inputCol=label, outputCol="_cluster", stringOrderType="alphabetAsc").fit(df)
    pts = VectorAssembler(inputCols=list(coords), outputCol="_features").transform(idx.transform(df))
    pts = pts.select("_features", "_cluster").persist()
    try:
        counts = pts.agg(F.count(F.lit(1)).alias("points"), F.count_distinct("_cluster").alias("clusters")).first()
        s = silhouette(pts, "_features", "_cluster") if counts["clusters"] >= 2 else 0.0
    finally:
        pts.unpersist()
    spark = df.sparkSession
    return spark.createDataFrame([(s, counts["points"], counts["clusters"])], "silhouette double, points long, clusters long")


# --- reference SQL ------------------------------------------------------------------
# DuckDB statements of the stand-in evaluations (clusters from the crime type key,
# majority-by-type predictions), over the case features' reference CTEs.


def _rr(num: str, den: str, places: int = 2, scale: int = 1) -> str:
    unit = 10**places
    return (f"CASE WHEN ({den}) <> 0 THEN CAST(sign({num}) * ((abs({num}) * {2 * scale * unit} + ({den})) "
            f"// (2 * ({den}))) AS DOUBLE) / {unit} END")


_CLUSTERED = "clustered AS (SELECT *, CAST(crime_type_key % 3 AS INTEGER) AS cluster FROM case_features WHERE crime_type_key IS NOT NULL)"


def _top(col: str) -> str:
    return (f"(SELECT cluster, {col} AS top FROM (SELECT cluster, {col}, count(*) AS c FROM clustered GROUP BY ALL) "
            f"QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY c DESC, {col}) = 1)")


CLUSTER_PROFILE_SELECT = f""", {_CLUSTERED}
SELECT g.cluster, g.cases, {_rr('g.cases', 'sum(g.cases) OVER ()', 2, 100)} AS pct, t.top AS top_crime_type,
       c.top AS top_city, {_rr('g.va', 'g.cases')} AS avg_victim_age, {_rr('g.da', 'g.cases')} AS avg_defendant_age
FROM (SELECT cluster, count(*) AS cases, sum(CAST(victim_age AS BIGINT)) AS va, sum(CAST(defendant_age AS BIGINT)) AS da
      FROM clustered GROUP BY cluster) g
JOIN {_top('crime_type')} t USING (cluster) JOIN {_top('city_name')} c USING (cluster)"""

CLUSTER_SUMMARY_SELECT = f""", {_CLUSTERED}
SELECT cluster, count(*) AS cases, {_rr('sum(CAST(sentence_duration AS BIGINT))', 'count(*)')} AS avg_sentence_duration,
       {_rr('sum(CAST(has_corrections_record AS BIGINT))', 'count(*)', 4)} AS corrections_rate,
       {_rr('sum(CAST(is_still_incarcerated AS BIGINT))', 'count(*)', 4)} AS incarceration_rate
FROM clustered GROUP BY cluster"""

_PREDICTIONS = """, rows_ AS (SELECT f.crime_case_key, f.crime_type, f.verdict_type, s.split FROM case_features f
                 JOIN verdict_split s USING (crime_case_key)),
by_type AS (SELECT crime_type, verdict_type AS majority FROM
            (SELECT crime_type, verdict_type, count(*) AS c FROM rows_ WHERE split = 'train' GROUP BY ALL)
            QUALIFY row_number() OVER (PARTITION BY crime_type ORDER BY c DESC, verdict_type) = 1),
overall AS (SELECT verdict_type AS majority FROM rows_ WHERE split = 'train' GROUP BY verdict_type
            ORDER BY count(*) DESC, verdict_type LIMIT 1),
preds AS (SELECT r.crime_case_key, r.verdict_type AS actual_verdict,
                 coalesce(b.majority, (SELECT majority FROM overall)) AS predicted_verdict
          FROM rows_ r LEFT JOIN by_type b USING (crime_type) WHERE r.split = 'test'),
cm AS (SELECT actual_verdict, predicted_verdict, count(*) AS cases FROM preds GROUP BY ALL),
pc AS (SELECT s.verdict_type, coalesce(ok.c, 0) AS ok, coalesce(p.c, 0) AS pred, s.support FROM
         (SELECT actual_verdict AS verdict_type, sum(cases) AS support FROM cm GROUP BY 1) s
         LEFT JOIN (SELECT predicted_verdict AS verdict_type, sum(cases) AS c FROM cm GROUP BY 1) p USING (verdict_type)
         LEFT JOIN (SELECT actual_verdict AS verdict_type, cases AS c FROM cm WHERE actual_verdict = predicted_verdict) ok
         USING (verdict_type)),
pcm AS (SELECT verdict_type, CASE WHEN pred > 0 THEN ok / pred ELSE 0.0 END AS precision,
               CASE WHEN support > 0 THEN ok / support ELSE 0.0 END AS recall, support FROM pc),
pcf AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
        FROM pcm)"""

CONFUSION_SELECT = _PREDICTIONS + "\nSELECT * FROM cm"
CLASS_METRICS_SELECT = _PREDICTIONS + "\nSELECT verdict_type, precision, recall, f1, support FROM pcf"
METRICS_SELECT = _PREDICTIONS + """
SELECT sum(recall * support) / sum(support) AS accuracy, sum(precision * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall, sum(f1 * support) / sum(support) AS weighted_f1,
       avg(f1) AS macro_f1 FROM pcf"""


def with_case_features(select: str) -> str:
    """``select`` (which may begin with further CTEs after a comma) on top of the
    star's and the case features' reference CTEs."""
    from ..plans.star import STAR_CTES_SQL
    from .features import CASE_FEATURES_CTE

    return f"WITH {STAR_CTES_SQL},\n{CASE_FEATURES_CTE}{select}"


CLUSTER_PROFILE_SQL = with_case_features(CLUSTER_PROFILE_SELECT)
CLUSTER_SUMMARY_SQL = with_case_features(CLUSTER_SUMMARY_SELECT)
CONFUSION_MATRIX_SQL = with_case_features(CONFUSION_SELECT)
CLASS_METRICS_SQL = with_case_features(CLASS_METRICS_SELECT)
VERDICT_METRICS_SQL = with_case_features(METRICS_SELECT)
