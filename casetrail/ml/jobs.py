"""Runnable model jobs: each takes a SparkSession and the folder of input tables.

Fitted models and derived tables are computed once per application and input
folder and reused by the jobs that need them; models and result tables are saved
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import star as ST
from ..session import configure_session, new_work_dir
from ..sources.feeds import exists, feeds_version, load_table
from . import cases as C
from . import extract as X
from . import features as FT
from . import metrics as M
from . import training as T

_CACHE: dict[tuple, dict] = {}


def _state(spark: SparkSession, data_dir: str) -> dict:
    configure_session(spark)
    key = feeds_version(spark, data_dir, "crime_extract")
    if key not in _CACHE:
        _CACHE[key] = {"work": new_work_dir(spark, "models")}
    return _CACHE[key]


def _stored(spark: SparkSession, state: dict, name: str, build) -> DataFrame:
    """Materialise ``build()`` once under the work folder and read it back."""
    if name not in state:
        path = f"{state['work']}/{name}"
        build().write.mode("overwrite").parquet(path)
        state[name] = path
    return spark.read.parquet(state[name])


def _base(spark, data_dir):
    s = _state(spark, data_dir)
    return _stored(spark, s, "feature_base", lambda: FT.feature_base(ST.star_for(spark, data_dir)))


def _labels(spark, data_dir):
    s = _state(spark, data_dir)
    return _stored(spark, s, "label_index", lambda: FT.label_index(_base(spark, data_dir)))


def _indexer(spark, data_dir):
    s = _state(spark, data_dir)
    if "indexer" not in s:
        s["indexer"] = FT.indexer_from(_labels(spark, data_dir))
    return s["indexer"]


def _split(spark, data_dir):
    s = _state(spark, data_dir)
    return _stored(spark, s, "verdict_split", lambda: FT.stratified_split(_base(spark, data_dir)))


def _weights(spark, data_dir):
    s = _state(spark, data_dir)
    return _stored(spark, s, "class_weights", lambda: FT.class_weights(_base(spark, data_dir)))


def _clusters(spark, data_dir) -> C.ClusterRun:
    s = _state(spark, data_dir)
    if "cluster_run" not in s:
        run = C.cluster_cases(_base(spark, data_dir), _indexer(spark, data_dir))
        run.assignments.write.mode("overwrite").parquet(f"{s['work']}/case_clusters")
        run.assignments = spark.read.parquet(f"{s['work']}/case_clusters")
        run.model.write().overwrite().save(f"{s['work']}/saved/case_kmeans")
        s["cluster_run"] = run
    return s["cluster_run"]


def _forest(spark, data_dir) -> C.ForestRun:
    s = _state(spark, data_dir)
    if "forest_run" not in s:
        run = C.verdict_forest(_base(spark, data_dir), _split(spark, data_dir), _weights(spark, data_dir),
                               _indexer(spark, data_dir))
        run.predictions.write.mode("overwrite").parquet(f"{s['work']}/verdict_predictions")
        run.predictions = spark.read.parquet(f"{s['work']}/verdict_predictions")
        run.model.write().overwrite().save(f"{s['work']}/saved/verdict_forest")
        s["forest_run"] = run
    return s["forest_run"]


# --- case features and labels ------------------------------------------------------------


def case_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per case with calendar, age, court, duration and flag features."""
    return _base(spark, data_dir).select(*FT.CASE_FEATURE_COLUMNS)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered index of every categorical feature's values."""
    return _labels(spark, data_dir)


def case_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means cluster per case, k chosen from 2 to 6 by silhouette."""
    return _clusters(spark, data_dir).assignments


def _stand_in_clusters(spark, data_dir) -> DataFrame:
    """Clusters given by the crime type key modulo 3, so profiles can be checked
    without a fitted model."""
    base = _base(spark, data_dir)
    return base.filter(F.col("crime_type_key").isNotNull()).withColumn("cluster", (F.col("crime_type_key") % 3).cast("int"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in cluster: size, share, top type and city, mean ages."""
    return M.cluster_profile(_stand_in_clusters(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in cluster: size, mean sentence, corrections and incarceration rates."""
    return M.cluster_summary(_stand_in_clusters(spark, data_dir))


def fitted_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and summary of the clusters that ``case_clustering`` fits, in one table."""
    s = _state(spark, data_dir)

    def build() -> DataFrame:
        labels = _clusters(spark, data_dir).assignments.select("crime_case_key", "cluster")
        assigned = _base(spark, data_dir).join(labels, "crime_case_key")
        return M.cluster_profile(assigned).join(M.cluster_summary(assigned).drop("cases"), "cluster")

    return _stored(spark, s, "fitted_cluster_profile", build)


def _clean_extract(spark, data_dir) -> DataFrame:
    s = _state(spark, data_dir)
    return _stored(spark, s, "extract_clean", lambda: X.clean_extract(load_table(spark, data_dir, "crime_extract")))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the extract's points clustered by their country text."""
    raw = load_table(spark, data_dir, "crime_extract")
    pts = raw.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("country").isNotNull())
    return M.labelled_silhouette(pts, ["latitude", "longitude"], "country")


# --- verdict classifier ----------------------------------------------------------------


def verdict_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic stratified 80/20 split of labelled cases by verdict."""
    return _split(spark, data_dir)


def verdict_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight per verdict: N / (classes * rows)."""
    return _weights(spark, data_dir)


def verdict_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest; actual and predicted verdict per test case."""
    return _forest(spark, data_dir).predictions


def _stand_in_predictions(spark, data_dir) -> DataFrame:
    """Each test case predicted as the most frequent training verdict of its crime
    type (the overall most frequent when the type has none)."""
    base = _base(spark, data_dir).select("crime_case_key", "crime_type", "verdict_type")
    split = _split(spark, data_dir).select("crime_case_key", "split")
    rows = base.join(split, "crime_case_key")
    train = rows.filter(F.col("split") == "train")
    by_type = M.majority_by_group(train, "crime_type", "verdict_type")
    overall = train.agg(F.mode("verdict_type", deterministic=True)).scalar()
    test = rows.filter(F.col("split") == "test").join(by_type, "crime_type", "left")
    return test.select(
        "crime_case_key", F.col("verdict_type").alias("actual_verdict"),
        F.coalesce(F.col("_majority"), overall).alias("predicted_verdict"),
    )


def verdict_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test cases per actual and predicted verdict (majority-by-type predictions)."""
    return M.confusion_matrix(_stand_in_predictions(spark, data_dir))


def verdict_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per verdict (majority-by-type predictions)."""
    return M.per_class_metrics(_stand_in_predictions(spark, data_dir))


def verdict_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted scores and macro F1 (majority-by-type predictions)."""
    return M.classification_metrics(_stand_in_predictions(spark, data_dir))


def verdict_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance and rank per input column of the fitted forest."""
    return C.feature_importance(_forest(spark, data_dir))


def ml_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train case clustering and verdict prediction, write their seven result tables, and report
    each table with its status and the cause of a failure."""
    tasks = [T.clustering_task(lambda: _clusters(spark, data_dir), lambda: _base(spark, data_dir)),
             T.verdict_task(lambda: _forest(spark, data_dir))]
    return T.run_tasks(spark, tasks, f"{_state(spark, data_dir)['work']}/results")


def ml_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per model task; a failed task keeps its row with NULL scores."""
    ml_training_run(spark, data_dir)
    metrics = spark.read.parquet(f"{_state(spark, data_dir)['work']}/results/metrics")
    name = F.when(F.col("task") == "kmeans_clustering", "case_clustering").otherwise("verdict_classifier")
    status = F.when(F.col("status") == "completed", "ok").otherwise("failed")
    return metrics.select(
        name.alias("task"), status.alias("status"), "k", "silhouette", F.col("total_rows").alias("rows"), "train_rows",
        "test_rows", "accuracy", "weighted_f1", "macro_f1", "num_trees", "max_depth")


def ml_metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write run metrics and per-cluster statistics as one JSON document, floats
    rounded to six places; returns the written document."""
    s = _state(spark, data_dir)
    metrics = ml_run_metrics(spark, data_dir)
    run = _clusters(spark, data_dir)
    assigned = run.assignments.join(_base(spark, data_dir), "crime_case_key")
    stats = M.cluster_summary(assigned)

    def rounded(df):
        return df.select(*[F.round(F.col(f.name), 6).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
                           for f in df.schema.fields])

    m = rounded(metrics).agg(F.collect_list(F.struct(*metrics.columns)).alias("metrics"))
    c = rounded(stats).agg(F.collect_list(F.struct(*stats.columns)).alias("cluster_stats"))
    doc = spark.range(1).select(
        F.to_json(F.struct(m.select("metrics").scalar().alias("metrics"),
                           c.select("cluster_stats").scalar().alias("cluster_stats"))).alias("document")
    )
    path = f"{s['work']}/ml_metrics_json"
    doc.coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "document").withColumn("path", F.lit(path))


# --- the analyst extract ----------------------------------------------------------------


def extract_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned extract with calendar features."""
    return _clean_extract(spark, data_dir)


def _scaled(spark, data_dir):
    s = _state(spark, data_dir)
    return _stored(spark, s, "scaled", lambda: X.scale_coordinates(_clean_extract(spark, data_dir)))


def scaled_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates over their sample standard deviation."""
    return _scaled(spark, data_dir)


def _located(spark, data_dir):
    """Scaled coordinates of the rows that have a finite place, which the models are fitted on."""
    s = _state(spark, data_dir)
    finite = [F.abs(F.col(c)) < float("inf") for c in ("latitude", "longitude")]  # NaN is the greatest number
    return _stored(spark, s, "located", lambda: X.scale_coordinates(_clean_extract(spark, data_dir).where(finite[0] & finite[1])))


def _geo(spark, data_dir, names=X.GEO_MODELS) -> dict:
    """The location models in ``names``; each is fitted when it is first asked for."""
    s = _state(spark, data_dir)
    known = s.setdefault("geo", {})
    missing = [n for n in names if n not in known]
    if missing:
        models = X.geo_models(_located(spark, data_dir), names=missing)
        for name, m in models.items():
            m.model.write().overwrite().save(f"{s['work']}/saved/{name}")
        known.update(models)
    return known


def geo_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three 16-cluster location labels added to every scaled extract row."""
    s = _state(spark, data_dir)
    out = X.attach_clusters(_located(spark, data_dir), _geo(spark, data_dir))
    return _stored(spark, s, "geo_enriched", lambda: out)


def enriched_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned extract row with its three location labels; NULL without a place."""
    s = _state(spark, data_dir)
    return _stored(spark, s, "enriched_extract", lambda: _clean_extract(spark, data_dir).join(
        geo_clustering(spark, data_dir), "extract_id", "left"))


def geo_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sizes and silhouette of k-means, k = 16."""
    return X.cluster_sizes(_geo(spark, data_dir, ["kmeans"])["kmeans"])


def geo_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sizes and silhouette of bisecting k-means, k = 16."""
    return X.cluster_sizes(_geo(spark, data_dir, ["bisecting"])["bisecting"])


def geo_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sizes and silhouette of the best Gaussian mixture, k = 16."""
    return X.cluster_sizes(_geo(spark, data_dir, ["mixture"])["mixture"])


def _tokens(spark, data_dir):
    s = _state(spark, data_dir)
    return _stored(spark, s, "tokens", lambda: X.tokenize(_clean_extract(spark, data_dir)))


def narrative_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters-only tokens of each narrative, with and without stop words."""
    return _tokens(spark, data_dir)


def _vocab(spark, data_dir):
    s = _state(spark, data_dir)
    return _stored(spark, s, "vocabulary", lambda: X.vocabulary(_tokens(spark, data_dir)))


def narrative_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3,000 most frequent terms found in at least two narratives."""
    return _vocab(spark, data_dir)


def _topics(spark, data_dir) -> X.TopicRun:
    s = _state(spark, data_dir)
    if "topics" not in s:
        run = X.topic_model(_tokens(spark, data_dir), _vocab(spark, data_dir))
        run.model.write().overwrite().save(f"{s['work']}/saved/lda")
        run.vectorizer.write().overwrite().save(f"{s['work']}/saved/vectorizer")
        spark.createDataFrame(
            [("lda", run.model.getK(), run.log_likelihood, run.log_perplexity)],
            "model string, k int, log_likelihood double, log_perplexity double",
        ).write.mode("overwrite").parquet(f"{s['work']}/topic_metrics")
        s["topics"] = run
    return s["topics"]


# Tables of a training run and of the extract's models, by the name they have in a store.
RESULT_TABLES = {name: f"results/{name}" for name in (
    "cluster_predictions", "cluster_profile", "verdict_predictions", "per_class_metrics", "confusion_matrix",
    "feature_importance", "metrics")} | {"geo_enriched": "geo_enriched", "topic_metrics": "topic_metrics"}


def result_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Model result tables already written for ``data_dir`` in this application."""
    work = _state(spark, data_dir)["work"]
    return {name: spark.read.parquet(f"{work}/{path}") for name, path in RESULT_TABLES.items() if exists(spark, f"{work}/{path}")}


def narrative_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-topic distribution and dominant topic per narrative."""
    return _topics(spark, data_dir).distributions


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-weighted terms of each topic."""
    return X.topic_terms(_topics(spark, data_dir))


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arg-max of a per-row distribution (shares of token lengths mod 8)."""
    clean = _clean_extract(spark, data_dir).select("extract_id")
    dist = X.share_by_length(_tokens(spark, data_dir))
    return clean.join(dist, "extract_id", "left").select("extract_id", "distribution", "dominant_topic")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four unsupervised models with their named metric and real k."""
    geo = _geo(spark, data_dir)
    t = _topics(spark, data_dir)
    rows = [(n, "silhouette", geo[n].k, geo[n].silhouette) for n in ("kmeans", "bisecting", "mixture")]
    rows.append(("lda", "log_perplexity", t.model.getK(), t.log_perplexity))
    return spark.createDataFrame(rows, "model string, metric string, k int, score double")


def save_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three location models, the topic model and the vectorizer; reload
    each and check that it predicts identically."""
    from pyspark.ml.clustering import BisectingKMeansModel, GaussianMixtureModel, KMeansModel, LocalLDAModel
    from pyspark.ml.feature import CountVectorizerModel

    s = _state(spark, data_dir)
    geo = _geo(spark, data_dir)
    t = _topics(spark, data_dir)
    pts = X._points(_located(spark, data_dir))
    tokens = _tokens(spark, data_dir)
    saved = [("kmeans", geo["kmeans"].model, KMeansModel, pts, "prediction"),
             ("bisecting", geo["bisecting"].model, BisectingKMeansModel, pts, "prediction"),
             ("mixture", geo["mixture"].model, GaussianMixtureModel, pts, "prediction"),
             ("lda", t.model, LocalLDAModel, t.vectorizer.transform(tokens), "topicDistribution"),
             ("vectorizer", t.vectorizer, CountVectorizerModel, tokens, "counts")]
    rows = []
    for name, model, cls, data, col in saved:
        path = f"{s['work']}/saved/{name}"
        model.write().overwrite().save(path)
        loaded = cls.load(path)
        a = model.transform(data).select(F.col(col).cast("string").alias("a"))
        b = loaded.transform(data).select(F.col(col).cast("string").alias("a"))
        same = a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        rows.append((name, path, bool(same)))
    return spark.createDataFrame(rows, "model string, path string, reloads_identically boolean")
