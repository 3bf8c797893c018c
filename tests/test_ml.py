"""Model jobs: split, weights and metric arithmetic on made-up inputs, planted
clusters and labels, and the laws of the fitted models on the smallest data set."""

from __future__ import annotations

import pytest
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from casetrail.ml import features as FT
from casetrail.ml import jobs as MJ
from casetrail.ml import metrics as M
from casetrail.ml.mixture import go_on


def test_stratified_split_sizes(spark):
    rows = [(i, "one") for i in range(1)] + [(10 + i, "two") for i in range(2)] + [(100 + i, "ten") for i in range(10)]
    df = spark.createDataFrame(rows, "crime_case_key long, verdict_type string")
    out = FT.stratified_split(df).groupBy("verdict_type", "split").count().collect()
    got = {(r["verdict_type"], r["split"]): r["count"] for r in out}
    assert got == {("one", "train"): 1, ("two", "train"): 1, ("two", "test"): 1, ("ten", "train"): 8, ("ten", "test"): 2}
    ten = FT.stratified_split(df).filter(F.col("verdict_type") == "ten").orderBy("crime_case_key").collect()
    assert [r["split"] for r in ten] == ["train"] * 8 + ["test"] * 2


def test_class_weights(spark):
    df = spark.createDataFrame([("a",)] * 6 + [("b",)] * 2 + [(None,)], "verdict_type string")
    w = {r["verdict_type"]: r["weight"] for r in FT.class_weights(df).collect()}
    assert w == {"a": pytest.approx(8 / (2 * 6)), "b": pytest.approx(8 / (2 * 2))}


def test_metrics_example(spark):
    rows = [("A", "A")] * 8 + [("B", "B"), ("B", "A")]
    preds = spark.createDataFrame(rows, "actual_verdict string, predicted_verdict string")
    m = M.classification_metrics(preds).first()
    assert m["accuracy"] == pytest.approx(0.9)
    assert m["weighted_f1"] == pytest.approx(0.8863, abs=1e-4)
    assert m["macro_f1"] == pytest.approx(0.8039, abs=1e-4)
    pc = {r["verdict_type"]: r for r in M.per_class_metrics(preds).collect()}
    assert pc["B"]["precision"] == 1.0 and pc["B"]["recall"] == 0.5 and pc["A"]["support"] == 8


def test_label_index_matches_string_indexer(spark):
    from pyspark.ml.feature import StringIndexer

    df = spark.createDataFrame([(v,) for v in "bbaaccd" + "e"], "crime_type string")
    ours = {r["value"]: r["idx"] for r in FT.label_index(df, ["crime_type"]).collect()}
    theirs = StringIndexer(inputCol="crime_type", outputCol="i").fit(df).labels
    assert [v for v, _ in sorted(ours.items(), key=lambda x: x[1])] == list(theirs)
    model = FT.indexer_from(FT.label_index(df, ["crime_type"]), ["crime_type"])
    unseen = spark.createDataFrame([("zzz",)], "crime_type string")
    assert model.transform(unseen).first()["crime_type_idx"] == len(ours)


@pytest.fixture(scope="module")
def small(sf001):
    return sf001


def test_geo_models_laws(spark, small):
    for job in (MJ.geo_kmeans, MJ.geo_bisecting, MJ.geo_mixture):
        rows = job(spark, small).collect()
        assert 0 < len(rows) <= 16
        assert sum(r["points"] for r in rows) == MJ.scaled_coordinates(spark, small).count()
        assert all(-1 <= r["silhouette"] <= 1 for r in rows)
    enriched = MJ.geo_clustering(spark, small)
    assert enriched.count() == MJ.scaled_coordinates(spark, small).count()
    assert enriched.filter((F.col("kmeans_cluster") < 0) | (F.col("kmeans_cluster") > 15)).count() == 0


def test_mixtures_go_on_as_the_estimator_does(spark):
    rows = [(i, i % 4 + (i * 37 % 101) / 150, i % 3 * 2 + (i * 53 % 97) / 80) for i in range(600)]
    points = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(rows, "id long, x double, y double").coalesce(2)).persist()

    def fit(seed, iterations):
        return GaussianMixture(k=5, seed=seed, maxIter=iterations, tol=1e-4).fit(points)

    found = go_on([fit(0, 1), fit(1, 1)], points, ["x", "y"], max_iter=15, tol=1e-4)
    for seed, model in enumerate(found):
        whole = fit(seed, 15)
        assert model.weights == pytest.approx(whole.weights, abs=1e-8)
        labels = [m.transform(points).select("id", "prediction") for m in (model, whole)]
        assert labels[0].exceptAll(labels[1]).isEmpty()
    points.unpersist()


def test_models_reload_identically(spark, small):
    assert all(r["reloads_identically"] for r in MJ.save_models(spark, small).collect())


def test_metrics_document(spark, small):
    import json

    doc = MJ.ml_metrics_export(spark, small).first()["document"]
    parsed = json.loads(doc)
    assert set(parsed) == {"metrics", "cluster_stats"}
    tasks = {m["task"] for m in parsed["metrics"]}
    assert tasks == {"case_clustering", "verdict_classifier"}
    for m in parsed["metrics"]:
        for v in m.values():
            if isinstance(v, float):
                assert round(v, 6) == v
    run = MJ.ml_run_metrics(spark, small)
    assert dict(run.dtypes)["k"] == "int" and dict(run.dtypes)["accuracy"] == "double"


def test_training_run_isolates_failures(spark, small, monkeypatch):
    out = {r.table_name: r for r in MJ.ml_training_run(spark, small).collect()}
    assert len(out) == 7 and all(r.status == "completed" and r.row_count >= 0 and r.reason is None for r in out.values())
    assert out["feature_importance"].row_count == 15 and out["metrics"].row_count == 2 and out["metrics"].task is None
    assert out["verdict_predictions"].row_count == MJ.verdict_classifier(spark, small).count()
    assert set(out) <= set(MJ.result_tables(spark, small))

    def broken(*_):
        raise ValueError("no forest today")

    monkeypatch.setattr(MJ, "_forest", broken)
    out = {r.table_name: r for r in MJ.ml_training_run(spark, small).collect()}
    assert {t for t, r in out.items() if r.status == "completed"} == {"cluster_predictions", "cluster_profile", "metrics"}
    assert out["confusion_matrix"].reason == "no forest today" and out["confusion_matrix"].row_count is None
    metrics = {r.task: r for r in MJ.result_tables(spark, small)["metrics"].collect()}
    assert metrics["verdict_prediction"].reason == "no forest today" and metrics["verdict_prediction"].accuracy is None
    assert metrics["kmeans_clustering"].k >= 2 and metrics["kmeans_clustering"].num_trees is None
