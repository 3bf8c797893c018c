"""Importance resampling against a plain computation on small rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casetrail.llm import resampling

DOCS = "doc_id long, text string, n_words string, score string"  # two names clash with results
TARGET = ["the quick Brown fox", "brown fox jumps over", None, ""]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return words, [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected(docs, percent=25, least=20):
    corpus = Counter(b for _, t in docs for b in features(t)[1])
    target = Counter(b for t in TARGET for b in features(t)[1])
    s_all, t_all = sum(corpus.values()), sum(target.values())
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in corpus}
    rows, able = {}, []
    for doc_id, text in docs:
        words, runs = features(text)
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(runs), weight, score, None]
        if len(words) >= least:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return {d: tuple(r) for d, r in rows.items()}


def texts():
    words = "the quick brown fox Jumps over a lazy dog été 東京 x9 under_score it's".split()
    out = [(i, " ".join(words[(i * k + k * k) % len(words)] for k in range(i % 45))) for i in range(300)]
    return out + [(900, None), (901, ""), (902, " \n\t"), (903, "fox " * 50_000), (904, out[44][1]), (905, out[44][1])]


def test_ranks_equal_plain_computation(spark, tmp_path):
    docs = texts()
    spark.createDataFrame([(d, t, "x", "y") for d, t in docs], DOCS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(TARGET)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = resampling.document_draw(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(docs)


@pytest.mark.parametrize("percent", [0, 1, 50, 99, 100])
def test_cut_is_exact_with_many_ties(spark, percent):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("score"))
    taken = rows.where(resampling.highest(rows, percent)).collect()
    by_rank = sorted(((-(i % 3), i) for i in range(2000)))[:percent * 20]
    assert sorted((-r.score, r.doc_id) for r in taken) == by_rank


def test_empty_tables_and_missing_ids(spark):
    empty = spark.createDataFrame([], DOCS)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    assert resampling.resample(empty, target).count() == 0
    rows = spark.createDataFrame([(None, "fox " * 30, "", "")] * 4, DOCS)
    assert resampling.resample(rows, target.limit(0)).where("n_words = 30").count() == 4
