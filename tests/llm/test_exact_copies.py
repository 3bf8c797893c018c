"""Exact duplicates against plain grouping, also over several arrivals and with a weak digest."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from casetrail.llm import exact_copies

SCHEMA = "doc_id long, text string, digest string, content string, group_size string"  # clashing names


def write(spark, folder, rows, name="a"):
    spark.createDataFrame([(d, t, "x", "y", "z") for d, t in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/{name}")


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return {(d, max(groups[t or ""]), len(groups[t or ""]), d == max(groups[t or ""])) for d, t in rows}


ROWS = [(i, ["same", "Same", None, "", " ", "long " * 20_000][i % 7] if i % 7 < 6 else f"own {i}") for i in range(60)]


def test_groups_equal_plain_grouping(spark, tmp_path):
    spark.createDataFrame([(d, t, "x", "y", "z") for d, t in ROWS], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = exact_copies.document_copies(spark, str(tmp_path))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = got.collect()
    assert len(rows) == len(ROWS) and {tuple(r)[:4] for r in rows} == expected(ROWS)
    texts = dict(ROWS)
    assert all(r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)


def test_copies_are_found_across_arrivals(spark, tmp_path):
    docs, registry = f"{tmp_path}/docs", f"{tmp_path}/registry"
    seen = []
    for day, part in enumerate([ROWS[:20], ROWS[20:45], ROWS[45:], []]):
        write(spark, docs, part, f"day={day}")
        seen += part
        entries = exact_copies.update_registry(spark, f"{docs}/*", SCHEMA, registry)
        marked = exact_copies.mark_copies(spark.read.schema(SCHEMA).parquet(f"{docs}/*"), entries)
        assert {tuple(r)[:4] for r in marked.collect()} == expected(seen)


def test_different_texts_with_one_digest_stay_apart(spark, tmp_path):
    def weak(text):
        return F.coalesce(F.substring(text, 1, 1), F.lit(""))

    write(spark, f"{tmp_path}/docs", ROWS)
    entries = exact_copies.update_registry(spark, f"{tmp_path}/docs/*", SCHEMA, f"{tmp_path}/registry", weak)
    marked = exact_copies.mark_copies(spark.read.parquet(f"{tmp_path}/docs/a"), entries, weak)
    assert {tuple(r)[:4] for r in marked.collect()} == expected(ROWS)


def test_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    write(spark, f"{tmp_path}/docs", [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")])
    entries = exact_copies.update_registry(spark, f"{tmp_path}/docs/*", SCHEMA, f"{tmp_path}/registry")
    rows = exact_copies.mark_copies(spark.read.parquet(f"{tmp_path}/docs/a"), entries).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 2, False), (0, 2, True), (1, 3, False), (1, 3, False), (1, 3, True)]
    write(spark, f"{tmp_path}/none", [])
    entries = exact_copies.update_registry(spark, f"{tmp_path}/none/*", SCHEMA, f"{tmp_path}/empty")
    assert exact_copies.mark_copies(spark.read.schema(SCHEMA).parquet(f"{tmp_path}/none/a"), entries).count() == 0
