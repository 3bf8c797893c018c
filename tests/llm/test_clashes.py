"""Rows without an ID and columns named like new ones.  The rows are made up for the tests."""

from __future__ import annotations

from casetrail.llm import quality_discriminant, url_rules


def test_page_columns_named_like_new_ones_are_replaced(spark):
    pages = spark.createDataFrame([(1, "https://a.com/x", "old", "old"), (2, None, None, "old")], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame([("block", "com", "/x")], "action string, host string, path string")
    judged = url_rules.judge_urls(pages, rules)
    assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert sorted(r.host for r in judged.collect()) == ["", "a.com"]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_rows_without_an_id_are_held_out(spark):
    rows = spark.createDataFrame([(None,), (7,)], "doc_id long")
    assert [r[0] for r in rows.select(quality_discriminant.fold()).collect()][0] == 0
