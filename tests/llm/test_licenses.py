"""Notices are found by several rare words, whichever of them has changed."""

from __future__ import annotations

from casetrail.llm import licenses

FILLER = "some other words stand before and after the notice as in any file "


def test_one_changed_word_does_not_hide_a_notice(spark):
    mit = next(t for t in licenses.NOTICES if t.label == "mit")
    words = mit.notice.split()
    key = mit.phrase.split()
    start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
    texts = [FILLER + " ".join([*words[:i], "changed", *words[i + 1:]]).title() + "; " + FILLER for i in range(len(words))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id int, text string, n_words string, notices string")
    found = licenses.scan_licenses(docs, licenses.PHRASES + licenses.NOTICES)
    assert found.columns == ["doc_id", "text", "n_words", "notices"]
    for row in found.collect():
        places = [(h.label, h.start) for h in row.notices]
        assert places == ([] if start <= row.doc_id < start + len(key) else [("mit", len(FILLER.split()))]), row.doc_id


def test_templates_from_a_table(spark):
    table = spark.createDataFrame([("own", "house rules apply", None)], "label string, phrase string, notice string")
    docs = spark.createDataFrame([(1, "Here HOUSE rules apply. House rules? apply"), (2, None)], "doc_id int, text string")
    found = {r.doc_id: [h.start for h in r.notices] for r in licenses.scan_licenses(docs, licenses.read_templates(table)).collect()}
    assert found == {1: [1, 4], 2: []}
    assert licenses.scan_licenses(docs.limit(0), licenses.PHRASES).count() == 0
