"""Benchmark search against exhaustive BM25 over random items."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import pytest

from casetrail.llm import decontaminate as D


def made_up(rng, n, vocabulary=300):
    """Words with a long tail, as in real text."""
    return " ".join(f"w{int(vocabulary * rng.random() ** 3)}" for _ in range(n))


def exhaustive(items, texts, threshold):
    """Best score of each item that reaches the threshold in a passage of each text."""
    parsed = [(i, (q + " " + a).split()) for i, q, a in items if q or a]
    df = Counter(w for _, words in parsed for w in set(words))
    n, mean = len(parsed), sum(len(w) for _, w in parsed) / len(parsed)
    out = {}
    for i, words in parsed:
        raw = {t: math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * c * 2.2 / (c + 1.2 * (0.25 + 0.75 * len(words) / mean))
               for t, c in Counter(words).items()}
        size = D.SHORT_ITEM
        while size < len(words):
            size *= 4
        step = max(len(w) for _, w in parsed if size // 4 * (size > D.SHORT_ITEM) < len(w) <= size)
        for d, text in enumerate(texts):
            own = text.split()
            for s in range(0, max(1, len(own) - step), step):
                there = set(own[s:s + 2 * step])
                score = sum(w for t, w in raw.items() if t in there) / sum(raw.values())
                if score >= threshold:
                    out[d, i] = max(out.get((d, i), 0), score)
    return out


@pytest.mark.parametrize("seed", range(4))
def test_search_equals_exhaustive_scores(seed):
    rng = random.Random(seed)
    items = [(i, made_up(rng, rng.choice([1, 6, 20, 60, 90, 300])), made_up(rng, rng.randrange(5))) for i in range(90)]
    texts = [made_up(rng, rng.choice([0, 5, 80, 700, 2500])) for _ in range(25)] + [items[7][1] + " " + items[7][2], items[8][1]]
    index = D.ItemIndex(items, threshold=0.5)
    found = index.leaks([t.encode() for t in texts], overlap=0.0)
    got = {(d, index.ids[i]): x[0] for d, hits in enumerate(found) for i, x in hits.items()}
    assert got == pytest.approx(exhaustive(items, texts, 0.5)) and len(got) > 20


def test_many_indexes_score_like_one(spark, monkeypatch):
    rng = random.Random(5)
    items = [(i, made_up(rng, 30), made_up(rng, 6)) for i in range(40)] + [(3, None, None), (None, "w1 w2", "")]
    docs = [(d, f"{made_up(rng, 200)} {q} {a} {made_up(rng, 9)}") for d, (_, q, a) in enumerate(items[:9])] * 2
    docs += [(None, None), (77, ""), (78, made_up(rng, 20_000))]
    documents = spark.createDataFrame(docs, "doc_id int, text string")
    bench = spark.createDataFrame(items, "item_id int, question string, answer string")
    one = sorted(map(tuple, D.find_leaks(documents, bench).collect()), key=str)
    monkeypatch.setattr(D, "INDEX_CHARS", 1500)
    many = sorted(map(tuple, D.find_leaks(documents, bench).collect()), key=str)
    assert [r[:2] for r in one] == [r[:2] for r in many] and len(one) >= 18
    assert [r[2] for r in one] == pytest.approx([r[2] for r in many])
    kept = D.drop_leaks(documents, bench).collect()
    assert {r.doc_id for r in kept} == {r[0] for r in docs} - {r[0] for r in one}


def test_large_index_stays_small():
    rng = random.Random(1)
    index = D.ItemIndex([(i, made_up(rng, 40, 20_000), made_up(rng, 5)) for i in range(5000)])
    _, postings = index.groups[0]
    size = sum(v.nbytes for v in vars(postings).values() if hasattr(v, "nbytes"))
    assert size < 40 * 5000 * 45  # in proportion to the words, not to words times blocks


def test_memory_does_not_grow_with_the_number_of_texts():
    rng = random.Random(2)
    index = D.ItemIndex([(i, made_up(rng, 50, 20_000), made_up(rng, 5, 20_000)) for i in range(50)])
    texts = [made_up(rng, 400, 20_000).encode() for _ in range(2000)]

    def peak(texts):
        tracemalloc.start()
        try:
            index.leaks(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(texts) < 1.5 * peak(texts[:500])
